"""Writers for shared scratch storage, incremental tables, datasets and text reports."""
