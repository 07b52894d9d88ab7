"""DataFrame transformations that take columns as arguments, so they work on any table."""
