"""Manage the model monitor's state: the latest entry per county, grouped by small county ID range.

An entry holds a ``county_id``, a ``score_id`` and a confusion matrix ``cell`` index from 0 to 3.
This module is pickled by value for executors, so it imports nothing else from the package.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

_ENTRY_COLUMNS = ["county_id", "score_id", "cell"]
_N_CELLS = 4


def latest_in_each(
    batches: Iterator[pd.DataFrame], keys: Sequence[str]
) -> Iterator[pd.DataFrame]:
    """Deduplicate each batch to the latest row per key, reducing shuffle volume for hot keys."""
    for batch in batches:
        yield batch.sort_values("score_id").drop_duplicates(list(keys), keep="last")


def _cell_counts(entries: np.ndarray) -> np.ndarray:
    return np.bincount(entries[:, 2], minlength=_N_CELLS)


def apply_entries(
    key: tuple,
    batches: Iterator[pd.DataFrame],
    state: GroupState,
    columns: Sequence[str],
) -> Iterator[pd.DataFrame]:
    """Merge new entries into the state and yield the key with its confusion count deltas."""
    entries = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(
        -1, len(_ENTRY_COLUMNS)
    )
    previous_counts = _cell_counts(entries)
    for batch in batches:
        entries = np.vstack(
            [entries, np.column_stack([batch[name] for name in _ENTRY_COLUMNS])]
        )
        entries = entries[np.lexsort((entries[:, 1], entries[:, 0]))]
        entries = entries[np.append(entries[1:, 0] != entries[:-1, 0], True)]
    state.update((entries.astype("<i8").tobytes(),))
    yield pd.DataFrame(
        [[*key, *(_cell_counts(entries) - previous_counts)]], columns=list(columns)
    )
