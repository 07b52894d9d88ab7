"""Partial AUC aggregation over sorted scores, computed within the task that holds them.

A window function would also work, but would trigger another shuffle. This module is pickled by
value for the executors, so it imports nothing else from the package.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

SCORES_PER_STEP = 1024


def _count_wins(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    """Compute Mann-Whitney U from class counts in ascending score order; ties count as 0.5."""
    return (positives * (np.cumsum(negatives, axis=-1) - negatives / 2)).sum(axis=-1)


def pieces(
    batches: Iterator[pa.RecordBatch], groups: Sequence[str], summed: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Aggregate consecutive rows with the same ``model_hash`` within each batch.

    Each output row has the group keys, minimum score, ``summed`` column totals and ``wins``.
    """
    for batch in filter(len, batches):
        model_hashes = batch["model_hash"].to_numpy()
        offsets = np.flatnonzero(np.append(True, model_hashes[1:] != model_hashes[:-1]))
        result = batch.select([*groups, "score"]).take(offsets)
        for name in summed:
            sums = np.add.reduceat(batch[name].to_numpy(), offsets)
            result = result.append_column(name, pa.array(sums))
        counts = [
            np.split(batch[c].to_numpy(), offsets[1:])
            for c in ("n_positive", "n_negative")
        ]
        yield result.append_column("wins", pa.array(map(_count_wins, *counts)))


def _create_rng(table: pa.Table) -> np.random.Generator:
    return np.random.default_rng(table["seed"][0].as_py() % 2**64)


def allocate_draws(buckets: pa.Table, n_resamples: int) -> pa.Table:
    """Return ``draws``, the sample size per bootstrap resample, for each bucket of one model."""
    buckets = buckets.sort_by("bucket")
    sizes = buckets["n_rows"].to_numpy()
    draws = _create_rng(buckets).multinomial(
        sizes.sum(), sizes / sizes.sum(), n_resamples
    )
    return buckets.select(["model_hash", "bucket"]).append_column(
        "draws", pa.array(list(draws.T))
    )


def bootstrap_bucket(
    scores: pa.Table, allocation: pa.Table, groups: Sequence[str]
) -> pa.Table:
    """Return a bucket's partial aggregates per resample, as arrays; index 0 is the original sample.

    Scores are resampled in chunks; draws not assigned to a chunk carry over to later chunks.
    """
    scores = scores.sort_by("score")
    counts = np.column_stack([scores["n_positive"], scores["n_negative"]])
    rng, rows_left = _create_rng(scores), counts.sum()
    draws_left = allocation["draws"][0].values.to_numpy()
    n_positive = n_negative = wins = 0
    for chunk in np.split(counts, range(SCORES_PER_STEP, len(counts), SCORES_PER_STEP)):
        sizes = np.append(rows_left - chunk.sum(), chunk)
        weights = np.zeros((1 + len(draws_left), len(sizes)), np.int64)
        weights[0] = sizes
        weights[1:, sizes > 0] = rng.multinomial(
            draws_left, sizes[sizes > 0] / rows_left
        )
        rows_left = weights[0, 0]
        draws_left = weights[1:, 0]
        positives = weights[:, 1::2]
        negatives = weights[:, 2::2]
        wins += (
            _count_wins(positives, negatives)
            + positives.sum(axis=1, dtype=float) * n_negative
        )
        n_positive += positives.sum(axis=1)
        n_negative += negatives.sum(axis=1)
    result = scores.select([*groups, "bucket"]).slice(0, 1)
    for name, values in {
        "n_positive": n_positive,
        "n_negative": n_negative,
        "wins": wins,
    }.items():
        result = result.append_column(name, pa.array([values]))
    return result
