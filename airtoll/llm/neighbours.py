"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

Spark sorts all vectors along each of several Hilbert curves using range partitioning. A query is
compared with the window of vectors around its position on each curve. The top candidates from all
windows are then merged and ranked by exact cosine similarity.

The window size is calibrated from the data. A brute-force search over all rows finds the true
neighbours of a few probe vectors, and the window is set just wide enough to reach the target
recall. It stays narrow for clustered embeddings. For unstructured vectors it grows to a fixed
fraction of the table, making the search as expensive as brute force.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    mode,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airtoll.llm.arrays import (
    to_binary_array,
    to_list_array,
    unpack_list_array,
    run_offsets,
    concat_ranges,
)
from airtoll.llm.hilbert import Curves
from airtoll.llm.labelled import hash_sample
from airtoll.llm.tasks import (
    split_batches,
    map_batches,
    map_groups,
    with_computed_columns,
)
from airtoll.operators.joins import lookup_join
from airtoll.operators.ordered import running_totals
from airtoll.storage.folders import materialize

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

# Queries sort first on equal keys, so their windows cover the identical vectors with smallest ids.
_QUERY, _PROBE, _CANDIDATE = range(3)
_SCORES_PER_STEP = 1 << 18
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the nearest neighbour search.

    Curves are fitted on a hash sample of ``sample_rows`` vectors, and ``n_probes`` of them
    calibrate the window. A task compares at most about ``segment_rows`` queries with as many
    candidates at a time.
    """

    k: int = 5
    recall: float = 0.98
    n_curves: int = 8
    sample_rows: int = 4096
    n_probes: int = 256
    segment_rows: int = 4096
    exclude_own_id: bool = True
    seed: int = 0


class Neighbours(NamedTuple):
    """Search results in ``RESULT_SCHEMA``, the window radius, and probe recall at that radius."""

    rows: DataFrame
    window: int
    probe_recall: float


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_vectors = vectors.filter(isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_vectors.select(col("vec_id").cast("long"), "embedding")


def _to_matrix(list_array) -> np.ndarray:
    return unpack_list_array(list_array)[0].reshape(len(list_array), -1)


def _to_unit_vectors(embeddings) -> np.ndarray:
    vectors = _to_matrix(embeddings).astype(np.float64)
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _top_k_pairs(
    queries, candidates, settings: SearchSettings, window: int | None = None
):
    """Yield (query index, candidate index, cosine) for the top ``k`` in each query's window."""
    query_vectors = _to_unit_vectors(queries["embedding"])
    query_ids = queries["vec_id"].to_numpy()
    vectors = _to_unit_vectors(candidates["embedding"])
    ids = candidates["vec_id"].to_numpy()
    chunk_size = max(1, _SCORES_PER_STEP // len(ids))
    for chunk in np.split(
        np.arange(len(query_ids)), range(chunk_size, len(query_ids), chunk_size)
    ):
        approx_scores = query_vectors[chunk] @ vectors.T
        if settings.exclude_own_id:
            approx_scores[query_ids[chunk, None] == ids] = -np.inf
        if window is not None:
            gaps = (
                queries["position"].to_numpy()[chunk, None]
                - candidates["position"].to_numpy()
            )
            approx_scores[np.abs(gaps) > window] = -np.inf
        kth = -min(settings.k, len(ids))
        cutoff = (
            np.maximum(np.partition(approx_scores, kth, axis=1)[:, [kth]], -2)
            - _ROUNDING_TOLERANCE
        )
        query_idx, candidate_idx = np.nonzero(approx_scores >= cutoff)

        # Matrix product rounding varies by position. Rescore each pair so equal vectors tie exactly.
        offsets = run_offsets(query_idx)
        scores = np.empty(len(query_idx))
        for start, end in zip(offsets, offsets[1:]):
            products = (
                vectors[candidate_idx[start:end]]
                * query_vectors[chunk[query_idx[start]]]
            )
            scores[start:end] = products.sum(axis=1)
        order = np.lexsort((ids[candidate_idx], -scores, query_idx))
        top_k = order[
            concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), settings.k))
        ]
        yield chunk[query_idx[top_k]], candidate_idx[top_k], scores[top_k]


def _keep_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return scored.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _add_curve_positions(points: DataFrame, curves: Curves) -> DataFrame:
    """Add ``positions``, the number of candidates that precede the point on each curve."""

    def compute_keys(embeddings):
        keys = curves.keys(_to_unit_vectors(embeddings))
        n_points, n_curves, n_bytes = keys.shape
        flat_keys = to_binary_array(
            keys.ravel(), np.arange(n_points * n_curves + 1) * n_bytes
        )
        return [to_list_array(flat_keys, np.arange(n_points + 1) * n_curves)]

    id_cols = ["role", "vec_id"]
    keyed = with_computed_columns(
        points, "embedding", compute_keys, "keys array<binary>", id_cols
    ).select(
        *id_cols,
        posexplode("keys").alias("curve", "key"),
        (col("role") == _CANDIDATE).cast("int").alias("n"),
    )
    curve_position = struct("curve", (col("n_running") - col("n")).alias("position"))
    positions = (
        running_totals(keyed, ["curve"], ["key", *id_cols], ["n"])
        .groupBy(id_cols)
        .agg(sort_array(collect_list(curve_position))["position"].alias("positions"))
    )
    return materialize(points.join(positions, id_cols))


def _measure_probe_windows(
    indexed_points: DataFrame, settings: SearchSettings
) -> np.ndarray:
    """Return the smallest window that covers each true neighbour of a probe on some curve."""
    probe_rows = indexed_points.filter(col("role") == _PROBE).toArrow()
    broadcast_probes = indexed_points.sparkSession.sparkContext.broadcast(probe_rows)

    def score_batches(batches):
        probes = broadcast_probes.value
        for batch in split_batches(batches, "embedding"):
            for probe_idx, candidate_idx, scores in _top_k_pairs(
                probes, batch, settings
            ):
                gaps = (
                    _to_matrix(probes["positions"])[probe_idx]
                    - _to_matrix(batch["positions"])[candidate_idx]
                )
                ids = probes["vec_id"].to_numpy()[probe_idx], batch["vec_id"].take(
                    candidate_idx
                )
                yield [*ids, scores, np.abs(gaps).min(axis=1)]

    candidates = indexed_points.filter(col("role") == _CANDIDATE)
    scored = map_batches(
        candidates, score_batches, "query_id long, vec_id long, score double, gap long"
    )
    return _keep_top_k(scored, settings.k).select("gap").toArrow()["gap"].to_numpy()


def _search_windows(
    indexed_points: DataFrame, window: int, settings: SearchSettings
) -> DataFrame:
    is_query = col("role") == _QUERY
    position = col("position")
    radius = when(is_query, window).otherwise(0)
    bounds = greatest(position - radius, lit(0)), position + radius
    segments = sequence(*[floor(bound / settings.segment_rows) for bound in bounds])
    segmented = (
        indexed_points.filter(col("role") != _PROBE)
        .select(
            "role",
            "vec_id",
            "embedding",
            posexplode("positions").alias("curve", "position"),
        )
        .withColumn("segment", explode(segments))
    )
    # Salt the queries in skewed segments, and replicate the candidates to every salt value.
    skewed_segments = materialize(
        segmented.filter(is_query)
        .groupBy("curve", "segment")
        .agg(ceil(count("*") / settings.segment_rows).alias("n_slices"))
        .filter(col("n_slices") > 1)
    )
    n_salts = coalesce("n_slices", lit(1))
    query_salt = array(pmod(xxhash64("vec_id"), n_salts))
    salt = explode(when(is_query, query_salt).otherwise(sequence(lit(0), n_salts - 1)))
    salted = lookup_join(
        segmented, skewed_segments, ["curve", "segment"], ["vec_id"]
    ).withColumn("slice", salt)

    def score_segment(segment: pa.RecordBatch):
        query_mask = segment["role"].to_numpy() == _QUERY
        if query_mask.all() or not query_mask.any():
            return [[], [], []]
        queries = segment.filter(query_mask)
        candidates = segment.filter(~query_mask)
        top_pairs = _top_k_pairs(queries, candidates, settings, window)
        query_idx, candidate_idx, scores = map(np.concatenate, zip(*top_pairs))
        return [
            queries["vec_id"].take(query_idx),
            candidates["vec_id"].take(candidate_idx),
            scores,
        ]

    schema = "query_id long, vec_id long, score double"
    scored = map_groups(salted, ["curve", "segment", "slice"], score_segment, schema)
    merged = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return _keep_top_k(merged, settings.k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> Neighbours:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. Ranks start at 1, ties go to the smaller
    id, and the score is the cosine similarity in double precision. If there are at most ``k``
    vectors, all are returned for each query.

    Rows are excluded if the id is null, or if the vector is null, all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Rows with the same id are
    deduplicated by keeping the lexicographically smallest vector. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    candidates = _filter_valid_vectors(vectors).withColumn("role", lit(_CANDIDATE))
    dimensions = candidates.agg(mode(size("embedding"), deterministic=True)).first()[0]
    if dimensions is None:
        return Neighbours(
            vectors.sparkSession.createDataFrame([], RESULT_SCHEMA), 0, 1.0
        )
    points = materialize(
        candidates.unionByName(
            _filter_valid_vectors(queries).withColumn("role", lit(_QUERY))
        )
        .filter(size("embedding") == dimensions)
        .groupBy("role", "vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    hash_col = xxhash64("vec_id", lit(settings.seed))
    sample_df = hash_sample(
        points.filter(col("role") == _CANDIDATE), settings.sample_rows, hash_col
    )
    sample = sample_df.withColumn("role", lit(_PROBE)).toArrow()
    curves = Curves.fit(
        _to_unit_vectors(sample["embedding"]), settings.n_curves, settings.seed
    )
    probes = vectors.sparkSession.createDataFrame(sample.slice(0, settings.n_probes))
    indexed_points = _add_curve_positions(points.unionByName(probes), curves)

    gaps = _measure_probe_windows(indexed_points, settings)
    gaps = gaps if len(gaps) else np.zeros(1)
    window = max(
        settings.k + 1, int(np.quantile(gaps, settings.recall, method="higher"))
    )
    return Neighbours(
        _search_windows(indexed_points, window, settings),
        window,
        float(np.mean(gaps <= window)),
    )
