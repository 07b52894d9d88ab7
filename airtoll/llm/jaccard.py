"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

Pairwise overlaps are the product of the incidence matrix with its transpose. Rows are partitioned
into blocks of bounded size, and each task multiplies one tile (a pair of blocks).

Prefix filtering prunes nearly all tiles. A link (a matching pair) needs an overlap of at least
``threshold * size``, so with columns ordered by ascending frequency, two linked rows must share a
column in their prefixes: the columns whose suffix weight is at least that overlap. A row is
compared only with blocks that contain one of its prefix columns.

Exact duplicates are collapsed into one row. So are sets with the same pattern: equal-sized sets
that differ only in n-grams found in no other set, such as a template filled with unique values.
Because every link is counted, the number of tiles for a near-duplicate cluster is quadratic in its
row count, but the tiles are distributed across tasks and individual pairs are never shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from airtoll.llm.arrays import (
    split_by_weight,
    unpack_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from airtoll.llm.components import connected_components
from airtoll.llm.incidence import HOT_ROWS, build_incidence_matrix
from airtoll.llm.tasks import map_groups, named
from airtoll.operators.joins import lookup_join
from airtoll.storage.folders import materialize

_ENTRIES_PER_ROW = 1024
_PANEL_COLUMNS = 1024
_PRODUCTS_PER_STEP = 1 << 20

# A column that fills this fraction of a tile is cheaper to multiply as part of a dense panel.
_DENSITY_THRESHOLD = 1 / 64


@dataclass(frozen=True)
class JoinSettings:
    """N-gram size and minimum similarity. The other two settings affect performance only."""

    n: int = 5
    threshold: float = 0.8
    block_rows: int = 1024
    hot_rows: int = HOT_ROWS

    def __post_init__(self):
        if self.n < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "n must be positive, and the threshold above 0 and at most 1"
            )

    def reaches(self, part, total):
        """Check whether ``part / total`` is at least the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return part * ratio.denominator >= total * ratio.numerator


class _Links(NamedTuple):
    """Linked pairs, as row indices within a tile."""

    left: np.ndarray
    right: np.ndarray
    similarity: np.ndarray


def _compute_overlaps(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    """Multiply two blocks of sparse rows to get the total weight of each pair's shared columns."""
    left_keys, left_offsets = unpack_list_array(left["columns"])
    right_keys, right_offsets = unpack_list_array(right["columns"])
    keys, codes = np.unique(
        np.concatenate([left_keys, right_keys]), return_inverse=True
    )
    left_column, right_column = np.split(codes, [len(left_keys)])
    left_row = offsets_to_row_indices(left_offsets)
    right_row = offsets_to_row_indices(right_offsets)
    weights, _ = unpack_list_array(left["weights"])
    n_left, n_right = (
        np.bincount(c, minlength=len(keys)) for c in (left_column, right_column)
    )
    overlaps = np.zeros((len(left), len(right)))

    is_dense = n_left * n_right > _DENSITY_THRESHOLD * overlaps.size
    panel, slot = np.divmod(
        np.where(is_dense, np.cumsum(is_dense) - 1, -1), _PANEL_COLUMNS
    )
    for panel_id, width in enumerate(np.bincount(panel[is_dense])):
        left_panel = np.zeros((len(left), width))
        right_panel = np.zeros((width, len(right)))
        in_panel = panel[left_column] == panel_id
        left_panel[left_row[in_panel], slot[left_column[in_panel]]] = weights[in_panel]
        in_panel = panel[right_column] == panel_id
        right_panel[slot[right_column[in_panel]], right_row[in_panel]] = 1
        overlaps += left_panel @ right_panel

    postings = right_row[np.argsort(right_column)]
    posting_offsets = lengths_to_offsets(n_right)
    sparse_entries = np.flatnonzero((~is_dense & (n_right > 0))[left_column])
    for start, end in split_by_weight(
        n_right[left_column[sparse_entries]], _PRODUCTS_PER_STEP
    ):
        chunk = sparse_entries[start:end]
        counts = n_right[left_column[chunk]]
        matching_rows = postings[
            concat_ranges(posting_offsets[left_column[chunk]], counts)
        ]
        flat_idx = np.repeat(left_row[chunk] * len(right), counts) + matching_rows
        sums = np.bincount(flat_idx, np.repeat(weights[chunk], counts), overlaps.size)
        overlaps += sums.reshape(overlaps.shape)
    return overlaps.astype(np.int64)


def _find_tile_links(tile: pa.RecordBatch, settings: JoinSettings) -> _Links:
    block = tile["block"].to_numpy()
    sizes = tile["size"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    overlaps = _compute_overlaps(tile.take(left), tile.take(right))
    if low == high:
        overlaps = np.triu(overlaps, 1)
    candidates = np.nonzero(
        settings.reaches(overlaps, np.maximum.outer(sizes[left], sizes[right]))
    )
    left = left[candidates[0]]
    right = right[candidates[1]]
    overlap = overlaps[candidates]
    union = sizes[left] + sizes[right] - overlap
    is_linked = settings.reaches(overlap, union)
    return _Links(
        left[is_linked], right[is_linked], overlap[is_linked] / union[is_linked]
    )


def _find_tile_components(tile: pa.RecordBatch, links: _Links) -> list[np.ndarray]:
    """Return each linked row, its tile-local component's minimum row, and its linked doc count."""
    left, right, _ = links
    rows = tile["row"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.bincount(left, copies[right], len(rows))
    n_links += np.bincount(right, copies[left], len(rows))
    root = np.arange(len(rows))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        needs_merge = root[left] != root[right]
        left = root[left[needs_merge]]
        right = root[right[needs_merge]]
    is_linked = n_links > 0
    return [rows[is_linked], rows[root[is_linked]], n_links[is_linked].astype(np.int64)]


def _find_candidate_rows(
    entries: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the rows with enough shared n-grams to possibly meet the threshold.

    Rows with the same size and shared columns get the same ``pattern`` hash.
    """
    frequency_window = Window.partitionBy("row").orderBy(desc("n_rows"), "column")
    suffix_weight = F.sum("weight").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    in_prefix = col("in_prefix")
    return (
        entries.join(sets.drop("set_key"), "row")
        .withColumn("in_prefix", settings.reaches(suffix_weight, col("size")))
        .groupBy("row", "size", "copies", "first_id")
        .agg(
            sort_array(collect_list(struct("column", "weight"))).alias("cells"),
            sort_array(collect_list(when(in_prefix, col("column")))).alias("prefix"),
            # Near-duplicates almost always share this blocking key, so they span few blocks.
            F.min(when(in_prefix, col("first_row"))).alias("anchor"),
        )
        .filter(isnotnull("anchor"))
        .withColumns({"columns": col("cells.column"), "weights": col("cells.weight")})
        .withColumn("pattern", xxhash64("size", "columns"))
        .drop("cells")
    )


def _assign_blocks(rows: DataFrame, settings: JoinSettings) -> DataFrame:
    """Add a ``block`` id per anchor, salting anchors that have too many rows or entries."""
    load = F.sum(1 + size("columns") / _ENTRIES_PER_ROW)
    salt_counts = rows.groupBy("anchor").agg(
        ceil(load / settings.block_rows).alias("n_slices")
    )
    skewed_anchors = materialize(salt_counts.filter(col("n_slices") > 1))
    salt = pmod(xxhash64("row"), coalesce("n_slices", lit(1)))
    joined = lookup_join(rows, skewed_anchors, ["anchor"], ["row"])
    return joined.withColumn("block", xxhash64("anchor", salt))


def _tiles(rows: DataFrame) -> DataFrame:
    """Replicate each row to every tile (``low``, ``high``) in which it could have a link."""
    prefixes = rows.select("row", "block", explode("prefix").alias("column"))
    blocks_by_column = prefixes.groupBy("column").agg(
        collect_set("block").alias("blocks")
    )
    cross_block_columns = materialize(blocks_by_column.filter(size("blocks") > 1))
    candidate_blocks = (
        lookup_join(prefixes, cross_block_columns, ["column"], ["row"], "inner")
        .groupBy("row")
        .agg(array_distinct(flatten(collect_set("blocks"))).alias("blocks"))
    )
    return (
        rows.drop("prefix", "anchor", "n_slices")
        .join(candidate_blocks, "row", "left")
        .withColumn("other", explode(coalesce("blocks", array("block"))))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("blocks", "other")
    )


class JaccardJoin:
    """Jaccard similarity self-join over a DataFrame with ``doc_id`` and ``text`` columns.

    Text is split on ASCII whitespace, with A-Z lowercased. A text of fewer than ``n`` words is a
    single n-gram; a null or blank text has none and matches nothing. Texts are not truncated, and
    the threshold is inclusive. Each row is a separate document, even if its id is null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """

    def __init__(self, docs: DataFrame, settings: JoinSettings = JoinSettings()):
        self._settings = settings
        self._members, entries = build_incidence_matrix(
            docs, settings.n, settings.hot_rows
        )
        self._sets = materialize(
            self._members.filter(col("n_shingles") > 0)
            .groupBy("set_key")
            .agg(
                F.min("row").alias("row"),
                F.max("n_shingles").alias("size"),
                count("*").alias("copies"),
                F.min("doc_id").alias("first_id"),
            )
        )
        self._rows = materialize(_find_candidate_rows(entries, self._sets, settings))

    def _multiply(
        self,
        rows: DataFrame,
        report: Callable[[pa.RecordBatch, _Links], Sequence],
        schema: str,
    ) -> DataFrame:
        settings = self._settings

        def process_tile(tile: pa.RecordBatch):
            tile = tile.sort_by("row")
            return report(tile, _find_tile_links(tile, settings))

        return map_groups(
            _tiles(_assign_blocks(rows, settings)),
            ["low", "high"],
            process_tile,
            schema,
        )

    def _per_document(self, per_set: DataFrame) -> DataFrame:
        return lookup_join(self._members.drop("row"), per_set, ["set_key"], ["doc_id"])

    def representatives(self) -> DataFrame:
        """Map each ``doc_id`` to ``representative_id``, the smallest id with the same n-grams."""
        joined = self._per_document(self._sets.select("set_key", "first_id"))
        return joined.select(
            "doc_id", coalesce("first_id", "doc_id").alias("representative_id")
        )

    def pairs(self) -> DataFrame:
        """Return each linked pair of representatives once, as ``left_id, right_id, similarity``."""

        def emit_pairs(tile, links):
            ids = tile["first_id"]
            return [ids.take(links.left), ids.take(links.right), links.similarity]

        matches = self._multiply(
            self._rows, emit_pairs, "one long, other long, similarity double"
        )
        ids = least("one", "other").alias("left_id"), greatest("one", "other").alias(
            "right_id"
        )
        return matches.select(*ids, "similarity")

    def _linked_patterns(self) -> DataFrame:
        """Return the component ``root`` and document counts for each pattern that has a link.

        ``others`` counts linked documents in other patterns. ``twins`` counts the pattern's own
        documents if distinct sets with that pattern meet the threshold, and is null otherwise.
        """
        patterns = materialize(
            self._rows.groupBy(
                "pattern", "size", "anchor", "prefix", "columns", "weights"
            ).agg(F.min("row").alias("row"), F.sum("copies").alias("copies"))
        )
        tile_roots = materialize(
            self._multiply(
                patterns, _find_tile_components, "row long, root long, n_links long"
            )
        )
        roots = connected_components(tile_roots.select("row", "root")).toDF(
            "row", "root"
        )
        overlap = aggregate("weights", lit(0).cast("long"), lambda acc, x: acc + x)
        n_pattern_docs = when(
            self._settings.reaches(overlap, 2 * col("size") - overlap), col("copies")
        )
        return materialize(
            patterns.select("pattern", "row", n_pattern_docs.alias("twins"))
            .join(
                tile_roots.groupBy("row").agg(F.sum("n_links").alias("others")),
                "row",
                "left",
            )
            .dropna("all", subset=["twins", "others"])
            .join(roots, "row", "left")
            .select("pattern", "twins", "others", coalesce("root", "row").alias("root"))
        )

    def groups(self) -> DataFrame:
        """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``n_links``.

        ``component_id`` is the smallest id in the connected component, or null if all its ids are
        null. ``n_links`` counts the other documents that meet the threshold, including duplicates.
        """
        rows = self._rows.select("row", "pattern")
        near_duplicates = lookup_join(
            rows, self._linked_patterns(), ["pattern"], ["row"], "inner"
        )
        linked = materialize(
            self._sets.join(near_duplicates, "row", "left")
            .withColumn(
                "n_links", coalesce("twins", "copies") - 1 + zeroifnull("others")
            )
            .filter(col("n_links") > 0)
            .select(
                "set_key", "first_id", "n_links", coalesce("root", "row").alias("root")
            )
        )
        component_ids = materialize(
            linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        per_set = lookup_join(linked, component_ids, ["root"], ["set_key"]).drop(
            "root", "first_id"
        )
        return self._per_document(per_set).select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
            zeroifnull("n_links").alias("n_links"),
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns.

    Null and blank texts are always kept. Filtering is by id, so rows with a null id are kept, and
    rows that share an id are all kept if that id is the smallest in any of their components.
    """
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("leads")
    canonical_flags = (
        JaccardJoin(docs, settings).groups().groupBy("doc_id").agg(is_canonical)
    )
    duplicate_ids = materialize(canonical_flags.filter(~col("leads")).drop("leads"))
    nested = docs.select("doc_id", struct(*map(named, docs.columns)).alias("document"))
    return lookup_join(
        nested, duplicate_ids, ["doc_id"], ["document.text"], "anti"
    ).select("document.*")
