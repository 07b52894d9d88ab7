"""Filter documents by quality with two fixed rules and an isolation forest over text statistics.

The forest is trained on good-quality documents. Its features are ratios, so length alone does not
make a text an outlier. The rejection threshold is the anomaly score that minimises the loss over
all labelled documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from airtoll.llm.arrays import (
    EncodedParts,
    unpack_binary_array,
    dictionary_encode_parts,
    offsets_to_row_indices,
    row_sums,
    concat_ranges,
    split_words,
)
from airtoll.llm.isolation import IsolationForest
from airtoll.llm.labelled import hash_sample, get_consistent_labels
from airtoll.llm.tasks import map_batches, filter_by_text, with_computed_columns
from airtoll.operators.joins import lookup_join
from airtoll.storage.folders import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)
STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)
VERDICT_SCHEMA = "base_failed boolean, kept boolean, anomaly_score double"

_ORDINARY_WORDS = 500
_SCORE_STEPS = 1000
_FEATURE_TOLERANCE = 0.05


@dataclass(frozen=True)
class QualitySettings:
    """Each tree is fitted on ``tree_rows`` of a hash sample of at most ``sample_rows`` documents.

    ``loss_of_good`` is the cost of rejecting a good document relative to keeping a poor one.
    The threshold falls back to ``default_threshold`` unless both classes have labels.
    """

    n_trees: int = 64
    tree_rows: int = 256
    sample_rows: int = 16_384
    loss_of_good: float = 2.0
    default_threshold: float = 0.75
    seed: int = 0


def _count_characters(words: EncodedParts) -> list[np.ndarray]:
    """Count the characters, symbols, capitals and ASCII non-letters in each text's words."""
    data, offsets = unpack_binary_array(words.distinct)
    masks = (
        data & 0xC0 != 0x80,
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS]),
        data - ord("A") < 26,
        (data < 0x80) & ((data | 0x20) - ord("a") >= 26),
    )
    return [
        row_sums(row_sums(mask, offsets)[words.codes], words.offsets) for mask in masks
    ]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    lines = dictionary_encode_parts(pc.split_pattern(texts, "\n"))
    trimmed_sizes = pc.binary_length(
        pc.ascii_trim_whitespace(lines.distinct)
    ).to_numpy()
    non_blank = trimmed_sizes[lines.codes] > 0
    row_indices = offsets_to_row_indices(lines.offsets)[non_blank]
    n_lines = np.bincount(row_indices, minlength=len(texts))
    distinct = np.unique(row_indices << 32 | lines.codes[non_blank])
    return n_lines, n_lines - np.bincount(distinct >> 32, minlength=len(texts))


def _count_repeated_words(words: EncodedParts) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    n_trigrams = np.maximum(np.diff(words.offsets) - 2, 0)
    starts = concat_ranges(words.offsets[:-1], n_trigrams)
    # Group trigrams by text, then by each word in turn, dropping singleton groups at every step.
    group = np.repeat(np.arange(len(n_trigrams)), n_trigrams)
    for shift in range(3):
        keys = group << 32 | words.codes[starts + shift]
        _, group, sizes = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = sizes[group] > 1
        starts = starts[is_repeated]
        group = group[is_repeated]
    covered = np.zeros(len(words.codes), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return row_sums(covered, words.offsets)


def _compute_text_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    word_chars, n_symbols, n_capitals, n_non_letters = _count_characters(words)
    n_lines, n_dup_lines = _count_lines(texts)
    base_statistics = [
        np.diff(words.offsets),
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
    ]
    return [*base_statistics, n_lines, n_capitals, n_non_letters]


def compute_rule_statistics(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``STATISTICS`` computed over each full text.

    The statistics replace any columns of the same name. Words are delimited by ASCII whitespace.
    All statistics are zero for a null or empty text.
    """
    return with_computed_columns(
        docs, "text", _compute_text_statistics, STATISTICS_SCHEMA, keep
    )


def _fails_base_rules(statistics):
    """Flag rows that fail a fixed rule. Accepts a DataFrame or a dict of arrays."""
    too_repetitive = (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * statistics["n_words"]
    )
    return (statistics["n_words"] < MIN_WORDS) | too_repetitive


def _statistics_to_arrays(table: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    return {name: table[name].to_numpy() for name in STATISTICS}


def _features(statistics: dict[str, np.ndarray]) -> np.ndarray:
    def ratio(numerator: str, denominator: str) -> np.ndarray:
        return statistics[numerator] / np.maximum(statistics[denominator], 1)

    # Discount repetition in longer texts, where more of it occurs by chance.
    discount = np.sqrt(np.maximum(statistics["n_words"] / _ORDINARY_WORDS, 1))
    return np.column_stack(
        [
            ratio("word_chars", "n_words"),
            ratio("n_symbols", "n_words"),
            ratio("n_repeat_words", "n_words") / discount,
            ratio("n_dup_lines", "n_lines") / discount,
            ratio("n_capitals", "word_chars"),
            ratio("n_non_letters", "word_chars"),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Keeps documents that pass the fixed rules and have an anomaly score below ``threshold``.

    Null and empty texts fail the rules, and a score equal to the threshold is rejected.
    Duplicate rows and null ids get no special handling, and empty input produces empty output.
    """

    forest: Broadcast
    threshold: float

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``VERDICT_SCHEMA`` to ``doc_id`` and ``STATISTICS`` from ``compute_rule_statistics``."""

        def classify_batches(batches):
            for batch in batches:
                yield [*batch.columns, *self._verdicts(_statistics_to_arrays(batch))]

        inputs = statistics.select(col("doc_id").cast("long"), *STATISTICS)
        return map_batches(
            inputs,
            classify_batches,
            f"doc_id long, {STATISTICS_SCHEMA}, {VERDICT_SCHEMA}",
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose ``text`` passes the quality filter, preserving all columns."""

        def passes_filter(texts):
            return self._verdicts(
                dict(zip(STATISTICS, _compute_text_statistics(texts)))
            )[1]

        return filter_by_text(docs, passes_filter)

    def _verdicts(self, statistics: dict[str, np.ndarray]) -> list[np.ndarray]:
        failed = _fails_base_rules(statistics)
        forest = self.forest.value
        scores = (
            forest.scores(_features(statistics)) if forest else np.zeros(len(failed))
        )
        return [failed, ~failed & (scores < self.threshold), scores]


def _find_best_threshold(
    labelled: DataFrame, forest: Broadcast, settings: QualitySettings
) -> float:
    """Return the threshold that minimises the loss, in steps of 0.001; use the median of ties."""

    def bin_scores(batches):
        for batch in batches:
            scores = forest.value.scores(_features(_statistics_to_arrays(batch)))
            yield [batch["label"], (scores * _SCORE_STEPS).astype(np.int32)]

    counts = np.zeros((2, _SCORE_STEPS + 2))
    scored = map_batches(labelled, bin_scores, "label int, step int")
    for label, step, n in scored.groupBy("label", "step").count().collect():
        counts[label, step + 1] = n
    if not counts.any(axis=1).all():
        return settings.default_threshold
    poor_accepted, good_accepted = np.cumsum(counts, axis=1)
    loss = poor_accepted + settings.loss_of_good * (good_accepted[-1] - good_accepted)
    best_steps = np.flatnonzero(loss == loss.min())
    return float(best_steps[len(best_steps) // 2] / _SCORE_STEPS)


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a model on ``compute_rule_statistics`` output and labels (``doc_id``, ``quality``).

    Only documents that pass the fixed rules are used. The forest is trained on those labelled good
    (1) or, if there are fewer than a quarter of ``tree_rows``, on all those not labelled poor (0).
    If there are still too few, only the fixed rules apply. Labels that are not 0 or 1, conflict
    with each other or have no matching document are ignored.
    """
    passing = statistics.filter(~_fails_base_rules(statistics)).select(
        "doc_id", *STATISTICS
    )
    valid_labels = materialize(get_consistent_labels(labels, "quality"))
    passing = materialize(lookup_join(passing, valid_labels, ["doc_id"], STATISTICS))
    broadcast = statistics.sparkSession.sparkContext.broadcast
    for training_filter in (col("label") == 1, ~col("label").eqNullSafe(0)):
        sample = hash_sample(
            passing.filter(training_filter), settings.sample_rows
        ).toArrow()
        if len(sample) >= max(2, settings.tree_rows // 4):
            features = _features(_statistics_to_arrays(sample))
            forest_params = (settings.n_trees, settings.tree_rows)
            forest = broadcast(
                IsolationForest.fit(
                    features, *forest_params, _FEATURE_TOLERANCE, settings.seed
                )
            )
            labelled = passing.filter(isnotnull("label"))
            return QualityModel(
                forest, _find_best_threshold(labelled, forest, settings)
            )
    return QualityModel(broadcast(None), settings.default_threshold)
