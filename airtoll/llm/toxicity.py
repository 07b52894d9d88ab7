"""Score toxicity with a k-nearest-neighbours classifier using exact TF-IDF cosine similarity.

Toxicity depends on a few words, so neighbours over the full vocabulary would only match on topic.
The features are therefore the terms associated with the toxic label, plus two boosted totals: the
count of all those terms and the word count. The totals bring texts with similar toxic term density
together, and match texts that have no such terms to examples that also have none.

Neighbours cast distance-weighted votes. Platt scaling, fitted on the training examples'
leave-one-out votes, calibrates the result to a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    when,
    zeroifnull,
)

from airtoll.llm.arrays import (
    EncodedParts,
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    concat_ranges,
    split_words,
)
from airtoll.llm.block_max import BlockMaxIndex, SparseRows
from airtoll.llm.incidence import ngram_sets
from airtoll.llm.labelled import hash_sample, get_consistent_labels
from airtoll.llm.tasks import (
    split_batches,
    map_batches,
    filter_by_text,
    with_computed_columns,
)
from airtoll.storage.folders import materialize

SCORE_SCHEMA = (
    "score double, predicted int, terms array<string>, "
    "neighbours array<struct<doc_id:long, similarity:double, toxic_share:double>>"
)
THRESHOLD = 0.5

_STEM_CHARS = 5
_MIN_REPEATS = 3
_SKETCH_GRAMS = 16
_MIN_DISTANCE = 0.02
_SHOWN_NEIGHBOURS = 3

# The first two features are the vocabulary term total and the word count; per-term features follow.
_N_TOTALS = 2
_TOTALS_BOOST = 3


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for a model trained on a hash sample of up to ``max_examples`` labelled documents.

    The vocabulary has at most ``max_terms`` terms. A term's association with toxic texts needs a
    likelihood-ratio statistic of at least ``min_evidence``; about one term in 250,000 reaches 20
    by chance. Far fewer terms occur three times in one text, so that test uses the lower
    ``min_repeat_evidence``. A term must also be ``min_lift`` times as common in toxic texts as in
    non-toxic ones: with a large sample, even ordinary words from a language with a slightly higher
    toxicity rate would pass the significance test alone.

    A term that is significant only among examples with no other selected term must occur in at
    least ``min_holders`` toxic examples in that subset, and in more toxic than non-toxic ones.
    """

    k: int = 15
    max_examples: int = 20_000
    max_terms: int = 1000
    min_evidence: float = 20.0
    min_repeat_evidence: float = 12.0
    min_lift: float = 10.0
    min_holders: int = 3


def _extract_words_and_terms(texts: pa.Array) -> tuple[EncodedParts, list[pa.Array]]:
    """Return the words and each distinct word's terms: its lowercase form and, if long, its stem."""
    words = split_words(pc.replace_substring_regex(texts, r"[^\pL\pN\pM\s]+", " "))
    lowercased = pc.utf8_lower(words.distinct)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(lowercased, 0, _STEM_CHARS), "*", ""
    )
    return words, [
        lowercased,
        pc.if_else(pc.greater(pc.utf8_length(lowercased), _STEM_CHARS), stems, None),
    ]


def _count_terms(words: EncodedParts, codes: np.ndarray, n_terms: int) -> SparseRows:
    """Count term frequencies per text. ``codes`` has one row per term type; -1 means no term."""
    flat_indices = []
    for term_codes in codes:
        positions = np.flatnonzero((term_codes >= 0)[words.codes])
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        flat_indices.append(text_indices * n_terms + term_codes[words.codes[positions]])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    offsets = np.searchsorted(flat_indices, np.arange(len(words.offsets)) * n_terms)
    return SparseRows(flat_indices % max(n_terms, 1), counts, offsets)


def term_counts(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Return each text's two totals followed by its vocabulary term counts. No row is empty."""
    words, terms = _extract_words_and_terms(texts)
    codes = np.array(
        [pc.index_in(variants, vocabulary).fill_null(-1) for variants in terms], int
    )
    terms, counts, offsets = _count_terms(words, codes, len(vocabulary))
    n_matches = row_sums(counts, offsets)
    # With no vocabulary matches, the word count does not affect the normalized vector.
    totals = np.column_stack(
        [n_matches, np.where(n_matches, np.diff(words.offsets), 1)]
    )
    text_indices, total_indices = np.nonzero(totals)
    return SparseRows(
        np.insert(terms + _N_TOTALS, offsets[text_indices], total_indices),
        np.insert(counts, offsets[text_indices], totals[text_indices, total_indices]),
        offsets + lengths_to_offsets(np.count_nonzero(totals, axis=1)),
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to smoothed labels and return its intercept and slope."""
    n_toxic = labels.sum()
    targets = np.where(
        labels, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    inputs = np.column_stack([np.ones(len(votes)), votes])
    coefs, ridge = np.zeros(2), 1e-3
    for _ in range(50):
        probs = _logistic(inputs @ coefs)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + ridge * np.eye(2)
        coefs -= np.linalg.solve(hessian, inputs.T @ (probs - targets) + ridge * coefs)
    return coefs


class ExampleVotes:
    """A k-NN index of training examples. Identical vectors are merged to avoid tie-breaking."""

    def __init__(
        self, vocabulary: pa.Array, idf: np.ndarray, examples: pa.Table, k: int
    ):
        self.vocabulary = vocabulary
        self.idf = idf
        self.k = k
        terms, offsets = unpack_list_array(examples["terms"])
        vectors, entry_ids = self.vectors(
            SparseRows(terms, unpack_list_array(examples["counts"])[0], offsets)
        )
        labels = examples["label"].to_numpy()
        self.index = BlockMaxIndex(vectors, len(idf))
        # Append an empty sentinel entry for index -1, which search returns for a missing neighbour.
        self.sizes = np.bincount(entry_ids, minlength=vectors.n_rows + 1)
        self.n_toxic = np.bincount(entry_ids, labels, vectors.n_rows + 1)
        self.doc_ids = examples["doc_id"].to_numpy()[
            np.unique(entry_ids, return_index=True)[1]
        ]

        neighbour_ids, similarity = (
            result[entry_ids] for result in self.index.search(vectors, k + 1)
        )
        is_self = neighbour_ids == entry_ids[:, None]
        loo_counts = (
            self.sizes[neighbour_ids] - is_self,
            self.n_toxic[neighbour_ids] - is_self * labels[:, None],
        )
        self.curve = (
            _fit_platt_scaling(self._vote(similarity, *loo_counts), labels)
            if len(labels)
            else None
        )

    def vectors(self, counts: SparseRows) -> tuple[SparseRows, np.ndarray]:
        """Return the distinct L2-normalized TF-IDF vectors and each text's index into them."""
        (terms, counts, offsets), codes = counts.distinct()
        boosts = np.where(terms < _N_TOTALS, _TOTALS_BOOST, 1)
        weights = (1 + np.log(counts)) * self.idf[terms] * boosts
        row_indices = offsets_to_row_indices(offsets)
        norms = np.sqrt(np.bincount(row_indices, weights**2))
        return SparseRows(terms, weights / norms[row_indices], offsets), codes

    def _vote(
        self, similarity: np.ndarray, sizes: np.ndarray, n_toxic: np.ndarray
    ) -> np.ndarray:
        """Return the weighted toxic fraction of the top ``k`` examples in the nearest entries."""
        n_votes = np.diff(
            np.minimum(np.cumsum(sizes, axis=1), self.k), axis=1, prepend=0
        )
        weights = n_votes * similarity / (1 - similarity + _MIN_DISTANCE)
        toxic_weight = (weights * n_toxic / np.maximum(sizes, 1)).sum(axis=1)
        return toxic_weight / np.maximum(weights.sum(axis=1), 1e-12)

    def judge(self, texts: pa.Array) -> list:
        """Score a batch of texts and return the ``SCORE_SCHEMA`` columns."""
        counts = term_counts(texts, self.vocabulary)
        vectors, codes = self.vectors(counts)
        neighbour_ids, similarity = (
            result[codes] for result in self.index.search(vectors, self.k)
        )
        votes = self._vote(
            similarity, self.sizes[neighbour_ids], self.n_toxic[neighbour_ids]
        )
        score = (
            votes
            if self.curve is None
            else _logistic(self.curve[0] + self.curve[1] * votes)
        )

        is_vocab_term = counts.terms >= _N_TOTALS
        terms = self.vocabulary.take(counts.terms[is_vocab_term] - _N_TOTALS)
        is_reported = (neighbour_ids >= 0) & (np.arange(self.k) < _SHOWN_NEIGHBOURS)
        entry_ids = neighbour_ids[is_reported]
        neighbours = pa.StructArray.from_arrays(
            [
                self.doc_ids[entry_ids],
                similarity[is_reported],
                self.n_toxic[entry_ids] / self.sizes[entry_ids],
            ],
            ["doc_id", "similarity", "toxic_share"],
        )
        return [
            score,
            (score >= THRESHOLD).astype(np.int32),
            to_list_array(terms, lengths_to_offsets(is_vocab_term)[counts.offsets]),
            to_list_array(neighbours, lengths_to_offsets(is_reported.sum(axis=1))),
        ]


def _log_likelihood(successes: Column, n: Column) -> Column:
    """Return the maximized Bernoulli log-likelihood of ``successes`` in ``n`` trials."""
    return sum(
        when(x > 0, x * log(x / n)).otherwise(0) for x in (successes, n - successes)
    )


def _drop_near_duplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Drop examples that share most of their bottom-k 3-gram hashes with lower-id examples.

    Otherwise, duplicates of one toxic text would make every rare word in it appear significant.
    """

    def compute_sketches(texts):
        hashes, offsets = ngram_sets(texts, 3)
        sizes = np.minimum(np.diff(offsets), _SKETCH_GRAMS)
        return [
            to_list_array(
                hashes[concat_ranges(offsets[:-1], sizes)], lengths_to_offsets(sizes)
            )
        ]

    seen_earlier = F.min("doc_id").over(Window.partitionBy("gram")) < col("doc_id")
    duplicates_df = (
        with_computed_columns(
            examples_df, "text", compute_sketches, "grams array<long>", ["doc_id"]
        )
        .select("doc_id", explode("grams").alias("gram"))
        .withColumn("known", seen_earlier.cast("int"))
        .groupBy("doc_id")
        .agg(avg("known").alias("known"))
        .filter(col("known") > 0.5)
    )
    return examples_df.join(broadcast(materialize(duplicates_df)), "doc_id", "anti")


def _find_significant_terms(
    examples_df: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Find terms that occur, or repeat, significantly more often in toxic examples.

    Returns each term's test statistic (``evidence``), document frequency (``n``) and document
    frequency among toxic examples (``toxic``).
    """

    def count_doc_freqs(batches):
        for batch in split_batches(batches, "text"):
            words, terms = _extract_words_and_terms(batch["text"])
            encoded = pa.concat_arrays(terms).dictionary_encode()
            codes = encoded.indices.fill_null(-1).to_numpy().reshape(len(terms), -1)
            term_freqs = _count_terms(words, codes, len(encoded.dictionary))
            labels = batch["label"].to_numpy()[
                offsets_to_row_indices(term_freqs.offsets)
            ]
            for min_count in (1, _MIN_REPEATS):
                meets_min_count = term_freqs.weights >= min_count
                term_ids, inverse, n_docs = np.unique(
                    term_freqs.terms[meets_min_count],
                    return_inverse=True,
                    return_counts=True,
                )
                n_toxic = np.bincount(inverse, labels[meets_min_count])
                yield [
                    encoded.dictionary.take(term_ids),
                    np.full(len(term_ids), min_count),
                    n_docs,
                    n_toxic,
                ]

    totals = examples_df.agg(count("*"), zeroifnull(F.sum("label"))).first()
    total_docs, total_toxic, n_docs, n_toxic = (
        *map(lit, totals),
        F.sum("n"),
        F.sum("toxic"),
    )
    g_statistic = 2 * (
        _log_likelihood(n_toxic, n_docs)
        + _log_likelihood(total_toxic - n_toxic, total_docs - n_docs)
        - _log_likelihood(total_toxic, total_docs)
    )
    exceeds_min_lift = (
        n_toxic * (total_docs - total_toxic)
        > settings.min_lift * (n_docs - n_toxic) * total_toxic
    )
    is_repeat = col("times") == _MIN_REPEATS
    threshold = when(is_repeat, settings.min_repeat_evidence).otherwise(
        settings.min_evidence
    )
    return (
        map_batches(
            examples_df, count_doc_freqs, "term string, times int, n long, toxic long"
        )
        .groupBy("term", "times")
        .agg(
            when(exceeds_min_lift, g_statistic).alias("evidence"),
            n_docs.alias("n"),
            n_toxic.alias("toxic"),
        )
        .filter(col("evidence") >= threshold)
    )


def _top_terms(terms_df: DataFrame, max_terms: int) -> pa.Array:
    scores_df = terms_df.groupBy("term").agg(F.max("evidence").alias("evidence"))
    top_df = scores_df.orderBy(desc("evidence"), "term").limit(max_terms)
    return pa.array([row.term for row in top_df.collect()], pa.string())


def _select_vocabulary(examples_df: DataFrame, settings: ToxicitySettings) -> pa.Array:
    """Select significant terms from all examples, then from examples with no first-pass term.

    Toxic texts in a common language mask the signal from the few in a rare language. Once they
    are excluded, a handful of examples is enough to make a term significant.
    """
    common_terms = _top_terms(
        _find_significant_terms(examples_df, settings), settings.max_terms
    )

    def has_no_common_terms(texts):
        return np.diff(term_counts(texts, common_terms).offsets) < _N_TOTALS

    unmatched_df = materialize(filter_by_text(examples_df, has_no_common_terms))
    is_reliable = (col("toxic") >= settings.min_holders) & (2 * col("toxic") > col("n"))
    rare_terms_df = _find_significant_terms(unmatched_df, settings).filter(is_reliable)
    return pa.concat_arrays(
        [
            common_terms,
            _top_terms(rare_terms_df, settings.max_terms - len(common_terms)),
        ]
    )


def _compute_idf(docs_df: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all documents."""

    def count_doc_freqs(batches):
        for batch in split_batches(batches, "text"):
            yield np.unique(
                term_counts(batch["text"], vocabulary).terms, return_counts=True
            )

    doc_freqs = np.zeros(_N_TOTALS + len(vocabulary))
    counts_df = map_batches(
        docs_df.select("text"), count_doc_freqs, "term long, n long"
    )
    for term_id, n_docs in counts_df.groupBy("term").sum("n").collect():
        doc_freqs[term_id] = n_docs
    return 1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))


@dataclass(frozen=True)
class ToxicityModel:
    """Scores documents without a shuffle. Each score depends only on the document's full text.

    A null or empty text scores the same as any text with no vocabulary terms. Duplicate rows and
    rows with null ids are scored normally. Empty input gives an empty result.
    """

    examples: Broadcast

    def score(
        self, docs_df: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return ``keep_cols`` plus the ``SCORE_SCHEMA`` columns, which replace any of the same name.

        Each score is explained by the matched vocabulary ``terms`` and the nearest ``neighbours``.
        Examples with identical vectors are reported once, with their lowest id and toxic fraction.
        """
        return with_computed_columns(
            docs_df, "text", self._judge, SCORE_SCHEMA, keep_cols
        )

    def drop_toxic(self, docs_df: DataFrame) -> DataFrame:
        """Return the rows that score below ``THRESHOLD``, preserving all columns."""
        return filter_by_text(docs_df, lambda texts: self._judge(texts)[0] < THRESHOLD)

    def _judge(self, texts: pa.Array) -> list:
        return self.examples.value.judge(texts)


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on documents (``doc_id``, ``text``) and labels (``doc_id``, ``toxic``).

    Labels that are not 0 or 1, conflict with each other or have no matching document are ignored.
    Exact and near-duplicate examples are deduplicated to the lowest id; for rows that share an id,
    the text that sorts first is used. With no training examples, every text scores 0.
    """
    docs_df = docs_df.select(col("doc_id").cast("long"), "text")
    valid_labels_df = materialize(
        get_consistent_labels(labels_df, "toxic").join(
            docs_df.select("doc_id"), "doc_id", "semi"
        )
    )
    sampled_df = docs_df.join(
        broadcast(hash_sample(valid_labels_df, settings.max_examples)), "doc_id"
    )
    examples_df = _drop_near_duplicate_examples(
        materialize(
            sampled_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        )
    )
    vocabulary = _select_vocabulary(examples_df, settings)

    def vectorize(texts):
        terms, counts, offsets = term_counts(texts, vocabulary)
        return [to_list_array(terms, offsets), to_list_array(counts, offsets)]

    schema = "terms array<int>, counts array<int>"
    counts_table = with_computed_columns(
        examples_df, "text", vectorize, schema, ["doc_id", "label"]
    ).toArrow()
    idf = _compute_idf(docs_df, vocabulary)
    classifier = ExampleVotes(
        vocabulary, idf, counts_table.sort_by("doc_id"), settings.k
    )
    return ToxicityModel(docs_df.sparkSession.sparkContext.broadcast(classifier))
