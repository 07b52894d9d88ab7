"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data folder containing
``labels``. All stages but the last preserve their input columns, including any extra ones.
Empty input produces empty output. Input texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from airtoll.llm import jaccard, line_dedup, packing, quality, queries, toxicity
from airtoll.storage.folders import run_folder, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.5 from their nearest labelled neighbours.

    Each row is scored on its text alone. Null and empty texts count as having no toxic words.
    """
    return toxicity.fit_toxicity(
        docs, queries.training_labels(spark, sf_dir)
    ).drop_toxic(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and anomalous documents.

    Each row is evaluated on its text alone. Null and empty texts count as too short.
    """
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    return quality.fit_quality(
        quality.compute_rule_statistics(docs), labels
    ).drop_rejected(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the last; update ``n_chars``.

    No rows are dropped, null texts become empty, and rows with the same ID count as one document.
    """
    line_index = line_dedup.build_line_index(docs)
    cleaned_df = line_dedup.remove_repeated_lines(docs, line_index, with_counts=False)
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn("n_chars", length("text").cast("long"))
    return cleaned_df


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Rows with no words or a null ID are kept. Rows with the same ID are kept or dropped together.
    """
    return jaccard.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 2048-token sequences; return one row per segment with ``token_ids``.

    All rows are packed, including duplicates. A null or empty text yields only the EOS token.
    """
    return queries.with_ids_checksum(
        packing.pack_documents(docs, queries.packing_encoder(spark))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to shared storage."""
    work_folder = run_folder(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{work_folder}/{name}")
    return docs
