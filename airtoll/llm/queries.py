"""Predefined corpus jobs, each taking a SparkSession and a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, ...), ``labels`` (doc_id,
quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Jobs write
their files to a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    substring_index,
    when,
)

from airtoll.llm import (
    line_dedup,
    packing,
    quality,
    sharding,
    token_files,
    toxicity,
    warc,
)
from airtoll.llm.jaccard import JaccardJoin
from airtoll.llm.neighbours import nearest_neighbours
from airtoll.llm.sentence_pieces import SentencePieces
from airtoll.llm.tokenizing import DocumentEncoder, tokenizer_file
from airtoll.sources.tables import table_path
from airtoll.storage.folders import materialize, run_folder

N_SHARDS = 16
QUERY_ID_STEP = 50


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the 20% of documents whose toxicity labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of the documents that are not held out."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def packing_encoder(spark: SparkSession) -> DocumentEncoder:
    """Load the byte-level tokenizer used for training sequences."""
    return DocumentEncoder.load(spark, tokenizer_file("byte_bpe_50k.json"), end_id=1)


def with_ids_checksum(df: DataFrame) -> DataFrame:
    """Insert ``ids_crc32``, the CRC-32 of ``token_ids``, after the id, start and length columns."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return df.select(*df.columns[:3], checksum, *df.columns[3:])


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and a digest of the decoded text."""
    model = SentencePieces(spark, tokenizer_file("piece_bpe_32k.model"))
    return model.round_trip(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        array_size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
        "lossless",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count at 80% Jaccard similarity of 5-word shingles."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).groups()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    ).rows


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the terms that contributed to it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = toxicity.fit_toxicity(docs, training_labels(spark, data_dir)).score(docs)
    evidence = array_join("terms", " ").alias("evidence")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", evidence
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as range-coded token files, then read back and summarise each document."""
    encoder = DocumentEncoder.load(spark, tokenizer_file("word_bpe_49k.json"), end_id=2)
    output_dir = run_folder(spark, "token-files")
    token_files.write_token_files(
        read_corpus_table(spark, data_dir, "documents"), encoder, output_dir
    )
    return with_ids_checksum(token_files.read_token_files(spark, output_dir)).drop(
        "token_ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into cost-balanced sequences of 2048 ids and return each chunk's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_ids_checksum(packing.pack_documents(docs, packing_encoder(spark))).drop(
        "token_ids"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    statistics = materialize(
        quality.compute_rule_statistics(read_corpus_table(spark, data_dir, "documents"))
    )
    model = quality.fit_quality(
        statistics, read_corpus_table(spark, data_dir, "labels")
    )
    return model.judge(statistics).drop("n_lines", "n_capitals", "n_non_letters")


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
),
common AS (
    SELECT line_key, max(doc_id) AS owner_id FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (
    SELECT *, coalesce(owner_id <> doc_id, false) AS dropped
    FROM keyed LEFT JOIN common USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, dropped boilerplate count and cleaned-text digest."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.remove_repeated_lines(docs, line_dedup.build_line_index(docs))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referring
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages as seekable WARC files, then read back and summarise each record."""
    work_dir = run_folder(spark, "web-archives")
    streams = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{work_dir}/streams"
    )
    warc.normalise_archives(streams, f"{work_dir}/seekable")
    records = warc.read_records(
        warc.read_index(spark, f"{work_dir}/seekable"), f"{work_dir}/seekable"
    )

    # A revisit record has no payload; its headers declare the original payload's size and digest.
    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_bytes = col("http_headers")["content-length"].cast("long")
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    return records.select(
        headers["page-id"].cast("long").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha2("payload", 256))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        sharding.text_group_key().alias("group"),
    )
    assignments = sharding.assign_shards(
        sizes, N_SHARDS, col("group"), col("size"), col("doc_id")
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
