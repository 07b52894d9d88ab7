"""Small synthetic test corpora and reference implementations of the text processing rules."""

import random
import re
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from airtoll.llm.tokenizing import tokenizer_file

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  Two\twords \r\n",
    "It's 12,345.6 - isn't it?\n\n\n  Yes,no.Maybe",
    "café é ÉCOLE 日本語 𝒳 \x00 a  b  c\x85 d　\n e\x1c f\x0b\x0cg",
    "<|endoftext|> <s> ▁marked ▁",
    "-" * 300 + " " * 70 + "a" * 500,
]


def generate_prose(seed, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "an",
        "er",
        "ti",
        "ou",
        "ble",
        "sh",
        "ing",
        "re",
        "on",
        "ha",
        "st",
        "ly",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Build rows covering edge-case and long texts, duplicate rows and ids, and null or extreme ids."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, generate_prose("long", long_text_words))]
    rows += [(21, generate_prose(21, 60))] * 2 + [
        (22, generate_prose(22, 70)),
        (22, generate_prose(23, 70)),
    ]
    return rows + [
        (None, generate_prose(24, 80)),
        (None, None),
        (-(2**62), "low"),
        (2**62, "high"),
    ]


def documents(spark, rows: list[tuple], extra_names: tuple[str, ...] = ()):
    """Build a two-partition (doc_id, text) DataFrame with extra columns to test name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = [lit("extra").alias(name) for name in (*extra_names, "a.b", "_0")]
    return spark.createDataFrame(table).select("*", *extra_cols).coalesce(2)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None, eos_id: int) -> list[int]:
    return [
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def checksum(ids) -> int:
    return zlib.crc32(ids_to_bytes(ids))
