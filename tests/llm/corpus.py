"""Synthetic corpora and shared helpers for the LLM data tests."""

import os
import random
import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "One",
    "two words",
    " padded  twice\t\x0b\x0c\r\n",
    "ÉCOLE école İ ß ΟΔΟΣ.",
    "no\u00a0break \u00a0 and\u2003 wide\u3000 \u0085 blanks\x1c \x1f ",
    "e\u0301 \u0301x a.\u0301",
    "a<|endoftext|> b <|startoftext|>. <s> </s>",
    "it's they'll 'd, I'M.",
    "nul\x00 byte",
    "12 345.6,7 x...,y",
    "\U0001f600 \U0001f4c8,",
    "中文 没有空格。",
]

# Column names that the operators use internally or as output, plus some that need quoting.
CONFLICTING_COLUMNS = [
    "size",
    "hash",
    "content",
    "members",
    "score",
    "shard",
    "position",
    "Epoch",
    "kept",
    "sketch",
    "fingerprint",
    "draw",
    "n_tokens",
    "digest",
    "host",
    "lines",
    "node",
    "identity",
    "rank",
    "place",
    "_own0",
    "_salt",
    "_bucket",
    "a.b",
    "c`d",
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "to", "mi", "ren", "sol", "Ve", "dü", "an", "or", "li"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, unusual and very long texts, and duplicate texts, rows and IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 5 + 7 * seed) for seed in range(25)),
        generate_text(99, 30_000),
        *[generate_text(7, 60)] * 22,
    ]
    sources = ["hot", "b", "hot", None, "Z", "é"]
    rows = [
        (3 * i - 20, text, sources[i % len(sources)]) for i, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[20],
        rows[20],
        (None, generate_text(50, 30), "b"),
        (None, generate_text(7, 60), None),
        (1, generate_text(51, 9), "b"),
    ]


def make_docs(spark, rows) -> DataFrame:
    """Build a multi-partition documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        dict(
            zip(("doc_id", "text", "source"), row), n_chars=row[1] and len(row[1]) or 0
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    )


def assert_columns_preserved(rows, *overwritten_columns: str) -> None:
    """Assert that the conflicting columns are unchanged, except for those the operator overwrites."""
    names = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in overwritten_columns
    ]
    assert rows and all(row[name] == "mine" for row in rows for name in names)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text: str | None, shingle_size: int) -> list[str]:
    words = split_words(text)
    return [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size, 0) + 1)
        if words
    ]


def reference_token_ids(file: str, text: str | None) -> list[int]:
    """Return the token IDs from encoding the full text with the tokenizers library."""
    return _tokenizer(file).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{file}")
