"""Small test corpora. All texts and edge-case rows defined here are synthetic."""

from __future__ import annotations

import hashlib
import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_record",
    "_salt",
    "_row",
    "count",
    "first",
    "word",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "12 34 ?!",
    "no break space \x1c\x85 NUL\x00byte",
    "İstanbul ẞ ǅ 😀😀 中文字符 é",
    "line\r\nline\r\n\n\nline",
]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang, source]) rows, plus conflicting columns."""
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    return docs_df.select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS)
    )


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign IDs to texts and add edge-case texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], start=-2))
    return [*rows, rows[0], (rows[1][0], texts[2]), (None, texts[1]), (None, None)]


def preserves_input_columns(df: DataFrame) -> bool:
    distinct_rows = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    )
    return [tuple(row) for row in distinct_rows] == [
        ("own",) * len(CONFLICTING_COLUMNS)
    ]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def generate_overlapping_texts(seed: int, count: int) -> list[str]:
    """Generate texts with exact, partial, edited and within-document duplicate passages."""
    rng = random.Random(seed)
    passages = [generate_text(n, 40, "abéß").split() for n in range(4)]
    texts = []
    for text_index in range(count):
        words = []
        for _ in range(rng.randint(1, 3)):
            words += generate_text(rng.random(), rng.randint(0, 9), "abéß").split()
            words += rng.choice(passages)[rng.randint(0, 15) : rng.randint(20, 40)]
        if text_index % 3 == 0:
            words[rng.randrange(len(words))] = "edit"
        texts.append(
            "".join(word + rng.choice([" "] * 30 + ["\n", " \t"]) for word in words)
        )
    repetitive_texts = [
        f"<{chr(65 + n) * 17}|{(chr(65 + n) + '-+') * 18}>" for n in range(20)
    ]
    return [
        *texts,
        *[texts[0]] * 9,
        *repetitive_texts,
        "ab " * 300,
        "ab " * 200,
        "x" * 2000,
    ]


def read_sample_table(name: str) -> list[dict]:
    return pq.read_table(f"{data_dir('sf0.01')}/{name}.parquet").to_pylist()


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
