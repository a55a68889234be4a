"""Tests for readers, writers and the store. All malformed input is synthetic."""

import io
import json
import random
import tracemalloc
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfpulse.errors import InputError
from shelfpulse.sources import sinks, store
from shelfpulse.sources.sparse_table import ScalarColumn, SparseTable, MapColumns
from shelfpulse.sources.storage import HadoopPath
from shelfpulse.sources.store import Store, Table
from tests.support import evaluate_column, create_df, read_output, table


def parse_cases(spark, parser, cases: dict) -> dict:
    parsed_tables = evaluate_column(spark, parser("text"), list(cases))
    return {
        text: t and [t["columns"], *t["records"]]
        for text, t in zip(cases, parsed_tables)
    }


def write_files(directory, **contents: str | bytes) -> str:
    directory.mkdir(exist_ok=True)
    for name, content in contents.items():
        (directory / f"{name}.csv").write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def test_sparse_csv_output_matches_dense_output(spark, tmp_path):
    rng = random.Random(6)
    texts = [None, "", " ", "a,b", 'say "x"', "\r", "x\ny", "đỏ😀", "\\"]
    field_names = ['a,"b"', "A\nB", "at", *map(str, range(30))]
    rows = [
        (rng.choice(texts), datetime(2024, 1, 2), [n], n % 9 and fields or None)
        for n in range(80)
        for fields in [
            {name: rng.choice(texts) for name in rng.sample([*field_names, "other"], 4)}
        ]
    ]
    schema = "text string, at timestamp, list array<int>, fields map<string, string>"
    source_df = create_df(spark, schema, rows).repartition(3)
    scalar_columns = [ScalarColumn(name, F.col(name)) for name in source_df.columns[:3]]
    sparse_table = SparseTable(
        source_df,
        [
            scalar_columns[0],
            MapColumns(field_names, F.col("fields")),
            *scalar_columns[1:],
        ],
    )
    sinks.write_csv(sparse_table.dense(), str(tmp_path / "dense"))
    for _ in range(2):
        sinks.write_sparse_csv(sparse_table, str(tmp_path / "sparse"))
    assert read_output(tmp_path / "sparse") == read_output(tmp_path / "dense")
    assert len(read_output(tmp_path / "sparse")) == len(rows)


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(InputError, match="other than earlier output"):
            sinks.write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


TOTALS = Table(
    "totals", lambda df: df.groupBy("key").agg(F.sum("amount").alias("amount"))
)
LOG = Table("log")


def test_opening_store_does_not_list_directories(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(HadoopPath, "names")
    for load_id in range(19):
        table_store = Store(spark, str(tmp_path))
        assert table_store.has_load("load", load_id - 1) and not table_store.has_load(
            "load", load_id
        )
        table_store.commit("load", load_id)
