"""Test helpers for building inputs, loading expected results and comparing rows."""

from __future__ import annotations

import csv
import io
import math
import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpulse.queries.sql import build_statement
from shelfpulse.sources.schemas import TABLES


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted columns default to null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Create a raw table. Row and file IDs default to 1, 2, ...; other columns default to null."""
    numbered_rows = [
        {"row_id": n, "file_id": n, **row} for n, row in enumerate(rows, start=1)
    ]
    return create_df(spark, TABLES[name], numbered_rows)


def evaluate_column(spark: SparkSession, column, texts: list) -> list:
    """Evaluate ``column`` for each of ``texts``, supplied as an input column named ``text``."""
    return [
        value
        for (value,) in collect_rows(
            create_df(spark, "text string", zip(texts)).select(column)
        )
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in order as tuples, converting timestamps to naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_normalize_value, row)) for row in zip(*columns)]


def read_output(output_dir) -> list[dict]:
    """Read the records of a CSV output directory in order, using Python's ``csv`` module."""
    texts = [
        file.read_bytes().decode() for file in sorted(Path(output_dir).glob("*.csv"))
    ]
    return [
        record
        for text in texts
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: tuple):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    float_values = [value for value in row if isinstance(value, float)]
    return exact_values, [
        math.inf if math.isnan(value) else value for value in float_values
    ]


def _equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    return a == b
