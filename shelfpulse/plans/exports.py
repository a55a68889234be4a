"""Validate export files from a landing directory and parse the valid ones into typed tables.

``files`` has one row per file: ``file_id``, ``file_name``, ``dataset`` and its text as
``content``. Each file is processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.coerce import to_number
from shelfpulse.operators.columns import compute_once
from shelfpulse.plans.posts import cast_columns
from shelfpulse.sources.formats import csv_table, json_table
from shelfpulse.sources.schemas import REQUIRED_COLUMNS


def is_csv() -> Column:
    return F.col("file_name").rlike(r"(?i)\.csv\z")


def is_json() -> Column:
    return F.col("file_name").rlike(r"(?i)\.jsonl?\z")


def csv_cells(files: DataFrame) -> DataFrame:
    """Parse readable CSV files into one row per cell."""
    return _parse_cells(files.where(is_csv()), csv_table("content"))


def json_cells(files: DataFrame) -> DataFrame:
    """Parse readable JSON files into one row per cell."""
    return _parse_cells(files.where(is_json()), json_table("content"))


def validate_files(files: DataFrame, lone_returns: bool = False) -> DataFrame:
    """Add each file's parsed ``table``, ``verdict``, ``missing_columns`` and ``record_count``.

    If ``lone_returns`` is set, an unquoted carriage return is also a CSV line terminator.
    """
    table = F.coalesce(
        F.when(is_csv(), csv_table("content", lone_returns)),
        json_table(F.when(is_json(), F.col("content"))),
    )
    required_cases = " ".join(
        f"WHEN '{dataset}' THEN array{columns}"
        for dataset, columns in REQUIRED_COLUMNS.items()
    )
    missing_sql = (
        f"sort_array(array_except(CASE dataset {required_cases} END, table.columns))"
    )
    verdict = (
        F.when(~is_csv() & ~is_json(), "unsupported_format")
        .when(F.isnull("table"), "unreadable")
        .when(F.isnotnull("missing_columns"), "missing_columns")
        .otherwise("ok")
    )
    return (
        compute_once(files, "table", table)
        .withColumn(
            "missing_columns", F.expr(f"nullif(array_join({missing_sql}, ','), '')")
        )
        .withColumn("verdict", verdict)
        .withColumn("record_count", F.expr("bigint(array_size(table.records))"))
    )


def rejected(checked: DataFrame) -> DataFrame:
    """Return files that failed validation, with their full content and the rejection reason."""
    invalid_files = checked.where("verdict != 'ok'")
    return invalid_files.select(
        "file_id", "file_name", "dataset", "verdict", "missing_columns", "content"
    )


def posts(checked: DataFrame) -> DataFrame:
    """Extract posts from both export schemas, mapping their timestamp columns to ``posted_at``."""
    return cast_columns(
        _extract_valid_records(checked, "mart_posts", "trend_posts").selectExpr(
            "file_id",
            "record_no",
            *_cell_select_exprs(
                "post_id",
                "image_id",
                "image_url",
                "caption",
                "hashtags",
                "likes",
                "comments",
            ),
            "cells[if(dataset = 'mart_posts', 'posted_at', 'timestamp')] AS posted_at",
            *_cell_select_exprs("platform"),
        )
    )


def offers(checked: DataFrame) -> DataFrame:
    """Extract offers from both export schemas; files without product ids use the record index."""
    records = _extract_valid_records(
        checked, "mart_catalog", "trend_catalog"
    ).selectExpr(
        "file_id",
        "record_no",
        """if(map_contains_key(cells, 'product_id'), cells['product_id'], string(record_no - 1))
           AS product_id""",
        *_cell_select_exprs(
            "product_name", "brand", "model", "category", "price", "currency", "url"
        ),
        *_cell_select_exprs("rating", "marketplace", "seller"),
    )
    return records.withColumns(
        {"price": to_number("price"), "rating": to_number("rating")}
    )


def image_matches(checked: DataFrame) -> DataFrame:
    """Extract matches from both export schemas, one keyed by image and the other by post."""
    records = _extract_valid_records(
        checked, "mart_matches", "trend_matches"
    ).selectExpr(
        "file_id",
        "record_no",
        *_cell_select_exprs("image_id", "post_id", "product_id", "score"),
    )
    return records.withColumn("score", to_number("score"))


def explode_cells(parsed: DataFrame, *id_columns: str) -> DataFrame:
    """Explode each file's ``table`` into one row per cell, with ``id_columns`` first."""
    return (
        parsed.selectExpr(
            *id_columns,
            "table.columns",
            "posexplode(table.records) AS (number, record)",
        )
        .selectExpr(
            *id_columns, "columns", "number", "posexplode(record) AS (place, cell)"
        )
        .selectExpr(
            *id_columns,
            "number + 1 AS record_no",
            "columns[place] AS column_name",
            "cell",
        )
    )


def _parse_cells(files: DataFrame, table: Column) -> DataFrame:
    return explode_cells(compute_once(files, "table", table), "file_id")


def _extract_valid_records(checked: DataFrame, *datasets: str) -> DataFrame:
    return (
        checked.where((F.col("verdict") == "ok") & F.col("dataset").isin(*datasets))
        .selectExpr("file_id", "dataset", "table.columns", "posexplode(table.records)")
        .selectExpr(
            "file_id",
            "dataset",
            "pos + 1 AS record_no",
            "map_from_arrays(columns, col) AS cells",
        )
    )


def _cell_select_exprs(*columns: str) -> list[str]:
    return [f"cells['{column}'] AS {column}" for column in columns]
