"""Queries over incoming export files and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.jobs.ingest import ingest_exports, ingest_workbooks
from shelfpulse.plans import exports
from shelfpulse.session import new_temp_path
from shelfpulse.sources.tables import read_table


def scan_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text of every cell in the parseable CSV exports."""
    return exports.csv_cells(read_table(spark, data_dir, "export_files"))


def scan_json_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell in the parseable JSON exports, regardless of layout."""
    return exports.json_cells(read_table(spark, data_dir, "export_files"))


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export file's validation result and quarantine the rejected files."""
    files = read_table(spark, data_dir, "export_files")
    return ingest_exports(files, new_temp_path(spark, "exports"), tables=())["verdicts"]


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one typed table of the posts in all valid exports."""
    return _load(spark, data_dir, "posts", "mart_posts", "trend_posts")


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one typed table of the offers in all valid exports."""
    return _load(spark, data_dir, "offers", "mart_catalog", "trend_catalog")


def load_image_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one typed table of the image matches in all valid exports."""
    return _load(spark, data_dir, "image_matches", "mart_matches", "trend_matches")


def scan_workbooks(
    spark: SparkSession, data_dir: str, sheet: str | int = 0
) -> DataFrame:
    """Read tax ids and notes from one sheet of each workbook; record rejected files separately."""
    workbooks = read_table(spark, data_dir, "lookup_workbooks")
    rejected_path = new_temp_path(spark, "rejected-workbooks")
    rows = ingest_workbooks(
        workbooks, rejected_path, sheet, "tax_id", ["tax_id", "note"]
    )
    return rows.drop("file_name")


def _load(spark: SparkSession, data_dir: str, table: str, *datasets: str) -> DataFrame:
    files = read_table(spark, data_dir, "export_files").where(
        F.col("dataset").isin(*datasets)
    )
    return ingest_exports(files, new_temp_path(spark, "exports"), [table])[table]
