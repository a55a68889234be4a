"""Ingests export files and workbooks into tables, quarantining invalid files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.plans import exports
from shelfpulse.session import materialize, run_concurrently
from shelfpulse.sources.sinks import write_csv, write_parquet
from shelfpulse.sources.workbooks import rejected_workbooks, scan_sheets, sheet_table

LOADERS = {
    "posts": exports.posts,
    "offers": exports.offers,
    "image_matches": exports.image_matches,
}


def ingest_exports(
    files: DataFrame, output_dir: str, tables: Sequence[str] = tuple(LOADERS)
) -> dict[str, DataFrame]:
    """Parse each file once and write the selected typed tables and a ``quarantine`` as Parquet.

    An invalid file is quarantined in full with its rejection reason and does not block the others.
    Returns every written table by name, plus each file's validation status under ``verdicts``.
    """
    rejected_content = F.expr("if(verdict = 'ok', NULL, content)")
    validated = exports.validate_files(
        files.withColumn("content", F.expr("string(content)"))
    )
    validated = validated.withColumn("content", rejected_content)
    validated = materialize(validated if tables else validated.drop("table"))
    outputs = {name: LOADERS[name](validated) for name in tables}
    outputs["quarantine"] = exports.rejected(validated)
    writes = [
        partial(write_parquet, df, f"{output_dir}/{name}")
        for name, df in outputs.items()
    ]
    written = dict(zip(outputs, run_concurrently(files.sparkSession, *writes)))
    validation_results = validated.select(
        "file_id", "dataset", "verdict", "missing_columns", "record_count"
    )
    return {**written, "verdicts": validation_results}


def ingest_workbooks(
    workbooks: DataFrame,
    rejected_path: str,
    sheet: str | int = 0,
    key: str = "tax_id",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows of one sheet per workbook, and write rejected files and reasons as CSV."""
    scanned = scan_sheets(workbooks, sheet, key)
    write_csv(rejected_workbooks(scanned), rejected_path)
    return sheet_table(scanned, columns)
