"""Incrementally consolidates a landing directory into one table per dataset, with any columns.

Tables are in long format: one row per cell, with its file, record number and exact column name.
New columns, and names that differ only in case, therefore require no schema change.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import batched
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.operators.columns import collect_names
from shelfpulse.plans import exports
from shelfpulse.session import materialize, run_concurrently
from shelfpulse.sources.files import read_folder
from shelfpulse.sources.store import Store, Table

FILES = Table("files")
QUARANTINE = Table("quarantine")

_MAX_CONCURRENT_WRITES = 8
_HAS_CELLS = "verdict = 'ok' AND record_count > 0"
_CELLS_SCHEMA = (
    "file_id bigint, file_name string, record_no int, column_name string, cell string"
)


def cells_table(dataset: str) -> Table:
    """Return the definition of a dataset's cell table, to be read through a ``Store``."""
    return Table(f"cells-{quote(dataset, safe='')}")


def consolidate_folder(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Run ``consolidate`` on a directory with one subdirectory per dataset."""
    return consolidate(read_folder(spark, input_dir), output_dir)


def consolidate(files: DataFrame, output_dir: str) -> DataFrame:
    """Ingest the files that are not yet in the store and return its ``column_report``.

    Each file is either stored in full or written to ``QUARANTINE`` with the rejection reason.
    ``FILES`` records every file's validation status. CSV lines may also end in a bare carriage
    return. Files are identified by ``file_id``, so a corrected file needs a new name. Runs are
    atomic and idempotent.
    """
    spark = files.sparkSession
    store = Store(files.sparkSession, output_dir)
    if (ingested_files := store.read(FILES)) is not None:
        files = files.join(ingested_files.select("file_id"), "file_id", "left_anti")
    decoded = files.withColumn("content", F.expr("string(content)"))
    rejected_content = F.expr("if(verdict = 'ok', NULL, content)")
    validated = materialize(
        exports.validate_files(decoded, lone_returns=True).withColumn(
            "content", rejected_content
        )
    )
    if not validated.isEmpty():
        accepted = validated.where(_HAS_CELLS)
        rows_by_table = {
            FILES: validated.select(
                "file_id", "file_name", "dataset", "verdict", "record_count"
            ),
            QUARANTINE: exports.rejected(validated),
        }
        for dataset in _list_datasets(accepted):
            dataset_files = accepted.where(F.col("dataset") == dataset)
            rows_by_table[cells_table(dataset)] = exports.explode_cells(
                dataset_files, "file_id", "file_name"
            )
        for batch in batched(rows_by_table.items(), _MAX_CONCURRENT_WRITES):
            run_concurrently(
                spark, *(partial(store.append, *append_args) for append_args in batch)
            )
        store.commit("consolidation")
    return column_report(store)


def column_report(store: Store) -> DataFrame:
    """Report file counts, record counts and completeness per dataset and exact column name."""
    ingested_files = store.read(FILES)
    datasets = (
        []
        if ingested_files is None
        else _list_datasets(ingested_files.where(_HAS_CELLS))
    )
    tables = (
        store.read(cells_table(name)).withColumn("dataset", F.lit(name))
        for name in datasets
    )
    empty_df = store.spark.createDataFrame(
        [], f"{_CELLS_SCHEMA}, dataset string"
    ).limit(0)
    return (
        reduce(lambda acc, df: acc.union(df), tables, empty_df)
        .groupBy("dataset", "column_name")
        .agg(
            F.expr("count_if(record_no = 1) AS file_count"),
            F.expr("min(file_id) AS first_file_id"),
            F.expr("count(*) AS record_count"),
            F.expr("count(cell) AS filled_count"),
            F.expr("count(DISTINCT cell) AS distinct_count"),
            F.expr("zeroifnull(sum(length(cell))) AS total_length"),
        )
    )


def _list_datasets(files: DataFrame) -> list[str]:
    return collect_names(files.select("dataset").distinct().orderBy("dataset"))
