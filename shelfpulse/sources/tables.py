"""Readers for raw input tables, each a ``<name>.parquet`` file or directory under a common root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.session import configure
from shelfpulse.sources.schemas import TABLES
from shelfpulse.sources.storage import HadoopPath

# Optional partition count for text tables that have too few files to use all cores.
TEXT_TASKS_SETTING = "spark.shelfpulse.textTasks"
_TEXT_TABLES = ("social_posts", "registry_pages", "export_files", "lookup_workbooks")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    df = configure(spark).read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    return _repartition_text_table(df, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables, in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the schema of table ``name``."""
    reader = configure(spark).readStream.schema(TABLES[name])
    location = HadoopPath(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"Input not found: {path}")
    if not location.is_folder():
        # The file source requires a directory or glob, so wrap a single file name in a glob.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    stream = reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return _repartition_text_table(stream, name)


def _repartition_text_table(df: DataFrame, name: str) -> DataFrame:
    num_partitions = df.sparkSession.conf.get(TEXT_TASKS_SETTING, None)
    return (
        df.repartition(int(num_partitions))
        if num_partitions and name in _TEXT_TABLES
        else df
    )
