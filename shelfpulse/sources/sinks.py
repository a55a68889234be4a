"""CSV output that other tools, and this library, can read back without loss."""

from __future__ import annotations

import csv
import io
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from shelfpulse.errors import InputError
from shelfpulse.operators.columns import quoted
from shelfpulse.session import materialize
from shelfpulse.sources.sparse_table import ScalarColumn, SparseTable
from shelfpulse.sources.storage import HadoopPath

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "lineSep": "\n",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 CSV files that have headers and escape quotes by doubling.

    Arrays, maps and structs are serialized as JSON. Sort order is preserved across part files.
    """
    _check_safe_to_overwrite(rows.sparkSession, path)
    json_cols = {
        field.name: F.to_json(quoted(field.name))
        for field in _nested_fields(rows.schema)
    }
    rows.withColumns(json_cols).write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite"
    )


def write_sparse_csv(table: SparseTable, path: str) -> None:
    """Write the same output as ``write_csv`` on ``table.dense()``, without a wide DataFrame."""
    spark, segments = table.rows.sparkSession, []
    _check_safe_to_overwrite(spark, path)
    for column_type, group in groupby(table.columns, key=type):
        if column_type is ScalarColumn:
            segments.append(
                _to_csv_line(table.rows, [column.value for column in group])
            )
        else:
            segments += [map_cols.csv_text() for map_cols in group if map_cols.names]
    csv.writer(buffer := io.StringIO()).writerow(table.header)
    header = buffer.getvalue().removesuffix("\r\n") + "\n"
    # The low 33 bits of the ID are the row index within a partition, and each partition is one file.
    prefix = F.when(F.monotonically_increasing_id() % (1 << 33) == 0, header)
    lines = table.rows.select(
        F.concat_ws("", prefix, F.concat_ws(",", *segments)).alias("line")
    )
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
        path, compression="none"
    )
    HadoopPath(spark, path).change_suffixes(".txt", ".csv")


def publish_csv(rows: DataFrame, path: str) -> DataFrame:
    """Materialize ``rows``, write them as CSV and return the materialized DataFrame.

    Existing output is only overwritten after the computation succeeds.
    """
    materialized_df = materialize(rows)
    write_csv(materialized_df, path)
    return materialized_df


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output with the given schema, failing on a header mismatch."""
    nested = {
        f.name: F.from_json(quoted(f.name), f.dataType) for f in _nested_fields(schema)
    }
    fields = [
        StructField(f.name, StringType() if f.name in nested else f.dataType)
        for f in schema
    ]
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, StructType(fields)).withColumns(nested)


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with a Parquet table and return a DataFrame that reads it back."""
    _check_safe_to_overwrite(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _to_csv_line(rows: DataFrame, columns: list[Column]) -> Column:
    flat_cols = [
        column if isinstance(field.dataType, AtomicType) else F.to_json(column)
        for column, field in zip(columns, rows.select(columns).schema)
    ]
    options = {
        name: str(value) for name, value in _CSV_OPTIONS.items() if name != "header"
    }
    # to_csv returns null for a single null field, but the optimizer treats it as non-nullable
    # and would remove a coalesce.
    return F.concat_ws("", F.to_csv(F.struct(*flat_cols), options))


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` holds anything but previous output, as overwrite clears the directory."""
    target = HadoopPath(spark, path)
    if (
        target.count("[^_.]*") > target.count("part-*")
        if target.is_folder()
        else target.exists()
    ):
        raise InputError(
            f"{path} holds something other than earlier output; choose another path"
        )


def _nested_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if not isinstance(field.dataType, AtomicType)]
