"""A Parquet table store with atomic, idempotent multi-table loads.

A load only writes new directories, then commits a small manifest listing the directories that
make up each table. If it fails before committing, readers still see the previous state and the
load can safely be retried. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfpulse.sources.storage import HadoopPath

# Upserts fully rewrite tables up to this size. Larger tables accumulate deltas until they reach
# MAX_PENDING_RATIO of the base size, so a load's amortized cost is proportional to its own size.
SMALL_TABLE_BYTES = 256 << 20
MAX_PENDING_RATIO = 0.25
MAX_PARTS = 32
# Target bucket size for tables that are hash-partitioned by a lookup column.
BUCKET_BYTES = 16 << 20


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``merge`` reduces rows to one per key and must be commutative and associative. Without it the
    table is append-only, and may be bucketed by the ``found_by`` column to avoid full scans.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    found_by: str | None = None


class Store:
    """The latest committed snapshot of the tables at a path, plus this instance's pending writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._commit = self._last_commit()
        manifest = (
            json.loads(self._commit_file(self._commit).read_text())
            if self._commit
            else {}
        )
        self._loads = manifest.get("loads", {})
        self._tables = manifest.get("tables", {})

    def has_load(self, load_name: str, batch_id: int = 0) -> bool:
        """Return whether a load was committed. A stream's batches share one load name."""
        return self._loads.get(load_name, -1) >= batch_id

    def read(self, table: Table) -> DataFrame | None:
        """Return the table's current rows, or ``None`` if it has never been written."""
        if table.name not in self._tables:
            return None
        parts = self._parts(table)
        rows = self._scan(table, parts)
        return table.merge(rows) if table.merge and len(parts) > 1 else rows

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them, read back from storage."""
        return self._write(table, rows, [])

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return only the appended rows, read back from storage."""
        if len(self._parts(table)) >= MAX_PARTS:
            large_parts, small_parts = _split_by_size(self._parts(table))
            self._write(table, self._scan(table, small_parts), large_parts)
        return self._write(table, rows, self._parts(table))

    def append_beside(
        self, table: Table, rows: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Append ``rows`` and return them along with any existing rows in the same buckets."""
        parts = self._parts(table)
        new_df = self.append(table, rows)
        if not parts:
            return new_df, None
        # Bucket counts are powers of two, so a key's bucket at the highest count determines its
        # bucket in every part. Only one ID per bucket directory is collected.
        bucket_col = _bucket_id(table, max(part.get("buckets", 1) for part in parts))
        affected_buckets = [
            bucket for (bucket,) in new_df.select(bucket_col).distinct().collect()
        ]
        return new_df, self._scan(table, parts, affected_buckets)

    def upsert(self, table: Table, updates: DataFrame) -> None:
        """Insert rows with new keys and merge rows with existing keys into the stored rows."""
        retained_parts, compact_parts = self._parts(table), []
        sizes = [part["bytes"] for part in retained_parts] or [0]
        if sum(sizes) <= SMALL_TABLE_BYTES or sum(sizes) >= (
            1 + MAX_PENDING_RATIO
        ) * max(sizes):
            retained_parts, compact_parts = [], retained_parts
        elif len(retained_parts) >= MAX_PARTS:
            retained_parts, compact_parts = _split_by_size(retained_parts)
        rows = (
            updates.unionByName(self._scan(table, compact_parts))
            if compact_parts
            else updates
        )
        self._write(table, table.merge(rows), retained_parts)

    def commit(self, load_name: str, batch_id: int = 0) -> None:
        """Atomically commit all pending writes and record them under ``load_name``."""
        self._commit += 1
        self._loads[load_name] = batch_id
        manifest = {"loads": self._loads, "tables": self._tables}
        self._commit_file(self._commit).publish_text(json.dumps(manifest))

    def unused_folders(self) -> list[str]:
        """List directories left by old snapshots or failed loads, for a retention job to delete."""
        used = {
            part["folder"] for table in self._tables.values() for part in table["parts"]
        }
        folders = HadoopPath(self.spark, f"{self.path}/data").names()
        return sorted(
            f"{self.path}/data/{folder}" for folder in folders if folder not in used
        )

    def _last_commit(self) -> int:
        """Find the latest commit by binary search. Versions have no gaps, so no listing is needed."""
        upper = 1
        while self._commit_file(upper).exists():
            upper *= 2
        return bisect_left(
            range(1, upper), True, key=lambda n: not self._commit_file(n).exists()
        )

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/commits/{version:010d}")

    def _parts(self, table: Table) -> list[dict]:
        return self._tables.get(table.name, {}).get("parts", [])

    def _scan(
        self, table: Table, parts: list[dict], buckets: list[int] | None = None
    ) -> DataFrame:
        folders = []
        for part in parts:
            path = f"{self.path}/data/{part['folder']}"
            if "buckets" not in part:
                folders.append(path)
                continue
            selected_buckets = set(part["filled"])
            if buckets is not None:
                selected_buckets &= {bucket % part["buckets"] for bucket in buckets}
            folders += [
                f"{path}/bucket={bucket}" for bucket in sorted(selected_buckets)
            ]
        reader = self.spark.read.schema(
            StructType.fromJson(self._tables[table.name]["schema"])
        )
        return reader.parquet(*folders)

    def _write(
        self, table: Table, rows: DataFrame, retained_parts: list[dict]
    ) -> DataFrame:
        part = self._write_folder(table, rows.write)
        if table.found_by and part["bytes"] > BUCKET_BYTES:
            part = self._divide(table, part)
        self._tables[table.name] = {
            "schema": rows.schema.jsonValue(),
            "parts": [*retained_parts, part],
        }
        return self._scan(table, [part])

    def _divide(self, table: Table, part: dict) -> dict:
        """Rewrite a part into hash buckets, deriving the bucket count from its written size."""
        num_buckets = 1 << (part["bytes"] // BUCKET_BYTES).bit_length()
        rows = self.spark.read.parquet(f"{self.path}/data/{part['folder']}")
        bucketed_df = rows.withColumn(
            "bucket", _bucket_id(table, num_buckets)
        ).repartition("bucket")
        part = self._write_folder(table, bucketed_df.write.partitionBy("bucket"))
        names = HadoopPath(self.spark, f"{self.path}/data/{part['folder']}").names()
        return part | {
            "buckets": num_buckets,
            "filled": [int(name.split("=")[1]) for name in names],
        }

    def _write_folder(self, table: Table, writer: DataFrameWriter) -> dict:
        folder = f"{table.name}-{uuid.uuid4().hex}"
        writer.parquet(path := f"{self.path}/data/{folder}")
        return {"folder": folder, "bytes": HadoopPath(self.spark, path).size()}


def _bucket_id(table: Table, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(table.found_by), num_buckets)


def _split_by_size(parts: list[dict]) -> tuple[list[dict], list[dict]]:
    """Sort parts by size and return the larger and smaller halves."""
    sorted_parts = sorted(parts, key=lambda part: -part["bytes"])
    return sorted_parts[: len(parts) // 2], sorted_parts[len(parts) // 2 :]
