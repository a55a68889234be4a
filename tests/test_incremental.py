"""Tests for out-of-order data and failure recovery in incremental loads and streams."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from shelfpulse.jobs.incremental import upsert_offers
from shelfpulse.sources.store import Store
from shelfpulse.sources.tables import read_table, stream_table
from shelfpulse.streaming import posts
from tests.support import collect_rows, table


def inject_commit_failure(monkeypatch, after_commit: bool):
    """Make the next load fail immediately before or after its commit."""
    original_commit = Store.commit

    def failing_commit(store, *args):
        if after_commit:
            original_commit(store, *args)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(Store, "commit", failing_commit)


@pytest.mark.parametrize("days", [(1, 2, 1), (2, 1, 2)])
def test_upsert_does_not_overwrite_newer_offer_with_stale_record(spark, tmp_path, days):
    for day in days:
        offer = {
            "url": "u",
            "price": "9" if day == 1 else "n/a",
            "exported_at": datetime(2024, 1, day),
        }
        offers_df = table(spark, "product_offers", offer, {**offer, "url": None})
        current_df = upsert_offers(str(tmp_path), f"day {day}", offers_df)
    assert collect_rows(current_df) == [
        ("u", 1, None, None, None, None, datetime(2024, 1, 1), datetime(2024, 1, 2), 2)
    ]


class FileArrivalSimulator:
    """Writes each raw table to a streaming source directory in four randomized batches."""

    def __init__(self, source: str, folder):
        self.source = source
        self.folder = folder
        self.delivered = {}

    def deliver(self, table_name: str, num_batches: int = 1):
        source_table = pq.read_table(f"{self.source}/{table_name}.parquet")
        shuffled_indices = random.Random(5).sample(
            range(len(source_table)), len(source_table)
        )
        (self.folder / table_name).mkdir(exist_ok=True)
        for _ in range(num_batches):
            batch_id = self.delivered[table_name] = (
                self.delivered.get(table_name, -1) + 1
            )
            pq.write_table(
                source_table.take(shuffled_indices[batch_id::4]),
                staging_path := self.folder / "draft",
            )
            staging_path.rename(self.folder / table_name / f"{batch_id}.parquet")

    def stream(self, spark, table_name: str):
        return stream_table(
            spark, str(self.folder / table_name), table_name, files_per_batch=1
        )
