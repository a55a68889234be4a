"""Latest company records from a stream of saved registry pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.operators.aggregates import last_per_key
from shelfpulse.plans import registry
from shelfpulse.sources.store import Store, Table
from shelfpulse.streaming.runner import write_stream_to_store

COMPANIES = Table(
    "companies",
    lambda pages: last_per_key(pages, ["tax_id"], "fetched_at", "page_row_id"),
)
FAILED_PAGES = Table("failed_pages")
