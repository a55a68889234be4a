"""Queries over saved company registry pages and the tax ids to look up in them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from shelfpulse.plans import registry
from shelfpulse.session import new_temp_path
from shelfpulse.sources.tables import read_table, read_tables
from shelfpulse.vocabulary import COMPANY_LABELS

_REGISTRY_TABLES = ("tax_lookups", "registry_pages")


def join_lookup_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cleaned tax id to its first saved registry page."""
    requests, pages = read_tables(spark, data_dir, *_REGISTRY_TABLES)
    return registry.with_first_page(registry.requested_ids(requests), pages).select(
        "tax_id", "lookup_rows", "request_url", "page_row_id", "status", "final_url"
    )
