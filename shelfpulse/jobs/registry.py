"""Enriches lists of tax IDs with company data from saved registry pages."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfpulse.errors import NoSuccessfulLookupError
from shelfpulse.functions.text import trim_text
from shelfpulse.operators.columns import (
    collect_names,
    free_names,
    quoted,
    require_columns,
)
from shelfpulse.operators.key_sketch import KeySketch
from shelfpulse.plans import registry
from shelfpulse.session import materialize, materialize_with_metrics, run_concurrently
from shelfpulse.sources.sinks import publish_csv, write_csv, write_sparse_csv
from shelfpulse.sources.sparse_table import ScalarColumn, SparseTable, MapColumns

PAGE_COLUMNS = ("row_id", "request_url", "final_url", "status", "html")
SHEET_ORDER = ("file_id", "sheet_row")


@dataclass(frozen=True)
class EnrichmentResult:
    """The ``rows`` from ``registry.enrich``, the output ``table`` and the lookup ``outcomes``."""

    rows: DataFrame
    table: SparseTable
    outcomes: DataFrame

    @property
    def wide(self) -> DataFrame:
        """The output table in wide format, with one Spark column per label."""
        return self.table.dense()
