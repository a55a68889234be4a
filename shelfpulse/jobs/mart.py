"""Builds the product mart from exported files, and serves a dashboard from the saved mart."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfpulse.functions.coerce import to_instant
from shelfpulse.operators.similarity_join import best_matches, likely_matches
from shelfpulse.plans import catalog, dashboard, linking
from shelfpulse.plans.mart import (
    MART_SCHEMA,
    StoredCatalog,
    counted_matches,
    product_mart,
    store_catalog,
    store_posts,
)
from shelfpulse.plans.posts import Keywords
from shelfpulse.session import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    materialize_as_parquet,
)
from shelfpulse.sources.files import read_export
from shelfpulse.sources.sinks import read_written_csv, write_csv
from shelfpulse.sources.storage import HadoopPath

log = logging.getLogger(__name__)

# Maximum assumed ratio of export size to Parquet size. Affects performance only, not results.
MAX_COMPRESSION_RATIO = 20


@dataclass(frozen=True)
class MartWriteResult:
    products: DataFrame
    product_count: int


@dataclass(frozen=True)
class Dashboard:
    """The filtered ``view`` of the mart and each panel's data, keyed by panel name."""

    view: DataFrame
    panels: dict[str, DataFrame]

    def write(self, output_dir: str) -> None:
        """Write each panel as CSV to a subdirectory named after it."""
        writes = [
            partial(write_csv, df, f"{output_dir}/{name}")
            for name, df in self.panels.items()
        ]
        run_concurrently(self.view.sparkSession, *writes)


def build_product_mart(
    spark: SparkSession,
    posts_path: str,
    catalog_path: str,
    output_path: str,
    image_matches_path: str | None = None,
    keywords: Keywords = None,
    as_of: datetime | None = None,
    threshold: float = linking.PRODUCT_THRESHOLD,
    approximate: bool = False,
    time_formats: Sequence[str] = (),
) -> MartWriteResult:
    """Link the on-topic posts to products and write one CSV row per product.

    ``keywords`` overrides the default topic list for this run only. ``as_of`` is the end of the
    recency window and defaults to now. ``approximate`` trades a few weaker text matches for far
    fewer comparisons. ``time_formats`` lists datetime patterns for non-ISO post timestamps.
    """

    def read_catalog() -> StoredCatalog:
        export = read_export(
            spark, catalog_path, "mart_catalog", ordered=True, key="product_id"
        )
        # Facts and texts both derive from these rows, so materialize to avoid parsing twice.
        offers = materialize(
            catalog.filter_identified_offers(export.rows).drop("rating")
        )
        return store_catalog(offers, export.sketch)

    def read_matches() -> DataFrame | None:
        matches, _ = read_export(spark, image_matches_path, "mart_matches")
        if matches is None:
            return None
        if _too_large_to_broadcast(spark, image_matches_path):
            return counted_matches(matches)
        # With size statistics, Spark broadcasts the matches if they fit and avoids shuffling posts.
        return materialize_as_parquet(counted_matches(matches), "image-matches")

    def read_posts() -> DataFrame:
        read_posts_export = partial(
            read_export, spark, posts_path, "mart_posts", key="image_id"
        )
        (posts_df, image_sketch), match_counts = run_concurrently(
            spark, read_posts_export, read_matches
        )
        if time_formats:
            posts_df = posts_df.withColumn(
                "posted_at", to_instant("posted_at", *time_formats)
            )
        return store_posts(posts_df, match_counts, keywords, image_sketch)

    posts, offers = run_concurrently(spark, read_posts, read_catalog)
    matcher = likely_matches if approximate else best_matches
    mart = product_mart(posts, offers, as_of or datetime.now(UTC), threshold, matcher)
    return write_mart(mart, output_path)


def _too_large_to_broadcast(spark: SparkSession, source: str | DataFrame) -> bool:
    """Check whether the files at ``source`` would exceed the broadcast threshold even as Parquet."""
    if isinstance(source, DataFrame):
        return False
    broadcast_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    sizes = (file.size() for file in HadoopPath(spark, source).files())
    return any(
        total > MAX_COMPRESSION_RATIO * broadcast_threshold
        for total in accumulate(sizes)
    )


def write_mart(mart: DataFrame, output_path: str) -> MartWriteResult:
    """Write the mart as CSV, overwriting any previous output, and report its row count."""
    products, metrics = materialize_with_metrics(mart, count=F.count("*"))
    write_csv(products, output_path)
    result = MartWriteResult(products, metrics["count"])
    log.info("Wrote %d products to %s", result.product_count, output_path)
    return result


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """Read the saved mart using ``MART_SCHEMA``."""
    if not HadoopPath(spark, path).exists():
        raise FileNotFoundError(f"There is no product mart at {path}; build it first")
    return read_written_csv(spark, path, StructType.fromDDL(MART_SCHEMA))


def open_dashboard(
    spark: SparkSession,
    mart_path: str,
    filters: dashboard.Filters = dashboard.Filters(),
    sort_by: str = "num_posts",
    brand_category: str | None = None,
) -> Dashboard:
    """Filter the saved mart and build the dashboard panels.

    The brand ranking covers ``brand_category``, which defaults to the view's first category.
    """
    mart, price_range = _materialize_with_price_range(read_mart(spark, mart_path))
    view, metrics = materialize_with_metrics(
        dashboard.apply_filters(mart, filters), first_category=F.min("category")
    )
    selected_category = (
        metrics["first_category"] if brand_category is None else brand_category
    )
    categories = materialize(dashboard.top_categories(view, 10))
    panels = {
        "kpis": dashboard.kpis(price_range, view),
        "product_table": dashboard.product_table(view, sort_by),
        "kpi_categories": categories.where("rank <= 5"),
        "top_categories": categories,
        "top_brands": dashboard.top_brands(
            view.where(F.col("category") == selected_category)
        ),
        "recent_activity": dashboard.recent_activity(view),
    }
    return Dashboard(view, panels)


def _materialize_with_price_range(mart: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized mart and a row with its min and max price (no row if it is empty)."""
    price_aggs = {"min_price": F.min("min_price"), "max_price": F.max("max_price")}
    materialized, metrics = materialize_with_metrics(
        mart, count=F.count("*"), **price_aggs
    )
    row = mart.sparkSession.range(min(metrics["count"], 1), numPartitions=1)
    return materialized, row.select(
        [F.lit(metrics[name]).cast("double").alias(name) for name in price_aggs]
    )
