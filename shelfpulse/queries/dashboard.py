"""Dashboard queries over the mart built from image matches only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.jobs.mart import write_mart
from shelfpulse.plans import dashboard, mart
from shelfpulse.queries import AS_OF
from shelfpulse.session import materialize, new_temp_path
from shelfpulse.sources.tables import read_tables

# Mid-priced travel and sleep gear from three brands, with minimum post and like counts.
GEAR_SHORTLIST = dashboard.Filters(
    categories=("stroller", "crib", "car seat"),
    brands=("Velmiq", "Tuq+Tuq", "Orvik & Pell"),
    price_range=(50, 900),
    min_posts=2,
    min_likes=10,
)


def image_only_mart(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Build and write the mart of products linked to on-topic posts by image."""
    return write_mart(
        _build_mart(spark, data_dir), path or new_temp_path(spark, "image-only-mart")
    ).products


def mart_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product and post counts under the default filters, and the price slider bounds."""
    metric_columns = (
        "num_posts",
        "total_likes",
        "min_price",
        "max_price",
        "median_price",
    )
    products = materialize(
        _build_mart(spark, data_dir).select("product_id", "category", *metric_columns)
    )
    return dashboard.kpis(products, dashboard.apply_filters(products))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category and brand filter options in display order."""
    return dashboard.facet_values(_build_mart(spark, data_dir))


def filter_mart_products(
    spark: SparkSession, data_dir: str, filters: dashboard.Filters = GEAR_SHORTLIST
) -> DataFrame:
    """Filter products by category, brand, price range and minimum engagement."""
    return dashboard.apply_filters(_build_mart(spark, data_dir), filters)


def sorted_product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full product table with each row's sort position by posts, likes and price."""
    return dashboard.table_positions(_build_view(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten catalog categories by post count."""
    return dashboard.top_categories(_build_view(spark, data_dir))


def top_brands_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by post count in each category."""
    return dashboard.top_brands(_build_view(spark, data_dir))


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty products by post count in the last 90 days."""
    return dashboard.recent_activity(_build_view(spark, data_dir))


def facet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute KPIs for every combination of category and brand filters."""
    return dashboard.facet_totals(_build_view(spark, data_dir))


def _build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "social_posts", "product_offers", "image_matches"
    )
    return mart.image_only_mart(*tables, AS_OF)


def _build_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.apply_filters(
        _build_mart(spark, data_dir), dashboard.EMPTY_FILTERS
    )
