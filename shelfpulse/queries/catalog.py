"""Queries over the catalog and the shop listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.plans import catalog, mart, prices, value
from shelfpulse.plans.posts import filter_on_topic, cast_columns
from shelfpulse.sources.tables import read_table, read_tables


def clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer with a numeric price and rating, and the two text columns for matching."""
    cleaned_offers = catalog.clean(read_table(spark, data_dir, "product_offers"))
    return cleaned_offers.select(
        "row_id", "product_id", "price", "rating", "search_blob", "match_name"
    )


def product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's min, max, median and mean price, its currency and three URLs."""
    facts = catalog.product_facts(read_table(spark, data_dir, "product_offers"))
    return facts.drop(*catalog.DESCRIPTION_COLUMNS)


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from each product's first offer."""
    offers = read_table(spark, data_dir, "product_offers")
    return catalog.first_offers(offers, *catalog.DESCRIPTION_COLUMNS, "currency")


def catalog_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price range, median price, mean rating and first URL."""
    return catalog.price_summary(read_table(spark, data_dir, "product_offers"))


def ensure_product_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each shop listing a stable product id based on its position in the input."""
    listings_with_ids = catalog.with_optional_columns(
        read_table(spark, data_dir, "shop_listings")
    )
    return listings_with_ids.select("row_id", "product_name", "product_id")


def marketplace_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's currently cheapest marketplace and its price spread per currency."""
    return catalog.price_gaps(read_table(spark, data_dir, "product_offers"))


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that conflict across a product's offers, with the most common value of each."""
    return catalog.conflicts(read_table(spark, data_dir, "product_offers"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers whose price is likely a typo that distorts the mart's price range."""
    return catalog.price_outliers(read_table(spark, data_dir, "product_offers"))


def offer_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer URL's constant-price periods, showing discounts and price increases."""
    return prices.price_periods(read_table(spark, data_dir, "product_offers"))


def price_at_post_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each image-linked post to its product's prices as of the time it was posted."""
    posts, *other_tables = read_tables(
        spark, data_dir, "social_posts", "product_offers", "image_matches"
    )
    return prices.prices_at_post_time(
        cast_columns(filter_on_topic(posts)), *other_tables, among=posts
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly price index from like-for-like offer price changes."""
    return value.price_index(read_table(spark, data_dir, "product_offers"))


def discount_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's posts and likes in discount and regular periods."""
    posts, *other_tables = read_tables(
        spark, data_dir, "social_posts", "product_offers", "image_matches"
    )
    return value.discount_engagement(
        cast_columns(filter_on_topic(posts)), *other_tables, among=posts
    )


def best_value_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto-optimal products by price, rating and posts per category and currency."""
    table_names = "social_posts", "product_offers", "image_matches"
    posts, offers, matches = read_tables(spark, data_dir, *table_names)
    links = mart.image_links(
        cast_columns(filter_on_topic(posts)), mart.counted_matches(matches), among=posts
    )
    return value.best_value(offers, mart.engagement(links))
