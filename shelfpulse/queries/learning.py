"""Queries that train a model and return its predictions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.plans import learning, themes
from shelfpulse.sources.tables import read_table, read_tables

_MART_TABLES = ("social_posts", "product_offers", "image_matches")

# The likes model is trained on posts before this date and scores the rest.
LIKES_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)


def predict_post_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out post's category from its text, alongside the image-derived label."""
    return learning.post_categories(*read_tables(spark, data_dir, *_MART_TABLES))


def predict_post_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out post's product from its text, alongside the image-derived label."""
    return learning.post_products(*read_tables(spark, data_dir, *_MART_TABLES))


def impute_listing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing shop listing categories with a model trained on the catalog."""
    listings, offers = read_tables(spark, data_dir, "shop_listings", "product_offers")
    return learning.listing_categories(listings, offers)


def predict_expected_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recent posts' actual likes with predictions from platform, text and posting time."""
    return learning.expected_likes(
        read_table(spark, data_dir, "social_posts"), LIKES_CUTOFF
    )


def discover_post_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover themes in uncategorized posts, with representative terms for each theme."""
    return themes.discover_themes(read_table(spark, data_dir, "social_posts"))
