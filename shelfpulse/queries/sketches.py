"""Approximate queries for metrics that are expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.plans import sketches
from shelfpulse.plans.posts import product_signals
from shelfpulse.sources.tables import read_table, read_tables


def approx_key_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct post count and median likes for each product group."""
    posts, offers = read_tables(spark, data_dir, "social_posts", "product_offers")
    return sketches.key_popularity(product_signals(posts, offers))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct posts and images per category over a rolling 90-day window."""
    return sketches.rolling_reach(read_table(spark, data_dir, "social_posts"))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtags that account for at least 1% of their category's hashtag occurrences."""
    return sketches.top_hashtags(read_table(spark, data_dir, "social_posts"))
