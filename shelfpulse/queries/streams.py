"""Queries that run a streaming job over the available files and return its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.session import new_temp_path
from shelfpulse.sources.store import Store, Table
from shelfpulse.sources.tables import read_table, stream_table, table_path
from shelfpulse.streaming import posts, registry


def stream_topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append cleaned and categorized on-topic posts as exports arrive."""
    post_stream = _read_stream(spark, data_dir, "social_posts")
    path = new_temp_path(spark, "topic_posts")
    posts.append_topic_posts(post_stream, path).awaitTermination()
    return posts.read_topic_posts(spark, path)


def stream_product_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each product's engagement from the post and image match streams."""
    streams = [
        _read_stream(spark, data_dir, name)
        for name in ("social_posts", "image_matches")
    ]
    return _run_stream_to_completion(
        spark, posts.track_product_engagement, posts.ENGAGEMENT, *streams
    )


def stream_daily_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts and engagement by day and category, counting very late rows separately."""
    post_stream = _read_stream(spark, data_dir, "social_posts")
    return _run_stream_to_completion(
        spark, posts.track_daily_categories, posts.DAILY_CATEGORIES, post_stream
    )


def stream_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest record for each post as re-exports update its like count."""
    post_stream = _read_stream(spark, data_dir, "social_posts")
    latest_posts = _run_stream_to_completion(
        spark, posts.track_latest_posts, posts.LATEST_POSTS, post_stream
    )
    return latest_posts.drop("exported_at", "first_export")


def stream_trend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each product group's growth as the comparison windows advance."""
    post_stream = _read_stream(spark, data_dir, "social_posts")
    offers = read_table(spark, data_dir, "product_offers")
    return _run_stream_to_completion(
        spark, posts.track_trend_growth, posts.GROWTH, post_stream, offers
    )


def stream_company_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each company's record from its latest valid page; failed fetches never replace it."""
    page_stream = _read_stream(spark, data_dir, "registry_pages")
    return _run_stream_to_completion(
        spark, registry.track_company_records, registry.COMPANIES, page_stream
    )


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name), name)


def _run_stream_to_completion(
    spark: SparkSession, start_query: Callable, table: Table, *inputs: DataFrame
) -> DataFrame:
    path = new_temp_path(spark, table.name)
    start_query(*inputs, path).awaitTermination()
    if (result := Store(spark, path).read(table)) is None:
        raise FileNotFoundError(f"No input file has arrived for {table.name}")
    return result
