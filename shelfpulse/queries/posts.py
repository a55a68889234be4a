"""Queries that clean, filter and annotate individual posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions import keywords, text
from shelfpulse.plans import posts
from shelfpulse.session import new_temp_path
from shelfpulse.sources.sinks import read_written_csv, write_csv
from shelfpulse.sources.tables import read_table, read_tables


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with normalized text, integer counts and a parsed timestamp."""
    return posts.clean(read_table(spark, data_dir, "social_posts")).select(
        "row_id",
        "post_id",
        "caption",
        "hashtags",
        "text_blob",
        "likes",
        "comments",
        "posted_at",
    )


def annotate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each post's hashtags and the colours, materials and sizes it mentions."""
    annotated = posts.annotate(read_table(spark, data_dir, "social_posts"))
    return annotated.select("row_id", "caption_clean", "hashtags_list", "attributes")


def split_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each post's comma-separated hashtags into an array."""
    raw_posts = read_table(spark, data_dir, "social_posts")
    return raw_posts.select("row_id", text.split_hashtags("hashtags").alias("tags"))


def filter_topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that mention babies or baby products."""
    topic_posts = posts.filter_on_topic(read_table(spark, data_dir, "social_posts"))
    return topic_posts.select("row_id", "post_id", "text_blob")


def filter_market_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts in each analyst-defined market, with the keywords they matched."""
    return posts.match_market_keywords(
        *read_tables(spark, data_dir, "social_posts", "market_keywords")
    )


def category_by_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each post using strict whole-word matching; unmatched posts get null."""
    posts_with_text = posts.with_text_blob(read_table(spark, data_dir, "social_posts"))
    return posts_with_text.select(
        "row_id", keywords.categorize_by_word("text_blob").alias("product_category")
    )


def category_by_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each post using the trend report's looser substring matching."""
    categorized = posts.categorize(read_table(spark, data_dir, "social_posts"))
    return categorized.select("row_id", "product_category")


def detect_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest catalog brand found in each post's text, or null."""
    raw_posts, offers = read_tables(spark, data_dir, "social_posts", "product_offers")
    return posts.with_brand(posts.annotate(raw_posts), offers).select("row_id", "brand")


def extract_product_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each post's category, brand and model, and the grouping key built from them."""
    signals = posts.product_signals(
        *read_tables(spark, data_dir, "social_posts", "product_offers")
    )
    return signals.select(
        "row_id", "post_id", "product_category", "brand", "model", "product_key"
    )


def write_posts_csv(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the annotated posts as CSV and return the data read back from the output."""
    path = path or new_temp_path(spark, "annotated-posts")
    export_df = posts.cast_columns(
        posts.annotate(read_table(spark, data_dir, "social_posts"))
    ).select(
        "row_id",
        "post_id",
        "caption",
        "hashtags_list",
        "attributes",
        "likes",
        "posted_at",
    )
    write_csv(export_df, path)
    return read_written_csv(spark, path, export_df.schema)
