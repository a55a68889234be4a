"""Data quality queries for inputs, keyword lists and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.plans import audits
from shelfpulse.sources.tables import read_table, read_tables

_MART_TABLES = ("social_posts", "product_offers", "image_matches")


def input_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many counts, timestamps, prices and ratings would silently become zero or null."""

    def profile_table(table: str, *columns: list[str]) -> DataFrame:
        return audits.column_quality(
            read_table(spark, data_dir, table), table, *columns
        )

    return (
        profile_table("social_posts", ["likes", "comments"], ["posted_at"])
        .union(profile_table("product_offers", ["price", "rating"]))
        .union(profile_table("shop_listings", ["price"]))
    )


def match_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input matches that are duplicated or reference nonexistent posts or products."""
    posts, offers, image_matches, post_matches = read_tables(
        spark, data_dir, *_MART_TABLES, "post_matches"
    )
    return audits.match_integrity(
        image_matches, "image_matches", "image_id", posts, offers
    ).union(
        audits.match_integrity(post_matches, "post_matches", "post_id", posts, offers)
    )


def link_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-topic, image-linked, text-linked and unlinked posts per platform."""
    return audits.link_funnel(*read_tables(spark, data_dir, *_MART_TABLES))


def match_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure coverage and agreement with image matches at each text-match threshold."""
    return audits.threshold_sweep(*read_tables(spark, data_dir, *_MART_TABLES))


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest hashtags as new topic keywords, with the share of posts each would add."""
    return audits.keyword_candidates(
        *read_tables(spark, data_dir, "social_posts", "image_matches")
    )


def deduplicated_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product engagement before and after deduplicating re-exported posts and matches."""
    posts, matches = read_tables(spark, data_dir, "social_posts", "image_matches")
    return audits.deduplicated_engagement(posts, matches)


def attribute_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare colour, size and material mentions per category with the products offering them."""
    return audits.attribute_demand(
        *read_tables(spark, data_dir, "social_posts", "product_offers")
    )
