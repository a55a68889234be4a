"""The product mart: one row per product with post engagement metrics and price statistics."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.dates import as_utc
from shelfpulse.operators.key_sketch import KeySketch
from shelfpulse.operators.similarity_join import DistinctTexts, Matcher, best_matches
from shelfpulse.plans import catalog, linking
from shelfpulse.plans.posts import Keywords, filter_on_topic, cast_columns
from shelfpulse.session import materialize, run_concurrently

RECENT_PERIOD = timedelta(days=90)

MART_SCHEMA = (
    "product_id string, num_posts bigint, total_likes bigint, total_comments bigint, "
    "avg_likes double, avg_comments double, recent_post_count bigint, product_name string, "
    "brand string, model string, category string, min_price double, max_price double, "
    "median_price double, avg_price double, currency string, price_url_1 string, "
    "price_url_2 string, price_url_3 string"
)

POST_FACT_COLUMNS = ("post_id", "likes", "comments", "posted_at")
TOTAL_COLUMNS = ("linked_rows", "num_posts", "total_likes", "total_comments")


class StoredCatalog(NamedTuple):
    """Materialized catalog inputs for a mart: product ``facts`` and candidate match ``texts``."""

    facts: DataFrame
    texts: DistinctTexts


def store_catalog(
    offers: DataFrame, product_sketch: KeySketch | None = None
) -> StoredCatalog:
    """Materialize catalog inputs for reuse across marts; ``product_sketch`` saves a scan."""
    facts, texts = run_concurrently(
        offers.sparkSession,
        lambda: materialize(catalog.product_facts(offers, product_sketch)),
        lambda: linking.store_product_texts(offers),
    )
    return StoredCatalog(facts, texts)


def store_posts(
    posts: DataFrame,
    match_counts: DataFrame | None,
    keywords: Keywords = None,
    image_sketch: KeySketch | None = None,
) -> DataFrame:
    """Filter raw posts by topic, join the output of ``counted_matches`` and materialize them.

    Pass ``image_sketch`` to avoid scanning the posts for skewed image ids.
    """
    projected = cast_columns(filter_on_topic(posts, keywords)).select(
        "image_id", "text_blob", *POST_FACT_COLUMNS
    )
    if match_counts is None:
        projected = projected.withColumn("copies", F.lit(None).cast("long"))
    return linking.store_image_links(
        projected, match_counts, among=image_sketch or posts
    )


def product_mart(
    stored_posts: DataFrame,
    stored_catalog: StoredCatalog,
    as_of: datetime,
    threshold: float = linking.PRODUCT_THRESHOLD,
    matcher: Matcher = best_matches,
) -> DataFrame:
    """Build the mart from ``store_posts`` output, linking posts with no image match by text."""
    links = _all_links(stored_posts, stored_catalog.texts, threshold, matcher)
    return assemble_mart(engagement(links, recent_count(as_of)), stored_catalog.facts)


def image_only_mart(
    posts: DataFrame, offers: DataFrame, matches: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the mart from image matches only, with no text fallback."""
    links, facts = run_concurrently(
        posts.sparkSession,
        lambda: image_links(
            cast_columns(filter_on_topic(posts)), counted_matches(matches), among=posts
        ),
        lambda: catalog.product_facts(offers),
    )
    return assemble_mart(engagement(links, recent_count(as_of)), facts)


def counted_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate matches, keeping the row count as ``copies`` to weight linked posts."""
    return matches.groupBy("image_id", "product_id").agg(F.count("*").alias("copies"))


def image_links(
    posts: DataFrame, match_counts: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Link typed posts to products by image; ``among`` is their source table, to detect skew."""
    projected = posts.select("image_id", *POST_FACT_COLUMNS)
    joined = linking.with_image_matches(projected, match_counts, among).where(
        "product_id IS NOT NULL"
    )
    return joined.select("product_id", *POST_FACT_COLUMNS, "copies")


def product_links(
    posts: DataFrame,
    offers: DataFrame,
    matches: DataFrame | None,
    keywords: Keywords = None,
    threshold: float = linking.PRODUCT_THRESHOLD,
    matcher: Matcher = best_matches,
) -> DataFrame:
    """Link raw on-topic posts to products by image match, falling back to text similarity."""
    match_counts = None if matches is None else counted_matches(matches)
    stored_posts, texts = run_concurrently(
        posts.sparkSession,
        lambda: store_posts(posts, match_counts, keywords),
        lambda: linking.store_product_texts(offers),
    )
    return _all_links(stored_posts, texts, threshold, matcher)


def _all_links(
    stored_posts: DataFrame, texts: DistinctTexts, threshold: float, matcher: Matcher
) -> DataFrame:
    links = linking.link_unmatched_by_text(stored_posts, texts, threshold, matcher)
    copies = "coalesce(copies, 1) AS copies"
    return links.where("product_id IS NOT NULL").selectExpr(
        "product_id", *POST_FACT_COLUMNS, copies
    )


def is_recent(as_of: datetime) -> Column:
    """Check whether ``posted_at`` is at or after ``as_of - RECENT_PERIOD``, with no upper bound."""
    return F.col("posted_at") >= as_utc(as_of) - RECENT_PERIOD


def recent_count(as_of: datetime) -> Column:
    """Build an aggregate that counts recent links, weighted by ``copies``."""
    return F.sum(F.when(is_recent(as_of), F.col("copies")).otherwise(0)).alias(
        "recent_post_count"
    )


def engagement(links: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate engagement per product. Only ``num_posts`` deduplicates repeated posts."""
    return links.groupBy("product_id").agg(
        F.expr("sum(copies) AS linked_rows"),
        F.expr("count(DISTINCT post_id) AS num_posts"),
        F.expr("sum(likes * copies) AS total_likes"),
        F.expr("sum(comments * copies) AS total_comments"),
        *extra_aggs,
    )


def assemble_mart(
    totals: DataFrame, facts: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add averages and ``catalog.product_facts`` to the totals; unknown products get null facts."""
    metrics = totals.selectExpr(
        "product_id",
        "num_posts",
        "total_likes",
        "total_comments",
        "total_likes / linked_rows AS avg_likes",
        "total_comments / linked_rows AS avg_comments",
        "recent_post_count",
        *extra_columns,
    )
    return metrics.join(facts, "product_id", "left")
