"""Streaming jobs that maintain tables from exported posts.

Rows can arrive months late and must not be dropped, so no watermarks are used. State that
grows with the number of posts is therefore kept in stored tables rather than in executor memory.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.functions.dates import MICROS_PER_DAY, to_utc_date
from shelfpulse.functions.keywords import categorize_by_word
from shelfpulse.jobs.incremental import add_links
from shelfpulse.operators.aggregates import latest_values, sum_columns
from shelfpulse.operators.joins import lookup_join
from shelfpulse.plans import mart, trends
from shelfpulse.plans.posts import (
    categorize,
    filter_on_topic,
    product_signals,
    cast_columns,
    with_text_blob,
)
from shelfpulse.session import materialize
from shelfpulse.sources.store import Store, Table
from shelfpulse.streaming.runner import (
    build_checkpointed_writer,
    write_stream_to_store,
    with_small_state,
)

LATE_THRESHOLD_DAYS = 7

_TOPIC_POSTS_SCHEMA = (
    "row_id bigint, post_id string, text_blob string, likes bigint, comments bigint, "
    "posted_at timestamp, product_category string"
)


def _merge_daily_categories(days: DataFrame) -> DataFrame:
    """Keep the latest totals per day and category. Row counts only grow, so they act as a version."""
    metrics = latest_values(
        "post_rows + late_rows",
        "post_rows",
        "total_likes",
        "total_comments",
        "late_rows",
    )
    return days.groupBy("post_day", "product_category").agg(*metrics)


def _merge_posts(exports: DataFrame) -> DataFrame:
    latest_cols = (
        "row_id",
        "text_blob",
        "likes",
        "comments",
        "posted_at",
        "exported_at",
    )
    return exports.groupBy("post_id").agg(
        *latest_values("exported_at, row_id", *latest_cols),
        *sum_columns("export_count"),
        F.expr(
            "max_by(likes, (exported_at, row_id)) - min(first_export).likes AS likes_gained"
        ),
        F.expr("min(first_export) AS first_export"),
    )


def _merge_engagement(totals: DataFrame) -> DataFrame:
    return totals.groupBy("product_id").agg(
        *sum_columns(*mart.TOTAL_COLUMNS),
        F.expr("max(last_posted_at) AS last_posted_at"),
    )


def _merge_daily_key_counts(counts: DataFrame) -> DataFrame:
    by_day = counts.groupBy("product_key", to_utc_date("posted_at").alias("day"))
    return by_day.agg(
        F.expr("max(posted_at) AS posted_at"), *sum_columns("posts")
    ).drop("day")


DAILY_CATEGORIES = Table("daily_categories", _merge_daily_categories)
LATEST_POSTS = Table("latest_posts", _merge_posts)
ENGAGEMENT = Table("engagement", _merge_engagement)
GROWTH = Table("growth")

_ARRIVALS = Table("arrivals", found_by="image_id")
_KEY_TIMESTAMPS = Table("key_times")
_DAILY_KEY_COUNTS = Table("key_days", _merge_daily_key_counts)


def append_topic_posts(
    posts: DataFrame,
    path: str,
    every: str | None = None,
    keywords: Iterable[str] | None = None,
) -> StreamingQuery:
    """Append cleaned on-topic posts, categorized by whole-word match, to a table under ``path``."""
    topic_posts = cast_columns(filter_on_topic(posts, keywords)).select(
        "row_id",
        "post_id",
        "text_blob",
        "likes",
        "comments",
        "posted_at",
        categorize_by_word("text_blob").alias("product_category"),
    )
    return (
        build_checkpointed_writer(topic_posts, path, every)
        .format("parquet")
        .start(f"{path}/topic_posts")
    )


def read_topic_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows committed by ``append_topic_posts``."""
    return spark.read.schema(_TOPIC_POSTS_SCHEMA).parquet(f"{path}/topic_posts")


def track_daily_categories(
    posts: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``DAILY_CATEGORIES``: daily posts and engagement, counting late rows separately.

    Lateness is derived from the row's own timestamps, so arrival order does not affect the result.
    The streaming state has one row per day and category.
    """
    delay_micros = F.unix_micros("exported_at") - F.unix_micros("posted_at")
    daily_totals = (
        cast_columns(categorize(posts))
        .withColumn("late", delay_micros > LATE_THRESHOLD_DAYS * MICROS_PER_DAY)
        .groupBy(to_utc_date("posted_at").alias("post_day"), "product_category")
        .agg(
            F.expr("count_if(NOT late) AS post_rows"),
            F.expr("sum(if(late, 0, likes)) AS total_likes"),
            F.expr("sum(if(late, 0, comments)) AS total_comments"),
            F.expr("count_if(late) AS late_rows"),
        )
    )

    def process_batch(store: Store, batch: DataFrame) -> None:
        store.upsert(DAILY_CATEGORIES, batch.where("post_day IS NOT NULL"))

    return write_stream_to_store(
        with_small_state(daily_totals), path, process_batch, every, "update"
    )


def track_latest_posts(
    posts: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``LATEST_POSTS``: each post's latest export and likes gained since its first export."""
    exports = cast_columns(
        with_text_blob(posts.where("post_id IS NOT NULL"))
    ).selectExpr(
        "post_id",
        "row_id",
        "text_blob",
        "likes",
        "comments",
        "posted_at",
        "exported_at",
        "1L AS export_count",
        "0L AS likes_gained",
        "(exported_at, row_id, likes) AS first_export",
    )
    return write_stream_to_store(
        exports, path, lambda store, batch: store.upsert(LATEST_POSTS, batch), every
    )


def track_product_engagement(
    posts: DataFrame, matches: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``ENGAGEMENT`` per product from posts and image matches arriving in any order.

    A stream-stream join would keep every post of a viral image in one state partition forever.
    Instead, both sides are stored, and each batch is joined to itself and to previously stored
    posts and matches with the same image IDs.
    """
    events = (
        cast_columns(filter_on_topic(posts))
        .select("image_id", *mart.POST_FACT_COLUMNS)
        .unionByName(
            matches.select("image_id", "product_id").dropna(), allowMissingColumns=True
        )
    )

    def build_links(post_events: DataFrame, match_events: DataFrame) -> DataFrame:
        match_counts = mart.counted_matches(
            match_events.where("product_id IS NOT NULL")
        )
        return mart.image_links(post_events.where("product_id IS NULL"), match_counts)

    def process_batch(store: Store, batch: DataFrame) -> None:
        new_df, existing_df = store.append_beside(_ARRIVALS, batch)
        links = build_links(new_df, new_df)
        if existing_df is not None:
            image_ids = new_df.select("image_id").distinct()
            existing_df = materialize(
                lookup_join(existing_df, image_ids, "image_id", "left_semi")
            )
            links = links.union(build_links(new_df, existing_df)).union(
                build_links(existing_df, new_df)
            )
        last_posted = F.expr("max(posted_at) AS last_posted_at")
        store.upsert(ENGAGEMENT, add_links(store, links, last_posted))

    return write_stream_to_store(
        events.where("image_id IS NOT NULL"), path, process_batch, every
    )


def track_trend_growth(
    posts: DataFrame, offers: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``GROWTH`` per product key over comparison periods anchored to the latest post.

    Full days use pre-aggregated daily counts. Individual posts are only read for the two
    boundary days on which the periods start.
    """
    brands = materialize(offers.select("brand").distinct())

    def process_batch(store: Store, batch: DataFrame) -> None:
        signals = product_signals(batch, brands).selectExpr(
            "product_key", "posted_at", "1L AS posts"
        )
        store.upsert(
            _DAILY_KEY_COUNTS,
            store.append(_KEY_TIMESTAMPS, signals.sortWithinPartitions("posted_at")),
        )
        counts = store.read(_DAILY_KEY_COUNTS)
        if periods := trends.comparison_periods(counts):
            is_boundary = _is_same_utc_day(periods.recent) | _is_same_utc_day(
                periods.prior
            )
            counts = counts.where(~is_boundary).unionByName(
                store.read(_KEY_TIMESTAMPS).where(is_boundary)
            )
        store.replace(GROWTH, trends.growth_for_periods(counts, periods))

    return write_stream_to_store(
        posts.select("caption", "hashtags", "posted_at"), path, process_batch, every
    )


def _is_same_utc_day(micros: int) -> Column:
    """Match posts on the same UTC day as ``micros``, using a range for Parquet predicate pushdown."""
    midnight = micros - micros % MICROS_PER_DAY
    bounds = (
        F.timestamp_micros(F.lit(bound))
        for bound in (midnight, midnight + MICROS_PER_DAY - 1)
    )
    return F.col("posted_at").between(*bounds)
