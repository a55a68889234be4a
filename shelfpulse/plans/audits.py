"""Data quality reports for the inputs, keyword lists and product links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.coerce import to_instant, to_number
from shelfpulse.functions.keywords import extract_attributes
from shelfpulse.functions.text import distinct_hashtags, has_text, normalize_text
from shelfpulse.operators.aggregates import last_per_key, sum_columns
from shelfpulse.operators.columns import compute_once
from shelfpulse.operators.joins import lookup_join
from shelfpulse.plans import catalog, linking, mart
from shelfpulse.plans.posts import (
    categorize,
    is_on_topic,
    filter_on_topic,
    cast_columns,
    with_text_blob,
)
from shelfpulse.session import materialize
from shelfpulse.vocabulary import UNKNOWN


def column_quality(
    df: DataFrame,
    table_name: str,
    numeric_cols: Sequence[str],
    timestamp_cols: Sequence[str] = (),
) -> DataFrame:
    """Count missing, unparseable, parseable and negative values in each given string column."""
    parsed_cols = {name: to_number(name) for name in numeric_cols}
    parsed_cols |= {
        name: F.when(to_instant(name).isNotNull(), 0.0) for name in timestamp_cols
    }
    parsed = df.select(
        *(has_text(name).alias(f"{name}_filled") for name in parsed_cols),
        *(column.alias(name) for name, column in parsed_cols.items()),
    )
    profile_exprs = [
        f"""struct('{table_name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
                   count(*) - count_if({name}_filled) AS missing_count,
                   count_if({name}_filled) - count({name}) AS unreadable_count,
                   count({name}) AS readable_count, count_if({name} < 0) AS negative_count)"""
        for name in parsed_cols
    ]
    return parsed.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles").select(
        F.inline("profiles")
    )


def match_integrity(
    matches: DataFrame, table_name: str, key: str, posts: DataFrame, offers: DataFrame
) -> DataFrame:
    """Count match rows by whether their post and product keys are missing, unknown or known."""

    def get_known_keys(df: DataFrame, column: str) -> DataFrame:
        return df.selectExpr(column, f"true AS {column}_known").distinct()

    def get_key_status(column: str) -> Column:
        return F.expr(
            f"nvl2({column}, if({column}_known, 'known', 'unknown'), 'missing')"
        )

    match_counts = lookup_join(
        matches.groupBy(key, "product_id").count(), get_known_keys(posts, key), key
    )
    return (
        lookup_join(match_counts, get_known_keys(offers, "product_id"), "product_id")
        .groupBy(
            get_key_status(key).alias("post_status"),
            get_key_status("product_id").alias("product_status"),
        )
        .agg(
            F.expr("sum(count) AS match_rows"),
            F.expr("sum(count - 1) AS repeated_rows"),
        )
        .select(F.lit(table_name).alias("table_name"), "*")
    )


def link_funnel(posts: DataFrame, offers: DataFrame, matches: DataFrame) -> DataFrame:
    """Count total, on-topic, image-linked, text-linked and unlinked post rows per platform."""
    flagged_posts = linking.with_image_flag(
        with_text_blob(posts).withColumn("topic", is_on_topic()), matches, among=posts
    )
    text_to_match = F.expr(
        "if(topic AND NOT shows_product, text_blob, NULL) AS text_blob"
    )
    post_counts = materialize(
        flagged_posts.groupBy(
            "platform", "topic", "shows_product", text_to_match
        ).count()
    )
    return (
        linking.with_text_match(post_counts, offers)
        .groupBy("platform")
        .agg(
            F.expr("sum(count) AS post_rows"),
            F.expr("sum(if(topic, count, 0)) AS topic_rows"),
            F.expr("sum(if(topic AND shows_product, count, 0)) AS image_rows"),
            F.expr("sum(if(product_id IS NOT NULL, count, 0)) AS text_rows"),
            F.expr(
                "sum(if(text_blob IS NOT NULL AND product_id IS NULL, count, 0)) AS unlinked_rows"
            ),
        )
    )


def threshold_sweep(
    posts: DataFrame,
    offers: DataFrame,
    matches: DataFrame,
    thresholds: Sequence[int] = (70, 75, 80, 85, 90, 95, 100),
) -> DataFrame:
    """Report text match counts and their agreement with image matches at each threshold.

    A single search at the lowest threshold suffices, since the best match does not depend on it.
    """
    on_topic_posts = materialize(filter_on_topic(posts).select("image_id", "text_blob"))
    text_matches = linking.with_text_match(on_topic_posts, offers, min(thresholds))
    match_counts = linking.with_image_flag(
        text_matches.groupBy("image_id", "product_id", "score").count(),
        matches,
        among=on_topic_posts,
    )
    image_products = linking.image_products(matches).withColumn("agrees", F.lit(True))
    threshold_exprs = [f"""struct({threshold} AS threshold,
                   zeroifnull(sum(count) FILTER (WHERE score >= {threshold})) AS matched_rows,
                   zeroifnull(sum(count) FILTER (WHERE score >= {threshold} AND shows_product))
                       AS checked_rows,
                   zeroifnull(sum(count) FILTER (WHERE score >= {threshold} AND agrees))
                       AS agreeing_rows)""" for threshold in thresholds]
    return (
        lookup_join(match_counts, image_products, ["image_id", "product_id"])
        .selectExpr(f"array({', '.join(threshold_exprs)}) AS sweep")
        .select(F.inline("sweep"))
        .withColumn("agreement", F.try_divide("agreeing_rows", "checked_rows"))
    )


def keyword_candidates(posts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return hashtags from posts that show a product but fail the topic filter."""
    tagged_posts = with_text_blob(posts.where("contains(hashtags, '#')"))
    post_tags = tagged_posts.withColumn("topic", is_on_topic()).select(
        F.explode(distinct_hashtags("hashtags")).alias("tag"),
        "topic",
        F.expr("if(topic, NULL, image_id) AS image_id"),
    )
    return (
        linking.with_image_flag(
            post_tags.groupBy(post_tags.columns).count(), matches, among=posts
        )
        .groupBy("tag")
        .agg(
            F.expr("sum(count) AS post_rows"),
            F.expr("sum(if(topic, 0, count)) AS off_topic_rows"),
            F.expr("sum(if(shows_product, count, 0)) AS missed_rows"),
        )
        .where("missed_rows > 0")
        .selectExpr("*", "missed_rows / off_topic_rows AS hit_rate")
    )


def deduplicated_engagement(posts: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare deduplicated engagement (each post once, for one product) with inflated raw totals."""
    typed_posts = materialize(
        cast_columns(with_text_blob(posts)).select(
            "row_id",
            "post_id",
            "image_id",
            "likes",
            "comments",
            is_on_topic().alias("topic"),
        )
    )

    def aggregate_by_image(df: DataFrame) -> DataFrame:
        by_image = df.where("topic").groupBy("image_id")
        return by_image.agg(
            F.expr("count(*) AS posts"), *sum_columns("likes", "comments")
        )

    latest_posts = last_per_key(
        typed_posts.where("post_id IS NOT NULL"), ["post_id"], "row_id"
    )
    deduplicated_totals = (
        aggregate_by_image(latest_posts)
        .join(linking.best_image_products(matches), "image_id")
        .groupBy("product_id")
        .agg(
            F.expr("sum(posts) AS num_posts"),
            F.expr("sum(likes) AS total_likes"),
            F.expr("sum(comments) AS total_comments"),
        )
    )
    raw_totals = (
        lookup_join(
            mart.counted_matches(matches),
            aggregate_by_image(typed_posts),
            "image_id",
            "inner",
        )
        .groupBy("product_id")
        .agg(
            F.expr("sum(posts * copies) AS raw_rows"),
            F.expr("sum(likes * copies) AS raw_likes"),
        )
    )
    return deduplicated_totals.join(raw_totals, "product_id")


def attribute_demand(posts: DataFrame, offers: DataFrame) -> DataFrame:
    """Count post mentions and products for each category and attribute."""
    # Append a null attribute to every post so that its count gives the category total.
    mentions = categorize(posts).selectExpr(
        "product_category",
        "explode(array_append(attributes, string(NULL))) AS attribute",
    )
    category_total = F.max("post_rows").over(Window.partitionBy("product_category"))
    demand = (
        mentions.groupBy("product_category", "attribute")
        .agg(F.count_if(F.col("product_category") != UNKNOWN).alias("post_rows"))
        .where("post_rows > 0")
        .withColumn("post_share", F.col("post_rows") / category_total)
        .where("attribute IS NOT NULL")
    )
    supply = (
        compute_once(
            catalog.filter_identified_offers(offers),
            "name",
            normalize_text("product_name"),
        )
        .select(
            "product_id",
            "category",
            F.explode(extract_attributes("name")).alias("attribute"),
        )
        .groupBy(normalize_text("category").alias("product_category"), "attribute")
        .agg(F.expr("count(DISTINCT product_id) AS product_count"))
    )
    return demand.join(supply, ["product_category", "attribute"], "left").fillna(
        {"product_count": 0}
    )
