"""Approximate aggregations using mergeable sketches, for when exact results are too expensive.

Tasks shuffle one small sketch per group instead of the group's distinct values.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.coerce import to_instant
from shelfpulse.functions.dates import to_utc_date
from shelfpulse.functions.text import distinct_hashtags
from shelfpulse.plans.posts import categorize

# Log2 of the number of HyperLogLog registers; gives a standard error of about 1.2%.
HLL_PRECISION = 13
# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1000


def key_popularity(signals: DataFrame) -> DataFrame:
    """Return exact rows and likes and estimated distinct posts and median likes per product key."""
    return signals.groupBy("product_key").agg(
        F.expr("count(*) AS post_rows"),
        F.expr("sum(likes) AS total_likes"),
        F.hll_sketch_estimate(F.hll_sketch_agg("post_id", HLL_PRECISION)).alias(
            "post_count"
        ),
        F.percentile_approx("likes", 0.5, MEDIAN_ACCURACY)
        .cast("double")
        .alias("median_likes"),
    )


def rolling_reach(posts: DataFrame, days: int = 90) -> DataFrame:
    """Return rolling row counts and estimated distinct posts and images per category and day.

    Dates are bucketed into blocks of the window length, ``days``, so each window is a prefix of one
    block plus a suffix of the previous one. Two running unions replace ``days`` unions per row.
    """
    sketches = {"distinct_posts": "post_id", "distinct_images": "image_id"}
    daily = (
        categorize(posts)
        .groupBy(
            "product_category",
            F.unix_date(to_utc_date(to_instant("posted_at"))).alias("day"),
        )
        .agg(
            F.count("*").alias("post_rows"),
            *(
                F.hll_sketch_agg(col, HLL_PRECISION).alias(name)
                for name, col in sketches.items()
            ),
        )
    )
    # Each day counts toward the rest of its own block, and toward the next block until it expires.
    entries = daily.selectExpr(
        "*", "explode(array(true, false)) AS arriving"
    ).withColumn("day", F.expr(f"if(arriving, day, day + {days})"))
    block_window = Window.partitionBy("product_category", F.floor(F.col("day") / days))
    prefix_window = block_window.orderBy("day", "arriving").rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = prefix_window.orderBy(F.desc("day"), F.desc("arriving"))

    def aggregate_blocks(agg_func, name: str):
        return (
            agg_func(F.expr(f"if(arriving, {name}, NULL)")).over(prefix_window),
            agg_func(F.expr(f"if(arriving, NULL, {name})")).over(suffix_window),
        )

    prefix_rows, suffix_rows = aggregate_blocks(F.sum, "post_rows")
    estimates = {
        name: F.hll_sketch_estimate(
            F.hll_union(*aggregate_blocks(F.hll_union_agg, name), True)
        )
        for name in sketches
    }
    return (
        entries.withColumns(
            {"post_rows": prefix_rows + F.zeroifnull(suffix_rows), **estimates}
        )
        .where("arriving AND day IS NOT NULL")
        .selectExpr(
            "product_category",
            "date_from_unix_date(day) AS post_day",
            "post_rows",
            *sketches,
        )
    )


def top_hashtags(posts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the most frequent hashtags per category.

    Includes every hashtag with at least ``min_share`` of the category's uses, and none with less
    than half of that. The frequent-items sketch is sized for an error well under a quarter of
    ``min_share``, so a threshold at three quarters of it satisfies both guarantees.
    """
    threshold = 0.75 * min_share
    tags = (
        categorize(posts)
        .select("product_category", "hashtags")
        .select(
            "product_category", F.explode(distinct_hashtags("hashtags")).alias("tag")
        )
    )
    return (
        tags.groupBy("product_category")
        .agg(
            F.expr(
                f"approx_top_k(tag, {ceil(2 / min_share)}, {ceil(30 / min_share)}) AS leaders"
            ),
            F.expr("count(*) AS total_uses"),
        )
        .selectExpr(
            "product_category", "inline(leaders) AS (tag, estimated_uses)", "total_uses"
        )
        .where(F.col("estimated_uses") >= threshold * F.col("total_uses"))
    )
