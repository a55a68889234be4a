"""Offer price history and point-in-time price lookups for posts.

Observations can be heavily skewed toward one URL or product. Rows are therefore numbered by range
partition and self-joined to adjacent rows, rather than processed in a single window per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.coerce import to_number
from shelfpulse.operators.aggregates import (
    first_per_key,
    histogram_median,
    last_per_key,
)
from shelfpulse.operators.joins import lookup_join, salted_join
from shelfpulse.operators.ranking import with_row_number, with_running_total
from shelfpulse.plans import linking
from shelfpulse.session import materialize

_OPEN_END_TIMESTAMP = "timestamp'9999-12-31 23:59:59.999999Z' + INTERVAL 2 DAYS"


def price_observations(offers: DataFrame) -> DataFrame:
    """Return the last priced row per URL and export, with the URL's ``next`` observation struct."""
    priced = offers.select(
        "url",
        "exported_at",
        "row_id",
        "product_id",
        "currency",
        to_number("price").alias("price"),
    )
    deduped = last_per_key(
        priced.dropna(subset=["url", "price"]), ["url", "exported_at"], "row_id"
    )
    numbered = with_row_number(deduped, ["exported_at"], ["url"])
    next_observations = numbered.selectExpr(
        "url", "position - 1 AS position", "(exported_at, price, currency) AS next"
    )
    return numbered.join(next_observations, ["url", "position"], "left")


def price_periods(offers: DataFrame) -> DataFrame:
    """Return each URL's periods of constant price and currency, compared with the previous one."""
    return aggregate_price_periods(observations_by_period(offers))


def observations_by_period(offers: DataFrame) -> DataFrame:
    """Return ``price_observations`` with a ``period_no`` column.

    Within each URL, the number increments whenever the price or currency changes.
    """
    change_flag = (
        "int(NOT (price <=> next.price AND currency <=> next.currency)) AS closes"
    )
    flagged = materialize(price_observations(offers).selectExpr("*", change_flag))
    cumulative = with_running_total(
        flagged, F.col("closes"), ["position"], ["url"], "closed"
    )
    return cumulative.selectExpr(
        "* EXCEPT (closed, closes)", "closed - closes + 1 AS period_no"
    )


def aggregate_price_periods(observations: DataFrame) -> DataFrame:
    """Compute ``price_periods`` from the output of ``observations_by_period``."""
    periods = materialize(
        observations.groupBy("url", "period_no", "price", "currency").agg(
            F.expr("min(exported_at) AS valid_from"),
            F.expr("max_by(next.exported_at, position) AS valid_to"),
            F.expr("max(exported_at) AS last_seen_at"),
            F.expr("count(*) AS times_seen"),
        )
    )
    previous = periods.selectExpr(
        "url", "period_no + 1 AS period_no", "(price, currency) AS old"
    )
    return (
        periods.join(previous, ["url", "period_no"], "left")
        .withColumn(
            "previous_price", F.expr("if(currency <=> old.currency, old.price, NULL)")
        )
        .drop("old")
        .withColumn(
            "price_ratio",
            F.expr(
                "if(price > 0 AND previous_price > 0, price / previous_price, NULL)"
            ),
        )
    )


def prices_at_post_time(
    posts: DataFrame,
    offers: DataFrame,
    matches: DataFrame,
    among: linking.SkewSource = None,
) -> DataFrame:
    """Summarize offer prices as of ``posted_at`` for each typed post and product in its image.

    An offer is active from its observation until the URL's next one, and is included only if it is
    in the product's currency. To avoid joining posts to individual offers, each product's timeline
    is split into epochs at offer changes, and prices are aggregated once per epoch that has a post.
    """
    offer_currencies = offers.select("product_id", "row_id", "currency").dropna()
    currencies = materialize(
        first_per_key(offer_currencies, ["product_id"], "row_id").drop("row_id")
    )
    image_products = lookup_join(
        linking.image_products(matches), currencies, "product_id"
    )
    links = materialize(
        linking.join_by_image(posts, image_products, "inner", among).select(
            "row_id", "product_id", "posted_at", "likes", "currency"
        )
    )
    intervals = materialize(
        lookup_join(
            price_observations(offers),
            currencies,
            ["product_id", "currency"],
            "left_semi",
        )
        .selectExpr(
            "product_id", "price", "exported_at", "next.exported_at AS replaced_at"
        )
        .groupBy("product_id", "price", "exported_at", "replaced_at")
        .count()
    )
    change_epochs, post_epochs = _assign_epochs(intervals, links)

    def with_epoch(df: DataFrame, ts_col: str, name: str) -> DataFrame:
        return lookup_join(
            df, change_epochs.toDF("product_id", ts_col, name), ["product_id", ts_col]
        )

    bounded = intervals.withColumn(
        "replaced_at", F.expr(f"coalesce(replaced_at, {_OPEN_END_TIMESTAMP})")
    )
    active_offers = (
        with_epoch(
            with_epoch(bounded, "exported_at", "after"), "replaced_at", "through"
        )
        .where("after < through")
        .withColumn("epoch", F.expr("explode(sequence(after + 1, through))"))
        .groupBy("product_id", "epoch", "price")
        .agg(F.sum("count").alias("count"))
    )
    aggs = (
        "sum(count) AS offer_count",
        "min(price) AS min_price",
        "max(price) AS max_price",
    )
    prices = histogram_median(
        active_offers, ["product_id", "epoch"], "price", *map(F.expr, aggs)
    )
    prices_by_time = lookup_join(post_epochs, prices, ["product_id", "epoch"], "inner")
    return salted_join(
        links, prices_by_time, ["product_id", "posted_at"], ["row_id"]
    ).selectExpr(
        *links.columns,
        "coalesce(offer_count, 0) AS offer_count",
        "min_price",
        "median AS median_price",
        "max_price",
    )


def _assign_epochs(
    intervals: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Map each product's offer changes and post timestamps to epochs.

    Returns the number of epochs with posts before each change, and each post timestamp's epoch.
    """
    keys, order = ["product_id"], ["at", "is_post"]
    boundaries = f"explode(array(exported_at, coalesce(replaced_at, {_OPEN_END_TIMESTAMP}))) AS at"
    events = intervals.selectExpr("product_id", boundaries, "0 AS is_post").union(
        links.selectExpr("product_id", "posted_at", "1").dropna()
    )
    segments = materialize(
        with_running_total(
            events.distinct(), 1 - F.col("is_post"), order, keys, "stretch"
        )
    )
    segment_usage = segments.groupBy("product_id", "stretch").agg(
        F.max("is_post").alias("used")
    )
    epochs = with_running_total(
        segment_usage, F.col("used"), ["stretch"], keys, "epoch"
    )
    event_epochs = materialize(
        salted_join(segments, epochs, ["product_id", "stretch"], ["at"])
    )
    return (
        event_epochs.where("is_post = 0").selectExpr(
            "product_id", "at", "epoch - used"
        ),
        event_epochs.where("is_post = 1").selectExpr(
            "product_id", "at AS posted_at", "epoch"
        ),
    )
