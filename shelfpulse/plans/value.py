"""Pricing analytics: category price indexes, discount engagement and best-value products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.functions.coerce import to_number
from shelfpulse.functions.dates import MICROS_PER_DAY, to_utc_date
from shelfpulse.functions.text import normalize_text
from shelfpulse.operators.aggregates import last_per_key, summarize
from shelfpulse.operators.joins import salted_join
from shelfpulse.operators.ranking import with_running_total
from shelfpulse.operators.skyline import skyline
from shelfpulse.plans import catalog, linking, prices
from shelfpulse.session import materialize

COMPARED_DECIMALS = 6

# Pack two counts into one running total: discounted offers in the high 32 bits, others in the low.
_DISCOUNT_WEIGHT = 1 << 32
_STATES = ("discount", "regular")


def price_index(offers: DataFrame) -> DataFrame:
    """Compute a chained monthly price index (base 100) for each category.

    A URL's closing offer is its latest observation as of month end, however old. It is compared
    with the previous month's only if both have a positive price in the same currency, so currency
    and assortment changes do not affect the index. Months without an observation count as
    unchanged. They are filled in after aggregating by category, to avoid exploding rows per URL.
    """
    month = F.trunc(to_utc_date("exported_at"), "month")
    priced_offers = offers.select(
        "url",
        month.alias("month"),
        "exported_at",
        "row_id",
        "currency",
        "category",
        to_number("price").alias("price"),
    ).dropna(subset=["url", "price"])
    closing_offers = last_per_key(
        priced_offers, ["url", "month"], "exported_at", "row_id"
    )
    url_window = Window.partitionBy("url").orderBy("month")
    end_month = F.add_months(F.max(month), 1)
    same_currency = F.lag("currency").over(url_window) == F.col("currency")
    previous_price = F.lag(F.expr("if(price > 0, price, NULL)")).over(url_window)
    intervals = (
        closing_offers.withColumns(
            {
                "category": normalize_text("category"),
                "earlier": F.when(same_currency, previous_price),
                "until": F.lead("month").over(url_window),
            }
        )
        .where("price > 0 AND currency IS NOT NULL AND category != ''")
        .groupBy("category", "month", "until")
        .agg(
            F.expr("count(*) AS standing"),
            F.expr("count(earlier) AS compared"),
            F.expr("count_if(price > earlier) AS rises"),
            F.expr("count_if(price < earlier) AS falls"),
            F.expr("zeroifnull(sum(ln(price) - ln(earlier))) AS change"),
        )
    )
    last_month = F.add_months(F.coalesce("until", offers.agg(end_month).scalar()), -1)
    monthly_changes = (
        intervals.withColumn("last", last_month)
        .withColumn(
            "month_start", F.expr("explode(sequence(month, last, INTERVAL 1 MONTH))")
        )
        .withColumn("seen", F.expr("int(month_start = month)"))
        .groupBy("category", "month_start")
        .agg(
            F.expr("sum(if(seen = 1, compared, standing)) AS url_count"),
            F.expr("sum(seen * rises) AS rise_count"),
            F.expr("sum(seen * falls) AS fall_count"),
            F.expr("sum(seen * change) AS change"),
        )
    )
    cumulative_log_change = (
        "sum(change / url_count) OVER (PARTITION BY category ORDER BY month_start)"
    )
    return monthly_changes.where("url_count > 0").selectExpr(
        "* EXCEPT (change)",
        "exp(change / url_count) AS monthly_ratio",
        f"100 * exp({cumulative_log_change}) AS price_index",
    )


def discount_engagement(
    posts: DataFrame,
    offers: DataFrame,
    matches: DataFrame,
    among: linking.SkewSource = None,
) -> DataFrame:
    """Compare each product's days, image-linked posts and likes in discount and regular periods.

    A product is discounted while any of its active offers is in a price period that began with a
    price drop, and regular while it has only other active offers. The timeline ends at the latest
    catalog export. ``posts`` must already be typed. Posts and offers are unioned as events on one
    timeline per product rather than joined directly.
    """
    linked_posts = linking.join_by_image(
        posts, linking.image_products(matches), "inner", among
    )
    links = materialize(
        linked_posts.selectExpr("row_id", "product_id", "posted_at AS at", "likes")
    )
    events = (
        _offer_events(offers).union(links.selectExpr("product_id", "at", "0L")).dropna()
    )
    deltas = materialize(
        events.groupBy("product_id", "at").agg(F.sum("step").alias("step"))
    )
    timeline = materialize(
        with_running_total(
            deltas, F.col("step"), ["at"], ["product_id"], "total"
        ).selectExpr(
            "product_id",
            "at",
            f"{_discount_state_expr('total - step')} AS before",
            f"{_discount_state_expr('total')} AS state",
        )
    )
    # A state's total duration is the sum of its end times minus the sum of its start times.
    boundaries = "inline(array((before AS state, 1 AS sign), (state, -1 AS sign)))"
    durations = (
        timeline.selectExpr(
            "product_id", "CAST(unix_micros(at) AS DECIMAL(20)) AS micros", boundaries
        )
        .dropna()
        .groupBy("product_id", "state")
        .agg(F.expr(f"double(sum(sign * micros)) / {MICROS_PER_DAY} AS days"))
    )
    links_with_state = salted_join(
        links, timeline.dropna(subset="state"), ["product_id", "at"], ["row_id"]
    )
    agg_exprs = F.expr("count(*) AS posts"), F.expr("sum(likes) AS likes")
    keys = ["product_id", "state"]
    engagement = summarize(
        links_with_state.dropna(subset="state"), keys, *agg_exprs, median_of="likes"
    )
    pivot_exprs = [
        F.expr(f"max(if(state = '{state}', {metric}, NULL)) AS {state}_{metric}")
        for metric in ("days", "posts", "likes", "median")
        for state in _STATES
    ]
    post_rates = (f"try_divide({state}_posts, {state}_days)" for state in _STATES)
    return (
        durations.join(engagement, keys, "left")
        .groupBy("product_id")
        .agg(*pivot_exprs)
        .fillna(
            0,
            [
                f"{state}_{metric}"
                for state in _STATES
                for metric in ("days", "posts", "likes")
            ],
        )
        .selectExpr(
            "* EXCEPT (discount_median, regular_median)",
            f"try_divide({', '.join(post_rates)}) AS post_lift",
            "try_divide(discount_median, regular_median) AS likes_lift",
        )
    )


def _offer_events(offers: DataFrame) -> DataFrame:
    """Emit start and end events per offer observation, with ``step`` as the running total delta."""
    observations = prices.observations_by_period(offers)
    price_ratios = prices.aggregate_price_periods(observations).select(
        "url", "period_no", "price_ratio"
    )
    end_time = F.coalesce("next.exported_at", offers.agg(F.max("exported_at")).scalar())
    return (
        salted_join(observations, price_ratios, ["url", "period_no"], ["exported_at"])
        .withColumns(
            {
                "end": end_time,
                "weight": F.expr(f"if(price_ratio < 1, {_DISCOUNT_WEIGHT}, 1)"),
            }
        )
        .selectExpr(
            "product_id", "stack(2, exported_at, weight, end, -weight) AS (at, step)"
        )
    )


def _discount_state_expr(total: str) -> str:
    return f"CASE WHEN {total} >= {_DISCOUNT_WEIGHT} THEN 'discount' WHEN {total} > 0 THEN 'regular' END"


def best_value(offers: DataFrame, engagement: DataFrame) -> DataFrame:
    """Return the Pareto-optimal products by price, rating and posts per category and currency.

    The price is the median of a product's positive prices in its first non-null currency. Products
    without a category, such a price or a rating are excluded, and those missing from
    ``engagement`` have zero posts. Products tied on all three metrics are kept or dropped together.
    """
    cleaned_offers = catalog.clean(catalog.filter_identified_offers(offers))
    product_attributes = cleaned_offers.groupBy("product_id").agg(
        normalize_text(F.min_by("category", "row_id")).alias("category"),
        catalog.first_non_null("currency").alias("currency"),
        F.avg("rating").alias("avg_rating"),
    )
    priced_offers = cleaned_offers.where("price > 0 AND currency IS NOT NULL")
    median_prices = summarize(
        priced_offers, ["product_id", "currency"], median_of="price"
    )
    products = materialize(
        product_attributes.where("category != '' AND avg_rating IS NOT NULL")
        .join(median_prices, ["product_id", "currency"])
        .join(engagement.select("product_id", "num_posts"), "product_id", "left")
        .fillna({"num_posts": 0})
        .withColumn("price", F.round("median", COMPARED_DECIMALS))
        .withColumn("rating", F.round("avg_rating", COMPARED_DECIMALS))
    )
    group_keys = ["category", "currency"]
    pareto_front = skyline(products, group_keys, "price", "rating", "num_posts")
    group_sizes = products.groupBy(group_keys).count()
    return salted_join(
        pareto_front, group_sizes, group_keys, ["product_id"], among=products
    ).selectExpr(
        "product_id",
        *group_keys,
        "median AS median_price",
        "avg_rating",
        "num_posts",
        "count AS group_size",
    )
