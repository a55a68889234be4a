"""The trend report: popularity, growth and catalog match for each category, brand and model.

``signals`` is the output of ``posts.product_signals``. Several functions read it more than
once, so build it with ``materialize_signals`` to avoid recomputation.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfpulse.functions.dates import subtract_months, to_utc_date
from shelfpulse.functions.similarity import TOKEN_SET
from shelfpulse.functions.text import concat_fields, token_set
from shelfpulse.operators.aggregates import (
    first_per_key,
    histogram_median,
    last_per_key,
)
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.key_sketch import KeySketch
from shelfpulse.operators.ranking import top_rows, with_row_number
from shelfpulse.operators.similarity_join import (
    Candidates,
    store_candidates,
    with_best_match,
)
from shelfpulse.plans import catalog
from shelfpulse.plans.posts import Market, product_signals
from shelfpulse.session import materialize, materialize_with_metrics, run_concurrently
from shelfpulse.vocabulary import UNKNOWN

MATCH_THRESHOLD = 75

POPULARITY_SIGNALS = (
    "product_key",
    "product_category",
    "brand",
    "model",
    "attributes",
    "post_id",
    "likes",
    "comments",
)
ALL_SIGNALS = ("row_id", "posted_at", *POPULARITY_SIGNALS)

# Columns concatenated into the text used to match a product key to the catalog.
KEY_TEXT = ("brand", "model", "category", "example_attributes", "product_key")

_GROWTH = "(recent_posts + 1) / (prior_posts + 1) AS trend_growth"


class Periods(NamedTuple):
    """Start times of the recent and prior periods, in microseconds since the Unix epoch."""

    recent: int
    prior: int


def materialize_signals(
    posts: DataFrame, offers: DataFrame, *columns: str, market: Market = Market()
) -> DataFrame:
    """Materialize the given signal columns (all by default), without the post text."""
    return materialize(
        product_signals(posts, offers, market).select(*(columns or ALL_SIGNALS))
    )


def materialize_signals_with_periods(
    posts: DataFrame,
    offers: DataFrame,
    *columns: str,
    market: Market = Market(),
    recent_months: int = 3,
    prior_months: int = 3,
) -> tuple[DataFrame, Periods | None]:
    """Compute ``materialize_signals`` and ``comparison_periods`` in a single pass."""
    signals, metrics = materialize_with_metrics(
        product_signals(posts, offers, market).select(*(columns or ALL_SIGNALS)),
        starts=_period_starts(recent_months, prior_months),
    )
    return signals, _periods(metrics["starts"])


def popularity(signals: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate posts, engagement, mentioned attributes and any ``extra_aggs`` per product key."""
    totals = signals.groupBy("product_key").agg(
        F.expr("count(DISTINCT post_id) AS post_count"),
        F.expr("sum(likes) AS total_likes"),
        F.expr("sum(comments) AS total_comments"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    # Exploding yields one row per attribute, so count only the first row of each post.
    mentions = signals.selectExpr(
        "*", "posexplode_outer(attributes) AS (place, attribute)"
    )
    group_keys = ["product_key", "product_category", "brand", "model"]
    histogram = mentions.groupBy(*group_keys, "likes", "attribute").agg(
        F.expr("count_if(place IS NULL OR place = 0) AS count")
    )
    attributes = F.expr(
        "array_join(sort_array(collect_set(attribute)), ', ') AS example_attributes"
    )
    details = histogram_median(histogram, group_keys, "likes", attributes)
    return totals.join(details, "product_key").selectExpr(
        "product_key",
        "product_category AS category",
        "brand",
        "model",
        "example_attributes",
        "post_count",
        "total_likes",
        "total_comments",
        "median AS median_engagement",
        "total_likes + total_comments AS engagement_score",
        *extra_aggs,
    )


def post_ids(signals: DataFrame) -> DataFrame:
    """Return each key's post IDs as numbered rows, since an array per key would be unbounded."""
    numbered = with_row_number(
        signals.select("product_key", "row_id", "post_id"), ["row_id"], ["product_key"]
    )
    return numbered.select("product_key", "position", "post_id")


def growth(
    signals: DataFrame, recent_months: int = 3, prior_months: int = 3
) -> DataFrame:
    """Compare each key's post count in the months up to the latest post with the prior period.

    Keys with no posts in either period are omitted. If no post has a timestamp, every key is
    returned with a growth of 0.
    """
    periods = comparison_periods(signals, recent_months, prior_months)
    return growth_for_periods(signals, periods, posts="1")


def comparison_periods(
    df: DataFrame, recent_months: int = 3, prior_months: int = 3
) -> Periods | None:
    """Return the two periods anchored at the latest ``posted_at``, or None if there is none."""
    return _periods(df.select(_period_starts(recent_months, prior_months)).first()[0])


def _period_starts(recent_months: int, prior_months: int) -> Column:
    recent = subtract_months(F.max("posted_at"), recent_months)
    return F.struct(
        F.unix_micros(recent), F.unix_micros(subtract_months(recent, prior_months))
    )


def _periods(starts: Row) -> Periods | None:
    return None if starts[0] is None else Periods(*starts)


def growth_for_periods(
    counts: DataFrame, periods: Periods | None, posts: str = "posts"
) -> DataFrame:
    """Compute ``growth`` for the given periods; ``posts`` is a SQL expression for posts per row."""
    if periods is None:
        keys = counts.select("product_key").distinct()
        return keys.selectExpr(
            "*", "0L AS recent_posts", "0L AS prior_posts", "0D AS trend_growth"
        )
    is_recent = f"posted_at >= timestamp_micros({periods.recent})"
    return (
        counts.where(f"posted_at >= timestamp_micros({periods.prior})")
        .groupBy("product_key")
        .agg(
            F.expr(f"sum(if({is_recent}, {posts}, 0)) AS recent_posts"),
            F.expr(f"sum(if({is_recent}, 0, {posts})) AS prior_posts"),
        )
        .selectExpr("*", _GROWTH)
    )


def growth_by_month(
    signals: DataFrame, recent_months: int = 3, prior_months: int = 3
) -> DataFrame:
    """Compute each key's growth as of the first day of every month."""
    month = F.trunc(to_utc_date("posted_at"), "month").alias("month")
    monthly = materialize(signals.groupBy("product_key", month).count())
    last_as_of = monthly.agg(F.add_months(F.max("month"), 1)).scalar()
    return (
        monthly.selectExpr(
            "*", f"explode(sequence(1, {recent_months + prior_months})) AS age"
        )
        .withColumn("as_of", F.add_months("month", "age"))
        .where(F.col("as_of") <= last_as_of)
        .groupBy("product_key", "as_of")
        .agg(
            F.expr(f"sum(if(age <= {recent_months}, count, 0)) AS recent_posts"),
            F.expr(f"sum(if(age > {recent_months}, count, 0)) AS prior_posts"),
        )
        .selectExpr("*", _GROWTH)
    )


def share_of_voice(signals: DataFrame) -> DataFrame:
    """Compute each brand's monthly share of its category's posts and the previous month's share."""
    month = F.trunc(to_utc_date("posted_at"), "month").alias("month_start")
    brands = materialize(
        signals.groupBy(month, "product_category", "brand").agg(
            F.expr("count(*) AS post_rows"),
            F.expr("sum(likes + comments) AS engagement"),
        )
    )

    def lag_one_month(column: str, *keys: str):
        window = Window.partitionBy(*keys).orderBy("month_start")
        is_consecutive = F.lag("month_start").over(window) == F.add_months(
            "month_start", -1
        )
        return F.when(is_consecutive, F.lag(column).over(window))

    totals = brands.groupBy("month_start", "product_category").agg(
        F.sum("post_rows").alias("total")
    )
    totals = totals.withColumn(
        "total_before", lag_one_month("total", "product_category")
    )
    brands = brands.withColumn(
        "rows_before", lag_one_month("post_rows", "product_category", "brand")
    )
    return lookup_join(
        brands, totals, ["month_start", "product_category"], "inner"
    ).selectExpr(
        "month_start",
        "product_category",
        "brand",
        "post_rows",
        "engagement",
        "post_rows / total AS share",
        "coalesce(rows_before, 0) / total_before AS previous_share",
    )


def image_matches(
    signals: DataFrame, offers: DataFrame, post_matches: DataFrame
) -> DataFrame:
    """Match each key to a catalog product using the latest mapping of its first mapped post.

    If that product is missing or unknown, the key is omitted; there is no fallback to later posts.
    """
    mappings = post_matches.where("post_id IS NOT NULL").select(
        "post_id", "row_id", "product_id"
    )
    latest_mappings = last_per_key(mappings, ["post_id"], "row_id").drop("row_id")
    mapped = lookup_join(
        signals.select("product_key", "row_id", "post_id"),
        latest_mappings,
        "post_id",
        "inner",
    )
    first_posts = first_per_key(mapped, ["product_key"], "row_id").where(
        "product_id != ''"
    )
    matched = lookup_join(
        first_posts, catalog.first_offers(offers, "product_name"), "product_id", "inner"
    )
    return matched.selectExpr(
        "product_key",
        "post_id",
        "product_id AS catalog_id",
        "product_name AS catalog_name",
    )


def with_text_match(
    keys: DataFrame, offers: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Add the best offer by text similarity and its score to ``popularity`` rows (read twice)."""
    return _with_offer_match(keys, _offer_texts(offers), threshold)


def _offer_texts(offers: DataFrame) -> DataFrame:
    return offers.select(
        token_set(catalog.match_name()).alias("text"),
        "row_id",
        F.expr("product_id AS catalog_id"),
        F.expr("product_name AS catalog_name"),
    )


def _with_offer_match(
    keys: DataFrame, candidates: Candidates, threshold: float
) -> DataFrame:
    queries = keys.withColumn("text", token_set(concat_fields(*KEY_TEXT)))
    matched = with_best_match(queries, "text", candidates, TOKEN_SET, threshold)
    return matched.select(*keys.columns, "catalog_id", "catalog_name", "score")


def with_catalog_match(
    keys: DataFrame,
    signals: DataFrame,
    offers: DataFrame,
    post_matches: DataFrame | None,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Add one catalog match and its ``source`` to each key: by image, falling back to text."""

    def match_by_image() -> DataFrame:
        if post_matches is None:
            return keys.selectExpr(
                "*", "string(NULL) catalog_id", "string(NULL) catalog_name"
            )
        matches = image_matches(signals, offers, post_matches).drop("post_id")
        return keys.join(matches, "product_key", "left")

    joined, candidates = run_concurrently(
        keys.sparkSession,
        lambda: materialize(match_by_image()),
        lambda: store_candidates(_offer_texts(offers)),
    )
    unmatched = joined.where("catalog_id IS NULL").select(*keys.columns)
    source = F.expr("if(score > 0, 'text_match', 'no_match')")
    return (
        joined.where("catalog_id IS NOT NULL")
        .selectExpr("*", "100D AS score", "'image_match' AS source")
        .unionByName(
            _with_offer_match(unmatched, candidates, threshold).withColumn(
                "source", source
            )
        )
    )


def report(
    signals: DataFrame,
    periods: Periods | None,
    offers: DataFrame,
    post_matches: DataFrame | None,
    threshold: float = MATCH_THRESHOLD,
    top_n: int | None = None,
    product_sketch: KeySketch | None = None,
) -> DataFrame:
    """Return the popularity, growth over ``periods``, catalog match and prices of every key.

    With ``top_n``, only the top keys are matched and reported. Passing ``product_sketch``, a sketch
    of the offers' products, can avoid the scan for skewed keys.
    """

    def build_matched_keys() -> DataFrame:
        keys = popularity(signals, trend_growth=_growth(periods))
        if top_n is not None:
            keys = top_products(keys, top_n).drop("rank")
        keys = keys.withColumn("social_key", F.col("product_key"))
        return with_catalog_match(keys, signals, offers, post_matches, threshold)

    matched, prices = run_concurrently(
        signals.sparkSession,
        build_matched_keys,
        lambda: materialize(catalog.price_summary(offers, product_sketch)),
    )
    return lookup_join(matched, prices, F.expr("catalog_id = product_id"))


def top_products(keys: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` product keys by engagement."""
    return top_rows(keys, _engagement_order(), top_n)


def top_categories(categorized: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` categories of typed posts by distinct post count, including unknown."""
    summary = categorized.groupBy("product_category").agg(
        F.expr("count(DISTINCT post_id) AS post_count"),
        F.expr("sum(likes) AS total_likes"),
        F.expr("sum(comments) AS total_comments"),
        F.expr("sum(likes) / count(*) AS avg_engagement"),
    )
    return top_rows(
        summary,
        [F.desc("post_count"), F.desc("total_likes"), "product_category"],
        top_n,
    )


def unmet_demand(
    signals: DataFrame,
    periods: Periods | None,
    offers: DataFrame,
    post_matches: DataFrame | None,
) -> DataFrame:
    """Return keys with a known category or brand but no catalog match, ranked within category."""
    keys = popularity(signals, trend_growth=_growth(periods))
    recognized = keys.where(f"category != '{UNKNOWN}' OR brand != '{UNKNOWN}'")
    matched = with_catalog_match(recognized, signals, offers, post_matches)
    unmatched = matched.where("source = 'no_match'").select(
        "product_key", "category", "post_count", "engagement_score", "trend_growth"
    )
    return with_row_number(
        materialize(unmatched), _engagement_order(), ["category"], "rank"
    )


def _growth(periods: Periods | None) -> Column:
    """Return ``growth`` as an aggregate expression; null if a key has no posts in either period."""
    if periods is None:
        return F.lit(0.0)
    recent, total = (
        F.count_if(F.unix_micros("posted_at") >= start) for start in periods
    )
    return F.when(total > 0, (recent + 1) / (total - recent + 1))


def _engagement_order() -> list:
    return [F.desc("engagement_score"), F.desc("post_count"), "product_key"]
