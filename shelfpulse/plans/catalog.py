"""Product-level catalog aggregates. Each row is one offer observation, so products repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.coerce import to_number
from shelfpulse.functions.text import concat_fields, normalize_text
from shelfpulse.operators.aggregates import first_per_key, last_per_key, summarize
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.key_sketch import KeySketch
from shelfpulse.operators.ranking import with_row_number

DESCRIPTION_COLUMNS = ("product_name", "brand", "model", "category")


def search_blob() -> Column:
    """Build the normalized text that posts and listings are matched against."""
    return normalize_text(F.concat_ws(" ", *DESCRIPTION_COLUMNS))


def match_name() -> Column:
    """Build the unnormalized text that product groups are matched against."""
    return concat_fields("brand", "model", "product_name", "category")


def clean(offers: DataFrame) -> DataFrame:
    """Cast ``price`` and ``rating`` to numbers and add ``search_blob`` and ``match_name``."""
    return offers.withColumns(
        {
            "price": to_number("price"),
            "rating": to_number("rating"),
            "search_blob": search_blob(),
            "match_name": match_name(),
        }
    )


def with_optional_columns(catalog: DataFrame) -> DataFrame:
    """Add ``rating`` (null) and ``product_id`` (zero-based row index) if the columns are absent."""
    if "product_id" not in catalog.columns:
        catalog = with_row_number(catalog, ["row_id"], name="product_id")
        catalog = catalog.withColumn("product_id", F.expr("string(product_id - 1)"))
    if "rating" not in catalog.columns:
        catalog = catalog.withColumn("rating", F.lit(None).cast("string"))
    return catalog


def filter_identified_offers(offers: DataFrame) -> DataFrame:
    """Return offers with a non-null ``product_id``."""
    return offers.where("product_id IS NOT NULL")


def first_offers(offers: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each product's first offer, without backfilling nulls."""
    projected = filter_identified_offers(offers).select(
        "product_id", "row_id", *columns
    )
    return first_per_key(projected, ["product_id"], "row_id").drop("row_id")


def product_facts(
    offers: DataFrame, product_sketch: KeySketch | None = None
) -> DataFrame:
    """Aggregate each product's description, price stats, currency and three URLs in one shuffle.

    Prices are pooled across currencies. A sketch of ``product_id`` can avoid a skew detection scan.
    """
    facts = summarize(
        filter_identified_offers(offers).withColumn("price", to_number("price")),
        ["product_id"],
        *(F.expr(f"min_by({name}, row_id) AS {name}") for name in DESCRIPTION_COLUMNS),
        F.expr("min(price) AS min_price"),
        F.expr("max(price) AS max_price"),
        F.expr("avg(price) AS avg_price"),
        first_non_null("currency").alias("currency"),
        median_of="price",
        smallest_of="url",
        sketch=product_sketch,
    )
    return facts.selectExpr(
        "product_id",
        *DESCRIPTION_COLUMNS,
        "min_price",
        "max_price",
        "median AS median_price",
        "avg_price",
        "currency",
        *(f"get(smallest, {n}) AS price_url_{n + 1}" for n in range(3)),
    )


def price_summary(
    offers: DataFrame, product_sketch: KeySketch | None = None
) -> DataFrame:
    """Return each product's min, median and max price, average rating and first non-null URL."""
    summary = summarize(
        filter_identified_offers(offers).withColumn("price", to_number("price")),
        ["product_id"],
        F.expr("min(price) AS price_min"),
        F.expr("max(price) AS price_max"),
        F.avg(to_number("rating")).alias("avg_rating"),
        first_non_null("url").alias("example_url"),
        median_of="price",
        sketch=product_sketch,
    )
    return summary.selectExpr(
        "product_id",
        "price_min",
        "median AS price_median",
        "price_max",
        "avg_rating",
        "example_url",
    )


def medians_by_currency(offers: DataFrame) -> DataFrame:
    """Compute the median price per product and currency as ``catalog_median``."""
    keys = ["product_id", "currency"]
    prices = offers.dropna(subset=keys).select(*keys, to_number("price").alias("price"))
    return summarize(prices, keys, median_of="price").withColumnRenamed(
        "median", "catalog_median"
    )


def price_outliers(offers: DataFrame, factor: float = 10) -> DataFrame:
    """Return offers at least ``factor`` times above or below their product and currency median."""
    prices = offers.select(
        "row_id", "product_id", "currency", "url", to_number("price").alias("price")
    )
    medians = medians_by_currency(offers).where("catalog_median > 0")
    return (
        lookup_join(prices, medians, ["product_id", "currency"], "inner")
        .where(
            f"price >= catalog_median * {factor} OR price * {factor} <= catalog_median"
        )
        .selectExpr(
            *prices.columns, "catalog_median", "price / catalog_median AS price_ratio"
        )
    )


def price_gaps(offers: DataFrame) -> DataFrame:
    """Return the cheapest current offer and price spread for products on multiple marketplaces."""
    required_columns = ["product_id", "currency", "marketplace", "price"]
    history = offers.where("url IS NOT NULL").select(
        "url", "exported_at", "row_id", *required_columns
    )
    latest_offers = last_per_key(history, ["url"], "exported_at", "row_id")
    per_marketplace = (
        latest_offers.dropna(subset=required_columns)
        .withColumn("price", to_number("price"))
        .where("price > 0")
        .groupBy("product_id", "currency", "marketplace")
        .agg(
            F.expr("count(*) AS offers"),
            F.expr("max(price) AS highest"),
            F.expr("min(struct(price, url, marketplace)) AS cheapest"),
        )
    )
    return (
        per_marketplace.groupBy("product_id", "currency")
        .agg(
            F.expr("sum(offers) AS offer_count"),
            F.expr("count(*) AS marketplace_count"),
            F.expr("min(cheapest).price AS min_price"),
            F.expr("max(highest) AS max_price"),
            F.expr("max(highest) / min(cheapest).price AS price_ratio"),
            F.expr("min(cheapest).url AS cheapest_url"),
            F.expr("min(cheapest).marketplace AS cheapest_marketplace"),
        )
        .where("marketplace_count >= 2")
    )


def conflicts(
    offers: DataFrame,
    fields: tuple[str, ...] = ("brand", "model", "category", "currency"),
) -> DataFrame:
    """Return each product's fields with conflicting normalized values, and the most common one."""
    values = filter_identified_offers(offers).unpivot(
        "product_id", list(fields), "field_name", "value"
    )
    counts = values.groupBy(
        "product_id", "field_name", normalize_text("value").alias("value")
    ).count()
    return (
        counts.where("value != ''")
        .groupBy("product_id", "field_name")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr("sum(count) AS offer_count"),
            F.expr("min_by(value, (-count, value)) AS majority_value"),
            F.expr("max(count) AS majority_count"),
        )
        .where("value_count >= 2")
    )


def first_non_null(column: str) -> Column:
    """Build an aggregate for the first non-null value in ``row_id`` order."""
    return F.expr(f"min_by({column}, row_id) FILTER (WHERE {column} IS NOT NULL)")
