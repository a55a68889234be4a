"""Dashboard queries over the product mart: filters, KPIs and rankings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.operators.ranking import top_rows, with_row_number
from shelfpulse.session import materialize

PRESELECTED_CATEGORIES = 5

# Maps each sort column of the product table to its row position column.
SORT_OPTIONS = {
    "num_posts": "position_by_posts",
    "total_likes": "position_by_likes",
    "median_price": "position_by_price",
}
TABLE_COLUMNS = (
    "product_name",
    "brand",
    "model",
    "category",
    "num_posts",
    "total_likes",
    "avg_likes",
    "median_price",
    "currency",
    "price_url_1",
    "price_url_2",
    "price_url_3",
)


@dataclass(frozen=True)
class Filters:
    """Dashboard filter selections. An empty list of categories or brands disables that filter.

    ``categories`` defaults to the mart's first five in sort order; ``price_range`` to unbounded.
    """

    categories: Sequence[str] | None = None
    brands: Sequence[str] = ()
    price_range: tuple[float, float] | None = None
    min_posts: int = 0
    min_likes: int = 0


EMPTY_FILTERS = Filters(categories=())


def apply_filters(mart: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Return products matching all filters, always excluding those with a null median price."""
    predicate = (F.col("num_posts") >= filters.min_posts) & (
        F.col("total_likes") >= filters.min_likes
    )
    price = F.col("median_price")
    category = F.col("category")
    predicate &= (
        price.between(*filters.price_range)
        if filters.price_range
        else price.isNotNull()
    )
    if filters.categories is None:
        categories = mart.select("category").dropna().distinct().orderBy("category")
        last_preselected = (
            categories.limit(PRESELECTED_CATEGORIES).agg(F.max("category")).scalar()
        )
        predicate &= F.coalesce(category <= last_preselected, last_preselected.isNull())
    elif filters.categories:
        predicate &= category.isin(*filters.categories)
    if filters.brands:
        predicate &= F.col("brand").isin(*filters.brands)
    return mart.where(predicate)


def price_bounds(mart: DataFrame) -> DataFrame:
    """Return the price slider bounds: zeros if the mart is empty, nulls if it has no prices."""
    return mart.selectExpr(
        "if(count(*) = 0, 0, min(min_price)) AS price_low",
        "if(count(*) = 0, 0, max(max_price)) AS price_high",
    )


def kpis(mart: DataFrame, view: DataFrame) -> DataFrame:
    """Return one row with the view's product and post counts and the full mart's price bounds."""
    bounds = price_bounds(mart).select(F.struct("*")).scalar().alias("bounds")
    totals = view.selectExpr(
        "count(DISTINCT product_id) AS total_products",
        "coalesce(sum(num_posts), 0) AS total_posts",
    )
    return totals.select("*", bounds).select(*totals.columns, "bounds.*")


def facet_values(mart: DataFrame) -> DataFrame:
    """Return the distinct categories and brands, numbered in sort order within each facet."""
    values = (
        mart.unpivot([], ["category", "brand"], "facet", "facet_value")
        .dropna()
        .distinct()
    )
    return with_row_number(values, ["facet_value"], ["facet"])


def facet_totals(view: DataFrame) -> DataFrame:
    """Compute the grand total and subtotals by category, brand and category-brand pair."""
    # A cube over empty input returns no rows, so add an all-null row to preserve the grand total.
    placeholder = view.sparkSession.range(1, numPartitions=1).select()
    cube = view.unionByName(placeholder, allowMissingColumns=True).cube(
        "category", "brand"
    )
    totals = cube.agg(
        F.expr(
            "elt(int(grouping_id()) + 1, 'category_brand', 'category', 'brand', 'all') AS level"
        ),
        F.expr("count(num_posts) AS total_products"),
        F.expr("coalesce(sum(num_posts), 0) AS total_posts"),
        F.expr("coalesce(sum(total_likes), 0) AS total_likes"),
    )
    return (
        totals.where("category IS NOT NULL OR level IN ('all', 'brand')")
        .where("brand IS NOT NULL OR level IN ('all', 'category')")
        .select(
            "level", "category", "brand", "total_products", "total_posts", "total_likes"
        )
    )


def product_table(view: DataFrame, sort_by: str = "num_posts") -> DataFrame:
    """Return the product table in descending order of ``sort_by``."""
    if sort_by not in SORT_OPTIONS:
        raise ValueError(
            f"Cannot sort by {sort_by}; choose one of {', '.join(SORT_OPTIONS)}"
        )
    ordered = view.orderBy(F.round(sort_by, 6).desc_nulls_last(), "product_id")
    return ordered.select("product_id", *TABLE_COLUMNS)


def table_positions(view: DataFrame) -> DataFrame:
    """Return the product table with each row's position under every sort option.

    The three sort keys are unpivoted and ranked together in one distributed sort of narrow rows.
    """
    table = materialize(view.select("product_id", *TABLE_COLUMNS))
    stacked = table.selectExpr(
        "product_id",
        """stack(3, 'num_posts', num_posts, 0D,
                    'total_likes', total_likes, 0D,
                    'median_price', 0L, round(median_price, 6)) AS (sort_by, count, price)""",
    )
    ranked = with_row_number(
        stacked, [F.desc("count"), F.desc("price"), "product_id"], ["sort_by"]
    )
    positions = ranked.groupBy("product_id").agg(
        *(
            F.expr(f"max(position) FILTER (WHERE sort_by = '{option}') AS {name}")
            for option, name in SORT_OPTIONS.items()
        )
    )
    return positions.join(table, "product_id")


def top_categories(view: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top categories by post count."""
    post_counts = view.dropna(subset="category").groupBy("category").agg(_sum_posts())
    return top_rows(post_counts, [F.desc("num_posts"), "category"], limit)


def top_brands(view: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top brands by post count within each category."""
    post_counts = (
        view.dropna(subset=["category", "brand"])
        .groupBy("category", "brand")
        .agg(_sum_posts())
    )
    ranked = top_rows(post_counts, [F.desc("num_posts"), "brand"], limit, ["category"])
    return ranked.select("category", "rank", "brand", "num_posts")


def recent_activity(view: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top products by recent post count."""
    products = view.select(
        "product_id", "product_name", "recent_post_count", "num_posts"
    )
    return top_rows(products, [F.desc("recent_post_count"), "product_id"], limit)


def _sum_posts():
    return F.expr("sum(num_posts) AS num_posts")
