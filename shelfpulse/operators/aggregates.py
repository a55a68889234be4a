"""Exact per-key aggregations that use bounded memory regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.operators.columns import quoted
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.key_sketch import KeySketch
from shelfpulse.operators.ranking import top_rows, with_running_total
from shelfpulse.session import materialize, materialize_with_metrics

# Maximum number of values per key held in an aggregation buffer.
MAX_GROUP_ROWS = 1_000_000
# Maximum number of oversized keys whose results are broadcast; enough for 10^11 rows.
MAX_BROADCAST_KEYS = 100_000

_IS_MEDIAN_ROW = (
    "count > 0 AND 2 * _through >= _size AND 2 * (_through - count) <= _size"
)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def latest_values(order_by: str, *columns: str) -> list[Column]:
    """Return aggregates for each column's latest value, by the SQL expressions in ``order_by``."""
    return [F.expr(f"max_by({name}, ({order_by})) AS {name}") for name in columns]


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row per key. The SQL expressions in ``order_by`` must not produce ties."""
    return _pick_per_key("min_by", df, keys, order_by)


def last_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row per key. The SQL expressions in ``order_by`` must not produce ties."""
    return _pick_per_key("max_by", df, keys, order_by)


def _pick_per_key(
    agg_func: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Select one row per key, with one aggregate per column so unused ones can be pruned."""
    sort_key_df = df.selectExpr("*", f"({', '.join(order_by)}) AS _order")
    value_cols = (quoted(name) for name in df.columns if name not in keys)
    aggregates = [
        F.expr(f"{agg_func}({name}, _order) AS {name}") for name in value_cols
    ]
    return sort_key_df.groupBy(*keys).agg(*aggregates)


def summarize(
    df: DataFrame,
    keys: list[str],
    *aggregates: Column,
    median_of: str,
    smallest_of: str | None = None,
    smallest_count: int = 3,
    sketch: KeySketch | None = None,
) -> DataFrame:
    """Aggregate by non-null ``keys``, adding each group's exact median and smallest values.

    ``median`` is the median of ``median_of``; ``smallest`` lists the lowest distinct values of
    ``smallest_of``. Values are collected only for keys with at most ``MAX_GROUP_ROWS`` rows.
    Results for larger keys are precomputed across many tasks and joined back. Finding those keys
    takes an extra pass over the key columns, unless ``sketch`` shows that there are none.
    """
    median_input = median_of
    smallest_input = smallest_of
    precomputed = "NULL"
    hot_keys_df, num_hot_keys = _find_oversized_keys(df, keys, sketch)
    if num_hot_keys:
        apply_hint = (
            F.broadcast if num_hot_keys <= MAX_BROADCAST_KEYS else lambda frame: frame
        )
        hot_rows_df = lookup_join(df, apply_hint(hot_keys_df), keys, "left_semi")
        df = lookup_join(
            df, apply_hint(_distributed_median(hot_rows_df, keys, median_of)), keys
        )
        median_input = f"if(_median IS NULL, {median_of}, NULL)"
        precomputed = "max(_median)"
        if smallest_of:
            distinct_df = hot_rows_df.select(*keys, smallest_of).dropna().distinct()
            smallest_df = top_rows(distinct_df, [smallest_of], smallest_count, keys)
            cutoffs_df = smallest_df.groupBy(*keys).agg(
                F.max(smallest_of).alias("_cutoff")
            )
            df = lookup_join(df, apply_hint(cutoffs_df), keys)
            smallest_input = f"least(_cutoff, {smallest_of})"
    # Sorting an array is several times faster than Spark's median when most groups are small.
    exprs = [
        f"sort_array(collect_list(double({median_input}))) AS _sorted",
        f"{precomputed} AS median",
    ]
    if smallest_of:
        exprs.append(
            f"slice(sort_array(collect_set({smallest_input})), 1, {smallest_count}) AS smallest"
        )
    median = "get(_sorted, (size(_sorted) - 1) >> 1) / 2 + get(_sorted, size(_sorted) >> 1) / 2"
    grouped_df = df.groupBy(*keys).agg(*aggregates, *map(F.expr, exprs))
    return grouped_df.withColumn("median", F.expr(f"coalesce(median, {median})")).drop(
        "_sorted"
    )


def histogram_median(
    counts_df: DataFrame, keys: list[str], column: str, *aggregates: Column
) -> DataFrame:
    """Compute the exact ``median`` per key from a histogram of ``column`` and ``count``.

    Each key is processed by one task, with one row per distinct value regardless of frequency.
    """
    key_window = Window.partitionBy(keys).orderBy(column)
    running_count = F.sum("count").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_count = F.sum("count").over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    median = F.expr(f"avg(if({_IS_MEDIAN_ROW}, double({column}), NULL)) AS median")
    cumulative_df = counts_df.withColumns(
        {"_through": running_count, "_size": total_count}
    )
    return cumulative_df.groupBy(keys).agg(median, *aggregates)


def _find_oversized_keys(
    df: DataFrame, keys: list[str], sketch: KeySketch | None
) -> tuple[DataFrame | None, int]:
    """Return the keys with more than ``MAX_GROUP_ROWS`` rows, and the number of such keys."""
    if sketch and sketch.most_rows <= MAX_GROUP_ROWS:
        return None, 0
    hot_keys_df = (
        df.groupBy(*keys).count().where(F.col("count") > MAX_GROUP_ROWS).select(*keys)
    )
    materialized_df, metrics = materialize_with_metrics(hot_keys_df, count=F.count("*"))
    return materialized_df, metrics["count"]


def _distributed_median(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Compute the median per key from the one or two middle values of its cumulative histogram."""
    counts_df = materialize(df.dropna(subset=column).groupBy(*keys, column).count())
    sizes_df = counts_df.groupBy(*keys).agg(F.sum("count").alias("_size"))
    cumulative_df = with_running_total(
        counts_df, F.col("count"), [column], keys, "_through"
    )
    return (
        lookup_join(cumulative_df, sizes_df, keys, "inner")
        .where(_IS_MEDIAN_ROW)
        .groupBy(*keys)
        .agg(F.avg(column).alias("_median"))
    )
