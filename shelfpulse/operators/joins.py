"""Joins for fact tables with skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.operators.columns import free_names
from shelfpulse.operators.key_sketch import KeySketch
from shelfpulse.session import configure, get_shuffle_partitions

# Maximum number of rows to broadcast, assuming a few fixed-width columns.
MAX_BROADCAST_ROWS = 1_000_000

_UNREACHABLE_PARTITION_COUNT = 10_000_000


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join to a lookup table, allowing hot keys in ``fact_df`` to be split across tasks.

    Adaptive query execution broadcasts a small lookup and otherwise splits skewed partitions, but
    it can split them only if both sides come directly from a shuffle. A lookup aggregated by the
    join key would keep its partitioning and silently disable skew handling. A no-op ``coalesce``
    hides that partitioning from the planner at no cost.
    """
    configure(fact_df.sparkSession)
    return fact_df.join(lookup_df.coalesce(_UNREACHABLE_PARTITION_COUNT), on, how)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[Column | str],
    how: str = "left",
    among: DataFrame | KeySketch | None = None,
) -> DataFrame:
    """Run a ``lookup_join`` that salts hot keys, regardless of how ``fact_df`` is stored.

    Keys that would fill over half an average partition are salted with a hash of ``salt_by``, and
    their lookup rows are replicated for each salt. Hot keys come from ``among``: a precomputed
    sketch or a DataFrame to sketch, by default ``fact_df``. Sketching takes an extra pass over
    the keys, which is skipped if the lookup is small enough for Spark to broadcast.
    """
    if _is_broadcastable(lookup_df):
        return lookup_join(fact_df, lookup_df, list(keys), how)
    if (fact_keys_df := fact_df.select(*keys)).dtypes != (
        lookup_keys_df := lookup_df.select(*keys)
    ).dtypes:
        # Equal keys of different types hash differently, so cast both sides to their common type.
        casts = {
            key.name: F.col(key.name).cast(key.dataType)
            for key in fact_keys_df.union(lookup_keys_df).schema
        }
        fact_df = fact_df.withColumns(casts)
        lookup_df = lookup_df.withColumns(casts)
        among = None
    if not isinstance(among, KeySketch):
        among = KeySketch.take(fact_df if among is None else among, *keys)
    if not (
        salt_counts := _hot_key_salt_counts(
            among, get_shuffle_partitions(fact_df.sparkSession)
        )
    ):
        return lookup_join(fact_df, lookup_df, list(keys), how)
    salt_map = F.expr(
        f"map({', '.join(f'{key_hash}L, {n}' for key_hash, n in salt_counts.items())})"
    )
    num_salts = F.coalesce(F.try_element_at(salt_map, F.xxhash64(*keys)), F.lit(1))
    (salt_col,) = free_names(["_salt"], fact_df.columns + lookup_df.columns)
    salted_df = fact_df.withColumn(salt_col, F.pmod(F.hash(*salt_by), num_salts))
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup_join(salted_df, replicated_df, [*keys, salt_col], how).drop(salt_col)


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _hot_key_salt_counts(sketch: KeySketch, num_partitions: int) -> dict[int, int]:
    """Return the number of salts per hot key, targeting half an average partition per salt."""
    max_rows = max(1, sketch.rows / (2 * num_partitions))
    return {
        key: math.ceil(n / max_rows)
        for key, n in sketch.heaviest.items()
        if n > max_rows
    }


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is within ``MAX_BROADCAST_ROWS``."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def broadcast_head(
    df: DataFrame, order_by: Column, limit: int
) -> tuple[DataFrame, bool]:
    """Return the rows to broadcast, and whether they are guaranteed to be all of ``df``.

    If ``df`` is too large for Spark to broadcast, its first ``limit`` rows by ``order_by`` are used.
    """
    if _is_broadcastable(df):
        return df, True
    return F.broadcast(df.orderBy(order_by).limit(limit)), False
