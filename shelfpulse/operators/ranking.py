"""Row numbers, running totals and top-N queries that avoid shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfpulse.session import materialize, get_shuffle_partitions

Order = Sequence[Column | str]


def top_rows(
    df: DataFrame, order_by: Order, limit: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows, overall or per key, with ``rank`` as the first column.

    In both cases, each task keeps only its local top rows before the shuffle.
    """
    rank = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).alias("rank")
    )
    if keys:
        return df.select(rank, "*").where(F.col("rank") <= limit)
    return df.orderBy(*order_by).limit(limit).select(rank, "*")


def with_row_number(
    df: DataFrame, order_by: Order, keys: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``order_by``, for groups of any size."""
    return with_running_total(df, F.lit(1), order_by, keys, name)


def with_running_total(
    df: DataFrame, amount: Column, order_by: Order, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a running total of the integer ``amount`` per key, including the current row.

    Rows are range-partitioned evenly by key and sort order, so a large key spans many partitions.
    Each partition is summed independently, then offset by the key's total in earlier partitions.
    ``df`` is read twice, first to sample the range bounds.
    """
    partitioned_df = _range_partition(df, order_by, keys)
    totals_df = partitioned_df.groupBy("_range", *keys).agg(
        F.sum(amount).alias("_total")
    )
    offset_df = (
        _with_key_offsets(partitioned_df, totals_df, keys)
        if keys
        else _with_offsets(partitioned_df, totals_df)
    )
    running_sum = F.sum(amount).over(_cumulative_window(order_by, keys)) + F.zeroifnull(
        "_offset"
    )
    return (
        _repartition_by_range_id(offset_df)
        .withColumn(name, running_sum)
        .select(*df.columns, name)
    )


def with_running_max(
    df: DataFrame, value: Column, order_by: Order, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a running maximum of ``value``, like ``with_running_total``. ``keys`` cannot be empty."""
    partitioned_df = _range_partition(df, order_by, keys)
    maxima_df = partitioned_df.groupBy("_range", *keys).agg(
        F.max(value).alias("_total")
    )
    offset_df = _with_key_offsets(partitioned_df, maxima_df, keys, F.max)
    running_max = F.greatest(
        F.max(value).over(_cumulative_window(order_by, keys)), "_offset"
    )
    return (
        _repartition_by_range_id(offset_df)
        .withColumn(name, running_max)
        .select(*df.columns, name)
    )


def _range_partition(df: DataFrame, order_by: Order, keys: Sequence[str]) -> DataFrame:
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn("_range", F.spark_partition_id()))


def _cumulative_window(order_by: Order, keys: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Partition by range ID; hashing would put several ranges in one task and leave others idle."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), F.col("_range"))


def _with_offsets(df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add global offsets. There is one total per partition, few enough to inline as a literal."""
    totals_by_range = dict(totals_df.collect())
    offsets = [0]
    for range_id in range(max(totals_by_range, default=0)):
        offsets.append(offsets[-1] + (totals_by_range.get(range_id) or 0))
    return df.withColumn(
        "_offset", F.expr(f"array({', '.join(map(str, offsets))})[_range]")
    )


def _with_key_offsets(
    df: DataFrame, totals_df: DataFrame, keys: Sequence[str], agg_func: Callable = F.sum
) -> DataFrame:
    """Add per-key offsets using a broadcast join.

    Only a partition's first key can continue from an earlier one, so each has at most one offset.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_key = F.struct("_range", *keys)
    offsets_df = totals_df.select(
        join_key.alias("_part"), agg_func("_total").over(window).alias("_offset")
    )
    non_null_offsets_df = offsets_df.where("_offset IS NOT NULL")
    return df.join(F.broadcast(non_null_offsets_df), join_key == F.col("_part"), "left")
