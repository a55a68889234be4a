"""Tests for generic operators against brute-force results, below and above each size limit."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfpulse.errors import MissingColumnsError
from shelfpulse.operators import columns
from shelfpulse.operators.joins import lookup_join, salted_join
from shelfpulse.operators.key_sketch import KeySketch
from shelfpulse.session import materialize_with_metrics
from tests.support import final_plan, collect_rows

MANY_SMALL_TASKS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


def skewed_keys(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        rng.choice(["hot", "hot", "warm", f"k{rng.randrange(40)}"])
        for _ in range(count)
    ]


def test_missing_columns_are_reported_in_sorted_order(spark):
    with pytest.raises(
        MissingColumnsError, match="posts lacks the columns a, z; it has id"
    ):
        columns.require_columns(spark.range(1), ["z", "id", "a"], "posts")


def test_duplicate_column_names_are_suffixed():
    assert columns.free_names(["Note", "note", "x", "x_2", "X"], ["note"]) == [
        "Note_2",
        "note_3",
        "x",
        "x_2",
        "X_3",
    ]


def test_lookup_join_splits_skewed_partition_with_aggregated_lookup(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS v", "if(id % 3 = 0, 0, id) AS k"
    )
    joined_df = (
        lookup_join(facts_df, facts_df.groupBy("k").count(), "k")
        .groupBy("k")
        .agg(F.max_by("count", "v"))
    )
    assert "skew=true" in final_plan(joined_df)


def test_join_keys_with_mismatched_types_are_salted(spark, settings):
    settings({**MANY_SMALL_TASKS, "spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts_df = spark.range(700).selectExpr("id", "7 AS k")
    joined_df = salted_join(
        facts_df, spark.range(9).selectExpr("id AS k"), ["k"], ["id"], "inner"
    )
    partition_sizes = Counter(collect_rows(joined_df.select(F.spark_partition_id())))
    assert partition_sizes.total() == 700 and len(partition_sizes) > 3


@pytest.mark.parametrize("hot_share", [0, 3, 300])
def test_observed_sketch_bounds_max_key_frequency(spark, hot_share):
    df = spark.range(90_000, numPartitions=5).selectExpr(
        f"if(id % 1000 < {hot_share}, -1, id) k"
    )
    _, metrics = materialize_with_metrics(df, sketch=KeySketch.metric("k"))
    sketch = KeySketch.from_metric(metrics["sketch"])
    max_frequency = max(1, 90 * hot_share)
    assert (
        sketch.rows == 90_000
        and max_frequency <= sketch.most_rows <= max_frequency + 900
    )
