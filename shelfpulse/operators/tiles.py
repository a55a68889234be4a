"""Co-partition queries and candidates of the same block into tasks of bounded size.

A block's candidates are hashed into shards that fit in a task's memory, and its queries into
slices that bound a task's running time. A tile pairs one shard with one slice. This splits a
skewed block into many balanced tasks without materializing any row pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfpulse.operators.columns import literal

# A shard's weight is its character count, with each text counted as at least MIN_TEXT_WEIGHT.
SHARD_WEIGHT = 2_000_000
MIN_TEXT_WEIGHT = 40
# Target work per task (query count times shard weight), about one minute of runtime.
TILE_WORK = 2 * 10**11
# Fixed overhead of preparing a query for a shard of any size, in units of shard weight.
QUERY_WORK = 700_000

# Texts are bucketed by length, with four keys per doubling, so there are at most 128 keys.
_KEY, KEYS = "floor(4 * log2(length(text)))", 128
_ROUTES = "array<array<array<struct<first: bigint, shards: bigint, slices: bigint>>>>"


class SizeStats(NamedTuple):
    """The number of ``texts`` for one key, with bounds on their total weight and their lengths."""

    texts: int
    weight: int
    shortest: int
    longest: int


SizeStatsByKey = dict[int, SizeStats]
Search = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Block:
    """Candidates in ``candidate_keys`` and the queries in ``query_keys`` to compare them with."""

    candidate_keys: list[int]
    query_keys: list[int]


def size_metric() -> Column:
    """Build a ``text`` length histogram for ``sizes_from``; exact, as every key has a counter."""
    return F.expr(f"approx_top_k({_KEY}, 256)")


def sizes_from(metric: list[Row] | None) -> SizeStatsByKey:
    sizes = {}
    for key, count in metric or ():
        if key is not None:
            min_length = int(2 ** (key / 4))
            max_length = ceil(2 ** ((key + 1) / 4))
            sizes[key] = SizeStats(
                count, count * max(max_length, MIN_TEXT_WEIGHT), min_length, max_length
            )
    return sizes


def sizes_by(rows: DataFrame, key: str) -> SizeStatsByKey:
    """Collect text size statistics grouped by ``key``, a column of integers below ``KEYS``."""
    length = F.length("text")
    weight = F.sum(F.greatest(length, F.lit(MIN_TEXT_WEIGHT)))
    sizes = rows.groupBy(key).agg(F.count("*"), weight, F.min(length), F.max(length))
    return {bucket: SizeStats(*stats) for bucket, *stats in sizes.collect()}


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    query_sizes: SizeStatsByKey,
    candidate_sizes: SizeStatsByKey,
    blocks: list[Block],
    search: Search,
    schema: str,
    key: str = _KEY,
) -> DataFrame:
    """Run ``search(shard, query_batches)`` on every tile and return the combined results.

    Both sides must have a non-empty ``text`` and are read once. Sizes and blocks are indexed by
    ``key``, which defaults to the text's length bucket.
    """
    spark = queries.sparkSession
    combined = queries.withColumn("is_query", F.lit(True)).unionByName(
        candidates.withColumn("is_query", F.lit(False)), allowMissingColumns=True
    )
    blocks = [block for block in blocks if block.query_keys]
    if not blocks:
        return spark.createDataFrame([], schema).limit(0)
    parallelism = spark.sparkContext.defaultParallelism
    routes, num_tiles = _plan_tiles(blocks, query_sizes, candidate_sizes, parallelism)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = []
        for batch in batches:
            num_candidates = batch["is_query"].false_count
            shard.append(batch[:num_candidates])
            if num_candidates < len(batch):
                if sum(map(len, shard)):
                    yield from search(
                        pa.Table.from_batches(shard),
                        chain([batch[num_candidates:]], batches),
                    )
                return

    tile_ids_sql = """
        IF(is_query,
           sequence(first + pmod(salt, slices) * shards,
                    first + pmod(salt, slices) * shards + shards - 1),
           sequence(first + pmod(salt, shards), first + shards * slices - 1, shards))
    """
    row_routes = literal(routes, _ROUTES)[F.expr("int(is_query)")][
        F.expr(f"int({key})")
    ]
    return (
        combined.select("*", F.xxhash64("text").alias("salt"), F.inline(row_routes))
        .selectExpr(*combined.columns, f"explode({tile_ids_sql}) AS tile")
        .repartitionById(num_tiles, F.col("tile").cast("int"))
        .sortWithinPartitions("is_query", F.length("text"))
        .mapInArrow(search_partition, schema)
    )


def _plan_tiles(
    blocks: list[Block],
    query_sizes: SizeStatsByKey,
    candidate_sizes: SizeStatsByKey,
    parallelism: int,
) -> tuple[list, int]:
    """Return the routes (a block's first tile and shape) by side and key, and the tile count."""
    weights = [
        sum(candidate_sizes[key].weight for key in b.candidate_keys) for b in blocks
    ]
    query_counts = [sum(query_sizes[key].texts for key in b.query_keys) for b in blocks]
    query_costs = [
        weight + ceil(weight / SHARD_WEIGHT) * QUERY_WORK for weight in weights
    ]
    total_work = sum(cost * count for cost, count in zip(query_costs, query_counts))
    work_per_tile = min(TILE_WORK, total_work / parallelism)
    routes = [[[] for _ in range(KEYS)] for _ in range(2)]
    tile_offset = 0
    for block, weight, cost, count in zip(blocks, weights, query_costs, query_counts):
        num_shards = ceil(weight / SHARD_WEIGHT)
        num_slices = max(1, round(count * cost / num_shards / work_per_tile))
        route = {"first": tile_offset, "shards": num_shards, "slices": num_slices}
        for side_routes, keys in zip(routes, (block.candidate_keys, block.query_keys)):
            for key in keys:
                side_routes[key].append(route)
        tile_offset += num_shards * num_slices
    return routes, tile_offset
