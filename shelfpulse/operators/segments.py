"""Candidate pair generation for fuzzy matching of short texts, with no false negatives.

Each candidate is split into segments of a few characters, and its common subsequence with a query
splits the query into corresponding parts. The overall similarity ratio is a weighted mean of the
per-part ratios, so by the pigeonhole principle some part meets the threshold (Li et al., 2011).

That part's common subsequence is its *signature*, which serves as the equi-join key. Candidate
signatures are generated by deleting characters from each segment. Query signatures are generated
from each start position, skipping a few characters.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.operators.bloom import bloom_prefilter
from shelfpulse.operators.columns import literal
from shelfpulse.operators.joins import lookup_join, salted_join
from shelfpulse.operators.key_sketch import KeySketch
from shelfpulse.session import materialize_with_metrics, get_shuffle_partitions

# Longer segments give more selective signatures, but more signatures per query position.
MAX_SEGMENT_LENGTH = 8
MAX_SIGNATURES_PER_POSITION = 200

_CODES = "transform(split(text, ''), letter -> ascii(letter)) AS codes"


def segment_pairs(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    threshold: float,
    num_candidate_chars: int,
) -> DataFrame:
    """Pair each query ``text`` with every ``candidate`` and ``row_id`` that may meet ``threshold``.

    Both inputs must have distinct, non-empty ``text`` values and are read more than once. The
    threshold applies to the plain similarity ratio. ``num_candidate_chars`` is an estimate used
    to size the Bloom filter.
    """
    size = segment_size(threshold)
    num_partitions = get_shuffle_partitions(queries_df.sparkSession)
    index_df = _candidate_signatures(candidates_df, size, threshold)
    # Each position has up to 200 signatures and few match, so drop the rest before the shuffle.
    probe_df = _query_signatures(
        queries_df.repartition(num_partitions, "text"), size, threshold
    )
    probe_df, metrics = materialize_with_metrics(
        bloom_prefilter(probe_df, index_df, "signature", size * num_candidate_chars),
        sketch=KeySketch.metric("signature"),
    )
    sketch = KeySketch.from_metric(metrics["sketch"])
    pairs_df = (
        salted_join(probe_df, index_df, ["signature"], ["digest"], "inner", sketch)
        .where("skipped <= may_skip")
        .where(
            f"200 * least(own_length, length) >= {threshold} * (own_length + length)"
        )
        .select("digest", "row_id")
        .distinct()
    )
    # Queries are shuffled as hashes. Colliding queries only gain each other's candidates.
    query_pairs_df = lookup_join(
        pairs_df, queries_df.selectExpr("xxhash64(text) AS digest", "text"), "digest"
    )
    lookup_df = candidates_df.selectExpr("row_id", "text AS candidate")
    return lookup_join(query_pairs_df, lookup_df, "row_id").select(
        "text", "candidate", "row_id"
    )


def segment_size(threshold: float) -> int:
    """Return the largest segment size that keeps queries within ``MAX_SIGNATURES_PER_POSITION``."""

    def is_within_limit(size: int) -> bool:
        skip_limits = _max_skips_by_overlap(size, threshold).items()
        return (
            sum(comb(overlap - 1 + skips, skips) for overlap, skips in skip_limits)
            <= MAX_SIGNATURES_PER_POSITION
        )

    return max(filter(is_within_limit, range(1, MAX_SEGMENT_LENGTH + 1)))


def _max_skips(size: int, overlap: int, threshold: float) -> int:
    """Return how many query characters can be skipped between those shared with a segment.

    The result is negative if ``threshold`` cannot be met.
    """
    skips = int(200 * overlap / threshold + 1e-9) - size - overlap
    return min(skips, 0) if overlap == 1 else skips


def _max_skips_by_overlap(max_size: int, threshold: float) -> dict[int, int]:
    """Map each overlap length to its highest skip limit, reached when the whole segment matches."""
    return {
        overlap: _max_skips(overlap, overlap, threshold)
        for overlap in range(1, max_size + 1)
    }


def _candidate_signatures(
    candidates_df: DataFrame, max_size: int, threshold: float
) -> DataFrame:
    patterns_by_size = [
        [
            {"offsets": offsets, "may_skip": _max_skips(size, overlap, threshold)}
            for overlap in range(1, size + 1)
            if _max_skips(size, overlap, threshold) >= 0
            for offsets in combinations(range(size), overlap)
        ]
        for size in range(max_size + 1)
    ]
    patterns = literal(
        patterns_by_size, "array<array<struct<offsets: array<int>, may_skip: int>>>"
    )
    return (
        candidates_df.selectExpr("row_id", "length(text) AS length", _CODES)
        .selectExpr("*", f"int(ceil(length / {max_size})) AS segments")
        .selectExpr("*", "explode(sequence(0, segments - 1)) AS segment")
        .selectExpr("*", "int(segment * length DIV segments) AS start")
        .select(
            "*",
            F.inline(
                patterns[F.expr("int((segment + 1) * length DIV segments) - start")]
            ),
        )
        .groupBy(_signature(max_size), "row_id", "length")
        .agg(F.max("may_skip").alias("may_skip"))
    )


def _query_signatures(
    queries_df: DataFrame, max_size: int, threshold: float
) -> DataFrame:
    patterns = [
        {
            "offsets": (0, *tail_offsets),
            "last": last_offset,
            "skipped": last_offset + 1 - overlap,
        }
        for overlap, skips in _max_skips_by_overlap(max_size, threshold).items()
        for tail_offsets in combinations(range(1, overlap + skips), overlap - 1)
        for last_offset in [max(tail_offsets, default=0)]
    ]
    schema = "array<struct<offsets: array<int>, last: int, skipped: int>>"
    return (
        queries_df.selectExpr(
            "xxhash64(text) AS digest", "length(text) AS own_length", _CODES
        )
        .selectExpr("*", "explode(sequence(0, own_length - 1)) AS start")
        .select("*", F.inline(literal(patterns, schema)))
        .where("start + last < own_length")
        .select(_signature(max_size), "digest", "own_length", "skipped")
    )


def _signature(max_size: int) -> Column:
    """Hash the characters at ``offsets`` from ``start``, ignoring nulls."""
    hash_args = ", ".join(
        f"get(codes, start + get(offsets, {n}))" for n in range(max_size)
    )
    return F.expr(f"xxhash64({hash_args}) AS signature")
