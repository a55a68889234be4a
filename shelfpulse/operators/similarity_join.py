"""Similarity joins: find the best candidate for each text, or link similar texts.

1. Both sides are deduplicated by text, so repeated texts add no cost. The pass that materializes
   them also collects length statistics and a sketch of frequent tokens.
2. If a shared token yields a fixed score, an equi-join on tokens finds each text's first such
   candidate. That score becomes the cutoff for all other candidates. The earliest candidates are
   broadcast, and only texts with no match among them have their tokens shuffled.
3. The approximate join considers only pairs that share one of the candidate's rarest tokens (its
   anchors). An equi-join generates these pairs, unless the token anchors many candidates. Those
   are searched in tiles, so shuffle size scales with the number of texts rather than pairs.
4. For the plain ratio, the exact join finds short candidates with an equi-join on segment
   signatures. Other scorers and longer texts have no such join key, and are routed to candidates
   of compatible length in bounded-size tiles. Within a tile, prefilters (for high cutoffs) and a
   bigram index (for low cutoffs) prune nearly all candidates using a few bit operations per pair.
5. A final aggregation selects the best overall match for each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil, inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.errors import InputError
from shelfpulse.functions.similarity import RATIO, TOKEN_SET, Part, Scorer, similarity
from shelfpulse.operators import tiles
from shelfpulse.operators.aggregates import first_per_key
from shelfpulse.operators.columns import compute_once
from shelfpulse.operators.joins import broadcast_head, lookup_join, salted_join
from shelfpulse.operators.key_sketch import KeySketch
from shelfpulse.operators.ranking import top_rows
from shelfpulse.operators.segments import segment_pairs
from shelfpulse.operators.shard_index import ShardIndex
from shelfpulse.operators.token_overlap import explode_tokens, with_overlap_cutoffs
from shelfpulse.session import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    get_shuffle_partitions,
    materialize_as_parquet,
)

# The approximate join indexes each candidate by this many of its rarest tokens.
ANCHOR_TOKENS = 2
# Anchor tokens with more candidates than this are searched in tiles. Does not affect results.
MAX_CANDIDATES_PER_ANCHOR = 4
# A candidate of this length has so many segments that most texts would match one of them.
LONG_TEXT_LENGTH = 32
# A tile combines batches up to this many bytes of text so they can be indexed together.
BATCH_BYTES = 3_000_000
# Maximum number of token index rows to broadcast. Does not affect results.
EARLY_CANDIDATE_LIMIT = 10_000

_MATCH_SCHEMA = "text string, row_id bigint, score double"


class DistinctTexts(NamedTuple):
    """Materialized ``rows``, one per distinct non-empty ``text``, with size and token statistics.

    When prepared for a scorer with a ``floor``, ``holders`` stores the first candidates per token.
    """

    rows: DataFrame
    sizes: tiles.SizeStatsByKey
    tokens: KeySketch
    floor: Part | None = None
    holders: DataFrame | None = None


Candidates = DataFrame | DistinctTexts
Matcher = Callable[[DataFrame, Candidates, Scorer, float], DataFrame]


def store_candidates(
    candidates: Candidates, scorer: Scorer | None = None
) -> DistinctTexts:
    """Materialize the candidates, for reuse or to prepare them concurrently with the queries.

    Passing ``scorer`` also prepares its token join. The result still works with any scorer.
    """
    if not isinstance(candidates, DistinctTexts):
        candidates = _materialize_texts(first_per_key(candidates, ["text"], "row_id"))
    if scorer is None or scorer.floor in (None, candidates.floor):
        return candidates
    token_index = materialize_as_parquet(
        _first_candidates_per_token(candidates.rows, scorer.floor.stretch),
        "token-holders",
    )
    return candidates._replace(floor=scorer.floor, holders=token_index)


def best_matches(
    texts: DataFrame, candidates: Candidates, scorer: Scorer, threshold: float
) -> DataFrame:
    """Return each distinct text's exact best match, if it scores at least ``threshold``.

    ``texts`` has one column. ``candidates`` has ``text``, a unique ``row_id`` (the lowest breaks
    ties), and any columns to return. The result has ``text``, ``score`` and those columns.
    """
    texts, catalog = _materialize_distinct_sides(texts, candidates, scorer)
    queries = _with_score_cutoffs(texts, catalog, scorer, threshold)
    max_length_ratio = scorer.reach(threshold)
    short_catalog, long_catalog = _split_by_length(
        catalog, LONG_TEXT_LENGTH if scorer == RATIO else 1
    )
    search = partial(_search_best, scorer=scorer)
    matches = _run_tiled_search(
        texts._replace(rows=queries),
        long_catalog,
        max_length_ratio,
        search,
        _MATCH_SCHEMA,
    )
    if short_catalog.sizes:
        max_length = max(stats.longest for stats in short_catalog.sizes.values())
        total_chars = sum(
            stats.texts * stats.longest for stats in short_catalog.sizes.values()
        )
        eligible_texts = texts.rows.where(
            F.length("text") <= max_length * max_length_ratio
        )
        pairs = segment_pairs(
            eligible_texts, short_catalog.rows, threshold, total_chars
        )
        matches = matches.union(
            _score_pairs(pairs.withColumn("score", F.lit(float(threshold))), scorer)
        )
    return _select_best_matches(matches, catalog)


def best_matches_by_overlap(
    texts: DataFrame, candidates: Candidates, scorer: Scorer, threshold: float
) -> DataFrame:
    """``best_matches`` for ``TOKEN_SET``, optimized for texts containing all of a candidate's words.

    Token joins resolve every text that scores 100 and raise the score cutoff for the rest. Only
    the unresolved texts go through the tiled search.
    """
    if scorer != TOKEN_SET:
        raise ValueError("Only the token set score is settled by shared tokens")
    _validate_threshold(threshold)
    texts, catalog = _materialize_distinct_sides(texts, candidates, scorer)
    token_sketch = texts.tokens + catalog.tokens
    queries = materialize(
        with_overlap_cutoffs(texts.rows, catalog.rows, threshold, token_sketch)
    )
    is_resolved = F.expr("score = 100 AND row_id IS NOT NULL")
    unresolved = _materialize_texts(queries.where(~is_resolved))
    search = partial(_search_best, scorer=scorer)
    matches = _run_tiled_search(
        unresolved, catalog, scorer.reach(threshold), search, _MATCH_SCHEMA
    )
    return _select_best_matches(matches.union(queries.where(is_resolved)), catalog)


def likely_matches(
    texts: DataFrame,
    candidates: Candidates,
    scorer: Scorer,
    threshold: float,
    anchor_tokens: int = ANCHOR_TOKENS,
) -> DataFrame:
    """Approximate ``best_matches`` by using each candidate's rarest tokens as blocking keys.

    Every returned match is valid, but a better one is missed if the text contains none of that
    candidate's ``anchor_tokens`` rarest tokens.
    """
    texts, catalog = _materialize_distinct_sides(texts, candidates, scorer)
    queries = materialize_as_parquet(
        _with_score_cutoffs(texts, catalog, scorer, threshold), "barred-texts"
    )
    candidate_texts = catalog.rows.selectExpr("text AS candidate", "row_id")
    # Rescore candidates that set a cutoff through a shared token, as they may score higher.
    pairs = anchored_pairs(
        queries.drop("row_id"), catalog.rows, anchor_tokens
    ).unionByName(lookup_join(queries.dropna(), candidate_texts, "row_id", "inner"))
    frequent_anchor_matches = _match_frequent_anchors(
        queries, catalog.rows, scorer, anchor_tokens, texts.tokens
    )
    return _select_best_matches(
        _score_pairs(pairs, scorer).union(frequent_anchor_matches), catalog
    )


def anchored_pairs(
    queries: DataFrame, catalog: DataFrame, anchor_tokens: int
) -> DataFrame:
    """Pair each query with every ``candidate`` that has an anchor token in the query's ``text``.

    ``_match_frequent_anchors`` handles tokens with over ``MAX_CANDIDATES_PER_ANCHOR`` candidates.
    """
    anchor_index = _build_anchor_index(catalog, anchor_tokens, crowded=False)
    query_tokens = queries.select("*", explode_tokens())
    return salted_join(query_tokens, anchor_index, ["token"], ["text"], "inner").drop(
        "token"
    )


def with_best_match(
    rows: DataFrame,
    text: str,
    candidates: Candidates,
    scorer: Scorer,
    threshold: float,
    matcher: Matcher = best_matches,
) -> DataFrame:
    """Add the best match's columns and ``score`` (nulls and 0 if none). Reads ``rows`` twice."""
    matches = matcher(rows.select(text), candidates, scorer, threshold)
    return lookup_join(rows, matches.withColumnRenamed("text", text), text).fillna(
        {"score": 0.0}
    )


def similarity_links(texts: DataFrame, scorer: Scorer, threshold: float) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full similarity graph.

    ``texts`` has one column of distinct values. A tile returns at most one edge per text, so a
    dense cluster never yields all of its pairs.
    """
    if scorer.floor:
        raise ValueError("Links need a scorer without a fixed score for shared tokens")
    distinct_texts = _materialize_texts(texts.toDF("text"))
    search = partial(_search_links, scorer=scorer, threshold=threshold)
    return _run_tiled_search(
        distinct_texts,
        distinct_texts,
        scorer.reach(threshold),
        search,
        "a string, b string",
    )


def _build_anchor_index(
    catalog: DataFrame, anchor_tokens: int, crowded: bool
) -> DataFrame:
    """Index candidates by rarest tokens, keeping frequent anchors if ``crowded``, else the rest."""
    tokens = catalog.select(
        F.col("text").alias("candidate"), "row_id", explode_tokens()
    )
    tokens_with_counts = lookup_join(tokens, tokens.groupBy("token").count(), "token")
    anchors = top_rows(
        tokens_with_counts, ["count", "token"], anchor_tokens, ["row_id"]
    ).drop("rank", "count")
    selected_tokens = (
        anchors.groupBy("token")
        .count()
        .where((F.col("count") > MAX_CANDIDATES_PER_ANCHOR) == crowded)
    )
    return materialize_as_parquet(
        lookup_join(anchors, selected_tokens, "token", "left_semi"), "anchors"
    )


def _match_frequent_anchors(
    queries: DataFrame,
    catalog: DataFrame,
    scorer: Scorer,
    anchor_tokens: int,
    tokens: KeySketch,
) -> DataFrame:
    """Find each query's best matches among candidates with a frequent anchor that it contains.

    Tokens are hashed into blocks of about one shard each. A text is sent once to each block that
    contains one of its tokens, regardless of the number of candidates in that block.
    """
    anchors = _build_anchor_index(
        catalog, anchor_tokens, crowded=True
    ).withColumnRenamed("candidate", "text")
    (total_weight,) = anchors.select(
        F.sum(F.length("text") + tiles.MIN_TEXT_WEIGHT)
    ).first()
    num_blocks = min(tiles.KEYS, ceil((total_weight or 1) / tiles.SHARD_WEIGHT))
    block_id = F.pmod(F.xxhash64("token"), F.lit(num_blocks)).alias("block")
    candidates = anchors.groupBy("text", "row_id", block_id).agg(
        F.collect_list("token").alias("anchors")
    )
    frequent_tokens = materialize_as_parquet(
        anchors.select("token").distinct(), "crowded-tokens"
    )
    query_tokens = queries.select("*", explode_tokens())
    block_queries = salted_join(
        query_tokens, frequent_tokens, ["token"], ["text"], "inner", tokens
    )
    block_queries = materialize_as_parquet(
        block_queries.select(*queries.columns, block_id).distinct(), "block-visits"
    )
    sizes = tiles.sizes_by(block_queries, "block"), tiles.sizes_by(candidates, "block")
    blocks = [tiles.Block([key], [key]) for key in sorted(sizes[0])]
    search = partial(_search_best, scorer=scorer, anchored=True)
    return tiles.search_tiles(
        block_queries, candidates, *sizes, blocks, search, _MATCH_SCHEMA, key="block"
    )


def _materialize_distinct_sides(
    texts: DataFrame, candidates: Candidates, scorer: Scorer
) -> list[DistinctTexts]:
    return run_concurrently(
        texts.sparkSession,
        partial(_materialize_texts, texts.toDF("text").distinct()),
        partial(store_candidates, candidates, scorer),
    )


def _materialize_texts(distinct: DataFrame) -> DistinctTexts:
    # An observed metric sees each row once, so sample one token per text for the sketch.
    sampled_token = F.expr(
        "split_part(text, ' ', 1 + pmod(hash(text), size(split(text, ' '))))"
    )
    materialized, metrics = materialize_with_metrics(
        distinct, sizes=tiles.size_metric(), tokens=KeySketch.metric(sampled_token)
    )
    sizes = tiles.sizes_from(metrics["sizes"])
    token_sketch = KeySketch.from_metric(metrics["tokens"])
    return DistinctTexts(materialized.where("text != ''"), sizes, token_sketch)


def _split_by_length(
    texts: DistinctTexts, limit: int
) -> tuple[DistinctTexts, DistinctTexts]:
    """Split texts into those shorter than ``limit`` (a power of two) and the rest."""
    short_sizes = {
        key: stats for key, stats in texts.sizes.items() if stats.shortest < limit
    }
    long_sizes = {
        key: stats for key, stats in texts.sizes.items() if key not in short_sizes
    }
    return (
        texts._replace(
            rows=texts.rows.where(f"length(text) < {limit}"), sizes=short_sizes
        ),
        texts._replace(
            rows=texts.rows.where(f"length(text) >= {limit}"), sizes=long_sizes
        ),
    )


def _score_pairs(pairs: DataFrame, scorer: Scorer) -> DataFrame:
    """Return exact scores for the ``text``/``candidate`` pairs that meet their ``score`` cutoff."""
    # Scoring is expensive relative to data size, so small shuffle partitions must not be coalesced.
    pairs = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "text", "row_id"
    ).distinct()
    score = similarity("text", "candidate", scorer, at_least=F.col("score"))
    scored = compute_once(pairs, "exact", score).where("exact >= score")
    return scored.selectExpr("text", "row_id", "exact AS score")


def _run_tiled_search(
    queries: DistinctTexts,
    catalog: DistinctTexts,
    max_length_ratio: float,
    search: tiles.Search,
    schema: str,
) -> DataFrame:
    blocks = _length_blocks(queries.sizes, catalog.sizes, max_length_ratio)
    return tiles.search_tiles(
        queries.rows, catalog.rows, queries.sizes, catalog.sizes, blocks, search, schema
    )


def _validate_threshold(threshold: float) -> None:
    if not 0 < threshold <= 100:
        raise InputError(
            f"A similarity threshold lies above 0 and up to 100, not at {threshold}"
        )


def _with_score_cutoffs(
    texts: DistinctTexts, catalog: DistinctTexts, scorer: Scorer, threshold: float
) -> DataFrame:
    """Add each text's ``score`` cutoff and the ``row_id`` of the candidate that set it, if any."""
    _validate_threshold(threshold)
    floor = scorer.floor
    if floor is None or floor.top < threshold:
        return texts.rows.selectExpr(
            "*", "bigint(NULL) AS row_id", f"double({threshold}) AS score"
        )
    has_token_index = floor == catalog.floor
    token_index = (
        catalog.holders
        if has_token_index
        else _first_candidates_per_token(catalog.rows, floor.stretch)
    )
    # Drop texts that are too long to match any candidate, to avoid joining their many tokens.
    max_length = max((stats.longest for stats in catalog.sizes.values()), default=0)
    queries = texts.rows.where(F.length("text") / scorer.reach(threshold) <= max_length)
    first_matches = _first_token_matches(
        queries, token_index, floor.stretch, texts.tokens
    )
    return first_matches.selectExpr(
        "*", f"double(if(row_id IS NULL, {threshold}, {floor.top})) AS score"
    )


def _first_token_matches(
    texts: DataFrame,
    holders: DataFrame,
    length_ratio_range: tuple[float, float],
    tokens: KeySketch,
) -> DataFrame:
    """Find each text's lowest ``row_id``, if any, with a shared token and a compatible length.

    The earliest candidates are broadcast: later ones cannot have a lower ``row_id``, and common
    tokens appear early in any catalog. Most texts thus resolve without shuffling a row per token.
    """

    def is_length_compatible(size_col: str) -> Column:
        length_ratio = F.expr(
            f"greatest(own_size, {size_col}) / least(own_size, {size_col})"
        )
        return F.col(size_col).isNotNull() & length_ratio.between(*length_ratio_range)

    def tokenize(rows: DataFrame) -> DataFrame:
        with_length = rows.select("text", F.length("text").alias("own_size"))
        return with_length.select("*", explode_tokens(outer=True))

    is_eligible = (
        ~is_length_compatible("largest")
        & ~is_length_compatible("smallest")
        & is_length_compatible("size")
    )
    min_row_id = F.min("row_id").alias("row_id")
    early_candidates, is_complete = broadcast_head(
        holders, F.asc_nulls_last("row_id"), EARLY_CANDIDATE_LIMIT
    )
    join_condition = F.expr("token = held") & is_eligible
    joined = lookup_join(
        tokenize(texts),
        early_candidates.withColumnRenamed("token", "held"),
        join_condition,
    )
    early_matches = joined.groupBy("text").agg(min_row_id)
    if is_complete:
        return early_matches
    unmatched = early_matches.where("row_id IS NULL")
    fallback_matches = salted_join(
        tokenize(unmatched), holders, ["token"], ["text"], "inner", among=tokens
    )
    fallback_matches = (
        fallback_matches.where(is_eligible)
        .select(unmatched.columns)
        .union(unmatched)
        .groupBy("text")
        .agg(min_row_id)
    )
    return early_matches.where("row_id IS NOT NULL").union(fallback_matches)


def _first_candidates_per_token(
    catalog: DataFrame, length_ratio_range: tuple[float, float]
) -> DataFrame:
    """Return the few candidates per token that can be the first match for some text length.

    Sizes in one band match overlapping ranges of text lengths, so a size is pruned if both a
    smaller and a larger one in its band have an earlier candidate. Remaining rows carry the
    ``smallest`` and ``largest`` earlier size, and are redundant for texts compatible with either.
    """
    first_per_size = (
        catalog.select(explode_tokens(), F.length("text").alias("size"), "row_id")
        .groupBy("token", "size")
        .agg(F.min("row_id").alias("row_id"))
    )
    band_partition = f"PARTITION BY token, floor(log({length_ratio_range[1] / length_ratio_range[0]}, size))"
    window = f"{band_partition} ORDER BY row_id NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return first_per_size.selectExpr(
        "*",
        f"min(size) OVER ({window}) AS smallest",
        f"max(size) OVER ({window}) AS largest",
    ).where("smallest IS NULL OR size NOT BETWEEN smallest AND largest")


def _select_best_matches(scored: DataFrame, catalog: DistinctTexts) -> DataFrame:
    best = first_per_key(scored, ["text"], "-score", "row_id")
    return lookup_join(best, catalog.rows.drop("text"), "row_id").drop("row_id")


def _length_blocks(
    query_sizes: tiles.SizeStatsByKey,
    candidates: tiles.SizeStatsByKey,
    max_length_ratio: float,
) -> list[tiles.Block]:
    blocks = []
    for keys in _pack_adjacent_keys(candidates, tiles.SHARD_WEIGHT):
        min_length, max_length = (
            candidates[keys[0]].shortest / max_length_ratio,
            candidates[keys[-1]].longest * max_length_ratio,
        )
        query_keys = [
            key
            for key, stats in query_sizes.items()
            if stats.longest >= min_length and stats.shortest <= max_length
        ]
        blocks.append(tiles.Block(keys, query_keys))
    return blocks


def _pack_adjacent_keys(sizes: tiles.SizeStatsByKey, capacity: int) -> list[list[int]]:
    """Group adjacent keys up to a total weight of ``capacity``; oversized keys get their own group."""
    groups, group_weight = [], inf
    for key in sorted(sizes):
        if group_weight + sizes[key].weight > capacity:
            groups.append([])
            group_weight = 0
        groups[-1].append(key)
        group_weight += sizes[key].weight
    return groups


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Yield batches of at most ``size`` rows, combining small ones up to ``BATCH_BYTES``."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        for chunk in (
            batch[start : start + size] for start in range(0, len(batch), size)
        ):
            if buffer and (
                num_rows + len(chunk) > size
                or num_bytes + chunk["text"].nbytes > BATCH_BYTES
            ):
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer, num_rows, num_bytes = [], 0, 0
            buffer.append(chunk)
            num_rows = num_rows + len(chunk)
            num_bytes = num_bytes + chunk["text"].nbytes
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _search_best(
    shard: pa.Table,
    batches: Iterator[pa.RecordBatch],
    scorer: Scorer,
    anchored: bool = False,
):
    shard = shard.sort_by("row_id")
    index = ShardIndex(shard["text"].to_pylist(), scorer)
    row_ids = shard["row_id"].to_numpy()
    anchor_filter = (
        partial(_has_anchor, shard["anchors"].to_pylist()) if anchored else None
    )
    for batch in _rebatch(batches, index.batch_size):
        best_indices, scores = index.best(
            batch["text"].to_pylist(), batch["score"].to_numpy(), anchor_filter
        )
        matches = {
            "text": batch["text"],
            "row_id": row_ids[best_indices],
            "score": scores,
        }
        yield pa.record_batch(matches).filter(best_indices >= 0)
        # The candidate that set a text's cutoff may be the best match, so its shard emits it too.
        cutoff_matches = batch.filter(pc.is_in(batch["row_id"], pa.array(row_ids)))
        yield pa.record_batch({name: cutoff_matches[name] for name in matches})


def _has_anchor(anchors: list[list[str]], text: str, candidate: int) -> bool:
    return any(f" {token} " in f" {text} " for token in anchors[candidate])


def _search_links(
    shard: pa.Table, batches: Iterator[pa.RecordBatch], scorer: Scorer, threshold: float
):
    """Link each text to one of its matches, and merge all its matches into one component."""
    candidates = shard["text"].combine_chunks()
    index = ShardIndex(candidates.to_pylist(), scorer)
    roots = np.arange(len(candidates))
    for batch in _rebatch(batches, index.batch_size):
        match_indices = np.full(len(batch), -1)
        cutoffs = np.full(len(batch), float(threshold))
        for rows, columns, _ in index.matches(batch["text"].to_pylist(), cutoffs):
            match_indices[rows] = np.where(
                match_indices[rows] < 0, columns, match_indices[rows]
            )
            roots = _update_component_roots(match_indices[rows], columns, roots)
        has_match = match_indices >= 0
        yield pa.record_batch(
            {
                "a": batch["text"].filter(has_match),
                "b": candidates.take(match_indices[has_match]),
            }
        )
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    yield pa.record_batch(
        {"a": candidates.take(non_roots), "b": candidates.take(roots[non_roots])}
    )


def _update_component_roots(
    left: np.ndarray, right: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """Merge new edges into ``roots``, which maps each node to the smallest in its component."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
