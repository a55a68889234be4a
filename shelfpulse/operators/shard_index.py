"""Per-task index over one bounded shard of candidates in a similarity join."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd

from shelfpulse.functions.similarity import AS_WRITTEN, Scorer, Texts, length_ratio
from shelfpulse.operators.gram_index import (
    GramIndex,
    counts_at,
    at_least_mask,
    find_set_bits,
    to_bit_planes,
)
from shelfpulse.operators.sieves import (
    Side,
    find_candidate_pairs,
    coalesce_batches,
    shared_bigram_upper_bound,
    select_prefilter_part,
)

# Batch sizes: overlap counts held in memory at once, and pairs scored at once.
COUNTS_PER_BATCH = 16_000_000
PAIRS_PER_STEP = 200_000
# Minimum number of remaining candidates per text that justifies counting shared characters.
CROWD = 8
# Texts per prefilter batch. Large enough to amortize looking up every candidate in each batch.
PREFILTER_MIN_TEXTS = 40_000


class ShardIndex:
    """Scores each text only against candidates with enough overlap to meet its score threshold."""

    def __init__(self, candidates: list[str], scorer: Scorer):
        # Score without the floor: the token join handles it and has already set the thresholds.
        self.scorer = Scorer(scorer.parts)
        self.floor = scorer.floor
        self.candidates = Texts(candidates, scorer)
        self.side = Side(self.candidates)
        self.counted_texts = max(1, COUNTS_PER_BATCH // len(candidates))
        self.batch_size = PREFILTER_MIN_TEXTS if self.floor else self.counted_texts

    @cached_property
    def characters(self) -> GramIndex:
        return GramIndex(self.candidates.forms[AS_WRITTEN], 1)

    @cached_property
    def bigrams(self) -> GramIndex:
        return GramIndex(self.candidates.forms[AS_WRITTEN], 2)

    def best(
        self,
        texts: list[str],
        thresholds: np.ndarray,
        pair_filter: Callable[[str, int], bool] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and score of the best candidate for each text.

        Ties go to the lowest index, and the index is -1 if no candidate meets the threshold.
        If given, ``pair_filter(text, candidate_index)`` determines which pairs are eligible.
        """
        thresholds = thresholds.copy()
        best_ids = np.full(len(texts), -1)
        for rows, columns, scores in self.matches(texts, thresholds):
            order = np.lexsort((columns, -scores, rows))
            if pair_filter:
                pairs = zip(rows[order].tolist(), columns[order].tolist())
                order = order[
                    np.fromiter((pair_filter(texts[r], c) for r, c in pairs), bool)
                ]
            top_pairs = order[np.diff(rows[order], prepend=-1) != 0]
            rows = rows[top_pairs]
            columns = columns[top_pairs]
            scores = scores[top_pairs]
            is_better = (
                (scores > thresholds[rows])
                | (best_ids[rows] < 0)
                | (columns < best_ids[rows])
            )
            best_ids[rows[is_better]], thresholds[rows[is_better]] = (
                columns[is_better],
                scores[is_better],
            )
        return best_ids, thresholds

    def matches(self, texts: list[str], thresholds: np.ndarray) -> Iterator[tuple]:
        """Yield (text indices, candidate indices, scores) for pairs that meet the text's threshold.

        Likely matches come first, and callers may raise ``thresholds`` between batches to prune
        more pairs. At or above the scorer's floor, a pair may be yielded more than once, in which
        case its highest score applies.
        """
        texts = np.array(texts, object)
        use_prefilter = thresholds >= (self.floor.top if self.floor else np.inf)
        if use_prefilter.any():
            yield from self._sieved(
                texts[use_prefilter], np.flatnonzero(use_prefilter), thresholds
            )
        low_threshold_ids = np.flatnonzero(~use_prefilter)
        for start in range(0, len(low_threshold_ids), self.counted_texts):
            text_ids = low_threshold_ids[start : start + self.counted_texts]
            yield from self._counted(texts[text_ids], text_ids, thresholds)

    def _sieved(
        self, texts: np.ndarray, text_ids: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple]:
        """Yield matches for high thresholds, where per-component prefilters leave few pairs per text."""
        queries = Texts(texts, self.scorer)
        query_features = Side(queries)
        parts_by_prefilter = {}
        for part in (part for part in self.scorer.parts if part.top >= self.floor.top):
            prefilter_part = select_prefilter_part(
                query_features, self.side, part, self.scorer.parts
            )
            parts_by_prefilter[prefilter_part] = (
                *parts_by_prefilter.get(prefilter_part, ()),
                part,
            )
        for part, parts in parts_by_prefilter.items():
            query_sizes = queries.sizes[part.form]
            candidate_sizes = self.candidates.sizes[part.form]
            pair_batches = find_candidate_pairs(
                query_features, self.side, part, self.floor
            )
            for rows, columns in coalesce_batches(pair_batches, PAIRS_PER_STEP):
                reachable = thresholds[text_ids[rows]] <= part.top
                rows = rows[reachable]
                columns = columns[reachable]
                shared_bigrams = shared_bigram_upper_bound(
                    query_features, self.side, rows, columns
                )
                min_sizes = np.minimum(query_sizes[rows], candidate_sizes[columns])
                for batch in _batch_pairs_by_overlap(
                    rows, shared_bigrams / (min_sizes + 1)
                ):
                    min_scores = thresholds[text_ids[rows[batch]]]
                    scores = Scorer(parts).score(
                        queries,
                        self.candidates,
                        rows[batch],
                        columns[batch],
                        min_scores,
                        min_sizes[batch],
                        shared_bigrams[batch],
                    )
                    matched = batch[scores >= min_scores]
                    yield text_ids[rows[matched]], columns[matched], scores[
                        scores >= min_scores
                    ]

    def _counted(
        self, texts: np.ndarray, text_ids: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple]:
        """Yield matches for any threshold by counting the shared bigrams of every text-candidate pair."""
        queries = Texts(texts, self.scorer)
        overlaps = self.bigrams.overlaps(texts)
        pair_mask = at_least_mask(
            overlaps, self._bigrams_needed(queries, thresholds[text_ids], len(overlaps))
        )
        pair_counts = np.bitwise_count(pair_mask.view(np.uint64)).sum(
            axis=1, dtype=np.int64
        )
        is_dense = pair_counts >= CROWD
        char_overlaps = (
            self.characters.overlaps(texts[is_dense]) if is_dense.any() else None
        )
        # Materialize pairs in chunks: each takes one bit in the mask but 100+ bytes once expanded.
        chunk_ids = pair_counts.cumsum() // PAIRS_PER_STEP
        dense_indices = is_dense.cumsum() - 1
        for chunk in np.split(
            np.arange(len(texts)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            rows, columns = find_set_bits(pair_mask[chunk])
            rows = chunk[rows]
            shared_bigrams = counts_at(overlaps, rows, columns)
            shared_chars = queries.sizes[AS_WRITTEN][rows]
            in_dense = is_dense[rows]
            if in_dense.any():
                shared_chars[in_dense] = counts_at(
                    char_overlaps, dense_indices[rows[in_dense]], columns[in_dense]
                )
            for batch in _batch_pairs_by_overlap(rows, shared_bigrams):
                min_scores = thresholds[text_ids[rows[batch]]]
                scores = self.scorer.score(
                    queries,
                    self.candidates,
                    rows[batch],
                    columns[batch],
                    min_scores,
                    shared_chars[batch],
                    shared_bigrams[batch],
                )
                matched = batch[scores >= min_scores]
                yield text_ids[rows[matched]], columns[matched], scores[
                    scores >= min_scores
                ]

    def _bigrams_needed(
        self, queries: Texts, thresholds: np.ndarray, bit_depth: int
    ) -> Iterator[np.ndarray]:
        """Return, as bit planes, the minimum shared bigrams each pair needs to meet its threshold.

        For a given threshold this depends only on lengths, so it is computed once per distinct
        combination of lengths.
        """
        rows, row_codes = _factorize_rows(*queries.sizes.values(), thresholds)
        columns, column_codes = _factorize_rows(*self.candidates.sizes.values())
        sizes = {
            form: (
                queries.sizes[form][rows, None],
                self.candidates.sizes[form][columns],
            )
            for form in self.scorer.forms
        }
        ratios = length_ratio(*sizes[AS_WRITTEN])
        min_bigrams = np.full(ratios.shape, 2.0**bit_depth - 1)
        for part in self.scorer.parts:
            if thresholds.min() <= part.top:
                _, part_min_bigrams = part.evidence(
                    thresholds[rows, None], ratios, *sizes[part.form]
                )
                np.minimum(min_bigrams, part_min_bigrams, out=min_bigrams)
        min_bigrams = np.ceil(min_bigrams.clip(min=0)).astype(
            np.min_scalar_type(2**bit_depth - 1)
        )
        return (
            plane[row_codes]
            for plane in to_bit_planes(
                min_bigrams.take(column_codes, axis=1), bit_depth
            )
        )


def _batch_pairs_by_overlap(
    rows: np.ndarray, overlaps: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of pair indices, starting with each row's highest-overlap pairs."""
    row_max = np.zeros(rows.max(initial=0) + 1, overlaps.dtype)
    np.maximum.at(row_max, rows, overlaps)
    for mask in (overlaps == row_max[rows], overlaps < row_max[rows]):
        yield from np.array_split(
            np.flatnonzero(mask), mask.sum() // PAIRS_PER_STEP + 1
        )


def _factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct value combination, and each row's group code."""
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        codes = pd.factorize(codes * len(column) + pd.factorize(column)[0])[0]
    return np.unique(codes, return_index=True)[1], codes
