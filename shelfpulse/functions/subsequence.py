"""Vectorized longest common subsequence (LCS) computation for batches of text pairs.

Spark has no LCS function (``levenshtein`` counts a substitution as one edit, not two), so tasks
compute it with numpy. Seaweed combing (Tiskin, "Semi-local string comparison", 2008) computes the
LCS length for the two full texts and for every window of the longer one in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Characters per combing chunk, sized so that the work arrays fit in a core's cache.
CHUNK_CHARACTERS = 150_000
# Maximum pairs per ``lcs_upper_bound`` chunk, and the minimum for vectorization to pay off.
CHUNK_PAIRS = 8_000
FEW_PAIRS = 100
# Character positions encoded in one machine word.
_WORD_BITS = 62


def text_lengths(texts) -> np.ndarray:
    """Return the length of each text in code points."""
    return np.fromiter(map(len, texts), np.int64, len(texts))


def code_points(texts) -> np.ndarray:
    """Return the concatenated code points of all texts."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the run lengths in ``counts`` into each item's run index and offset in that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - (counts.cumsum() - counts)[run_ids]


def chunk_by_size(buckets, sizes, costs, budget: int) -> Iterator[np.ndarray]:
    """Yield per-bucket chunks of item indices, sorted by size, each costing about ``budget``."""
    # Downcast the keys, because numpy radix-sorts small integer types in linear time.
    keys = [
        key.astype(np.min_scalar_type(key.max(initial=0))) for key in (sizes, buckets)
    ]
    order = np.lexsort(keys)
    costs = np.broadcast_to(costs, len(sizes))
    for indices in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
        yield from filter(
            len, np.array_split(indices, costs[indices].sum() // budget + 1)
        )


class TextPairs(NamedTuple):
    """Pairs of non-empty texts with their lengths, the shorter text of each pair first."""

    shorter: np.ndarray
    longer: np.ndarray
    short: np.ndarray
    long: np.ndarray

    def where(self, selector: np.ndarray) -> TextPairs:
        return TextPairs(*(values[selector] for values in self))


def make_text_pairs(left: np.ndarray, right: np.ndarray) -> TextPairs:
    """Pair two arrays of texts element-wise."""
    sizes = text_lengths(left), text_lengths(right)
    swap = sizes[0] > sizes[1]
    texts = np.where(swap, right, left), np.where(swap, left, right)
    return TextPairs(*texts, np.minimum(*sizes), np.maximum(*sizes))


def lcs_length(pairs: TextPairs) -> np.ndarray:
    """Return the length of each pair's longest common subsequence."""
    lcs_lengths = np.zeros_like(pairs.short)
    for chunk, origins in _comb_in_chunks(pairs):
        lcs_lengths[chunk] = (origins == 0).sum(axis=0)
    return lcs_lengths


def lcs_upper_bound(left: np.ndarray, right: np.ndarray, rows, columns) -> np.ndarray:
    """Return an upper bound on the LCS length of each pair ``(left[rows], right[columns])``."""
    bounds = _LcsUpperBounds(left, right, rows, columns)
    return bounds.within(np.arange(len(rows)), 0, bounds.right_sizes)


class _LcsUpperBounds:
    """Upper bounds on the LCS length between left texts and spans of right texts.

    Hyyro's bit-parallel method (2004) is far cheaper than combing if each left text appears in
    many pairs. Characters with the same lowest seven bits are treated as equal.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, rows, columns):
        (rows, left_symbols, left_sizes, left_starts), (
            columns,
            self.symbols,
            right_sizes,
            right_starts,
        ) = map(_encode_referenced_texts, (left, right), (rows, columns))
        word_counts = -(-left_sizes // _WORD_BITS)
        table_offsets = 128 * (word_counts.cumsum() - word_counts)
        positions = np.arange(len(left_symbols)) - left_starts.repeat(left_sizes)
        self.masks = np.zeros(128 * word_counts.sum(), np.int64)
        mask_indices = (
            table_offsets.repeat(left_sizes)
            + positions // _WORD_BITS * 128
            + left_symbols
        )
        np.add.at(self.masks, mask_indices, 1 << positions % _WORD_BITS)
        self.words = word_counts[rows]
        self.tables = table_offsets[rows]
        self.firsts = right_starts[columns]
        self.left_sizes = left_sizes[rows]
        self.right_sizes = right_sizes[columns]

    def within(self, pairs: np.ndarray, offsets, widths: np.ndarray) -> np.ndarray:
        """Return the bounds of ``pairs`` for spans of ``widths`` characters at ``offsets``."""
        bounds = np.zeros(len(pairs), np.int64)
        word_counts = self.words[pairs]
        word_mask = (1 << _WORD_BITS) - 1
        table_offsets = self.tables[pairs]
        starts = self.firsts[pairs] + offsets
        span_lengths = np.minimum(self.right_sizes[pairs] - offsets, widths)
        for chunk in chunk_by_size(word_counts, span_lengths, 1, CHUNK_PAIRS):
            if len(chunk) < FEW_PAIRS:
                bounds[chunk] = span_lengths[chunk]
                continue
            table_offset = table_offsets[chunk]
            start = starts[chunk]
            size = span_lengths[chunk]
            state = np.full((word_counts[chunk[0]], len(chunk)), word_mask)
            # Pairs are sorted by span length, so the finished ones form a prefix.
            for position, done in enumerate(
                np.searchsorted(size, np.arange(size[-1]), "right")
            ):
                mask_indices = table_offset[done:] + self.symbols[position:].take(
                    start[done:]
                )
                carry = 0
                for word_index, word in enumerate(state[:, done:]):
                    matched = word & self.masks[128 * word_index :].take(mask_indices)
                    total = word + matched
                    if len(state) > 1:
                        total += carry
                        carry = total >> _WORD_BITS
                    word -= matched
                    word |= total
                    word &= word_mask
            bounds[chunk] = np.bitwise_count(state ^ word_mask).sum(axis=0)
        return bounds


def may_match_window(
    shorter, longer, rows, columns, wanted: np.ndarray, max_lcs: np.ndarray
) -> np.ndarray:
    """Check whether ``longer[columns]`` may contain a window that matches ``shorter[rows]``.

    A match needs an LCS length of at least ``wanted``, a positive fraction of the mean length of
    the window and the shorter text. ``max_lcs`` is a known upper bound on each pair's LCS length.
    The check has no false negatives.
    """
    bounds = _LcsUpperBounds(shorter, longer, rows, columns)
    short_len = bounds.left_sizes
    long_len = bounds.right_sizes
    bound_within = bounds.within
    max_lcs = np.minimum(max_lcs, short_len)
    is_candidate = np.zeros(len(rows), bool)
    pairs = np.flatnonzero(max_lcs >= wanted * short_len)
    max_lcs[pairs] = np.minimum(max_lcs[pairs], bound_within(pairs, 0, long_len[pairs]))
    # Every full-width window is contained in one of these overlapping spans.
    stride = short_len // 2 + 1
    pairs, spans = enumerate_runs(
        ((long_len - short_len) // stride + 1) * (max_lcs >= wanted * short_len)
    )
    span_bounds = bound_within(
        pairs, spans * stride[pairs], (short_len + stride - 1)[pairs]
    )
    is_candidate[pairs[span_bounds >= (wanted * short_len)[pairs]]] = True
    # A window truncated at either end needs a shorter LCS, but only to the extent it is narrower.
    min_lcs = wanted * short_len / (2 - wanted)
    max_width = np.minimum(2 * max_lcs / wanted - short_len, short_len)
    pairs, at_end = enumerate_runs(
        2 * (~is_candidate & (np.floor(max_width) >= min_lcs))
    )
    widths = max_width[pairs].astype(int)
    is_candidate[
        pairs[
            bound_within(pairs, at_end * (long_len[pairs] - widths), widths)
            >= min_lcs[pairs]
        ]
    ] = True
    return is_candidate


def find_best_window(
    pairs: TextPairs, at_least: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the sliding window of each pair's longer text that best matches the shorter text.

    Windows are as long as the shorter text, or truncated at either end. Returns the LCS length
    and the combined length of window and shorter text, for the window that maximizes their ratio.
    A pair whose full texts have an LCS shorter than ``at_least`` gets an LCS length of 0.
    """
    lcs_lengths = np.zeros_like(pairs.short)
    total_lengths = np.ones_like(pairs.short)
    for chunk, origins in _comb_in_chunks(pairs):
        meets_minimum = (origins == 0).sum(axis=0) >= at_least[chunk]
        if not meets_minimum.any():
            continue
        chunk = chunk[meets_minimum]
        origins = origins[:, meets_minimum]
        short_len = pairs.short[chunk]
        long_len = pairs.long[chunk]
        # A column adds one to every window that contains it and starts at or after its origin.
        column, pair = np.nonzero(origins <= np.arange(len(origins))[:, None])
        origin = origins[column, pair]
        left_pad = short_len.max() - 1
        first_start = np.maximum(
            column - short_len[pair] + 1, np.where(origin > 0, origin, -left_pad)
        )
        starts = np.arange(-left_pad, len(origins) + 1)[:, None]
        deltas = np.bincount(
            (first_start + left_pad) * len(chunk) + pair,
            minlength=starts.size * len(chunk),
        )
        deltas[(column + 1 + left_pad) * len(chunk) + pair] -= 1
        window_lcs = deltas.reshape(-1, len(chunk)).cumsum(axis=0)
        window_totals = short_len + np.maximum(
            np.minimum(starts + short_len, long_len) - np.maximum(starts, 0), 0
        )
        best = (window_lcs / window_totals).argmax(axis=0), np.arange(len(chunk))
        lcs_lengths[chunk], total_lengths[chunk] = window_lcs[best], window_totals[best]
    return lcs_lengths, total_lengths


def _encode_referenced_texts(
    texts: np.ndarray, numbers: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Encode the texts at indices ``numbers``; return remapped indices, symbols, sizes and starts."""
    used = np.bincount(numbers, minlength=len(texts)) > 0
    symbols = (code_points(texts[used]) & 127).astype(np.uint8)
    sizes = text_lengths(texts[used])
    return (used.cumsum() - 1)[numbers], symbols, sizes, sizes.cumsum() - sizes


def _comb_in_chunks(pairs: TextPairs) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run seaweed combing on pairs bucketed by length to minimize padding."""
    buckets = np.log2(pairs.long + 32).astype(int) * 64 + np.log2(
        pairs.short + 16
    ).astype(int)
    for chunk in chunk_by_size(buckets, pairs.long, pairs.long, CHUNK_CHARACTERS):
        yield chunk, _comb_seaweeds(*_build_symbol_grids(pairs.where(chunk)))


def _build_symbol_grids(pairs: TextPairs) -> list[np.ndarray]:
    """Encode both sides as compact (position, pair) symbol grids whose padding never matches."""
    row_codes = code_points(pairs.shorter)
    column_codes = code_points(pairs.longer)
    used = np.zeros(max(row_codes.max(), column_codes.max()) + 1, bool)
    used[row_codes] = True
    alphabet = np.flatnonzero(used)
    symbols = np.zeros(len(used), np.min_scalar_type(len(alphabet) + 1))
    symbols[alphabet] = np.arange(2, len(alphabet) + 2)
    grids = []
    for codes, sizes, padding in (
        (row_codes, pairs.short, 1),
        (column_codes, pairs.long, 0),
    ):
        grid = np.full((len(sizes), sizes.max()), padding, symbols.dtype)
        grid[np.arange(sizes.max()) < sizes[:, None]] = symbols.take(codes)
        grids.append(np.ascontiguousarray(grid.T))
    return grids


def _comb_seaweeds(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the origin of the strand exiting each column: a 1-based column, or 0 for a row.

    One strand enters each row and each column. Two that meet in a cell swap directions if the
    characters match or the strands have crossed before. The cells of a diagonal are independent.
    """
    height, width = len(rows), len(columns)
    rows = np.ascontiguousarray(rows[::-1])
    row_strands = np.zeros(rows.shape, np.min_scalar_type(width))
    column_strands = np.repeat(
        np.arange(1, width + 1).astype(row_strands.dtype)[:, None],
        rows.shape[1],
        axis=1,
    )
    for diagonal in range(height + width - 1):
        low = max(0, diagonal - height + 1)
        high = min(width, diagonal + 1)
        band = slice(height - 1 - diagonal + low, height - 1 - diagonal + high)
        horizontal = row_strands[band]
        vertical = column_strands[low:high]
        strand_sum = horizontal + vertical
        vertical *= (rows[band] != columns[low:high]).view(np.uint8)
        np.maximum(vertical, horizontal, out=vertical)
        np.subtract(strand_sum, vertical, out=horizontal)
    return column_strands
