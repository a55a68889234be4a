"""An FM-index (Ferragina and Manzini, 2000) over one shard of passages, with batched queries."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfpulse.llm.arrays import split_ranges, sizes_to_offsets, run_starts
from shelfpulse.llm.suffix_array import build_lcp_array, build_suffix_array

# Texts are searched in parallel lanes that each cover this many positions, plus an overlap.
_LANE_BITS = 128
_BLOCK_SIZE = 8
_BLOCK_OFFSETS = np.arange(_BLOCK_SIZE)[:, None]


class BitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<i8"
        )
        self.ones_before = np.int32(
            sizes_to_offsets(np.bitwise_count(self.words.view(np.uint64)))
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        lower_bits = self.words[word_idx] & ~(-1 << (positions & 63))
        return self.ones_before[word_idx] + np.bitwise_count(lower_bits)


class _WaveletLevel(NamedTuple):
    """One tree level, holding the bits of symbols >= ``alive``, whose slots start at ``done``."""

    alive: int
    done: int
    below: int
    bits: BitVector
    first_child: int
    shifts: np.ndarray


class WaveletTree:
    """A wavelet tree that stores a sequence within one bit per symbol of its entropy.

    Symbols must be numbered by descending frequency. The tree has the shape of their canonical
    Shannon code, so frequent symbols end near the root and the leaves are in symbol order. Each
    level is one bit vector, with an offset per child node.
    """

    def __init__(self, sequence: np.ndarray):
        counts = np.bincount(sequence)
        depths = np.maximum(1, np.ceil(np.log2(len(sequence) / counts))).astype(
            np.int64
        )
        height = depths[-1]
        symbol_offsets = sizes_to_offsets(counts)
        codebook = sizes_to_offsets(1 << (height - depths))[:-1]
        self.levels = []
        # Codes of equal length are evenly spaced, so only the first of each length is stored.
        self.firsts = run_starts(depths)
        self.first_codes, self.spacings = (
            codebook[self.firsts],
            height - depths[self.firsts],
        )
        codes = codebook[sequence]
        for depth in range(height):
            # Symbols with shorter codes have reached their leaves, which fill the first slots.
            first_active = np.searchsorted(depths, depth, "right")
            bit_shift = height - depth - 1
            level_start = symbol_offsets[first_active]
            prefixes = codes[level_start:] >> bit_shift
            bits = BitVector((prefixes & 1).astype(bool))
            children = np.arange(
                codebook[first_active] >> bit_shift, (codebook[-1] >> bit_shift) + 1
            )
            parent_start = (
                symbol_offsets[np.searchsorted(codebook, (children & ~1) << bit_shift)]
                - level_start
            )
            child_start = symbol_offsets[
                np.searchsorted(codebook, children << bit_shift)
            ]
            child_offsets = child_start - _bit_rank(bits, children & 1, parent_start)
            self.levels.append(
                _WaveletLevel(
                    first_active,
                    level_start,
                    bit_shift,
                    bits,
                    children[0],
                    np.int32(child_offsets),
                )
            )
            slots = (
                _bit_rank(bits, prefixes & 1, np.arange(len(prefixes)))
                + child_offsets[prefixes - children[0]]
            )
            codes[slots] = codes[level_start:].copy()

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """LF-map each row of ``positions``: count all smaller symbols plus earlier equal ones."""
        sort_order = symbols.argsort()
        symbols = symbols[sort_order]
        positions = positions[:, sort_order]
        length_group = self.firsts.searchsorted(symbols, "right") - 1
        codes = self.first_codes[length_group] + (
            symbols - self.firsts[length_group] << self.spacings[length_group]
        )
        for (
            first_active,
            level_start,
            bit_shift,
            bits,
            first_child,
            child_offsets,
        ) in self.levels:
            active = slice(symbols.searchsorted(first_active), None)
            prefixes = codes[active] >> bit_shift
            ranks = _bit_rank(bits, prefixes & 1, positions[:, active] - level_start)
            positions[:, active] = ranks + child_offsets[prefixes - first_child]
        result = np.empty_like(positions)
        result[:, sort_order] = positions
        return result


class BlockMinima:
    """A range-minimum index over small integers. Recursive block minima add 1/7 space overhead."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.min_scalar_type(values.max()))
        if len(values) > _BLOCK_SIZE:
            self.blocks = BlockMinima(
                np.minimum.reduceat(values, range(0, len(values), _BLOCK_SIZE))
            )

    def minimum(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty range ``[low, high)``."""
        minima = self.values.take(np.minimum(low + _BLOCK_OFFSETS, high - 1)).min(
            axis=0
        )
        if len(wide_idx := np.flatnonzero(high - low > _BLOCK_SIZE)):
            tail_minima = self.values.take(high[wide_idx] - 1 - _BLOCK_OFFSETS).min(
                axis=0
            )
            minima[wide_idx] = np.minimum(minima[wide_idx], tail_minima)
            wide_idx = wide_idx[
                low[wide_idx] // _BLOCK_SIZE + 1 < high[wide_idx] // _BLOCK_SIZE
            ]
            inner_minima = self.blocks.minimum(
                low[wide_idx] // _BLOCK_SIZE + 1, high[wide_idx] // _BLOCK_SIZE
            )
            minima[wide_idx] = np.minimum(minima[wide_idx], inner_minima)
        return minima

    def next_below(self, start: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
        """Return the first position with a value below ``limit``, scanning from ``start`` by 1 or -1."""
        is_below = self.values.take(start + step * _BLOCK_OFFSETS, mode="clip") < limit
        positions = start + step * is_below.argmax(axis=0)
        if len(unresolved := np.flatnonzero(~is_below.any(axis=0))):
            block = self.blocks.next_below(
                start[unresolved] // _BLOCK_SIZE + step, limit[unresolved], step
            )
            scan_start = block * _BLOCK_SIZE + (_BLOCK_SIZE - 1) * (step < 0)
            positions[unresolved] = self.next_below(scan_start, limit[unresolved], step)
        return positions


class FMIndex:
    """A substring index over ``symbols``, where each position has an owner ID.

    The text is stored only as its Burrows-Wheeler transform, in a wavelet tree. The index also
    holds the LCP array, used to widen an interval when a match cannot be extended (Ohlebusch et
    al., 2010), and the owner IDs, whose range minima give an interval's lowest owner. With words
    as symbols, the whole index is about as large as the text.
    """

    def __init__(self, symbols: np.ndarray, owners: np.ndarray, cap: int):
        suffix_array = build_suffix_array(symbols)
        self.size, self.cap = len(symbols), cap
        self.transform = WaveletTree(symbols[suffix_array - 1])
        self.shared = BlockMinima(
            np.append(np.minimum(build_lcp_array(symbols, suffix_array), cap), 0)
        )
        self.owners = BlockMinima(owners[suffix_array])

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        owner_limits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search over the texts delimited by ``starts`` and ``stops``.

        For each position, return the capped length of the longest match starting there whose owner
        is below the text's entry in ``owner_limits``, and the lowest such owner if the cap is reached.
        """
        lengths = np.zeros(len(symbols), np.int32)
        sources = np.zeros(len(symbols), np.int32)
        text_idx, lane_start, lane_stop = split_ranges(starts, stops, _LANE_BITS)
        pos = np.minimum(lane_stop + self.cap - 1, stops[text_idx]) - 1
        owner_limits = owner_limits[text_idx]
        interval = np.tile([[0], [self.size]], len(pos))
        match_len = np.zeros(len(pos), np.int64)
        while len(pos):
            narrowed = self.transform.sorted_positions(symbols[pos], interval)
            can_extend = narrowed[0] < narrowed[1]
            can_extend[can_extend] = (
                self.owners.minimum(*narrowed[:, can_extend]) < owner_limits[can_extend]
            )
            interval = np.where(can_extend, narrowed, interval)
            match_len = match_len + can_extend
            should_advance = can_extend | (match_len == 0)

            # Trim the match from the right if it cannot be extended or exceeds the cap.
            parent_lcp = self.shared.values[interval].max(axis=0)
            should_widen = ~can_extend | (parent_lcp == self.cap)
            interval[:, should_widen & (parent_lcp == 0)] = [[0], [self.size]]
            widen_idx = np.flatnonzero(should_widen & (parent_lcp > 0))
            for bound, step in zip(interval, (-1, 1)):
                bound[widen_idx] = self.shared.next_below(
                    bound[widen_idx], parent_lcp[widen_idx], step
                )
            match_len = np.where(
                should_widen, parent_lcp, np.minimum(match_len, self.cap)
            )

            should_record = can_extend & (pos < lane_stop)
            reached_cap = should_record & (match_len == self.cap)
            lengths[pos[should_record]] = match_len[should_record]
            sources[pos[reached_cap]] = self.owners.minimum(*interval[:, reached_cap])
            pos -= should_advance
            if not (active := pos >= lane_start).all():
                lane_state = (
                    pos,
                    lane_start,
                    lane_stop,
                    owner_limits,
                    match_len,
                    interval,
                )
                pos, lane_start, lane_stop, owner_limits, match_len, interval = (
                    arr[..., active] for arr in lane_state
                )
        return lengths, sources


def _bit_rank(bits: BitVector, bit: np.ndarray, positions: np.ndarray) -> np.ndarray:
    ones = bits.rank(positions)
    return np.where(bit, ones, positions - ones)
