"""N-gram index for counting the overlap between a query and each text in a bounded shard.

The index is bit-sliced (O'Neil and Quass, 1997): each n-gram has a bitmap with one bit per indexed
text, and counts are stored as bit planes, least significant first. Each machine word therefore
covers 64 texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd

from shelfpulse.functions.subsequence import code_points, text_lengths, chunk_by_size

# N-grams beyond this limit share index rows. Collisions can only overestimate a count.
INDEX_ROWS = 8192
# Words summed per step, chosen so that a step's bit planes fit in a core's cache.
WORDS_PER_STEP = 12_000


class GramIndex:
    """An index of the characters (``size`` 1) or bigrams (``size`` 2) of ``texts``."""

    def __init__(self, texts: list[str], size: int):
        self.size = size
        text_ids, grams = self._grams(texts)
        gram_ids, vocab = pd.factorize(grams)
        self.known = pd.Index(vocab)
        # The last row stays all zeros, as padding for texts with fewer n-grams than others.
        self.holders = np.zeros(
            (min(len(vocab), INDEX_ROWS) + 1, -(-len(texts) // 64)), np.int64
        )
        np.bitwise_or.at(
            self.holders, (gram_ids % INDEX_ROWS, text_ids // 64), 1 << text_ids % 64
        )

    def overlaps(self, texts: list[str]) -> np.ndarray:
        """Return the shared n-gram counts as bit planes, each indexed by query text and word."""
        text_ids, grams = self._grams(texts)
        gram_ids = self.known.get_indexer(grams)
        sizes = np.bincount(text_ids[gram_ids >= 0], minlength=len(texts))
        gram_ids = np.append(gram_ids[gram_ids >= 0] % INDEX_ROWS, -1)
        starts = sizes.cumsum() - sizes
        num_words = self.holders.shape[1]
        planes = np.zeros(
            (int(sizes.max() + 1).bit_length(), len(texts), num_words), np.int64
        )
        for rows in chunk_by_size(
            np.log2(sizes + 32).astype(int), sizes, num_words, WORDS_PER_STEP
        ):
            slots = np.arange(sizes[rows].max())[:, None]
            ids_by_slot = gram_ids[
                np.where(slots < sizes[rows], starts[rows] + slots, -1)
            ]
            sums = add_bits(self.holders.take(ids, axis=0) for ids in ids_by_slot)
            for plane, bits in zip(planes, sums):
                plane[rows] = bits
        return planes

    def _grams(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and n-gram codes, with a distinct code for each repeat in a text."""
        if self.size == 2:
            # Padding both ends with a space makes the bigrams independent of token order.
            codes = code_points([f" {' '.join(texts)} "])
            grams = (codes[:-1] * 4099 + codes[1:]) & 0xFFFFFF
            sizes = text_lengths(texts) + 1
        else:
            grams = code_points(texts)
            sizes = text_lengths(texts)
        text_ids = np.repeat(np.arange(len(texts)), sizes)
        keys = np.sort(text_ids << 24 | grams)
        indices = np.arange(len(keys))
        repeats = indices - np.maximum.accumulate(
            indices * (np.diff(keys, prepend=-1) != 0)
        )
        return text_ids, keys & 0xFFFFFF | repeats << 24


def to_bit_planes(counts: np.ndarray, depth: int) -> list[np.ndarray]:
    """Pack a count matrix into ``depth`` bit planes, padding columns with an unreachable count."""
    padded = np.pad(
        counts, ((0, 0), (0, -counts.shape[1] % 64)), constant_values=2**depth - 1
    )
    return [
        np.packbits(padded & 1 << bit > 0, 1, "little").view(np.int64)
        for bit in range(depth)
    ]


def counts_at(planes: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Decode the counts at the given (row, column) pairs from the bit planes."""
    words = rows * planes.shape[2] + columns // 64
    bits = columns % 64
    return sum(
        (plane.take(words) >> bits & 1) << level for level, plane in enumerate(planes)
    )


def at_least_mask(
    planes: np.ndarray, threshold_planes: Iterable[np.ndarray]
) -> np.ndarray:
    """Return a bit mask of the cells whose count in ``planes`` is at least their threshold."""
    mask = -1
    for count_bits, threshold_bits in zip(planes, threshold_planes):
        mask = (count_bits & mask) | (~threshold_bits & (count_bits | mask))
    return mask


def find_set_bits(plane: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the set bits."""
    rows, words = np.divmod(np.flatnonzero(plane != 0), plane.shape[1])
    bits = np.unpackbits(plane[rows, words].view(np.uint8), bitorder="little")
    bit_indices = np.flatnonzero(bits.view(bool))
    return rows[bit_indices >> 6], words[bit_indices >> 6] * 64 + (bit_indices & 63)


def add_bits(addends: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Sum bitmaps using carry-save adders and return the bit planes of the result."""
    levels: list[list[np.ndarray]] = []

    def add(carry: np.ndarray, level: int) -> None:
        while level < len(levels) and len(levels[level]) == 2:
            first, second = levels[level]
            sum_bits = first ^ second
            first &= second
            first |= np.bitwise_and(sum_bits, carry, out=second)
            sum_bits ^= carry
            levels[level], carry, level = [sum_bits], first, level + 1
        if level == len(levels):
            levels.append([])
        levels[level].append(carry)

    for addend in addends:
        add(addend, 0)
    for level, pending in enumerate(levels):
        if len(pending) == 2:
            add(np.zeros_like(pending[0]), level)
    return [plane for (plane,) in levels]
