"""NumPy helpers that represent a batch of texts as flat arrays of bytes, tokens and hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Intermediate arrays are tens of times larger than the text, so batches are sliced to this size.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
IS_NON_WHITESPACE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
# ASCII letters and digits, plus every byte of a non-ASCII character.
IS_ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_NORMALIZATION_TABLE = (
    np.where(IS_ALPHANUMERIC, _BYTES, ord(" ")).astype(np.uint8).tobytes().lower()
)


def plain_words(text: bytes) -> list[bytes]:
    """Split a text into alphanumeric words, lowercasing ASCII letters."""
    return text.translate(_NORMALIZATION_TABLE).split()


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets of each text."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def iter_batch_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` bytes each, without splitting any text."""
    if len(texts):
        starts = run_starts(flat_bytes(texts)[1][:-1] // slice_bytes).tolist()
        yield from map(slice, starts, [*starts[1:], len(texts)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def split_ranges(
    starts: np.ndarray, stops: np.ndarray, max_size: int
) -> tuple[np.ndarray, ...]:
    """Split ranges into chunks of at most ``max_size``; return range indices, starts and stops."""
    offsets = sizes_to_offsets(-((starts - stops) // max_size))
    range_ids = owners(offsets)
    chunk_starts = (
        starts[range_ids] + (np.arange(len(range_ids)) - offsets[range_ids]) * max_size
    )
    return (
        range_ids,
        chunk_starts,
        np.minimum(chunk_starts + max_size, stops[range_ids]),
    )


def token_bounds(
    kinds: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of runs of the same non-zero kind, split at ``offsets``."""
    is_boundary = np.ones(len(kinds) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = is_boundary.nonzero()[0]
    token_runs = kinds[boundaries[:-1]].nonzero()[0]
    return boundaries[token_runs], boundaries[token_runs + 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values >> np.uint64(29)
    mixed ^= values
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return mixed


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into an order-dependent hash."""
    return mix64(first) + second


def token_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each token by its length and its first and last eight bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    sizes = (stops - starts).astype(np.uint64)
    shift = 64 - 8 * np.minimum(sizes, 8)
    head = uint64_view[starts] << shift
    tail = uint64_view[np.maximum(starts, stops - 8)] << shift
    return mix64(chain_hashes(chain_hashes(sizes, head), tail))


def full_token_hashes(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash all bytes of each non-empty token in eight-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    token_ids, chunk_starts, chunk_stops = split_ranges(starts, stops, 8)
    chunks = uint64_view[chunk_starts] << (
        64 - 8 * (chunk_stops - chunk_starts)
    ).astype(np.uint64)
    hashes = mix64(
        mix64(chain_hashes(chunks, (chunk_stops - starts[token_ids]).astype(np.uint64)))
    )
    return np.add.reduceat(hashes, run_starts(token_ids))


def reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling; the final halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values
