"""Exact sums and cross-products of integer vectors, computed with popcounts over bit planes.

Within a block of rows, each dimension is shifted to a minimum of 0 and split into bit planes, and
each plane is packed across rows into 64-bit words (O'Neil and Quass, 1997). The cross-product of
two dimensions is then the sum, over their planes ``a`` and ``b``, of ``2 ** (a + b)`` times the
popcount of their AND. All arithmetic is exact, so the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Matrix entries per block of rows, sized so that the block's bit planes fit in the CPU cache.
BLOCK_ENTRIES = 1 << 19
# Arbitrary-precision totals are split into digits of this width so Spark can sum them as longs.
_DIGIT_BITS = 32


def scatter_matrix(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Return the sum of ``outer(v, v)`` as Python ints, where ``v`` is a vector with 1 prepended.

    The first row therefore holds the row count and per-dimension sums. ``vectors`` must have a
    single ``array<long>`` column, which is zero-padded to ``dimensions``. Each task shuffles one
    matrix, regardless of how many rows it reads.
    """
    partial_sums = vectors.mapInArrow(
        partial(_partition_scatter_digits, dimensions=dimensions),
        "cell long, place long, digit long",
    )
    totals = partial_sums.groupBy("cell", "place").sum("digit").toArrow()
    cells, digit_positions, digits = (column.to_numpy() for column in totals.columns)
    upper = np.zeros((dimensions + 1, dimensions + 1), object)
    np.add.at(
        upper.reshape(-1), cells, digits.astype(object) << digit_positions * _DIGIT_BITS
    )
    return upper + np.triu(upper, 1).T


def iter_padded_blocks(vectors: pa.Array, dimensions: int) -> Iterator[np.ndarray]:
    """Yield a batch of long arrays as bounded-size matrices, zero-padding short and null rows."""
    rows_per_block = max(1024, BLOCK_ENTRIES // max(dimensions, 1))
    for start in range(0, len(vectors), rows_per_block):
        chunk = vectors[start : start + rows_per_block]
        block = np.zeros((len(chunk), dimensions), np.int64)
        lengths = chunk.value_lengths().fill_null(0).to_numpy()
        block[np.arange(dimensions) < lengths[:, None]] = chunk.flatten().to_numpy()
        yield block


def cast_to_safe_dtype(values: np.ndarray, max_result: int) -> np.ndarray:
    """Cast to int64 if ``max_result`` fits in it, otherwise to Python ints to avoid overflow."""
    return values.astype(np.int64 if max_result < 1 << 63 else object)


def block_scatter(block: np.ndarray) -> np.ndarray:
    """Compute the equivalent of ``scatter_matrix`` for one in-memory block of rows."""
    column_mins = block.min(axis=0)
    # Unsigned differences are correct even when signed ones would overflow.
    shifted = np.column_stack(
        [np.ones(len(block), np.uint64), (block - column_mins).view(np.uint64)]
    )
    products = _plane_products(_bit_planes(shifted), len(block)).astype(object)
    shifts = np.append(0, column_mins).astype(object)
    sums = products[0]
    return (
        products + np.outer(shifts, sums) + np.outer(sums + len(block) * shifts, shifts)
    )


def _bit_planes(shifted: np.ndarray) -> np.ndarray:
    """Pack a block into uint64 words indexed by dimension, bit position and group of 64 rows."""
    by_dimension = np.ascontiguousarray(
        np.pad(shifted, ((0, -len(shifted) % 64), (0, 0))).T
    )
    planes = [
        np.packbits(by_dimension & np.uint64(1 << bit) != 0, axis=1).view(np.uint64)
        for bit in range(int(shifted.max()).bit_length())
    ]
    return np.stack(planes, axis=1)


def _plane_products(planes: np.ndarray, num_rows: int) -> np.ndarray:
    dimensions, num_bits, _ = planes.shape
    weights = cast_to_safe_dtype(
        np.array([1 << bit for bit in range(num_bits)], object),
        num_rows << 2 * num_bits,
    )
    upper = np.zeros((dimensions, dimensions), weights.dtype)
    for dimension in range(dimensions):
        for plane, weight in zip(planes[dimension], weights):
            popcounts = np.bitwise_count(planes[dimension:] & plane).sum(
                axis=2, dtype=np.int64
            )
            upper[dimension, dimension:] += (
                popcounts.astype(weights.dtype) @ weights * weight
            )
    return upper + np.triu(upper, 1).T


def _partition_scatter_digits(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of a partition's matrix as signed digits by cell and position."""
    total = np.zeros((dimensions + 1, dimensions + 1), object)
    for batch in batches:
        for block in iter_padded_blocks(batch.column(0), dimensions):
            total += block_scatter(block)
    total = np.triu(total).reshape(-1)
    signs = np.where(total < 0, -1, 1)
    remaining = abs(total)
    digit_position = 0
    while len(cells := np.flatnonzero(remaining)):
        digits = signs[cells] * (remaining[cells] & (1 << _DIGIT_BITS) - 1).astype(
            np.int64
        )
        yield pa.record_batch(
            {
                "cell": cells,
                "place": np.full(len(cells), digit_position),
                "digit": digits,
            }
        )
        remaining = remaining >> _DIGIT_BITS
        digit_position = digit_position + 1
