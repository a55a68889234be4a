"""PCA whitening: centre embeddings and scale their principal components to unit variance.

Vectors are first quantized to integers, so the scatter matrix (``scatter.py``) is computed and
centred exactly. This avoids precision loss when the mean is much larger than the spread. Only the
final covariance matrix, whose size depends on the dimensions alone, is rounded and decomposed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfpulse.errors import InputError
from shelfpulse.llm.documents import broadcast_model, with_struct_fields
from shelfpulse.llm.scatter import (
    iter_padded_blocks,
    scatter_matrix,
    cast_to_safe_dtype,
)
from shelfpulse.session import configure, materialize_as_parquet

GRID_STEPS = 256
# Limits the size of the matrices that are held in task memory, collected and broadcast.
MAX_DIMENSIONS = 2048

_DEVIATION_DIGITS = 38


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening model fitted on ``count`` distinct quantized vectors with per-dimension ``sums``.

    The columns of ``components`` are unit eigenvectors of the covariance matrix, in descending
    order of ``variances``, and ``explained`` holds their explained variance ratios.
    ``identity_error`` is the maximum absolute difference between the identity matrix and the
    covariance of the whitened training vectors.
    """

    grid_steps: float
    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whiten(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add ``whitened`` (one value per component) and the exact ``deviation`` from the mean.

        For a quantized vector ``x``, ``deviation`` is the sum of ``(count * x - sums) ** 2``, or
        null if it exceeds 38 digits. Both columns are null if ``quantize_vector`` rejects the
        vector or it is longer than every training vector. All rows are kept and transformed
        independently, so duplicate rows get identical results.
        """
        model_bc = broadcast_model(df.sparkSession, self)
        quantized = quantize_vector(column, self.grid_steps)
        valid_vector = F.when(F.size(column) <= len(self.sums), quantized)

        def whiten_batch(vectors: pa.Array) -> pa.Array:
            return model_bc.value.describe(vectors)

        schema = f"whitened array<double>, deviation decimal({_DEVIATION_DIGITS}, 0)"
        return with_struct_fields(df, F.arrow_udf(whiten_batch, schema)(valid_vector))

    def describe(self, vectors: pa.Array) -> pa.StructArray:
        """Compute ``whitened`` and ``deviation`` for a batch of quantized vectors."""
        is_null = vectors.is_null()
        values = [np.zeros(0)]
        deviations = []
        for block in iter_padded_blocks(vectors, len(self.sums)):
            values.append(self.project(block).reshape(-1))
            deviations += [
                d if d < 10**_DEVIATION_DIGITS else None for d in self.deviations(block)
            ]
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(self.variances)
        whitened = pa.ListArray.from_arrays(
            offsets, np.concatenate(values), mask=is_null
        )
        deviation = pa.array(
            deviations, pa.decimal128(_DEVIATION_DIGITS), is_null.to_numpy(False)
        )
        return pa.StructArray.from_arrays(
            [whitened, deviation], ["whitened", "deviation"]
        )

    def project(self, block: np.ndarray) -> np.ndarray:
        """Whiten each row by centring it and projecting it onto the scaled components."""
        deltas, remainders = self._from_mean(block)
        centred = deltas.astype(float) - remainders.astype(float) / max(self.count, 1)
        # Unlike matmul, einsum sums in a fixed order, so equal vectors give bit-identical results.
        return np.einsum(
            "rd,dc->rc", centred, self.components / np.sqrt(self.variances)
        )

    def deviations(self, block: np.ndarray) -> np.ndarray:
        """Return each row's ``deviation`` as a Python integer."""
        deltas, remainders = self._from_mean(block)
        squares = (deltas * deltas).sum(axis=1)
        cross_terms = deltas @ remainders
        scaled = self.count * (
            self.count * squares.astype(object) - 2 * cross_terms.astype(object)
        )
        return scaled + sum(int(remainder) ** 2 for remainder in remainders)

    def _from_mean(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows minus the floor of the mean, and ``count`` times its fractional part."""
        floor_mean, remainders = self.sums // max(self.count, 1), self.sums % max(
            self.count, 1
        )
        max_delta = max(int(block.max(initial=0)), -int(block.min(initial=0)))
        max_delta += abs(floor_mean).max(initial=0)
        upper_bound = len(self.sums) * (max_delta + 1) * max(max_delta, self.count)
        block, floor_mean, remainders = (
            cast_to_safe_dtype(v, upper_bound) for v in (block, floor_mean, remainders)
        )
        return block - floor_mean, remainders


def quantize_vector(vector: Column | str, grid_steps: float = GRID_STEPS) -> Column:
    """Quantize each element ``x`` to ``floor(grid_steps * x)``, clamped to the range of a long.

    Returns null if the vector is null or contains a null or non-finite element.
    """
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * grid_steps))
    )


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    grid_steps: float = GRID_STEPS,
    max_dimensions: int = MAX_DIMENSIONS,
) -> WhiteningModel:
    """Fit the top ``components`` (all by default) on the distinct quantized vectors in ``column``.

    Deduplication keeps a frequent vector from biasing the fit or overloading a task. Vectors that
    ``quantize_vector`` rejects are ignored, and shorter ones are zero-padded to the maximum
    length. Raises ``InputError`` if a vector has more than ``max_dimensions`` elements.

    Zero-variance directions cannot be scaled to unit variance and are dropped, so an empty input
    or a single distinct vector yields no components. Ties in variance follow the solver's order,
    and each component's largest-magnitude element is positive.
    """
    configure(df.sparkSession)
    observation = Observation()
    distinct_df = df.select(quantize_vector(column, grid_steps).alias("x")).distinct()
    training_df = materialize_as_parquet(
        distinct_df.observe(observation, F.max(F.array_size("x")).alias("longest")),
        "vectors",
    )
    training_df = training_df.dropna()
    dimensions = observation.get["longest"] or 0
    if dimensions > max_dimensions:
        raise InputError(
            f"{column} has a vector of {dimensions} entries, over {max_dimensions}"
        )

    scatter = scatter_matrix(training_df, dimensions)
    count, sums = scatter[0, 0], scatter[0, 1:]
    centred = count * scatter[1:, 1:] - np.outer(sums, sums)
    divisor = max(count, 1) ** 2
    variances, axes = _principal_axes((centred / divisor).astype(float), components)
    explained = variances / (np.trace(centred) / divisor)
    model = WhiteningModel(grid_steps, count, sums, axes, variances, explained)
    if not len(variances):
        return model
    error = abs(_whitened_covariance(training_df, model) - np.eye(len(variances))).max()
    return replace(model, identity_error=float(error))


def _principal_axes(
    covariance: np.ndarray, top_k: int | None
) -> tuple[np.ndarray, np.ndarray]:
    variances, axes = np.linalg.eigh(covariance)
    tolerance = variances.max(initial=0) * len(variances) * np.finfo(float).eps
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:top_k]
    signs = [np.sign(max(axes[:, axis], key=abs)) for axis in top_indices]
    return variances[top_indices], axes[:, top_indices] * signs


def _whitened_covariance(training_df: DataFrame, model: WhiteningModel) -> np.ndarray:
    """Compute the covariance matrix of the training vectors after whitening."""
    model_bc = broadcast_model(training_df.sparkSession, model)
    size = len(model.variances) + 1

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for block in iter_padded_blocks(batch["x"], len(model_bc.value.sums)):
                whitened = np.column_stack(
                    [np.ones(len(block)), model_bc.value.project(block)]
                )
                total += whitened.T @ whitened
        yield pa.record_batch(
            {"cell": np.arange(total.size), "moment": total.reshape(-1)}
        )

    partial_sums_df = training_df.mapInArrow(
        accumulate_moments, "cell long, moment double"
    )
    moment_sums = (
        partial_sums_df.groupBy("cell").sum("moment").toArrow().sort_by("cell")
    )
    means = moment_sums[1].to_numpy().reshape(size, size) / model.count
    return means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
