"""Scores documents with a support vector machine on naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of n-grams hashed into a fixed number of buckets. Each binary
feature is scaled by its log-count ratio between good and bad documents, and a linear hinge-loss
model is fitted to the result by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm import arrays
from shelfpulse.llm.documents import (
    map_text_batches,
    broadcast_model,
    sample_training_data,
    with_struct_fields,
)
from shelfpulse.session import configure

BUCKET_BITS = 20
# Size limits for the SVM training sample.
MAX_ROWS = 20_000
MAX_BYTES = 32 << 20
PENALTY = 1.0
SMOOTHING = 1.0
REPEAT_NGRAM_TOKENS = 8

# A token is a run of alphanumerics (class 1) or of other non-whitespace characters (class 2).
_TOKEN_KINDS = np.where(arrays.IS_ALPHANUMERIC, 1, 2 * arrays.IS_NON_WHITESPACE).astype(
    np.uint8
)


@dataclass(frozen=True)
class QualityClassifier:
    """Linear model whose ``weights`` and ``bias`` give the log-odds that a document is good."""

    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, computed from the text alone.

        Neither texts nor tokens are truncated. A null or empty text has no features, so its score
        depends only on the bias. Rows are scored independently, so duplicates get the same score.
        """
        model_broadcast = broadcast_model(docs.sparkSession, self)

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [
                _sigmoid(model_broadcast.value.margins(*extract_ngram_features(texts)))
            ]

        return with_struct_fields(docs, map_text_batches(score_batch, "score double"))

    def margins(self, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            arrays.owners(offsets), self.weights[buckets], len(offsets) - 1
        )
        return sums * _l2_row_scales(offsets) + self.bias


def train_quality_classifier(
    labelled: DataFrame,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
    penalty: float = PENALTY,
) -> QualityClassifier:
    """Train on ``text`` and a ``label`` of 0 or 1; rows with any other label are ignored.

    Log-count ratios are computed over all rows except a 10% holdout of texts, which is used to
    calibrate margins into probabilities. The SVM and the calibration are fitted on a sample of at
    most ``max_rows`` distinct, untruncated texts totalling at most ``max_bytes``. Null texts are
    treated as empty. Duplicate rows all count towards the ratios but appear once in the sample.
    With no labelled rows, every score is 0.5.
    """
    configure(labelled.sparkSession)
    examples = labelled.selectExpr("int(label) AS label", "coalesce(text, '') AS text")
    examples = examples.where("label IN (0, 1)")
    is_holdout = F.expr("pmod(xxhash64(text), 10) = 0")
    ratios = log_count_ratios(examples.where(~is_holdout))

    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        buckets, offsets = extract_ngram_features(texts)
        return [pa.ListArray.from_arrays(offsets.astype(np.int32), buckets)]

    sample = sample_training_data(examples, F.lit(0), max_rows, max_bytes)
    sample = with_struct_fields(
        sample, map_text_batches(featurize_batch, "buckets array<int>")
    )
    table = sample.select(
        "draw", "label", "buckets", is_holdout.alias("set_aside")
    ).toArrow()
    table = table.sort_by(
        [(name, "ascending") for name in ("set_aside", "draw", "label")]
    )
    n_train = len(table) - int(table["set_aside"].to_numpy().sum())

    svm = fit_hinge_loss(*_unpack_examples(table[:n_train]), ratios, penalty)
    buckets, offsets, signed_labels = _unpack_examples(table[n_train:])
    slope, intercept = _fit_sigmoid(svm.margins(buckets, offsets), signed_labels > 0)
    return QualityClassifier(
        np.float32(slope * svm.weights), slope * svm.bias + intercept
    )


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hash buckets as a flat array, plus per-text offsets.

    Features are token unigrams and bigrams, plus n-grams of flags marking whether each token
    repeats one of the previous two. The flags capture local repetition that a bag of words misses.
    Each character from U+0800 up is a token, so scripts without spaces get character n-grams.
    """
    data, offsets = arrays.flat_bytes(texts)
    wide_char_starts = np.flatnonzero(data >= 0xE0)
    wide_char_stops = np.minimum(
        wide_char_starts + 3 + (data[wide_char_starts] >= 0xF0), len(data)
    )
    starts, stops = arrays.token_bounds(
        _TOKEN_KINDS[data], np.r_[offsets, wide_char_starts, wide_char_stops]
    )
    tokens = arrays.full_token_hashes(data, starts, stops)
    repeat_flags = np.ones(len(starts), np.uint64)
    for lag in (1, 2):
        repeat_flags[lag:][tokens[lag:] == tokens[:-lag]] = 2
    repeat_flags = arrays.mix64(repeat_flags)
    row_prefixes = arrays.owners(starts.searchsorted(offsets)) << BUCKET_BITS
    feature_keys = []
    for values, width, context in (
        (tokens, 1, 0),
        (tokens, 2, 0),
        (repeat_flags, REPEAT_NGRAM_TOKENS, 2),
    ):
        hashes = arrays.mix64(
            arrays.reduce_windows(values[context:], width, arrays.chain_hashes)
        )
        buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
        start_prefixes = row_prefixes[: len(hashes)]
        feature_keys.append(
            (start_prefixes | buckets)[
                start_prefixes == row_prefixes[context + width - 1 :]
            ]
        )
    feature_keys = np.sort(np.concatenate(feature_keys))
    feature_keys = feature_keys[arrays.run_starts(feature_keys)]
    feature_offsets = feature_keys.searchsorted(np.arange(len(offsets)) << BUCKET_BITS)
    return (feature_keys & (1 << BUCKET_BITS) - 1).astype(np.int32), feature_offsets


def log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute the log ratio of each bucket's relative frequency in good versus bad documents."""
    n_buckets = 1 << BUCKET_BITS

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, n_buckets), np.int64)
        for batch in batches:
            for rows in arrays.iter_batch_slices(batch["text"]):
                buckets, offsets = extract_ngram_features(batch["text"][rows])
                labels = batch["label"][rows].to_numpy()[arrays.owners(offsets)]
                np.add.at(counts.reshape(-1), labels * n_buckets + buckets, 1)
        nonzero_buckets = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [nonzero_buckets, *counts[:, nonzero_buckets]], ["bucket", "bad", "good"]
        )

    texts = examples.selectExpr("label", "binary(text) AS text")
    partial_counts = texts.mapInArrow(count_buckets, "bucket long, bad long, good long")
    bucket, *totals = (
        partial_counts.groupBy("bucket").sum("bad", "good").toArrow().columns
    )
    counts = np.zeros((2, n_buckets))
    counts[:, bucket.to_numpy()] = [total.to_numpy() for total in totals]
    # Smooth in proportion to class size so that unseen n-grams get a log ratio of 0.
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    bad_freq, good_freq = counts / class_totals + 2 * SMOOTHING / class_totals.sum()
    return np.log(good_freq / bad_freq)


def fit_hinge_loss(
    buckets: np.ndarray,
    offsets: np.ndarray,
    signed_labels: np.ndarray,
    ratios: np.ndarray,
    penalty: float,
    max_passes: int = 50,
    tolerance: float = 0.05,
) -> QualityClassifier:
    """Fit a linear SVM by dual coordinate descent, stopping at a gradient below ``tolerance``."""
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(signed_labels))
    scales = _l2_row_scales(offsets)
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_gradient = 0.0
        for row in rng.permutation(len(signed_labels)):
            row_buckets = buckets[offsets[row] : offsets[row + 1]].astype(np.intp)
            values = ratios[row_buckets] * scales[row]
            gradient = signed_labels[row] * (weights[row_buckets] @ values + bias) - 1
            new_dual = min(
                max(duals[row] - gradient / (values @ values + 1), 0), penalty
            )
            if step := (new_dual - duals[row]) * signed_labels[row]:
                weights[row_buckets] += step * values
                bias, duals[row], max_gradient = (
                    bias + step,
                    new_dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < tolerance:
            break
    return QualityClassifier(weights * ratios, bias)


def _unpack_examples(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bucket_lists = table["buckets"].combine_chunks()
    offsets = arrays.sizes_to_offsets(bucket_lists.value_lengths().to_numpy())
    return (
        bucket_lists.flatten().to_numpy(),
        offsets,
        2.0 * table["label"].to_numpy() - 1,
    )


def _l2_row_scales(offsets: np.ndarray) -> np.ndarray:
    """Return per-row L2 normalization factors, so that long documents do not dominate."""
    return 1 / np.sqrt(np.maximum(np.diff(offsets), 1))


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept, regularized towards 2 and 0 for small samples."""
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    prior = np.array([2.0, 0.0])
    # Using an upper bound on the Hessian guarantees that every step reduces the loss.
    inv_hessian = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    params = prior
    for _ in range(500):
        params = params - inv_hessian @ (
            inputs.T @ (_sigmoid(inputs @ params) - labels) + params - prior
        )
    return params


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
