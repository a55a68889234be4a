"""Language identification using character n-gram models with interpolated Kneser-Ney smoothing.

Each language has a model (Chen and Goodman, 1998) stored as sorted arrays of n-gram hashes. A text
is assigned the language with the lowest per-character cross-entropy. Held-out texts calibrate the
threshold above which a text is rejected as belonging to no known language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm import arrays
from shelfpulse.llm.documents import (
    map_text_batches,
    broadcast_model,
    sample_training_data,
    with_struct_fields,
)
from shelfpulse.session import configure, materialize_as_parquet

UNDETERMINED = "und"
ORDER = 4
# Limits on the training sample, which also bound model size. Split equally across languages.
MAX_ROWS = 80_000
MAX_BYTES = 64 << 20
# Allowed false rejection rate for texts in a known language.
REJECTION_RATE = 0.001
# Accept at least this many bits above the median, even if the calibration texts have low variance.
MIN_TOLERANCE = 1.0
# Text length at which sampling noise doubles the variance of the cross-entropy.
NOISY_LENGTH = 200

_LETTER_PATTERN = r"\p{L}"
_UNSEEN_CHARACTER_PROB = 2.0**-16
_CHARACTERS_PER_BATCH = 1 << 21


class HashTable:
    """A lookup table of values summed by hash, stored as two parallel arrays sorted by hash."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        self.hashes, slots = np.unique(hashes, return_inverse=True)
        self.values = np.bincount(slots, values).astype(np.float32)

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        slots = np.minimum(self.hashes.searchsorted(hashes), len(self.hashes) - 1)
        return np.where(self.hashes[slots] == hashes, self.values[slots], default)


class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each n-gram order."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        """``ngrams`` has a row of code points for each distinct n-gram of the highest order."""
        self.orders = []
        while ngrams.shape[1]:
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
            context_hashes = _hash_rows(ngrams[:, :-1])
            totals = HashTable(context_hashes, counts).get(context_hashes, 0)
            discounted_probs = HashTable(
                _hash_rows(ngrams), (counts - discount) / totals
            )
            self.orders.insert(
                0, (discounted_probs, HashTable(context_hashes, discount / totals))
            )
            # Lower orders use continuation counts: the number of distinct preceding characters.
            suffixes = ngrams[:, 1:]
            _, first_idx, counts = np.unique(
                _hash_rows(suffixes), return_index=True, return_counts=True
            )
            ngrams = suffixes[first_idx]


def surprisal(models: Sequence[CharacterModel], ngrams: np.ndarray) -> np.ndarray:
    """Return each model's surprisal, in bits, for the last character of each row of ``ngrams``."""
    probs = np.full((len(models), len(ngrams)), _UNSEEN_CHARACTER_PROB)
    for order in range(1, ngrams.shape[1] + 1):
        # Deduplicating and sorting the hashes makes the lookup several times faster.
        ngram_hashes, ngram_idx = np.unique(
            _hash_rows(ngrams[:, -order:]), return_inverse=True
        )
        context_hashes, context_idx = np.unique(
            _hash_rows(ngrams[:, -order:-1]), return_inverse=True
        )
        for model, model_probs in zip(models, probs):
            discounted_probs, backoff_weights = model.orders[order - 1]
            model_probs *= backoff_weights.get(context_hashes, 1)[context_idx]
            model_probs += discounted_probs.get(ngram_hashes, 0)[ngram_idx]
    return -np.log2(probs)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language models with their baseline cross-entropies (``usual``) and a rejection ``tolerance``."""

    languages: list[str]
    models: list[CharacterModel]
    order: int
    usual: np.ndarray
    tolerance: float = np.inf
    sharpness: float = 1.0

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, its ``cross_entropy`` and ``rejected``.

        Prediction uses only the full text, ignoring case. A rejected text still gets the closest
        language. A text that is null or has no letters is rejected as ``und`` with score 0, as is
        every text if no model was trained. Ties go to the language that sorts first.
        """
        identifier_bc = broadcast_model(docs.sparkSession, self)
        schema = (
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        valid_text = F.when(F.col("text").rlike(_LETTER_PATTERN), F.col("text"))
        prediction = map_text_batches(
            lambda texts: identifier_bc.value.judge(texts), schema, valid_text
        )
        return with_struct_fields(docs, prediction)

    def judge(self, texts: pa.Array) -> list:
        if not self.models:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None, True)]
        entropies, lengths = self.cross_entropies(texts)
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        is_empty = lengths == 0
        return [
            np.where(
                is_empty, UNDETERMINED, np.array(self.languages, object)[best_idx]
            ),
            np.where(
                is_empty,
                0,
                _language_probabilities(entropies, lengths, self.sharpness).max(axis=1),
            ),
            np.ma.array(min_entropy, mask=is_empty),
            is_empty
            | (
                _excess_entropy(min_entropy - self.usual[best_idx], lengths)
                > self.tolerance
            ),
        ]

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character under each model, and its length in characters."""
        bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts))
        for ngrams, ngram_idx, row_idx in _grams(texts, self.order):
            starts = arrays.run_starts(row_idx)
            lengths[row_idx[starts]] += np.diff(starts, append=len(row_idx))
            for language_idx, surprisals in enumerate(surprisal(self.models, ngrams)):
                bits[row_idx[starts], language_idx] += np.add.reduceat(
                    surprisals[ngram_idx], starts
                )
        return bits / np.maximum(lengths, 1)[:, None], lengths


def train_language_identifier(
    labelled_docs: DataFrame,
    order: int = ORDER,
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
    rejection_rate: float = REJECTION_RATE,
) -> LanguageIdentifier:
    """Train on the rows that have a non-null ``lang`` and a ``text`` containing a letter.

    The sample has at most ``max_rows`` distinct, untruncated texts totalling ``max_bytes``, with
    both limits split equally across languages. Models trained on 80% of it are calibrated on the
    20% holdout, and the final models are trained on the full sample. Without calibration data, no
    text containing a letter is rejected.
    """
    configure(labelled_docs.sparkSession)
    valid_docs = labelled_docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    examples = valid_docs.select(F.col("lang").cast("string").alias("label"), "text")
    n_languages = max(1, labelled_docs.select(F.count_distinct("lang")).first()[0])
    sample = sample_training_data(
        examples, F.col("label"), max_rows // n_languages, max_bytes // n_languages
    )
    sample = materialize_as_parquet(
        sample.withColumn("set_aside", F.expr("pmod(draw, 5) = 0")), "language-sample"
    )
    final_models, trial_models = _build_language_models(
        _count_ngrams(sample, order).toArrow(), order
    )
    pa.default_memory_pool().release_unused()
    identifier = LanguageIdentifier(
        list(final_models),
        list(final_models.values()),
        order,
        np.zeros(len(final_models)),
    )
    if not trial_models:
        return identifier
    trial_identifier = replace(
        identifier, models=list((final_models | trial_models).values())
    )
    holdout = sample.where(F.col("set_aside") & F.col("label").isin(*trial_models))
    return replace(
        identifier, **_fit_calibration(trial_identifier, holdout, rejection_rate)
    )


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(["label", "set_aside"])
                .aggregate([("text", "list")])
            )
            for label, is_holdout, texts in zip(
                *groups.select(["label", "set_aside", "text_list"])
            ):
                for batch_slice in arrays.iter_batch_slices(texts.values):
                    for ngrams, ngram_idx, _ in _grams(
                        texts.values[batch_slice], order
                    ):
                        counts = np.bincount(ngram_idx)
                        yield pa.record_batch(
                            {
                                "label": pa.repeat(label, len(ngrams)),
                                "gram": pa.array(
                                    map(np.ndarray.tobytes, ngrams), pa.binary()
                                ),
                                "count": counts,
                                "trial_count": counts * (not is_holdout.as_py()),
                            }
                        )

    texts = sample.selectExpr("label", "set_aside", "binary(text) AS text")
    partial_counts = texts.mapInArrow(
        count_partition, "label string, gram binary, count long, trial_count long"
    )
    agg_exprs = F.sum("count").alias("count"), F.sum("trial_count").alias("trial_count")
    return partial_counts.groupBy("label", "gram").agg(*agg_exprs)


def _build_language_models(
    counts: pa.Table, order: int
) -> Iterator[dict[str, CharacterModel]]:
    """Yield models keyed by language: first for the full sample, then excluding the holdout."""
    for count_col in ("count", "trial_count"):
        observed = counts.filter(pc.field(count_col) > 0)
        yield {
            language: _build_character_model(
                observed.filter(pc.field("label") == language), count_col, order
            )
            for language in sorted(observed["label"].unique().to_pylist())
        }


def _build_character_model(
    counts: pa.Table, count_col: str, order: int
) -> CharacterModel:
    counts = counts.sort_by("gram")
    ngrams = (
        arrays.flat_bytes(counts["gram"].combine_chunks())[0]
        .view("<u4")
        .reshape(-1, order)
    )
    return CharacterModel(ngrams, counts[count_col].to_numpy())


def _fit_calibration(
    identifier: LanguageIdentifier, holdout: DataFrame, rejection_rate: float
) -> dict:
    """Fit the rejection threshold and score sharpness (inverse temperature) on held-out texts."""
    identifier_bc = broadcast_model(holdout.sparkSession, identifier)

    def score_batch(texts: pa.Array) -> tuple:
        entropies, lengths = identifier_bc.value.cross_entropies(texts)
        return entropies.tolist(), lengths

    scored = with_struct_fields(
        holdout, map_text_batches(score_batch, "entropies array<double>, length double")
    )
    rows = sorted(scored.select("label", "entropies", "length").collect())
    if not rows:
        return {}
    labels, entropies, lengths = map(np.array, zip(*rows))
    label_idx = np.arange(len(rows)), np.array(
        [identifier.languages.index(row[0]) for row in rows]
    )
    label_entropies = entropies[label_idx]
    groups = [label_entropies[labels == language] for language in identifier.languages]
    baselines = np.array(
        [np.median(group) if len(group) else np.inf for group in groups]
    )
    threshold = np.quantile(
        _excess_entropy(label_entropies - baselines[label_idx[1]], lengths),
        1 - rejection_rate,
    )

    def log_likelihood(sharpness: float) -> float:
        return np.log(
            _language_probabilities(entropies, lengths, sharpness)[label_idx] + 1e-6
        ).sum()

    sharpness = max(np.geomspace(1 / 8, 8, 13), key=log_likelihood)
    return {
        "usual": baselines,
        "tolerance": max(threshold, MIN_TOLERANCE),
        "sharpness": sharpness,
    }


def _excess_entropy(excess_bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Scale down the bits above the baseline to allow for sampling noise in short texts."""
    return excess_bits / np.sqrt(1 + NOISY_LENGTH / np.maximum(lengths, 1))


def _language_probabilities(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    entropy_gaps = entropies - entropies.min(axis=1, keepdims=True)
    odds = np.exp2(-sharpness * np.sqrt(lengths)[:, None] * entropy_gaps)
    return odds / odds.sum(axis=1, keepdims=True)


def _grams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of distinct n-grams, with each character's n-gram and row indices."""
    lowercased = [text.decode(errors="replace").lower() for text in texts.to_pylist()]
    padding = "\n" * (order - 1)
    code_points = np.frombuffer(
        "".join(padding + text for text in lowercased).encode("utf-32-le"), "<u4"
    )
    offsets = arrays.sizes_to_offsets([len(text) for text in lowercased])
    for batch_start in range(0, offsets[-1], _CHARACTERS_PER_BATCH):
        row_idx = arrays.owners(
            offsets.clip(batch_start, batch_start + _CHARACTERS_PER_BATCH)
        )
        starts = np.arange(batch_start, batch_start + len(row_idx)) + row_idx * len(
            padding
        )
        batch = code_points[starts[0] : starts[-1] + order]
        starts -= starts[0]
        # Mix before chaining, or neighbouring code points would cancel out and cause hash collisions.
        mixed = arrays.mix64(batch.astype(np.uint64))
        hashes = arrays.reduce_windows(mixed, order, arrays.chain_hashes)[starts]
        encoded = pa.array(hashes).dictionary_encode()
        ngram_idx = encoded.indices.to_numpy()
        ngram_starts = np.empty(len(encoded.dictionary), np.int64)
        ngram_starts[ngram_idx] = starts
        yield sliding_window_view(batch, order)[ngram_starts], ngram_idx, row_idx


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    return reduce(arrays.chain_hashes, ngrams.T, np.ones(len(ngrams), np.uint64))
