"""Text similarity scores from 0 to 100, and the overlap bounds used to prune candidate pairs.

A scorer takes the maximum over several components. Each component applies one similarity measure
to one normalized form of the two texts. Scores are computed with a single division of whole
numbers, so equal fractions give identical doubles and ties are exact.

``similarity`` scores column pairs in Spark, using Python only for the longest common subsequence
(LCS). ``Scorer.score`` computes the same scores within a tile of the exact join, where pairs are
never materialized as rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpulse.functions.subsequence import (
    TextPairs,
    find_best_window,
    lcs_length,
    text_lengths,
    may_match_window,
    make_text_pairs,
)

# Tolerance that prevents rounding errors from pruning a pair that is exactly on a bound.
SCORE_EPSILON = 1e-7
# Minimum number of pairs at which prefiltering by an upper bound on match length is worth the cost.
MANY_PAIRS = 1000

AS_WRITTEN = "as written"
SORTED_TOKENS = "sorted tokens"
DISTINCT_TOKENS = "distinct tokens"
_NORMALIZERS = {
    AS_WRITTEN: str,
    SORTED_TOKENS: lambda text: " ".join(sorted(text.split(" "))).lstrip(" "),
    DISTINCT_TOKENS: lambda text: " ".join(sorted(set(text.split(" ")))).lstrip(" "),
}


class SimilarityMeasure(ABC):
    """Base class for measures that compute a text similarity ratio from 0 to 1."""

    def column(self, left: Column, right: Column, min_ratio: Column) -> Column:
        """Compute ``fraction`` for two columns as a ``(common, total)`` struct. Nulls score 0."""

        def compare_batch(
            left_texts: pa.Array, right_texts: pa.Array, min_ratios: pa.Array
        ) -> pa.Array:
            left_texts, right_texts, min_ratios = (
                arr.to_numpy(False) for arr in (left_texts, right_texts, min_ratios)
            )
            non_empty = np.flatnonzero(
                left_texts.astype(bool) & right_texts.astype(bool)
            )
            common = np.zeros(len(left_texts), int)
            total = np.ones(len(left_texts), int)
            pairs = make_text_pairs(left_texts[non_empty], right_texts[non_empty])
            common[non_empty], total[non_empty] = self.fraction(
                pairs, min_ratios[non_empty]
            )
            return pa.StructArray.from_arrays([common, total], ["common", "total"])

        return F.arrow_udf(compare_batch, "common bigint, total bigint")(
            left, right, min_ratio
        )

    @abstractmethod
    def evidence(self, min_ratio, left_size, right_size):
        """Return the shared character and bigram counts required to reach ``min_ratio``.

        The bounds follow from Ukkonen's q-gram lemma.
        """

    @abstractmethod
    def fraction(self, pairs: TextPairs, min_ratio):
        """Return each pair's common and total lengths; the ratio is ``2 * common / total``.

        Ratios below ``min_ratio`` may be underestimated.
        """


class Whole(SimilarityMeasure):
    """LCS similarity of the two full texts."""

    def evidence(self, min_ratio, left_size, right_size):
        total = left_size + right_size
        common = np.ceil(min_ratio * total / 2 - SCORE_EPSILON)
        # Each character outside the subsequence breaks at most one shared bigram.
        return common, (common + 1) - (total - 2 * common)

    def fraction(self, pairs, min_ratio):
        return lcs_length(pairs), pairs.short + pairs.long


class TokenSetRatio(Whole):
    """LCS similarity after moving the shared tokens to the front of both texts."""

    def column(self, left, right, min_ratio):
        shared = _shared_tokens(left, right)
        reordered = [
            F.array_join(F.array_union(shared, F.split(t, " ")), " ")
            for t in (left, right)
        ]
        return Whole().column(*reordered, min_ratio)

    def fraction(self, pairs, min_ratio):
        reordered = np.empty((2, len(min_ratio)), object)
        for i, texts in enumerate(zip(pairs.shorter, pairs.longer)):
            token_sets = [set(text.split(" ")) for text in texts]
            shared = sorted(token_sets[0] & token_sets[1])
            reordered[:, i] = [
                " ".join(shared + sorted(s.difference(shared))) for s in token_sets
            ]
        return super().fraction(make_text_pairs(*reordered), min_ratio)


class Window(SimilarityMeasure):
    """Similarity of the shorter text to its best-matching window in the longer text.

    Texts of equal length are compared in both directions.
    """

    def evidence(self, min_ratio, left_size, right_size):
        common = _required_overlap(min_ratio, left_size, right_size)
        max_total = 2 * common / min_ratio + SCORE_EPSILON
        return common, (common - 1) - (max_total - 2 * common)

    def fraction(self, pairs, min_ratio):
        common, total = self._slide(pairs, min_ratio)
        same_len = np.flatnonzero(pairs.short == pairs.long)
        swapped = self._slide(
            make_text_pairs(pairs.longer[same_len], pairs.shorter[same_len]),
            min_ratio[same_len],
        )
        improved = swapped[0] * total[same_len] > common[same_len] * swapped[1]
        common[same_len[improved]], total[same_len[improved]] = (
            swapped[0][improved],
            swapped[1][improved],
        )
        return common, total

    def _slide(self, pairs, min_ratio):
        min_overlap = _required_overlap(min_ratio, pairs.short, pairs.long)
        max_edits = (2 * pairs.short * (1 - min_ratio) + SCORE_EPSILON).astype(int)
        is_candidate = np.ones(len(max_edits), bool)
        for i in np.flatnonzero(4 * max_edits < pairs.short):
            is_candidate[i] = _passes_pigeonhole_filter(
                pairs.shorter[i], pairs.longer[i], int(max_edits[i])
            )
        common = np.zeros_like(max_edits)
        total = np.ones_like(max_edits)
        common[is_candidate], total[is_candidate] = find_best_window(
            pairs.where(is_candidate), min_overlap[is_candidate]
        )
        return common, total


class TokenOverlap(SimilarityMeasure):
    """Similarity based on the length of the shared tokens relative to the shorter text."""

    def column(self, left, right, min_ratio):
        common = F.length(F.array_join(_shared_tokens(left, right), " "))
        total = common + F.least(F.length(left), F.length(right))
        return F.struct(common.alias("common"), total.alias("total"))

    def evidence(self, min_ratio, left_size, right_size):
        common = _required_overlap(min_ratio, left_size, right_size)
        return common, common + 1

    def fraction(self, pairs, min_ratio):
        texts = zip(pairs.shorter, pairs.longer)
        common = text_lengths(
            [" ".join(set(a.split(" ")).intersection(b.split(" "))) for a, b in texts]
        )
        return common, common + pairs.short


class AnyTokenMatch(TokenOverlap):
    """Binary similarity: 1 if the texts share any token, otherwise 0."""

    def column(self, left, right, min_ratio):
        common = F.arrays_overlap(F.split(left, " "), F.split(right, " ")).cast("int")
        return F.struct(common.alias("common"), F.lit(2).alias("total"))

    def evidence(self, min_ratio, left_size, right_size):
        return 1, 2

    def fraction(self, pairs, min_ratio):
        return np.sign(super().fraction(pairs, min_ratio)[0]), 2


def _shared_tokens(left: Column, right: Column) -> Column:
    return F.array_intersect(F.split(left, " "), F.split(right, " "))


def _normalize_to_form(text: Column, form: str) -> Column:
    """Normalize a text column to ``form``, returning null if the result is empty."""
    if form != AS_WRITTEN:
        tokens = F.sort_array(F.array_remove(F.split(text, " "), ""))
        text = F.array_join(
            F.array_distinct(tokens) if form == DISTINCT_TOKENS else tokens, " "
        )
    return F.get(F.array_remove(F.array(text), ""), 0)


def _passes_pigeonhole_filter(shorter: str, longer: str, edit_budget: int) -> bool:
    """Check that at most ``edit_budget`` segments of ``shorter`` are missing from ``longer``.

    Each edit affects at most one segment, so the remaining segments must match exactly.
    """
    segment_size = len(shorter) // (2 * edit_budget + 1) + 1
    for start in range(0, len(shorter), segment_size):
        edit_budget -= shorter[start : start + segment_size] not in longer
        if edit_budget < 0:
            return False
    return True


def _required_overlap(min_ratio, left_size, right_size):
    """Return how many characters of the shorter text must match to reach ``min_ratio``."""
    return np.ceil(
        np.minimum(left_size, right_size) * min_ratio / (2 - min_ratio) - SCORE_EPSILON
    )


@dataclass(frozen=True)
class Part:
    """A similarity measure scaled so that a perfect match scores ``top``.

    It applies only when the length ratio (longer / shorter) is within the ``stretch`` range.
    """

    top: float
    measure: SimilarityMeasure
    form: str = AS_WRITTEN
    stretch: tuple[float, float] = (1.0, inf)

    def column(self, left: Column, right: Column, cutoff: Column) -> Column:
        """Return the component's score if it applies and can reach ``cutoff``, else 0 or null."""
        sizes = F.length(left), F.length(right)
        size_ratio = F.try_divide(F.greatest(*sizes), F.least(*sizes))
        applies = size_ratio.between(*self.stretch) & (cutoff <= self.top)
        normalized = [
            _normalize_to_form(F.when(applies, text), self.form)
            for text in (left, right)
        ]
        fraction = F.array(self.measure.column(*normalized, cutoff / self.top))
        return F.transform(fraction, lambda x: 2.0 * self.top * x.common / x.total)[0]

    def evidence(self, cutoff, size_ratio, left_size, right_size):
        """Return the shared character and bigram counts required to reach ``cutoff``.

        The bigram count is infinite where the cutoff is unreachable.
        """
        min_ratio = np.clip(cutoff / self.top, 10 * SCORE_EPSILON, 1)
        min_chars, min_bigrams = self.measure.evidence(min_ratio, left_size, right_size)
        reachable = (
            (cutoff <= self.top)
            & (size_ratio >= self.stretch[0])
            & (size_ratio <= self.stretch[1])
            & (np.maximum(min_chars, 1) <= np.minimum(left_size, right_size))
        )
        return min_chars, np.where(reachable, min_bigrams, inf)


class TokenBatch(NamedTuple):
    """The space-delimited tokens of a batch of texts, in their original order.

    For each token, ``owners`` holds the index of its text, ``numbers`` its index in ``vocabulary``,
    and ``weights`` its length plus one space. ``kept`` maps each normalized form to a mask of the
    tokens it retains.
    """

    owners: np.ndarray
    numbers: np.ndarray
    weights: np.ndarray
    kept: dict[str, np.ndarray]
    vocabulary: pa.Array


class _LazyNormalizedTexts:
    """An array of texts that are normalized on first access, since most are never scored."""

    def __init__(self, texts: np.ndarray, form: str):
        self.texts = texts.copy()
        self.pending = np.ones(len(texts), bool)
        self.form = form

    def __len__(self) -> int:
        return len(self.texts)

    def __getitem__(self, indices) -> np.ndarray:
        to_normalize = np.zeros(len(self), bool)
        to_normalize[indices] = self.pending[indices]
        self.texts[to_normalize] = np.array(
            [*map(_NORMALIZERS[self.form], self.texts[to_normalize])], object
        )
        self.pending[to_normalize] = False
        return self.texts[indices]


class Texts:
    """A batch of texts and their lengths in every normalized form that a scorer needs."""

    def __init__(self, texts: list[str], scorer: Scorer):
        raw_texts = np.array(texts, object)
        self.forms = {AS_WRITTEN: raw_texts}
        self.sizes = {AS_WRITTEN: text_lengths(raw_texts)}
        for form in scorer.forms[1:]:
            text_ids, _, weights, masks, _ = self.tokens
            padded_sizes = np.bincount(
                text_ids, weights * masks[form], len(raw_texts)
            ).astype(np.int64)
            self.forms[form], self.sizes[form] = _LazyNormalizedTexts(
                raw_texts, form
            ), (padded_sizes - 1).clip(0)

    @cached_property
    def tokens(self) -> TokenBatch:
        token_lists = pc.split_pattern(
            pa.array(self.forms[AS_WRITTEN], pa.large_string()), " "
        )
        encoded = token_lists.flatten().dictionary_encode()
        text_ids = token_lists.value_parent_indices().to_numpy()
        token_ids = encoded.indices.to_numpy().astype(np.int64)
        weights = pc.utf8_length(encoded.dictionary).to_numpy()[token_ids] + 1
        packed_keys = np.sort(token_ids << 32 | np.arange(len(token_ids)))
        positions = packed_keys & 0xFFFFFFFF
        is_first = np.empty(len(packed_keys), bool)
        is_first[positions] = (
            np.diff(packed_keys - positions + text_ids[positions], prepend=-1) != 0
        )
        non_empty = weights > 1
        masks = {SORTED_TOKENS: non_empty, DISTINCT_TOKENS: non_empty & is_first}
        return TokenBatch(text_ids, token_ids, weights, masks, encoded.dictionary)


@dataclass(frozen=True)
class Scorer:
    """A scorer that takes the maximum over the ``parts`` and ``floor`` components.

    ``floor`` is an optional component that can be evaluated with a join on tokens.
    """

    parts: tuple[Part, ...]
    floor: Part | None = None

    @property
    def forms(self) -> list[str]:
        return list(dict.fromkeys([AS_WRITTEN, *(part.form for part in self.parts)]))

    def reach(self, threshold: float) -> float:
        """Return the maximum length ratio at which a pair can still reach ``threshold``."""
        limits = [1.0]
        for part in self.parts:
            if threshold <= part.top:
                length_bounded = (
                    isinstance(part.measure, Whole) and part.form == AS_WRITTEN
                )
                limits.append(
                    min(
                        part.stretch[1],
                        2 * part.top / threshold - 1 if length_bounded else inf,
                    )
                )
        return max(limits) + SCORE_EPSILON

    def score(
        self,
        left: Texts,
        right: Texts,
        left_idx,
        right_idx,
        cutoffs,
        max_chars,
        max_bigrams,
    ):
        """Score the pairs ``(left[left_idx], right[right_idx])``, pruning by score cutoff.

        ``max_chars`` and ``max_bigrams`` are upper bounds on each pair's shared characters and
        bigrams. A score is exact if it reaches the pair's entry in ``cutoffs``; otherwise it is
        only guaranteed to be below that cutoff.
        """
        size_ratio = length_ratio(
            left.sizes[AS_WRITTEN][left_idx], right.sizes[AS_WRITTEN][right_idx]
        )
        scores = np.zeros(len(left_idx))
        for part in self.parts:
            cutoffs = np.maximum(cutoffs, scores)
            applies = (size_ratio >= part.stretch[0]) & (size_ratio <= part.stretch[1])
            active = np.flatnonzero(
                applies & (cutoffs <= part.top) & (scores < part.top)
            )
            sizes = (
                left.sizes[part.form][left_idx[active]],
                right.sizes[part.form][right_idx[active]],
            )
            required = np.broadcast_arrays(
                *part.evidence(cutoffs[active], size_ratio[active], *sizes)
            )
            reachable = (max_chars[active] >= required[0]) & (
                max_bigrams[active] >= required[1]
            )
            active = active[reachable]
            texts = (left.forms[part.form], right.forms[part.form])
            if isinstance(part.measure, Window) and len(active) >= MANY_PAIRS:
                min_ratio = np.maximum(
                    cutoffs[active] / part.top - SCORE_EPSILON, SCORE_EPSILON
                )
                # Bound the match length by the bigrams that min_ratio needs per matched character.
                max_common = (max_bigrams[active] + 1) / np.maximum(
                    3 - 2 / min_ratio, SCORE_EPSILON
                )
                max_common = np.minimum(max_common, max_chars[active]).astype(int)
                filter_args = left_idx[active], right_idx[active], min_ratio, max_common
                active = active[
                    _may_overlap(
                        *texts, sizes[0][reachable] - sizes[1][reachable], *filter_args
                    )
                ]
            pairs = make_text_pairs(
                texts[0][left_idx[active]], texts[1][right_idx[active]]
            )
            common, total = part.measure.fraction(pairs, cutoffs[active] / part.top)
            scores[active] = np.maximum(scores[active], 2 * part.top * common / total)
        return scores


def _may_overlap(
    left, right, size_diff, left_idx, right_idx, min_ratio, max_common
) -> np.ndarray:
    """Apply ``may_match_window`` with the shorter text first. Equal-length pairs always pass.

    ``size_diff`` is the left text's length minus the right text's length.
    """
    is_candidate = size_diff == 0
    for mask, direction in ((size_diff < 0, 1), (size_diff > 0, -1)):
        ordered_args = (
            *(left, right)[::direction],
            *(left_idx[mask], right_idx[mask])[::direction],
        )
        is_candidate[mask] = may_match_window(
            *ordered_args, min_ratio[mask], max_common[mask]
        )
    return is_candidate


def length_ratio(left_size, right_size):
    """Return the ratio of the longer length to the shorter length."""
    return np.maximum(left_size, right_size) / np.maximum(
        np.minimum(left_size, right_size), 1
    )


# Length ratio ranges that select the weighted scorer's components: below 1.5, 1.5 to 8, above 8.
SIMILAR_LENGTH_RANGE = (1.0, np.nextafter(1.5, 0))
UNEVEN_LENGTH_RANGE = (1.5, 8.0)
EXTREME_LENGTH_RANGE = (np.nextafter(8.0, inf), inf)

# Character-level similarity, suitable for names and short codes.
RATIO = Scorer((Part(100, Whole()),))

# Scores the length of the shared tokens relative to the length of the shorter text.
SHARED_TOKENS = Scorer((Part(100, TokenOverlap(), DISTINCT_TOKENS),))

# Ignores token order and duplicates; scores 100 if one token set is a subset of the other.
TOKEN_SET = Scorer((*SHARED_TOKENS.parts, Part(100, TokenSetRatio(), DISTINCT_TOKENS)))

# Compares full texts when their lengths are similar, and otherwise uses partial matching.
# Components that most often score highest come first, since each raises the cutoff for the rest.
WEIGHTED = Scorer(
    (
        Part(95, TokenOverlap(), DISTINCT_TOKENS, SIMILAR_LENGTH_RANGE),
        Part(90, Window(), AS_WRITTEN, UNEVEN_LENGTH_RANGE),
        Part(95, TokenSetRatio(), DISTINCT_TOKENS, SIMILAR_LENGTH_RANGE),
        Part(95, Whole(), SORTED_TOKENS, SIMILAR_LENGTH_RANGE),
        Part(85.5, Window(), SORTED_TOKENS, UNEVEN_LENGTH_RANGE),
        Part(85.5, Window(), DISTINCT_TOKENS, UNEVEN_LENGTH_RANGE),
        Part(57, AnyTokenMatch(), DISTINCT_TOKENS, EXTREME_LENGTH_RANGE),
        Part(60, Window(), AS_WRITTEN, EXTREME_LENGTH_RANGE),
        Part(57, Window(), SORTED_TOKENS, EXTREME_LENGTH_RANGE),
        Part(57, Window(), DISTINCT_TOKENS, EXTREME_LENGTH_RANGE),
        Part(100, Whole()),
    ),
    floor=Part(85.5, AnyTokenMatch(), DISTINCT_TOKENS, UNEVEN_LENGTH_RANGE),
)


def similarity(
    left: str, right: str, scorer: Scorer = WEIGHTED, at_least: Column | float = 0.0
) -> Column:
    """Compute the row-wise similarity of two text columns, or 0 if either is null or empty.

    Tokens are split on spaces only, so normalize other whitespace first. As an optimization,
    scores below ``at_least`` may be underestimated.
    """
    parts = filter(None, (scorer.floor, *scorer.parts))
    scores = [part.column(F.col(left), F.col(right), F.lit(at_least)) for part in parts]
    return F.greatest(F.lit(0.0), *scores)
