"""Scores document quality with heuristic rules whose reliability is learned without labels.

Each rule votes good or bad, or abstains. Expectation-maximisation (Dawid and Skene, 1979) uses
their agreement to estimate each rule's vote distribution on good and bad documents. A document is
classified by its posterior probability of being good, so one unreliable rule cannot veto it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.documents import (
    let,
    text_or_empty,
    with_struct_fields,
    split_on_whitespace,
)
from shelfpulse.session import materialize_as_parquet

BAD, ABSTAIN, GOOD = VOTES = -1, 0, 1
REPEAT_WINDOW = 5
# Limits the vote histogram used to fit the model to at most 3 ** MAX_RULES rows.
MAX_RULES = 12


@dataclass(frozen=True)
class LabelingRule:
    """Votes using two SQL predicates on ``compute_text_stats``; abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabelingRule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    LabelingRule(
        "letters", "n_letters > 0.92 * word_chars", "n_letters < 0.87 * word_chars"
    ),
    LabelingRule(
        "lower_case", "n_capitals < 0.1 * n_letters", "n_capitals > 0.4 * n_letters"
    ),
    LabelingRule("punctuation", "n_marks < 0.3 * n_words", "n_marks > 0.45 * n_words"),
    LabelingRule(
        "plain_words", "n_odd_words < 0.1 * n_words", "n_odd_words > 0.25 * n_words"
    ),
    LabelingRule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    LabelingRule(
        "repeated_phrases",
        "n_repeat_words < 0.05 * n_words",
        "n_repeat_words > 0.2 * n_words",
    ),
    LabelingRule(
        "word_length",
        "word_chars > 3 * n_words AND word_chars < 10 * n_words",
        "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    ),
    LabelingRule("length", "n_words >= 50", "n_words < 10"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each rule's vote probabilities on good and bad documents."""

    good_share: float
    on_good: list[dict[int, float]]
    on_bad: list[dict[int, float]]

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        rule_accuracies = []
        for good_rates, bad_rates in zip(self.on_good, self.on_bad):
            p_correct = (
                self.good_share * good_rates[GOOD]
                + (1 - self.good_share) * bad_rates[BAD]
            )
            p_incorrect = (
                self.good_share * good_rates[BAD]
                + (1 - self.good_share) * bad_rates[GOOD]
            )
            rule_accuracies.append(p_correct / (p_correct + p_incorrect))
        return rule_accuracies

    def posterior(self, votes: Sequence[int]) -> float:
        log_odds = self._prior() + sum(
            self._evidence(*rule_vote) for rule_vote in enumerate(votes)
        )
        return 1 / (1 + math.exp(-log_odds))

    def posterior_column(self, votes: Column) -> Column:
        log_odds = F.lit(self._prior())
        for rule_idx in range(len(self.on_good)):
            log_odds += F.lit([self._evidence(rule_idx, vote) for vote in VOTES])[
                votes[rule_idx] - BAD
            ]
        return 1 / (1 + F.exp(-log_odds))

    def _prior(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, rule_idx: int, vote: int) -> float:
        return math.log(self.on_good[rule_idx][vote] / self.on_bad[rule_idx][vote])


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    min_probability: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Add the ``compute_text_stats`` fields, ``votes``, ``good_probability`` and ``is_good``.

    The model is fitted on the votes of all rows, including duplicates. Null text is treated as
    empty, and a text without words is never good. The intermediate rows are materialized to shared
    storage because both fitting and scoring read them; set ``keep_text=False`` to drop the text
    from that table and from the result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    annotated = with_struct_fields(docs, compute_text_stats(text_or_empty()))
    annotated = annotated.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    annotated = materialize_as_parquet(
        annotated if keep_text else annotated.drop("text"), "votes"
    )
    model = fit_label_model(annotated.groupBy("votes").count().collect(), len(rules))
    scored = annotated.withColumn(
        "good_probability", model.posterior_column(F.col("votes"))
    )
    is_good = (F.col("good_probability") >= min_probability) & (F.col("n_words") > 0)
    return scored.withColumn("is_good", is_good)


def fit_label_model(
    histogram: Sequence[tuple[Sequence[int], int]], n_rules: int, max_iter: int = 200
) -> LabelModel:
    """Fit the label model by EM on the document count for each combination of votes.

    The initialization assumes that each bad vote divides a document's probability of being good
    by three. This also determines which of the two latent classes is the good one.
    """
    posteriors = [3.0 ** -list(votes).count(BAD) for votes, _ in histogram]
    for _ in range(max_iter):
        good_counts = [
            (votes, count * p_good)
            for (votes, count), p_good in zip(histogram, posteriors)
        ]
        bad_counts = [
            (votes, count * (1 - p_good))
            for (votes, count), p_good in zip(histogram, posteriors)
        ]
        prior = (sum(n for _, n in good_counts) + 1) / (
            sum(n for _, n in histogram) + 2
        )
        model = LabelModel(
            prior,
            _estimate_vote_rates(good_counts, n_rules, GOOD),
            _estimate_vote_rates(bad_counts, n_rules, BAD),
        )
        # Treat documents with no bad votes as good. Otherwise a clean corpus would still be
        # split into two classes based on correlated abstentions.
        new_posteriors = [
            model.posterior(votes) if BAD in votes else 1.0 for votes, _ in histogram
        ]
        if all(abs(new - old) < 1e-9 for new, old in zip(new_posteriors, posteriors)):
            break
        posteriors = new_posteriors
    return model


def _estimate_vote_rates(
    weighted_votes: list, n_rules: int, correct_vote: int
) -> list[dict[int, float]]:
    """Estimate each rule's vote distribution for one class, smoothed towards ``correct_vote``."""
    vote_counts = [
        {vote: 1.0 + (vote == correct_vote) for vote in VOTES} for _ in range(n_rules)
    ]
    for votes, weight in weighted_votes:
        for counts, vote in zip(vote_counts, votes):
            counts[vote] += weight
    return [
        {vote: n / sum(counts.values()) for vote, n in counts.items()}
        for counts in vote_counts
    ]


def compute_text_stats(text: Column) -> Column:
    """Return a struct of counts over the full text, with words delimited by ASCII whitespace.

    ``word_chars`` counts the code points in words, and ``n_marks`` the non-alphanumeric ones.
    ``n_odd_words`` counts words that start with a symbol or contain two consecutive punctuation
    marks. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that repeat an earlier one.
    """

    def count_chars(char_class: str) -> Column:
        return F.length(
            F.array_join(F.regexp_extract_all(text, F.lit(f"{char_class}+"), 0), "")
        )

    def build_stats(words: Column, lines: Column) -> Column:
        word_chars = F.length(F.array_join(words, ""))
        odd_word_pattern = r"^[#*$%&|<>=~^]|[\p{Punct}&&[^.,)\x22']]{2}"
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_letters": word_chars - count_chars(r"[^\p{L}\p{M}\s]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_marks": count_chars(r"[^\p{L}\p{M}\s\p{N}]"),
            "n_odd_words": F.size(
                F.filter(words, lambda word: word.rlike(odd_word_pattern))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        split_on_whitespace(text),
        lambda words: let(non_blank_lines, lambda lines: build_stats(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by duplicate windows, skipping the sort if all hashes are distinct."""
    n_windows = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(0), n_windows - 1)

    def get_window(start: Column) -> list[Column]:
        return [words[start + i] for i in range(REPEAT_WINDOW)]

    def build_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.words.isin(
                F.get(sorted_entries, i - 1).words, F.get(sorted_entries, i + 1).words
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(duplicate_starts: Column) -> Column:
        gaps = F.transform(
            duplicate_starts, lambda start, i: F.get(duplicate_starts, i + 1) - start
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_window(start)))
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(
            let(
                let(
                    F.sort_array(F.transform(starts, build_entry)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )
