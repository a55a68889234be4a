"""A join-based text classifier for label sets that grow with the data.

Each word votes for the labels it most often occurs with. The model is a DataFrame of these votes,
so unlike a word-by-label matrix it never has to fit on one machine. A vote requires a minimum share
of the word's occurrences, so each word has only a few votes and scoring is linear in text length.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.operators.aggregates import first_per_key
from shelfpulse.operators.joins import lookup_join, salted_join
from shelfpulse.session import materialize

MIN_SHARE = 0.1
# Pseudocount added to each word's total to avoid overconfidence in rare words.
SMOOTHING = 2
# Shares are raised to this power so that one discriminative word outweighs several ambiguous ones.
SHARPNESS = 3

_WORDS = "explode(array_distinct(words)) AS word"


class WordVoteModel(NamedTuple):
    """Votes by word, and each target's most frequent label as a fallback for texts without votes."""

    by_word: DataFrame
    commonest: dict[str, str]


def fit_word_votes(examples: DataFrame, targets: Sequence[str]) -> WordVoteModel:
    """Fit a model predicting each ``targets`` column from the ``words`` array; skip null labels."""
    labelled = examples.unpivot("words", list(targets), "target", "label").dropna(
        subset="label"
    )
    occurrences = labelled.selectExpr("target", _WORDS, "label")
    counts = materialize(occurrences.groupBy("target", "word", "label").count())
    totals = counts.groupBy("target", "word").agg(F.expr("sum(count) AS total"))
    word_weights = (
        lookup_join(counts, totals, ["target", "word"], "inner")
        .withColumn("share", F.expr(f"count / (total + {SMOOTHING})"))
        .where(f"share >= {MIN_SHARE}")
        .selectExpr("target", "word", "label", f"pow(share, {SHARPNESS}) AS weight")
    )
    label_counts = labelled.groupBy("target", "label").count()
    fallback_labels = first_per_key(label_counts, ["target"], "-count", "label").select(
        "target", "label"
    )
    return WordVoteModel(word_weights, dict(fallback_labels.collect()))


def predict(df: DataFrame, model: WordVoteModel, targets: Sequence[str]) -> DataFrame:
    """Replace ``words`` with a ``predicted_<target>`` column for each target.

    The other columns must form a unique key. Only targets with no training labels predict null.
    """
    texts = materialize(
        df.select(F.struct(*df.drop("words").columns).alias("row"), "words")
    )
    votes = salted_join(
        texts.selectExpr("row", _WORDS), model.by_word, ["word"], ["row"], "inner"
    )
    padded_votes = votes.unionByName(texts.select("row"), allowMissingColumns=True)
    # Integer sums are order-independent, so identical texts always get identical predictions.
    total_weight = F.expr("sum(bigint(weight * 1e9)) AS tally")

    def predict_label(target: str) -> Column:
        best_label = F.expr(
            f"min_by(label, (-tally, label)) FILTER (WHERE target = '{target}')"
        )
        return F.coalesce(best_label, F.lit(model.commonest.get(target))).alias(
            f"predicted_{target}"
        )

    label_scores = padded_votes.groupBy("row", "target", "label").agg(total_weight)
    return (
        label_scores.groupBy("row")
        .agg(*map(predict_label, targets))
        .select("row.*", "*")
        .drop("row")
    )
