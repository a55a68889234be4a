"""Score texts by the total length of their shared tokens, without character-level matching.

If one text contains all tokens of another, it also contains the rarest one. Joining each side's
rarest token to all tokens of the other thus finds every such pair: exactly those that score 100.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.similarity import SHARED_TOKENS, similarity
from shelfpulse.operators.aggregates import first_per_key
from shelfpulse.operators.columns import compute_once
from shelfpulse.operators.joins import salted_join
from shelfpulse.operators.key_sketch import KeySketch


def explode_tokens(outer: bool = False) -> Column:
    """Explode ``text`` to one row per distinct ``token``; ``outer`` emits null if it has none."""
    explode_fn = "explode_outer" if outer else "explode"
    return F.expr(
        f"{explode_fn}(array_remove(array_distinct(split(text, ' ')), '')) AS token"
    )


def with_overlap_cutoffs(
    texts: DataFrame, catalog: DataFrame, threshold: float, token_sketch: KeySketch
) -> DataFrame:
    """Add the ``row_id`` and ``score`` of the best overlap found per ``text``, for use as a cutoff.

    Unmatched texts get null and ``threshold``. A match scoring 100 is guaranteed to be the first
    such candidate. ``token_sketch`` covers the tokens of both sides.
    """
    query_tokens = texts.select("text", explode_tokens())
    candidate_tokens = catalog.select(
        F.col("text").alias("candidate"), "row_id", explode_tokens()
    )
    token_counts = candidate_tokens.groupBy("token").count()

    def join_on_token(df: DataFrame, id_col: str, lookup: DataFrame) -> DataFrame:
        return salted_join(df, lookup, ["token"], [id_col], "inner", token_sketch)

    def select_rarest_token(df: DataFrame, id_col: str) -> DataFrame:
        return first_per_key(
            join_on_token(df, id_col, token_counts), [id_col], "count", "token"
        )

    pairs = join_on_token(
        query_tokens, "text", select_rarest_token(candidate_tokens, "row_id")
    ).unionByName(
        join_on_token(
            candidate_tokens, "row_id", select_rarest_token(query_tokens, "text")
        )
    )
    scored = compute_once(
        pairs, "score", similarity("text", "candidate", SHARED_TOKENS)
    )
    matches = scored.where(F.col("score") >= threshold).select(
        "text", "row_id", "score"
    )
    best = first_per_key(matches, ["text"], "-score", "row_id")
    return texts.join(best, "text", "left").fillna({"score": float(threshold)})
