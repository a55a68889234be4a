"""Containment join: find the dictionary terms that occur as substrings of each text."""

from __future__ import annotations

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.batched import map_texts
from shelfpulse.operators.joins import lookup_join
from shelfpulse.session import materialize

# Maximum dictionary size to broadcast, in characters.
MAX_BROADCAST_CHARACTERS = 5_000_000
# Larger dictionaries are joined on a term's leading characters: first the prefix, then the stem.
PREFIX_LENGTH = 4
STEM_LENGTH = 24


def with_contained_terms(
    df: DataFrame, text_col: str, terms_df: DataFrame, name: str
) -> DataFrame:
    """Add the distinct terms that are substrings of ``text_col``, longest first then by code point.

    ``terms_df`` must have one column; null and empty terms are ignored. Both the broadcast and
    join strategies scale with the amount of text, not with the number of text-term pairs.
    """
    terms_df = terms_df.toDF("term").distinct().where("term != ''")
    is_broadcastable = (
        terms_df.agg(F.sum(F.length("term"))).scalar() <= MAX_BROADCAST_CHARACTERS
    )
    if terms := terms_df.where(is_broadcastable).toArrow()["term"].to_pylist():
        return df.withColumn(name, _scan(df.sparkSession, text_col, terms))
    return _join_by_prefix(df, text_col, materialize(terms_df), name)


def _scan(spark: SparkSession, text_col: str, terms: list[str]) -> Column:
    """Match terms in a single pass over each text using a broadcast Aho-Corasick automaton."""
    automaton = ahocorasick.Automaton()
    for term in terms:
        automaton.add_word(term, (-len(term), term))
    automaton.make_automaton()
    automaton_bc = spark.sparkContext.broadcast(automaton)

    def find_terms(text: str) -> list[str]:
        return [
            term
            for _, term in sorted({match for _, match in automaton_bc.value.iter(text)})
        ]

    return map_texts(text_col, find_terms, pa.list_(pa.string()))


def _join_by_prefix(
    df: DataFrame, text_col: str, terms_df: DataFrame, name: str
) -> DataFrame:
    """Match terms by equi-joining each text position to stem lengths by prefix, then to stems."""
    stems_df = terms_df.select("term", F.left("term", F.lit(STEM_LENGTH)).alias("stem"))
    prefixes_df = stems_df.selectExpr(
        f"left(stem, {PREFIX_LENGTH}) AS anchor", "length(stem) AS size"
    )
    widths = [
        width
        for (width,) in prefixes_df.select(F.length("anchor")).distinct().collect()
    ]
    empty_array = F.array().cast("array<string>")
    if not widths:
        return df.withColumn(name, empty_array)

    df = df.withColumn("_digest", F.xxhash64(text_col))
    substrings = F.regexp_extract_all(
        text_col, F.lit(f"(?s)(?=(.{{1,{STEM_LENGTH}}}))"), 1
    )
    positions_df = (
        df.select("_digest", text_col)
        .distinct()
        .select("_digest", F.explode(F.array_distinct(substrings)).alias("ahead"))
        .withColumn(
            "anchor", F.explode(F.array(*(F.left("ahead", F.lit(w)) for w in widths)))
        )
    )
    candidates_df = lookup_join(
        positions_df, prefixes_df.distinct(), "anchor", "inner"
    ).selectExpr("_digest", "left(ahead, size) AS stem")
    sort_key = F.struct(-F.length("term"), "term")
    matches_df = (
        lookup_join(candidates_df, stems_df, "stem", "inner")
        .groupBy("_digest")
        .agg(F.sort_array(F.collect_set(sort_key))["term"].alias("_hits"))
    )
    # Verify against the full text to drop false positives from truncated terms and hash collisions.
    verified = F.filter(
        F.coalesce("_hits", empty_array), lambda term: F.contains(text_col, term)
    )
    return (
        lookup_join(df, matches_df, "_digest")
        .withColumn(name, verified)
        .drop("_digest", "_hits")
    )
