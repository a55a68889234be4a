"""Audits how a set of document filters interact across every possible filter order.

Each document is evaluated once and reduced to the set of filters it fails. The counts of those
sets give the rows removed by every coalition (subset) of filters. The removals at any step are the
difference of two coalition counts, and a filter's Shapley value is a weighted sum of all of them.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.documents import let, text_or_empty, split_on_whitespace
from shelfpulse.llm.shapley import shapley_weights
from shelfpulse.operators.columns import compute_once, free_names, literal
from shelfpulse.operators.joins import salted_join
from shelfpulse.session import configure, materialize_as_parquet

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = "#$%&*|"
# Seven filters already give 5,040 permutations of seven steps, with one row per step and part.
MAX_FILTERS = 7

COMMON_FILTERS = ("too_short", "repetitive", "shouting", "has_symbols", "is_copy")


def flag_common_failures(docs: DataFrame) -> DataFrame:
    """Evaluate ``COMMON_FILTERS`` on each full ``text``, replacing it with a flag per filter.

    A text is ``too_short`` if it has under 200 words, ``repetitive`` if under half are distinct,
    and ``shouting`` if over 3% of its characters are A to Z. ``has_symbols`` is set if it contains
    any of ``SYMBOLS``, and ``is_copy`` if a row with a smaller ``doc_id`` has the same text.

    Null texts are treated as empty, so they are duplicates of each other. Rows with the same id,
    including identical rows, do not flag each other. Ids may be of any orderable type, and null
    ids sort last. Texts are read once, and only their SHA-256 digests are shuffled.
    """
    configure(docs.sparkSession)
    text = text_or_empty()
    digest_col, min_id_col, counts_col = free_names(
        ["_digest", "_first", "_words"], docs.columns
    )
    counts = let(
        split_on_whitespace(text),
        lambda words: F.array(F.size(words), F.size(F.array_distinct(words))),
    )
    n_words, n_distinct = (F.col(counts_col)[i].cast("long") for i in (0, 1))
    n_uppercase = F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, "[A-Z]+", "")
    )
    new_columns = {
        "too_short": n_words < MIN_WORDS,
        "repetitive": 100 * n_distinct < MIN_DISTINCT_PERCENT * n_words,
        "shouting": 100 * n_uppercase.cast("long")
        > MAX_CAPITAL_PERCENT * F.length(text).cast("long"),
        "has_symbols": F.greatest(*map(text.contains, SYMBOLS)),
        digest_col: F.unhex(F.sha2(text, 256)),
    }
    flagged = (
        compute_once(docs, counts_col, counts)
        .withColumns(new_columns)
        .drop("text", counts_col)
    )
    flagged = materialize_as_parquet(flagged, "filter-verdicts")
    min_ids = flagged.groupBy(digest_col).agg(F.min("doc_id").alias(min_id_col))
    is_duplicate = F.coalesce(
        F.col("doc_id") > F.col(min_id_col), F.col(min_id_col).isNotNull()
    )
    joined = salted_join(flagged, min_ids, [digest_col], ["doc_id"])
    return joined.withColumn("is_copy", is_duplicate).drop(digest_col, min_id_col)


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    part: Column | None = None,
    tracked: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``filters`` maps names to failure conditions, and ``filter_order`` joins those names with
    ``separator``. For each step's ``filter_name``, the output has these row counts within the part:

    - ``kept`` rows remain after the step, and ``removed`` rows are dropped by it.
    - ``redundant`` rows fail the filter but were dropped earlier; ``unique_fails`` fail only it.
    - Each column named in ``tracked`` counts the removed rows that meet its condition.
    - ``shapley`` is the filter's removals summed over all orders. Dividing it by the number of
      orders gives the filter's Shapley value.

    Null conditions are treated as false, and a null part as the empty string. Duplicate rows are
    counted, and empty input returns no rows. Rows are aggregated map-side before any shuffle, so
    skew between parts does not matter.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"An audit takes from 1 to {MAX_FILTERS} filters")
    tracked, full_mask = dict(tracked or {}), (1 << len(filters)) - 1
    weights = literal(shapley_weights(len(filters)), "array<array<bigint>>")

    def compute_shapley(filter_weights: Column) -> Column:
        terms = F.zip_with(
            filter_weights, "removals", lambda weight, counts: weight * counts[0]
        )
        return F.aggregate(
            terms, F.lit(0).cast("long"), lambda total, term: total + term
        )

    def marginal_removals(
        after: Column | int, before: Column, measure: int = 0
    ) -> Column:
        return F.col("removals")[after][measure] - F.col("removals")[before][measure]

    removals = coalition_removals(
        df, list(filters.values()), part, list(tracked.values())
    )
    steps = compute_once(removals, "shares", F.transform(weights, compute_shapley))
    steps = steps.select(
        "*", F.inline(_build_permutation_steps(list(filters), separator))
    )
    before = F.col("before")
    filter_mask = F.expr("shiftleft(1, player)")
    after = before + filter_mask
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - marginal_removals(after, F.lit(0))).alias("kept"),
        marginal_removals(after, before).alias("removed"),
        (
            marginal_removals(filter_mask, F.lit(0)) - marginal_removals(after, before)
        ).alias("redundant"),
        marginal_removals(full_mask, full_mask - filter_mask).alias("unique_fails"),
        *(
            marginal_removals(after, before, measure).alias(name)
            for measure, name in enumerate(tracked, start=1)
        ),
        F.expr("shares[player] AS shapley"),
        "filter_name",
    )


def coalition_removals(
    df: DataFrame, filters: list[Column], part: Column | None, tracked: list[Column]
) -> DataFrame:
    """Return the ``total`` row count and ``removals``, indexed by coalition bitmask, per ``part``.

    Each entry lists the number of rows that fail any filter in the coalition, followed by the
    number of those rows that meet each tracked condition.
    """
    failure_mask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(filters)
    )
    part_key = F.coalesce(F.lit(part).cast("string"), F.lit(""))
    measures = F.array(F.count("*"), *map(F.count_if, tracked)).alias("counts")
    mask_counts = df.groupBy(part_key.alias("part"), failure_mask.alias("failed")).agg(
        measures
    )

    removal_sums = [
        F.expr(f"sum(if(failed & coalition != 0, counts[{measure}], 0))")
        for measure in range(len(tracked) + 1)
    ]
    return (
        mask_counts.withColumn(
            "coalition", F.expr(f"explode(sequence(0, {2 ** len(filters) - 1}))")
        )
        .groupBy("part", "coalition")
        .agg(F.expr("sum(counts[0]) AS total"), F.array(*removal_sums).alias("removed"))
        .groupBy("part", "total")
        .agg(
            F.expr("sort_array(collect_list((coalition, removed))).removed AS removals")
        )
    )


def _build_permutation_steps(names: list[str], separator: str) -> Column:
    """Build every step of every permutation, with its ``player`` index and ``before`` bitmask."""
    steps = [
        {
            "filter_order": separator.join(names[player] for player in order),
            "step": step,
            "filter_name": names[player],
            "player": player,
            "before": cumulative_mask - (1 << player),
        }
        for order in permutations(range(len(names)))
        for step, (player, cumulative_mask) in enumerate(
            zip(order, accumulate(1 << p for p in order)), 1
        )
    ]
    fields = (
        "filter_order: string, step: int, filter_name: string, player: int, before: int"
    )
    return literal(steps, f"array<struct<{fields}>>")
