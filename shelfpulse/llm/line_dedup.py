"""Remove boilerplate: lines that repeat across a significant fraction of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.documents import (
    document_key,
    let,
    text_or_empty,
    with_struct_fields,
    left_join_results,
)
from shelfpulse.operators.joins import salted_join
from shelfpulse.session import materialize_as_parquet

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 3


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Drop each line that appears on more than ``max_ratio`` of the pages of its ``host``.

    Adds ``kept_text``, ``n_lines`` and ``removed_lines``, the zero-based indices of dropped lines.
    ``host`` is a column or an expression, such as ``try_parse_url(url, 'HOST')``. A line must also
    appear on at least ``min_pages`` pages, so that small sites do not lose all their content.

    Lines are split on line feeds and compared exactly. Blank lines are kept, and a line counts once
    per page. Every row counts as a page, including duplicates. If ``count_copies`` is false, pages
    are deduplicated by host and text before counting, so a frequently saved article is not mistaken
    for boilerplate. Rows with a null host form one site. A null text counts as a page, has no
    lines and stays null.

    Only line hashes are counted and joined; the texts are shuffled once, by document key.
    """
    host = (F.col(host) if isinstance(host, str) else host).cast("string")
    site_hash = F.xxhash64(host.isNull(), host)
    doc_key = document_key(site_hash, text_or_empty())
    lines = F.split("text", "\n")
    line_hashes = F.transform(
        lines, lambda line: F.when(line.rlike(r"\S"), F.xxhash64(line))
    )
    pages = materialize_as_parquet(
        docs.select(
            doc_key.alias("key"), site_hash.alias("site"), line_hashes.alias("lines")
        ),
        "lines",
    )

    exploded_lines = pages.select(
        "key", "site", F.posexplode("lines").alias("number", "line")
    ).dropna()
    pages_to_count = (
        pages if count_copies else pages.select("key.low", "site", "lines").distinct()
    )
    boilerplate = _find_boilerplate_lines(pages_to_count, max_ratio, min_pages)
    removed_lines = (
        salted_join(exploded_lines, boilerplate, ["site", "line"], ["key"], "left_semi")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("number")).alias("removed_lines"))
    )
    return with_struct_fields(
        left_join_results(docs, doc_key, removed_lines), let(lines, _drop_removed_lines)
    )


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``site`` and ``line`` hashes of every boilerplate line."""
    site_totals = pages.groupBy("site").agg(F.count("*").alias("total"))
    line_counts = (
        pages.select("site", F.explode(F.array_distinct("lines")).alias("line"))
        .dropna()
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= min_pages)
    )
    line_stats = salted_join(
        materialize_as_parquet(line_counts, "line-counts"),
        site_totals,
        ["site"],
        ["line"],
        "inner",
    )
    return line_stats.where(F.col("pages") / F.col("total") > max_ratio).select(
        "site", "line"
    )


def _drop_removed_lines(lines: Column) -> Column:
    removed_indices = F.coalesce("removed_lines", F.array().cast("array<int>"))
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), removed_indices
    )
    return F.struct(
        F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n").alias(
            "kept_text"
        ),
        F.coalesce(F.array_size(lines), F.lit(0)).alias("n_lines"),
        removed_indices.alias("removed_lines"),
    )
