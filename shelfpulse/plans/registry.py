"""Company facts by tax id, read from pages of a company registry that were saved earlier."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from shelfpulse.functions.text import has_text, trim_text
from shelfpulse.operators.bloom import bloom_prefilter
from shelfpulse.operators.columns import compute_once, quoted
from shelfpulse.operators.joins import salted_join
from shelfpulse.operators.key_sketch import KeySketch
from shelfpulse.operators.ranking import with_row_number
from shelfpulse.session import materialize, materialize_with_metrics
from shelfpulse.vocabulary import COMPANY_LABELS

# A lookup's address is this prefix followed by the tax id.
SEARCH_URL = "https://registry.example/Search/?type=auto&q="

# A tax id has this many digits, and that of a branch this many more, mostly after a hyphen.
COMPANY_DIGITS = 10
BRANCH_DIGITS = 3

NAME_LABEL = COMPANY_LABELS["company_name"]
MAIN_LABELS = {
    name: COMPANY_LABELS[name]
    for name in (
        "company_name",
        "address",
        "company_status",
        "issued_on",
    )
}


def requested_ids(
    rows: DataFrame, key: str = "tax_id", order: Sequence[str] = ("row_id",)
) -> DataFrame:
    """The distinct trimmed, non-blank ids, with their row count and where each is first seen."""
    ids = rows.groupBy(trim_text(quoted(key)).alias("tax_id")).agg(
        F.count("*").alias("lookup_rows"), F.min(F.struct(*order)).alias("first_seen")
    )
    return ids.where("tax_id != ''")


def with_first_page(
    ids: DataFrame, pages: DataFrame, search_url: str = SEARCH_URL
) -> DataFrame:
    """Pair each id with the first page saved for its address, whatever that page's status.

    Pages are chosen by address and row id alone. A Bloom filter of the chosen ones then stops
    nearly all others at the scan, so that their HTML is not shuffled.
    """
    firsts = pages.groupBy("request_url").agg(F.min("row_id").alias("page_row_id"))
    addressed = ids.withColumn("request_url", F.concat(F.lit(search_url), "tax_id"))
    paired, observed = materialize_with_metrics(
        addressed.join(firsts, "request_url", "left"), wanted=F.count("page_row_id")
    )
    saved = pages.selectExpr("row_id AS page_row_id", "status", "final_url", "html")
    # Pages compress so well that they can pass for a small table, but must never be broadcast.
    chosen = bloom_prefilter(saved, paired, "page_row_id", observed["wanted"]).hint(
        "merge"
    )
    unpaired = paired.where("page_row_id IS NULL")
    return paired.join(chosen, "page_row_id").unionByName(
        unpaired, allowMissingColumns=True
    )


def pages_by_id(pages: DataFrame, search_url: str = SEARCH_URL) -> DataFrame:
    """All pages that answer a lookup, with the ``tax_id`` from their address."""
    lookups = pages.where(F.col("request_url").startswith(search_url))
    lookups = lookups.withColumn(
        "tax_id", F.expr(f"substr(request_url, {len(search_url) + 1})")
    )
    return lookups.where(has_text("tax_id")).withColumnRenamed("row_id", "page_row_id")


def company_fields(lookups: DataFrame) -> DataFrame:
    """The fields of the successful lookups, one per row, with their ``position``."""
    fields = lookups.selectExpr("*", "posexplode(fields) AS (position, label, value)")
    return fields.withColumn("position", F.col("position") + 1).drop("fields")


def label_columns(labels: Mapping[str, str], fields: str = "fields") -> list[Column]:
    """One column per entry of ``labels``, which maps column names to the labels on pages."""
    return [
        F.try_element_at(fields, F.lit(label)).alias(name)
        for name, label in labels.items()
    ]


def pivot_labels(
    lookups: DataFrame, labels: Mapping[str, str] = COMPANY_LABELS
) -> DataFrame:
    """One row per successful lookup and one column per chosen label; absent ones are null."""
    return lookups.where("outcome = 'ok'").select(
        "tax_id", "source_url", *label_columns(labels)
    )


def label_usage(lookups: DataFrame) -> DataFrame:
    """Per label, where it is first seen, how many companies have it and how many fill it."""
    return (
        company_fields(lookups)
        .groupBy("label")
        .agg(
            F.expr("min((first_seen, position)) AS first_seen"),
            F.expr("count(*) AS company_count"),
            F.expr("count_if(value != '') AS filled_count"),
        )
    )


def label_catalog(lookups: DataFrame) -> DataFrame:
    """The labels numbered in the order in which they become columns of the enriched table."""
    numbered = with_row_number(label_usage(lookups), ["first_seen"], name="column_no")
    return numbered.selectExpr(
        "label", "int(column_no) AS column_no", "company_count", "filled_count"
    )


def enrich(
    rows: DataFrame,
    lookups: DataFrame,
    key: str = "tax_id",
    order: Sequence[str] = ("row_id",),
    ids: KeySketch | None = None,
) -> DataFrame:
    """Every input row once, its key trimmed, with its lookup in the struct column ``_company``.

    A sketch of the rows' trimmed ``ids`` spares the search for those that very many rows have.
    """
    company = F.struct("tax_id", "outcome", "source_url", "fields").alias("_company")
    trimmed = rows.withColumns(dict.fromkeys([key, "_id"], trim_text(quoted(key))))
    companies = lookups.select(F.col("tax_id").alias("_id"), company)
    joined = salted_join(
        trimmed, companies, ["_id"], list(map(quoted, order)), among=ids
    )
    return joined.drop("_id")


def confirmed_id() -> Column:
    """For enriched rows, the id if its lookup succeeded."""
    return F.expr("if(_company.outcome = 'ok', _company.tax_id, NULL)")


def main_facts(enriched: DataFrame, *columns: Column | str) -> DataFrame:
    """Chosen columns of enriched rows, with the outcome and the most used company facts."""
    return enriched.select(
        *columns,
        "_company.outcome",
        "_company.source_url",
        *label_columns(MAIN_LABELS, "_company.fields"),
        F.expr("array_size(map_keys(_company.fields)) AS field_count"),
    )


def _with_fields(parsed: DataFrame) -> DataFrame:
    """Add the first value of each label on the ``page``; sorting puts equal labels side by side."""
    by_label = f"""
        sort_array(filter(
            transform(
                array_prepend(page.pairs, struct('{NAME_LABEL}' AS label, page.heading AS value)),
                (pair, place) -> struct(pair.label AS label, place, pair)),
            entry -> entry.pair.value IS NOT NULL AND entry.label NOT IN ('tax_id', 'source_url')))
    """
    first_in_page_order = """
        map_from_entries(sort_array(transform(
            filter(by_label, (entry, n) -> n = 0 OR entry.label != by_label[n - 1].label),
            entry -> struct(entry.place AS place, entry.pair AS pair))).pair)
    """
    entries = compute_once(parsed, "by_label", F.expr(by_label))
    return compute_once(entries, "fields", F.expr(first_in_page_order)).drop("by_label")
