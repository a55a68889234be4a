"""Incremental updates to stored tables, without reprocessing earlier loads.

Each function takes a ``load`` name. Loads are idempotent: one that was already merged is a no-op,
and one that failed partway leaves the previous state readable and can be retried.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.coerce import to_number
from shelfpulse.operators.aggregates import latest_values, sum_columns
from shelfpulse.operators.joins import lookup_join
from shelfpulse.plans import catalog, mart, registry
from shelfpulse.session import materialize
from shelfpulse.sources.sinks import write_csv
from shelfpulse.sources.store import Store, Table


def _merge_offers(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("url").agg(
        *latest_values(
            "last_seen_at, row_id",
            "row_id",
            "product_id",
            "price",
            "currency",
            "marketplace",
        ),
        F.expr("min(first_seen_at) AS first_seen_at"),
        F.expr("max(last_seen_at) AS last_seen_at"),
        *sum_columns("times_seen"),
    )


def _merge_attempts(attempts: DataFrame) -> DataFrame:
    latest_attempt = latest_values(
        "run_no, page_row_id",
        "outcome",
        "page_row_id",
        "run_no",
        "source_url",
        "fields",
    )
    return attempts.groupBy("tax_id").agg(*latest_attempt, *sum_columns("attempts"))


LINKS = Table("links", found_by="post_id")
LINK_TIMES = Table("link_times")
MART = Table("mart")
CURRENT_OFFERS = Table("current_offers", _merge_offers)
LOOKUPS = Table("lookups", _merge_attempts)


def refresh_mart(
    store_path: str,
    load: str,
    posts: DataFrame,
    offers: DataFrame,
    matches: DataFrame | None,
    as_of: datetime,
    keywords: Iterable[str] | None = None,
) -> DataFrame:
    """Link only this load's posts, merge them into the stored mart and return the updated mart.

    Recent counts are recomputed, so they reflect ``as_of`` even for products without new posts.
    They are read from a table sorted by time, which lets Parquet skip older data.
    """
    store = Store(posts.sparkSession, store_path)
    if not store.has_load(load):
        links = materialize(mart.product_links(posts, offers, matches, keywords))
        partial_totals = add_links(store, links)
        link_times = links.select("product_id", "posted_at", "copies").dropna()
        store.append(LINK_TIMES, link_times.sortWithinPartitions("posted_at"))
        if (previous_mart := store.read(MART)) is not None:
            partial_totals = partial_totals.unionByName(
                previous_mart.select("product_id", *mart.TOTAL_COLUMNS)
            )
        recent = store.read(LINK_TIMES).where(mart.is_recent(as_of))
        recent = recent.selectExpr("product_id", "copies AS recent_post_count")
        partial_totals = partial_totals.unionByName(recent, allowMissingColumns=True)
        totals = partial_totals.groupBy("product_id").agg(
            *sum_columns(*mart.TOTAL_COLUMNS, "recent_post_count")
        )
        store.replace(
            MART,
            mart.assemble_mart(totals, catalog.product_facts(offers), "linked_rows"),
        )
        store.commit(load)
    return store.read(MART).drop("linked_rows")


def add_links(store: Store, links: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Append new links and return the engagement delta for each product.

    A post that an earlier load linked to the same product is not counted again in ``num_posts``.
    """
    links, existing_links = store.append_beside(LINKS, links)
    if existing_links is not None:
        join_keys = ["product_id", "post_id"]
        duplicates = lookup_join(
            existing_links, links.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        duplicates = duplicates.selectExpr(*join_keys, "true AS counted").distinct()
        uncounted_id = F.expr("if(counted, NULL, post_id)")
        links = lookup_join(links, duplicates, join_keys).withColumn(
            "post_id", uncounted_id
        )
    return mart.engagement(links, *extra_aggs)


def upsert_offers(store_path: str, load: str, offers: DataFrame) -> DataFrame:
    """Upsert catalog records into the current offers table, keyed by URL, and return the table.

    The latest record by export time is kept even if it arrives late, so load order does not matter.
    """
    store = Store(offers.sparkSession, store_path)
    if not store.has_load(load):
        typed_offers = offers.where("url IS NOT NULL").withColumn(
            "price", to_number("price")
        )
        updates = typed_offers.selectExpr(
            "url",
            "row_id",
            "product_id",
            "price",
            "currency",
            "marketplace",
            "exported_at AS first_seen_at",
            "exported_at AS last_seen_at",
            "1L AS times_seen",
        )
        store.upsert(CURRENT_OFFERS, updates)
        store.commit(load)
    return store.read(CURRENT_OFFERS)


def resume_lookups(
    store_path: str,
    run_no: int,
    requests: DataFrame,
    pages: DataFrame,
    pending_path: str,
    search_url: str = registry.SEARCH_URL,
) -> DataFrame:
    """Process this run's pages in order for unresolved tax IDs and return all lookups.

    Run numbers must increase. A successful lookup is never overwritten, and further pages for its
    ID are not parsed. IDs that still need fetching are written as CSV to ``pending_path``.
    """
    store = Store(requests.sparkSession, store_path)
    if not store.has_load("run", run_no):
        pending_ids = registry.requested_ids(requests).select("tax_id")
        if (previous_lookups := store.read(LOOKUPS)) is not None:
            pending_ids = pending_ids.join(
                previous_lookups.where("outcome = 'ok'"), "tax_id", "left_anti"
            )
        placeholders = pending_ids.selectExpr(
            "tax_id", "'no_page' AS outcome", "0L AS attempts"
        )
        attempts = _get_lookup_attempts(
            pending_ids, registry.pages_by_id(pages, search_url)
        )
        attempts = attempts.withColumn("run_no", F.lit(run_no))
        store.upsert(
            LOOKUPS, attempts.unionByName(placeholders, allowMissingColumns=True)
        )
        store.commit("run", run_no)
    lookups = store.read(LOOKUPS)
    request_url = F.concat(F.lit(search_url), "tax_id").alias("request_url")
    write_csv(
        lookups.where("outcome != 'ok'").select("tax_id", "outcome", request_url),
        pending_path,
    )
    return lookups


def _get_lookup_attempts(ids: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each ID's assessed pages up to and including the first successful one."""
    # The join may skew all pages of a frequently fetched ID into one task, so repartition to parse.
    requested_pages = lookup_join(pages, ids, "tax_id", "left_semi").repartition(
        "page_row_id"
    )
    assessed = registry.assess(requested_pages)
    assessed = materialize(
        assessed.select("tax_id", "page_row_id", "outcome", "source_url", "fields")
    )
    first_successes = (
        assessed.where("outcome = 'ok'")
        .groupBy("tax_id")
        .agg(F.min("page_row_id").alias("won_at"))
    )
    attempts = lookup_join(assessed, first_successes, "tax_id").where(
        "won_at IS NULL OR page_row_id <= won_at"
    )
    return attempts.drop("won_at").withColumn("attempts", F.lit(1))
