"""Queries that backfill a stored table by merging a raw table into it in incremental loads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.jobs.incremental import refresh_mart, resume_lookups, upsert_offers
from shelfpulse.jobs.relinking import apply_catalog_load, prepare_posts
from shelfpulse.plans import registry
from shelfpulse.queries import AS_OF
from shelfpulse.session import new_temp_path
from shelfpulse.sources.tables import read_table, read_tables

JANUARY = datetime(2024, 1, 1, tzinfo=UTC)
MARCH_START = datetime(2024, 3, 1, tzinfo=UTC)
MAY_START = datetime(2024, 5, 1, tzinfo=UTC)
NUM_CATALOG_LOADS = 3


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge posts in three loads by export date and return the stored product mart."""
    posts, *other_tables = read_tables(
        spark, data_dir, "social_posts", "product_offers", "image_matches"
    )
    exported_at = F.col("exported_at")
    store_path = new_temp_path(spark, "stored-mart")
    load_filters = {
        JANUARY: exported_at < JANUARY,
        MAY_START: (exported_at >= JANUARY) & (exported_at < MAY_START),
        AS_OF: exported_at >= MAY_START,
    }
    for as_of, load_filter in load_filters.items():
        mart = refresh_mart(
            store_path,
            f"{as_of:%Y-%m-%d}",
            posts.where(load_filter),
            *other_tables,
            as_of,
        )
    return mart


def relink_changed_catalog(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Return each post's text link before and after loading the offers exported since March."""
    posts, offers, matches = read_tables(
        spark, data_dir, "social_posts", "product_offers", "image_matches"
    )
    before_cutoff = F.col("exported_at") < MARCH_START
    store_path = path or new_temp_path(spark, "relinked-mart")
    prepared_posts = prepare_posts(posts, matches)
    for load_id, load_filter in {
        "before-march": before_cutoff,
        "since-march": ~before_cutoff,
    }.items():
        links = apply_catalog_load(
            store_path, load_id, offers.where(load_filter), prepared_posts, None, AS_OF
        )
    return links


def upsert_current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three catalog loads that overlap in time and return the current offer per URL."""
    offers = read_table(spark, data_dir, "product_offers")
    store_path = new_temp_path(spark, "current-offers")
    for load_no in range(NUM_CATALOG_LOADS):
        batch = offers.where(F.pmod("row_id", NUM_CATALOG_LOADS) == load_no)
        current_offers = upsert_offers(store_path, f"catalog-{load_no}", batch)
    return current_offers


def resume_registry_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each tax id in the pages fetched before 2024, then resume on the remaining pages."""
    requests, pages = read_tables(spark, data_dir, "tax_lookups", "registry_pages")
    before_cutoff = F.col("fetched_at") < JANUARY
    store_path = new_temp_path(spark, "stored-lookups")
    for run_no, run_filter in enumerate([before_cutoff, ~before_cutoff], start=1):
        lookups = resume_lookups(
            store_path,
            run_no,
            requests,
            pages.where(run_filter),
            f"{store_path}/pending",
        )
    name_columns = registry.label_columns({"company_name": registry.NAME_LABEL})
    return lookups.select(
        "tax_id", "outcome", "page_row_id", "run_no", "attempts", *name_columns
    )
