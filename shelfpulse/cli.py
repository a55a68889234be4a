"""Command-line interface for the batch jobs: ``python -m shelfpulse <job> --help``."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.errors import InputError
from shelfpulse.jobs.consolidate import consolidate_folder
from shelfpulse.jobs.ingest import ingest_exports
from shelfpulse.jobs.mart import build_product_mart, open_dashboard
from shelfpulse.jobs.registry import enrich_table, enrich_workbooks, return_workbooks
from shelfpulse.jobs.trends import build_trend_report
from shelfpulse.plans import dashboard, linking, registry, trends
from shelfpulse.plans.posts import Market
from shelfpulse.session import build_session
from shelfpulse.sources.files import read_files, read_folder


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job. On invalid or missing input, print an error and return exit code 1."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except (InputError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_mart(spark: SparkSession, options: argparse.Namespace) -> None:
    """Link on-topic posts to products and write one row per product."""
    mart = build_product_mart(
        spark,
        options.posts,
        options.catalog,
        options.output,
        options.image_matches,
        options.keywords,
        options.as_of,
        options.threshold,
        options.approximate,
        options.time_formats,
    )
    print(f"Wrote {mart.product_count} products to {options.output}")


def _run_trends(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report popularity, growth and prices per category, brand and model."""
    report = build_trend_report(
        spark,
        options.posts,
        options.catalog,
        options.output,
        options.image_matches,
        options.top_n,
        options.threshold,
        options.market,
        options.recent_months,
        options.prior_months,
        options.time_formats,
    )
    _show(report.top_categories, options.top_n)
    display_columns = (
        "rank",
        "product_key",
        "engagement_score",
        "trend_growth",
        "price_median",
    )
    _show(report.top_products.select(*display_columns), options.top_n)


def _run_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Filter a written mart and write the data of every dashboard panel."""
    filters = dashboard.Filters(
        options.categories,
        options.brands,
        options.prices,
        options.min_posts,
        options.min_likes,
    )
    result = open_dashboard(
        spark, options.mart, filters, options.sort_by, options.brand_category
    )
    result.write(options.output)
    _show(result.panels["kpis"])


def _run_enrich(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add registry facts to a CSV or JSON list of tax ids."""
    df = read_files(spark, options.input, ordered=True)
    pages = spark.read.parquet(options.pages)
    kwargs = {"labels": options.labels, "search_url": options.search_url}
    result = enrich_table(df, pages, options.output, options.key, **kwargs)
    _show(result.outcomes.groupBy("outcome").count())


def _run_enrich_workbooks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add registry facts to one sheet of an XLSX file, or of a folder of them."""
    workbooks = read_folder(spark, options.input)
    pages = spark.read.parquet(options.pages)
    kwargs = {
        "key": options.key,
        "labels": options.labels,
        "search_url": options.search_url,
    }
    result = enrich_workbooks(workbooks, pages, options.output, options.sheet, **kwargs)
    _show(result.outcomes.groupBy("outcome").count())


def _run_export_workbooks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write each XLSX list back as a workbook of its own, with registry facts added."""
    workbooks = read_folder(spark, options.input)
    pages = spark.read.parquet(options.pages)
    report = return_workbooks(
        workbooks, pages, options.output, options.sheet, options.key, options.search_url
    )
    _show(report.fillna({"reason": "written"}).groupBy("reason").count())


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a drop folder of exports into typed tables and quarantine the bad files."""
    tables = ingest_exports(read_folder(spark, options.input), options.output)
    _show(tables["verdicts"].groupBy("verdict").count())


def _run_consolidate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the new files of a drop folder, with all their columns, to one table per dataset."""
    report = consolidate_folder(spark, options.input, options.output)
    _show(report.orderBy("dataset", "column_name"), 200)


def _show(df: DataFrame, limit: int = 20) -> None:
    df.show(limit, truncate=False)


def _load_market_config(path: str) -> Market:
    try:
        return Market(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfpulse", description="Market research batch jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(name: str, handler: Callable) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument(
            "--output", required=True, help="folder for the written tables"
        )
        command.set_defaults(run=handler)
        return command

    mart_cmd = add_job("mart", _run_mart)
    trends_cmd = add_job("trends", _run_trends)
    for command, threshold in (
        (mart_cmd, linking.PRODUCT_THRESHOLD),
        (trends_cmd, trends.MATCH_THRESHOLD),
    ):
        command.add_argument(
            "--posts", required=True, help="CSV or JSON file, folder or glob"
        )
        command.add_argument("--catalog", required=True)
        command.add_argument("--image-matches")
        command.add_argument(
            "--threshold", type=float, default=threshold, help="for text matches"
        )
        command.add_argument(
            "--time-formats", nargs="+", default=(), help="such as dd/MM/yyyy"
        )
    mart_cmd.add_argument(
        "--keywords", nargs="+", help="replace the default topic keywords"
    )
    mart_cmd.add_argument(
        "--as-of", type=datetime.fromisoformat, help="end of the recent period"
    )
    mart_cmd.add_argument(
        "--approximate", action="store_true", help="for very large catalogs"
    )
    trends_cmd.add_argument("--top-n", type=int, default=10)
    trends_cmd.add_argument(
        "--market",
        type=_load_market_config,
        default=Market(),
        help="JSON file with categories, attribute_tokens or attribute_substrings",
    )
    trends_cmd.add_argument("--recent-months", type=int, default=3)
    trends_cmd.add_argument("--prior-months", type=int, default=3)

    dashboard_cmd = add_job("dashboard", _run_dashboard)
    dashboard_cmd.add_argument("--mart", required=True, help="output of the mart job")
    dashboard_cmd.add_argument(
        "--categories", nargs="*", help="default: the first five; empty: all"
    )
    dashboard_cmd.add_argument("--brands", nargs="*", default=())
    dashboard_cmd.add_argument("--prices", nargs=2, type=float, metavar=("LOW", "HIGH"))
    dashboard_cmd.add_argument("--min-posts", type=int, default=0)
    dashboard_cmd.add_argument("--min-likes", type=int, default=0)
    dashboard_cmd.add_argument(
        "--sort-by", choices=list(dashboard.SORT_OPTIONS), default="num_posts"
    )
    dashboard_cmd.add_argument(
        "--brand-category", help="category whose brands are ranked"
    )

    enrich_cmd = add_job("enrich", _run_enrich)
    workbooks_cmd = add_job("enrich-workbooks", _run_enrich_workbooks)
    export_cmd = add_job("return-workbooks", _run_export_workbooks)
    for command in (enrich_cmd, workbooks_cmd, export_cmd):
        command.add_argument("--input", required=True)
        command.add_argument(
            "--pages", required=True, help="Parquet table of saved pages"
        )
        command.add_argument(
            "--key", default="tax_id", help="column that holds the tax id"
        )
        command.add_argument(
            "--search-url", default=registry.SEARCH_URL, help="precedes the id"
        )
    for command in (enrich_cmd, workbooks_cmd):
        command.add_argument(
            "--labels", nargs="+", help="the labels to add; default: all"
        )
    for command in (workbooks_cmd, export_cmd):
        sheet_group = command.add_mutually_exclusive_group()
        sheet_group.add_argument("--sheet", default=0, help="name of the sheet")
        sheet_group.add_argument(
            "--sheet-index", dest="sheet", type=int, help="its position, from 0"
        )

    for command in (
        add_job("ingest", _run_ingest),
        add_job("consolidate", _run_consolidate),
    ):
        command.add_argument(
            "--input", required=True, help="folder with one subfolder per dataset"
        )
    return parser
