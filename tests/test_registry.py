"""Tests for page parsing and company lookups. All pages, IDs and companies are synthetic."""

import random
from datetime import datetime

import pytest

from shelfpulse.cli import main
from shelfpulse.errors import MissingColumnsError, NoSuccessfulLookupError
from shelfpulse.jobs.incremental import resume_lookups
from shelfpulse.operators import bloom
from shelfpulse.operators.key_sketch import KeySketch
from shelfpulse.plans import registry
from tests import brute_force
from tests.support import evaluate_column, final_plan, create_df, read_output, table
from tests.workbook_builder import build_text_row, build_workbook


def make_page(
    tax_id: str, *fields: tuple, heading="Acme", status=200, day=1, displayed_id=None
) -> dict:
    rows_html = "".join(
        f"<tr><td>{label}</td><td>{value}</td></tr>" for label, value in fields
    )
    heading_html = "" if heading is None else f"<h1>{heading}</h1>"
    return {
        "request_url": registry.SEARCH_URL + tax_id,
        "final_url": f"final/{tax_id}",
        "status": status,
        "html": f"<!-- {tax_id} -->{heading_html}<p>{displayed_id or tax_id}</p><table>{rows_html}</table>",
        "fetched_at": datetime(2024, 1, day),
    }


def test_cli_enriches_tables_and_workbooks(spark, tmp_path):
    table(spark, "registry_pages", make_page("01")).write.parquet(
        str(tmp_path / "pages")
    )
    (tmp_path / "list.csv").write_text("the.code,city\n01,Hue\n02,\n")
    sheet = (
        build_text_row("the.code", "city")
        + build_text_row("01", "Hue")
        + build_text_row("02")
    )
    (tmp_path / "list.xlsx").write_bytes(
        build_workbook({"Cover": "", "Suppliers": sheet})
    )
    for job, input_file, *options in [
        ("enrich", "list.csv"),
        ("enrich-workbooks", "list.xlsx", "--sheet-index", "1"),
    ]:
        paths = {"--input": input_file, "--pages": "pages", "--output": job}
        path_args = [f"{flag}={tmp_path / path}" for flag, path in paths.items()]
        assert main([job, *path_args, "--key", "the.code", *options]) == 0
        output_rows = read_output(tmp_path / job / "enriched")
        actual = [
            (row["the.code"], row["city"], row["tax_id"], row[registry.NAME_LABEL])
            for row in output_rows
        ]
        assert sorted(actual) == [("01", "Hue", "01", "Acme"), ("02", "", "", "")]
