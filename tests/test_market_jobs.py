"""End-to-end tests for the mart, trend, dashboard and ingest jobs against hand-computed results."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest

from shelfpulse.cli import main
from shelfpulse.jobs import mart as mart_job
from shelfpulse.jobs.ingest import ingest_exports
from shelfpulse.jobs.mart import build_product_mart, open_dashboard
from shelfpulse.plans import dashboard
from shelfpulse.plans.dashboard import Filters
from shelfpulse.plans.mart import MART_SCHEMA
from shelfpulse.sources.schemas import REQUIRED_COLUMNS
from shelfpulse.sources.sinks import write_csv
from tests.support import final_plan, create_df, read_output, collect_rows, table

AS_OF = datetime(2024, 6, 1)
POSTS = [
    dict(
        post_id=f"p{n}",
        image_id=f"i{n}",
        caption=caption,
        hashtags=hashtags,
        likes=likes,
        comments=comments,
    )
    | dict.fromkeys(["posted_at", "timestamp"], posted_at)
    for n, caption, hashtags, likes, comments, posted_at in [
        (1, "Blue Acme stroller", "#baby #X1", 10, 2, "2024-05-31 10:00:00"),
        (2, "ACME  pram\n9-12m", "#X1", 30, 4, "2024-02-29 10:00:00"),
        (3, "acme buggy", "#X1", 5, 0, "2023-11-29 10:00:00"),
        (4, "Organic cotton swaddle", None, 7, 1, "2024-02-29 09:59:59"),
        (5, "my lunch", "food, noon", 100, 9, "junk"),
    ]
]
OFFERS = [
    dict(zip(REQUIRED_COLUMNS["mart_catalog"], offer))
    for offer in [
        ("01", "Acme X1 stroller", "Acme", "X1", "stroller", 100, None, "u/b", 4),
        ("01", "Acme X1 stroller", "Acme", "X1", "stroller", 140, "USD", "u/a", None),
        ("02", "Nido crib", "Nido", "N2", "crib", "n/a", "USD", None, 5),
    ]
]
IMAGE_MATCHES = [
    dict(image_id=i, product_id=p)
    for i, p in [("i1", "01"), ("i2", "01"), ("i4", "02")]
]
POST_MATCHES = [
    dict(post_id="p4", product_id="09"),
    dict(post_id="p4", product_id="02"),
]


def write_export(
    path: Path, dataset: str, records: list[dict], *extra_columns: str
) -> str:
    columns = [*REQUIRED_COLUMNS[dataset], *extra_columns]
    rows = [{column: record.get(column) for column in columns} for record in records]
    path.parent.mkdir(exist_ok=True, parents=True)
    with path.open("w", newline="") as file:
        if path.suffix == ".csv":
            csv.writer(file).writerows([columns, *(row.values() for row in rows)])
        else:
            file.write(
                json.dumps(rows)
                if path.suffix == ".json"
                else "\n".join(map(json.dumps, rows))
            )
    return str(path)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    return (
        write_export(input_dir / "posts.csv", "mart_posts", POSTS, "timestamp"),
        write_export(input_dir / "catalog.csv", "mart_catalog", OFFERS, "seller"),
        write_export(input_dir / "matches.csv", "mart_matches", IMAGE_MATCHES),
    )


@pytest.fixture(scope="module")
def mart_path(spark, inputs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("mart"))
    assert (
        build_product_mart(
            spark, *inputs[:2], path, inputs[2], as_of=AS_OF
        ).product_count
        == 2
    )
    return path


def test_mart_job_writes_expected_rows(mart_path):
    assert sorted(",".join(row.values()) for row in read_output(mart_path)) == [
        "01,2,40,6,20.0,3.0,1,Acme X1 stroller,Acme,X1,stroller,"
        "100.0,140.0,120.0,120.0,USD,u/a,u/b,",
        "02,1,7,1,7.0,1.0,0,Nido crib,Nido,N2,crib,,,,,USD,,,",
    ]


def test_keywords_apply_per_run_and_output_is_overwritten(spark, inputs, tmp_path):
    def compute_totals(keywords):
        build_product_mart(spark, *inputs[:2], str(tmp_path), keywords=keywords)
        return [
            (row["product_id"], row["total_likes"]) for row in read_output(tmp_path)
        ]

    assert compute_totals(["BUGGY"]) == [("01", "5")]
    assert compute_totals(["BUGGY", "ram", *(f"word{i}" for i in range(300))]) == [
        ("01", "5")
    ]
    assert compute_totals(["sailing"]) == []
    assert open_dashboard(spark, str(tmp_path)).view.isEmpty()
    assert compute_totals([" ", None]) == compute_totals(None) != [("01", "5")]


def test_dashboard_panels(spark, mart_path):
    panels = open_dashboard(spark, mart_path).panels
    assert collect_rows(panels["kpis"]) == [(1, 2, 100.0, 140.0)]
    assert collect_rows(panels["kpi_categories"]) == [(1, "stroller", 2)]
    assert collect_rows(panels["top_categories"]) == [(1, "stroller", 2)]
    assert collect_rows(panels["top_brands"]) == [("stroller", 1, "Acme", 2)]
    assert collect_rows(panels["recent_activity"]) == [
        (1, "01", "Acme X1 stroller", 1, 2)
    ]
    filtered_dashboard = open_dashboard(spark, mart_path, Filters(min_likes=41))
    assert collect_rows(filtered_dashboard.panels["kpis"]) == [(0, 0, 100.0, 140.0)]
    with pytest.raises(FileNotFoundError, match="build it first"):
        open_dashboard(spark, f"{mart_path}/absent")


def test_panels_avoid_redundant_scans(spark, mart_path):
    panels = open_dashboard(spark, mart_path).panels
    assert "Subquery" not in final_plan(panels["top_brands"])
    assert "Range" in final_plan(panels["kpis"])
    for name in ("kpi_categories", "top_categories"):
        assert "Aggregate" not in final_plan(panels[name])


def make_product(index, category, price=1.0):
    fields = {
        "num_posts": index % 4,
        "total_likes": 0,
        "category": category,
        "brand": "Acme",
    }
    prices = dict.fromkeys(["min_price", "median_price", "max_price"], price)
    return {"product_id": f"p{index}"} | fields | prices


# Synthetic marts covering nulls, ties and duplicate IDs.
EDGE_CASE_MARTS = {
    "no files": None,
    "no rows": [],
    "no prices": [make_product(1, "crib", None), {}],
    "no categories": [make_product(1, None)] * 2,
    "many categories": [
        *[make_product(n, f"c{n}", n - 1.0) for n in range(12)] * 2,
        make_product(3, None),
    ],
}


@pytest.mark.parametrize("products", EDGE_CASE_MARTS.values(), ids=EDGE_CASE_MARTS)
def test_panels_match_standalone_queries_for_edge_case_marts(spark, tmp_path, products):
    if products is not None:
        write_csv(create_df(spark, MART_SCHEMA, products), str(tmp_path))
    mart_df = mart_job.read_mart(spark, str(tmp_path))
    view_df = dashboard.apply_filters(mart_df, dashboard.EMPTY_FILTERS)
    first_category = view_df.selectExpr("min(category)").scalar()
    expected_panels = {
        "kpis": dashboard.kpis(mart_df, view_df),
        "kpi_categories": dashboard.top_categories(view_df, 5),
        "top_categories": dashboard.top_categories(view_df, 10),
        "top_brands": dashboard.top_brands(
            view_df.where(view_df.category == first_category)
        ),
    }
    panels = open_dashboard(spark, str(tmp_path), dashboard.EMPTY_FILTERS).panels
    for name, expected_df in expected_panels.items():
        assert (panels[name].dtypes, collect_rows(panels[name])) == (
            expected_df.dtypes,
            collect_rows(expected_df),
        )


def test_ingest_without_export_files_returns_empty_typed_tables(spark, tmp_path):
    matches_df = ingest_exports(table(spark, "export_files"), str(tmp_path))[
        "image_matches"
    ]
    assert matches_df.isEmpty() and matches_df.dtypes[-1] == ("score", "double")


def test_cli_runs_report_jobs(spark, inputs, tmp_path, capsys):
    input_args = ["--posts", inputs[0], "--catalog", inputs[1]]
    mart_dir = str(tmp_path / "mart")
    options = ["--image-matches", inputs[2], "--as-of", "2024-06-01", "--approximate"]
    assert main(["mart", *input_args, *options, "--output", mart_dir]) == 0
    assert "Wrote 2 products" in capsys.readouterr().out
    assert main(["trends", *input_args, "--output", str(tmp_path / "trends")]) == 0
    assert "stroller | acme | X1" in capsys.readouterr().out
    options = ["--prices", "120", "120", "--output", str(tmp_path / "view")]
    assert main(["dashboard", "--mart", mart_dir, *options]) == 0
    assert [
        row["product_id"] for row in read_output(tmp_path / "view/product_table")
    ] == ["01"]
    assert (
        main(
            [
                "dashboard",
                "--mart",
                f"{mart_dir}/absent",
                "--output",
                str(tmp_path / "view"),
            ]
        )
        == 1
    )
    assert "no product mart" in capsys.readouterr().err
