"""Tests for physical plan structure and edge cases not covered by the sample tables."""

import re
from collections import Counter
from datetime import datetime

import pytest

from shelfpulse.plans import audits, dashboard, learning, linking, mart, themes
from shelfpulse.queries import catalog as catalog_queries
from shelfpulse.queries import dashboard as dashboard_queries
from shelfpulse.queries import exports as export_queries
from shelfpulse.queries import linking as linking_queries
from shelfpulse.queries import posts as post_queries
from tests.support import data_dir, final_plan, create_df, collect_rows, table

KEY_TIMESTAMPS_SCHEMA = "product_key string, posted_at timestamp"


def products(spark, *rows: dict):
    defaults = {"num_posts": 1, "total_likes": 0, "median_price": 1.0}
    return create_df(
        spark,
        mart.MART_SCHEMA,
        [{"product_id": str(n), **defaults, **row} for n, row in enumerate(rows)],
    )


@pytest.mark.parametrize("image", ["viral", None])
def test_image_join_distributes_skewed_key_across_partitions(spark, settings, image):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    posts = [(str(n), image if n % 2 else f"own{n}") for n in range(2000)]
    posts_df = create_df(spark, "post_id string, image_id string", posts)
    matches_df = table(spark, "image_matches", {"image_id": "viral", "product_id": "p"})
    joined_df = linking.with_image_matches(
        posts_df.where("post_id != '1'"), matches_df, among=posts_df
    )
    rows = collect_rows(joined_df.selectExpr("product_id", "spark_partition_id()"))
    assert len(rows) == 1999
    assert sum(product_id == "p" for product_id, _ in rows) == (999 if image else 0)
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 500


def test_empty_mart_has_zero_totals(spark):
    empty_df = products(spark)
    unpriced_df = products(spark, {"median_price": None})
    assert collect_rows(dashboard.kpis(empty_df, empty_df)) == [(0, 0, 0.0, 0.0)]
    assert collect_rows(dashboard.kpis(unpriced_df, empty_df)) == [(0, 0, None, None)]
    assert collect_rows(dashboard.facet_totals(empty_df)) == [
        ("all", None, None, 0, 0, 0)
    ]


def test_product_table_sorts_descending_and_breaks_ties_by_id(spark):
    view_df = products(
        spark, {"median_price": 0.3}, {"median_price": 0.1 + 0.2}, {"median_price": 7.0}
    )
    sorted_df = dashboard.product_table(view_df, "median_price")
    assert [row[0] for row in collect_rows(sorted_df)] == ["2", "0", "1"]
    with pytest.raises(ValueError, match="Cannot sort by brand"):
        dashboard.product_table(view_df, "brand")


def test_threshold_sweep_returns_all_thresholds_for_empty_input(spark):
    empty_dfs = [
        table(spark, name)
        for name in ("social_posts", "product_offers", "image_matches")
    ]
    sweep_df = audits.threshold_sweep(*empty_dfs, [70, 90])
    assert collect_rows(sweep_df) == [(70, 0, 0, 0, None), (90, 0, 0, 0, None)]


def test_predictions_are_null_without_training_data(spark):
    post = {"row_id": 5, "caption": "baby", "likes": "0", "posted_at": "2024-04-01"}
    posts_df = table(spark, "social_posts", post)
    offers_df = table(spark, "product_offers")
    for predict in (learning.post_categories, learning.post_products):
        assert collect_rows(
            predict(posts_df, offers_df, table(spark, "image_matches"))
        ) == [(5, None, None)]
    assert collect_rows(learning.expected_likes(posts_df, datetime(2024, 3, 1))) == [
        (5, 0.0, None)
    ]


def test_predicts_product_without_descriptive_fields(spark):
    posts_df = table(spark, "social_posts", *[{"caption": "baby"}] * 5)
    offers_df = table(spark, "product_offers", {"product_id": "p"})
    predictions_df = learning.post_products(
        posts_df, offers_df, table(spark, "image_matches")
    )
    assert collect_rows(predictions_df) == [(5, None, "p")]


@pytest.mark.parametrize(
    "captions, count", [([], 0), ([None, "pram"], 1), (["swaddle"] * 4, 1)]
)
def test_discover_themes_handles_small_inputs(spark, captions, count):
    posts_df = table(
        spark, "social_posts", *({"caption": caption} for caption in captions)
    )
    assert themes.discover_themes(posts_df).count() == count


def test_discover_themes_finds_rare_word_theme_in_large_vocabulary(spark):
    common_captions = [
        " ".join(f"word{theme}x{n}" for n in range(700)) for theme in range(3)
    ]
    captions = [
        *(f"{text} at" for text in common_captions * 6),
        *["zorbing helmet"] * 3,
        "hello",
    ]
    posts_df = table(
        spark, "social_posts", *({"caption": caption} for caption in captions)
    )
    themes_by_words = {
        tuple(row.typical_words): row
        for row in themes.discover_themes(posts_df).collect()
    }
    assert (
        themes_by_words["helmet", "zorbing"].post_rows == 3
        and themes_by_words[()].theme == 0
    )


def test_rare_word_affects_expected_likes(spark):
    common_text = " ".join(f"word{n}" for n in range(2000))
    posts = [(common_text, "0", "2023")] * 300 + [
        (f"{common_text} giveaway", "1000", "2023")
    ] * 100
    posts += [(common_text, "0", "2025"), (f"{common_text} giveaway", "0", "2025")]
    rows = [
        {"caption": caption, "likes": likes, "posted_at": f"{year}-01-01"}
        for caption, likes, year in posts
    ]
    predictions_df = learning.expected_likes(
        table(spark, "social_posts", *rows), datetime(2024, 3, 1)
    )
    baseline_prediction, giveaway_prediction = (
        row[2] for row in sorted(collect_rows(predictions_df))
    )
    assert giveaway_prediction - baseline_prediction > 4


def get_query_plan(spark, query) -> str:
    return final_plan(query(spark, data_dir("sf0.001")))


@pytest.mark.parametrize(
    "query",
    [
        post_queries.clean_posts,
        post_queries.annotate_posts,
        post_queries.category_by_word,
        catalog_queries.clean_offers,
        export_queries.scan_csv_exports,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, query):
    assert not re.search("Exchange|Python|InArrow", get_query_plan(spark, query))


def test_topic_filter_prunes_columns_and_normalizes_once(spark):
    plan = get_query_plan(spark, post_queries.filter_topic_posts)
    assert "struct<row_id:bigint,post_id:string,caption:string,hashtags:string>" in plan
    assert plan.count("regexp_replace") == 1


def test_product_prices_uses_single_shuffle(spark):
    assert get_query_plan(spark, catalog_queries.product_prices).count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [
        linking_queries.fuzzy_match_product,
        dashboard_queries.sorted_product_table,
        catalog_queries.ensure_product_id,
    ],
)
def test_queries_avoid_cross_joins_and_single_partition_shuffles(spark, query):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", get_query_plan(spark, query)
    )
