"""Tests for text functions, type coercion and date arithmetic, including edge cases."""

import itertools
import sys
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from shelfpulse.functions import coerce, dates, keywords, text
from shelfpulse.vocabulary import TOPIC_KEYWORDS
from tests.support import evaluate_column, create_df, collect_rows

ALL_WHITESPACE = "".join(filter(str.isspace, map(chr, range(sys.maxunicode + 1))))


def assert_column_values(spark, column, cases: dict):
    assert dict(zip(cases, evaluate_column(spark, column, list(cases)))) == cases


def test_normalize_text(spark):
    cases = {
        "  Baby\n\tCRIB ": "baby crib",
        f"{ALL_WHITESPACE}Đỏ{ALL_WHITESPACE}ΟΔΟΣ{ALL_WHITESPACE}": "đỏ οδος",
        "a\N{ZERO WIDTH SPACE}b": "a\N{ZERO WIDTH SPACE}b",
        "x".join(ALL_WHITESPACE): " ".join("x" * (len(ALL_WHITESPACE) - 1)),
        None: "",
    }
    assert_column_values(spark, text.normalize_text("text"), cases)
    assert_column_values(spark, text.normalize_text(text.normalize_text("text")), cases)


def test_trim_preserves_inner_whitespace_and_nulls(spark):
    long_gap = "a" + " " * 100_000 + "b"
    cases = {
        f"{ALL_WHITESPACE}a  b{ALL_WHITESPACE}": "a  b",
        "a\n": "a",
        " ": "",
        long_gap: long_gap,
        None: None,
    }
    assert_column_values(spark, text.trim_text("text"), cases)
    assert_column_values(
        spark,
        text.has_text("text"),
        {ALL_WHITESPACE: False, "": False, " x": True, None: None},
    )


def test_hashtags(spark):
    cases = {
        "#Baby,#đỏ #0-3m plain#Baby##": ["Baby", "đỏ", "0", "Baby"],
        "": [],
        None: [],
    }
    assert_column_values(spark, text.extract_hashtags("text"), cases)
    assert_column_values(
        spark,
        text.distinct_hashtags("text"),
        {"#Baby #baby #Đỏ": ["baby", "đỏ"], None: []},
    )
    cases = {"#a, ,b #c,": ["#a", "b #c"], "\xa0x\n,x": ["x", "x"], " , ": [], None: []}
    assert_column_values(spark, text.split_hashtags("text"), cases)


def test_whole_word_matching_respects_unicode_boundaries(spark):
    matching = [
        "#baby",
        "a car seat",
        "baby",
        "😀baby😀",
        "cotton cot",
        "baby\N{COMBINING ACUTE ACCENT}",
    ]
    non_matching = [
        "strollers",
        "cotton",
        "baby_shower",
        "ébaby",
        "baby²",
        "𠀀baby",
        "baby𠀀",
        "",
    ]
    cases = dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False)
    assert_column_values(
        spark, keywords.contains_any_word("text", TOPIC_KEYWORDS), cases
    )


@pytest.mark.parametrize(
    "keyword", ["a.*z", "(2t)", "it's", "a\\E", "${x}", "50% off", "𠀀+"]
)
def test_keywords_are_matched_literally(spark, keyword):
    cases = {
        f"buy {keyword.lower()}!": True,
        f"buy{keyword.lower()}": False,
        "a to z 2t x": False,
    }
    assert_column_values(spark, keywords.contains_any_word("text", [keyword]), cases)
    assert_column_values(
        spark, keywords.contains_word("text", F.lit(keyword.lower())), cases
    )


def test_contains_any_word_handles_large_keyword_list(spark):
    column = keywords.contains_any_word("text", [f"word{i}" for i in range(5000)])
    assert_column_values(
        spark, column, {"a word4999.": True, "word5000": False, "𠀀word1": False}
    )


def test_category_priority_follows_list_order(spark):
    assert_column_values(
        spark,
        keywords.categorize_by_word("text"),
        {"bottle by the crib": "crib", "cotton": None},
    )
    cases = {
        "bottle by the crib": "baby bottle",
        "cotton": "crib",
        " Stroller": "unknown",
    }
    assert_column_values(spark, keywords.categorize_by_substring("text"), cases)
    assert_column_values(
        spark,
        keywords.categorize_by_word("text", {"pets": ["Leash"]}),
        {"a leash": "pets", "cot": None},
    )
    assert_column_values(
        spark, keywords.categorize_by_substring("text", {}), {"cot": "unknown"}
    )


def test_extract_attributes(spark):
    cases = {
        "navy-blue cotton 9-12m": ["12m", "9-12m", "cotton"],
        "red, red and wooden; smallest": ["red", "small"],
        "": [],
    }
    assert_column_values(spark, keywords.extract_attributes("text"), cases)


def test_detect_model_returns_first_capitalized_token(spark):
    cases = {
        "nice BabyGear X1 Pro": "X1",
        "nice 123": "",
        "Đỏ": "Đỏ",
        "a " + "A-" * 9000: "A-" * 9000,
    }
    assert_column_values(spark, text.detect_model("text"), cases)
    tokens = [
        "".join(chars)
        for n in range(1, 5)
        for chars in itertools.product("aÉǅ1_育", repeat=n)
    ]
    assert_column_values(
        spark,
        text.detect_model("text"),
        {t: t if t.istitle() or t.isupper() else "" for t in tokens},
    )


def test_concat_fields_token_set_and_product_key(spark):
    df = create_df(
        spark,
        "a string, b string, c string",
        [("crib", "x y", ""), (None, " ", "B a\ta")],
    )
    assert collect_rows(df.select(text.concat_fields("a", "b", "c"))) == [
        ("crib x y",),
        ("  B a\ta",),
    ]
    assert collect_rows(df.select(text.token_set("c"))) == [("",), ("B a",)]
    assert collect_rows(df.select(text.product_key("a", "b", "c")))[0] == (
        "crib | x y |",
    )


INVALID_NUMBERS = [
    "1,200",
    "$9",
    "5d",
    "1f",
    "NaN",
    "inf",
    "1e999",
    "١٢",
    "0x10",
    ".",
    "1 2",
    "",
    None,
]


def test_to_number(spark):
    cases = {"\xa012.5\n": 12.5, "+.5": 0.5, "5.": 5.0, "-1E-2": -0.01, "007": 7.0}
    assert_column_values(
        spark, coerce.to_number("text"), cases | dict.fromkeys(INVALID_NUMBERS)
    )


def test_to_count(spark):
    cases = {
        "12.9": 12,
        "-3.7": -3,
        "1e3": 1000,
        " +7 ": 7,
        "5.": 5,
        "-.9": 0,
        "1e-999999999": 0,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": 0,
        "-9223372036854775808": -(2**63),
        "1e19": 0,
        "0" * 50 + "1": 1,
        "12." + "9" * 50: 12,
        "-1.2" + "9" * 50 + "e1": -12,
        "0." + "9" * 50: 0,
        "1250e-2": 12,
        "-." + "9" * 50: 0,
        " +.5e1 ": 5,
    }
    assert_column_values(
        spark, coerce.to_count("text"), cases | dict.fromkeys(INVALID_NUMBERS, 0)
    )


def test_to_instant(spark):
    cases = {
        " 2024-02-29\n": datetime(2024, 2, 29),
        "2024-02-29 10:00:00": datetime(2024, 2, 29, 10),
        "2024-02-29T10:00:00.1234567Z": datetime(2024, 2, 29, 10, 0, 0, 123456),
        "2024-02-29T01:00:00+07:00": datetime(2024, 2, 28, 18),
        "2024-02-29 23:00:00-03:30": datetime(2024, 3, 1, 2, 30),
    }
    invalid_timestamps = [
        "2023-02-29",
        "2024-5-1",
        "2024",
        "2024-05-01 10:00",
        "2024-05-01Z",
        "2024-05-01 24:00:00",
        "0000-01-01",
        "05/31/2024",
        "yesterday",
        "",
        None,
    ]
    assert_column_values(
        spark, coerce.to_instant("text"), cases | dict.fromkeys(invalid_timestamps)
    )
    assert_column_values(
        spark,
        coerce.to_instant("text", "MM/dd/yyyy"),
        {" 05/31/2024\n": datetime(2024, 5, 31)}
        | dict.fromkeys(
            ["x", "5/31/2024", "02/30/2024", "05/31/24", "05/31/0000", "05/31/2024 1"]
        ),
    )


def test_date_arithmetic_uses_utc_and_clamps_to_month_end(spark):
    timestamp = coerce.to_instant("text")
    assert_column_values(
        spark,
        dates.to_utc_date(timestamp),
        {"2024-05-31 23:59:59": date(2024, 5, 31), None: None},
    )
    assert_column_values(
        spark,
        dates.to_utc_date(timestamp),
        {"1969-12-31 23:59:59.5": date(1969, 12, 31)},
    )
    two_quarters_earlier = dates.subtract_months(dates.subtract_months(timestamp, 3), 3)
    assert_column_values(
        spark, two_quarters_earlier, {"2024-05-31 22:00:00": datetime(2023, 11, 29, 22)}
    )
