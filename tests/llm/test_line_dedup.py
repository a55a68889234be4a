"""Tests for per-site boilerplate removal."""

import random

from shelfpulse.llm import queries
from shelfpulse.llm.line_dedup import remove_boilerplate
from tests.llm import corpus


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(corpus.create_documents_df(spark, [])).collect() == []
