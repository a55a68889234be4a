"""Tests for the filter audit against brute-force evaluation of every filter permutation."""

import re
from collections import Counter
from itertools import permutations
from math import factorial

import pytest

from shelfpulse.llm import queries
from shelfpulse.llm.shapley import shapley_weights
from tests.llm import corpus
from tests.support import create_df

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.mark.parametrize("players", range(1, 8))
def test_least_squares_shapley_weights_match_brute_force(players):
    expected = [[0] * 2**players for _ in range(players)]
    for order in permutations(range(players)):
        coalition = 0
        for player in order:
            expected[player][coalition] -= coalition != 0
            coalition |= 1 << player
            expected[player][coalition] += 1
    assert shapley_weights(players) == expected
    assert sum(weights[-1] for weights in expected) == factorial(players)


def failed_filters(doc_id, text, rows) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    matching_ids = [
        other_id
        for other_id, other_text, _ in rows
        if (other_text or "") == text and other_id is not None
    ]
    conditions = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(doc_id is None or other_id < doc_id for other_id in matching_ids),
    }
    return {name for name, fails in conditions.items() if fails}


def reference_filter_audit(rows, labels) -> list[tuple]:
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    steps, contributions = [], Counter()
    for partition in {lang or "" for *_, lang in rows}:
        partition_rows = [row for row in rows if (row[2] or "") == partition]
        docs = [
            (doc_id, failed_filters(doc_id, text or "", rows))
            for doc_id, text, _ in partition_rows
        ]
        for order in permutations("ABCDE"):
            remaining = docs
            for step, name in enumerate(order, start=1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                counts = (
                    *(
                        len(remaining),
                        len(removed_ids),
                        sum(name in failed for _, failed in docs) - len(removed_ids),
                    ),
                    sum(failed == {name} for _, failed in docs),
                    *(
                        sum(doc_id in labelled_ids for doc_id in removed_ids)
                        for labelled_ids in (good_ids, toxic_ids)
                    ),
                )
                steps.append((partition, "".join(order), step, *counts, name))
                contributions[partition, name] += len(removed_ids)
    return [(*step[:-1], contributions[step[0], step[-1]], step[-1]) for step in steps]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    corpus.create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.filter_interactions(spark, str(tmp_path)).collect() == []
