"""Tests for benchmark matching against a brute-force sliding-window search."""

import pickle

from hypothesis import given, settings
from hypothesis import strategies as st
from shelfpulse.llm.decontamination import SuffixAutomaton
from tests.llm import corpus

ITEMS_SCHEMA = "item_id bigint, text string"
WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


@settings(deadline=None, max_examples=500)
@given(st.lists(WORDS, max_size=5), WORDS, WORDS, st.integers(1, 5))
def test_automaton_finds_all_matching_windows(items, prefix, suffix, window_size):
    words = [*prefix, *(items[0] if items else ()), b"z", *suffix]
    expected_spans = set()
    expected_ids = set()
    for item_id, item in enumerate(items):
        width = min(window_size, len(item))
        windows = [item[n : n + width] for n in range(len(item) - width + 1)]
        for start in range(len(words) if item else 0):
            if words[start : start + width] in windows:
                expected_spans.add((start, start + width))
                expected_ids.add(item_id)
    actual = SuffixAutomaton(enumerate(map(b" ".join, items)), window_size).matches(
        words
    )
    assert (set(actual[0]), actual[1]) == (expected_spans, expected_ids)


def test_serialized_automaton_is_under_ten_times_input_size():
    items = [(str(n), corpus.generate_text(n, 60, "abc").encode()) for n in range(500)]
    assert len(pickle.dumps(SuffixAutomaton(items, 13))) < 10 * sum(
        len(text) for _, text in items
    )
