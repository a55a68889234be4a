"""Finds and removes the passages that training documents share with benchmark items.

The items' normalised words form a generalised suffix automaton (Blumer et al., 1987). A document
is streamed through it once, which gives the longest match with any item that ends at each word.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.arrays import IS_ALPHANUMERIC, plain_words
from shelfpulse.llm.documents import (
    document_key,
    map_text_batches,
    broadcast_model,
    text_or_empty,
    with_struct_fields,
    left_join_results,
)
from shelfpulse.llm.spans import (
    SPANS_TYPE,
    Span,
    merged,
    to_span_lists,
    total_span_length,
    without_words,
)
from shelfpulse.operators.ranking import with_running_total
from shelfpulse.session import materialize, materialize_as_parquet

WINDOW_WORDS = 13
MAX_HIT_PERCENT = 5
# Bytes of item text per automaton. An automaton needs 100x this much memory during construction
# and 8x afterwards. Each worker holds the automata for one scan.
BLOCK_BYTES = 2 << 20
BLOCKS_PER_SCAN = 10

_SCAN_RESULT_SCHEMA = (
    f"n_words long, hit_spans {SPANS_TYPE}, item_ids array<string>, kept_text binary"
)
_HIT_COLUMNS = ("hit_spans", "item_ids")


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    max_hit_percent: float = MAX_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
    blocks_per_scan: int = BLOCKS_PER_SCAN,
) -> DataFrame:
    """Flag spans that match ``window`` consecutive words of an item, or all of a shorter item.

    ``items`` has ``item_id`` and ``text``. Words are alphanumeric runs, compared ignoring ASCII
    case. Adds ``n_words``, the word-level ``hit_spans``, their total length ``n_hit``, the sorted
    distinct ``item_ids`` as strings, ``kept_text`` with the spans removed, and ``contaminated``,
    which is true if hits make up at least ``max_hit_percent`` of the words.

    A null text has no words and stays null. Items without words match nothing, and items with a
    null id produce hits but are not listed. Rows are evaluated independently, so duplicate rows
    get the same result.

    Items are broadcast in blocks of about ``block_bytes``, and each scan of the documents applies
    ``blocks_per_scan`` of them. If several scans are needed, only the hits are stored between them.
    """
    automata = (
        SuffixAutomaton(block, window)
        for block in _iter_item_blocks(items, block_bytes)
    )
    batches = batched(automata, blocks_per_scan)
    key = document_key(text_or_empty())
    hits = None
    null_hits = (F.lit(None).cast(SPANS_TYPE), F.lit(None).cast("array<string>"))
    final_batch = next(batches)
    for batch in batches:
        scanned = _scan(docs.select(key.alias("key"), "text"), batch, *null_hits)
        new_hits = (
            scanned.where("size(hit_spans) > 0").select("key", *_HIT_COLUMNS).distinct()
        )
        hits = (
            materialize_as_parquet(new_hits, "hits")
            if hits is None
            else hits.union(materialize_as_parquet(new_hits, "hits"))
        )
    if hits is None:
        result = _scan(docs, final_batch, *null_hits)
    else:
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(name) for name in _HIT_COLUMNS
        )
        docs_with_hits = left_join_results(
            docs, key, hits.groupBy("key").agg(*agg_exprs)
        )
        result = _scan(docs_with_hits, final_batch, *map(F.col, _HIT_COLUMNS))
    result = result.withColumn("n_hit", total_span_length("hit_spans"))
    has_hits = F.col("n_hit") > 0
    return result.withColumns(
        {
            "kept_text": F.when(has_hits, F.col("kept_text").cast("string")).otherwise(
                F.col("text")
            ),
            "contaminated": has_hits
            & (100 * F.col("n_hit") >= max_hit_percent * F.col("n_words")),
        }
    )


def _iter_item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Yield deduplicated items in blocks. Always yields at least one block, even if it is empty."""
    deduped = items.selectExpr(
        "string(item_id) AS item_id", "binary(string(text)) AS text"
    )
    deduped = deduped.where("length(text) > 0").distinct()
    with_totals = with_running_total(
        deduped, F.length("text"), ["text", "item_id"], (), "through"
    )
    with_blocks = materialize(
        with_totals.withColumn("block", F.expr(f"through DIV {block_bytes}"))
    )
    for (block_id,) in with_blocks.select("block").distinct().collect() or [(0,)]:
        block = (
            with_blocks.where(F.col("block") == block_id)
            .select("item_id", "text")
            .collect()
        )
        yield [(item_id, bytes(text)) for item_id, text in block]


def _scan(
    docs: DataFrame, automata: Sequence[SuffixAutomaton], *prior_hits: Column
) -> DataFrame:
    """Match documents against ``automata``, merging in the spans and item ids of ``prior_hits``."""
    broadcasts = [
        broadcast_model(docs.sparkSession, automaton) for automaton in automata
    ]

    def scan_text(
        text: bytes, prior_spans: list[Span], prior_item_ids: list[str] | None
    ) -> tuple:
        words = plain_words(text)
        spans, item_ids = zip(
            *(automaton.value.matches(words) for automaton in broadcasts)
        )
        spans = merged(chain(prior_spans, *spans))
        kept_text = without_words(text, spans, IS_ALPHANUMERIC) if spans else None
        return (
            len(words),
            spans,
            sorted(set(prior_item_ids or ()).union(*item_ids) - {None}),
            kept_text,
        )

    def scan_batch(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> Iterable:
        return zip(
            *map(
                scan_text, texts.to_pylist(), to_span_lists(spans), item_ids.to_pylist()
            )
        )

    return with_struct_fields(
        docs,
        map_text_batches(scan_batch, _SCAN_RESULT_SCHEMA, F.col("text"), *prior_hits),
    )


class SuffixAutomaton:
    """Accepts every word n-gram of any item. Each state groups n-grams with the same end positions.

    ``longest`` is the length of a state's longest n-gram, and ``link`` is its suffix link: the state
    of the longest suffix that also ends elsewhere. All data is stored in flat arrays. A state's
    transitions are a sorted slice of ``move_words`` and ``move_targets``, and its items are a slice
    of ``item_numbers``.
    """

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int):
        tokenized = [
            (item_id, words) for item_id, text in items if (words := plain_words(text))
        ]
        self.window = window
        self.numbers = {}
        builder = _SuffixAutomatonBuilder()
        for _, words in tokenized:
            builder.add(
                [self.numbers.setdefault(word, len(self.numbers)) for word in words]
            )
        self.link = array("i", builder.link)
        self.longest = array("i", builder.longest)
        self.first_move = array("i", accumulate(map(len, builder.moves), initial=0))
        self.move_words = array("i", chain.from_iterable(map(sorted, builder.moves)))
        self.move_targets = array(
            "i",
            (
                transitions[word]
                for transitions in builder.moves
                for word in sorted(transitions)
            ),
        )
        self.shortest = min([window, *(len(words) for _, words in tokenized)])
        self._mark_windows(tokenized)

    def matches(self, words: list[bytes]) -> tuple[list[Span], set[str]]:
        """Return the span of every matching window in ``words`` and the ids of the matched items."""
        spans, matched_states = [], set()
        for stop, state, length in self._longest_matches(words):
            state = self.marked[state]
            while state:
                width = min(self.window, self.longest[state])
                if width <= length:
                    spans.append((stop - width, stop))
                    matched_states.add(state)
                state = self.marked[self.link[state]]
        item_slices = (
            self.item_numbers[self.first_item[s] : self.first_item[s + 1]]
            for s in matched_states
        )
        return spans, {
            self.item_ids[item_index] for item_index in chain.from_iterable(item_slices)
        }

    def _longest_matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield the end, state and length of each longest match that could contain a window."""
        offsets = self.first_move
        move_words = self.move_words
        targets = self.move_targets
        state, length, min_length = 0, 0, self.shortest
        for stop, word_id in enumerate(map(self.numbers.get, words), start=1):
            if word_id is None:
                state = length = 0
                continue
            while state:
                transition = bisect_left(
                    move_words, word_id, offsets[state], end := offsets[state + 1]
                )
                if transition < end and move_words[transition] == word_id:
                    break
                state = self.link[state]
                length = self.longest[state]
            # The root state has a transition for every word, so it is indexed directly by word id.
            state = targets[transition if state else word_id]
            length = length + 1
            if length >= min_length:
                yield stop, state, length

    def _mark_windows(self, tokenized: list[tuple[str, list[bytes]]]) -> None:
        """Record the items at each window's state, and each state's nearest ``marked`` suffix."""
        by_length = sorted(range(1, len(self.link)), key=self.longest.__getitem__)
        window_state = list(range(len(self.link)))
        for state in by_length:
            if self.longest[self.link[state]] >= self.window:
                window_state[state] = window_state[self.link[state]]
        self.item_ids, state_items, states = (
            [item_id for item_id, _ in tokenized],
            {},
            range(len(self.link)),
        )
        for item_index, (_, words) in enumerate(tokenized):
            for stop, state, _ in self._longest_matches(words):
                if stop >= min(self.window, len(words)):
                    state_items.setdefault(window_state[state], set()).add(item_index)
        self.first_item = array(
            "i", accumulate((len(state_items.get(s, ())) for s in states), initial=0)
        )
        self.item_numbers = array(
            "i", chain.from_iterable(state_items.get(s, ()) for s in states)
        )
        self.marked = array("i", [0]) * len(states)
        for state in by_length:
            self.marked[state] = (
                state if state in state_items else self.marked[self.link[state]]
            )


class _SuffixAutomatonBuilder:
    """Builds a suffix automaton incrementally, with a transition dict per state in ``moves``."""

    def __init__(self):
        self.moves = [{}]
        self.link = [-1]
        self.longest = [0]

    def add(self, words: list[int]) -> None:
        state = 0
        for word in words:
            state = self._extend(state, word)

    def _extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state({}, 0, self.longest[state] + 1)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest n-gram is ``state``'s plus ``word``, cloning if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        transitions = dict(self.moves[target])
        clone = self._add_state(transitions, self.link[target], self.longest[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, longest: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.link) - 1
