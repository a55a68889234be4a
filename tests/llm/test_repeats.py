"""Tests for the suffix array, FM-index and byte- and word-level dedup against brute force."""

import os
import pickle
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.llm import passages, queries
from shelfpulse.llm.arrays import flat_bytes, sizes_to_offsets, owners
from shelfpulse.llm.fm_index import BlockMinima, FMIndex, WaveletTree
from shelfpulse.llm.substring_dedup import remove_repeated_words
from shelfpulse.llm.suffix_array import build_lcp_array, build_suffix_array
from shelfpulse.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import corpus
from tests.support import collect_rows


def encode_by_frequency(symbols: list[int]) -> np.ndarray:
    ranks = {symbol: n for n, (symbol, _) in enumerate(Counter(symbols).most_common())}
    return np.array([ranks[symbol] for symbol in symbols])


def coverage_mask(size: int, starts, window_size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    for start in starts:
        mask[start : start + window_size] = True
    return mask


def reference_remaining_bytes(rows: list[tuple], window_size: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(t[n : n + window_size]) for n in range(len(t) - window_size + 1)]
        for t in texts
    ]
    counts = Counter(h for hashes in window_hashes for h in hashes)
    results = []
    for (doc_id, _), text, hashes in zip(rows, texts, window_hashes):
        removed_mask = coverage_mask(
            len(text), (n for n, h in enumerate(hashes) if counts[h] > 1), window_size
        )
        remaining = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(
            (
                doc_id,
                int(removed_mask.sum()),
                sum(bool(is_removed) for is_removed, _ in groupby(removed_mask)),
                remaining,
            )
        )
    return results


def reference_remaining_words(rows: list[tuple], window_size: int) -> list[tuple]:
    first_doc_ids, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words = tuple((text or "").encode().split())
        starts = range(len(words) - window_size + 1)
        duplicate_starts = [
            n
            for n in starts
            if first_doc_ids.setdefault(words[n : n + window_size], doc_id) != doc_id
        ]
        removed_mask = coverage_mask(len(words), duplicate_starts, window_size)
        results.append(
            (
                doc_id,
                int(removed_mask.sum()),
                [w for w, is_removed in zip(words, removed_mask) if not is_removed],
            )
        )
    return results


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=60), st.integers(1, 4))
def test_suffix_and_lcp_arrays_match_brute_force(symbols, repeats):
    text = bytes(symbols) * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(data, suffix_array).tolist() == [0, *expected_lcp]


def test_suffix_array_handles_long_text_with_duplicates():
    text = " ".join(corpus.generate_overlapping_texts(1, 20)).encode()
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_wavelet_tree_ranks_correctly_within_entropy_space_bound():
    sequence = encode_by_frequency(np.random.default_rng(0).zipf(1.6, 20_000).tolist())
    tree = WaveletTree(sequence)
    positions = np.arange(len(sequence))
    (actual,) = tree.sorted_positions(sequence, positions[None])
    assert (actual[np.argsort(sequence, kind="stable")] == positions).all()
    frequencies = np.bincount(sequence) / len(sequence)
    total_bits = sum(64 * len(level.bits.words) for level in tree.levels)
    assert total_bits / len(sequence) < 1 - (frequencies * np.log2(frequencies)).sum()


def test_block_minima_match_linear_scan():
    rng = np.random.default_rng(1)
    values = np.r_[0, 50 - np.minimum(rng.geometric(0.2, 3000), 49), 0]
    minima, (starts, ends) = BlockMinima(values), np.sort(
        rng.integers(0, len(values), (2, 500)), 0
    )
    expected_minima = [
        values[start : end + 1].min() for start, end in zip(starts, ends)
    ]
    assert minima.minimum(starts, ends + 1).tolist() == expected_minima
    limits = rng.integers(1, 50, 500)
    for step in (-1, 1):
        expected = [
            pos + step * np.argmax(values[pos::step] < limit)
            for pos, limit in zip(starts, limits)
        ]
        assert minima.next_below(starts, limits, step).tolist() == expected


def test_serialized_fm_index_size_is_comparable_to_text_size():
    text = corpus.generate_text(1, 100_000, "abcd").encode()
    symbols = encode_by_frequency([int.from_bytes(word) for word in text.split()])
    index = FMIndex(symbols, np.arange(len(symbols)) // 100, cap=50)
    assert len(pickle.dumps(index)) < 1.5 * len(text)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("abc", max_size=200), min_size=1, max_size=4), st.integers(1, 9)
)
def test_matching_statistics_against_earlier_texts(texts, max_length):
    offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    symbols = encode_by_frequency(list("".join(f"{text}|" for text in texts).encode()))
    index = FMIndex(symbols, owners(offsets), max_length)
    lengths, sources = index.matching_statistics(
        symbols, offsets[:-1], offsets[1:] - 1, np.arange(len(texts))
    )
    for text_index, text in enumerate(texts):
        earlier_text = "|".join(texts[:text_index])
        for start in range(len(text)):
            prefixes = [text[start : start + size] for size in range(max_length + 1)]
            match_length = max(
                len(prefix) for prefix in prefixes if prefix in earlier_text
            )
            assert lengths[offsets[text_index] + start] == match_length
            if match_length == max_length:
                first_source = min(
                    n for n, other in enumerate(texts) if prefixes[-1] in other
                )
                assert sources[offsets[text_index] + start] == first_source


@pytest.mark.parametrize("gram", [1, 5, 20])
def test_each_window_has_one_content_defined_anchor(gram, monkeypatch):
    monkeypatch.setattr(passages, "_HASHED_AT_ONCE", 100)
    texts = [
        text.encode()
        for text in ["", "short", *corpus.generate_overlapping_texts(2, 12), ""]
    ]
    anchors, window_counts = {}, Counter()
    runs = passages.find_anchor_runs(*flat_bytes(pa.array(texts)), 20, gram)
    for row, start, stop, anchor, may_repeat in zip(*runs):
        assert 0 < stop - start <= 21 - gram
        assert (
            may_repeat
            or len({texts[row][pos : pos + 20] for pos in range(start, stop)})
            == stop - start
        )
        for pos in range(start, stop):
            window_counts[row, pos] += 1
            assert anchors.setdefault(texts[row][pos : pos + 20], anchor) == anchor
    assert window_counts == Counter(
        (n, pos) for n, text in enumerate(texts) for pos in range(len(text) - 19)
    )


def test_buckets_are_not_split_across_shards():
    bucket_ids = sorted(random.Random(0).choices(range(30), k=200))
    batches = pa.table({"place": bucket_ids, "text": [b"12345"] * 200}).to_batches(7)
    shards = [
        shard["place"].to_pylist()
        for shard in passages.iter_aligned_shards(iter(batches), 60)
    ]
    assert sum(shards, []) == bucket_ids and len(shards) > 8
    assert all(left[-1] != right[0] for left, right in zip(shards, shards[1:]))


def test_hot_passage_is_distributed_across_small_buckets(spark):
    def report_shard_size(shard, window):
        zeros = np.zeros(1, np.int64)
        return zeros, zeros, zeros + 1, zeros + len(shard)

    shared_passage = corpus.generate_text(0, 12)
    rows = [
        (
            n,
            f"{corpus.generate_text(n, 9)} {shared_passage} {corpus.generate_text(n + 0.5, 9)}",
        )
        for n in range(1, 300)
    ]
    search = passages.DuplicateWindowSearch(
        40,
        flat_bytes,
        lambda text: text,
        lambda text, pos, size: text.substr(pos + 1, size),
        report_shard_size,
        shard_bytes=1,
        hot_anchor=4,
    )
    sizes = [
        size
        for (size,) in collect_rows(
            search.run(corpus.create_documents_df(spark, rows)).select("value")
        )
    ]
    assert sizes and max(sizes) < 30


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(corpus.create_documents_df(spark, [])).collect() == []
