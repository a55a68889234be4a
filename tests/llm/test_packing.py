"""Tests that tokenization matches the tokenizers library and that packing round-trips exactly."""

import os
import random
import struct
import tracemalloc
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfpulse.llm import queries, tokenizing
from shelfpulse.llm.differencing import balance_windows, pack_windows
from tests.llm import corpus
from tests.support import data_dir, collect_rows

TOKENIZED_SCHEMA = (
    "doc_id string, token_ids array<int>, start string, number string, group string"
)


def tokenizer_path(name: str = queries.WORD_TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_differencing_loads(sizes: list[int], num_windows: int) -> list[int]:
    """Compute window loads by Karmarkar-Karp differencing, storing empty windows explicitly."""
    partitions = [
        (item, [size] + [0] * (num_windows - 1)) for item, size in enumerate(sizes)
    ]
    while len(partitions) > 1:
        partitions.sort(key=lambda entry: (min(entry[1]) - max(entry[1]), entry[0]))
        (partition_id, first), (_, second) = partitions[:2]
        partitions[:2] = [
            (partition_id, list(map(sum, zip(sorted(first), sorted(second)[::-1]))))
        ]
    return sorted(filter(None, partitions[0][1]), reverse=True)


def sequence_lengths(placements: list[tuple]) -> list[int]:
    """Return sequence lengths from (sequence_id, offset, length) chunks, asserting contiguity."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id] and length > 0
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=40), st.integers(2, 9))
def test_sparse_differencing_matches_dense_reference(sizes, num_windows):
    windows = balance_windows(sizes, num_windows)
    assert [load for load, _ in windows] == reference_differencing_loads(
        sizes, num_windows
    )
    assert all(load == sum(sizes[item] for item in items) for load, items in windows)


@settings(deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60), st.sampled_from([0, 0.1, 0.99]))
def test_packing_adds_windows_or_splits_items_to_fit(sizes, max_unused):
    windows = pack_windows(sizes, 50, max_unused)
    chunks = sorted(chunk for window in windows for chunk in window)
    packed_positions = [
        (item, pos) for item, start, stop in chunks for pos in range(start, stop)
    ]
    assert packed_positions == [
        (item, pos) for item, size in enumerate(sizes) for pos in range(size)
    ]
    assert all(
        sum(stop - start for _, start, stop in window) <= 50 for window in windows
    )
    assert len(windows) <= max(-(-sum(sizes) // 50), sum(sizes) / 50 / (1 - max_unused))
    assert max_unused < 0.99 or len(chunks) == len(sizes)


def test_word_cache_is_compact_and_preserves_token_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rng = random.Random(3)
    encoder = tokenizing.TextEncoder(tokenizer.to_str())
    words = sorted({"".join(rng.choices("aeinorst", k=7)) for _ in range(20_000)})
    texts = pa.array([" ".join(words)])
    encoder.encode(pa.array(["first"]))
    arrow_baseline = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_baseline
        )
    finally:
        tracemalloc.stop()
    assert len(encoder.remembered) == len(words) + 1 and retained_bytes < 50 * len(
        words
    )
    probe_text = " ".join(
        word + rng.choice(["", ",", "?!", "x"]) for word in words[::20]
    )
    token_ids, _ = encoder.encode(pa.array([probe_text]))
    assert (
        token_ids.tolist() == tokenizer.encode(probe_text, add_special_tokens=False).ids
    )


def test_sequence_packing_covers_each_token_once_with_low_padding(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokens_by_doc = {
        doc["doc_id"]: tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        + [2]
        for doc in corpus.read_sample_table("documents")
    }
    chunks = collect_rows(queries.sequence_packing(spark, data_dir("sf0.01")))
    packed_counts = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(chunks):
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(
            struct.pack(f"<{length}I", *tokens_by_doc[doc_id][start:][:length])
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = sequence_lengths([(chunk[5], chunk[6], chunk[2]) for chunk in chunks])
    assert max(lengths) <= 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)
    assert len(chunks) < 1.1 * sum(
        -(-len(token_ids) // 4096) for token_ids in tokens_by_doc.values()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    corpus.create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.sequence_packing(spark, str(tmp_path)).collect() == []
