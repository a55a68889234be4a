"""Removes long word sequences that also occur in an earlier document, using sharded FM-indexes."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm import arrays
from shelfpulse.llm.documents import require_integer_doc_id, split_on_whitespace
from shelfpulse.llm.fm_index import FMIndex
from shelfpulse.llm.passages import (
    HOT_ANCHOR_THRESHOLD,
    DuplicateWindowSearch,
    marks_to_runs,
)
from shelfpulse.llm.spans import remove_spans, without_words

MIN_WORDS = 50
SHARD_BYTES = 3 << 20


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_bytes: int = SHARD_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a smaller id.

    The first document keeps its copy, and repeats within a single document are preserved. Words
    are split on ASCII whitespace and compared exactly. Adds ``removed_spans`` (merged word spans),
    ``n_removed`` (their total length) and ``kept_text``, which preserves the surrounding whitespace.

    Null text has no words and stays null. Rows with the same id, including duplicate rows, are not
    deduplicated against each other. Ids must be integers, and null ids sort last.
    ``shard_bytes`` and ``hot_anchor`` limit the work per task and do not affect the result.
    """
    require_integer_doc_id(docs)
    search = DuplicateWindowSearch(
        window=min_words,
        symbols=_hash_words,
        split=lambda text: split_on_whitespace(text.cast("string")),
        cut=lambda words, start, length: F.array_join(
            F.slice(words, start + 1, length), " "
        ),
        solve=earlier_windows,
        shard_bytes=shard_bytes,
        hot_anchor=hot_anchor,
    )
    duplicate_spans = search.run(docs).where("value < key.high")
    deduped_docs = remove_spans(
        docs,
        duplicate_spans,
        partial(without_words, in_word=arrays.IS_NON_WHITESPACE),
        "kept_text",
    )
    return deduped_docs.withColumn("kept_text", F.col("kept_text").cast("string"))


def earlier_windows(shard: pa.Table, window: int) -> tuple[np.ndarray, ...]:
    """Find the windows that also occur in an earlier document, with the earliest document's id.

    Each passage is indexed under the first document that contains it and queried using the last.
    """
    symbols, offsets = _encode_words_by_frequency(shard["text"].combine_chunks())
    doc_ids, first_ranks = np.unique(shard["first"].to_numpy(), return_inverse=True)
    index = FMIndex(symbols, first_ranks[arrays.owners(offsets)], cap=window)
    rank_limits = np.searchsorted(doc_ids, shard["last"].to_numpy())
    match_lengths, source_ranks = index.matching_statistics(
        symbols, offsets[:-1], offsets[1:] - 1, rank_limits
    )
    return marks_to_runs(match_lengths == window, doc_ids[source_ranks], offsets)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flat_bytes(texts)
    starts, stops = arrays.token_bounds(arrays.IS_NON_WHITESPACE[data], offsets)
    return arrays.token_hashes(data, starts, stops), np.searchsorted(starts, offsets)


def _encode_words_by_frequency(passages: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode words as ranks by descending frequency, terminating each passage with an empty word."""
    empty = pa.scalar(b"", passages.type)
    space = pa.scalar(b" ", passages.type)
    words = pc.split_pattern(pc.binary_join_element_wise(passages, empty, space), " ")
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    counts = np.bincount(word_ids)
    # Break ties by hash: text order would create long ascending runs, sorted one suffix at a time.
    tie_breakers = arrays.mix64(np.arange(len(counts), dtype=np.uint64))
    frequency_ranks = np.argsort(np.lexsort((tie_breakers, -counts))).astype(np.int32)
    return frequency_ranks[word_ids], words.offsets.to_numpy().astype(np.int64)
