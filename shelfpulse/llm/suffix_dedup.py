"""Removes long byte sequences that occur more than once in a corpus, using sharded suffix arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.arrays import flat_bytes, owners
from shelfpulse.llm.passages import (
    HOT_ANCHOR_THRESHOLD,
    DuplicateWindowSearch,
    marks_to_runs,
)
from shelfpulse.llm.spans import remove_spans, without_bytes
from shelfpulse.llm.suffix_array import build_lcp_array, build_suffix_array

MIN_BYTES = 400
SHARD_BYTES = 1 << 19


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every window of ``min_bytes`` UTF-8 bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Adds ``removed_spans`` (merged byte spans),
    ``n_removed`` (their total length) and ``kept_bytes``, which is binary because a span may end
    inside a multi-byte character.

    Null text is treated as empty. Ids are ignored, and duplicate rows match each other.
    ``shard_bytes`` and ``hot_anchor`` limit the work per task and do not affect the result.
    """
    search = DuplicateWindowSearch(
        window=min_bytes,
        symbols=flat_bytes,
        split=lambda text: text,
        cut=lambda text, start, length: text.substr(start + 1, length),
        solve=repeated_windows,
        shard_bytes=shard_bytes,
        hot_anchor=hot_anchor,
    )
    deduped_docs = remove_spans(docs, search.run(docs), without_bytes, "kept_bytes")
    return deduped_docs.withColumn("kept_bytes", F.coalesce("kept_bytes", F.lit(b"")))


def repeated_windows(shard: pa.Table, window: int) -> tuple[np.ndarray, ...]:
    """Find a shard's duplicate windows by grouping adjacent entries of its suffix array."""
    data, offsets = flat_bytes(shard["text"].combine_chunks())
    suffix_array = build_suffix_array(data)
    row_indices = owners(offsets)
    in_bounds = np.arange(len(data)) + window <= offsets[row_indices + 1]
    copy_counts = np.where(in_bounds, shard["copies"].to_numpy()[row_indices], 0)

    window_ids = np.cumsum(build_lcp_array(data, suffix_array) < window)
    is_duplicate = np.empty(len(data), bool)
    is_duplicate[suffix_array] = (
        np.bincount(window_ids, copy_counts[suffix_array]) > 1
    )[window_ids]
    is_duplicate &= in_bounds
    return marks_to_runs(is_duplicate, is_duplicate, offsets)
