"""Utilities for merging half-open word or byte spans and removing them from text."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm.arrays import token_bounds
from shelfpulse.llm.documents import (
    document_key,
    map_text_batches,
    text_or_empty,
    with_struct_fields,
    left_join_results,
)

Span = tuple[int, int]
SPANS_TYPE = "array<struct<start: int, stop: int>>"


def remove_spans(
    docs: DataFrame,
    spans_df: DataFrame,
    remove_fn: Callable[[bytes, list[Span]], bytes],
    output_col: str,
) -> DataFrame:
    """Remove the spans in ``spans_df`` (``key``, ``start``, ``stop``) from each document.

    Adds ``removed_spans``, ``n_removed`` and the remaining text as the binary column named by
    ``output_col``. Only texts with spans to remove are sent to Python.
    """

    def merge_and_remove(texts: pa.Array, spans: pa.Array) -> tuple[list, list]:
        runs = list(map(merged, to_span_lists(spans)))
        return runs, list(map(remove_fn, texts.to_pylist(), runs))

    spans_agg = F.collect_set(F.struct("start", "stop")).alias("removed_spans")
    docs_with_spans = left_join_results(
        docs, document_key(text_or_empty()), spans_df.groupBy("key").agg(spans_agg)
    )
    spans = F.col("removed_spans")
    schema = f"removed_spans {SPANS_TYPE}, {output_col} binary"
    cleaned_docs = with_struct_fields(
        docs_with_spans,
        map_text_batches(
            merge_and_remove, schema, F.when(spans.isNotNull(), F.col("text")), spans
        ),
    )
    remaining_text = F.when(F.size(spans) > 0, F.col(output_col)).otherwise(
        F.col("text").cast("binary")
    )
    return cleaned_docs.withColumns(
        {"n_removed": total_span_length(spans), output_col: remaining_text}
    )


def total_span_length(spans: Column | str) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )


def to_span_lists(column: pa.Array) -> list[list[Span]]:
    """Convert an Arrow column to one list of spans per row, treating null as empty."""
    return [
        [(span["start"], span["stop"]) for span in row or ()]
        for row in column.to_pylist()
    ]


def merged(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    runs = []
    for start, stop in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(stop, runs[-1][1])
        else:
            runs.append((start, stop))
    return runs


def without_bytes(text: bytes, runs: list[Span]) -> bytes:
    bounds = [0, *(bound for run in runs for bound in run), len(text)]
    return b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))


def without_words(text: bytes, runs: list[Span], in_word: np.ndarray) -> bytes:
    """Remove word spans from the text, preserving all surrounding bytes.

    ``in_word`` is a lookup table marking the byte values that belong to a word.
    """
    if not runs:
        return text
    starts, stops = token_bounds(in_word[np.frombuffer(text, np.uint8)], np.array([0]))
    return without_bytes(
        text, [(starts[start], stops[stop - 1]) for start, stop in runs]
    )
