"""Shards a corpus by content so that all duplicates of a text window land in one small index.

A window's *anchor* is the minimum hash of its symbol n-grams (winnowing: Schleimer et al., 2003),
so identical windows have identical anchors. The first stage shuffles only anchors. A window whose
anchor occurs once has no duplicate, which prunes most of the text.

The remaining windows are partitioned by ``place``, the location of their anchor's first occurrence.
Adjacent anchors in a duplicated span share that key, so whole *passages* are shuffled instead of
overlapping windows, and identical passages are deduplicated beforehand.

A hot anchor would produce an oversized shard. Its passages are deduplicated and then re-sharded as
if they were documents, using anchors of longer n-grams. At the last level an anchor spans the whole
window, so all its occurrences collapse into one row. The process is lossless, and hashes only
select the shard: the index compares the actual text to decide whether two windows are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.llm import arrays
from shelfpulse.llm.documents import document_key, document_sort_key, let, text_or_empty
from shelfpulse.operators.joins import lookup_join, salted_join
from shelfpulse.session import configure, release_shuffle_files, materialize_as_parquet

# Anchors with more occurrences than this are re-sharded to avoid skew.
HOT_ANCHOR_THRESHOLD = 64
# Window positions covered by one ``place`` bucket, in multiples of the window length.
BUCKET_WINDOWS = 8

_KEY_SCHEMA = "key struct<high: bigint, low: bigint>"
_HASHED_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class DuplicateWindowSearch:
    """Finds duplicate windows of ``window`` symbols, which may be bytes or words.

    ``symbols`` encodes a batch of texts as a flat array of symbol ids plus per-text offsets.
    ``split`` and ``cut`` are the Spark counterparts: ``split`` converts text to symbols, and
    ``cut`` converts a slice of them, given by start and length, back to text.
    ``solve`` indexes a shard of about ``shard_bytes``: a table of distinct passages with their
    ``text``, number of ``copies`` and the ``first`` and ``last`` document containing them.
    It returns four arrays: passage row index, start and stop window positions, and a value.
    """

    window: int
    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    split: Callable[[Column], Column]
    cut: Callable[[Column, Column, Column], Column]
    solve: Callable[[pa.Table, int], Sequence[np.ndarray]]
    shard_bytes: int
    hot_anchor: int = HOT_ANCHOR_THRESHOLD

    def run(self, docs: DataFrame) -> DataFrame:
        """Return matches by document ``key``: symbol range ``start`` to ``stop``, and ``value``."""
        if self.window < 1:
            raise ValueError("A window needs at least one symbol")
        configure(docs.sparkSession)
        texts = docs.select(
            document_key(text_or_empty()).alias("key"),
            text_or_empty().cast("binary").alias("text"),
            document_sort_key().alias("first"),
            document_sort_key().alias("last"),
            F.lit(1).cast("long").alias("copies"),
        )
        gram_sizes = sorted(
            {max(1, self.window * eighths // 8) for eighths in (2, 7, 8)}
        )
        return self._search(texts, gram_sizes).withColumn(
            "stop", F.col("stop") + (self.window - 1)
        )

    def _search(self, texts: DataFrame, gram_sizes: list[int]) -> DataFrame:
        """Find matches in ``texts``, recursing on hot anchors with the next n-gram size."""
        if not gram_sizes:
            return self._solve(texts.withColumn("place", F.col("key.low")))
        passages = materialize_as_parquet(
            self._passages(texts, self._placed_runs(texts, gram_sizes[0])), "passages"
        )
        release_shuffle_files(texts.sparkSession)
        agg_exprs = "min(first) AS first", "max(last) AS last", "sum(copies) AS copies"
        deduped = passages.groupBy("key", "place", "text").agg(*map(F.expr, agg_exprs))
        matches = self._solve(deduped.where("place IS NOT NULL"))
        if not passages.where("place IS NULL").isEmpty():
            hot_passages = materialize_as_parquet(
                deduped.where("place IS NULL").drop("place"), "hot-passages"
            )
            matches = matches.union(self._search(hot_passages, gram_sizes[1:]))
        origins = passages.select("key", "origin", "offset")
        return salted_join(
            origins, matches, ["key"], ["origin", "offset"], "inner"
        ).selectExpr(
            "origin AS key", "offset + start AS start", "offset + stop AS stop", "value"
        )

    def _placed_runs(self, texts: DataFrame, gram: int) -> DataFrame:
        """Collect each text's ``runs`` with a repeated anchor; hot anchors get a null ``place``."""

        def extract_anchors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in arrays.iter_batch_slices(batch["text"]):
                    chunk = batch[rows]
                    row_idx, *run_columns, is_repeated = find_anchor_runs(
                        *self.symbols(chunk["text"]), self.window, gram
                    )
                    is_repeated |= chunk["copies"].to_numpy()[row_idx] > 1
                    columns = [chunk["key"].take(row_idx), *run_columns, is_repeated]
                    yield pa.record_batch(
                        columns, ["key", "start", "stop", "anchor", "twice"]
                    )

        schema = f"{_KEY_SCHEMA}, start int, stop int, anchor bigint, twice boolean"
        runs = materialize_as_parquet(
            texts.select("key", "copies", "text").mapInArrow(extract_anchors, schema),
            "anchors",
        )
        # ``place`` sorts by text hash first, then by position within the text.
        partition_key_sql = (
            f"shiftleft(xxhash64(key), 16) ^ (start DIV {BUCKET_WINDOWS * self.window})"
        )
        anchor_partitions = (
            runs.groupBy("anchor")
            .agg(
                F.expr(
                    f"if(count(*) <= {self.hot_anchor}, min({partition_key_sql}), NULL) AS place"
                ),
                F.expr("count(*) > 1 OR any(twice) AS recurs"),
            )
            .where("recurs")
            .drop("recurs")
        )
        assigned_runs = salted_join(
            runs, anchor_partitions, ["anchor"], ["key", "start"], "inner"
        )
        sorted_runs = F.sort_array(F.collect_set(F.struct("start", "stop", "place")))
        return assigned_runs.groupBy("key").agg(sorted_runs.alias("runs"))

    def _passages(self, texts: DataFrame, assigned_runs: DataFrame) -> DataFrame:
        """Extract passages, merging adjacent runs with equal ``place``. Hot runs stay separate."""
        runs = F.col("runs")

        def can_merge(left: Column, right: Column) -> Column:
            return (
                (left.stop == right.start) & (left.place == right.place)
            ).eqNullSafe(True)

        def extract_passages(symbols: Column) -> Column:
            def build_passage(first_run: Column, last_run: Column) -> Column:
                text = self.cut(
                    symbols,
                    first_run.start,
                    last_run.stop - first_run.start + self.window - 1,
                )
                fields = {
                    "offset": first_run.start,
                    "place": first_run.place,
                    "text": text.cast("binary"),
                }
                return F.struct(*(value.alias(name) for name, value in fields.items()))

            first_runs = F.filter(
                runs, lambda run, i: ~can_merge(F.get(runs, i - 1), run)
            )
            last_runs = F.filter(
                runs, lambda run, i: ~can_merge(run, F.get(runs, i + 1))
            )
            return F.zip_with(first_runs, last_runs, build_passage)

        passages = F.inline(let(self.split(F.col("text")), extract_passages))
        exploded = lookup_join(
            texts, assigned_runs.hint("shuffle_hash"), "key", "inner"
        ).select(F.col("key").alias("origin"), "first", "last", "copies", passages)
        key_sql = "struct(xxhash64(text) AS high, xxhash64(length(text), text) AS low)"
        return exploded.withColumn("key", F.expr(key_sql))

    def _solve(self, passages: DataFrame) -> DataFrame:
        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in iter_aligned_shards(batches, self.shard_bytes):
                row_idx, start, stop, value = self.solve(shard, self.window)
                keys = shard["key"].take(row_idx).combine_chunks()
                columns = [keys, start.astype(np.int32), stop.astype(np.int32), value]
                yield pa.record_batch(columns, ["key", "start", "stop", "value"])

        partitioned = passages.repartition("place").sortWithinPartitions("place")
        return partitioned.mapInArrow(
            search_shards, f"{_KEY_SCHEMA}, start int, stop int, value bigint"
        )


def find_anchor_runs(
    symbols: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows that share an anchor.

    Returns each run's row, start, stop and anchor, and whether the anchor repeats within the run.
    A run has at most ``window - gram + 1`` windows, even in highly repetitive text.
    """
    grams_per_window = window - gram + 1
    chunk_results = [(offsets[:0], np.zeros(0, np.uint64), offsets[:0])]
    for chunk_start in range(0, len(symbols) - window + 1, _HASHED_AT_ONCE):
        chunk = symbols[
            chunk_start : chunk_start + _HASHED_AT_ONCE + window - 1
        ].astype(np.uint64)
        hashes = arrays.mix64(arrays.reduce_windows(chunk, gram, arrays.chain_hashes))
        min_hashes = arrays.reduce_windows(hashes, grams_per_window, np.minimum)
        starts, starts_with_anchor = (
            arrays.run_starts(min_hashes),
            min_hashes == hashes[: len(min_hashes)],
        )
        chunk_results.append(
            (
                chunk_start + starts,
                min_hashes[starts],
                chunk_start + np.flatnonzero(starts_with_anchor),
            )
        )
    change_points, anchors, anchor_positions = map(np.concatenate, zip(*chunk_results))
    change_idx = arrays.run_starts(anchors)
    change_points = change_points[change_idx]
    anchors = anchors[change_idx]

    starts = np.union1d(change_points, offsets)
    rows = np.searchsorted(offsets, starts[:-1], "right") - 1
    stops = np.maximum(
        starts[:-1], np.minimum(starts[1:], offsets[rows + 1] - window + 1)
    )
    run_idx, starts, stops = arrays.split_ranges(starts[:-1], stops, grams_per_window)
    rows, anchors = (
        rows[run_idx],
        anchors[np.searchsorted(change_points, starts, "right") - 1],
    )
    # If a run continues after its anchor slides out of the window, the anchor must occur again.
    is_repeated = anchor_positions.searchsorted(starts) < anchor_positions.searchsorted(
        stops - 1
    )
    starts, stops = (
        (bound - offsets[rows]).astype(np.int32) for bound in (starts, stops)
    )
    return rows, starts, stops, anchors.view(np.int64), is_repeated


def iter_aligned_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows sorted by ``place`` into shards, never splitting a ``place`` across shards."""
    buffer, buffered_bytes, prev_key = [], 0, None
    for batch in batches:
        partition_keys = batch["place"].to_numpy()
        offsets = arrays.flat_bytes(batch["text"])[1]
        n_emitted = 0
        for start in arrays.run_starts(partition_keys).tolist():
            is_full = (
                buffered_bytes + offsets[start] - offsets[n_emitted] >= shard_bytes
            )
            if is_full and partition_keys[start] != prev_key:
                yield pa.Table.from_batches(
                    [*buffer, batch[n_emitted:start]]
                ).combine_chunks()
                buffer, buffered_bytes, n_emitted = [], 0, start
            prev_key = partition_keys[start]
        buffer.append(batch[n_emitted:])
        buffered_bytes += offsets[-1] - offsets[n_emitted]
    if buffered_bytes:
        yield pa.Table.from_batches(buffer).combine_chunks()


def marks_to_runs(
    mask: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert a mask over shard positions to equal-value runs, in the format ``solve`` returns."""
    starts = np.union1d(arrays.run_starts(mask), arrays.run_starts(values))
    bounds = np.union1d(starts, offsets)
    selected_idx = np.flatnonzero(mask[bounds[:-1]])
    starts = bounds[selected_idx]
    stops = bounds[selected_idx + 1]
    rows = np.searchsorted(offsets, starts, "right") - 1
    return (
        rows,
        starts - offsets[rows],
        stops - offsets[rows],
        values[starts].astype(np.int64),
    )
