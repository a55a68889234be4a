"""Byte-level byte-pair encoding (BPE) as Spark expressions, matching the output of tiktoken.

Merges run in an ``aggregate`` over a word's bytes that looks up ranks in a literal map. Words repeat
across a corpus, so each distinct frequent word is encoded once and broadcast as a lookup table.
The remaining rare words are encoded inline, so documents are never shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.errors import InputError
from shelfpulse.llm.arrays import sizes_to_offsets
from shelfpulse.llm.documents import let, release_memory, text_or_empty
from shelfpulse.llm.pretokenizer import character_kinds, split_words
from shelfpulse.operators.columns import literal
from shelfpulse.session import configure, materialize_as_parquet

# Size limits for the broadcast of encoded words. They affect performance only, never the result.
MAX_BROADCAST_WORDS = 1 << 19
MAX_BROADCAST_WORD_BYTES = 32

# Spark map lookups are linear scans, so the rank map is split into a prime number of small buckets.
_RANK_BUCKETS = 12_289
# Words with more pieces than this merge multiple pairs per step to avoid quadratic time.
_SHORT_WORD_BYTES = 512
_BATCHES_PER_COUNT = 8
_BLOCK_BITS = 7
_ID_BITS = 20
_NO_MERGE = (1 << _ID_BITS) - 1

EntryBuilder = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Vocabulary:
    """The byte ``pieces`` of a trained tokenizer; a piece's index is its token id and merge rank."""

    pieces: Sequence[bytes]

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Read a ``.tiktoken`` file with one Base64-encoded piece and its rank per line."""
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        by_rank = {int(rank): base64.b64decode(piece) for piece, rank in entries}
        if len({piece for piece in by_rank.values() if len(piece) == 1}) < 256:
            raise InputError(f"{path} does not give every single byte a rank")
        if max(by_rank) >= _NO_MERGE:
            raise InputError(f"{path} has ranks of over {_ID_BITS} bits")
        return cls([by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)])

    def encode_word(self, word: Column) -> Column:
        """Encode a non-empty word as token ids by repeatedly merging the lowest-rank pair."""
        ranks = {piece: rank for rank, piece in enumerate(self.pieces) if piece}
        byte_ids = literal(
            [ranks[bytes([byte])] for byte in range(256)], "array<bigint>"
        )
        single_bytes = F.split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
        ids = F.transform(single_bytes, lambda byte: byte_ids[F.ascii(byte)])
        max_piece_len = max(map(len, self.pieces))

        def apply_merges(rank_map: Column) -> Column:
            def build_entry(left: Column, right: Column) -> Column:
                pair = _pack_bits(right, left)
                rank = rank_map[(pair % _RANK_BUCKETS).cast("int")][pair]
                return _pack_bits(F.coalesce(rank, F.lit(_NO_MERGE)), left)

            return let(
                ids,
                lambda initial_ids: _fold_merges(
                    initial_ids, build_entry, max_piece_len
                ),
            )

        return let(self._rank_map(ranks), apply_merges)

    def decode(self, ids: Column) -> Column:
        """Decode token ``ids`` to bytes, skipping null and unknown ids."""
        return concat_pieces(self.pieces, ids)

    def _rank_map(self, ranks: dict[bytes, int]) -> Column:
        """Build a bucketed map from each mergeable pair of ids to the rank of the merged piece.

        BPE training builds every piece from two earlier ones. Other vocabularies are rejected,
        since some pieces could be unreachable and merging multiple pairs per step would be unsafe.
        """
        buckets = [{} for _ in range(_RANK_BUCKETS)]
        for piece, rank in ranks.items():
            if len(piece) > 1:
                parts = _find_last_merge(piece, ranks)
                if len(parts) > 2 or any(
                    len(part) > 1 and ranks[part] > rank for part in parts
                ):
                    raise InputError(
                        f"The piece {piece!r} is not made of two of lower rank"
                    )
                pair = ranks[parts[1]] << _ID_BITS | ranks[parts[0]]
                buckets[pair % _RANK_BUCKETS][pair] = rank
        return literal(buckets, "array<map<string, int>>").cast(
            "array<map<bigint, bigint>>"
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Add a ``token_ids`` column that encodes each full text, without special tokens.

    Null and empty texts produce an empty array. Rows are encoded independently, so duplicate rows
    get the same ids. Texts may be of any length, but a single one-megabyte word takes minutes.
    """
    release_memory(configure(docs.sparkSession))
    text = F.make_valid_utf8(text_or_empty()).cast("binary")
    kinds = docs.sparkSession.sparkContext.broadcast(character_kinds())
    frequent_words = _get_frequent_words(
        docs.select(text.alias("text")), kinds, max_broadcast_words
    )
    encoded = frequent_words.select(
        "word", vocabulary.encode_word(F.col("word")).alias("ids")
    )
    word_lookup = docs.sparkSession.sparkContext.broadcast(
        encoded.toArrow().combine_chunks()
    )
    release_memory(docs.sparkSession)

    def lookup_words(batch: pa.Array) -> pa.Array:
        return _encode_known_words(split_words(batch, kinds.value), word_lookup.value)

    def encode_segment(segment: Column) -> Column:
        rare_ids = F.when(
            segment.rare.isNotNull(), vocabulary.encode_word(segment.rare)
        )
        return F.array(segment.ids, rare_ids.otherwise(F.array()))

    segments = F.arrow_udf(
        lookup_words, "array<struct<ids: array<int>, rare: string>>"
    )(text)
    return docs.withColumn(
        "token_ids", F.flatten(F.flatten(F.transform(segments, encode_segment)))
    )


def concat_pieces(pieces: Sequence[bytes], ids: Column) -> Column:
    """Concatenate the ``pieces`` indexed by ``ids``.

    Spark can only join arrays of strings, but casts between string and binary preserve the bytes.
    """
    table = literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    )
    table = table.cast("array<string>")
    return F.concat_ws(
        "", F.transform(ids, lambda token_id: F.get(table, token_id))
    ).cast("binary")


def _find_last_merge(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Return the parts that a piece's final merge combines. They do not depend on context."""
    parts = [bytes([byte]) for byte in piece]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, _NO_MERGE) for left, right in pairwise(parts)
        ]
        i = pair_ranks.index(min_rank := min(pair_ranks))
        if min_rank == _NO_MERGE:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _fold_merges(ids: Column, build_entry: EntryBuilder, max_piece_len: int) -> Column:
    """Apply all BPE merges to ``ids`` in a fold whose state holds one packed entry per piece.

    An entry's high bits hold the rank of merging with the next piece and its low bits the token id,
    so the smallest entry is the next pair to merge. Spark interprets lambdas, and runs them several
    times faster on a single numeric array than on structs, slices or concatenations.
    """

    def merge(state: Column, min_entry: Column) -> Column:
        single_merge = F.when(
            F.size(state) <= _SHORT_WORD_BYTES,
            _merge_best_pair(state, min_entry, build_entry),
        )
        return single_merge.otherwise(
            _merge_marked_pairs(
                state,
                _mark_mergeable_pairs(state, min_entry, max_piece_len),
                build_entry,
            )
        )

    # A fold cannot exit early, so steps run in nested blocks that a fully merged word can skip.
    size = F.size(ids)
    block_size = F.lit(1 << _BLOCK_BITS)
    inner = _repeat_merge_step(merge, F.least(size, block_size))
    middle = _repeat_merge_step(
        inner, F.least(F.shiftright(size, _BLOCK_BITS) + 1, block_size)
    )
    outer = _repeat_merge_step(middle, F.shiftright(size, 2 * _BLOCK_BITS) + 1)
    entries = F.transform(ids, lambda left, i: build_entry(left, F.get(ids, i + 1)))
    return F.transform(
        outer(entries, None), lambda entry: _unpack_id(entry).cast("int")
    )


def _repeat_merge_step(merge_fn: Callable, max_steps: Column) -> Callable:
    """Return a function that applies ``merge_fn`` up to ``max_steps`` times while merges remain."""

    def step(state: Column, _: Column) -> Column:
        def merge_if_needed(min_entry: Column) -> Column:
            return F.when(_unpack_rank(min_entry) == _NO_MERGE, state).otherwise(
                merge_fn(state, min_entry)
            )

        return let(F.array_min(state), merge_if_needed)

    return lambda state, _: F.aggregate(
        F.array_repeat(F.lit(0), max_steps), state, step
    )


def _merge_best_pair(
    state: Column, min_entry: Column, build_entry: EntryBuilder
) -> Column:
    """Merge the leftmost lowest-rank pair, recomputing only the two affected entries."""

    def merge(prev_index: Column, right_index: Column) -> Column:
        def update_entry(entry: Column, i: Column) -> Column:
            return (
                F.when((i < prev_index) | (i > right_index), entry)
                .when(i == right_index, -1)
                .when(
                    i == prev_index,
                    build_entry(_unpack_id(entry), _unpack_rank(min_entry)),
                )
                .otherwise(
                    build_entry(
                        _unpack_rank(min_entry),
                        _unpack_id(F.get(state, right_index + 1)),
                    )
                )
            )

        return F.array_remove(F.transform(state, update_entry), -1)

    position = F.array_position(state, min_entry).cast("int")
    return let(
        position,
        lambda right_index: let(
            right_index - 2, lambda prev_index: merge(prev_index, right_index)
        ),
    )


def _merge_marked_pairs(
    state: Column, merge_mask: Column, build_entry: EntryBuilder
) -> Column:
    """Merge every pair marked in ``merge_mask`` and return the updated entries."""

    def merge(mask: Column) -> Column:
        def get_merged_id(i: Column) -> Column:
            return F.when(F.get(mask, i), _unpack_rank(state[i])).otherwise(
                _unpack_id(F.get(state, i))
            )

        def update_entry(entry: Column, i: Column) -> Column:
            next_id = get_merged_id(i + 1 + mask[i].cast("int"))
            return (
                F.when(F.get(mask, i - 1), -1)
                .when(
                    mask[i] | F.get(mask, i + 1), build_entry(get_merged_id(i), next_id)
                )
                .otherwise(entry)
            )

        return F.array_remove(F.transform(state, update_entry), -1)

    return let(merge_mask, merge)


def _mark_mergeable_pairs(
    state: Column, min_entry: Column, max_piece_len: int
) -> Column:
    """Return a mask of pairs that can merge in one step with the same result as sequential BPE.

    In a trained vocabulary no merge enables a lower-rank one, so only a higher-priority pair within
    ``max_piece_len`` positions can consume one of a pair's pieces. Besides the word's lowest-rank
    pair, the minimum of each block of that length is therefore marked if it takes priority over
    both adjacent blocks. Where equal pairs overlap, alternate ones are marked from the left.
    """

    def select_candidates(minima: Column) -> Column:
        def select_for_block(block_min: Column, i: Column) -> Column:
            is_outranked = (F.get(minima, i - 1) <= block_min) | (
                F.get(minima, i + 1) < block_min
            )
            return F.when(
                is_outranked | (_unpack_rank(block_min) == _NO_MERGE), min_entry
            ).otherwise(block_min)

        return F.transform(minima, select_for_block)

    def flag_candidates(candidates: Column) -> Column:
        return F.transform(
            state,
            lambda entry, i: F.when(
                entry == candidates[(i / max_piece_len).cast("int")], "1"
            ).otherwise("0"),
        )

    starts = F.sequence(F.lit(1), F.size(state), F.lit(max_piece_len))
    block_minima = F.transform(
        starts, lambda start: F.array_min(F.slice(state, start, max_piece_len))
    )
    bit_string = F.array_join(
        let(let(block_minima, select_candidates), flag_candidates), ""
    )
    return F.split(F.replace(bit_string, F.lit("11"), F.lit("10")), "").cast(
        "array<boolean>"
    )


def _pack_bits(high: Column, low: Column) -> Column:
    return F.shiftleft(high, _ID_BITS).bitwiseOR(low)


def _unpack_rank(entry: Column) -> Column:
    return F.shiftright(entry, _ID_BITS)


def _unpack_id(entry: Column) -> Column:
    return entry.bitwiseAND((1 << _ID_BITS) - 1)


def _get_frequent_words(texts: DataFrame, kinds: Broadcast, limit: int) -> DataFrame:
    """Return the short words above the lowest frequency cutoff that keeps at most ``limit``."""
    words = texts.mapInArrow(
        partial(_count_words, kinds=kinds), "word string, count bigint"
    )
    short_words = words.where(F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    counts = short_words.groupBy("word").agg(F.sum("count").alias("count"))
    # Log-scale frequency buckets, eight per doubling, so there are a few hundred at most.
    bucketed = counts.where("count > 1").selectExpr(
        "word", "int(8 * log2(count)) AS grade"
    )
    bucketed = materialize_as_parquet(bucketed, "word-counts")
    release_memory(words.sparkSession)
    running_total, cutoff = 0, 0
    for bucket, count in sorted(
        bucketed.groupBy("grade").count().collect(), reverse=True
    ):
        if (running_total := running_total + count) > limit:
            cutoff = bucket
            break
    n_partitions = words.sparkSession.sparkContext.defaultParallelism
    return (
        bucketed.where(F.col("grade") > cutoff).select("word").repartition(n_partitions)
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], kinds: Broadcast
) -> Iterator[pa.RecordBatch]:
    words = (split_words(batch["text"], kinds.value).flatten() for batch in batches)
    while chunks := list(islice(words, _BATCHES_PER_COUNT)):
        yield pa.record_batch(
            pa.chunked_array(chunks).value_counts().flatten(), ["word", "count"]
        )


def _encode_known_words(batch: pa.ListArray, word_lookup: pa.Table) -> pa.Array:
    """Split word lists into segments: known words' ids, then a rare word (null at end of row)."""
    words = batch.flatten()
    row_offsets = sizes_to_offsets(batch.value_lengths().to_numpy())
    # Build the hash table on the batch's distinct words, a much smaller set than the lookup table.
    dict_encoded = words.dictionary_encode()
    positions = pc.index_in(
        word_lookup["word"].cast(words.type), dict_encoded.dictionary
    ).combine_chunks()
    lookup_rows = np.full(len(dict_encoded.dictionary), -1)
    lookup_rows[positions.drop_null().to_numpy()] = pc.indices_nonzero(
        positions.is_valid()
    ).to_numpy()
    ids = (
        word_lookup["ids"]
        .take(pa.array(lookup_rows, mask=lookup_rows < 0))
        .combine_chunks()
    )
    ids = ids.take(dict_encoded.indices)
    id_offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    rare_indices = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
    rare_offsets = np.searchsorted(rare_indices, row_offsets)
    stops = np.insert(rare_indices, rare_offsets[1:], row_offsets[1:])
    is_row_end = np.insert(np.zeros(len(rare_indices), bool), rare_offsets[1:], True)
    known_ids = pa.ListArray.from_arrays(
        np.int32(np.append(0, id_offsets[stops])), ids.flatten()
    )
    rare_words = words.take(pa.array(stops, mask=is_row_end))
    segments = pa.StructArray.from_arrays([known_ids, rare_words], ["ids", "rare"])
    row_bounds = pa.array(rare_offsets + np.arange(len(row_offsets)), pa.int32())
    return pa.ListArray.from_arrays(row_bounds, segments)
