"""Packs tokenized documents into fixed-capacity training sequences.

Documents longer than a sequence are split, and the chunks are hash-partitioned into groups of a
few hundred sequences. Each group is packed into balanced sequences by multiway differencing
(``differencing.py``). Token ids are shuffled only once, and that shuffle also mixes the sources.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfpulse.llm.arrays import sizes_to_offsets, owners
from shelfpulse.llm.differencing import pack_windows
from shelfpulse.session import configure, get_shuffle_partitions, materialize_as_parquet

SEQUENCE_CAPACITY = 4096
# Average group size. Larger groups need less padding but more memory.
SEQUENCES_PER_GROUP = 256
MAX_PADDING_RATIO = 0.01

_PLACEMENT_SCHEMA = (
    "start long, length long, doc_tokens long, sequence_id long, offset long"
)


def pack_sequences(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    max_padding: float = MAX_PADDING_RATIO,
    sequences_per_group: int = SEQUENCES_PER_GROUP,
) -> DataFrame:
    """Pack the ``token_ids`` of each ``doc_id`` into sequences, returning one row per chunk.

    A chunk's ``token_ids`` holds ``length`` of the document's ``doc_tokens`` ids, beginning at
    ``start``. It is placed at ``offset`` in sequence ``sequence_id``, whose chunks are contiguous
    from offset 0. Sequence ids are unique but not consecutive. Other input columns are dropped.

    A document that fits in a sequence is not split unless its group's padding ratio would exceed
    ``max_padding``. In that case, overflow is split off and moved to the least-filled sequences.

    Rows with null or empty ``token_ids`` produce no chunks. Rows with a null ``doc_id`` are kept,
    and duplicate rows are each packed. Ties in length are broken by input order. The output is
    deterministic for the same files and settings, including across task retries.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError("capacity must be positive, and max_padding a share below 1")
    spark = configure(docs.sparkSession)
    observation = Observation()
    total_tokens = F.sum(F.size("token_ids")).alias("tokens")
    chunks = materialize_as_parquet(
        _split_documents(docs, capacity).observe(observation, total_tokens),
        "token-pieces",
    )
    n_groups = max(
        1, round((observation.get["tokens"] or 0) / (capacity * sequences_per_group))
    )
    assigned = chunks.withColumn("group", F.pmod(F.xxhash64("number"), F.lit(n_groups)))

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group.sort_by("number"), capacity, max_padding)

    dtypes = dict(chunks.dtypes)
    schema = f"doc_id {dtypes['doc_id']}, {_PLACEMENT_SCHEMA}, token_ids {dtypes['token_ids']}"
    partitioned = assigned.repartition(get_shuffle_partitions(spark), "group")
    return partitioned.groupBy("group").applyInArrow(pack, schema)


def build_padded_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: padded ``token_ids``, chunk ``offsets`` and ``padding`` length.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks_sql = "sort_array(collect_list((offset, token_ids)))"
    sequences = chunks.groupBy("sequence_id").agg(
        F.expr(f"flatten({sorted_chunks_sql}.token_ids) AS token_ids"),
        F.expr(f"{sorted_chunks_sql}.offset AS offsets"),
        _padding_length(F.sum("length"), capacity).cast("int").alias("padding"),
    )
    pad_tokens = F.array_repeat(F.lit(pad_id), "padding")
    return sequences.withColumn("token_ids", F.concat("token_ids", pad_tokens))


def _padding_length(length: Column, capacity: int) -> Column:
    return F.when(F.bit_count(length) == 1, 0).otherwise(capacity - length)


def _split_documents(docs: DataFrame, capacity: int) -> DataFrame:
    """Split documents into chunks of at most ``capacity`` ids, each with a unique ``number``."""
    starts_sql = f"if(doc_tokens > 0, sequence(0, doc_tokens - 1, {capacity}), NULL)"
    chunk_sql = f"if(doc_tokens > {capacity}, slice(token_ids, start + 1, {capacity}), token_ids)"
    return (
        docs.selectExpr("doc_id", "token_ids", "bigint(size(token_ids)) AS doc_tokens")
        .selectExpr("*", f"explode({starts_sql}) AS start")
        .withColumns(
            {"token_ids": F.expr(chunk_sql), "number": F.monotonically_increasing_id()}
        )
    )


def _pack_group(group: pa.Table, capacity: int, max_padding: float) -> pa.Table:
    token_ids = group["token_ids"].combine_chunks()
    sizes = token_ids.value_lengths().to_pylist()
    sequences = pack_windows(sizes, capacity, max_padding)
    rows, starts, stops = np.array(list(chain(*sequences))).T
    sequence_offsets = sizes_to_offsets(list(map(len, sequences)))
    lengths = stops - starts
    sequence_idx = owners(sequence_offsets)
    token_offsets = sizes_to_offsets(lengths)
    metadata = group.drop("token_ids").take(rows)
    flat_ids = token_ids.flatten().to_numpy()
    source_offsets = sizes_to_offsets(sizes)[rows] + starts
    packed_ids = np.concatenate(
        [flat_ids[pos : pos + length] for pos, length in zip(source_offsets, lengths)]
    )
    return pa.table(
        {
            "doc_id": metadata["doc_id"],
            "start": metadata["start"].to_numpy() + starts,
            "length": lengths,
            "doc_tokens": metadata["doc_tokens"],
            "sequence_id": metadata["group"].to_numpy() << 32 | sequence_idx,
            "offset": token_offsets[:-1]
            - token_offsets[sequence_offsets[sequence_idx]],
            "token_ids": pa.ListArray.from_arrays(
                token_offsets.astype(np.int32), packed_ids
            ),
        }
    )
