"""Near-duplicate detection with SimHash fingerprints, using a covering code for the join keys.

The join keys, or *anchors*, are the codewords of the Hamming code over a fingerprint's low 63
bits. The code is perfect with covering radius 1, so each fingerprint has exactly one anchor within
one bit: its nearest codeword (the ``home`` column). Any fingerprint within ``d`` bits of it is
within ``1 + d`` bits of that anchor, so replicating each fingerprint to all anchors in that radius
finds every matching pair (Afrati et al., 2014).

Fingerprints are deduplicated first, and at most 128 can share a nearest codeword. The join
therefore has no hot keys, and its cost is linear in the number of distinct fingerprints.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.llm.documents import (
    document_key,
    map_text_batches,
    require_integer_doc_id,
    text_or_empty,
    with_struct_fields,
)
from shelfpulse.operators.aggregates import first_per_key
from shelfpulse.operators.graph import connected_components
from shelfpulse.operators.joins import salted_join
from shelfpulse.session import configure, get_shuffle_partitions, materialize_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
CODE_BITS = 63
COVERING_RADIUS = 1
# Anchors per fingerprint grow quickly with each extra bit of distance: 1, 32, 652, then 9,959.
MAX_SUPPORTED_DISTANCE = 3


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``key``, ``doc_id``, ``fingerprint`` and near-duplicate group of each input row.

    Documents match if their fingerprints are within Hamming distance ``max_distance``, and groups
    are the connected components of those matches. ``component_id`` is the group's smallest id
    (null if all its ids are null), and ``leader`` is the key of that document. Null texts and texts
    with no words have fingerprint 0 and are matched like any other. Duplicate rows get the same
    group. Ids must be integers. Other columns are dropped to avoid shuffling text.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_SUPPORTED_DISTANCE}")
    require_integer_doc_id(docs)
    configure(docs.sparkSession)

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.array([fingerprint(text, shingle_words) for text in texts.to_pylist()])
        ]

    keyed_docs = docs.select(
        document_key(text_or_empty()).alias("key"), "doc_id", "text"
    )
    doc_fingerprints = materialize_as_parquet(
        with_struct_fields(
            keyed_docs, map_text_batches(compute_fingerprints, "fingerprint long")
        ).drop("text"),
        "prints",
    )
    first_doc = F.min(F.struct("key", "doc_id")).alias("first")
    distinct_fingerprints = materialize_as_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(first_doc), "distinct-prints"
    )

    roots = connected_components(
        find_near_duplicate_pairs(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    components = distinct_fingerprints.join(roots, "fingerprint", "left")
    components = materialize_as_parquet(
        components.withColumn("root", F.coalesce("root", "fingerprint")), "roots"
    )
    canonical_docs = components.groupBy("root").agg(F.min("first").alias("first"))
    canonical_by_fingerprint = salted_join(
        components.drop("first"), canonical_docs, ["root"], ["fingerprint"]
    )
    return salted_join(
        doc_fingerprints, canonical_by_fingerprint, ["fingerprint"], ["key"]
    ).selectExpr(
        "key",
        "doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "first.key AS leader",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last.

    Ties on id are broken by hashes of the text and of the whole row.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    # Flatten the keys so the aggregation reuses the join's partitioning and text is shuffled once.
    canonical_keys = groups.where("key = leader").select("key.*").hint("shuffle_hash")
    keyed_docs = docs.select(
        document_key(text_or_empty()).alias("key"), F.struct("*").alias("row")
    )
    canonical_docs = keyed_docs.select("key.*", "row").join(
        canonical_keys, canonical_keys.columns, "left_semi"
    )
    return first_per_key(
        canonical_docs, canonical_keys.columns, "xxhash64(string(row))"
    ).select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> np.int64:
    """Return a text's 64-bit SimHash: the bits set in more than half of its shingle hashes."""
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0]


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``max_distance`` bits, once.

    A pair could be matched at the nearest codeword of either fingerprint. Only the match at the
    larger of the two is needed, so anchors below a fingerprint's own nearest codeword are filtered
    out before the shuffle.
    """
    word = F.col("fingerprint").bitwiseAND((1 << CODE_BITS) - 1)
    decoded = fingerprints.select(
        "fingerprint", word.alias("word"), _syndrome(word).alias("syndrome")
    )
    decoded = decoded.withColumn(
        "home", F.expr("if(syndrome = 0, word, word ^ shiftleft(1L, syndrome - 1))")
    )
    flip_table = _build_flip_table(
        fingerprints.sparkSession, COVERING_RADIUS + max_distance
    )
    # Repartition first: the scan has too few tasks when each row explodes into hundreds.
    probe_side = (
        decoded.repartition(
            get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
        )
        .join(F.broadcast(flip_table), "syndrome")
        .select("fingerprint", "word", "home", F.explode("flips").alias("flip"))
        .where("word ^ flip >= home")
        .selectExpr("word ^ flip AS anchor", "fingerprint AS visitor")
    )
    build_side = decoded.selectExpr("home AS anchor", "fingerprint AS resident")
    codewords_differ = (
        F.bit_count(F.expr("shiftleft(visitor ^ anchor, 1)")) > COVERING_RADIUS
    )
    return (
        probe_side.join(build_side.hint("shuffle_hash"), "anchor")
        .where(F.bit_count(F.expr("visitor ^ resident")) <= max_distance)
        .where(codewords_differ | (F.col("visitor") < F.col("resident")))
        .select("visitor", "resident")
    )


def _syndrome(word: Column) -> Column:
    """Return the Hamming syndrome: the XOR of the 1-based set bit positions (0 for codewords)."""
    syndrome = F.lit(0)
    for parity_bit in range(CODE_BITS.bit_length()):
        mask = sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> parity_bit & 1)
        syndrome += F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << parity_bit)
    return syndrome


def _build_flip_table(spark: SparkSession, radius: int) -> DataFrame:
    """Map each of the 64 syndromes to the XOR masks of up to ``radius`` bits that give an anchor."""
    flip_masks = [[] for _ in range(CODE_BITS + 1)]
    for num_flips in range(radius + 1):
        for positions in combinations(range(1, CODE_BITS + 1), num_flips):
            flip_masks[reduce(xor, positions, 0)].append(
                sum(1 << pos - 1 for pos in positions)
            )
    table = pa.table(
        {"syndrome": pa.array(range(len(flip_masks)), pa.int32()), "flips": flip_masks}
    )
    return spark.createDataFrame(table)
