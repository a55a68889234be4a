"""Bloom filter that drops most non-matching rows before a join shuffles them.

This is a blocked Bloom filter (Putze et al., 2007): all bits of a key fall in one 64-bit word. It
can therefore be stored as a DataFrame of words, built by aggregation and probed by broadcast join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.operators.columns import free_names
from shelfpulse.session import materialize

# Maximum number of words to broadcast. The false positive rate is about 1% with 45 million keys in
# the filter, and 10% with 100 million.
MAX_WORDS = 1 << 23
KEYS_PER_WORD = 4
BITS_PER_KEY = 4


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, num_keys: int
) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``.

    ``num_keys`` is only used to size the filter, so an estimate is sufficient.
    """
    num_words = min(MAX_WORDS, num_keys // KEYS_PER_WORD + 1)
    word_col, bits_col = free_names(["_word", "_bits"], df.columns)
    word_index, mask = _probe(F.col(key).try_cast(df.schema[key].dataType), num_words)
    bloom_df = materialize(
        keys_df.groupBy(word_index.alias(word_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    may_match = (word_index == F.col(word_col)) & (
        mask.bitwiseAND(F.bitwise_not(bits_col)) == 0
    )
    return df.join(F.broadcast(bloom_df), may_match, "left_semi")


def _probe(key: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index (high hash bits) and bit mask (six low hash bits per mask bit)."""
    hashed = F.xxhash64(key)
    one = F.lit(1).cast("long")
    shifts = (
        F.shiftright(hashed, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, shift) for shift in shifts)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return F.shiftrightunsigned(hashed, 6 * BITS_PER_KEY) % num_words, mask
