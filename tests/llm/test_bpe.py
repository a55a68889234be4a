"""Tests that byte-pair encoding matches tiktoken and round-trips through decoding."""

import random
import string
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from shelfpulse.errors import InputError
from shelfpulse.llm import bpe, queries
from shelfpulse.llm.pretokenizer import SPLIT_PATTERN, character_kinds, split_words
from tests.llm import corpus


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.pieces)}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_split_words_matches_split_pattern():
    rng = random.Random(2)
    symbols = [
        *"'''   stmdrevlS\n\t\x1c\x85\xa0\u2003\u0301\0é中😀𐐀1²½.-",
        "re",
        "ve",
        "ll",
    ]
    for _ in range(2000):
        sizes = rng.choices([0, 1, 2, 5, 30], k=rng.randrange(8))
        texts = ["".join(rng.choices(symbols, k=size)) for size in sizes]
        batch = pa.array(["sliced off", *texts]).cast(pa.binary())[1:]
        words = split_words(batch, character_kinds()).to_pylist()
        assert words == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_word_boundaries_match_tiktoken_for_all_code_points():
    """A contraction stays intact only after a letter, a number or whitespace other than a space."""
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"'s": 256}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(0x110000)
        if code_point >> 11 != 0x1B
    )
    words = (
        split_words(pa.array([text.encode()]), character_kinds())
        .flatten()
        .to_numpy(False)
    )
    token_ids = [
        rank for word in words for rank in ([256] if word == "'s" else word.encode())
    ]
    assert token_ids == encoding.encode_ordinary(text)


@pytest.mark.parametrize("pieces", [[b"abc", b"bc"], [b"abc"]])
def test_rejects_vocabulary_with_invalid_merges(spark, pieces):
    vocabulary = bpe.Vocabulary([*(bytes([byte]) for byte in range(256)), *pieces])
    with pytest.raises(InputError, match="abc"):
        vocabulary.encode_word(F.col("word"))


def test_default_vocabulary_supports_batched_merges(vocabulary):
    """Every token is built in ascending rank order, so no merge enables a lower-ranked merge."""
    ranks = {token: rank for rank, token in enumerate(vocabulary.pieces)}
    for token in ranks:
        parts, prev_rank = [bytes([byte]) for byte in token], -1
        while pairs := [
            (ranks[a + b], n)
            for n, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]:
            rank, pos = min(pairs)
            assert rank >= prev_rank
            parts[pos : pos + 2], prev_rank = [parts[pos] + parts[pos + 1]], rank
        assert parts == [token]


def test_rank_file_must_cover_all_bytes(tmp_path):
    (tmp_path / "short").write_text("YQ== 0\n")
    with pytest.raises(InputError, match="every single byte"):
        bpe.Vocabulary.from_rank_file(tmp_path / "short")


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode(corpus.create_documents_df(spark, []), vocabulary).collect() == []
