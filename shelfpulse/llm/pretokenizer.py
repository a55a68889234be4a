"""Pre-tokenizes texts into the words that a byte-level tokenizer encodes independently.

Words are the matches of ``SPLIT_PATTERN``. Their boundaries are computed for a whole batch from
character class transitions, which is much faster than matching the regex word by word.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from shelfpulse.llm.arrays import flat_bytes

# The split pattern of the public 50k byte-level vocabularies, and the contractions it matches.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CONTRACTIONS = b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
# Code points are classified in blocks the size of the surrogate range, which is skipped.
_SURROGATE_COUNT = 0x800


@cache
def character_kinds() -> np.ndarray:
    """Build a lookup table from code point to character class, using tiktoken's regex engine.

    Python's tables use a different Unicode version and may even differ between workers. An
    encoding without merges returns exactly the bytes that its pattern matches.
    """
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class, pattern in (
        (_SPACE, r"\s"),
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
    ):
        matcher = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for block in filter(
            lambda start: start != 0xD800, range(0, len(char_classes), _SURROGATE_COUNT)
        ):
            matched = matcher.encode_ordinary(
                "".join(map(chr, range(block, block + _SURROGATE_COUNT)))
            )
            char_classes[list(map(ord, bytes(matched).decode()))] = char_class
    return char_classes


def split_words(texts: pa.Array, char_classes: np.ndarray) -> pa.ListArray:
    """Split each text into words. ``texts`` must be a binary array of valid UTF-8 without nulls.

    ``char_classes`` is the lookup table returned by ``character_kinds``.
    """
    data, offsets = flat_bytes(texts)
    byte_classes = _classify_bytes(data, char_classes)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word; an ASCII space attaches to the word.
    is_before_word = (
        (byte_classes[:-1] == _SPACE) & is_word_boundary[1:-1] & ~is_text_boundary[1:-1]
    )
    is_prefix_space = is_before_word & (data[:-1] == ord(" "))
    is_word_boundary[:-2] |= is_prefix_space
    is_word_boundary[1:-1] &= ~is_prefix_space
    whitespace_starts = np.flatnonzero(is_before_word & ~is_prefix_space)
    while (is_continuation_byte := data[whitespace_starts] >> 6 == 2).any():
        whitespace_starts -= is_continuation_byte
    is_word_boundary[whitespace_starts] = True

    apostrophes = np.flatnonzero(is_word_boundary[:-1] & (data == ord("'")))
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for i in range(1, len(contraction)):
            starts = starts[~is_text_boundary[starts + i]]
            starts = starts[data[starts + i] == contraction[i]]
        is_word_boundary[starts + 1], is_word_boundary[starts + len(contraction)] = (
            False,
            True,
        )

    word_offsets = np.flatnonzero(is_word_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, offsets).astype(np.int32), words
    )


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Map each byte to the class of the character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(char_classes[:256].tobytes()), np.uint8
    )
    non_ascii_idx = np.flatnonzero(data > 0x7F)
    code_points = np.frombuffer(
        data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_widths = 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
    byte_classes[non_ascii_idx] = np.repeat(char_classes[code_points], byte_widths)
    return byte_classes
