"""Encodes text as token ids using a pretrained tokenizer from the ``tokenizers`` library.

The library's runtime is dominated by per-word overhead. If a tokenizer drops whitespace, a text's
ids are the concatenation of its words' ids. In that case, each worker calls the library only for
uncached words and assembles the results in Arrow. Words of Latin letters take a fast path straight
to the tokenizer's model, with a translation table replacing the normalizer and pre-tokenizer.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import batched, chain, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfpulse.llm.arrays import flat_bytes, sizes_to_offsets, iter_batch_slices
from shelfpulse.llm.documents import broadcast_model, text_or_empty

# These limit each worker's word cache to about 20 MB. They affect performance only, not results.
MAX_CACHED_WORDS = 650_000
MAX_CACHED_WORD_LENGTH = 32

_TEXT_BYTES_PER_BATCH = 8 << 20
_WORDS_PER_CALL = 512
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_CLOSING = ".,;:!?"
_LATIN_1 = bytes(range(256)).decode("latin-1")
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_CLOSING}]?)")
_WHITESPACE_SAMPLE = " It's  2 words,\tthen\n\nsome more.\r\n\v\fÉtÉ 's "


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int | None = None
) -> DataFrame:
    """Add a ``token_ids`` column encoding each full text, with ``end_id`` appended if provided.

    The tokenizer's special tokens, padding and truncation are disabled. Null text is treated as
    empty, and invalid UTF-8 bytes become replacement characters. Rows are encoded independently, so
    duplicate rows get the same ids. ``tokenizer_path`` only needs to be readable on the driver.
    """
    encoder = broadcast_model(
        docs.sparkSession, TextEncoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def encode_chunk(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.value.encode(texts.cast(pa.string()))
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def encode_batch(batch: pa.Array) -> pa.Array:
        chunks = [
            encode_chunk(batch[rows])
            for rows in iter_batch_slices(batch, _TEXT_BYTES_PER_BATCH)
        ]
        # Otherwise an idle worker would retain the peak memory allocated for its largest batch.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    text = F.make_valid_utf8(text_or_empty()).cast("binary")
    return docs.withColumn("token_ids", F.arrow_udf(encode_batch, "array<int>")(text))


def ids_crc32(token_ids: Column | str) -> Column:
    """Return the CRC-32 of the ids as little-endian 32-bit integers, or 0 if null or empty."""

    def digest(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype("<u4")
        bounds = pairwise(
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()).tolist()
        )
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in bounds], pa.int64()
        )

    return F.arrow_udf(digest, "long")(token_ids)


class TextEncoder:
    """Wraps a JSON-defined tokenizer and caches the packed ids of short words, without eviction."""

    def __init__(self, definition: str):
        self.definition = definition
        self.remembered = pa.schema(
            {"word": pa.string(), "ids": pa.binary()}
        ).empty_table()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def drops_white_space(self) -> bool:
        per_word_ids = chain.from_iterable(map(self._ids, _WHITESPACE_SAMPLE.split()))
        return list(per_word_ids) == self._ids(_WHITESPACE_SAMPLE)

    @cached_property
    def plain_ids(self) -> Callable[[str, str, bytes | None], bytes] | None:
        """Fast-path encoder for words of Latin letters with optional trailing punctuation.

        None if the tokenizer is unsupported, or if the fast path disagrees with the library on
        samples covering every letter.
        """
        tokenizer = self.tokenizer
        letters = re.findall(f"[{_LETTERS}]", _LATIN_1)
        if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
            return None
        if any(
            map(
                _PLAIN_WORD.fullmatch,
                map(str, tokenizer.get_added_tokens_decoder().values()),
            )
        ):
            return None
        normalized = map(tokenizer.normalizer.normalize_str, letters)
        pre_tokenized = (
            tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in normalized
        )
        translation_table = dict(zip(map(ord, letters), pre_tokenized))
        tokenize_word = tokenizer.model.tokenize
        punctuation_ids = {
            punctuation: _pack_ids(self._ids(punctuation))
            for punctuation in ("", *_CLOSING)
        }

        def encode_word(word: str, punctuation: str, ids: bytes | None = None) -> bytes:
            if ids is None:
                ids = _pack_ids(
                    [
                        token.id
                        for token in tokenize_word(word.translate(translation_table))
                    ]
                )
            return ids + punctuation_ids[punctuation]

        samples = product(
            ["".join(letters), "".join(reversed(letters)), "The", "words"],
            punctuation_ids,
        )
        matches_library = all(
            encode_word(*sample) == _pack_ids(self._ids("".join(sample)))
            for sample in samples
        )
        return encode_word if matches_library else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self.drops_white_space:
            ids = list(map(self._ids, texts.to_pylist()))
            return np.fromiter(chain(*ids), np.int32), sizes_to_offsets(
                list(map(len, ids))
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        data, word_offsets = flat_bytes(
            self._word_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            data.view(np.int32),
            word_offsets[sizes_to_offsets(words.value_lengths().to_numpy())] // 4,
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct words, caching new ones within the cache limits."""
        lookup_keys = pa.concat_arrays(
            [words, pc.ascii_rtrim(words, _CLOSING)]
        ).dictionary_encode()
        key_indices = (
            pc.index_in(self.remembered["word"], lookup_keys.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_rows = np.full(len(lookup_keys.dictionary) + 1, -1)
        cache_rows[key_indices] = np.arange(len(key_indices))
        cache_rows = cache_rows[lookup_keys.indices.to_numpy()]
        cached_ids = (
            self.remembered["ids"]
            .take(pa.array(cache_rows, mask=cache_rows < 0))
            .combine_chunks()
        )
        word_ids = cached_ids[: len(words)]
        stripped_ids = cached_ids[len(words) :]
        is_cache_miss = word_ids.is_null()
        new_words = words.filter(is_cache_miss)
        packed = [b""] * word_ids.null_count
        for i, ids in self._new_ids(
            _to_list(new_words), _to_list(stripped_ids.filter(is_cache_miss))
        ):
            packed[i] = ids
        packed = pa.array(packed, pa.binary())
        if (free_capacity := MAX_CACHED_WORDS - len(self.remembered)) > 0:
            is_cacheable = pc.less_equal(
                pc.utf8_length(new_words), MAX_CACHED_WORD_LENGTH
            )
            new_entries = pa.table(
                [new_words, packed], schema=self.remembered.schema
            ).filter(is_cacheable)[:free_capacity]
            self.remembered = pa.concat_tables(
                [self.remembered, new_entries]
            ).combine_chunks()
        return pc.replace_with_mask(word_ids, is_cache_miss, packed)

    def _new_ids(
        self, words: list[str], stripped_ids: list[bytes | None]
    ) -> Iterator[tuple[int, bytes]]:
        """Encode uncached words, yielding the index and packed ids of each.

        ``stripped_ids`` holds the cached ids, if any, of each word without its trailing punctuation.
        """
        fallback_indices, fast_encode = [], self.plain_ids
        for i, word in enumerate(words):
            if match := fast_encode and _PLAIN_WORD.fullmatch(word):
                yield i, fast_encode(*match.groups(), stripped_ids[i])
            else:
                fallback_indices.append(i)
        for batch_indices in batched(fallback_indices, _WORDS_PER_CALL):
            batch_words = [words[i] for i in batch_indices]
            encoded = self.tokenizer.encode(
                batch_words, is_pretokenized=True, add_special_tokens=False
            )
            data, bounds = _pack_ids(encoded.ids), np.searchsorted(
                encoded.word_ids, range(len(batch_indices))
            )
            spans = pairwise([*(4 * bounds).tolist(), len(data)])
            yield from zip(batch_indices, (data[start:stop] for start, stop in spans))


def _to_list(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()
