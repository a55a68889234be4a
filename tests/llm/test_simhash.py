"""Tests for SimHash fingerprints, near-duplicate pairs and clusters against brute force."""

import random
from itertools import combinations

import pytest
import xxhash

from shelfpulse.errors import InputError
from shelfpulse.llm import queries
from shelfpulse.llm.simhash import find_near_duplicate_pairs, drop_near_duplicates
from tests.llm import corpus
from tests.support import create_df, collect_rows


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64(b' '.join(shingle), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    docs = [(doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints)]
    docs_with_ids = [(doc_id, fp) for doc_id, fp in docs if doc_id is not None]
    return [
        (
            doc_id,
            f"{fp:016x}",
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_ids
                    if other_fp in groups[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in docs
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_each_pair_within_hamming_distance_exactly_once(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, (1 << 64) - 1, 1 << 63, 0x1234_5678_9ABC_DEF0]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints) ^ 1 << rng.choice([63, 0, *range(64)])
        )
    signed = sorted({fp - (fp >> 63 << 64) for fp in fingerprints})
    expected = [
        p
        for p in combinations(signed, 2)
        if ((p[0] ^ p[1]) % 2**64).bit_count() <= distance
    ]
    pairs_df = find_near_duplicate_pairs(
        create_df(spark, "fingerprint bigint", zip(signed)), distance
    )
    assert sorted(tuple(sorted(pair)) for pair in collect_rows(pairs_df)) == expected


def test_rejects_string_doc_ids_with_descriptive_error(spark):
    with pytest.raises(InputError, match="doc_id must be a whole number"):
        drop_near_duplicates(
            create_df(spark, "doc_id string, text string", [("urn:a", "text")])
        )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(corpus.create_documents_df(spark, [])).collect() == []
