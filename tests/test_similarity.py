"""Tests for similarity scores and joins against brute force, including ties and sharded catalogs."""

import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from shelfpulse.errors import InputError
from shelfpulse.functions import subsequence
from shelfpulse.functions.similarity import RATIO, TOKEN_SET, WEIGHTED, similarity
from shelfpulse.operators import (
    gram_index,
    joins,
    shard_index,
    sieves,
    similarity_join,
    tiles,
)
from shelfpulse.operators.segments import segment_pairs
from shelfpulse.operators.shard_index import ShardIndex
from tests import brute_force
from tests.support import create_df, collect_rows

SCORERS = [
    pytest.param(RATIO, brute_force.ratio, id="ratio"),
    pytest.param(TOKEN_SET, brute_force.token_set, id="token_set"),
    pytest.param(WEIGHTED, brute_force.weighted, id="weighted"),
]
TEXTS = st.text("ab é😀\0", min_size=1, max_size=30)
PHRASES = st.lists(
    st.text("abc😀", min_size=1, max_size=5), min_size=1, max_size=7
).map(" ".join)


def generate_phrases(count: int, seed: int) -> list[str]:
    """Generate phrases from a small vocabulary with typos to produce many near matches and ties."""
    rng = random.Random(seed)
    vocabulary = [
        "acme",
        "crib",
        "cot",
        "x1",
        "stroller",
        "đỏ",
        "😀",
        "pram",
        "nido",
        "a",
    ]

    def generate_word() -> str:
        word = rng.choice(vocabulary)
        pos = rng.randrange(len(word))
        typo = word[:pos] + rng.choice("aeiorx") + word[pos + rng.randrange(2) :]
        return word if rng.random() < 0.4 else typo

    return [
        " ".join(generate_word() for _ in range(rng.choice([1, 1, 2, 3, 4, 6, 14])))
        for _ in range(count)
    ]


def create_candidates_df(spark, texts):
    return create_df(
        spark,
        "text string, row_id bigint, id int",
        [(t, 7 * n, n) for n, t in enumerate(texts)],
    )


@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=1, max_size=8))
@hypothesis_settings(deadline=None, database=None)
def test_lcs_length_matches_dynamic_programming_reference(pairs):
    left, right = (np.array(side, object) for side in zip(*pairs))
    expected = [brute_force.lcs_dp(*pair) for pair in pairs]
    assert (
        subsequence.lcs_length(subsequence.make_text_pairs(left, right)).tolist()
        == expected
    )
    assert [brute_force.lcs(*pair) for pair in pairs] == expected


@pytest.mark.parametrize("scorer, plain", SCORERS)
@given(text=PHRASES, candidates=st.lists(PHRASES, min_size=1, max_size=6))
@hypothesis_settings(deadline=None, database=None, max_examples=300)
def test_index_retains_pair_scoring_exactly_at_threshold(
    scorer, plain, text, candidates
):
    expected_id, score = brute_force.best(
        text, [(c, n) for n, c in enumerate(candidates)], plain, 1
    )
    if score and not (
        scorer.floor and score <= scorer.floor.top and _shares_token(text, candidates)
    ):
        match_ids, scores = ShardIndex(candidates, scorer).best(
            [text], np.array([float(score)])
        )
        assert (match_ids[0], scores[0]) == (expected_id, float(score))


def _shares_token(text, candidates):
    return not set(text.split()).isdisjoint(" ".join(candidates).split())


@pytest.mark.parametrize("scorer, plain", SCORERS[:2])
def test_index_search_is_exact_with_small_index_and_batch_sizes(
    monkeypatch, scorer, plain
):
    monkeypatch.setattr(gram_index, "INDEX_ROWS", 16)
    monkeypatch.setattr(gram_index, "WORDS_PER_STEP", 10)
    monkeypatch.setattr(shard_index, "PAIRS_PER_STEP", 50)
    long_text = " ".join(generate_phrases(30, 9))
    texts = [*generate_phrases(80, 10), long_text]
    candidates = [*generate_phrases(150, 11), long_text[3:].strip()]
    match_ids, scores = ShardIndex(candidates, scorer).best(
        texts, np.full(len(texts), 60.0)
    )
    indexed_candidates = [(text, i) for i, text in enumerate(candidates)]
    for text, match_id, score in zip(texts, match_ids, scores):
        expected_id, expected_score = brute_force.best(
            text, indexed_candidates, plain, 60
        )
        assert (match_id, score) == (
            (expected_id, float(expected_score)) if expected_score else (-1, 60)
        )


def test_lcs_upper_bound_is_exact_for_simple_alphabet():
    rng = random.Random(1)
    sizes = [1, 5, 61, 62, 63, 100, 124, 125, 180] * 4
    texts = np.array(["".join(rng.choices("abc ", k=size)) for size in sizes], object)
    rows, columns = np.divmod(np.arange(len(texts) ** 2), len(texts))
    expected = [
        brute_force.lcs(texts[row], texts[column]) for row, column in zip(rows, columns)
    ]
    assert subsequence.lcs_upper_bound(texts, texts, rows, columns).tolist() == expected


@pytest.mark.parametrize("pairs_per_step", [40, shard_index.PAIRS_PER_STEP])
def test_high_threshold_search_skips_all_pairs_bigram_counts(
    monkeypatch, pairs_per_step
):
    monkeypatch.delattr(gram_index.GramIndex, "overlaps")
    monkeypatch.setattr(shard_index, "PAIRS_PER_STEP", pairs_per_step)
    rng = random.Random(2)
    candidates = [*generate_phrases(70, 18), "a" * 258]

    def perturb_text(text: str) -> str:
        words = "".join(rng.choice([c] * 40 + ["", "z", c + "z"]) for c in text).split()
        words = rng.choice([words, words, words[::-1]])
        return " ".join(words + rng.choice([[], ["it"], ["w" * len(text)]]))

    texts = [*filter(None, map(perturb_text, candidates * 2)), "a" * 250]
    best_scores = np.zeros((len(texts), len(candidates)))
    for *pairs, scores in ShardIndex(candidates, WEIGHTED).matches(
        texts, np.full(len(texts), 85.5)
    ):
        np.maximum.at(best_scores, tuple(pairs), scores)
    assert (best_scores > 85.5).sum() > 70
    for (row, text), (column, candidate) in itertools.product(
        enumerate(texts), enumerate(candidates)
    ):
        score = float(brute_force.weighted(text, candidate))
        if score != 85.5 or not _shares_token(text, [candidate]):
            assert best_scores[row, column] == (score if score >= 85.5 else 0)


def test_posting_list_hits_scale_linearly_with_input_size(monkeypatch):
    hit_counts = []
    original_look_up = sieves.Postings.look_up

    def look_up_and_count_hits(postings, keys):
        for indices, entries in original_look_up(postings, keys):
            hit_counts[-1] += len(entries)
            yield indices, entries

    monkeypatch.setattr(sieves.Postings, "look_up", look_up_and_count_hits)
    rng = random.Random(3)
    for size in (200, 2000):
        names = [
            "".join(rng.choices("abcdefghijklmnopqrstuvw", k=24)) for _ in range(size)
        ]
        candidates = [f"{name[:12]} {name[12:]} baby stroller" for name in names]
        texts = [f"out for a first walk with our {text} today" for text in candidates]
        hit_counts.append(0)
        match_ids, scores = ShardIndex(candidates, WEIGHTED).best(
            texts, np.full(size, 85.5)
        )
        assert (match_ids.tolist(), set(scores)) == (list(range(size)), {90})
    assert 0 < hit_counts[1] <= 12 * hit_counts[0]


@pytest.mark.parametrize("seed, per_test", [(1, 7), (2, 8000)])
def test_prefilters_retain_matches_for_any_edit_position_and_text_length(
    monkeypatch, seed, per_test
):
    monkeypatch.setattr(sieves, "PAIRS_PER_TEST", per_test)
    rng = random.Random(seed)
    sizes = [1, 2, 4, 9, 10, 11, 19, 20, 21, 30, 39, 40, 41, 60, 90]
    candidates = [f"{''.join(rng.choices('abcdeéŧ  ', k=size - 1))}f" for size in sizes]
    candidates.append("g " * 110 + "hijklm")

    # Perturb the synthetic texts with roughly as many edits as the threshold allows.
    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(len(text) // 10 + 2)):
            pos = rng.choice([0, len(text) - 1, rng.randrange(len(text))])
            text = text[:pos] + rng.choice(["", "z", "z" + text[pos]]) + text[pos + 1 :]
        padding = "w" * rng.choice([1, len(text) // 2 + 3])
        return rng.choice([padding + text, text + padding, padding + text + padding])

    texts = [*map(apply_random_edits, candidates[:-1] * 6), "ag hijklmn " + "w" * 30]
    expected = np.array(
        [[float(brute_force.weighted(a, b)) for b in candidates] for a in texts]
    )
    compare_mask = (expected != 85.5) | [
        [not _shares_token(a, [b]) for b in candidates] for a in texts
    ]
    assert (
        expected[-1, -1] == 85.5
        and compare_mask[-1, -1]
        and (expected > 85.5).sum() > 40
    )
    for direction in (1, -1):
        (queries, indexed_texts), best_scores = (texts, candidates)[
            ::direction
        ], np.zeros(expected.shape)
        for *pairs, scores in ShardIndex(indexed_texts, WEIGHTED).matches(
            queries, np.full(len(queries), 85.5)
        ):
            np.maximum.at(best_scores, tuple(pairs[::direction]), scores)
        assert (best_scores == expected * (expected >= 85.5))[compare_mask].all()


def test_rebatch_merges_small_batches_within_row_and_byte_limits(monkeypatch):
    texts = [f"text {i:05}" for i in range(100)]
    batches = pa.table({"text": texts}).to_batches(10)
    merged_batches = list(similarity_join._rebatch(iter(batches), 40))
    assert [len(batch) for batch in merged_batches] == [40, 40, 20]
    assert pa.Table.from_batches(merged_batches)["text"].to_pylist() == texts
    monkeypatch.setattr(similarity_join, "BATCH_BYTES", 300)
    assert [len(batch) for batch in similarity_join._rebatch(iter(batches), 40)] == [
        20
    ] * 5


@pytest.mark.parametrize("wanted", [0.5, 7 / 9, 0.95])
def test_window_filter_prunes_pairs_without_false_negatives(monkeypatch, wanted):
    monkeypatch.setattr(subsequence, "FEW_PAIRS", 0)
    rng = random.Random(4)
    shorter, longer = (
        np.array(["".join(rng.choices("abcd ", k=size)) for size in sizes], object)
        for sizes in ([*range(1, 21)] * 3, range(21, 90))
    )
    rows, columns = np.divmod(np.arange(len(shorter) * len(longer)), len(longer))
    pairs = subsequence.make_text_pairs(shorter[rows], longer[columns])
    lcs_lengths, total_lengths = subsequence.find_best_window(
        pairs, np.zeros(len(rows))
    )
    thresholds = np.full(len(rows), wanted - 1e-7)
    is_match = 2 * lcs_lengths / total_lengths >= wanted
    passes_filter = subsequence.may_match_window(
        shorter, longer, rows, columns, thresholds, pairs.short
    )
    assert is_match.any() and passes_filter[is_match].all()
    assert wanted == 0.5 or passes_filter[~is_match].mean() < 0.7


def test_low_threshold_search_is_exact_with_window_filter(monkeypatch):
    monkeypatch.setattr("shelfpulse.functions.similarity.MANY_PAIRS", 1)
    monkeypatch.setattr(subsequence, "FEW_PAIRS", 0)
    texts, candidates = [
        text.replace(" ", "#") + "#" for text in generate_phrases(60, 19)
    ], generate_phrases(60, 20)
    best_scores = np.zeros((len(texts), len(candidates)))
    for *pairs, scores in ShardIndex(candidates, WEIGHTED).matches(
        texts, np.full(len(texts), 70.0)
    ):
        best_scores[tuple(pairs)] = scores
    expected = np.array(
        [[float(brute_force.weighted(a, b)) for b in candidates] for a in texts]
    )
    assert (expected >= 70).sum() > 100 and (
        best_scores == expected * (expected >= 70)
    ).all()


def test_queries_for_small_shard_are_split_across_tasks():
    query_stats = {25: tiles.SizeStats(4_000_000, 360_000_000, 76, 91)}
    candidate_stats = {
        21: tiles.SizeStats(43_000, 1_978_000, 38, 46),
        32: tiles.SizeStats(100, 30_500, 256, 305),
    }
    blocks = [tiles.Block([key], [25]) for key in candidate_stats]
    (_, routes), _ = tiles._plan_tiles(blocks, query_stats, candidate_stats, 12)
    large_shard_route, small_shard_route = routes[25]
    assert large_shard_route["slices"] >= small_shard_route["slices"] >= 12


def test_peak_memory_does_not_scale_with_candidate_pairs(monkeypatch):
    monkeypatch.setattr(shard_index, "PAIRS_PER_STEP", 2000)
    index = ShardIndex([f"acme baby stroller {i}" for i in range(1000)], TOKEN_SET)
    texts = [f"acme baby stroller {i}" for i in range(500)]
    index.best(texts[:1], np.full(1, 75.0))
    tracemalloc.start()
    try:
        match_ids, _ = index.best(texts, np.full(len(texts), 75.0))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert match_ids.tolist() == list(range(500))
    assert peak_bytes < 10 * 500 * 1000


def test_rejects_out_of_range_threshold(spark):
    texts_df = create_df(spark, "text string", [("crib",)])
    with pytest.raises(InputError, match="threshold"):
        similarity_join.best_matches(
            texts_df, create_candidates_df(spark, ["crib"]), RATIO, 0
        )


def test_scores_match_hand_computed_values(spark):
    pairs = [
        ("x10", "x1"),
        ("stroller acme", "acme stroller"),
        ("love my acme stroller", "acme"),
        ("", "acme"),
        (None, None),
    ]
    score_columns = [
        similarity("a", "b", scorer) for scorer in (RATIO, TOKEN_SET, WEIGHTED)
    ]
    result_df = create_df(spark, "a string, b string", pairs).select(score_columns)
    assert collect_rows(result_df.toDF("ratio", "token_set", "weighted")) == [
        (80, 80, 90),
        (1600 / 26, 100, 95),
        (32, 100, 90),
        (0, 0, 0),
        (0, 0, 0),
    ]


@pytest.mark.parametrize("scorer, plain", SCORERS)
def test_scores_match_brute_force(spark, scorer, plain):
    large_alphabet = "".join(map(chr, range(0x4E00, 0x4E00 + 300)))
    pairs = [
        *zip(generate_phrases(600, 1), generate_phrases(600, 2)),
        (large_alphabet, "x" + large_alphabet[5:]),
    ]
    pairs += [
        (" ".join(generate_phrases(300, 3)) + " needle", "nedle"),
        ("ab ab ab ab", "ba"),
    ]
    result_df = create_df(spark, "a string, b string", pairs).select(
        similarity("a", "b", scorer)
    )
    assert collect_rows(result_df) == [(float(plain(*pair)),) for pair in pairs]


@pytest.mark.parametrize(
    "matcher", [similarity_join.best_matches, similarity_join.likely_matches]
)
@pytest.mark.parametrize(
    "texts, offered", [([], ["crib"]), (["crib"], []), (["x" * 99], ["crib"])]
)
def test_returns_empty_result_when_nothing_matches(spark, matcher, texts, offered):
    texts_df = create_df(spark, "text string", zip(texts))
    assert matcher(
        texts_df, create_candidates_df(spark, offered), WEIGHTED, 70
    ).isEmpty()


@pytest.mark.parametrize(
    "threshold, most_pairs", [(20, 1), (62.5, 0.5), (75, 0.1), (100, 0.01)]
)
def test_segment_pairs_prunes_candidates_without_false_negatives(
    spark, threshold, most_pairs
):
    rng = random.Random(threshold)
    alphabet = "abcdefghiklmnoprstu đ😀"
    candidates = sorted(
        {"".join(rng.choices(alphabet, k=1 + n % 20)) for n in range(200)}
    )

    def add_typos(text: str) -> str:
        return "".join(
            rng.choice([c] * 5 + ["", c + rng.choice(alphabet)]) for c in text
        )

    texts = {add_typos(text) for text in candidates * 3} - {""}
    texts_df = create_df(spark, "text string", zip(texts))
    candidates_df = create_candidates_df(spark, candidates)
    pairs = collect_rows(
        segment_pairs(texts_df, candidates_df, threshold, 2000).drop("row_id")
    )
    expected_pairs = {
        (a, b)
        for a in texts
        for b in candidates
        if brute_force.ratio(a, b) >= threshold
    }
    assert expected_pairs and expected_pairs <= set(pairs)
    assert len(set(pairs)) == len(pairs) <= most_pairs * len(texts) * len(candidates)


def test_approximate_join_pair_count_scales_linearly(spark):
    def count_pairs(size: int) -> int:
        candidates = [f"brand{n // 2} model{n} baby stroller" for n in range(size)]
        texts_df = create_df(
            spark, "text string", [(f"my new {text}",) for text in candidates]
        )
        return similarity_join.anchored_pairs(
            texts_df, create_candidates_df(spark, candidates), 2
        ).count()

    assert (count_pairs(50), count_pairs(500)) == (150, 1500)


def test_pair_count_is_bounded_when_candidates_share_tokens(spark):
    words = [f"word{letter}" for letter in "abcde"]
    candidates = [
        " ".join(permutation) for permutation in itertools.permutations(words)
    ]
    texts_df = create_df(
        spark, "text string", [(f"post{n} {candidates[n]}",) for n in range(50)]
    )
    pairs_df = similarity_join.anchored_pairs(
        texts_df, create_candidates_df(spark, candidates), 2
    )
    assert pairs_df.count() <= 50 * 2 * 4


def test_approximate_matches_have_no_false_positives(spark):
    texts = generate_phrases(100, 6)
    candidates = generate_phrases(40, 7)
    texts_df = create_df(spark, "text string", zip(texts + candidates))
    matches = collect_rows(
        similarity_join.likely_matches(
            texts_df, create_candidates_df(spark, candidates), WEIGHTED, 70
        )
    )
    assert all(
        70 <= score == float(brute_force.weighted(text, candidates[n]))
        for text, score, n in matches
    )
    assert {text for text, score, _ in matches if score == 100} == set(candidates)


@pytest.mark.parametrize("shard_weight", [tiles.SHARD_WEIGHT, 2000])
def test_similarity_links_preserve_connected_components(
    spark, monkeypatch, shard_weight
):
    monkeypatch.setattr(tiles, "SHARD_WEIGHT", shard_weight)
    clique = [f"the same long brand name {i}" for i in range(150)]
    texts = sorted({*generate_phrases(150, 8), *clique})
    links = collect_rows(
        similarity_join.similarity_links(
            create_df(spark, "t string", zip(texts)), RATIO, 80
        )
    )
    pairs = [
        pair
        for pair in itertools.combinations(texts, 2)
        if brute_force.ratio(*pair) >= 80
    ]
    assert brute_force.components(texts, links) == brute_force.components(texts, pairs)
    assert len(links) < len(pairs) / 5
