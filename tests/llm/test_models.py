"""Held-out accuracy, numerical and edge-case tests for the language ID and quality models."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfpulse.llm import language_id, quality_classifier, quality_rules, queries
from shelfpulse.llm.documents import sample_training_data
from tests.llm import corpus
from tests.support import data_dir, create_df, collect_rows

LABELLED_SCHEMA = "label int, text string"
LETTERS = {"aa": "abcdefgh", "zz": "efstuvwz"}


def column(table_name: str, column_name: str) -> dict:
    return {
        row["doc_id"]: row[column_name] for row in corpus.read_sample_table(table_name)
    }


def test_training_sample_is_bounded_untruncated_and_order_independent(spark):
    rows = [(n % 2, corpus.generate_text(n, 10 + 40 * (n % 2))) for n in range(100)]
    samples = [
        sorted(
            collect_rows(
                sample_training_data(
                    create_df(spark, LABELLED_SCHEMA, input_rows),
                    F.col("label"),
                    20,
                    2000,
                )
            )
        )
        for input_rows in (rows, rows[::-1] * 2)
    ]
    assert samples[0] == samples[1] and {row[:2] for row in samples[0]} < set(rows)
    assert sum(label == 0 for label, *_ in samples[0]) == 20
    assert 1600 < sum(len(text) for label, text, _ in samples[0] if label) <= 2000


def kneser_ney(trigram_counts: Counter):
    """Return a recursive Kneser-Ney estimator of the probability of a trigram's last character."""
    continuation_counts = Counter(ngram[1:] for ngram in trigram_counts)
    counts = {
        3: trigram_counts,
        2: continuation_counts,
        1: Counter(ngram[1:] for ngram in continuation_counts),
    }

    def estimate_prob(ngram: str) -> float:
        if not ngram:
            return 2.0**-16
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(counts[len(ngram)].values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        if not (
            context_counts := [
                n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
            ]
        ):
            return estimate_prob(ngram[1:])
        backoff_mass = discount * len(context_counts) * estimate_prob(ngram[1:])
        return (max(ngram_counts[ngram] - discount, 0) + backoff_mass) / sum(
            context_counts
        )

    return estimate_prob


def test_kneser_ney_matches_recursive_definition():
    text = corpus.generate_text(1, 300, "abc")
    trigram_counts = Counter(text[n : n + 3] for n in range(len(text) - 2))
    estimate_prob = kneser_ney(trigram_counts)

    def to_code_points(ngrams) -> np.ndarray:
        return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)

    model = language_id.CharacterModel(
        to_code_points(trigram_counts), np.array(list(trigram_counts.values()))
    )
    test_ngrams = [a + b + c for a in "ab x" for b in "ac x" for c in "abc x"]
    (actual,) = language_id.surprisal([model], to_code_points(test_ngrams))
    assert actual == pytest.approx(
        -np.log2([estimate_prob(ngram) for ngram in test_ngrams]), rel=1e-5
    )


def test_language_id_matches_reference_and_breaks_ties_by_name(spark):
    def extract_trigrams(text: str) -> list[str]:
        return [f"\n\n{text.lower()}"[n : n + 3] for n in range(len(text))]

    alphabets = LETTERS | {"twin of zz": LETTERS["zz"]}
    train_rows = [
        (n, corpus.generate_text(n, 20, alphabets[lang]), lang)
        for lang in alphabets
        for n in range(20)
    ]
    models = {
        lang: kneser_ney(
            Counter(
                g
                for _, t, doc_lang in train_rows
                if doc_lang == lang
                for g in extract_trigrams(t)
            )
        )
        for lang in alphabets
    }
    test_texts = [corpus.generate_text(n + 0.5, 4, "abEFstz?") for n in range(12)]
    expected = [
        min(
            (-np.log2([*map(models[lang], extract_trigrams(text))]).mean(), lang)
            for lang in models
        )
        for text in test_texts
    ]
    identifier = language_id.train_language_identifier(
        corpus.create_documents_df(spark, train_rows), order=3
    )
    predictions_df = identifier.identify(
        corpus.create_documents_df(spark, list(enumerate(test_texts)))
    ).orderBy("doc_id")
    entropies, languages = zip(
        *collect_rows(predictions_df.select("cross_entropy", "lang_pred"))
    )
    assert (
        list(languages) == [lang for _, lang in expected] and "twin of zz" in languages
    )
    assert entropies == pytest.approx([entropy for entropy, _ in expected], rel=1e-5)


def test_identifies_known_languages_and_rejects_unknown_or_invalid_text(spark):
    train_rows = [
        (n, corpus.generate_text(n, 40, LETTERS[lang]), lang)
        for lang in LETTERS
        for n in range(60)
    ]
    invalid_rows = [(None, None, "aa"), (1, "123", "digits"), (1, "untagged", None)]
    identifier = language_id.train_language_identifier(
        corpus.create_documents_df(spark, train_rows + invalid_rows)
    )
    assert identifier.languages == list(LETTERS)

    long_text = corpus.generate_text(1, 300, LETTERS["aa"]) + corpus.generate_text(
        2, 500_000, LETTERS["zz"]
    )
    texts = [
        corpus.generate_text(0.5, 30, LETTERS["aa"]).upper(),
        corpus.generate_text(3, 50, "яюэ"),
        long_text,
    ]
    predictions_df = identifier.identify(
        corpus.create_documents_df(spark, corpus.with_edge_case_rows(texts))
    ).checkpoint()
    predictions = {
        row[0]: row[1:]
        for row in collect_rows(predictions_df.select("text", "lang_pred", "rejected"))
    }
    assert (predictions[texts[0]], predictions[long_text]) == (
        ("aa", False),
        ("zz", False),
    )
    assert predictions[texts[1]] in {("aa", True), ("zz", True)}
    assert {predictions[text] for text in (None, "", "12 34 ?!")} == {("und", True)}
    assert predictions_df.where(
        "score NOT BETWEEN 0 AND 1"
    ).isEmpty() and corpus.preserves_input_columns(predictions_df)
    assert identifier.identify(corpus.create_documents_df(spark, [])).collect() == []


def test_language_id_held_out_accuracy_on_sample_corpus(spark):
    true_labels = column("documents", "lang")
    held_out = (
        queries.language_id(spark, data_dir("sf0.01")).where("held_out").collect()
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.97
    )
    assert np.mean([row.rejected for row in held_out]) < 0.02


def feature_sets(*texts: str) -> list[set[int]]:
    buckets, offsets = quality_classifier.extract_ngram_features(
        pa.array(texts).cast(pa.binary())
    )
    return [set(doc_buckets) for doc_buckets in np.split(buckets, offsets[1:-1])]


def test_features_cover_every_token_byte_and_unspaced_character():
    variants = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)]
    assert len(set().union(*feature_sets(*variants))) == 100
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E00 + 200)))
    diverse, repetitive, short = feature_sets(
        cjk_text, cjk_text[:3] + "一" * 194 + cjk_text[-3:], "ab😀中 ab, ab"
    )
    assert (len(diverse), len(short)) == (200 + 199 + 1, 4 + 5) and len(repetitive) < 25


def test_log_count_ratios_match_reference(spark):
    rows = [(n % 3 // 2, corpus.generate_text(n % 25, 30, "abc")) for n in range(40)]
    counts = np.zeros((2, 1 << quality_classifier.BUCKET_BITS))
    for label, text in rows:
        counts[label, list(*feature_sets(text))] += 1
    totals = counts.sum(axis=1) + 1
    negative_freqs, positive_freqs = (
        counts[label] / totals[label] + 2 / totals.sum() for label in (0, 1)
    )
    actual = quality_classifier.log_count_ratios(
        create_df(spark, LABELLED_SCHEMA, rows).repartition(3)
    )
    assert np.allclose(actual, np.log(positive_freqs / negative_freqs))


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((80, 6)) < 0.5
    ratios = rng.normal(size=6)
    labels = np.where(feature_mask[:, 0] ^ (rng.random(80) < 0.1), 1.0, -1.0)
    offsets = np.append(0, feature_mask.sum(axis=1).cumsum())
    model = quality_classifier.fit_hinge_loss(
        feature_mask.nonzero()[1],
        offsets,
        labels,
        ratios,
        1.0,
        max_passes=2000,
        tolerance=1e-7,
    )
    features = (
        feature_mask
        * ratios
        / np.sqrt(np.maximum(feature_mask.sum(axis=1, keepdims=True), 1))
    )

    def loss(params: np.ndarray) -> float:
        margins = labels * (features @ params[:-1] + params[-1])
        return params @ params / 2 + np.maximum(1 - margins, 0).sum()

    fitted_params = np.append(model.weights / ratios, model.bias)
    assert all(
        loss(fitted_params) <= loss(fitted_params + step) + 1e-5
        for step in rng.normal(0, 0.01, (300, 7))
    )


def test_quality_classifier_scores_edge_case_rows(spark):
    positive_rows = [(1, corpus.generate_text(n, 40, "abc")) for n in range(60)]
    train_rows = [
        *positive_rows,
        *((0, text.replace(" ", "$$ ")) for _, text in positive_rows[:30]),
    ]
    train_rows += [(None, "no label"), (7, "odd label"), (0, None), positive_rows[0]]
    classifier = quality_classifier.train_quality_classifier(
        create_df(spark, LABELLED_SCHEMA, train_rows)
    )
    clean_text = corpus.generate_text(0.5, 40, "abc")
    texts = [
        clean_text,
        clean_text.replace(" ", "$$ "),
        corpus.generate_text(1, 400_000, "abc"),
    ]
    scored_df = classifier.score(
        corpus.create_documents_df(spark, corpus.with_edge_case_rows(texts))
    ).checkpoint()
    scores = dict(collect_rows(scored_df.select("text", "score")))
    assert (
        scores[texts[0]] > 0.7 and scores[texts[1]] < 0.3 and scores[None] == scores[""]
    )
    assert all(
        0 <= score <= 1 for score in scores.values()
    ) and corpus.preserves_input_columns(scored_df)
    assert classifier.score(corpus.create_documents_df(spark, [])).collect() == []


def test_quality_classifier_handles_empty_or_single_class_training_data(spark):
    docs_df = corpus.create_documents_df(spark, [(1, "text")])
    scores = []
    for train_rows in ([], [(1, "all fine"), (1, "fine too")]):
        classifier = quality_classifier.train_quality_classifier(
            create_df(spark, LABELLED_SCHEMA, train_rows)
        )
        scores.append(classifier.score(docs_df).first().score)
    assert scores[0] == 0.5 < scores[1]


def test_quality_classifier_held_out_accuracy_on_sample_corpus(spark):
    true_labels = column("labels", "quality")
    held_out = (
        queries.quality_classifier(spark, data_dir("sf0.01"))
        .where("held_out")
        .collect()
    )
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in held_out
        if row.doc_id in true_labels
    ]
    assert np.mean(is_correct) > 0.93 > np.mean(list(true_labels.values()))


def reference_text_metrics(text: str | None) -> tuple:
    words, lines = re.findall(r"[^ \t-\r]+", text or ""), (text or "").encode().split(
        b"\n"
    )
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts, lines = Counter(ngrams), [line for line in lines if line.split()]
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.9, 0.85, 0.8, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 6)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.2] = quality_rules.ABSTAIN
    model = quality_rules.fit_label_model(
        list(Counter(map(tuple, votes.tolist())).items()), 6
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert (
        model.posterior([1, 0, 0, 0, -1, -1])
        > 0.5
        > model.posterior([-1, -1, 0, 0, 1, 1])
    )


def test_quality_rules_accept_all_documents_in_clean_corpus(spark):
    rows = [(n, corpus.generate_text(n, 15 + n % 2 * 200)) for n in range(200)]
    assert (
        quality_rules.score_quality(corpus.create_documents_df(spark, rows))
        .where("NOT is_good")
        .isEmpty()
    )
