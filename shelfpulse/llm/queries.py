"""Queries that run each operator on a full corpus and report counts and digests.

Each query takes a session and a directory containing the Parquet tables ``documents``, ``labels``,
``benchmark`` and ``embeddings``. Texts and token ids are replaced by digests so that runs are
cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.llm import bpe
from shelfpulse.llm.decontamination import decontaminate
from shelfpulse.llm.documents import text_or_empty, split_on_whitespace
from shelfpulse.llm.filter_audit import (
    COMMON_FILTERS,
    audit_filters,
    flag_common_failures,
)
from shelfpulse.llm.language_id import train_language_identifier
from shelfpulse.llm.license_rules import CORE_PHRASES
from shelfpulse.llm.licenses import scan_licenses
from shelfpulse.llm.line_dedup import remove_boilerplate
from shelfpulse.llm.packing import pack_sequences
from shelfpulse.llm.quality_classifier import train_quality_classifier
from shelfpulse.llm.quality_rules import score_quality
from shelfpulse.llm.simhash import group_near_duplicates
from shelfpulse.llm.substring_dedup import remove_repeated_words
from shelfpulse.llm.suffix_dedup import remove_repeated_bytes
from shelfpulse.llm.tokenizing import ids_crc32, tokenize
from shelfpulse.llm.whitening import fit_whitening
from shelfpulse.operators.columns import compute_once
from shelfpulse.operators.joins import broadcast_if_small, lookup_join
from shelfpulse.session import configure
from shelfpulse.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
MIN_QUALITY_SCORE = 0.3
REPORTED_COMPONENTS = 4


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return configure(spark).read.parquet(table_path(data_dir, table_name))


def load_default_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_rank_file(os.path.join(folder, RANK_FILE))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans that appear in earlier documents and summarize the remaining text."""
    deduped = remove_repeated_words(read_corpus(spark, data_dir))
    return compute_once(
        deduped, "kept", split_on_whitespace(text_or_empty("kept_text"))
    ).select(
        "doc_id",
        (_size_as_long("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        _sha256(F.array_join("kept", " ")).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and locate matches of the four core phrases."""
    core_matches = F.filter(
        "detections", lambda detection: detection.rule < len(CORE_PHRASES)
    )
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _size_as_long(core_matches).alias("n_base"),
        F.array_min(core_matches.start).cast("long").alias("first_word"),
        F.array_max(core_matches.start).cast("long").alias("last_word"),
        _join_sorted_distinct(core_matches.label).alias("base_labels"),
        _join_sorted_distinct(F.concat(core_matches.label, "licenses")).alias("labels"),
        F.col("license_score").alias("score"),
        _join_sorted_distinct("licenses").alias("resolved_labels"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus to measure accuracy."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", _in_fold(1, of=3))
    identifier = train_language_identifier(docs.where("NOT held_out"))
    return identifier.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte spans duplicated anywhere in the corpus and summarize the remaining text.

    ``removed_spans`` holds the byte offsets, so removals can be reviewed or applied later.
    """
    return remove_repeated_bytes(read_corpus(spark, data_dir)).select(
        "doc_id",
        (F.length("kept_bytes") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        _size_as_long("removed_spans").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
        "removed_spans",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    return group_near_duplicates(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document."""
    return remove_boilerplate(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(n_lines)",
        "bigint(size(removed_lines)) AS n_removed",
        "kept_text",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, holding out a fifth of the labels to measure accuracy."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    is_holdout = _in_fold(0, of=5)
    labels = read_corpus(spark, data_dir, "labels").where(~is_holdout)
    labels = broadcast_if_small(labels.selectExpr("doc_id", "quality AS label"))
    classifier = train_quality_classifier(docs.join(labels, "doc_id"))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return classifier.score(docs).select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = load_default_vocabulary()
    token_ids = F.col("token_ids")
    id_bytes = [rank.to_bytes(4, "little") for rank in range(len(vocabulary.pieces))]
    return bpe.encode(read_corpus(spark, data_dir), vocabulary).select(
        "doc_id",
        _size_as_long(token_ids).alias("n_tokens"),
        _sha256(bpe.concat_pieces(id_bytes, token_ids)).alias("ids_sha256"),
        _sha256(vocabulary.decode(token_ids)).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that pass the quality rules. Very short or repetitive ones always fail."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return score_quality(docs, keep_text=False).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & F.col("is_good")).alias("kept"),
        "good_probability",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and which items it matches."""
    docs = read_corpus(spark, data_dir)
    benchmark_items = read_corpus(spark, data_dir, "benchmark")
    return decontaminate(docs, benchmark_items).select(
        *("doc_id", "n_words", "n_hit"),
        _size_as_long("item_ids").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four whitened components of each valid embedding, one row per component.

    ``deviation`` grows quadratically with corpus size. If it overflows a long it is null, and the
    value is available only in ``exact_deviation``.
    """
    embeddings = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    model = fit_whitening(embeddings, components=REPORTED_COMPONENTS)
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        model.whiten(embeddings)
        .select("*", F.posexplode("whitened"))
        .select(
            "vec_id",
            (F.col("pos") + 1).alias("component"),
            F.lit(model.count).cast("long").alias("n"),
            F.col("deviation").try_cast("long").alias("deviation"),
            F.col("col").alias("whitened"),
            explained[F.col("pos")].alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
            F.col("deviation").cast("string").alias("exact_deviation"),
        )
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five common filters (A to E) remove per language, for all 120 orderings."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "lang")
    agg_exprs = F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
    labels = read_corpus(spark, data_dir, "labels").groupBy("doc_id").agg(*agg_exprs)
    return audit_filters(
        lookup_join(flag_common_failures(docs), labels, "doc_id"),
        filters=dict(zip("ABCDE", map(F.col, COMMON_FILTERS))),
        part=F.col("lang"),
        tracked={"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each chunk.

    The tokenizer is loaded from ``folder``, which defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE)
    chunks = pack_sequences(
        tokenize(read_corpus(spark, data_dir), path, END_OF_DOCUMENT)
    )
    digest = ids_crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _join_sorted_distinct(values: Column | str) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def _size_as_long(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)
