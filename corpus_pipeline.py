"""Pipeline that converts raw documents into deduplicated, decontaminated token IDs for training.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.errors import InputError
from shelfpulse.llm import bpe
from shelfpulse.llm.decontamination import decontaminate
from shelfpulse.llm.documents import text_or_empty
from shelfpulse.llm.language_id import LanguageIdentifier, train_language_identifier
from shelfpulse.llm.line_dedup import remove_boilerplate
from shelfpulse.llm.queries import load_default_vocabulary, read_corpus
from shelfpulse.llm.simhash import drop_near_duplicates
from shelfpulse.session import materialize_as_parquet


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    identifier: LanguageIdentifier | None = None,
) -> DataFrame:
    """Filter to documents whose language ``identifier`` recognizes (default: train on ``docs``).

    Texts without letters, including null and empty ones, are dropped. Long texts are not truncated,
    and duplicate rows get the same result. Raises ``InputError`` if there is text to classify but
    the identifier has no languages.
    """
    identifier = identifier or train_language_identifier(docs)
    if (
        not identifier.languages
        and not docs.where(F.col("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise InputError(
            "No language was learned; tag some documents or pass a trained identifier"
        )
    return (
        identifier.identify(_pack_rows(docs)).where("NOT rejected").select("document.*")
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across a source's documents, and drop documents that become blank.

    Duplicate texts and rows are counted once, so they reach the deduplication stage intact. Null
    and empty texts have no lines removed and are retained. Long texts are not truncated.
    """
    cleaned = remove_boilerplate(
        _pack_rows(docs), host="document.source", count_copies=False
    )
    return _unpack_with_kept_text(
        cleaned.where(r"size(removed_lines) = 0 OR kept_text RLIKE '\\S'")
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group, comparing full texts.

    Duplicate rows are reduced to one. Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    Each text is checked independently and in full, so duplicate rows get the same result. Null and
    empty texts are retained.
    """
    flagged = decontaminate(_pack_rows(docs), read_corpus(spark, sf_dir, "benchmark"))
    return _unpack_with_kept_text(flagged.where("NOT contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs and flag whether they decode back to the original text.

    Null and empty texts produce no tokens. Duplicate rows are encoded separately.
    """
    vocabulary = load_default_vocabulary()
    round_trip = vocabulary.decode(F.col("token_ids")) == text_or_empty().cast("binary")
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", drop_benchmark_text),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each input row into a struct so that a transform cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def _unpack_with_kept_text(packed: DataFrame) -> DataFrame:
    """Unpack the rows, replacing ``text`` with ``kept_text`` and updating any ``n_chars``."""
    document = F.col("document").withField("text", F.col("kept_text"))
    docs = packed.select(document.alias("document")).select("document.*")
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
