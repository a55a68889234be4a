"""Tests for queries with SQL equivalents and for pipeline stages on synthetic cases."""

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfpulse.errors import InputError
from shelfpulse.llm import queries
from shelfpulse.llm.language_id import train_language_identifier
from tests.llm import corpus
from tests.support import create_df


def test_unlabelled_corpus_requires_pretrained_language_identifier(spark):
    docs_df = corpus.create_documents_df(
        spark, [(n, corpus.generate_text(n, 50)) for n in range(20)]
    )
    with pytest.raises(InputError, match="No language"):
        corpus_pipeline.keep_known_languages(spark, docs_df, "")
    identifier = train_language_identifier(docs_df.withColumn("lang", F.lit("xx")))
    assert (
        corpus_pipeline.keep_known_languages(spark, docs_df, "", identifier).count()
        == 20
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus.create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, "item_id bigint, text string", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
