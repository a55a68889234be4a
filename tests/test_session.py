"""Tests for Spark session defaults and checkpointing of intermediate results."""

import pytest

from shelfpulse import session


def test_configure_preserves_user_settings(spark, settings):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    settings({config_key: "false"})
    assert session.configure(spark).conf.get(config_key) == "false"


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (session.new_temp_path(spark, "trial") for _ in range(2))
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temp_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_temp_path(spark, "trial")
