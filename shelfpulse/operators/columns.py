"""Helpers for adding, validating and naming columns."""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.errors import InputError, MissingColumnsError

# Limit on column names derived from data. Any more implies that they are values, and the job fails.
MAX_NAMES = 1_000_000


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters and lambdas do not recompute it.

    The optimizer inlines a projected expression into every filter that uses it, but never
    through a generator. Exploding a single-element array leaves the rows unchanged.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def literal(value: list, schema: str) -> Column:
    """Build a large literal, sent to the JVM as one string and parsed once by the optimizer."""
    return F.from_json(F.lit(json.dumps(value, separators=",:")), schema)


def require_columns(df: DataFrame, required: Iterable[str], dataset: str) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnsError`` with the dataset name and missing columns."""
    if missing := set(required).difference(df.columns):
        raise MissingColumnsError(dataset, missing, df.columns)
    return df


def quoted(name: str) -> str:
    """Quote a column name for Spark, allowing it to contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def collect_names(names_df: DataFrame) -> list[str]:
    """Collect a sorted, single-column DataFrame into a list of column names."""
    names = names_df.limit(MAX_NAMES + 1).toArrow()[0].to_pylist()
    if len(names) > MAX_NAMES:
        raise InputError(
            f"The data names over {MAX_NAMES} columns; choose those to keep"
        )
    return names


def free_names(requested: Iterable[str], existing: Iterable[str]) -> list[str]:
    """Return unique names, appending ``_2``, ``_3``, etc. on case-insensitive collisions."""
    used = {name.lower() for name in existing}
    names = []
    for name in requested:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        names.append(
            next(candidate for candidate in candidates if candidate.lower() not in used)
        )
        used.add(names[-1].lower())
    return names
