"""Tests for scatter matrices and whitening against exact integer math, using synthetic vectors."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfpulse.errors import InputError
from shelfpulse.llm import queries
from shelfpulse.llm.scatter import block_scatter, scatter_matrix
from shelfpulse.llm.whitening import fit_whitening
from tests.support import create_df, collect_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [1.0, None],
    [math.nan, 0.0],
    [math.inf, 0.0],
    [0.0, -math.inf],
]
LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(-300, 300)


def reference_scatter_matrix(vectors) -> list[list[int]]:
    rows = np.array([[1, *vector] for vector in vectors], object)
    return (rows.T @ rows).tolist()


@settings(deadline=None, max_examples=40)
@given(st.lists(st.tuples(LONGS, LONGS, LONGS), min_size=1, max_size=70))
def test_block_scatter_computes_exact_cross_products(vectors):
    assert block_scatter(
        np.array(vectors, np.int64)
    ).tolist() == reference_scatter_matrix(vectors)


def test_sums_beyond_128_bits_stay_exact_after_shuffle(spark):
    vectors = [[2**63 - 1 - n, -(2**63) + n, n % 7 - 3] for n in range(130)]
    vectors_df = create_df(spark, "x array<bigint>", zip([*vectors, [5]])).repartition(
        5
    )
    assert scatter_matrix(vectors_df, 3).tolist() == reference_scatter_matrix(
        [*vectors, [5, 0, 0]]
    )


def test_short_vectors_are_padded_and_large_deviations_stay_exact(spark):
    train_df = create_df(
        spark, EMBEDDINGS_SCHEMA, [(1, []), (2, [2.0**40]), (3, [0.0, 2.0**40])]
    )
    model = fit_whitening(train_df, components=1)
    test_df = train_df.union(
        create_df(spark, EMBEDDINGS_SCHEMA, [(4, [1.0, 1.0, 1.0]), (5, [1e300])])
    )
    assert dict(collect_rows(model.whiten(test_df).select("vec_id", "deviation"))) == {
        1: 2 * 2**96,
        2: 5 * 2**96,
        3: 5 * 2**96,
        4: None,
        5: None,
    }
    with pytest.raises(InputError, match="2 entries"):
        fit_whitening(train_df, max_dimensions=1)


@pytest.mark.parametrize("vectors", [[], INVALID_EMBEDDINGS, [[1.0, 2.0]] * 3])
def test_zero_variance_returns_no_components(spark, tmp_path, vectors):
    embeddings_df = create_df(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors)))
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.embedding_whitening(spark, str(tmp_path)).collect() == []
