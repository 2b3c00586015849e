"""Test the top-k threshold algorithm against brute-force pairwise scoring."""

import random

import duckdb
import numpy as np
import pytest

from tests.support import assert_rows_equal
from touchledger.frames import create_local_df
from touchledger.llm.queries import nearest_vectors
from touchledger.llm.queries_sql import NEAREST_VECTORS_SQL
from touchledger.llm.threshold_search import SortedLists, quantise, top_k


@pytest.mark.parametrize(("width", "spread"), [(1, 3), (3, 2), (3, 1000), (40, 50)])
def test_search_returns_top_k_and_breaks_ties_by_lowest_index(width, spread):
    rng = np.random.default_rng(width)
    vectors, queries = (
        rng.integers(-spread, spread + 1, (num_rows, width)) for num_rows in (600, 50)
    )
    expected = np.argsort(-(queries @ vectors.T), kind="stable")[:, :7]
    index = SortedLists(vectors)
    assert index.search(queries, 7)[0].tolist() == expected.tolist()
    assert [
        index.search(query[None], 7)[0][0].tolist() for query in queries
    ] == expected.tolist()


def test_search_terminates_early_when_few_dimensions_dominate():
    vectors = (
        np.random.default_rng(0).normal(size=(20_000, 8))
        * [1000, 300, 5, 5, 5, 5, 5, 5]
    ).astype(np.int64)
    _, _, depths = SortedLists(vectors).search(vectors[:50], 10)
    assert np.median(depths) < 200


def test_top_k_is_exact_across_shards_and_blocks(spark):
    rng = random.Random(0)
    vectors = {
        vec_id: [rng.randint(-2, 2) for _ in range(rng.randint(0, 4))]
        for vec_id in range(-20, 130)
    }
    vectors |= {200: [2**31 + 1, 1], 201: [2**30 + 1, 1], 202: [2**62]}
    rows = [*vectors.items(), (5, vectors[5]), (6, [9, 9]), (None, [9]), (300, None)]
    df = create_local_df(spark, rows, "vec_id long, vector array<long>")
    expected = []
    for query_id, query_vector in vectors.items():
        dot_products = {
            vec_id: sum(map(int.__mul__, query_vector, vector))
            for vec_id, vector in vectors.items()
        }
        scores = {
            vec_id: min(max(product, -(2**63)), 2**63 - 1)
            for vec_id, product in dot_products.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert_rows_equal(
        top_k(df, df.withColumn("shard", df.vec_id), k=4, components=200), expected
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [0.5, -0.0001]),
        (1, [1.0, 1.0]),
        (2, None),
        (3, [None, 1.0]),
        (4, [np.nan, 1.0]),
        (5, [1.0, -np.inf]),
    ]
    vectors_df = quantise(
        create_local_df(spark, rows, "vec_id long, embedding array<float>")
    )
    assert_rows_equal(
        top_k(vectors_df, vectors_df), [(0, 1, 1, 511 * 1024), (1, 1, 0, 511 * 1024)]
    )


def test_nearest_vectors_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{medium_dir}/embeddings.parquet'"
        )
        assert_rows_equal(
            nearest_vectors(spark, medium_dir),
            connection.execute(NEAREST_VECTORS_SQL).fetchall(),
        )
