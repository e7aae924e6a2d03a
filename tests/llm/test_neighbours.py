import math

import numpy as np
import pytest

from rodante.llm.cross_polytope import CrossPolytopeHash, HashTables, hadamard
from rodante.llm.neighbours import NeighbourSearch, measure_recall
from rodante.llm.queries import nearest_neighbours
from rodante.operators.sizing import create_local_dataframe
from rodante.registry.tables import read
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows_equal


def embeddings(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(
            spark, list(rows), "vec_id long, embedding array<double>"
        )
    )


def brute_force_neighbours(rows, k: int) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    neighbours = []
    for query in np.flatnonzero(ids % 20 == 0):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in zip(ids, vectors @ vectors[query])
            if vec_id != ids[query]
        )
        for rank, (score, vec_id) in enumerate(ranked[:k], start=1):
            neighbours.append((int(ids[query]), rank, int(vec_id), float(-score)))
    return neighbours


def recall(retrieved, exact) -> float:
    return len(
        {(row[0], row[2]) for row in retrieved} & {(row[0], row[2]) for row in exact}
    ) / len(exact)


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard(np.eye(16)), np.array(signs) / 4)


def test_clustered_vector_search_has_high_recall_with_few_candidates():
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.standard_normal((100, 64)), 40, axis=0
    ) + 0.5 * rng.standard_normal((4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hasher = CrossPolytopeHash(64)
    tables = HashTables(hasher, np.arange(4000), vectors, hasher.buckets(vectors))
    results = {
        query: tables.search(query, vectors[query], 20, 0.95)
        for query in range(0, 4000, 20)
    }
    retrieved = [
        (query, None, vec_id)
        for query, (ids, _, _) in results.items()
        for vec_id in ids
    ]
    assert (
        recall(retrieved, brute_force_neighbours(list(enumerate(vectors)), 20)) >= 0.95
    )
    assert np.mean(
        [num_candidates for _, _, num_candidates in results.values()]
    ) < 0.05 * len(vectors)


@pytest.mark.parametrize("dimension", [3, 100])
def test_sharded_search_meets_recall_target_for_unnormalized_vectors(spark, dimension):
    rng = np.random.default_rng(dimension)
    rows = list(
        enumerate(
            (
                rng.standard_normal((1500, dimension)) * rng.lognormal(size=(1500, 1))
            ).tolist()
        )
    )
    embeddings_df = embeddings(spark, rows)
    exact = brute_force_neighbours(rows, 10)
    search = NeighbourSearch(
        embeddings_df, embeddings_df.where("vec_id % 20 = 0"), k=10, shard_bytes=300_000
    )
    assert_rows_equal(search.exact(), exact)
    approximate_df = search.approximate()
    assert (
        recall(approximate_df.collect(), exact)
        == measure_recall(approximate_df, search.exact())
        >= 0.95
    )


def test_handles_edge_case_rows_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *((100 + 20 * i, vector) for i, vector in enumerate(invalid_vectors)),
        *((i, [1.0, 0.0]) for i in range(12)),
        (None, [9.0, 9.0]),
        (1, [1.0, 0.0]),
        (15, [2.0]),
        (15, [1.5]),
        (20, [-1.0, 0.0, 3.0]),
    ]
    embeddings_df = embeddings(spark, rows)
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    expected = [
        (0, 1, 15, 2.0),
        (0, 2, 1, 1.0),
        (0, 3, 2, 1.0),
        (20, 1, 0, -1.0),
        (20, 2, 1, -1.0),
        (20, 3, 2, -1.0),
    ]
    assert_rows_equal(
        NeighbourSearch(embeddings_df, queries_df, k=3).approximate(), expected
    )
    assert (
        NeighbourSearch(embeddings_df, queries_df, k=50).approximate().count() == 2 * 13
    )
    assert (
        NeighbourSearch(embeddings(spark, []), queries_df, k=3).approximate().isEmpty()
    )
    assert (
        NeighbourSearch(embeddings_df, embeddings(spark, []), k=3)
        .approximate()
        .isEmpty()
    )


def test_job_meets_recall_target_with_exact_scores(spark, medium_dir):
    rows = read(spark, medium_dir, "embeddings").select("vec_id", "embedding").collect()
    retrieved = nearest_neighbours(spark, medium_dir).collect()
    exact = brute_force_neighbours(rows, 20)
    vectors = dict(rows)
    assert len(retrieved) == len(exact) and recall(retrieved, exact) >= 0.95
    for row in retrieved:
        assert math.isclose(
            row.score, np.dot(vectors[row.query_id], vectors[row.vec_id]), rel_tol=1e-12
        )
