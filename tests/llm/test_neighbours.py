import math

import numpy as np
import pytest

from tests.llm.support import collect_sorted_rows
from threadlens.llm.neighbours import MTree, quantise, top_inner_products

SCHEMA = "vec_id long, embedding array<float>, score string, vector string"


def brute_force(rows, is_query, k=10):
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    neighbours = []
    for query_id in filter(is_query, vectors):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        top_k_ids = sorted(
            vectors.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return sorted(neighbours)


def search(spark, rows, **options):
    vectors = quantise(
        spark.createDataFrame([(*row, "x", None) for row in rows], SCHEMA)
    )
    return collect_sorted_rows(
        top_inner_products(vectors, vectors.filter("vec_id % 20 = 0"), **options)
    )


@pytest.mark.parametrize("blocks", [{}, {"block_vectors": 300, "block_queries": 20}])
def test_search_matches_brute_force(spark, blocks):
    rng = np.random.default_rng(0)
    points = (rng.normal(size=(900, 6)) * rng.uniform(0.1, 3, (900, 1))).astype(
        np.float32
    )
    points[::3] = points[0]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [2.5, -9.0],
        [8.0] * 7,
    ]
    rows = [
        *enumerate(points.tolist()),
        *zip(range(1000, 2000, 20), edge_cases),
        (None, [1.0]),
    ]
    rows += rows[:25]
    assert search(spark, rows, **blocks) == brute_force(
        rows, lambda vec_id: vec_id % 20 == 0
    )


def test_fewer_than_k_vectors(spark):
    assert search(spark, [(0, [1.0]), (1, [-0.5])]) == [(0, 1, 1, -524288)]
    assert search(spark, [(0, [1.0])]) == search(spark, []) == []


@pytest.mark.parametrize("spread, most_scored", [(0, 0.1), (20, 0.1), (3000, 1.2)])
def test_mtree_search_is_exact_and_prunes_clustered_vectors(spread, most_scored):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-1000, 1000, (50, 16))
    vectors = np.repeat(centres, 100, axis=0) + rng.integers(
        -spread, spread + 1, (5000, 16)
    )
    ids = rng.permutation(5000)
    tree = MTree(ids, vectors, leaf_entries=16)
    for query in vectors[::100]:
        scores = vectors @ query
        expected = ids[np.lexsort((ids, -scores))[:10]]
        assert tree.search(query, 10, skip_id=-1)[0].tolist() == expected.tolist()
    assert tree.scored < most_scored * 50 * len(vectors)
