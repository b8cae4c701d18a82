import math

import numpy as np
import pytest

from classmill.llm import nearest, queries
from classmill.llm.forest import Forest
from classmill.llm.nearest import ForestIndex, nearest_neighbors
from classmill.operators import partitioning
from tests.llm.support import documents
from tests.support import measure_row_io

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def reference_neighbors(ids, points, query_ids, k=10):
    """Return the exact k nearest neighbors of each query as a mapping of (query_id, rank, id) to distance."""
    ids, points, neighbors = np.array(ids), np.array(points, np.float64), {}
    for query_id in query_ids:
        distances = np.sqrt(np.square(points - points[ids == query_id][0]).sum(axis=1))
        ranked = sorted(
            {
                pair
                for pair in zip(distances.tolist(), ids.tolist(), strict=True)
                if pair[1] != query_id
            }
        )
        neighbors |= {
            (query_id, rank, i): distance
            for rank, (distance, i) in enumerate(ranked[:k], 1)
        }
    return neighbors


def as_dict(df):
    return {tuple(row[:3]): row[3] for row in df.collect()}


def recall(actual, expected):
    return len({key[::2] for key in actual} & {key[::2] for key in expected}) / len(
        expected
    )


def test_search_starts_at_query_leaves_and_visits_every_leaf():
    points = np.random.default_rng(0).normal(size=(512, 6))
    forest = Forest.fit(points, n_trees=3, depth=4, seed=0)
    leaves = forest.leaves_of(points)
    visited = list(forest.search(points[7]))
    assert list(np.bincount(leaves.ravel())) == [32] * 48
    assert visited[:3] == list(leaves[7]) and sorted(visited) == list(range(48))


@pytest.mark.parametrize("depth", [0, 2])
def test_deep_levels_subdivide_fitted_leaves_and_are_searched(depth):
    points = np.random.default_rng(0).normal(size=(4096, 24))
    forest = Forest.fit(points[:256], n_trees=2, depth=depth, seed=0, deep_levels=3)
    leaves = forest.leaves_of(points)
    all_leaves = list(range(2 << depth + 3))
    shallow_forest = forest._replace(
        deep_normals=forest.deep_normals[:, :0],
        deep_offsets=forest.deep_offsets[:, :, :0],
    )
    assert (leaves >> 3 == shallow_forest.leaves_of(points)).all() and list(
        np.unique(leaves)
    ) == all_leaves
    for point, point_leaves in zip(points[-20:], leaves[-20:], strict=True):
        visited = list(forest.search(point))
        assert visited[:2] == list(point_leaves) and sorted(visited) == all_leaves


def test_table_larger_than_sample_uses_deeper_trees_and_fewer_candidates(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    points = 3 * rng.normal(size=(300, 16))[
        rng.integers(300, size=12_000)
    ] + rng.normal(size=(12_000, 16))
    vectors_df = documents(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    index = ForestIndex.build(vectors_df, 10, sample_rows=64, max_leaf_rows=16)
    n_leaves = index.leaves_for(0.97)
    leaves_per_tree = Forest(*index.planes.value).leaves_per_tree
    assert leaves_per_tree == 1024 and n_leaves < leaves_per_tree / 10
    actual = as_dict(index.search(vectors_df.filter("vec_id % 100 = 0"), n_leaves))
    assert (
        recall(
            actual, reference_neighbors(range(12_000), points, range(0, 12_000, 100))
        )
        >= 0.93
    )
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", 0)
    assert (
        as_dict(index.search(vectors_df.filter("vec_id % 100 = 0"), n_leaves)) == actual
    )


def test_clustered_vectors_need_few_leaves_with_duplicates_and_tiling(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest, "TILE_ROWS", 16)
    rng = np.random.default_rng(1)
    points = 3 * rng.normal(size=(40, 16))[rng.integers(40, size=9000)] + rng.normal(
        size=(9000, 16)
    )
    points[::3] = points[0]
    vectors_df = documents(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    index = ForestIndex.build(vectors_df, 10, sample_rows=1024)
    n_leaves = index.leaves_for(0.97)
    actual = as_dict(index.search(vectors_df.filter("vec_id % 50 = 0"), n_leaves))
    expected = reference_neighbors(range(9000), points, range(0, 9000, 50))
    assert (
        n_leaves < 8 * 64 / 10
        and len(actual) == len(expected)
        and recall(actual, expected) >= 0.93
    )
    assert all(key in actual for key in expected if key[0] % 3 == 0)
    assert all(
        math.isclose(d, math.dist(points[q], points[i]), rel_tol=1e-14)
        for (q, _, i), d in actual.items()
    )


def test_index_build_prunes_duplicates_before_single_vector_shuffle(spark):
    vectors_df = spark.range(0, 3000, 1, 3).selectExpr(
        "id AS vec_id", "array(1D, if(id % 3 = 0, id, 0)) AS embedding"
    )
    _, n_shuffled = measure_row_io(spark, lambda: ForestIndex.build(vectors_df, 10))
    assert 1000 < n_shuffled < 1100


def test_small_table_returns_all_valid_candidates_and_breaks_ties_by_id(spark):
    valid = [
        (1, [1e9, 0.0]),
        (5, [1e9, 1.0]),
        (3, [1e9, -1.0]),
        (3, [1e9, -1.0]),
        (4, [1e9, 0.0]),
        (9, [1e-30, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = documents(
        spark, [*valid, *enumerate(invalid, 20), (None, [1.0, 1.0])], VECTOR_SCHEMA
    )
    assert as_dict(nearest_neighbors(vectors_df, vectors_df)) == reference_neighbors(
        *zip(*valid, strict=True), [1, 3, 4, 5, 9]
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])], [(2, [1.0]), (3, [2.0])]])
def test_returns_no_neighbors_without_candidates_or_queries(spark, rows):
    vectors_df = documents(spark, rows, VECTOR_SCHEMA)
    assert (
        nearest_neighbors(vectors_df, vectors_df.filter("vec_id = 1")).collect() == []
    )


def test_query_recall_is_at_least_90_percent(spark, folder, table):
    ids = table("embeddings").vec_id
    points = list(table("embeddings").embedding)
    actual = as_dict(queries.nearest_embeddings(spark, folder))
    expected = reference_neighbors(ids, points, ids[ids % 100 == 0])
    assert {key[:2] for key in actual} == {key[:2] for key in expected} and recall(
        actual, expected
    ) >= 0.9
