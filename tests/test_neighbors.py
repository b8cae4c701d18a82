"""Tests for single-task and distributed nearest neighbor search against a brute-force reference."""

import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from functools import partial
from multiprocessing import get_context

import numpy as np
import pyarrow as pa
import pytest

from classmill.arrays import to_list_array
from classmill.functions.vectors import mixed_point
from classmill.neighbors import ranking, sparse
from classmill.neighbors.dense import DenseSearch
from classmill.neighbors.ranking import Block
from classmill.neighbors.search import (
    BroadcastIndex,
    Limits,
    PartitionedIndex,
    build_index,
)
from classmill.neighbors.sparse import SparseSearch, Vectors
from tests.brute_force import find_nearest_neighbors
from tests.support import executed_plans, get_executed_plan, measure_row_io

PARTITIONED_LIMITS = Limits(broadcast_bytes=0, min_cell_rows=1)
SMALL_TASK_LIMITS = Limits(broadcast_bytes=0, task_bytes=6000, min_cell_rows=1)


def mixed_points(
    numbers: np.ndarray, levels: np.ndarray | None = None
) -> pa.StructArray:
    levels = np.empty((len(numbers), 0), int) if levels is None else levels
    arrays = [
        pa.array(numbers.tolist(), pa.list_(pa.float64())),
        pa.array(levels.tolist(), pa.list_(pa.int32())),
    ]
    return pa.StructArray.from_arrays(arrays, ["numbers", "levels"])


def sparse_points(numbers: np.ndarray) -> pa.StructArray:
    """Convert a dense matrix to sparse vectors.

    Zeros in the first column are stored explicitly, and the last column maps to the largest supported index.
    """
    indices = np.append(np.arange(numbers.shape[1] - 1), 2**31 - 2)
    stored_mask = (numbers != 0) | (indices == 0)
    arrays = [
        pa.array([indices[row_mask] for row_mask in stored_mask], pa.list_(pa.int32())),
        pa.array(
            [
                values[row_mask]
                for values, row_mask in zip(numbers, stored_mask, strict=True)
            ],
            pa.list_(pa.float64()),
        ),
    ]
    return pa.StructArray.from_arrays(arrays, ["indices", "values"])


def make_keyed_table(points: pa.StructArray) -> pa.Table:
    """Build a randomly ordered table with composite keys and labels derived from each point's original position."""
    positions = np.arange(len(points))
    keys = pa.StructArray.from_arrays(
        [[f"{position // 10:04d}" for position in positions], positions % 10],
        ["file", "line"],
    )
    table = pa.table({"row_key": keys, "label": positions, "point": points})
    return table.take(np.random.default_rng(0).permutation(len(points)))


def sample_points(
    distribution: str, n_rows: int, rng: np.random.Generator
) -> np.ndarray:
    if distribution == "clumps":
        centers = np.random.default_rng(0).normal(size=(12, 16)) * 3
        return (
            np.round(
                8
                * (centers[rng.zipf(1.5, n_rows) % 12] + rng.normal(size=(n_rows, 16)))
            )
            / 8
        )
    if distribution == "a third equal":
        return (
            rng.integers(-4, 5, (n_rows, 3)) * (rng.random((n_rows, 1)) > 1 / 3) * 1.0
        )
    if distribution == "far from zero":
        return (
            2.0**40 * rng.integers(0, 2, (n_rows, 1))
            + rng.integers(0, 50, (n_rows, 3)) / 64
        )
    if distribution == "overflowing":
        return np.where(
            rng.random((n_rows, 2)) < 0.1, 1e300, rng.integers(0, 30, (n_rows, 2))
        )
    nonzero_mask = rng.random((n_rows, 80)) < 0.6 / np.arange(1, 81)
    if distribution == "counts":
        return nonzero_mask * rng.geometric(0.6, nonzero_mask.shape) * 1.0
    if distribution == "some bulky":
        return (
            nonzero_mask * rng.geometric(0.6, nonzero_mask.shape)
            + (rng.random((n_rows, 1)) < 0.04) / 16
        )
    nonzero_mask[:, 1] |= ~nonzero_mask.any(axis=1)
    return nonzero_mask * rng.choice([-2.0, -1.0, 1.0, 2.0], nonzero_mask.shape)


def assert_exact(
    results: list[list[dict]], train: np.ndarray, queries: np.ndarray, k: int
) -> None:
    positions, distances = find_nearest_neighbors(train, queries, k)
    assert [
        [neighbor["label"] for neighbor in row] for row in results
    ] == positions.tolist()
    assert (
        np.sqrt([[neighbor["squared"] for neighbor in row] for row in results]).tolist()
        == distances.tolist()
    )


@pytest.mark.parametrize("k", [1, 5, 25])
@pytest.mark.parametrize(
    "shape",
    ["clumps", "a third equal", "far from zero", "overflowing", "counts", "signed"],
)
@pytest.mark.parametrize(
    ("as_points", "search"),
    [(mixed_points, partial(DenseSearch, reach=1.0)), (sparse_points, SparseSearch)],
    ids=["dense", "sparse"],
)
def test_single_task_search_finds_exact_neighbors(
    monkeypatch, as_points, search, shape, k
):
    monkeypatch.setattr(ranking, "WORKING_SIZE", 20_000)
    rng = np.random.default_rng(k)
    train = sample_points(shape, 2000, rng)
    queries = sample_points(shape, 80, rng)
    results = Block(make_keyed_table(as_points(train)), k, search).neighbors(
        as_points(queries), np.full(len(queries), np.inf)
    )
    assert_exact(results.to_pylist(), train, queries, k)


@pytest.mark.parametrize("n_numbers", [0, 2])
def test_categorical_distances_match_one_hot_encoding(n_numbers):
    rng = np.random.default_rng(3)
    numbers = rng.integers(0, 20, (1300, n_numbers)) / 4
    levels = rng.integers(0, 6, (1300, 3))
    features = np.hstack([numbers, np.eye(6)[levels].reshape(1300, -1)])
    block = Block(
        make_keyed_table(mixed_points(numbers[100:], levels[100:])),
        7,
        partial(DenseSearch, reach=1.0),
    )
    results = block.neighbors(
        mixed_points(numbers[:100], levels[:100]), np.full(100, np.inf)
    )
    assert_exact(results.to_pylist(), features[100:], features[:100], 7)


def search_neighbors(spark, index, queries: pa.Table) -> list[list[dict]]:
    return (
        index.search(spark.createDataFrame(queries))
        .toArrow()
        .sort_by("label")["neighbors"]
        .to_pylist()
    )


@pytest.mark.parametrize(
    ("as_points", "shape", "limits"),
    [
        (mixed_points, "clumps", PARTITIONED_LIMITS),
        (mixed_points, "a third equal", SMALL_TASK_LIMITS),
        (sparse_points, "counts", PARTITIONED_LIMITS),
        (sparse_points, "some bulky", PARTITIONED_LIMITS),
        (sparse_points, "signed", SMALL_TASK_LIMITS),
    ],
)
def test_partitioned_search_finds_exact_neighbors(spark, as_points, shape, limits):
    rng = np.random.default_rng(4)
    train = sample_points(shape, 600, rng)
    queries = sample_points(shape, 250, rng)
    index = build_index(
        spark.createDataFrame(make_keyed_table(as_points(train))), 5, limits=limits
    )
    assert isinstance(index, PartitionedIndex)
    assert_exact(
        search_neighbors(spark, index, make_keyed_table(as_points(queries))),
        train,
        queries,
        5,
    )


def test_vector_with_disjoint_indices_outranks_shorter_opposite_vectors(spark):
    train = np.array([[0, -1, 0, 0], [0, -1.5, 0, 0], [0, 0, 2, 0], [0, 0, 0, 2.5]])
    queries = np.array([[0.0, 4, 0, 0]])
    index = build_index(
        spark.createDataFrame(make_keyed_table(sparse_points(train))),
        2,
        limits=PARTITIONED_LIMITS,
    )
    assert_exact(
        search_neighbors(spark, index, make_keyed_table(sparse_points(queries))),
        train,
        queries,
        2,
    )


def test_groups_of_any_size_are_searched_independently(spark):
    rng = np.random.default_rng(5)
    sizes = {"large": 500, "small": 12, "tiny": 2, "absent": 0}
    train = sample_points("clumps", sum(sizes.values()), rng)
    queries = sample_points("clumps", 80, rng)
    train_groups = np.repeat(list(sizes), list(sizes.values()))
    query_groups = np.repeat(list(sizes), 20)

    def make_grouped_table(points: np.ndarray, groups: np.ndarray) -> pa.Table:
        return (
            make_keyed_table(mixed_points(points))
            .sort_by("label")
            .append_column("group", pa.array(groups))
        )

    index = build_index(
        spark.createDataFrame(make_grouped_table(train, train_groups)),
        3,
        limits=PARTITIONED_LIMITS,
    )
    results = search_neighbors(spark, index, make_grouped_table(queries, query_groups))
    for query, group, neighbors in zip(queries, query_groups, results, strict=True):
        members = np.flatnonzero(train_groups == group)
        expected = (
            members[
                find_nearest_neighbors(train[members], [query], min(3, len(members)))[
                    0
                ][0]
            ]
            if len(members)
            else []
        )
        assert [neighbor["label"] for neighbor in neighbors] == list(expected)


@pytest.mark.parametrize(
    ("as_points", "shape", "reach", "cell_rows"),
    [
        (mixed_points, "clumps", 0.35, 100),
        (mixed_points, "clumps", 0.35, 6000),
        (sparse_points, "counts", 0.6, 500),
    ],
)
def test_approximate_search_meets_accuracy_bounds_regardless_of_broadcast_threshold(
    spark, as_points, shape, reach, cell_rows
):
    rng = np.random.default_rng(6)
    train = sample_points(shape, 6000, rng)
    queries = sample_points(shape, 200, rng)
    train_df = spark.createDataFrame(make_keyed_table(as_points(train)))
    query_table = make_keyed_table(as_points(queries))
    results = search_neighbors(
        spark,
        build_index(train_df, 5, reach, Limits(min_cell_rows=cell_rows)),
        query_table,
    )
    no_broadcast_index = build_index(
        train_df.repartition(3),
        5,
        reach,
        Limits(broadcast_bytes=0, min_cell_rows=cell_rows),
    )
    assert search_neighbors(spark, no_broadcast_index, query_table) == results
    distances = np.sqrt([[n["squared"] for n in row] for row in results])
    true_distances = find_nearest_neighbors(train, queries, 5)[1]
    assert (distances <= true_distances[:, 4:]).mean() >= 0.9
    assert (distances[:, 4] <= true_distances[:, 4] / reach).all()


def test_small_query_batch_reads_and_shuffles_only_probed_cells(spark):
    rng = np.random.default_rng(7)
    train = rng.integers(0, 4096, (40_000, 2)) / 8
    queries = rng.integers(0, 4096, (3, 2)) / 8
    index = build_index(
        spark.createDataFrame(make_keyed_table(mixed_points(train))),
        5,
        limits=PARTITIONED_LIMITS,
    )
    query_table = make_keyed_table(mixed_points(queries))
    n_read, n_shuffled = measure_row_io(
        spark,
        lambda: assert_exact(
            search_neighbors(spark, index, query_table), train, queries, 5
        ),
    )
    assert 0 < n_read < len(train) / 5 and 0 < n_shuffled < len(train) / 5


def test_sparse_search_does_not_shuffle_vectors_once_per_feature_index(spark):
    rng = np.random.default_rng(8)
    points = (rng.random((3020, 400)) < 0.05) * rng.choice(
        [-2.0, -1.0, 1.0, 2.0], (3020, 400)
    )
    train, queries = points[20:], points[:20]
    limits = Limits(broadcast_bytes=0, min_cell_rows=400)
    index = build_index(
        spark.createDataFrame(make_keyed_table(sparse_points(train))), 5, limits=limits
    )
    query_table = make_keyed_table(sparse_points(queries))
    _, n_shuffled = measure_row_io(
        spark,
        lambda: assert_exact(
            search_neighbors(spark, index, query_table), train, queries, 5
        ),
    )
    assert n_shuffled < 2.5 * len(train)


def test_small_training_set_is_broadcast_without_shuffling_queries(spark):
    df = spark.createDataFrame(make_keyed_table(mixed_points(np.eye(4))))
    index = build_index(df, 4)
    assert isinstance(index, BroadcastIndex) and "Exchange" not in get_executed_plan(
        index.search(df)
    )
    with pytest.raises(ValueError, match="at least 5 training rows"):
        build_index(df, 5)


def test_queries_without_close_neighbors_compute_few_exact_distances(monkeypatch):
    rng = np.random.default_rng(9)
    pair_counts = []
    original_beside = Vectors.beside
    points = (
        (rng.random((5060, 500)) < 4 / np.arange(8, 508))
        * rng.geometric(0.6, (5060, 500))
        * 1.0
    )
    train, queries = points[60:], points[:60]

    def beside_spy(self, rows, *args):
        pair_counts.append(len(rows))
        return original_beside(self, rows, *args)

    monkeypatch.setattr(Vectors, "beside", beside_spy)
    results = Block(make_keyed_table(sparse_points(train)), 5, SparseSearch).neighbors(
        sparse_points(queries), np.full(60, np.inf)
    )
    assert_exact(results.to_pylist(), train, queries, 5)
    assert sum(pair_counts) < len(train) * len(queries) / 40


@pytest.mark.parametrize("pairs_per_posting", [0, 10**9], ids=["lists", "tiles"])
@pytest.mark.parametrize(
    ("scale", "shift"),
    [(1, 0), (2.0**-80, 0), (2.0**61, 0), (2.0**200, 0), (2.0**-20, 4)],
)
def test_posting_list_and_tiled_searches_are_exact_beyond_single_precision(
    monkeypatch, pairs_per_posting, scale, shift
):
    monkeypatch.setattr(sparse, "PAIRS_PER_POSTING", pairs_per_posting)
    monkeypatch.setattr(sparse, "TILE_ROWS", 97)
    monkeypatch.setattr(sparse, "TILE_QUERIES", 7)
    points = sample_points("signed", 660, np.random.default_rng(10))
    points = scale * points + shift * (points != 0)
    train, queries = points[60:], points[:60]
    results = Block(make_keyed_table(sparse_points(train)), 5, SparseSearch).neighbors(
        sparse_points(queries), np.full(60, np.inf)
    )
    assert_exact(results.to_pylist(), train, queries, 5)


def test_shuffle_is_bounded_when_sparse_queries_probe_every_band(spark):
    rng = np.random.default_rng(11)
    points = (rng.random((3000, 60)) < 0.12) * rng.integers(-24, 25, (3000, 60)) / 8
    train, queries = points[900:], points[:900]
    index = build_index(
        spark.createDataFrame(make_keyed_table(sparse_points(train))),
        5,
        limits=PARTITIONED_LIMITS,
    )
    query_table = make_keyed_table(sparse_points(queries))
    _, n_shuffled = measure_row_io(
        spark,
        lambda: assert_exact(
            search_neighbors(spark, index, query_table), train, queries, 5
        ),
    )
    assert n_shuffled < 20 * len(points)


def narrow_rows(spark, n_rows: int):
    point_expr = mixed_point("array(double(id))")
    return spark.range(n_rows).selectExpr(
        "struct(id) AS row_key", "id AS label", f"{point_expr} AS point"
    )


def test_many_narrow_rows_use_partitioned_index(spark):
    df = narrow_rows(spark, 200_000)
    index = build_index(df, 3)
    assert isinstance(index, PartitionedIndex)
    assert index.search(df.filter("label = 70000")).select("neighbors.label").first()[
        0
    ] == [70_000, 69_999, 70_001]


def random_points(n_rows: int, n_features: int, seed: int) -> pa.StructArray:
    numbers = np.random.default_rng(seed).normal(size=(n_rows, n_features))
    arrays = [to_list_array(numbers), to_list_array(np.empty((n_rows, 0), np.int32))]
    return pa.StructArray.from_arrays(arrays, ["numbers", "levels"])


def arrow_peak_of_indexing() -> float:
    """Return peak Arrow memory for indexing as a multiple of the training table size. Run in a fresh process."""
    positions = np.arange(50_000)
    keys = pa.StructArray.from_arrays([positions], ["id"])
    train = pa.table(
        {
            "row_key": keys,
            "label": positions,
            "point": random_points(len(positions), 32, 12),
        }
    )
    Block(train, 5, partial(DenseSearch, reach=1.0))
    return pa.default_memory_pool().max_memory() / train.nbytes


def test_indexing_makes_few_copies_of_training_data():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert pool.submit(arrow_peak_of_indexing).result() < 4


def measure_peak_memory_mb(action) -> float:
    """Return the peak memory in MiB allocated by Python and NumPy while running ``action``."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_search_does_not_materialize_full_query_by_cell_matrix(monkeypatch):
    monkeypatch.setattr(ranking, "WORKING_SIZE", 100_000)
    block = Block(
        make_keyed_table(random_points(60_000, 2, 13)),
        5,
        partial(DenseSearch, reach=1.0),
    )
    queries = random_points(10_000, 2, 14)
    assert (
        measure_peak_memory_mb(
            lambda: block.neighbors(queries, np.full(len(queries), np.inf))
        )
        < 12
    )


def test_top_k_ranking_is_not_copied_per_candidate_pair(monkeypatch):
    monkeypatch.setattr(ranking, "WORKING_SIZE", 100_000)
    top_k = ranking.Ranking(np.full(2000, np.inf), 25)
    query_indices, row_indices = np.divmod(np.arange(200_000), 100)
    squared_distances = 1.0 * (row_indices % 50)
    assert (
        measure_peak_memory_mb(
            lambda: top_k.offer(query_indices, row_indices, squared_distances)
        )
        < 5
    )
    assert (top_k.rows == np.argsort(np.arange(100) % 50, kind="stable")[:25]).all()


def test_oversized_cell_of_narrow_rows_is_split_by_row_count(spark, monkeypatch):
    def make_row_limited_search(points: pa.StructArray, reach: float) -> DenseSearch:
        if len(points) > 200:
            raise MemoryError(f"{len(points)} rows in one task")
        return DenseSearch(points, reach)

    monkeypatch.setattr(
        "classmill.neighbors.search.DenseSearch", make_row_limited_search
    )
    numbers = np.zeros((1030, 1))
    levels = np.random.default_rng(16).integers(0, 12, (1030, 3))
    features = np.eye(12)[levels].reshape(1030, -1)
    train_df = spark.createDataFrame(
        make_keyed_table(mixed_points(numbers[30:], levels[30:]))
    )
    index = build_index(train_df, 5, limits=Limits(task_rows=150))
    assert_exact(
        search_neighbors(
            spark, index, make_keyed_table(mixed_points(numbers[:30], levels[:30]))
        ),
        features[30:],
        features[:30],
        5,
    )


def test_high_dimensional_search_uses_bounded_memory():
    train = make_keyed_table(random_points(30_000, 32, 17))
    queries = random_points(8000, 32, 18)
    block = Block(train, 5, partial(DenseSearch, reach=0.35))
    assert (
        measure_peak_memory_mb(
            lambda: block.neighbors(queries, np.full(len(queries), np.inf))
        )
        < 25
    )


def test_default_limits_split_large_categorical_table_across_tasks(spark, monkeypatch):
    def make_row_limited_search(points: pa.StructArray, reach: float) -> DenseSearch:
        if len(points) > 150_000:
            raise MemoryError(f"{len(points)} rows in one task")
        return DenseSearch(points, reach)

    monkeypatch.setattr(
        "classmill.neighbors.search.DenseSearch", make_row_limited_search
    )
    point_expr = "named_struct('numbers', array(0D), 'levels', array(int(id div 400), int(id % 400))) AS point"
    df = spark.range(160_000).selectExpr(
        "struct(id) AS row_key", "id AS label", point_expr
    )
    assert build_index(df, 3).search(df.filter("label = 801")).select(
        "neighbors.label"
    ).first()[0] == [801, 1, 401]


@pytest.mark.parametrize("k", [5, 25], ids=["full lists", "cells of fewer than k rows"])
def test_cell_search_uses_one_python_worker_per_task(spark, monkeypatch, k):
    monkeypatch.setattr(ranking, "WORKING_SIZE", 300)
    rng = np.random.default_rng(19)
    train = sample_points("clumps", 600, rng)
    queries = sample_points("clumps", 400, rng)
    index = build_index(
        spark.createDataFrame(make_keyed_table(mixed_points(train))),
        k,
        limits=PARTITIONED_LIMITS,
    )
    with executed_plans(spark) as plans:
        assert_exact(
            search_neighbors(spark, index, make_keyed_table(mixed_points(queries))),
            train,
            queries,
            k,
        )
    cogroup_plans = [plan for plan in plans if "FlatMapCoGroupsInArrow" in plan]
    assert cogroup_plans and not any(
        "ArrowEvalPython" in plan for plan in cogroup_plans
    )


def test_queries_in_split_cells_probe_additional_cells_within_their_group(spark):
    rng = np.random.default_rng(20)
    numbers = sample_points("a third equal", 900, rng)
    levels = rng.integers(0, 12, (900, 2))
    groups = rng.choice(["large", "medium", "small"], 900, p=[0.6, 0.38, 0.02])
    table = (
        make_keyed_table(mixed_points(numbers, levels))
        .sort_by("label")
        .append_column("group", pa.array(groups))
    )
    index = build_index(spark.createDataFrame(table), 3, limits=Limits(task_rows=60))
    features = np.hstack([numbers, np.eye(12)[levels].reshape(900, -1)])
    neighbor_labels = np.array(
        [
            [neighbor["label"] for neighbor in row]
            for row in search_neighbors(spark, index, table)
        ]
    )
    for group in set(groups):
        members = np.flatnonzero(groups == group)
        assert (
            neighbor_labels[members]
            == members[
                find_nearest_neighbors(features[members], features[members], 3)[0]
            ]
        ).all()
