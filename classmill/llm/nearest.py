"""Approximate nearest neighbour search using a random projection forest, with exact reranking.

The trees are fitted on a bounded sample and broadcast, and every vector is assigned to one leaf per tree. Tree depth
grows with the row count to keep leaf sizes stable. Each query probes its highest-priority leaves from a single
priority queue over all trees. Spark groups queries and vectors by leaf, and candidates are ranked by exact Euclidean
distance. The number of leaves to probe is data-dependent, so the index calibrates it against a brute-force search.

Input rows have an integer ``vec_id`` and a numeric array ``embedding``. A row is dropped if its id or embedding is
null, or if the embedding is all zeros, has a null or non-finite component, or does not have the most common dimension.
Duplicate ids count as one candidate at their minimum distance. Other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.arrays import to_list_array, to_matrix
from classmill.llm.buffers import run_start_mask, find_runs
from classmill.llm.forest import Forest
from classmill.llm.rows import required_group_count, hash_group, limit_arrow_batch_size
from classmill.operators.partitioning import (
    Lookup,
    get_parallelism,
    repartition_if_small,
)
from classmill.sources.tables import create_local_df
from classmill.storage import materialize

N_TREES = 8
# Leaves are split down to LEAF_ROWS vectors if the sample allows. The mean leaf size never exceeds MAX_LEAF_ROWS.
LEAF_ROWS = 64
MAX_LEAF_ROWS = 2048
# Limits on the training sample collected to the driver: number of vectors and total number of components.
SAMPLE_ROWS = 32_768
MAX_SAMPLE_VALUES = 16 << 20
SAMPLE_ROWS_PER_LEAF = 8
TARGET_RECALL = 0.98
CALIBRATION_QUERIES = 200
# Skewed leaves are split into tiles of about TILE_ROWS vectors by TILE_ROWS queries. Tiles are hashed into groups.
TILE_ROWS = 8192
ROWS_PER_GROUP = 16_384
DISTANCES_PER_BATCH = 1 << 20
# Conservative bound on the rounding error of squared distances from a matrix product, relative to the squared norms.
ROUNDING_TOLERANCE = 1e-10

PAIR_SCHEMA = "query_id long, vec_id long, distance double"
NEIGHBOR_SCHEMA = "query_id long, rank int, vec_id long, distance double"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    valid_df = vectors.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
    )
    return limit_arrow_batch_size(valid_df).selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    )


def _unpack(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), to_matrix(rows["embedding"]).astype(np.float64)


def _find_candidate_pairs(
    query_ids, queries, ids, points, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Prefilter possible top-``k`` pairs by matrix product and yield their exact distances, excluding self-matches."""
    squared_norms = np.square(points).sum(axis=1)
    kth = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
    error_margins = ROUNDING_TOLERANCE * (
        squared_norms.max() + np.square(queries).sum(axis=1)
    )
    for batch_idx in np.array_split(
        np.arange(len(queries)),
        required_group_count(len(queries) * len(ids), DISTANCES_PER_BATCH),
    ):
        approx_scores = squared_norms - 2 * queries[batch_idx] @ points.T
        thresholds = (
            np.partition(approx_scores, kth, axis=1)[:, kth] + error_margins[batch_idx]
        )
        pairs = np.argwhere(
            ~(approx_scores > thresholds[:, None]) & (query_ids[batch_idx, None] != ids)
        )
        for chunk in np.array_split(
            pairs, required_group_count(len(pairs), ROWS_PER_GROUP)
        ):
            left, right = batch_idx[chunk[:, 0]], chunk[:, 1]
            # cumsum adds the components in a fixed order, so distances are deterministic across tasks.
            yield query_ids[left], ids[right], np.sqrt(
                np.square(queries[left] - points[right]).cumsum(axis=1)[:, -1]
            )


def _best(pairs: list[tuple[np.ndarray, ...]], k: int) -> pa.Table:
    """Deduplicate the candidate pairs and return the ``k`` nearest ids for each query."""
    query_ids, ids, distances = map(np.concatenate, zip(*pairs, strict=True))
    order = np.lexsort((distances, ids, query_ids))
    order = order[run_start_mask(query_ids[order]) | run_start_mask(ids[order])]
    order = order[np.lexsort((distances[order], query_ids[order]))]
    order = order[np.arange(len(order)) - np.repeat(*find_runs(query_ids[order])) < k]
    return pa.table(
        {
            "query_id": query_ids[order],
            "vec_id": ids[order],
            "distance": distances[order],
        }
    )


def _rerank(rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates by exact distance for each query in a group of tiles."""
    rows = rows.sort_by([("tile", "ascending"), ("asks", "ascending")])
    (ids, points), is_query = _unpack(rows), rows["asks"].to_numpy()
    pairs = [(ids[:0], ids[:0], np.empty(0))]
    for start, length in zip(*find_runs(rows["tile"].to_numpy()), strict=True):
        end = start + length
        split = end - is_query[start:end].sum()
        if start < split < end:
            pairs += _find_candidate_pairs(
                ids[split:end],
                points[split:end],
                ids[start:split],
                points[start:split],
                k,
            )
    return _best(pairs, k)


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    deduped_df = (
        pairs.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("distance").alias("distance"))
    )
    return deduped_df.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(F.col("rank") <= k)


@dataclass(frozen=True)
class ForestIndex:
    """An index of materialized vectors and their ``leaves``, with broadcast hyperplanes and calibration queries."""

    rows: DataFrame
    planes: Broadcast
    k: int
    trials: pa.Table

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        n_trees: int = N_TREES,
        sample_rows: int = SAMPLE_ROWS,
        max_leaf_rows: int = MAX_LEAF_ROWS,
        seed: int = 0,
    ) -> "ForestIndex | None":
        """Build an index for ``k``-nearest-neighbour search, or return None if there are no valid vectors.

        Among identical vectors, only the ``k + 1`` smallest ids can appear in a result, so the rest are dropped. The
        trees are fitted on at most ``sample_rows`` vectors, and the mean leaf size is at most ``max_leaf_rows``.
        """
        vectors = _filter_valid_vectors(vectors)
        dim_counts = vectors.groupBy(F.size("embedding").alias("width")).count()
        modal_dim = dim_counts.orderBy(F.desc("count"), "width").first()
        if modal_dim is None:
            return None
        window = Window.partitionBy("embedding").orderBy("vec_id")
        ranks = {
            "copy": F.dense_rank().over(window),
            "repeats": F.row_number().over(window) > F.rank().over(window),
        }
        vectors = vectors.filter(F.size("embedding") == modal_dim.width).withColumns(
            ranks
        )
        vectors = materialize(
            vectors.filter(f"copy <= {k + 1} AND NOT repeats").drop(*ranks)
        )
        # Coalesce because, unlike a file scan, reading a checkpoint launches one task per file regardless of size.
        vectors = vectors.coalesce(
            max(
                get_parallelism(vectors),
                required_group_count(modal_dim["count"], ROWS_PER_GROUP),
            )
        )

        n_rows = vectors.count()
        n_sample = max(min(sample_rows, MAX_SAMPLE_VALUES // modal_dim.width), 1)
        sample_key = F.pmod(
            F.xxhash64(F.lit(seed), "vec_id", "embedding"), F.lit(n_rows)
        )
        sample = (
            vectors.filter(sample_key < 2 * n_sample)
            .orderBy(sample_key, "vec_id")
            .limit(n_sample)
            .toArrow()
        )
        n_leaves = min(
            n_rows // max(LEAF_ROWS, k + 1), len(sample) // SAMPLE_ROWS_PER_LEAF
        )
        depth = max(n_leaves.bit_length() - 1, 0)
        extra_levels = (
            required_group_count(n_rows, max_leaf_rows << depth) - 1
        ).bit_length()
        forest = Forest.fit(_unpack(sample)[1], n_trees, depth, seed, extra_levels)
        planes = vectors.sparkSession.sparkContext.broadcast(tuple(forest))

        @F.arrow_udf("array<long>")
        def assign_leaves(points: pa.Array) -> pa.Array:
            return to_list_array(
                Forest(*planes.value).leaves_of(to_matrix(points).astype(np.float64))
            )

        return cls(
            materialize(vectors.withColumn("leaves", assign_leaves("embedding"))),
            planes,
            k,
            sample[:CALIBRATION_QUERIES],
        )

    def leaves_for(self, recall: float) -> int:
        """Return how many leaves to probe to reach ``recall`` on the calibration queries, relative to brute force."""
        (query_ids, queries), k = _unpack(self.trials), self.k

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = _best([(query_ids[:0], query_ids[:0], np.empty(0))], k)
            for batch in batches:
                current_pairs = tuple(column.to_numpy() for column in top_k.columns)
                top_k = _best(
                    [
                        current_pairs,
                        *_find_candidate_pairs(query_ids, queries, *_unpack(batch), k),
                    ],
                    k,
                )
            yield from top_k.to_batches()

        exact_df = _select_top_k(
            self.rows.drop("leaves").mapInArrow(brute_force_search, PAIR_SCHEMA), k
        )
        neighbor_leaves = (
            self.rows.join(F.broadcast(exact_df), "vec_id")
            .select("query_id", "leaves")
            .toArrow()
        )
        neighbor_query_ids = neighbor_leaves["query_id"].to_numpy()
        leaves = to_matrix(neighbor_leaves["leaves"])
        forest = Forest(*self.planes.value)
        probe_counts = [len(forest.offsets)]
        for query_id, query in zip(query_ids, queries, strict=True):
            probe_counts += forest.turns_to_reach(
                query, leaves[neighbor_query_ids == query_id]
            )
        return max(
            int(np.quantile(probe_counts, recall, method="higher")),
            2 * len(forest.offsets),
        )

    def search(self, queries: DataFrame, n_leaves: int) -> DataFrame:
        """Return each query's top ``k`` from ``n_leaves`` leaves, excluding itself and breaking ties by smallest id."""
        planes, k = self.planes, self.k

        @F.arrow_udf("array<long>")
        def select_probe_leaves(points: pa.Array) -> pa.Array:
            forest = Forest(*planes.value)
            leaf_ids = [
                list(islice(forest.search(point), n_leaves))
                for point in to_matrix(points).astype(np.float64)
            ]
            return pa.array(leaf_ids, pa.list_(pa.int64()))

        queries = repartition_if_small(
            _filter_valid_vectors(queries).filter(
                F.size("embedding") == planes.value[0].shape[2]
            )
        )
        probes_df = materialize(
            queries.withColumn("leaves", select_probe_leaves("embedding"))
        ).withColumn("asks", F.lit(True))
        combined_df = probes_df.unionByName(self.rows.withColumn("asks", F.lit(False)))
        exploded_df = combined_df.select(
            "vec_id", "embedding", "asks", F.explode("leaves").alias("leaf")
        )

        leaf_sizes = exploded_df.groupBy("leaf").agg(
            F.count_if("asks"), F.count_if(~F.col("asks"))
        )
        leaf_sizes = leaf_sizes.toDF("leaf", "n_queries", "n_points").filter(
            "n_queries > 0 AND n_points > 0"
        )
        n_query_salts, n_point_salts = (
            F.ceil(F.col(name) / TILE_ROWS).cast("int")
            for name in ("n_queries", "n_points")
        )
        n_tiled = F.col("n_queries") * n_point_salts + F.col("n_points") * n_query_salts
        leaf_lookup = Lookup.measure(
            leaf_sizes.withColumn("n_tiled", n_tiled), ["leaf"], "n_tiled"
        )

        def explode_salts(n_salts: Column, is_salted_side: Column) -> Column:
            salt = F.array(hash_group(n_salts, "vec_id"))
            return F.explode(
                F.when(is_salted_side, salt).otherwise(
                    F.sequence(F.lit(0), n_salts - 1)
                )
            )

        pairs = (
            leaf_lookup.join(exploded_df)
            .filter("n_tiled IS NOT NULL")
            .withColumn("column", explode_salts(n_query_salts, F.col("asks")))
            .withColumn("row", explode_salts(n_point_salts, ~F.col("asks")))
            .select(
                "vec_id",
                "embedding",
                "asks",
                F.xxhash64("leaf", "row", "column").alias("tile"),
            )
            .withColumn(
                "group",
                hash_group(
                    required_group_count(leaf_lookup.total_weight, ROWS_PER_GROUP),
                    "tile",
                ),
            )
            .groupBy("group")
            .applyInArrow(lambda rows: _rerank(rows, k), PAIR_SCHEMA)
        )
        return _select_top_k(pairs, k)


def nearest_neighbors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``distance``.

    Queries distributed like the vectors achieve roughly the target ``recall``. Self-matches are excluded. Distances are
    exact, in double precision, and ties are broken by smallest id. The result is empty if either input is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and the recall above 0 and at most 1")
    index = ForestIndex.build(vectors, k)
    if index is None:
        return create_local_df(vectors.sparkSession, [], NEIGHBOR_SCHEMA)
    return index.search(queries, index.leaves_for(recall))
