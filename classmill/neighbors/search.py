"""Find the k nearest training rows for each query by Euclidean distance, breaking ties by the smaller key.

Training rows have the columns ``row_key`` (a struct), ``label`` and ``point``; queries have a ``point`` with
the same schema. If both have a ``group`` column, without nulls, the search runs within each group.

If the measured training set is small, it is broadcast and the queries are not shuffled. Otherwise both sides
are partitioned into cells and each query is searched in two passes: first its most promising cells, to get a
radius, then the remaining cells within that radius. Skewed cells are salted on both sides to bound task size.
The training rows are counted and stored by cell once, and a search reads only the cells that its queries probe.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from classmill.functions.sql import quoted, struct_of
from classmill.neighbors.bands import SparseRouting
from classmill.neighbors.dense import DenseRouting, DenseSearch
from classmill.neighbors.ranking import (
    Block,
    CellFinder,
    SearchFactory,
    kth_squared_distance,
)
from classmill.neighbors.sparse import SparseSearch
from classmill.operators.partitioning import (
    Lookup,
    get_shuffle_partitions,
    repartition_if_small,
)
from classmill.operators.profile import top_n_per_group
from classmill.sinks.outputs import write_table
from classmill.storage import materialize, work_folder

# Target number of cells (if the limits allow it) and maximum number of partition folders for the training rows.
TYPICAL_CELLS = 32
MAX_FOLDERS = 1 << 14

# Use fewer bands, because a sparse query often probes every band and both sides are shuffled once per probe.
TYPICAL_BANDS = 8

_CELL_KEYS = ["group", "cell"]
_TASK_KEYS = [*_CELL_KEYS, "shard", "lane"]


@dataclass(frozen=True)
class Limits:
    """Size limits: the broadcast threshold, the maximum size of either side per task, and the minimum cell size.

    Indexing a narrow row takes several times the row's own size, so the row count is capped as well.
    """

    broadcast_bytes: int = 64 << 20
    task_bytes: int = 64 << 20
    min_cell_rows: int = 20_000
    task_rows: int = 1 << 17


def _neighbors_field(train: DataFrame) -> StructField:
    neighbor_type = StructType([StructField("squared", DoubleType())])
    for name in ("row_key", "label"):
        neighbor_type.add(name, train.schema[name].dataType)
    return StructField("neighbors", ArrayType(neighbor_type))


class BroadcastIndex:
    """An index that broadcasts a small training set so that every task can search it locally."""

    def __init__(self, train: DataFrame, k: int, search_factory: SearchFactory):
        self._train = train.sparkSession.sparkContext.broadcast(train.toArrow())
        self._field = _neighbors_field(train)
        self._k = k
        self._make_search = search_factory

    def search(self, queries: DataFrame) -> DataFrame:
        """Replace ``point`` with ``neighbors`` (``squared`` distance, ``row_key`` and ``label``), nearest first."""
        train_bc = self._train
        k = self._k
        search_factory = self._make_search

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = Block(train_bc.value, k, search_factory)
            for batch in batches:
                neighbors = block.neighbors(batch["point"], np.full(len(batch), np.inf))
                yield batch.drop_columns("point").append_column("neighbors", neighbors)

        passthrough_fields = [
            field for field in queries.schema if field.name != "point"
        ]
        return repartition_if_small(queries).mapInArrow(
            search_partition, StructType([*passthrough_fields, self._field])
        )


class Routing(Protocol):
    """A strategy for routing one type of point to cells, so that each query's cells contain its neighbours."""

    # Whether every query has exactly one first-pass cell, and whether each group has only one cell.
    one_first_cell: bool
    one_cell_per_group: bool
    # Tasks per shard's worth of rows and probes. More tasks make it less likely that two slow searches share one.
    tasks_per_shard: int

    def place(self, train: DataFrame) -> DataFrame:
        """Add each training row's ``cell``."""

    def with_first_cells(self, queries: DataFrame) -> DataFrame:
        """Add the ``cells`` most likely to contain each query's nearest rows."""

    def with_further_cells(self, queries: DataFrame) -> DataFrame:
        """Replace ``cells`` with the remaining cells needed to cover all rows within the query's squared ``radius``."""

    def cell_finder(self) -> CellFinder:
        """Return a function that finds all cells within a radius inside a task. Needed only with ``one_first_cell``."""


class PartitionedIndex:
    """An index for a training set of any size, partitioned by cell.

    ``sizes`` gives the approximate maximum number of a cell's training rows (a shard) and queries (a lane) per task.
    """

    def __init__(
        self,
        train: DataFrame,
        k: int,
        routing: Routing,
        search_factory: SearchFactory,
        n_rows: int,
        sizes: tuple[int, int],
    ):
        self._k = k
        self._routing = routing
        self._make_search = search_factory
        self._shard_rows, self._lane_rows = shard_rows, _ = sizes
        routed_train = routing.place(train)
        self._n_folders = (
            1
            if routing.one_cell_per_group
            else min(MAX_FOLDERS, 2 * n_rows // self._lane_rows + 1)
        )
        self._folder = (
            f"int(pmod(bigint(hash(group)) + cell, {self._n_folders})) AS folder"
        )
        if n_rows > shard_rows:
            routed_train = _drop_excess_duplicates(routed_train, k)
        routed_train = routed_train.selectExpr("*", self._folder)
        if self._n_folders > 1:
            rebalanced = routed_train.hint("rebalance", "folder")
            routed_train = write_table(
                rebalanced,
                work_folder(train.sparkSession, "neighbor-cells"),
                ["folder"],
            )
        cell_counts = routed_train.groupBy(*_CELL_KEYS).agg(
            F.expr("count(*) AS n_rows")
        )
        self._cells = materialize(
            cell_counts.selectExpr("*", f"int(ceil(n_rows / {shard_rows})) AS shards")
        )
        has_sharded_cells = (
            n_rows > shard_rows and self._cells.where("shards > 1").count()
        )
        self._one_first_visit = routing.one_first_cell and not has_sharded_cells
        self._placed = routed_train
        self._field = _neighbors_field(routed_train)

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the same result as :meth:`BroadcastIndex.search`."""
        payload = struct_of(name for name in queries.columns if name != "point")
        queries = repartition_if_small(_ensure_group_column(queries)).selectExpr(
            "monotonically_increasing_id() AS query_no",
            f"{payload} AS kept",
            "group",
            "point",
            "double('inf') AS radius",
        )
        queries = materialize(self._routing.with_first_cells(queries))
        if not self._routing.one_cell_per_group:
            results = self._widened(materialize(self._after_first_cells(queries)))
        elif self._one_first_visit:
            results = self._visit(queries, ["kept"])
        else:
            results = self._merged(self._visit(queries, ["kept"]), ["kept"])
        return results.select("kept.*", "neighbors")

    def _after_first_cells(self, queries: DataFrame) -> DataFrame:
        """Run the first pass: find each query's initial ``neighbors``, squared ``radius`` and remaining ``cells``."""
        passthrough_cols = ["kept", "group", "point", "cells"]
        radius = F.expr(
            f"coalesce(get(neighbors, {self._k - 1}).squared, double('inf'))"
        )
        if not self._one_first_visit:
            results = self._merged(
                self._visit(queries, passthrough_cols), passthrough_cols
            )
            return self._routing.with_further_cells(
                results.withColumn("radius", radius)
            )
        # No shuffle follows this pass, so a separate UDF after it would keep a second Python worker on every core.
        results = self._visit(queries, passthrough_cols, self._routing.cell_finder())
        return results.withColumns(
            {"radius": radius, "cells": F.array_except("reached", "cells")}
        ).drop("reached")

    def _widened(self, first_pass: DataFrame) -> DataFrame:
        """Run the second pass: probe the remaining cells within each query's current k-th neighbour distance."""
        completed = first_pass.where("size(cells) = 0")
        pending = first_pass.where("size(cells) > 0")
        second_pass = self._visit(pending, []).where("size(neighbors) > 0")
        combined = pending.select("query_no", "kept", "neighbors").unionByName(
            second_pass, allowMissingColumns=True
        )
        return completed.select("query_no", "kept", "neighbors").union(
            self._merged(combined, ["kept"])
        )

    def _merged(
        self, partial_results: DataFrame, passthrough_cols: list[str]
    ) -> DataFrame:
        """Merge partial results into one top-k row per query, deduplicating neighbours found in multiple cells."""
        merge_expr = "sort_array(flatten(collect_list(neighbors))) AS neighbors"
        dedup_expr = "filter(neighbors, (neighbor, place) -> NOT neighbor.row_key <=> get(neighbors, place - 1).row_key)"
        return (
            partial_results.groupBy("query_no")
            .agg(
                *[
                    F.expr(f"any_value({name}, true) AS {name}")
                    for name in passthrough_cols
                ],
                F.expr(merge_expr),
            )
            .withColumn("neighbors", F.expr(f"slice({dedup_expr}, 1, {self._k})"))
        )

    def _visit(
        self,
        queries: DataFrame,
        passthrough_cols: list[str],
        find_cells: CellFinder | None = None,
    ) -> DataFrame:
        """Search each of a query's ``cells`` within its squared ``radius``.

        If ``find_cells`` is given, also add ``reached``: the cells within the distance of the k-th neighbour found.
        """
        query_cols = ["query_no", *passthrough_cols]
        probes = queries.selectExpr(
            *dict.fromkeys([*query_cols, "group", "point", "radius"]),
            "explode(cells) AS cell",
        )
        schema = StructType(
            [*(probes.schema[name] for name in query_cols), self._field]
        )
        if find_cells:
            schema.add("reached", ArrayType(IntegerType()))
        arrow_schema = to_arrow_schema(schema)
        k = self._k
        search_factory = self._make_search

        def search_cell(train: pa.Table, cell_queries: pa.Table) -> pa.Table:
            if not len(cell_queries):
                return arrow_schema.empty_table()
            block = Block(train, k, search_factory)
            points = cell_queries["point"].combine_chunks()
            neighbors = block.neighbors(points, cell_queries["radius"].to_numpy())
            results = cell_queries.select(query_cols).append_column(
                "neighbors", neighbors
            )
            if not find_cells:
                return results
            cells_in_range = find_cells(
                cell_queries["group"][0].as_py(),
                points,
                kth_squared_distance(neighbors, k),
            )
            return results.append_column("reached", cells_in_range)

        grouped_train, probes = self._balanced(probes)
        return grouped_train.cogroup(probes).applyInArrow(search_cell, schema)

    def _balanced(self, probes: DataFrame) -> tuple[GroupedData, GroupedData]:
        """Group the training rows and queries of the probed cells. Skewed cells pair every lane with every shard."""
        probe_counts = probes.groupBy(*_CELL_KEYS).agg(F.expr("count(*) AS n_visits"))
        cell_stats = probe_counts.join(
            self._cells.toDF(*self._cells.columns), _CELL_KEYS, "left"
        ).selectExpr(
            *_CELL_KEYS,
            f"int(ceil(n_visits / {self._lane_rows})) AS lanes",
            "shards",
            "n_visits + coalesce(n_rows, 0) AS weight",
        )
        lookup = Lookup.measure(cell_stats, _CELL_KEYS, "weight")
        train = self._placed
        if self._n_folders > 1:
            folders = [
                row.folder
                for row in lookup.table.selectExpr(self._folder).distinct().collect()
            ]
            train = train.where(f"folder IN ({', '.join(map(str, [-1, *folders]))})")
        n_tasks = max(
            get_shuffle_partitions(probes),
            self._routing.tasks_per_shard * lookup.total_weight // self._shard_rows,
        )

        def salt_and_group(
            df: DataFrame, salt_col: str, hash_col: str, replica_col: str
        ) -> GroupedData:
            salted = (
                lookup.join(df)
                .where("lanes IS NOT NULL")
                .selectExpr(
                    # Both sides often derive from the same table, so re-alias the columns to avoid ambiguity in the cogroup.
                    *[f"{name} AS {name}" for name in df.columns],
                    f"int(pmod(xxhash64({hash_col}, 1), coalesce({salt_col}s, 1))) AS {salt_col}",
                    f"explode(sequence(0, coalesce({replica_col}s, 1) - 1)) AS {replica_col}",
                )
            )
            return salted.repartition(n_tasks, *_TASK_KEYS).groupBy(*_TASK_KEYS)

        return salt_and_group(
            train.drop("folder"), "shard", "row_key", "lane"
        ), salt_and_group(probes, "lane", "query_no", "shard")


NeighborIndex = BroadcastIndex | PartitionedIndex


def _ensure_group_column(df: DataFrame) -> DataFrame:
    return df if "group" in df.columns else df.withColumn("group", F.lit(0))


def _drop_excess_duplicates(routed_train: DataFrame, k: int) -> DataFrame:
    """Keep the k smallest keys among duplicate points. No others can be neighbours, so the result stays exact."""
    hashed = routed_train.withColumn("digest", F.xxhash64("point"))
    return top_n_per_group(
        hashed, ["digest", *_CELL_KEYS, "point"], ["row_key"], k
    ).drop("digest", "place")


def _estimated_bytes_expr(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of a value in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            _estimated_bytes_expr(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StringType
    ):
        return f"4 * size({expr}) + octet_length(concat_ws('', {expr}))"
    if isinstance(data_type, ArrayType):
        return f"size({expr}) * {_estimated_bytes_expr(expr, data_type.elementType)}"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"4L + coalesce(octet_length({expr}), 0)"
    return "4L" if isinstance(data_type, IntegerType) else "8L"


def validate_training_size(n_train: int, k: int) -> None:
    if n_train < k:
        raise ValueError(
            f"{k} neighbours need at least {k} training rows, but there are {n_train}"
        )


def build_index(
    train: DataFrame, k: int, reach: float = 1.0, limits: Limits = Limits()
) -> NeighborIndex:
    """Build a reusable nearest-neighbour index over the training rows.

    Fewer than k rows is an error, but a group with fewer than k returns shorter lists. A ``reach`` below 1 makes
    the search approximate: only that fraction of a query's radius is searched beyond its first cells or indices.
    This is much cheaper in high dimensions, misses few neighbours, and never returns one more than 1 / ``reach``
    times as far as the true neighbour. Approximate results depend on the cells, so these are determined only by
    the rows and the cell sizes, and the training set is broadcast only if it would form a single cell anyway.
    """
    is_sparse = "indices" in train.schema["point"].dataType.names
    is_grouped = "group" in train.columns
    if is_sparse and is_grouped:
        raise ValueError("Sparse points cannot be searched by group")
    row_bytes_expr = " + ".join(
        _estimated_bytes_expr(field.name, field.dataType) for field in train.schema
    )
    n_rows, n_bytes = train.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes_expr}), 1)"
    ).first()
    max_rows_by_bytes = limits.task_bytes * n_rows // n_bytes
    # Memory use for sparse rows scales with their number of entries, so the byte limit is sufficient.
    shard_rows = max(
        2, max_rows_by_bytes if is_sparse else min(max_rows_by_bytes, limits.task_rows)
    )
    target_cell_rows = n_rows // (TYPICAL_BANDS if is_sparse else TYPICAL_CELLS)
    cell_rows = min(shard_rows // 2, max(limits.min_cell_rows, target_cell_rows))
    search_factory = partial(SparseSearch if is_sparse else DenseSearch, reach=reach)
    if not is_grouped:
        validate_training_size(n_rows, k)
        can_broadcast = n_bytes <= limits.broadcast_bytes and n_rows <= limits.task_rows
        if can_broadcast and (reach == 1 or n_rows <= cell_rows):
            return BroadcastIndex(train, k, search_factory)
    train = _ensure_group_column(train)
    routing = (
        SparseRouting(n_rows, cell_rows, reach)
        if is_sparse
        else DenseRouting(train, n_rows, cell_rows, reach)
    )
    return PartitionedIndex(
        train, k, routing, search_factory, n_rows, (shard_rows, cell_rows)
    )


def neighbor_pairs(
    train: DataFrame,
    queries: DataFrame,
    k: int,
    reach: float = 1.0,
    limits: Limits = Limits(),
) -> DataFrame:
    """Return ``query_key``, ``neighbor_rank`` (1-based), ``neighbor_key`` and ``distance`` per query and neighbour."""
    results = build_index(train, k, reach, limits).search(
        queries.select("row_key", "point")
    )
    return results.selectExpr(
        "row_key", "posexplode(neighbors) AS (place, neighbor)"
    ).selectExpr(
        "row_key AS query_key",
        "place + 1 AS neighbor_rank",
        "neighbor.row_key AS neighbor_key",
        "sqrt(neighbor.squared) AS distance",
    )
