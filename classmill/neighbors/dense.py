"""Nearest-neighbour search over mixed numeric and categorical features, with Voronoi cell pruning.

Each training row is assigned to the cell of its nearest pivot. A query can have a neighbour in another cell
only if the bisecting hyperplane between that cell's pivot and its own lies within its radius (Lu, Shen, Chen and
Ooi, VLDB 2012). Spark partitions the rows by coarse cell, and each task subdivides its rows into fine cells.

Cells are built from the numeric features only. This is safe because categorical features can only increase a distance.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.arrays import to_matrix, split_into_lists
from classmill.neighbors.ranking import CellFinder, Ranking, even_slices

# The squared distance between two different one-hot vectors is 2. An unseen category (all zeros) would be only 1
# from each of them, but it mismatches every training row equally, so using 2 does not change the ranking.
CATEGORY_MISMATCH_COST = 2.0

# Error tolerance for distances computed by matrix multiplication, relative to the squared norms involved.
ROUNDING_TOLERANCE = 1e-10

MAX_PIVOTS = 65_536
SAMPLE_ROWS_PER_PIVOT = 32
REFINEMENT_ITERATIONS = 2
MIN_FINE_CELL_ROWS = 256


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.square(points).sum(axis=1)


class Voronoi:
    """A Voronoi partition defined by a set of pivots."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots
        self._origin = np.sort(pivots, axis=0)[len(pivots) // 2]
        self._centred = pivots - self._origin
        self._norms = _squared_norms(self._centred)

    @classmethod
    def fit(cls, points: np.ndarray, n_cells: int) -> "Voronoi":
        """Pick random points as pivots and refine them with a few k-means iterations on a sample."""
        sample = points[
            np.random.default_rng(0).permutation(len(points))[
                : n_cells * SAMPLE_ROWS_PER_PIVOT
            ]
        ]
        voronoi = cls(sample[:n_cells])
        for _ in range(REFINEMENT_ITERATIONS if 1 < n_cells < len(sample) / 4 else 0):
            cell_ids = voronoi.homes(sample)
            sums = np.zeros_like(voronoi.pivots)
            counts = np.bincount(cell_ids, minlength=len(voronoi.pivots))
            np.add.at(sums, cell_ids, sample / counts[cell_ids, None])
            voronoi = cls(sums[counts > 0])
        return voronoi

    def _remoteness(self, centred: np.ndarray) -> np.ndarray:
        """Return the squared distances to all pivots, minus each point's own squared norm."""
        partial_distances = centred @ (-2 * self._centred.T)
        partial_distances += self._norms
        return partial_distances

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        batches = even_slices(len(points), len(self.pivots) + points.shape[1])
        return np.concatenate(
            [
                self._remoteness(points[batch] - self._origin).argmin(axis=1)
                for batch in batches
            ]
        )

    def squared_gaps(self, points: np.ndarray) -> np.ndarray:
        """Return a lower bound on the squared distance from each point to any row in each cell."""
        centred = points - self._origin
        margins = self._remoteness(centred)
        cell_ids, inverse = np.unique(margins.argmin(axis=1), return_inverse=True)
        margins -= (margins.min(axis=1) + ROUNDING_TOLERANCE * _squared_norms(centred))[
            :, None
        ]
        margins -= ROUNDING_TOLERANCE * self._norms
        # The distance to the bisecting hyperplane is the margin divided by twice the distance between the pivots.
        pivot_norms = self._norms[cell_ids, None]
        pivot_sq_dists = (
            self._remoteness(self._centred[cell_ids])
            + pivot_norms
            + ROUNDING_TOLERANCE * (pivot_norms + self._norms)
        )
        margins *= (
            0.5 / np.sqrt(np.where(pivot_sq_dists > 0, pivot_sq_dists, np.inf))
        )[inverse]
        return np.square(np.fmax(margins, 0, out=margins), out=margins)


class DenseSearch:
    """Search the training points of one task. Only cells within ``reach`` times a query's radius are scanned."""

    def __init__(self, points: pa.StructArray, reach: float):
        numeric, categorical = points.flatten()
        numeric = to_matrix(numeric)
        self._reach = reach
        self._levels = pc.unique(categorical.flatten())
        n_cells = min(
            math.isqrt(len(numeric)), math.ceil(len(numeric) / MIN_FINE_CELL_ROWS)
        )
        self._cells = Voronoi.fit(numeric, n_cells)
        cell_ids = self._cells.homes(numeric)
        self._rows = np.argsort(cell_ids, kind="stable")
        self._starts = np.searchsorted(
            cell_ids[self._rows], np.arange(len(self._cells.pivots) + 1)
        )
        self._numbers, self._codes = (
            numeric[self._rows],
            self._encode(categorical)[self._rows],
        )

    def _encode(self, categorical: pa.ListArray) -> np.ndarray:
        codes = (
            pc.index_in(categorical.flatten(), self._levels).fill_null(-1).to_numpy()
        )
        return codes.reshape(len(categorical), len(codes) // len(categorical))

    def __call__(self, points: pa.StructArray, ranking: Ranking) -> None:
        numeric, categorical = points.flatten()
        numeric = to_matrix(numeric)
        codes = self._encode(categorical)
        cell_ids = self._cells.homes(numeric)
        for cell in np.unique(cell_ids):
            self._visit(cell, np.flatnonzero(cell_ids == cell), numeric, codes, ranking)
        # Queries in the same cell share most of their candidate cells, so batch them together.
        query_order = np.argsort(cell_ids, kind="stable")
        for batch in even_slices(len(cell_ids), len(self._cells.pivots)):
            queries = query_order[batch]
            lower_bounds = self._cells.squared_gaps(numeric[queries])
            is_candidate = (
                lower_bounds <= self._reach**2 * ranking.limits[queries, None]
            )
            is_candidate[np.arange(len(queries)), cell_ids[queries]] = False
            for cell in np.flatnonzero(is_candidate.any(axis=0)):
                positions = np.flatnonzero(is_candidate[:, cell])
                still_in_range = (
                    lower_bounds[positions, cell]
                    <= self._reach**2 * ranking.limits[queries[positions]]
                )
                self._visit(
                    cell, queries[positions[still_in_range]], numeric, codes, ranking
                )

    def _visit(
        self,
        cell: int,
        query_indices: np.ndarray,
        numeric: np.ndarray,
        codes: np.ndarray,
        ranking: Ranking,
    ) -> None:
        """Prefilter a cell's rows with one matrix product, then compute exact distances for the remaining candidates."""
        start, stop = self._starts[cell : cell + 2]
        for batch in even_slices(
            len(query_indices) if stop > start else 0, stop - start
        ):
            queries = query_indices[batch]
            approx, error = self._rough_distances(
                cell, numeric[queries], codes[queries]
            )
            thresholds = ranking.limits[queries]
            if stop - start > ranking.k and not ranking.has_rows(queries).any():
                thresholds = np.minimum(
                    thresholds,
                    np.partition(approx, ranking.k - 1, axis=1)[:, ranking.k - 1]
                    + error,
                )
            query_pos, row_pos = np.divmod(
                np.flatnonzero(~(approx > (thresholds + error)[:, None])), stop - start
            )
            for pair_batch in even_slices(
                len(row_pos), numeric.shape[1] + codes.shape[1]
            ):
                query_idx = queries[query_pos[pair_batch]]
                row_idx = start + row_pos[pair_batch]
                sq_dists = _squared_norms(numeric[query_idx] - self._numbers[row_idx])
                sq_dists += CATEGORY_MISMATCH_COST * (
                    codes[query_idx] != self._codes[row_idx]
                ).sum(axis=1)
                ranking.offer(query_idx, self._rows[row_idx], sq_dists)

    def _rough_distances(
        self, cell: int, numeric: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return approximate squared distances from the queries to a cell's rows, and an error bound per query."""
        cell_slice = slice(*self._starts[cell : cell + 2])
        pivot = self._cells.pivots[cell]
        query_points = numeric - pivot
        train_points = self._numbers[cell_slice] - pivot
        query_norms = _squared_norms(query_points)
        train_norms = _squared_norms(train_points)
        # Append two columns for the norms so that a single matrix product computes |a|^2 - 2ab + |b|^2.
        augmented_queries = np.column_stack(
            [query_points, query_norms, np.ones(len(query_points))]
        )
        approx = (
            augmented_queries
            @ np.column_stack(
                [-2 * train_points, np.ones(len(train_points)), train_norms]
            ).T
        )
        if codes.shape[1]:
            mismatches = np.zeros(approx.shape, np.uint16)
            for query_codes, train_codes in zip(
                codes.T, self._codes[cell_slice].T.copy(), strict=True
            ):
                mismatches += query_codes[:, None] != train_codes
            approx += CATEGORY_MISMATCH_COST * mismatches
        return approx, ROUNDING_TOLERANCE * (
            query_norms + train_norms.max() + codes.shape[1]
        )


def _iter_group_indices(groups: pa.Array) -> Iterator[tuple[object, np.ndarray]]:
    """Iterate over (group, row indices) pairs."""
    encoded = groups.dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_indices = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))
    )
    return zip(encoded.dictionary.to_pylist(), row_indices, strict=False)


class DenseRouting:
    """Route rows and queries to coarse cells of about ``cell_rows`` training rows. A small group uses a single cell."""

    one_first_cell = True
    tasks_per_shard = 1

    def __init__(self, train: DataFrame, n_rows: int, cell_rows: int, reach: float):
        self._reach = reach
        # Rounding up at most doubles the cell count of groups with multiple cells.
        cell_rows = max(cell_rows, math.ceil(2 * n_rows / MAX_PIVOTS))
        pivots = _select_group_pivots(train, cell_rows) if n_rows > cell_rows else {}
        self.one_cell_per_group = not pivots
        self._pivots = train.sparkSession.sparkContext.broadcast(pivots)

    def place(self, train: DataFrame) -> DataFrame:
        return train.withColumn("cell", self._home())

    def with_first_cells(self, queries: DataFrame) -> DataFrame:
        return queries.withColumn("cells", F.array(self._home()))

    def _home(self) -> Column:
        if self.one_cell_per_group:
            return F.lit(0)
        pivots_bc = self._pivots

        @F.arrow_udf("int")
        def assign_cell(groups: pa.Array, numeric: pa.Array) -> pa.Array:
            points = to_matrix(numeric)
            cell_ids = np.zeros(len(groups), np.int32)
            for group, rows in _iter_group_indices(groups):
                if group in pivots_bc.value:
                    cell_ids[rows] = Voronoi(pivots_bc.value[group]).homes(points[rows])
            return pa.array(cell_ids)

        return assign_cell("group", "point.numbers")

    def cell_finder(self) -> CellFinder:
        pivots_bc, reach = self._pivots, self._reach

        def find_cells(
            group: object, points: pa.StructArray, squared_radii: np.ndarray
        ) -> pa.ChunkedArray:
            if group not in pivots_bc.value:
                return pa.chunked_array(
                    [
                        split_into_lists(
                            np.empty(0, np.int32), np.zeros(len(points), int)
                        )
                    ]
                )
            voronoi = Voronoi(pivots_bc.value[group])
            numeric = to_matrix(points.field("numbers"))
            chunks = []
            for batch in even_slices(len(numeric), len(voronoi.pivots)):
                in_range = (
                    voronoi.squared_gaps(numeric[batch])
                    <= reach**2 * squared_radii[batch, None]
                )
                chunks.append(
                    split_into_lists(
                        np.nonzero(in_range)[1].astype(np.int32), in_range.sum(axis=1)
                    )
                )
            return pa.chunked_array(chunks)

        return find_cells

    def with_further_cells(self, queries: DataFrame) -> DataFrame:
        find_cells = self.cell_finder()

        @F.arrow_udf("array<int>")
        def find_cells_in_range(
            groups: pa.Array, points: pa.Array, squared_radii: pa.Array
        ) -> pa.Array:
            chunks, row_indices = [], []
            for group, rows in _iter_group_indices(groups):
                chunks += find_cells(
                    group, points.take(rows), squared_radii.to_numpy()[rows]
                ).chunks
                row_indices.append(rows)
            return pa.concat_arrays(chunks).take(
                np.argsort(np.concatenate(row_indices))
            )

        cells_in_range = find_cells_in_range(
            "group", F.struct("point.numbers"), "radius"
        )
        return queries.withColumn("cells", F.array_except(cells_in_range, "cells"))


def _select_group_pivots(train: DataFrame, cell_rows: int) -> dict[object, np.ndarray]:
    """Select pivots for groups that need multiple cells, using a sample of at most about ``MAX_PIVOTS`` rows."""
    large_groups = (
        train.groupBy("group").count().filter(f"count > {cell_rows}").toArrow()
    )
    n_cells = {
        row["group"]: math.ceil(row["count"] / cell_rows)
        for row in large_groups.to_pylist()
    }
    if not n_cells:
        return {}
    samples_per_cell = max(
        1, min(SAMPLE_ROWS_PER_PIVOT, MAX_PIVOTS // sum(n_cells.values()))
    )
    sample = (
        train.filter(f"pmod(xxhash64(row_key), {cell_rows}) < {samples_per_cell}")
        .join(
            F.broadcast(train.sparkSession.createDataFrame(large_groups)),
            "group",
            "left_semi",
        )
        .select("group", "point.numbers", F.xxhash64("row_key").alias("draw"))
        .toArrow()
        .sort_by("draw")
    )
    points = to_matrix(sample["numbers"])
    with np.errstate(all="ignore"):
        groups = _iter_group_indices(sample["group"].combine_chunks())
        return {
            group: Voronoi.fit(points[rows], n_cells[group]).pivots
            for group, rows in groups
        }
