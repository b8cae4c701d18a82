"""Track the k nearest training rows for each query within a task, and return them as Arrow arrays."""

import copy
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from classmill.arrays import to_list_array, split_into_lists

NO_NEIGHBOR = np.iinfo(np.int64).max

# Maximum number of queries and of array elements that a task processes at once.
QUERIES_PER_BATCH = 1 << 14
WORKING_SIZE = 1 << 19


def distinct(numbers: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative integers. Much faster than ``np.unique`` on millions of values."""
    sorted_numbers = np.sort(numbers)
    return sorted_numbers[np.diff(sorted_numbers, prepend=-1) > 0]


class Ranking:
    """The running top k for each query: ``squared`` distances and row indices (``rows``), nearest first.

    Training rows are indexed in key order, and ties go to the smaller index. Every slot is initialised
    to the query's squared radius, which excludes all rows outside it.
    """

    def __init__(self, squared_radii: np.ndarray, k: int):
        self.k = k
        self.squared = np.repeat(squared_radii[:, None], k, axis=1)
        self.rows = np.full(self.squared.shape, NO_NEIGHBOR)

    @property
    def limits(self) -> np.ndarray:
        """Each query's pruning threshold: the squared distance beyond which a row cannot enter its top k."""
        return self.squared[:, -1]

    def has_rows(self, queries: np.ndarray) -> np.ndarray:
        return self.rows[queries, 0] != NO_NEIGHBOR

    def admits(
        self, queries: np.ndarray, rows: np.ndarray, sq_dists: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (query, row) pairs that outrank their query's current k-th entry."""
        thresholds = self.limits[queries]
        return (sq_dists < thresholds) | (
            (sq_dists == thresholds) & (rows < self.rows[queries, -1])
        )

    def may_admit(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        approx: np.ndarray,
        error: np.ndarray,
    ) -> np.ndarray:
        """Flag pairs that could make the top k if all were inserted, given squared distances accurate to ``error``."""
        trial = copy.deepcopy(self)
        trial.offer(queries, rows, approx + error)
        return ~(approx - error > trial.limits[queries])

    def offer(
        self, queries: np.ndarray, rows: np.ndarray, sq_dists: np.ndarray
    ) -> None:
        """Merge distinct (query, row) pairs into the top k. Pairs that are already ranked are ignored."""
        for batch in even_slices(len(queries), self.k):
            self._take(queries[batch], rows[batch], sq_dists[batch])

    def _take(
        self, queries: np.ndarray, rows: np.ndarray, sq_dists: np.ndarray
    ) -> None:
        new_pairs = np.flatnonzero(self.admits(queries, rows, sq_dists))
        new_pairs = new_pairs[
            (self.rows[queries[new_pairs]] != rows[new_pairs, None]).all(axis=1)
        ]
        if not len(new_pairs):
            return
        affected_queries = distinct(queries[new_pairs])
        queries = np.concatenate(
            [np.repeat(affected_queries, self.k), queries[new_pairs]]
        )
        rows = np.concatenate([self.rows[affected_queries].ravel(), rows[new_pairs]])
        sq_dists = np.concatenate(
            [self.squared[affected_queries].ravel(), sq_dists[new_pairs]]
        )
        order = np.lexsort((rows, sq_dists, queries))
        top_k = order[
            np.searchsorted(queries[order], affected_queries)[:, None]
            + np.arange(self.k)
        ]
        self.rows[affected_queries], self.squared[affected_queries] = (
            rows[top_k],
            sq_dists[top_k],
        )


# A Search adds its training rows to the ranking for the given query points. It is built from the training points.
Search = Callable[[pa.StructArray, Ranking], None]
SearchFactory = Callable[[pa.StructArray], Search]

# A CellFinder takes points from one group and returns the cells within each point's squared radius.
CellFinder = Callable[[object, pa.StructArray, np.ndarray], pa.ChunkedArray]


class Block:
    """The training rows held by one task. Only the first k duplicates of a point are kept, as no others can rank."""

    def __init__(self, train: pa.Table, k: int, search_factory: SearchFactory):
        keys = train.select(["row_key"]).flatten()
        order = pc.sort_indices(
            keys, [(name, "ascending") for name in keys.column_names]
        ).to_numpy()
        columns = [
            _combine_chunks(train[name]) for name in ("row_key", "label", "point")
        ]
        retained_indices = order[
            _occurrence_indices(_factorize_rows(*columns[-1].flatten())[order]) < k
        ]
        # Python workers are reused, and Arrow would otherwise hold the hash table memory for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        self._keys, self._labels, points = (
            column.take(retained_indices) for column in columns
        )
        self._k = k
        with np.errstate(all="ignore"):
            self._search = search_factory(points) if len(points) else None

    def neighbors(
        self, points: pa.StructArray, squared_radii: np.ndarray
    ) -> pa.ListArray:
        """Return up to k rows within each point's radius as ``squared``, ``row_key`` and ``label``, nearest first.

        Duplicate queries are searched only once.
        """
        query_codes = _factorize_rows(
            *points.flatten(), to_list_array(squared_radii[:, None])
        )
        _, unique_indices, inverse = np.unique(
            query_codes, return_index=True, return_inverse=True
        )
        batches = np.array_split(
            unique_indices, 1 + len(unique_indices) // QUERIES_PER_BATCH
        )
        results = pa.concat_arrays(
            [
                self._neighbors(points.take(batch), squared_radii[batch])
                for batch in batches
            ]
        )
        return results.take(inverse)

    def _neighbors(
        self, points: pa.StructArray, squared_radii: np.ndarray
    ) -> pa.ListArray:
        ranking = Ranking(squared_radii, self._k)
        if self._search and len(points):
            # Very large feature values may overflow. All pruning checks are written so that infinity and NaN never prune.
            with np.errstate(all="ignore"):
                self._search(points, ranking)
        found = ranking.rows != NO_NEIGHBOR
        rows = ranking.rows[found]
        fields = [
            ranking.squared[found],
            self._keys.take(rows),
            self._labels.take(rows),
        ]
        return split_into_lists(
            pa.StructArray.from_arrays(fields, ["squared", "row_key", "label"]),
            found.sum(axis=1),
        )


def kth_squared_distance(neighbors: pa.ListArray, k: int) -> np.ndarray:
    """Return the squared distance of each list's k-th (last) neighbour, or infinity if it has fewer than k."""
    lengths = neighbors.value_lengths().to_numpy()
    is_full = lengths == k
    sq_dists = np.full(len(lengths), np.inf)
    sq_dists[is_full] = (
        neighbors.flatten().field("squared").to_numpy()[np.cumsum(lengths)[is_full] - 1]
    )
    return sq_dists


def _combine_chunks(column: pa.ChunkedArray) -> pa.Array:
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def _factorize_rows(*columns: pa.ListArray) -> np.ndarray:
    """Return an integer code per row. Two rows share a code if and only if all their lists are equal."""
    row_codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        # Arrow cannot hash lists, so hash their underlying bytes instead.
        values = column.flatten()
        codes = (
            values.to_numpy()
            if pa.types.is_floating(values.type) and not values.null_count
            else _codes(values)
        )
        offsets = codes.itemsize * np.cumsum(
            np.append(0, column.value_lengths()), dtype=np.int64
        )
        as_bytes = pa.Array.from_buffers(
            pa.large_binary(),
            len(column),
            [None, pa.py_buffer(offsets), pa.py_buffer(codes)],
        )
        row_codes[:] = _codes(pa.array(row_codes * len(column) + _codes(as_bytes)))
    return row_codes


def _codes(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of earlier occurrences of the same code."""
    order = np.argsort(codes, kind="stable")
    occurrences = np.empty(len(order), np.int64)
    occurrences[order] = np.arange(len(order)) - np.searchsorted(
        codes[order], codes[order]
    )
    return occurrences


def slices_by_cost(costs: np.ndarray) -> Iterator[slice]:
    """Split a sequence into slices that each cost about ``WORKING_SIZE`` or contain a single item."""
    cum_costs, start = np.cumsum(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cum_costs,
                    cum_costs[start] - costs[start] + WORKING_SIZE,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def even_slices(count: int, item_cost: int) -> Iterator[slice]:
    """Split a sequence like :func:`slices_by_cost`, for items of equal cost."""
    step = max(1, WORKING_SIZE // max(item_cost, 1))
    return (slice(start, min(start + step, count)) for start in range(0, count, step))
