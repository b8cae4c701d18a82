"""Nearest-neighbour search for high-dimensional sparse vectors, using an inverted index with prefix filtering.

Each vector's entries are ordered by ascending index frequency. Entries before the first index that two
vectors share cannot overlap, so they contribute in full to the distance. A pair is therefore a candidate
at an index only if the sum of both squared prefix norms is within the query's squared radius. Frequent
indices come last, where little of that budget remains, so their long posting lists are mostly skipped
(based on Bayardo, Ma and Srikant, WWW 2007). Among rows that share no index with a query, those with the
smallest norms are the nearest.

A query without close neighbours keeps a large radius, so the filter prunes little. Such queries fall back to a
tiled brute-force scan, which costs far less per pair than traversing posting lists.

Throughout this module, ``norms`` are squared L2 norms (sums of squared values).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from classmill.neighbors.ranking import Ranking, distinct, even_slices, slices_by_cost

# Floating-point tolerance for distance bounds, relative to the squared norms involved.
ROUNDING_TOLERANCE = 1e-7

# Fraction of a query's squared norm, rarest indices first, that is searched to get an initial radius.
FIRST_SHARE = 0.15

# Processing one posting takes about as long as filtering this many pairs in a tile.
PAIRS_PER_POSTING = 500

# Tiles are sized to fit in the CPU cache.
TILE_ROWS = 2048
TILE_QUERIES = 192

# Within a tile, indices present in at least this fraction of the training rows use dense matrix multiplication.
COMMON_SHARE = 0.03
MAX_COLUMNS = 256

Frequencies = tuple[np.ndarray, np.ndarray]


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into flat arrays of range IDs and positions."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - (np.cumsum(lengths) - lengths))[range_ids],
    )


def look_up(
    keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray
) -> np.ndarray:
    """Return the value for each lookup key, or 0 if it is missing. ``keys`` must be sorted."""
    if not len(keys):
        return np.zeros(len(lookup_keys))
    positions = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return np.where(keys[positions] == lookup_keys, values[positions], 0)


class Vectors:
    """Sparse vectors stored as flat arrays of their non-zero entries."""

    def __init__(self, points: pa.StructArray):
        index_lists, value_lists = points.flatten()
        values = value_lists.flatten().to_numpy()
        is_nonzero = values != 0
        self.owners = np.repeat(np.arange(len(points)), index_lists.value_lengths())[
            is_nonzero
        ]
        self.indices = index_lists.flatten().to_numpy()[is_nonzero].astype(np.int64)
        self.values = values[is_nonzero]
        self.sizes = np.bincount(self.owners, minlength=len(points))
        self.norms = np.bincount(self.owners, self.values**2, len(points)).astype(float)
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._keys = self.owners << 31 | self.indices

    def shares_before(self, frequencies: Frequencies) -> np.ndarray:
        """Return, per entry, a lower bound on the fraction of its vector's squared norm at rarer indices."""
        order = np.lexsort(
            (self.indices, look_up(*frequencies, self.indices), self.owners)
        )
        fractions = np.nan_to_num(self.values[order] ** 2 / self.norms[self.owners])
        prefix_sums = np.cumsum(fractions) - fractions
        prefix_fractions = np.empty(len(order))
        prefix_fractions[order] = prefix_sums - prefix_sums[self._starts[self.owners]]
        return np.maximum(prefix_fractions - ROUNDING_TOLERANCE, 0)

    def masses(self, fractions: np.ndarray) -> np.ndarray:
        """Multiply each entry's fraction by its vector's squared norm."""
        return np.nan_to_num(fractions * self.norms[self.owners])

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each entry of ``rows``, its row's position in ``rows`` and its offset in the flat arrays."""
        return _expand_ranges(self._starts[rows], self.sizes[rows])

    def beside(
        self, rows: np.ndarray, other: "Vectors", other_rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Left-join paired rows on index, returning pair IDs, left values and right values (0 if absent)."""
        pair_ids, entries = self.entries(rows)
        keys = other_rows[pair_ids] << 31 | self.indices[entries]
        return pair_ids, self.values[entries], look_up(other._keys, other.values, keys)

    def squared_distances(
        self, rows: np.ndarray, other: "Vectors", other_rows: np.ndarray
    ) -> np.ndarray:
        pair_ids, left, right = self.beside(rows, other, other_rows)
        partial_distances = np.bincount(pair_ids, (left - right) ** 2, len(rows))
        pair_ids, right, left = other.beside(other_rows, self, rows)
        return 1.0 * partial_distances + np.bincount(
            pair_ids, np.where(left == 0, right**2, 0), len(rows)
        )


class _HybridVectors(NamedTuple):
    """Vectors with dense ``columns`` for frequent indices, flat arrays for the rest, and rounding error bounds."""

    columns: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    errors: np.ndarray


class TiledPairFilter:
    """Filter all pairs in float32, using matrix multiplication for frequent indices and postings for the rest."""

    def __init__(self, train: Vectors, frequencies: Frequencies):
        indices, counts = frequencies
        # The most frequent index has rank 1; indices unseen in training get rank 0.
        self._train = train
        self._ranks = (indices, 1 + np.argsort(np.argsort(-counts, kind="stable")))
        self._n_columns = min(
            MAX_COLUMNS, np.count_nonzero(counts >= COMMON_SHARE * len(train.sizes))
        )

    def _side(self, vectors: Vectors, rows: np.ndarray) -> _HybridVectors:
        """Build hybrid vectors whose last column is 1. Norms too large for float32 become NaN, disabling pruning."""
        row_ids, entries = vectors.entries(rows)
        ranks = look_up(*self._ranks, vectors.indices[entries]).astype(np.int64)
        values = vectors.values[entries].astype(np.float32)
        float32_info = np.finfo(np.float32)
        is_dense = (ranks > 0) & (ranks <= self._n_columns)
        columns = np.zeros((len(rows), self._n_columns + 1), np.float32)
        columns[row_ids[is_dense], ranks[is_dense] - 1], columns[:, -1] = (
            values[is_dense],
            1,
        )
        norms = np.where(
            vectors.norms[rows] < float32_info.max / 16, vectors.norms[rows], np.nan
        )
        errors = (
            2
            * (self._n_columns + vectors.sizes[rows] + 8)
            * (float32_info.eps * norms + float32_info.tiny)
        )
        return _HybridVectors(
            columns,
            row_ids[~is_dense],
            ranks[~is_dense],
            values[~is_dense],
            norms,
            errors,
        )

    def near_pairs(
        self, queries: Vectors, query_ids: np.ndarray, ranking: Ranking
    ) -> Iterator[np.ndarray]:
        """Yield all top-k candidate (query, row) pairs in batches. Offer each to ``ranking`` before taking the next."""
        query_vectors = self._side(queries, query_ids)
        n_rows = len(self._train.sizes)
        for start in range(0, n_rows if len(query_ids) else 0, TILE_ROWS):
            rows = np.arange(start, min(start + TILE_ROWS, n_rows))
            candidates, n_candidates = [], 0
            tile = self._side(self._train, rows)
            for batch, distances in self._rough_distances(query_vectors, tile):
                limits = (
                    ranking.limits[query_ids[batch]]
                    - query_vectors.norms[batch]
                    + query_vectors.errors[batch]
                )
                query, row = _filter_tile_candidates(
                    distances,
                    limits,
                    query_vectors.errors[batch],
                    tile.errors,
                    ranking.k,
                )
                candidates.append(np.stack([query_ids[batch][query], rows[row]]))
                n_candidates += len(row)
                if n_candidates > TILE_ROWS * TILE_QUERIES or batch.stop >= len(
                    query_ids
                ):
                    yield np.hstack(candidates)
                    candidates, n_candidates = [], 0

    def _rough_distances(
        self, query_vectors: _HybridVectors, tile: _HybridVectors
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield approximate squared distances per query batch, minus the query's squared norm and the row's error."""
        columns = np.ascontiguousarray(-2 * tile.columns.T)
        columns[-1] = tile.norms - tile.errors
        order = np.argsort(tile.ranks)
        posting_rows = tile.owners[order]
        posting_values = -2 * tile.values[order]
        counts = np.bincount(tile.ranks, minlength=len(self._ranks[0]) + 1)
        starts = (np.cumsum(counts) - counts)[query_vectors.ranks]
        lengths = counts[query_vectors.ranks]
        buffer = np.empty((TILE_QUERIES, len(tile.norms)), np.float32)
        for start in range(0, len(query_vectors.norms), TILE_QUERIES):
            batch = slice(start, start + TILE_QUERIES)
            distances = np.matmul(
                query_vectors.columns[batch],
                columns,
                out=buffer[: len(query_vectors.norms) - start],
            )
            low, high = np.searchsorted(query_vectors.owners, [batch.start, batch.stop])
            matched_entries = low + np.flatnonzero(lengths[low:high])
            for chunk in slices_by_cost(lengths[matched_entries]):
                entries = matched_entries[chunk]
                entry, posting = _expand_ranges(starts[entries], lengths[entries])
                offsets = (
                    (query_vectors.owners[entries] - start) * distances.shape[1]
                )[entry] + posting_rows[posting]
                np.add.at(
                    distances.ravel(),
                    offsets,
                    query_vectors.values[entries][entry] * posting_values[posting],
                )
            yield batch, distances


def _filter_tile_candidates(
    distances: np.ndarray,
    limits: np.ndarray,
    query_errors: np.ndarray,
    row_errors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's (query, row) positions, excluding those over the query's limit or provably outside the top k."""
    queries = np.flatnonzero(~(distances.min(axis=1) > limits))
    distances = distances[queries]
    is_candidate = ~(distances > limits[queries, None].astype(np.float32))
    to_prune = np.flatnonzero(
        np.bitwise_count(np.packbits(is_candidate, axis=1)).sum(axis=1) > 2 * k
    )
    if len(to_prune):
        top_k = np.argpartition(distances[to_prune], k - 1, axis=1)[:, :k]
        kth_bound = (distances[to_prune[:, None], top_k] + 2 * row_errors[top_k]).max(
            axis=1
        ) + 2 * query_errors[queries[to_prune]]
        is_candidate[to_prune] &= ~(
            distances[to_prune] > kth_bound[:, None].astype(np.float32)
        )
    query, row = np.divmod(np.flatnonzero(is_candidate), distances.shape[1])
    return queries[query], row


class SparseSearch:
    """Search one task's training points for neighbours within ``reach`` times each query's radius."""

    def __init__(self, points: pa.StructArray, reach: float = 1.0):
        self._train = train = Vectors(points)
        self._frequencies = np.unique(train.indices, return_counts=True)
        self._reach = reach
        self._by_length = np.argsort(train.norms, kind="stable")
        # Complex numbers sort by real part first, giving a composite sort key of (index, squared prefix norm).
        postings = train.indices + 1j * train.masses(
            train.shares_before(self._frequencies)
        )
        order = np.argsort(postings)
        self._postings = postings[order]
        self._posted_rows = train.owners[order]
        self._tiles = TiledPairFilter(train, self._frequencies)

    def __call__(self, points: pa.StructArray, ranking: Ranking) -> None:
        queries = Vectors(points)
        query_ids = np.arange(len(points))
        self._measure_all(queries, query_ids, self._by_length[: ranking.k], ranking)
        prefix_fractions = queries.shares_before(self._frequencies)
        prefix_norms = queries.masses(prefix_fractions)
        use_tiles = np.zeros(len(points), bool)
        # Probe rare indices first: their matches shrink the radius before the longer posting lists are read.
        for pass_mask in (
            prefix_fractions <= FIRST_SHARE,
            prefix_fractions > FIRST_SHARE,
        ):
            entries = np.flatnonzero(pass_mask & ~use_tiles[queries.owners])
            entry_query_ids = queries.owners[entries]
            starts, lengths = self._lists(
                queries.indices[entries],
                prefix_norms[entries],
                ranking.limits[entry_query_ids],
            )
            use_tiles |= PAIRS_PER_POSTING * np.bincount(
                entry_query_ids, lengths, len(points)
            ) > len(self._by_length)
            self._probe(
                queries,
                entry_query_ids,
                prefix_norms[entries],
                starts,
                np.where(use_tiles[entry_query_ids], 0, lengths),
                ranking,
            )
        self._sweep_by_length(queries, query_ids[~use_tiles], ranking)
        for query, row in self._tiles.near_pairs(
            queries, query_ids[use_tiles], ranking
        ):
            self._offer(queries, query, row, ranking)

    def _lists(
        self, indices: np.ndarray, before: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each prefix-filtered posting list, given squared prefix norms ``before``."""
        starts = np.searchsorted(self._postings, indices)
        budgets = np.nan_to_num(self._reach**2 * limits - before)
        stops = np.searchsorted(self._postings, indices + 1j * budgets, side="right")
        return starts, np.maximum(stops - starts, 0)

    def _probe(
        self,
        queries: Vectors,
        entry_query_ids: np.ndarray,
        before: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        ranking: Ranking,
    ) -> None:
        """Score the rows in the posting ranges from :meth:`_lists` against the corresponding queries."""
        for batch in slices_by_cost(lengths):
            entry, posting = _expand_ranges(starts[batch], lengths[batch])
            query = entry_query_ids[batch][entry]
            row = self._posted_rows[posting]
            query_norms = queries.norms[query]
            row_norms = self._train.norms[row]
            # Cauchy-Schwarz bound: the dot product of the two suffixes is largest when they are parallel.
            max_cross_term = (
                2
                * np.sqrt(query_norms - before[batch][entry])
                * np.sqrt(row_norms - self._postings.imag[posting])
            )
            is_candidate = ~(
                (1 - ROUNDING_TOLERANCE) * query_norms
                - max_cross_term
                + (1 - ROUNDING_TOLERANCE) * row_norms
                > ranking.limits[query]
            )
            pair_keys = distinct(
                query[is_candidate] * len(self._by_length) + row[is_candidate]
            )
            self._measure(queries, *np.divmod(pair_keys, len(self._by_length)), ranking)

    def _sweep_by_length(
        self, queries: Vectors, pending_ids: np.ndarray, ranking: Ranking
    ) -> None:
        """Scan by ascending norm while a row with no shared index could make the top k. Only needed for mixed signs."""
        start = ranking.k
        while len(pending_ids) and start < len(self._by_length):
            min_norm_row = self._by_length[start]
            disjoint_distances = (
                queries.norms[pending_ids] + self._train.norms[min_norm_row]
            )
            pending_ids = pending_ids[
                ranking.admits(pending_ids, min_norm_row, disjoint_distances)
            ]
            self._measure_all(
                queries, pending_ids, self._by_length[start : 2 * start], ranking
            )
            start *= 2

    def _measure_all(
        self,
        queries: Vectors,
        query_ids: np.ndarray,
        rows: np.ndarray,
        ranking: Ranking,
    ) -> None:
        for batch in even_slices(len(query_ids), len(rows)):
            self._measure(
                queries,
                np.repeat(query_ids[batch], len(rows)),
                np.tile(rows, len(query_ids[batch])),
                ranking,
            )

    def _measure(
        self,
        queries: Vectors,
        query_rows: np.ndarray,
        train_rows: np.ndarray,
        ranking: Ranking,
    ) -> None:
        """Prefilter pairs using dot products, then compute exact distances for the few remaining candidates."""
        for batch in slices_by_cost(self._train.sizes[train_rows] + 1):
            query, row = query_rows[batch], train_rows[batch]
            pair_ids, train_values, query_values = self._train.beside(
                row, queries, query
            )
            norms = queries.norms[query] + self._train.norms[row]
            approx_distances = norms - 2 * np.bincount(
                pair_ids, train_values * query_values, len(query)
            )
            is_candidate = ranking.may_admit(
                query, row, approx_distances, ROUNDING_TOLERANCE * norms
            )
            self._offer(queries, query[is_candidate], row[is_candidate], ranking)

    def _offer(
        self, queries: Vectors, query: np.ndarray, row: np.ndarray, ranking: Ranking
    ) -> None:
        for batch in slices_by_cost(
            queries.sizes[query] + self._train.sizes[row] + ranking.k
        ):
            ranking.offer(
                query[batch],
                row[batch],
                self._train.squared_distances(row[batch], queries, query[batch]),
            )
