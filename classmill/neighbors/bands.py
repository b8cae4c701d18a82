"""Route high-dimensional sparse queries using norm-based bands and an inverted index.

Training rows are partitioned into bands by norm, and each row is stored once. A posting holds aggregate bounds
for the rows of one band that share a feature index, without their vectors. Query entries are joined with the
postings using the prefix filter of :mod:`classmill.neighbors.sparse`, and each query is then routed only to the
bands that may still contain a neighbor.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.arrays import split_into_lists
from classmill.functions.sql import literal
from classmill.neighbors.sparse import FIRST_SHARE, ROUNDING_TOLERANCE, Vectors, look_up
from classmill.operators import partitioning
from classmill.storage import materialize

# Only indices that account for more than 1 / MAX_COUNTED_INDICES of all entries are ordered by frequency, which
# caps their number at this value. The order of the remaining indices does not affect correctness.
MAX_COUNTED_INDICES = 1_000_000

# Number of bands searched for a query's initial radius, in addition to the lowest-norm band.
FIRST_BANDS = 2

# Index of a zero-valued sentinel entry appended to every vector, so rows with no other index in common still join.
LAST_INDEX = -1

_SQUARED_NORM_SQL = "aggregate(point.values, 0D, (sum, value) -> sum + value * value)"


class SparseRouting:
    """Range-partition training rows by norm into bands, each with as many entries as ``cell_rows`` average rows."""

    one_first_cell = False
    tasks_per_shard = 8

    def __init__(self, n_rows: int, cell_rows: int, reach: float):
        self.one_cell_per_group = n_rows <= cell_rows
        self._reach = reach
        self._n_rows, self._cell_rows = n_rows, cell_rows

    def place(self, train_df: DataFrame) -> DataFrame:
        """Assign each training row to a band and build the postings. The assignment depends only on the rows."""
        if self.one_cell_per_group:
            return train_df.withColumn("cell", F.lit(0))
        row_stats_df = train_df.selectExpr(
            "*", f"{_SQUARED_NORM_SQL} AS mass", "1L + size(point.indices) AS n"
        )
        band_sql = f"int((n_through - n) / n_total * {literal(self._n_rows / self._cell_rows)}) AS cell"
        running_totals_df = partitioning.with_running_totals(
            row_stats_df, ["group"], ["mass", "row_key"], ["n"]
        )
        assigned_df = materialize(
            running_totals_df.selectExpr(*train_df.columns, band_sql)
        )

        n_entries = assigned_df.selectExpr("sum(1 + size(point.indices))").first()[0]
        by_index = assigned_df.select(
            F.explode(F.array_append("point.indices", LAST_INDEX)).alias("index")
        ).groupBy("index")
        frequent_indices = (
            by_index.count()
            .filter(f"count > {n_entries // MAX_COUNTED_INDICES}")
            .toArrow()
            .sort_by("index")
        )
        self._frequencies = train_df.sparkSession.sparkContext.broadcast(
            tuple(c.to_numpy() for c in frequent_indices.columns)
        )
        self._entries_per_task = max(
            1, n_entries // partitioning.get_shuffle_partitions(train_df)
        )

        bounds = (
            "min(before) AS least_before",
            "min(rest) AS least_rest",
            "max(rest) AS most_rest",
        )
        postings_df = (
            self._entries(assigned_df, "cell")
            .groupBy("index", "n_salts", "cell")
            .agg(*map(F.expr, bounds))
        )
        postings_df = materialize(
            postings_df.withColumn(
                "salt", F.expr("explode(sequence(0, n_salts - 1))")
            ).drop("n_salts")
        )
        can_broadcast = (
            postings_df.count() * partitioning.BYTES_PER_ENTRY
            <= partitioning.BROADCAST_BYTES
        )
        self._postings = F.broadcast(postings_df) if can_broadcast else postings_df
        return assigned_df

    def _entries(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Explode each vector into one row per entry.

        Each row has the entry's ``index``, the squared norms of the preceding prefix (``before``) and the
        remaining suffix (``rest``), and the number of salt buckets for that index (``n_salts``).
        """
        frequencies = self._frequencies
        entries_per_task = self._entries_per_task

        @F.arrow_udf(
            "array<struct<index: long, before: double, rest: double, n_salts: long>>"
        )
        def build_entries(points: pa.Array) -> pa.Array:
            vectors = Vectors(points)
            end_offsets = np.cumsum(vectors.sizes)
            indices = np.insert(vectors.indices, end_offsets, LAST_INDEX)
            prefix_sq_norms = np.insert(
                vectors.masses(vectors.shares_before(frequencies.value)),
                end_offsets,
                vectors.norms,
            )
            suffix_sq_norms = (
                np.repeat(vectors.norms, vectors.sizes + 1) - prefix_sq_norms
            )
            n_salts = (
                1
                + look_up(*frequencies.value, indices).astype(np.int64)
                // entries_per_task
            )
            batch = pa.record_batch(
                {
                    "index": indices,
                    "before": prefix_sq_norms,
                    "rest": suffix_sq_norms,
                    "n_salts": n_salts,
                }
            )
            return split_into_lists(batch.to_struct_array(), vectors.sizes + 1)

        return df.select(*passthrough_cols, F.inline(build_entries("point")))

    def _meetings(self, queries_df: DataFrame, prefix_filter: str) -> DataFrame:
        """Join the query entries that satisfy ``prefix_filter`` with the postings.

        Adds ``least``, a lower bound on the squared distance of any pair whose first shared index is the joined one.
        """
        entries_df = self._entries(queries_df, "query_no", "radius").filter(
            prefix_filter
        )
        norm_gap_sql = (
            "greatest(sqrt(least_rest) - sqrt(rest), sqrt(rest) - sqrt(most_rest), 0)"
        )
        lower_bound_sql = f"before + least_before + pow({norm_gap_sql}, 2) - {ROUNDING_TOLERANCE} * (before + rest + least_before + most_rest)"
        salted_df = entries_df.withColumn(
            "salt", F.expr("pmod(xxhash64(query_no), n_salts)")
        )
        return salted_df.join(self._postings, ["index", "salt"]).withColumn(
            "least", F.expr(f"nanvl({lower_bound_sql}, 0)")
        )

    def with_first_cells(self, queries_df: DataFrame) -> DataFrame:
        """Add the initial ``cells``: the lowest-norm band and those matching the most of a query's rarest indices."""
        if self.one_cell_per_group:
            return queries_df.withColumn("cells", F.expr("array(0)"))
        queries_df = materialize(queries_df)
        top_bands_df = (
            self._meetings(queries_df, f"before < {FIRST_SHARE} * (before + rest)")
            .groupBy("query_no", "cell")
            .agg(F.expr("struct(-count(*), min(least), cell) AS merit"))
            .groupBy("query_no")
            .agg(
                F.expr(
                    f"slice(sort_array(collect_list(merit)).cell, 1, {FIRST_BANDS}) AS cells"
                )
            )
        )
        cells = F.expr("array_union(array(0), coalesce(cells, array()))")
        return queries_df.join(top_bands_df, "query_no", "left").withColumn(
            "cells", cells
        )

    def with_further_cells(self, queries_df: DataFrame) -> DataFrame:
        queries_df = materialize(queries_df)
        matches_df = self._meetings(
            queries_df,
            f"before * {1 - ROUNDING_TOLERANCE} <= {literal(self._reach**2)} * radius",
        )
        candidate_bands_df = (
            matches_df.filter("least <= radius")
            .groupBy("query_no")
            .agg(F.expr("collect_set(cell) AS reached"))
        )
        cells = F.expr("array_except(coalesce(reached, array()), cells)")
        return (
            queries_df.join(candidate_bands_df, "query_no", "left")
            .withColumn("cells", cells)
            .drop("reached")
        )
