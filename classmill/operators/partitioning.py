"""Partitioning, join and window helpers that keep tasks balanced under key skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions.sql import partition_by, quoted, struct_of
from classmill.storage import materialize

# Below SMALL_BYTES_PER_CORE a scan leaves cores idle; below MIN_BYTES_PER_TASK task overhead dominates.
SMALL_BYTES_PER_CORE = 8 << 20
MIN_BYTES_PER_TASK = 64 << 10

# Broadcast threshold for lookups. An entry's size is estimated as its string length plus BYTES_PER_ENTRY.
BROADCAST_BYTES = 32 << 20
BYTES_PER_ENTRY = 64


def get_parallelism(rows: DataFrame) -> int:
    """Return the session's default parallelism."""
    return rows.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    return max(
        get_parallelism(rows),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _small_input_partition_count(rows: DataFrame) -> int | None:
    """Return a partition count based on the optimizer's size estimate, or None if the input is large."""
    n_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_cores = get_parallelism(rows)
    return (
        min(n_cores, 1 + n_bytes // MIN_BYTES_PER_TASK)
        if n_bytes < SMALL_BYTES_PER_CORE * n_cores
        else None
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across cores before expensive work. Large inputs already have enough splits."""
    n_tasks = _small_input_partition_count(rows)
    return rows.repartition(n_tasks) if n_tasks and n_tasks > 1 else rows


def repartition_work_items(
    work_items: DataFrame, n_items: int, *keys: str
) -> DataFrame:
    """Repartition expensive work items by ``keys``, capping the partition count at the number of items."""
    return work_items.repartition(
        min(n_items, get_shuffle_partitions(work_items)), *keys
    )


def coalesce_for_aggregation(rows: DataFrame) -> DataFrame:
    """Coalesce a very large input to reduce the number of sketches or partial sums to merge."""
    return rows.coalesce(get_shuffle_partitions(rows))


def lookup_size_aggregates(weight_col: str) -> list[Column]:
    """Return the aggregate expressions for the ``n_bytes`` and ``total_weight`` of a :class:`Lookup`."""
    n_bytes = f"sum(octet_length(string(struct(*))) + {BYTES_PER_ENTRY})"
    return [
        F.expr(f"coalesce({n_bytes}, 0) AS n_bytes"),
        F.expr(f"coalesce(sum({weight_col}), 0) AS total_weight"),
    ]


@dataclass(frozen=True)
class Lookup:
    """A lookup table with size statistics and one row per key. The ``weight`` column holds key frequencies."""

    table: DataFrame
    keys: list[str]
    weight: str
    n_bytes: int
    total_weight: int

    @classmethod
    def measure(
        cls, table: DataFrame, keys: Sequence[str], weight_col: str
    ) -> "Lookup":
        table = materialize(table)
        n_bytes, total_weight = table.agg(*lookup_size_aggregates(weight_col)).first()
        return cls(
            table if n_bytes else table.limit(0),
            list(keys),
            weight_col,
            n_bytes,
            total_weight,
        )

    def join(self, rows: DataFrame, probe_keys: DataFrame | None = None) -> DataFrame:
        """Left-join the lookup to ``rows``, broadcasting the whole table if small, otherwise only its hot keys.

        A key is hot if its weight exceeds one partition's share of the total, so there are fewer hot keys than
        partitions. Hot-key rows are salted so that they spread out and match nothing in the sort-merge join for
        the other keys. If the weights come from a different dataset, pass the keys of ``rows`` as ``probe_keys``.
        The most frequent of these are then also treated as hot, even if rare in or missing from the lookup.
        """
        if self.n_bytes <= BROADCAST_BYTES:
            return rows.join(F.broadcast(self.table), self.keys, "left")
        keys = [quoted(key) for key in self.keys]
        entry = struct_of(name for name in self.table.columns if name not in self.keys)
        is_hot = f"{self.weight} > {self.total_weight // get_shuffle_partitions(rows)}"
        hot_df = self.table.filter(is_hot)
        if probe_keys is not None:
            hot_df = hot_df.unionByName(
                self._commonest(probe_keys).filter(f"({is_hot}) IS NOT TRUE")
            )
        hot_df = hot_df.selectExpr(*keys, f"{entry} AS _heavy")
        # Spark would optimize a constant salt out of the shuffle keys.
        salted_df = self.table.selectExpr(
            *keys, f"if({is_hot}, NULL, -1) AS _salt", f"{entry} AS _entry"
        )
        return (
            rows.join(F.broadcast(hot_df), self.keys, "left")
            # Salt by input partition ID so that a retried task sends its rows to the same shuffle partitions.
            .withColumn("_salt", F.expr("if(_heavy IS NULL, -1, spark_partition_id())"))
            .join(salted_df.hint("merge"), [*self.keys, "_salt"], "left")
            .withColumn("_entry", F.expr("coalesce(_heavy, _entry)"))
            .selectExpr(*map(quoted, rows.columns), "_entry.*")
        )

    def _commonest(self, probe_keys: DataFrame) -> DataFrame:
        """Left-join the N most frequent probe keys to the lookup, where N is the shuffle partition count."""
        keys = [quoted(key) for key in self.keys]
        counts = probe_keys.groupBy(*keys).agg(F.expr("count(*) AS _n_asked"))
        top = (
            counts.orderBy(F.desc("_n_asked"), *keys)
            .limit(get_shuffle_partitions(probe_keys))
            .drop("_n_asked")
        )
        return top.join(
            F.broadcast(self.table.join(F.broadcast(top), self.keys, "left_semi")),
            self.keys,
            "left",
        )


def range_partition(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_range``. A large group spans several partitions."""
    return rows.repartitionByRange(*map(quoted, group), *order_by).withColumn(
        "_range", F.spark_partition_id()
    )


def with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add each value column's inclusive running sum ``<col>_through`` and total ``<col>_total`` per group.

    A plain window would sort a whole group in one task. Instead, each partition from :func:`range_partition`
    is summed locally, and groups that span partitions are offset by their sums in the other partitions. Each
    partition has at most two such groups, so the offsets are broadcast. ``order_by`` must be unique within a
    group, and the group columns must not be null.
    """
    partitioned_df = materialize(range_partition(rows, group, order_by))
    partition_cols = [*group, "_range"]
    group_window = partition_by(group)
    offsets = (
        partitioned_df.groupBy(*map(quoted, partition_cols))
        .agg(*[F.expr(f"sum({c}) AS {c}") for c in value_cols])
        .selectExpr(
            *map(quoted, partition_cols),
            f"count(*) OVER ({group_window}) AS _stretches",
            *[
                f"sum({c}) OVER ({group_window} ORDER BY _range) - {c} AS _{c}_before"
                for c in value_cols
            ],
            *[
                f"sum({c}) OVER ({group_window}) - {c} AS _{c}_elsewhere"
                for c in value_cols
            ],
        )
        .filter("_stretches > 1")
    )
    ordered_window = Window.partitionBy(*map(quoted, partition_cols)).orderBy(*order_by)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = {
        f"_{c}_so_far": F.expr(f"sum({c})").over(running_window) for c in value_cols
    }
    local_sums |= {
        f"_{c}_here": F.expr(f"sum({c})").over(total_window) for c in value_cols
    }
    return (
        partitioned_df.withColumns(local_sums)
        .join(F.broadcast(offsets), partition_cols, "left")
        .selectExpr(
            *map(quoted, rows.columns),
            *[
                f"_{c}_so_far + coalesce(_{c}_before, 0) AS {c}_through"
                for c in value_cols
            ],
            *[
                f"_{c}_here + coalesce(_{c}_elsewhere, 0) AS {c}_total"
                for c in value_cols
            ],
        )
    )
