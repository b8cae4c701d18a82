"""A Parquet table with atomic, exactly-once batch commits."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.functions.sql import quoted
from classmill.sinks.commits import CommitLog
from classmill.storage import folder_bytes

# Number of batches between snapshot checks, and the estimated cost in bytes of opening a batch on read.
BATCHES_PER_SNAPSHOT = 32
BYTES_PER_BATCH = 1 << 20

MergeFn = Callable[[DataFrame], DataFrame]


class StoredTable:
    """A table that appends batches, or upserts them when ``merge`` is provided.

    ``merge`` reduces rows from multiple batches to the current row or rows per key. It must preserve
    the columns and be associative across batches. It is applied at read time (merge-on-read), so
    the cost of adding a batch depends only on that batch's size.

    In both modes, the table is compacted into a snapshot when newer batches cost more to read than the last one. This
    keeps read cost within about twice the table size, and total snapshot size proportional to total batch size.
    """

    def __init__(self, spark: SparkSession, path: str, merge: MergeFn | None = None):
        self._spark = spark
        self._path = path
        self._merge = merge
        self._batches = CommitLog(spark, path, "batch")
        self._snapshots = CommitLog(spark, path, "snapshot")

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        return self._batches.next_number()

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Commit a batch and read it back. IDs must increase; replaying a committed ID leaves the table unchanged."""
        folder = self._batches.commit(batch_id, rows.write.parquet)
        if (
            (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0
            and self.next_batch() == batch_id + 1
            and self._has_outgrown()
        ):
            self._snapshots.commit(batch_id, self.read().write.parquet)
        return self._spark.read.schema(rows.schema).parquet(folder)

    def _current(self) -> tuple[list[str], list[str]]:
        """Return the latest snapshot folder, if any, and the folders of subsequent batches."""
        start = self._snapshots.next_number()
        return self._snapshots.folders(start - 1), self._batches.folders(start)

    def _has_outgrown(self) -> bool:
        snapshot_sizes, batch_sizes = (
            [folder_bytes(self._spark, folder) for folder in group]
            for group in self._current()
        )
        return sum(batch_sizes) + BYTES_PER_BATCH * len(batch_sizes) > sum(
            snapshot_sizes
        )

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        folders = [folder for group in self._current() for folder in group]
        if not folders:
            raise FileNotFoundError(f"No batch is committed under {self._path}")
        rows = self._spark.read.parquet(*folders)
        return self._merge(rows) if self._merge else rows


def sum_by_key(keys: Sequence[str]) -> MergeFn:
    """Return a merge function for counters that sums all non-key columns per key."""

    def merge(rows: DataFrame) -> DataFrame:
        counter_columns = [quoted(name) for name in rows.columns if name not in keys]
        return rows.groupBy(*map(quoted, keys)).agg(
            *[F.expr(f"sum({name}) AS {name}") for name in counter_columns]
        )

    return merge
