"""Process a stream in micro-batches, with deduplication and checkpoint recovery."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from classmill.session import defaults_for, is_local

PRE_DEDUPLICATE_CONF_KEY = "spark.classmill.streaming.thinCopies"

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _state_store_conf(spark: SparkSession) -> dict[str, str]:
    """Return the state store configuration.

    Duplicates can arrive arbitrarily late, so deduplication state is never evicted. RocksDB keeps it on disk.
    """
    conf = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # Every batch commits one state store per partition, and Spark's default of 200 overloads a single machine.
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return conf


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, no matter how late a duplicate arrives.

    Spark shuffles all rows with the same key to one task. If a producer may flood the stream with duplicates, set
    ``PRE_DEDUPLICATE_CONF_KEY`` to deduplicate each Arrow batch before the shuffle, at the cost of a pass
    through Python.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    if (
        stream.sparkSession.conf.get(PRE_DEDUPLICATE_CONF_KEY, "false").lower()
        == "true"
    ):
        stream = stream.mapInArrow(deduplicate_batches, stream.schema)
    return stream.dropDuplicates([key])


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
    reused: bool = False,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` with each micro-batch and its id.

    The query runs every ``trigger_interval`` or, without one, until all available input is processed. The
    checkpoint is stored under ``output_dir``, so restarting the same job there resumes it. The last batch before
    a stop may then be replayed with the same id. Set ``reused`` to cache each batch while it is processed.
    """

    def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch.persist(), batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", f"{output_dir}/progress")
    writer = writer.foreachBatch(process_cached_batch if reused else process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with defaults_for(stream.sparkSession, _state_store_conf(stream.sparkSession)):
        return writer.start()
