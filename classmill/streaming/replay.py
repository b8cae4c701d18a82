"""Read a stored table as a stream to backfill or test a streaming job."""

import math

from pyspark.sql import DataFrame, SparkSession

from classmill.sinks.commits import CommitLog
from classmill.storage import count_matches, work_folder

DEFAULT_BATCH_COUNT = 3


def replay_table(
    spark: SparkSession,
    path: str,
    n_batches: int = DEFAULT_BATCH_COUNT,
    output: str | None = None,
) -> DataFrame:
    """Stream all rows of a Parquet table in about ``n_batches`` micro-batches, in no particular order.

    The file source reads whole files, so a table is read in place only if it has enough of them. Otherwise it is
    first repartitioned and copied to shared storage. A resumable job keeps that copy in its ``output`` directory.
    """
    source_df = spark.read.parquet(path)
    n_files = count_matches(spark, f"{path}/*.parquet")
    if n_files < n_batches:
        n_files = n_batches * max(1, source_df.rdd.getNumPartitions())
        commit_log = CommitLog(spark, output or work_folder(spark, "replay"), "replay")
        path = commit_log.once(source_df.repartition(n_files).write.parquet)
    reader = spark.readStream.schema(source_df.schema).option(
        "maxFilesPerTrigger", math.ceil(n_files / n_batches)
    )
    return reader.parquet(path)
