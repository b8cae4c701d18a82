"""Export predictions in parallel as UTF-8 CSV files with a header.

Files go directly in the output's ``predictions`` subfolder, so any CSV reader can load them. Exporting again
overwrites the previous export, but only if this process created the folder; otherwise the export fails.
"""

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from classmill.functions.sql import literal, quoted
from classmill.operators.partitioning import get_parallelism, get_shuffle_partitions
from classmill.session import defaults_for
from classmill.sinks.outputs import write_managed_folder
from classmill.storage import mounted_path

EXPORT_FOLDER_NAME = "predictions"

# CSV header names for the prediction columns.
COLUMN_HEADERS = {
    "actual": "Actual",
    "predicted": "Predicted",
    "probability": "Probability",
    "probability_class_1": "Probability_Class_1",
}

# Equal-sized range partitions write different numbers of files, so use several per core to balance the load.
TASKS_PER_CORE = 4

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _export_partition_count(rows: DataFrame) -> int:
    return max(get_shuffle_partitions(rows), TASKS_PER_CORE * get_parallelism(rows))


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write scalar columns as CSV, preserving whitespace, quotes and line breaks. Nulls become empty fields."""
    rows.write.options(**_CSV_OPTIONS).csv(folder)


def export_predictions(
    predictions: DataFrame, output: str, partition_by: Sequence[str] = ()
) -> str:
    """Export ``predictions`` under ``output``, leaving its other contents intact, and return the export folder.

    Numeric arrays are serialized as a single bracketed field at full precision. With ``partition_by``, each
    partition gets its own folder, and large partitions are written by multiple tasks.
    """
    if partition_by:
        first_data_column = next(
            name for name in predictions.columns if name not in partition_by
        )
        range_keys = (F.xxhash64(*map(quoted, partition_by)), quoted(first_data_column))
        # Range partitioning on the key hash splits large groups and spreads small ones across tasks.
        predictions = predictions.repartitionByRange(
            _export_partition_count(predictions), *range_keys
        )

    def build_export_expr(field: StructField) -> str:
        value = quoted(field.name)
        if isinstance(field.dataType, ArrayType):
            value = f"concat({literal('[')}, array_join(CAST({value} AS array<string>), ', ', 'null'), {literal(']')})"
        return f"{value} AS {quoted(COLUMN_HEADERS.get(field.name, field.name))}"

    rows = predictions.selectExpr(*map(build_export_expr, predictions.schema))
    # Integer partition values need no escaping in folder names.
    has_integer_keys = partition_by and all(
        isinstance(predictions.schema[name].dataType, IntegralType)
        for name in partition_by
    )
    if has_integer_keys and mounted_path(rows.sparkSession, output):
        return _export_to_disk(
            rows, output, [COLUMN_HEADERS.get(name, name) for name in partition_by]
        )
    writer = rows.write.format("csv").options(**_CSV_OPTIONS).partitionBy(*partition_by)
    return write_managed_folder(rows.sparkSession, writer, output, EXPORT_FOLDER_NAME)


def _export_to_disk(rows: DataFrame, output: str, partition_by: Sequence[str]) -> str:
    """Write Spark-formatted CSV lines to disk directly from each task, in a Hive-style partition layout.

    Without its native library, Hadoop spawns a ``chmod`` process for every folder, file and checksum on disk, which
    takes far longer than writing a small partition. A single rename commits the export once all tasks succeed.
    """
    spark = rows.sparkSession
    data_columns = [name for name in rows.columns if name not in partition_by]
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    empty_writer = (
        rows.limit(0)
        .write.format("csv")
        .options(**no_marker_options)
        .partitionBy(*partition_by)
    )
    folder = write_managed_folder(spark, empty_writer, output, EXPORT_FOLDER_NAME)
    target_path = Path(mounted_path(spark, folder))
    staging_path = target_path.with_name(f"_{EXPORT_FOLDER_NAME}-{uuid.uuid4().hex}")
    staging_path.mkdir()
    header = (
        spark.range(1)
        .select(F.to_csv(F.struct(*map(F.lit, data_columns)), _CSV_OPTIONS))
        .first()[0]
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        pairs = (
            pair
            for batch in batches
            for pair in zip(*batch.to_pydict().values(), strict=True)
        )
        for relative_path, lines in groupby(pairs, itemgetter(0)):
            partition_path = staging_path
            # Don't create parents, so an executor without the shared disk fails instead of silently losing rows.
            for name in relative_path.split("/"):
                partition_path /= name
                partition_path.mkdir(exist_ok=True)
            attempt_path = partition_path / f".attempt-{task_context.taskAttemptId()}"
            with attempt_path.open("wb") as file:
                file.write(f"{header}\n".encode())
                file.writelines(line + b"\n" for _, line in lines if line)
            # Retries are idempotent: a retried task gets the same row range and overwrites its earlier files.
            attempt_path.replace(
                partition_path / f"part-{task_context.partitionId():05d}.csv"
            )
        yield from ()

    value_exprs = [
        f"coalesce(string({quoted(name)}), '__HIVE_DEFAULT_PARTITION__')"
        for name in partition_by
    ]
    path_parts = [
        F.concat(F.lit(f"{quote(name, ' ')}="), F.expr(value))
        for name, value in zip(partition_by, value_exprs)
    ]
    line = F.to_csv(F.struct(*map(quoted, data_columns)), _CSV_OPTIONS).cast("binary")
    sorted_df = rows.select(
        F.concat_ws("/", *path_parts).alias("group"), line.alias("line")
    ).sortWithinPartitions("group")
    sorted_df.mapInArrow(write_partition, "unused int").collect()
    (staging_path / "_SUCCESS").touch()
    staging_path.replace(target_path)
    return folder


def read_export(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """Read the export under ``output``, restoring the predictions' original ``schema``."""
    csv_fields, select_exprs = [], []
    for field in schema:
        header = COLUMN_HEADERS.get(field.name, field.name)
        is_array = isinstance(field.dataType, ArrayType)
        csv_fields.append(
            StructField(header, StringType() if is_array else field.dataType)
        )
        array_expr = (
            f"from_json({quoted(header)}, {literal(field.dataType.simpleString())})"
        )
        select_exprs.append(
            f"{array_expr if is_array else quoted(header)} AS {quoted(field.name)}"
        )
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    # Empty fields are always null. A nullValue that never occurs in the data preserves quoted empty strings.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=has_strings, nullValue=uuid.uuid4().hex
    ).schema(StructType(csv_fields))
    # By default, partition discovery launches one listing task per folder.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with defaults_for(spark, listing_conf):
        rows = reader.csv(f"{output}/{EXPORT_FOLDER_NAME}")
    # Spark counts each file as at least 4 MB, so coalesce to avoid a task for every few dozen small files.
    return rows.coalesce(_export_partition_count(rows)).selectExpr(*select_exprs)
