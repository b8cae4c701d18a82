"""Load uploaded files into tables as they arrive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classmill.concurrency import run_concurrently
from classmill.functions.sql import quoted
from classmill.operators.partitioning import Lookup
from classmill.sinks.stored_table import StoredTable, sum_by_key
from classmill.sources.by_suffix import scan_tables
from classmill.sources.libsvm import scan_libsvm
from classmill.sources.uploads import LIBSVM, Scan, file_format, select_rejected_files
from classmill.streaming.batches import start_foreach_batch

_DAILY_REPORT_KEYS = ("uploaded_on", "file_format")


def _count_loaded_rows(uploads: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    """Return each upload's date, format and ``n_rows``, given the ``upload_id`` of every loaded row."""
    return uploads.join(
        loaded_ids.groupBy("upload_id").count(), "upload_id", "left"
    ).selectExpr(
        "upload_id",
        "file_name",
        "date(uploaded_at) AS uploaded_on",
        f"coalesce({file_format()}, 'UNSUPPORTED') AS file_format",
        "coalesce(count, 0) AS n_rows",
    )


def _report_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{output_dir}/daily_report", sum_by_key(_DAILY_REPORT_KEYS)
    )


def ingest_uploads(
    uploads: DataFrame,
    sheet_name: str | None,
    columns: Mapping[str, str],
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append tabular rows to ``rows`` and LIBSVM lines to ``vectors``, and maintain a load report per day and format.

    Files that yield no rows go to ``rejected`` with a reason. Late-arriving files count toward their upload date.
    """
    spark = uploads.sparkSession
    rows_table, vectors_table, rejected_table = (
        StoredTable(spark, f"{output_dir}/{name}")
        for name in ("rows", "vectors", "rejected")
    )
    report_table = _report_table(spark, output_dir)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        def load_tabular_files() -> Scan:
            scan = scan_tables(
                batch.filter(f"NOT {file_format()} <=> '{LIBSVM}'"), sheet_name, columns
            )
            return Scan(rows_table.add(batch_id, scan.rows), scan.rejected)

        tabular_scan, libsvm_rows = run_concurrently(
            spark,
            load_tabular_files,
            lambda: vectors_table.add(batch_id, scan_libsvm(batch).rows),
        )
        row_counts = _count_loaded_rows(
            batch,
            tabular_scan.rows.select("upload_id").union(
                libsvm_rows.select("upload_id")
            ),
        )
        rejected_libsvm = select_rejected_files(
            row_counts.filter(f"n_rows = 0 AND file_format = '{LIBSVM}'"),
            "'no valid line'",
        )
        daily_counts = row_counts.groupBy(*_DAILY_REPORT_KEYS).agg(
            F.expr("count(*) AS n_files"),
            F.expr("count_if(n_rows = 0) AS n_rejected"),
            F.expr("sum(n_rows) AS n_rows"),
        )
        run_concurrently(
            spark,
            lambda: rejected_table.add(
                batch_id, tabular_scan.rejected.union(rejected_libsvm)
            ),
            lambda: report_table.add(batch_id, daily_counts),
        )

    return start_foreach_batch(uploads, load_batch, output_dir, trigger_interval)


def read_load_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the counts of files, rejected files and loaded rows so far, per upload date and format."""
    return _report_table(spark, output_dir).read()


def _keep_latest_versions(rows: DataFrame) -> DataFrame:
    """Keep the rows with the highest ``_version`` for each file name."""
    latest_versions = rows.groupBy("file_name").agg(
        F.expr("max(_version) AS _current"), F.expr("count(*) AS _rows")
    )
    with_latest_version = Lookup.measure(latest_versions, ["file_name"], "_rows").join(
        rows
    )
    return with_latest_version.filter("_version = _current").drop("_current", "_rows")


def _merged_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/rows", _keep_latest_versions)


def merge_uploads(
    uploads: DataFrame,
    sheet_name: str | None,
    columns: Mapping[str, str],
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert CSV files and workbooks into the ``rows`` table, keeping the latest version of each ``file_name``.

    The latest version is the most recent upload that has rows, regardless of arrival order, with ties broken by
    the larger id. Each file is replaced in full, in a single commit. Uploads without rows leave the table
    unchanged and go to ``rejected``.
    """
    spark = uploads.sparkSession
    rows_table = _merged_table(spark, output_dir)
    rejected_table = StoredTable(spark, f"{output_dir}/rejected")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # Readers propagate upload_id to every row, so packing the file name and timestamp into it avoids a join.
        files = batch.withColumn(
            "upload_id", F.expr("struct(upload_id AS id, file_name, uploaded_at)")
        )
        scan = scan_tables(files, sheet_name, columns)
        versioned_rows = scan.rows.selectExpr(
            "upload_id.file_name",
            "row_no",
            "upload_id.id AS upload_id",
            *map(quoted, columns),
            # The batch id breaks the tie if an upload is redelivered.
            f"struct(upload_id.uploaded_at, upload_id.id, {batch_id}L AS batch) AS _version",
        )
        rejected_files = scan.rejected.withColumn("upload_id", F.expr("upload_id.id"))
        run_concurrently(
            spark,
            lambda: rows_table.add(batch_id, versioned_rows),
            lambda: rejected_table.add(batch_id, rejected_files),
        )

    return start_foreach_batch(uploads, merge_batch, output_dir, trigger_interval)


def read_merged_uploads(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows of each file's latest version, with their ``file_name``, ``row_no`` and ``upload_id``."""
    return _merged_table(spark, output_dir).read().drop("_version")
