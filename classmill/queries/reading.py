"""Read and inspect uploaded files and manually entered records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.concurrency import run_concurrently
from classmill.functions.vectors import sparse_to_dense
from classmill.operators.partitioning import repartition_if_small
from classmill.queries.datasets import GRAIN_ROLES, RENEWAL_COLUMNS, RENEWAL_SHEET
from classmill.sinks.outputs import write_rejected, write_report
from classmill.sources import csv_uploads, excel, libsvm
from classmill.sources.by_suffix import describe_uploads, scan_tables
from classmill.sources.records import parse_records
from classmill.sources.tables import load_table
from classmill.sources.uploads import Scan
from classmill.storage import materialize, work_folder


def _load_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "uploads")


def _get_accepted_rows(scan: Scan, output_name: str) -> DataFrame:
    write_rejected(scan.rejected, work_folder(scan.rows.sparkSession, output_name))
    return scan.rows


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed rows from all CSV uploads that have the renewal columns, quarantining the other CSV files."""
    return _get_accepted_rows(
        csv_uploads.scan_csv(_load_uploads(spark, folder), RENEWAL_COLUMNS), "csv-scan"
    )


def excel_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed renewal rows from each workbook's training sheet, quarantining invalid workbooks."""
    return _get_accepted_rows(
        excel.scan_excel(_load_uploads(spark, folder), RENEWAL_SHEET, RENEWAL_COLUMNS),
        "excel-scan",
    )


def scan_by_extension(spark: SparkSession, folder: str) -> DataFrame:
    """Read renewal rows from CSV and Excel uploads into one DataFrame, choosing the reader by file extension."""
    return _get_accepted_rows(
        scan_tables(_load_uploads(spark, folder), RENEWAL_SHEET, RENEWAL_COLUMNS),
        "scan-by-extension",
    )


def excel_sheet_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the sheets of all workbooks for a user to choose from, quarantining unreadable workbooks."""
    return _get_accepted_rows(
        excel.list_sheets(_load_uploads(spark, folder)), "sheet-catalog"
    )


def excel_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the schema of every workbook sheet, with a value count for each column."""
    return excel.infer_sheet_columns(_load_uploads(spark, folder))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 30 rows of every CSV upload as strings."""
    return csv_uploads.preview_files(_load_uploads(spark, folder))


def sanitize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return a sanitized name and a unique name for each column of every CSV upload."""
    return csv_uploads.sanitize_headers(_load_uploads(spark, folder))


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the data type and default role of each column of every CSV upload."""
    return csv_uploads.infer_columns(_load_uploads(spark, folder))


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the format and size of every upload, or the reason it cannot be read."""
    return describe_uploads(_load_uploads(spark, folder))


def libsvm_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read all LIBSVM uploads as sparse vectors of equal size, quarantining malformed lines."""
    scan = libsvm.scan_libsvm(_load_uploads(spark, folder))
    rows, width = run_concurrently(
        spark,
        lambda: _get_accepted_rows(scan, "libsvm-scan"),
        lambda: libsvm.vector_width(scan.rows),
    )
    return rows.select(
        *libsvm.LINE_KEYS,
        "label",
        F.lit(width).alias("width"),
        "indices",
        "feature_values",
    )


def densify_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid lines of all LIBSVM uploads as dense arrays of equal length."""
    rows = libsvm.scan_libsvm(_load_uploads(spark, folder)).rows
    features = sparse_to_dense("indices", "feature_values", libsvm.vector_width(rows))
    return rows.selectExpr(*libsvm.LINE_KEYS, "label", f"{features} AS features")


def libsvm_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's status for the large LIBSVM file. Write valid and rejected lines separately, with a report."""
    output = work_folder(spark, "libsvm-validate")
    lines = materialize(
        libsvm.parse_lines(
            repartition_if_small(load_table(spark, folder, "libsvm_lines")), "line_text"
        )
    )
    scan = libsvm.split_valid_and_malformed(lines, "line_id")
    run_concurrently(
        spark,
        lambda: scan.rows.write.parquet(f"{output}/vectors"),
        lambda: write_rejected(scan.rejected, output),
        lambda: write_report(spark, output, {"width": libsvm.vector_width(scan.rows)}),
    )
    max_index = (
        f"if({libsvm.IS_VALID}, coalesce(array_max(indices) + 1, 0), NULL) AS max_index"
    )
    return lines.selectExpr(
        "line_id", "status", "array_size(indices) AS n_pairs", max_index
    )


def records_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the manually entered grain records, casting fields to the training feature types."""
    return parse_records(
        load_table(spark, folder, "manual_entries"), ["entry_id"], GRAIN_ROLES
    )
