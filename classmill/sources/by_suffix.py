"""Dispatch mixed-format uploads to the appropriate reader by file extension."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.sources import csv_uploads, excel, libsvm
from classmill.sources.uploads import (
    CSV,
    EXCEL,
    LIBSVM,
    Scan,
    file_format,
    filter_by_format,
    reject_other_formats,
)


def scan_tables(
    uploads: DataFrame, sheet: str | None, columns: Mapping[str, str]
) -> Scan:
    """Read the CSV files and workbooks that contain ``columns`` and reject all other uploads."""
    csv_scan = csv_uploads.scan_csv(uploads, columns)
    excel_scan = excel.scan_excel(uploads, sheet, columns)
    rejected_df = csv_scan.rejected.union(excel_scan.rejected).union(
        reject_other_formats(uploads, CSV, EXCEL)
    )
    return Scan(csv_scan.rows.union(excel_scan.rows), rejected_df)


def describe_uploads(uploads: DataFrame) -> DataFrame:
    """Return each upload's ``file_format`` and ``status``, plus ``n_rows`` and ``n_columns`` if the status is ``ok``.

    Workbook dimensions come from the first sheet. If a file name has no dot, the whole name is used as the extension.
    """
    csv_df, excel_df, libsvm_df = (
        filter_by_format(uploads, name, bare_names=True)
        for name in (CSV, EXCEL, LIBSVM)
    )

    def select_dimensions(df: DataFrame, n_rows: str, n_columns: str) -> DataFrame:
        return df.selectExpr(
            "upload_id",
            f"{file_format(bare_names=True)} AS file_format",
            f"bigint({n_rows}) AS n_rows",
            f"int({n_columns}) AS n_columns",
        )

    sheets_df = excel.decode_sheets(excel_df, excel.make_sheet_selector(None))
    lines_df = libsvm.parse_files(libsvm_df)
    status_expr = "CASE WHEN file_format IS NULL THEN 'unsupported' WHEN n_columns IS NULL THEN 'unreadable' ELSE 'ok' END"
    return (
        select_dimensions(
            csv_uploads.split_header_and_lines(csv_df),
            "size(lines)",
            "array_size(header)",
        )
        .union(
            select_dimensions(sheets_df, "size(rows)", "array_size(map_keys(header))")
        )
        .union(
            select_dimensions(
                lines_df,
                libsvm.IS_VALID,
                f"if({libsvm.IS_VALID}, {libsvm.LIBSVM_COLUMN_COUNT}, NULL)",
            )
        )
        .union(
            select_dimensions(
                uploads.filter(f"{file_format(bare_names=True)} IS NULL"),
                "NULL",
                "NULL",
            )
        )
        .groupBy("upload_id", "file_format")
        .agg(
            F.expr("sum(if(n_columns IS NULL, NULL, n_rows)) AS n_rows"),
            F.expr("max(n_columns) AS n_columns"),
        )
        .selectExpr(
            "upload_id",
            "file_format",
            f"{status_expr} AS status",
            "n_rows",
            "n_columns",
        )
    )
