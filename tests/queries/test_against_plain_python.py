"""Test Excel queries, approximate aggregates and random splits against plain Python reference results."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest

from classmill.queries import (
    cleaning,
    evaluation,
    evaluation_sql,
    reading,
    reading_sql,
    streams,
)
from classmill.queries import datasets as data
from classmill.queries.shared_sql import VALID_LINES_SQL
from classmill.sources.uploads import SUFFIX_TO_FORMAT
from tests.brute_force import as_category
from tests.support import (
    parametrize_queries,
    csv_records,
    collect_sorted_rows,
    expected_sheet_rows,
    parse_sheets,
)


@pytest.fixture(scope="module")
def workbooks(table):
    """Return an (upload, parsed sheets) pair for each readable workbook."""
    xlsx_uploads = [
        upload
        for upload in table("uploads").itertuples()
        if upload.file_name.lower().endswith(".xlsx")
    ]
    return [
        (upload, sheets)
        for upload in xlsx_uploads
        if (sheets := parse_sheets(upload.file_bytes))
    ]


@pytest.fixture(scope="module")
def renewal_rows(table, duck):
    excel_rows = expected_sheet_rows(table("uploads"), "train", data.RENEWAL_COLUMNS)
    return duck.sql(reading_sql.RENEWAL_ROWS_SQL).fetchall() + excel_rows


@pytest.fixture(scope="module")
def valid_lines(duck):
    return Counter(
        row[0] for row in duck.sql(reading_sql.SPARSE_VECTORS_SQL).fetchall()
    )


@parametrize_queries(reading.excel_scan)
def test_workbooks_are_scanned(result, table):
    expected = expected_sheet_rows(table("uploads"), "train", data.RENEWAL_COLUMNS)
    assert result.rows == collect_sorted_rows(expected)


@parametrize_queries(reading.scan_by_extension)
def test_reader_is_selected_by_file_extension(result, renewal_rows):
    assert result.rows == collect_sorted_rows(renewal_rows)


@parametrize_queries(reading.excel_sheet_catalog)
def test_sheets_are_listed(result, workbooks):
    expected = [
        (upload.upload_id, index, upload.file_name, name)
        for upload, sheets in workbooks
        for index, name in enumerate(sheets)
    ]
    assert result.rows == collect_sorted_rows(expected)


@parametrize_queries(reading.excel_schema_inference)
def test_sheet_schemas_are_inferred(result, workbooks):
    type_names = {float: "number", date: "date", bool: "boolean", str: "text"}
    expected = []
    for upload, sheets in workbooks:
        for sheet, rows in sheets.items():
            for column, header in rows[0].items() if rows else ():
                cell_types = [
                    type_names[type(row[column])] for row in rows[1:] if column in row
                ]
                column_type = (
                    "mixed"
                    if len(set(cell_types)) > 1
                    else next(iter(cell_types), "empty")
                )
                header = f"{header:g}" if isinstance(header, float) else header.strip()
                expected.append(
                    (
                        upload.upload_id,
                        sheet,
                        column,
                        header,
                        column_type,
                        len(cell_types),
                    )
                )
    assert result.rows == collect_sorted_rows(expected)


@parametrize_queries(reading.dataset_overview)
def test_overview_reports_format_status_and_shape_per_upload(
    result, table, valid_lines
):
    def get_shape(upload, file_format: str | None) -> tuple[int, int] | None:
        if file_format == "CSV" and (records := csv_records(upload.file_bytes)):
            return len(records) - 1, len(records[0])
        if file_format == "EXCEL" and (sheets := parse_sheets(upload.file_bytes)):
            header, *rows = next(iter(sheets.values())) or [{}]
            return len(rows), len(header)
        return (
            (valid_lines[upload.upload_id], 2)
            if upload.upload_id in valid_lines
            else None
        )

    expected = []
    for upload in table("uploads").itertuples():
        file_format = SUFFIX_TO_FORMAT.get(upload.file_name.lower().rpartition(".")[2])
        shape = get_shape(upload, file_format)
        status = "ok" if shape else "unreadable" if file_format else "unsupported"
        expected.append(
            (upload.upload_id, file_format, status, *(shape or (None, None)))
        )
    assert result.rows == collect_sorted_rows(expected)


@parametrize_queries(streams.merge_uploads)
def test_merge_keeps_latest_version_of_each_file(result, table, renewal_rows):
    uploads = table("uploads")
    non_empty_uploads = uploads[
        uploads.upload_id.isin({row[0] for row in renewal_rows})
    ]
    latest = (
        non_empty_uploads.sort_values(["uploaded_at", "upload_id"])
        .groupby("file_name")
        .tail(1)
    )
    names = dict(zip(latest.upload_id, latest.file_name, strict=True))
    expected = [
        (names[upload], row_no, upload, *values)
        for upload, row_no, *values in renewal_rows
        if upload in names
    ]
    assert result.rows == collect_sorted_rows(expected)


@parametrize_queries(streams.stream_upload_ingest)
def test_load_report_counts_every_upload(result, table, renewal_rows, valid_lines):
    row_counts = valid_lines + Counter(row[0] for row in renewal_rows)
    daily_counts = {}
    for upload in table("uploads").itertuples():
        file_format = SUFFIX_TO_FORMAT.get(
            upload.file_name.lower().rpartition(".")[2], "UNSUPPORTED"
        )
        daily_counts.setdefault((upload.uploaded_at.date(), file_format), []).append(
            row_counts[upload.upload_id]
        )
    expected = [
        (*group_key, len(counts), counts.count(0), sum(counts))
        for group_key, counts in daily_counts.items()
    ]
    assert result.rows == collect_sorted_rows(expected)


def is_near_median(value: float, column) -> bool:
    finite = column[np.isfinite(column)].to_numpy(float)
    max_rank = math.ceil(0.51 * len(finite))
    return (
        value in finite
        and max((finite < value).sum(), (finite > value).sum()) <= max_rank
        if len(finite)
        else not value
    )


@parametrize_queries(cleaning.column_median)
def test_approximate_medians_are_within_rank_error_bound(result, table):
    boards = table("board_tests").dropna(subset="failed")
    actual = result.by("feature")
    assert tuple(actual.feature) == data.BOARD_ROLES.numeric
    for row in actual.itertuples():
        n_values = np.isfinite(boards[row.feature]).sum()
        assert (row.n_values, row.n_missing) == (n_values, len(boards) - n_values)
        assert is_near_median(row.median_value, boards[row.feature])


@parametrize_queries(cleaning.impute_median)
def test_missing_values_are_imputed_with_column_median(result, table):
    boards = table("board_tests").dropna(subset="failed")
    actual = result.by("test_id")
    for feature in data.BOARD_ROLES.numeric:
        imputed = actual[actual.feature == feature]
        assert imputed.test_id.tolist() == sorted(
            boards.test_id[~np.isfinite(boards[feature])]
        )
        assert imputed.fill_value.nunique() <= 1
        assert all(
            is_near_median(fill_value, boards[feature])
            for fill_value in imputed.fill_value.unique()
        )


@parametrize_queries(cleaning.category_cardinality)
def test_cardinality_estimates_are_within_tolerance(result, table):
    shipments = table("shipments").dropna(subset="outcome")
    actual = result.by("feature")
    assert len(actual) == 8
    for row in actual.itertuples():
        assert row.n_null == shipments[row.feature].isna().sum()
        assert row.n_levels == pytest.approx(
            len(set(as_category(shipments[row.feature]))), rel=0.05, abs=1
        )


@parametrize_queries(cleaning.random_split_keyless)
def test_random_split_preserves_all_lines_and_is_deterministic(
    result, query, spark, folder, duck
):
    lines = duck.sql(f"SELECT line_text FROM {VALID_LINES_SQL}")
    line_counts = Counter(text for (text,) in lines.fetchall())
    actual = result.by("line_text")
    assert dict(zip(actual.line_text, actual.n_lines, strict=True)) == line_counts
    assert (actual.n_train + actual.n_test == actual.n_lines).all()
    assert abs(actual.n_train.sum() - 0.7 * line_counts.total()) <= 2 * math.sqrt(
        line_counts.total()
    )
    assert collect_sorted_rows(query(spark, folder)) == result.rows


@parametrize_queries(evaluation.roc_auc_binned)
def test_binned_auc_approximates_exact_auc(result, duck):
    expected = (
        duck.sql(evaluation_sql.ROC_AUC_SQL).df().sort_values("run_id").to_numpy(float)
    )
    assert result.by("run_id").to_numpy(float) == pytest.approx(
        expected, abs=0.005, nan_ok=True
    )
