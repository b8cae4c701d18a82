"""Tests for CSV, LIBSVM and JSON sources. All files and payloads, including malformed ones, are synthetic."""

import math
from datetime import date

import pytest

from classmill.functions.names import deduplicate_names
from classmill.functions.vectors import sparse_to_dense
from classmill.operators.prepare import Roles
from classmill.sources import csv_uploads, libsvm, uploads
from classmill.sources.by_suffix import describe_uploads
from classmill.sources.records import make_records, scan_records, parse_records
from classmill.sources.tables import create_local_df
from tests.support import collect_sorted_rows, make_uploads, build_workbook

COLUMNS = {
    "n": "int",
    "unit_price": "double",
    "paid": "boolean",
    "day": "date",
    "note": "string",
}


def test_scan_csv_matches_columns_by_header_and_parses_types_strictly(spark):
    long_note = 'say "hi", ' * 5000
    files = {
        "a.CSV": '\ufeff\r\nn, unit price ,paid,day,note,n\r\n+1,NaN,TRUE,2024-02-29," a, ""b"" ",9\r\n\r\n2\r\n',
        "b.v2.csv": "note,day,paid,unit-price,n\n"
        '"",2023-02-29,yes,Infinity,2147483648,surplus\n5" pipe,2024-1-1,,1e2,1.0\n ',
        "c.csv": 'n,unit/price,paid,day,note\n 3,.5,false,,"'
        + long_note.replace('"', '""')
        + '"',
        "case.csv": "N,unit price,paid,day,note\n1,2,true,,x\n",
        "header.csv": "n,unit price,paid,day,note\n",
        "empty.csv": "\n\n",
        "csv": "n,unit price,paid,day,note\n1,2,true,,x\n",
    }
    scan = csv_uploads.scan_csv(make_uploads(spark, files), COLUMNS)
    assert collect_sorted_rows(scan.rows) == collect_sorted_rows(
        [
            (1, 1, 1, math.nan, True, date(2024, 2, 29), ' a, "b" '),
            (1, 2, 2, None, None, None, None),
            (2, 1, None, None, None, None, None),
            (2, 2, None, 100.0, None, None, '5" pipe'),
            (2, 3, None, None, None, None, " "),
            (3, 1, None, 0.5, False, None, long_note),
        ]
    )
    assert collect_sorted_rows(scan.rejected) == [
        (4, "case.csv", "missing columns: n"),
        (5, "header.csv", "no data rows"),
        (6, "empty.csv", "no header line"),
    ]


def test_invalid_utf8_bytes_decode_to_replacement_characters(spark):
    uploads_df = make_uploads(
        spark, {"latin.csv": "n,note\n1,café\n2,tea\n".encode("latin-1")}
    )
    actual_df = csv_uploads.scan_csv(uploads_df, {"n": "int", "note": "string"}).rows
    assert sorted(actual_df.toArrow()["note"].to_pylist()) == ["caf\ufffd", "tea"]


def test_row_numbers_are_preserved_across_file_chunks(spark, monkeypatch):
    monkeypatch.setattr(uploads, "LINES_PER_PIECE", 7)
    uploads_df = make_uploads(
        spark, {"long.csv": "n\n" + "\n\n".join(map(str, range(1, 50)))}
    )
    assert sorted(csv_uploads.scan_csv(uploads_df, {"n": "int"}).rows.collect()) == [
        (1, n, n) for n in range(1, 50)
    ]


def test_preview_pads_and_truncates_rows_to_header_width(spark):
    uploads_df = make_uploads(
        spark, {"a.csv": 'a,b\n1\n" x",,3\n5,6\n', "header.csv": "a,b", "empty.csv": ""}
    )
    assert collect_sorted_rows(csv_uploads.preview_files(uploads_df, 2)) == [
        (1, 1, ("1", None)),
        (1, 2, (" x", None)),
    ]


def test_colliding_headers_are_deduplicated_like_column_names(spark):
    header = ["a b", "A-b", "a_b__2", "\ta/b\u00a0", "", "", "x.y"]
    actual_df = csv_uploads.sanitize_headers(
        make_uploads(spark, {"a.csv": ",".join(header), "empty.csv": ""})
    )
    rows = actual_df.orderBy("column_no").collect()
    assert [row.clean_name for row in rows] == [
        "a_b",
        "A_b",
        "a_b__2",
        "a_b",
        "",
        "",
        "x.y",
    ]
    assert [row.clashes for row in rows] == [True, True, False, True, True, True, False]
    assert [row.unique_name for row in rows] == deduplicate_names(header)
    assert len({row.unique_name.lower() for row in rows}) == len(header)


def test_schema_inference_selects_narrowest_compatible_type(spark):
    columns = [
        ("1", "-2", "int", "target"),
        ("1", "2147483648", "bigint", "numeric"),
        ("1", "9223372036854775808", "double", "numeric"),
        ("NaN", "1e-3", "double", "numeric"),
        ("TRUE", "", "boolean", "categorical"),
        ("2024-01-01", "2024-12-31", "date", "categorical"),
        ("2024-01-01", "2024-01-01 23:59:59", "timestamp", "categorical"),
        ("2024-01-01", "2024-13-01", "string", "categorical"),
        ("1", "true", "string", "categorical"),
        ("", "", "string", "unused"),
    ]
    csv_text = "\n".join(
        ",".join(column[index] for column in columns) for index in (2, 0, 1)
    )
    actual_df = csv_uploads.infer_columns(
        make_uploads(spark, {"a.csv": csv_text})
    ).orderBy("column_no")
    assert actual_df.select("data_type", "column_role").collect() == [
        column[2:] for column in columns
    ]


def test_libsvm_parser_assigns_first_matching_status(spark):
    long_line = "1 " + " ".join(f"{index}:1" for index in range(1, 20_001))
    expected = {
        "skipped": ["", " \t", "# 1 1:1"],
        "bad_label": ["1:1 2:2", "NaN 1:1", "1e999", "1\t1:1", "1d 1:1", "? 0:x"],
        "bad_pair": [
            "1 1:",
            "1 :1",
            "1 1:NaN",
            "1 1:-1e999",
            "1 -1:1",
            "1 1:2:3",
            "1 0:1 x",
            "1 ١:1",
            "1 1:1 #",
        ],
        "bad_index": [
            "1 0:1",
            "1 2:1 2:1",
            "1 3:1 2:1",
            "1 2147483648:1",
            f"1 {'9' * 400}:1",
        ],
        "valid": ["-1", "  +1.5e0   007:.5  2147483647:-0.\r", long_line],
    }
    lines_df = create_local_df(
        spark, [(text,) for texts in expected.values() for text in texts], "text string"
    )
    actual = {row.text: row for row in libsvm.parse_lines(lines_df, "text").collect()}
    assert {
        status: [text for text in actual if actual[text].status == status]
        for status in expected
    } == expected
    assert [actual[text][2:] for text in expected["valid"][:2]] == [
        (-1.0, [], []),
        (1.5, [6, 2147483646], [0.5, 0.0]),
    ]
    assert actual[long_line].indices == list(range(20_000))
    assert actual["1 0:1"][2:] == (None, None, None)


def test_libsvm_uploads_preserve_line_numbers_and_share_vector_width(spark):
    files = {
        "a.txt": "# note\r\n0 1:1 3:0\r\n\r\n1 9:x\r\n1",
        "b.DATA": "1 2:5 4:-1\n",
        "c.csv": "1 7:1",
    }
    scan = libsvm.scan_libsvm(make_uploads(spark, files))
    dense_expr = sparse_to_dense(
        "indices", "feature_values", libsvm.vector_width(scan.rows)
    )
    assert collect_sorted_rows(
        scan.rows.selectExpr("upload_id", "line_no", dense_expr)
    ) == [
        (1, 2, (1, 0, 0, 0)),
        (1, 5, (0, 0, 0, 0)),
        (2, 1, (0, 5, 0, -1)),
    ]
    assert collect_sorted_rows(scan.rejected) == [(1, "a.txt", 4, "1 9:x", "bad_pair")]


def test_describe_uploads_flags_unreadable_and_unsupported_files(spark):
    files = {
        "data": "1 1:1\nx\n",
        "words.txt": "no vectors here",
        "header.csv": "a,b,c\n",
        "empty.csv": "",
        "renamed.xls": build_workbook(
            {"first": [["a", None, "b"], [], [1]], "second": [["c"]]}
        ),
        "blank.xlsx": build_workbook({"first": []}),
        "false.xlsx": "a,b\n",
        "copy.csv.bak": "a\n1\n",
    }
    assert collect_sorted_rows(describe_uploads(make_uploads(spark, files))) == [
        (1, "LIBSVM", "ok", 1, 2),
        (2, "LIBSVM", "unreadable", None, None),
        (3, "CSV", "ok", 0, 3),
        (4, "CSV", "unreadable", None, None),
        (5, "EXCEL", "ok", 1, 2),
        (6, "EXCEL", "ok", 0, 0),
        (7, "EXCEL", "unreadable", None, None),
        (8, None, "unsupported", None, None),
    ]


FORM_ROLES = Roles(("size",), ("kind",))


def test_parse_records_casts_each_field_independently(spark):
    expected = {
        ' {"kind": " a ", "size": 1.5, "other": {"x": 1, "x": 2}}\n': (1.5, " a "),
        '{"size": "-2e1", "kind": 4}': (-20.0, "4"),
        '{"size": true, "kind": false}': (None, "false"),
        '{"size": "NaN", "kind": ""}': (None, ""),
        '{"size": "6,5", "kind": ["a"]}': (None, None),
        '{"size": [1], "kind": "[1]"}': (None, "[1]"),
        '{"size": 1e999, "kind": {"a": 1}}': (None, None),
        '{"Size": 1, "kind": null, "_seal": 1}': (None, None),
        '{"size": 1, "size": 2, "kind": "ochr\\u00e9"}': (2.0, "ochré"),
        "{}": (None, None),
        '{"a \\" 1,": [-1, 2], "kind": "7, 8]", "size": 1e2}': (100.0, "7, 8]"),
        **{
            f'{{"size": 1, "kind": {text} }}': (1.0, text)
            for text in ("4.50", "1e2", "0.0001", "12345678.5", "-0")
        },
    }
    payloads_df = create_local_df(
        spark, [(text,) for text in expected], "payload string"
    )
    actual_df = parse_records(payloads_df, ["payload"], FORM_ROLES)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        [(text, "ok", *values) for text, values in expected.items()]
    )


@pytest.mark.parametrize("reader", ["typed", "scanned"])
def test_rejects_payloads_that_are_not_a_single_json_object(spark, reader):
    payloads = [
        None,
        "",
        "null",
        "[]",
        '[{"size": 1}]',
        '{"size": 1',
        '{"size": 1} x',
        "{}, {}",
        '{"size": 1}]',
    ]
    payloads += [
        '{"size": NaN}',
        "{'size': 1}",
        '{"size": 1,}',
        '{"size": 1, "kind": [',
        '{"kind": "cut',
    ]
    payloads += [
        "{1: 2}",
        '{"size": 01}',
        '{"size": 1.}',
        '{"size": +1}',
        '{"size": 1 2}',
    ]
    payloads_df = create_local_df(spark, enumerate(payloads), "id int, payload string")
    if reader == "typed":
        assert set(
            parse_records(payloads_df, ["id"], FORM_ROLES).drop("id").collect()
        ) == {("unreadable", None, None)}
    else:
        scan = scan_records(payloads_df, ["id"], FORM_ROLES)
        assert scan.rows.isEmpty() and collect_sorted_rows(
            scan.rejected.drop("reason")
        ) == collect_sorted_rows(payloads_df)


def test_python_records_are_cast_like_json_records(spark):
    records = make_records(
        spark,
        [{"size": 2, "kind": date(2024, 1, 2)}, {"size": math.nan, "kind": True}],
        FORM_ROLES,
    )
    assert collect_sorted_rows(records) == [(1, 2.0, "2024-01-02"), (2, None, "true")]
