"""Tests for the Excel reader. All workbooks, including the corrupt ones, are synthetic."""

import io
import zipfile
from datetime import date

import pytest

from classmill.sources import excel, xlsx
from tests.support import Raw, collect_sorted_rows, make_uploads, build_workbook

COLUMNS = {
    "n": "int",
    "unit_price": "double",
    "paid": "boolean",
    "day": "date",
    "note": "string",
}
HEADER = ["n", " unit price ", "paid", "day", "note", 2024, "n"]
ERROR = Raw('t="e"><f>1/0</f><v>#DIV/0!</v>')
SHEET = [
    HEADER,
    [1, Raw("><f>1+1.5</f><v>2.5</v>"), True, date(2024, 2, 29), " a & <b> ", 7, 9],
    [],
    [ERROR, Raw(">")],
    [2.5, "ask", 1, 45000, 3],
    [
        Raw('s="3"><v>3.0</v>'),
        ERROR,
        None,
        Raw('s="2"><v>45351.75</v>'),
        Raw('t="str"><f>A1</f><v>made</v>'),
    ],
]


def rewrite_sheet_xml(content: bytes, transform) -> bytes:
    """Return a copy of the workbook with ``transform`` applied to each worksheet's XML."""
    buffer = io.BytesIO()
    source = zipfile.ZipFile(io.BytesIO(content))
    with zipfile.ZipFile(buffer, "w") as archive:
        for name in source.namelist():
            archive.writestr(
                name,
                (
                    transform(source.read(name))
                    if "worksheets" in name
                    else source.read(name)
                ),
            )
    return buffer.getvalue()


def test_cells_are_typed_with_shared_or_inline_strings(spark):
    valid_workbook = build_workbook({"notes": [["x"]], "train": SHEET})
    files = {
        "shared.xlsx": valid_workbook,
        "inline.XLSX": build_workbook({"train": SHEET}, shared=False),
        "other.xlsx": build_workbook({"Train": SHEET}),
        "narrow.xlsx": build_workbook({"train": [HEADER[:3], [1, 2, True]]}),
        "header.xlsx": build_workbook({"train": [HEADER]}),
        "old.xls": valid_workbook,
        "cut.xlsx": valid_workbook[:-40],
        "broken.xlsx": rewrite_sheet_xml(valid_workbook, lambda xml: xml[:-20]),
    }
    scan = excel.scan_excel(make_uploads(spark, files), "train", COLUMNS)
    expected = [
        (1, 1, 2.5, True, date(2024, 2, 29), " a & <b> "),
        (2, None, None, None, None, None),
        (3, 3, None, None, date(2024, 2, 29), "made"),
    ]
    assert collect_sorted_rows(scan.rows) == [
        (upload_id, *row) for upload_id in (1, 2) for row in expected
    ]
    assert [
        reason.partition(":")[0] for _, _, reason in collect_sorted_rows(scan.rejected)
    ] == [
        *("no such sheet", "missing columns", "no data rows"),
        *("old .xls format", "unreadable workbook", "unreadable workbook"),
    ]


def test_large_sheet_is_read_in_fragments_and_preserves_row_numbers(spark):
    rows = [
        row
        for number in range(1, 8001)
        for row in ([number, f"text {number}"], [ERROR])
    ]
    uploads_df = make_uploads(
        spark, {"large.xlsx": build_workbook({"train": [[], ["n", "note"], *rows]})}
    )
    assert excel.decode_sheets(uploads_df, excel.all_sheets).count() > 3
    scan = excel.scan_excel(uploads_df, "train", {"n": "int", "note": "string"})
    assert sorted(scan.rows.collect()) == [
        (1, number, number, f"text {number}") for number in range(1, 8001)
    ]
    assert scan.rejected.isEmpty()


def test_sheets_are_listed_in_tab_order(spark):
    files = {
        "a.xlsx": build_workbook({" Q&A ": [], "train": SHEET, "Übrig": [[1]]}),
        "b.xlsx": "no workbook",
    }
    scan = excel.list_sheets(make_uploads(spark, files))
    assert collect_sorted_rows(scan.rows) == [
        (1, 0, "a.xlsx", " Q&A "),
        (1, 1, "a.xlsx", "train"),
        (1, 2, "a.xlsx", "Übrig"),
    ]
    assert [row.file_name for row in scan.rejected.collect()] == ["b.xlsx"]


def test_column_types_are_inferred_from_cell_values(spark):
    sheet = [
        ["a", None, 2024, " b", "c", "d"],
        [1, "stray", ERROR, True, "x", date(2024, 1, 1)],
        [2, None, None, 1],
    ]
    actual = excel.infer_sheet_columns(
        make_uploads(spark, {"a.xlsx": build_workbook({"empty": [], "s": sheet})})
    )
    assert [row[2:] for row in collect_sorted_rows(actual)] == [
        (1, "a", "number", 2),
        (3, "2024", "empty", 0),
        (4, "b", "mixed", 2),
        (5, "c", "text", 1),
        (6, "d", "date", 1),
    ]


def test_schema_is_inferred_across_workbooks(spark):
    first = [["n", "x", "paid", "day", "code"], [1, 2, True, date(2024, 1, 1), 7]]
    second = [["code", "day", "paid", "x", "n"], ["A", None, False, 2.5, 3]]
    wider = [[*first[0], "extra"], [4, None, None, None, None, "ignored"]]
    files = {
        f"{index}.xlsx": build_workbook({"data": rows})
        for index, rows in enumerate([wider, first, second])
    }
    scan = excel.scan_excel(make_uploads(spark, files), None)
    rows = scan.rows
    assert collect_sorted_rows(scan.rejected) == [
        (1, "0.xlsx", "read without the columns: extra")
    ]
    assert [data_type for _, data_type in rows.dtypes[2:]] == [
        "bigint",
        "double",
        "boolean",
        "date",
        "string",
    ]
    assert collect_sorted_rows(rows) == [
        (1, 1, 4, None, None, None, None),
        (2, 1, 1, 2.0, True, date(2024, 1, 1), "7"),
        (3, 1, 3, 2.5, False, None, "A"),
    ]


def read_all_rows(content: bytes) -> list:
    return [
        row
        for fragment in xlsx.Workbook(content).fragments(0)
        for row in xlsx.parse_fragment_rows(fragment)
    ]


@pytest.mark.parametrize("shared", [True, False])
def test_escaped_characters_are_decoded_once(shared):
    expected = {
        "a_x000D_b": "a\rb",
        "_x005F_x000D_": "_x000D_",
        "_xD83D__xDE42_": "🙂",
        "_xD800_": "\ufffd",
        "_x_": "_x_",
    }
    [row] = read_all_rows(
        build_workbook({"s": [[f"text {escaped}" for escaped in expected]]}, shared)
    )
    assert [text for _, text in row.values()] == [
        f"text {text}" for text in expected.values()
    ]


@pytest.mark.parametrize(
    ("properties", "serial", "text"),
    [
        ("", 59, "1900-02-28"),
        ("", 61.5, "1900-03-01 12:00:00"),
        ('<workbookPr date1904="1"/>', 1, "1904-01-02"),
    ],
)
def test_supports_1900_and_1904_date_systems(properties, serial, text):
    content = build_workbook(
        {"s": [[Raw(f's="1"><v>{serial}</v>')]]}, properties=properties
    )
    assert read_all_rows(content) == [{1: ("date", text)}]


@pytest.mark.parametrize(
    "change",
    [
        lambda xml: xml.decode().encode("utf-16"),
        lambda xml: xml.replace(b"<", b"<x:")
        .replace(b"<x:/", b"</x:")
        .replace(b"xmlns=", b"xmlns:x="),
        lambda xml: xml.replace(b"<row ", b"<!-- </row> --><row "),
        lambda xml: xml.replace(b'<c r="', b'\n<c unused="'),
    ],
    ids=["utf-16", "prefixes", "comments", "no addresses"],
)
def test_equivalent_sheet_xml_parses_to_same_rows(monkeypatch, change):
    content = build_workbook({"s": [[number, f"é {number}"] for number in range(40)]})
    monkeypatch.setattr(xlsx, "FRAGMENT_CHARACTERS", 50)
    expected = [
        {1: ("number", str(number)), 2: ("text", f"é {number}")} for number in range(40)
    ]
    assert read_all_rows(rewrite_sheet_xml(content, change)) == expected
