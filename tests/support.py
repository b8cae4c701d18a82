"""Helpers to build small inputs and to compare results."""

import csv
import io
import json
import math
import re
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from html import escape, unescape
from itertools import takewhile
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import DataFrame

from classmill.sources.tables import create_local_df

UPLOAD_SCHEMA = (
    "upload_id bigint, file_name string, uploaded_at timestamp_ntz, file_bytes binary"
)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def parametrize_queries(*queries):
    """Parametrize a test by query. The ``result`` fixture provides each query's output."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def comparable(value):
    """Normalize a value for comparison: round floats to 11 significant digits and make NaNs compare equal."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}") + 0.0
    return tuple(map(comparable, value)) if isinstance(value, (list, tuple)) else value


def collect_sorted_rows(rows) -> list[tuple]:
    """Return the normalized rows of a DataFrame or list in a deterministic order."""
    return sorted(
        map(comparable, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=repr,
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark, wait: bool = True) -> Iterator[list[str]]:
    """Capture the physical plans of all queries run in the block, including checkpoints and writes.

    Queries from other threads are captured too. While those threads are running, pass ``wait=False``,
    because the listener bus may never drain.
    """
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_latest_first() -> Iterator:
        if wait:
            spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return map(executions.apply, reversed(range(executions.size())))

    last_id = next((execution.executionId() for execution in iter_latest_first()), -1)
    yield plans
    plans += [
        ex.physicalPlanDescription()
        for ex in takewhile(lambda e: e.executionId() > last_id, iter_latest_first())
    ]


def shuffled_columns(plans: list[str]) -> list[set[str]]:
    """Return the input column names of each shuffle in plans captured by :func:`executed_plans`."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", "\n".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def measure_row_io(spark, action) -> tuple[int, int]:
    """Run an action and return the total input and shuffle write record counts of its jobs."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Long-running sessions evict skipped stages first. Those have no I/O, so they are safe to ignore.
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.shuffleWriteRecords() for stage in stages
    )


def read_report(folder) -> dict:
    return json.loads(Path(folder, "report.json").read_text())


def csv_records(content: bytes) -> list[list[str]]:
    return list(filter(None, csv.reader(io.StringIO(content.decode("utf-8-sig")))))


def read_exported_records(folder) -> list[dict]:
    """Read the records of all CSV files under a folder without using Spark."""
    texts = [file.read_bytes().decode() for file in Path(folder).rglob("*.csv")]
    return [row for text in texts for row in csv.DictReader(io.StringIO(text))]


def make_uploads(spark, files: dict[str, str | bytes]) -> DataFrame:
    """Build an uploads DataFrame, assigning upload IDs from 1 in input order."""
    contents = [
        (name, content.encode() if isinstance(content, str) else content)
        for name, content in files.items()
    ]
    rows = [
        (upload_id, name, datetime(2025, 1, 1), data)
        for upload_id, (name, data) in enumerate(contents, 1)
    ]
    return create_local_df(spark, rows, UPLOAD_SCHEMA)


class Raw(str):
    """Raw XML for a cell's attributes and content."""


def build_workbook(
    sheets: dict[str, list[list]], shared: bool = True, properties: str = ""
) -> bytes:
    """Build an xlsx file with worksheet parts numbered in reverse tab order. Styles 1 and 2 are date formats."""
    strings: list[str] = []

    def render_cell(value) -> str:
        if isinstance(value, Raw):
            return value
        if isinstance(value, bool):
            return f't="b"><v>{int(value)}</v>'
        if isinstance(value, date):
            return f's="1"><v>{(value - date(1899, 12, 30)).days}</v>'
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        runs = "".join(
            f"<r><t>{escape(part)}</t></r>" for part in (value[:1], value[1:])
        )
        strings.append(f"<si>{runs}<rPh><t>hint</t></rPh></si>")
        return (
            f't="s"><v>{len(strings) - 1}</v>'
            if shared
            else f't="inlineStr"><is><t>{escape(value)}</t></is>'
        )

    def render_row(row_no: int, values: list) -> str:
        by_address = {
            f"{chr(65 + index)}{row_no}": value
            for index, value in enumerate(values)
            if value is not None
        }
        cells = (
            f'<c r="{address}" {render_cell(value)}</c>'
            for address, value in by_address.items()
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    def render_relationships(targets: dict[str, str]) -> str:
        items = (
            f'<Relationship Id="{target}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for target, rel_type in targets.items()
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    paths = {
        name: f"worksheets/sheet{len(sheets) - index}.xml"
        for index, name in enumerate(sheets)
    }
    data = {
        name: "".join(render_row(*numbered) for numbered in enumerate(rows, 1))
        for name, rows in sheets.items()
    }
    tabs = "".join(
        f'<sheet name="{escape(name)}" r:id="{path}"/>' for name, path in paths.items()
    )
    codes = {164: r"d\.m\.yyyy", 165: '[Red]0 "days"'}
    formats = "".join(
        f'<numFmt numFmtId="{fmt_id}" formatCode="{escape(code)}"/>'
        for fmt_id, code in codes.items()
    )
    styles = "".join(f'<xf numFmtId="{fmt_id}"/>' for fmt_id in (0, 14, 164, 165))
    rel_types = dict.fromkeys(paths.values(), "worksheet") | {
        "s.xml": "sharedStrings",
        "f.xml": "styles",
    }
    workbook_xml = f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>{tabs}</sheets></workbook>'
    parts = {
        f"xl/{paths[name]}": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{xml}</sheetData></worksheet>'
        for name, xml in data.items()
    }
    parts |= {
        "_rels/.rels": render_relationships({"/xl/workbook.xml": "officeDocument"}),
        "xl/_rels/workbook.xml.rels": render_relationships(rel_types),
        "xl/workbook.xml": workbook_xml,
        "xl/s.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(strings)}</sst>',
        "xl/f.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def parse_sheets(content: bytes) -> dict[str, list[dict[int, object]]] | None:
    """Return each sheet's non-empty rows. Uses regexes rather than an XML parser, so only handles simple workbooks."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)</t>", xml)))

    strings = [
        extract_text(item)
        for item in re.findall(
            r"(?s)<si>.*?</si>", parts.get("xl/sharedStrings.xml", "")
        )
    ]

    def parse_cell(attributes: str, xml: str):
        raw_value = "".join(re.findall(r"<v>([^<]*)</v>", xml))
        if not raw_value or 't="e"' in attributes:
            return extract_text(xml) or None
        if 't="s"' in attributes:
            return strings[int(raw_value)] or None
        if 't="b"' in attributes:
            return raw_value == "1"
        return (
            date(1899, 12, 30) + timedelta(float(raw_value))
            if 's="1"' in attributes
            else float(raw_value)
        )

    def parse_row(row_xml: str) -> dict[int, object]:
        matches = re.findall(r'(?s)<c r="([A-Z])\d+"([^>]*)>(.*?)</c>', row_xml)
        cells = {
            ord(letter) - 64: parse_cell(attributes, xml)
            for letter, attributes, xml in matches
        }
        return {column: item for column, item in cells.items() if item is not None}

    targets = dict(
        re.findall(
            r'Id="([^"]*)"[^>]*Target="([^"]*)"', parts["xl/_rels/workbook.xml.rels"]
        )
    )
    tabs = re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="([^"]*)"', parts["xl/workbook.xml"]
    )
    rows = {
        unescape(name): parts[f"xl/{targets[rel_id]}"].split("</row>")
        for name, rel_id in tabs
    }
    return {
        name: list(filter(None, map(parse_row, xml_rows)))
        for name, xml_rows in rows.items()
    }


def expected_sheet_rows(
    uploads: pd.DataFrame, sheet: str, columns: dict[str, str]
) -> list[tuple]:
    """Return the rows expected from scanning ``sheet``: upload ID, row number and typed column values."""
    python_types = {
        "int": float,
        "double": float,
        "string": str,
        "boolean": bool,
        "date": date,
    }

    def cast_value(value, data_type: str):
        if type(value) is not python_types[data_type]:
            return None
        return (
            (int(value) if value.is_integer() else None)
            if data_type == "int"
            else value
        )

    rows = []
    for upload in uploads[
        uploads.file_name.str.lower().str.endswith(".xlsx")
    ].itertuples():
        header, *data = (parse_sheets(upload.file_bytes) or {}).get(sheet) or [{}]
        col_indices = {
            re.sub("[ /-]", "_", str(name).strip()): column
            for column, name in reversed(header.items())
        }
        if set(columns) <= set(col_indices):
            for row_no, cells in enumerate(data, 1):
                values = [
                    cast_value(cells.get(col_indices[name]), data_type)
                    for name, data_type in columns.items()
                ]
                rows.append((upload.upload_id, row_no, *values))
    return rows
