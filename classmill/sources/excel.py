"""Uploaded Excel workbooks: list their sheets, infer their columns and read them into one DataFrame.

A sheet's header is its first non-empty row. Error cells are treated as empty, and formulas are read as
their cached result. The legacy binary ``.xls`` format is not supported.

A sheet's first chunk is parsed in the task that unzips it. Only the remaining chunks of a large sheet are
repartitioned, so that a very large workbook is parsed in parallel.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from classmill.functions.names import clean_name_expr
from classmill.functions.sql import array_literal, literal, quoted
from classmill.functions.values import trim_whitespace
from classmill.operators.partitioning import (
    Lookup,
    repartition_work_items,
    repartition_if_small,
)
from classmill.sources import xlsx
from classmill.sources.headers import IGNORED_COLUMNS_PREFIX, with_column_positions
from classmill.sources.uploads import (
    EXCEL,
    Scan,
    filter_by_format,
    select_rejected_files,
    suffix,
)
from classmill.storage import materialize

CHUNKS_PER_BATCH = 32

# The expected cell kind for each SQL type; unlisted types expect numbers.
_SQL_TYPE_TO_CELL_KIND = {
    "string": "text",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "date",
    "timestamp_ntz": "date",
}
_CELL_KINDS = ("number", "date", "boolean", "text")

_CELLS_SCHEMA = "map<int, struct<kind: string, text: string>>"
_CHUNK_SCHEMA = f"""reason string, sheet_index int, sheet_name string, header {_CELLS_SCHEMA}, piece int, rows array<{_CELLS_SCHEMA}>,
             fragment {xlsx.FRAGMENT_SCHEMA}"""

SheetSelector = Callable[[Sequence[str]], Sequence[int]]


def all_sheets(names: Sequence[str]) -> Sequence[int]:
    return range(len(names))


def make_sheet_selector(sheet_name: str | None) -> SheetSelector:
    """Return a selector for the sheet with exactly this name, or for the first sheet if the name is None."""
    return lambda names: [
        index for index, name in enumerate(names) if sheet_name in (None, name)
    ][:1]


def _iter_sheet_chunks(
    content: bytes | None, sheet_selector: SheetSelector, with_cells: bool
) -> Iterator[dict]:
    if content is None:
        yield {"reason": "old .xls format: save the workbook as .xlsx"}
        return
    try:
        workbook = xlsx.Workbook(content, with_cells)
    except xlsx.CORRUPT_WORKBOOK_ERRORS as error:
        yield {"reason": f"unreadable workbook: {error}"}
        return
    sheet_indices = sheet_selector(workbook.sheet_names)
    if not sheet_indices:
        yield {"reason": "no such sheet"}
    for index in sheet_indices:
        sheet = {"sheet_index": index, "sheet_name": workbook.sheet_names[index]}
        header = {}
        chunk_index = 0
        for fragment in workbook.fragments(index) if with_cells else ():
            if header:
                chunk_index += 1
                yield {
                    **sheet,
                    "header": header,
                    "piece": chunk_index,
                    "fragment": fragment,
                }
            elif rows := xlsx.parse_fragment_rows(fragment):
                header = rows[0]
                yield {**sheet, "header": header, "rows": rows[1:]}
        if not header:
            yield {**sheet, "header": header}


def _unzip_workbooks(
    files: DataFrame, sheet_selector: SheetSelector, with_cells: bool
) -> DataFrame:
    schema = StructType(
        [
            files.schema["upload_id"],
            files.schema["file_name"],
            *StructType.fromDDL(_CHUNK_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            {
                "upload_id": upload_id.as_py(),
                "file_name": file_name.as_py(),
                "piece": 0,
                "rows": [],
                **chunk,
            }
            for batch in batches
            for upload_id, file_name, content in zip(*batch.columns, strict=True)
            for chunk in _iter_sheet_chunks(content.as_py(), sheet_selector, with_cells)
        )
        for chunk_batch in batched(chunks, CHUNKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk_batch, arrow_schema)

    return repartition_if_small(
        files.select("upload_id", "file_name", "file_bytes")
    ).mapInArrow(unzip, schema)


def decode_sheets(files: DataFrame, sheet_selector: SheetSelector) -> DataFrame:
    """Materialize the selected sheets as bounded-size chunks, each with the sheet's ``header`` and its data ``rows``.

    ``piece`` is the chunk index, and every sheet has a chunk 0. A file that yields no sheet gets a single
    chunk with a rejection ``reason``.
    """
    chunks = materialize(_unzip_workbooks(files, sheet_selector, with_cells=True))
    deferred_chunks = chunks.where("piece > 0")
    rows_type = chunks.schema["rows"].dataType
    n_deferred = deferred_chunks.count()
    if not n_deferred:
        return chunks.drop("fragment")

    @F.arrow_udf(rows_type)
    def parse_fragments(fragments: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(
                    [xlsx.parse_fragment_rows(fragment.as_py())],
                    to_arrow_type(rows_type),
                )
                for fragment in fragments
            ]
        )

    decoded = repartition_work_items(
        deferred_chunks, n_deferred, "upload_id", "sheet_index", "piece"
    ).withColumn("rows", parse_fragments("fragment"))
    return (
        chunks.where("piece = 0")
        .drop("fragment")
        .union(materialize(decoded.drop("fragment")))
    )


def _select_workbooks(uploads: DataFrame) -> DataFrame:
    """Return the Excel uploads, with null ``file_bytes`` for legacy ``.xls`` files, which cannot be decoded."""
    return filter_by_format(uploads, EXCEL).withColumn(
        "file_bytes", F.expr(f"if({suffix()} = 'xlsx', file_bytes, NULL)")
    )


def list_sheets(uploads: DataFrame) -> Scan:
    """List the sheets of every workbook, including hidden and empty ones, indexed from 0 in tab order."""
    sheets = materialize(
        _unzip_workbooks(_select_workbooks(uploads), all_sheets, with_cells=False)
    )
    return Scan(
        sheets.where("reason IS NULL").select(
            "upload_id", "sheet_index", "file_name", "sheet_name"
        ),
        sheets.where("reason IS NOT NULL").select("upload_id", "file_name", "reason"),
    )


def infer_sheet_columns(uploads: DataFrame) -> DataFrame:
    """Infer the cell type and count the non-empty values for each header column of each sheet."""
    group_keys = ("upload_id", "sheet_name", "column_no", "column_name")
    kinds_expr = "array_compact(transform(rows, cells -> cells[column_no].kind))"
    column_info_expr = f"transform_values(header, (column_no, cell) -> struct({trim_whitespace('cell.text')} AS name, {kinds_expr} AS kinds))"
    count_exprs = [
        f"sum(size(found.kinds) - size(array_remove(found.kinds, '{kind}'))) AS n_{kind}"
        for kind in _CELL_KINDS
    ]
    n_values_expr = " + ".join(f"n_{kind}" for kind in _CELL_KINDS)
    single_kind_cases = " ".join(f"WHEN n_{kind} THEN '{kind}'" for kind in _CELL_KINDS)
    return (
        decode_sheets(_select_workbooks(uploads), all_sheets)
        .selectExpr(
            "upload_id",
            "sheet_name",
            f"explode({column_info_expr}) AS (column_no, found)",
        )
        .selectExpr("*", "found.name AS column_name")
        .groupBy(*group_keys)
        .agg(*map(F.expr, count_exprs))
        .selectExpr(
            *group_keys,
            f"CASE {n_values_expr} WHEN 0 THEN 'empty' {single_kind_cases} ELSE 'mixed' END AS cell_type",
            f"{n_values_expr} AS n_values",
        )
    )


def _infer_common_schema(chunks: DataFrame) -> dict[str, str]:
    """Map each column of the most common header to a SQL type that fits its values across all workbooks."""
    named_chunks = chunks.where("size(rows) > 0").selectExpr(
        "upload_id",
        f"transform_values(header, (_, cell) -> {clean_name_expr('cell.text')}) AS names",
        "rows",
    )
    headers = (
        named_chunks.selectExpr("upload_id", "map_values(names) AS names")
        .distinct()
        .groupBy(F.sort_array("names"))
    )
    header_counts = headers.agg(
        F.expr("count(*) AS n_workbooks"), F.expr("min_by(names, upload_id) AS names")
    )
    most_common_header = header_counts.orderBy(
        F.desc("n_workbooks"), F.size("names"), "names"
    ).first()
    if most_common_header is None:
        raise ValueError("No workbook has rows on that sheet")
    columns = dict.fromkeys(most_common_header.names, "string")
    type_expr = """CASE WHEN every(cell.kind = 'number' AND try_cast(cell.text AS bigint) IS NOT NULL) THEN 'bigint'
                        WHEN every(cell.kind = 'number') THEN 'double'
                        WHEN every(cell.kind = 'boolean') THEN 'boolean'
                        WHEN every(cell.kind = 'date' AND length(cell.text) = 10) THEN 'date'
                        WHEN every(cell.kind = 'date') THEN 'timestamp_ntz'
                        ELSE 'string' END"""
    inferred_types = (
        named_chunks.selectExpr("names", "explode(rows) AS cells")
        .selectExpr("names", "explode(cells) AS (column_no, cell)")
        .selectExpr("names[column_no] AS name", "cell")
        .where(F.col("name").isin(list(columns)))
        .groupBy("name")
        .agg(F.expr(type_expr))
    )
    return columns | dict(inferred_types.collect())


def _with_row_counts(chunks: DataFrame) -> DataFrame:
    """Add each chunk's row offset (``before``) and its sheet's total number of data rows (``in_sheet``).

    The window shuffles only row counts, never cell data.
    """
    row_counts = chunks.selectExpr("upload_id", "piece", "size(rows) AS n").selectExpr(
        "upload_id",
        "piece",
        "sum(n) OVER (PARTITION BY upload_id ORDER BY piece) - n AS before",
        "sum(n) OVER (PARTITION BY upload_id) - n AS elsewhere",
    )
    with_counts = Lookup.measure(
        row_counts.where("elsewhere > 0"), ["upload_id", "piece"], "elsewhere"
    ).join(chunks)
    return with_counts.selectExpr(
        *chunks.columns,
        "coalesce(before, 0) AS before",
        "size(rows) + coalesce(elsewhere, 0) AS in_sheet",
    )


def scan_excel(
    uploads: DataFrame,
    sheet_name: str | None,
    columns: Mapping[str, str] | None = None,
    coerce_types: bool = False,
) -> Scan:
    """Read one sheet, by default the first, of the workbooks that have all ``columns`` (cleaned name to SQL type).

    Rows are keyed by ``upload_id`` and ``row_no``. A cell whose kind does not match its column's type is null,
    unless ``coerce_types`` is set. If ``columns`` is omitted, the schema is inferred from the most common header,
    mixed-type columns are read as strings, and a file with extra columns is read but also listed as rejected with
    their names. Files that yield no rows are rejected.
    """
    chunks = decode_sheets(_select_workbooks(uploads), make_sheet_selector(sheet_name))
    infer_schema = columns is None
    if infer_schema:
        columns = _infer_common_schema(chunks)

    def build_cast_expr(index: int, name: str) -> str:
        cell_expr = f"cells[places[{index}]]"
        expected_kind = literal(_SQL_TYPE_TO_CELL_KIND.get(columns[name], "number"))
        should_cast = (
            "true"
            if infer_schema or coerce_types
            else f"{cell_expr}.kind = {expected_kind}"
        )
        return f"if({should_cast}, try_cast({cell_expr}.text AS {columns[name]}), NULL) AS {quoted(name)}"

    header_expr = "transform(sequence(1, coalesce(array_max(map_keys(header)), 1)), column_no -> header[column_no].text)"
    clean_header_expr = (
        f"transform(map_values(header), cell -> {clean_name_expr('cell.text')})"
    )
    extra_columns_expr = f"nullif(array_join(array_except({clean_header_expr}, {array_literal(columns, 'string')}), ', '), '')"
    ignored_reason_expr = (
        f"concat({literal(IGNORED_COLUMNS_PREFIX)}, {extra_columns_expr})"
        if infer_schema
        else "NULL"
    )
    reason_expr = f"coalesce(reason, mismatch, if(in_sheet = 0, 'no data rows', NULL), {ignored_reason_expr})"
    chunks = with_column_positions(_with_row_counts(chunks), header_expr, columns)
    rows = chunks.selectExpr(
        "*", "posexplode(if(mismatch IS NULL, rows, NULL)) AS (place, cells)"
    )
    return Scan(
        rows.selectExpr(
            "upload_id",
            "before + place + 1 AS row_no",
            *[build_cast_expr(*indexed_name) for indexed_name in enumerate(columns)],
        ),
        select_rejected_files(chunks.where("piece = 0"), reason_expr),
    )
