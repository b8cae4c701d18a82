"""Uploads: a DataFrame with one whole file per row, as ``upload_id``, ``file_name`` and ``file_bytes``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from classmill.functions.sql import literal, once, struct_of
from classmill.operators.partitioning import repartition_work_items
from classmill.storage import materialize

CSV = "CSV"
EXCEL = "EXCEL"
LIBSVM = "LIBSVM"

# The file format for each supported file extension.
SUFFIX_TO_FORMAT = {
    "csv": CSV,
    "xlsx": EXCEL,
    "xls": EXCEL,
    "txt": LIBSVM,
    "data": LIBSVM,
    "libsvm": LIBSVM,
}

ROW_KEYS = ("upload_id", "row_no")
LINES_PER_PIECE = 2000


@dataclass(frozen=True)
class Scan:
    """A reader's result: the valid rows, and the rejected input with a ``reason``."""

    rows: DataFrame
    rejected: DataFrame


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under a path or glob as uploads, using each file's full path as its id."""
    files = spark.read.format("binaryFile").load(path)
    return files.selectExpr(
        "path AS upload_id",
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS uploaded_at",
        "content AS file_bytes",
    )


def suffix(bare_names: bool = False) -> str:
    """Return a SQL expression for the lowercase extension of ``file_name`` (the text after the last dot).

    A name without a dot yields null, unless ``bare_names`` is set, in which case the whole name is used.
    """
    extension_expr = "lower(substring_index(file_name, '.', -1))"
    return (
        extension_expr
        if bare_names
        else f"if(contains(file_name, '.'), {extension_expr}, NULL)"
    )


def file_format(bare_names: bool = False) -> str:
    """Return a SQL expression that maps an upload's extension to its format, or to null if unsupported."""
    cases = " ".join(
        f"WHEN {literal(extension)} THEN {literal(format_name)}"
        for extension, format_name in SUFFIX_TO_FORMAT.items()
    )
    return f"CASE {suffix(bare_names)} {cases} END"


def filter_by_format(
    uploads: DataFrame, format_name: str, bare_names: bool = False
) -> DataFrame:
    """Return the uploads whose extension maps to the given format."""
    return uploads.filter(f"{file_format(bare_names)} = {literal(format_name)}")


def reject_other_formats(uploads: DataFrame, *format_names: str) -> DataFrame:
    """Return a rejection row for each upload that matches none of the given formats."""
    unsupported = uploads.filter(
        f"({file_format()} IN ({', '.join(map(literal, format_names))})) IS NOT TRUE"
    )
    return unsupported.selectExpr(
        "upload_id", "file_name", "'unsupported file type' AS reason"
    )


def select_rejected_files(files: DataFrame, reason: str) -> DataFrame:
    """Return the files for which the SQL expression ``reason`` is not null."""
    return files.selectExpr(
        "upload_id", "file_name", f"{once(reason)} AS reason"
    ).filter("reason IS NOT NULL")


def text_lines_expr() -> str:
    """Return a SQL expression that splits an upload's UTF-8 text into lines, stripping the BOM and line endings."""
    text_expr = "string(if(substr(file_bytes, 1, 3) = X'EFBBBF', substr(file_bytes, 4), file_bytes))"
    crlf, lf = literal("\r\n"), literal("\n")
    return f"split(replace({text_expr}, {crlf}, {lf}), {lf}, -1)"


def parse_in_chunks(
    files: DataFrame, number: str, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Explode the ``lines`` array, apply ``parse`` and materialize the result, reading the files only once.

    ``parse`` receives the other columns, the ``line`` and its 1-based position in the column named by ``number``;
    a file without lines yields one row in which both are null. It must preserve every row and the ``postponed``
    column. A file's first chunk is parsed in the task that reads it. Only the remaining chunks of a large file are
    shuffled, so that they are parsed in parallel.
    """
    passthrough_cols = [name for name in files.columns if name != "lines"]
    starts_expr = f"sequence(1, greatest(size(lines), 1), {LINES_PER_PIECE})"
    chunks_expr = f"transform({starts_expr}, start -> struct(start AS start, slice(lines, start, {LINES_PER_PIECE}) AS lines))"

    def parse_chunks(chunks: DataFrame, condition: str) -> DataFrame:
        deferred_expr = (
            f"if({condition}, NULL, {struct_of(chunks.columns)}) AS postponed"
        )
        lines = chunks.selectExpr("*", deferred_expr).selectExpr(
            *passthrough_cols,
            "start",
            "postponed",
            f"posexplode_outer(if({condition}, lines, NULL)) AS (place, line)",
        )
        return materialize(
            parse(
                lines.selectExpr(
                    *passthrough_cols,
                    f"bigint(start) + place AS {number}",
                    "line",
                    "postponed",
                )
            )
        )

    parsed = parse_chunks(
        files.selectExpr(*passthrough_cols, f"inline({chunks_expr})"), "start = 1"
    )
    deferred_chunks = parsed.filter("postponed IS NOT NULL").select("postponed.*")
    if n_deferred := deferred_chunks.count():
        parsed = parsed.filter("postponed IS NULL").union(
            parse_chunks(
                repartition_work_items(
                    deferred_chunks, n_deferred, "upload_id", "start"
                ),
                "true",
            )
        )
    return parsed.drop("postponed")
