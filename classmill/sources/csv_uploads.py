"""Parse uploaded CSV files: UTF-8, comma-separated, with a header row and one record per line.

Each file has its own header, so column order and spelling may vary between files. All
parsing uses Spark expressions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.names import clean_name_expr
from classmill.functions.sql import array_literal, literal, quoted
from classmill.functions.values import TYPE_PATTERNS, matches, parse_as
from classmill.operators.partitioning import repartition_if_small
from classmill.operators.prepare import DEFAULT_FEATURE_COUNT
from classmill.operators.profile import PREVIEW_ROWS
from classmill.sources.headers import with_column_positions
from classmill.sources.uploads import (
    CSV,
    Scan,
    filter_by_format,
    parse_in_chunks,
    text_lines_expr,
)

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'

# Types are widened within a family; a column that mixes families falls back to string.
_TYPE_FAMILIES = {
    "int": "number",
    "bigint": "number",
    "double": "number",
    "date": "time",
    "timestamp": "time",
}


def split_fields_expr(line: str) -> str:
    """Build an expression that splits a CSV line into unquoted fields. Unmatched quotes are kept as literal text."""
    quote, escaped_quote = literal('"'), literal('""')
    raw_fields = f"regexp_extract_all(concat({line}, ','), {literal(f'({_QUOTED_FIELD_PATTERN}|[^,]*+),')}, 1)"
    unquoted = f"replace(substr(raw, 2, length(raw) - 2), {escaped_quote}, {quote})"
    parsed_fields = f"transform({raw_fields}, raw -> if({matches('raw', _QUOTED_FIELD_PATTERN)}, {unquoted}, raw))"
    return f"if(contains({line}, {quote}), {parsed_fields}, split({line}, ',', -1))"


def split_header_and_lines(files_df: DataFrame) -> DataFrame:
    """Split each file into ``header`` fields (null for an empty file) and non-empty data ``lines``."""
    return files_df.selectExpr(
        "upload_id", "file_name", f"array_remove({text_lines_expr()}, '') AS all_lines"
    ).selectExpr(
        "upload_id",
        "file_name",
        f"{split_fields_expr('get(all_lines, 0)')} AS header",
        "slice(all_lines, 2, size(all_lines)) AS lines",
    )


def scan_csv(uploads: DataFrame, columns: Mapping[str, str]) -> Scan:
    """Read the CSV uploads that contain all ``columns`` (sanitized name to SQL type) into one table.

    Rows are keyed by ``upload_id`` and ``row_no``. Fields that are empty, missing or invalid for
    the column type become null. Files that produce no rows are rejected.
    """
    files_df = with_column_positions(
        split_header_and_lines(repartition_if_small(filter_by_format(uploads, CSV))),
        "header",
        columns,
    )
    reason_expr = "if(header IS NULL, 'no header line', coalesce(mismatch, if(size(lines) = 0, 'no data rows', NULL)))"
    rejection_expr = f"if({reason_expr} IS NULL, NULL, struct(file_name, {reason_expr} AS reason)) AS rejection"
    validated_df = files_df.selectExpr(
        "upload_id",
        "places",
        rejection_expr,
        "if(mismatch IS NULL, lines, NULL) AS lines",
    )
    cast_exprs = [
        f"{parse_as(f'get(fields, places[{i}] - 1)', data_type)} AS {quoted(name)}"
        for i, (name, data_type) in enumerate(columns.items())
    ]

    def parse_lines(lines_df: DataFrame) -> DataFrame:
        cells_expr = f"struct({', '.join(cast_exprs)}) AS cells"
        fields_df = lines_df.withColumn("fields", F.expr(split_fields_expr("line")))
        return fields_df.selectExpr(
            "upload_id", "row_no", cells_expr, "rejection", "postponed"
        )

    parsed_df = parse_in_chunks(validated_df, "row_no", parse_lines)
    return Scan(
        parsed_df.filter("rejection IS NULL").select("upload_id", "row_no", "cells.*"),
        parsed_df.filter("rejection IS NOT NULL").select("upload_id", "rejection.*"),
    )


def preview_files(uploads: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first data rows of each CSV upload, with one string per header field. Empty fields become null."""
    cells_expr = f"transform(sequence(0, width - 1), entry -> {parse_as('get(fields, entry)', 'string')})"
    return (
        split_header_and_lines(filter_by_format(uploads, CSV))
        .selectExpr(
            "upload_id",
            "size(header) AS width",
            f"posexplode(slice(lines, 1, {n_rows})) AS (place, line)",
        )
        .withColumn("fields", F.expr(split_fields_expr("line")))
        .selectExpr("upload_id", "place + 1L AS row_no", f"{cells_expr} AS cells")
    )


def sanitize_headers(uploads: DataFrame) -> DataFrame:
    """Sanitize and deduplicate header names using the rules in :mod:`classmill.functions.names`."""
    underscore_runs = f"regexp_extract_all(array_join(clean, ','), {literal('_+')}, 0)"
    max_run_length = (
        f"coalesce(array_max(transform({underscore_runs}, run -> length(run))), 0)"
    )
    name_window = "PARTITION BY upload_id, lower(name.clean)"
    suffix_expr = (
        f"if(place = min(place) OVER ({name_window}), '', concat(joint, place + 1))"
    )
    return (
        split_header_and_lines(filter_by_format(uploads, CSV))
        .selectExpr(
            "upload_id",
            "header",
            f"transform(header, field -> {clean_name_expr('field')}) AS clean",
        )
        .selectExpr(
            "upload_id",
            "header",
            "clean",
            f"repeat('_', {max_run_length} + 1) AS joint",
        )
        .selectExpr(
            "upload_id",
            "joint",
            "posexplode(arrays_zip(header, clean)) AS (place, name)",
        )
        .selectExpr(
            "upload_id",
            "place + 1 AS column_no",
            "name.header AS original_name",
            "name.clean AS clean_name",
            f"count(*) OVER ({name_window}) > 1 AS clashes",
            f"concat(name.clean, {suffix_expr}) AS unique_name",
        )
    )


def infer_columns(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file, and assign a default role.

    The first column is the target, the next eight are features and the rest are unused.
    """
    types = [*TYPE_PATTERNS, "string"]
    families = array_literal(
        [_TYPE_FAMILIES.get(name, name) for name in types], "string"
    )
    type_cases = " ".join(
        f"WHEN {parse_as('field', name)} IS NOT NULL THEN {rank}"
        for rank, name in enumerate(TYPE_PATTERNS)
    )

    def rank_field_types(lines_df: DataFrame) -> DataFrame:
        ranks_expr = f"transform({split_fields_expr('line')}, field -> CASE {type_cases} WHEN field != '' THEN {len(TYPE_PATTERNS)} END) AS ranks"
        return lines_df.selectExpr(
            "upload_id",
            "if(coalesce(row_no, 1) = 1, header, NULL) AS names",
            ranks_expr,
            "postponed",
        )

    type_expr = f"if({families}[narrowest] = {families}[widest], {array_literal(types, 'string')}[widest], 'string')"
    role_expr = f"""CASE WHEN column_no = 1 THEN 'target'
                    WHEN column_no > {1 + DEFAULT_FEATURE_COUNT} THEN 'unused'
                    WHEN data_type IN ('int', 'bigint', 'double') THEN 'numeric'
                    ELSE 'categorical' END"""
    return (
        parse_in_chunks(
            split_header_and_lines(
                repartition_if_small(filter_by_format(uploads, CSV))
            ),
            "row_no",
            rank_field_types,
        )
        .selectExpr(
            "upload_id",
            "coalesce(names, array()) AS names",
            "coalesce(ranks, array()) AS ranks",
        )
        .selectExpr(
            "upload_id", "posexplode(arrays_zip(names, ranks)) AS (place, cell)"
        )
        .selectExpr("upload_id", "place", "cell.names AS name", "cell.ranks AS rank")
        .groupBy("upload_id", "place")
        .agg(
            F.expr("max(name) AS column_name"),
            F.expr("min(rank) AS narrowest"),
            F.expr("max(rank) AS widest"),
        )
        .filter("column_name IS NOT NULL")
        .selectExpr(
            "upload_id",
            "place + 1 AS column_no",
            "column_name",
            f"{type_expr} AS data_type",
        )
        .withColumn("column_role", F.expr(role_expr))
    )
