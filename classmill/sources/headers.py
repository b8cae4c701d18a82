"""Match each file's header against a table's required columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from classmill.functions.names import clean_name_expr
from classmill.functions.sql import array_literal, once

# Prefixes of the reasons reported when a file is fully or partially rejected.
MISSING_COLUMNS_PREFIX = "missing columns: "
IGNORED_COLUMNS_PREFIX = "read without the columns: "


def with_column_positions(
    files: DataFrame, header_expr: str, required_columns: Iterable[str]
) -> DataFrame:
    """Add ``places`` and ``mismatch``, given a SQL expression for a file's array of header fields.

    For each required column, ``places`` holds the 1-based position of the first field whose cleaned name matches,
    or 0 if there is none. ``mismatch`` is a rejection reason listing the missing columns, or null if none are missing.
    """
    required_expr = array_literal(required_columns, "string")
    clean_header_expr = f"transform({header_expr}, field -> {clean_name_expr('field')})"
    missing_expr = (
        f"array_join(filter({required_expr}, (name, entry) -> places[entry] = 0), ', ')"
    )
    return (
        files.selectExpr("*", f"{once(clean_header_expr)} AS clean")
        .selectExpr(
            *files.columns,
            f"transform({required_expr}, name -> int(array_position(clean, name))) AS places",
        )
        .selectExpr(
            "*",
            f"if(array_contains(places, 0), concat('{MISSING_COLUMNS_PREFIX}', {missing_expr}), NULL) AS mismatch",
        )
    )
