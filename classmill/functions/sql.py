"""Safely render column names and values as SQL.

Expressions over tables with hundreds of columns are built as SQL strings, because that takes one JVM
call per expression whereas the Column API takes several per operator.
"""

import math
import re
from collections.abc import Iterable

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _.,:;=()/+-]*")


def quoted(name: str) -> str:
    """Quote ``name`` as a top-level column identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bool | int | float | None) -> str:
    """Build a literal. Text with special characters is hex-encoded to avoid escape and ``${variable}`` expansion."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value).lower()


def array_of(expressions: Iterable[str], element_type: str) -> str:
    """Build an array expression, cast so that it has the right type even when empty."""
    return f"CAST(array({', '.join(expressions)}) AS array<{element_type}>)"


def array_literal(values: Iterable, element_type: str) -> str:
    """Build a typed array of literals."""
    return array_of(map(literal, values), element_type)


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct from the given columns."""
    return f"struct({', '.join(map(quoted, columns))})"


def once(expression: str) -> str:
    """Wrap an expensive expression in a generator so that it is evaluated only once per row.

    Spark inlines ordinary column expressions into downstream filters and lambdas, but does not inline generators.
    """
    return f"explode(array({expression}))"


def partition_by(columns: Iterable[str]) -> str:
    """Build a window's PARTITION BY clause. With no columns, all rows form one partition."""
    return f"PARTITION BY {', '.join(map(quoted, columns)) or 'true'}"
