"""Sanitize column names, both in DataFrame schemas and in header rows still stored as data."""

from collections.abc import Sequence

from classmill.functions.sql import literal
from classmill.functions.values import trim_whitespace

# Characters that are replaced by an underscore in column names.
UNSAFE_CHARS = " /-"


def clean_name(name: str) -> str:
    """Trim the name and replace each unsafe character with an underscore. Idempotent."""
    return "".join("_" if char in UNSAFE_CHARS else char for char in name.strip())


def clean_name_expr(name: str) -> str:
    """Build the SQL expression equivalent to :func:`clean_name`."""
    return f"translate({trim_whitespace(name)}, {literal(UNSAFE_CHARS)}, {literal('_' * len(UNSAFE_CHARS))})"


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Clean the names and make them unique ignoring case, as Spark requires.

    The first occurrence keeps its name. Duplicates are suffixed with their column number, separated by
    a run of underscores that no name contains, so the suffix cannot cause a new collision.
    """
    cleaned_names = [clean_name(name) for name in names]
    separator = "_"
    while any(separator in name for name in cleaned_names):
        separator += "_"
    first_positions: dict[str, int] = {}
    return [
        (
            name
            if first_positions.setdefault(name.lower(), position) == position
            else f"{name}{separator}{position}"
        )
        for position, name in enumerate(cleaned_names, 1)
    ]
