"""SQL expressions that convert raw values to numbers, categories, class ids and typed fields."""

from classmill.functions.sql import literal

UNKNOWN = "Unknown"
MAX_INT = 2**31 - 1

# The characters that Python's str.strip removes; there is no whitespace above U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Possessive quantifiers keep matching linear and avoid stack overflows on long strings.
INTEGER_PATTERN = r"[+-]?+[0-9]++"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The pattern a string must match to parse as each type, ordered from narrowest type to widest.
TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": f"{DECIMAL_PATTERN}|NaN",
    "boolean": "(?i:true|false)",
    "date": DATE_PATTERN,
    "timestamp": DATE_PATTERN + r"(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def parse_as(text: str, data_type: str) -> str:
    """Parse a string as ``data_type``; null if it is empty or does not match the type's format."""
    if data_type == "string":
        return f"if({text} = '', NULL, {text})"
    cast_expr = f"try_cast({text} AS {data_type})"
    return (
        f"if({matches(text, TYPE_PATTERNS[data_type])}, {cast_expr}, NULL)"
        if data_type in TYPE_PATTERNS
        else cast_expr
    )


def is_finite(number: str) -> str:
    """Check that a number is neither NaN nor infinite; null for null input. Spark orders NaN above infinity."""
    return f"(abs({number}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Cast to double; null if the value is missing (null, NaN, infinite or non-numeric)."""
    number = f"try_cast({value} AS double)"
    return f"if({is_finite(number)}, {number}, NULL)"


def fill_missing(value: str, fill_value: str) -> str:
    """Cast to double, replacing missing values with ``fill_value``."""
    return f"coalesce({finite_or_null(value)}, {fill_value})"


def category(value: str) -> str:
    """Cast to string. Nulls become ``Unknown`` and so share a category with actual ``Unknown`` values."""
    return f"coalesce(string({value}), {literal(UNKNOWN)})"


def truncate_to_int(number: str) -> str:
    """Truncate toward zero; null if the result overflows a 32-bit int."""
    return f"if({number} > {-MAX_INT - 2}D AND {number} < {MAX_INT + 1}D, int({number}), NULL)"


def exact_int_or_null(number: str) -> str:
    """Cast to int; null unless the value is an integer that fits in 32 bits."""
    return f"if({truncate_to_int(number)} = {number}, {truncate_to_int(number)}, NULL)"


def class_id(number: str) -> str:
    """Cast to a class index; null unless the value is a non-negative 32-bit integer."""
    return f"if({number} >= 0, {exact_int_or_null(number)}, NULL)"
