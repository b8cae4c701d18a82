"""Parse manually entered records: JSON objects that map feature names to values."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from classmill.functions.sql import literal, once, quoted
from classmill.functions.values import finite_or_null, parse_as, trim_whitespace
from classmill.operators.prepare import Roles
from classmill.sources.tables import create_local_df
from classmill.sources.uploads import Scan

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Match the text since the previous match, followed by the next JSON number outside a string.
_BEFORE_NUMBER_PATTERN = r'(?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+'
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_NEXT_NUMBER_PATTERN = (
    rf"\G({_BEFORE_NUMBER_PATTERN})({_NUMBER_PATTERN})(?=\s*+[,\]}}])"
)


def _with_record(entries: DataFrame, roles: Roles, payload_col: str) -> DataFrame:
    """Add ``_record``, a struct of the features as strings; null unless the payload is exactly one JSON object."""
    payload_expr = quoted(payload_col)
    fields_ddl = ", ".join(
        f"{quoted(name)}: string" for name in (*roles.features, "_seal")
    )
    # Spark reformats numbers that it reads as strings, so quote them first to preserve the original text.
    with_quoted_numbers = f"regexp_replace({payload_expr}, {literal(_NEXT_NUMBER_PATTERN)}, {literal('$1"$2"')})"
    # Spark's parser ignores content after the first value. To detect it, wrap the payload in an array that
    # must end with a sentinel. The sentinel holds the payload's own hash, so no payload can contain it.
    with_sentinel = f"""concat('[', {with_quoted_numbers}, ',{{"_seal":"', md5({payload_expr}), '"}}]')"""
    items_expr = f"from_json({with_sentinel}, {literal(f'array<struct<{fields_ddl}>>')}, {_STRICT_JSON_OPTIONS})"
    is_object = f"startswith({trim_whitespace(payload_expr)}, '{{') AND size(_items) = 2 AND get(_items, 1)._seal = md5({payload_expr})"
    with_items = entries.selectExpr("*", f"{once(items_expr)} AS _items")
    return with_items.selectExpr(
        "*", f"if({is_object}, get(_items, 0), NULL) AS _record"
    )


def _typed_feature_exprs(roles: Roles, payload_col: str) -> list[str]:
    """Build SQL expressions that extract the typed features from ``_record``."""

    def build_numeric_expr(name: str) -> str:
        return f"{finite_or_null(parse_as(trim_whitespace(f'_record.{name}'), 'double'))} AS {name}"

    def build_categorical_expr(name: str) -> str:
        # Read as text, an array or object looks like a string containing one; check the JSON type only in that case.
        json_type = f"schema_of_variant(from_json({quoted(payload_col)}, {literal(f'{name} variant')}).{name})"
        is_scalar = (
            f"left(_record.{name}, 1) NOT IN ('[', '{{') OR {json_type} = 'STRING'"
        )
        return f"if({is_scalar}, _record.{name}, NULL) AS {name}"

    return [build_numeric_expr(quoted(name)) for name in roles.numeric] + [
        build_categorical_expr(quoted(name)) for name in roles.categorical
    ]


def parse_records(
    entries: DataFrame, keys: Sequence[str], roles: Roles, payload_col: str = "payload"
) -> DataFrame:
    """Parse each entry into a row with a ``status`` (``ok`` or ``unreadable``) and one column per feature.

    Numeric features accept finite numbers, including numeric strings. Categorical features keep strings
    unchanged, and numbers and booleans as their JSON text. Any other value makes only that feature null.
    """
    status_expr = "if(_record IS NULL, 'unreadable', 'ok') AS status"
    return _with_record(entries, roles, payload_col).selectExpr(
        *map(quoted, keys), status_expr, *_typed_feature_exprs(roles, payload_col)
    )


def scan_records(
    entries: DataFrame, keys: Sequence[str], roles: Roles, payload_col: str = "payload"
) -> Scan:
    """Split entries into valid rows, typed as in :func:`parse_records`, and rejected rows with their original columns."""
    records = _with_record(entries, roles, payload_col)
    return Scan(
        records.filter("_record IS NOT NULL").selectExpr(
            *map(quoted, keys), *_typed_feature_exprs(roles, payload_col)
        ),
        records.filter("_record IS NULL").selectExpr(
            *map(quoted, entries.columns), "'not a JSON object' AS reason"
        ),
    )


def make_records(
    spark: SparkSession, records: Iterable[Mapping], roles: Roles
) -> DataFrame:
    """Create a small DataFrame from Python mappings, typed like the training features and keyed by ``record_no``."""

    def serialize_record(record: Mapping) -> str:
        valid_fields = {
            name: value
            for name, value in record.items()
            if not isinstance(value, float) or math.isfinite(value)
        }
        return json.dumps(valid_fields, default=str)

    entries = create_local_df(
        spark,
        enumerate(map(serialize_record, records), 1),
        "record_no bigint, payload string",
    )
    return scan_records(entries, ["record_no"], roles).rows
