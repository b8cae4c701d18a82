"""DuckDB reference queries for :mod:`.reading`."""

from classmill.queries.datasets import GRAIN_ROLES, RENEWAL_COLUMNS
from classmill.queries.shared_sql import (
    NUMBER_PATTERN,
    finite_sql,
    parsed_lines_sql,
    stripped_sql,
)

_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": f"{NUMBER_PATTERN}|NaN",
    "boolean": "(?i)true|false",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
    "string": "(?s).+",
}

_TEXT_LINES_SQL = r"regexp_split_to_array(regexp_replace(decode(file_bytes), '^\x{FEFF}', ''), '\r?\n')"


def _strict_cast_sql(expr: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_TYPE_PATTERNS[data_type]}') THEN try_cast({expr} AS {data_type}) END"


def _clean_name_sql(name: str) -> str:
    return f"regexp_replace({stripped_sql(name)}, '[ /-]', '_', 'g')"


def _renewal_column_sql(name: str) -> str:
    field_expr = f"fields[list_position(names, '{name}')]"
    return f"{_strict_cast_sql(field_expr, RENEWAL_COLUMNS[name])} AS {name}"


def _entry_field_sql(name: str) -> str:
    field_expr = f"(record ->> '{name}')"
    if name in GRAIN_ROLES.numeric:
        return f"{finite_sql(_strict_cast_sql(stripped_sql(field_expr), 'double'))} AS {name}"
    return f"if(json_type(record, '{name}') IN ('ARRAY', 'OBJECT'), NULL, {field_expr}) AS {name}"


# Split every non-empty line of the CSV uploads into fields. The header has row_no 0.
_CSV_LINES_SQL = f"""(
    SELECT upload_id, row_no,
        [if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1)::BIGINT - 1 AS row_no
          FROM (SELECT upload_id, [l FOR l IN {_TEXT_LINES_SQL} IF l <> ''] AS lines
                FROM uploads WHERE lower(file_name) LIKE '%.csv')))"""

_CSV_FIELDS_SQL = f"""(
    SELECT upload_id, row_no, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS field
    FROM {_CSV_LINES_SQL})"""

RENEWAL_ROWS_SQL = f"""
    SELECT upload_id, row_no, {", ".join(map(_renewal_column_sql, RENEWAL_COLUMNS))}
    FROM {_CSV_LINES_SQL}
    JOIN (SELECT upload_id, [{_clean_name_sql("f")} FOR f IN fields] AS names FROM {_CSV_LINES_SQL} WHERE row_no = 0)
        USING (upload_id)
    WHERE row_no > 0 AND list_has_all(names, {list(RENEWAL_COLUMNS)})"""

CSV_PREVIEW_SQL = f"""
    SELECT upload_id, row_no, [nullif(fields[i], '') FOR i IN generate_series(1, width)] AS cells
    FROM {_CSV_LINES_SQL}
    JOIN (SELECT upload_id, len(fields) AS width FROM {_CSV_LINES_SQL} WHERE row_no = 0) USING (upload_id)
    WHERE row_no BETWEEN 1 AND 30"""

SANITIZED_NAMES_SQL = f"""
    WITH names AS (SELECT *, {_clean_name_sql("field")} AS clean_name FROM {_CSV_FIELDS_SQL} WHERE row_no = 0),
    runs AS (SELECT *, list_max([len(run) FOR run IN regexp_extract_all(clean_name, '_+')]) AS longest FROM names),
    joints AS (SELECT *, repeat('_', 1 + coalesce(max(longest) OVER (PARTITION BY upload_id), 0)) AS joint FROM runs)
    SELECT upload_id, column_no, field AS original_name, clean_name, count(*) OVER namesakes > 1 AS clashes,
        if(column_no = min(column_no) OVER namesakes, clean_name, clean_name || joint || column_no) AS unique_name
    FROM joints
    WINDOW namesakes AS (PARTITION BY upload_id, lower(clean_name))"""

_TYPE_INFERENCE_CASES_SQL = " ".join(
    f"WHEN bool_and({_strict_cast_sql('field', data_type)} IS NOT NULL) THEN '{data_type}'"
    for data_type in _TYPE_PATTERNS
)

COLUMN_TYPES_SQL = f"""
    WITH types AS (
        SELECT upload_id, column_no, CASE {_TYPE_INFERENCE_CASES_SQL} END AS found
        FROM {_CSV_FIELDS_SQL} WHERE row_no > 0 AND field <> '' GROUP BY upload_id, column_no)
    SELECT upload_id, column_no, field AS column_name, coalesce(found, 'string') AS data_type,
        CASE WHEN column_no = 1 THEN 'target'
             WHEN column_no > 9 THEN 'unused'
             WHEN found IN ('int', 'bigint', 'double') THEN 'numeric'
             ELSE 'categorical' END AS column_role
    FROM {_CSV_FIELDS_SQL} LEFT JOIN types USING (upload_id, column_no)
    WHERE row_no = 0"""

_LIBSVM_LINES_SQL = f"""(
    SELECT upload_id, generate_subscripts(lines, 1)::BIGINT AS line_no, unnest(lines) AS line
    FROM (SELECT upload_id, {_TEXT_LINES_SQL} AS lines
          FROM uploads WHERE regexp_matches(lower(file_name), '[.](txt|data|libsvm)$')))"""

SPARSE_VECTORS_SQL = f"""
    SELECT upload_id, line_no, label, coalesce(max(list_max(places)) OVER (), 0)::INT AS width,
        [place::INT - 1 FOR place IN places] AS indices, feature_values
    FROM {parsed_lines_sql(_LIBSVM_LINES_SQL, "line")}
    WHERE status = 'valid'"""

DENSE_VECTORS_SQL = f"""
    SELECT upload_id, line_no, label,
        [coalesce(feature_values[list_position(indices, slot)], 0) FOR slot IN range(width)] AS features
    FROM ({SPARSE_VECTORS_SQL})"""

LINE_STATUS_SQL = f"""
    SELECT line_id, status, if(status = 'valid', len(places), NULL)::INT AS n_pairs,
        if(status = 'valid', coalesce(list_max(places), 0), NULL)::INT AS max_index
    FROM {parsed_lines_sql("libsvm_lines", "line_text")}"""

TYPED_ENTRIES_SQL = f"""
    SELECT entry_id, if(record IS NULL, 'unreadable', 'ok') AS status, {", ".join(map(_entry_field_sql, GRAIN_ROLES.features))}
    FROM (SELECT entry_id,
              if(json_valid(payload) AND starts_with({stripped_sql("payload")}, '{{'), payload, NULL) AS record
          FROM manual_entries)"""
