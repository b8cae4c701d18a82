"""Read LIBSVM text: a label followed by ``index:value`` pairs with strictly increasing, 1-based indices.

Spark's built-in reader fails on the first malformed line and does not track line numbers, so lines are
validated and parsed here with Spark SQL expressions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.sql import literal, once, quoted
from classmill.functions.values import (
    DECIMAL_PATTERN,
    MAX_INT,
    is_finite,
    matches,
    trim_whitespace,
)
from classmill.operators.partitioning import repartition_if_small
from classmill.sources.uploads import (
    LIBSVM,
    Scan,
    filter_by_format,
    parse_in_chunks,
    text_lines_expr,
)

LINE_KEYS = ("upload_id", "line_no")

# A LIBSVM file always has two columns: a label and a feature vector.
LIBSVM_COLUMN_COUNT = 2

IS_VALID = "status = 'valid'"
IS_MALFORMED = "status NOT IN ('valid', 'skipped')"


def parse_lines(lines: DataFrame, text_col: str) -> DataFrame:
    """Add a ``status`` to every line, and ``label``, 0-based ``indices`` and ``feature_values`` to valid ones.

    The status is the first match among ``skipped`` (blank or comment), ``bad_label``, ``bad_pair``,
    ``bad_index`` and ``valid``.
    """
    input_cols = [quoted(name) for name in lines.columns]

    def extract_numbers(pattern: str) -> str:
        return f"if(_paired, CAST(regexp_extract_all(_line, {literal(pattern)}, 1) AS array<double>), NULL)"

    first_token = "substring_index(_line, ' ', 1)"
    status_expr = f"""CASE WHEN _line = '' OR startswith(_line, '#') THEN 'skipped'
        WHEN {is_finite('_label')} IS NOT TRUE THEN 'bad_label'
        WHEN _values IS NULL OR greatest(array_max(_values), -array_min(_values)) = double('inf') THEN 'bad_pair'
        WHEN array_min(_indices) < 1 OR array_max(_indices) > {MAX_INT}
          OR _indices != sort_array(array_distinct(_indices)) THEN 'bad_index'
        ELSE 'valid' END"""
    return (
        lines.selectExpr(*input_cols, f"{trim_whitespace(quoted(text_col))} AS _line")
        .selectExpr(
            "*",
            f"{matches('_line', f'[^ ]++(?: ++[0-9]++:{DECIMAL_PATTERN})*+')} AS _paired",
        )
        .selectExpr(
            "*",
            f"if({matches(first_token, DECIMAL_PATTERN)}, double({first_token}), NULL) AS _label",
            f"{extract_numbers(' ([0-9]++):')} AS _indices",
            f"{extract_numbers(' [0-9]++:([^ ]++)')} AS _values",
        )
        .selectExpr("*", f"{once(status_expr)} AS status")
        .selectExpr(
            *input_cols,
            "status",
            f"if({IS_VALID}, _label, NULL) AS label",
            f"if({IS_VALID}, transform(_indices, index -> int(index) - 1), NULL) AS indices",
            f"if({IS_VALID}, _values, NULL) AS feature_values",
        )
    )


def parse_vectors(lines: DataFrame, text_col: str) -> DataFrame:
    """Apply :func:`parse_lines`, then null out the raw text of valid lines to avoid storing the data twice."""
    return parse_lines(lines, text_col).withColumn(
        text_col, F.expr(f"if({IS_VALID}, NULL, {quoted(text_col)})")
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse every line with :func:`parse_vectors` and materialize the result; ``line_no`` is 1-based per file."""
    lines = repartition_if_small(files).selectExpr(
        "upload_id", "file_name", f"{text_lines_expr()} AS lines"
    )
    return parse_in_chunks(
        lines, "line_no", lambda numbered_lines: parse_vectors(numbered_lines, "line")
    )


def vector_width(vectors: DataFrame) -> int:
    """Return the smallest vector size that fits every feature index."""
    return vectors.selectExpr("coalesce(max(array_max(indices)) + 1, 0)").first()[0]


def split_valid_and_malformed(lines: DataFrame, *keys: str) -> Scan:
    """Split parsed lines into keyed, labelled sparse vectors and malformed lines."""
    vector_cols = ("label", "indices", "feature_values")
    rejected = (
        lines.filter(IS_MALFORMED)
        .drop(*vector_cols)
        .withColumnRenamed("status", "reason")
    )
    return Scan(lines.filter(IS_VALID).select(*keys, *vector_cols), rejected)


def scan_libsvm(uploads: DataFrame) -> Scan:
    """Read all LIBSVM uploads. Rows are keyed by ``upload_id`` and ``line_no``."""
    return split_valid_and_malformed(
        parse_files(filter_by_format(uploads, LIBSVM)), *LINE_KEYS
    )
