"""Shared DuckDB SQL fragments. These are straightforward reference queries and are never run by Spark."""

from collections.abc import Sequence

from classmill.operators.prepare import Roles, Task

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def is_train_sql(keys: Sequence[str], seed: str = "42") -> str:
    return f"('0x' || substr(md5(concat_ws(':', {seed}, {', '.join(keys)})), 1, 8))::BIGINT / 4294967296 < 0.7"


def finite_sql(column: str) -> str:
    return f"CASE WHEN isfinite(({column})::DOUBLE) THEN ({column})::DOUBLE END"


def median_sql(column: str) -> str:
    return f"quantile_disc({finite_sql(column)}, 0.5)"


def category_sql(column: str) -> str:
    return f"coalesce({column}::VARCHAR, 'Unknown')"


def stripped_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def labelled_sql(table: str, task: Task) -> str:
    """Build a subquery of labelled rows, with a ``trains`` flag marking the training split."""
    return f"(SELECT *, {is_train_sql(task.keys)} AS trains FROM {table} WHERE {task.target} IS NOT NULL)"


def imputed_sql(column: str, labelled_table: str) -> str:
    """Build an expression that imputes a numeric column with its median in ``labelled_table``."""
    return f"coalesce({finite_sql(column)}, (SELECT {median_sql(column)} FROM {labelled_table}), 0)"


def prepared_sql(
    table: str, task: Task, roles: Roles, partition_by: str = "true"
) -> str:
    """Build a subquery of labelled rows with imputed features and ``class_size``, computed per ``partition_by``."""
    numeric_exprs = [
        f"coalesce({finite_sql(name)}, {median_sql(name)} OVER (PARTITION BY {partition_by}), 0) AS {name}"
        for name in roles.numeric
    ]
    categorical_exprs = [
        f"{category_sql(name)} AS {name}" for name in roles.categorical
    ]
    return f"""(
        SELECT {", ".join([*task.keys, task.target, *numeric_exprs, *categorical_exprs])}, trains,
            count(*) OVER (PARTITION BY {partition_by}, {task.target}) AS class_size
        FROM {labelled_sql(table, task)})"""


def unpivot_categories_sql(table: str, features: Sequence[str], id_columns: str) -> str:
    """Build a subquery that unpivots categorical columns into ``feature`` and ``category`` rows."""
    categorical_exprs = ", ".join(map(category_sql, features))
    return f"(SELECT {id_columns}, unnest({list(features)}) AS feature, unnest([{categorical_exprs}]) AS category FROM {table})"


def vocabulary_sql(labelled_table: str, features: Sequence[str]) -> str:
    return f"""(
        SELECT feature, category, count(*) AS n_rows,
            (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT AS category_index
        FROM {unpivot_categories_sql(labelled_table, features, "trains")}
        WHERE trains
        GROUP BY feature, category)"""


def knn_votes_sql(
    queries: str,
    keys: Sequence[str],
    task: Task,
    roles: Roles,
    k: str = "5",
    on: str = "true",
) -> str:
    """Count ``votes`` per ``class`` among each query's k nearest training rows in ``prepared``; ``wins`` flags the winner."""
    numeric_terms = [f"pow(q.{name} - t.{name}, 2)" for name in roles.numeric]
    squared_distance = " + ".join(
        [
            *numeric_terms,
            *(f"2 * (q.{name} <> t.{name})::INT" for name in roles.categorical),
        ]
    )
    query_keys = ", ".join(f"q.{key}" for key in keys)
    neighbor_keys = ", ".join(f"t.{key}" for key in task.keys)
    return f"""(
        SELECT {query_keys}, class, count(*) AS votes,
            row_number() OVER (PARTITION BY {query_keys} ORDER BY count(*) DESC, class_size DESC, class) = 1 AS wins
        FROM (SELECT {query_keys}, t.{task.target} AS class, t.class_size
              FROM {queries} q JOIN prepared t ON t.trains AND {on}
              QUALIFY row_number() OVER (PARTITION BY {query_keys} ORDER BY {squared_distance}, {neighbor_keys}) <= {k}
                  AND count(*) OVER (PARTITION BY {query_keys}) >= {k}) q
        GROUP BY {query_keys}, class, class_size)"""


TEST_ROWS_SQL = "(FROM prepared WHERE NOT trains)"


def parsed_lines_sql(table: str, text_column: str) -> str:
    """Parse LIBSVM lines into ``status``, ``label``, ``places`` (raw feature indices) and ``feature_values``."""
    return f"""(
        SELECT *, CASE
            WHEN stripped = '' OR starts_with(stripped, '#') THEN 'skipped'
            WHEN NOT regexp_full_match(tokens[1], '{NUMBER_PATTERN}') OR NOT isfinite(label) THEN 'bad_label'
            WHEN len([p FOR p IN tokens[2:] IF NOT regexp_full_match(p, '[0-9]+:{NUMBER_PATTERN}')]) > 0
              OR len([v FOR v IN feature_values IF NOT isfinite(v)]) > 0 THEN 'bad_pair'
            WHEN list_min(places) < 1 OR list_max(places) > 2147483647
              OR places <> list_sort(list_distinct(places)) THEN 'bad_index'
            ELSE 'valid' END AS status
        FROM (SELECT *, try_cast(tokens[1] AS DOUBLE) AS label,
                  [try_cast(split_part(p, ':', 1) AS DOUBLE) FOR p IN tokens[2:]] AS places,
                  [try_cast(split_part(p, ':', 2) AS DOUBLE) FOR p IN tokens[2:]] AS feature_values
              FROM (SELECT *, {stripped_sql(text_column)} AS stripped, regexp_split_to_array(stripped, ' +') AS tokens
                    FROM {table})))"""


VALID_LINES_SQL = (
    f"(FROM {parsed_lines_sql('libsvm_lines', 'line_text')} WHERE status = 'valid')"
)
