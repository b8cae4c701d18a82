"""DuckDB reference queries for :mod:`.jobs`."""

from classmill.queries.datasets import (
    GRAIN_ROLES,
    RENEWAL_ROLES,
    RENEWAL_TASK,
    VARIETY_TASK,
)
from classmill.queries.neighbors_sql import PREPARED_GRAIN_SQL
from classmill.queries.reading_sql import (
    DENSE_VECTORS_SQL,
    RENEWAL_ROWS_SQL,
    TYPED_ENTRIES_SQL,
)
from classmill.queries.shared_sql import (
    TEST_ROWS_SQL,
    category_sql,
    imputed_sql,
    labelled_sql,
    prepared_sql,
    is_train_sql,
    knn_votes_sql,
)

_CUSTOMERS_SQL = f"({RENEWAL_ROWS_SQL})"
_LABELLED_GRAIN_SQL = labelled_sql("grain_samples", VARIETY_TASK)

KNN_RENEWAL_PREDICTIONS_SQL = f"""
    WITH prepared AS MATERIALIZED {prepared_sql(_CUSTOMERS_SQL, RENEWAL_TASK, RENEWAL_ROLES)},
    classes AS (
        SELECT list(renewed ORDER BY class_size DESC, renewed)[2] AS class_1
        FROM (SELECT DISTINCT renewed, class_size FROM prepared WHERE trains))
    SELECT upload_id, row_no, renewed AS actual, max(class) FILTER (wins) AS predicted,
        sum(votes * (class = class_1)::INT) / 5 AS probability_class_1
    FROM {knn_votes_sql(TEST_ROWS_SQL, [*RENEWAL_TASK.keys, "renewed"], RENEWAL_TASK, RENEWAL_ROLES)}, classes
    GROUP BY ALL"""

KNN_LIBSVM_PREDICTIONS_SQL = f"""
    WITH lines AS MATERIALIZED (
        SELECT *, try_cast(trunc(label) AS INT) AS class, {is_train_sql(["upload_id", "line_no"])} AS trains
        FROM ({DENSE_VECTORS_SQL}) WHERE class IS NOT NULL),
    voters AS (
        SELECT q.upload_id, q.line_no, q.class AS actual, t.class
        FROM lines q JOIN lines t ON t.trains AND NOT q.trains
        QUALIFY row_number() OVER (PARTITION BY q.upload_id, q.line_no
                                   ORDER BY list_distance(q.features, t.features), t.upload_id, t.line_no) <= 5)
    SELECT upload_id, line_no, actual, first(class ORDER BY votes DESC, class) AS predicted,
        sum(votes * (class = class_1)::INT) / 5 AS probability_class_1
    FROM (SELECT *, count(*) AS votes FROM voters GROUP BY ALL),
        (SELECT list_sort(list(DISTINCT class))[2] AS class_1 FROM lines WHERE trains)
    GROUP BY ALL"""

ACCURACY_PER_UPLOAD_SQL = f"""
    WITH prepared AS MATERIALIZED {prepared_sql(_CUSTOMERS_SQL, RENEWAL_TASK, RENEWAL_ROLES, "upload_id")},
    votes AS {knn_votes_sql(TEST_ROWS_SQL, RENEWAL_TASK.keys, RENEWAL_TASK, RENEWAL_ROLES, on="q.upload_id = t.upload_id")}
    SELECT upload_id, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS rows_tested,
        avg((class = renewed)::DOUBLE) AS accuracy
    FROM prepared LEFT JOIN (FROM votes WHERE wins) USING (upload_id, row_no)
    GROUP BY upload_id"""

_IMPUTED_ENTRIES_SQL = f"""(
    SELECT entry_id,
        {", ".join(f"{imputed_sql(name, _LABELLED_GRAIN_SQL)} AS {name}" for name in GRAIN_ROLES.numeric)},
        {", ".join(f"{category_sql(name)} AS {name}" for name in GRAIN_ROLES.categorical)}
    FROM ({TYPED_ENTRIES_SQL}) WHERE status = 'ok')"""

ENTRY_VOTES_SQL = f"(WITH prepared AS {PREPARED_GRAIN_SQL} FROM {knn_votes_sql(_IMPUTED_ENTRIES_SQL, ['entry_id'], VARIETY_TASK, GRAIN_ROLES)})"

KNN_ENTRY_PREDICTIONS_SQL = f"""
    WITH shares AS (
        SELECT entry_id, variety, class_size, max(class) FILTER (wins) AS winner,
            sum(votes * (class = variety)::INT) / 5 AS share
        FROM {ENTRY_VOTES_SQL}, (SELECT DISTINCT variety, class_size FROM {PREPARED_GRAIN_SQL} WHERE trains)
        GROUP BY ALL)
    SELECT entry_id, max(winner) AS predicted, list(share ORDER BY class_size DESC, variety) AS probability
    FROM shares GROUP BY entry_id"""
