"""Equivalent DuckDB SQL for the queries in :mod:`.cleaning`."""

from classmill.queries.cleaning import PREPARED_ROLES, REQUEST_CATEGORIES, TEXT_COLUMNS
from classmill.queries.datasets import (
    OUTCOME_TASK,
    SHIPMENT_ROLES,
    SHIPMENT_NUMERIC_COLUMNS,
)
from classmill.queries.shared_sql import (
    category_sql,
    unpivot_categories_sql,
    finite_sql,
    labelled_sql,
    prepared_sql,
    vocabulary_sql,
)

_LABELLED_SHIPMENTS_SQL = labelled_sql("shipments", OUTCOME_TASK)

DEFAULT_FEATURES_SQL = (
    f"SELECT row_id, outcome, {', '.join(SHIPMENT_ROLES.features)} FROM shipments"
)

GRADED_SHIPMENTS_SQL = (
    "SELECT row_id, damage_grade FROM shipments WHERE NOT isnan(damage_grade)"
)

CAST_FEATURES_SQL = f"""
    SELECT row_id,
        {", ".join(f"{name}::DOUBLE AS {name}" for name in PREPARED_ROLES.numeric)},
        {", ".join(f"{name}::VARCHAR AS {name}" for name in PREPARED_ROLES.categorical)}
    FROM shipments"""

IMPUTED_CATEGORIES_SQL = f"""
    SELECT row_id, {", ".join(f"{category_sql(name)} AS {name}" for name in TEXT_COLUMNS)} FROM shipments"""

PREPARED_SHIPMENTS_SQL = f"SELECT * EXCLUDE (trains, class_size) FROM {prepared_sql('shipments', OUTCOME_TASK, PREPARED_ROLES)}"

EXACT_MEDIANS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(v) AS n_values, count(*) - count(v) AS n_missing,
            coalesce(quantile_disc(v, 0.5), 0) AS median_value
        FROM (SELECT {finite_sql(name)} AS v FROM {_LABELLED_SHIPMENTS_SQL})"""
    for name in SHIPMENT_NUMERIC_COLUMNS
)

CATEGORY_DOMAIN_SQL = f"""
    WITH choices AS (SELECT DISTINCT feature, category AS found FROM {unpivot_categories_sql(_LABELLED_SHIPMENTS_SQL, TEXT_COLUMNS, "row_id")})
    SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY found)::INT AS place,
        coalesce(found, 'Unknown') AS category
    FROM (SELECT unnest({list(TEXT_COLUMNS)}) AS feature) LEFT JOIN choices USING (feature)
    QUALIFY place <= 200"""

UNSEEN_CATEGORIES_SQL = f"""
    SELECT feature, category, count(DISTINCT request_id) AS n_requests
    FROM {unpivot_categories_sql("score_requests", REQUEST_CATEGORIES, "request_id")}
    ANTI JOIN {vocabulary_sql(_LABELLED_SHIPMENTS_SQL, REQUEST_CATEGORIES)} USING (feature, category)
    GROUP BY feature, category"""

GRADE_CLASSES_SQL = """
    SELECT row_id, damage_grade, if(damage_grade >= 0 AND cut = damage_grade, cut, NULL) AS class_id, cut AS knn_class
    FROM (SELECT *, try_cast(trunc(damage_grade) AS INT) AS cut FROM shipments WHERE NOT isnan(damage_grade))"""

HANDLING_INDEX_SQL = """
    WITH classes AS (
        SELECT handling, (row_number() OVER (ORDER BY count(*) DESC, handling) - 1)::INT AS label_index
        FROM shipments WHERE handling IS NOT NULL GROUP BY handling)
    SELECT row_id, handling, label_index FROM shipments JOIN classes USING (handling)"""

SHIPMENT_SPLIT_SQL = f"SELECT row_id, outcome, if(trains, 'train', 'test') AS side FROM {_LABELLED_SHIPMENTS_SQL}"
