"""DuckDB statements for the results of :mod:`.neighbors`. Unlike the queries, they compare every pair."""

from classmill.queries.datasets import GRAIN_ROLES, VARIETY_TASK
from classmill.queries.shared_sql import (
    TEST_ROWS_SQL,
    VALID_LINES_SQL,
    prepared_sql,
    is_train_sql,
    knn_votes_sql,
)

_SENSORS_SQL = f"""(
    SELECT vec_id, label, features::DOUBLE[] AS features, {is_train_sql(["vec_id"])} AS trains
    FROM sensor_vectors
    WHERE label IS NOT NULL AND len(features) = 32 AND len([x FOR x IN features IF isfinite(x)]) = 32)"""

_NEAREST_PAIRS_SQL = """
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)::INT AS neighbor_rank,
        neighbor_id, distance
    FROM pairs QUALIFY neighbor_rank <= 5"""

NEAREST_SENSORS_SQL = f"""
    WITH sensors AS MATERIALIZED {_SENSORS_SQL},
    pairs AS (
        SELECT q.vec_id AS query_id, t.vec_id AS neighbor_id, list_distance(q.features, t.features) AS distance
        FROM sensors q JOIN sensors t ON t.trains AND NOT q.trains)
    {_NEAREST_PAIRS_SQL}"""

NEAREST_LINES_SQL = f"""
    WITH lines AS MATERIALIZED (
        SELECT *, coalesce(list_sum([v * v FOR v IN feature_values]), 0) AS norm, {is_train_sql(["line_id"])} AS trains
        FROM {VALID_LINES_SQL}),
    entries AS (SELECT line_id, trains, unnest(places) AS place, unnest(feature_values) AS v FROM lines),
    products AS (
        SELECT q.line_id AS query_id, t.line_id AS neighbor_id, sum(q.v * t.v) AS product
        FROM entries q JOIN entries t ON q.place = t.place AND t.trains AND NOT q.trains GROUP BY ALL),
    pairs AS (
        SELECT query_id, neighbor_id, sqrt(greatest(norms - 2 * coalesce(product, 0), 0)) AS distance
        FROM (SELECT q.line_id AS query_id, t.line_id AS neighbor_id, q.norm + t.norm AS norms
              FROM lines q JOIN lines t ON t.trains AND NOT q.trains)
        LEFT JOIN products USING (query_id, neighbor_id))
    {_NEAREST_PAIRS_SQL}"""

VOTE_SHARES_SQL = f"""
    SELECT query_id AS vec_id, class_label, count(*) FILTER (label = class_label) / 5 AS probability
    FROM ({NEAREST_SENSORS_SQL}) JOIN sensor_vectors ON vec_id = neighbor_id,
        (SELECT DISTINCT label AS class_label FROM {_SENSORS_SQL} WHERE trains)
    GROUP BY query_id, class_label"""

PREPARED_GRAIN_SQL = prepared_sql("grain_samples", VARIETY_TASK, GRAIN_ROLES)

KNN_VARIETY_PREDICTIONS_SQL = f"""
    WITH prepared AS {PREPARED_GRAIN_SQL}
    SELECT sample_id, variety AS actual, class AS predicted, votes::INT AS votes
    FROM {knn_votes_sql(TEST_ROWS_SQL, ["sample_id", "variety"], VARIETY_TASK, GRAIN_ROLES)}
    WHERE wins"""
