"""Equivalent DuckDB SQL for the queries in :mod:`.comparisons`."""

from classmill.queries.datasets import GRAIN_ROLES, VARIETY_TASK
from classmill.queries.neighbors_sql import PREPARED_GRAIN_SQL
from classmill.queries.shared_sql import TEST_ROWS_SQL, is_train_sql, knn_votes_sql

ACCURACY_PER_K_SQL = f"""
    WITH prepared AS {PREPARED_GRAIN_SQL},
    counts AS (SELECT unnest(generate_series(1, least(25, count(*))))::INT AS k FROM prepared WHERE trains),
    ballots AS (FROM {TEST_ROWS_SQL}, counts),
    votes AS {knn_votes_sql("ballots", ["k", "sample_id", "variety"], VARIETY_TASK, GRAIN_ROLES, k="q.k")}
    SELECT k, count(class) AS rows_tested, count(*) FILTER (class = variety) AS n_correct,
        n_correct / nullif(rows_tested, 0) AS accuracy
    FROM counts LEFT JOIN (FROM votes WHERE wins) USING (k)
    GROUP BY k"""

ACCURACY_PER_SEED_SQL = f"""
    WITH prepared AS (
        SELECT * REPLACE ({is_train_sql(VARIETY_TASK.keys, "split_seed")} AS trains)
        FROM (SELECT *, unnest(range(42, 47))::INT AS split_seed FROM {PREPARED_GRAIN_SQL})),
    votes AS {knn_votes_sql(TEST_ROWS_SQL, ["split_seed", "sample_id"], VARIETY_TASK, GRAIN_ROLES, on="q.split_seed = t.split_seed")}
    SELECT split_seed, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS rows_tested,
        avg((class = variety)::DOUBLE) AS accuracy
    FROM prepared LEFT JOIN (FROM votes WHERE wins) USING (split_seed, sample_id)
    GROUP BY split_seed"""
