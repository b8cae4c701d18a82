"""DuckDB reference queries for :mod:`.streams`."""

from classmill.queries.evaluation_sql import LABELLED_PREDICTIONS_SQL
from classmill.queries.jobs_sql import ENTRY_VOTES_SQL
from classmill.queries.shared_sql import labelled_sql, vocabulary_sql
from classmill.queries.streams import TRACKED_CATEGORIES_TASK

PREDICTED_VARIETIES_SQL = f"""
    SELECT entry_id, class AS predicted, votes / 5 AS vote_share FROM {ENTRY_VOTES_SQL} WHERE wins"""

DAILY_ACCURACY_SQL = f"""
    SELECT model_name, scored_at::DATE AS scored_on, count(*) AS rows_tested,
        count(*) FILTER (actual = predicted) AS n_correct, n_correct / rows_tested AS accuracy
    FROM {LABELLED_PREDICTIONS_SQL} JOIN past_runs USING (run_id)
    WHERE scored_at IS NOT NULL
    GROUP BY model_name, scored_on"""

TRACKED_VOCABULARIES_SQL = f"""
    SELECT * FROM {vocabulary_sql(labelled_sql("shipments", TRACKED_CATEGORIES_TASK), TRACKED_CATEGORIES_TASK.features)}"""
