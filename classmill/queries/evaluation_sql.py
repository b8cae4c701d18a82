"""DuckDB reference queries for :mod:`.evaluation`."""

_DEDUPLICATED_PREDICTIONS_SQL = "(SELECT DISTINCT ON (pred_id) * FROM past_predictions)"

LABELLED_PREDICTIONS_SQL = f"(FROM {_DEDUPLICATED_PREDICTIONS_SQL} WHERE actual IS NOT NULL AND predicted IS NOT NULL)"


def _score_counts_sql(source: str) -> str:
    return f"""(
        SELECT run_id, probability[2] AS score, count(*) FILTER (actual = 1) AS p, count(*) FILTER (actual = 0) AS n
        FROM {source}
        WHERE actual IN (0, 1) AND len(probability) = 2 AND isfinite(probability[2])
        GROUP BY ALL)"""


def _auc_sql(source: str) -> str:
    return f"""
        SELECT run_id, sum(p)::BIGINT AS n_positive, sum(n)::BIGINT AS n_negative,
            sum(p * (up_to - n / 2)) / nullif(sum(p) * sum(n), 0) AS auc
        FROM (SELECT *, sum(n) OVER (PARTITION BY run_id ORDER BY score) AS up_to FROM {_score_counts_sql(source)})
        GROUP BY run_id"""


def _class_name_sql(index: str) -> str:
    return f"coalesce(if({index} >= 0, class_names[{index} + 1::BIGINT], NULL), {index}::VARCHAR)"


PREDICTION_PREVIEW_SQL = f"""
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY pred_id)::INT AS place, pred_id,
        {_class_name_sql("actual")} AS actual_name, {_class_name_sql("predicted")} AS predicted_name, probability
    FROM {_DEDUPLICATED_PREDICTIONS_SQL} LEFT JOIN past_runs USING (run_id)
    QUALIFY place <= 200"""

DISTINCT_PREDICTIONS_SQL = f"SELECT pred_id, run_id, actual, predicted, probability FROM {_DEDUPLICATED_PREDICTIONS_SQL}"

PREDICTED_COUNTS_SQL = f"""
    SELECT run_id, predicted, count(*) AS n FROM {_DEDUPLICATED_PREDICTIONS_SQL} WHERE predicted IS NOT NULL GROUP BY ALL"""

CONFUSION_COUNTS_SQL = f"SELECT run_id, actual, predicted, count(*) AS n FROM {LABELLED_PREDICTIONS_SQL} GROUP BY ALL"

DENSE_CONFUSION_MATRIX_SQL = f"""
    WITH cells AS ({CONFUSION_COUNTS_SQL}),
    classes AS (SELECT run_id, actual AS class FROM cells UNION SELECT run_id, predicted FROM cells)
    SELECT run_id, actual, predicted, coalesce(n, 0) AS n
    FROM classes a(run_id, actual)
    JOIN classes p(run_id, predicted) USING (run_id)
    LEFT JOIN cells USING (run_id, actual, predicted)"""

RUN_ACCURACY_SQL = f"""
    SELECT run_id, count(*) AS rows_tested, count(*) FILTER (actual = predicted) AS n_correct,
        n_correct / rows_tested AS accuracy
    FROM {LABELLED_PREDICTIONS_SQL} GROUP BY run_id"""

CLASS_METRICS_SQL = f"""
    SELECT *, if(n_predicted = 0, 0, n_correct / n_predicted) AS class_precision,
        if(n_actual = 0, 0, n_correct / n_actual) AS class_recall, 2 * n_correct / (n_actual + n_predicted) AS f1
    FROM (SELECT run_id, class_index,
              count(*) FILTER (actual = class_index) AS n_actual,
              count(*) FILTER (predicted = class_index) AS n_predicted,
              count(*) FILTER (actual = predicted) AS n_correct
          FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS class_index FROM {LABELLED_PREDICTIONS_SQL})
          GROUP BY ALL)"""

WEIGHTED_F1_SQL = f"""
    SELECT run_id, sum(n_actual)::BIGINT AS rows_tested, sum(f1 * n_actual) / sum(n_actual) AS f1
    FROM ({CLASS_METRICS_SQL}) GROUP BY run_id"""

RUN_METRICS_SQL = f"""
    SELECT run_id, rows_tested, accuracy, f1, auc
    FROM ({RUN_ACCURACY_SQL})
    JOIN ({WEIGHTED_F1_SQL}) USING (run_id, rows_tested)
    LEFT JOIN ({_auc_sql(LABELLED_PREDICTIONS_SQL)}) USING (run_id)"""

ROC_AUC_SQL = _auc_sql(_DEDUPLICATED_PREDICTIONS_SQL)

ROC_POINTS_SQL = f"""
    SELECT run_id, score AS threshold,
        sum(p) OVER above / sum(p) OVER run AS true_positive_rate,
        sum(n) OVER above / sum(n) OVER run AS false_positive_rate
    FROM {_score_counts_sql(_DEDUPLICATED_PREDICTIONS_SQL)}
    WINDOW run AS (PARTITION BY run_id), above AS (PARTITION BY run_id ORDER BY score DESC)
    QUALIFY sum(p) OVER run > 0 AND sum(n) OVER run > 0"""

BEST_RUNS_SQL = f"""
    SELECT dataset_name, count(*) OVER (PARTITION BY dataset_name) AS n_runs, run_id, model_name, rows_tested, accuracy
    FROM ({RUN_ACCURACY_SQL}) JOIN past_runs USING (run_id)
    WHERE dataset_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY accuracy DESC, rows_tested DESC, run_id) = 1"""
