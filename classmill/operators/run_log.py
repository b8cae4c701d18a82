"""Reports over a log of previous runs.

``runs`` has one row per ``run_id``, with ``dataset_name``, ``model_name`` and ``class_names``.
``predictions`` has one row per ``pred_id``, with ``run_id`` and the class indices ``actual`` and ``predicted``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.operators.metrics import accuracy

PREDICTION_PREVIEW_ROWS = 200


def preview_predictions(
    predictions: DataFrame, runs: DataFrame, n_rows: int = PREDICTION_PREVIEW_ROWS
) -> DataFrame:
    """Return each run's first ``n_rows`` predictions with class names, falling back to the class index.

    Predictions are deduplicated after the limit, which Spark applies before the shuffle.
    """
    name_exprs = [
        f"coalesce(get(class_names, {c}), string({c})) AS {c}_name"
        for c in ("actual", "predicted")
    ]
    return (
        predictions.withColumn(
            "place", F.expr("dense_rank() OVER (PARTITION BY run_id ORDER BY pred_id)")
        )
        .filter(f"place <= {n_rows}")
        .dropDuplicates(["run_id", "pred_id"])
        .join(runs.select("run_id", "class_names"), "run_id", "left")
        .selectExpr("run_id", "place", "pred_id", *name_exprs, "probability")
    )


def get_best_runs(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each dataset's run count and most accurate run, breaking ties by most rows tested, then lowest ID."""
    candidates = accuracy(predictions, ["run_id"]).join(
        runs.filter("dataset_name IS NOT NULL"), "run_id"
    )
    return (
        candidates.groupBy("dataset_name")
        .agg(
            F.expr("count(*) AS n_runs"),
            F.expr(
                "min(struct(-accuracy, -rows_tested, run_id, model_name, rows_tested, accuracy)) AS best"
            ),
        )
        .select(
            "dataset_name",
            "n_runs",
            "best.run_id",
            "best.model_name",
            "best.rows_tested",
            "best.accuracy",
        )
    )
