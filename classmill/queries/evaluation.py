"""Evaluate and export the logged predictions of past runs. Duplicate predictions are counted once."""

from pyspark.sql import DataFrame, SparkSession

from classmill.operators import metrics, roc, run_log
from classmill.sinks.csv_export import export_predictions, read_export
from classmill.sources.tables import load_table
from classmill.storage import materialize, output_folder

_RUN_KEYS = ("run_id",)


def _load_distinct_predictions(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    """Load and deduplicate predictions, selecting the required columns first to minimize the shuffle."""
    return (
        load_table(spark, folder, "past_predictions")
        .selectExpr("pred_id", "run_id", *columns)
        .distinct()
    )


def prediction_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 200 predictions of each run, with class names and probabilities."""
    predictions = load_table(spark, folder, "past_predictions")
    runs = load_table(spark, folder, "past_runs")
    return run_log.preview_predictions(predictions, runs)


def predictions_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Export all predictions as CSV, partitioned by run, and read the export back."""
    columns = ("pred_id", "run_id", "actual", "predicted", "probability")
    path = output_folder(spark, "run-exports")
    predictions = (
        load_table(spark, folder, "past_predictions")
        .select(*columns)
        .dropDuplicates(["pred_id"])
    )
    export_predictions(predictions, path, _RUN_KEYS)
    return read_export(spark, path, predictions.schema)


def prediction_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count predictions by run and predicted class."""
    return metrics.prediction_distribution(
        _load_distinct_predictions(spark, folder, "predicted"), _RUN_KEYS
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dense confusion matrix for each run."""
    return metrics.confusion_matrix(
        _load_distinct_predictions(spark, folder, "actual", "predicted"), _RUN_KEYS
    )


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test accuracy for each run."""
    return metrics.accuracy(
        _load_distinct_predictions(spark, folder, "actual", "predicted"), _RUN_KEYS
    )


def per_class_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each run."""
    scores = metrics.class_scores(
        _load_distinct_predictions(spark, folder, "actual", "predicted"), _RUN_KEYS
    )
    return scores.withColumnRenamed("class", "class_index")


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the F1 score for each run, weighted by class support."""
    return metrics.weighted_f1(
        _load_distinct_predictions(spark, folder, "actual", "predicted"), _RUN_KEYS
    ).drop("accuracy")


def metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test row count, accuracy, weighted F1 and AUC for each run."""
    return metrics.metrics_report(
        materialize(
            _load_distinct_predictions(
                spark, folder, "actual", "predicted", roc.SCORE_EXPR
            )
        ),
        _RUN_KEYS,
    )


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC for each binary classification run."""
    return roc.roc_auc(
        _load_distinct_predictions(spark, folder, "actual", roc.SCORE_EXPR), _RUN_KEYS
    )


def roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the ROC AUC for each binary classification run, using at most 1,000 curve points."""
    return roc.approximate_roc_auc(
        _load_distinct_predictions(spark, folder, "actual", roc.SCORE_EXPR), _RUN_KEYS
    )


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full ROC curve of each binary classification run, for threshold selection."""
    return roc.roc_curve(
        _load_distinct_predictions(spark, folder, "actual", roc.SCORE_EXPR), _RUN_KEYS
    )


def best_run_per_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most accurate run for each dataset."""
    return run_log.get_best_runs(
        _load_distinct_predictions(spark, folder, "actual", "predicted"),
        load_table(spark, folder, "past_runs"),
    )
