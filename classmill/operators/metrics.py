"""Classification metrics for predictions with ``actual`` and ``predicted`` columns.

Each operator computes metrics per group of the ``by`` columns (e.g. per run in a log), or over the
whole table if ``by`` is empty. Counts are aggregated before the shuffle, so large groups do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.operators.roc import roc_auc
from classmill.storage import materialize

IS_TESTED = "actual IS NOT NULL AND predicted IS NOT NULL"


def prediction_distribution(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` for each class predicted at least once."""
    return (
        predictions.filter("predicted IS NOT NULL")
        .groupBy(*by, "predicted")
        .agg(F.expr("count(*) AS n"))
    )


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` for each observed pair of actual and predicted classes."""
    return (
        predictions.filter(IS_TESTED)
        .groupBy(*by, "actual", "predicted")
        .agg(F.expr("count(*) AS n"))
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand :func:`confusion_counts` to a zero-filled square matrix over all actual and predicted classes."""
    counts = materialize(confusion_counts(predictions, by))
    classes = counts.selectExpr(*by, "explode(array(actual, predicted)) AS class")
    zeros = (
        classes.groupBy(*by)
        .agg(F.expr("collect_set(class) AS classes"))
        .selectExpr(*by, "explode(classes) AS actual", "classes")
        .selectExpr(*by, "actual", "explode(classes) AS predicted", "0L AS n")
    )
    return (
        counts.union(zeros)
        .groupBy(*by, "actual", "predicted")
        .agg(F.expr("sum(n) AS n"))
    )


def accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rows_tested``, ``n_correct`` and ``accuracy``."""
    return (
        predictions.filter(IS_TESTED)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS rows_tested"),
            F.expr("count_if(actual = predicted) AS n_correct"),
        )
        .selectExpr("*", "try_divide(n_correct, rows_tested) AS accuracy")
    )


def class_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 per actual or predicted ``class``. Zero division yields 0."""
    class_counts_expr = """inline(array(
        struct(actual AS class, n AS n_actual, 0L AS n_predicted, if(actual = predicted, n, 0L) AS n_correct),
        struct(predicted AS class, 0L AS n_actual, n AS n_predicted, 0L AS n_correct)))"""
    return (
        confusion_counts(predictions, by)
        .selectExpr(*by, class_counts_expr)
        .groupBy(*by, "class")
        .agg(
            *[
                F.expr(f"sum({count}) AS {count}")
                for count in ("n_actual", "n_predicted", "n_correct")
            ]
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(n_correct, n_predicted), 0) AS class_precision",
            "coalesce(try_divide(n_correct, n_actual), 0) AS class_recall",
            "2 * n_correct / (n_actual + n_predicted) AS f1",
        )
    )


def weighted_f1(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rows_tested``, ``accuracy`` and ``f1``, the support-weighted mean of the per-class F1 scores."""
    return (
        class_scores(predictions, by)
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(n_actual), 0) AS rows_tested"),
            F.expr("sum(n_correct) / sum(n_actual) AS accuracy"),
            F.expr("sum(f1 * n_actual) / sum(n_actual) AS f1"),
        )
    )


def metrics_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine :func:`weighted_f1` with the ``auc`` of the evaluated rows that have a ``score``; see :mod:`.roc`.

    The predictions are read twice, so materialize them first if they are expensive to compute.
    """
    if not by:
        return metrics_report(predictions.withColumn("_all", F.lit(0)), ["_all"]).drop(
            "_all"
        )
    auc_df = roc_auc(predictions.filter(IS_TESTED), by).select(*by, "auc")
    return weighted_f1(predictions, by).join(auc_df, list(by), "left")
