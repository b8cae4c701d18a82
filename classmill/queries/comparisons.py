"""Model selection queries that compare models, hyperparameters, splits and features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.models.training import fit_classifier
from classmill.operators.examples import build_table_examples
from classmill.operators.prepare import drop_missing_target
from classmill.plans import sweeps
from classmill.queries.datasets import (
    LATE_TASK,
    OUTCOME_TASK,
    load_grain_examples,
    load_sensor_examples,
    load_shipment_examples,
)
from classmill.sources.tables import load_table


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the three models, with default settings, on late-shipment prediction."""
    return sweeps.compare_models(load_shipment_examples(spark, folder, LATE_TASK))


def tree_depth_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare training and test accuracy on shipment outcomes across tree depths to detect overfitting."""
    return sweeps.sweep_tree_depth(
        load_shipment_examples(spark, folder, OUTCOME_TASK), depths=(2, 3, 5, 8, 12, 20)
    )


def logreg_penalty_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate ridge, elastic net and lasso penalties at three strengths on late-shipment prediction."""
    examples = load_shipment_examples(spark, folder, LATE_TASK)
    return sweeps.sweep_penalties(
        examples, strengths=(0.001, 0.01, 0.1), lasso_shares=(0.0, 0.5, 1.0)
    )


def logreg_iteration_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare softmax regression loss and accuracy on the sensor vectors across iteration limits."""
    return sweeps.sweep_iterations(
        load_sensor_examples(spark, folder), limits=(10, 20, 50, 100, 300)
    )


def train_ratio_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the late-shipment regression's accuracy when training on 50 to 90 percent of the rows."""
    return sweeps.sweep_train_percent(
        load_table(spark, folder, "shipments"), LATE_TASK, percents=range(50, 91, 5)
    )


def feature_drop_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Run a leave-one-feature-out ablation of the late-shipment regression."""
    return sweeps.run_feature_ablation(load_shipment_examples(spark, folder, LATE_TASK))


def knn_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare KNN accuracy on grain varieties for k from 1 to 25."""
    return sweeps.sweep_neighbors(load_grain_examples(spark, folder), max_neighbors=25)


def split_seed_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Compare KNN accuracy on grain varieties across five seeds to show the variance due to the split."""
    return sweeps.sweep_split_seeds(
        load_grain_examples(spark, folder), seeds=range(42, 47)
    )


def accuracy_by_shipper(spark: SparkSession, folder: str) -> DataFrame:
    """Break down one late-shipment regression's test metrics by shipper for error analysis."""
    table = load_table(spark, folder, "shipments")
    examples = build_table_examples(table, LATE_TASK)
    test_df = (
        drop_missing_target(table, LATE_TASK.target)
        .filter(
            f"shipper_id IS NOT NULL AND NOT {examples.split.trains(examples.keys)}"
        )
        .withColumn("late", F.expr(examples.label))
    )
    return (
        fit_classifier(examples)
        .score(test_df, ["shipper_id", "late"])
        .groupBy("shipper_id")
        .agg(
            F.expr("count(*) AS rows_tested"),
            F.expr("count_if(late) AS n_late"),
            F.expr("count_if(predicted) AS n_predicted_late"),
            F.expr("count_if(late = predicted) AS n_correct"),
        )
        .selectExpr("*", "n_correct / rows_tested AS accuracy")
    )
