"""Decision tree and best-split queries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from classmill.models.splits import find_best_splits
from classmill.models.tree import Tree
from classmill.plans.classification import summarize_predictions
from classmill.queries.datasets import (
    HANDLING_TASK,
    OUTCOME_TASK,
    SHIPMENT_NUMERIC_COLUMNS,
    load_board_examples,
    load_shipment_examples,
)
from classmill.settings import TREE, Settings
from classmill.sinks.outputs import write_report
from classmill.storage import materialize, work_folder


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a depth-5 tree on shipment outcomes and return its nodes as human-readable rules."""
    return Tree.fit(
        load_shipment_examples(spark, folder, OUTCOME_TASK), Settings(TREE)
    ).rules(spark)


def tree_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a depth-8 tree on the 100 board columns, write a metrics report and return the test predictions."""
    examples = load_board_examples(spark, folder)
    predictions = materialize(
        Tree.fit(examples, Settings(TREE, max_depth=8)).test(examples)
    )
    write_report(
        spark,
        work_folder(spark, "board-tree"),
        summarize_predictions(predictions, examples.classes),
    )
    return predictions.selectExpr(
        "test_id",
        "actual AS actual_failed",
        "probability[1] AS p_failed",
        "predicted AS predicted_failed",
    )


def tree_best_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the threshold that best separates the handling classes for each numeric shipment column."""
    examples = load_shipment_examples(
        spark, folder, replace(HANDLING_TASK, features=SHIPMENT_NUMERIC_COLUMNS)
    )
    class_sizes = dict(
        zip(examples.classes.values, examples.classes.n_train, strict=True)
    )
    return find_best_splits(examples.train, SHIPMENT_NUMERIC_COLUMNS, class_sizes)
