"""Greedy Gini decision trees, fitted by MLlib."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.arrays import to_list_array, to_matrix
from classmill.functions.sql import array_literal
from classmill.models.classifier import Classifier
from classmill.operators.examples import Examples
from classmill.operators.labels import Classes
from classmill.operators.partitioning import repartition_if_small
from classmill.settings import Settings
from classmill.storage import work_folder

TreeModel = DecisionTreeClassificationModel | DecisionTreeRegressionModel


def _is_binary(classes: Classes) -> bool:
    """Return whether there are at most two trained classes, so the tree is fitted as a regression on 0/1 labels.

    The variance of a 0/1 label is half its Gini impurity, so the splits are the same. However, MLlib's
    classifier merges sibling leaves with the same majority class, which coarsens the probabilities and
    lowers the AUC. Its regressor does not.
    """
    return len(classes.trained) <= 2


@dataclass(frozen=True)
class Nodes:
    """A tree stored as parallel arrays, parents first. A leaf has ``slot`` -1 and itself as both children."""

    slot: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    class_counts: np.ndarray

    @property
    def commonest(self) -> np.ndarray:
        """The index of each node's majority class among the trained classes."""
        return self.class_counts.argmax(axis=1).astype(np.int32)

    def heap_ids(self) -> np.ndarray:
        """Return binary heap IDs: 1 for the root, and 2n and 2n + 1 for the children of node n."""
        ids = np.ones(len(self.slot), np.int64)
        level = np.array([0])
        while len(level := level[self.slot[level] >= 0]):
            ids[self.children[level]] = 2 * ids[level, None] + [0, 1]
            level = self.children[level].ravel()
        return ids

    def leaves(self, depth: int) -> np.ndarray:
        """Return the indices of the leaves of the tree truncated at ``depth``."""
        ids = self.heap_ids()
        return np.flatnonzero(
            (ids >> depth == 1) | ((ids >> depth == 0) & (self.slot < 0))
        )

    def predictions_by_depth(
        self, spark: SparkSession, features_col: Column, depths: Sequence[int]
    ) -> Column:
        """Return an array column of the class indices predicted by the tree truncated at each of ``depths``."""
        broadcast_tree = spark.sparkContext.broadcast(
            (self.slot, self.threshold, self.children, self.commonest)
        )

        @F.arrow_udf("array<int>")
        def traverse_tree(batch: pa.Array) -> pa.Array:
            slot, threshold, children, majority_class = broadcast_tree.value
            values = to_matrix(batch)
            rows = np.arange(len(batch))
            path = [np.zeros(len(batch), np.int64)]
            for _ in range(max(depths)):
                path.append(
                    children[
                        path[-1],
                        (values[rows, slot[path[-1]]] > threshold[path[-1]]).astype(
                            int
                        ),
                    ]
                )
            return to_list_array(
                majority_class[np.column_stack([path[depth] for depth in depths])]
            )

        return traverse_tree(features_col)


class Tree(Classifier):
    """An MLlib decision tree. Probabilities are the training class proportions in each leaf."""

    @staticmethod
    def _fit_model(examples: Examples, settings: Settings) -> TreeModel:
        estimator_cls = (
            DecisionTreeRegressor
            if _is_binary(examples.classes)
            else DecisionTreeClassifier
        )
        estimator = estimator_cls(
            featuresCol="vector",
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            seed=settings.seed,
        )
        return estimator.fit(examples.training_vectors())

    @staticmethod
    def load_model(spark: SparkSession, folder: str, classes: Classes) -> TreeModel:
        return (
            DecisionTreeRegressionModel
            if _is_binary(classes)
            else DecisionTreeClassificationModel
        ).load(folder)

    def _with_probability(self, points_df: DataFrame) -> DataFrame:
        scored_df = self.model.transform(
            self.encoder.vectors(repartition_if_small(points_df))
        )
        if _is_binary(self.classes):
            scored_df = scored_df.withColumn(
                "shares", F.expr("array(1 - prediction, prediction)")
            )
        else:
            scored_df = scored_df.withColumn(
                "shares", vector_to_array(F.col("probability"))
            )
        return scored_df.withColumn(
            "probability", F.expr(self.classes.for_all("shares"))
        )

    def describe(self) -> dict:
        return {"depth": self.model.depth, "n_nodes": self.model.numNodes}

    def nodes(self, spark: SparkSession) -> Nodes:
        """Save the model and read its nodes back, since MLlib does not otherwise expose them to Python."""
        folder = work_folder(spark, "tree")
        self._save_model(spark, folder)
        # Regression nodes store the count and sum of their labels; classification nodes store per-class counts.
        binary_counts_expr = (
            "array(impurityStats[0] - impurityStats[1], impurityStats[1])"
        )
        counts_expr = (
            binary_counts_expr if _is_binary(self.classes) else "impurityStats"
        )
        nodes_df = spark.read.parquet(f"{folder}/data").selectExpr(
            "id",
            "split.featureIndex AS slot",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "if(leftChild < 0, array(id, id), array(leftChild, rightChild)) AS children",
            f"CAST({counts_expr} AS array<bigint>) AS class_counts",
        )
        _, slot, threshold, children, class_counts = (
            nodes_df.toArrow().sort_by("id").columns
        )
        return Nodes(
            slot.to_numpy(),
            threshold.to_numpy(),
            to_matrix(children),
            to_matrix(class_counts),
        )

    def rules(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. Node n routes rows with ``term`` <= ``threshold`` to 2n, and others to 2n + 1."""
        nodes = self.nodes(spark)
        columns = {
            "node_id": nodes.heap_ids(),
            "slot": nodes.slot,
            "threshold": nodes.threshold,
            "n_rows": nodes.class_counts.sum(axis=1),
            "commonest": nodes.commonest,
        }
        return (
            spark.createDataFrame(pa.table(columns))
            .join(self.encoder.slots(spark), "slot", "left")
            .selectExpr(
                "int(node_id) AS node_id",
                "term",
                "if(slot < 0, NULL, threshold) AS threshold",
                "n_rows",
                f"{array_literal(self.classes.trained, self.classes.data_type)}[commonest] AS predicted",
            )
        )
