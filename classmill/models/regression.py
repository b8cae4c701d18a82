"""Binomial and multinomial (softmax) logistic regression, fitted by MLlib."""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.arrays import to_list_array
from classmill.functions.sql import array_literal
from classmill.models.classifier import Classifier
from classmill.operators.examples import Examples
from classmill.operators.labels import Classes
from classmill.operators.partitioning import repartition_if_small
from classmill.settings import Settings

INTERCEPT = "(intercept)"

# With a single class the optimal log-odds are infinite; at this value the probability already rounds to 1 as a double.
SATURATED_LOG_ODDS = 37.0


class Regression(Classifier):
    """Minimises the mean log-loss plus an elastic-net penalty on the standardised coefficients."""

    @staticmethod
    def _fit_model(examples: Examples, settings: Settings) -> LogisticRegressionModel:
        estimator = LogisticRegression(
            featuresCol="vector",
            rawPredictionCol="",
            predictionCol="",
            family="binomial" if len(examples.classes.trained) == 2 else "multinomial",
            regParam=settings.reg_param,
            elasticNetParam=settings.elastic_net,
            maxIter=settings.max_iter,
        )
        return estimator.fit(examples.training_vectors())

    @staticmethod
    def load_model(
        spark: SparkSession, folder: str, classes: Classes
    ) -> LogisticRegressionModel:
        return LogisticRegressionModel.load(folder)

    def _with_probability(self, points_df: DataFrame) -> DataFrame:
        scored_df = self.model.transform(
            self.encoder.vectors(repartition_if_small(points_df))
        )
        scored_df = scored_df.withColumn(
            "shares", vector_to_array(F.col("probability"))
        )
        return scored_df.withColumn(
            "probability", F.expr(self.classes.for_all("shares"))
        )

    def describe(self) -> dict:
        """Return the number of ``iterations`` and the final ``objective`` (the training loss if unregularised)."""
        if not self.model.hasSummary:
            return {}
        history = self.model.summary.objectiveHistory
        return {"iterations": len(history) - 1, "objective": history[-1]}

    def _weights(self) -> np.ndarray:
        """Return the intercept and coefficients of each trained class. In a binary model, the first row is zero."""
        intercepts = np.nan_to_num(
            self.model.interceptVector.toArray(), posinf=SATURATED_LOG_ODDS
        )
        weights = np.column_stack([intercepts, self.model.coefficientMatrix.toArray()])
        if len(weights) == 1:
            return np.vstack([np.zeros_like(weights), weights])
        return weights[: len(self.classes.trained)]

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the softmax ``coefficient`` for each ``class_name`` and ``term``, on the original feature scale."""
        class_names = array_literal(self.classes.trained, self.classes.data_type)
        df = self._by_term(spark, self._weights()).selectExpr(
            "term", "posexplode(weights) AS (place, coefficient)"
        )
        return df.selectExpr(
            f"{class_names}[place] AS class_name", "term", "coefficient"
        )

    def log_odds(self, spark: SparkSession) -> DataFrame:
        """Return the ``coefficient`` of each ``term`` in the log-odds of the positive (second) class."""
        if len(self.classes.values) != 2:
            raise ValueError("Log-odds need exactly two classes")
        signs = [
            [
                1.0 if value == self.classes.values[1] else -1.0
                for value in self.classes.trained
            ]
        ]
        return self._by_term(spark, signs @ self._weights() + 0.0).selectExpr(
            "term", "weights[0] AS coefficient"
        )

    def _by_term(self, spark: SparkSession, weights: np.ndarray) -> DataFrame:
        """Join each ``term`` to its column of the ``weights`` matrix. The intercept uses slot -1."""
        by_slot = pa.table(
            {
                "slot": np.arange(weights.shape[1], dtype=np.int32) - 1,
                "weights": to_list_array(weights.T),
            }
        )
        terms_df = self.encoder.slots(spark).union(
            spark.sql(f"VALUES (-1, '{INTERCEPT}')")
        )
        return terms_df.join(spark.createDataFrame(by_slot), "slot")
