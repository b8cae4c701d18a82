"""K-nearest neighbours (k-NN) classification by majority vote."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.functions.vectors import vote_shares
from classmill.models.classifier import Classifier
from classmill.neighbors.search import (
    NeighborIndex,
    build_index,
    validate_training_size,
)
from classmill.operators.examples import Examples
from classmill.operators.labels import Classes
from classmill.settings import Settings


class Neighbors(Classifier):
    """A k-NN classifier whose model is the encoded training set. Votes are unweighted and features are not scaled."""

    @staticmethod
    def _fit_model(examples: Examples, settings: Settings) -> DataFrame:
        validate_training_size(examples.n_train, settings.neighbors)
        return examples.train

    @cached_property
    def index(self) -> NeighborIndex:
        return build_index(self.model, self.settings.neighbors, self.settings.reach)

    def _with_probability(self, encoded_df: DataFrame) -> DataFrame:
        votes_df = self.index.search(encoded_df).withColumn(
            "votes", F.expr("neighbors.label")
        )
        return votes_df.withColumn(
            "probability", F.expr(vote_shares("votes", self.classes.as_array()))
        )

    def _save_model(self, spark: SparkSession, folder: str) -> None:
        self.model.write.parquet(folder)

    @staticmethod
    def load_model(spark: SparkSession, folder: str, classes: Classes) -> DataFrame:
        return spark.read.parquet(folder)
