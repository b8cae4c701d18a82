"""Base class for fitted classifiers, providing scoring of raw records and model persistence."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from classmill.concurrency import run_concurrently
from classmill.functions.sql import struct_of
from classmill.functions.vectors import argmax_class
from classmill.operators.encoding import Encoder
from classmill.operators.examples import Examples
from classmill.operators.labels import Classes
from classmill.settings import Settings
from classmill.storage import write_text


@dataclass(frozen=True)
class Classifier(ABC):
    """A fitted ``model`` with the encoder and classes it was trained with."""

    settings: Settings
    encoder: Encoder
    classes: Classes
    model: Any

    @classmethod
    def fit(cls, examples: Examples, settings: Settings) -> Self:
        if not examples.n_train:
            raise ValueError("There are no training rows")
        return cls(
            settings,
            examples.encoder,
            examples.classes,
            cls._fit_model(examples, settings),
        )

    def score(self, records: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Score raw records, returning their ``keys``, ``predicted`` class and per-class ``probability``."""
        return self._predict(
            self.encoder.encode(records, f"{struct_of(keys)} AS row_key")
        )

    def test(self, examples: Examples) -> DataFrame:
        """Score the test set as in :meth:`score`, adding each row's ``actual`` class."""
        return self._predict(examples.test, "label AS actual")

    def _predict(self, encoded_df: DataFrame, *passthrough_exprs: str) -> DataFrame:
        prediction_expr = (
            f"{argmax_class('probability', self.classes.as_array())} AS predicted"
        )
        return self._with_probability(encoded_df).selectExpr(
            "row_key.*", *passthrough_exprs, prediction_expr, "probability"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the classifier to a new folder. Metadata is written last, so a partial save cannot be loaded."""
        run_concurrently(
            spark,
            lambda: self._save_model(spark, f"{folder}/model"),
            lambda: self.encoder.save(spark, folder),
        )
        metadata = {"settings": asdict(self.settings), "classes": asdict(self.classes)}
        write_text(spark, f"{folder}/classifier.json", json.dumps(metadata, indent=2))

    def describe(self) -> dict:
        """Return training summary statistics for reporting."""
        return {}

    @staticmethod
    @abstractmethod
    def _fit_model(examples: Examples, settings: Settings) -> Any:
        """Fit the model on the training set."""

    @abstractmethod
    def _with_probability(self, encoded_df: DataFrame) -> DataFrame:
        """Add a ``probability`` column with one entry per class."""

    def _save_model(self, spark: SparkSession, folder: str) -> None:
        self.model.save(folder)

    @staticmethod
    @abstractmethod
    def load_model(spark: SparkSession, folder: str, classes: Classes) -> Any:
        """Load a model written by :meth:`_save_model`."""
