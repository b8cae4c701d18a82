"""Fit or load the type of classifier specified in the settings."""

import json

from pyspark.sql import DataFrame, SparkSession

from classmill.models.classifier import Classifier
from classmill.models.knn import Neighbors
from classmill.models.regression import Regression
from classmill.models.sparse_tree import SparseTree
from classmill.models.tree import Tree
from classmill.operators.encoding import Encoder, SparseEncoder
from classmill.operators.examples import Examples, build_table_examples
from classmill.operators.labels import Classes
from classmill.operators.prepare import Task
from classmill.settings import KNN, REGRESSION, TREE, Settings
from classmill.storage import read_text


def _get_classifier_class(model_type: str, encoder: Encoder) -> type[Classifier]:
    tree_cls = SparseTree if isinstance(encoder, SparseEncoder) else Tree
    return {REGRESSION: Regression, TREE: tree_cls, KNN: Neighbors}[model_type]


def build_examples(
    df: DataFrame, task: Task, settings: Settings, fills: dict[str, float] | None = None
) -> Examples:
    """Build examples from a table using the settings. Only k-NN truncates fractional labels into classes."""
    return build_table_examples(
        df, task, settings.split, fills, truncate_labels=settings.model == KNN
    )


def fit_classifier(examples: Examples, settings: Settings = Settings()) -> Classifier:
    """Fit a classifier on the training rows, as defined by ``examples.split`` rather than ``settings.split``."""
    return _get_classifier_class(settings.model, examples.encoder).fit(
        examples, settings
    )


def load_classifier(spark: SparkSession, folder: str) -> Classifier:
    """Load a classifier written by :meth:`Classifier.save`, without refitting."""
    metadata = json.loads(read_text(spark, f"{folder}/classifier.json"))
    settings = Settings(**metadata["settings"])
    classes = Classes(**metadata["classes"])
    encoder = Encoder.load(spark, folder)
    classifier_cls = _get_classifier_class(settings.model, encoder)
    return classifier_cls(
        settings,
        encoder,
        classes,
        classifier_cls.load_model(spark, f"{folder}/model", classes),
    )
