"""Tabular classification on Spark: read, clean, encode, split, train, score and evaluate."""

import sys

from pyspark import cloudpickle

from classmill.models.training import load_classifier
from classmill.operators.prepare import Task
from classmill.plans.classification import classify_table, classify_vectors
from classmill.session import build_session
from classmill.settings import KNN, REGRESSION, TREE, Settings

__all__ = [
    "KNN",
    "REGRESSION",
    "TREE",
    "Settings",
    "Task",
    "build_session",
    "classify_table",
    "classify_vectors",
    "load_classifier",
]

# Pickle the few executor-side functions by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
