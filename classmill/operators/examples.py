"""Build model-ready datasets: labelled rows with their train/test split, encoder and classes."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.concurrency import run_concurrently
from classmill.functions.sql import array_of, array_literal, quoted, struct_of
from classmill.functions.values import category
from classmill.operators.encoding import MAX_DENSE_WIDTH, Encoder, TableEncoder
from classmill.operators.labels import SPLIT_COUNT_EXPRS, Classes, label_expr
from classmill.operators.medians import compute_median_fill_values
from classmill.operators.partitioning import get_parallelism, repartition_if_small
from classmill.operators.prepare import Task, drop_missing_target, select_features
from classmill.operators.split import Split
from classmill.operators.vocabulary import Vocabulary
from classmill.storage import materialize

# Iterative fits launch tasks on every iteration, so each task needs enough feature values to amortize the overhead.
MIN_INPUTS_PER_TASK = 1_250_000


@dataclass(frozen=True)
class Examples:
    """The rows of ``source``, labelled by the SQL expression ``label``.

    Encoded rows have the columns ``row_key`` (a struct of the keys), ``label`` and ``point``, regardless
    of the source column names.
    """

    source: DataFrame
    keys: Sequence[str]
    label: str
    split: Split
    encoder: Encoder
    classes: Classes
    _lock: Lock = field(default_factory=Lock, init=False, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.source.sparkSession

    @property
    def n_train(self) -> int:
        return sum(self.classes.n_train)

    @property
    def n_test(self) -> int:
        return sum(self.classes.n_test)

    @property
    def train(self) -> DataFrame:
        return self._encoded(self.split.trains(self.keys))

    @property
    def test(self) -> DataFrame:
        return self._encoded(f"NOT {self.split.trains(self.keys)}")

    def training_vectors(self) -> DataFrame:
        """Return the training rows in MLlib format: a ``vector`` and a ``label`` indexing the trained classes.

        The result is materialized once and shared by all fits. MLlib plans its input several times and would
        otherwise recompute every upstream join and shuffle.
        """
        with self._lock:
            return self._training_vectors

    @cached_property
    def _training_vectors(self) -> DataFrame:
        n_tasks = math.ceil(
            self.n_train
            * min(self.encoder.width, MAX_DENSE_WIDTH)
            / MIN_INPUTS_PER_TASK
        )
        points_df = self.train.selectExpr(
            f"{self.classes.trained_index('label')} AS label", "point"
        )
        to_vectors = (
            self.encoder.compact_vectors
            if n_tasks > get_parallelism(points_df)
            else self.encoder.vectors
        )
        vectors_df = materialize(
            to_vectors(repartition_if_small(points_df) if n_tasks > 1 else points_df)
        )
        # Setting the number of classes in the column metadata saves MLlib a pass over the data.
        label_metadata = {
            "ml_attr": {
                "type": "nominal",
                "num_vals": max(2, len(self.classes.trained)),
            }
        }
        return vectors_df.coalesce(n_tasks).withMetadata("label", label_metadata)

    def _encoded(self, condition: str) -> DataFrame:
        filtered_df = self.source.filter(condition)
        return self.encoder.encode(
            filtered_df, f"{struct_of(self.keys)} AS row_key", f"{self.label} AS label"
        )


def _fit_vocabulary_and_classes(
    source_df: DataFrame, features: Sequence[str], label: str, train_condition: str
) -> tuple[Vocabulary, Classes]:
    """Fit the vocabulary on the training rows and the classes on all rows in a single pass."""
    categories_expr = array_of(
        ["NULL", *(category(quoted(name)) for name in features)], "string"
    )
    counts_df = materialize(
        source_df.selectExpr(
            f"{label} AS label",
            f"{train_condition} AS trains",
            f"{categories_expr} AS categories",
        )
        .selectExpr(
            "label",
            "trains",
            "posexplode(if(trains, categories, array(NULL))) AS (slot, category)",
        )
        .groupBy("slot", "category", F.expr("if(slot = 0, label, NULL) AS label"))
        .agg(*map(F.expr, SPLIT_COUNT_EXPRS))
    )
    feature_expr = f"get({array_literal(features, 'string')}, slot - 1) AS feature"
    category_counts_df = counts_df.filter("slot > 0").selectExpr(
        feature_expr, "category", "n_train AS n_rows"
    )
    return Vocabulary.from_counts(category_counts_df, features), Classes.from_counts(
        counts_df.filter("slot = 0")
    )


def _feature_types(df: DataFrame, features: Sequence[str]) -> dict[str, str]:
    return {
        name: df.schema[name].dataType.simpleString().replace("void", "string")
        for name in features
    }


def fit_table_encoder(
    df: DataFrame, task: Task, split: Split = Split()
) -> TableEncoder:
    """Fit the same encoder as :func:`build_table_examples`, without requiring valid class labels."""
    roles = task.roles(df)
    source_df = drop_missing_target(select_features(df, task), task.target)
    fill_values, vocabulary = run_concurrently(
        df.sparkSession,
        lambda: compute_median_fill_values(source_df, roles.numeric),
        lambda: Vocabulary.fit(
            source_df.filter(split.trains(task.keys)), roles.categorical
        ),
    )
    return TableEncoder(fill_values, vocabulary, _feature_types(df, roles.features))


def build_table_examples(
    df: DataFrame,
    task: Task,
    split: Split = Split(),
    fill_values: dict[str, float] | None = None,
    truncate_labels: bool = False,
) -> Examples:
    """Fit imputation and encoding on a DataFrame and return its examples.

    Medians and class order are computed from all labelled rows, and vocabularies from the training
    rows only. Pass ``fill_values`` to reuse medians or supply ones computed on other data.
    """
    roles = task.roles(df)
    label = label_expr(df, task, truncate_labels)
    train_condition = split.trains(task.keys)
    source_df = drop_missing_target(select_features(df, task), task.target)
    medians, (vocabulary, classes) = run_concurrently(
        df.sparkSession,
        lambda: (
            compute_median_fill_values(source_df, roles.numeric)
            if fill_values is None
            else {name: fill_values[name] for name in roles.numeric}
        ),
        lambda: _fit_vocabulary_and_classes(
            source_df, roles.categorical, label, train_condition
        ),
    )
    encoder = TableEncoder(medians, vocabulary, _feature_types(df, roles.features))
    return Examples(source_df, task.keys, label, split, encoder, classes)


def build_vector_examples(
    df: DataFrame, keys: Sequence[str], encoder: Encoder, split: Split = Split()
) -> Examples:
    """Build examples from the precomputed features that ``encoder`` reads. Every row must have a ``label``."""
    return Examples(
        df, keys, "label", split, encoder, Classes.fit(df, "label", split.trains(keys))
    )
