"""Derive class labels from a target column."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from classmill.functions.sql import array_literal, literal, quoted
from classmill.functions.values import class_id, truncate_to_int, exact_int_or_null
from classmill.functions.vectors import sparse_to_dense
from classmill.operators.prepare import Task, drop_missing_target
from classmill.operators.vocabulary import Vocabulary

SPLIT_COUNT_EXPRS = ("count_if(trains) AS n_train", "count_if(NOT trains) AS n_test")


@dataclass(frozen=True)
class Classes:
    """Class labels with their train and test row counts. Their order matches the probability array and breaks ties.

    If ``by_id`` is set, the probability array has an entry for every ID from 0 to the largest one seen in training.
    """

    data_type: str
    values: list
    n_train: list[int]
    n_test: list[int]
    by_id: bool = False

    @classmethod
    def fit(cls, df: DataFrame, label: str, train_condition: str) -> "Classes":
        """Count train and test rows per value of the SQL expression ``label``, which must not be null."""
        labels_df = df.selectExpr(f"{label} AS label", f"{train_condition} AS trains")
        return cls.from_counts(
            labels_df.groupBy("label").agg(*map(F.expr, SPLIT_COUNT_EXPRS))
        )

    @classmethod
    def from_counts(cls, counts_df: DataFrame) -> "Classes":
        """Build ordered classes from a DataFrame of ``label``, ``n_train`` and ``n_test``.

        String labels are sorted by descending total count, then by code point. Numeric labels are sorted
        by value. Boolean labels always have both classes, false and true.
        """
        counts_by_label = {
            value: counts
            for value, *counts in counts_df.select(
                "label", "n_train", "n_test"
            ).collect()
        }
        if None in counts_by_label:
            raise ValueError(
                f"In {sum(counts_by_label[None])} rows the target is no class: it must be text or a whole number"
            )
        data_type = counts_df.schema["label"].dataType.simpleString()
        values = [False, True] if data_type == "boolean" else sorted(counts_by_label)
        if data_type == "string":
            values.sort(key=lambda value: -sum(counts_by_label[value]))
        split_counts = [counts_by_label.get(value, (0, 0)) for value in values]
        return cls(
            data_type,
            values,
            [train for train, _ in split_counts],
            [test for _, test in split_counts],
        )

    @property
    def trained(self) -> list:
        """The classes present in the training set, which are the only ones a model can predict."""
        return [
            value
            for value, count in zip(self.values, self.n_train, strict=True)
            if count
        ]

    @property
    def _trained_places(self) -> list[int]:
        return (
            self.trained
            if self.by_id
            else [index for index, count in enumerate(self.n_train) if count]
        )

    @property
    def _n_listed(self) -> int:
        return max(self.trained, default=0) + 1 if self.by_id else len(self.values)

    def numbered_from_zero(self) -> "Classes":
        """Return a copy whose probability array is indexed by class ID."""
        return replace(self, by_id=True)

    def as_array(self) -> str:
        """Return a SQL array expression of the class labels, aligned with the probability array."""
        return (
            f"sequence(0, {self._n_listed - 1})"
            if self.by_id
            else array_literal(self.values, self.data_type)
        )

    def trained_index(self, label: str) -> str:
        """Return a SQL expression for a label's zero-based index among the trained classes, or -1 if unseen."""
        return f"double(array_position({array_literal(self.trained, self.data_type)}, {label}) - 1)"

    def for_all(self, trained_probabilities: str) -> str:
        """Return a SQL expression expanding an array over the trained classes to all classes, filling with 0."""
        if len(self.trained) == self._n_listed:
            return f"slice({trained_probabilities}, 1, {self._n_listed})"
        return sparse_to_dense(
            array_literal(self._trained_places, "int"),
            trained_probabilities,
            self._n_listed,
        )

    def for_trained(self, probabilities: str) -> str:
        """Return a SQL expression selecting the trained classes' entries from an array over all classes."""
        return f"transform({array_literal(self._trained_places, 'int')}, place -> {probabilities}[place])"

    def score(self, probabilities: str) -> str:
        """Return the ROC score expression: the probability of the second of exactly two trained classes, else null."""
        return (
            f"{probabilities}[{self._trained_places[1]}]"
            if len(self.trained) == 2
            else "double(NULL)"
        )


def label_expr(df: DataFrame, task: Task, truncate: bool = False) -> str:
    """Return a SQL expression for the class of a labelled row.

    Numeric targets are used directly as labels. Non-integer values become null unless ``truncate`` is set.
    """
    target = quoted(task.target)
    if task.positive is not None:
        return f"({target} = {literal(task.positive)})"
    if isinstance(df.schema[task.target].dataType, NumericType):
        return truncate_to_int(target) if truncate else exact_int_or_null(target)
    return f"string({target})"


def numeric_labels(df: DataFrame, target: str) -> DataFrame:
    """Return the labelled rows with class columns derived from a numeric target; invalid classes are null.

    ``class_id`` is the target if it is a non-negative integer, and ``knn_class`` is the target truncated toward zero.
    """
    class_exprs = (
        f"{class_id(quoted(target))} AS class_id",
        f"{truncate_to_int(quoted(target))} AS knn_class",
    )
    return drop_missing_target(df, target).selectExpr("*", *class_exprs)


def index_labels(df: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Return the labelled rows with a ``label_index`` by descending frequency, and a ``class_name`` lookup table."""
    labelled_df = drop_missing_target(df, target)
    vocabulary = Vocabulary.fit(labelled_df, [target])
    indexed_df, (index_expr,) = vocabulary.look_up(labelled_df)
    names_df = vocabulary.entries(df.sparkSession).selectExpr(
        "category_index AS label_index", "category AS class_name"
    )
    return (
        indexed_df.selectExpr(*map(quoted, df.columns), f"{index_expr} AS label_index"),
        names_df,
    )
