"""Fitted encoders that transform raw rows into feature points consistently across training and scoring.

See :mod:`classmill.functions.vectors` for the schema of the output ``point`` column.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from classmill.arrays import split_into_lists
from classmill.functions.sql import array_of, array_literal, literal, quoted
from classmill.functions.values import finite_or_null
from classmill.functions.vectors import (
    sparse_to_dense,
    imputed_numeric_array,
    mixed_point,
    one_hot,
    sparse_point,
)
from classmill.operators.prepare import Roles, require_columns
from classmill.operators.vocabulary import Vocabulary
from classmill.sources.tables import create_local_df
from classmill.storage import read_text, write_text

# Up to this width, dense vectors are cheap enough for a single pass and can be built without leaving the JVM.
MAX_DENSE_WIDTH = 512

# Sparse vectors pay off when the ratio of width to non-zero entries exceeds this threshold.
MIN_SPARSITY = 3


class Encoder(ABC):
    """Base class for encoding the feature ``columns`` as points with ``width`` dimensions."""

    width: int
    columns: tuple[str, ...]

    @abstractmethod
    def encode(self, rows: DataFrame, *kept: str) -> DataFrame:
        """Select the ``kept`` expressions and the encoded ``point``. Raise if a feature column is missing."""

    @abstractmethod
    def vectors(self, points_df: DataFrame) -> DataFrame:
        """Replace the ``point`` column with an MLlib ``vector`` column."""

    def compact_vectors(self, points_df: DataFrame) -> DataFrame:
        """Like :meth:`vectors`, but use the representation that is cheapest to store and read repeatedly."""
        return self.vectors(points_df)

    @abstractmethod
    def slots(self, spark: SparkSession) -> DataFrame:
        """Return a mapping from vector position (``slot``) to feature name (``term``)."""

    @abstractmethod
    def _save(self, spark: SparkSession, folder: str) -> dict:
        """Write large artifacts under ``folder`` and return the remaining JSON-serializable state."""

    @classmethod
    @abstractmethod
    def _restore(cls, spark: SparkSession, folder: str, state: dict) -> "Encoder":
        """Restore an encoder from the artifacts and state produced by :meth:`_save`."""

    def save(self, spark: SparkSession, folder: str) -> None:
        metadata = {"kind": type(self).__name__, "state": self._save(spark, folder)}
        write_text(spark, f"{folder}/encoder.json", json.dumps(metadata, indent=2))

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "Encoder":
        metadata = json.loads(read_text(spark, f"{folder}/encoder.json"))
        encoder_classes = {
            cls.__name__: cls
            for cls in (TableEncoder, DenseEncoder, DensifyingEncoder, SparseEncoder)
        }
        return encoder_classes[metadata["kind"]]._restore(
            spark, folder, metadata["state"]
        )


@dataclass(frozen=True)
class TableEncoder(Encoder):
    """Encode mixed columns as imputed, unscaled numeric values followed by a one-hot block per categorical feature.

    Each block has one slot per category seen in training. Unseen categories are encoded as all zeros.
    ``types`` holds the columns' SQL types at training time, which should be used when reading new files.
    """

    fills: dict[str, float]
    vocabulary: Vocabulary
    types: dict[str, str]

    @property
    def roles(self) -> Roles:
        return Roles(tuple(self.fills), tuple(self.vocabulary.sizes))

    @property
    def columns(self) -> tuple[str, ...]:
        return self.roles.features

    @property
    def width(self) -> int:
        return len(self.fills) + sum(self.vocabulary.sizes.values())

    @property
    def _block_starts(self) -> list[int]:
        return list(
            accumulate(self.vocabulary.sizes.values(), initial=len(self.fills))
        )[:-1]

    def without(self, feature: str) -> "TableEncoder":
        fill_values = {
            name: value for name, value in self.fills.items() if name != feature
        }
        types = {
            name: data_type for name, data_type in self.types.items() if name != feature
        }
        return TableEncoder(fill_values, self.vocabulary.without(feature), types)

    def n_missing(self) -> str:
        """Return a SQL expression counting the features that will be imputed in a raw row."""
        values = [
            *(finite_or_null(quoted(name)) for name in self.roles.numeric),
            *map(quoted, self.roles.categorical),
        ]
        return f"({' + '.join(f'int({value} IS NULL)' for value in values)})"

    def encode(self, rows: DataFrame, *kept: str) -> DataFrame:
        require_columns(rows.columns, self.columns)
        rows, index_exprs = self.vocabulary.look_up(rows)
        numeric_expr = imputed_numeric_array(
            self.fills, map(literal, self.fills.values())
        )
        return rows.selectExpr(
            *kept, f"{mixed_point(numeric_expr, array_of(index_exprs, 'int'))} AS point"
        )

    def inputs(self) -> str:
        """Return a SQL expression that expands a ``point`` into a dense feature array."""
        blocks = [
            one_hot(f"point.levels[{i}]", size)
            for i, size in enumerate(self.vocabulary.sizes.values())
        ]
        return f"concat({', '.join(['point.numbers', *blocks])})"

    def hot_slots(self) -> str:
        """Return a SQL expression for the active slot in each one-hot block of a ``point``; null if unseen."""
        return array_of(
            (
                f"{start} + point.levels[{i}]"
                for i, start in enumerate(self._block_starts)
            ),
            "int",
        )

    def slot_features(self) -> list[str]:
        """Return the source feature name for each slot."""
        return [
            *self.fills,
            *(
                name
                for name, size in self.vocabulary.sizes.items()
                for _ in range(size)
            ),
        ]

    def vectors(self, points_df: DataFrame) -> DataFrame:
        if self.width <= MAX_DENSE_WIDTH:
            return _to_dense_vectors(points_df, self.inputs())
        return self.compact_vectors(points_df)

    def compact_vectors(self, points_df: DataFrame) -> DataFrame:
        if self.width <= MIN_SPARSITY * len(self.columns):
            return _to_dense_vectors(points_df, self.inputs())
        active_slots = f"array_compact({self.hot_slots()})"
        indices = (
            f"concat({array_literal(range(len(self.fills)), 'int')}, {active_slots})"
        )
        values = f"concat(point.numbers, array_repeat(1D, size({active_slots})))"
        return _to_sparse_vectors(
            points_df.withColumn("point", F.expr(sparse_point(indices, values))),
            self.width,
        )

    def slots(self, spark: SparkSession) -> DataFrame:
        feature_index = f"int(array_position({array_literal(self.vocabulary.sizes, 'string')}, feature)) - 1"
        slot = f"get({array_literal(self._block_starts, 'int')}, {feature_index}) + category_index"
        categories_df = self.vocabulary.entries(spark).selectExpr(
            slot, "concat(feature, '=', category)"
        )
        return create_local_df(
            spark, enumerate(self.fills), "slot int, term string"
        ).union(categories_df)

    def _save(self, spark: SparkSession, folder: str) -> dict:
        return {
            "fills": self.fills,
            "vocabulary": self.vocabulary.save(folder),
            "types": self.types,
        }

    @classmethod
    def _restore(cls, spark: SparkSession, folder: str, state: dict) -> "TableEncoder":
        return cls(
            state["fills"],
            Vocabulary.restore(spark, folder, state["vocabulary"]),
            state["types"],
        )


@dataclass(frozen=True)
class DenseEncoder(Encoder):
    """Pass through precomputed ``features`` arrays of ``width`` finite numbers."""

    width: int
    columns = ("features",)

    def encode(self, rows: DataFrame, *kept: str) -> DataFrame:
        require_columns(rows.columns, self.columns)
        return rows.selectExpr(
            *kept, f"{mixed_point('CAST(features AS array<double>)')} AS point"
        )

    def vectors(self, points_df: DataFrame) -> DataFrame:
        return _to_dense_vectors(points_df, "point.numbers")

    def slots(self, spark: SparkSession) -> DataFrame:
        return spark.range(self.width).selectExpr(
            "int(id) AS slot", "string(id + 1) AS term"
        )

    def _save(self, spark: SparkSession, folder: str) -> dict:
        return {"width": self.width}

    @classmethod
    def _restore(cls, spark: SparkSession, folder: str, state: dict) -> "DenseEncoder":
        return cls(state["width"])


class DensifyingEncoder(DenseEncoder):
    """Densify narrow sparse vectors (``indices``, ``feature_values``), dropping indices past the trained ``width``."""

    columns = ("indices", "feature_values")

    def encode(self, rows: DataFrame, *kept: str) -> DataFrame:
        require_columns(rows.columns, self.columns)
        rows = rows.withColumn(
            "indices", F.expr(f"filter(indices, index -> index < {self.width})")
        )
        return rows.selectExpr(
            *kept,
            f"{mixed_point(sparse_to_dense('indices', 'feature_values', self.width))} AS point",
        )


@dataclass(frozen=True)
class SparseEncoder(Encoder):
    """Encode high-dimensional sparse vectors given as ``indices`` and ``feature_values``.

    Only indices present in the training data (``seen``) get a slot, so a very large index adds no overhead.
    They stay in a DataFrame until needed by a regression, which holds one weight per index in memory anyway.
    """

    seen: DataFrame
    columns = ("indices", "feature_values")

    @classmethod
    def fit(cls, train: DataFrame) -> "SparseEncoder":
        return cls(train.selectExpr("explode(indices) AS index").distinct())

    @cached_property
    def used(self) -> np.ndarray:
        """The original feature index of each slot, in ascending order."""
        return np.sort(self.seen.toArrow()["index"].to_numpy())

    def n_unseen(self) -> Column:
        """Return a column counting each raw row's ``indices`` that were not seen in training."""
        broadcast_indices = self.seen.sparkSession.sparkContext.broadcast(self.used)

        @F.arrow_udf("int")
        def count(index_lists: pa.Array) -> pa.Array:
            indices = index_lists.flatten().to_numpy()
            row_ids = np.repeat(
                np.arange(len(index_lists)), index_lists.value_lengths()
            )
            is_unseen = np.searchsorted(
                broadcast_indices.value, indices
            ) == np.searchsorted(broadcast_indices.value, indices, side="right")
            return pa.array(
                np.bincount(row_ids[is_unseen], minlength=len(index_lists)), pa.int32()
            )

        return count("indices")

    @property
    def width(self) -> int:
        return max(len(self.used), 1)

    def encode(self, rows: DataFrame, *kept: str) -> DataFrame:
        require_columns(rows.columns, self.columns)
        return rows.selectExpr(
            *kept, f"{sparse_point('indices', 'feature_values')} AS point"
        )

    def vectors(self, points_df: DataFrame) -> DataFrame:
        return _to_sparse_vectors(points_df, self.width, self.used)

    def slots(self, spark: SparkSession) -> DataFrame:
        slots = pa.table(
            {"slot": np.arange(len(self.used), dtype=np.int32), "index": self.used}
        )
        return spark.createDataFrame(slots).selectExpr(
            "slot", "string(index + 1) AS term"
        )

    def _save(self, spark: SparkSession, folder: str) -> dict:
        self.seen.write.parquet(f"{folder}/indices")
        return {}

    @classmethod
    def _restore(cls, spark: SparkSession, folder: str, state: dict) -> "SparseEncoder":
        return cls(spark.read.parquet(f"{folder}/indices"))


def _to_dense_vectors(points_df: DataFrame, features_expr: str) -> DataFrame:
    return points_df.withColumn("vector", array_to_vector(F.expr(features_expr))).drop(
        "point"
    )


def _to_sparse_vectors(
    points_df: DataFrame, width: int, known_indices: np.ndarray | None = None
) -> DataFrame:
    """Replace a sparse ``point`` with a sparse ``vector`` via Arrow, since no SQL function can build one.

    If ``known_indices`` is given, remap each index to its position in that sorted array and drop unknown indices.
    """
    passthrough_fields = [field for field in points_df.schema if field.name != "point"]
    broadcast_indices = points_df.sparkSession.sparkContext.broadcast(known_indices)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index_lists, value_lists = batch["point"].flatten()
            slots = index_lists.flatten().to_numpy()
            values = value_lists.flatten().to_numpy()
            lengths = index_lists.value_lengths().to_numpy()
            if broadcast_indices.value is not None:
                indices = slots
                slots = np.searchsorted(broadcast_indices.value, slots).astype(np.int32)
                is_known = (
                    np.searchsorted(broadcast_indices.value, indices, side="right")
                    > slots
                )
                slots, values = slots[is_known], values[is_known]
                lengths = np.bincount(
                    np.repeat(np.arange(len(batch)), lengths)[is_known],
                    minlength=len(batch),
                )
            # Match the underlying struct schema of VectorUDT, where type 0 denotes a sparse vector.
            vector = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), width, np.int32),
                "indices": split_into_lists(slots, lengths),
                "values": split_into_lists(values, lengths),
            }
            yield batch.drop_columns("point").append_column(
                "vector", pa.record_batch(vector).to_struct_array()
            )

    return points_df.mapInArrow(
        convert_batches,
        StructType([*passthrough_fields, StructField("vector", VectorUDT())]),
    )
