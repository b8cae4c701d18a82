"""Fit one small ridge logistic regression per group, for any number of groups of any size.

Most groups are fitted within a single task. Large groups are sharded across several tasks, which only
compute partial sums for each iteration of :mod:`classmill.models.newton`.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from classmill.arrays import to_list_array, to_matrix
from classmill.functions.sql import array_of
from classmill.models import newton
from classmill.operators.partitioning import get_shuffle_partitions
from classmill.storage import materialize

ROWS_PER_TASK = 100_000
MAX_HEAVY_GROUPS = 200_000
TOLERANCE = 1e-9

_MODEL_SCHEMA = "n_train bigint, intercept double, coefficients array<double>"


@dataclass(frozen=True)
class _GroupStats:
    """Group names and sizes, with each group's feature means and standardization factors."""

    names: pa.Array
    sizes: np.ndarray
    means: np.ndarray
    scales: np.ndarray

    def design(self, group_ids: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept column plus the features, standardized by each row's group."""
        return np.column_stack(
            [
                np.ones(len(features)),
                (features - self.means[group_ids]) * self.scales[group_ids],
            ]
        )

    def models(self, weights: np.ndarray) -> pa.Table:
        """Convert weights fitted on the :meth:`design` matrix to model rows on the original feature scale."""
        coefficients = weights[:, 1:] * self.scales + 0.0
        intercepts = weights[:, 0] - (coefficients * self.means).sum(axis=1)
        columns = [self.names, self.sizes, intercepts, to_list_array(coefficients)]
        return pa.table(columns, ["group", "n_train", "intercept", "coefficients"])


def _compute_scale_factors(stddevs: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Return each feature's standardization factor. Constant features get 0, so their coefficients stay 0."""
    return np.divide(
        1, stddevs, out=np.zeros_like(stddevs), where=(ranges > 0) & (stddevs > 0)
    )


def _sums(
    starts: np.ndarray, design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the summed log-loss, gradient and flattened Hessian, concatenated, for each contiguous group of rows."""
    margins = (
        design * np.repeat(weights, np.diff(starts, append=len(design)), axis=0)
    ).sum(axis=1)
    losses, gradients, hessians = (
        term[:, None] for term in newton.loss_terms(margins, labels)
    )
    parts = [
        losses,
        design * gradients,
        *(design * hessians * column[:, None] for column in design.T),
    ]
    return np.hstack([np.add.reduceat(part, starts) for part in parts])


def _minimise(
    stats: _GroupStats, compute_sums: Callable[[np.ndarray], np.ndarray], ridge: float
) -> pa.Table:
    n_groups = len(stats.names)
    n_params = 1 + stats.means.shape[1]

    def evaluate_loss(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return newton.unpack_sums(
            compute_sums(weights) / stats.sizes[:, None], n_params
        )

    weights, _ = newton.minimise(
        evaluate_loss, n_params, np.full(n_groups, ridge), np.zeros(n_groups), TOLERANCE
    )
    return stats.models(weights)


def _fit_in_task(table: pa.Table, ridge: float) -> pa.Table:
    """Fit each group in memory. The table must contain every row of its groups."""
    encoded_groups = table["group"].combine_chunks().dictionary_encode()
    order = np.argsort(encoded_groups.indices.to_numpy(), kind="stable")
    group_ids = encoded_groups.indices.to_numpy()[order]
    sizes = np.bincount(encoded_groups.indices)
    features, labels = (
        to_matrix(table["numbers"])[order],
        table["label"].to_numpy()[order],
    )
    starts = np.cumsum(sizes) - sizes

    def compute_ranges(values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, starts) - np.minimum.reduceat(values, starts)

    means = np.add.reduceat(features, starts) / sizes[:, None]
    variances = (
        np.add.reduceat((features - means[group_ids]) ** 2, starts)
        / np.maximum(sizes - 1, 1)[:, None]
    )
    stats = _GroupStats(
        encoded_groups.dictionary,
        sizes,
        means,
        _compute_scale_factors(np.sqrt(variances), compute_ranges(features)),
    )
    design = stats.design(group_ids, features)
    # Single-class groups have no minimum. Set their labels to 0.5 so they converge immediately, then filter them out.
    has_both_classes = compute_ranges(labels) > 0
    labels = np.where(has_both_classes[group_ids], labels, 0.5)
    return _minimise(
        stats, lambda weights: _sums(starts, design, labels, weights), ridge
    ).filter(has_both_classes)


def _describe_groups(df: DataFrame, names: pa.Array, n_features: int) -> _GroupStats:
    feature_exprs = [f"numbers[{i}]" for i in range(n_features)]
    stats_df = df.groupBy("owner").agg(
        F.expr("count(*) AS size"),
        F.expr(array_of((f"avg({expr})" for expr in feature_exprs), "double")).alias(
            "means"
        ),
        F.expr(array_of((f"stddev({expr})" for expr in feature_exprs), "double")).alias(
            "deviations"
        ),
        F.expr(
            array_of((f"max({expr}) - min({expr})" for expr in feature_exprs), "double")
        ).alias("ranges"),
    )
    stats_table = stats_df.toArrow().sort_by("owner")
    scales = _compute_scale_factors(
        to_matrix(stats_table["deviations"]), to_matrix(stats_table["ranges"])
    )
    return _GroupStats(
        names, stats_table["size"].to_numpy(), to_matrix(stats_table["means"]), scales
    )


def _fit_across_tasks(
    df: DataFrame, large_groups: pa.Table, n_features: int, ridge: float
) -> pa.Table:
    """Fit each ``group`` in the small ``large_groups`` table across its ``shards``, with one Spark job per iteration."""
    indexed_groups = large_groups.select(["group", "shards"]).append_column(
        "owner", pa.array(range(len(large_groups)))
    )
    df = materialize(
        df.withColumn("source", F.spark_partition_id())
        .join(F.broadcast(df.sparkSession.createDataFrame(indexed_groups)), "group")
        .repartition(get_shuffle_partitions(df), "owner", F.expr("source % shards"))
        .select("owner", "label", "numbers")
        .sortWithinPartitions("owner")
    )
    stats = _describe_groups(df, large_groups["group"].combine_chunks(), n_features)

    def compute_sums(weights: np.ndarray) -> np.ndarray:
        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in batches:
                group_ids = batch["owner"].to_numpy()
                starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
                design = stats.design(group_ids, to_matrix(batch["numbers"]))
                yield group_ids[starts], _sums(
                    starts,
                    design,
                    batch["label"].to_numpy(),
                    weights[group_ids[starts]],
                )

        return newton.aggregate_partial_sums(df, compute_partial_sums, len(weights))

    return _minimise(stats, compute_sums, ridge)


def fit_per_group(
    df: DataFrame, n_features: int, ridge: float, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Fit a model for every non-null ``group`` that contains both values of the boolean ``label``.

    Each model minimizes the mean log-loss over the features in ``numbers`` plus ``ridge / 2`` times the squared
    coefficients, each scaled by its feature's standard deviation within the group. The result has ``group``,
    ``n_train``, and the ``intercept`` and ``coefficients`` on the original feature scale.
    """
    if not ridge > 0:
        raise ValueError(
            "Small groups are often separable, so the ridge penalty must be above 0"
        )
    spark = df.sparkSession
    df = df.filter("group IS NOT NULL").selectExpr(
        "group", "double(label) AS label", "numbers"
    )
    group_sizes = materialize(
        df.groupBy("group").agg(
            F.expr("count(*) AS n"), F.expr("min(label) < max(label) AS mixed")
        )
    )
    n_rows = group_sizes.selectExpr("coalesce(sum(n), 0)").first()[0]
    # At most MAX_HEAVY_GROUPS groups can exceed this threshold, which bounds the data collected and broadcast.
    size_threshold = max(rows_per_task, math.ceil(n_rows / MAX_HEAVY_GROUPS))
    rows_per_bucket = math.ceil(rows_per_task / 4)
    large_groups = (
        group_sizes.filter(f"n > {size_threshold}")
        .selectExpr("*", f"ceil(n / {rows_per_bucket}) AS shards")
        .toArrow()
    )
    models = (
        df.join(F.broadcast(spark.createDataFrame(large_groups)), "group", "left_anti")
        .withColumn(
            "bucket", F.expr(f"pmod(xxhash64(group), {1 + n_rows // rows_per_bucket})")
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _fit_in_task(bucket, ridge),
            StructType([df.schema["group"], *StructType.fromDDL(_MODEL_SCHEMA)]),
        )
    )
    large_groups = large_groups.filter(large_groups["mixed"])
    if len(large_groups):
        models = models.union(
            spark.createDataFrame(
                _fit_across_tasks(df, large_groups, n_features, ridge)
            )
        )
    return models
