"""ROC curves and AUC for rows with a ``score`` and an ``actual`` class of 1 (true) or 0 (false).

Rows with any other class or without a finite score are excluded. AUC is the fraction of
positive-negative pairs in which the positive scores higher, with ties counted as 0.5.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.sql import array_literal, partition_by
from classmill.functions.values import is_finite
from classmill.operators.partitioning import with_running_totals

# The score of a binary prediction is the probability of its second class.
SCORE_EXPR = "if(size(probability) = 2, get(probability, 1), NULL) AS score"

QUANTILES_PER_CLASS = 500
SKETCH_ACCURACY = 2000


def _select_binary_scores(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    valid_df = predictions.filter(f"int(actual) IN (0, 1) AND {is_finite('score')}")
    return valid_df.selectExpr(*by, "score", "int(actual) = 1 AS positive")


def _counts_per_score(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return scores_df.groupBy(*by, "score").agg(
        F.expr("count_if(positive) AS n_positive"),
        F.expr("count_if(NOT positive) AS n_negative"),
    )


def _aggregate_score_ranges(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate balanced ranges of each group's sorted scores into class counts and a local U statistic (``wins``)."""

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column("_row", [np.arange(len(batch))])
            starts = np.sort(
                indexed.group_by(by, use_threads=False).aggregate([("_row", "min")])[
                    "_row_min"
                ]
            )
            positives, negatives = (
                batch["n_positive"].to_numpy(),
                batch["n_negative"].to_numpy(),
            )
            neg_below = np.cumsum(negatives) - negatives
            neg_below -= np.repeat(
                neg_below[starts], np.diff(starts, append=len(batch))
            )
            sums = [
                np.add.reduceat(x, starts)
                for x in (positives, negatives, positives * (neg_below + negatives / 2))
            ]
            yield pa.record_batch(
                [*batch.take(starts).columns[:-2], *sums], [*batch.schema.names, "wins"]
            )

    sorted_df = counts.repartitionByRange(*by, "score").sortWithinPartitions(
        *by, "score"
    )
    return sorted_df.mapInArrow(
        reduce_batches, counts.withColumn("wins", F.lit(0.0)).schema
    )


def roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc``, which is null unless both classes are present.

    Balanced ranges of the sorted scores are pre-aggregated to one row each before the shuffle by group.
    """
    neg_below = f"sum(n_negative) OVER ({partition_by(by)} ORDER BY score ROWS UNBOUNDED PRECEDING) - n_negative"
    return (
        _aggregate_score_ranges(
            _counts_per_score(_select_binary_scores(predictions, by), by), list(by)
        )
        .withColumn("wins", F.expr(f"wins + double(n_positive) * ({neg_below})"))
        .groupBy(*by)
        .agg(
            *[F.expr(f"sum({c}) AS {c}") for c in ("n_positive", "n_negative", "wins")]
        )
        .selectExpr(
            *by,
            "n_positive",
            "n_negative",
            "try_divide(wins, double(n_positive) * n_negative) AS auc",
        )
    )


def approximate_roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approximate :func:`roc_auc` to within 0.003, using one shuffle of sketches and no full sort of the scores.

    Each class is summarized by 500 quantiles, which bounds its CDF error at 0.0015 for any score
    distribution. Fixed bins would give no such bound. Classes with fewer rows keep one quantile per row.
    """
    percentiles = array_literal(
        ((i + 0.5) / QUANTILES_PER_CLASS for i in range(QUANTILES_PER_CLASS)), "double"
    )

    def quantiles(condition: str) -> str:
        return f"coalesce(percentile_approx(if({condition}, score, NULL), {percentiles}, {SKETCH_ACCURACY}), array())"

    def downsample(scores: str, count: str) -> str:
        n_samples = f"int(least({count}, {QUANTILES_PER_CLASS}))"
        index = f"int((i + 0.5D) * {QUANTILES_PER_CLASS} / {n_samples})"
        return f"transform(array_repeat(0, {n_samples}), (zero, i) -> {scores}[{index}]) AS {scores}"

    def rank_sum(tie_breaker: int) -> str:
        """Build SQL summing the positives' zero-based ranks. Tied negatives sort first for -1 and last for 1."""
        tags = {"ups": 0, "downs": tie_breaker}
        tagged = [
            f"transform({column}, x -> struct(x AS x, {tag} AS mark))"
            for column, tag in tags.items()
        ]
        ranks = f"transform(sort_array(concat({', '.join(tagged)})), (point, place) -> if(point.mark = 0, place, 0))"
        return f"aggregate({ranks}, 0, (total, place) -> total + place)"

    u_statistic = f"({rank_sum(-1)} + {rank_sum(1)} - size(ups) * (size(ups) - 1)) / 2"
    return (
        _select_binary_scores(predictions, by)
        .groupBy(*by)
        .agg(
            F.expr("count_if(positive) AS n_positive"),
            F.expr("count_if(NOT positive) AS n_negative"),
            F.expr(f"{quantiles('positive')} AS ups"),
            F.expr(f"{quantiles('NOT positive')} AS downs"),
        )
        .selectExpr(
            *by,
            "n_positive",
            "n_negative",
            downsample("ups", "n_positive"),
            downsample("downs", "n_negative"),
        )
        .selectExpr(
            *by,
            "n_positive",
            "n_negative",
            f"try_divide({u_statistic}, size(ups) * size(downs)) AS auc",
        )
    )


def roc_curve(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the true and false positive rates using each distinct score as an inclusive ``threshold``."""
    counts = _counts_per_score(_select_binary_scores(predictions, by), by)
    return (
        with_running_totals(counts, by, [F.desc("score")], ["n_positive", "n_negative"])
        .filter("n_positive_total > 0 AND n_negative_total > 0")
        .selectExpr(
            *by,
            "score AS threshold",
            "n_positive_through / n_positive_total AS true_positive_rate",
            "n_negative_through / n_negative_total AS false_positive_rate",
        )
    )
