"""Multinomial naive Bayes over hashed text features. Spark aggregates the counts, and tasks score sparse batches."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.arrays import to_list_array, to_matrix
from classmill.llm.features import Ragged
from classmill.llm.rows import limit_arrow_batch_size, text_bytes
from classmill.operators.partitioning import repartition_if_small

FeatureExtractor = Callable[[pa.Array], Iterator[Ragged]]

HASH_BITS = 18
SMOOTHING = 0.1
MAX_MODEL_BYTES = 512 << 20
# A task flushes its partial counts once it has buffered more than this many classes.
CLASSES_PER_TASK = 32

SAVED_COLUMNS = ["label", "log_prior", "log_probabilities"]


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: sorted classes, log priors and a broadcast log probability matrix (classes by hash buckets)."""

    classes: list[str]
    log_priors: np.ndarray
    log_probabilities: Broadcast
    features: FeatureExtractor
    slot_bits: int

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-class log likelihoods and its feature count."""
        log_likelihoods = np.zeros((len(texts), len(self.classes)))
        n_features = np.zeros(len(texts), np.int64)
        for rows, offsets, hashes in self.features(texts):
            buckets = _hash_buckets(hashes, self.slot_bits)
            lengths = np.diff(offsets)
            np.add.at(n_features, rows, lengths)
            rows = rows[lengths > 0]
            starts = offsets[:-1][lengths > 0]
            for class_scores, weights in zip(
                log_likelihoods.T, self.log_probabilities.value, strict=True
            ):
                np.add.at(
                    class_scores, rows, np.add.reduceat(weights.take(buckets), starts)
                )
        return log_likelihoods, n_features

    def posteriors(self, log_likelihoods: np.ndarray) -> np.ndarray:
        """Compute class probabilities using Bayes' rule. A text without features gets the priors."""
        log_joint = log_likelihoods + self.log_priors
        unnormalized = np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True, initial=-np.inf)
        )
        return unnormalized / unnormalized.sum(axis=1, keepdims=True)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per class with its ``label``, ``log_prior`` and per-bucket ``log_probabilities``."""
        columns = [
            pa.array(self.classes, pa.string()),
            self.log_priors,
            to_list_array(self.log_probabilities.value),
        ]
        return spark.createDataFrame(pa.table(columns, SAVED_COLUMNS))

    @classmethod
    def from_table(
        cls, model_df: DataFrame, extractor: FeatureExtractor
    ) -> "NaiveBayes":
        """Rebuild a model from :meth:`as_table` output and the feature ``extractor`` it was fitted with."""
        labels, log_priors, log_probabilities = (
            model_df.select(SAVED_COLUMNS).toArrow().sort_by("label").columns
        )
        matrix = to_matrix(log_probabilities)
        slot_bits = matrix.shape[1].bit_length() - 1 if len(labels) else HASH_BITS
        broadcast_matrix = model_df.sparkSession.sparkContext.broadcast(matrix)
        return cls(
            labels.to_pylist(),
            log_priors.to_numpy(),
            broadcast_matrix,
            extractor,
            slot_bits,
        )


def _hash_buckets(hashes: np.ndarray, slot_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - slot_bits)).view(np.int64)


def _count_features(
    batches: Iterator[pa.RecordBatch], extractor: FeatureExtractor, slot_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's feature counts by class and hash bucket. An extra trailing bucket holds the text count."""
    counts: dict[str, np.ndarray] = {}

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts:
            label, bucket_counts = counts.popitem()
            buckets = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(buckets)),
                    "slot": buckets,
                    "n": bucket_counts[buckets],
                }
            )

    for batch in batches:
        for label in batch["label"].unique().to_pylist():
            if label not in counts:
                counts[label] = np.zeros((1 << slot_bits) + 1, np.int64)
            bucket_counts, texts = counts[label], batch["text"].filter(
                pc.equal(batch["label"], label)
            )
            bucket_counts[-1] += len(texts)
            for chunk in extractor(texts):
                np.add.at(bucket_counts, _hash_buckets(chunk.values, slot_bits), 1)
            if len(counts) > CLASSES_PER_TASK:
                yield from flush_counts()
    yield from flush_counts()


def fit_naive_bayes(
    examples: DataFrame,
    label_col: str,
    extractor: FeatureExtractor,
    slot_bits: int = HASH_BITS,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> NaiveBayes:
    """Fit a model on all rows with a non-null ``text`` and label, including duplicates.

    If there are no such rows, the model has no classes. Hash buckets unseen in training favour no class. The matrix
    size is independent of the row count. If it would exceed ``max_model_bytes``, a ``ValueError`` is raised before
    any features are counted; lower ``slot_bits`` to fit more classes.
    """
    labelled_df = (
        limit_arrow_batch_size(examples)
        .select(F.col(label_col).cast("string").alias("label"), "text")
        .dropna(subset="label")
    )
    n_labels = labelled_df.select("label").distinct().count()
    if n_labels * (8 << slot_bits) > max_model_bytes:
        raise ValueError(
            f"{n_labels} classes need fewer slot_bits or a larger max_model_bytes"
        )
    counts = (
        repartition_if_small(labelled_df.dropna().withColumn("text", text_bytes()))
        .mapInArrow(
            lambda batches: _count_features(batches, extractor, slot_bits),
            "label string, slot long, n long",
        )
        .groupBy("label", "slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    classes = counts["label"].unique().sort()
    totals = np.zeros((len(classes), (1 << slot_bits) + 1))
    totals[
        pc.index_in(counts["label"], classes).to_numpy(), counts["slot"].to_numpy()
    ] = counts["n"].to_numpy()
    matrix, n_texts = totals[:, :-1], totals[:, -1]
    is_observed = matrix.any(axis=0)
    for row in matrix:
        smoothed = row[is_observed] + SMOOTHING
        row[is_observed] = np.log(smoothed / smoothed.sum())
    broadcast_matrix = labelled_df.sparkSession.sparkContext.broadcast(matrix)
    return NaiveBayes(
        classes.to_pylist(),
        np.log(n_texts / n_texts.sum()),
        broadcast_matrix,
        extractor,
        slot_bits,
    )
