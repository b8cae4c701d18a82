"""Score whole texts for toxicity with a sparse logistic regression over hashed word n-grams and skip-grams.

Training uses every labelled text. Spark first computes each hashed feature's document frequency in toxic and clean
texts and selects the discriminative ones. FTRL-proximal then runs on shards of the examples, with parameter mixing
after each epoch (McDonald, Hall and Mann, 2010). The L1 penalty keeps the model sparse, and only nonzero weights
are broadcast for scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.arrays import split_into_lists
from classmill.llm.buffers import GOLDEN_GAMMA, MIX_MULTIPLIERS
from classmill.llm.features import word_hashes
from classmill.llm.ftrl import Ftrl, sigmoid
from classmill.llm.rows import (
    required_group_count,
    hash_group,
    limit_arrow_batch_size,
    text_bytes,
    unique_column_name,
)
from classmill.operators.partitioning import repartition_if_small
from classmill.sources.tables import create_local_df
from classmill.storage import materialize

# Maximum distance between paired words. Distance 1 gives bigrams, and larger distances give skip-grams.
MAX_PAIR_DISTANCE = 3
MIN_TOXIC_TEXTS = 2
MAX_FEATURES = 1 << 18
# The 95th percentile of the chi-squared distribution with one degree of freedom.
MIN_G_STATISTIC = 3.84
# One occurrence per this many words gives a feature value of 1, so a single word has little effect in a long text.
# Above 1, the value grows sublinearly, as the frequency to the power of SATURATION.
WORDS_PER_OCCURRENCE = 200
SATURATION = 0.25
# Values are scaled by the feature's log-count ratio between the classes (Wang and Manning, 2012), divided by this.
TYPICAL_LOG_RATIO = 3
EXAMPLES_PER_SHARD = 16_384
EPOCHS = 4
THRESHOLD = 0.5
FILTER_BITS = 20

MODEL_SCHEMA = "features array<long>, weights array<double>, intercept double"


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted feature hashes, their nonzero weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder as a single-row Parquet table."""
        create_local_df(spark, [vars(self)], MODEL_SCHEMA).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        features, weights, intercept = (
            spark.read.parquet(folder)
            .select("features", "weights", "intercept")
            .first()
        )
        return cls(np.array(features, np.int64), np.array(weights), intercept)


def _hash_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and feature hashes for all unigrams, then for the word pairs at each distance."""
    chunks = list(word_hashes(texts))
    words = np.concatenate(
        [np.empty(0, np.uint64), *(chunk.values for chunk in chunks)]
    )
    rows = np.concatenate(
        [np.empty(0, np.int64), *(chunk.row_of_values() for chunk in chunks)]
    )
    yield rows, words.view(np.int64)
    for distance in range(1, MAX_PAIR_DISTANCE + 1):
        same_text = rows[distance:] == rows[:-distance]
        pairs = (
            words[:-distance] * (GOLDEN_GAMMA if distance == 1 else MIX_MULTIPLIERS[0])
            + words[distance:]
        )
        yield rows[distance:][same_text], pairs[same_text].view(np.int64)


def _sparse_rows(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO rows, columns and values, ordered by text. Columns index into the sorted ``vocabulary`` hashes."""
    prefilter = np.zeros(1 << FILTER_BITS, bool)
    filter_mask = (1 << FILTER_BITS) - 1
    prefilter[vocabulary & filter_mask] = True
    matches, n_words = [], None
    for rows, hashes in _hash_features(texts):
        if n_words is None:
            n_words = np.bincount(rows, minlength=len(texts))
        candidates = np.flatnonzero(prefilter[hashes & filter_mask])
        cols = np.searchsorted(vocabulary[:-1], hashes[candidates])
        matches.append(
            (rows[candidates] * len(vocabulary) + cols)[
                vocabulary[cols] == hashes[candidates]
            ]
        )
    flat_indices, counts = np.unique(np.concatenate(matches), return_counts=True)
    rows, cols = np.divmod(flat_indices, max(len(vocabulary), 1))
    frequencies = counts * WORDS_PER_OCCURRENCE / n_words[rows]
    return rows, cols, np.minimum(frequencies, frequencies**SATURATION)


def _count_batch_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each feature per batch."""
    for batch in batches:
        rows, hashes = map(
            np.concatenate, zip(*_hash_features(batch["text"]), strict=True)
        )
        features, cols = np.unique(hashes, return_inverse=True)
        flat_indices, _ = np.unique(cols * len(batch) + rows, return_counts=True)
        yield pa.record_batch(
            {"feature": features, "n": np.bincount(flat_indices // len(batch))}
        )


def _select_candidate_features(
    toxic: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and document frequencies of the most common features in toxic texts."""
    counts = (
        toxic.mapInArrow(_count_batch_document_frequencies, "feature long, n long")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize(counts.filter(F.col("n") >= MIN_TOXIC_TEXTS))
    n_selected = 0
    min_doc_freq = 0
    for doc_freq, n_features in sorted(
        counts.groupBy("n").count().collect(), reverse=True
    ):
        if n_selected < max_features:
            n_selected = n_selected + n_features
            min_doc_freq = doc_freq
    top_features = (
        counts.filter(F.col("n") >= min_doc_freq)
        .orderBy(F.desc("n"), "feature")
        .limit(max_features)
    )
    top_features = top_features.toArrow().sort_by("feature")
    return top_features["feature"].to_numpy(), top_features["n"].to_numpy()


def _count_document_frequencies(texts: DataFrame, features: np.ndarray) -> np.ndarray:
    """Return the document frequency in ``texts`` of each of the given features."""
    broadcast_features = texts.sparkSession.sparkContext.broadcast(features)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_features.value), np.int64)
        for batch in batches:
            np.add.at(
                counts, _sparse_rows(batch["text"], broadcast_features.value)[1], 1
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    totals = (
        texts.mapInArrow(count_partition, "place long, n long")
        .groupBy("place")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(
        totals["place"].to_numpy(), totals["n"].to_numpy(), len(features)
    )


def _select_significant_features(
    examples: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features whose frequency differs significantly between classes (G-test), with their scale factors."""
    features, toxic_counts = _select_candidate_features(
        examples.filter("toxic").select("text"), max_features
    )
    clean_counts = _count_document_frequencies(
        examples.filter("NOT toxic").select("text"), features
    )

    def weighted_entropy(n_pos, n_neg):
        return sum(
            count * np.log(np.maximum(n_pos + n_neg, 1) / np.maximum(count, 1))
            for count in (n_pos, n_neg)
        )

    gain = (
        weighted_entropy(n_toxic, n_clean)
        - weighted_entropy(toxic_counts, clean_counts)
        - weighted_entropy(n_toxic - toxic_counts, n_clean - clean_counts)
    )
    prior = n_toxic / (n_toxic + n_clean)
    log_ratios = np.log(
        (toxic_counts + prior) / (clean_counts + 1 - prior) * n_clean / n_toxic
    )
    is_significant = 2 * gain >= MIN_G_STATISTIC
    return (
        features[is_significant],
        np.abs(log_ratios[is_significant]) / TYPICAL_LOG_RATIO,
    )


def _build_sharded_vectors(
    examples: DataFrame, features: np.ndarray, scales: np.ndarray, n_shards: int
) -> DataFrame:
    """Materialize the examples as sparse vectors, one partition per shard, ordered deterministically by content."""
    broadcast_encoding = examples.sparkSession.sparkContext.broadcast(
        (features, scales)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, feature_scales = broadcast_encoding.value
        for batch in batches:
            rows, cols, values = _sparse_rows(batch["text"], vocabulary)
            lengths = np.bincount(rows, minlength=len(batch))
            batch = batch.drop_columns("text").append_column(
                "places", split_into_lists(cols.astype(np.int32), lengths)
            )
            yield batch.append_column(
                "values",
                split_into_lists(np.float32(values * feature_scales[cols]), lengths),
            )

    vectors = examples.select(
        "text", "toxic", F.xxhash64("text", "toxic").alias("order")
    ).mapInArrow(
        encode, "toxic boolean, order long, places array<int>, values array<float>"
    )
    return materialize(
        vectors.repartitionById(
            n_shards, hash_group(n_shards, "order")
        ).sortWithinPartitions("order")
    )


def _train_epoch(
    vectors: DataFrame, state: np.ndarray, learner: Ftrl, toxic_weight: float
) -> np.ndarray:
    """Train each shard starting from ``state``, then average each coordinate over the shards that updated it."""
    broadcast_state = vectors.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        z, n = broadcast_state.value.copy()
        for batch in batches:
            columns = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("places", "values", "toxic")
            )
            for indices, values, toxic in zip(*columns, strict=True):
                learner.learn(
                    z,
                    n,
                    np.append(0, indices + 1),
                    np.append(1.0, values),
                    int(toxic),
                    toxic_weight**toxic,
                )
        updated = np.flatnonzero(n != broadcast_state.value[1])
        yield pa.record_batch({"coordinate": updated, "z": z[updated], "n": n[updated]})

    averaged_state = (
        vectors.mapInArrow(train_shard, "coordinate long, z double, n double")
        .groupBy("coordinate")
        .avg("z", "n")
    )
    coordinates, *averages = (
        column.to_numpy() for column in averaged_state.toArrow().columns
    )
    state = state.copy()
    state[:, coordinates] = averages
    return state


def fit_toxicity(
    examples: DataFrame,
    learner: Ftrl | None = None,
    epochs: int = EPOCHS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train on all rows with a non-null ``text`` and a ``toxic`` label of 0 or 1; other rows are ignored.

    Examples are deduplicated so that repeats cannot dominate the model, and the minority class is upweighted by the
    square root of the imbalance ratio. At most ``max_features`` features get a weight, which bounds the data
    collected or broadcast. If either class is missing, the result is an intercept-only model of the smoothed class
    prior. With no examples, it classifies nothing as toxic.
    """
    learner = learner or Ftrl()
    label = F.col("toxic").try_cast("double")
    valid_examples = limit_arrow_batch_size(examples).filter(
        label.isin(0, 1) & F.col("text").isNotNull()
    )
    examples = materialize(
        valid_examples.select(
            text_bytes().alias("text"), (label == 1).alias("toxic")
        ).distinct()
    )
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    if not n_toxic or not n_clean:
        return ToxicityModel(
            np.empty(0, np.int64),
            np.empty(0),
            float(np.log((n_toxic + 0.5) / (n_clean + 1))),
        )
    features, scales = _select_significant_features(
        examples, n_toxic, n_clean, max_features
    )
    vectors = _build_sharded_vectors(
        examples,
        features,
        scales,
        required_group_count(n_toxic + n_clean, EXAMPLES_PER_SHARD),
    )
    state = np.zeros((2, 1 + len(features)))
    for _ in range(epochs):
        state = _train_epoch(
            vectors, state, learner, toxic_weight=(n_clean / n_toxic) ** 0.5
        )
    weights = learner.weights(*state)
    nonzero_indices = np.flatnonzero(weights[1:])
    return ToxicityModel(
        features[nonzero_indices],
        (weights[1:] * scales)[nonzero_indices],
        float(weights[0]),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "toxicity"
) -> DataFrame:
    """Add an ``output`` column with the probability, from 0 to 1, that ``text`` is toxic.

    The score depends only on the text, so duplicate rows get the same score. Null texts and texts with no words are
    scored by the intercept alone. All rows and other columns are preserved, an existing ``output`` column is
    replaced, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )
    intercept = model.intercept

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        features, weights = broadcast_model.value
        rows, cols, values = _sparse_rows(texts, features)
        return pa.array(
            sigmoid(intercept + np.bincount(rows, weights[cols] * values, len(texts)))
        )

    return repartition_if_small(limit_arrow_batch_size(docs)).withColumn(
        output, probability(text_bytes())
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below ``threshold``, preserving all columns."""
    score_col = unique_column_name(docs, "toxicity")
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )
