"""Resample a corpus to target domain weights when a document may belong to several domains at once.

A classifier fitted on a labelled table predicts each document's domain posteriors. A document with t tokens that is
sampled at rate r contributes r * t * posterior to each domain's expected token count. The rates are fitted by bounded
least squares on those totals, using accelerated projected gradient descent (Beck and Teboulle, 2009).

Each step is one Spark aggregation over a materialized table of token counts and posteriors. Only one residual vector
is kept per step. Any task can recompute its rows' rates from these, so rates are never stored, joined or collected.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.arrays import to_list_array, to_matrix
from classmill.llm.features import word_hashes
from classmill.llm.naive_bayes import NaiveBayes, fit_naive_bayes
from classmill.llm.rows import (
    document_key,
    limit_arrow_batch_size,
    text_bytes,
    unique_column_name,
)
from classmill.operators.partitioning import (
    coalesce_for_aggregation,
    repartition_if_small,
)
from classmill.storage import materialize

MAX_RATE = 4.0
# Stop when every domain's relative error, or the relative change in loss, is within this tolerance.
TOLERANCE = 1e-3
MAX_STEPS = 100
DRAW_BITS = 53


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as per-step ``residuals``, with per-domain ``targets`` and ``expected`` tokens."""

    classifier: NaiveBayes
    max_rate: float
    targets: np.ndarray
    expected: np.ndarray
    residuals: tuple[np.ndarray, ...] = ()

    def replay(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replay all gradient steps and return the documents' sampling rates and the next step's lookahead point."""
        rates = lookahead = np.full(len(posteriors), min(1.0, self.max_rate))
        for step, residual in enumerate(self.residuals):
            prev_rates = rates
            rates = (lookahead - (posteriors * residual).sum(axis=1)).clip(
                0, self.max_rate
            )
            lookahead = rates + step / (step + 3) * (rates - prev_rates)
        return rates, lookahead


def fit_domain_classifier(examples: DataFrame, domain_col: str) -> NaiveBayes:
    """Fit a bag-of-words domain classifier on all rows with non-null ``text`` and ``domain_col`` values."""
    return fit_naive_bayes(examples, domain_col, word_hashes)


def _predict_domain_memberships(
    classifier: NaiveBayes, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's token count and domain posteriors.

    Words are not independent, so log likelihoods are divided by the square root of the word count.
    """
    log_likelihoods, n_words = classifier.evidence(texts)
    return n_words, classifier.posteriors(
        log_likelihoods / np.sqrt(np.maximum(n_words, 1))[:, None]
    )


def _domain_totals(memberships_df: DataFrame, mixture: Mixture) -> np.ndarray:
    """Return each domain's expected token count at the current and lookahead rates from :meth:`Mixture.replay`."""
    shape = 2, len(mixture.targets)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            posteriors = to_matrix(batch["posteriors"])
            totals += (
                np.stack(mixture.replay(posteriors))
                * batch["n_tokens"].to_numpy()
                @ posteriors
            )
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    sums = dict(
        memberships_df.mapInArrow(sum_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .collect()
    )
    return np.reshape([sums.get(cell, 0.0) for cell in range(math.prod(shape))], shape)


def _target_shares(
    weights: Mapping[str, float], domains: list[str], token_counts: np.ndarray
) -> np.ndarray:
    """Return target token shares. Unweighted domains keep their share, and the others split the remainder by weight."""
    shares = token_counts / token_counts.sum()
    has_weight = np.array([domain in weights for domain in domains])
    target_weights = np.array(
        [weights[domain] for domain in domains if domain in weights], float
    )
    shares[has_weight] = (
        shares[has_weight].sum() * target_weights / (target_weights.sum() or 1)
    )
    return shares


def fit_mixture(
    docs: DataFrame,
    classifier: NaiveBayes,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    max_steps: int = MAX_STEPS,
) -> Mixture:
    """Fit per-document sampling rates from 0 to ``max_rate`` for ``total_tokens`` words (default: the corpus size).

    The loss sums each domain's squared error divided by its current token count. Its gradient is 1-Lipschitz in the
    token-weighted norm, so a step size of 1 is safe and solves one-hot memberships in a single step. Infeasible
    targets give the closest feasible mixture; compare ``expected`` with ``targets``. Weights of unknown domains are
    ignored. If there are no domains or tokens, the corpus is left unchanged.
    """
    if (
        not all(
            0 <= value < math.inf for value in [*weights.values(), total_tokens or 0]
        )
        or not max_rate > 0
    ):
        raise ValueError(
            "Weights and tokens must be finite and not negative, and the largest rate must be positive"
        )
    zeros = np.zeros(len(classifier.classes))
    mixture = Mixture(classifier, max_rate, zeros, zeros)
    if not classifier.classes:
        return mixture

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_tokens, posteriors = _predict_domain_memberships(
                classifier, batch["text"]
            )
            yield pa.record_batch(
                {"n_tokens": n_tokens, "posteriors": to_list_array(posteriors)}
            )

    texts_df = repartition_if_small(
        limit_arrow_batch_size(docs).select(text_bytes().alias("text"))
    )
    memberships_df = coalesce_for_aggregation(
        materialize(
            texts_df.mapInArrow(classify, "n_tokens long, posteriors array<double>")
        )
    )
    expected, lookahead_totals = _domain_totals(memberships_df, mixture)
    if not expected.any():
        return mixture
    token_counts = expected / min(1.0, max_rate)
    token_budget = token_counts.sum() if total_tokens is None else total_tokens
    targets = token_budget * _target_shares(weights, classifier.classes, token_counts)
    scale = np.maximum(token_counts, 1)
    mixture = replace(mixture, targets=targets)
    loss = math.inf
    for _ in range(max_steps):
        prev_loss = loss
        loss = (np.square(expected - targets) / scale).sum()
        if (np.abs(expected - targets) <= TOLERANCE * targets).all() or abs(
            prev_loss - loss
        ) <= TOLERANCE * loss:
            break
        mixture = replace(
            mixture,
            residuals=(*mixture.residuals, (lookahead_totals - targets) / scale),
        )
        expected, lookahead_totals = _domain_totals(memberships_df, mixture)
    return replace(mixture, expected=expected)


def _with_sampling_result(
    docs: DataFrame, mixture: Mixture, seed: int
) -> tuple[DataFrame, str]:
    """Add a struct column with the four :func:`mixing_rates` outputs and return the DataFrame and column name."""

    @F.arrow_udf("struct<n_tokens: long, posteriors: array<double>, rate: double>")
    def compute_rates(texts: pa.Array) -> pa.Array:
        n_tokens, posteriors = _predict_domain_memberships(mixture.classifier, texts)
        columns = [n_tokens, to_list_array(posteriors), mixture.replay(posteriors)[0]]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "posteriors", "rate"])

    result_col = unique_column_name(docs, "draw")
    uniform = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), document_key()), 64 - DRAW_BITS
    ) / float(1 << DRAW_BITS)
    result_expr = F.col(result_col).withField(
        "n_copies", F.floor(F.col(result_col)["rate"] + uniform).cast("int")
    )
    return (
        repartition_if_small(limit_arrow_batch_size(docs))
        .withColumn(result_col, compute_rates(text_bytes()))
        .withColumn(result_col, result_expr),
        result_col,
    )


def mixing_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add the columns ``n_tokens``, ``posteriors`` (in class order), ``rate`` and ``n_copies``.

    ``n_copies`` is the rate stochastically rounded using a hash of the seed, ID and text, so it is the same across
    runs and for duplicate rows; a null ID is hashed like any other. Text that is null or has no words gets zero
    tokens and the priors as posteriors. Existing columns with the four output names are overwritten, and all others
    are preserved. Empty input gives an empty result.
    """
    rates_df, result_col = _with_sampling_result(docs, mixture, seed)
    return rates_df.withColumns(
        {
            field: F.col(result_col)[field]
            for field in rates_df.schema[result_col].dataType.names
        }
    ).drop(result_col)


def resample_documents(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Emit each row ``n_copies`` times, as computed by :func:`mixing_rates`, preserving the input columns."""
    rates_df, result_col = _with_sampling_result(docs, mixture, seed)
    return rates_df.withColumn(
        result_col, F.explode(F.array_repeat(F.lit(0), F.col(result_col)["n_copies"]))
    ).drop(result_col)
