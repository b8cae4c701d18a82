"""Fit several variants of a binary logistic regression in a few shared passes over a table.

MLlib needs dozens of passes per model. Newton's method needs about six for all variants together, at the
cost of one Hessian per variant, so it suits tables with up to a few hundred features.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from classmill.arrays import to_matrix
from classmill.functions.sql import literal
from classmill.models import newton
from classmill.operators.encoding import TableEncoder
from classmill.operators.examples import Examples
from classmill.operators.labels import Classes
from classmill.operators.partitioning import (
    coalesce_for_aggregation,
    repartition_if_small,
)
from classmill.settings import REGRESSION, Settings
from classmill.storage import materialize

TOLERANCE = 1e-6


@dataclass(frozen=True)
class Variant:
    """A training ratio (at most that of the examples), regularisation settings and an optional feature to drop."""

    train_ratio: float
    reg_param: float = 0.0
    elastic_net: float = 0.0
    dropped: str | None = None

    def on_its_own(self, examples: Examples) -> tuple[Examples, Settings]:
        """Return the examples and settings needed to fit this variant as a standalone model."""
        if self.train_ratio != examples.split.ratio:
            split = replace(examples.split, ratio=self.train_ratio)
            classes = Classes.fit(
                examples.source, examples.label, split.trains(examples.keys)
            )
            examples = replace(examples, split=split, classes=classes)
        if self.dropped:
            examples = replace(examples, encoder=examples.encoder.without(self.dropped))
        return examples, Settings(
            REGRESSION, reg_param=self.reg_param, elastic_net=self.elastic_net
        )


def _build_design_matrix(
    batch: pa.RecordBatch, centre: np.ndarray, width: int
) -> np.ndarray:
    """Build the design matrix, intercept first. Numeric features are centred to keep sums of squares precise."""
    design = np.zeros((len(batch), width))
    one_hot_slots = to_matrix(batch["hot"])
    design[:, 0], design[:, 1 : 1 + len(centre)] = (
        1,
        to_matrix(batch["numbers"]) - centre,
    )
    np.put_along_axis(design, one_hot_slots + 1, 1, axis=1)
    return design


class RegressionFamily:
    """Jointly fitted variants, with their training row counts (``n_train``) and final ``objectives``.

    A category missing from a variant's training rows is a constant feature there and gets zero weight, so
    a shared vocabulary produces the same models as one vocabulary per variant would.
    """

    @staticmethod
    def suits(examples: Examples) -> bool:
        """Return whether the examples are tabular with exactly two classes. Data size is not considered."""
        is_binary = len(examples.classes.trained) == len(examples.classes.values) == 2
        return is_binary and isinstance(examples.encoder, TableEncoder)

    def __init__(self, examples: Examples, variants: Sequence[Variant]):
        encoder = examples.encoder
        label = (
            f"double({examples.label} = {literal(examples.classes.values[1])}) AS label"
        )
        points_df = encoder.encode(
            repartition_if_small(examples.source),
            label,
            f"{examples.split.draw(examples.keys)} AS draw",
        )
        # Unseen categories map to slot -1, the intercept column, which is already 1.
        one_hot_expr = (
            f"transform({encoder.hot_slots()}, slot -> coalesce(slot, -1)) AS hot"
        )
        self._rows = materialize(
            points_df.selectExpr("label", "draw", "point.numbers", one_hot_expr)
        )
        self._centre = np.array(list(encoder.fills.values()))
        self._width = 1 + encoder.width
        self._ratios = np.array([variant.train_ratio for variant in variants])
        mask = np.array(
            [
                [feature != variant.dropped for feature in encoder.slot_features()]
                for variant in variants
            ]
        )
        reg_params, l1_ratios = np.array(
            [(variant.reg_param, variant.elastic_net) for variant in variants]
        ).T

        # At zero weights, the Hessian is a quarter of the Gram matrix.
        initial_sums = self._sums(np.zeros((len(variants), self._width)))
        self.n_train = np.rint(4 * initial_sums[2][:, 0, 0]).astype(int)
        if not self.n_train.all():
            raise ValueError("There are no training rows")
        scalers = _build_standardisation_matrices(4 * initial_sums[2], mask)

        def unscale(weights: np.ndarray) -> np.ndarray:
            return (weights[:, None] @ scalers)[:, 0]

        def evaluate_loss(
            weights: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            loss, gradient, hessian = (
                self._sums(unscale(weights)) if weights.any() else initial_sums
            )
            per_row = scalers / self.n_train[:, None, None]
            return (
                loss / self.n_train,
                (per_row @ gradient[..., None])[..., 0],
                per_row @ hessian @ scalers.mT,
            )

        penalties = reg_params * (1 - l1_ratios), reg_params * l1_ratios
        weights, self.objectives = newton.minimise(
            evaluate_loss, self._width, *penalties, TOLERANCE
        )
        self._weights = unscale(weights)

    def _sums(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each variant's loss, gradient and Hessian, summed over its training rows."""
        centre = self._centre
        width = self._width
        ratios = self._ratios

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            sums = np.zeros((len(ratios), 1 + width + width**2))
            for batch in batches:
                design, is_train = (
                    _build_design_matrix(batch, centre, width),
                    batch["draw"].to_numpy() < ratios[:, None],
                )
                terms = newton.loss_terms(weights @ design.T, batch["label"].to_numpy())
                losses, residuals, curvatures = (term * is_train for term in terms)
                hessians = [
                    ((design.T * curvature) @ design).ravel()
                    for curvature in curvatures
                ]
                sums += np.column_stack(
                    [losses.sum(axis=1), residuals @ design, hessians]
                )
            yield np.arange(len(ratios)), sums

        train_df = coalesce_for_aggregation(
            self._rows.filter(f"draw < {literal(ratios.max())}")
        )
        return newton.unpack_sums(
            newton.aggregate_partial_sums(train_df, compute_partial_sums, len(ratios)),
            width,
        )

    def test(self) -> DataFrame:
        """Score each variant's test rows. ``trial`` is the variant index, and classes are encoded as 0 and 1."""
        centre = self._centre
        width = self._width
        ratios = self._ratios
        weights = self._weights

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                variant_idx, row_idx = np.nonzero(
                    batch["draw"].to_numpy() >= ratios[:, None]
                )
                scores = newton.sigmoid(
                    weights @ _build_design_matrix(batch, centre, width).T
                )[variant_idx, row_idx]
                yield pa.record_batch(
                    {
                        "trial": variant_idx,
                        "label": batch["label"].take(row_idx),
                        "score": scores,
                    }
                )

        test_df = self._rows.filter(f"draw >= {literal(ratios.min())}")
        scored_df = test_df.mapInArrow(
            predict, "trial bigint, label double, score double"
        )
        return scored_df.selectExpr(
            "trial", "int(label) AS actual", "int(score > 0.5) AS predicted", "score"
        )


def _build_standardisation_matrices(
    gram: np.ndarray, feature_mask: np.ndarray
) -> np.ndarray:
    """Build one matrix per variant that standardises a design matrix row. Constant and dropped features become 0."""
    n_rows = gram[:, 0, :1]
    sum_squares = np.diagonal(gram, axis1=1, axis2=2)[:, 1:]
    means = gram[:, 0, 1:] / n_rows
    sum_sq_dev = sum_squares - n_rows * means**2
    is_active = feature_mask & (sum_sq_dev > 1e-12 * sum_squares)
    scales = np.sqrt(
        np.divide(
            n_rows - 1, sum_sq_dev, out=np.zeros_like(sum_sq_dev), where=is_active
        )
    )
    matrices = np.column_stack([np.ones(len(scales)), scales])[:, None] * np.eye(
        gram.shape[1]
    )
    matrices[:, 1:, 0] = -means * scales
    return matrices
