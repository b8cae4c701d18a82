"""Configuration for a training run."""

import math
from dataclasses import dataclass

from classmill.operators.split import Split

REGRESSION = "Logistic Regression"
TREE = "Decision Tree"
KNN = "KNN"
MODEL_NAMES = (REGRESSION, TREE, KNN)


@dataclass(frozen=True)
class Settings:
    """Model type, hyperparameters and train/test split. Validation rejects only unusable values.

    ``reg_param`` is the regression's regularization strength and ``elastic_net`` is its L1 ratio.
    ``max_bins`` limits a tree's candidate thresholds per feature. A ``reach`` below 1 enables
    approximate nearest neighbour search; see :func:`classmill.neighbors.search.build_index`.
    """

    model: str = REGRESSION
    train_ratio: float = Split.ratio
    seed: int = Split.seed
    reg_param: float = 0.0
    elastic_net: float = 0.0
    max_iter: int = 100
    max_depth: int = 5
    max_bins: int = 256
    neighbors: int = 5
    reach: float = 1.0

    def __post_init__(self) -> None:
        checks = {
            f"model must be one of {MODEL_NAMES}": self.model in MODEL_NAMES,
            "train_ratio must lie between 0 and 1": 0 < self.train_ratio < 1,
            "reg_param must be finite and 0 or more": 0 <= self.reg_param < math.inf,
            "elastic_net must be from 0 to 1": 0 <= self.elastic_net <= 1,
            "max_iter must be 1 or more": self.max_iter >= 1,
            "max_depth must be from 1 to 30": 1 <= self.max_depth <= 30,
            "max_bins must be 2 or more": self.max_bins >= 2,
            "neighbors must be 1 or more": self.neighbors >= 1,
            "reach must be above 0 and at most 1": 0 < self.reach <= 1,
        }
        errors = [message for message, is_valid in checks.items() if not is_valid]
        if errors:
            raise ValueError("; ".join(errors))

    @property
    def split(self) -> Split:
        return Split(self.train_ratio, self.seed)
