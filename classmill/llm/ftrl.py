"""FTRL-proximal updates for logistic regression.

Follows McMahan et al., "Ad click prediction: a view from the trenches" (2013).
"""

from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with a per-coordinate learning rate of ``alpha / (beta + sqrt(n))`` and L1 and L2 penalties.

    The optimizer state consists of ``z``, the adjusted gradient sums, and ``n``, the sums of squared gradients.
    Coordinate 0 is the intercept, which is exempt from the L1 penalty.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the state, intercept first. Feature weights are exactly 0 where ``|z| <= l1``."""
        thresholded = z - z.clip(-self.l1, self.l1)
        thresholded[0] = z[0]
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
        sample_weight: float = 1.0,
    ) -> None:
        """Update the state in place with one sparse example. ``indices`` must be unique, with the intercept first."""
        n_prev = n[indices]
        weights = self.weights(z[indices], n_prev)
        gradient = sample_weight * (sigmoid(weights @ values) - label) * values
        n[indices] = n_new = n_prev + gradient * gradient
        z[indices] += (
            gradient - (np.sqrt(n_new) - np.sqrt(n_prev)) / self.alpha * weights
        )
