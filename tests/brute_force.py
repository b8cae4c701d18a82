"""Single-machine reference implementations used to validate the Spark models."""

import hashlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd


def trains(keys: pd.DataFrame, ratio: float = 0.7, seed: int = 42) -> np.ndarray:
    hash_inputs = (
        ":".join(map(str, (seed, *key))) for key in keys.itertuples(index=False)
    )
    return np.array(
        [
            int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32 < ratio
            for text in hash_inputs
        ],
        bool,
    )


def lower_median(values) -> float:
    sorted_values = np.sort(
        [value for value in values if value is not None and np.isfinite(value)]
    )
    return (
        float(sorted_values[(len(sorted_values) - 1) // 2])
        if len(sorted_values)
        else 0.0
    )


def rank_by_frequency(values) -> list:
    counts = Counter(values)
    return sorted(counts, key=lambda value: (-counts[value], value))


def as_category(column: pd.Series) -> np.ndarray:
    def to_string(value) -> str:
        if pd.isna(value):
            return "Unknown"
        return str(value).lower() if isinstance(value, (bool, np.bool_)) else str(value)

    return np.array([to_string(value) for value in column], object)


class DesignMatrix:
    """The labelled rows of a table, split into train and test sets and one-hot encoded."""

    def __init__(
        self, table: pd.DataFrame, task, roles, ratio: float = 0.7, seed: int = 42
    ):
        self.rows = (
            table[table[task.target].notna()]
            .sort_values(list(task.keys))
            .reset_index(drop=True)
        )
        self.train = trains(self.rows[list(task.keys)], ratio, seed)
        self.test = ~self.train
        self._fills = {
            name: lower_median(self.rows[name].astype(float)) for name in roles.numeric
        }
        self._levels = {
            name: rank_by_frequency(as_category(self.rows[name])[self.train])
            for name in roles.categorical
        }
        self.terms = [
            *self._fills,
            *(
                f"{name}={level}"
                for name, levels in self._levels.items()
                for level in levels
            ),
        ]
        labels = (
            self.rows[task.target]
            if task.positive is None
            else self.rows[task.target] == task.positive
        )
        self.classes = (
            rank_by_frequency(labels) if task.positive is None else [False, True]
        )
        self.x, self.y = self.encode(self.rows), np.array(
            [self.classes.index(label) for label in labels]
        )

    def encode(self, df: pd.DataFrame) -> np.ndarray:
        columns = [
            (df[name].to_numpy(float), fill) for name, fill in self._fills.items()
        ]
        imputed = [
            np.where(np.isfinite(values), values, fill) for values, fill in columns
        ]
        one_hot = [
            as_category(df[name])[:, None] == np.array(levels, object)
            for name, levels in self._levels.items()
        ]
        return np.column_stack([*imputed, *one_hot]).astype(float)

    def all_seen(self, df: pd.DataFrame) -> np.ndarray:
        return self.encode(df)[:, len(self._fills) :].sum(axis=1) == len(self._levels)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass
class Logistic:
    """Logistic regression with one ``weights`` row per class: the intercept, then unscaled feature coefficients."""

    weights: np.ndarray

    @classmethod
    def binary(cls, intercept: float, coefficients) -> "Logistic":
        return cls(
            np.vstack(
                [np.zeros(len(coefficients) + 1), np.append(intercept, coefficients)]
            )
        )

    @classmethod
    def fit(
        cls, x: np.ndarray, y: np.ndarray, reg_param: float = 0.0, l1_ratio: float = 0.0
    ) -> "Logistic":
        """Fit with Newton's method, or with accelerated proximal gradient descent when regularised."""
        scale = np.divide(
            1,
            x.std(axis=0, ddof=1),
            out=np.zeros(x.shape[1]),
            where=np.ptp(x, axis=0) > 0,
        )
        z = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) * scale])
        scaled_weights = (
            _fit_penalised(z, y, reg_param, l1_ratio)
            if reg_param
            else _fit_unpenalised(z, y)
        )
        coefficients = scaled_weights[:, 1:] * scale
        return cls(
            np.column_stack(
                [scaled_weights[:, 0] - coefficients @ x.mean(axis=0), coefficients]
            )
        )

    def shares(self, x: np.ndarray) -> np.ndarray:
        return softmax(self.weights[:, 0] + x @ self.weights[:, 1:].T)

    def objective(
        self,
        x: np.ndarray,
        y: np.ndarray,
        reg_param: float = 0.0,
        l1_ratio: float = 0.0,
    ) -> float:
        scaled_weights = self.weights[:, 1:] * x.std(axis=0, ddof=1)
        penalty = reg_param * (
            l1_ratio * np.abs(scaled_weights).sum()
            + (1 - l1_ratio) * np.square(scaled_weights).sum() / 2
        )
        return -np.log(self.shares(x)[np.arange(len(y)), y] + 1e-300).mean() + penalty


def _fit_unpenalised(z: np.ndarray, y: np.ndarray) -> np.ndarray:
    y_one_hot = np.eye(y.max() + 1)[y]
    weights = np.zeros((y_one_hot.shape[1], z.shape[1]))
    free_classes = range(1, y_one_hot.shape[1])

    def log_loss(trial_weights: np.ndarray) -> float:
        return -np.log(
            (softmax(z @ trial_weights.T) * y_one_hot).sum(axis=1) + 1e-300
        ).mean()

    for _ in range(40):
        p = softmax(z @ weights.T)
        blocks = [
            [
                z.T @ (z * (p[:, a] * ((a == b) - p[:, b]))[:, None])
                for b in free_classes
            ]
            for a in free_classes
        ]
        hessian = np.block(blocks) / len(z)
        gradient = ((p - y_one_hot).T @ z)[1:].ravel() / len(z)
        step = np.zeros_like(weights)
        step[1:] = np.linalg.solve(
            hessian + 1e-9 * np.eye(len(hessian)), gradient
        ).reshape(len(free_classes), -1)
        if step[1:].ravel() @ gradient < 1e-8:
            break
        while log_loss(weights - step) > log_loss(weights):
            step /= 2
        weights -= step
    return weights


def _fit_penalised(
    z: np.ndarray, y: np.ndarray, reg_param: float, l1_ratio: float
) -> np.ndarray:
    eigenvector = np.random.default_rng(0).normal(size=z.shape[1])
    for _ in range(30):
        eigenvector = z.T @ (z @ (eigenvector / np.linalg.norm(eigenvector))) / len(z)
    y_one_hot = np.eye(y.max() + 1)[y]
    update_mask = np.array([[0], [1]]) if y_one_hot.shape[1] == 2 else 1
    step_size = 1 / (0.55 * np.linalg.norm(eigenvector) + reg_param)
    penalty_mask = np.arange(z.shape[1]) > 0
    weights = lookahead = np.zeros((y_one_hot.shape[1], z.shape[1]))
    for iteration in range(600):
        gradient = (softmax(z @ lookahead.T) - y_one_hot).T @ z / len(z) + reg_param * (
            1 - l1_ratio
        ) * penalty_mask * lookahead
        new_weights = lookahead - step_size * update_mask * gradient
        new_weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - step_size * reg_param * l1_ratio * penalty_mask, 0
        )
        if np.abs(new_weights - lookahead).max() < 1e-6 * step_size:
            break
        weights, lookahead = new_weights, new_weights + iteration / (iteration + 3) * (
            new_weights - weights
        )
    return weights


@dataclass
class Tree:
    """A greedy decision tree that evaluates every split threshold by Gini impurity."""

    counts: np.ndarray
    split: tuple[int, float, "Tree", "Tree"] | None = None

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, depth: int) -> "Tree":
        return cls._grow(x, np.eye(y.max() + 1)[y], depth)

    @classmethod
    def _grow(cls, x: np.ndarray, y_one_hot: np.ndarray, depth: int) -> "Tree":
        counts = y_one_hot.sum(axis=0)
        if not depth or counts.max() == len(x):
            return cls(counts)
        order = np.argsort(x, axis=0, kind="stable")
        sorted_x = np.take_along_axis(x, order, axis=0)
        left_counts = y_one_hot[order].cumsum(axis=0)[:-1]
        n_left = np.arange(1, len(x))[:, None]
        purity = np.square(left_counts).sum(axis=2) / n_left + np.square(
            counts - left_counts
        ).sum(axis=2) / (len(x) - n_left)
        purity[sorted_x[1:] == sorted_x[:-1]] = 0
        feature_idx, split_idx = np.unravel_index(purity.T.argmax(), purity.T.shape)
        if purity[split_idx, feature_idx] <= np.square(counts).sum() / len(x) + 1e-9:
            return cls(counts)
        threshold = sorted_x[split_idx : split_idx + 2, feature_idx].mean()
        is_left = x[:, feature_idx] <= threshold
        return cls(
            counts,
            (
                feature_idx,
                threshold,
                *(
                    cls._grow(x[mask], y_one_hot[mask], depth - 1)
                    for mask in (is_left, ~is_left)
                ),
            ),
        )

    def shares(self, x: np.ndarray, depth: int = 30) -> np.ndarray:
        probs = np.tile(self.counts / self.counts.sum(), (len(x), 1))
        if self.split and depth and len(x):
            feature_idx, threshold, left, right = self.split
            is_left = x[:, feature_idx] <= threshold
            probs[is_left], probs[~is_left] = left.shares(
                x[is_left], depth - 1
            ), right.shares(x[~is_left], depth - 1)
        return probs


def find_nearest_neighbors(
    train: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's k nearest training rows, breaking ties by lowest index."""
    indices, distances = [], []
    for query in queries:
        with np.errstate(over="ignore"):
            squared_distances = np.square(train - query).sum(axis=1)
        candidates = np.flatnonzero(
            squared_distances <= np.partition(squared_distances, k - 1)[k - 1]
        )
        indices.append(
            candidates[np.argsort(squared_distances[candidates], kind="stable")[:k]]
        )
        distances.append(np.sqrt(squared_distances[indices[-1]]))
    return np.array(indices), np.array(distances)


def knn_probabilities(
    train: np.ndarray, y: np.ndarray, queries: np.ndarray, k: int = 5
) -> np.ndarray:
    return (
        np.eye(y.max() + 1)[y[find_nearest_neighbors(train, queries, k)[0]]].sum(axis=1)
        / k
    )


def accuracy(y: np.ndarray, probs: np.ndarray) -> float:
    return float((probs.argmax(axis=1) == y).mean())


def weighted_f1(y: np.ndarray, predicted: np.ndarray) -> float:
    scores = {
        c: 2
        * ((y == c) & (predicted == c)).sum()
        / ((y == c).sum() + (predicted == c).sum())
        for c in set(y)
    }
    return float(np.mean([scores[c] for c in y]))


def auc(y: np.ndarray, scores: np.ndarray) -> float:
    negatives = np.sort(scores[y == 0])
    positives = scores[y == 1]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return float(doubled_ranks.sum() / 2 / len(positives) / len(negatives))
