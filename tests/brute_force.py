"""Brute-force NumPy reference implementations for validating the Spark models on small tables."""

from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd


def read_report(folder, name: str) -> pd.DataFrame:
    """Read a report's CSV part files with pandas, as an external consumer would."""
    part_files = sorted(Path(folder, name).glob("part-*.csv"))
    return pd.concat(
        [pd.read_csv(path, keep_default_na=False) for path in part_files],
        ignore_index=True,
    )


def read_scores(folder) -> dict[str, float]:
    return read_report(folder, "scores").set_index("metric")["value"].to_dict()


def frequency_codes(train_values: pd.Series, values: pd.Series) -> np.ndarray:
    level_counts = sorted(
        train_values.value_counts().items(), key=lambda item: (-item[1], item[0])
    )
    return (
        values.map({level: code for code, (level, _) in enumerate(level_counts)})
        .fillna(len(level_counts))
        .to_numpy(float)
    )


def scaled_codes(train_df: pd.DataFrame, df: pd.DataFrame, columns) -> np.ndarray:
    return np.column_stack(
        [
            frequency_codes(train_df[name], df[name]) / (train_df[name].nunique() - 1)
            for name in columns
        ]
    )


def with_intercept(features) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def fit_logistic_newton(
    features, labels, weights=1.0, penalty: float = 0.0
) -> np.ndarray:
    """Return the intercept and coefficients that minimise the weighted log loss plus ``penalty * sum(w * w) / 2``."""
    design = with_intercept(features)
    labels = np.asarray(labels)
    weights = np.asarray(weights)
    ridge = np.diag([0.0] + [penalty] * (design.shape[1] - 1))
    coefs = np.zeros(design.shape[1])
    for _ in range(30):
        probs = sigmoid(design @ coefs)
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + ridge
        coefs -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + ridge @ coefs
        )
    return coefs


def hinge_loss(margins, is_positive) -> float:
    return np.maximum(0, 1 - np.where(is_positive, 1, -1) * np.asarray(margins)).sum()


def min_hinge_cost(features, is_positive, penalty: float) -> float:
    """Return the minimum of total hinge loss plus ``penalty * sum(w * w) / 2``, using reweighted least squares."""
    design = with_intercept(features)
    signs = np.where(is_positive, 1.0, -1.0)
    ridge = np.diag([0.0] + [penalty] * (design.shape[1] - 1))
    coefs = np.zeros(design.shape[1])
    for _ in range(400):
        slack = np.maximum(np.abs(1 - signs * (design @ coefs)), 1e-7)
        lhs = (design.T / slack) @ design + 2 * ridge
        rhs = design.T @ (signs * (1 + 1 / slack))
        coefs = np.linalg.lstsq(lhs, rhs)[0]
    return hinge_loss(design @ coefs, is_positive) + coefs @ ridge @ coefs / 2


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centroids[None]).sum(axis=2)


def lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    centroids = centroids.copy()
    for _ in range(iterations):
        labels = squared_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    return centroids, labels


def cluster_cost(points: np.ndarray, labels) -> float:
    return sum(
        np.square(points[labels == i] - points[labels == i].mean(axis=0)).sum()
        for i in np.unique(labels)
    )


def min_cluster_cost(points: np.ndarray, k: int) -> float:
    rng = np.random.default_rng(0)
    return min(
        cluster_cost(points, lloyd_kmeans(points, rng.choice(points, k), 40)[1])
        for _ in range(15)
    )


def find_nearest_neighbours(
    points: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the ``k`` points nearest to ``query``, breaking ties by smallest id."""
    distances = np.sqrt(np.square(points - query).sum(axis=1))
    nearest_indices = np.lexsort((ids, distances))[:k]
    return nearest_indices, distances[nearest_indices]


def greedy_tree_importances(class_counts: pd.DataFrame) -> pd.Series:
    """Return the normalised Gini importances of a fully grown tree that evaluates every categorical split.

    ``class_counts`` is indexed by the features and has a column per class.
    """
    gains = pd.Series(0.0, index=class_counts.index.names)

    def impurity(counts: np.ndarray) -> float:
        return counts.sum() - np.square(counts.sum(axis=0)).sum() / counts.sum()

    def split_node(feature_codes: np.ndarray, counts: np.ndarray) -> None:
        candidates = []
        for feature, values in enumerate(feature_codes.T):
            levels = np.unique(values)[1:]
            for subset in (
                subset
                for size in range(len(levels))
                for subset in combinations(levels, size + 1)
            ):
                left = np.isin(values, subset)
                candidates.append(
                    (
                        impurity(counts)
                        - impurity(counts[left])
                        - impurity(counts[~left]),
                        feature,
                        left,
                    )
                )
        if candidates:
            gain, feature, left = max(candidates, key=lambda candidate: candidate[0])
            gains.iloc[feature] += gain
            split_node(feature_codes[left], counts[left])
            split_node(feature_codes[~left], counts[~left])

    split_node(np.column_stack(class_counts.index.codes), class_counts.to_numpy())
    return gains / gains.sum()
