"""In-memory model fitting for one small group, used by jobs that fit thousands of groups at once.

Each function takes a matrix with one row per cell (a pre-aggregated set of identical rows) and the
cells' frequency ``weights``, and returns a result for every cell. Cells with zero weight are held out:
they get a result but do not affect the fit.
"""

import math

import numpy as np

_TREE_CELLS_PER_BATCH = 200_000
# Factorize with a lookup table instead of a sort when the table needs at most this many slots per key.
_SLOTS_PER_KEY = 16


def encode_by_frequency(categories: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Ordinal-encode each column's categories by descending total weight.

    Ties are broken in code point order. Categories unseen in training share the next available code.
    """
    columns = []
    for values in categories.T:
        inverse = np.unique(values, return_inverse=True)[1]
        totals = np.bincount(inverse, weights)
        columns.append(
            np.minimum(
                np.argsort(np.argsort(-totals, kind="stable")), np.count_nonzero(totals)
            )[inverse]
        )
    return np.column_stack(columns)


def min_max_scale(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    data_min = features[weights > 0].min(axis=0)
    data_range = np.ptp(features[weights > 0], axis=0)
    return np.divide(
        features - data_min,
        data_range,
        out=np.full(features.shape, 0.5),
        where=data_range > 0,
    )


def logistic_probabilities(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int
) -> np.ndarray:
    """Fit unregularized logistic regression with an intercept by damped Newton steps and return probabilities."""
    design = np.column_stack([np.ones(len(features)), features])
    logits = np.zeros(len(features))

    def log_loss(scores: np.ndarray) -> float:
        return weights @ np.logaddexp(0, np.where(labels, -scores, scores))

    loss = log_loss(logits)
    for _ in range(steps):
        probs = 0.5 + np.tanh(logits / 2) / 2
        hessian = (design.T * (weights * probs * (1 - probs))) @ design
        update = (
            design
            @ np.linalg.lstsq(hessian, design.T @ (weights * (labels - probs)))[0]
        )
        while (new_loss := log_loss(logits + update)) > loss:
            update /= 2
        logits = logits + update
        improvement = loss - new_loss
        loss = new_loss
        if improvement < 1e-12 * weights.sum():
            break
    return 0.5 + np.tanh(logits / 2) / 2


def hinge_margins(
    codes: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int
) -> np.ndarray:
    """Fit an unregularized linear SVM on one-hot features by iteratively reweighted least squares; return margins."""
    one_hot = [column[:, None] == np.unique(column[weights > 0]) for column in codes.T]
    design = np.column_stack([np.ones(len(codes)), *one_hot])
    signs = 2 * labels - 1
    margins = np.zeros(len(codes))
    for _ in range(steps):
        slack = np.maximum(np.abs(1 - signs * margins), 1e-4)
        weighted = design.T * (weights / slack)
        margins = (
            design
            @ np.linalg.lstsq(
                weighted @ design, weighted @ (signs * (1 + slack)), rcond=1e-12
            )[0]
        )
    return margins


def kmeans_clusters(
    points: np.ndarray, weights: np.ndarray, k: int, starts: int, seed: int
) -> np.ndarray:
    """Run k-means to convergence from ``starts`` k-means++ initializations and return the lowest-cost assignment."""
    rng = np.random.default_rng(seed)
    coordinates = np.ascontiguousarray(points.T)
    initial_indices = []

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.square(coordinates - centroids[..., None]).sum(axis=-2)

    for _ in range(starts):
        centroid_indices, sampling_weights = [], weights
        while len(centroid_indices) < k and (total := sampling_weights.sum()):
            cdf = (sampling_weights / total).cumsum()
            centroid_indices.append(
                (cdf / cdf[-1]).searchsorted(rng.random(), side="right")
            )
            if len(centroid_indices) < k:
                sampling_weights = weights * squared_distances(
                    points[centroid_indices]
                ).min(axis=0)
        initial_indices.append(centroid_indices)

    # Update all runs together, removing each from the active set once it converges.
    centroids, active = points[np.array(initial_indices)], np.arange(starts)
    costs = np.full(starts, math.inf)
    clusters = np.zeros((starts, len(points)), int)
    while len(active):
        nearest = (sq_dists := squared_distances(centroids)).argmin(axis=1)
        member_weights = (
            nearest[:, None] == np.arange(centroids.shape[1])[:, None]
        ) * weights
        cost = np.vecdot(weights, sq_dists.min(axis=1))
        sizes = member_weights.sum(axis=2, keepdims=True)
        improved = (cost < costs[active]) & sizes.all(axis=(1, 2))
        active, centroids = (
            active[improved],
            member_weights[improved] @ points / sizes[improved],
        )
        costs[active], clusters[active] = cost[improved], nearest[improved]
    return clusters[costs.argmin()]


def fit_predict_forest(
    codes: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    trees: int,
    max_depth: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a random forest and return each cell's predicted label and the feature importances.

    Sampling cell counts from a multinomial is equivalent to bootstrapping the underlying rows.
    Cells with equal codes always share a leaf, so each distinct combination traverses a tree only once.
    """
    rng = np.random.default_rng(seed)
    num_classes = labels.max() + 1
    unique_codes, inverse = np.unique(codes, axis=0, return_inverse=True)
    inverse = inverse.ravel()
    num_unique = len(unique_codes)
    votes = np.zeros((num_unique, num_classes))
    importances = np.zeros(codes.shape[1])
    batch_size = max(1, _TREE_CELLS_PER_BATCH // len(codes))
    for batch_start in range(0, trees, batch_size):
        samples = rng.multinomial(
            int(weights.sum()),
            weights / weights.sum(),
            min(batch_size, trees - batch_start),
        )
        flat_idx = (
            labels * len(samples) + np.arange(len(samples))[:, None]
        ) * num_unique + inverse
        counts = np.bincount(
            flat_idx.ravel(), samples.ravel(), num_classes * len(samples) * num_unique
        ).reshape(num_classes, -1)
        class_probs, gains = _grow_trees(unique_codes, counts, max_depth, rng)
        votes += class_probs.sum(axis=0)
        importances += _to_proportions(gains).sum(axis=0)
    return votes.argmax(axis=1)[inverse], _to_proportions(importances)


def _grow_trees(
    codes: np.ndarray, counts: np.ndarray, max_depth: int, random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Grow all trees breadth-first using one-vs-rest categorical splits.

    ``counts`` has one row per class and one column per entry, i.e. per (tree, cell) pair. Returns the
    class probabilities of each cell's leaf in each tree, and each tree's Gini gain per feature.
    """
    (num_cells, num_features), num_classes, num_categories = (
        codes.shape,
        len(counts),
        codes.max() + 1,
    )
    num_trees = counts.shape[1] // num_cells
    flat_codes = codes.ravel()
    offset_codes = (codes + num_categories * np.arange(num_features)).T.copy()
    tree = np.arange(num_trees)
    entries = np.arange(num_trees * num_cells)
    node, cell = np.divmod(entries, num_cells)
    # Sparse form of the bootstrap sample: class label, index into ``entries`` and sample count.
    label, entry_idx = np.nonzero(counts)
    weight = counts[label, entry_idx]
    leaf = np.zeros(num_trees * num_cells, int)
    node_offset = 0
    all_totals = []
    gains = np.zeros((num_trees, num_features))
    for depth in range(max_depth + 1):
        num_nodes = len(tree)
        sample_node = node[entry_idx]
        totals = np.bincount(
            label * num_nodes + sample_node, weight, num_classes * num_nodes
        ).reshape(num_classes, num_nodes)
        all_totals.append(totals)
        leaf[entries], node_offset = node_offset + node, node_offset + num_nodes
        if depth == max_depth:
            break
        random_keys = random.random((num_nodes, num_features))

        # Skip pure nodes, since splitting them cannot reduce impurity.
        is_impure = totals.max(axis=0) < totals.sum(axis=0)
        impure_nodes = np.flatnonzero(is_impure)
        keep_idx = np.flatnonzero(is_impure[sample_node])
        if not len(impure_nodes):
            break
        label = label[keep_idx]
        entry_idx = entry_idx[keep_idx]
        weight = weight[keep_idx]
        sample_node = sample_node[keep_idx]
        keys = ((is_impure.cumsum() - 1) * num_features * num_categories)[
            sample_node
        ] + offset_codes.take(cell[entry_idx], axis=1)
        best_gain, best_category = _find_best_category_splits(
            keys, label, weight, totals.take(impure_nodes, axis=1), num_categories
        )

        # Sample ceil(sqrt(num_features)) features per node, prioritizing those with a positive gain.
        feature_rank = _ranks(
            random_keys.T.take(impure_nodes, axis=1) + (best_gain <= 0)
        )
        best_feature = (
            best_gain * (feature_rank < math.ceil(math.sqrt(num_features)))
        ).argmax(axis=0)
        best_idx = best_feature * len(impure_nodes) + np.arange(len(impure_nodes))
        gain = best_gain.take(best_idx)
        np.add.at(gains.ravel(), tree[impure_nodes] * num_features + best_feature, gain)
        feature = np.zeros(num_nodes, int)
        category = np.zeros(num_nodes, int)
        is_split = np.zeros(num_nodes, bool)
        feature[impure_nodes], category[impure_nodes], is_split[impure_nodes] = (
            best_feature,
            best_category.take(best_idx),
            gain > 0,
        )
        if not is_split.any():
            break

        active = np.flatnonzero(is_split[node])
        keep_idx = np.flatnonzero(is_split[sample_node])
        index_map = np.empty(len(node), int)
        index_map[active] = np.arange(len(active))
        label = label[keep_idx]
        entry_idx = index_map[entry_idx[keep_idx]]
        weight = weight[keep_idx]
        entries = entries[active]
        cell = cell[active]
        node = node[active]
        is_right = flat_codes[cell * num_features + feature[node]] == category[node]
        node = (2 * is_split.cumsum() - 2)[node] + is_right
        tree = tree[is_split].repeat(2)
    class_probs = _to_proportions(np.hstack(all_totals).T)
    return (
        np.ascontiguousarray(class_probs)
        .take(leaf, axis=0)
        .reshape(num_trees, num_cells, num_classes),
        gains,
    )


def _find_best_category_splits(
    keys: np.ndarray,
    label: np.ndarray,
    amount: np.ndarray,
    totals: np.ndarray,
    num_categories: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gain and category of the best one-vs-rest split for each feature and node.

    Ties are broken by the highest category code. ``keys`` has one row per feature and holds
    ``(node * num_features + feature) * num_categories + category``.
    """
    (num_classes, num_nodes), num_features = totals.shape, len(keys)
    candidates, inverse = _factorize(
        keys.ravel(), num_nodes * num_features * num_categories
    )
    flat_idx = (label * len(candidates) + inverse.reshape(keys.shape)).ravel()
    right_counts = np.bincount(
        flat_idx, np.concatenate([amount] * num_features), num_classes * len(candidates)
    ).reshape(num_classes, -1)
    node_feature = candidates // num_categories
    node = node_feature // num_features
    gain = (
        _purity(right_counts)
        + _purity(totals.take(node, axis=1) - right_counts)
        - _purity(totals)[node]
    ).round(9)
    best_gain = np.zeros(num_nodes * num_features)
    best_category = np.zeros(num_nodes * num_features, int)
    np.maximum.at(best_gain, node_feature, gain)
    np.maximum.at(
        best_category,
        node_feature,
        (candidates - node_feature * num_categories)
        * (gain == best_gain[node_feature]),
    )
    return (
        best_gain.reshape(num_nodes, num_features).T.copy(),
        best_category.reshape(num_nodes, num_features).T.copy(),
    )


def _factorize(keys: np.ndarray, upper_bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ``keys`` and the inverse indices. All keys must be less than ``upper_bound``."""
    if upper_bound > _SLOTS_PER_KEY * len(keys):
        return np.unique(keys, return_inverse=True)
    is_present = np.zeros(upper_bound, bool)
    key_to_index = np.empty(upper_bound, int)
    is_present[keys] = True
    unique_keys = np.flatnonzero(is_present)
    key_to_index[unique_keys] = np.arange(len(unique_keys))
    return unique_keys, key_to_index[keys]


def _ranks(values: np.ndarray) -> np.ndarray:
    return (values[:, None] < values).sum(axis=0)


def _to_proportions(values: np.ndarray) -> np.ndarray:
    return values / np.maximum(values.sum(axis=-1, keepdims=True), 1e-300)


def _purity(counts: np.ndarray) -> np.ndarray:
    return np.square(counts).sum(axis=0) / np.maximum(counts.sum(axis=0), 1)
