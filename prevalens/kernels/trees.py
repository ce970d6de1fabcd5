"""Training and traversal of a single decision tree on categorical features.

A cell is a combination of category ``codes``. Its ``sums`` are the total weight of its rows, followed by
the weighted sums of their targets: the label, or a one-hot indicator per class. Rows in the same cell are
never separated by a split, so training on cells gives the same tree as training on the rows.
"""

import numpy as np

# Search all subsets for nodes with up to this many categories. Above it, sort the categories by each
# target mean and evaluate the ordered splits.
_MAX_SUBSET_CATEGORIES = 6
# Gains below this fraction of the sum of squared targets are treated as rounding error.
_GAIN_EPSILON = 1e-22


def grow_tree(
    codes: np.ndarray,
    sums: np.ndarray,
    max_features: int,
    max_depth: int,
    rng: np.random.Generator,
) -> dict:
    """Grow a tree breadth-first, splitting each node on the best of ``max_features`` random features if any has gain.

    Node n has target means ``means[n]`` and is a leaf if ``child[n]`` is 0. Otherwise a cell goes to the left
    child, ``child[n]``, or to the right child, ``child[n] + 1``, if its code for ``feature[n]`` is in ``apart``.
    ``gains`` holds the reduction in Gini impurity or variance per feature.
    """
    min_gain = _GAIN_EPSILON * (np.square(sums[:, 1:]).sum(axis=1) / sums[:, 0]).sum()
    node, node_offset, gains, levels = (
        np.zeros(len(codes), np.int64),
        0,
        np.zeros(codes.shape[1]),
        [],
    )
    while len(node):
        totals = sum_by_group(node, sums)
        best_gain, right_masks = map(
            np.column_stack,
            zip(
                *(
                    _find_best_subset_splits(node, column, sums, totals)
                    for column in codes.T
                )
            ),
        )
        best_gain[(best_gain <= min_gain) | (len(levels) == max_depth)] = 0
        best_gain *= (
            np.argsort(np.argsort(rng.random(best_gain.shape), axis=1), axis=1)
            < max_features
        )
        feature = best_gain.argmax(axis=1)
        gain = best_gain.max(axis=1)
        gains += np.bincount(feature, gain, len(gains))
        is_active = gain[node] > 0
        is_right = right_masks[np.arange(len(node)), feature[node]]
        right_keys = _pack_node_codes(
            node_offset + node, codes[np.arange(len(node)), feature[node]]
        )[is_active & is_right]
        child = 2 * np.cumsum(gain > 0) - 2
        node_offset = node_offset + len(totals)
        levels.append(
            (
                feature,
                (node_offset + child) * (gain > 0),
                np.unique(right_keys),
                totals[:, 1:] / totals[:, :1],
            )
        )
        node, codes, sums = (
            (child[node] + is_right)[is_active],
            codes[is_active],
            sums[is_active],
        )
    return dict(
        zip(("feature", "child", "apart", "means"), map(np.concatenate, zip(*levels))),
        gains=gains,
    )


def find_leaves(
    codes: np.ndarray, feature: np.ndarray, child: np.ndarray, right_keys: np.ndarray
) -> np.ndarray:
    """Return each cell's leaf index. Categories unseen at a node go to its majority child."""
    node = np.zeros(len(codes), np.int64)
    while len(active := np.flatnonzero(child[node])):
        parent = node[active]
        node[active] = child[parent] + np.isin(
            _pack_node_codes(parent, codes[active, feature[parent]]), right_keys
        )
    return node


def sum_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(groups, column) for column in values.T])


def _pack_node_codes(node: np.ndarray, code: np.ndarray) -> np.ndarray:
    return node << 32 | code


def _find_best_subset_splits(
    node: np.ndarray, code: np.ndarray, sums: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split gain for one feature, and a mask of the cells in the lower-weight child."""
    unique_keys, inverse = np.unique(_pack_node_codes(node, code), return_inverse=True)
    key_node = unique_keys >> 32
    category_sums = sum_by_group(inverse, sums)
    nodes = np.arange(len(totals))
    starts = np.searchsorted(key_node, nodes)
    rank = np.minimum(
        np.arange(len(key_node)) - starts[key_node], _MAX_SUBSET_CATEGORIES
    )

    subsets = (
        np.arange(1, 2 ** (_MAX_SUBSET_CATEGORIES - 1)) >> rank[:, None]
    ) % 2 == 1
    gain = _split_gain(
        np.add.reduceat(subsets[:, :, None] * category_sums[:, None], starts),
        totals[:, None],
    )
    best_gain = gain.max(axis=1)
    in_subset = subsets[np.arange(len(key_node)), gain.argmax(axis=1)[key_node]]
    for target_sums in (
        category_sums.T[1:] if rank.max() == _MAX_SUBSET_CATEGORIES else ()
    ):
        order = np.lexsort((target_sums / category_sums[:, 0], key_node))
        prefix_sums = np.cumsum(
            np.vstack([np.zeros(category_sums.shape[1]), category_sums[order]]), axis=0
        )
        gain = _split_gain(
            prefix_sums[1:] - prefix_sums[starts[key_node]], totals[key_node]
        )
        split_idx = np.lexsort((-gain, key_node))[starts]
        in_subset = np.where(
            (gain[split_idx] > best_gain)[key_node],
            np.argsort(order) <= split_idx[key_node],
            in_subset,
        )
        best_gain = np.maximum(best_gain, gain[split_idx])
    is_majority = (
        2 * np.bincount(key_node, in_subset * category_sums[:, 0]) > totals[:, 0]
    )
    return best_gain, (in_subset != is_majority[key_node])[inverse]


def _split_gain(subset: np.ndarray, total: np.ndarray) -> np.ndarray:
    complement = total - subset
    mean_diff = subset[..., 1:] / np.maximum(subset[..., :1], 1) - complement[
        ..., 1:
    ] / np.maximum(complement[..., :1], 1)
    return (
        subset[..., 0]
        * complement[..., 0]
        / total[..., 0]
        * np.square(mean_diff).sum(axis=-1)
    )
