"""Spatial partitioning with a k-d tree, and k-nearest-neighbour search within a region."""

import copy

import numpy as np
import pyarrow as pa

_LEAF_SIZE = 64
_QUERY_BATCH_SIZE = 1_024


def _euclidean_norm(differences: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(component * component for component in differences.T))


def _offsets_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return 0-based offsets within consecutive runs, e.g. sizes ``[2, 3]`` give ``[0, 1, 0, 1, 2]``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _find_best_split(
    points: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Return the most balanced (axis, threshold) split on the highest-variance splittable axis, or None.

    A split must leave at least ``min_leaf_size`` points on each side.
    """
    for axis in np.argsort(-points.std(axis=0)):
        values = np.sort(points[:, axis])
        left_sizes = np.flatnonzero(values[:-1] < values[1:]) + 1
        left_sizes = left_sizes[
            (left_sizes >= min_leaf_size) & (left_sizes <= len(values) - min_leaf_size)
        ]
        if len(left_sizes):
            return (
                axis,
                values[left_sizes[np.abs(left_sizes - len(values) / 2).argmin()] - 1],
            )
    return None


class BoxTree:
    """A k-d tree that partitions all of space into boxes of ``min_leaf_size`` to about ``max_leaf_size`` points.

    Boxes are identified by node index. ``members`` holds the point indices, stored contiguously per box.
    """

    def __init__(self, points: np.ndarray, max_leaf_size: int, min_leaf_size: int):
        unbounded = np.full(points.shape[1], np.inf)
        self.members = np.arange(len(points))
        boxes = [(0, len(points), -unbounded, unbounded)]
        splits = []
        for start, size, low, high in boxes:
            members = self.members[start : start + size]
            split = (
                _find_best_split(points[members], min_leaf_size)
                if size > max_leaf_size
                else None
            )
            splits.append((*split, len(boxes)) if split else (0, np.inf, -1))
            if split:
                axis, threshold = split
                is_left = points[members, axis] <= threshold
                members[:] = np.concatenate([members[is_left], members[~is_left]])
                axis_mask = np.arange(len(low)) == axis
                left_size = int(is_left.sum())
                boxes.append(
                    (start, left_size, low, np.where(axis_mask, threshold, high))
                )
                boxes.append(
                    (
                        start + left_size,
                        size - left_size,
                        np.where(axis_mask, threshold, low),
                        high,
                    )
                )
        self.start, self.size, self.low, self.high = map(np.array, zip(*boxes))
        self.axis, self.cut, self.first_child = map(np.array, zip(*splits))

    def shrunk(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> "BoxTree":
        """Return a copy with the given leaf bounding boxes propagated to the root, for pruning in :meth:`within`."""
        tree = copy.copy(self)
        tree.low, tree.high = self.low.copy(), self.high.copy()
        tree.low[leaves], tree.high[leaves] = low, high
        for box in np.flatnonzero(self.first_child >= 0)[::-1]:
            children = slice(self.first_child[box], self.first_child[box] + 2)
            tree.low[box], tree.high[box] = tree.low[children].min(axis=0), tree.high[
                children
            ].max(axis=0)
        return tree

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf box containing each point."""
        box = np.zeros(len(points), int)
        active = np.arange(len(points))
        while len(active := active[self.first_child[box[active]] >= 0]):
            parent = box[active]
            box[active] = self.first_child[parent] + (
                points[active, self.axis[parent]] > self.cut[parent]
            )
        return box

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, box) index arrays for all leaf boxes that intersect each point's search radius."""
        point_idx = np.arange(len(points))
        box = np.zeros(len(points), int)
        pairs = [(point_idx[:0], box[:0])]
        while len(point_idx):
            coords = points[point_idx]
            in_radius = (
                _euclidean_norm(coords - np.clip(coords, self.low[box], self.high[box]))
                <= radii[point_idx]
            )
            point_idx, box, child = (
                point_idx[in_radius],
                box[in_radius],
                self.first_child[box[in_radius]],
            )
            pairs.append((point_idx[child < 0], box[child < 0]))
            point_idx = np.tile(point_idx[child >= 0], 2)
            box = np.concatenate([child[child >= 0], child[child >= 0] + 1])
        return tuple(map(np.concatenate, zip(*pairs)))


def find_k_nearest(
    points: np.ndarray, ids: np.ndarray, queries: np.ndarray, radii: np.ndarray, k: int
) -> tuple:
    """Find each query's ``k`` nearest neighbours within its radius.

    Returns arrays of (query index, rank, point index, distance). Ties are broken by the smaller id.
    """
    tree = BoxTree(points, max(_LEAF_SIZE, 2 * k), k)
    leaves = sorted(np.flatnonzero(tree.first_child < 0), key=tree.start.item)
    bounds = (
        ufunc.reduceat(points[tree.members], tree.start[leaves])
        for ufunc in (np.minimum, np.maximum)
    )
    tree = tree.shrunk(leaves, *bounds)

    def search_boxes(query_idx, box, max_distances):
        point_idx = tree.members[
            np.repeat(tree.start[box], tree.size[box])
            + _offsets_within_runs(tree.size[box])
        ]
        query_idx = np.repeat(query_idx, tree.size[box])
        distance = _euclidean_norm(queries[query_idx] - points[point_idx])
        candidates = np.flatnonzero(distance <= max_distances[query_idx])
        candidates = candidates[
            np.lexsort(
                (
                    ids[point_idx[candidates]],
                    distance[candidates],
                    query_idx[candidates],
                )
            )
        ]
        rank = _offsets_within_runs(
            np.unique(query_idx[candidates], return_counts=True)[1]
        )
        top_k = candidates[rank < k]
        return query_idx[top_k], rank[rank < k], point_idx[top_k], distance[top_k]

    radii, results = radii.copy(), []
    for batch in np.array_split(
        np.arange(len(queries)), len(queries) // _QUERY_BATCH_SIZE + 1
    ):
        query_idx, rank, _, distance = search_boxes(
            batch, tree.home(queries[batch]), radii
        )
        radii[query_idx[rank == k - 1]] = distance[rank == k - 1]
        batch_pos, box = tree.within(queries[batch], radii[batch])
        results.append(search_boxes(batch[batch_pos], box, radii))
    return tuple(map(np.concatenate, zip(*results)))


def to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per point."""
    if isinstance(points, pa.ChunkedArray):
        points = points.combine_chunks()
    return points.flatten().to_numpy().reshape(len(points), -1)


def find_boxes_within(
    tree: BoxTree, points: np.ndarray, radii: np.ndarray
) -> pa.ListArray:
    """Return the result of :meth:`BoxTree.within` as one list of box indices per point."""
    point_idx, box = tree.within(points, radii)
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(point_idx, minlength=len(points)))]
    )
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(box[np.argsort(point_idx)], pa.int32())
    )


def search_region(queries: pa.Table, training: pa.Table, k: int) -> pa.Table:
    """Find the ``k`` nearest training rows in one region for each query routed to it."""
    query_idx = rank = point_idx = np.empty(0, int)
    distance = np.empty(0)
    if len(queries) and len(training):
        # Deduplicate the queries before searching, then map the results back to the original rows.
        query_matrix = np.column_stack(
            [to_matrix(queries["point"]), queries["radius"].to_numpy()]
        )
        unique_queries, inverse = np.unique(query_matrix, axis=0, return_inverse=True)
        points = to_matrix(training["point"])
        ids = training["id"].to_numpy()
        unique_idx, *results = find_k_nearest(
            points, ids, unique_queries[:, :-1], unique_queries[:, -1], k
        )
        match_counts = np.bincount(unique_idx, minlength=len(unique_queries))[inverse]
        query_idx = np.repeat(np.arange(len(queries)), match_counts)
        result_idx = np.repeat(
            np.searchsorted(unique_idx, inverse), match_counts
        ) + _offsets_within_runs(match_counts)
        rank, point_idx, distance = (values[result_idx] for values in results)
    return pa.table(
        {
            "id": queries["id"].take(query_idx),
            "point": queries["point"].take(query_idx),
            "position": pa.array(rank + 1, pa.int32()),
            "neighbour_id": training["id"].take(point_idx),
            "distance": distance,
            "label": training["label"].take(point_idx),
        }
    )
