"""Tests comparing nearest-neighbour search with a brute-force reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prevalens import limits
from prevalens.kernels.nearest import BoxTree, find_k_nearest
from prevalens.models.knn import with_knn_predictions
from prevalens.operators import neighbours
from prevalens.operators.neighbours import NeighbourIndex
from prevalens.sources.tables import create_small_df
from tests.brute_force import find_nearest_neighbours
from tests.comparison import to_pandas


def make_edge_case_points(
    rng: np.random.Generator, count: int, dims: int
) -> np.ndarray:
    """Generate a mix of Gaussian points, grid points with tied distances, duplicates and extreme outliers."""
    components = [
        rng.normal(size=(count, dims)),
        rng.integers(0, 3, (count, dims)),
        np.ones((count, dims)),
    ]
    components.append(rng.standard_cauchy((count, dims)) * 100)
    return np.stack(components)[
        rng.choice(4, count, p=[0.4, 0.25, 0.3, 0.05]), np.arange(count)
    ]


def make_points_df(spark, points: np.ndarray):
    schema = ", ".join(["id int", *(f"x{i} double" for i in range(points.shape[1]))])
    return create_small_df(
        spark, [(i, *point) for i, point in enumerate(points)], schema
    )


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(st.integers(0, 10**6), st.integers(1, 400), st.integers(1, 4), st.integers(1, 9))
def test_search_within_region_is_exact(seed, count, dims, k):
    rng = np.random.default_rng(seed)
    points = make_edge_case_points(rng, count, dims)
    queries = make_edge_case_points(rng, 30, dims)
    ids = rng.permutation(count)
    query_indices, _, point_indices, distances = find_k_nearest(
        points, ids, queries, np.full(30, np.inf), k
    )
    for i, query in enumerate(queries):
        expected_indices, expected_distances = find_nearest_neighbours(
            points, ids, query, k
        )
        assert point_indices[query_indices == i].tolist() == expected_indices.tolist()
        assert distances[query_indices == i].tolist() == expected_distances.tolist()


def test_box_tree_leaf_sizes_are_bounded_when_most_points_share_a_coordinate():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4_000, 2)) * np.column_stack(
        [100 * (rng.random(4_000) < 0.1), np.ones(4_000)]
    )
    _, sizes = np.unique(BoxTree(points, 100, 5).home(points), return_counts=True)
    assert 5 <= sizes.min() and sizes.max() <= 100


@pytest.mark.parametrize(("axes", "region_rows"), [(1, 20), (3, 20), (2, 1_000)])
def test_search_across_regions_and_shards_is_exact(
    spark, large_data_plans, set_limit, axes, region_rows
):
    set_limit(limits.REGION_ROWS, region_rows)
    rng = np.random.default_rng(axes)
    points = make_edge_case_points(rng, 500, axes)
    queries = make_edge_case_points(rng, 150, axes)
    train_df, query_df = (make_points_df(spark, coords) for coords in (points, queries))
    result_df = (
        NeighbourIndex.fit(train_df, train_df.columns[1:], "id", 4)
        .search(query_df, "id")
        .drop("label")
    )
    assert sorted(result_df.collect()) == [
        (query_id, rank, *pair)
        for query_id, query in enumerate(queries)
        for rank, pair in enumerate(
            zip(*find_nearest_neighbours(points, np.arange(500), query, 4)), start=1
        )
    ]


def test_small_table_is_partitioned_for_parallelism(spark):
    train_df = make_points_df(spark, np.random.default_rng(1).normal(size=(2_000, 2)))
    index = NeighbourIndex.fit(train_df, ["x0", "x1"], "id", 5)
    assert index.pieces.rows >= spark.sparkContext.defaultParallelism


def test_search_splits_regions_left_oversized_by_sampling(
    spark, set_limit, monkeypatch
):
    set_limit(limits.REGION_ROWS, 30)
    monkeypatch.setattr(neighbours, "_SAMPLE_POINTS", 8)
    points = np.random.default_rng(2).normal(size=(400, 2))
    train_df = make_points_df(spark, points)
    index = NeighbourIndex.fit(train_df, ["x0", "x1"], "id", 3)
    assert to_pandas(index.pieces.table).pieces.max() > 1
    neighbour_ids = (
        to_pandas(index.search(train_df, "id"))
        .sort_values("position")
        .groupby("id")
        .neighbour_id.agg(list)
    )
    assert neighbour_ids.tolist() == [
        find_nearest_neighbours(points, np.arange(400), query, 3)[0].tolist()
        for query in points
    ]


@pytest.mark.parametrize(
    "shift", [0.0, 40.0], ids=["queries among the points", "queries far away"]
)
def test_approximate_search_meets_target_recall(spark, set_limit, shift):
    set_limit(limits.REGION_ROWS, 1_000)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(8_000, 2))
    queries = rng.normal(size=(300, 2)) + [shift, 0]
    train_df, query_df = (make_points_df(spark, coords) for coords in (points, queries))
    result_pdf = to_pandas(
        NeighbourIndex.fit(train_df, ["x0", "x1"], "id", 5).search(
            query_df, "id", recall=0.9
        )
    )
    neighbour_ids = (
        result_pdf.sort_values("position").groupby("id").neighbour_id.agg(list)
    )
    assert neighbour_ids.map(len).tolist() == [5] * 300
    expected_ids = [
        find_nearest_neighbours(points, np.arange(8_000), query, 5)[0].tolist()
        for query in queries
    ]
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(neighbour_ids, expected_ids)
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("region_rows", [2, 1_000])
def test_knn_breaks_vote_ties_by_lowest_label(spark, set_limit, region_rows):
    set_limit(limits.REGION_ROWS, region_rows)
    labels = [2, 1, 2, 1, 0, 0, 0, 0, 0]
    train_df = create_small_df(
        spark,
        [(i, i, label) for i, label in enumerate(labels)],
        "id int, x int, label int",
    )
    index = NeighbourIndex.fit(train_df, ["x"], "id", 4, "label")
    query_df = create_small_df(spark, [(0,), (0,)], "x int")
    assert (
        with_knn_predictions(query_df, index, [1, 2, 3, 4]).collect()
        == [(0, [2, 1, 2, 1])] * 2
    )
