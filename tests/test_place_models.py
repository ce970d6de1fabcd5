"""Tests comparing the area and state models with brute-force NumPy references."""

import numpy as np
import pytest

from prevalens import limits
from prevalens.plans.place_models import AREA_PREDICTORS
from prevalens.queries import models
from prevalens.queries.cleaning import CLEAN_ROBUST_SQL
from tests import brute_force
from tests.comparison import assert_same_rows, to_pandas, run_sql, sql_to_pandas
from tests.odd_tables import write_tables

FEATURES = list(AREA_PREDICTORS)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_complete_areas(data_dir: str):
    areas_pdf = sql_to_pandas("SELECT * FROM area_features", data_dir).set_index(
        "area_id"
    )
    return areas_pdf[np.isfinite(areas_pdf[FEATURES]).all(axis=1)]


@pytest.mark.parametrize("region_rows", [30, 400, 1_000_000])
def test_approximate_neighbours_have_high_recall(
    spark, data_dir, set_limit, region_rows
):
    set_limit(limits.REGION_ROWS, region_rows)
    areas_pdf = read_complete_areas(data_dir)
    surveyed_pdf = areas_pdf.loc[np.isfinite(areas_pdf.obesity_rate), FEATURES]
    pairs_pdf = to_pandas(models.approx_area_neighbours(spark, data_dir)).sort_values(
        ["area_id", "distance", "neighbour_id"]
    )
    assert set(pairs_pdf.area_id) == set(areas_pdf.index) - set(surveyed_pdf.index)
    true_positives = 0
    for area_id, neighbours in pairs_pdf.groupby("area_id"):
        query = areas_pdf.loc[area_id, FEATURES].to_numpy(float)
        assert (
            neighbours.position.tolist() == [1, 2, 3, 4, 5]
            and neighbours.neighbour_id.is_unique
        )
        np.testing.assert_allclose(
            neighbours.distance,
            np.linalg.norm(surveyed_pdf.loc[neighbours.neighbour_id] - query, axis=1),
        )
        _, distances = brute_force.find_nearest_neighbours(
            surveyed_pdf.to_numpy(), surveyed_pdf.index, query, 5
        )
        true_positives += (neighbours.distance <= distances[-1] + 1e-9).sum()
    assert true_positives >= 0.95 * len(pairs_pdf)


def test_exact_neighbours_are_independent_of_region_size(spark, medium_dir, set_limit):
    set_limit(limits.REGION_ROWS, 50)
    assert_same_rows(
        models.knn_area_bands(spark, medium_dir),
        run_sql(models.NEAREST_AREA_BANDS_SQL, medium_dir),
    )


def test_knn_uses_all_surveyed_areas_when_fewer_than_k(spark, tmp_path):
    areas = [
        (1, "A", 0.0, 0.0, 0.0, 0.0, 40.0),
        (2, "A", 3.0, 4.0, 0.0, 0.0, 20.0),
        (3, "A", 0.0, 0.0, 0.0, 0.0, None),
    ]
    data_dir = write_tables(tmp_path, area_features=areas)
    assert models.knn_area_bands(spark, data_dir).collect() == [(3, "low", 1, 5.0)]
    assert sorted(models.approx_area_neighbours(spark, data_dir).collect()) == [
        (3, 1, 1, 0.0),
        (3, 2, 2, 5.0),
    ]


def test_area_clusters_match_twenty_lloyd_iterations_from_band_means(spark, data_dir):
    areas_pdf = read_complete_areas(data_dir)
    scaled_pdf = (areas_pdf[FEATURES] - areas_pdf[FEATURES].min()) / (
        areas_pdf[FEATURES].max() - areas_pdf[FEATURES].min()
    )
    rates = areas_pdf.obesity_rate[np.isfinite(areas_pdf.obesity_rate)]
    initial_centres = (
        scaled_pdf.loc[rates.index].groupby(np.digitize(rates, [30, 35])).mean()
    )
    centres, assignments = brute_force.lloyd_kmeans(
        scaled_pdf.to_numpy(), initial_centres.to_numpy(), 20
    )
    result_pdf = to_pandas(models.area_cluster_centers(spark, data_dir)).sort_values(
        "cluster"
    )
    assert (
        result_pdf.row_count.tolist() == np.bincount(assignments, minlength=3).tolist()
    )
    np.testing.assert_allclose(result_pdf[FEATURES], centres, atol=1e-12)


def test_empty_band_produces_no_cluster(spark, tmp_path):
    areas = [
        (1, "A", 0.0, 7.0, 0.0, 0.0, 20.0),
        (2, "A", 4.0, 7.0, 4.0, 4.0, 40.0),
        (3, "A", 3.0, 7.0, 3.0, 3.0, None),
    ]
    result = models.area_cluster_centers(
        spark, write_tables(tmp_path, area_features=areas)
    ).collect()
    assert sorted(result) == [
        (0, 1, 0.0, 0.5, 0.0, 0.0),
        (2, 2, 0.875, 0.5, 0.875, 0.875),
    ]


def test_state_trend_clustering_cost_is_near_optimal(spark, data_dir):
    result_pdf = (
        to_pandas(models.state_trend_clusters(spark, data_dir))
        .set_index("state")
        .sort_index()
    )
    cleaned_pdf = sql_to_pandas(CLEAN_ROBUST_SQL, data_dir)
    rows_by_state = {
        state: rows
        for state, rows in cleaned_pdf.groupby("state")
        if rows.year.nunique() > 1
    }
    assert result_pdf.index.tolist() == list(rows_by_state)
    trends = np.array(
        [
            (rows.obesity_rate.mean(), np.polyfit(rows.year, rows.obesity_rate, 1)[0])
            for rows in rows_by_state.values()
        ]
    )
    np.testing.assert_allclose(
        result_pdf[["mean_rate", "yearly_slope"]], trends, atol=1e-9
    )
    points = (trends - trends.mean(axis=0)) / trends.std(axis=0)
    assert brute_force.cluster_cost(
        points, result_pdf.cluster
    ) <= 1.05 * brute_force.min_cluster_cost(points, 3)
