"""Tests for the six education models against NumPy reference fits on the same rows and train/test split."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from prevalens.plans.education_models import MODELS
from prevalens.queries import models
from prevalens.queries.cleaning import CLEAN_BASIC_SQL
from tests import brute_force
from tests.brute_force import read_report, read_scores
from tests.comparison import to_pandas, sql_to_pandas
from tests.odd_tables import make_estimate, write_tables


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def cleaned(data_dir):
    return sql_to_pandas(CLEAN_BASIC_SQL, data_dir).set_index("row_id").sort_index()


@pytest.fixture(scope="module")
def fitted(spark, data_dir, cleaned, tmp_path_factory):
    """Provide a cached model runner that returns the rows aligned with ``cleaned`` and the report directory."""
    cache = {}

    def run_model(name: str) -> tuple[pd.DataFrame, str]:
        if name not in cache:
            report_dir = str(tmp_path_factory.mktemp(name))
            rows = (
                to_pandas(getattr(models, name)(spark, data_dir, report_dir))
                .set_index("row_id")
                .sort_index()
            )
            assert rows.index.equals(cleaned.index)
            cache[name] = rows, report_dir
        return cache[name]

    return run_model


def split_train_test(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return rows[rows.split == "train"], rows[rows.split == "test"]


def accuracy(rows: pd.DataFrame) -> float:
    return (rows.label == rows.prediction).mean()


def neighbour_votes(rows: pd.DataFrame, k: int) -> pd.Series:
    train, _ = split_train_test(rows)
    points = train[["education_code"]].to_numpy()
    labels = train.label.to_numpy()
    prediction_by_code = {
        code: np.bincount(
            labels[brute_force.find_nearest_neighbours(points, train.index, code, k)[0]]
        ).argmax()
        for code in rows.education_code.unique()
    }
    return rows.education_code.map(prediction_by_code)


def test_linear_model_matches_least_squares_fit_on_training_rows(fitted, cleaned):
    rows, report_dir = fitted("linear_education_code")
    train, test = split_train_test(rows)
    assert len(test) == math.ceil(len(rows) / 5)
    assert (
        rows.education_code.tolist()
        == (cleaned.education_level.rank(method="dense") - 1).tolist()
    )
    coefficients = np.polyfit(train.education_code, train.obesity_rate, 1)
    np.testing.assert_allclose(
        rows.prediction, np.polyval(coefficients, rows.education_code), rtol=1e-9
    )
    mse = np.square(test.obesity_rate - test.prediction).mean()
    assert read_scores(report_dir) == pytest.approx(
        {"rmse": mse**0.5, "r2": 1 - mse / test.obesity_rate.var(ddof=0)}
    )


def test_rate_kmeans_converges_to_near_optimal_cost(fitted, cleaned):
    rows, report_dir = fitted("kmeans_rate_restarts")
    rates = cleaned.obesity_rate
    np.testing.assert_allclose(
        rows.rate_z, (rates - rates.mean()) / rates.std(ddof=0), atol=1e-9
    )
    clusters = rows.groupby("cluster").agg(
        center=("center", "first"), own_mean=("rate_z", "mean")
    )
    assert (
        clusters.index.tolist() == [0, 1, 2] and clusters.center.is_monotonic_increasing
    )
    np.testing.assert_allclose(clusters.center, clusters.own_mean, atol=0.01)
    points = rows[["rate_z"]].to_numpy()
    distances = brute_force.squared_distances(points, clusters[["center"]].to_numpy())
    assert (distances.argmin(axis=1) == rows.cluster).all()
    assert distances.min(axis=1).sum() <= 1.01 * brute_force.min_cluster_cost(points, 3)
    assert read_scores(report_dir) == pytest.approx(
        {f"center_{i}": centre for i, centre in clusters.center.items()}
    )


def test_median_risk_matches_regularised_logistic_fit(fitted, cleaned):
    rows, report_dir = fitted("logistic_median_risk")
    train, test = split_train_test(rows)
    assert (rows.label == (cleaned.obesity_rate > cleaned.obesity_rate.median())).all()
    intercept, slope = brute_force.fit_logistic_newton(
        train.education_code, train.label, penalty=1.0
    )
    expected = brute_force.sigmoid(intercept + slope * rows.education_code)
    np.testing.assert_allclose(rows.probability, expected, atol=1e-4)
    assert (rows.prediction == (rows.probability > 0.5)).all()
    assert read_scores(report_dir) == pytest.approx({"accuracy": accuracy(test)})
    assert read_report(report_dir, "confusion_matrix").row_count.sum() == len(test)
    assert len(read_report(report_dir, "classification_report")) == 5
    assert (
        read_report(report_dir, "predicted_classes")
        .set_index("class_no")
        .predicted_rows[1]
        == test.prediction.sum()
    )


def test_knn_predictions_match_brute_force_search(fitted, cleaned):
    rows, report_dir = fitted("knn_rate_category")
    assert (rows.label == pd.cut(cleaned.obesity_rate, 3, labels=False)).all()
    assert (rows.prediction == neighbour_votes(rows, 5)).all()
    assert read_scores(report_dir) == pytest.approx(
        {"accuracy": accuracy(split_train_test(rows)[1])}
    )


def test_knn_sweep_reports_accuracy_for_each_k(spark, data_dir, fitted):
    rows, _ = fitted("knn_rate_category")
    sweep = sorted(models.knn_accuracy_sweep(spark, data_dir).collect())
    assert [row.k for row in sweep] == list(range(1, 10))
    for k, *results in sweep:
        train, test = split_train_test(rows.assign(prediction=neighbour_votes(rows, k)))
        assert results == pytest.approx(
            [len(train), len(test), accuracy(train), accuracy(test)]
        )


def test_one_vs_one_svms_minimise_cost_and_predict_by_vote(fitted):
    rows, report_dir = fitted("svm_rate_category")
    train, test = split_train_test(rows)
    votes = np.zeros((len(rows), 3))
    for low, high in combinations(range(3), 2):
        margin_col = f"margin_{low}{high}"
        pair_rows = train[train.label.isin([low, high])]
        slope, _ = np.polyfit(rows.education_code, rows[margin_col], 1)
        cost = slope**2 / 2 + brute_force.hinge_loss(
            pair_rows[margin_col], pair_rows.label == high
        )
        assert cost <= 1.000001 * brute_force.min_hinge_cost(
            pair_rows.education_code, pair_rows.label == high, penalty=1.0
        )
        votes[np.arange(len(rows)), np.where(rows[margin_col] > 0, high, low)] += 1
    assert (rows.prediction == votes.argmax(axis=1)).all()
    assert read_scores(report_dir) == pytest.approx({"accuracy": accuracy(test)})


def test_scatter_includes_all_points_with_linear_and_svm_predictions(
    spark, data_dir, fitted
):
    linear_rows = fitted("linear_education_code")[0]
    svm_rows = fitted("svm_rate_category")[0]
    rows = linear_rows.assign(
        label=svm_rows.label,
        is_test=linear_rows.split == "test",
        predicted_label=svm_rows.prediction,
    )
    keys = ["education_code", "obesity_rate", "label"]
    expected = rows.groupby(keys, as_index=False).agg(
        row_count=("split", "size"),
        test_rows=("is_test", "sum"),
        predicted_rate=("prediction", "first"),
        predicted_label=("predicted_label", "first"),
    )
    actual = to_pandas(models.education_scatter(spark, data_dir)).sort_values(
        keys, ignore_index=True
    )
    pd.testing.assert_frame_equal(actual, expected)


def test_forest_predictions_approximate_mean_per_education_code(fitted):
    rows, report_dir = fitted("forest_rate_regression")
    train, test = split_train_test(rows)
    assert rows.groupby("education_code").prediction.nunique().eq(1).all()
    for _, group in train.groupby("education_code"):
        assert (
            abs(group.prediction.iloc[0] - group.obesity_rate.mean())
            <= group.obesity_rate.sem()
        )
    assert read_scores(report_dir) == pytest.approx(
        {"mae": (test.obesity_rate - test.prediction).abs().mean()}
    )
    assert read_report(report_dir, "importances").importance.tolist() == [1.0]


def test_suite_scores_match_individual_models(
    spark, data_dir, fitted, cleaned, tmp_path
):
    suite = to_pandas(models.education_model_suite(spark, data_dir, str(tmp_path)))
    assert set(suite.model) == set(MODELS)
    assert len(read_report(tmp_path, "cleaned")) == len(cleaned)
    for name, scores in suite.groupby("model"):
        test_size = 0 if name == "kmeans_rate_restarts" else math.ceil(len(cleaned) / 5)
        assert set(zip(scores.train_rows, scores.test_rows)) == {
            (len(cleaned) - test_size, test_size)
        }
        assert dict(zip(scores.metric, scores.value)) == pytest.approx(
            read_scores(fitted(name)[1])
        )
    assert set(read_report(tmp_path, "linear_education_code/scatter").series) == {
        "actual",
        "predicted",
    }


@pytest.mark.parametrize("count", [0, 1])
def test_suite_without_training_rows_has_null_scores(spark, tmp_path, count):
    data_dir = write_tables(tmp_path, survey_rows=[make_estimate(row_id=1)][:count])
    scores = {
        (row.model, row.metric): row.value
        for row in models.education_model_suite(spark, data_dir).collect()
    }
    assert len(scores) == 9
    assert scores["linear_education_code", "rmse"] is None
    assert scores["knn_rate_category", "accuracy"] is None
    assert scores["forest_rate_regression", "mae"] is None
    assert scores["kmeans_rate_restarts", "center_0"] == (0.0 if count else None)


def test_constant_rate_yields_single_class_and_constant_predictions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, survey_rows=[make_estimate(row_id=i, year_end=i) for i in range(10)]
    )
    assert set(to_pandas(models.logistic_median_risk(spark, data_dir)).probability) == {
        0.0
    }
    svm_rows = to_pandas(models.svm_rate_category(spark, data_dir))
    assert set(svm_rows.label) == set(svm_rows.prediction) == {1}
    assert svm_rows.filter(like="margin").isna().all(axis=None)
