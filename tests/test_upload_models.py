"""Test the per-upload models against NumPy reference fits of each individual file."""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from prevalens.kernels import small_fits
from prevalens.plans.definitions import BANDS, GROUPS
from prevalens.plans.high_rate_classifier import PREDICTORS
from prevalens.plans.upload_models import MODELS
from prevalens.queries import files
from prevalens.queries.cleaning import STANDARD_COLUMNS_SQL, candidates_sql
from tests import brute_force
from tests.comparison import assert_same_rows, to_pandas, sql_to_pandas

WITH_LINE_NUMBERS_SQL = files.SURVEY_CSV_LOAD_SQL.replace(
    "SELECT file_id, [if(", "SELECT file_id, line_no, [if("
)
NUMBERED_RECORDS_SQL = WITH_LINE_NUMBERS_SQL.replace(
    "\nSELECT file_id,", "\nSELECT file_id, line_no - 1 AS record_no,"
)
CLEANED_RECORDS_SQL = f"""
SELECT file_id, record_no, {STANDARD_COLUMNS_SQL}
FROM (SELECT min(record_no) AS record_no, * EXCLUDE (record_no)
      FROM ({candidates_sql(f"({NUMBERED_RECORDS_SQL})", "file_id, record_no")}) GROUP BY ALL)"""


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def rows(spark, request):
    """Return the predictions joined one-to-one with their cleaned records."""
    data_dir = request.getfixturevalue(request.param)
    predictions = to_pandas(files.upload_model_predictions(spark, data_dir))
    cleaned = sql_to_pandas(CLEANED_RECORDS_SQL, data_dir)
    joined = predictions.merge(
        cleaned, on=["file_id", "record_no", "obesity_rate"], validate="one_to_one"
    )
    assert len(joined) == len(predictions) == len(cleaned) > 0
    return joined


def iter_files_with_training_rows(rows: pd.DataFrame, split_col: str = "split"):
    return (
        (upload, train)
        for _, upload in rows.groupby("file_id")
        if len(train := upload[upload[split_col] == "train"])
    )


def test_splits_match_ratios_and_predictions_are_null_only_without_training_rows(rows):
    for split_col, test_fraction, output_cols in [
        (
            "split",
            0.2,
            [
                "probability",
                "logistic_prediction",
                "margin",
                "svm_prediction",
                "predicted_band",
            ],
        ),
        ("linear_split", 0.3, ["predicted_rate"]),
    ]:
        assert (
            abs((rows[split_col] == "test").sum() - test_fraction * len(rows))
            <= 2 * len(rows) ** 0.5
        )
        has_training_rows = (
            (rows[split_col] == "train").groupby(rows.file_id).transform("any")
        )
        assert all(
            (rows[name].notna() == has_training_rows).all() for name in output_cols
        )


def test_probabilities_match_weighted_logistic_fit_per_file(rows):
    for upload, train in iter_files_with_training_rows(rows):
        labels = upload.obesity_rate > 35
        weights = (len(upload) / (2 * labels.map(labels.value_counts())))[train.index]
        codes = np.column_stack(
            [
                brute_force.frequency_codes(train[name], train[name])
                for name in PREDICTORS
            ]
        )
        gradient = brute_force.with_intercept(codes).T @ (
            weights * (train.probability - labels[train.index])
        )
        np.testing.assert_allclose(gradient, 0, atol=1e-4)
        assert (upload.logistic_prediction == (upload.probability > 0.4)).all()


def test_svm_hinge_loss_is_near_minimum(rows):
    excess_loss = 0.0
    for upload, train in iter_files_with_training_rows(rows):
        one_hot = pd.get_dummies(train[list(GROUPS)]).to_numpy(float)
        labels = train.obesity_rate >= 30
        excess_loss += brute_force.hinge_loss(
            train.margin, labels
        ) - brute_force.min_hinge_cost(one_hot, labels, 0.0)
        assert (upload.svm_prediction == (upload.margin > 0)).all()
    assert excess_loss <= 0.05 * (rows.split == "train").sum()


def test_band_accuracy_is_close_to_per_group_majority_baseline(rows):
    train = rows[rows.split == "train"]
    bands = pd.cut(
        train.obesity_rate, [-np.inf, 30, 35, np.inf], right=False, labels=BANDS
    ).astype(str)
    baseline = pd.crosstab([train[name] for name in ("file_id", *GROUPS)], bands).max(
        axis=1
    ).sum() / len(train)
    assert (bands == train.predicted_band).mean() >= baseline - 0.02
    assert rows.groupby(["file_id", *GROUPS]).predicted_band.nunique().le(1).all()


def test_predicted_rates_match_training_means_per_file_and_education(rows):
    for upload, train in iter_files_with_training_rows(rows, "linear_split"):
        means = upload.education.map(train.groupby("education").obesity_rate.mean())
        np.testing.assert_allclose(upload.predicted_rate[means.notna()], means.dropna())
        assert upload.predicted_rate[means.isna()].nunique() <= 1


def test_per_file_clustering_cost_is_near_minimum(rows):
    cost = min_cost = 0.0
    for _, upload in rows.groupby("file_id"):
        codes = (
            brute_force.frequency_codes(upload[name], upload[name])
            for name in ("education", "state")
        )
        features = np.column_stack([upload.obesity_rate, *codes])
        points = features / np.maximum(np.ptp(features, axis=0), 1e-3)
        assert set(upload.cluster) == set(range(min(3, len(np.unique(points, axis=0)))))
        cost += brute_force.cluster_cost(points, upload.cluster)
        min_cost += brute_force.min_cluster_cost(points, 3)
    assert cost <= 1.05 * min_cost


@pytest.mark.parametrize("model", MODELS)
def test_single_file_output_matches_filtered_all_files_output(spark, small_dir, model):
    all_files_df = files.upload_model_job(spark, small_dir, model=model)
    file_id = int(to_pandas(all_files_df).file_id.mode()[0])
    assert to_pandas(all_files_df).file_id.nunique() > 1
    single_file_df = files.upload_model_job(
        spark, small_dir, model=model, file_id=file_id
    )
    assert_same_rows(single_file_df, all_files_df.where(f"file_id = {file_id}"))


def test_predictions_are_empty_without_uploads(spark, empty_dir):
    assert files.upload_model_predictions(spark, empty_dir).isEmpty()


def test_small_forest_learns_category_subsets_and_ignores_noise():
    codes = np.array(
        [(a, b, noise) for a in range(5) for b in range(3) for noise in range(2)]
    )
    labels = np.isin(codes[:, 0], (1, 3)) + (codes[:, 1] == 1).astype(int)
    predictions, importances = small_fits.fit_predict_forest(
        codes, labels, np.full(len(codes), 100.0), 20, 20, seed=3
    )
    assert predictions.tolist() == labels.tolist()
    assert importances.sum() == pytest.approx(1) and importances[2] < 0.02


def test_small_forest_deduplicates_category_combinations_before_growing_trees(
    monkeypatch,
):
    codes = np.array([(a, b) for a in range(4) for b in range(2)]).repeat(6, axis=0)
    labels = np.arange(len(codes)) % 3
    weights = np.where(labels == codes[:, 0] % 3, 50.0, 1.0) * (
        np.arange(len(codes)) % 2
    )
    monkeypatch.setattr(
        small_fits, "_grow_trees", grow_trees_spy := Mock(wraps=small_fits._grow_trees)
    )
    predictions, _ = small_fits.fit_predict_forest(
        codes, labels, weights, 20, 20, seed=3
    )
    assert predictions.tolist() == (codes[:, 0] % 3).tolist()
    assert [len(call.args[0]) for call in grow_trees_spy.call_args_list] == [8]


def test_small_forest_sort_and_lookup_table_paths_match(monkeypatch):
    rng = np.random.default_rng(1)
    training_data = (
        rng.integers(0, [40, 4, 3], (150, 3)),
        rng.integers(0, 3, 150),
        rng.integers(0, 4, 150) * 1.0,
    )
    results = []
    for slots_per_key in (0, 10**6):
        monkeypatch.setattr(small_fits, "_SLOTS_PER_KEY", slots_per_key)
        results.append(small_fits.fit_predict_forest(*training_data, 20, 20, seed=3))
    np.testing.assert_equal(*results)
