"""Tests for the five demographic models and the saved classifier against NumPy reference fits."""

import numpy as np
import pandas as pd
import pytest

from prevalens.plans.definitions import BANDS, GROUPS
from prevalens.plans.demographic_models import (
    OUTLIER_FILTERED_MODELS,
    MODELS,
    band_feature_importances,
    run_demographic_suite,
)
from prevalens.plans.high_rate_classifier import PREDICTORS
from prevalens.queries import models
from prevalens.queries.cleaning import (
    CLEAN_ROBUST_SQL,
    CLEAN_STANDARD_SQL,
    standard_sql,
)
from prevalens.sources.tables import SURVEY_ROWS
from tests import brute_force, costs
from tests.brute_force import read_report, read_scores
from tests.comparison import to_pandas, sql_to_pandas
from tests.odd_tables import make_estimate, write_tables


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def standard(data_dir):
    return sql_to_pandas(CLEAN_STANDARD_SQL, data_dir).set_index("row_id").sort_index()


@pytest.fixture(scope="module")
def robust(data_dir):
    return sql_to_pandas(CLEAN_ROBUST_SQL, data_dir).set_index("row_id").sort_index()


@pytest.fixture(scope="module")
def fitted(spark, data_dir, standard, robust, tmp_path_factory):
    """Provide a cached model runner that returns the rows sorted by ``row_id`` and the report directory."""
    cache = {}

    def run_model(name: str) -> tuple[pd.DataFrame, str]:
        if name not in cache:
            report_dir = str(tmp_path_factory.mktemp(name))
            rows = (
                to_pandas(getattr(models, name)(spark, data_dir, report_dir))
                .set_index("row_id")
                .sort_index()
            )
            assert rows.index.equals(
                (robust if name in OUTLIER_FILTERED_MODELS else standard).index
            )
            cache[name] = rows, report_dir
        return cache[name]

    return run_model


def split_train_test(
    rows: pd.DataFrame, test_fraction: float = 0.2
) -> tuple[pd.DataFrame, pd.DataFrame]:
    is_test = rows.split == "test"
    assert abs(is_test.sum() - test_fraction * len(rows)) <= 2 * len(rows) ** 0.5
    return rows[~is_test], rows[is_test]


def bands(rates: pd.Series) -> pd.Series:
    return pd.cut(rates, [-np.inf, 30, 35, np.inf], right=False, labels=BANDS).astype(
        str
    )


def balanced_weights(labels: pd.Series) -> pd.Series:
    return len(labels) / (2 * labels.map(labels.value_counts()))


def fit_reference_model(standard: pd.DataFrame) -> np.ndarray:
    labels = (standard.obesity_rate > 35).astype(int)
    features = brute_force.scaled_codes(standard, standard, PREDICTORS)
    return brute_force.fit_logistic_newton(features, labels, balanced_weights(labels))


def test_balanced_logistic_matches_weighted_fit_on_training_rows(fitted, robust):
    rows, report_dir = fitted("logistic_balanced")
    train, test = split_train_test(rows)
    assert (rows.label == (robust.obesity_rate > 35)).all()
    np.testing.assert_allclose(rows.weight, balanced_weights(rows.label))
    features = brute_force.scaled_codes(robust.loc[train.index], robust, PREDICTORS)
    coefficients = brute_force.fit_logistic_newton(
        features[rows.split == "train"], train.label, train.weight
    )
    expected = brute_force.sigmoid(brute_force.with_intercept(features) @ coefficients)
    np.testing.assert_allclose(rows.probability, expected, atol=1e-4)
    assert (rows.prediction == (rows.probability > 0.4)).all()
    assert read_scores(report_dir)["accuracy"] == pytest.approx(
        (test.label == test.prediction).mean()
    )
    assert read_report(report_dir, "confusion_matrix").row_count.sum() == len(test)


def test_logistic_coefficients_converge(spark, data_dir, standard):
    coefficients = dict(models.logistic_coefficients(spark, data_dir).collect())
    assert coefficients == pytest.approx(
        dict(zip(["intercept", *PREDICTORS], fit_reference_model(standard))), abs=2e-4
    )


def test_constant_feature_has_zero_coefficient_and_importance(spark, tmp_path):
    rates = {"a": [20.0, 30.0, 31.0, 40.0], "b": [25.0, 41.0, 42.0]}
    rows = [
        make_estimate(row_id=int(rate), income=income, data_value=rate)
        for income in rates
        for rate in rates[income]
    ]
    data_dir = write_tables(tmp_path, survey_rows=rows)
    coefficients = dict(models.logistic_coefficients(spark, data_dir).collect())
    assert coefficients.pop("income") == pytest.approx(np.log(6), abs=1e-4)
    assert coefficients.pop("intercept") == pytest.approx(np.log(4 / 9), abs=1e-4)
    assert set(coefficients.values()) == {0.0}
    assert models.forest_feature_importances(spark, data_dir).collect() == [
        ("income", 1.0, 1),
        ("education", 0.0, 2),
        ("race_ethnicity", 0.0, 3),
    ]


def test_saved_classifier_feed_scores_match_reference_fit_on_archive(
    spark, data_dir, standard
):
    scored = (
        to_pandas(models.saved_model_scoring(spark, data_dir))
        .set_index("record_id")
        .sort_index()
    )
    feed = (
        sql_to_pandas(standard_sql("survey_feed", "record_id"), data_dir)
        .set_index("row_id")
        .sort_index()
    )
    assert scored.index.tolist() == feed.index.tolist()
    features = brute_force.with_intercept(
        brute_force.scaled_codes(standard, feed, PREDICTORS)
    )
    assert features.max() > 1, "the feed should hold categories that the archive lacks"
    np.testing.assert_allclose(
        scored.probability,
        brute_force.sigmoid(features @ fit_reference_model(standard)),
        rtol=1e-3,
    )
    assert scored.label.tolist() == (feed.obesity_rate > 35).tolist()
    assert (scored.prediction == (scored.probability > 0.4)).all()


def test_mixed_kmeans_cost_is_near_optimal(fitted, robust):
    rows, report_dir = fitted("kmeans_mixed")
    assert (
        rows.edu_index
        == brute_force.frequency_codes(robust.education, robust.education)
    ).all()
    assert (
        rows.state_index == brute_force.frequency_codes(robust.state, robust.state)
    ).all()
    features = rows[["obesity_rate", "edu_index", "state_index"]]
    points = (
        (features - features.min()) / (features.max() - features.min())
    ).to_numpy()
    assert set(rows.cluster) == {0, 1, 2}
    assert brute_force.cluster_cost(
        points, rows.cluster
    ) <= 1.05 * brute_force.min_cluster_cost(points, 3)
    profile = (
        read_report(report_dir, "cluster_profile").set_index("cluster").sort_index()
    )
    np.testing.assert_allclose(
        profile.filter(like="mean"), features.groupby(rows.cluster).mean()
    )
    assert 0 < read_scores(report_dir)["silhouette"] < 1


def test_linear_model_predicts_training_mean_per_education_level(fitted):
    rows, report_dir = fitted("linear_education_levels")
    train, test = split_train_test(rows, 0.3)
    means = train.groupby("education").obesity_rate.mean()
    np.testing.assert_allclose(rows.prediction, rows.education.map(means))
    assert read_scores(report_dir)["mae"] == pytest.approx(
        (test.obesity_rate - test.prediction).abs().mean()
    )
    assert len(read_report(report_dir, "coefficients")) == len(means)
    chart = read_report(report_dir, "actual_vs_predicted").sort_values("position")
    np.testing.assert_allclose(
        chart.mean_actual, test.groupby("education").obesity_rate.mean()
    )


def test_forest_accuracy_is_close_to_per_group_majority_class(fitted, standard):
    rows, report_dir = fitted("forest_rate_band")
    train, test = split_train_test(rows)
    assert (rows.band == bands(standard.obesity_rate)).all()
    assert rows.prediction.isin(BANDS).all()
    assert rows.groupby(list(GROUPS)).prediction.nunique().eq(1).all()
    best_accuracy = pd.crosstab([train[name] for name in GROUPS], train.band).max(
        axis=1
    ).sum() / len(train)
    assert (train.band == train.prediction).mean() >= best_accuracy - 0.02
    assert read_scores(report_dir)["accuracy"] == pytest.approx(
        (test.band == test.prediction).mean()
    )
    assert read_report(report_dir, "importances").importance.is_monotonic_decreasing


def test_feature_importances_approximate_fully_grown_tree(spark, data_dir, standard):
    ranked = (
        to_pandas(models.forest_feature_importances(spark, data_dir))
        .sort_values("position")
        .set_index("feature")
    )
    counts = pd.crosstab(
        [standard[name] for name in GROUPS], bands(standard.obesity_rate)
    )
    assert (
        ranked.position.tolist() == [1, 2, 3]
        and ranked.importance.is_monotonic_decreasing
    )
    assert ranked.importance.sum() == pytest.approx(1)
    assert (
        ranked.importance - brute_force.greedy_tree_importances(counts)
    ).abs().max() <= 0.1


def test_svm_is_additive_with_near_minimal_hinge_loss(fitted, standard):
    rows, report_dir = fitted("svm_high_rate")
    train, test = split_train_test(rows)
    assert (rows.label == (standard.obesity_rate >= 30)).all()
    assert (rows.prediction == (rows.margin > 0)).all()
    indicators = pd.get_dummies(train[list(GROUPS)]).to_numpy(float)
    np.testing.assert_allclose(
        indicators @ np.linalg.lstsq(indicators, train.margin)[0],
        train.margin,
        atol=1e-9,
    )
    min_loss = brute_force.min_hinge_cost(indicators, train.label == 1, penalty=0.0)
    assert brute_force.hinge_loss(
        train.margin, train.label == 1
    ) <= min_loss + 0.15 * len(train)
    assert read_scores(report_dir)["weighted_recall"] == pytest.approx(
        (test.label == test.prediction).mean()
    )


def test_suite_scores_match_individual_models(
    spark, data_dir, fitted, robust, tmp_path
):
    suite = to_pandas(models.demographic_model_suite(spark, data_dir, str(tmp_path)))
    assert set(suite.model) == set(MODELS)
    assert len(read_report(tmp_path, "cleaned")) == len(robust)
    for name, scores in suite.groupby("model"):
        rows, report_dir = fitted(name)
        assert set(scores.input_rows) == {len(rows)}
        assert dict(zip(scores.metric, scores.value)) == pytest.approx(
            read_scores(report_dir)
        )
    assert set(read_report(tmp_path, "kmeans_mixed/scatter").cluster) == {0, 1, 2}


def test_suite_runs_only_selected_models(spark, odd_dir, tmp_path):
    scores = run_demographic_suite(
        SURVEY_ROWS.read(spark, odd_dir), str(tmp_path), ["linear_education_levels"]
    )
    assert {(row.model, row.metric) for row in scores.collect()} == {
        ("linear_education_levels", metric) for metric in ("rmse", "mae", "r2")
    }


@pytest.mark.parametrize("count", [0, 1])
def test_suite_handles_too_few_rows(spark, tmp_path, count):
    data_dir = write_tables(tmp_path, survey_rows=[make_estimate(row_id=1)][:count])
    suite = to_pandas(models.demographic_model_suite(spark, data_dir))
    assert len(suite) == 16 and set(suite.input_rows) == {count}
    assert suite.value[suite.metric.isin(["r2", "silhouette"])].isna().all()


def make_rates_df(spark, num_rows: int):
    """Build a DataFrame in which education alone determines the rate band."""
    group_exprs = (
        f"string(id % {cardinality}) AS {name}"
        for name, cardinality in zip(GROUPS, (3, 1, 1))
    )
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id AS row_id", "27D + id % 3 * 5 AS obesity_rate", *group_exprs
    )


def test_feature_importances_checkpoint_less_than_one_byte_per_row(spark):
    ranked, checkpoint_bytes = costs.measure_checkpoint_bytes(
        spark, lambda: band_feature_importances(make_rates_df(spark, 1_000_000))
    )
    assert tuple(ranked.first()) == ("education", 1.0, 1)
    assert 0 < checkpoint_bytes < 1_000_000


def test_forest_task_count_does_not_grow_with_rows_per_group(spark):
    run, max_tasks = costs.measure_max_stage_tasks(
        spark, lambda: MODELS["forest_rate_band"](make_rates_df(spark, 1_000_000))
    )
    assert max_tasks <= max(8, spark.sparkContext.defaultParallelism)
    assert run.predictions.where("prediction = band").count() == 1_000_000


def test_forest_fits_and_scores_in_single_pass(spark, tmp_path):
    rates_df = make_rates_df(spark, 3_000)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    MODELS["forest_rate_band"](
        rates_df.mapInArrow(count_rows, rates_df.schema)
    ).publish(str(tmp_path))
    assert rows_read.value == 3_000
    assert read_scores(tmp_path)["accuracy"] == 1
