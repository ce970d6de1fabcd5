"""Tests comparing model evaluation metrics with MLlib's evaluators."""

import pytest
from pyspark.ml.evaluation import (
    ClusteringEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)

from prevalens.models.solver_input import count_cells, with_feature_vector
from prevalens.operators.classification_scores import METRICS, ClassCounts
from prevalens.operators.cluster_scores import silhouette
from prevalens.operators.regression_scores import regression_metrics
from prevalens.operators.scaling import apply_scales, fit_min_max
from tests.comparison import assert_same_rows


@pytest.fixture
def classified(spark):
    return spark.range(200).selectExpr(
        "double(id % 3) AS label", "double(id % 7 % 2) AS prediction"
    )


def test_regression_metrics(spark):
    df = spark.range(100).selectExpr(
        "30 + 5 * sin(id) AS label", "30 + 4 * sin(id + 0.3) AS prediction"
    )
    actual = regression_metrics(df, "label", "prediction").first()
    for metric in ("rmse", "mae", "r2"):
        assert actual[metric] == pytest.approx(
            RegressionEvaluator(metricName=metric).evaluate(df)
        )


def test_classification_metrics_with_never_predicted_class(classified):
    actual = ClassCounts.of(classified, "label", "prediction").metrics().first()
    for metric, mllib_metric in zip(
        METRICS, ["accuracy", "weightedPrecision", "weightedRecall", "f1"]
    ):
        assert actual[metric] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=mllib_metric).evaluate(
                classified
            )
        )


def test_classification_report_on_aggregated_rows_matches_raw_rows(classified):
    counts_df = count_cells(classified, ["label", "prediction"])
    assert_same_rows(
        ClassCounts.of(counts_df, "label", "prediction", weight="rows").report(),
        ClassCounts.of(classified, "label", "prediction").report(),
    )


@pytest.mark.parametrize("k", [3, 20])
def test_silhouette_with_singleton_cluster(spark, k):
    df = spark.range(90).selectExpr(
        f"IF(id = 0, 50, int(id % {k})) AS prediction",
        f"id % {k} * 2 + sin(id) AS x",
        "100 * cos(id) AS y",
    )
    scaled_df = with_feature_vector(
        apply_scales(df, fit_min_max(df, ["x", "y"])), ["x", "y"]
    )
    expected = ClusteringEvaluator().evaluate(scaled_df)
    assert silhouette(df, "prediction", ["x", "y"]).first() == pytest.approx(
        (90, k + 1, expected)
    )
