"""Tests for the general-purpose models on small synthetic datasets with known solutions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from prevalens.kernels import trees
from prevalens.models.forest import (
    MAX_TREE_DEPTH,
    ForestSettings,
    fit_forest_classifier,
    fit_forest_regressor,
)
from prevalens.models.kmeans import (
    KMeans,
    run_lloyd_step,
    fit_best_of_starts,
    fit_kmeans,
    run_iterations,
    build_weighted_points,
)
from prevalens.models.linear import LevelMeans, fit_least_squares
from prevalens.models.logistic import fit_logistic
from prevalens.models.solver_input import count_cells
from prevalens.models.svm import CategorySvm, PairwiseSvm, fit_svm
from prevalens.sources.tables import create_small_df
from tests import brute_force
from tests.comparison import to_pandas
from tests.costs import measure_checkpoint_bytes

SMALL_FOREST = ForestSettings(trees=15, max_depth=8, seed=3)


def points(spark, values):
    return create_small_df(spark, zip(values), "x double")


def test_least_squares_recovers_coefficients_with_large_feature_offset(spark):
    features_df = spark.range(50).selectExpr("1e6 + sin(id) AS a", "cos(id) / 1e3 AS b")
    df = features_df.selectExpr("*", "2 * (a - 1e6) - 500 * b AS y")
    model = fit_least_squares(df, ["a", "b"], "y")
    assert model.is_unique and (
        model.intercept,
        *model.weights.values(),
    ) == pytest.approx((-2e6, 2, -500))


@pytest.mark.parametrize("second", ["0.1 * a + 7", "0.3D"])
def test_least_squares_fits_rank_deficient_features(spark, second):
    df = (
        spark.range(20)
        .selectExpr("sin(id) AS a")
        .selectExpr("a", f"{second} AS b", "3 * a + 1 AS y")
    )
    model = fit_least_squares(df, ["a", "b"], "y")
    fitted_pdf = to_pandas(df.withColumn("fitted", model.score()))
    assert not model.is_unique
    np.testing.assert_allclose(fitted_pdf.fitted, fitted_pdf.y, atol=1e-9)


def test_level_means_predicts_baseline_mean_for_unseen_level(spark):
    df = create_small_df(
        spark,
        [("a", 1.0), ("a", 3.0), ("b", 5.0), ("c", 9.0)],
        "level string, y double",
    )
    model = LevelMeans.fit(df, "level", "y")
    assert sorted(model.coefficients().collect()) == [
        ("intercept", 9, 1),
        ("level=a", -7, 2),
        ("level=b", -4, 1),
    ]
    assert dict(
        model.predict(create_small_df(spark, zip("aq"), "level string")).collect()
    ) == {"a": 2, "q": 9}


def test_logistic_fit_on_aggregated_rows_matches_raw_rows(spark):
    df = spark.range(300).selectExpr("id % 4 AS x", "int(id % 4 + id % 5 > 3) AS label")
    model = fit_logistic(
        count_cells(df, ["x", "label"]), ["x"], "label", "rows", penalty=5.0
    )
    expected = brute_force.fit_logistic_newton(
        to_pandas(df).x, to_pandas(df).label, penalty=5.0
    )
    assert (model.intercept, model.weights["x"]) == pytest.approx(expected, abs=1e-4)


def test_logistic_fit_gives_constant_feature_zero_weight(spark):
    weighted_rows = [
        (7.0, 0.0, 0, 3),
        (7.0, 0.0, 1, 1),
        (7.0, 1.0, 0, 1),
        (7.0, 1.0, 1, 3),
    ]
    model = fit_logistic(
        create_small_df(spark, weighted_rows, "c double, x double, y int, n long"),
        ["c", "x"],
        "y",
        "n",
    )
    assert model.intercept == pytest.approx(-np.log(3))
    assert model.weights == pytest.approx({"c": 0, "x": np.log(9)})


def test_pairwise_svm_classifies_linearly_separable_data(spark):
    df = spark.range(90).selectExpr("id % 3 * 2 AS x", "int(id % 3) AS label")
    assert (
        PairwiseSvm.fit(df, ["x"], "label", 3)
        .predict(df)
        .where("prediction <> label")
        .isEmpty()
    )


def test_pairwise_svm_skips_pairs_with_missing_class(spark):
    df = spark.range(20).selectExpr("id % 2 * 2 AS x", "int(id % 2 + 1) AS label")
    predictions_pdf = to_pandas(PairwiseSvm.fit(df, ["x"], "label", 3).predict(df))
    assert predictions_pdf[["margin_01", "margin_02"]].isna().all(axis=None)
    assert (predictions_pdf.prediction == predictions_pdf.label).all()
    np.testing.assert_allclose(
        predictions_pdf.margin_12, predictions_pdf.x - 1, atol=1e-6
    )


def test_svm_cost_is_near_optimal_with_multiple_features(spark):
    features_df = spark.range(60).selectExpr(
        "sin(id) AS a", "cos(3 * id) AS b", "sin(7 * id) AS noise"
    )
    df = features_df.selectExpr("*", "int(a + b + noise > 0) AS label")
    model = fit_svm(df, ["a", "b"], "label")
    scored_pdf = to_pandas(df.withColumn("margin", model.score()))
    cost = (
        brute_force.hinge_loss(scored_pdf.margin, scored_pdf.label == 1)
        + sum(w * w for w in model.weights.values()) / 2
    )
    assert cost <= 1.05 * brute_force.min_hinge_cost(
        scored_pdf[["a", "b"]], scored_pdf.label == 1, penalty=1.0
    )


def test_svm_cost_is_optimal_with_many_weighted_rows(spark):
    df = spark.range(12_000).selectExpr("id div 2 AS x", "int(id % 2) AS label")
    df = df.selectExpr("*", "IF(label = 1, 1 + x div 1500, 4 - x div 2000) AS rows")
    model = fit_svm(df, ["x"], "label", "rows")
    scored_pdf = to_pandas(df.withColumn("margin", model.score()))
    expanded_pdf = scored_pdf.loc[scored_pdf.index.repeat(scored_pdf.rows)]
    cost = (
        brute_force.hinge_loss(expanded_pdf.margin, expanded_pdf.label == 1)
        + model.weights["x"] ** 2 / 2
    )
    assert cost <= 1.000001 * brute_force.min_hinge_cost(
        expanded_pdf.x, expanded_pdf.label == 1, penalty=1.0
    )


def test_unseen_category_does_not_contribute_to_svm_margin(spark):
    df = spark.range(60).selectExpr(
        "IF(id % 3 = 0, 'rare', '') AS kind", "'x' AS other", "int(id % 3 > 0) AS label"
    )
    model = CategorySvm.fit(df, ["kind", "other"], "label")
    assert model.predict(df).where("prediction <> label").isEmpty()
    unseen_df = create_small_df(spark, [("new", "new")], "kind string, other string")
    assert model.predict(unseen_df).first().margin == model.intercept


def test_forest_classifier_learns_categorical_splits(spark):
    features_df = spark.range(3_000).selectExpr(
        "id", "id % 5 AS a", "id % 3 AS b", "id % 2 AS noise"
    )
    df = features_df.selectExpr("*", "int(a IN (1, 3)) + int(b = 1) AS label")
    forest = fit_forest_classifier(df, ["a", "b", "noise"], "label", "id", SMALL_FOREST)
    assert forest.predict(df).where("NOT prediction <=> label").isEmpty()
    assert (
        sum(forest.importances.values()) == pytest.approx(1)
        and forest.importances["noise"] < 0.02
    )
    unseen_df = create_small_df(spark, [(5, 3, 2)], "a bigint, b bigint, noise bigint")
    assert forest.predict(unseen_df).first().prediction in (0, 1, 2)


def test_forest_classifier_predicts_binary_labels(spark):
    df = spark.range(200).selectExpr("id", "id % 4 AS kind", "int(id % 4 = 1) AS label")
    forest = fit_forest_classifier(df, ["kind"], "label", "id", SMALL_FOREST)
    assert forest.predict(df).where("prediction = label").count() == 200


def test_forest_regressor_learns_step_function_regardless_of_partitioning(spark):
    df = spark.range(2_000).selectExpr(
        "id", "id % 4 AS x", "0 AS constant", "id % 4 % 3 * 10 + sin(id) AS y"
    )
    forests = [
        fit_forest_regressor(
            df.repartition(n), ["x", "constant"], "y", "id", SMALL_FOREST
        )
        for n in (1, 7)
    ]
    first, second = (
        dict(forest.predict(df).select("x", "prediction").distinct().collect())
        for forest in forests
    )
    assert first == second == pytest.approx({0: 0, 1: 10, 2: 20, 3: 0}, abs=0.1)
    assert forests[0].importances == {"x": 1.0, "constant": 0.0}


def test_forest_predicts_mean_of_frequent_category_in_high_cardinality_feature(spark):
    codes_df = spark.range(13_000).selectExpr(
        "id", "IF(id < 12000, id div 2, 2500) AS code"
    )
    df = codes_df.selectExpr(
        "*", "IF(code = 2500, 40, 33 + 9 * sin(code)) + sin(id) AS rate"
    )
    forest = fit_forest_regressor(
        df,
        ["code"],
        "rate",
        "id",
        ForestSettings(trees=2, max_depth=MAX_TREE_DEPTH, seed=1),
    )
    frequent_pdf = to_pandas(forest.predict(df.where("code = 2500")))
    assert (
        abs(frequent_pdf.prediction[0] - frequent_pdf.rate.mean())
        <= 0.1 + frequent_pdf.rate.sem()
    )


def test_forest_checkpoint_size_does_not_grow_with_row_count(spark):
    df = spark.range(200_000).selectExpr(
        "id", "id % 5 AS kind", "int(id % 5 = 1) AS label"
    )
    forest, size_bytes = measure_checkpoint_bytes(
        spark, lambda: fit_forest_classifier(df, ["kind"], "label", "id", SMALL_FOREST)
    )
    assert forest.importances == {"kind": 1.0}
    assert 0 < size_bytes < 200_000


def test_forest_fit_on_aggregated_rows_matches_raw_rows(spark):
    df = spark.range(500).selectExpr(
        "id", "nullif(id % 7, 0) AS a", "id % 4 AS b", "pmod(hash(id), 3) AS label"
    )
    counts_df = df.groupBy("a", "b", "label").agg(
        F.min("id").alias("id"), F.count("*").alias("rows")
    )
    unweighted_forest = fit_forest_classifier(
        df, ["a", "b"], "label", "id", SMALL_FOREST
    )
    weighted_forest = fit_forest_classifier(
        counts_df, ["a", "b"], "label", "id", SMALL_FOREST, "rows"
    )
    assert weighted_forest.importances == unweighted_forest.importances
    assert set(weighted_forest.predict(df).collect()) == set(
        unweighted_forest.predict(df).collect()
    )


def test_tree_on_aggregated_rows_matches_greedy_tree_on_raw_rows():
    rng = np.random.default_rng(5)
    codes = rng.integers(0, [6, 4, 3], (20_000, 3))
    labels = rng.integers(0, 3, 20_000)
    counts = pd.crosstab(list(codes.T), labels)
    distinct_codes = np.column_stack(counts.index.codes)
    sums = np.column_stack([counts.sum(axis=1), counts])
    tree = trees.grow_tree(distinct_codes, sums, 3, MAX_TREE_DEPTH, rng)
    expected_tree = trees.grow_tree(
        codes,
        np.column_stack([np.ones(len(codes)), np.eye(3)[labels]]),
        3,
        MAX_TREE_DEPTH,
        rng,
    )
    np.testing.assert_equal(tree, expected_tree)
    np.testing.assert_allclose(
        tree["gains"] / tree["gains"].sum(), brute_force.greedy_tree_importances(counts)
    )
    leaves = trees.find_leaves(
        distinct_codes, tree["feature"], tree["child"], tree["apart"]
    )
    np.testing.assert_allclose(tree["means"][leaves], sums[:, 1:] / sums[:, :1])


@pytest.mark.parametrize(
    ("values", "centres"),
    [
        ([], []),
        ([0.1] * 7, [0.1]),
        ([0.1] * 7 + [0.7] * 3, [0.1, 0.7]),
        ([0.0, 1e-6, 1e-6, 1e3], [0.0, 1e-6, 1e3]),
        ([0.0, 2.0, 10.0, 12.0, 30.0], [1.0, 11.0, 30.0]),
    ],
)
def test_kmeans_caps_cluster_count_at_distinct_point_count(spark, values, centres):
    assert fit_kmeans(
        points(spark, values), ["x"], 3, seed=1
    ).centres.ravel().tolist() == pytest.approx(centres)


def test_kmeans_selects_slow_converging_start_with_lower_final_cost(spark, caplog):
    # One start has already converged with a centre on the outlier. The other converges slowly to a lower cost.
    weighted_points = build_weighted_points(
        points(spark, [*np.linspace(0, 100, 1_001), 400.0]), ["x"]
    )
    converged_start, slow_start = (
        KMeans(["x"], np.array(centres)[:, None])
        for centres in ([25, 75, 400.0], [0, 0.1, 0.2])
    )
    converged_cost = run_lloyd_step(weighted_points, [converged_start])[0].cost
    assert run_iterations(weighted_points, slow_start, 6).cost > converged_cost
    best_model = fit_best_of_starts(weighted_points, [converged_start, slow_start])
    assert (
        run_lloyd_step(weighted_points, [best_model])[0].cost < converged_cost
        and best_model.unsettled_starts == 0
    )

    capped_model = fit_best_of_starts(
        weighted_points, [converged_start, slow_start], max_iterations=2
    )
    assert (
        capped_model.unsettled_starts == 1
        and "1 of 2 k-means starts did not settle" in caplog.text
    )
    assert capped_model.centres.ravel().tolist() == [25, 75, 400]


def test_kmeans_reassigns_weighted_point_to_escape_local_minimum(spark):
    stalled_model = KMeans(["x"], np.array([[2.0], [7.0]]))
    weighted_points = build_weighted_points(points(spark, [0.0, 4.0, 7.0] * 5), ["x"])
    assert not run_lloyd_step(weighted_points, [stalled_model])[0].shifts.any()
    assert fit_best_of_starts(
        weighted_points, [stalled_model]
    ).centres.ravel().tolist() == [0, 5.5]


def test_kmeans_keeps_empty_cluster_centre_and_breaks_ties_by_lowest_index(spark):
    last_step = run_iterations(
        build_weighted_points(points(spark, [1.0, 1.0]), ["x"]),
        KMeans(["x"], np.array([[0.0], [2.0]])),
        5,
    )
    assert last_step.sizes.tolist() == [2, 0]
    assert last_step.moved.centre_table(spark).collect() == [(0, 1.0), (1, 2.0)]
