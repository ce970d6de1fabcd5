"""Five models of how location and demographic group relate to the obesity rate, fitted on standard-recipe data.

Each model scans its input more than once, so the input should be materialised first.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.functions.labels import level_name
from prevalens.models.forest import Forest, ForestSettings, fit_forest_classifier
from prevalens.models.kmeans import fit_kmeans
from prevalens.models.linear import LevelMeans
from prevalens.models.solver_input import count_cells
from prevalens.models.svm import CategorySvm
from prevalens.operators.classification_scores import METRICS, ClassCounts
from prevalens.operators.cluster_scores import cluster_profile, silhouette
from prevalens.operators.features import FeatureEncoder
from prevalens.operators.lookup import join_lookup
from prevalens.operators.regression_scores import (
    actual_vs_predicted,
    regression_metrics,
)
from prevalens.operators.reshaping import union_all
from prevalens.operators.sampling import (
    TRAIN,
    filter_test_rows,
    random_split,
    scatter_points,
    train_rows,
)
from prevalens.plans.definitions import (
    BANDS,
    GROUPS,
    SEED,
    TEST_SHARE,
    above_35_label,
    at_least_30_label,
    band_number,
)
from prevalens.plans.high_rate_classifier import (
    HighRateClassifier,
    counts_with_class_weights,
)
from prevalens.plans.model_run import ModelRun, Report, score_report
from prevalens.plans.recipes import clean_standard, drop_state_outliers
from prevalens.session import run_concurrently
from prevalens.sources.csv_tables import write_and_reload_csv
from prevalens.sources.scratch import checkpoint, stage_as_parquet

# The columns of the standard recipe that these models use.
MODEL_COLUMNS = ("row_id", "state", "obesity_rate", *GROUPS)

# Model-specific settings that override or extend the shared test fraction and seed.
NUM_CLUSTERS = 3
CLUSTER_SEED = 1
LINEAR_TEST_SHARE = 0.3
FOREST_SETTINGS = ForestSettings(trees=200, max_depth=20, seed=SEED)
SVM_ITERATIONS = 10


def _classifier_reports(scored_counts_df: DataFrame) -> dict[str, Report]:
    class_counts = ClassCounts.of(
        filter_test_rows(scored_counts_df), "label", "prediction", weight="rows"
    ).computed()
    return {
        "scores": score_report(class_counts.metrics, METRICS),
        "confusion_matrix": Report(
            class_counts.confusion_matrix, ["actual_class", "predicted_class"]
        ),
    }


def logistic_balanced(cleaned: DataFrame) -> ModelRun:
    """Fit a logistic regression for rates above 35. Class weights use all rows; the rest uses the training set."""
    split_df = random_split(
        cleaned.withColumn("label", above_35_label()), "row_id", TEST_SHARE, SEED
    )
    counts, class_weight = counts_with_class_weights(split_df, "split")
    model = HighRateClassifier.fit_cells(
        counts.where(F.col("split") == TRAIN), class_weight
    )
    reports = _classifier_reports(model.predict(counts.table))
    return ModelRun(
        model, model.predict(split_df.withColumn("weight", class_weight)), reports
    )


def kmeans_mixed(cleaned: DataFrame) -> ModelRun:
    """Fit k-means (k=3) on all rows using the rate, education code and state code, each scaled to [0, 1]."""
    encoder = FeatureEncoder.fit(cleaned, ["obesity_rate"], ["education", "state"])
    code_exprs = ["education_code AS edu_index", "state_code AS state_index"]
    features_df = stage_as_parquet(
        encoder.apply(cleaned).selectExpr(
            "row_id", "obesity_rate", *code_exprs, *encoder.features
        )
    )
    model = fit_kmeans(features_df, encoder.features, NUM_CLUSTERS, CLUSTER_SEED)
    clustered_df = model.predict(features_df).drop(*encoder.features)
    mean_aliases = {
        "obesity_rate": "mean_rate",
        "edu_index": "mean_edu_index",
        "state_index": "mean_state_index",
    }
    reports = {
        "scores": score_report(
            partial(silhouette, clustered_df, "cluster", list(mean_aliases)),
            ["silhouette"],
        ),
        "cluster_profile": Report(
            partial(cluster_profile, clustered_df, "cluster", mean_aliases), ["cluster"]
        ),
        "centres": Report(
            partial(model.centre_table, cleaned.sparkSession), ["cluster"]
        ),
    }

    def build_scatter() -> DataFrame:
        return scatter_points(
            clustered_df, "edu_index", "obesity_rate", ["cluster"], "row_id", jitter=0.1
        ).drop("row_id")

    return ModelRun(
        model, clustered_df, reports, Report(build_scatter, ["cluster", "draw_no"])
    )


def linear_education_levels(cleaned: DataFrame) -> ModelRun:
    """Fit a least-squares regression of the rate on the categorical education level, using a 70/30 split."""
    split_df = random_split(cleaned, "row_id", LINEAR_TEST_SHARE, SEED)
    model = LevelMeans.fit(train_rows(split_df), "education", "obesity_rate")
    predictions_df = model.predict(split_df)
    test_df = filter_test_rows(predictions_df)
    reports = {
        "scores": score_report(
            partial(regression_metrics, test_df, "obesity_rate", "prediction"),
            ["rmse", "mae", "r2"],
        ),
        "coefficients": Report(model.coefficients, ["term"]),
        "actual_vs_predicted": Report(
            partial(
                actual_vs_predicted, test_df, "education", "obesity_rate", "prediction"
            ),
            ["education"],
        ),
    }
    return ModelRun(model, predictions_df, reports)


def _fit_band_forest(labelled_df: DataFrame, weight_col: str | None = None) -> Forest:
    return fit_forest_classifier(
        labelled_df, GROUPS, "label", "row_id", FOREST_SETTINGS, weight_col
    )


def band_feature_importances(cleaned: DataFrame) -> DataFrame:
    """Rank education, income and race/ethnicity by feature importance in a random forest fitted on all rows."""
    return _fit_band_forest(
        cleaned.withColumn("label", band_number())
    ).ranked_importances(cleaned.sparkSession)


def forest_rate_band(cleaned: DataFrame) -> ModelRun:
    """Fit a 200-tree random forest for the low, medium or high band. Training and evaluation share one aggregation."""
    split_df = random_split(
        cleaned.withColumn("label", band_number()), "row_id", TEST_SHARE, SEED
    )
    grouped = split_df.groupBy(*GROUPS, "label", "split")
    counts_df = checkpoint(
        grouped.agg(F.count("*").alias("rows"), F.min("row_id").alias("row_id"))
    )
    model = _fit_band_forest(train_rows(counts_df), "rows")
    scored_df = checkpoint(model.predict(counts_df))
    predictions_df = join_lookup(
        split_df, scored_df.select(*GROUPS, "prediction").distinct(), GROUPS
    ).withColumns(
        {
            "band": level_name("label", BANDS),
            "prediction": level_name("prediction", BANDS),
        }
    )
    importances = Report(
        partial(model.ranked_importances, cleaned.sparkSession), ["feature"]
    )
    reports = {**_classifier_reports(scored_df), "importances": importances}
    return ModelRun(model, predictions_df.drop("label"), reports)


def svm_high_rate(cleaned: DataFrame) -> ModelRun:
    """Fit a linear SVM that predicts rates of 30 or more from education, income and race/ethnicity."""
    split_df = random_split(
        cleaned.withColumn("label", at_least_30_label()), "row_id", TEST_SHARE, SEED
    )
    counts_df = checkpoint(count_cells(split_df, [*GROUPS, "label", "split"]))
    model = CategorySvm.fit(
        train_rows(counts_df), GROUPS, "label", "rows", SVM_ITERATIONS
    )
    return ModelRun(
        model, model.predict(split_df), _classifier_reports(model.predict(counts_df))
    )


MODELS: dict[str, Callable[[DataFrame], ModelRun]] = {
    "logistic_balanced": logistic_balanced,
    "kmeans_mixed": kmeans_mixed,
    "linear_education_levels": linear_education_levels,
    "forest_rate_band": forest_rate_band,
    "svm_high_rate": svm_high_rate,
}
# The suite removes per-state outliers for these models; the others use all cleaned rows.
OUTLIER_FILTERED_MODELS = ("logistic_balanced", "kmeans_mixed")


def run_demographic_suite(
    raw_df: DataFrame, output_dir: str, models: Sequence[str] = tuple(MODELS)
) -> DataFrame:
    """Clean the raw data once, fit the selected models concurrently and compare their scores.

    The outlier-filtered data is written to ``<output_dir>/cleaned`` as CSV and read back for the models that use it.
    Each model's reports and chart data go to ``<output_dir>/<model>``. Returns one row per model and metric.
    """
    spark = raw_df.sparkSession
    cleaned_df = stage_as_parquet(clean_standard(raw_df))

    def fit_models(names: Sequence[str], df: DataFrame) -> list[DataFrame]:
        input_row_count = F.lit(df.count()).cast("bigint").alias("input_rows")

        def run_model(name: str) -> DataFrame:
            scores_df = (
                MODELS[name](df)
                .with_scatter()
                .publish(f"{output_dir}/{name}")["scores"]
            )
            return scores_df.select(
                F.lit(name).alias("model"), "metric", input_row_count, "value"
            )

        return run_concurrently(spark, *(partial(run_model, name) for name in names))

    def stage_without_outliers() -> DataFrame:
        return stage_as_parquet(
            write_and_reload_csv(
                drop_state_outliers(cleaned_df), f"{output_dir}/cleaned"
            ).select(*MODEL_COLUMNS)
        )

    filtered_models = [name for name in models if name in OUTLIER_FILTERED_MODELS]
    unfiltered_models = [name for name in models if name not in OUTLIER_FILTERED_MODELS]
    filtered_scores, unfiltered_scores = run_concurrently(
        spark,
        lambda: (
            fit_models(filtered_models, stage_without_outliers())
            if filtered_models
            else []
        ),
        lambda: fit_models(unfiltered_models, cleaned_df.select(*MODEL_COLUMNS)),
    )
    return union_all(filtered_scores + unfiltered_scores)
