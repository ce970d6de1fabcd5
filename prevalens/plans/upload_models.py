"""Fit the five demographic models independently per uploaded file, processing all files in one job.

The input contains cleaned rows with their ``file_id`` and should be staged. Per-level means are plain
aggregations. For the other models, Spark pre-aggregates each file into cells (distinct value combinations
with row counts) and distributes the files across tasks, so task load depends on a file's cardinality
rather than its row count. All metrics are aggregated by file. Train/test splits are derived from row
content, so no file affects another's results.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.functions.labels import level_name
from prevalens.kernels import small_fits
from prevalens.models.linear import baseline_level, level_aggregates
from prevalens.models.solver_input import count_cells
from prevalens.operators.classification_scores import METRICS, ClassCounts
from prevalens.operators.cluster_scores import cluster_profile, silhouette
from prevalens.operators.lookup import join_lookup
from prevalens.operators.regression_scores import (
    actual_vs_predicted,
    regression_metrics,
)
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
from prevalens.plans.demographic_models import (
    CLUSTER_SEED,
    NUM_CLUSTERS,
    FOREST_SETTINGS,
    LINEAR_TEST_SHARE,
    SVM_ITERATIONS,
)
from prevalens.plans.high_rate_classifier import PREDICTORS, DECISION_THRESHOLD
from prevalens.plans.model_run import ModelRun, Report, score_report
from prevalens.sources.scratch import (
    Measured,
    checkpoint_with_metrics,
    stage_as_parquet,
)

FILE_KEYS = ["file_id"]
_LOGISTIC_ITERATIONS = 100
_KMEANS_RESTARTS = 10
_SCALED_FEATURES = ["obesity_rate_scaled", "education_scaled", "state_scaled"]
# Sending a group to Python costs as much as fitting a small file, so batch files into groups of about this many rows.
_ROWS_PER_BATCH = 5_000
_BATCHES_PER_TASK = 16

# A fit function takes one file's cell columns and the training row count per cell, and returns the new columns.
_ColumnArrays = dict[str, np.ndarray]
_FitFunction = Callable[[_ColumnArrays, np.ndarray], dict]


def _fit_each_file(
    df: DataFrame, cell_columns: Sequence[str], fit: _FitFunction, result_schema: str
) -> tuple[Measured, DataFrame]:
    """Fit one model per file. Return the scored cells with their row counts, and ``df`` joined to the results."""
    keys = [*FILE_KEYS, *cell_columns]

    def fit_batch(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.drop(columns="_bundle").sort_values(keys)
        weights = (batch["rows"] * (batch.get("split", TRAIN) == TRAIN)).to_numpy(float)
        columns = {name: batch[name].to_numpy() for name in (*cell_columns, "rows")}
        file_indices = [
            idx
            for idx in batch.groupby(FILE_KEYS, dropna=False).indices.values()
            if weights[idx].any()
        ]
        if not file_indices:
            return pd.DataFrame()
        results = [
            fit({name: values[idx] for name, values in columns.items()}, weights[idx])
            for idx in file_indices
        ]
        result_columns = {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }
        return batch.iloc[np.concatenate(file_indices)].assign(**result_columns)

    # Fitting is compute-heavy despite the small input, so partitions must not be coalesced by size.
    min_partitions = math.ceil(df.count() / (_ROWS_PER_BATCH * _BATCHES_PER_TASK))
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, min_partitions
    )
    counts_df = count_cells(df, keys)
    batched_df = counts_df.withColumn(
        "_bundle", F.pmod(F.hash(*FILE_KEYS), F.lit(num_partitions * _BATCHES_PER_TASK))
    )
    batches = batched_df.repartitionById(num_partitions, "_bundle").groupBy("_bundle")
    scored = checkpoint_with_metrics(
        batches.applyInPandas(fit_batch, f"{counts_df.schema.toDDL()}, {result_schema}")
    )
    return scored, join_lookup(
        df,
        scored.select(*(name for name in scored.table.columns if name != "rows")),
        keys,
    )


def _run_classifier(
    labelled_df: DataFrame,
    features: Sequence[str],
    fit: _FitFunction,
    result_schema: str,
) -> ModelRun:
    split_df = random_split(labelled_df, "row_id", TEST_SHARE, SEED)
    scored, predictions_df = _fit_each_file(
        split_df, [*features, "label", "split"], fit, f"{result_schema}, prediction int"
    )
    counts = ClassCounts.of(
        filter_test_rows(scored.table), "label", "prediction", FILE_KEYS, "rows"
    )
    reports = {
        "scores": score_report(counts.metrics, METRICS, FILE_KEYS),
        "confusion_matrix": Report(
            counts.confusion_matrix, ["actual_class", "predicted_class"]
        ),
    }
    return ModelRun(scored.table, predictions_df, reports)


def logistic_balanced(cleaned: DataFrame) -> ModelRun:
    """Predict whether the rate exceeds 35 using class-weighted logistic regression.

    Class weights use all rows of the file; everything else is fitted on its training rows.
    """

    def fit(cells: _ColumnArrays, weights: np.ndarray) -> dict:
        codes = small_fits.encode_by_frequency(
            np.column_stack([cells[name] for name in PREDICTORS]), weights
        )
        labels = cells["label"]
        class_weights = cells["rows"].sum() / (
            2 * np.bincount(labels, cells["rows"])[labels]
        )
        features = small_fits.min_max_scale(codes, weights)
        probabilities = small_fits.logistic_probabilities(
            features, labels, weights * class_weights, _LOGISTIC_ITERATIONS
        )
        return {
            "probability": probabilities,
            "prediction": (probabilities > DECISION_THRESHOLD).astype(int),
        }

    return _run_classifier(
        cleaned.withColumn("label", above_35_label()),
        PREDICTORS,
        fit,
        "probability double",
    )


def svm_high_rate(cleaned: DataFrame) -> ModelRun:
    """Predict whether the rate is at least 30 from education, income and race/ethnicity using a linear SVM."""

    def fit(cells: _ColumnArrays, weights: np.ndarray) -> dict:
        codes = small_fits.encode_by_frequency(
            np.column_stack([cells[name] for name in GROUPS]), weights
        )
        margins = small_fits.hinge_margins(
            codes, cells["label"], weights, SVM_ITERATIONS
        )
        return {"margin": margins, "prediction": (margins > 0).astype(int)}

    return _run_classifier(
        cleaned.withColumn("label", at_least_30_label()), GROUPS, fit, "margin double"
    )


def forest_rate_band(cleaned: DataFrame) -> ModelRun:
    """Predict the index of the rate band (low, medium or high) using a 200-tree random forest."""
    forest_params = (
        FOREST_SETTINGS.trees,
        FOREST_SETTINGS.max_depth,
        FOREST_SETTINGS.seed,
    )

    def fit(cells: _ColumnArrays, weights: np.ndarray) -> dict:
        codes = small_fits.encode_by_frequency(
            np.column_stack([cells[name] for name in GROUPS]), weights
        )
        bands, importances = small_fits.fit_predict_forest(
            codes, cells["label"], weights, *forest_params
        )
        return {
            "importances": [dict(zip(GROUPS, importances))] * len(bands),
            "prediction": bands,
        }

    run = _run_classifier(
        cleaned.withColumn("label", band_number()),
        GROUPS,
        fit,
        "importances map<string, double>",
    )
    get_importances = run.model.select(
        *FILE_KEYS, F.explode("importances").alias("feature", "importance")
    ).distinct
    return replace(
        run,
        reports={**run.reports, "importances": Report(get_importances, ["feature"])},
    )


def kmeans_mixed(cleaned: DataFrame) -> ModelRun:
    """Run k-means (k=3) per file on rate, education code and state code, each min-max scaled to [0, 1]."""

    def fit(cells: _ColumnArrays, weights: np.ndarray) -> dict:
        codes = small_fits.encode_by_frequency(
            np.column_stack([cells["education"], cells["state"]]), weights
        )
        points = small_fits.min_max_scale(
            np.column_stack([cells["obesity_rate"], codes]), weights
        )
        clusters = small_fits.kmeans_clusters(
            points, weights, NUM_CLUSTERS, _KMEANS_RESTARTS, CLUSTER_SEED
        )
        return dict(
            zip(_SCALED_FEATURES, points.T),
            edu_index=codes[:, 0],
            state_index=codes[:, 1],
            cluster=clusters,
        )

    result_schema = ", ".join(
        [
            "edu_index int, state_index int, cluster int",
            *(f"{name} double" for name in _SCALED_FEATURES),
        ]
    )
    scored, clustered_df = _fit_each_file(
        cleaned, ["obesity_rate", "education", "state"], fit, result_schema
    )
    mean_aliases = {
        "obesity_rate": "mean_rate",
        "edu_index": "mean_edu_index",
        "state_index": "mean_state_index",
    }
    cluster_keys = [*FILE_KEYS, "cluster"]
    reports = {
        "scores": score_report(
            partial(silhouette, clustered_df, "cluster", list(mean_aliases), FILE_KEYS),
            ["silhouette"],
            FILE_KEYS,
        ),
        "cluster_profile": Report(
            partial(cluster_profile, clustered_df, "cluster", mean_aliases, FILE_KEYS),
            ["cluster"],
        ),
        "centres": Report(
            lambda: clustered_df.groupBy(cluster_keys)
            .avg(*_SCALED_FEATURES)
            .toDF(*cluster_keys, *_SCALED_FEATURES),
            ["cluster"],
        ),
    }

    def sample_scatter_points() -> DataFrame:
        return scatter_points(
            clustered_df,
            "edu_index",
            "obesity_rate",
            cluster_keys,
            "row_id",
            jitter=0.1,
        ).drop("row_id")

    return ModelRun(
        scored.table,
        clustered_df,
        reports,
        Report(sample_scatter_points, ["cluster", "draw_no"]),
    )


def linear_education_levels(cleaned: DataFrame) -> ModelRun:
    """Predict the rate as its education level's training mean. Unseen levels use the least frequent level's mean."""
    split_df = random_split(cleaned, "row_id", LINEAR_TEST_SHARE, SEED)
    keys = [*FILE_KEYS, "education"]
    level_stats = checkpoint_with_metrics(
        train_rows(split_df).groupBy(keys).agg(*level_aggregates("obesity_rate"))
    )
    baselines = checkpoint_with_metrics(
        level_stats.table.groupBy(FILE_KEYS).agg(
            baseline_level("education").alias("baseline")
        )
    )
    joined_df = join_lookup(
        join_lookup(split_df, level_stats.select(*keys, "mean"), keys),
        baselines,
        FILE_KEYS,
    )
    predictions_df = joined_df.withColumn(
        "prediction", F.coalesce("mean", "baseline.mean")
    ).drop("mean", "baseline")
    test_df = filter_test_rows(predictions_df)
    compute_metrics = partial(
        regression_metrics, test_df, "obesity_rate", "prediction", FILE_KEYS
    )
    compute_level_means = partial(
        actual_vs_predicted,
        test_df,
        "education",
        "obesity_rate",
        "prediction",
        FILE_KEYS,
    )

    def compute_coefficients() -> DataFrame:
        return join_lookup(level_stats.table, baselines, FILE_KEYS).selectExpr(
            *FILE_KEYS,
            "IF(education = baseline.level, 'intercept', 'education=' || education) AS term",
            "mean - IF(education = baseline.level, 0, baseline.mean) AS coefficient",
            "row_count",
        )

    reports = {
        "scores": score_report(compute_metrics, ["rmse", "mae", "r2"], FILE_KEYS),
        "coefficients": Report(compute_coefficients, ["term"]),
        "actual_vs_predicted": Report(compute_level_means, ["education"]),
    }
    return ModelRun(level_stats.table, predictions_df, reports)


MODELS: dict[str, Callable[[DataFrame], ModelRun]] = {
    "logistic_balanced": logistic_balanced,
    "kmeans_mixed": kmeans_mixed,
    "linear_education_levels": linear_education_levels,
    "forest_rate_band": forest_rate_band,
    "svm_high_rate": svm_high_rate,
}


def linear_test_errors(cleaned: DataFrame) -> DataFrame:
    """The test errors of :func:`linear_education_levels`, for each file that has both training and test rows."""
    test_df = filter_test_rows(linear_education_levels(cleaned).predictions)
    return regression_metrics(
        test_df, "obesity_rate", "prediction", FILE_KEYS
    ).withColumnRenamed("row_count", "test_rows")


def with_all_predictions(cleaned: DataFrame) -> DataFrame:
    """Add predictions from all five per-file models. They are null if a split leaves a file no training rows."""
    prediction = F.col("prediction")
    columns_by_model = {
        logistic_balanced: ["probability", prediction.alias("logistic_prediction")],
        svm_high_rate: ["margin", prediction.alias("svm_prediction")],
        forest_rate_band: [
            F.col("split").alias("shared_split"),
            level_name(prediction, BANDS).alias("predicted_band"),
        ],
        linear_education_levels: [
            F.col("split").alias("linear_split"),
            prediction.alias("predicted_rate"),
        ],
        kmeans_mixed: ["cluster"],
    }
    df = cleaned
    for run_model, columns in columns_by_model.items():
        df = stage_as_parquet(run_model(df).predictions.select(*df.columns, *columns))
    return df.withColumnRenamed("shared_split", "split")
