"""Six models of how education alone relates to the obesity rate, fitted on basic-recipe data.

Five of them take an :class:`EducationTable`; k-means takes the output of :func:`standardise_rate`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import sql_array
from prevalens.functions.labels import equal_width_label, threshold_label
from prevalens.models.forest import MAX_TREE_DEPTH, ForestSettings, fit_forest_regressor
from prevalens.models.kmeans import fit_kmeans
from prevalens.models.knn import with_knn_predictions
from prevalens.models.linear import fit_least_squares
from prevalens.models.logistic import fit_logistic, predict_logistic
from prevalens.models.solver_input import count_cells
from prevalens.models.svm import PairwiseSvm
from prevalens.operators.classification_scores import ClassCounts
from prevalens.operators.encoding import Codebook
from prevalens.operators.lookup import join_lookup
from prevalens.operators.neighbours import NeighbourIndex
from prevalens.operators.quantiles import exact_quantiles
from prevalens.operators.regression_scores import regression_metrics
from prevalens.operators.reshaping import union_all, unpivot_numeric
from prevalens.operators.sampling import (
    TEST,
    TRAIN,
    exact_split,
    filter_test_rows,
    scatter_points,
    train_rows,
)
from prevalens.operators.scaling import fit_standard
from prevalens.plans.definitions import SEED, TEST_SHARE
from prevalens.plans.model_run import ModelRun, Report, score_report
from prevalens.plans.recipes import clean_basic
from prevalens.session import run_concurrently
from prevalens.sources.csv_tables import write_and_reload_csv
from prevalens.sources.scratch import checkpoint_with_metrics, stage_as_parquet
from prevalens.sources.tables import create_small_df

# The columns of the basic recipe that these models use.
MODEL_COLUMNS = ("row_id", "obesity_rate", "education_level")
FEATURES = ["education_code"]

# Hyperparameters for rate binning, k-means, k-NN and the random forest.
NUM_CATEGORIES = 3
NUM_CLUSTERS = 3
KMEANS_RESTARTS = 10
NUM_NEIGHBOURS = 5
FOREST_SETTINGS = ForestSettings(trees=100, max_depth=MAX_TREE_DEPTH, seed=SEED)


@dataclass(frozen=True)
class EducationTable:
    """Model input: ``rows`` with an alphabetical ``education_code`` and an exact 20% test ``split``, rounded up.

    ``points`` holds row counts by code, rate and split. The encoding, ``rate_range``, median and solvers
    all reuse this aggregation instead of rescanning the rows.
    """

    rows: DataFrame
    points: DataFrame
    rate_range: tuple[float | None, float | None]

    @classmethod
    def of(cls, cleaned_df: DataFrame) -> "EducationTable":
        split_df = exact_split(cleaned_df, "row_id", TEST_SHARE, SEED)
        counts_df = count_cells(split_df, ["education_level", "obesity_rate", "split"])
        points = checkpoint_with_metrics(
            counts_df, low=F.min("obesity_rate"), high=F.max("obesity_rate")
        )
        codebook = Codebook.alphabetical(points, ["education_level"])
        encoded_dfs = (
            codebook.encode(df, {"education_level": "education_code"})
            for df in (split_df, points.table)
        )
        return cls(
            *(df.drop("education_level") for df in encoded_dfs),
            tuple(points.metrics.values()),
        )

    def rate_category(self) -> Column:
        """Bucket the rate into three equal-width bins: low, middle and high."""
        return equal_width_label("obesity_rate", *self.rate_range, NUM_CATEGORIES)

    def labelled(self, label: Column) -> tuple[DataFrame, DataFrame]:
        """Return the rows with a rate-derived ``label``, and their counts (``rows``) by code, label and split."""
        counts_df = self.points.groupBy(*FEATURES, label.alias("label"), "split").agg(
            F.sum("rows").alias("rows")
        )
        return self.rows.withColumn("label", label), counts_df


def standardise_rate(cleaned_df: DataFrame) -> DataFrame:
    """Add ``rate_z``, the z-score of the rate using the population standard deviation."""
    scaler = fit_standard(cleaned_df, ["obesity_rate"])["obesity_rate"]
    return cleaned_df.withColumn("rate_z", scaler("obesity_rate"))


def _holdout_class_counts(scored_counts_df: DataFrame) -> ClassCounts:
    return ClassCounts.of(
        filter_test_rows(scored_counts_df), "label", "prediction", weight="rows"
    )


def _holdout_error_report(predictions_df: DataFrame, metrics: Sequence[str]) -> Report:
    return score_report(
        lambda: regression_metrics(
            filter_test_rows(predictions_df), "obesity_rate", "prediction"
        ),
        metrics,
    )


def _actual_vs_predicted_report(predictions_df: DataFrame, actual_col: str) -> Report:
    def build_scatter() -> DataFrame:
        test_df = filter_test_rows(predictions_df).withColumnsRenamed(
            {actual_col: "actual", "prediction": "predicted"}
        )
        series_df = unpivot_numeric(
            test_df, ["actual", "predicted"], "series", ["row_id", *FEATURES]
        )
        return scatter_points(
            series_df, "education_code", "value", ["series"], "row_id"
        ).drop("row_id")

    return Report(build_scatter, ["series", "draw_no"])


def linear_education_code(table: EducationTable) -> ModelRun:
    """Fit a linear regression of the rate on the education code."""
    model = fit_least_squares(train_rows(table.rows), FEATURES, "obesity_rate")
    predictions_df = table.rows.withColumn("prediction", model.score())
    reports = {
        "scores": _holdout_error_report(predictions_df, ["rmse", "r2"]),
        "coefficients": Report(
            partial(model.coefficients, predictions_df.sparkSession), ["term"]
        ),
    }
    return ModelRun(
        model,
        predictions_df,
        reports,
        _actual_vs_predicted_report(predictions_df, "obesity_rate"),
    )


def kmeans_rate_restarts(table: DataFrame) -> ModelRun:
    """Fit k-means (k=3, best of ten runs) on the standardised rate, numbering clusters by ascending centroid."""
    model = fit_kmeans(table, ["rate_z"], NUM_CLUSTERS, SEED, KMEANS_RESTARTS)
    centroids = model.centres[:, 0].tolist()
    predictions_df = model.predict(table).withColumn(
        "center", F.get(F.lit(centroids).cast("array<double>"), "cluster")
    )
    scores = [
        (f"center_{i}", centroids[i] if i < len(centroids) else None)
        for i in range(NUM_CLUSTERS)
    ]
    report = Report(
        partial(
            create_small_df, table.sparkSession, scores, "metric string, value double"
        ),
        ["metric"],
    )

    def build_scatter() -> DataFrame:
        return scatter_points(
            predictions_df, "rate_z", "row_id", ["cluster"], "row_id"
        ).drop("row_id")

    return ModelRun(
        model,
        predictions_df,
        {"scores": report},
        Report(build_scatter, ["cluster", "draw_no"]),
    )


def logistic_median_risk(table: EducationTable) -> ModelRun:
    """Classify rates as above or below the median, using logistic regression with a penalty of 1.0 on the slope."""
    median = exact_quantiles(table.points, ["obesity_rate"], [0.5], "rows")[
        "obesity_rate"
    ].quantile(0.5)
    labelled_df, counts_df = table.labelled(threshold_label("obesity_rate", median))
    model = fit_logistic(train_rows(counts_df), FEATURES, "label", "rows", penalty=1.0)
    class_counts = _holdout_class_counts(predict_logistic(counts_df, model)).computed()
    reports = {
        "scores": score_report(class_counts.metrics, ["accuracy"]),
        "confusion_matrix": Report(
            class_counts.confusion_matrix, ["actual_class", "predicted_class"]
        ),
        "classification_report": Report(class_counts.report, ["line"]),
        "predicted_classes": Report(class_counts.predicted_distribution, ["class_no"]),
    }
    return ModelRun(model, predict_logistic(labelled_df, model), reports)


def _neighbour_votes(
    table: EducationTable, k_values: Sequence[int]
) -> tuple[DataFrame, NeighbourIndex, DataFrame]:
    labelled_df, counts_df = table.labelled(table.rate_category())
    index = NeighbourIndex.fit(
        train_rows(labelled_df), FEATURES, "row_id", max(k_values), "label"
    )
    return labelled_df, index, with_knn_predictions(counts_df, index, k_values)


def knn_rate_category(table: EducationTable) -> ModelRun:
    """Predict the equal-width rate bin (low, middle or high) with a k-NN classifier (k=5)."""
    labelled_df, index, votes_df = _neighbour_votes(table, [NUM_NEIGHBOURS])
    join_keys = [*FEATURES, "label", "split"]
    scored = checkpoint_with_metrics(
        votes_df.selectExpr(*join_keys, "rows", "votes[0] AS prediction")
    )
    predictions_df = join_lookup(
        labelled_df, scored.select(*join_keys, "prediction"), join_keys
    )
    return ModelRun(
        index,
        predictions_df,
        {
            "scores": score_report(
                _holdout_class_counts(scored.table).metrics, ["accuracy"]
            )
        },
    )


def knn_accuracy_sweep(
    table: EducationTable, k_values: Sequence[int] = range(1, 10)
) -> DataFrame:
    """Return the training and test accuracy of :func:`knn_rate_category` for each number of neighbours ``k``."""
    *_, votes_df = _neighbour_votes(table, k_values)

    def build_count_sql(split: str, condition: str = "true") -> str:
        return f"sum(rows * int({condition})) FILTER (WHERE split = '{split}')"

    def build_metrics_sql(k_index: int, k: int) -> str:
        sizes = [
            f"coalesce({build_count_sql(split)}, 0) AS {split}_rows"
            for split in (TRAIN, TEST)
        ]
        is_correct = f"votes[{k_index}] = label"
        accuracies = [
            f"{build_count_sql(split, is_correct)} / {build_count_sql(split)} AS {split}_accuracy"
            for split in (TRAIN, TEST)
        ]
        return f"struct({k} AS k, {', '.join(sizes + accuracies)})"

    metrics_array_sql = sql_array(
        build_metrics_sql(k_index, k) for k_index, k in enumerate(k_values)
    )
    return votes_df.selectExpr(f"{metrics_array_sql} AS lines").select(
        F.inline("lines")
    )


def svm_rate_category(table: EducationTable) -> ModelRun:
    """Predict the equal-width rate bin (low, middle or high) with one-vs-one linear SVMs."""
    labelled_df, counts_df = table.labelled(table.rate_category())
    model = PairwiseSvm.fit(
        train_rows(counts_df), FEATURES, "label", NUM_CATEGORIES, "rows"
    )
    predictions_df = model.predict(labelled_df)
    scores = score_report(
        _holdout_class_counts(model.predict(counts_df)).metrics, ["accuracy"]
    )
    return ModelRun(
        model,
        predictions_df,
        {"scores": scores},
        _actual_vs_predicted_report(predictions_df, "label"),
    )


def scatter_counts(table: EducationTable) -> DataFrame:
    """Return row counts and the linear regression and SVM predictions for each distinct education code and rate."""
    _, counts_df = table.labelled(table.rate_category())
    linear_model, svm_model = run_concurrently(
        counts_df.sparkSession,
        lambda: fit_least_squares(train_rows(table.rows), FEATURES, "obesity_rate"),
        lambda: PairwiseSvm.fit(
            train_rows(counts_df), FEATURES, "label", NUM_CATEGORIES, "rows"
        ),
    )
    points_df = table.points.groupBy(
        *FEATURES, "obesity_rate", table.rate_category().alias("label")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.expr(f"sum(IF(split = '{TEST}', rows, 0)) AS test_rows"),
    )
    prediction_cols = [
        linear_model.score().alias("predicted_rate"),
        F.col("prediction").alias("predicted_label"),
    ]
    return svm_model.predict(points_df).select(*points_df.columns, *prediction_cols)


def forest_rate_regression(table: EducationTable) -> ModelRun:
    """Predict the rate with a random forest of 100 fully grown regression trees."""
    model = fit_forest_regressor(
        train_rows(table.rows), FEATURES, "obesity_rate", "row_id", FOREST_SETTINGS
    )
    predictions_df = model.predict(table.rows)
    reports = {
        "scores": _holdout_error_report(predictions_df, ["mae"]),
        "importances": Report(
            partial(model.ranked_importances, predictions_df.sparkSession), ["feature"]
        ),
    }
    return ModelRun(model, predictions_df, reports)


MODELS: dict[str, Callable[[EducationTable], ModelRun]] = {
    "linear_education_code": linear_education_code,
    "kmeans_rate_restarts": lambda table: kmeans_rate_restarts(
        standardise_rate(table.rows)
    ),
    "logistic_median_risk": logistic_median_risk,
    "knn_rate_category": knn_rate_category,
    "svm_rate_category": svm_rate_category,
    "forest_rate_regression": forest_rate_regression,
}


def run_education_suite(
    raw_df: DataFrame, output_dir: str, models: Sequence[str] = tuple(MODELS)
) -> DataFrame:
    """Clean the raw data, write it as CSV, fit the models on the reloaded data and compare their scores.

    Each model's reports go to ``<output_dir>/<model>``. Returns one row per model and metric.
    """
    cleaned_df = stage_as_parquet(
        write_and_reload_csv(clean_basic(raw_df), f"{output_dir}/cleaned").select(
            *MODEL_COLUMNS
        )
    )
    table = EducationTable.of(cleaned_df)
    table = replace(table, rows=stage_as_parquet(table.rows))
    split_counts = dict(table.points.groupBy("split").sum("rows").collect())

    def run_model(name: str) -> DataFrame:
        scores_df = (
            MODELS[name](table).with_scatter().publish(f"{output_dir}/{name}")["scores"]
        )
        test_count = 0 if name == "kmeans_rate_restarts" else split_counts.get(TEST, 0)
        train_count = sum(split_counts.values()) - test_count
        return scores_df.selectExpr(
            f"'{name}' AS model",
            "metric",
            f"{train_count}L AS train_rows",
            f"{test_count}L AS test_rows",
            "value",
        )

    return union_all(
        run_concurrently(
            raw_df.sparkSession, *(partial(run_model, name) for name in models)
        )
    )
