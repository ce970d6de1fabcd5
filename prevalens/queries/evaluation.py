"""Evaluation metrics for model runs, computed from their prediction logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prevalens.functions.numbers import is_finite
from prevalens.operators import cluster_scores, regression_scores
from prevalens.operators.classification_scores import ClassCounts
from prevalens.operators.sampling import scatter_points
from prevalens.sources.tables import SCORED_CLASSES, SCORED_CLUSTERS, SCORED_RATES

_RUN_KEYS = ["run_id"]
_CLUSTER_MEANS = {
    "obesity_rate": "mean_rate",
    "edu_index": "mean_edu_index",
    "state_index": "mean_state_index",
}

_RATE_PAIRS_SQL = "SELECT * FROM scored_rates WHERE isfinite(obesity_rate) AND isfinite(predicted_rate)"
_VALID_PREDICTIONS_SQL = "SELECT * FROM scored_classes WHERE actual_class IS NOT NULL AND predicted_class IS NOT NULL"
_CLASSES_SQL = f"SELECT DISTINCT run_id, unnest([actual_class, predicted_class]) AS class FROM ({_VALID_PREDICTIONS_SQL})"
_CLASS_SCORES_SQL = f"""
SELECT run_id, class, count(*) FILTER (actual_class = class) AS support,
       count(*) FILTER (actual_class = class AND predicted_class = class) AS correct,
       coalesce(correct / nullif(count(*) FILTER (predicted_class = class), 0), 0) AS p,
       coalesce(correct / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
FROM ({_CLASSES_SQL}) JOIN ({_VALID_PREDICTIONS_SQL}) USING (run_id) GROUP BY run_id, class"""
_POINTS_SQL = """
SELECT * FROM scored_clusters
WHERE cluster_no IS NOT NULL AND isfinite(obesity_rate) AND isfinite(edu_index) AND isfinite(state_index)"""


def _load_class_counts(spark: SparkSession, data_dir: str) -> ClassCounts:
    return ClassCounts.of(
        SCORED_CLASSES.read(spark, data_dir),
        "actual_class",
        "predicted_class",
        _RUN_KEYS,
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R-squared for each regression run."""
    predictions_df = SCORED_RATES.read(spark, data_dir)
    return regression_scores.regression_metrics(
        predictions_df, "obesity_rate", "predicted_rate", _RUN_KEYS
    )


REGRESSION_METRICS_SQL = f"""
SELECT run_id, count(*) AS row_count, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae,
       if(count(DISTINCT obesity_rate) > 1, 1 - sum(error ** 2) / sum(deviation ** 2), NULL) AS r2
FROM (SELECT *, obesity_rate - predicted_rate AS error,
             obesity_rate - avg(obesity_rate) OVER (PARTITION BY run_id) AS deviation
      FROM ({_RATE_PAIRS_SQL}))
GROUP BY run_id"""


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean actual and predicted rates per education level for each regression run."""
    predictions_df = SCORED_RATES.read(spark, data_dir)
    return regression_scores.actual_vs_predicted(
        predictions_df, "education", "obesity_rate", "predicted_rate", _RUN_KEYS
    )


ACTUAL_VS_PREDICTED_SQL = f"""
SELECT run_id, education, (row_number() OVER (PARTITION BY run_id ORDER BY education))::int AS position,
       count(*) AS row_count, avg(obesity_rate) AS mean_actual, avg(predicted_rate) AS mean_predicted
FROM ({_RATE_PAIRS_SQL}) WHERE education IS NOT NULL GROUP BY run_id, education"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 for each classifier run."""
    return _load_class_counts(spark, data_dir).metrics()


CLASSIFICATION_METRICS_SQL = f"""
SELECT run_id, sum(support)::bigint AS row_count, sum(correct) / row_count AS accuracy,
       sum(p * support) / row_count AS weighted_precision, sum(r * support) / row_count AS weighted_recall,
       sum(f * support) / row_count AS weighted_f1
FROM ({_CLASS_SCORES_SQL}) GROUP BY run_id"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each classifier run, including zero counts."""
    return _load_class_counts(spark, data_dir).confusion_matrix()


CONFUSION_MATRIX_SQL = f"""
WITH classes AS ({_CLASSES_SQL}),
square AS (
    SELECT run_id, a.class AS actual_class, p.class AS predicted_class FROM classes a JOIN classes p USING (run_id))
SELECT run_id, actual_class, predicted_class, count(score_id) AS row_count
FROM square LEFT JOIN scored_classes USING (run_id, actual_class, predicted_class) GROUP BY ALL"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and averages, for each classifier run."""
    return _load_class_counts(spark, data_dir).report()


CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS ({_CLASS_SCORES_SQL}), runs AS ({CLASSIFICATION_METRICS_SQL})
SELECT run_id, class::varchar AS line, p AS precision, r AS recall, f AS f1, support FROM classes
UNION ALL SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::bigint FROM classes GROUP BY run_id
UNION ALL SELECT run_id, 'accuracy', accuracy, accuracy, accuracy, row_count FROM runs
UNION ALL SELECT run_id, 'weighted avg', weighted_precision, weighted_recall, weighted_f1, row_count FROM runs"""


def predicted_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per class for each classifier run, including zero counts."""
    return _load_class_counts(spark, data_dir).predicted_distribution()


PREDICTED_CLASS_DISTRIBUTION_SQL = """
SELECT run_id, class_no, count(*) FILTER (predicted_class = class_no) AS predicted_rows,
       predicted_rows / nullif(count(predicted_class), 0) AS share
FROM (SELECT DISTINCT run_id, unnest([actual_class, predicted_class]) AS class_no FROM scored_classes)
JOIN scored_classes USING (run_id)
WHERE class_no IS NOT NULL GROUP BY run_id, class_no"""


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score over all points of each clustering run."""
    return cluster_scores.silhouette(
        SCORED_CLUSTERS.read(spark, data_dir),
        "cluster_no",
        list(_CLUSTER_MEANS),
        _RUN_KEYS,
    )


_SCALED_AXIS_SQL = "coalesce(({0} - min({0}) OVER run) / nullif(max({0}) OVER run - min({0}) OVER run, 0), 0.5) AS {0}"
# Naive implementation that computes all pairwise distances, so it is only suitable for small tables.
CLUSTER_SILHOUETTE_SQL = f"""
WITH points AS (
    SELECT run_id, point_id, cluster_no, {", ".join(map(_SCALED_AXIS_SQL.format, _CLUSTER_MEANS))}
    FROM ({_POINTS_SQL}) WINDOW run AS (PARTITION BY run_id)),
to_cluster AS (
    SELECT p.point_id, p.cluster_no = q.cluster_no AS own,
           avg({" + ".join(f"(p.{name} - q.{name}) ** 2" for name in _CLUSTER_MEANS)}) AS distance
    FROM points p JOIN points q ON p.run_id = q.run_id AND p.point_id <> q.point_id
    GROUP BY p.point_id, p.cluster_no, q.cluster_no),
sides AS (
    SELECT point_id, min(distance) FILTER (own) AS a, min(distance) FILTER (NOT own) AS b
    FROM to_cluster GROUP BY point_id)
SELECT run_id, count(*) AS point_count, count(DISTINCT cluster_no)::int AS cluster_count,
       if(cluster_count > 1, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)), NULL) AS silhouette
FROM points LEFT JOIN sides USING (point_id) GROUP BY run_id"""


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and unscaled feature means per cluster for each clustering run."""
    return cluster_scores.cluster_profile(
        SCORED_CLUSTERS.read(spark, data_dir), "cluster_no", _CLUSTER_MEANS, _RUN_KEYS
    )


CLUSTER_PROFILE_SQL = f"""
SELECT run_id, cluster_no, count(*) AS point_count, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share,
       avg(obesity_rate) AS mean_rate, avg(edu_index) AS mean_edu_index, avg(state_index) AS mean_state_index
FROM ({_POINTS_SQL}) GROUP BY run_id, cluster_no"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 200 points per cluster for a scatter plot, with jitter on the education axis."""
    is_plottable = (
        F.isnotnull("cluster_no") & is_finite("edu_index") & is_finite("obesity_rate")
    )
    points_df = SCORED_CLUSTERS.read(spark, data_dir).where(is_plottable)
    return scatter_points(
        points_df,
        "edu_index",
        "obesity_rate",
        [*_RUN_KEYS, "cluster_no"],
        "point_id",
        size=200,
        jitter=0.1,
    )
