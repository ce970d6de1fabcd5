"""Model training queries. A query returns predictions and writes its metrics and reports to ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from prevalens.models.linear import LevelMeans
from prevalens.plans import demographic_models, education_models, place_models
from prevalens.plans.definitions import GROUPS, above_35_label
from prevalens.plans.high_rate_classifier import PREDICTORS, HighRateClassifier
from prevalens.plans.model_run import ModelRun
from prevalens.plans.recipes import clean_basic, clean_robust, clean_standard
from prevalens.queries.cleaning import CLEAN_STANDARD_SQL
from prevalens.queries.features import band_sql
from prevalens.sources.scratch import resolve_output_dir, stage_as_parquet
from prevalens.sources.tables import AREA_FEATURES, SURVEY_FEED, SURVEY_ROWS


def _load_education_table(
    spark: SparkSession, data_dir: str
) -> education_models.EducationTable:
    cleaned_df = clean_basic(
        SURVEY_ROWS.read(spark, data_dir), columns=education_models.MODEL_COLUMNS
    )
    return education_models.EducationTable.of(cleaned_df)


def _load_standard_rates(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return stage_as_parquet(
        clean_standard(SURVEY_ROWS.read(spark, data_dir)).select(
            "row_id", "obesity_rate", *columns
        )
    )


def _load_robust_rates(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return clean_robust(
        SURVEY_ROWS.read(spark, data_dir), columns=["state", "obesity_rate", *columns]
    )


def _publish_model_run(
    run: ModelRun, output_dir: str | None, *columns: str
) -> DataFrame:
    run.publish(resolve_output_dir(run.predictions.sparkSession, output_dir))
    return run.predictions.select("row_id", *columns)


def linear_education_code(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the rate by linear regression on the education code. Reports test RMSE and R-squared."""
    run = education_models.linear_education_code(_load_education_table(spark, data_dir))
    return _publish_model_run(
        run, output_dir, "obesity_rate", "education_code", "split", "prediction"
    )


def kmeans_rate_restarts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the standardised rates with k-means (k=3, best of ten initialisations). Reports the centroids."""
    rates_df = clean_basic(
        SURVEY_ROWS.read(spark, data_dir), columns=["row_id", "obesity_rate"]
    )
    run = education_models.kmeans_rate_restarts(
        education_models.standardise_rate(rates_df)
    )
    return _publish_model_run(run, output_dir, "rate_z", "cluster", "center")


def logistic_median_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify rows as above or below the median rate. Reports test accuracy and per-class metrics."""
    run = education_models.logistic_median_risk(_load_education_table(spark, data_dir))
    return _publish_model_run(
        run, output_dir, "education_code", "label", "split", "probability", "prediction"
    )


def knn_rate_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the rate category from education with k-nearest neighbours (k=5). Reports test accuracy."""
    run = education_models.knn_rate_category(_load_education_table(spark, data_dir))
    return _publish_model_run(
        run, output_dir, "education_code", "label", "split", "prediction"
    )


def knn_accuracy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-nearest neighbours classifier's training and test accuracy for k from 1 to 9."""
    return education_models.knn_accuracy_sweep(_load_education_table(spark, data_dir))


def svm_rate_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the rate category with one-vs-one SVMs. Reports test accuracy."""
    run = education_models.svm_rate_category(_load_education_table(spark, data_dir))
    margin_columns = ["margin_01", "margin_02", "margin_12"]
    return _publish_model_run(
        run,
        output_dir,
        "education_code",
        "label",
        "split",
        *margin_columns,
        "prediction",
    )


def education_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for the linear and SVM models: all actual and predicted points per education code."""
    return education_models.scatter_counts(_load_education_table(spark, data_dir))


def forest_rate_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the rate from the education code with a random forest. Reports test MAE and feature importance."""
    run = education_models.forest_rate_regression(
        _load_education_table(spark, data_dir)
    )
    return _publish_model_run(
        run, output_dir, "obesity_rate", "education_code", "split", "prediction"
    )


def education_model_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the six education models on the same cleaned table and train/test split, and compare their metrics."""
    return education_models.run_education_suite(
        SURVEY_ROWS.read(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def logistic_balanced(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag rates above 35 with class-weighted logistic regression. Reports test metrics and the confusion matrix."""
    run = demographic_models.logistic_balanced(
        _load_robust_rates(spark, data_dir, "row_id", *GROUPS)
    )
    return _publish_model_run(
        run, output_dir, "label", "weight", "split", "probability", "prediction"
    )


def kmeans_mixed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster rows by rate, education and state. Reports the silhouette score and each cluster's means."""
    run = demographic_models.kmeans_mixed(
        _load_robust_rates(spark, data_dir, "row_id", "education")
    )
    return _publish_model_run(
        run, output_dir, "obesity_rate", "edu_index", "state_index", "cluster"
    )


def linear_education_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the rate from the education level. Reports test errors, coefficients and per-level means."""
    run = demographic_models.linear_education_levels(
        _load_standard_rates(spark, data_dir, "education")
    )
    return _publish_model_run(
        run, output_dir, "education", "obesity_rate", "split", "prediction"
    )


def forest_rate_band(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the band from education, income and group with a random forest. Reports test metrics and importances."""
    run = demographic_models.forest_rate_band(
        _load_standard_rates(spark, data_dir, *GROUPS)
    )
    return _publish_model_run(run, output_dir, *GROUPS, "band", "split", "prediction")


def svm_high_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag rates of 30 or more with a linear SVM. Reports test metrics and the confusion matrix."""
    run = demographic_models.svm_high_rate(
        _load_standard_rates(spark, data_dir, *GROUPS)
    )
    return _publish_model_run(
        run, output_dir, *GROUPS, "label", "split", "margin", "prediction"
    )


def demographic_model_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the survey once, fit the five demographic models, and compare their metrics."""
    return demographic_models.run_demographic_suite(
        SURVEY_ROWS.read(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return education-level coefficients fitted on all cleaned rows, with the least frequent level as baseline."""
    return LevelMeans.fit(
        clean_standard(SURVEY_ROWS.read(spark, data_dir)), "education", "obesity_rate"
    ).coefficients()


LINEAR_COEFFICIENTS_SQL = f"""
SELECT if(is_baseline, 'intercept', 'education=' || education) AS term,
       if(is_baseline, mean, mean - baseline_mean) AS coefficient, row_count
FROM (SELECT *, row_number() OVER rarest = 1 AS is_baseline, first(mean) OVER rarest AS baseline_mean
      FROM (SELECT education, count(*) AS row_count, avg(obesity_rate) AS mean
            FROM ({CLEAN_STANDARD_SQL}) GROUP BY education)
      WINDOW rarest AS (ORDER BY row_count, education DESC))"""


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the class-weighted logistic regression, fitted on all cleaned rows."""
    return HighRateClassifier.fit(
        clean_standard(SURVEY_ROWS.read(spark, data_dir))
    ).coefficients(spark)


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank education, income and group by feature importance in a random forest that predicts the rate band."""
    return demographic_models.band_feature_importances(
        clean_standard(SURVEY_ROWS.read(spark, data_dir))
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the high-rate classifier on historical data, save it to ``classifier``, then reload it to score the feed."""
    model_dir = f"{resolve_output_dir(spark, output_dir)}/classifier"
    HighRateClassifier.fit(clean_standard(SURVEY_ROWS.read(spark, data_dir))).save(
        spark, model_dir
    )
    feed_df = clean_standard(SURVEY_FEED.read(spark, data_dir), "record_id")
    staged_df = stage_as_parquet(
        feed_df.select("record_id", "obesity_rate", *PREDICTORS)
    )
    scored_df = HighRateClassifier.load(spark, model_dir).predict(staged_df)
    return scored_df.select(
        "record_id", above_35_label().alias("label"), "probability", "prediction"
    )


def knn_area_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unsurveyed area's rate band from its five nearest surveyed areas, using exact k-NN."""
    return place_models.predict_area_bands(AREA_FEATURES.read(spark, data_dir))


# Brute-force k-NN over all unsurveyed/surveyed pairs, so only suitable for small tables.
NEAREST_AREA_BANDS_SQL = f"""
WITH areas AS (
    SELECT *, coalesce(isfinite(obesity_rate), false) AS surveyed
    FROM area_features WHERE {" AND ".join(f"isfinite({name})" for name in place_models.AREA_PREDICTORS)}),
neighbours AS (
    SELECT q.area_id, t.area_id AS neighbour_id, {band_sql("t.obesity_rate")} AS band, t.obesity_rate,
           sqrt({" + ".join(f"(q.{name} - t.{name}) ** 2" for name in place_models.AREA_PREDICTORS)}) AS distance
    FROM areas q JOIN areas t ON t.surveyed AND NOT q.surveyed
    QUALIFY row_number() OVER (PARTITION BY q.area_id ORDER BY distance, neighbour_id) <= 5)
SELECT area_id, first(band ORDER BY votes DESC, obesity_rate) AS predicted_band,
       first(neighbour_id ORDER BY distance, neighbour_id) AS nearest_id, max(distance) AS last_distance
FROM (SELECT *, count(*) OVER (PARTITION BY area_id, band) AS votes FROM neighbours) GROUP BY area_id"""


def approx_area_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each unsurveyed area's five approximate nearest surveyed neighbours, trading a little recall for speed."""
    return place_models.find_similar_areas(AREA_FEATURES.read(spark, data_dir))


def area_cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster areas with k-means (k=3), initialised from the rate bands for reproducibility."""
    return place_models.cluster_areas(AREA_FEATURES.read(spark, data_dir))


def state_trend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group states into three clusters by the level and yearly trend of their rate."""
    return place_models.cluster_state_trends(
        _load_robust_rates(spark, data_dir, "year")
    )


def linear_education_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress area rates on education and physical inactivity, and return the coefficients and fit metrics."""
    return place_models.fit_education_activity_regression(
        AREA_FEATURES.read(spark, data_dir)
    )


EDUCATION_ACTIVITY_FIT_SQL = """
WITH moments AS (
    SELECT count(*) AS row_count, avg(e) AS me, avg(a) AS ma, avg(y) AS my, var_pop(e) AS ee, var_pop(a) AS aa,
           var_pop(y) AS yy, covar_pop(e, a) AS ea, covar_pop(e, y) AS ey, covar_pop(a, y) AS ay,
           if(ee * aa - ea * ea > 1e-11 * ee * aa, ee * aa - ea * ea, NULL) AS determinant
    FROM (SELECT no_diploma_pct AS e, inactive_pct AS a, obesity_rate AS y FROM area_features)
    WHERE isfinite(e) AND isfinite(a) AND isfinite(y)),
slopes AS (
    SELECT *, (aa * ey - ea * ay) / determinant AS education_slope, (ee * ay - ea * ey) / determinant AS activity_slope,
           abs(yy - education_slope * ey - activity_slope * ay) AS unexplained
    FROM moments)
SELECT row_count, my - education_slope * me - activity_slope * ma AS intercept, education_slope, activity_slope,
       sqrt(unexplained) AS rmse, 1 - unexplained / nullif(yy, 0) AS r2
FROM slopes"""
