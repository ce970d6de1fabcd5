"""Geographic models based on continuous small-area features and state-level trends."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import all_of
from prevalens.functions.labels import level_name
from prevalens.functions.numbers import finite_or_null, is_finite
from prevalens.models.kmeans import (
    KMeans,
    fit_kmeans,
    run_iterations,
    build_weighted_points,
)
from prevalens.models.knn import collect_neighbours, vote
from prevalens.models.linear import fit_least_squares
from prevalens.operators.neighbours import NeighbourIndex
from prevalens.operators.regression_scores import regression_metrics
from prevalens.operators.scaling import apply_scales, fit_min_max, fit_standard
from prevalens.plans.definitions import BANDS, SEED, band_number
from prevalens.sources.scratch import checkpoint
from prevalens.sources.tables import create_small_df

AREA_PREDICTORS = (
    "no_diploma_pct",
    "low_income_pct",
    "inactive_pct",
    "low_produce_pct",
)
AREA_MEASURES = (*AREA_PREDICTORS, "obesity_rate")
NUM_NEIGHBOURS = 5
AREA_KMEANS_ITERATIONS = 20
NUM_TREND_CLUSTERS = 3


def _drop_incomplete_rows(areas_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return areas_df.where(all_of(map(is_finite, columns)))


def _label_area_bands(areas_df: DataFrame) -> DataFrame:
    """Return areas with complete predictors and their ``band`` index, which is null for unsurveyed areas."""
    band = band_number(finite_or_null("obesity_rate"))
    return _drop_incomplete_rows(areas_df, AREA_PREDICTORS).select(
        "area_id", *AREA_PREDICTORS, band.alias("band")
    )


def _build_surveyed_index(
    areas_df: DataFrame, k: int
) -> tuple[NeighbourIndex, DataFrame]:
    labelled_df = _label_area_bands(areas_df)
    index = NeighbourIndex.fit(
        labelled_df.where("band IS NOT NULL"), AREA_PREDICTORS, "area_id", k, "band"
    )
    return index, labelled_df.where("band IS NULL")


def predict_area_bands(areas_df: DataFrame, k: int = NUM_NEIGHBOURS) -> DataFrame:
    """Predict the band of each unsurveyed area using exact k-NN over the surveyed areas."""
    index, unsurveyed_df = _build_surveyed_index(areas_df, k)
    return collect_neighbours(index.search(unsurveyed_df, "area_id"), "area_id").select(
        "area_id",
        level_name(vote(F.col("neighbours.label")), BANDS).alias("predicted_band"),
        F.expr("neighbours[0].neighbour_id AS nearest_id"),
        F.expr("element_at(neighbours, -1).distance AS last_distance"),
    )


def find_similar_areas(
    areas_df: DataFrame, k: int = NUM_NEIGHBOURS, min_recall: float = 0.9
) -> DataFrame:
    """Find ``k`` approximate nearest surveyed neighbours per unsurveyed area, with recall of at least ``min_recall``."""
    index, unsurveyed_df = _build_surveyed_index(areas_df, k)
    return index.search(unsurveyed_df, "area_id", min_recall).drop("label")


def cluster_areas(
    areas_df: DataFrame, iterations: int = AREA_KMEANS_ITERATIONS
) -> DataFrame:
    """Run k-means on the min-max scaled area features and return each cluster's size and scaled centroid.

    Centroids are initialised from the rate band means, so no seed is needed and each cluster id maps to a band.
    """
    labelled_df = _label_area_bands(areas_df)
    scaled_df = apply_scales(labelled_df, fit_min_max(labelled_df, AREA_PREDICTORS))
    points = build_weighted_points(scaled_df, AREA_PREDICTORS)
    band_means = sorted(
        scaled_df.where("band IS NOT NULL")
        .groupBy("band")
        .avg(*AREA_PREDICTORS)
        .collect()
    )
    clusters = []
    if band_means:
        final_step = run_iterations(
            points,
            KMeans(AREA_PREDICTORS, np.array([row[1:] for row in band_means])),
            iterations,
        )
        cluster_results = zip(
            band_means, final_step.sizes.tolist(), final_step.moved.centres.tolist()
        )
        clusters = [
            (band_mean.band, size, *centroid)
            for band_mean, size, centroid in cluster_results
        ]
    schema = ", ".join(
        [
            "cluster int",
            "row_count bigint",
            *(f"{name} double" for name in AREA_PREDICTORS),
        ]
    )
    return create_small_df(areas_df.sparkSession, clusters, schema)


def fit_education_activity_regression(areas_df: DataFrame) -> DataFrame:
    """Regress the rate on education and inactivity, and return one row of coefficients and fit metrics.

    If the least-squares solution is not unique, every column except ``row_count`` is null.
    """
    slope_features = {
        "education_slope": "no_diploma_pct",
        "activity_slope": "inactive_pct",
    }
    complete_df = _drop_incomplete_rows(
        areas_df, [*slope_features.values(), "obesity_rate"]
    )
    model = fit_least_squares(
        complete_df, list(slope_features.values()), "obesity_rate"
    )
    results = {
        "intercept": F.lit(model.intercept),
        **{
            name: F.lit(model.weights[feature])
            for name, feature in slope_features.items()
        },
        "rmse": F.col("rmse"),
        "r2": F.col("r2"),
    }
    metrics_df = regression_metrics(
        complete_df.withColumn("fitted", model.score()), "obesity_rate", "fitted"
    )
    is_unique = F.lit(model.is_unique)
    output_cols = (
        F.when(is_unique, value).cast("double").alias(name)
        for name, value in results.items()
    )
    return metrics_df.select("row_count", *output_cols)


def cluster_state_trends(
    cleaned_df: DataFrame, k: int = NUM_TREND_CLUSTERS
) -> DataFrame:
    """Cluster states with at least two years of data by their standardised mean rate and yearly slope."""
    trends_df = checkpoint(
        cleaned_df.groupBy("state")
        .agg(
            F.avg("obesity_rate").alias("mean_rate"),
            F.regr_slope("obesity_rate", "year").alias("yearly_slope"),
            (F.min("year") < F.max("year")).alias("has_trend"),
        )
        .where("has_trend")
    )
    scaled_df = apply_scales(
        trends_df, fit_standard(trends_df, ["mean_rate", "yearly_slope"]), "_z"
    )
    model = fit_kmeans(scaled_df, ["mean_rate_z", "yearly_slope_z"], k, SEED, starts=10)
    return model.predict(scaled_df).select(
        "state", "mean_rate", "yearly_slope", "cluster"
    )
