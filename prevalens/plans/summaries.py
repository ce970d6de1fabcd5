"""Summary tables for the analysis, computed from cleaned rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.functions.labels import equal_width_label, threshold_label
from prevalens.operators.group_statistics import statistics_from_counts, value_counts
from prevalens.operators.profiling import group_trend, ranked_group_means
from prevalens.operators.quantiles import exact_quantiles
from prevalens.plans.definitions import (
    EDUCATION_LEVELS,
    above_35_label,
    at_least_30_label,
    band_name,
    valid_value,
)


def rate_statistics_from_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :func:`rate_statistics` from pre-aggregated counts per rate."""
    return statistics_from_counts(counts_df, keys).selectExpr(
        *keys,
        "value_count AS row_count",
        "mean AS mean_rate",
        "median AS median_rate",
        "mode AS mode_rate"
    )


def rate_statistics(cleaned: DataFrame, keys: Sequence[str] = ("state",)) -> DataFrame:
    """Compute the count, mean, exact median and mode of the rate per group. Rows with a null key are excluded."""
    return rate_statistics_from_counts(
        value_counts(cleaned.dropna(subset=list(keys)), keys, "obesity_rate"), keys
    )


def education_trend(basic: DataFrame) -> DataFrame:
    """Compute the mean rate per year for each of the four education levels, including empty combinations."""
    trend_df = group_trend(
        basic, "year", "education_level", "obesity_rate", EDUCATION_LEVELS
    )
    return trend_df.withColumnRenamed("mean", "mean_rate")


def state_ranking(cleaned: DataFrame) -> DataFrame:
    """Rank all states by mean rate in descending order."""
    return ranked_group_means(cleaned, "state", "obesity_rate").withColumnRenamed(
        "mean", "mean_rate"
    )


def with_risk_labels(df: DataFrame) -> DataFrame:
    """Add the five training labels to raw rows. All are null unless ``data_value`` is a valid percentage."""
    rates_df = df.withColumn("_rate", valid_value())
    min_rate, median_rate, max_rate = map(
        exact_quantiles(rates_df, ["_rate"], (0, 0.5, 1))["_rate"].quantile, (0, 0.5, 1)
    )
    rate = F.col("_rate")
    labels = {
        "above_35": above_35_label(rate),
        "at_least_30": at_least_30_label(rate),
        "band": band_name(rate),
        "above_median": threshold_label(rate, median_rate),
        "third": equal_width_label(rate, min_rate, max_rate, 3),
    }
    return rates_df.withColumns(labels).drop("_rate")
