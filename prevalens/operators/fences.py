"""IQR-based outlier detection: a global fence around the quartiles, and a narrower one around each group's median.

Both scan their input more than once, so stage inputs that are expensive to recompute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import is_true, quote_identifier
from prevalens.functions.numbers import is_within
from prevalens.operators.group_statistics import (
    group_statistics,
    statistics_from_counts,
    value_counts,
)
from prevalens.operators.lookup import join_lookup
from prevalens.operators.quantiles import OrderStatistics, exact_quantiles
from prevalens.sources.scratch import checkpoint

# Distance from the quartiles or median to the fence, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def inside_quartile_fence(
    value_col: str, quartiles: OrderStatistics, multiplier: float = IQR_MULTIPLIER
) -> Column:
    """Return a predicate for values between ``q1 - multiplier * iqr`` and ``q3 + multiplier * iqr``."""
    if quartiles.count == 0:
        return F.lit(False)
    q1 = quartiles.quantile(0.25)
    q3 = quartiles.quantile(0.75)
    return is_within(
        value_col, q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)
    )


def fit_global_fence(
    df: DataFrame, value_col: str, multiplier: float = IQR_MULTIPLIER
) -> Column:
    """Compute the exact global quartiles and return a predicate for values inside their fence."""
    return inside_quartile_fence(
        value_col, exact_quantiles(df, [value_col], (0.25, 0.75))[value_col], multiplier
    )


def drop_global_outliers(
    df: DataFrame, value_col: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Keep the rows inside the global fence. Rows with a missing value are dropped."""
    return df.where(fit_global_fence(df, value_col, multiplier))


def _inside_median_fence(
    value_col: str, median: Column, iqr: Column, multiplier: float
) -> Column:
    return is_true(
        is_within(value_col, median - iqr * multiplier, median + iqr * multiplier)
    )


def with_group_inlier_flag(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Add a boolean ``output_col`` that flags values within ``multiplier * iqr`` of their group's median."""
    stats_df = group_statistics(df, keys, value_col).selectExpr(
        *map(quote_identifier, keys), "median AS _median", "q3 - q1 AS _iqr"
    )
    is_inlier = _inside_median_fence(
        value_col, F.col("_median"), F.col("_iqr"), multiplier
    )
    return (
        join_lookup(df, stats_df, keys)
        .withColumn(output_col, is_inlier)
        .drop("_median", "_iqr")
    )


def drop_group_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Keep the rows inside their group's fence. The only value in a group is never an outlier."""
    return (
        with_group_inlier_flag(df, keys, value_col, "_inside", multiplier)
        .where("_inside")
        .drop("_inside")
    )


def group_fence_summary(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return each group's ``value_count``, ``median``, ``q1``, ``q3`` and inlier count (``kept_rows``).

    The input is scanned once; all later steps use the aggregated value counts.
    """
    counts_df = checkpoint(value_counts(df, keys, value_col))
    summary_cols = [*map(quote_identifier, keys), "value_count", "median", "q1", "q3"]
    is_inlier = _inside_median_fence(
        "value", F.col("median"), F.col("q3") - F.col("q1"), multiplier
    )
    joined_df = join_lookup(
        counts_df, statistics_from_counts(counts_df, keys).select(*summary_cols), keys
    )
    return joined_df.groupBy(*summary_cols).agg(
        F.sum(F.when(is_inlier, F.col("copies")).otherwise(0)).alias("kept_rows")
    )
