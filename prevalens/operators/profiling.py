"""Data profiling: row counts, missing values, summary statistics and chart aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from prevalens.functions.columns import (
    to_column,
    quote_identifier,
    sql_array,
    sql_number,
    sql_string,
)
from prevalens.functions.labels import level_rank
from prevalens.functions.numbers import TOLERANCE, finite_or_null, is_finite
from prevalens.operators.fences import IQR_MULTIPLIER, inside_quartile_fence
from prevalens.operators.quantiles import (
    QUARTILE_NAMES,
    QUARTILES,
    OrderStatistics,
    exact_quantiles,
)
from prevalens.operators.ranking import with_position
from prevalens.operators.reshaping import aggregate_columns


def count_rows(
    df: DataFrame, conditions: Mapping[str, Column], total_col: str = "total_rows"
) -> DataFrame:
    """Return a single row with the total row count and the count matching each condition."""
    return df.agg(
        F.count("*").alias(total_col),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )


def _non_missing_count_sql(name: str, data_type: str) -> str:
    return (
        f"count(nanvl({quote_identifier(name)}, NULL))"
        if data_type in ("float", "double")
        else f"count({quote_identifier(name)})"
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and count of values that are neither null nor NaN."""
    aggregates = {
        name: {
            "position": str(position),
            "data_type": sql_string(data_type),
            "filled_count": _non_missing_count_sql(name, data_type),
            "total_rows": "count(*)",
        }
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    }
    return aggregate_columns(df, aggregates).select(
        "position", "column_name", "data_type", "filled_count", "total_rows"
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Return the count and percentage of null or NaN values in each column."""
    aggregates = {
        name: {
            "total_rows": "count(*)",
            "missing_count": f"count(*) - {_non_missing_count_sql(name, data_type)}",
        }
        for name, data_type in df.dtypes
    }
    return aggregate_columns(df, aggregates).selectExpr(
        "*", "try_divide(100 * missing_count, total_rows) AS missing_pct"
    )


def _quartile_sql(quartiles: OrderStatistics) -> dict[str, str]:
    return {
        name: sql_number(quartiles.quantile(p))
        for name, p in zip(QUARTILE_NAMES, QUARTILES)
    }


def content_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and counts, plus its numeric min, max and mean or total string length."""

    def build_aggregates(
        position: int, quoted_name: str, data_type: str
    ) -> dict[str, str]:
        value_sql = (
            "double(NULL)" if data_type == "string" else f"double({quoted_name})"
        )
        finite_sql = f"IF(abs({value_sql}) < double('inf'), {value_sql}, NULL)"
        return {
            "position": str(position),
            "data_type": sql_string(data_type),
            "total_rows": "count(*)",
            "filled_count": f"count({quoted_name})",
            "min_value": f"min({finite_sql})",
            "max_value": f"max({finite_sql})",
            "mean_value": f"avg({finite_sql})",
            "text_length": (
                f"coalesce(sum(length({quoted_name})), 0)"
                if data_type == "string"
                else "bigint(NULL)"
            ),
        }

    columns = enumerate(df.dtypes, start=1)
    profile_df = aggregate_columns(
        df,
        {
            name: build_aggregates(position, quote_identifier(name), data_type)
            for position, (name, data_type) in columns
        },
    )
    return profile_df.select("position", *profile_df.drop("position").columns)


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    quartiles: Mapping[str, OrderStatistics] | None = None,
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values.

    ``columns`` defaults to all numeric columns. Pass precomputed ``quartiles`` to avoid recomputing them.
    """
    columns = columns or [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    quartiles = quartiles or exact_quantiles(df, columns)
    aggregates = {
        name: {
            "value_count": f"count({quote_identifier(name)})",
            "mean_value": f"avg({quote_identifier(name)})",
            "std_value": f"stddev_samp({quote_identifier(name)})",
            "min_value": f"min({quote_identifier(name)})",
            **_quartile_sql(quartiles[name]),
            "max_value": f"max({quote_identifier(name)})",
        }
        for name in columns
    }
    values_df = df.select(
        *(
            finite_or_null(to_column(name).cast("double")).alias(name)
            for name in columns
        )
    )
    return aggregate_columns(values_df, aggregates)


def boxplot(
    df: DataFrame,
    measure: str,
    reach: float = IQR_MULTIPLIER,
    quartiles: OrderStatistics | None = None,
) -> DataFrame:
    """Return a single row with the quartiles, whiskers (min and max within the IQR bounds) and outlier count."""
    quartiles = quartiles or exact_quantiles(df, [measure])[measure]
    inlier_value = F.when(
        inside_quartile_fence(measure, quartiles, reach), to_column(measure)
    )
    return df.where(is_finite(measure)).agg(
        F.count("*").alias("value_count"),
        *(F.expr(sql).alias(name) for name, sql in _quartile_sql(quartiles).items()),
        F.min(inlier_value).alias("low_whisker"),
        F.max(inlier_value).alias("high_whisker"),
        (F.count("*") - F.count(inlier_value)).alias("outliers"),
    )


def histogram(df: DataFrame, measure: str, bins: int = 30) -> DataFrame:
    """Count the finite values in ``bins`` equal-width bins spanning their range, including empty bins.

    Each bin includes its lower edge; the last also includes its upper edge. If all values equal ``v``,
    the range is ``v - 0.5`` to ``v + 0.5``. If there are no finite values, the result is empty.
    """
    values_df = df.where(is_finite(measure)).select(
        to_column(measure).cast("double").alias("value")
    )
    low, high = values_df.agg(F.min("value"), F.max("value")).first()
    all_bins_df = df.sparkSession.range(0, 0 if low is None else bins, numPartitions=1)
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    bin_width = (high - low) / bins
    bin_expr = F.least(
        F.floor((F.col("value") - low + TOLERANCE) / bin_width), F.lit(bins - 1)
    )
    counts_df = values_df.select(bin_expr.alias("bin"), F.lit(1).alias("rows")).union(
        all_bins_df.select("id", F.lit(0))
    )
    bin_index = F.col("bin")
    return (
        counts_df.groupBy("bin")
        .agg(F.sum("rows").alias("row_count"))
        .select(
            bin_index.cast("int"),
            (bin_index * bin_width + low).alias("lower_edge"),
            F.when(bin_index == bins - 1, high)
            .otherwise((bin_index + 1) * bin_width + low)
            .alias("upper_edge"),
            "row_count",
        )
    )


def group_trend(
    df: DataFrame, time_col: str, category_col: str, measure: str, levels: Sequence[str]
) -> DataFrame:
    """Return ``row_count`` and ``mean`` for each period and each of the ordered ``levels``, including empty combinations.

    Rows with a category outside ``levels``, a missing period or a null or non-finite measure are excluded.
    """
    valid_df = df.select(
        to_column(time_col),
        level_rank(category_col, levels).alias("_rank"),
        finite_or_null(measure).alias("_value"),
    ).dropna()
    level_structs = (
        f"struct({sql_string(level)} AS {quote_identifier(category_col)}, {rank} AS level_rank, "
        f"count_if(_rank = {rank}) AS row_count, avg(_value) FILTER (WHERE _rank = {rank}) AS mean)"
        for rank, level in enumerate(levels)
    )
    periods_df = valid_df.groupBy(to_column(time_col)).agg(
        F.expr(f"{sql_array(level_structs)} AS _cells")
    )
    return periods_df.select(to_column(time_col), F.inline("_cells"))


def ranked_group_means(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Return ``row_count``, ``mean`` and ``position`` for each non-null key, ranked by descending mean.

    Means are compared at nine decimal places to ignore floating-point summation error. Ties are broken by key.
    """
    valid_df = df.where(to_column(key).isNotNull() & is_finite(measure))
    means_df = valid_df.groupBy(to_column(key)).agg(
        F.count("*").alias("row_count"), F.avg(to_column(measure)).alias("mean")
    )
    return with_position(means_df, [F.round("mean", 9).desc(), key])
