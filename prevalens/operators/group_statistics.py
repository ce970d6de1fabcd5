"""Exact mean, median, mode and quartiles per group, for any number of groups of any size.

Rows are first reduced to counts per distinct value, with partial aggregation before the shuffle. All
statistics are then derived from those counts and their running total.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import to_column, quote_identifier
from prevalens.functions.numbers import is_finite
from prevalens.operators.lookup import join_lookup
from prevalens.operators.ranking import with_running_total


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences (``copies``) of each finite ``value`` per group. Supports streaming DataFrames."""
    grouped = df.where(is_finite(value_col)).groupBy(
        *map(quote_identifier, keys), to_column(value_col).alias("value")
    )
    return grouped.agg(F.count("*").alias("copies"))


def statistics_from_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``value_count``, ``mean``, ``median``, ``mode``, ``q1`` and ``q3`` from :func:`value_counts`.

    For an even count, the median is the mean of the two middle values. Quartiles are the observed values
    at ranks ``ceil(n/4)`` and ``ceil(3n/4)``. Ties for the mode resolve to the smallest value.
    """

    def value_at_rank(rank_sql: str) -> str:
        return f"min(value) FILTER (WHERE running_total >= {rank_sql})"

    agg_exprs = {
        "value_count": "sum(copies)",
        "mean": "sum(value * copies) / sum(copies)",
        "median": f"({value_at_rank('(group_total + 1) DIV 2')} + {value_at_rank('group_total DIV 2 + 1')}) / 2",
        "mode": "min_by(value, struct(-copies, value))",
        "q1": value_at_rank("(group_total + 3) DIV 4"),
        "q3": value_at_rank("(3 * group_total + 3) DIV 4"),
    }
    cumulative_df = with_running_total(counts_df, keys, ["value"], F.col("copies"))
    return cumulative_df.groupBy(*map(quote_identifier, keys)).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def group_statistics(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute :func:`statistics_from_counts` for every group with a finite value. Null keys form their own group."""
    return statistics_from_counts(value_counts(df, keys, value_col), keys)


def with_robust_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the group's ``value_count``, ``group_median`` and ``group_iqr`` to each row, even if its value is missing."""
    stats_df = group_statistics(df, keys, value_col).selectExpr(
        *map(quote_identifier, keys),
        "value_count",
        "median AS group_median",
        "q3 - q1 AS group_iqr",
    )
    return join_lookup(df, stats_df, keys).fillna({"value_count": 0})
