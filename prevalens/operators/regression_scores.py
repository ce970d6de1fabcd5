"""Regression evaluation. ``by`` lists the columns that identify each model run in a shared prediction log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import to_column, quote_identifier
from prevalens.functions.numbers import is_finite
from prevalens.operators.ranking import with_group_position


def _select_finite_pairs(
    df: DataFrame, actual: str, predicted: str, keys: Sequence[str]
) -> DataFrame:
    finite_df = df.where(is_finite(actual) & is_finite(predicted))
    return finite_df.selectExpr(
        *map(quote_identifier, keys),
        f"{quote_identifier(actual)} AS _actual",
        f"{quote_identifier(predicted)} AS _predicted",
    )


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``rmse``, ``mae`` and ``r2`` over the finite pairs; ``r2`` is null for a constant target."""
    mse_sql = "avg((_actual - _predicted) * (_actual - _predicted))"
    return (
        _select_finite_pairs(df, actual, predicted, by)
        .groupBy(*map(quote_identifier, by))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"sqrt({mse_sql}) AS rmse"),
            F.expr("avg(abs(_actual - _predicted)) AS mae"),
            F.expr(
                f"IF(min(_actual) < max(_actual), 1 - try_divide({mse_sql}, var_pop(_actual)), NULL) AS r2"
            ),
        )
    )


def actual_vs_predicted(
    df: DataFrame, category: str, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the mean actual and predicted values for each non-null category, with its alphabetical ``position``."""
    keys = [*by, category]
    means_df = (
        _select_finite_pairs(
            df.where(to_column(category).isNotNull()), actual, predicted, keys
        )
        .groupBy(*map(quote_identifier, keys))
        .agg(
            F.count("*").alias("row_count"),
            F.avg("_actual").alias("mean_actual"),
            F.avg("_predicted").alias("mean_predicted"),
        )
    )
    return with_group_position(means_df, by, [category]).selectExpr(
        *map(quote_identifier, keys),
        "int(position) AS position",
        "row_count",
        "mean_actual",
        "mean_predicted",
    )
