"""Ordinary least squares regression, solved from aggregates computed in a single pass."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prevalens.functions.columns import (
    to_column,
    quote_identifier,
    sql_array,
    sql_number,
)
from prevalens.operators.lookup import join_lookup
from prevalens.sources.scratch import Measured, checkpoint_with_metrics
from prevalens.sources.tables import create_small_df

# Features are collinear if their correlation matrix has an eigenvalue this close to zero.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """A model that scores ``intercept + sum(weight * column)``. The intercept is None if training data was missing."""

    intercept: float | None
    weights: Mapping[str, float]
    is_unique: bool = True

    def score(self) -> Column:
        terms = (
            f"{sql_number(weight)} * {quote_identifier(name)}"
            for name, weight in self.weights.items()
        )
        return F.expr(" + ".join([sql_number(self.intercept), *terms]))

    def coefficients(
        self, spark: SparkSession, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the ``coefficient`` of each ``term``, including 'intercept'. ``names`` overrides feature names."""
        terms = [
            ("intercept", self.intercept),
            *zip(names or self.weights, self.weights.values()),
        ]
        return create_small_df(spark, terms, "term string, coefficient double")


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit unregularised least squares on columns of finite values.

    Constant features get a weight of 0, and collinear features split their weight.
    """
    quoted_cols = [quote_identifier(name) for name in (*features, label)]
    means, has_variance, covariances = df.selectExpr(
        sql_array(f"avg({name})" for name in quoted_cols),
        sql_array(f"min({name}) < max({name})" for name in quoted_cols[:-1]),
        sql_array(
            f"covar_pop({name}, {other})"
            for name in quoted_cols[:-1]
            for other in quoted_cols
        ),
    ).first()
    if means[-1] is None:
        return LinearModel(None, dict.fromkeys(features, 0.0), is_unique=False)

    covariances = np.reshape(covariances, (len(features), len(quoted_cols)))
    inv_std = np.divide(
        1,
        np.sqrt(covariances.diagonal()),
        out=np.zeros(len(features)),
        where=has_variance,
    )
    correlations = covariances[:, :-1] * np.outer(inv_std, inv_std)
    solution, _, rank, _ = np.linalg.lstsq(
        correlations, covariances[:, -1] * inv_std, rcond=_COLLINEARITY_TOLERANCE
    )
    weights = solution * inv_std
    intercept = float(means[-1] - weights @ means[:-1])
    return LinearModel(
        intercept,
        dict(zip(features, weights.tolist())),
        is_unique=bool(rank == len(features)),
    )


def level_aggregates(label: str) -> list[Column]:
    return [F.count("*").alias("row_count"), F.avg(to_column(label)).alias("mean")]


def baseline_level(category: str) -> Column:
    """Select the least frequent ``level`` and its ``mean`` from the output of :func:`level_aggregates`.

    Ties go to the last level in code point order.
    """
    return F.expr(
        f"max(struct(-row_count AS rarity, {quote_identifier(category)} AS level, mean))"
    )


@dataclass(frozen=True)
class LevelMeans:
    """Least squares on a single dummy-encoded categorical column, which predicts each level's mean.

    ``levels`` contains the category column, ``row_count`` and ``mean``. The least frequent level is the
    baseline: it has no dummy variable, and its mean is the intercept.
    """

    levels: Measured
    category: str

    @classmethod
    def fit(cls, df: DataFrame, category: str, label: str) -> "LevelMeans":
        return cls.from_table(
            df.groupBy(to_column(category)).agg(*level_aggregates(label)), category
        )

    @classmethod
    def from_table(cls, levels_df: DataFrame, category: str) -> "LevelMeans":
        baseline = baseline_level(category)
        return cls(
            checkpoint_with_metrics(
                levels_df, baseline=baseline["level"], intercept=baseline["mean"]
            ),
            category,
        )

    @property
    def intercept(self) -> float:
        return self.levels.metrics["intercept"] or 0.0

    def predict(
        self,
        df: DataFrame,
        output_col: str = "prediction",
        unseen_is_null: bool = False,
    ) -> DataFrame:
        """Add the prediction column. Unseen levels have no dummy variable, so they default to the intercept."""
        predictions_df = join_lookup(
            df,
            self.levels.select(
                to_column(self.category), F.col("mean").alias(output_col)
            ),
            [self.category],
        )
        return (
            predictions_df
            if unseen_is_null
            else predictions_df.fillna({output_col: self.intercept})
        )

    def coefficients(self) -> DataFrame:
        """Return the intercept and each non-baseline level's offset from it, with the ``row_count`` per ``term``."""
        level = to_column(self.category)
        is_baseline = level.eqNullSafe(self.levels.metrics["baseline"])
        return self.levels.table.select(
            F.when(is_baseline, "intercept")
            .otherwise(F.concat(F.lit(f"{self.category}="), level))
            .alias("term"),
            (F.col("mean") - F.when(is_baseline, 0.0).otherwise(self.intercept)).alias(
                "coefficient"
            ),
            "row_count",
        )
