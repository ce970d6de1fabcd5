"""Helpers for preparing weighted training data for iterative solvers."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import (
    to_column,
    quote_identifier,
    sql_double_array,
    row_weight,
)
from prevalens.sources.scratch import Measured, checkpoint_with_metrics

# Every iteration is a Spark job, so each task needs enough rows to amortise its start-up overhead.
_CELLS_PER_TASK = 50_000


def count_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of ``columns`` with its row count in ``rows``."""
    return df.groupBy(*map(quote_identifier, columns)).agg(F.count("*").alias("rows"))


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.expr(sql_double_array(features)))
    )


def mark_categorical(df: DataFrame, cardinalities: Mapping[str, int]) -> DataFrame:
    """Attach MLlib metadata marking each column as nominal, with the given cardinality."""
    for name, cardinality in cardinalities.items():
        df = df.withMetadata(
            name, {"ml_attr": {"type": "nominal", "num_vals": cardinality}}
        )
    return df


def prepare_binary_examples(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str | None,
    **metrics: Column,
) -> Measured:
    """Select and checkpoint the features, a 0/1 ``label`` and a ``weight``.

    Collects the ``total`` and ``positive`` weights, the ``lowest`` and ``highest`` labels, and any extra ``metrics``.
    """
    examples_df = df.select(
        *map(to_column, features),
        to_column(label).cast("int").alias("label"),
        row_weight(weight).alias("weight"),
    )
    return checkpoint_with_metrics(
        examples_df,
        total=F.sum("weight"),
        positive=F.expr("sum(weight * label)"),
        lowest=F.min("label"),
        highest=F.max("label"),
        **metrics,
    )


def coalesce_by_row_count(examples: Measured) -> DataFrame:
    """Coalesce the examples to a partition count based on their row count."""
    return examples.table.coalesce(max(1, math.ceil(examples.rows / _CELLS_PER_TASK)))
