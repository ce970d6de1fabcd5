"""Deterministic train/test splits and sampling. Results depend only on the seed and the row keys."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prevalens.functions.columns import to_column, quote_identifier
from prevalens.functions.draws import random_sort_key, uniform
from prevalens.operators.lookup import join_lookup
from prevalens.operators.quantiles import order_statistics

TRAIN, TEST = "train", "test"


def with_split(df: DataFrame, is_test: Column) -> DataFrame:
    """Add a ``split`` column: 'test' where ``is_test`` is true, otherwise 'train'."""
    return df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def random_split(df: DataFrame, key: str, test_fraction: float, seed: int) -> DataFrame:
    """Assign each row's ``split`` independently at random, so assignments stay stable as the table grows."""
    return with_split(df, uniform(key, seed) < test_fraction)


def exact_split(df: DataFrame, key: str, test_fraction: float, seed: int) -> DataFrame:
    """Add ``split`` with exactly ``ceil(test_fraction * row_count)`` test rows. ``key`` must be a unique integer column.

    The test set is the rows with the lowest random sort keys. Only the cutoff value is computed, so
    the input rows are never sorted or shuffled.
    """
    return with_split(df, fit_exact_split(df, key, test_fraction, seed))


def fit_exact_split(df: DataFrame, key: str, test_fraction: float, seed: int) -> Column:
    """Return the predicate that selects the test rows for :func:`exact_split`."""
    if not 0 < test_fraction <= 1:
        raise ValueError(
            f"test_share must be above 0 and at most 1, not {test_fraction}"
        )
    exact_fraction = Fraction(str(test_fraction))
    sort_key = random_sort_key(key, seed)
    stats = order_statistics(
        df.select(sort_key.alias("draw")),
        ["draw"],
        lambda row_count: [math.ceil(row_count * exact_fraction) - 1],
    )
    return sort_key <= max(stats["draw"].at_rank.values(), default=0)


def train_rows(df: DataFrame) -> DataFrame:
    return df.where(f"split = '{TRAIN}'")


def filter_test_rows(df: DataFrame) -> DataFrame:
    return df.where(f"split = '{TEST}'")


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], key: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per group (all rows for smaller groups), adding ``draw_no`` and ``series_rows``.

    Spark applies a rank limit of up to 1,000 (``spark.sql.optimizer.windowGroupLimitThreshold``)
    before the shuffle, so each task shuffles at most ``size`` rows per group.
    """
    quoted_cols = [quote_identifier(name) for name in group_cols]
    window = Window.partitionBy(*quoted_cols).orderBy(
        random_sort_key(key, seed), to_column(key)
    )
    sampled_df = df.withColumn("draw_no", F.row_number().over(window)).where(
        F.col("draw_no") <= size
    )
    return join_lookup(
        sampled_df,
        df.groupBy(*quoted_cols).agg(F.count("*").alias("series_rows")),
        group_cols,
    )


def scatter_points(
    df: DataFrame,
    x: str,
    y: str,
    series_cols: Sequence[str],
    key: str,
    size: int = 200,
    jitter: float = 0.0,
    seed: int = 7,
) -> DataFrame:
    """Sample scatter plot points from each series, offsetting ``x`` by up to ``jitter`` in either direction."""
    points_df = df.select(
        *map(to_column, series_cols),
        to_column(key),
        to_column(x).alias("x"),
        to_column(y).alias("y"),
    )
    offset = (uniform(key, seed + 1) * 2 - 1) * jitter
    return sample_per_group(points_df, series_cols, key, size, seed).select(
        *map(to_column, series_cols),
        "draw_no",
        "series_rows",
        to_column(key),
        (F.col("x") + offset).alias("x"),
        "y",
    )
