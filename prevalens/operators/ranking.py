"""Row numbers and running totals that avoid shuffling an entire table or large group to a single task."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prevalens.functions.columns import ColumnOrName, to_column, quote_identifier
from prevalens.limits import GROUP_ROWS
from prevalens.operators.lookup import join_lookup
from prevalens.sources.scratch import (
    Measured,
    checkpoint_with_metrics,
    stage_as_parquet,
)

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order_by``, which must have no ties."""
    return with_sequential_id(df.orderBy(*map(to_column, order_by)), output_col)


def with_sequential_id(df: DataFrame, output_col: str) -> DataFrame:
    """Stage the DataFrame as Parquet and add consecutive 1-based IDs in its current row order.

    Rows are numbered within each partition. Only the partition row counts are collected, to compute
    each partition's starting offset.
    """
    staged_df = stage_as_parquet(
        df.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    partition_sizes = dict(staged_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return staged_df.withColumn(
        output_col, partition_offset + F.col("_place") % 2**_ROW_BITS
    ).drop("_place")


def top_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1. Each task keeps only its local top ``n``."""
    order_by = [to_column(key) for key in order_by]
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.withColumn(
        output_col, (F.monotonically_increasing_id() + 1).cast("int")
    )


def with_share(totals_df: DataFrame, keys: Sequence[str], amount_col: str) -> DataFrame:
    """Add each row's ``share`` of its group's ``amount_col`` total. Expects one row per class or cluster."""
    collected_rows = F.collect_list(
        F.struct(*map(quote_identifier, totals_df.columns))
    ).alias("_lines")
    with_total_df = (
        totals_df.groupBy(*keys)
        .agg(collected_rows, F.sum(amount_col).alias("_total"))
        .select(F.inline("_lines"), "_total")
    )
    return with_total_df.withColumn("share", F.try_divide(amount_col, "_total")).drop(
        "_total"
    )


def with_group_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
    most_rows: float = math.inf,
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``order_by``, which must have no ties within a group.

    ``most_rows`` is an upper bound on group size. If that many rows fit in one task, the group size check is skipped.
    """
    if not keys:
        return with_position(df, order_by, output_col)
    if most_rows <= GROUP_ROWS.of(df):
        window = Window.partitionBy(*map(quote_identifier, keys)).orderBy(
            *map(to_column, order_by)
        )
        return df.withColumn(output_col, F.row_number().over(window).cast("bigint"))
    return (
        with_running_total(df, keys, order_by, F.lit(1))
        .withColumnRenamed("running_total", output_col)
        .drop("group_total")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], amount: Column
) -> DataFrame:
    """Add the per-group ``running_total`` (including the current row) and ``group_total`` of ``amount``.

    Uses a plain window if every group fits in one task. Otherwise, rows are split evenly by range
    partitioning, and each running total is offset by the group's total from the preceding partitions.
    """
    group_cols, order_by = [quote_identifier(key) for key in keys], [
        to_column(key) for key in order_by
    ]
    checkpoint = checkpoint_with_metrics(df.withColumn("_amount", amount))
    if _groups_fit_one_task(checkpoint, group_cols):
        return checkpoint.table.withColumns(_window_totals(group_cols, order_by)).drop(
            "_amount"
        )

    partitioned_df = stage_as_parquet(
        checkpoint.table.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_totals_df = partitioned_df.groupBy(*group_cols, "_slice").agg(
        F.sum("_amount").alias("_amount")
    )
    offsets_df = partition_totals_df.withColumns(
        _window_totals(group_cols, ["_slice"])
    ).select(
        *group_cols,
        "_slice",
        (F.col("running_total") - F.col("_amount")).alias("_before"),
        "group_total",
    )
    local_totals_df = partitioned_df.withColumn(
        "running_total",
        _window_totals([*group_cols, "_slice"], order_by)["running_total"],
    )
    return (
        join_lookup(local_totals_df, offsets_df, [*keys, "_slice"])
        .withColumn("running_total", F.col("running_total") + F.col("_before"))
        .drop("_amount", "_slice", "_before")
    )


def _groups_fit_one_task(checkpoint: Measured, group_cols: Sequence[str]) -> bool:
    max_rows = GROUP_ROWS.of(checkpoint.table)
    if checkpoint.rows <= max_rows:
        return True
    group_sizes_df = checkpoint.table.groupBy(*group_cols).agg(
        F.count("*").alias("_size")
    )
    return group_sizes_df.agg(F.max("_size")).first()[0] <= max_rows


def _window_totals(
    group_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> dict[str, Column]:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    total = F.sum("_amount")
    return {
        "running_total": total.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        "group_total": total.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
