"""Reshaping DataFrames between wide and long formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import (
    ColumnOrName,
    to_column,
    quote_identifier,
    sql_array,
    sql_string,
    row_weight,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union the DataFrames, adding a leading ``source_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(source_col), "*") for label, df in dfs.items()
    )


def unpivot_numeric(
    df: DataFrame,
    value_cols: Sequence[str],
    variable_col: str,
    id_cols: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Unpivot the numeric ``value_cols`` into rows, with the column name in ``variable_col`` and ``value`` as a double."""
    stack_args = ", ".join(
        f"{sql_string(name)}, double({quote_identifier(name)})" for name in value_cols
    )
    return df.select(
        *map(to_column, id_cols),
        F.expr(
            f"stack({len(value_cols)}, {stack_args}) AS ({quote_identifier(variable_col)}, value)"
        ),
    )


def aggregate_columns(
    df: DataFrame, aggregates: Mapping[str, Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate multiple columns in one pass, returning one row per group and ``column_name``.

    ``aggregates`` maps each input column to ``{output column: SQL aggregate expression}``.
    """
    structs = (
        f"struct({sql_string(name)} AS column_name, {', '.join(f'{sql} AS {alias}' for alias, sql in exprs.items())})"
        for name, exprs in aggregates.items()
    )
    group_cols = [quote_identifier(key) for key in by]
    return (
        df.groupBy(*group_cols)
        .agg(F.expr(f"{sql_array(structs)} AS _rows"))
        .select(*group_cols, F.inline("_rows"))
    )


def category_counts(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute the ``row_count`` for each ``column_name`` and non-null ``category`` in one pass."""
    stack_args = ", ".join(
        f"{sql_string(name)}, {quote_identifier(name)}" for name in columns
    )
    unpivoted_df = df.select(
        row_weight(weight_col).alias("rows"),
        F.expr(f"stack({len(columns)}, {stack_args}) AS (column_name, category)"),
    )
    grouped = unpivoted_df.where("category IS NOT NULL").groupBy(
        "column_name", "category"
    )
    return grouped.agg(F.sum("rows").alias("row_count"))


def crosstab(
    df: DataFrame, row_col: str, pivot_col: Column | str, values: Sequence[str | int]
) -> DataFrame:
    """Build a contingency table with one count column for each of ``values``, using zero for missing combinations."""
    return df.groupBy(to_column(row_col)).agg(
        *(
            F.count_if(to_column(pivot_col) == value).alias(str(value))
            for value in values
        )
    )
