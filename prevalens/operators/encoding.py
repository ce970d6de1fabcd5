"""Categorical encoding, one-hot vectors and class weights for model input.

``StringIndexer`` holds all categories of a column in one process. The cardinality of locations grows
with the data, so the codebook is stored as a table and applied with a join.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from prevalens.functions.columns import (
    ColumnOrName,
    to_column,
    quote_identifier,
    sql_string,
)
from prevalens.functions.labels import level_rank
from prevalens.operators.lookup import join_lookup
from prevalens.operators.ranking import with_group_position
from prevalens.operators.reshaping import category_counts
from prevalens.sources.scratch import Measured, checkpoint_with_metrics

# Columns with at most this many categories are encoded with an inline expression instead of a join.
_MAX_INLINE_CATEGORIES = 16
_ENTRY_OVERHEAD_BYTES = 24


@dataclass(frozen=True)
class Codebook:
    """A mapping from each column's k categories to the codes 0 to k-1.

    ``entries`` has the columns ``column_name``, ``category``, ``row_count`` and ``code``. For each
    column, ``summaries`` holds its ``size`` k, the ``bytes`` of its entries and its ``first`` categories.
    """

    entries: Measured
    summaries: Mapping[str, Row]

    @property
    def sizes(self) -> dict[str, int]:
        return {name: summary.size for name, summary in self.summaries.items()}

    @classmethod
    def by_frequency(
        cls, df: DataFrame | Measured, columns: Sequence[str], weight: str | None = None
    ) -> "Codebook":
        """Assign codes by descending frequency, breaking ties in code point order."""
        return cls._fit(df, columns, weight, [F.desc("row_count"), "category"])

    @classmethod
    def alphabetical(
        cls, df: DataFrame | Measured, columns: Sequence[str]
    ) -> "Codebook":
        """Assign codes to the categories in code point order."""
        return cls._fit(df, columns, None, ["category"])

    @classmethod
    def from_table(cls, entries_df: DataFrame, columns: Sequence[str]) -> "Codebook":
        """Build a codebook from a table of stored entries."""

        def build_summary(name: str) -> Column:
            column_filter = f"column_name = {sql_string(name)}"
            return F.expr(
                f"""struct(count_if({column_filter}) AS size,
                    sum(IF({column_filter}, octet_length(category) + {_ENTRY_OVERHEAD_BYTES}, 0)) AS bytes,
                    collect_list(IF({column_filter} AND code < {_MAX_INLINE_CATEGORIES}, struct(code, category), NULL)) AS first)"""
            )

        checkpointed = checkpoint_with_metrics(
            entries_df, summaries=F.array(*map(build_summary, columns))
        )
        return cls(checkpointed, dict(zip(columns, checkpointed.metrics["summaries"])))

    @classmethod
    def _fit(
        cls,
        df: DataFrame | Measured,
        columns: Sequence[str],
        weight: str | None,
        order_by: Sequence[ColumnOrName],
    ) -> "Codebook":
        input_df, max_rows = (
            (df.table, df.rows) if isinstance(df, Measured) else (df, math.inf)
        )
        ranked_df = with_group_position(
            category_counts(input_df, columns, weight),
            ["column_name"],
            order_by,
            most_rows=max_rows,
        )
        entries_df = ranked_df.selectExpr(
            "column_name", "category", "row_count", "int(position - 1) AS code"
        )
        return cls.from_table(entries_df, columns)

    def encode(
        self,
        df: DataFrame,
        output_cols: Mapping[str, str],
        unknown: Literal["next", "null", "error"] = "next",
    ) -> DataFrame:
        """Add a code column for each entry in ``output_cols``, which maps input names to output names.

        Depending on ``unknown``, a null or unseen category is encoded as k (the next unused code), is encoded
        as null, or fails the job.
        """
        for name, output_col in output_cols.items():
            fallback_sql = {
                "next": str(self.sizes[name]),
                "null": "NULL",
                "error": f"raise_error(concat_ws(': ', {sql_string(f'unseen category in {name}')}, {quote_identifier(name)}))",
            }[unknown]
            summary = self.summaries[name]
            if summary.size <= _MAX_INLINE_CATEGORIES:
                df = df.withColumn(
                    output_col,
                    level_rank(
                        name, [category for _, category in sorted(summary.first)]
                    ),
                )
            else:
                column_entries = replace(self.entries, bytes=summary.bytes).where(
                    F.col("column_name") == name
                )
                df = join_lookup(
                    df,
                    column_entries.select(
                        F.col("category").alias(name), F.col("code").alias(output_col)
                    ),
                    [name],
                )
            df = df.withColumn(
                output_col,
                F.expr(f"coalesce({quote_identifier(output_col)}, {fallback_sql})"),
            )
        return df

    def one_hot(
        self,
        df: DataFrame,
        columns: Sequence[str],
        output_col: str,
        drop_last: bool = True,
    ) -> DataFrame:
        """Add an array column that concatenates the one-hot encodings of ``columns``.

        With ``drop_last``, each column's last category is omitted to avoid collinearity in a linear
        model. An unseen category is encoded as all zeros.
        """
        code_cols = {name: f"_code{i}" for i, name in enumerate(columns)}
        segments = []
        for name, code_col in code_cols.items():
            width = max(self.sizes[name] - drop_last, 0)
            zeros_before = f"array_repeat(0D, least({code_col}, {width}))"
            indicator = f"array_repeat(1D, int({code_col} < {width}))"
            zeros_after = f"array_repeat(0D, {width - 1} - {code_col})"
            segments += [zeros_before, indicator, zeros_after]
        return (
            self.encode(df, code_cols)
            .withColumn(output_col, F.expr(f"concat({', '.join(segments)})"))
            .drop(*code_cols.values())
        )


def fit_class_weights(
    df: DataFrame, label_col: str, labels: Sequence[str | int]
) -> Column:
    """Return balanced class weights, ``total rows / (k * class rows)``, for the k ``labels`` present in the data."""
    totals = df.agg(
        *(F.count_if(to_column(label_col) == label) for label in labels)
    ).first()
    class_counts = {label: count for label, count in zip(labels, totals) if count}
    mean_class_size = sum(class_counts.values()) / max(len(class_counts), 1)
    weights = (
        F.when(to_column(label_col) == label, mean_class_size / count)
        for label, count in class_counts.items()
    )
    return F.coalesce(*weights, F.lit(None).cast("double"))
