"""Feature scaling for numeric columns. Fitting takes one pass, and transforming uses plain column arithmetic."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import ColumnOrName, to_column, quote_identifier
from prevalens.functions.numbers import finite_or_null, is_finite
from prevalens.operators.reshaping import aggregate_columns


@dataclass(frozen=True)
class Scale:
    """A scaler that computes ``(x - origin) / spread`` without clipping, or returns ``flat`` if ``spread`` is zero."""

    origin: float
    spread: float
    flat: float

    @classmethod
    def min_max(cls, low: float | None, high: float | None) -> "Scale":
        return (
            cls(0.0, 0.0, 0.5)
            if low is None
            else cls(float(low), float(high - low), 0.5)
        )

    def __call__(self, value: ColumnOrName) -> Column:
        """Return the scaled value, or null if the input is null, NaN or infinite."""
        value = to_column(value)
        return F.when(
            is_finite(value),
            (value - self.origin) / self.spread if self.spread else self.flat,
        )


def _summarise(
    df: DataFrame, columns: Sequence[str], agg_functions: Sequence[str]
) -> list:
    aggregates = {
        name: {
            function: f"{function}({quote_identifier(name)})"
            for function in agg_functions
        }
        for name in columns
    }
    values_df = df.select(
        *(
            finite_or_null(to_column(name).cast("double")).alias(name)
            for name in columns
        )
    )
    return aggregate_columns(values_df, aggregates).collect()


def fit_min_max(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Fit min-max scalers that map each column's finite values to [0, 1]; a constant column maps to 0.5."""
    return {
        name: Scale.min_max(low, high)
        for name, low, high in _summarise(df, columns, ["min", "max"])
    }


def fit_standard(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Fit standard scalers (mean 0, population standard deviation 1); a constant column maps to 0."""
    return {
        name: Scale(mean or 0.0, 0.0 if low == high else stddev, 0.0)
        for name, low, high, mean, stddev in _summarise(
            df, columns, ["min", "max", "avg", "stddev_pop"]
        )
    }


def apply_scales(
    df: DataFrame, scalers: Mapping[str, Scale], suffix: str = ""
) -> DataFrame:
    """Apply the fitted scalers, replacing the input columns or adding new ones if ``suffix`` is given."""
    return df.withColumns(
        {name + suffix: scaler(name) for name, scaler in scalers.items()}
    )
