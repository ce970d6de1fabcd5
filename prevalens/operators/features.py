"""Encode numeric and categorical columns as features in [0, 1], fitting once and reusing the fit on new rows."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prevalens.functions.columns import quote_identifier
from prevalens.operators.encoding import Codebook
from prevalens.operators.scaling import Scale, fit_min_max
from prevalens.session import run_concurrently
from prevalens.sources.scratch import Measured
from prevalens.sources.tables import create_small_df, write_parquet

_SCALE_SCHEMA = "position int, column_name string, is_category boolean, origin double, spread double, flat double"
_CODE_SCHEMA = "column_name string, category string, row_count bigint, code int"


@dataclass(frozen=True)
class FeatureEncoder:
    """Indexes categories by frequency, then min-max scales the resulting codes and the numeric columns."""

    codebook: Codebook
    scales: Mapping[str, Scale]

    @classmethod
    def fit(
        cls,
        df: DataFrame | Measured,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        weight: str | None = None,
    ) -> "FeatureEncoder":
        input_df = df.table if isinstance(df, Measured) else df
        codebook, numeric_scales = run_concurrently(
            input_df.sparkSession,
            lambda: Codebook.by_frequency(df, categorical_cols, weight),
            lambda: fit_min_max(input_df, numeric_cols) if numeric_cols else {},
        )
        code_scales = {
            name: Scale.min_max(0, max(size - 1, 0))
            for name, size in codebook.sizes.items()
        }
        return cls(codebook, numeric_scales | code_scales)

    @property
    def features(self) -> list[str]:
        """The scaled column names: numeric, then categorical, each in the order passed to :meth:`fit`."""
        return [f"{name}_scaled" for name in self.scales]

    @property
    def is_empty(self) -> bool:
        """Whether the training data contained no categories."""
        return not any(self.codebook.sizes.values())

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code`` for each categorical column, the :attr:`features`, and a per-row ``unseen_count``."""
        code_cols = {name: f"{name}_code" for name in self.codebook.sizes}
        scaled_cols = dict(
            zip(
                self.features,
                (
                    scale(code_cols.get(name, name))
                    for name, scale in self.scales.items()
                ),
            )
        )
        unseen_count_sql = " + ".join(
            f"int({quote_identifier(code_cols[name])} = {size})"
            for name, size in self.codebook.sizes.items()
        )
        return self.codebook.encode(df, code_cols).withColumns(
            {**scaled_cols, "unseen_count": F.expr(unseen_count_sql)}
        )

    def save(self, path: str) -> None:
        codes_df = self.codebook.entries.table
        scale_rows = [
            (position, name, name in self.codebook.sizes, *astuple(scale))
            for position, (name, scale) in enumerate(self.scales.items())
        ]
        write_parquet(codes_df, f"{path}/codes")
        write_parquet(
            create_small_df(codes_df.sparkSession, scale_rows, _SCALE_SCHEMA),
            f"{path}/scales",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        scale_rows = sorted(
            spark.read.schema(_SCALE_SCHEMA).parquet(f"{path}/scales").collect()
        )
        codes_df = spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/codes")
        return cls(
            Codebook.from_table(
                codes_df, [row.column_name for row in scale_rows if row.is_category]
            ),
            {
                row.column_name: Scale(row.origin, row.spread, row.flat)
                for row in scale_rows
            },
        )
