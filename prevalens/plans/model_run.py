"""Result types for model runs and helpers for writing their reports."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.operators.reshaping import union_with_source, unpivot_numeric
from prevalens.sources.csv_tables import write_reports


class Report(NamedTuple):
    """A small, lazily built result table. ``keys`` identify a row; all other columns are numeric."""

    build: Callable[[], DataFrame]
    keys: Sequence[str]


def score_report(
    build: Callable[[], DataFrame], metrics: Sequence[str], run_keys: Sequence[str] = ()
) -> Report:
    """Create a report that unpivots ``metrics`` from one row per run into ``metric`` and ``value`` columns."""
    return Report(
        lambda: unpivot_numeric(build(), metrics, "metric", run_keys), ["metric"]
    )


@dataclass(frozen=True)
class ModelRun:
    """A fitted ``model``, its ``predictions`` for all rows, and its ``reports``, which include 'scores'.

    ``scatter`` is an optional sample of points for a scatter plot.
    """

    model: Any
    predictions: DataFrame
    reports: Mapping[str, Report]
    scatter: Report | None = None

    def with_scatter(self) -> "ModelRun":
        """Return the run with its scatter sample, if any, added to the reports. Building it costs an extra scan."""
        if self.scatter is None:
            return self
        return ModelRun(
            self.model, self.predictions, {**self.reports, "scatter": self.scatter}
        )

    def publish(self, output_dir: str) -> dict[str, DataFrame]:
        """Write every report as CSV under ``output_dir`` and return the written tables."""
        builders = {name: report.build for name, report in self.reports.items()}
        return write_reports(self.predictions.sparkSession, builders, output_dir)

    def as_one_table(
        self, published_reports: Mapping[str, DataFrame], run_keys: Sequence[str]
    ) -> DataFrame:
        """Union the published reports in long format: ``report``, the run keys, ``item``, ``statistic`` and ``value``."""
        long_dfs = {}
        for name, df in published_reports.items():
            keys = self.reports[name].keys
            value_cols = df.drop(*run_keys, *keys).columns
            long_dfs[name] = unpivot_numeric(
                df,
                value_cols,
                "statistic",
                [*run_keys, F.concat_ws("/", *keys).alias("item")],
            )
        return union_with_source(long_dfs, "report")
