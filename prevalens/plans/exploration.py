"""Exploratory data analysis of the cleaned survey."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.operators.profiling import (
    boxplot,
    describe_numeric,
    histogram,
    missing_profile,
)
from prevalens.operators.quantiles import exact_quantiles
from prevalens.operators.reshaping import union_with_source, unpivot_numeric
from prevalens.plans.recipes import clean_basic
from prevalens.plans.summaries import education_trend, state_ranking
from prevalens.sources.csv_tables import write_reports

_SUMMARY_STATISTICS = ("count", "mean", "std", "min", "q1", "median", "q3", "max")


def run_exploration(raw_df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Clean the raw data with the basic recipe, then write and return the summary statistics and chart data.

    'missing_values' covers all cleaned rows. The other reports exclude rows containing nulls:
    'summary', 'histogram', 'boxplot', 'education_trend' and 'state_ranking'.
    """
    cleaned_df = clean_basic(raw_df, key=None)
    complete_df = cleaned_df.dropna()
    quartiles = exact_quantiles(complete_df, ["year", "obesity_rate"])
    reports = {
        "missing_values": partial(missing_profile, cleaned_df),
        "summary": partial(describe_numeric, complete_df, list(quartiles), quartiles),
        "histogram": partial(histogram, complete_df, "obesity_rate"),
        "boxplot": partial(
            boxplot, complete_df, "obesity_rate", quartiles=quartiles["obesity_rate"]
        ),
        "education_trend": partial(education_trend, complete_df),
        "state_ranking": partial(state_ranking, complete_df),
    }
    return write_reports(raw_df.sparkSession, reports, output_dir)


def distribution_overview(reports: dict[str, DataFrame]) -> DataFrame:
    """Combine the summary, histogram and boxplot from :func:`run_exploration` into one long-format table."""
    summary_df = (
        reports["summary"].where("value_count > 0").toDF("item", *_SUMMARY_STATISTICS)
    )
    histogram_df = reports["histogram"].selectExpr(
        "string(bin) AS item", "row_count AS count"
    )
    boxplot_df = (
        reports["boxplot"]
        .where("value_count > 0")
        .withColumn("item", F.lit("obesity_rate"))
    )
    sections = {
        "summary": unpivot_numeric(
            summary_df, _SUMMARY_STATISTICS, "statistic", ["item"]
        ),
        "histogram": unpivot_numeric(histogram_df, ["count"], "statistic", ["item"]),
        "boxplot": unpivot_numeric(
            boxplot_df,
            ["low_whisker", "high_whisker", "outliers"],
            "statistic",
            ["item"],
        ),
    }
    return union_with_source(sections, "section")
