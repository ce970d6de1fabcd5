"""Profiling queries for the raw tables and summary statistics for the cleaned rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prevalens.functions.numbers import nan_to_null
from prevalens.operators import profiling
from prevalens.operators.fences import group_fence_summary
from prevalens.operators.group_statistics import with_robust_statistics
from prevalens.operators.quantiles import approximate_quartiles
from prevalens.operators.ranking import top_rows, with_position
from prevalens.operators.reshaping import crosstab
from prevalens.plans import summaries
from prevalens.plans.definitions import (
    BANDS,
    EDUCATION_LEVELS,
    above_35_label,
    at_least_30_label,
    band_name,
    has_keyword,
    has_valid_value,
    has_valid_year,
    valid_value,
)
from prevalens.plans.exploration import distribution_overview, run_exploration
from prevalens.plans.place_models import AREA_MEASURES
from prevalens.plans.recipes import (
    STANDARD_COLUMNS,
    clean_basic,
    clean_robust,
    clean_standard,
)
from prevalens.queries.cleaning import (
    CLEAN_BASIC_SQL,
    CLEAN_ROBUST_SQL,
    CLEAN_STANDARD_SQL,
    KEYWORD_SQL,
)
from prevalens.sources.scratch import resolve_output_dir
from prevalens.sources.tables import AREA_FEATURES, SURVEY_ROWS

_COMPLETE_BASIC_SQL = (
    f"SELECT * FROM ({CLEAN_BASIC_SQL}) WHERE year IS NOT NULL AND state IS NOT NULL"
)


def rate_statistics_sql(rows: str, keys: str) -> str:
    return f"""
    SELECT {keys}, count(*) AS row_count, avg(obesity_rate) AS mean_rate, median(obesity_rate) AS median_rate,
           first(obesity_rate ORDER BY copies DESC, obesity_rate) AS mode_rate
    FROM (SELECT *, count(*) OVER (PARTITION BY {keys}, obesity_rate) AS copies FROM ({rows}))
    GROUP BY {keys}"""


def _histogram_sql(values_sql: str) -> str:
    return f"""
    WITH measured(v) AS ({values_sql}),
    span AS (SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS low, max(v) + if(min(v) = max(v), 0.5, 0) AS high
             FROM measured HAVING count(*) > 0),
    bins AS (SELECT bin::int AS bin, low + (high - low) * bin / 30 AS lower_edge,
                    low + (high - low) * (bin + 1) / 30 AS upper_edge
             FROM (SELECT *, unnest(range(30)) AS bin FROM span))
    SELECT bin, lower_edge, upper_edge, count(v) AS row_count
    FROM bins LEFT JOIN measured ON v >= lower_edge - 1e-9 AND v < if(bin = 29, 'inf'::double, upper_edge - 1e-9)
    GROUP BY ALL"""


def _boxplot_sql(values_sql: str) -> str:
    return f"""
    SELECT count(*) AS value_count, min(q[1]) AS q1, min(q[2]) AS median_value, min(q[3]) AS q3,
           min(v) FILTER (inside) AS low_whisker, max(v) FILTER (inside) AS high_whisker,
           count(*) FILTER (NOT inside) AS outliers
    FROM (SELECT v, quantile_cont(v, [0.25, 0.5, 0.75]) OVER () AS q,
                 v BETWEEN q[1] - 1.5 * (q[3] - q[1]) - 1e-9 AND q[3] + 1.5 * (q[3] - q[1]) + 1e-9 AS inside
          FROM ({values_sql}) AS measured(v))"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows, in total and for each cleaning and labelling condition."""
    conditions = {
        "with_state": F.isnotnull("location_desc"),
        "valid_year": has_valid_year(),
        "valid_value": has_valid_value(),
        "at_least_30": at_least_30_label(valid_value()) == 1,
        "above_35": above_35_label(valid_value()) == 1,
    }
    return profiling.count_rows(SURVEY_ROWS.read(spark, data_dir), conditions)


ROW_COUNTS_SQL = """
SELECT count(*) AS total_rows, count(location_desc) AS with_state,
       count(*) FILTER (year_start BETWEEN 2010 AND 2023) AS valid_year,
       count(*) FILTER (data_value BETWEEN 0 AND 100) AS valid_value,
       count(*) FILTER (data_value BETWEEN 30 AND 100) AS at_least_30,
       count(*) FILTER (data_value > 35 AND data_value <= 100) AS above_35
FROM survey_rows"""


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw table's stored schema: each column's position, type and non-missing count."""
    return profiling.schema_profile(spark.read.parquet(SURVEY_ROWS.path(data_dir)))


SCHEMA_PROFILE_SQL = """
SELECT position, column_name, data_type, filled_count, (SELECT count(*) FROM survey_rows) AS total_rows
FROM (UNPIVOT (SELECT count(COLUMNS(*))
               FROM (SELECT * REPLACE (if(isnan(data_value), NULL, data_value) AS data_value) FROM survey_rows))
      ON COLUMNS(*) INTO NAME column_name VALUE filled_count)
JOIN (SELECT column_name, ordinal_position::int AS position,
             replace(replace(lower(data_type), 'integer', 'int'), 'varchar', 'string') AS data_type
      FROM information_schema.columns WHERE table_name = 'survey_rows') USING (column_name)"""


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the keyword-filtered rows, before any are dropped or imputed."""
    return profiling.missing_profile(
        SURVEY_ROWS.read(spark, data_dir).where(has_keyword()).select(*STANDARD_COLUMNS)
    )


MISSING_VALUE_PROFILE_SQL = f"""
WITH selected AS (
    SELECT year_start, location_desc, topic, question, if(isnan(data_value), NULL, data_value) AS data_value,
           education, income, race_ethnicity
    FROM survey_rows WHERE {KEYWORD_SQL})
SELECT column_name, total_rows, total_rows - filled AS missing_count,
       100 * missing_count / nullif(total_rows, 0) AS missing_pct
FROM (UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM selected)
      ON COLUMNS(* EXCLUDE total_rows) INTO NAME column_name VALUE filled)"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the continuous area columns."""
    return profiling.describe_numeric(
        AREA_FEATURES.read(spark, data_dir), AREA_MEASURES
    )


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
               min(v) AS min_value, quantile_cont(v, 0.25) AS q1, median(v) AS median_value,
               quantile_cont(v, 0.75) AS q3, max(v) AS max_value
        FROM (SELECT {name} AS v FROM area_features WHERE isfinite(v))"""
    for name in AREA_MEASURES
)


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of the continuous area columns in one pass, within a relative rank error of 1e-4."""
    return approximate_quartiles(AREA_FEATURES.read(spark, data_dir), AREA_MEASURES)


def rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the valid percentages with 30 equal-width bins."""
    return profiling.histogram(
        SURVEY_ROWS.read(spark, data_dir).where(has_valid_value()), "data_value"
    )


RATE_HISTOGRAM_SQL = _histogram_sql(
    "SELECT data_value FROM survey_rows WHERE isfinite(data_value) AND data_value BETWEEN 0 AND 100"
)


def rate_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of the raw ``data_value`` column."""
    return profiling.boxplot(SURVEY_ROWS.read(spark, data_dir), "data_value")


RATE_BOXPLOT_SQL = _boxplot_sql(
    "SELECT data_value FROM survey_rows WHERE isfinite(data_value)"
)


def location_robust_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row with its location's median and interquartile range. Location names are not normalised."""
    survey_df = SURVEY_ROWS.read(spark, data_dir).select(
        "row_id", "location_desc", "data_value"
    )
    return with_robust_statistics(survey_df, ["location_desc"], "data_value").drop(
        "data_value"
    )


LOCATION_ROBUST_STATS_SQL = """
SELECT row_id, location_desc, count(v) OVER own AS value_count, median(v) OVER own AS group_median,
       quantile_disc(v, 0.75) OVER own - quantile_disc(v, 0.25) OVER own AS group_iqr
FROM (SELECT *, if(isfinite(data_value), data_value, NULL) AS v FROM survey_rows)
WINDOW own AS (PARTITION BY location_desc)"""


def approx_location_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw location's median, quartiles and count of valid values within its outlier fence.

    Approximate quartiles would be sufficient, but the value counts needed for the exact median
    also yield exact quartiles, without a quantile sketch per location.
    """
    valid_df = SURVEY_ROWS.read(spark, data_dir).where(
        F.isnotnull("location_desc") & has_valid_value()
    )
    fences_df = group_fence_summary(valid_df, ["location_desc"], "data_value")
    return fences_df.withColumnsRenamed(
        {"value_count": "row_count", "median": "median_value"}
    )


LOCATION_FENCE_SQL = """
SELECT location_desc, count(*) AS row_count, median_value, q1, q3,
       count(*) FILTER (abs(data_value - median_value) <= 1.5 * (q3 - q1) + 1e-9) AS kept_rows
FROM (SELECT location_desc, data_value, median(data_value) OVER own AS median_value,
             quantile_disc(data_value, 0.25) OVER own AS q1, quantile_disc(data_value, 0.75) OVER own AS q3
      FROM survey_rows WHERE location_desc IS NOT NULL AND isfinite(data_value) AND data_value BETWEEN 0 AND 100
      WINDOW own AS (PARTITION BY location_desc))
GROUP BY location_desc, median_value, q1, q3"""


def sorted_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw rows by ``data_value`` descending, with missing values last and ties broken by ``row_id``."""
    survey_df = SURVEY_ROWS.read(spark, data_dir).select(
        "row_id", nan_to_null("data_value").alias("data_value")
    )
    return with_position(survey_df, [F.desc_nulls_last("data_value"), "row_id"])


SORTED_ESTIMATES_SQL = """
SELECT *, row_number() OVER (ORDER BY data_value DESC NULLS LAST, row_id) AS position
FROM (SELECT row_id, if(isnan(data_value), NULL, data_value) AS data_value FROM survey_rows)"""


def top_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest rates after robust cleaning, breaking ties by ``row_id`` for deterministic results."""
    columns = ["row_id", "year", "state", "education", "obesity_rate"]
    cleaned_df = clean_robust(SURVEY_ROWS.read(spark, data_dir), columns=columns)
    return top_rows(cleaned_df, [F.desc("obesity_rate"), "row_id"], 20).select(
        "position", *columns
    )


TOP_ESTIMATES_SQL = f"""
SELECT (row_number() OVER (ORDER BY obesity_rate DESC, row_id))::int AS position,
       row_id, year, state, education, obesity_rate
FROM ({CLEAN_ROBUST_SQL}) QUALIFY position <= 20"""


def state_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and mode of the rate per state after basic cleaning."""
    return summaries.rate_statistics(
        clean_basic(
            SURVEY_ROWS.read(spark, data_dir), columns=["state", "obesity_rate"]
        )
    )


STATE_STATISTICS_SQL = rate_statistics_sql(
    f"SELECT * FROM ({CLEAN_BASIC_SQL}) WHERE state IS NOT NULL", "state"
)


def question_state_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and mode per state and question, so that different measures are not pooled."""
    return summaries.rate_statistics(
        clean_standard(SURVEY_ROWS.read(spark, data_dir)), ["state", "question"]
    )


QUESTION_STATE_STATISTICS_SQL = rate_statistics_sql(
    f"SELECT * FROM ({CLEAN_STANDARD_SQL}) WHERE question IS NOT NULL",
    "state, question",
)


def education_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly mean rate for each of the four ordered education levels."""
    return summaries.education_trend(
        clean_basic(SURVEY_ROWS.read(spark, data_dir), key=None).dropna()
    )


EDUCATION_TREND_SQL = f"""
WITH listed AS (SELECT * FROM ({_COMPLETE_BASIC_SQL}) WHERE education_level IN {EDUCATION_LEVELS}),
cells AS (SELECT year, unnest({list(EDUCATION_LEVELS)}) AS education_level, unnest([0, 1, 2, 3]) AS level_rank
          FROM (SELECT DISTINCT year FROM listed))
SELECT year, education_level, level_rank, count(obesity_rate) AS row_count, avg(obesity_rate) AS mean_rate
FROM cells LEFT JOIN listed USING (year, education_level) GROUP BY ALL"""


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all states by their mean cleaned rate, highest first."""
    cleaned_df = clean_basic(
        SURVEY_ROWS.read(spark, data_dir), columns=["year", "state", "obesity_rate"]
    )
    return summaries.state_ranking(cleaned_df.dropna())


STATE_RANKING_SQL = f"""
SELECT state, count(*) AS row_count, avg(obesity_rate) AS mean_rate,
       row_number() OVER (ORDER BY round(mean_rate, 9) DESC, state) AS position
FROM ({_COMPLETE_BASIC_SQL}) GROUP BY state"""


def state_band_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each state's cleaned rows in the low, medium and high rate bands."""
    return crosstab(
        clean_standard(SURVEY_ROWS.read(spark, data_dir)), "state", band_name(), BANDS
    )


STATE_BAND_CROSSTAB_SQL = f"""
SELECT state, count(*) FILTER (obesity_rate < 30) AS low,
       count(*) FILTER (obesity_rate >= 30 AND obesity_rate < 35) AS medium,
       count(*) FILTER (obesity_rate >= 35) AS high
FROM ({CLEAN_STANDARD_SQL}) GROUP BY state"""


def exploration_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploration reports, and return the summary, histogram and boxplot as one table."""
    return distribution_overview(
        run_exploration(
            SURVEY_ROWS.read(spark, data_dir), resolve_output_dir(spark, output_dir)
        )
    )


EXPLORATION_OVERVIEW_SQL = f"""
WITH complete AS (SELECT year::double AS year, obesity_rate FROM ({_COMPLETE_BASIC_SQL})),
summary AS (
    SELECT item, count(*)::double AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
           quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
    FROM (UNPIVOT complete ON year, obesity_rate INTO NAME item VALUE v) GROUP BY item),
box AS (
    SELECT low_whisker, high_whisker, outliers::double AS outliers
    FROM ({_boxplot_sql("SELECT obesity_rate FROM complete")}) WHERE value_count > 0)
SELECT 'summary' AS section, item, statistic, value
FROM summary UNPIVOT INCLUDE NULLS (value FOR statistic IN (count, mean, std, min, q1, median, q3, max))
UNION ALL
SELECT 'histogram', bin::varchar, 'count', row_count FROM ({_histogram_sql("SELECT obesity_rate FROM complete")})
UNION ALL
SELECT 'boxplot', 'obesity_rate', statistic, value FROM (UNPIVOT box ON COLUMNS(*) INTO NAME statistic VALUE value)"""
