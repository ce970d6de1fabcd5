"""Streaming jobs that run until all available input is processed. Reuse the same ``output_dir`` to resume a job."""

from pyspark.sql import DataFrame, SparkSession

from prevalens.plans.definitions import EDUCATION_LEVELS
from prevalens.queries.cleaning import (
    CLEAN_STANDARD_SQL,
    KEYWORD_SQL,
    WEIGHT_TOPIC_SQL,
    alnum_sql,
    standard_sql,
    stripped_sql,
)
from prevalens.queries.files import SURVEY_CSV_LOAD_SQL
from prevalens.queries.profiles import rate_statistics_sql
from prevalens.sources.scratch import resolve_output_dir
from prevalens.sources.tables import (
    SCORED_CLASSES,
    SURVEY_FEED,
    SURVEY_FILES,
    SURVEY_ROWS,
)
from prevalens.streaming.feed import (
    clean_feed,
    score_feed,
    track_daily_quality,
    track_education_trend,
    track_state_statistics,
)
from prevalens.streaming.scores import track_classifier_accuracy
from prevalens.streaming.uploads import ingest_uploads, summarise_ingest

_RECORDS_SQL = "SELECT DISTINCT ON (record_id) * FROM survey_feed"
_WEIGHT_RECORDS_SQL = f"""
SELECT year_end AS year, {stripped_sql("location_desc")} AS state, {stripped_sql("education")} AS education_level,
       data_value AS obesity_rate
FROM ({_RECORDS_SQL}) WHERE {WEIGHT_TOPIC_SQL} AND isfinite(data_value) AND data_value BETWEEN 0 AND 100"""
_UTC_DAY_SQL = "make_timestamp(epoch_us({0}))::date"


def stream_upload_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each upload into a typed output table exactly once, and summarise it by upload date and survey year."""
    job = ingest_uploads(
        SURVEY_FILES.stream(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
    return summarise_ingest(job.catch_up())


INGEST_SUMMARY_SQL = f"""
SELECT {_UTC_DAY_SQL.format("uploaded_at")} AS upload_date, year_start, count(DISTINCT file_id) AS file_count,
       count(*) AS row_count, avg(data_value) AS mean_value
FROM ({SURVEY_CSV_LOAD_SQL}) JOIN survey_files USING (file_id) GROUP BY ALL"""


def stream_clean_standard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming estimates into an output table, removing duplicates regardless of how late they arrive."""
    return clean_feed(
        SURVEY_FEED.stream(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).catch_up()


CLEANED_FEED_SQL = (
    f"SELECT * EXCLUDE (row_id) FROM ({standard_sql('survey_feed', 'record_id')})"
)


def stream_state_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an output table of each state's mean, median and mode as estimates arrive."""
    return track_state_statistics(
        SURVEY_FEED.stream(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).catch_up()


FEED_STATE_STATISTICS_SQL = rate_statistics_sql(
    f"{_WEIGHT_RECORDS_SQL} AND location_desc IS NOT NULL", "state"
)


def stream_education_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the mean rate by survey year and education level, including late-arriving estimates for past years."""
    return track_education_trend(
        SURVEY_FEED.stream(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).catch_up()


FEED_EDUCATION_TREND_SQL = f"""
SELECT year, education_level, count(*) AS row_count, avg(obesity_rate) AS mean_rate
FROM ({_WEIGHT_RECORDS_SQL}) WHERE year IS NOT NULL AND education_level IN {EDUCATION_LEVELS} GROUP BY ALL"""


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the feed's daily data quality: duplicate deliveries, late records, and missing or out-of-range values."""
    return track_daily_quality(
        SURVEY_FEED.stream(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).catch_up()


FEED_DAILY_QUALITY_SQL = f"""
SELECT {_UTC_DAY_SQL.format("published_at")} AS published_date,
       count(*) AS deliveries, count(DISTINCT record_id) AS records,
       count(DISTINCT record_id) FILTER (epoch_us(received_at) - epoch_us(published_at) > 86400e6) AS late_records,
       count(DISTINCT record_id) FILTER (location_desc IS NULL) AS missing_state,
       count(DISTINCT record_id) FILTER (data_value IS NULL OR isnan(data_value)) AS missing_value,
       count(DISTINCT record_id) FILTER (NOT isnan(data_value) AND data_value NOT BETWEEN 0 AND 100) AS bad_value,
       count(DISTINCT record_id) FILTER (year_start IS NULL OR year_start NOT BETWEEN 2010 AND 2023) AS bad_year
FROM survey_feed GROUP BY ALL"""


def stream_rate_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming estimates, even with suppressed values, using the education model fitted on historical data."""
    feed_df = SURVEY_FEED.stream(spark, data_dir)
    historical_df = SURVEY_ROWS.read(spark, data_dir)
    return score_feed(
        feed_df, historical_df, resolve_output_dir(spark, output_dir)
    ).catch_up()


SCORED_FEED_SQL = f"""
SELECT record_id, education, actual_rate, predicted_rate
FROM (SELECT record_id, {alnum_sql("coalesce(education, 'Not Reported')")} AS education,
             if(data_value BETWEEN 0 AND 100, data_value, NULL) AS actual_rate
      FROM ({_RECORDS_SQL}) WHERE {KEYWORD_SQL})
LEFT JOIN (SELECT education, avg(obesity_rate) AS predicted_rate FROM ({CLEAN_STANDARD_SQL}) GROUP BY education)
USING (education)"""


def stream_classifier_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each classifier run's daily accuracy as its predictions are logged."""
    predictions_df = SCORED_CLASSES.stream(spark, data_dir)
    return track_classifier_accuracy(
        predictions_df, resolve_output_dir(spark, output_dir)
    ).catch_up()


DAILY_ACCURACY_SQL = f"""
SELECT run_id, {_UTC_DAY_SQL.format("scored_at")} AS scored_date, count(*) AS row_count,
       count(actual_class = predicted_class) AS judged_rows,
       count(*) FILTER (actual_class = predicted_class) AS correct_rows,
       correct_rows / nullif(judged_rows, 0) AS accuracy
FROM scored_classes GROUP BY run_id, scored_date"""
