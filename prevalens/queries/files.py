"""CSV loading, validation and export queries, and batch jobs that process uploaded files."""

from pyspark.sql import DataFrame, SparkSession

from prevalens.operators.profiling import content_profile
from prevalens.plans import file_jobs, upload_models
from prevalens.plans.demographic_models import MODEL_COLUMNS
from prevalens.plans.recipes import clean_standard_with_keys
from prevalens.queries.cleaning import (
    STANDARD_COLUMNS_SQL,
    basic_estimates_sql,
    candidates_sql,
    standard_sql,
    state_fence_sql,
    global_fence_sql,
)
from prevalens.queries.profiles import rate_statistics_sql
from prevalens.sources.csv_tables import write_and_reload_csv, scan_csv, write_csv
from prevalens.sources.scratch import resolve_output_dir, stage_as_parquet
from prevalens.sources.tables import SURVEY_FILES, SURVEY_ROWS
from prevalens.sources.uploads import REQUIRED_COLUMNS, CsvFiles

_INTEGER_SQL = "regexp_full_match({0}, ' *[+-]?[0-9]+ *')"
_DECIMAL_SQL = (
    "regexp_full_match({0}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
)
_YEAR_SQL = f"if({_INTEGER_SQL}, try_cast({{0}} AS int), NULL)"
_VALUE_SQL = f"if({_DECIMAL_SQL} AND isfinite(try_cast({{0}} AS double)), try_cast({{0}} AS double), NULL)"
_REQUIRED_FIELDS_SQL = ", ".join(
    f"fields[list_position(names, '{header}')] AS {name}"
    for header, name in REQUIRED_COLUMNS.items()
)
# Shared CTEs: ``headers`` holds each file's column names and ``records`` each record's fields (null if missing).
_PARSED_SQL = rf"""
WITH lines AS (
    SELECT file_id, unnest(kept) AS line, generate_subscripts(kept, 1) AS line_no
    FROM (SELECT file_id, [line FOR line IN regexp_split_to_array(ltrim(csv_text, chr(65279)), '\r?\n')
                           IF regexp_matches(line, '[^ \t\r]')] AS kept
          FROM survey_files)),
split AS (
    SELECT file_id, line_no, [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
                              FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines),
headers AS (
    SELECT f.file_id, coalesce(fields, []) AS names,
           [name FOR name IN {list(REQUIRED_COLUMNS)} IF name NOT IN coalesce(fields, [])] AS lacking
    FROM survey_files f LEFT JOIN split ON f.file_id = split.file_id AND line_no = 1),
records AS (
    SELECT file_id, [if(field IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'None'), NULL, field) FOR field IN fields] AS fields
    FROM split WHERE line_no > 1),
texts AS (
    SELECT *, {_REQUIRED_FIELDS_SQL}
    FROM headers LEFT JOIN records USING (file_id))"""


def survey_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all uploaded files into one typed table. Files missing a required column go to ``unusable_files``."""
    return file_jobs.load_survey_files(
        spark, SURVEY_FILES.path(data_dir), resolve_output_dir(spark, output_dir)
    )


SURVEY_CSV_LOAD_SQL = f"""{_PARSED_SQL}
SELECT file_id, {_YEAR_SQL.format("year_start")} AS year_start, {_YEAR_SQL.format("year_end")} AS year_end,
       location_desc, topic, question, {_VALUE_SQL.format("data_value")} AS data_value,
       education, income, race_ethnicity
FROM texts WHERE lacking = [] AND fields IS NOT NULL"""


def csv_upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded file for the required columns and count its malformed records."""
    return CsvFiles.from_uploads(SURVEY_FILES.read(spark, data_dir)).validate()


CSV_UPLOAD_VALIDATION_SQL = f"""{_PARSED_SQL}
SELECT file_id, lacking = [] AS accepted, coalesce(array_to_string(lacking, ','), '') AS missing_columns,
       count(fields) AS record_count, count(*) FILTER (len(fields) <> len(names)) AS ragged_records,
       if(lacking = [], count(*) FILTER (year_start IS NOT NULL AND {_YEAR_SQL.format("year_start")} IS NULL
                                      OR year_end IS NOT NULL AND {_YEAR_SQL.format("year_end")} IS NULL
                                      OR data_value IS NOT NULL AND {_VALUE_SQL.format("data_value")} IS NULL),
          NULL) AS bad_number_records
FROM texts GROUP BY file_id, lacking"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file from its values."""
    return CsvFiles.from_uploads(SURVEY_FILES.read(spark, data_dir)).infer_types()


CSV_TYPE_INFERENCE_SQL = f"""{_PARSED_SQL}
SELECT file_id, position::int AS position, names[position] AS column_name, count(field) AS filled_count,
       CASE WHEN count(field) = 0 OR NOT bool_and({_DECIMAL_SQL.format("field")}) THEN 'string'
            WHEN NOT bool_and({_INTEGER_SQL.format("field")}) THEN 'double'
            WHEN count(try_cast(field AS bigint)) < count(field) THEN 'double'
            WHEN count(try_cast(field AS int)) < count(field) THEN 'bigint' ELSE 'int' END AS inferred_type
FROM (SELECT *, fields[position] AS field
      FROM (SELECT file_id, names, fields, generate_subscripts(names, 1) AS position FROM texts))
GROUP BY file_id, position, names"""


def csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the raw survey to the CSV directory ``survey_rows`` and read it back losslessly."""
    return write_and_reload_csv(
        SURVEY_ROWS.read(spark, data_dir),
        f"{resolve_output_dir(spark, output_dir)}/survey_rows",
        single_file,
    )


ROUND_TRIP_SQL = "SELECT * FROM survey_rows"


def csv_inferred_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw survey as CSV, reload it with schema inference, and profile each column's type and contents."""
    csv_dir = f"{resolve_output_dir(spark, output_dir)}/survey_rows"
    write_csv(SURVEY_ROWS.read(spark, data_dir), csv_dir)
    profile_df = scan_csv(spark, csv_dir, line_end="\n", summary=content_profile)
    return profile_df.withColumnRenamed("data_type", "inferred_type")


def state_statistics_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the uploaded files and write CSVs of the cleaned rows and each state's mean, median and mode."""
    return file_jobs.run_state_statistics(
        spark, SURVEY_FILES.path(data_dir), resolve_output_dir(spark, output_dir)
    )


_UPLOADS_FLAGGED_SQL = global_fence_sql(
    basic_estimates_sql(f"({SURVEY_CSV_LOAD_SQL})", "file_id")
)
UPLOAD_STATE_STATISTICS_SQL = rate_statistics_sql(
    f"SELECT * FROM ({_UPLOADS_FLAGGED_SQL}) WHERE in_table AND state IS NOT NULL",
    "state",
)


def train_test_export_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the uploads to cleaned, training and test CSV directories, and return the training and test rows."""
    export = file_jobs.run_train_test_export(
        spark, SURVEY_FILES.path(data_dir), resolve_output_dir(spark, output_dir)
    )
    return export.both_sides()


# The union of the exported training and test rows; the split assignment cannot be expressed in SQL.
EXPORTED_ROWS_SQL = f"""
SELECT * EXCLUDE (row_id, in_state)
FROM ({state_fence_sql(standard_sql(f"({SURVEY_CSV_LOAD_SQL})", "file_id"))}) WHERE in_state"""


def upload_clean_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean each uploaded file independently and store the result for the model jobs."""
    return file_jobs.run_upload_cleaning(
        spark, SURVEY_FILES.path(data_dir), resolve_output_dir(spark, output_dir)
    )


CLEANED_UPLOADS_SQL = f"""
SELECT file_id, {STANDARD_COLUMNS_SQL}
FROM (SELECT DISTINCT * FROM ({candidates_sql(f"({SURVEY_CSV_LOAD_SQL})", "file_id")}))"""


def upload_linear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the rate on education level for each uploaded file and return the test metrics."""
    records_df = CsvFiles.from_uploads(SURVEY_FILES.read(spark, data_dir)).load()
    cleaned_df = clean_standard_with_keys(
        stage_as_parquet(records_df), within=["file_id"]
    )
    return upload_models.linear_test_errors(
        stage_as_parquet(
            cleaned_df.select("file_id", "row_id", "education", "obesity_rate")
        )
    )


def upload_model_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "logistic_balanced",
    file_id: int | None = None,
) -> DataFrame:
    """Clean each uploaded file (or only ``file_id``), fit the named model to it, and report metrics and chart data."""
    resolved_output_dir = resolve_output_dir(spark, output_dir)
    return file_jobs.run_upload_model(
        spark, SURVEY_FILES.path(data_dir), model, resolved_output_dir, file_id
    )


def upload_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five models per uploaded file and return each cleaned record's predictions and cluster assignment."""
    records_df = CsvFiles.from_uploads(SURVEY_FILES.read(spark, data_dir)).load(
        "record_no"
    )
    cleaned_df = clean_standard_with_keys(
        stage_as_parquet(records_df), within=["file_id"], key="record_no"
    )
    predictions_df = upload_models.with_all_predictions(
        stage_as_parquet(cleaned_df.select("file_id", "record_no", *MODEL_COLUMNS))
    )
    classification_columns = [
        "split",
        "probability",
        "logistic_prediction",
        "margin",
        "svm_prediction",
        "predicted_band",
    ]
    regression_columns = ["linear_split", "predicted_rate"]
    return predictions_df.select(
        "file_id",
        "record_no",
        "obesity_rate",
        *classification_columns,
        *regression_columns,
        "cluster",
    )
