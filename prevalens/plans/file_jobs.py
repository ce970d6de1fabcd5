"""Jobs that ingest raw CSV files.

``input_path`` is a CSV file, a directory of CSV files, or a Parquet table of uploads. Results are written
to subdirectories of ``output_dir`` and overwritten on rerun, including after an interrupted run. A file
missing a required column is listed in ``unusable_files`` and does not fail the job.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prevalens.functions.draws import content_hash
from prevalens.operators.profiling import missing_profile, schema_profile
from prevalens.operators.sampling import (
    TEST,
    TRAIN,
    filter_test_rows,
    random_split,
    train_rows,
)
from prevalens.operators.scaling import apply_scales, fit_min_max
from prevalens.plans.definitions import SEED, TEST_SHARE, has_keyword
from prevalens.plans.demographic_models import MODEL_COLUMNS
from prevalens.plans.recipes import (
    STANDARD_COLUMNS,
    clean_basic,
    clean_standard_with_keys,
    drop_state_outliers,
)
from prevalens.plans.summaries import rate_statistics
from prevalens.plans.upload_models import FILE_KEYS, MODELS
from prevalens.session import run_concurrently
from prevalens.sources.csv_tables import write_and_reload_csv, write_reports
from prevalens.sources.scratch import stage_as_parquet
from prevalens.sources.tables import write_parquet
from prevalens.sources.uploads import REQUIRED_COLUMNS, CsvFiles

_PREVIEW_ROWS = 5

log = logging.getLogger(__name__)


def load_survey_files(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Report the unusable files and return the typed records from all usable ones."""
    files = CsvFiles.open(spark, input_path)
    write_reports(spark, {"unusable_files": files.unusable}, output_dir)
    return files.load()


def load_survey_rows(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Load records with :func:`load_survey_files` and add the content-hash ``row_id`` the model suites require."""
    records_df = load_survey_files(spark, input_path, output_dir)
    return records_df.withColumn(
        "row_id", content_hash(list(REQUIRED_COLUMNS.values()))
    )


def run_state_statistics(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Clean the combined files with the basic recipe and compute the mean, median and mode per state.

    Writes the CSV directories ``cleaned``, ``cleaned_columns`` (types and non-null counts) and
    ``state_statistics``, and returns the state statistics.
    """
    cleaned_df = clean_basic(
        stage_as_parquet(load_survey_files(spark, input_path, output_dir)), key=None
    )
    outputs = {
        "cleaned": lambda: cleaned_df,
        "cleaned_columns": partial(schema_profile, cleaned_df),
        "state_statistics": partial(rate_statistics, cleaned_df),
    }
    return write_reports(spark, outputs, output_dir)["state_statistics"]


@dataclass(frozen=True)
class ExportResult:
    """Outputs of :func:`run_train_test_export`, plus the unsaved rates, min-max scaled before outlier removal."""

    cleaned: DataFrame
    train: DataFrame
    test: DataFrame
    missing_values: DataFrame
    scaled_rates: DataFrame

    def both_sides(self) -> DataFrame:
        """Union the training and test outputs, tagging each row with its ``split``."""
        return self.train.withColumn("split", F.lit(TRAIN)).unionByName(
            self.test.withColumn("split", F.lit(TEST))
        )


def run_train_test_export(
    spark: SparkSession, input_path: str, output_dir: str, single_file: bool = False
) -> ExportResult:
    """Clean the combined files with the robust recipe and export a deterministic, roughly 80/20 train/test split.

    Writes the CSV directories ``cleaned``, ``train``, ``test`` and ``missing_values``, which profiles
    the keyword-matched records before any are dropped. Also logs a preview of the scaled rates.
    """
    matched_df = stage_as_parquet(
        load_survey_files(spark, input_path, output_dir)
        .where(has_keyword())
        .select(*STANDARD_COLUMNS)
    )
    missing_values_df, cleaned_df = run_concurrently(
        spark,
        lambda: write_and_reload_csv(
            missing_profile(matched_df), f"{output_dir}/missing_values"
        ),
        lambda: stage_as_parquet(clean_standard_with_keys(matched_df)),
    )
    scalers, inliers_df = run_concurrently(
        spark,
        partial(fit_min_max, cleaned_df, ["obesity_rate"]),
        partial(drop_state_outliers, cleaned_df),
    )
    scaled_rates_df = apply_scales(
        cleaned_df.select("obesity_rate"), scalers, "_scaled"
    )
    log.info(
        "First rates and their scaled values: %s",
        [tuple(row) for row in scaled_rates_df.take(_PREVIEW_ROWS)],
    )

    split_df = random_split(inliers_df, "row_id", TEST_SHARE, SEED)
    outputs = {
        "cleaned": split_df,
        "train": train_rows(split_df),
        "test": filter_test_rows(split_df),
    }

    def write_output(name: str) -> DataFrame:
        return write_and_reload_csv(
            outputs[name].drop("row_id", "split"), f"{output_dir}/{name}", single_file
        )

    written_dfs = run_concurrently(
        spark, *(partial(write_output, name) for name in outputs)
    )
    return ExportResult(*written_dfs, missing_values_df, scaled_rates_df)


def run_upload_cleaning(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Clean each file independently with the standard recipe, then write and return the combined rows.

    Writes the Parquet table ``cleaned_uploads``, from which :func:`read_cleaned_upload` loads model input.
    """
    cleaned_df = clean_standard_with_keys(
        stage_as_parquet(load_survey_files(spark, input_path, output_dir)),
        within=["file_id"],
    )
    # Sort by file_id so that reading one upload can skip the row groups of all others.
    return write_parquet(
        cleaned_df.sortWithinPartitions("file_id"), f"{output_dir}/cleaned_uploads"
    ).drop("row_id")


def read_cleaned_upload(
    spark: SparkSession, cleaning_dir: str, file_id: int | str
) -> DataFrame:
    """Read one file's rows from the :func:`run_upload_cleaning` output, ready for :func:`fit_model_per_file`."""
    return spark.read.parquet(f"{cleaning_dir}/cleaned_uploads").where(
        F.col("file_id") == file_id
    )


def fit_model_per_file(
    cleaned_df: DataFrame, model_name: str, output_dir: str
) -> DataFrame:
    """Fit a demographic model to each file and write the scores and chart data to ``<output_dir>/<model_name>``.

    Returns them as one long-format table of ``file_id``, ``model``, ``report``, ``item``, ``statistic`` and ``value``.
    """
    if model_name not in MODELS:
        raise ValueError(
            f"unknown model {model_name!r}; choose from {', '.join(MODELS)}"
        )
    run = MODELS[model_name](
        stage_as_parquet(cleaned_df.select(*FILE_KEYS, *MODEL_COLUMNS))
    ).with_scatter()
    reports_df = run.as_one_table(run.publish(f"{output_dir}/{model_name}"), FILE_KEYS)
    return reports_df.select(
        *FILE_KEYS,
        F.lit(model_name).alias("model"),
        "report",
        "item",
        "statistic",
        "value",
    )


def run_upload_model(
    spark: SparkSession,
    input_path: str,
    model_name: str,
    output_dir: str,
    file_id: int | str | None = None,
) -> DataFrame:
    """Load the uploads, clean them with the standard recipe and run :func:`fit_model_per_file`.

    ``file_id`` selects a single file, by numeric id for a table of uploads or by file name for a directory.
    """
    records_df = load_survey_files(spark, input_path, output_dir)
    if file_id is not None:
        # Paths are URIs, where "+" is literal. Escape it so that url_decode does not turn it into a space.
        decoded_path = F.expr("'/' || url_decode(replace(string(file_id), '+', '%2B'))")
        records_df = records_df.where(
            decoded_path.endswith(f"/{str(file_id).lstrip('/')}")
        )
    return fit_model_per_file(
        clean_standard_with_keys(stage_as_parquet(records_df), within=FILE_KEYS),
        model_name,
        output_dir,
    )
