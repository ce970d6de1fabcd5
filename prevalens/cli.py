"""Command-line interface: ``python -m prevalens <command>``, or ``prevalens/__main__.py`` with ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from prevalens.operators.profiling import describe_numeric, schema_profile
from prevalens.plans import demographic_models, education_models, file_jobs
from prevalens.plans.exploration import run_exploration
from prevalens.queries import (
    cleaning,
    evaluation,
    features,
    files,
    models,
    profiles,
    streams,
)
from prevalens.session import build_session
from prevalens.sources.csv_tables import scan_csv
from prevalens.sources.scratch import stage_as_parquet
from prevalens.sources.tables import (
    SCORED_CLASSES,
    SURVEY_FEED,
    SURVEY_FILES,
    SURVEY_ROWS,
    write_parquet,
)
from prevalens.streaming import feed
from prevalens.streaming.scores import track_classifier_accuracy
from prevalens.streaming.uploads import ingest_uploads

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (cleaning, profiles, features, files, models, evaluation, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
# Job name -> (job builder, streaming source table, any static tables).
STREAMS = {
    "uploads": (ingest_uploads, SURVEY_FILES),
    "clean": (feed.clean_feed, SURVEY_FEED),
    "state-statistics": (feed.track_state_statistics, SURVEY_FEED),
    "education-trend": (feed.track_education_trend, SURVEY_FEED),
    "daily-quality": (feed.track_daily_quality, SURVEY_FEED),
    "scoring": (feed.score_feed, SURVEY_FEED, SURVEY_ROWS),
    "classifier-accuracy": (track_classifier_accuracy, SCORED_CLASSES),
}


def _run_state_statistics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean CSV files and write each state's mean, median and mode."""
    return file_jobs.run_state_statistics(spark, args.input, args.output)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean CSV files and write cleaned, training and test CSV folders."""
    return file_jobs.run_train_test_export(
        spark, args.input, args.output, args.single_file
    ).cleaned


def _run_clean_uploads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean each CSV file on its own and store the rows for modelling."""
    return file_jobs.run_upload_cleaning(spark, args.input, args.output)


def _run_explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean CSV files and write the numbers behind the summary and charts."""
    return run_exploration(
        file_jobs.load_survey_files(spark, args.input, args.output), args.output
    )["summary"]


def _run_model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean each CSV file, fit one model to it and write its scores and chart data."""
    return file_jobs.run_upload_model(
        spark, args.input, args.model, args.output, args.file_id
    )


def _run_education_models(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and compare the models of the rate on education alone."""
    survey_df = file_jobs.load_survey_rows(spark, args.input, args.output)
    return education_models.run_education_suite(survey_df, args.output, args.models)


def _run_demographic_models(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and compare the models of the rate on place and group."""
    survey_df = file_jobs.load_survey_rows(spark, args.input, args.output)
    return demographic_models.run_demographic_suite(survey_df, args.output, args.models)


def _run_profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the columns, inferred types and summary statistics of any CSV file."""
    df = stage_as_parquet(scan_csv(spark, args.input))
    profile_df = schema_profile(df)
    if any(dtype != "string" for _, dtype in df.dtypes):
        profile_df = profile_df.join(
            describe_numeric(df).drop("value_count"), "column_name", "left"
        )
    return profile_df.orderBy("position")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of Parquet tables."""
    query = QUERIES[args.name]
    options = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    result_df = query(spark, args.data, **options)
    return (
        write_parquet(result_df, f"{args.output}/result") if args.output else result_df
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run or resume a streaming job on a folder of Parquet tables."""
    build_job, source, *static_tables = STREAMS[args.job]
    job = build_job(
        source.stream(spark, args.data),
        *(table.read(spark, args.data) for table in static_tables),
        args.output,
    )
    if args.every is None:
        return job.catch_up()
    job.start(args.every).awaitTermination()
    return job.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="prevalens", description="Clean, profile and model survey estimates."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default 20)",
    )
    parser.add_argument(
        "--log-level",
        default="ERROR",
        help="the level of Spark's own log (default ERROR)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_file_job(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "input", help="a CSV file, a folder of them, or a .parquet table of uploads"
        )
        subparser.add_argument("output", help="the folder for the results")
        return subparser

    add_file_job("state-statistics", _run_state_statistics)
    add_file_job("export", _run_export).add_argument(
        "--single-file", action="store_true", help="one CSV file per output"
    )
    add_file_job("clean-uploads", _run_clean_uploads)
    add_file_job("explore", _run_explore)
    model_parser = add_file_job("model", _run_model)
    model_parser.add_argument(
        "--model", required=True, choices=demographic_models.MODELS
    )
    model_parser.add_argument(
        "--file-id",
        help="only this file: its number in a table of uploads, or its name in a folder",
    )
    for name, handler, choices in [
        ("education-models", _run_education_models, list(education_models.MODELS)),
        (
            "demographic-models",
            _run_demographic_models,
            list(demographic_models.MODELS),
        ),
    ]:
        add_file_job(name, handler).add_argument(
            "--models", nargs="+", choices=choices, default=choices
        )
    add_command("profile", _run_profile).add_argument(
        "input", help="a CSV file, or a folder of files with one header"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help=f"one of: {', '.join(sorted(QUERIES))}",
    )
    query_parser.add_argument("data", help="the folder that holds the tables")
    query_parser.add_argument(
        "--output", help="the folder for the result and any reports"
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("data", help="the folder that holds the tables")
    stream_parser.add_argument(
        "output", help="the folder for the job's progress and tables"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; default: catch up and stop",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("prevalens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    spark.sparkContext.setLogLevel(args.log_level)
    args.run(spark, args).show(args.show, truncate=60)
