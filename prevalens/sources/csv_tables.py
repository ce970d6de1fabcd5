"""Lossless CSV interchange between jobs: data round-trips through :func:`write_csv` and :func:`read_csv`.

Spark's defaults would trim text, read ``""`` as null and treat the backslash as an escape. Here a
null is an empty field, an empty string is ``""``, and embedded quotes are escaped by doubling.
"""

import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from prevalens.functions.columns import to_column, quote_identifier
from prevalens.functions.csv_fields import FIELD_TYPES, type_rank, missing_to_null
from prevalens.session import run_concurrently
from prevalens.sources.filesystem import validate_overwrite_target
from prevalens.sources.scratch import checkpoint_with_metrics

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ROUND_TRIP_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Multiline CSV files are not splittable, so cap their size.
_RECORDS_PER_FILE = 1_000_000
# Rows sampled for the initial type guess. The final types are based on all rows.
_INFERENCE_SAMPLE_ROWS = 1_000


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a directory of CSV files with headers, overwriting any previous output.

    ``single_file`` writes all rows from a single partition. Use it for results that people will open by hand.
    """
    validate_overwrite_target(df.sparkSession, path)
    if len(df.columns) == 1:
        null_error = F.raise_error(
            "a null in a table of one column would be a blank line, which CSV readers skip"
        )
        df = df.withColumn(
            df.columns[0], F.coalesce(to_column(df.columns[0]), null_error)
        )
    if df.isLocal():
        df = df.coalesce(1)
    writer = (
        df.repartition(1).write
        if single_file
        else df.write.option("maxRecordsPerFile", _RECORDS_PER_FILE)
    )
    writer.mode("overwrite").options(**_ROUND_TRIP_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on any header or value that does not match ``schema``."""
    # Spark reads any field equal to nullValue as null, even if quoted, so use a sentinel absent from the data.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_ROUND_TRIP_OPTIONS)
    return reader.csv(
        path,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_end: str | None = None,
    summary: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read any CSV file, or a directory of files with the same header, treating tokens such as ``NA`` as null.

    With ``schema``, columns are selected by name and values that cannot be cast become null.
    Otherwise, an extra pass over the data infers the narrowest type that fits each column.
    Setting the line separator ``line_end`` allows multiline quoted fields, but makes files unsplittable.

    With ``summary``, return that function applied to the typed DataFrame, inferring types in the
    same pass. It must be a single aggregation that reads every row, and must not trigger a Spark job.
    """
    reader = spark.read.options(**_CSV_OPTIONS)
    raw_df = reader.csv(
        path, enforceSchema=False, multiLine=line_end is not None, lineSep=line_end
    )
    text_df = raw_df.selectExpr(
        *(
            f"{missing_to_null(name)} AS {name}"
            for name in map(quote_identifier, raw_df.columns)
        )
    )
    if schema is not None:
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        types = {field.name: field.dataType for field in declared_schema}
    elif summary is None:
        types = _infer_types(text_df)
    else:
        return _summarise_with_type_inference(text_df, summary)
    typed_df = _cast_columns(text_df, types)
    return typed_df if summary is None else summary(typed_df)


def _summarise_with_type_inference(
    df: DataFrame, summary: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``summary`` with types inferred from the first rows, and rerun it if the full data needs other types."""
    sample_rows = df.select(*map(_rank, df.columns)).take(_INFERENCE_SAMPLE_ROWS)
    sample_ranks = {
        name: max({row[position] for row in sample_rows} - {None}, default=None)
        for position, name in enumerate(df.columns)
    }
    # String columns cannot widen any further, so only track type ranks for the other columns.
    rank_columns = {
        name: f"rank_{uuid.uuid4().hex}"
        for name in sample_ranks
        if sample_ranks[name] != FIELD_TYPES.index("string")
    }
    if not rank_columns:
        return summary(df)
    observation = Observation()
    ranked_df = df.withColumns(
        {rank: _rank(name) for name, rank in rank_columns.items()}
    )
    observed_df = ranked_df.observe(
        observation, *(F.max(rank).alias(name) for name, rank in rank_columns.items())
    )
    # A value too wide for the sampled type forces a rerun anyway. Null it out, as failed casts are very slow.
    numeric_columns = [name for name in rank_columns if sample_ranks[name] is not None]
    castable = {
        name: F.when(F.col(rank_columns[name]) <= sample_ranks[name], to_column(name))
        for name in numeric_columns
    }
    result = checkpoint_with_metrics(
        summary(
            _cast_columns(
                observed_df.withColumns(castable), _ranks_to_types(sample_ranks)
            )
        )
    )
    # Spark prunes empty stages from the plan, which also discards their observed metrics.
    types = (
        _ranks_to_types(sample_ranks | observation.get)
        if result.rows
        else _infer_types(df)
    )
    return (
        result.table
        if types == _ranks_to_types(sample_ranks)
        else summary(_cast_columns(df, types))
    )


def _infer_types(df: DataFrame) -> dict[str, str]:
    return _ranks_to_types(
        df.select(*(F.max(_rank(name)).alias(name) for name in df.columns))
        .first()
        .asDict()
    )


def _rank(name: str) -> Column:
    """Return the :func:`type_rank` of each value in a column, treating infinities as floating-point numbers."""
    return F.expr(
        type_rank(
            f"IF({quote_identifier(name)} IN ('Infinity', '-Infinity'), '0.0', {quote_identifier(name)})"
        )
    )


def _ranks_to_types(ranks: Mapping[str, int | None]) -> dict[str, str]:
    return {
        name: "string" if rank is None else FIELD_TYPES[rank]
        for name, rank in ranks.items()
    }


def _cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    return df.select(
        *(
            to_column(name).try_cast(data_type).alias(name)
            for name, data_type in types.items()
        )
    )


def write_and_reload_csv(
    df: DataFrame, path: str, single_file: bool = False
) -> DataFrame:
    """Write ``df`` as CSV and return a DataFrame that reads the written files."""
    write_csv(df, path, single_file)
    return read_csv(df.sparkSession, path, df.schema)


def write_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build the reports concurrently, write each to ``<folder>/<name>``, and return the reloaded DataFrames."""

    def write_report(name: str) -> DataFrame:
        return write_and_reload_csv(reports[name](), f"{folder}/{name}")

    return dict(
        zip(
            reports,
            run_concurrently(spark, *(partial(write_report, name) for name in reports)),
        )
    )
