"""Streaming ingestion of CSV uploads."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prevalens.functions.dates import utc_day
from prevalens.operators.lookup import join_lookup
from prevalens.sources.batch_table import BatchTable
from prevalens.sources.filesystem import escape_glob
from prevalens.sources.scratch import checkpoint_with_metrics
from prevalens.sources.uploads import CsvFiles
from prevalens.streaming.job import StreamJob

_ROW_LOCATION_COLUMNS = (
    "_metadata.file_path AS source",
    "_metadata.row_index AS row_no",
)
_FILE_SCHEMA = "file_id bigint, upload_date date"
_RECORD_SCHEMA = (
    f"{_FILE_SCHEMA}, year_start int, year_end int, location_desc string, topic string, question string, "
    "data_value double, education string, income string, race_ethnicity string"
)


def _get_unusable_files_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(
        spark,
        f"{folder}/unusable_files",
        StructType.fromDDL(f"{_FILE_SCHEMA}, missing_columns string"),
    )


def ingest_uploads(uploads: DataFrame, folder: str) -> StreamJob:
    """Deduplicate uploads by ``file_id``, append their typed records to ``<folder>/table``, and track unusable files.

    ``uploads`` is a stream of Parquet files. Only the ids and row locations pass through the stateful
    deduplication. The contents of new uploads are then read from those locations and parsed in the same task.
    """
    spark = uploads.sparkSession
    records_table = BatchTable(
        spark, f"{folder}/table", StructType.fromDDL(_RECORD_SCHEMA)
    )
    unusable_table = _get_unusable_files_table(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checkpointed = checkpoint_with_metrics(
            batch_df.withColumn("is_new", F.lit(True)), sources=F.collect_set("source")
        )
        source_paths = (
            escape_glob(unquote(source))
            for source in sorted(checkpointed.metrics["sources"])
        )
        source_df = (
            spark.read.schema(uploads.schema)
            .parquet(*source_paths)
            .selectExpr("*", *_ROW_LOCATION_COLUMNS)
        )
        new_uploads_df = join_lookup(
            source_df, checkpointed, ["file_id", "source", "row_no"]
        ).where("is_new")
        dated_df = new_uploads_df.withColumn("upload_date", utc_day("uploaded_at"))
        csv_files = CsvFiles.from_uploads(dated_df, ["file_id", "upload_date"])
        records_table.commit(str(batch_id), csv_files.load())
        unusable_table.commit(str(batch_id), csv_files.unusable())

    deduplicated_df = uploads.selectExpr(
        "file_id", *_ROW_LOCATION_COLUMNS
    ).dropDuplicates(["file_id"])
    return StreamJob(
        spark,
        folder,
        deduplicated_df.writeStream.foreachBatch(process_batch),
        records_table.read,
    )


def read_unusable_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files skipped by :func:`ingest_uploads`, with their missing columns."""
    return _get_unusable_files_table(spark, folder).read()


def summarise_ingest(records: DataFrame) -> DataFrame:
    """Return the file count, row count and mean value per upload date and survey year."""
    return records.groupBy("upload_date", "year_start").agg(
        F.count_distinct("file_id").alias("file_count"),
        F.count("*").alias("row_count"),
        F.avg("data_value").alias("mean_value"),
    )
