"""Input table definitions with explicit schemas, and Parquet output helpers."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from prevalens.sources.filesystem import escape_glob, validate_overwrite_target


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``<name>.parquet`` in a data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int = 64 * 1024**3
    ) -> DataFrame:
        """Stream the table's files regardless of age, reading any backlog in micro-batches of about ``batch_bytes``."""
        # The file source accepts a single file only when its path is a glob pattern.
        pattern = f"{escape_glob(str(data_dir))}/{self.name}[.]parquet"
        # The default maxFileAge ignores files over a week older than the newest, which would skip backfills.
        options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
        return spark.readStream.schema(self.schema).options(**options).parquet(pattern)


# Each row is a published estimate for a location, period, question and group: typed, but not cleaned.
SURVEY_ROWS = Table(
    "survey_rows",
    "row_id bigint, year_start int, year_end int, location_desc string, data_source string, topic string, "
    "question string, data_value double, sample_size int, age_group string, education string, income string, "
    "race_ethnicity string, footnote string",
)
# Uploaded CSV files, one whole file per row.
SURVEY_FILES = Table(
    "survey_files",
    "file_id bigint, file_name string, uploaded_at timestamp, csv_text string",
)
# New estimates with at-least-once delivery: a replayed record is an exact duplicate.
SURVEY_FEED = Table(
    "survey_feed",
    "record_id bigint, published_at timestamp, received_at timestamp, year_start int, year_end int, "
    "location_desc string, topic string, question string, data_value double, education string, income string, "
    "race_ethnicity string",
)
# Continuous features of small areas; the rate is missing where an area was not surveyed.
AREA_FEATURES = Table(
    "area_features",
    "area_id bigint, location_desc string, no_diploma_pct double, low_income_pct double, inactive_pct double, "
    "low_produce_pct double, obesity_rate double",
)
# Prediction logs for classification, regression and clustering models. Each log covers many runs.
SCORED_CLASSES = Table(
    "scored_classes",
    "score_id bigint, run_id bigint, scored_at timestamp, actual_class int, predicted_class int",
)
SCORED_RATES = Table(
    "scored_rates",
    "score_id bigint, run_id bigint, education string, obesity_rate double, predicted_rate double",
)
SCORED_CLUSTERS = Table(
    "scored_clusters",
    "point_id bigint, run_id bigint, obesity_rate double, edu_index double, state_index double, cluster_no int",
)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model weights. Reading it needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and return the reloaded DataFrame."""
    spark = df.sparkSession
    validate_overwrite_target(spark, path)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
