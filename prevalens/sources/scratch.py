"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Whatever is read more than once is written there first. Unlike a cache, it survives the loss of
executors and holds none of their memory after the job.
"""

import logging
import tempfile
import uuid
from dataclasses import dataclass, field, replace
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from prevalens.functions.columns import quote_identifier
from prevalens.sources.filesystem import create_temp_dir

CHECKPOINT_DIR = "spark.checkpoint.dir"
# DataFrames up to this size are coalesced to one partition, so aggregating them needs no shuffle.
_ONE_PARTITION_BYTES = 2 * 1024 * 1024

log = logging.getLogger(__name__)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if root is None and context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return root or tempfile.gettempdir()


@cache
def create_session_dir(spark: SparkSession) -> str:
    """Create a session directory that is deleted on exit. It also holds checkpoints if no directory is set for them."""
    session_dir = f"{get_scratch_root(spark).rstrip('/')}/prevalens-{uuid.uuid4().hex}"
    create_temp_dir(spark, session_dir)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{session_dir}/checkpoints")
    return session_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is cleaned up on application exit."""
    return f"{create_session_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch path if it is ``None``."""
    if output_dir is None:
        output_dir = scratch_path(spark, "output")
        log.info("Outputs go to %s and are kept until the application ends", output_dir)
    return output_dir


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialise a large DataFrame as Parquet, so later reads benefit from column pruning."""
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with upper bounds on its size, used to choose a join or sort strategy."""

    table: DataFrame
    rows: int
    bytes: int
    metrics: dict[str, Any] = field(default_factory=dict)

    def where(self, condition: Column) -> "Measured":
        return replace(self, table=self.table.where(condition))

    def select(self, *columns: Column | str) -> "Measured":
        """Select or rename columns. The original size bounds remain valid."""
        return replace(self, table=self.table.select(*columns))


def _byte_size_sql(item: StructField) -> str:
    name = quote_identifier(item.name)
    if isinstance(item.dataType, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({name}), 0)"
    if isinstance(item.dataType, AtomicType):
        return "8L"
    return f"16L + coalesce(octet_length(to_json({name})), 0)"


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> Measured:
    """Checkpoint ``df``, collecting its row count, estimated byte size and any extra ``metrics`` in the same pass."""
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        create_session_dir(df.sparkSession)
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.expr("count(*) AS _rows"),
        F.expr(
            f"coalesce(sum({' + '.join(map(_byte_size_sql, df.schema))}), 0) AS _bytes"
        ),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    checkpointed_df = observed_df.checkpoint()
    stats = observation.get
    if 0 < stats["_bytes"] <= _ONE_PARTITION_BYTES:
        checkpointed_df = checkpointed_df.coalesce(1)
    return Measured(
        checkpointed_df,
        stats["_rows"],
        stats["_bytes"],
        {name: stats[name] for name in metrics},
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``. This is cheaper than :func:`stage_as_parquet` for aggregated results."""
    return checkpoint_with_metrics(df).table
