"""Streaming jobs that write to tables with exactly-once semantics across restarts."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from prevalens.sources.batch_table import BatchTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job with its checkpoint and output tables in ``folder``. Reusing the folder resumes the job.

    ``read`` returns the result as of the last committed micro-batch, even while the query is running.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._start(self.writer.trigger(processingTime=trigger_interval))

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self._start(self.writer.trigger(availableNow=True)).awaitTermination()
        return self.read()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        with _default_state_settings(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    settings = dict(_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each partition opens its own state store, and Spark's default of 200 is meant for a cluster.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


def commit_batch(table: BatchTable, rows: DataFrame, batch_id: int) -> None:
    """Commit a micro-batch idempotently, so that a replayed batch is not written twice."""
    if not table.commit(str(batch_id), rows):
        # The batch was committed before a restart, but must still be evaluated to update the state store.
        rows.write.format("noop").mode("append").save()


def create_upsert_job(
    aggregated_df: DataFrame, keys: Sequence[str], folder: str
) -> StreamJob:
    """Create a job that upserts a streaming aggregate into ``<folder>/table``, writing only the changed groups."""
    spark = aggregated_df.sparkSession
    table = BatchTable(spark, f"{folder}/table", aggregated_df.schema, keys)
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        partial(commit_batch, table)
    )
    return StreamJob(spark, folder, writer, table.read)
