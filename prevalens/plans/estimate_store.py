"""Persistent table of cleaned estimates, updated by incremental upserts instead of full reprocessing."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prevalens.functions.dates import utc_day
from prevalens.operators.cleaning import deduplicate
from prevalens.plans.recipes import (
    STANDARD_COLUMNS,
    normalise_standard_estimates,
    standard_candidates,
)
from prevalens.sources.batch_table import BatchTable

_ARCHIVE = "archive"
_SCHEMA = (
    "year_start int, location_desc string, topic string, question string, data_value double, education string, "
    "income string, race_ethnicity string, row_id bigint, record_id bigint, copies bigint"
)


class EstimateStore:
    """Stores one row per distinct estimate, with its occurrence count and the source where it first appeared.

    An upsert inserts new estimates and increments the count of existing ones. Counts are summed and
    the minimum ids are kept, so the result does not depend on batch order.
    """

    def __init__(self, spark: SparkSession, path: str):
        merge_aggs = {
            "row_id": F.min("row_id"),
            "record_id": F.min("record_id"),
            "copies": F.sum("copies"),
        }
        self._table = BatchTable(
            spark, path, StructType.fromDDL(_SCHEMA), list(STANDARD_COLUMNS), merge_aggs
        )

    def load_archive(self, archive_df: DataFrame) -> None:
        """Clean and store the archive, unless it has already been loaded."""
        estimates_df = deduplicate(
            standard_candidates(archive_df, ["row_id"]), "row_id", "copies"
        )
        self._table.commit(
            _ARCHIVE, estimates_df.withColumn("record_id", F.lit(None).cast("bigint"))
        )

    def merge_feed(self, feed_df: DataFrame) -> None:
        """Upsert the feed in one batch per UTC month of ``received_at``.

        Months that are already merged are skipped, so a restart resumes from the unfinished month.
        If a month has gained records since it was merged, only the new records are added.
        """
        month = F.trunc(utc_day("received_at"), "month")
        checksum_expr = F.sum(F.xxhash64("record_id").cast("decimal(38, 0)"))
        candidates_df = standard_candidates(feed_df, ["record_id", "received_at"])
        for month_start, checksum in sorted(
            feed_df.groupBy(month).agg(checksum_expr).collect()
        ):
            month_df = candidates_df.where(_received_in_month(month_start)).drop(
                "received_at"
            )
            self._merge_month(
                month_df, f"{month_start:%Y-%m}", f"{int(checksum) % 2**64:016x}"
            )

    def compact(self) -> None:
        """Apply all pending merges in one pass over the table. Until compaction, batches are merged on read."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the cleaned estimates with ``origin``, ``source_id`` (the minimum id in that origin) and ``copies``."""
        estimates_df = self._table.read().selectExpr(
            "IF(row_id IS NULL, 'feed', 'archive') AS origin",
            "coalesce(row_id, record_id) AS source_id",
            "copies",
            *STANDARD_COLUMNS,
        )
        return normalise_standard_estimates(estimates_df)

    def _merge_month(self, month_df: DataFrame, month: str, checksum: str) -> None:
        """Commit a batch named by month and record id checksum, so an unchanged month is skipped."""
        # Replayed records keep their original received_at, so all duplicates of a record fall in the same month.
        records_df = deduplicate(month_df)
        existing_batches = self._table.batch_names(month)
        if existing_batches:
            records_df = records_df.join(
                self._table.read_batches(existing_batches).select("record_id"),
                "record_id",
                "anti",
            )
        changes_df = records_df.selectExpr(
            "*", "bigint(NULL) AS row_id", "1L AS copies"
        )
        self._table.commit(f"{month}-{checksum}", changes_df)


def _received_in_month(month_start: date) -> Column:
    """Build a plain timestamp range filter, so Parquet predicate pushdown can skip other months."""
    year_offset, next_month_index = divmod(month_start.month, 12)
    start = datetime(month_start.year, month_start.month, 1, tzinfo=UTC)
    end = datetime(month_start.year + year_offset, next_month_index + 1, 1, tzinfo=UTC)
    return (F.col("received_at") >= start) & (F.col("received_at") < end)
