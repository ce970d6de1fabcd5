"""A Parquet table that supports atomic appends or upserts in named batches."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from prevalens.operators.grouping import aggregate_by_keys
from prevalens.sources.filesystem import (
    escape_glob,
    exists,
    find,
    write_text_atomically,
    read_text,
)

_VERSION = "_version"
_BUCKET = "_bucket"


class _Segment(NamedTuple):
    """A manifest entry: a data ``folder``, the number of ``batches`` it covers and its non-empty ``buckets``."""

    folder: str
    batches: int
    is_merged: bool
    buckets: list[int]


@dataclass(frozen=True)
class BatchTable:
    """A single-writer table with atomic batch commits.

    Each write creates a new segment folder and is committed by a new versioned manifest. Stored files
    are immutable, so an interrupted write is safe, and no step lists the table's history. Whenever
    ``merge_every`` segments of the same size accumulate, they are compacted into one. Read and write
    amplification therefore grow only logarithmically with the number of batches.

    Without ``keys``, batches are appended. With ``keys``, they are upserted: each column is merged
    using its aggregate in ``merge``, defaulting to the value from the latest batch.
    ``bucket`` is a small integer derived from the keys, used to partition segments so reads can be pruned.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    merge: Mapping[str, Column] = field(default_factory=dict)
    merge_every: int = 8
    bucket: Column | None = None

    def batch_names(self, prefix: str = "") -> list[str]:
        """Return the committed batch names that start with ``prefix``, oldest first."""
        return [segment.folder.split("/")[1] for segment in self._batches(f"{prefix}*")]

    def commit(self, name: str, rows: DataFrame) -> bool:
        """Commit a batch idempotently. Return ``False`` without writing if ``name`` is already committed."""
        if not name.replace("-", "").isalnum():
            raise ValueError(
                f"cannot name a batch {name!r}: use letters, digits and hyphens"
            )
        if self._batches(name):
            return False
        segments = self._publish(
            self._parts(), f"batches/{name}", rows, batches=1, is_merged=False
        )
        while (
            len(segments) >= self.merge_every
            and segments[-self.merge_every].batches <= segments[-1].batches
        ):
            segments = self._merge_last(segments, self.merge_every)
        return True

    def compact(self) -> None:
        """Merge all segments into one, so reads are plain scans until the next commit."""
        segments = self._parts()
        if _needs_compaction(segments):
            self._merge_last(segments, len(segments))

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table, or only the given ``buckets``. ``key_filter`` may drop keys before rows are merged."""
        segments = self._parts()
        return self._merged(key_filter(self._scan(segments, buckets)), segments)

    def read_batches(self, names: Sequence[str]) -> DataFrame:
        """Return the unmerged rows of the named batches."""
        return self._scan(
            [segment for name in names for segment in self._batches(name)]
        ).drop(_VERSION)

    def buckets_of(self, name: str) -> list[int]:
        """Return the buckets that the named batch wrote to."""
        return [bucket for segment in self._batches(name) for bucket in segment.buckets]

    def _manifest(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"

    def _version(self) -> int:
        """Return the latest manifest version, or 0. Versions are consecutive from 1, which allows a binary search."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._manifest(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _parts(self, version: int | None = None) -> list[_Segment]:
        version = version or self._version()
        return (
            [
                _Segment(*entry)
                for entry in json.loads(read_text(self.spark, self._manifest(version)))
            ]
            if version
            else []
        )

    def _batches(self, pattern: str) -> list[_Segment]:
        """Return the segments of batches matching ``pattern``, ignoring uncommitted write attempts."""
        attempts = [
            "/".join(path.split("/")[-3:])
            for path in find(self.spark, self.path, f"batches/{pattern}/*")
        ]
        versions = sorted(
            {int(folder.split("/")[2].partition(".")[0]) for folder in attempts}
        )
        committed = (
            self._parts(version)[-1]
            for version in versions
            if exists(self.spark, self._manifest(version))
        )
        return [segment for segment in committed if segment.folder in attempts]

    def _scan(
        self, segments: Sequence[_Segment], buckets: Collection[int] | None = None
    ) -> DataFrame:
        folders = [segment.folder for segment in segments]
        if self.bucket is not None:
            folders = [
                f"{segment.folder}/{_BUCKET}={bucket}"
                for segment in segments
                for bucket in segment.buckets
                if buckets is None or bucket in buckets
            ]
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField(_VERSION, LongType())])
        )
        return reader.parquet(
            *(escape_glob(f"{self.path}/{folder}") for folder in folders)
        )

    def _merged(self, rows: DataFrame, segments: Sequence[_Segment]) -> DataFrame:
        if self.keys and _needs_compaction(segments):
            value_columns = [
                name for name in self.schema.names if name not in self.keys
            ]
            merge_exprs = (
                self.merge.get(name, F.max_by(name, _VERSION)).alias(name)
                for name in value_columns
            )
            rows = aggregate_by_keys(rows, self.keys, *merge_exprs)
        return rows.select(*self.schema.names)

    def _merge_last(self, segments: list[_Segment], count: int) -> list[_Segment]:
        retained = segments[:-count]
        to_merge = segments[-count:]
        merged_df = self._merged(self._scan(to_merge), to_merge)
        return self._publish(
            retained,
            "merged",
            merged_df,
            sum(segment.batches for segment in to_merge),
            is_merged=True,
        )

    def _publish(
        self,
        kept: list[_Segment],
        subdir: str,
        rows: DataFrame,
        batches: int,
        is_merged: bool,
    ) -> list[_Segment]:
        """Write ``rows`` as a new segment and commit a manifest that lists it after the ``kept`` segments."""
        version = self._version() + 1
        folder = f"{subdir}/{version:010d}.{uuid.uuid4().hex[:8]}"
        rows = rows.select(
            *self.schema.names, F.lit(version).cast("bigint").alias(_VERSION)
        )
        if self.bucket is None:
            rows.write.parquet(f"{self.path}/{folder}")
        else:
            bucketed_df = rows.withColumn(_BUCKET, self.bucket).hint(
                "rebalance", _BUCKET
            )
            bucketed_df.write.partitionBy(_BUCKET).parquet(f"{self.path}/{folder}")
        buckets = [
            int(path.rpartition("=")[2])
            for path in find(self.spark, self.path, f"{folder}/{_BUCKET}=*")
        ]
        segments = [*kept, _Segment(folder, batches, is_merged, buckets)]
        write_text_atomically(self.spark, self._manifest(version), json.dumps(segments))
        return segments


def _needs_compaction(segments: Sequence[_Segment]) -> bool:
    return len(segments) > 1 or not all(segment.is_merged for segment in segments)
