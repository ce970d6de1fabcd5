"""Exact deduplication using a cuckoo-filter index of text digests.

Two texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single
space. Their SHA-256 digests are hash-partitioned into buckets, each of which stores its digests and a
cuckoo filter over them. A filter miss guarantees that a text is new; a hit is verified against the stored
digests. On overflow, the filter is rebuilt from those digests at twice the size. Unlike a Bloom filter,
a cuckoo filter supports deletion, so a deleted text counts as new if it is inserted again.

Raw text is never shuffled, and duplicates are pre-aggregated to one row per digest and input partition.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from prevalens.llm.corpus import (
    document_key_columns,
    deduplicate_documents,
    store,
    text_or_empty,
)
from prevalens.llm.cuckoo import CuckooFilter

# Target number of texts per bucket. Each task holds one bucket in memory at a time.
TEXTS_PER_BUCKET = 100_000
_INSERT_BATCH_SIZE = 1024

# Matches any run of whitespace other than a single space.
_WHITESPACE_PATTERN = r"[ \t-\r]{2,}|[\t-\r]"
# Index entry: a text's digest, its retained row, the index version at insertion, and its row count.
_ENTRY_TYPE = pa.struct(
    [
        ("digest", pa.binary()),
        *(
            (name, pa.int64())
            for name in ("keep_id", "keep_row", "since", "group_size")
        ),
    ]
)
_BUCKET_SCHEMA = (
    "bucket int, filter binary, "
    "entries array<struct<digest: binary, keep_id: long, keep_row: long, since: long, group_size: long>>"
)


def _to_filter_keys(digests: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digest[:8] for digest in digests), "<u8")


class _Bucket:
    """Mutable in-memory copy of an index bucket, used while a task updates it."""

    def __init__(self, stored: pa.Table):
        self.filter = CuckooFilter(*stored["filter"].to_pylist())
        self.entries = {
            entry["digest"]: entry
            for entries in stored["entries"].to_pylist()
            for entry in entries
        }

    def insert(self, records: pa.Table) -> None:
        records = records.select(_ENTRY_TYPE.names).sort_by(
            [("keep_id", "ascending"), ("keep_row", "ascending")]
        )
        for batch in records.to_batches(_INSERT_BATCH_SIZE):
            new_entries = {}
            for record, exists in zip(
                batch.to_pylist(), self._are_live(batch["digest"].to_pylist())
            ):
                entry = (
                    self.entries[record["digest"]]
                    if exists
                    else new_entries.setdefault(record["digest"], record)
                )
                if entry is not record:
                    entry["group_size"] += record["group_size"]
            self.entries |= new_entries
            if not self.filter.insert(_to_filter_keys(new_entries)):
                self.filter.rebuild(_to_filter_keys(self.entries))

    def delete(self, records: pa.Table) -> None:
        digests = records["digest"].to_pylist()
        # Deleting on a false positive would remove another text's fingerprint.
        to_delete = sorted(
            digest for digest, exists in zip(digests, self._are_live(digests)) if exists
        )
        self.filter.delete(_to_filter_keys(to_delete))
        for digest in to_delete:
            del self.entries[digest]

    def to_table(self, bucket_id: int) -> pa.Table:
        entries = pa.array([list(self.entries.values())], pa.list_(_ENTRY_TYPE))
        return pa.table(
            {
                "bucket": np.int32([bucket_id]),
                "filter": [self.filter.to_bytes()],
                "entries": entries,
            }
        )

    def _are_live(self, digests: list[bytes]) -> list[bool]:
        hits = self.filter.contains(_to_filter_keys(digests)).tolist()
        return [hit and digest in self.entries for hit, digest in zip(hits, digests)]


def _probe_filter(probes: pa.Table, stored: pa.Table) -> pa.Table:
    hits = CuckooFilter(*stored["filter"].to_pylist()).contains(
        _to_filter_keys(probes["digest"].to_pylist())
    )
    return probes.select(["digest", "part"]).filter(hits)


def _compute_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    digest = F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(text_col), _WHITESPACE_PATTERN, " "), 256)
    )
    return store(
        docs.select(
            *document_key_columns(id_col, text_col),
            digest.alias("digest"),
            F.monotonically_increasing_id().alias("row"),
            F.spark_partition_id().alias("part"),
        )
    )


@dataclass(frozen=True)
class DigestIndex:
    """Immutable index of a corpus's text digests, with one table row per bucket. Updates return a new index."""

    table: DataFrame
    buckets: int
    version: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, expected_texts: int) -> Self:
        """Create an empty index with enough buckets for ``expected_texts``. Filters start small and grow as needed."""
        num_buckets = max(
            4 * spark.sparkContext.defaultParallelism,
            -(-expected_texts // TEXTS_PER_BUCKET),
        )
        return cls(spark.createDataFrame([], _BUCKET_SCHEMA).limit(0), num_buckets)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            spark.read.parquet(f"{path}/buckets"),
            *spark.read.parquet(f"{path}/settings").first(),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.table.write.parquet(f"{path}/buckets")
        settings = [
            F.lit(self.buckets).alias("buckets"),
            F.lit(self.version).alias("version"),
        ]
        self.table.sparkSession.range(1, numPartitions=1).select(
            *settings
        ).write.parquet(f"{path}/settings")

    def insert(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> tuple[Self, DataFrame]:
        """Add documents and return the new index and per-row results in the :func:`find_exact_duplicates` schema.

        An already indexed text keeps its retained row, even if a new duplicate has a smaller id.
        """
        return self._insert(_compute_digests(docs, id_col, text_col))

    def delete(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> Self:
        """Remove these documents' texts, including all their duplicates. Texts not in the index are ignored."""
        return self._changed(
            _compute_digests(docs, id_col, text_col).select("digest").distinct(),
            _Bucket.delete,
        )

    def lookup(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's ``doc_id`` with its text's ``keep_id`` and ``group_size`` (null if not indexed)."""
        return self._find(_compute_digests(docs, id_col, text_col)).select(
            "doc_id", "keep_id", "group_size"
        )

    def _insert(self, digests_df: DataFrame) -> tuple[Self, DataFrame]:
        upserts_df = digests_df.groupBy("digest", "part").agg(
            F.min("doc_id").alias("keep_id"),
            F.min_by("row", F.struct(F.isnull("doc_id"), "doc_id", "row")).alias(
                "keep_row"
            ),
            F.lit(self.version).cast("long").alias("since"),
            F.count("*").alias("group_size"),
        )
        index = self._changed(upserts_df, _Bucket.insert)
        return index, index._find(digests_df).select(
            "doc_id",
            "keep_id",
            "group_size",
            (
                (F.col("row") == F.col("keep_row")) & (F.col("since") == self.version)
            ).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "text_hash",
        )

    def _changed(
        self, changes_df: DataFrame, update_fn: Callable[[_Bucket, pa.Table], None]
    ) -> Self:
        def update(key: tuple, changes: pa.Table, stored: pa.Table) -> pa.Table:
            bucket = _Bucket(stored)
            update_fn(bucket, changes)
            return bucket.to_table(key[0].as_py())

        table = (
            self._by_bucket(changes_df)
            .cogroup(self.table.groupBy("bucket"))
            .applyInArrow(update, _BUCKET_SCHEMA)
        )
        return replace(self, table=store(table), version=self.version + 1)

    def _find(self, digests_df: DataFrame) -> DataFrame:
        """Probe the filters, verify hits against the stored digests, and left-join the entries to the input."""
        probes = self._by_bucket(digests_df.select("digest", "part").distinct())
        filters = self.table.select("bucket", "filter").groupBy("bucket")
        hits_df = probes.cogroup(filters).applyInArrow(
            _probe_filter, "digest binary, part int"
        )
        verified_df = hits_df.join(
            self.table.select(F.inline("entries")).hint("merge"), "digest"
        )
        # Salt the join key with the input partition id to avoid skew from heavily duplicated texts.
        return digests_df.join(verified_df.hint("merge"), ["digest", "part"], "left")

    def _by_bucket(self, df: DataFrame) -> GroupedData:
        bucket = F.pmod(F.xxhash64("digest"), F.lit(self.buckets)).cast("int")
        return df.withColumn("bucket", bucket).groupBy("bucket")


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Index all documents and mark the row with the smallest id in each duplicate group as kept.

    Returns one row per input row: ``doc_id``, the ``keep_id`` of the retained row, ``group_size``,
    ``kept``, the ``text_sha256`` of the normalised text and the ``text_hash`` of the raw text. Null and
    empty texts form one group. Null ids sort last. If several rows share the smallest id, exactly one
    is kept. Empty input returns no rows.
    """
    digests_df = _compute_digests(docs, id_col, text_col)
    return DigestIndex.empty(docs.sparkSession, digests_df.count())._insert(digests_df)[
        1
    ]


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their columns."""
    return deduplicate_documents(
        docs, find_exact_duplicates(docs, id_col, text_col), id_col, text_col
    )
