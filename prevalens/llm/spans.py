"""Utilities for document byte ranges: finding gaps, merging ranges and removing them from texts."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prevalens.llm.bytewise import split_batches

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_SPAN_REMOVAL_SCHEMA = "doc_id long, n_bytes long, n_removed long, removed array<struct<start: int, end: int>>, kept binary"


def collect_spans() -> Column:
    """Aggregate the ``start`` and ``end`` of one document's rows into a sorted list."""
    return F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")


def find_gaps(
    covered_df: DataFrame, lengths_df: DataFrame, key_cols: Sequence[str], shortest: int
) -> DataFrame:
    """Return each document's uncovered ranges of length at least ``shortest`` in a ``spans`` column.

    ``covered_df`` holds non-overlapping ``[start, end)`` ranges, and ``lengths_df`` holds each
    document's ``length``. Documents with no qualifying gap are omitted.
    """
    end_sentinels_df = lengths_df.select(
        *key_cols, F.col("length").alias("start"), F.col("length").alias("end")
    ).distinct()
    previous_end = F.lag("end", 1, 0).over(
        Window.partitionBy(*key_cols).orderBy("start")
    )
    return (
        covered_df.unionByName(end_sentinels_df)
        .select(*key_cols, previous_end.alias("start"), F.col("start").alias("end"))
        .where(F.col("end") - F.col("start") >= shortest)
        .groupBy(*key_cols)
        .agg(collect_spans())
    )


def remove_spans(df: DataFrame) -> DataFrame:
    """Remove each row's sorted ``spans``, which may overlap or be null, from its ``data``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the merged ``removed`` ranges and the ``kept`` bytes.
    """
    return df.select("doc_id", "data", "spans").mapInArrow(
        _remove_spans_from_batches, _SPAN_REMOVAL_SCHEMA
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_byte_ranges(data: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return b"".join(
        data[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = batch["data"].to_pylist()
        removed_spans = [
            merge_spans((s["start"], s["end"]) for s in spans or ())
            for spans in batch["spans"].to_pylist()
        ]
        cleaned_texts = list(map(_remove_byte_ranges, texts, removed_spans))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "n_removed": [
                    len(text) - len(cleaned_text)
                    for text, cleaned_text in zip(texts, cleaned_texts)
                ],
                "removed": pa.array(removed_spans, _SPANS_TYPE),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )
