"""Suffix-array deduplication: remove all occurrences of long repeated substrings.

Prefix doubling identifies repeated suffixes at byte granularity. Two pruning steps first reduce the
number of suffixes to sort; neither introduces false negatives:

* Exact duplicates of a full text are counted, and its suffixes are sorted only once.
* Identical substrings share a minimizer, a substring of half their length that is selected by content
  alone. A suffix whose minimizer occurs nowhere else is unique and can be skipped.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.llm.bytewise import (
    GOLDEN_RATIO_64,
    LANE_BYTES,
    Spans,
    TextBatch,
    sliding_min,
    split_batches,
)
from prevalens.llm.corpus import (
    select_document_bytes,
    join_by_document,
    eager_shuffle_cleanup,
    store,
)
from prevalens.llm.prefix_doubling import BLOCK_BYTES, find_repeated_suffixes
from prevalens.llm.spans import remove_spans, find_gaps, merge_spans, collect_spans
from prevalens.operators.ranking import with_sequential_id

# Two independent 64-bit hashes identify a text.
_TEXT_KEY = ["text_hash", "check_hash"]
# One array element per segment: its bytes, text key, offset in the text (origin) and offset in the block.
_BLOCK_SCHEMA = "pieces array<binary>, text_hash array<long>, check_hash array<long>, origin array<long>, offset array<long>"


def remove_duplicate_substrings(
    docs: DataFrame,
    threshold: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = 512,
) -> DataFrame:
    """Remove every substring of ``threshold`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those in the same document. Matches are found
    in the original input and never cross documents. Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``n_removed``, the merged ``removed`` ranges and the ``kept`` bytes, which may be cut mid-character.

    A null text is treated as empty. The result depends only on the texts: ids may be null or duplicated,
    and repeated rows count as duplicates. The last three arguments tune prefix doubling and do
    not change the result.
    """
    if not (
        1 <= threshold <= block_bytes // 4
        and block_bytes <= BLOCK_BYTES
        and seed_bytes >= 1
        and fan_out >= 2
    ):
        raise ValueError(
            f"need 1 <= 4 * threshold <= block_bytes <= {BLOCK_BYTES}, seed_bytes >= 1 and fan_out >= 2"
        )
    texts_df = select_document_bytes(docs, id_col, text_col).withColumn(
        "check_hash", F.xxhash64(F.lit(1), "data")
    )
    long_texts_df = texts_df.where(F.length("data") >= threshold)
    text_stats_df = store(
        long_texts_df.groupBy(*_TEXT_KEY).agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.max(F.length("data")).alias("length"),
        )
    )

    candidate_starts_df = _find_candidate_starts(
        long_texts_df, text_stats_df, threshold
    )
    candidate_texts_df = join_by_document(
        long_texts_df, candidate_starts_df.hint("merge"), "inner", "check_hash"
    )
    packed_df = candidate_texts_df.mapInArrow(
        partial(_pack_blocks, threshold, block_bytes), _BLOCK_SCHEMA
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        blocks_df = with_sequential_id(packed_df, "block").withColumn(
            "block", F.col("block") - 1
        )

    repeated_suffixes_df = find_repeated_suffixes(
        blocks_df, threshold, seed_bytes, fan_out
    )
    substring_spans_df = repeated_suffixes_df.join(
        blocks_df.drop("pieces").hint("merge"), "block"
    ).mapInArrow(
        partial(_map_suffixes_to_spans, threshold),
        "text_hash long, check_hash long, start int, end int",
    )
    full_text_spans_df = text_stats_df.where("copies > 1").select(
        *_TEXT_KEY, F.lit(0).alias("start"), F.col("length").alias("end")
    )
    spans_df = store(
        substring_spans_df.union(full_text_spans_df)
        .groupBy(*_TEXT_KEY)
        .agg(collect_spans())
    )
    return remove_spans(_with_spans(texts_df, spans_df))


def _with_spans(texts_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Join spans to texts via their document keys, so that the texts are shuffled by id, not by content."""
    doc_keys_df = texts_df.select("doc_id", *_TEXT_KEY).distinct()
    doc_spans_df = doc_keys_df.join(spans_df.hint("merge"), _TEXT_KEY)
    return join_by_document(texts_df, doc_spans_df.hint("merge"), "left", "check_hash")


def _find_candidate_starts(
    texts_df: DataFrame, text_stats_df: DataFrame, threshold: int
) -> DataFrame:
    """Return the ``spans`` of start offsets with a non-unique minimizer, for one document per distinct text."""
    runs_df = texts_df.mapInArrow(
        partial(_find_minimizer_runs, threshold),
        "minimizer long, text_hash long, check_hash long, start int, end int",
    )
    # A minimizer is unique if all its rows are identical, as is the case for exact duplicates of one text.
    run_cols = [*_TEXT_KEY, "start", "end"]
    row_hash = F.xxhash64(*run_cols)
    minimizers_df = runs_df.groupBy("minimizer").agg(
        *(F.min(name).alias(name) for name in run_cols),
        (F.min(row_hash) == F.max(row_hash)).alias("alone"),
    )
    lengths_df = text_stats_df.withColumn("length", F.col("length") - threshold + 1)
    candidate_starts_df = find_gaps(
        minimizers_df.where("alone").select(*run_cols),
        lengths_df,
        _TEXT_KEY,
        shortest=1,
    )
    return store(
        candidate_starts_df.join(
            text_stats_df.select("doc_id", *_TEXT_KEY).hint("merge"), _TEXT_KEY
        )
    )


def _find_minimizer_runs(
    threshold: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of start offsets whose substrings share a minimizer, along with the minimizer's hash."""
    minimizer_length = threshold // 2 + 1
    for batch in split_batches(batches, 1 << 17):
        texts = TextBatch(batch["data"].to_pylist())
        runs, minimizer_offsets = _find_minimizers(texts, threshold, minimizer_length)
        text_indices = runs.owners()
        yield pa.record_batch(
            {
                "minimizer": texts.hashes(
                    minimizer_offsets, minimizer_offsets + minimizer_length
                ).view(np.int64),
                **{name: batch[name].take(text_indices) for name in _TEXT_KEY},
                "start": (runs.starts - texts.starts[text_indices]).astype(np.int32),
                "end": (runs.ends - texts.starts[text_indices]).astype(np.int32),
            }
        )


def _find_minimizers(
    texts: TextBatch, threshold: int, minimizer_length: int
) -> tuple[Spans, np.ndarray]:
    """Return runs of start offsets sharing a minimizer of ``minimizer_length`` bytes, and each minimizer's offset.

    The minimizer is the substring with the lowest prefix hash; ties go to the leftmost.
    """
    window_size = threshold - minimizer_length + 1
    prefix_hashes = texts.lanes * (
        GOLDEN_RATIO_64 << np.uint64(8 * max(0, LANE_BYTES - minimizer_length))
    )
    prefix_hashes >>= np.uint64(32)
    prefix_hashes = prefix_hashes.astype(np.uint32)
    window_mins = sliding_min(prefix_hashes, window_size)
    # The minimizer changes only when it leaves the window or a lower hash enters, so recompute it only there.
    start_limits = texts.ends - threshold + 1
    is_boundary = np.append(
        True,
        (prefix_hashes[: len(window_mins) - 1] == window_mins[:-1])
        | (window_mins[1:] < window_mins[:-1]),
    )
    is_boundary[texts.starts] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    valid_indices = np.flatnonzero(
        boundaries
        < start_limits[np.searchsorted(texts.starts, boundaries, "right") - 1]
    )
    starts = boundaries[valid_indices]
    return texts.spans(
        starts, boundaries[valid_indices + 1]
    ), starts + sliding_window_view(prefix_hashes, window_size)[starts].argmin(axis=1)


def _extract_candidate_segments(
    threshold: int, max_segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[bytes, int, int, int]]:
    """Yield the segments containing candidate substrings, each with its text's hashes and its offset in that text.

    Long ranges are split into segments overlapping by ``threshold - 1`` bytes, so each candidate lies in exactly one.
    """
    for batch in split_batches(batches):
        for row in batch.to_pylist():
            for start, end in merge_spans(
                (span["start"], span["end"] + threshold - 1) for span in row["spans"]
            ):
                for text_offset in range(
                    start, end - threshold + 1, max_segment_bytes - threshold + 1
                ):
                    yield row["data"][
                        text_offset : min(text_offset + max_segment_bytes, end)
                    ], row["text_hash"], row["check_hash"], text_offset


def _pack_blocks(
    threshold: int, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_block(segments: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array([field]) for field in zip(*segments)],
            ["pieces", *_TEXT_KEY, "origin", "offset"],
        )

    buffer, offset = [], 0
    for segment in _extract_candidate_segments(threshold, block_bytes // 2, batches):
        if offset + len(segment[0]) >= block_bytes:
            yield build_block(buffer)
            buffer, offset = [], 0
        buffer.append((*segment, offset))
        offset += len(segment[0]) + 1
    if buffer:
        yield build_block(buffer)


def _map_suffixes_to_spans(
    threshold: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each block's runs of repeated suffixes to byte ranges in their source texts."""
    for batch in batches:
        for row_index in range(len(batch)):
            block = {
                name: batch[name][row_index].values.to_numpy()
                for name in batch.schema.names
                if name != "block"
            }
            segment_indices = (
                np.searchsorted(block["offset"], block["starts"], "right") - 1
            )
            offset_deltas = (block["origin"] - block["offset"])[segment_indices]
            yield pa.record_batch(
                {
                    **{name: block[name][segment_indices] for name in _TEXT_KEY},
                    "start": (block["starts"] + offset_deltas).astype(np.int32),
                    "end": (block["ends"] + offset_deltas + threshold - 1).astype(
                        np.int32
                    ),
                }
            )
