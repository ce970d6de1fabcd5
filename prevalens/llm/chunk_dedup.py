"""Substring deduplication using content-defined chunking.

A Gear rolling hash is computed over each text, and chunks end at its local minima. Each boundary
depends on only a few dozen bytes, so a passage is chunked the same way regardless of its offset,
and an insertion affects only nearby chunks. The first occurrence of each chunk digest is kept;
long runs of later occurrences are removed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.llm.bytewise import (
    GOLDEN_RATIO_64,
    Spans,
    TextBatch,
    distinct,
    mix64,
    concat_ranges,
    sliding_min,
    split_batches,
)
from prevalens.llm.corpus import (
    DOCUMENT_KEY,
    select_document_bytes,
    join_by_document,
    store,
)
from prevalens.llm.spans import remove_spans, find_gaps

# A fixed pseudorandom number for each byte value.
GEAR = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(np.uint32)
# The 32-bit hash shifts by this many bits per byte, so it depends on only the last GEAR_WINDOW bytes.
GEAR_SHIFT = 2
GEAR_WINDOW = 32 // GEAR_SHIFT


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << GEAR_SHIFT) + GEAR[byte]`` after each byte, vectorized by window doubling."""
    hashes = GEAR.take(data)
    window = 1
    while window < GEAR_WINDOW:
        hashes[window:] += hashes[:-window] << np.uint32(GEAR_SHIFT * window)
        window *= 2
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Splits text where the hash is the minimum within ``radius`` bytes, roughly every ``2 * radius`` bytes.

    Spans with no local minimum are split every ``longest`` bytes. UTF-8 characters are never split.
    """

    radius: int = 16
    longest: int = 256

    def chunks(self, texts: TextBatch) -> Spans:
        initial_starts = distinct(
            np.concatenate([texts.starts, self._boundaries(texts)])
        )
        chunk_counts = -(
            (initial_starts - _chunk_ends(texts, initial_starts)) // self.longest
        )
        starts = (
            np.repeat(initial_starts, chunk_counts)
            + concat_ranges(chunk_counts) * self.longest
        )
        is_interior = ~np.isin(starts, texts.starts)
        for _ in range(3):
            starts += is_interior & (texts.bytes[starts] & 0xC0 == 0x80)
        starts = distinct(starts)
        ends = _chunk_ends(texts, starts)
        return texts.spans(starts[starts < ends], ends[starts < ends])

    def _boundaries(self, texts: TextBatch) -> np.ndarray:
        hashes = gear_hashes(texts.bytes)
        radius = self.radius
        window_min = sliding_min(hashes, radius)
        center = hashes[radius:-radius]
        offsets = (
            np.flatnonzero(
                (center < window_min[: -radius - 1])
                & (center <= window_min[radius + 1 :])
            )
            + radius
        )
        text_indices = np.searchsorted(texts.starts, offsets, "right") - 1
        # Skip minima near either end of a text, where the window would overlap adjacent texts in the batch.
        in_bounds = (offsets - radius - GEAR_WINDOW >= texts.starts[text_indices]) & (
            offsets + radius < texts.ends[text_indices]
        )
        return offsets[in_bounds] + 1

    def digest_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = TextBatch(batch["data"].to_pylist())
            chunks = self.chunks(texts)
            text_indices = chunks.owners()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_indices),
                    "text_hash": batch["text_hash"].take(text_indices),
                    "start": (chunks.starts - texts.starts[text_indices]).astype(
                        np.int32
                    ),
                    "end": (chunks.ends - texts.starts[text_indices]).astype(np.int32),
                    "digest": texts.hashes(chunks.starts, chunks.ends).view(np.int64),
                }
            )


def _chunk_ends(texts: TextBatch, starts: np.ndarray) -> np.ndarray:
    """Return each chunk's end offset: the next chunk's start or the end of its text, whichever comes first."""
    text_ends = texts.ends[np.searchsorted(texts.starts, starts, "right") - 1]
    return np.minimum(np.append(starts, len(texts.raw))[1:], text_ends)


def compute_chunk_digests(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per chunk with its document key, byte range ``[start, end)`` and 64-bit ``digest``."""
    schema = "doc_id long, text_hash long, start int, end int, digest long"
    return select_document_bytes(docs, id_col, text_col).mapInArrow(
        chunker.digest_batches, schema
    )


def remove_duplicate_chunks(
    docs: DataFrame,
    shortest_run: int = 128,
    chunker: Chunker = Chunker(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every run of duplicate chunks that is at least ``shortest_run`` bytes long.

    The first occurrence of a chunk is the one with the smallest id, then the smallest offset. Shorter
    runs, such as common phrases, are kept. A run spans several chunks, so a single hash collision
    removes nothing. First occurrences are found with map-side partial aggregation, so a chunk that
    appears in every document does not cause skew.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_bytes``, ``n_removed``,
    ``n_spans`` and the ``removed`` byte ranges. Null or empty text yields empty text and zero counts.
    Null ids sort first, and different texts sharing an id are ordered by text hash.
    Rows with the same id and text are treated as one document and all get the same result.
    """
    texts = select_document_bytes(docs, id_col, text_col)
    chunks = compute_chunk_digests(docs, chunker, id_col, text_col)
    first_occurrences = (
        chunks.groupBy("digest")
        .agg(F.min(F.struct(*DOCUMENT_KEY, "start", "end")).alias("first"))
        .select("first.*")
    )
    lengths = texts.select(*DOCUMENT_KEY, F.length("data").alias("length"))
    duplicate_spans = store(
        find_gaps(first_occurrences, lengths, DOCUMENT_KEY, shortest_run)
    )
    return remove_spans(
        join_by_document(texts, duplicate_spans.hint("merge"), "left")
    ).select(
        "doc_id",
        F.col("kept").cast("string").alias("text"),
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        "removed",
    )
