"""Vectorized NumPy operations on the bytes of a text batch: word splitting, span hashing and sliding minima."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Translation tables that map word bytes to 1 and all other bytes to 0.
NON_SPACE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_MASK = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LANE_BYTES = 8
# Assumed per-row overhead, which bounds the row count of a slice even when its texts are tiny.
_ROW_BYTES = 256


class Spans(NamedTuple):
    """Byte ranges in a batch. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


class TextBatch:
    """Newline-terminated texts concatenated into a single buffer for vectorized processing."""

    def __init__(self, texts: Sequence[bytes], lower: bool = False):
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        joined = b"\n".join([*texts, b"\n" * LANE_BYTES])
        self.raw = joined.lower() if lower else joined
        self.bytes = np.frombuffer(self.raw, np.uint8)
        # Overlapping view that reads the eight bytes at each offset as one uint64.
        self.lanes = np.ndarray(
            (len(self.raw) - LANE_BYTES + 1,), "<u8", self.raw, strides=(1,)
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(
            starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))
        )

    def words(self, word_mask: bytes) -> Spans:
        """Return the maximal runs of bytes flagged by the ``word_mask`` translation table."""
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self.raw.translate(word_mask), bool), prepend=False)
        )
        return self.spans(boundaries[0::2], boundaries[1::2])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit content hash for each byte range. Ranges must be non-empty."""
        sizes = ends - starts
        lane_counts = (sizes + LANE_BYTES - 1) // LANE_BYTES
        last_lanes = np.cumsum(lane_counts) - 1
        lane_indices = concat_ranges(lane_counts)
        lanes = self.lanes[np.repeat(starts, lane_counts) + lane_indices * LANE_BYTES]
        lanes[last_lanes] <<= ((lane_counts * LANE_BYTES - sizes) * 8).view(np.uint64)
        prefix_sums = np.cumsum(
            mix64(lanes + lane_indices.view(np.uint64) * GOLDEN_RATIO_64)
        )[last_lanes]
        return mix64(
            np.diff(prefix_sums, prepend=np.uint64(0))
            + sizes.view(np.uint64) * GOLDEN_RATIO_64
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(counts: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for every ``i``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return values[run_starts(values)]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each full window ``values[i : i + width]``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def slice_by_bytes(texts: pa.Array, target_bytes: int = 1 << 19) -> Iterator[slice]:
    """Split a text column into slices of about ``target_bytes`` to keep intermediate arrays small."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    starts = run_starts((np.cumsum(row_sizes) - row_sizes) // target_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``data`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["data"], target_bytes)
    )
