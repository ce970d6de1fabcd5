"""Compute word shingles, MinHash LSH bands and odd sketches for batches of texts."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from prevalens.llm.bytewise import (
    GOLDEN_RATIO_64,
    NON_SPACE_MASK,
    TextBatch,
    distinct,
    mix64,
    concat_ranges,
    split_batches,
)

_SHINGLE_BATCH_SIZE = 256
# Allowed margin, in standard deviations, above the mean sketch distance of a pair at the similarity threshold.
_SKETCH_MARGIN = 5


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash signatures of length ``bands * band_rows`` over shingles of ``shingle_words`` words.

    Two sets with Jaccard similarity J share a band with probability ``1 - (1 - J**band_rows)**bands``.
    With the defaults, the false negative rate is about 3e-6 at J = 0.8 and 2e-9 at J = 0.85.

    The odd sketch flips one of ``sketch_bits`` bits for each signature value. Values shared by two texts
    cancel in the XOR of their sketches, so the Hamming distance reflects only their differences and is
    more precise for more similar texts.
    """

    shingle_words: int = 5
    bands: int = 42
    band_rows: int = 6
    sketch_bits: int = 512

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows, self.sketch_bits) < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "all settings must be positive, and sketch_bits a multiple of 64"
            )

    def shingle_sets(self, data: list[bytes]) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, after lowercasing ASCII letters.

        A text shorter than ``shingle_words`` yields one shingle of all its words. A text with no words yields none.
        """
        texts = TextBatch(data, lower=True)
        words = texts.words(NON_SPACE_MASK)
        hashes = texts.hashes(words.starts, words.ends)
        counts = np.maximum(
            words.counts() - self.shingle_words + 1, np.minimum(words.counts(), 1)
        )
        starts = concat_ranges(counts, words.bounds[:-1])
        text_ends = np.repeat(words.bounds[1:], counts)
        shingles = hashes[starts]
        for i in range(1, self.shingle_words):
            shingles = mix64(
                shingles * GOLDEN_RATIO_64
                + hashes.take(starts + i, mode="clip") * (starts + i < text_ends)
            )
        return [
            distinct(text_shingles)
            for text_shingles in np.split(shingles, np.cumsum(counts)[:-1])
        ]

    def samples(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's MinHash signature: its minimum per permutation, hashed with that permutation's seed."""
        seeds = (
            np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        multipliers = mix64(seeds).astype(np.uint32) | 1
        min_hashes = np.full(
            (len(shingle_sets), len(seeds)), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            values = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    (values[start : start + _SHINGLE_BATCH_SIZE] * multipliers).min(
                        axis=0
                    ),
                    out=row,
                )
        return mix64(min_hashes + seeds)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Compress each signature into a parity bitmap, packed as 64-bit words."""
        bit_indices = (signatures % np.uint64(self.sketch_bits)).view(np.int64)
        bit_indices = (
            bit_indices + np.arange(len(signatures))[:, None] * self.sketch_bits
        )
        parity = (
            np.bincount(
                bit_indices.ravel(), minlength=len(signatures) * self.sketch_bits
            )
            & 1
        )
        return (
            np.packbits(parity.astype(bool)).view(np.int64).reshape(len(signatures), -1)
        )

    def sketch_cutoff(self, threshold: float) -> int:
        """Return a high-probability upper bound on the sketch Hamming distance of a pair with this similarity."""
        num_perm = self.bands * self.band_rows
        num_bits = self.sketch_bits
        expected_flips = 2 * num_perm * (1 - threshold)
        decay = math.exp(-2 * expected_flips / num_bits)
        sampling_variance = 4 * num_perm * threshold * (1 - threshold) * decay**2
        sketch_variance = num_bits / 4 * (1 - decay**2) - expected_flips * decay**2
        return math.ceil(
            num_bits / 2 * (1 - decay)
            + _SKETCH_MARGIN * math.sqrt(sampling_variance + sketch_variance)
        )

    def sign_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace the ``data`` column with the size, digest and LSH band keys of its shingle set."""
        for batch in split_batches(batches):
            shingle_sets = self.shingle_sets(batch["data"].to_pylist())
            signatures = self.samples(shingle_sets)
            band_keys = signatures.reshape(
                len(shingle_sets), self.bands, self.band_rows
            ).sum(axis=2)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "bands": _lists(band_keys),
                }
            )

    def shingle_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace the ``data`` column with its full set of ``shingles`` and its odd ``sketch``."""
        for batch in split_batches(batches):
            sets = self.shingle_sets(batch["data"].to_pylist())
            sketches = _lists(self.odd_sketches(self.samples(sets)))
            yield batch.drop_columns("data").append_column(
                "shingles", _lists(sets)
            ).append_column("sketch", sketches)


def _lists(rows: np.ndarray | list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))
