"""Licence detection using an exact set-similarity join between text blocks and licence notices.

A block matches a notice if it contains a given fraction of the notice's distinct words. Blocks are
sliding windows twice as long as the longest notice, with 50% overlap, so a notice always fits within
some block regardless of line wrapping. Words are ordered by ascending corpus frequency.
Three filters then prune candidate pairs with no false negatives:

* prefix: the block must contain one of the notice's rarest words;
* length: the block must contain at least as many vocabulary words as the notice's minimum overlap;
* position: enough words must remain on both sides after the first shared word.

The notices are a fixed list shipped with each task, so the documents are not shuffled.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from prevalens.llm.bytewise import (
    ALPHANUMERIC_MASK,
    Spans,
    TextBatch,
    distinct,
    concat_ranges,
    run_starts,
    split_batches,
)
from prevalens.llm.corpus import select_document_bytes
from prevalens.llm.license_notices import LICENSE_NAMES, LICENSE_NOTICES

_MATCH_TYPE = pa.struct(
    [("label", pa.string()), ("start", pa.int64()), ("containment", pa.float64())]
)
_NAME_TYPE = pa.struct([("label", pa.string()), ("start", pa.int64())])
_FINDINGS_SCHEMA = (
    "doc_id long, n_words long, names array<struct<label: string, start: long>>, "
    "matches array<struct<label: string, start: long, containment: double>>"
)


def _hash_words(data: Sequence[bytes]) -> tuple[Spans, np.ndarray]:
    texts = TextBatch(data, lower=True)
    words = texts.words(ALPHANUMERIC_MASK)
    return words, texts.hashes(words.starts, words.ends)


def _hash_phrase(phrase: str) -> np.ndarray:
    hashes = _hash_words([phrase.encode()])[1]
    if not len(hashes):
        raise ValueError(f"{phrase!r} has no words")
    return hashes


class _Vocabulary:
    """Maps the word hashes of licence notices and names to integer ids, assigned in input order."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.sorter = np.argsort(hashes)
        self.low_bits = np.zeros(1 << 16, bool)
        self.low_bits[hashes.astype(np.uint16)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and ids of the in-vocabulary words in ``hashes``."""
        positions = np.flatnonzero(self.low_bits[hashes.astype(np.uint16)])
        word_ids = self.sorter.take(
            np.searchsorted(self.hashes, hashes[positions], sorter=self.sorter),
            mode="clip",
        )
        in_vocabulary = self.hashes[word_ids] == hashes[positions]
        return positions[in_vocabulary], word_ids[in_vocabulary]

    def count_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(self.hashes), np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(
                self.find(_hash_words(batch["data"].to_pylist())[1])[1],
                minlength=len(counts),
            )
        yield pa.record_batch({"word": np.arange(len(counts)), "count": counts})

    def by_frequency(self, texts_df: DataFrame) -> "_Vocabulary":
        """Return a vocabulary of the same words, ordered by ascending frequency in ``texts_df``."""
        partition_counts_df = texts_df.mapInArrow(
            self.count_batches, "word long, count long"
        )
        counts = dict(partition_counts_df.groupBy("word").sum("count").collect())
        return _Vocabulary(
            self.hashes[
                sorted(
                    range(len(self.hashes)), key=lambda word_id: counts.get(word_id, 0)
                )
            ]
        )


class _NoticeIndex:
    """Stores notices as sets of word ids for the similarity join against blocks."""

    def __init__(
        self, notices: Sequence[np.ndarray], vocabulary_size: int, threshold: float
    ):
        self.holds = np.zeros((len(notices), vocabulary_size), bool)
        for row, word_ids in zip(self.holds, notices):
            row[word_ids] = True
        self.sizes = self.holds.sum(axis=1)
        self.required = np.array(
            [math.ceil(round(threshold * size, 9)) for size in self.sizes.tolist()],
            np.int64,
        )
        # A word is in a notice's prefix if it and the words after it can still reach the required overlap.
        remaining = self.sizes[:, None] - np.cumsum(self.holds, axis=1) + 1
        self.in_prefix = self.holds & (remaining >= self.required[:, None])

    def matches(
        self, block_ids: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Given (block id, word id) pairs, return the block id, notice id and containment of each match."""
        notice_count, vocabulary_size = self.holds.shape
        block_ids, word_ids = np.divmod(
            distinct(block_ids * vocabulary_size + word_ids), vocabulary_size
        )
        starts = run_starts(block_ids)
        sizes = np.diff(starts, append=len(block_ids))

        probes = np.flatnonzero(self.in_prefix.any(axis=0)[word_ids])
        notice_ids, hits = np.nonzero(self.in_prefix[:, word_ids[probes]])
        hit_positions = probes[hits]
        block_idx = np.searchsorted(starts, hit_positions, "right") - 1
        length_mask = sizes[block_idx] >= self.required[notice_ids]
        position_mask = (
            starts[block_idx] + sizes[block_idx] - hit_positions
            >= self.required[notice_ids]
        )
        candidates = distinct(
            (block_idx * notice_count + notice_ids)[length_mask & position_mask]
        )

        block_idx, notice_ids = np.divmod(candidates, notice_count)
        pair_idx = np.repeat(np.arange(len(block_idx)), sizes[block_idx])
        in_notice = self.holds[
            notice_ids[pair_idx],
            word_ids[concat_ranges(sizes[block_idx], starts[block_idx])],
        ]
        overlaps = np.bincount(pair_idx[in_notice], minlength=len(block_idx))
        valid = overlaps >= self.required[notice_ids]
        return (
            block_ids[starts[block_idx[valid]]],
            notice_ids[valid],
            overlaps[valid] / self.sizes[notice_ids[valid]],
        )


class _LicenseScanner:
    """Finds licence names and notice matches in batches of documents."""

    def __init__(
        self,
        vocabulary: _Vocabulary,
        names: Sequence[tuple[str, np.ndarray]],
        notices: Sequence[tuple[str, np.ndarray]],
        threshold: float,
    ):
        self.vocabulary = vocabulary
        self.names = [(label, vocabulary.find(hashes)[1]) for label, hashes in names]
        self.labels = [label for label, _ in notices]
        self.stride = max((len(hashes) for _, hashes in notices), default=1)
        notice_word_ids = [vocabulary.find(hashes)[1] for _, hashes in notices]
        self.join = _NoticeIndex(notice_word_ids, len(vocabulary.hashes), threshold)

    def scan_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            spans, hashes = _hash_words(batch["data"].to_pylist())
            positions, word_ids = self.vocabulary.find(hashes)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": spans.counts(),
                    "names": pa.array(
                        self._names(spans, positions, word_ids), pa.list_(_NAME_TYPE)
                    ),
                    "matches": pa.array(
                        self._matches(spans, positions, word_ids), pa.list_(_MATCH_TYPE)
                    ),
                }
            )

    def _names(
        self, spans: Spans, positions: np.ndarray, word_ids: np.ndarray
    ) -> list[list[tuple]]:
        matches_by_doc = [[] for _ in spans.counts()]
        for label, name in self.names:
            hits = np.flatnonzero(
                word_ids[: max(0, len(word_ids) - len(name) + 1)] == name[0]
            )
            for i, word_id in enumerate(name):
                hits = hits[
                    (word_ids[hits + i] == word_id)
                    & (positions[hits + i] == positions[hits] + i)
                ]
            starts = positions[hits]
            for start, doc_idx in zip(
                starts.tolist(),
                (np.searchsorted(spans.bounds, starts, "right") - 1).tolist(),
            ):
                if start + len(name) <= spans.bounds[doc_idx + 1]:
                    matches_by_doc[doc_idx].append(
                        (label, start - spans.bounds[doc_idx])
                    )
        return matches_by_doc

    def _matches(
        self, spans: Spans, positions: np.ndarray, word_ids: np.ndarray
    ) -> list[list[tuple]]:
        # A block's id is the batch position of its first word. Blocks overlap, so a word is also in the previous one.
        doc_indices = spans.owners()
        doc_offsets = positions - spans.bounds[doc_indices[positions]]
        starts = positions - doc_offsets % self.stride
        has_prev = doc_offsets >= self.stride
        block_ids, notice_ids, containments = self.join.matches(
            np.concatenate([starts, starts[has_prev] - self.stride]),
            np.concatenate([word_ids, word_ids[has_prev]]),
        )
        matches_by_doc = [[] for _ in spans.counts()]
        for block_id, doc_idx, notice_id, score in zip(
            block_ids, doc_indices[block_ids], notice_ids, containments
        ):
            matches_by_doc[doc_idx].append(
                (self.labels[notice_id], block_id - spans.bounds[doc_idx], score)
            )
        return matches_by_doc


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = LICENSE_NOTICES,
    names: Mapping[str, str] = LICENSE_NAMES,
    threshold: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Label each row with the licences whose names or notices appear in its text.

    Text is tokenised on ASCII punctuation, space and control characters, and ASCII letters are lowercased.
    The result has these columns:

    * ``doc_id``, ``n_words``: the document id and word count;
    * ``n_base``: the number of occurrences of ``names``;
    * ``first_word``, ``last_word``: the minimum and maximum start offset of those occurrences;
    * ``base_labels``: the labels of the matched names;
    * ``labels``: the labels of the matched names and notices;
    * ``score``: the highest containment of any notice match;
    * ``matches``: the label, block start offset and containment of each notice match.

    Labels are deduplicated, sorted and comma-separated. If nothing matches, as with null or empty text,
    the offsets are null, the labels are empty and the score is 0. Rows are processed independently,
    regardless of id.
    """
    if not notices or not 0 < threshold <= 1:
        raise ValueError(
            "need at least one notice, and a threshold above 0 and at most 1"
        )
    texts_df = select_document_bytes(docs, id_col, text_col).drop("text_hash")
    hashed_names = [(label, _hash_phrase(name)) for name, label in names.items()]
    hashed_notices = [(label, _hash_phrase(notice)) for label, notice in notices]
    vocabulary = _Vocabulary(
        distinct(
            np.concatenate([hashes for _, hashes in hashed_names + hashed_notices])
        )
    )
    scanner = _LicenseScanner(
        vocabulary.by_frequency(texts_df), hashed_names, hashed_notices, threshold
    )
    return texts_df.mapInArrow(scanner.scan_batches, _FINDINGS_SCHEMA).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.start) AS first_word",
        "array_max(names.start) AS last_word",
        "array_join(sort_array(array_distinct(names.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(names.label, matches.label)), ',') AS labels",
        "coalesce(array_max(matches.containment), 0) AS score",
        "matches",
    )
