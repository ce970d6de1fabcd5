"""Brute-force reference implementations of the operators."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import groupby

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def remove_duplicate_spans(
    texts: list[str | None], window_size: int
) -> list[tuple[bytes, int]]:
    """Return the remaining bytes and the number of removed duplicate spans for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + window_size])
        for data in encoded
        for i in range(len(data) - window_size + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if window_counts[hash(data[i : i + window_size])] > 1:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                remaining,
                sum(is_duplicate for is_duplicate, _ in groupby(duplicate_mask)),
            )
        )
    return results


def shingles(text: str | None, size: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    )


def find_near_duplicate_groups(
    rows: list[tuple[int, str | None]], shingle_size: int
) -> list[tuple[int, int, int, bool]]:
    """Return each row's id, shingle count, minimum id in its connected component, and whether the two ids match."""
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    labels = list(range(len(rows)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if (
                left
                and labels[i] != labels[j]
                and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right))
            ):
                overlap = len(left & right)
                if 5 * overlap >= 4 * (len(left) + len(right) - overlap):
                    labels = [
                        labels[j] if label == labels[i] else label for label in labels
                    ]
    ids_by_label = defaultdict(list)
    for label, (doc_id, _) in zip(labels, rows):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    min_ids = [min(ids_by_label[label], default=None) for label in labels]
    return [
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def compute_contamination(
    rows: list[tuple], items: list[tuple], ngram_size: int = 10
) -> list[tuple[int, int, int, list[str]]]:
    """Return each row's id, word count, contaminated word count and matching benchmark item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for i in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            ngram_index[tuple(tokens[i : i + ngram_size])].add(item_id)
    results = []
    for doc_id, text in rows:
        tokens, matched_positions, matched_ids = words(text), set(), set()
        for length in set(map(len, ngram_index)):
            for i in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tuple(tokens[i : i + length])):
                    matched_positions.update(range(i, i + length))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(str(item) for item in matched_ids - {None}),
            )
        )
    return results


def find_license_mentions(
    text: str | None, names: dict[str, str]
) -> list[tuple[int, str]]:
    """Return the start position and label of every occurrence of a licence name."""
    tokens = words(text)
    tokenised_names = [(words(name), label) for name, label in names.items()]
    return [
        (i, label)
        for name, label in tokenised_names
        for i in range(len(tokens))
        if tokens[i : i + len(name)] == name
    ]


def matching_blocks(
    text: str | None, notices, min_percent: int
) -> list[tuple[str, int, float]]:
    """Compare every block with every notice and return the label, start and containment score of each match."""
    tokens = words(text)
    tokenised_notices = [(label, words(notice)) for label, notice in notices]
    stride = max(len(notice) for _, notice in tokenised_notices)
    return sorted(
        (label, start, overlap / len(set(notice)))
        for start in range(0, len(tokens), stride)
        for label, notice in tokenised_notices
        if 100 * (overlap := len(set(notice) & set(tokens[start : start + 2 * stride])))
        >= min_percent * len(set(notice))
    )
