"""Tests for content-defined chunking and chunk deduplication."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prevalens.llm.bytewise import TextBatch
from prevalens.llm.chunk_dedup import (
    GEAR,
    GEAR_SHIFT,
    Chunker,
    gear_hashes,
    remove_duplicate_chunks,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
)


def split_into_chunks(*texts: str) -> list[list[bytes]]:
    batch = TextBatch([text.encode() for text in texts])
    starts, ends, offsets = Chunker().chunks(batch)
    chunks = [batch.raw[start:end] for start, end in zip(starts, ends)]
    return [chunks[start:end] for start, end in zip(offsets, offsets[1:])]


def test_gear_hashes_match_bytewise_rolling_hash():
    data = generate_prose(0, 50).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        expected.append(
            rolling_hash := ((rolling_hash << GEAR_SHIFT) + int(GEAR[byte])) % 2**32
        )
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.builds(str.__mul__, st.text(max_size=80), st.sampled_from([1, 2, 100])),
        min_size=1,
        max_size=4,
    )
)
def test_chunking_is_lossless_utf8_aligned_and_batch_independent(texts):
    for text, chunks in zip(texts, split_into_chunks(*texts)):
        assert "".join(chunk.decode() for chunk in chunks) == text
        assert chunks == split_into_chunks(text)[0] and all(
            0 < len(chunk) < 260 for chunk in chunks
        )


def test_insertion_changes_only_adjacent_chunks():
    text = generate_prose(1, 2_000)
    before, after = split_into_chunks(text, f"{text[:501]}inserted{text[501:]}")
    assert len(before) > 300 and len(set(after) - set(before)) <= 3


def test_removes_later_duplicate_passages_and_keeps_short_phrases(spark):
    phrase = generate_prose(0, 10)
    rows = [
        (
            i,
            f"{phrase} {generate_prose(1_000 + i, 40)} {generate_prose(1 + i % 100, 51)} {generate_prose(2_000 + i, 40)}",
        )
        for i in range(300)
    ]
    result = {
        row.doc_id: row
        for row in remove_duplicate_chunks(documents(spark, rows)).collect()
    }
    for doc_id, text in rows:
        assert result[doc_id].n_spans == (doc_id >= 100)
        assert result[doc_id].text.startswith(text[:250]) and result[
            doc_id
        ].text.endswith(text[-200:])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_preserves_edge_case_text_unless_it_duplicates_earlier_document(spark, rows):
    expected = [
        (doc_id, "" if (doc_id, text) == (6, generate_prose(2, 80)) else text or "")
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        remove_duplicate_chunks(documents(spark, rows)), "doc_id", "text"
    ) == sort_rows(expected)
