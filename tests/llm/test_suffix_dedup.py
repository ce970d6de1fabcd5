"""Tests for substring deduplication, against a brute-force count of the substrings in the corpus."""

import random

import numpy as np
import pytest

from prevalens.llm import prefix_doubling
from prevalens.llm.bytewise import GOLDEN_RATIO_64
from prevalens.llm.corpus import store
from prevalens.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
)


def assert_matches_brute_force(spark, rows, threshold=200, **options):
    result_df = remove_duplicate_substrings(
        documents(spark, rows), threshold, **options
    )
    expected = [
        (row[0], *reference)
        for row, reference in zip(
            rows, remove_duplicate_spans([text for _, text in rows], threshold)
        )
    ]
    assert collect_sorted_rows(
        result_df.selectExpr("doc_id", "kept", "size(removed)"), "*"
    ) == sort_rows(expected)


def test_duplicate_span_must_reach_threshold_within_one_document(spark):
    rng = random.Random(0)
    at_threshold, below_threshold, split_text = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (200, 199, 300)
    )
    texts = [
        f"1{at_threshold}2{below_threshold}3",
        f"4{below_threshold}5{at_threshold}",
        split_text[:150],
        split_text[150:],
        split_text,
        "z" * 200,
        "y" * 201 + "é",
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, enumerate(texts), partitions=1)
    )
    removed_spans = {
        row.doc_id: list(map(tuple, row.removed)) for row in result_df.collect()
    }
    assert removed_spans == {
        0: [(1, 201)],
        1: [(201, 401)],
        2: [],
        3: [],
        4: [],
        5: [],
        6: [(0, 201)],
    }


@pytest.mark.parametrize(
    "tuning",
    [
        {"threshold": 13, "seed_bytes": 1},
        {"threshold": 41, "seed_bytes": 11, "block_bytes": 1_024, "fan_out": 3},
    ],
    ids=["doubling from single bytes", "small blocks and relays"],
)
def test_overlapping_duplicates_match_brute_force(spark, tuning):
    rng = random.Random(1)
    source = "".join(rng.choices("abé", k=2_500)) + "ab" * 60 + "a" * 90

    def concat_random_substrings() -> str:
        starts = rng.choices(range(len(source)), k=rng.choice([1, 3, 20]))
        return "".join(
            source[start : start + rng.randrange(60)] + rng.choice("abc")
            for start in starts
        )

    assert_matches_brute_force(
        spark, [(i, concat_random_substrings()) for i in range(40)], **tuning
    )


def test_handles_frequent_passage_and_duplicate_longer_than_block(spark):
    passage = generate_prose(0, 50)
    long_text = generate_prose(1, 90_000)
    rows = [
        (i, generate_prose(i + 2, 8) + passage * (i % 3 == 0) + generate_prose(-i, 8))
        for i in range(600)
    ]
    assert_matches_brute_force(
        spark,
        [*rows, (600, f"a{long_text}"), (601, f"b{long_text}c")],
        block_bytes=1 << 18,
    )


@pytest.mark.parametrize("fan_out", [512, 3], ids=["direct", "relayed"])
def test_ranks_of_long_duplicate_are_stored_compactly(spark, monkeypatch, fan_out):
    payload_sizes = []

    def store_spy(ranks_df):
        stored_df = store(ranks_df)
        payload_sizes.append(stored_df.selectExpr("sum(length(payload))").first()[0])
        return stored_df

    monkeypatch.setattr(prefix_doubling, "store", store_spy)
    passage = "".join(random.Random(2).choices("abcdefgh", k=30_000))
    assert_matches_brute_force(
        spark,
        [(i, f"{i}{passage}{i}") for i in range(10)],
        block_bytes=1 << 16,
        fan_out=fan_out,
    )
    assert len(payload_sizes) == 3
    assert max(payload_sizes) < 2_000


def test_periodic_texts_with_short_rank_runs_match_brute_force(spark):
    rng = random.Random(3)
    patterns = [
        "".join(rng.choices("abc", k=size))
        for size in (1, 2, 7, 49, 50, 127, 128, 129, 201)
    ]
    texts = [
        (pattern * 900)[rng.randrange(50) : rng.randrange(200, 900)] + "d"
        for pattern in patterns * 3
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), block_bytes=2_048)


def test_keys_with_nearly_equal_hashes_remain_distinct():
    inverse_multiplier = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    keys = (np.array([2, 1, 2, 3, 1, 0, 3], np.uint64) * inverse_multiplier).view(
        np.int64
    )
    assert prefix_doubling._first_occurrence_indices(keys).tolist() == [
        0,
        1,
        0,
        3,
        1,
        5,
        3,
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_match_brute_force(spark, rows):
    assert_matches_brute_force(spark, rows)
