"""Tests for the cuckoo filter, the digest index and exact deduplication."""

import re
from collections import Counter

import numpy as np
import pytest

from prevalens.llm.cuckoo import CuckooFilter
from prevalens.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.brute_force import sha256
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows, collect_sorted_rows


def test_filter_resizes_and_deletes_without_false_negatives():
    live_keys, deleted_keys, absent_keys = np.random.default_rng(0).integers(
        2**64, size=(3, 20_000), dtype=np.uint64
    )
    cuckoo = CuckooFilter()
    assert cuckoo.insert(live_keys[:230]) and not cuckoo.insert(live_keys[230:])
    cuckoo.rebuild(np.concatenate([live_keys, deleted_keys]))
    assert cuckoo.contains(deleted_keys).all()
    cuckoo.delete(deleted_keys)
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    assert cuckoo.contains(live_keys).all()
    assert (
        cuckoo.contains(np.concatenate([deleted_keys, absent_keys])).mean() < 1 / 4_000
    )


def test_keys_with_same_fingerprint_are_deleted_independently():
    colliding_keys = np.array([7 << 48, 7 << 48 | 1 << 30], np.uint64)
    cuckoo = CuckooFilter()
    assert cuckoo.insert(colliding_keys)
    cuckoo.delete(colliding_keys[:1])
    assert cuckoo.contains(colliding_keys[1:]).all()
    cuckoo.delete(colliding_keys[1:])
    assert not cuckoo.contains(colliding_keys).any()


def test_index_persists_inserts_and_deletes(spark, tmp_path):
    index, _ = DigestIndex.empty(spark, 10).insert(
        documents(spark, [(5, "a  b"), (6, "a\nb"), (7, "c")])
    )
    index.delete(documents(spark, [(0, "c"), (0, "never seen")])).save(str(tmp_path))
    updated_index, result_df = DigestIndex.load(spark, str(tmp_path)).insert(
        documents(spark, [(1, "a b"), (8, "c")])
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [(1, 5, 3, False), (8, 8, 1, True)]
    assert collect_sorted_rows(
        updated_index.lookup(documents(spark, [(2, "c"), (3, "d")])), "*"
    ) == [(2, 8, 1), (3, None, None)]


def test_lookup_and_delete_ignore_false_positives_after_filter_overflow(spark):
    indexed_df = spark.range(60_000).selectExpr("id AS doc_id", "string(id) AS text")
    unseen_df = indexed_df.selectExpr("doc_id", "'other ' || text AS text")
    index, result_df = DigestIndex.empty(spark, 0).insert(indexed_df)
    assert (
        result_df.where("kept AND keep_id = doc_id AND group_size = 1").count()
        == 60_000
    )
    assert index.lookup(unseen_df).where("keep_id IS NOT NULL").isEmpty()
    assert (
        index.delete(unseen_df).lookup(indexed_df).where("keep_id = doc_id").count()
        == 60_000
    )


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (9, " one"), (10, "\v\fone"), (11, "\xa0one")], []],
    ids=["odd", "empty"],
)
def test_keeps_one_row_per_normalised_text(spark, large_data_plans, rows):
    digests = [sha256(re.sub(r"[ \t-\r]+", " ", text or "")) for _, text in rows]
    group_sizes = Counter(digests)
    canonical_indices = {}
    for row_index in sorted(
        range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0])
    ):
        canonical_indices.setdefault(digests[row_index], row_index)
    expected = [
        (
            rows[i][0],
            rows[canonical_indices[d]][0],
            group_sizes[d],
            canonical_indices[d] == i,
            d,
        )
        for i, d in enumerate(digests)
    ]
    docs = documents(spark, rows)
    assert collect_sorted_rows(
        find_exact_duplicates(docs).drop("text_hash"), "*"
    ) == sort_rows(expected)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        rows[row_index] for row_index in canonical_indices.values()
    )
