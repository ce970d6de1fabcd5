"""Tests for virtual slots, the slot-to-shard map and the shard manifest."""

import random
import zlib

import pytest

from prevalens.llm.sharding import SlotMap, balance_shards, write_shards
from tests.comparison import to_pandas
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
)


def bytes_per_shard(slot_map: SlotMap, slot_bytes: dict[int, int]) -> list[int]:
    totals = [0] * slot_map.shards
    for slot, size in slot_bytes.items():
        totals[slot_map.owners[slot]] += size
    return totals


@pytest.mark.parametrize("shards", [7, 8, 9])
def test_rebalancing_equalises_shard_sizes_with_near_minimal_data_movement(shards):
    rng = random.Random(0)
    slot_bytes = {slot: int(rng.lognormvariate(8, 1)) for slot in range(16_384)}
    before = SlotMap.initial(8).rebalanced(slot_bytes, 8)
    after = before.rebalanced(slot_bytes, shards)
    assert max(bytes_per_shard(after, slot_bytes)) < 1.01 * min(
        bytes_per_shard(after, slot_bytes)
    )
    moved_bytes = sum(
        size
        for slot, size in slot_bytes.items()
        if before.owners[slot] != after.owners[slot]
    )
    assert moved_bytes <= 1.1 * abs(shards - 8) / max(shards, 8) * sum(
        slot_bytes.values()
    )


def test_identical_texts_are_colocated_except_in_hot_slot_group(spark, tmp_path):
    rows = [(i, generate_prose(i % 600 if i % 3 else -1, 30)) for i in range(3_000)]
    manifest_pdf = to_pandas(
        balance_shards(documents(spark, rows), 8, str(tmp_path))[1]
    )
    sizes = manifest_pdf.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.03 * sizes.min()
    slot_group = manifest_pdf.virtual_slot // 16
    [hot_slot_group] = slot_group[manifest_pdf.doc_id % 3 == 0].unique()
    assert (
        manifest_pdf[slot_group != hot_slot_group]
        .groupby("text_crc32")
        .shard.nunique()
        .eq(1)
        .all()
    )


def test_slot_maps_are_versioned_and_written_shards_match_manifest(spark, tmp_path):
    docs_df = documents(spark, [(i, generate_prose(i, 20)) for i in range(200)])
    path = str(tmp_path / "map")
    assert SlotMap.load(spark, path) is None
    first_map, manifest_df = balance_shards(docs_df, 3, path)
    second_map, _ = balance_shards(docs_df, 4, path)
    assert (first_map.version, second_map.version) == (1, 2)
    assert (SlotMap.load(spark, path, 1), SlotMap.load(spark, path)) == (
        first_map,
        second_map,
    )
    write_shards(docs_df, first_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, "doc_id", "shard") == collect_sorted_rows(
        manifest_df, "doc_id", "shard"
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_every_row_has_unique_position_within_shard(spark, tmp_path, rows):
    _, manifest_df = balance_shards(documents(spark, rows), 8, str(tmp_path))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert collect_sorted_rows(
        manifest_df, "doc_id", "size", "text_crc32"
    ) == sort_rows(expected)
    assert all(
        sorted(shard.position) == list(range(len(shard)))
        for _, shard in to_pandas(manifest_df).groupby("shard")
    )
