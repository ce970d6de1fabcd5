"""Tests for the positional index and the benchmark decontamination built on it."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from prevalens import limits
from prevalens.llm import phrase_index
from prevalens.llm.decontamination import (
    build_benchmark_ngrams,
    build_contamination_report,
    drop_contaminated,
)
from prevalens.llm.phrase_index import PhraseIndex
from prevalens.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
)
from tests.plans import get_query_plan

BENCHMARK_ITEMS = [
    (
        10,
        generate_prose(1, 25)
        .upper()
        .replace("Ñ", "ñ")
        .replace("É", "é")
        .replace("Ä", "ä"),
    ),
    (9, generate_prose(1, 12)),
    (9, generate_prose(1, 12)),
    (2, "One!"),
    (3, "İstanbul, ǅ"),
    (4, "i̇stanbul"),
    (5, None),
    (6, "..."),
    (None, generate_prose(3, 10)),
]


def make_benchmark_windows(spark, items, size=10):
    return build_benchmark_ngrams(
        create_small_df(spark, items, "item_id long, text string"), size
    )


def assert_matches_brute_force(spark, path, rows, items, size=10):
    report = build_contamination_report(
        PhraseIndex.build(documents(spark, rows), str(path)),
        make_benchmark_windows(spark, items, size),
    )
    assert collect_sorted_rows(report, "*") == sort_rows(
        (*row, row[2] > 0)
        for row in brute_force.compute_contamination(rows, items, size)
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [(EDGE_CASE_ROWS, BENCHMARK_ITEMS), ([], BENCHMARK_ITEMS), (EDGE_CASE_ROWS, [])],
    ids=["odd", "empty", "no items"],
)
def test_edge_cases_match_brute_force(spark, tmp_path, rows, items):
    assert_matches_brute_force(spark, tmp_path, rows, items)


def test_index_build_does_not_shuffle_sort_or_aggregate(spark, tmp_path, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    PhraseIndex.build(
        create_small_df(spark, EDGE_CASE_ROWS, "doc_id long, text string"),
        str(tmp_path),
    )
    assert len(plans) == 1 and "posexplode" in plans[0]
    assert not re.search("Sort|Exchange|Aggregate|Window", plans[0])


def test_report_handles_mixed_term_ordered_and_text_ordered_index_files(
    spark, tmp_path
):
    rows = [
        *EDGE_CASE_ROWS,
        (900, generate_prose(1, 30)),
        (None, generate_prose(3, 12)),
    ]
    postings = PhraseIndex.build(
        documents(spark, rows), str(tmp_path / "first")
    ).postings
    postings.drop("file").coalesce(1).sortWithinPartitions("term").write.parquet(
        str(tmp_path / "mixed")
    )
    index = PhraseIndex.build(documents(spark, EDGE_CASE_ROWS), str(tmp_path / "mixed"))
    report = build_contamination_report(
        index, make_benchmark_windows(spark, BENCHMARK_ITEMS)
    )
    expected = brute_force.compute_contamination(
        [*rows, *EDGE_CASE_ROWS], BENCHMARK_ITEMS
    )
    assert collect_sorted_rows(report, "*") == sort_rows(
        (*row, row[2] > 0) for row in expected
    )


def test_high_frequency_terms_match_brute_force_without_broadcast(
    spark, tmp_path, large_data_plans
):
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices("aab", k=rng.randrange(40)))) for i in range(80)]
    items = [(i, " ".join(rng.choices("aab", k=rng.randrange(12)))) for i in range(12)]
    assert_matches_brute_force(
        spark, tmp_path, rows, [item for item in items if len(item[1]) > 6], size=6
    )


def test_searches_by_file_group_when_positions_exceed_broadcast_limit(
    spark, tmp_path, set_limit, monkeypatch
):
    limit = 8_000
    broadcast_sizes = []
    original_at = phrase_index._at
    set_limit(limits.BROADCAST_BYTES, limit)
    monkeypatch.setattr(
        phrase_index,
        "_at",
        lambda postings, positions: broadcast_sizes.append(positions.bytes)
        or original_at(postings, positions),
    )
    items = [(1, generate_prose(0, 12))]
    rows = [
        (
            i,
            f"{generate_prose(i, i % 70)} {generate_prose(0, 9 + i % 4)} {generate_prose(-i, 40)}",
        )
        for i in range(1, 1_200)
    ]
    rows += rows[:50]
    index = PhraseIndex.build(documents(spark, rows, partitions=64), str(tmp_path))
    report = build_contamination_report(index, make_benchmark_windows(spark, items))
    assert collect_sorted_rows(report, "*") == sort_rows(
        (*row, row[2] > 0) for row in brute_force.compute_contamination(rows, items)
    )
    assert len(broadcast_sizes) > 1 and max(broadcast_sizes) <= limit < sum(
        broadcast_sizes
    )
    single_file_df = index.postings.where(
        f"pmod(file, {2**40}) = {index.postings.first().file % 2**40}"
    )
    assert (
        single_file_df.rdd.getNumPartitions()
        == 1
        < index.postings.rdd.getNumPartitions()
    )


def test_index_supports_appends_and_proximity_search(spark, tmp_path):
    PhraseIndex.build(
        documents(spark, [(0, "so the quick fox"), (1, "the quick brown fox")]),
        str(tmp_path),
    )
    new_rows = [(2, "the quick and very brown fox"), (3, "the quick dog")]
    index = PhraseIndex.build(documents(spark, new_rows), str(tmp_path))
    phrases = create_small_df(
        spark,
        [(1, ["the", "quick", "fox"]), (2, [])],
        "phrase_id int, words array<string>",
    )
    assert collect_sorted_rows(index.search(phrases), "doc_id", "start") == [(0, 1)]
    assert collect_sorted_rows(index.search(phrases, slop=1), "doc_id", "start") == [
        (0, 1),
        (1, 1),
    ]


def test_drops_only_contaminated_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(docs, make_benchmark_windows(spark, BENCHMARK_ITEMS))
    expected = [
        row
        for row, contamination in zip(
            EDGE_CASE_ROWS,
            brute_force.compute_contamination(EDGE_CASE_ROWS, BENCHMARK_ITEMS),
        )
        if not contamination[2]
    ]
    assert clean_df.columns == docs.columns and len(expected) == len(EDGE_CASE_ROWS) - 5
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(expected)
