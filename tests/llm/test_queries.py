"""Tests that compare each predefined query with an independent reference result on the provided tables."""

import html
import re
import zlib

import pytest

from prevalens.llm import queries
from prevalens.llm.license_notices import LICENSE_NAMES
from tests.comparison import assert_same_rows, to_pandas, run_sql
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.samples import sort_rows, collect_sorted_rows, read_parquet_rows
from tests.plans import get_query_plan


@pytest.fixture(scope="module")
def rows(medium_dir):
    return read_parquet_rows(medium_dir, "documents", "doc_id", "text")


def test_shards_are_balanced_and_numbered_contiguously(spark, medium_dir, rows):
    result_df = queries.shard_manifest(spark, medium_dir)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_rows(expected)
    shards = to_pandas(result_df).groupby("shard")
    assert list(shards.groups) == list(range(8))
    assert shards["size"].sum().max() < 1.01 * shards["size"].sum().min()
    assert all(sorted(shard.slot) == list(range(len(shard))) for _, shard in shards)


def test_suffix_array_dedup_matches_brute_force(spark, medium_dir, rows):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            span_count,
            sha256(retained_bytes),
        )
        for (doc_id, text), (retained_bytes, span_count) in zip(
            rows, brute_force.remove_duplicate_spans([text for _, text in rows], 200)
        )
    ]
    assert collect_sorted_rows(
        queries.suffix_array_dedup(spark, medium_dir), "*"
    ) == sort_rows(expected)


def test_license_scan_finds_all_license_mentions(spark, medium_dir, rows):
    result_pdf = to_pandas(queries.license_scan(spark, medium_dir)).set_index("doc_id")
    for doc_id, text in rows:
        actual, mentions = result_pdf.loc[doc_id], brute_force.find_license_mentions(
            text, LICENSE_NAMES
        )
        assert (actual.n_words, actual.n_base) == (
            len(brute_force.words(text)),
            len(mentions),
        )
        assert actual.base_labels == ",".join(sorted({label for _, label in mentions}))
        if mentions:
            assert (actual.first_word, actual.last_word) == (
                min(mentions)[0],
                max(mentions)[0],
            )
            assert set(actual.base_labels.split(",")) <= set(actual.labels.split(","))
    assert result_pdf.n_base.sum() > 0


def test_quality_predictions_agree_with_held_out_labels(spark, medium_dir):
    predictions = dict(
        collect_sorted_rows(queries.quality_scores(spark, medium_dir), "doc_id", "kept")
    )
    labels = read_parquet_rows(medium_dir, "labels", "doc_id", "quality")
    for quality, min_recall in [(1, 0.995), (0, 0.95)]:
        is_correct = [
            predictions[doc_id] == quality
            for doc_id, label in labels
            if label == quality
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_chunk_dedup_empties_duplicates_and_preserves_unique_content(
    spark, medium_dir, rows
):
    result_pdf = to_pandas(queries.chunk_dedup(spark, medium_dir)).set_index("doc_id")
    fully_deduplicated = brute_force.remove_duplicate_spans(
        [text for _, text in rows], 17
    )
    seen = set()
    for (doc_id, text), (unique_bytes, _) in sorted(zip(rows, fully_deduplicated)):
        actual = result_pdf.loc[doc_id]
        assert (
            len(unique_bytes)
            <= len(actual.text.encode())
            == actual.n_bytes - actual.n_removed
        )
        assert actual.text == "" or text not in seen or actual.n_bytes < 128
        seen.add(text)
    assert 0 < (result_pdf.n_removed > 0).mean() < 0.3


def test_bpe_round_trip_matches_tiktoken(spark, medium_dir, rows, expected_ids):
    encoded = [(doc_id, expected_ids(text), text) for doc_id, text in rows]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert collect_sorted_rows(
        queries.bpe_round_trip(spark, medium_dir), "*"
    ) == sort_rows(expected)


def test_main_text_matches_article_element(spark, medium_dir):
    expected = []
    for page_id, url, page in read_parquet_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub(r"<[^>]*>", " ", part)).split())
            for part in parts
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(
        queries.page_main_text(spark, medium_dir), "*"
    ) == sort_rows(expected)


def test_exact_dedup_matches_sql(spark, medium_dir):
    assert_same_rows(
        queries.exact_dedup(spark, medium_dir),
        run_sql(queries.EXACT_DUPLICATES_SQL, medium_dir),
    )


def test_contamination_matches_brute_force(spark, medium_dir, rows):
    items = read_parquet_rows(medium_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            word_count,
            hit_count,
            len(matches),
            sha256(",".join(matches)),
            hit_count > 0,
        )
        for doc_id, word_count, hit_count, matches in brute_force.compute_contamination(
            rows, items
        )
    ]
    result_df = queries.benchmark_contamination(spark, medium_dir)
    assert collect_sorted_rows(result_df, "*") == sort_rows(expected)
    assert any(row[-1] for row in expected)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))


def test_near_dedup_matches_brute_force(spark, medium_dir, rows):
    assert collect_sorted_rows(queries.near_dedup(spark, medium_dir), "*") == sort_rows(
        brute_force.find_near_duplicate_groups(rows, 2)
    )
