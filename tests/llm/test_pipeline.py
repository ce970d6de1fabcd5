"""End-to-end pipeline test on a corpus with one injected case per stage."""

import pytest

import corpus_pipeline
from prevalens.sources.tables import create_small_df
from tests.llm.brute_force import sha256
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
)

CLEAN_ROWS = [(i, generate_prose(i, 30 + i)) for i in range(100, 200)]
BENCHMARK_ITEM = generate_prose(999, 20)
INJECTED_ROWS = [
    *(
        (i, " ".join(f"{word}$$$" for word in generate_prose(i, 60).split()))
        for i in range(200, 205)
    ),
    (210, CLEAN_ROWS[0][1].replace(" ", "\t")),
    (211, replace_random_words(CLEAN_ROWS[1][1], 0, 1)),
    (212, f"{generate_prose(212, 50)} {BENCHMARK_ITEM} {generate_prose(213, 50)}"),
]
# Edge-case rows that contain words and do not duplicate a row with a smaller ID.
RETAINED_EDGE_CASE_ROWS = [
    EDGE_CASE_ROWS[index] for index in (3, 4, 6, 7, 8, 11, 13, 14)
]


@pytest.mark.parametrize(
    ("rows", "survivors"),
    [
        (
            CLEAN_ROWS + INJECTED_ROWS + EDGE_CASE_ROWS,
            CLEAN_ROWS + RETAINED_EDGE_CASE_ROWS,
        ),
        ([], []),
    ],
    ids=["planted", "empty"],
)
def test_encodes_only_clean_documents(spark, tmp_path, expected_ids, rows, survivors):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    create_small_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    expected = [
        (doc_id, expected_ids(text), sha256(text)) for doc_id, text in survivors
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "ids", "decoded_sha256"
    ) == sort_rows(expected)
