"""Tests for the licence scan, checked against a brute-force comparison of every block with every notice."""

import random
import textwrap

import pytest

from prevalens.llm.license_notices import LICENSE_NAMES, LICENSE_NOTICES
from prevalens.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
)


@pytest.mark.parametrize("percent", [50, 90, 100])
def test_filters_preserve_all_matching_blocks(spark, percent):
    rng = random.Random(percent)

    def generate_partial_notice() -> str:
        drop_rate = rng.choice([0, 0.1, 0.4])
        return " ".join(
            word
            for word in rng.choice(LICENSE_NOTICES)[1].split()
            if rng.random() >= drop_rate
        )

    texts = (
        " ".join(
            f"{generate_prose(i + j, rng.randrange(70))} {generate_partial_notice()}"
            for j in range(3)
        )
        for i in range(150)
    )
    rows = list(enumerate(texts))
    result = {
        row.doc_id: row
        for row in scan_licenses(
            documents(spark, rows), threshold=percent / 100
        ).collect()
    }
    for doc_id, text in rows:
        expected = brute_force.matching_blocks(text, LICENSE_NOTICES, percent)
        assert sorted(result[doc_id].matches) == expected
        assert result[doc_id].score == max((score for *_, score in expected), default=0)
        assert result[doc_id].n_base == len(
            brute_force.find_license_mentions(text, LICENSE_NAMES)
        )


def test_labels_license_names_and_notices(spark):
    bsd_notice = next(notice for label, notice in LICENSE_NOTICES if label == "bsd")
    texts = [
        "x MIT_license, then cc-BY\ncc by; not apache élicense",
        "\n * ".join(textwrap.wrap(bsd_notice, 30)),
        "this ends with mit",
        "license begins this, GNU General Public",
    ]
    result = scan_licenses(
        documents(spark, enumerate(texts), partitions=1).sortWithinPartitions("doc_id")
    )
    assert sorted(result.drop("matches").collect()) == [
        (0, 11, 3, 1, 6, "cc-by,mit", "cc-by,mit", 0.0),
        (1, 21, 0, None, None, "", "bsd", 1.0),
        (2, 4, 0, None, None, "", "", 0.0),
        (3, 6, 0, None, None, "", "", 0.0),
    ]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:2], []], ids=["odd", "no words", "empty"]
)
def test_edge_case_rows_have_no_license_matches(spark, rows):
    expected = [
        (doc_id, len(brute_force.words(text)), 0, None, None, "", "", 0.0, [])
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(scan_licenses(documents(spark, rows)), "*") == sort_rows(
        expected
    )
