"""Test queries on a small synthetic dataset against hand-computed results."""

from math import nan

import pytest

from prevalens.queries import cleaning, features, profiles
from tests.odd_tables import write_tables

COLLEGE = "College graduate"
SCHOOL = "High school graduate"
COLUMNS = (
    "row_id",
    "year_start",
    "location_desc",
    "topic",
    "question",
    "data_value",
    "education",
)
ROWS = [
    (1, 2010, "Aland", "Obesity", "q", 30.0, COLLEGE),
    (2, 2010, "Aland", "Obesity", "q", 30.0, COLLEGE),  # duplicate of row 1
    (3, 2010, " ÄLAND\t", "Obesity", "q", 35.0, SCHOOL),
    (4, 2023, "Aland", "Obesity", "q", 31.0, COLLEGE),
    (5, 2023, "Aland", "Obesity", "q", 32.0, COLLEGE),
    (
        6,
        2023,
        "Aland",
        "Obesity",
        "q",
        35.0,
        None,
    ),  # outside its state's outlier bounds (28.5 to 34.5)
    (
        7,
        2023,
        "Bern",
        "Obesity",
        "q",
        100.0,
        SCHOOL,
    ),  # outside the global outlier bounds
    (
        8,
        2024,
        "Bern",
        "body weight",
        "q",
        31.0,
        SCHOOL,
    ),  # matches the pattern filter but not the keyword filter
    (
        9,
        2023,
        "Cork",
        None,
        "BMI",
        29.0,
        " ",
    ),  # matches the keyword filter but not the pattern filter
    (10, None, None, "Obesity", "q", 33.0, COLLEGE),
    (11, 2009, "Cork", "Obesity", "q", nan, COLLEGE),
    (
        12,
        2009,
        "Cork",
        "Obesity",
        "q",
        None,
        COLLEGE,
    ),  # duplicate of row 11, since NaN is treated as null
    (13, 2009, "Cork", "Obesity", "q", 100.5, None),
]
# The basic recipe keeps rows 1, 3, 4, 5, 8 and 10. Standard keeps 1, 3, 4, 5, 6, 7 and 9; robust also drops row 6.

EXPECTED = {
    cleaning.cleaning_funnel: [
        ("basic", 0, "input", 13, 0),
        ("basic", 1, "topic", 12, 1),
        ("basic", 2, "education", 10, 2),
        ("basic", 3, "value", 8, 2),
        ("basic", 4, "distinct", 7, 1),
        ("basic", 5, "fence", 6, 1),
        ("robust", 0, "input", 13, 0),
        ("robust", 1, "keywords", 12, 1),
        ("robust", 2, "present", 9, 3),
        ("robust", 3, "value_range", 8, 1),
        ("robust", 4, "year_range", 8, 0),
        ("robust", 5, "distinct", 7, 1),
        ("robust", 6, "fence", 6, 1),
    ],
    cleaning.distinct_estimates: [
        (1, 2),
        (11, 2),
        *((row_id, 1) for row_id in (3, 4, 5, 6, 7, 8, 9, 10, 13)),
    ],
    cleaning.spelling_variants: [
        ("location_desc", "Aland", 5, "aland", "aland"),
        ("location_desc", " ÄLAND\t", 1, "äland", "land"),
        ("location_desc", "Bern", 2, "bern", "bern"),
        ("location_desc", "Cork", 4, "cork", "cork"),
        ("education", COLLEGE, 7, "college graduate", "college graduate"),
        ("education", SCHOOL, 3, "high school graduate", "high school graduate"),
        ("education", " ", 1, "", ""),
    ],
    cleaning.question_selection_audit: [
        ("Obesity", "q", 11, 40.75, True, True),
        ("body weight", "q", 1, 31.0, True, False),
        (None, "BMI", 1, 29.0, False, True),
    ],
    cleaning.outlier_rule_comparison: [
        ("aland", 4, 3, 0, 1, 0),
        ("land", 1, 1, 0, 0, 0),
        ("bern", 1, 0, 1, 0, 0),
        ("cork", 1, 1, 0, 0, 0),
    ],
    cleaning.recipe_comparison: [
        ("basic", 2010, 2, 2, 32.5, 32.5),
        ("basic", 2023, 2, 1, 31.5, 31.5),
        ("basic", 2024, 1, 1, 31.0, 31.0),
        ("standard", 2010, 2, 2, 32.5, 32.5),
        ("standard", 2023, 5, 3, 45.4, 32.0),
        ("robust", 2010, 2, 2, 32.5, 32.5),
        ("robust", 2023, 4, 3, 48.0, 31.5),
    ],
    profiles.row_counts: [(13, 12, 8, 10, 9, 1)],
    # The 11 non-missing values are 29, 30, 30, 31, 31, 32, 33, 35, 35, 100 and 100.5.
    profiles.rate_boxplot: [(11, 30.5, 32.0, 35.0, 29.0, 35.0, 2)],
    profiles.top_estimates: [
        (1, 7, 2023, "bern", "high school graduate", 100.0),
        (2, 3, 2010, "land", "high school graduate", 35.0),
        (3, 5, 2023, "aland", "college graduate", 32.0),
        (4, 4, 2023, "aland", "college graduate", 31.0),
        (5, 1, 2010, "aland", "college graduate", 30.0),
        (6, 9, 2023, "cork", "", 29.0),
    ],
    profiles.education_trend: [
        (2010, "less than high school", 0, 0, None),
        (2010, "high school graduate", 1, 1, 35.0),
        (2010, "college graduate", 2, 1, 30.0),
        (2010, "some college or technical school", 3, 0, None),
        (2023, "less than high school", 0, 0, None),
        (2023, "high school graduate", 1, 0, None),
        (2023, "college graduate", 2, 2, 31.5),
        (2023, "some college or technical school", 3, 0, None),
        (2024, "less than high school", 0, 0, None),
        (2024, "high school graduate", 1, 1, 31.0),
        (2024, "college graduate", 2, 0, None),
        (2024, "some college or technical school", 3, 0, None),
    ],
    profiles.state_ranking: [
        ("äland", 1, 35.0, 1),
        ("aland", 3, 31.0, 2),
        ("bern", 1, 31.0, 3),
    ],
    profiles.state_band_crosstab: [
        ("aland", 0, 3, 1),
        ("land", 0, 0, 1),
        ("bern", 0, 0, 1),
        ("cork", 1, 0, 0),
    ],
    features.class_weights: [
        (1, "medium", 2 / 3),
        (2, "medium", 2 / 3),
        (3, "medium", 2 / 3),
        (4, "high", 2.0),
    ],
}


def make_survey_rows(rows: list[tuple]) -> list[dict]:
    return [dict(zip(COLUMNS, row), year_end=row[1]) for row in rows]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rates = enumerate([30.0, 34.9, 30.0, 35.0, None, nan], start=1)
    areas = [{"area_id": area_id, "obesity_rate": rate} for area_id, rate in rates]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        survey_rows=make_survey_rows(ROWS),
        area_features=areas,
    )


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_result(spark, data_dir, query):
    assert sorted(map(tuple, query(spark, data_dir).collect()), key=repr) == sorted(
        EXPECTED[query], key=repr
    )


def test_top_estimates_breaks_ties_at_limit_by_lowest_row_id(spark, tmp_path):
    tied = make_survey_rows(
        [
            (row_id, 2020, f"s{row_id}", "Obesity", "q", 40.0, None)
            for row_id in range(22, 0, -1)
        ]
    )
    top_df = profiles.top_estimates(spark, write_tables(tmp_path, survey_rows=tied))
    assert sorted(top_df.collect()) == [
        (i, i, 2020, f"s{i}", "not reported", 40.0) for i in range(1, 21)
    ]
