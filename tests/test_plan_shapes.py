"""Tests for the query plan properties that determine performance on large tables."""

import re

import pytest

from prevalens.queries import cleaning, evaluation, features, files, profiles
from tests.plans import get_query_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_standard_cleaning_prunes_columns_pushes_down_filters_and_shuffles_once(
    spark, small_dir
):
    plan = get_query_plan(cleaning.clean_standard(spark, small_dir))
    assert "footnote" not in plan
    assert (
        "GreaterThanOrEqual(year_start,2010)" in plan
        and "StringContains(topic,Obesity)" in plan
    )
    assert "partial_min" in plan and count_shuffles(plan) == 1


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_basic,
        cleaning.clean_robust,
        profiles.location_robust_stats,
        features.exact_split,
        features.risk_labels,
        features.alphabetical_codes,
        features.class_weights,
        features.standard_scale,
    ],
)
def test_applying_statistics_does_not_shuffle(spark, small_dir, query):
    plan = get_query_plan(query(spark, small_dir))
    assert count_shuffles(plan) == 0
    assert not re.search("Window|NestedLoop|Cartesian|Python", plan)


def test_sampling_applies_partial_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"row_number\(\), 200, Partial",
        get_query_plan(evaluation.scatter_sample(spark, small_dir)),
    )


def test_filtering_loaded_records_does_not_reparse_csv_lines(spark, small_dir):
    loaded_df = files.survey_csv_load(spark, small_dir)
    filtered_df = loaded_df.where(
        "topic LIKE '%BMI%' OR question LIKE '%BMI%' OR data_value > 1"
    )
    assert get_query_plan(filtered_df).count("regexp_extract_all") == get_query_plan(
        loaded_df
    ).count("regexp_extract_all")
