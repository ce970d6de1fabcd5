"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from prevalens.functions import csv_fields, labels, numbers, text
from prevalens.functions.columns import (
    to_column,
    quote_identifier,
    sql_number,
    sql_string,
)
from prevalens.functions.dates import utc_day
from prevalens.functions.draws import content_hash
from prevalens.sources.tables import create_small_df

NAME = quote_identifier("a.b/c")


@pytest.fixture
def evaluate(spark):
    """Provide a helper that evaluates a column function, or a SQL expression on ``NAME``, over a list of values."""

    def run(expr, values, data_type="double"):
        result = F.expr(expr) if isinstance(expr, str) else expr(to_column("a.b/c"))
        return [
            row[0]
            for row in create_small_df(spark, zip(values), f"{NAME} {data_type}")
            .select(result)
            .collect()
        ]

    return run


def test_numeric_helpers_distinguish_nan_null_and_infinity(evaluate):
    values = [1.0, nan, None, inf, -inf]
    assert evaluate(numbers.is_missing, values) == [False, True, True, False, False]
    assert evaluate(numbers.finite_or_null, values) == [1.0, None, None, None, None]
    assert evaluate(numbers.nan_to_null, values) == [1.0, None, None, inf, -inf]


def test_normalize_text_trims_unicode_whitespace(evaluate):
    values = [
        "\t\xa0 A b \n",
        "\u3000ÖLM \x85",
        "a\nb",
        "x",
        " \t",
        "",
        None,
        "\u200ba",
    ]
    assert evaluate(text.normalize_text, values, "string") == [
        "a b",
        "ölm",
        "a\nb",
        "x",
        "",
        "",
        None,
        "\u200ba",
    ]
    assert evaluate(text.is_nonblank, values, "string") == [
        True,
        True,
        True,
        True,
        False,
        False,
        None,
        True,
    ]


def test_normalize_text_handles_very_long_strings(evaluate):
    inner = "a" + " " * 200_000 + "😀b" * 20_000
    assert evaluate(text.normalize_text, [f" {inner}{' ' * 200_000}"], "string") == [
        inner
    ]


def test_normalize_alphanumeric_removes_special_characters(evaluate):
    values = ["$15,000 - $24,999", "Añasco", "---", " A\tb ", "\N{KELVIN SIGN}", None]
    assert evaluate(text.normalize_alphanumeric, values, "string") == [
        "15000  24999",
        "aasco",
        "",
        "ab",
        "",
        None,
    ]


def test_regex_ignores_case_by_default_and_keywords_are_case_sensitive(spark):
    texts = [("body WEIGHT", None), (None, "high BMI"), ("bmi", "x")]
    df = create_small_df(spark, texts, "topic string, question string")
    assert df.where(text.matches("topic", "Weight|Obesity")).collect() == [
        ("body WEIGHT", None)
    ]
    assert df.where(text.matches("topic", "Weight", ignore_case=False)).collect() == []
    assert df.where(
        text.contains_any(["topic", "question"], ["BMI", "."])
    ).collect() == [(None, "high BMI")]


def test_threshold_and_band_labels_differ_at_boundary(evaluate):
    values = [29.9, 30.0, 35.0, 35.1, nan, None]
    assert evaluate(lambda x: labels.threshold_label(x, 35), values) == [
        0,
        0,
        0,
        1,
        None,
        None,
    ]
    assert evaluate(
        lambda x: labels.threshold_label(x, 30, inclusive=True), values
    ) == [0, 1, 1, 1, None, None]
    assert evaluate(lambda x: labels.band_label(x, [30, 35], "LMH"), values) == [
        "L",
        "M",
        "H",
        "H",
        None,
        None,
    ]


def test_equal_width_bins_include_upper_edge(evaluate):
    values = [0.0, 10.0, 10.0 + 1e-10, 10.01, 20.0, 30.0, None]
    assert evaluate(lambda x: labels.equal_width_label(x, 0.0, 30.0, 3), values) == [
        0,
        0,
        0,
        1,
        1,
        2,
        None,
    ]
    assert evaluate(
        lambda x: labels.equal_width_label(x, 5.0, 5.0, 3), [5.0, None]
    ) == [1, None]


def test_level_rank_follows_the_given_order(evaluate):
    assert evaluate(
        lambda x: labels.level_rank(x, ["z", "a"]), ["a", "z", "b", None], "string"
    ) == [1, 0, None, None]


def test_utc_day_ignores_the_session_time_zone(evaluate):
    timestamps = [
        datetime(2025, 1, 31, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    assert evaluate(utc_day, timestamps, "timestamp") == [
        date(2025, 1, 31),
        date(1969, 12, 31),
    ]


def test_content_hash_distinguishes_null_positions(spark):
    df = create_small_df(
        spark, [("x", None), (None, "x"), ("x", "")], "a string, b string"
    )
    assert df.select(content_hash(["a", "b"])).distinct().count() == 3


def test_csv_parsing_preserves_quoted_commas_and_literal_backslashes(evaluate):
    lines = ['1,NA,"x ""y"", z"', ',"",', "a\\,b ", '"""",","']
    fields = evaluate(
        f"transform({csv_fields.split_fields(NAME)}, x -> {csv_fields.unquote('x')})",
        lines,
        "string",
    )
    assert fields == [["1", "NA", 'x "y", z'], ["", "", ""], ["a\\", "b "], ['"', ","]]


def test_try_parse_double_accepts_only_finite_decimals(evaluate):
    texts = ["31.5", "-.5", "1e2", "31.5%", "28,4", "1f", "inf", "1e999", "0x10"]
    assert (
        evaluate(csv_fields.try_parse_double(NAME), texts, "string")
        == [31.5, -0.5, 100.0] + [None] * 6
    )


def test_type_rank_infers_narrowest_type(evaluate):
    texts = ["-2147483648", "2147483648", "9223372036854775808", "30.0", "FY21", None]
    assert evaluate(csv_fields.type_rank(NAME), texts, "string") == [
        0,
        1,
        2,
        2,
        3,
        None,
    ]


def test_sql_literals_round_trip(spark):
    values = ["it's a \\ 'b'", 0.1 + 0.2, -inf, -(2**63), None]
    literals = [sql_string(values[0]), *map(sql_number, values[1:])]
    assert list(spark.range(1).selectExpr(*literals).first()) == values
