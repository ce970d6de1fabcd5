"""Tests for quantiles, outlier fences, ranking and profiling, using NumPy and pandas as references."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prevalens import limits
from prevalens.operators import profiling
from prevalens.operators.fences import drop_group_outliers, drop_global_outliers
from prevalens.operators.group_statistics import group_statistics
from prevalens.operators.quantiles import (
    QUARTILE_NAMES,
    QUARTILES,
    approximate_quartiles,
    exact_quantiles,
)
from prevalens.operators.ranking import with_group_position, with_position
from prevalens.queries.profiles import approx_feature_quartiles
from prevalens.sources.tables import create_small_df
from tests.comparison import to_pandas, sql_to_pandas


def make_values_df(spark, values):
    return create_small_df(
        spark, [("g", value) for value in values], "key string, x double"
    )


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small test data stays in multiple partitions after a shuffle."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return continuous values with duplicates, a null key and a hot key holding half the rows."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 41) END AS key"
    return spark.range(6_000).selectExpr(
        "id", key_expr, "IF(id % 5 = 0, double(id % 3), sin(id) * 50) AS x"
    )


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([None, math.nan, math.inf, 1.0]) | st.floats(-1e300, 1e300),
        max_size=40,
    )
)
@example([1e9 + step * 2.0**-23 for step in range(9)])
@example([2.0**-exponent for exponent in range(8, 120, 4)])
def test_exact_quantiles_match_numpy(spark, values):
    actual = exact_quantiles(make_values_df(spark, values), ["x"], [0, *QUARTILES, 1])[
        "x"
    ]
    finite_values = [
        value for value in values if value is not None and math.isfinite(value)
    ]
    assert actual.count == len(finite_values)
    assert actual.at_rank == {
        rank: sorted(finite_values)[rank] for rank in actual.at_rank
    }
    assert actual.quantile(0.25) == (
        pytest.approx(np.quantile(finite_values, 0.25)) if finite_values else None
    )


def test_exact_quantiles_of_many_close_values(spark):
    df = spark.range(300_000).selectExpr("1e6 + sin(id) / 1e3 AS x", "id AS n")
    actual = exact_quantiles(df, ["x", "n"])
    for name, values in to_pandas(df).items():
        quartiles = [actual[name].quantile(p) for p in QUARTILES]
        assert quartiles == pytest.approx(
            values.quantile(QUARTILES).tolist(), rel=1e-15
        )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir", "empty_dir"])
def test_approximate_quartiles_are_input_values_near_exact_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    areas_pdf = sql_to_pandas("SELECT * FROM area_features", data_dir)
    rows = approx_feature_quartiles(spark, data_dir).collect()
    assert len(rows) == 5
    for row in rows:
        values = np.sort(
            areas_pdf[row.column_name][np.isfinite(areas_pdf[row.column_name])]
        )
        assert row.value_count == len(values)
        for name, p in zip(QUARTILE_NAMES, QUARTILES):
            rank = math.ceil(p * len(values))
            assert row[name] in (values[rank - 2 : rank + 1] if len(values) else [None])


def test_approximate_quartiles_stay_within_rank_error_per_group(spark):
    shuffled_rank_expr = "double(id DIV 2 * 7919 % 200000 + 1)"
    df = spark.range(0, 400_000, numPartitions=8).selectExpr(
        "id % 2 AS side", f"{shuffled_rank_expr} AS x"
    )
    rows = approximate_quartiles(df, ["x"], by=["side"]).collect()
    assert len(rows) == 2
    for row in rows:
        assert [row[name] for name in QUARTILE_NAMES] == pytest.approx(
            [50_000, 100_000, 150_000], abs=20
        )


@pytest.mark.parametrize("group_rows", [100, 1_000_000])
def test_group_statistics_are_exact_whether_or_not_groups_are_split(
    skewed, set_limit, many_partitions, group_rows
):
    set_limit(limits.GROUP_ROWS, group_rows)
    actual = {
        row.key or "none": row[1:]
        for row in group_statistics(skewed, ["key"], "x").collect()
    }
    groups = to_pandas(skewed).fillna("none").groupby("key").x
    assert len(actual) == len(groups)
    for key, values in groups:
        q1, q3 = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
        assert actual[key] == pytest.approx(
            (len(values), values.mean(), values.median(), values.mode()[0], q1, q3)
        )


def test_positions_are_consecutive_across_partitions(skewed, many_partitions):
    ranked_pdf = to_pandas(with_position(skewed, [F.desc("x"), "id"])).sort_values(
        ["x", "id"], ascending=[False, True]
    )
    assert ranked_pdf.position.tolist() == list(range(1, 6_001))


def test_group_positions_are_consecutive_when_large_group_is_split(
    skewed, large_data_plans, many_partitions
):
    ranked_pdf = to_pandas(
        with_group_position(skewed, ["key"], ["x", "id"])
    ).sort_values(["x", "id"])
    assert (
        ranked_pdf.position == ranked_pdf.groupby("key", dropna=False).cumcount() + 1
    ).all()


def test_median_centred_group_fence_is_narrower_than_global_fence(spark):
    df = make_values_df(
        spark, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 11.0, 100.0, math.nan, None]
    )
    assert sorted(to_pandas(drop_global_outliers(df, "x")).x) == [1, 2, 3, 4, 5, 6, 11]
    assert sorted(to_pandas(drop_group_outliers(df, ["key"], "x")).x) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_histogram_bins_include_lower_edge(spark):
    assert sorted(
        profiling.histogram(
            make_values_df(spark, [0.0, 10.0, 20.0, 30.0]), "x", 3
        ).collect()
    ) == [
        (0, 0.0, 10.0, 1),
        (1, 10.0, 20.0, 1),
        (2, 20.0, 30.0, 2),
    ]


def test_histogram_of_constant_column_has_unit_range(spark):
    bins_pdf = to_pandas(
        profiling.histogram(make_values_df(spark, [5.0, 5.0]), "x", 4)
    ).sort_values("bin")
    assert bins_pdf.row_count.tolist() == [0, 0, 2, 0]
    assert (bins_pdf.lower_edge.min(), bins_pdf.upper_edge.max()) == (4.5, 5.5)


def test_describe_matches_pandas_with_special_characters_in_column_names(spark):
    pdf = pd.DataFrame(
        {
            "No. of cases": [1, 2, 3, 4],
            "it's `x`": [0.5, math.nan, 2.5, 9.0],
            "Race/Ethnicity": list("abcd"),
        }
    )
    df = create_small_df(
        spark, pdf.itertuples(index=False), "a int, b double, c string"
    ).toDF(*pdf.columns)
    summary_pdf = to_pandas(profiling.describe_numeric(df)).set_index("column_name")
    np.testing.assert_allclose(summary_pdf, pdf.describe().T.loc[summary_pdf.index])
    assert to_pandas(profiling.missing_profile(df)).missing_pct.tolist() == [0, 25, 0]
