"""Tests for deduplication with bounded partition sizes."""

import pytest
from pyspark.sql import functions as F

from prevalens.limits import COLLAPSE_ROWS
from prevalens.operators.cleaning import deduplicate
from prevalens.queries import cleaning
from prevalens.sources.tables import create_small_df, write_parquet
from tests.comparison import assert_same_rows, run_sql
from tests.plans import get_query_plan


def test_distinct_estimates_have_bounded_partition_sizes(spark, small_dir, set_limit):
    set_limit(COLLAPSE_ROWS, 300)
    estimates = cleaning.distinct_estimates(spark, small_dir)
    assert get_query_plan(estimates).count(") Exchange") == 1
    assert_same_rows(estimates, run_sql(cleaning.DISTINCT_ESTIMATES_SQL, small_dir))
    partition_ids = (
        estimates.select(F.spark_partition_id().alias("task")).toPandas().task
    )
    assert partition_ids.value_counts().max() <= 450


@pytest.mark.parametrize("arguments", [("id", "copies"), ()])
def test_repartitioning_preserves_groups_and_handles_hot_key_separately(
    spark, tmp_path, set_limit, arguments
):
    texts = (None, "", "a", "A", "a ")
    numbers = (None, 0.0, -0.0, float("nan"))
    values = [
        (a, b, number) for a in texts for b in texts for number in numbers
    ] * 2 + [("hot", None, 1.0)] * 200
    df = create_small_df(
        spark,
        [(i, *row) for i, row in enumerate(values)],
        "id int, `a.b` string, c string, x double",
    )
    parquet_df = write_parquet(
        df if arguments else df.drop("id"), str(tmp_path / "100% odd+rows")
    )
    expected = sorted(map(repr, deduplicate(parquet_df, *arguments).collect()))
    set_limit(COLLAPSE_ROWS, 30)
    deduplicated = deduplicate(parquet_df, *arguments)
    assert "Union" in get_query_plan(deduplicated)
    assert sorted(map(repr, deduplicated.collect())) == expected and len(expected) == 76


@pytest.mark.parametrize(("splits", "tasks"), [(2, 200), (256, 250)])
def test_shuffle_buffers_only_input_splits_smaller_than_reduce_task(
    spark, tmp_path, set_limit, splits, tasks
):
    parquet_df = write_parquet(
        spark.range(4_000).selectExpr("id", "string(id % 2000) AS text"),
        str(tmp_path / "rows"),
    )
    set_limit(COLLAPSE_ROWS, 16)
    deduplicated = deduplicate(
        parquet_df.repartitionByRange(splits, "id"), "id", "copies"
    )
    assert sorted(deduplicated.select("id", "copies").collect()) == [
        (first_id, 2) for first_id in range(2_000)
    ]
    assert deduplicated.rdd.getNumPartitions() == tasks


def test_deduplicate_handles_large_file_with_all_rows_filtered_out(
    spark, tmp_path, set_limit
):
    parquet_df = write_parquet(spark.range(1_000), str(tmp_path / "rows"))
    set_limit(COLLAPSE_ROWS, 16)
    assert deduplicate(parquet_df.where("id < 0")).collect() == []
