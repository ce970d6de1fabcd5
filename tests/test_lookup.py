"""Tests for joining per-key lookup tables back to input rows."""

import pytest
from pyspark.sql import functions as F

from prevalens import limits
from prevalens.operators.lookup import join_lookup
from tests.comparison import assert_same_rows
from tests.plans import get_query_plan


@pytest.fixture
def rows(spark):
    return spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(5_000).selectExpr(
        "nullif(id, 0) AS key", "concat('entry ', id) AS entry"
    )


def reference_join(rows, lookup):
    return rows.join(
        lookup.withColumnRenamed("key", "other"), F.expr("key <=> other"), "left"
    ).drop("other")


def test_small_lookup_is_broadcast_without_shuffle(rows, lookup):
    joined = join_lookup(rows, lookup, ["key"])
    assert "hashpartitioning" not in get_query_plan(joined)
    assert_same_rows(joined, reference_join(rows, lookup))


def test_single_row_or_empty_lookup_skips_join(rows, lookup):
    single_row_result = join_lookup(rows, lookup.where("key = 3").drop("key"), [])
    empty_lookup_result = join_lookup(rows, lookup.limit(0), ["key"])
    assert "Join" not in get_query_plan(single_row_result) + get_query_plan(
        empty_lookup_result
    )
    assert_same_rows(single_row_result, rows.withColumn("entry", F.lit("entry 3")))
    assert_same_rows(empty_lookup_result, reference_join(rows, lookup.limit(0)))


def test_large_lookup_is_not_broadcast(rows, lookup, set_limit):
    set_limit(limits.BROADCAST_BYTES, 10_000)
    joined = join_lookup(rows, lookup, ["key"])
    assert "Broadcast" not in get_query_plan(joined)
    assert_same_rows(joined, reference_join(rows, lookup))


def test_large_lookup_avoids_partition_skew_on_hot_keys(
    spark, rows, lookup, set_limit, many_tasks
):
    set_limit(limits.BROADCAST_BYTES, 10_000)
    set_limit(limits.GROUP_ROWS, 1_000)
    joined = join_lookup(rows.repartition(6, "id"), lookup, ["key"])
    assert get_query_plan(joined).count("Range (0, 9000") == 1
    assert_same_rows(joined, reference_join(rows, lookup))
    key_counts_per_partition = joined.groupBy("key", F.spark_partition_id()).count()
    assert key_counts_per_partition.agg(F.max("count")).first()[0] < 1_000
