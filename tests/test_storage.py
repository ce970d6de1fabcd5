"""Tests for scratch storage, BatchTable and incremental merges into EstimateStore."""

from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prevalens.limits import COLLAPSE_ROWS
from prevalens.plans.estimate_store import EstimateStore
from prevalens.queries.cleaning import (
    INCREMENTAL_CLEAN_MERGE_SQL,
    incremental_clean_merge,
)
from prevalens.sources import batch_table
from prevalens.sources.batch_table import BatchTable
from prevalens.sources.scratch import (
    checkpoint_with_metrics,
    create_session_dir,
    get_scratch_root,
    stage_as_parquet,
)
from prevalens.sources.tables import SURVEY_FEED, SURVEY_ROWS, create_small_df
from tests.comparison import assert_same_rows, run_sql
from tests.plans import get_query_plan

SCHEMA = "key string, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    def make_table(**options):
        return BatchTable(
            spark, str(tmp_path / "table"), StructType.fromDDL(SCHEMA), **options
        )

    return make_table


def test_staged_tables_are_written_under_scratch_root(spark):
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in stage_as_parquet(spark.range(5)).inputFiles()
    )


def test_checkpoint_dir_defaults_to_temporary_session_dir(spark, tmp_path):
    context = Mock(master="local[2]", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": str(tmp_path)}
    session = Mock(
        conf=conf,
        sparkContext=context,
        _jvm=spark._jvm,
        _jsparkSession=spark._jsparkSession,
    )
    session_dir = create_session_dir(session)
    assert session_dir.startswith(f"{tmp_path}/prevalens-")
    context.setCheckpointDir.assert_called_once_with(f"{session_dir}/checkpoints")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)


def test_checkpoint_size_accounts_for_string_length(spark):
    checkpoint = checkpoint_with_metrics(
        spark.range(10).selectExpr("repeat('x', 1000) AS text", "id"),
        highest=F.max("id"),
    )
    assert (
        checkpoint.rows == 10
        and checkpoint.bytes > 10_000
        and checkpoint.metrics == {"highest": 9}
    )


def test_batch_commit_is_idempotent(spark, table):
    assert table().read().collect() == []
    assert table().commit("a", create_small_df(spark, [("x", 1)], SCHEMA))
    assert not table().commit("a", create_small_df(spark, [("y", 2)], SCHEMA))
    assert table().commit("b", create_small_df(spark, [("x", 1)], SCHEMA))
    assert table().read().collect() == [("x", 1), ("x", 1)]


@pytest.mark.parametrize(
    ("is_summed", "expected"),
    [(False, {"0": 6, "1": 5, None: 6}), (True, {"0": 12, "1": 9, None: 21})],
)
def test_upserts_merge_by_key_across_compactions(spark, table, is_summed, expected):
    keyed_table = table(
        keys=["key"],
        merge={"amount": F.sum("amount")} if is_summed else {},
        merge_every=2,
    )
    for batch_id in range(7):
        keyed_table.commit(
            str(batch_id),
            create_small_df(
                spark, [(str(batch_id % 2), batch_id), (None, batch_id)], SCHEMA
            ),
        )
    assert dict(keyed_table.read().collect()) == expected
    assert keyed_table.batch_names() == list("0123456")
    assert (
        len({path.rpartition("/")[0] for path in keyed_table.read().inputFiles()}) <= 3
    )


def test_listed_and_read_path_counts_stay_bounded_over_many_commits(
    spark, table, monkeypatch
):
    listed_paths, original_find = [], batch_table.find
    monkeypatch.setattr(
        batch_table,
        "find",
        lambda *args: listed_paths.extend(paths := original_find(*args)) or paths,
    )
    for batch_id in range(50):
        listed_paths.clear()
        table().commit(str(batch_id), create_small_df(spark, [("x", batch_id)], SCHEMA))
        assert (
            len({path.rpartition("/")[0] for path in table().read().inputFiles()}) <= 12
        )
        assert not listed_paths
    assert (
        not table().commit("3", create_small_df(spark, [("x", -1)], SCHEMA))
        and len(listed_paths) == 1
    )
    assert sorted(row.amount for row in table().read().collect()) == list(range(50))


def test_read_prunes_unrequested_buckets(spark, table):
    bucketed_table = table(keys=["key"], bucket=F.length("key"), merge_every=2)
    for batch_id, keys in enumerate([["a", "bb", "ccc"], [], ["dd"]]):
        bucketed_table.commit(
            str(batch_id),
            create_small_df(spark, [(key, batch_id) for key in keys], SCHEMA),
        )
    pruned_df = bucketed_table.read(buckets=bucketed_table.buckets_of("2"))
    assert dict(pruned_df.collect()) == {"bb": 0, "dd": 2}
    assert all("_bucket=2" in path for path in pruned_df.inputFiles())


def test_uncommitted_batch_is_invisible_and_can_be_retried(spark, table, tmp_path):
    table().commit("a", create_small_df(spark, [("x", 1)], SCHEMA))
    table().commit("b", create_small_df(spark, [("y", 2)], SCHEMA))
    # Simulate a crash after the data files are moved into place but before the manifest is written.
    max(tmp_path.glob("table/manifests/*.json")).unlink()
    assert table().read().collect() == [("x", 1)]
    assert table().commit("b", create_small_df(spark, [("y", 2)], SCHEMA))
    assert sorted(table().read().collect()) == [("x", 1), ("y", 2)]


def test_merge_is_idempotent_and_independent_of_order_and_batching(
    spark, odd_dir, tmp_path
):
    store = EstimateStore(spark, str(tmp_path))
    feed_df = SURVEY_FEED.read(spark, odd_dir)
    store.merge_feed(feed_df.where("received_at >= timestamp '2025-02-01 00:00:00Z'"))
    store.load_archive(SURVEY_ROWS.read(spark, odd_dir))
    store.merge_feed(feed_df.where("record_id < 100"))
    store.compact()
    store.merge_feed(feed_df)
    store.merge_feed(feed_df)
    store.load_archive(SURVEY_ROWS.read(spark, odd_dir))
    assert_same_rows(store.read(), run_sql(INCREMENTAL_CLEAN_MERGE_SQL, odd_dir))
    store.compact()
    assert "Exchange" not in get_query_plan(store.read())
    assert_same_rows(store.read(), run_sql(INCREMENTAL_CLEAN_MERGE_SQL, odd_dir))


def test_failed_merge_leaves_table_readable_and_can_resume(spark, odd_dir, tmp_path):
    store = EstimateStore(spark, str(tmp_path / "stopped"))
    feed_df = SURVEY_FEED.read(spark, odd_dir)
    is_before_cutoff = F.expr("received_at < timestamp '2025-02-01 00:00:00Z'")
    income_or_error = F.when(is_before_cutoff, F.col("income")).otherwise(
        F.raise_error("stopped")
    )
    with pytest.raises(PySparkException, match="stopped"):
        store.merge_feed(feed_df.withColumn("income", income_or_error))
    expected_store = EstimateStore(spark, str(tmp_path / "early"))
    expected_store.merge_feed(feed_df.where(is_before_cutoff))
    assert_same_rows(store.read(), expected_store.read())

    store.load_archive(SURVEY_ROWS.read(spark, odd_dir))
    store.merge_feed(feed_df)
    assert_same_rows(store.read(), run_sql(INCREMENTAL_CLEAN_MERGE_SQL, odd_dir))


def test_estimate_writes_and_merges_use_bounded_partition_sizes(
    spark, small_dir, tmp_path, set_limit
):
    set_limit(COLLAPSE_ROWS, 300)
    merged_df = incremental_clean_merge(spark, small_dir, str(tmp_path))
    assert_same_rows(merged_df, run_sql(INCREMENTAL_CLEAN_MERGE_SQL, small_dir))
    for subdir in ("batches/archive", "merged"):
        row_counts = [
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob(f"estimates/{subdir}/*/*.parquet")
        ]
        assert max(row_counts) <= 450 < sum(row_counts) / 3
