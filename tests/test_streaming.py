"""Tests that streaming results are unaffected by batch boundaries, arrival order, failures and restarts."""

import os
import time

import pytest

from prevalens.queries import streams
from prevalens.sources.tables import (
    SCORED_CLASSES,
    SURVEY_FEED,
    SURVEY_FILES,
    SURVEY_ROWS,
)
from prevalens.streaming.feed import score_feed
from prevalens.streaming.scores import track_classifier_accuracy
from prevalens.streaming.uploads import read_unusable_uploads
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import make_estimate, make_edge_case_rows, write_table

STREAMS = {
    streams.stream_upload_ingest: (SURVEY_FILES, streams.INGEST_SUMMARY_SQL),
    streams.stream_clean_standard: (SURVEY_FEED, streams.CLEANED_FEED_SQL),
    streams.stream_state_statistics: (SURVEY_FEED, streams.FEED_STATE_STATISTICS_SQL),
    streams.stream_education_trend: (SURVEY_FEED, streams.FEED_EDUCATION_TREND_SQL),
    streams.stream_daily_quality: (SURVEY_FEED, streams.FEED_DAILY_QUALITY_SQL),
    streams.stream_rate_scoring: (SURVEY_FEED, streams.SCORED_FEED_SQL),
    streams.stream_classifier_accuracy: (SCORED_CLASSES, streams.DAILY_ACCURACY_SQL),
}


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that appends a Parquet file to a table and returns the temporary data directory."""

    def append_file(table, rows, days_old: int = 0) -> str:
        table_dir = tmp_path / "data" / f"{table.name}.parquet"
        write_table(
            path := table_dir / f"delivery {len(list(table_dir.glob('*')))}.parquet",
            table,
            rows,
        )
        os.utime(path, (time.time() - days_old * 86_400,) * 2)
        return str(table_dir.parent)

    return append_file


@pytest.mark.parametrize("query", STREAMS)
def test_result_is_correct_after_batch_replay_and_backdated_file(
    spark, deliver, tmp_path, query
):
    table, sql = STREAMS[query]
    rows = make_edge_case_rows()[table.name]
    output_dir = tmp_path / "output"
    deliver(SURVEY_ROWS, make_edge_case_rows()["survey_rows"])

    data_dir = deliver(table, rows[1::2])
    assert_same_rows(query(spark, data_dir, str(output_dir)), run_sql(sql, data_dir))

    # Simulate a crash between the sink write and the checkpoint commit, so the batch is replayed.
    for commit_file in (output_dir / "progress" / "commits").iterdir():
        commit_file.unlink()
    deliver(table, rows[::2], days_old=40)
    assert_same_rows(query(spark, data_dir, str(output_dir)), run_sql(sql, data_dir))


def test_duplicate_upload_is_ingested_and_reported_once(spark, deliver, tmp_path):
    uploads = make_edge_case_rows()["survey_files"]
    output_dir = str(tmp_path / "output")
    first_result = streams.stream_upload_ingest(
        spark, deliver(SURVEY_FILES, uploads), output_dir
    ).toArrow()
    assert_same_rows(
        streams.stream_upload_ingest(spark, deliver(SURVEY_FILES, uploads), output_dir),
        first_result,
    )
    assert sorted(
        row.file_id for row in read_unusable_uploads(spark, output_dir).collect()
    ) == [7, 8, 9]


def test_scoring_reuses_original_model_after_restart(spark, deliver, tmp_path):
    def run_scoring(data_dir):
        feed_df = SURVEY_FEED.stream(spark, data_dir)
        archive_df = SURVEY_ROWS.read(spark, data_dir)
        job = score_feed(feed_df, archive_df, str(tmp_path / "output"))
        return {row.record_id: row.predicted_rate for row in job.catch_up().collect()}

    deliver(SURVEY_ROWS, [make_estimate(row_id=1, data_value=20.0)])
    assert run_scoring(deliver(SURVEY_FEED, [make_estimate(record_id=1)])) == {1: 20.0}
    deliver(SURVEY_ROWS, [make_estimate(row_id=2, data_value=40.0)])
    next_batch = [
        make_estimate(record_id=1),
        make_estimate(record_id=2, data_value=None),
        make_estimate(record_id=3, education="New"),
    ]
    assert run_scoring(deliver(SURVEY_FEED, next_batch)) == {1: 20.0, 2: 20.0, 3: None}


def test_running_job_is_readable_between_batches_and_preserves_session_conf(
    spark, deliver, tmp_path
):
    rows = make_edge_case_rows()["scored_classes"]
    original_conf = spark.conf.getAll
    data_dir = deliver(SCORED_CLASSES, rows[:50])
    job = track_classifier_accuracy(
        SCORED_CLASSES.stream(spark, data_dir), str(tmp_path / "output")
    )
    streaming_query = job.start("100 milliseconds")
    try:
        streaming_query.processAllAvailable()
        assert_same_rows(job.read(), run_sql(streams.DAILY_ACCURACY_SQL, data_dir))
        deliver(SCORED_CLASSES, rows[50:])
        streaming_query.processAllAvailable()
        assert_same_rows(job.read(), run_sql(streams.DAILY_ACCURACY_SQL, data_dir))
        assert any(
            "rocksdb" in metric
            for metric in streaming_query.recentProgress[0]
            .stateOperators[0]
            .customMetrics
        )
    finally:
        streaming_query.stop()
    assert spark.conf.getAll == original_conf
