"""Helpers for measuring the checkpoint size, bytes read and task count of Spark operations."""

import uuid
from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from prevalens.sources.scratch import create_session_dir


def measure_checkpoint_bytes[T](
    spark: SparkSession, func: Callable[[], T]
) -> tuple[T, int]:
    """Call ``func`` and return its result and the size in bytes of the checkpoints it wrote."""
    create_session_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_files = set(checkpoint_dir.glob("*/part-*"))
    result = func()
    total_bytes = 0
    for path in set(checkpoint_dir.glob("*/part-*")) - existing_files:
        try:
            total_bytes += path.stat().st_size
        except FileNotFoundError:
            # Spark cleans up a checkpoint as soon as it is no longer referenced.
            continue
    return result, total_bytes


def measure_bytes_read[T](spark: SparkSession, func: Callable[[], T]) -> tuple[T, int]:
    """Call ``func`` and return its result and the number of bytes read from files. Requires local mode."""
    get_fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics
    bytes_before = sum(stats.getBytesRead() for stats in get_fs_stats())
    result = func()
    return result, sum(stats.getBytesRead() for stats in get_fs_stats()) - bytes_before


def measure_max_stage_tasks[T](
    spark: SparkSession, func: Callable[[], T]
) -> tuple[T, int]:
    """Call ``func`` and return its result and the maximum number of completed tasks in any of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return result, max(
        info.numCompletedTasks for info in map(tracker.getStageInfo, stage_ids) if info
    )
