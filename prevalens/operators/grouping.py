"""Aggregation by high-cardinality keys, where most rows have a distinct key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import quote_identifier
from prevalens.limits import COLLAPSE_ROWS, Limit
from prevalens.sources.filesystem import input_size_exceeds

# Skip repartitioning when the input size is at most this many bytes times the per-task row limit.
_FILE_BYTES_PER_ROW = 32
# Expected number of sampled rows for a key at the per-task row limit.
_HOT_KEY_SAMPLE_HITS = 200
# Rows are hashed into buckets, roughly this many per task, to balance the load.
_BUCKETS_PER_TASK = 256
# Up to this many partitions, shuffle writes are streamed. Above it, each map task buffers all its rows first.
_BYPASS_MERGE_THRESHOLD = Limit("spark.shuffle.sort.bypassMergeThreshold", 200)


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per distinct combination of ``keys``, with its ``aggregates``. Nulls compare as equal.

    A plain ``groupBy`` holds all keys of a file split in one hash table, where strings take dozens of times
    their size on disk. Large inputs are therefore repartitioned by key first, with the partition count based
    on the row count. Hot keys, which exceed the per-task row limit, use map-side aggregation instead and
    are shuffled only once per task.

    A shuffle with very many partitions would also buffer a whole split in memory, on the map side. When that
    is the larger load, fewer, larger partitions are used. Estimating these sizes takes one extra pass; the
    estimate affects only partitioning, not the result.
    """
    key_cols = [F.col(quote_identifier(name)) for name in keys]

    def aggregate(input_df: DataFrame, *extra_keys: str) -> DataFrame:
        if aggregates:
            return input_df.groupBy(*extra_keys, *key_cols).agg(*aggregates)
        return input_df.select(*extra_keys, *key_cols).distinct()

    max_task_rows = COLLAPSE_ROWS.of(df)
    if df.isStreaming or not input_size_exceeds(
        df, max_task_rows * _FILE_BYTES_PER_ROW
    ):
        return aggregate(df)

    key_hash = F.xxhash64(*key_cols)
    num_tasks, hot_hashes = _estimate_tasks_and_hot_keys(df, key_hash, max_task_rows)
    non_hot_df = df.where(~key_hash.isin(hot_hashes)) if hot_hashes else df
    repartitioned_df = non_hot_df.withColumn(
        "_lot", F.pmod(key_hash, F.lit(num_tasks * _BUCKETS_PER_TASK))
    ).repartition(num_tasks, "_lot")
    aggregated_df = aggregate(repartitioned_df, "_lot").drop("_lot")
    return (
        aggregated_df.union(aggregate(df.where(key_hash.isin(hot_hashes))))
        if hot_hashes
        else aggregated_df
    )


def _estimate_tasks_and_hot_keys(
    df: DataFrame, key_hash: Column, max_task_rows: int
) -> tuple[int, list[int]]:
    """Estimate the number of shuffle tasks and find the hashes of keys with more than ``max_task_rows`` rows."""
    sample_fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / max_task_rows)
    sample_df = df.sample(sample_fraction, seed=0).select(
        key_hash.alias("digest"), F.spark_partition_id().alias("split")
    )
    by_key_and_by_split = sample_df.groupingSets(
        [["digest"], ["split"]], "digest", "split"
    )
    loads_df = by_key_and_by_split.agg(
        (F.count("*") / (max_task_rows * sample_fraction)).alias("load")
    )
    required_tasks, max_split_load, hot_hashes = loads_df.selectExpr(
        "coalesce(ceil(sum(load) FILTER (WHERE split IS NOT NULL)), 0)",
        "coalesce(max(load) FILTER (WHERE split IS NOT NULL), 0)",
        "collect_list(IF(load > 1, digest, NULL))",
    ).first()
    num_tasks = max(required_tasks, df.sparkSession.sparkContext.defaultParallelism)
    bypass_threshold = _BYPASS_MERGE_THRESHOLD.of(df)
    if required_tasks < max_split_load * bypass_threshold:
        num_tasks = min(num_tasks, bypass_threshold)
    return num_tasks, hot_hashes
