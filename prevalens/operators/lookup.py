"""Skew-aware lookup joins for attaching per-key results to their source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import quote_identifier
from prevalens.limits import BROADCAST_BYTES, GROUP_ROWS
from prevalens.sources.scratch import Measured, checkpoint_with_metrics

# Expected number of sampled rows for a key at the per-task row limit.
_HOT_KEY_SAMPLE_HITS = 200
# Hot keys are hashed into this many buckets, which caps the hot key table at 16 MiB.
_KEY_BUCKETS = 2**20


def join_lookup(
    df: DataFrame, lookup: DataFrame | Measured, keys: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to ``lookup``, which must have one row per join key.

    The join is null-safe, and unmatched rows get nulls. The lookup's size is measured first.
    A small lookup is broadcast to avoid a shuffle. A large one is joined in a single shuffle, with
    hot keys salted across as many tasks as they need; detecting those keys takes one extra pass
    over the key columns. A lookup without keys must be a single row. Keyless and empty lookups
    use a scalar subquery instead of a join.
    """
    if isinstance(lookup, DataFrame):
        lookup = checkpoint_with_metrics(lookup)
    if not keys or lookup.rows == 0:
        lookup_struct = lookup.table.drop(*keys).select(F.struct("*")).scalar()
        return (
            df.withColumn("_entry", lookup_struct)
            .select("*", "_entry.*")
            .drop("_entry")
        )
    if lookup.bytes <= BROADCAST_BYTES.of(df):
        return _null_safe_left_join(df, lookup.table, keys, "broadcast")
    return _salted_join(df, lookup.table, keys)


def _salted_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join with hot keys salted by input partition ID, replicating their lookup rows once per salt."""
    key_bucket = F.pmod(
        F.xxhash64(
            *(
                F.col(quote_identifier(key)).cast(df.schema[key].dataType)
                for key in keys
            )
        ),
        _KEY_BUCKETS,
    )
    salt_counts = _estimate_salt_counts(
        df.select(key_bucket.alias("_class"), *map(quote_identifier, keys))
    )
    if salt_counts.rows == 0:
        return _null_safe_left_join(df, lookup_df, keys, "merge")

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        return _null_safe_left_join(
            input_df.withColumn("_class", key_bucket),
            salt_counts.table,
            ["_class"],
            "broadcast",
        ).drop("_class")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = (
        with_salt_count(df)
        .withColumn("_salt", F.spark_partition_id() % num_salts)
        .drop("_salts")
    )
    replicated_df = (
        with_salt_count(lookup_df)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop("_salts")
    )
    return _null_safe_left_join(
        salted_df, replicated_df, [*keys, "_salt"], "merge"
    ).drop("_salt")


def _estimate_salt_counts(keys_df: DataFrame) -> Measured:
    """Estimate the salts needed per hot key bucket to keep tasks at half the row limit.

    The estimate affects only partitioning, not the join result.
    """
    max_task_rows = GROUP_ROWS.of(keys_df)
    sample_fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / max_task_rows)
    grouped_sample = keys_df.sample(sample_fraction, seed=0).groupBy(
        *map(quote_identifier, keys_df.columns)
    )
    hot_keys_df = grouped_sample.agg(
        (F.count("*") / (max_task_rows * sample_fraction)).alias("_load")
    ).where("_load > 1")
    return checkpoint_with_metrics(
        hot_keys_df.groupBy("_class").agg(
            F.ceil(2 * F.max("_load")).cast("int").alias("_salts")
        )
    )


def _null_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], join_hint: str
) -> DataFrame:
    aliases = {key: f"_key{i}" for i, key in enumerate(keys)}
    join_condition = F.expr(
        " AND ".join(
            f"{quote_identifier(key)} <=> {alias}" for key, alias in aliases.items()
        )
    )
    return left_df.join(
        right_df.withColumnsRenamed(aliases).hint(join_hint), join_condition, "left"
    ).drop(*aliases.values())
