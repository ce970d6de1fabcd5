"""Streaming jobs for the estimates feed, where replayed records are exact duplicates with the same ``record_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prevalens.functions.columns import is_true
from prevalens.functions.dates import hours_between, utc_day
from prevalens.functions.numbers import is_missing
from prevalens.functions.text import normalize_alphanumeric, normalize_text
from prevalens.models.linear import LevelMeans
from prevalens.operators.group_statistics import value_counts
from prevalens.operators.lookup import join_lookup
from prevalens.plans.definitions import (
    EDUCATION_LEVELS,
    GROUP_DEFAULTS,
    has_keyword,
    has_valid_value,
    has_valid_year,
    has_weight_topic,
    valid_value,
)
from prevalens.plans.recipes import (
    clean_standard,
    normalise_standard_estimates,
    standard_candidates,
)
from prevalens.plans.summaries import rate_statistics_from_counts
from prevalens.sources.batch_table import BatchTable
from prevalens.sources.scratch import checkpoint
from prevalens.streaming.job import StreamJob, commit_batch, create_upsert_job

LATE_AFTER_HOURS = 24

_STATE_BUCKETS = 32
_STATISTICS_SCHEMA = "state string, row_count bigint, mean_rate double, median_rate double, mode_rate double"
_MODEL_SCHEMA = "education string, row_count bigint, mean double"
_SCORED_SCHEMA = (
    "record_id bigint, education string, actual_rate double, predicted_rate double"
)


def _deduplicate_records(records: DataFrame) -> DataFrame:
    return records.dropDuplicates(["record_id"])


def clean_feed(feed: DataFrame, folder: str) -> StreamJob:
    """Append deduplicated estimates, cleaned with the standard recipe, to the Parquet table ``<folder>/table``."""
    spark = feed.sparkSession
    # Adding zero normalises -0.0 to 0.0; the two compare equal but hash differently.
    candidates = standard_candidates(feed).withColumn(
        "data_value", F.col("data_value") + 0.0
    )
    # Deduplicate on a SHA-256 digest, so the state store holds a 32-byte key instead of the question text.
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    cleaned_df = normalise_standard_estimates(
        candidates.withColumn("digest", digest)
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    path = f"{folder}/table"
    writer = cleaned_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark,
        folder,
        writer,
        lambda: spark.read.schema(cleaned_df.schema).parquet(path),
    )


def track_state_statistics(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain each state's mean, exact median and mode in ``<folder>/table``.

    The stream aggregates counts by state and rate, which avoids skew from large states.
    The stored counts are bucketed by a hash of the state. Each micro-batch reads only the affected
    buckets and recomputes statistics only for the states that changed.
    """
    spark = feed.sparkSession
    records = feed.where(
        has_weight_topic() & F.isnotnull("location_desc") & has_valid_value()
    ).select("record_id", normalize_text("location_desc").alias("state"), "data_value")
    updates = value_counts(_deduplicate_records(records), ["state"], "data_value")
    bucket = F.pmod(F.xxhash64("state"), F.lit(_STATE_BUCKETS))
    counts_table = BatchTable(
        spark,
        f"{folder}/rate_counts",
        updates.schema,
        ["state", "value"],
        bucket=bucket,
    )
    stats_table = BatchTable(
        spark, f"{folder}/table", StructType.fromDDL(_STATISTICS_SCHEMA), ["state"]
    )

    def upsert_statistics(changed_counts: DataFrame, batch_id: int) -> None:
        commit_batch(counts_table, changed_counts, batch_id)
        changed_states = (
            counts_table.read_batches([str(batch_id)])
            .selectExpr("state", "true AS changed")
            .distinct()
        )
        changed_buckets = counts_table.buckets_of(str(batch_id))
        counts = counts_table.read(
            lambda df: join_lookup(df, changed_states, ["state"]).where("changed"),
            changed_buckets,
        )
        stats_table.commit(
            str(batch_id), rate_statistics_from_counts(counts, ["state"])
        )

    return StreamJob(
        spark,
        folder,
        updates.writeStream.outputMode("update").foreachBatch(upsert_statistics),
        stats_table.read,
    )


def track_education_trend(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain the row count and mean rate per survey year and education level."""
    records = feed.where(
        has_weight_topic() & F.isnotnull("year_end") & has_valid_value()
    ).select(
        "record_id",
        F.col("year_end").alias("year"),
        normalize_text("education").alias("education_level"),
        "data_value",
    )
    keys = ["year", "education_level"]
    grouped = _deduplicate_records(
        records.where(F.col("education_level").isin(*EDUCATION_LEVELS))
    ).groupBy(keys)
    return create_upsert_job(
        grouped.agg(
            F.count("*").alias("row_count"), F.avg("data_value").alias("mean_rate")
        ),
        keys,
        folder,
    )


def track_daily_quality(feed: DataFrame, folder: str) -> StreamJob:
    """Count deliveries, distinct records and records failing each data quality check, per UTC publication date."""
    quality_flags = {
        "late_records": hours_between("published_at", "received_at") > LATE_AFTER_HOURS,
        "missing_state": F.isnull("location_desc"),
        "missing_value": is_missing("data_value"),
        "bad_value": ~is_missing("data_value") & ~has_valid_value(),
        "bad_year": ~is_true(has_valid_year()),
    }
    deliveries = feed.withColumns(
        {"published_date": utc_day("published_at"), **quality_flags}
    )
    records = _deduplicate_records(
        deliveries.select("published_date", "record_id", *quality_flags)
    )
    combined_df = records.unionByName(
        deliveries.select("published_date"), allowMissingColumns=True
    )
    totals = combined_df.groupBy("published_date").agg(
        F.count_if(F.isnull("record_id")).alias("deliveries"),
        F.count("record_id").alias("records"),
        *(F.count_if(name).alias(name) for name in quality_flags),
    )
    return create_upsert_job(totals, ["published_date"], folder)


def score_feed(feed: DataFrame, archive: DataFrame, folder: str) -> StreamJob:
    """Append each weight-related record, scored with its education level's mean rate, even if its value is missing.

    The model is fitted on the raw ``archive`` rows before the first run and saved to
    ``<folder>/model``. A restarted job reuses the saved model, even if the archive has changed.
    """
    spark = feed.sparkSession
    model_table = BatchTable(
        spark, f"{folder}/model", StructType.fromDDL(_MODEL_SCHEMA)
    )
    if not model_table.batch_names():
        fitted_model = LevelMeans.fit(
            clean_standard(archive, key=None), "education", "obesity_rate"
        )
        model_table.commit("fit", fitted_model.levels.table)
    model = LevelMeans.from_table(model_table.read(), "education")
    scored_table = BatchTable(
        spark, f"{folder}/table", StructType.fromDDL(_SCORED_SCHEMA)
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The lookup may read the batch twice, so checkpoint it to avoid re-executing the stateful operator.
        scored_table.commit(
            str(batch_id),
            model.predict(checkpoint(batch_df), "predicted_rate", unseen_is_null=True),
        )

    filtered_df = feed.where(has_keyword()).fillna(GROUP_DEFAULTS)
    records = filtered_df.select(
        "record_id",
        normalize_alphanumeric("education").alias("education"),
        valid_value().alias("actual_rate"),
    )
    return StreamJob(
        spark,
        folder,
        _deduplicate_records(records).writeStream.foreachBatch(score_batch),
        scored_table.read,
    )
