"""Monitor deployed classifiers using their prediction log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.functions.dates import utc_day
from prevalens.streaming.job import StreamJob, create_upsert_job


def track_classifier_accuracy(log: DataFrame, folder: str) -> StreamJob:
    """Track accuracy per run and UTC day, over rows whose actual and predicted classes are both non-null."""
    is_correct = F.col("actual_class") == F.col("predicted_class")
    daily_counts = log.groupBy("run_id", utc_day("scored_at").alias("scored_date")).agg(
        F.count("*").alias("row_count"),
        F.count(is_correct).alias("judged_rows"),
        F.count_if(is_correct).alias("correct_rows"),
    )
    daily_accuracy = daily_counts.withColumn(
        "accuracy", F.try_divide("correct_rows", "judged_rows")
    )
    return create_upsert_job(daily_accuracy, ["run_id", "scored_date"], folder)
