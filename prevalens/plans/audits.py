"""Data cleaning audits: which rows each step drops and why, and how the rules and recipes differ."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import is_true
from prevalens.functions.text import normalize_alphanumeric, normalize_text
from prevalens.operators.cleaning import (
    cumulative_rules,
    deduplicate,
    first_failed_rule,
)
from prevalens.operators.fences import (
    fit_global_fence,
    group_fence_summary,
    with_group_inlier_flag,
)
from prevalens.operators.group_statistics import group_statistics
from prevalens.operators.lookup import join_lookup
from prevalens.operators.profiling import count_rows
from prevalens.operators.reshaping import category_counts, union_with_source
from prevalens.plans.definitions import (
    GROUP_DEFAULTS,
    GROUPS,
    has_keyword,
    has_weight_topic,
    valid_value,
)
from prevalens.plans.recipes import (
    STANDARD_COLUMNS,
    basic_estimates,
    basic_rules,
    clean_basic,
    clean_standard,
    drop_state_outliers,
    standard_candidates,
    standard_rules,
)
from prevalens.session import run_concurrently
from prevalens.sources.scratch import stage_as_parquet
from prevalens.sources.tables import create_small_df

# Maps each standard rule to the rejection reason reported for rows that fail it.
REJECTION_REASONS = {
    "keywords": "off_topic",
    "value_present": "missing_value",
    "state_present": "missing_state",
    "value_range": "value_range",
    "year_range": "year_range",
}


def cleaning_funnel_counts(raw_df: DataFrame) -> DataFrame:
    """Return ``rows_left`` and ``rows_dropped`` for each ``stage`` of the basic and robust recipes."""
    standard_filters = cumulative_rules(standard_rules())
    filters: dict[str, Mapping[str, Column]] = {
        "basic": cumulative_rules(basic_rules()),
        "robust": {
            "keywords": standard_filters["keywords"],
            "present": standard_filters["state_present"],
            "value_range": standard_filters["value_range"],
            "year_range": standard_filters["year_range"],
        },
    }

    def count_basic() -> tuple[int, int]:
        rates_df = stage_as_parquet(
            basic_estimates(raw_df, None).select("obesity_rate")
        )
        return count_rows(
            rates_df, {"fence": fit_global_fence(rates_df, "obesity_rate")}
        ).first()

    def count_robust() -> tuple[int, int]:
        state_summary_df = group_fence_summary(
            clean_standard(raw_df, None), ["state"], "obesity_rate"
        )
        return state_summary_df.selectExpr(
            "coalesce(sum(value_count), 0)", "coalesce(sum(kept_rows), 0)"
        ).first()

    pass_counts, *final_stage_counts = run_concurrently(
        raw_df.sparkSession,
        count_rows(raw_df, filters["basic"] | filters["robust"]).first,
        count_basic,
        count_robust,
    )
    records = []
    for (recipe, conditions), (distinct_count, inlier_count) in zip(
        filters.items(), final_stage_counts
    ):
        filter_counts = {name: pass_counts[name] for name in conditions}
        stage_counts = {
            "input": pass_counts.total_rows,
            **filter_counts,
            "distinct": distinct_count,
            "fence": inlier_count,
        }
        previous_count = pass_counts.total_rows
        for stage_index, (name, remaining_count) in enumerate(stage_counts.items()):
            records.append(
                (
                    recipe,
                    stage_index,
                    name,
                    remaining_count,
                    previous_count - remaining_count,
                )
            )
            previous_count = remaining_count
    schema = "recipe string, stage_no int, stage string, rows_left bigint, rows_dropped bigint"
    return create_small_df(raw_df.sparkSession, records, schema)


def find_rejected_rows(raw_df: DataFrame, key: str = "row_id") -> DataFrame:
    """Return every raw row that the robust recipe drops, with the first applicable rejection ``reason``.

    For duplicates, ``duplicate_of`` is the key of the retained row.
    """
    deduplicated_df = deduplicate(standard_candidates(raw_df, [key]), key, "copies")
    estimates_df = stage_as_parquet(
        deduplicated_df.withColumn("state", normalize_alphanumeric("location_desc"))
    )
    filled_cols = {
        f"_{name}": F.coalesce(name, F.lit(default))
        for name, default in GROUP_DEFAULTS.items()
    }
    join_keys = [
        f"_{name}" if name in GROUP_DEFAULTS else name for name in STANDARD_COLUMNS
    ]
    # Most estimates are unique inliers. Only duplicates and outliers need to be joined back to the raw rows.
    duplicates_or_outliers_df = (
        with_group_inlier_flag(estimates_df, ["state"], "data_value", "inside")
        .where("copies > 1 OR NOT inside")
        .select(*STANDARD_COLUMNS, key, "inside")
        .toDF(*join_keys, "_kept", "_inside")
    )

    rejection_reason = first_failed_rule(
        {REJECTION_REASONS[name]: rule for name, rule in standard_rules().items()}
    )
    with_reason_df = raw_df.withColumn("reason", rejection_reason)
    candidates_df = join_lookup(
        with_reason_df.where("reason IS NULL").withColumns(filled_cols),
        duplicates_or_outliers_df,
        join_keys,
    )
    is_duplicate = F.col(key) != F.col("_kept")
    rejected_candidates_df = candidates_df.where(
        is_duplicate | ~F.col("_inside")
    ).select(
        *raw_df.columns,
        F.when(is_duplicate, "duplicate").otherwise("outlier").alias("reason"),
        F.when(is_duplicate, F.col("_kept")).alias("duplicate_of"),
    )
    return rejected_candidates_df.unionByName(
        with_reason_df.where("reason IS NOT NULL"), allowMissingColumns=True
    )


def count_spelling_variants(raw_df: DataFrame) -> DataFrame:
    """Count each raw spelling in the location and demographic group columns, adding its two normalized forms."""
    counts_df = category_counts(raw_df, ["location_desc", *GROUPS]).withColumnRenamed(
        "category", "raw_value"
    )
    return counts_df.withColumns(
        {
            "stripped_form": normalize_text("raw_value"),
            "alnum_form": normalize_alphanumeric("raw_value"),
        }
    )


def audit_question_selection(raw_df: DataFrame) -> DataFrame:
    """Return the row count, mean valid value and selection rule matches for each (topic, question) pair."""
    question_stats_df = raw_df.groupBy("topic", "question").agg(
        F.count("*").alias("row_count"), F.avg(valid_value()).alias("mean_value")
    )
    return question_stats_df.withColumns(
        {
            "pattern_match": is_true(has_weight_topic()),
            "keyword_match": is_true(has_keyword()),
        }
    )


def compare_fences(standard_df: DataFrame) -> DataFrame:
    """Count each state's cleaned rows that fall outside the global IQR bounds, the per-state bounds, both or neither."""
    rates_df = stage_as_parquet(standard_df.select("state", "obesity_rate"))
    is_global_inlier, flagged_df = run_concurrently(
        rates_df.sparkSession,
        lambda: fit_global_fence(rates_df, "obesity_rate"),
        lambda: with_group_inlier_flag(rates_df, ["state"], "obesity_rate", "in_state"),
    )
    conditions = {
        "row_count": "true",
        "inside_both": "in_table AND in_state",
        "outside_table_only": "NOT in_table AND in_state",
        "outside_state_only": "in_table AND NOT in_state",
        "outside_both": "NOT in_table AND NOT in_state",
    }
    count_exprs = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    return (
        flagged_df.withColumn("in_table", is_global_inlier)
        .groupBy("state")
        .agg(*count_exprs)
    )


def compare_recipes(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned row count, distinct state count, and mean and median rate for each recipe and year."""
    columns = ["year", "state", "obesity_rate"]

    def clean_standard_and_robust() -> dict[str, DataFrame]:
        standard_df = stage_as_parquet(clean_standard(raw_df, None).select(columns))
        return {"standard": standard_df, "robust": drop_state_outliers(standard_df)}

    basic_df, other_recipe_dfs = run_concurrently(
        raw_df.sparkSession,
        lambda: clean_basic(raw_df, None, columns),
        clean_standard_and_robust,
    )
    cleaned_df = union_with_source(
        {"basic": basic_df, **other_recipe_dfs}, "recipe"
    ).where("year IS NOT NULL")
    keys = ["recipe", "year"]
    state_counts_df = cleaned_df.groupBy(keys).agg(
        F.count_distinct("state").alias("state_count")
    )
    return (
        group_statistics(cleaned_df, keys, "obesity_rate")
        .join(state_counts_df, keys)
        .selectExpr(
            *keys,
            "value_count AS row_count",
            "state_count",
            "mean AS mean_rate",
            "median AS median_rate",
        )
    )
