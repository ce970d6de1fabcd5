"""Queries that clean the survey data and audit the cleaning steps."""

from pyspark.sql import DataFrame, SparkSession

from prevalens.functions.numbers import nan_to_null
from prevalens.operators.cleaning import deduplicate
from prevalens.plans import audits, recipes
from prevalens.plans.estimate_store import EstimateStore
from prevalens.sources.scratch import resolve_output_dir
from prevalens.sources.tables import SURVEY_FEED, SURVEY_ROWS, write_parquet

WEIGHT_TOPIC_SQL = "regexp_matches(topic, 'weight|obesity', 'i')"
KEYWORD_SQL = "regexp_matches(concat(topic, '|', question), 'Obesity|Overweight|BMI|Weight Status')"


def stripped_sql(text: str) -> str:
    return (
        rf"lower(regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))"
    )


def alnum_sql(text: str) -> str:
    return f"trim(lower(regexp_replace({text}, '[^a-zA-Z0-9 ]', '', 'g')))"


def candidates_sql(source: str, ids: str) -> str:
    """Build SQL that filters ``source`` by the standard rules and fills null demographic columns."""
    return f"""
    SELECT {ids}, year_start, location_desc, topic, question, data_value,
           coalesce(education, 'Not Reported') AS education, coalesce(income, 'Unknown') AS income,
           coalesce(race_ethnicity, 'Not Specified') AS race_ethnicity
    FROM {source}
    WHERE {KEYWORD_SQL} AND location_desc IS NOT NULL
      AND isfinite(data_value) AND data_value BETWEEN 0 AND 100 AND year_start BETWEEN 2010 AND 2023"""


STANDARD_COLUMNS_SQL = f"""year_start AS year, {alnum_sql("location_desc")} AS state, topic, question,
    data_value AS obesity_rate, {alnum_sql("education")} AS education, {alnum_sql("income")} AS income,
    {alnum_sql("race_ethnicity")} AS race_ethnicity"""


def basic_estimates_sql(source: str, key: str) -> str:
    return f"""
    SELECT min({key}) AS row_id, year_end AS year, {stripped_sql("location_desc")} AS state,
           data_value AS obesity_rate, {stripped_sql("education")} AS education_level
    FROM {source}
    WHERE {WEIGHT_TOPIC_SQL} AND {stripped_sql("education")} <> '' AND isfinite(data_value)
    GROUP BY year_end, location_desc, data_value, education"""


def global_fence_sql(rows: str) -> str:
    """Build SQL that adds an ``in_table`` flag to ``rows``, true for rates within the global IQR bounds."""
    return f"""
    SELECT * EXCLUDE (q1, q3),
           obesity_rate BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS in_table
    FROM (SELECT *, quantile_cont(obesity_rate, 0.25) OVER () AS q1, quantile_cont(obesity_rate, 0.75) OVER () AS q3
          FROM ({rows}))"""


def standard_sql(source: str, key: str) -> str:
    return f"""
    SELECT row_id, {STANDARD_COLUMNS_SQL}
    FROM (SELECT min(id) AS row_id, * EXCLUDE (id) FROM ({candidates_sql(source, f"{key} AS id")}) GROUP BY ALL)"""


def state_fence_sql(rows: str) -> str:
    """Build SQL that adds an ``in_state`` flag to ``rows``, true for rates within 1.5 IQR of the state median."""
    return f"""
    SELECT *, abs(obesity_rate - median(obesity_rate) OVER own) <= 1e-9 + 1.5 * (
                  quantile_disc(obesity_rate, 0.75) OVER own - quantile_disc(obesity_rate, 0.25) OVER own) AS in_state
    FROM ({rows}) WINDOW own AS (PARTITION BY state)"""


def clean_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weight-topic rates by year, state and education, with global outliers removed."""
    return recipes.clean_basic(SURVEY_ROWS.read(spark, data_dir))


_BASIC_FLAGGED_SQL = global_fence_sql(basic_estimates_sql("survey_rows", "row_id"))
CLEAN_BASIC_SQL = (
    f"SELECT * EXCLUDE (in_table) FROM ({_BASIC_FLAGGED_SQL}) WHERE in_table"
)


def clean_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the survey for modelling: filter, validate, fill nulls, deduplicate and normalise."""
    return recipes.clean_standard(SURVEY_ROWS.read(spark, data_dir))


CLEAN_STANDARD_SQL = standard_sql("survey_rows", "row_id")


def clean_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard cleaning, then drop rates that are outliers relative to their state's median."""
    return recipes.clean_robust(SURVEY_ROWS.read(spark, data_dir))


CLEAN_ROBUST_SQL = f"SELECT * EXCLUDE (in_state) FROM ({state_fence_sql(CLEAN_STANDARD_SQL)}) WHERE in_state"


def distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum row id and occurrence count of each distinct raw estimate."""
    survey_df = SURVEY_ROWS.read(spark, data_dir).withColumn(
        "data_value", nan_to_null("data_value")
    )
    return deduplicate(survey_df, "row_id", "copies").select("row_id", "copies")


DISTINCT_ESTIMATES_SQL = """
SELECT row_id, copies FROM (
    SELECT min(row_id) AS row_id, count(*) AS copies,
           if(isnan(data_value), NULL, data_value), * EXCLUDE (row_id, data_value)
    FROM survey_rows GROUP BY ALL)"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept and dropped at each step of the basic and robust recipes."""
    return audits.cleaning_funnel_counts(SURVEY_ROWS.read(spark, data_dir))


CLEANING_FUNNEL_SQL = f"""
WITH tested AS (
    SELECT {WEIGHT_TOPIC_SQL} AS b1, b1 AND {stripped_sql("education")} <> '' AS b2, b2 AND isfinite(data_value) AS b3,
           {KEYWORD_SQL} AS r1, r1 AND location_desc IS NOT NULL AND NOT isnan(data_value) AS r2,
           r2 AND data_value BETWEEN 0 AND 100 AS r3, r3 AND year_start BETWEEN 2010 AND 2023 AS r4
    FROM survey_rows
), stages(recipe, stage_no, stage, rows_left) AS (VALUES
    ('basic', 0, 'input', (SELECT count(*) FROM tested)),
    ('basic', 1, 'topic', (SELECT count(*) FROM tested WHERE b1)),
    ('basic', 2, 'education', (SELECT count(*) FROM tested WHERE b2)),
    ('basic', 3, 'value', (SELECT count(*) FROM tested WHERE b3)),
    ('basic', 4, 'distinct', (SELECT count(*) FROM ({_BASIC_FLAGGED_SQL}))),
    ('basic', 5, 'fence', (SELECT count(*) FROM ({CLEAN_BASIC_SQL}))),
    ('robust', 0, 'input', (SELECT count(*) FROM tested)),
    ('robust', 1, 'keywords', (SELECT count(*) FROM tested WHERE r1)),
    ('robust', 2, 'present', (SELECT count(*) FROM tested WHERE r2)),
    ('robust', 3, 'value_range', (SELECT count(*) FROM tested WHERE r3)),
    ('robust', 4, 'year_range', (SELECT count(*) FROM tested WHERE r4)),
    ('robust', 5, 'distinct', (SELECT count(*) FROM ({CLEAN_STANDARD_SQL}))),
    ('robust', 6, 'fence', (SELECT count(*) FROM ({CLEAN_ROBUST_SQL}))))
SELECT *, coalesce(lag(rows_left) OVER (PARTITION BY recipe ORDER BY stage_no) - rows_left, 0) AS rows_dropped
FROM stages"""


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the rejection reason for each row dropped by the robust recipe.

    The raw rows are written to ``quarantine``, partitioned by reason.
    """
    rejected_df = audits.find_rejected_rows(SURVEY_ROWS.read(spark, data_dir))
    quarantine_df = write_parquet(
        rejected_df,
        f"{resolve_output_dir(spark, output_dir)}/quarantine",
        partition_by=["reason"],
    )
    return quarantine_df.select("row_id", "reason", "duplicate_of")


REJECTED_ROWS_SQL = f"""
WITH kept AS (
    SELECT row_id, min(row_id) OVER (PARTITION BY year_start, location_desc, topic, question, data_value,
                                                  education, income, race_ethnicity) AS kept_id
    FROM ({candidates_sql("survey_rows", "row_id")}))
SELECT row_id,
       CASE WHEN NOT {KEYWORD_SQL} THEN 'off_topic'
            WHEN data_value IS NULL OR isnan(data_value) THEN 'missing_value'
            WHEN location_desc IS NULL THEN 'missing_state'
            WHEN data_value NOT BETWEEN 0 AND 100 THEN 'value_range'
            WHEN year_start IS NULL OR year_start NOT BETWEEN 2010 AND 2023 THEN 'year_range'
            WHEN kept_id < row_id THEN 'duplicate'
            ELSE 'outlier' END AS reason,
       nullif(kept_id, row_id) AS duplicate_of
FROM survey_rows LEFT JOIN kept USING (row_id)
WHERE row_id NOT IN (SELECT row_id FROM ({CLEAN_ROBUST_SQL}))"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw location and demographic value with its row count and both normalised forms."""
    return audits.count_spelling_variants(SURVEY_ROWS.read(spark, data_dir))


SPELLING_VARIANTS_SQL = f"""
SELECT column_name, raw_value, count(*) AS row_count,
       {stripped_sql("raw_value")} AS stripped_form, {alnum_sql("raw_value")} AS alnum_form
FROM (UNPIVOT survey_rows ON location_desc, education, income, race_ethnicity INTO NAME column_name VALUE raw_value)
GROUP BY column_name, raw_value"""


def question_selection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which topics and questions each selection rule includes in the combined obesity rate."""
    return audits.audit_question_selection(SURVEY_ROWS.read(spark, data_dir))


QUESTION_SELECTION_AUDIT_SQL = f"""
SELECT topic, question, count(*) AS row_count, avg(data_value) FILTER (data_value BETWEEN 0 AND 100) AS mean_value,
       coalesce({WEIGHT_TOPIC_SQL}, false) AS pattern_match, {KEYWORD_SQL} AS keyword_match
FROM survey_rows GROUP BY topic, question"""


def outlier_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, by state, the rows that the global and per-state outlier rules would each remove."""
    return audits.compare_fences(clean_standard(spark, data_dir))


OUTLIER_RULE_COMPARISON_SQL = f"""
SELECT state, count(*) AS row_count,
       count(*) FILTER (in_table AND in_state) AS inside_both,
       count(*) FILTER (NOT in_table AND in_state) AS outside_table_only,
       count(*) FILTER (in_table AND NOT in_state) AS outside_state_only,
       count(*) FILTER (NOT in_table AND NOT in_state) AS outside_both
FROM ({global_fence_sql(state_fence_sql(CLEAN_STANDARD_SQL))}) GROUP BY state"""


def recipe_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly rate statistics across the cleaning recipes."""
    return audits.compare_recipes(SURVEY_ROWS.read(spark, data_dir))


RECIPE_COMPARISON_SQL = f"""
SELECT recipe, year, count(*) AS row_count, count(DISTINCT state) AS state_count,
       avg(obesity_rate) AS mean_rate, median(obesity_rate) AS median_rate
FROM (SELECT 'basic' AS recipe, year, state, obesity_rate FROM ({CLEAN_BASIC_SQL})
      UNION ALL SELECT 'standard', year, state, obesity_rate FROM ({CLEAN_STANDARD_SQL})
      UNION ALL SELECT 'robust', year, state, obesity_rate FROM ({CLEAN_ROBUST_SQL}))
WHERE year IS NOT NULL GROUP BY recipe, year"""


def incremental_clean_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the archive in monthly batches and return the stored table of cleaned estimates.

    Rerunning with the same ``output_dir`` skips work that has already completed.
    """
    store = EstimateStore(spark, f"{resolve_output_dir(spark, output_dir)}/estimates")
    store.load_archive(SURVEY_ROWS.read(spark, data_dir))
    store.merge_feed(SURVEY_FEED.read(spark, data_dir))
    store.compact()
    return store.read()


INCREMENTAL_CLEAN_MERGE_SQL = f"""
SELECT first.origin, first.id AS source_id, copies, {STANDARD_COLUMNS_SQL}
FROM (SELECT min(struct_pack(origin, id)) AS first, count(*) AS copies, * EXCLUDE (origin, id)
      FROM ({candidates_sql("survey_rows", "'archive' AS origin, row_id AS id")}
            UNION {candidates_sql("survey_feed", "'feed', record_id")})
      GROUP BY ALL)"""
