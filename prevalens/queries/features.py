"""Queries that prepare model inputs: train/test splits, labels, categorical encodings and scaled features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prevalens.functions.numbers import is_finite
from prevalens.functions.text import normalize_text
from prevalens.operators import sampling
from prevalens.operators.encoding import Codebook, fit_class_weights
from prevalens.operators.features import FeatureEncoder
from prevalens.operators.lookup import join_lookup
from prevalens.operators.scaling import apply_scales, fit_min_max, fit_standard
from prevalens.plans.definitions import BANDS, GROUPS, SEED, TEST_SHARE, band_name
from prevalens.plans.high_rate_classifier import PREDICTORS
from prevalens.plans.place_models import AREA_MEASURES
from prevalens.plans.recipes import clean_standard
from prevalens.plans.summaries import with_risk_labels
from prevalens.queries.cleaning import CLEAN_STANDARD_SQL, standard_sql, stripped_sql
from prevalens.sources.scratch import checkpoint, stage_as_parquet
from prevalens.sources.tables import AREA_FEATURES, SURVEY_FEED, SURVEY_ROWS


def band_sql(rate: str) -> str:
    return f"CASE WHEN {rate} < 30 THEN 'low' WHEN {rate} < 35 THEN 'medium' WHEN {rate} >= 35 THEN 'high' END"


def _scaled_areas_sql(formula: str) -> str:
    finite_exprs = ", ".join(
        f"if(isfinite({name}), {name}, NULL) AS {name}" for name in AREA_MEASURES
    )
    scaled_exprs = ", ".join(
        f"if({name} IS NULL, NULL, {formula.format(x=name)}) AS {name}"
        for name in AREA_MEASURES
    )
    return f"SELECT area_id, {scaled_exprs} FROM (SELECT area_id, {finite_exprs} FROM area_features)"


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw rows roughly 80/20 into train and test sets. Assignments are stable as the table grows."""
    return sampling.random_split(
        SURVEY_ROWS.read(spark, data_dir).select("row_id"), "row_id", TEST_SHARE, SEED
    )


def exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw rows into train and test sets, holding out exactly 20%, rounded up."""
    return sampling.exact_split(
        SURVEY_ROWS.read(spark, data_dir).select("row_id"), "row_id", TEST_SHARE, SEED
    )


def risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five training labels per raw row: two thresholds, band, median split and one of three equal-width bins."""
    return with_risk_labels(
        SURVEY_ROWS.read(spark, data_dir).select("row_id", "data_value")
    ).drop("data_value")


RISK_LABELS_SQL = f"""
SELECT row_id, (v > 35)::int AS above_35, (v >= 30)::int AS at_least_30, {band_sql("v")} AS band,
       (v > middle)::int AS above_median,
       CASE WHEN v = low AND low = high THEN 1
            ELSE (v > low + (high - low) / 3 + 1e-9)::int + (v > low + (high - low) * 2 / 3 + 1e-9)::int END AS third
FROM (SELECT *, min(v) OVER () AS low, median(v) OVER () AS middle, max(v) OVER () AS high
      FROM (SELECT row_id, if(data_value BETWEEN 0 AND 100, data_value, NULL) AS v FROM survey_rows))"""


def alphabetical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode each raw row's location in alphabetical order, with no limit on cardinality."""
    survey_df = SURVEY_ROWS.read(spark, data_dir)
    # Normalise and encode each distinct location value once instead of once per row.
    locations_df = checkpoint(
        survey_df.select("location_desc")
        .distinct()
        .withColumn("state", normalize_text("location_desc"))
    )
    codes_df = Codebook.alphabetical(locations_df, ["state"]).encode(
        locations_df, {"state": "state_code"}, unknown="null"
    )
    return join_lookup(survey_df, codes_df, ["location_desc"]).select(
        "row_id", "state", "state_code"
    )


ALPHABETICAL_CODES_SQL = f"""
SELECT *, if(state IS NULL, NULL, dense_rank() OVER (ORDER BY state NULLS LAST) - 1)::int AS state_code
FROM (SELECT row_id, {stripped_sql("location_desc")} AS state FROM survey_rows)"""


def frequency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codebooks for the four categorical features, with codes assigned by descending frequency."""
    return Codebook.by_frequency(
        clean_standard(SURVEY_ROWS.read(spark, data_dir)), PREDICTORS
    ).entries.table


FREQUENCY_CODES_SQL = f"""
SELECT column_name, category, count(*) AS row_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, category) - 1)::int AS code
FROM (UNPIVOT ({CLEAN_STANDARD_SQL}) ON education, state, income, race_ethnicity INTO NAME column_name VALUE category)
GROUP BY column_name, category"""


def _levels_sql(name: str) -> str:
    return f"(SELECT list(category ORDER BY code) FROM codes WHERE column_name = '{name}') AS {name}_levels"


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode education, income and race/ethnicity into a single feature vector per cleaned row."""
    cleaned_df = stage_as_parquet(
        clean_standard(SURVEY_ROWS.read(spark, data_dir)).select("row_id", *GROUPS)
    )
    return (
        Codebook.by_frequency(cleaned_df, GROUPS)
        .one_hot(cleaned_df, GROUPS, "features")
        .select("row_id", "features")
    )


_INDICATORS_SQL = "[(level = {0})::double FOR level IN array_pop_back({0}_levels)]"
ONE_HOT_FEATURES_SQL = f"""
WITH codes AS ({FREQUENCY_CODES_SQL})
SELECT row_id, {" || ".join(map(_INDICATORS_SQL.format, GROUPS))} AS features
FROM (SELECT *, {", ".join(map(_levels_sql, GROUPS))} FROM ({CLEAN_STANDARD_SQL}))"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each continuous area column to [0, 1]."""
    areas_df = AREA_FEATURES.read(spark, data_dir).select("area_id", *AREA_MEASURES)
    return apply_scales(areas_df, fit_min_max(areas_df, AREA_MEASURES))


MINMAX_SCALE_SQL = _scaled_areas_sql(
    "coalesce(({x} - min({x}) OVER ()) / nullif(max({x}) OVER () - min({x}) OVER (), 0), 0.5)"
)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each continuous area column to mean 0 and standard deviation 1."""
    areas_df = AREA_FEATURES.read(spark, data_dir).select("area_id", *AREA_MEASURES)
    return apply_scales(areas_df, fit_standard(areas_df, AREA_MEASURES))


STANDARD_SCALE_SQL = _scaled_areas_sql(
    "coalesce(({x} - avg({x}) OVER ()) / nullif(stddev_pop({x}) OVER (), 0), 0)"
)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each surveyed area's band and balanced class weight, so all bands have equal total weight."""
    surveyed_df = AREA_FEATURES.read(spark, data_dir).where(is_finite("obesity_rate"))
    labelled_df = surveyed_df.select("area_id", band_name().alias("band"))
    return labelled_df.withColumn(
        "weight", fit_class_weights(labelled_df, "band", BANDS)
    )


CLASS_WEIGHTS_SQL = f"""
SELECT *, count(*) OVER () / (count(DISTINCT band) OVER () * count(*) OVER (PARTITION BY band)) AS weight
FROM (SELECT area_id, {band_sql("obesity_rate")} AS band FROM area_features WHERE isfinite(obesity_rate))"""


def fit_apply_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform cleaned feed records into feature vectors, using encoding and scaling fitted only on the archive."""
    archive_df = stage_as_parquet(
        clean_standard(SURVEY_ROWS.read(spark, data_dir)).select(
            "obesity_rate", *PREDICTORS
        )
    )
    encoder = FeatureEncoder.fit(archive_df, ["obesity_rate"], PREDICTORS)
    feed_df = clean_standard(SURVEY_FEED.read(spark, data_dir), "record_id").where(
        F.lit(not encoder.is_empty)
    )
    staged_df = stage_as_parquet(
        feed_df.select("record_id", "obesity_rate", *PREDICTORS)
    )
    return encoder.apply(staged_df).select(
        "record_id", F.array(*encoder.features).alias("features"), "unseen_count"
    )


_SCALED_CODE_SQL = "coalesce(coalesce(list_position({0}_levels, {0}) - 1, len({0}_levels)) / nullif(len({0}_levels) - 1, 0), 0.5)"
FIT_APPLY_FEATURES_SQL = f"""
WITH archive AS ({CLEAN_STANDARD_SQL}), codes AS ({FREQUENCY_CODES_SQL})
SELECT row_id AS record_id,
       [coalesce((obesity_rate - low) / nullif(high - low, 0), 0.5),
        {", ".join(map(_SCALED_CODE_SQL.format, PREDICTORS))}] AS features,
       {" + ".join(f"({name} NOT IN {name}_levels)::int" for name in PREDICTORS)} AS unseen_count
FROM (SELECT *, (SELECT min(obesity_rate) FROM archive) AS low, (SELECT max(obesity_rate) FROM archive) AS high,
             {", ".join(map(_levels_sql, PREDICTORS))}
      FROM ({standard_sql("survey_feed", "record_id")}))
WHERE low IS NOT NULL"""
