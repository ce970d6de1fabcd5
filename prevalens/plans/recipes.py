"""The basic, standard and robust cleaning recipes.

Each recipe returns different rows, and step order affects the result: deduplication runs on the
raw text, so two estimates that only match after normalisation are both kept.

``key`` names an id column to carry through; deduplication keeps the minimum id. Pass None
for rows without an id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prevalens.functions.draws import content_hash
from prevalens.functions.numbers import is_finite, is_missing
from prevalens.functions.text import normalize_alphanumeric, is_nonblank, normalize_text
from prevalens.operators.cleaning import apply_rules, deduplicate, normalise_text
from prevalens.operators.fences import drop_group_outliers, drop_global_outliers
from prevalens.plans.definitions import (
    GROUP_DEFAULTS,
    GROUPS,
    has_keyword,
    has_valid_value,
    has_valid_year,
    has_weight_topic,
)
from prevalens.sources.scratch import stage_as_parquet

# Raw columns selected by each recipe, mapped to their output names.
BASIC_COLUMNS = {
    "year_end": "year",
    "location_desc": "state",
    "data_value": "obesity_rate",
    "education": "education_level",
}
STANDARD_COLUMNS = {
    "year_start": "year",
    "location_desc": "state",
    "topic": "topic",
    "question": "question",
    "data_value": "obesity_rate",
    **{name: name for name in GROUPS},
}


def basic_rules() -> dict[str, Column]:
    return {
        "topic": has_weight_topic(),
        "education": is_nonblank("education"),
        "value": is_finite("data_value"),
    }


def standard_rules() -> dict[str, Column]:
    return {
        "keywords": has_keyword(),
        "value_present": ~is_missing("data_value"),
        "state_present": F.isnotnull("location_desc"),
        "value_range": has_valid_value(),
        "year_range": has_valid_year(),
    }


def basic_estimates(df: DataFrame, key: str | None = "row_id") -> DataFrame:
    """Apply every step of :func:`clean_basic` except outlier removal."""
    columns = [*filter(None, [key]), *BASIC_COLUMNS]
    deduplicated_df = deduplicate(apply_rules(df, basic_rules()).select(columns), key)
    renamed_df = deduplicated_df.select(columns).withColumnsRenamed(BASIC_COLUMNS)
    return normalise_text(renamed_df, normalize_text, ["state", "education_level"])


def clean_basic(
    df: DataFrame, key: str | None = "row_id", columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return weight-topic rates by year, state and education, with global outliers removed.

    Rows with a null year or state are kept. Pass ``columns`` to limit which columns are staged;
    it must include ``obesity_rate``.
    """
    return drop_global_outliers(
        stage_as_parquet(basic_estimates(df, key).select(*columns)), "obesity_rate"
    )


def standard_candidates(df: DataFrame, ids: Sequence[str] = ()) -> DataFrame:
    """Filter by the standard rules and fill null demographic columns with defaults.

    Output rows that match on all non-id columns represent the same estimate.
    """
    return (
        apply_rules(df, standard_rules())
        .select(*ids, *STANDARD_COLUMNS)
        .fillna(GROUP_DEFAULTS)
    )


def normalise_standard_estimates(estimates_df: DataFrame) -> DataFrame:
    """Rename columns and normalise text in deduplicated candidates. Extra columns are moved to the front."""
    extra_columns = [
        name for name in estimates_df.columns if name not in STANDARD_COLUMNS
    ]
    renamed_df = estimates_df.select(
        *extra_columns, *STANDARD_COLUMNS
    ).withColumnsRenamed(STANDARD_COLUMNS)
    return normalise_text(renamed_df, _normalise_standard_column, ["state", *GROUPS])


def _normalise_standard_column(name: str) -> Column:
    if name not in GROUP_DEFAULTS:
        return normalize_alphanumeric(name)
    # Over half of a demographic column's values are the default, so let Spark constant-fold its normalisation.
    default = F.lit(GROUP_DEFAULTS[name])
    return F.when(
        F.equal_null(name, default), normalize_alphanumeric(default)
    ).otherwise(normalize_alphanumeric(name))


def clean_standard(
    df: DataFrame, key: str | None = "row_id", within: Sequence[str] = ()
) -> DataFrame:
    """Filter estimates by keyword and valid ranges, fill null demographics, deduplicate and normalise text.

    ``within`` adds columns, such as a file id, to the deduplication key.
    """
    return normalise_standard_estimates(
        deduplicate(standard_candidates(df, [*filter(None, [key]), *within]), key)
    )


def clean_standard_with_keys(
    df: DataFrame, within: Sequence[str] = (), key: str | None = None
) -> DataFrame:
    """Like :func:`clean_standard` for rows without ids, hashing raw content into a ``row_id`` for train/test splits."""
    estimates_df = deduplicate(
        standard_candidates(df, [*filter(None, [key]), *within]), key
    )
    return normalise_standard_estimates(
        estimates_df.withColumn("row_id", content_hash(list(STANDARD_COLUMNS)))
    )


def drop_state_outliers(staged: DataFrame) -> DataFrame:
    """Drop rates that are outliers relative to their state's median. This is the robust recipe's extra step."""
    return drop_group_outliers(staged, ["state"], "obesity_rate")


def clean_robust(
    df: DataFrame, key: str | None = "row_id", columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Apply :func:`clean_standard`, then remove per-state outliers.

    Pass ``columns`` to limit which columns are staged; it must include ``state`` and
    ``obesity_rate``.
    """
    return drop_state_outliers(
        stage_as_parquet(clean_standard(df, key).select(*columns))
    )
