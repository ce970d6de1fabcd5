"""Domain definitions: filters for weight-related estimates, valid value ranges and rate thresholds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from prevalens.functions.columns import ColumnOrName
from prevalens.functions.labels import band_label, threshold_label
from prevalens.functions.text import contains_any, matches

# The two rules for selecting weight-related estimates: a case-insensitive regex on the topic, and
# case-sensitive keywords in the topic or question.
TOPIC_PATTERN = "Weight|Obesity"
KEYWORDS = ("Obesity", "Overweight", "BMI", "Weight Status")

# Valid ranges for percentages and survey years (inclusive).
RATE_RANGE = (0, 100)
YEAR_RANGE = (2010, 2023)

# Default values for the demographic group columns that an estimate is not stratified by.
GROUP_DEFAULTS = {
    "education": "Not Reported",
    "income": "Unknown",
    "race_ethnicity": "Not Specified",
}
GROUPS = tuple(GROUP_DEFAULTS)

# Education levels for the trend chart, in legend order.
EDUCATION_LEVELS = (
    "less than high school",
    "high school graduate",
    "college graduate",
    "some college or technical school",
)

# Inclusive lower bounds of the medium and high rate bands, and the band labels.
BAND_CUTS = (30, 35)
BANDS = ("low", "medium", "high")

# Fraction of rows held out for testing, and the random seed for splits and models.
TEST_SHARE = 0.2
SEED = 42


def has_weight_topic() -> Column:
    return matches("topic", TOPIC_PATTERN)


def has_keyword() -> Column:
    return contains_any(["topic", "question"], KEYWORDS)


def has_valid_value() -> Column:
    return F.col("data_value").between(*RATE_RANGE)


def has_valid_year() -> Column:
    return F.col("year_start").between(*YEAR_RANGE)


def valid_value() -> Column:
    """Return ``data_value`` if it is a valid percentage, otherwise null."""
    return F.when(has_valid_value(), F.col("data_value"))


def band_number(rate: ColumnOrName = "obesity_rate") -> Column:
    return band_label(rate, BAND_CUTS)


def band_name(rate: ColumnOrName = "obesity_rate") -> Column:
    return band_label(rate, BAND_CUTS, BANDS)


def at_least_30_label(rate: ColumnOrName = "obesity_rate") -> Column:
    return threshold_label(rate, 30, inclusive=True)


def above_35_label(rate: ColumnOrName = "obesity_rate") -> Column:
    """Return a binary label for ``rate > 35``. Unlike the high band, this excludes exactly 35."""
    return threshold_label(rate, 35)
