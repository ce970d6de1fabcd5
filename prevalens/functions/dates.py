"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from prevalens.functions.columns import ColumnOrName, to_column

_SECONDS_PER_DAY = 86_400
_MICROS_PER_HOUR = 3_600_000_000


def utc_day(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(to_column(instant)) / _SECONDS_PER_DAY).cast("int")
    )


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed hours between two timestamps, unaffected by daylight saving time."""
    return (
        F.unix_micros(to_column(end)) - F.unix_micros(to_column(start))
    ) / _MICROS_PER_HOUR
