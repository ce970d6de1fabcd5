"""Deterministic pseudorandom values derived from a seed and a row key.

``rand`` and ``randomSplit`` depend on partitioning and can change when a task is retried.
Hashing the key gives the same value across runs, partition layouts and clusters.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from prevalens.functions.columns import ColumnOrName, to_column

_MANTISSA_BITS = 53


def random_sort_key(key: ColumnOrName, seed: int) -> Column:
    """Return a 64-bit key for sorting rows in pseudorandom order. Distinct integer keys never collide."""
    return F.xxhash64(F.lit(seed), to_column(key))


def uniform(key: ColumnOrName, seed: int) -> Column:
    """Return a deterministic uniform sample from ``[0, 1)``."""
    return F.shiftrightunsigned(
        random_sort_key(key, seed), 64 - _MANTISSA_BITS
    ) / float(2**_MANTISSA_BITS)


def content_hash(columns: Sequence[str]) -> Column:
    """Build a sampling key for rows without an id. The 64-bit hash can collide, so do not use it as a unique id."""
    values = [to_column(name) for name in columns]
    return F.xxhash64(*values, *(F.isnull(value) for value in values))
