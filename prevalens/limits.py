"""Size thresholds for choosing between a simple execution plan and one suited to large data.

A limit affects how a result is computed, never which rows contribute to it. Each can be overridden
per session using its Spark config ``key``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the Spark session of ``df``, or the default if unset."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast lookup table, based on its measured size rather than an estimate.
BROADCAST_BYTES = Limit("spark.prevalens.broadcastBytes", 32 * 1024 * 1024)
# Maximum rows per key in a single task; larger groups are split.
GROUP_ROWS = Limit("spark.prevalens.groupRows", 250_000)
# Target number of rows per task when collapsing duplicates.
COLLAPSE_ROWS = Limit("spark.prevalens.collapseRows", 250_000)
# Target number of training points per region in a nearest-neighbour search.
REGION_ROWS = Limit("spark.prevalens.regionRows", 32_000)
