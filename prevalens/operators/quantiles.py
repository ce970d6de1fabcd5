"""Exact column quantiles, computed without sorting or shuffling the input rows.

Spark's ``percentile`` collects every distinct value of a column in one task. Here, each pass counts
the values in a bounded number of ordered buckets, and the next pass refines only the buckets that
contain a target rank. Each pass narrows the search range by a factor of about 16,000, so rounded
percentages take one or two passes, and a trillion continuous values take about four.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import (
    quote_identifier,
    sql_array,
    sql_number,
    row_weight,
)
from prevalens.functions.numbers import finite_or_null, is_finite
from prevalens.operators.reshaping import aggregate_columns

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q1", "median_value", "q3")

# The range is unknown on the first pass, so use log-scale buckets: fewer than 750,000 cover all doubles.
_COARSE_BUCKET_SQL = "floor(signum(value) * log1p(abs(double(value))) * 512)"
_NUM_FINE_BUCKETS = 16_384


class _Bucket(NamedTuple):
    low: float
    high: float
    count: int


@dataclass(frozen=True)
class OrderStatistics:
    """A column's finite value count and its values at selected ranks (zero-based, ascending)."""

    count: int
    at_rank: dict[int, float]

    def quantile(self, probability: float) -> float | None:
        """Return the linearly interpolated quantile, or ``None`` if the column has no finite values."""
        if self.count == 0:
            return None
        fractional_rank = probability * (self.count - 1)
        lower = self.at_rank[math.floor(fractional_rank)]
        upper = self.at_rank[math.ceil(fractional_rank)]
        return lower + (upper - lower) * (fractional_rank - math.floor(fractional_rank))


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    weight_col: str | None = None,
) -> dict[str, OrderStatistics]:
    """Return the order statistics needed to compute the given quantiles of each column's finite values.

    For pre-aggregated input, ``weight_col`` names the column that holds each row's frequency.
    """

    def get_target_ranks(count: int) -> set[int]:
        return {
            round_fn(p * (count - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        }

    doubles_df = df.withColumns(
        {name: F.expr(f"double({quote_identifier(name)})") for name in columns}
    )
    return order_statistics(doubles_df, columns, get_target_ranks, weight_col)


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    get_target_ranks: Callable[[int], Iterable[int]],
    weight_col: str | None = None,
) -> dict[str, OrderStatistics]:
    """Find each column's values at ``get_target_ranks(count)``, sharing passes across columns.

    The columns must be all doubles or all integers.
    """
    unpivot_expr = F.expr(
        f"posexplode({sql_array(map(quote_identifier, columns))}) AS (column_no, value)"
    )
    values_df = df.select(unpivot_expr, row_weight(weight_col).alias("rows"))
    values_df = values_df.where(is_finite(F.expr("double(value)")))
    buckets = _count_by_bucket(values_df, "column_no", _COARSE_BUCKET_SQL)
    results = [
        OrderStatistics(sum(bucket.count for bucket in buckets[i]), {})
        for i in range(len(columns))
    ]

    # Each search is (column index, target rank, candidate buckets, rank offset within those buckets).
    searches = [
        (col_index, rank, buckets[col_index], rank)
        for col_index, stats in enumerate(results)
        if stats.count
        for rank in get_target_ranks(stats.count)
    ]
    while searches:
        pending = []
        for col_index, rank, candidates, offset in searches:
            bucket, offset = _locate_rank(candidates, offset)
            if bucket.low == bucket.high or offset in (0, bucket.count - 1):
                results[col_index].at_rank[rank] = bucket.high if offset else bucket.low
            else:
                pending.append((col_index, rank, bucket, offset))
        sub_buckets = _split_buckets(
            values_df, {(col_index, bucket) for col_index, _, bucket, _ in pending}
        )
        searches = [
            (col_index, rank, sub_buckets[col_index, bucket], offset)
            for col_index, rank, bucket, offset in pending
        ]
    return dict(zip(columns, results))


def _locate_rank(buckets: Sequence[_Bucket], rank: int) -> tuple[_Bucket, int]:
    """Return the bucket containing ``rank`` and the rank's offset within that bucket."""
    start_ranks = list(accumulate((bucket.count for bucket in buckets), initial=0))
    index = bisect_right(start_ranks, rank) - 1
    return buckets[index], rank - start_ranks[index]


def _split_buckets(
    values_df: DataFrame, buckets: set[tuple[int, _Bucket]]
) -> dict[tuple[int, _Bucket], list[_Bucket]]:
    """Split each bucket, identified by column index and value range, into finer sub-buckets."""
    if not buckets:
        return {}
    bucket_keys = sorted(buckets)
    search_cases, sub_bucket_cases = [], []
    for search_id, (col_index, bucket) in enumerate(bucket_keys):
        low = sql_number(bucket.low)
        high = sql_number(bucket.high)
        search_cases.append(
            f"WHEN column_no = {col_index} AND value >= {low} AND value <= {high} THEN {search_id}"
        )
        sub_bucket_cases.append(
            f"WHEN {search_id} THEN floor((value - {low}) / ({high} - {low}) * {_NUM_FINE_BUCKETS})"
        )
    in_range_df = values_df.selectExpr(
        "*", f"CASE {' '.join(search_cases)} END AS search"
    ).where("search IS NOT NULL")
    sub_buckets = _count_by_bucket(
        in_range_df, "search", f"CASE search {' '.join(sub_bucket_cases)} END"
    )
    return {
        bucket_key: sub_buckets[search_id]
        for search_id, bucket_key in enumerate(bucket_keys)
    }


def _count_by_bucket(
    values_df: DataFrame, group_col: str, bucket_sql: str
) -> dict[int, list[_Bucket]]:
    counts_df = values_df.groupBy(group_col, F.expr(bucket_sql).alias("cell")).agg(
        F.min("value"), F.max("value"), F.sum("rows")
    )
    buckets = defaultdict(list)
    for group_id, _, *bucket_stats in sorted(
        zip(*counts_df.toArrow().to_pydict().values())
    ):
        buckets[group_id].append(_Bucket(*bucket_stats))
    return buckets


def approximate_quartiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate the quartiles of each column's finite values in a single pass, using mergeable sketches.

    Each estimate is an observed value whose rank is within ``rank_error * count`` of the exact rank.
    """
    aggregates = {
        name: {
            "value_count": f"count({quote_identifier(name)})",
            "quartiles": f"percentile_approx({quote_identifier(name)}, array{QUARTILES}, {math.ceil(2 / rank_error)})",
        }
        for name in columns
    }
    summary_df = aggregate_columns(
        df.withColumns({name: finite_or_null(name) for name in columns}), aggregates, by
    )
    quartiles = {name: F.get("quartiles", i) for i, name in enumerate(QUARTILE_NAMES)}
    return summary_df.withColumns(quartiles).drop("quartiles")
