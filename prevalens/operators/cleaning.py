"""Reusable steps for data cleaning pipelines.

A pipeline declares its filters once, as an ordered mapping from rule name to the predicate a row
must satisfy. The same mapping is used to filter rows, count them and report why a row was dropped.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prevalens.functions.columns import all_of, to_column, is_true
from prevalens.operators.grouping import aggregate_by_keys

Rules = Mapping[str, Column]


def apply_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep the rows that pass every rule. A null result counts as a failure."""
    return df.where(all_of(rules.values()))


def cumulative_rules(rules: Rules) -> dict[str, Column]:
    """Map each rule name to a predicate that requires that rule and all preceding rules to pass."""
    return dict(zip(rules, accumulate(rules.values(), lambda acc, rule: acc & rule)))


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule that a row fails, or null if it passes all of them."""
    return F.coalesce(*(F.when(~is_true(rule), name) for name, rule in rules.items()))


def deduplicate(
    df: DataFrame, key: str | None = None, count_col: str | None = None
) -> DataFrame:
    """Deduplicate on all columns except ``key``, keeping the smallest key. Nulls compare as equal.

    ``count_col`` names an output column for the number of rows merged. Each task holds a bounded number of
    distinct rows, and even a heavily duplicated row is shuffled only once per task.
    """
    aggregates = [F.min(to_column(key)).alias(key)] if key else []
    if count_col:
        aggregates.append(F.count("*").alias(count_col))
    return aggregate_by_keys(
        df, [name for name in df.columns if name != key], *aggregates
    )


def normalise_text(
    df: DataFrame,
    normaliser: Callable[[str], Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``normaliser`` to the given columns, or to all string columns by default."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: normaliser(name) for name in columns})
