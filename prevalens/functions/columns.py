"""Helpers for column references, SQL literals and boolean conditions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """``name`` as a SQL identifier, safe for headers such as ``Race/Ethnicity`` or ``No. of cases``."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_number(value: float | None) -> str:
    """Format ``value`` as a full-precision SQL literal: bigint for an integer, otherwise double."""
    if value is None:
        return "double(NULL)"
    return f"{value}L" if isinstance(value, int) else f"double('{float(value)!r}')"


def sql_array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def sql_double_array(names: Iterable[str]) -> str:
    """Build a SQL expression that combines the named columns into an array of doubles."""
    return sql_array(f"double({quote_identifier(name)})" for name in names)


def to_column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.expr(quote_identifier(value)) if isinstance(value, str) else value


def row_weight(weight_col: str | None) -> Column:
    """Return the row's frequency weight: ``weight_col`` for a pre-aggregated table, otherwise 1."""
    return F.lit(1) if weight_col is None else to_column(weight_col)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be safely negated or stored."""
    return F.coalesce(condition, F.lit(False))
