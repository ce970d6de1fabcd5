"""Derive class labels from numeric or categorical columns. Missing inputs produce null labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from prevalens.functions.columns import ColumnOrName, to_column
from prevalens.functions.numbers import TOLERANCE, nan_to_null


def threshold_label(
    value: ColumnOrName, threshold: float | None, inclusive: bool = False
) -> Column:
    """Return 1 if the value exceeds ``threshold`` (or equals it, when ``inclusive``), otherwise 0."""
    value = nan_to_null(value)
    return (value >= threshold if inclusive else value > threshold).cast("int")


def band_label(
    value: ColumnOrName,
    edges: Sequence[float],
    bin_labels: Sequence[str | int] | None = None,
) -> Column:
    """Bin the value by ascending ``edges``, returning the bin's label or 0-based index. Bins are left-closed."""
    value = nan_to_null(value)
    bin_labels = bin_labels or range(len(edges) + 1)
    label_expr = F.when(value >= edges[-1], bin_labels[-1])
    for edge, bin_label in zip(edges, bin_labels):
        label_expr = label_expr.when(value < edge, bin_label)
    return label_expr


def equal_width_label(
    value: ColumnOrName, low: float | None, high: float | None, num_bins: int
) -> Column:
    """Assign the value to one of ``num_bins`` equal-width, right-closed bins over ``low..high``.

    If the range has zero width, all values are assigned to the middle bin.
    """
    value = nan_to_null(value)
    if low == high:
        return F.when(value.isNotNull(), (num_bins - 1) // 2)
    edges = [low + (high - low) * i / num_bins for i in range(1, num_bins)]
    return sum(
        ((value > edge + TOLERANCE).cast("int") for edge in edges),
        F.when(value.isNotNull(), 0),
    )


def level_rank(category: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the category's 0-based index in ``levels``, or null if it is not listed."""
    position = F.array_position(
        F.lit(list(levels)).cast("array<string>"), to_column(category)
    )
    return F.nullifzero(position).cast("int") - 1


def level_name(rank: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the category at index ``rank`` in ``levels``. The inverse of :func:`level_rank`."""
    return F.get(F.lit(list(levels)), to_column(rank))
