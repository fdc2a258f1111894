"""Totals, percentages and safe casts."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, rint, try_divide

from dueboard.functions.columns import ColumnOrName, as_column


def row_total(columns: Iterable[ColumnOrName]) -> Column:
    """Sum the columns row-wise, treating nulls as 0."""
    return reduce(operator.add, (coalesce(column, lit(0)) for column in columns))


def share_percent(part: ColumnOrName, other: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``part + other``, to two decimals; null if both are 0.

    The double is scaled first and then rounded half to even. ``round`` and ``bround`` work on
    decimal digits instead and would change published figures such as 3.12 and 0.57.
    """
    part, other = as_column(part), as_column(other)
    percent = try_divide(part, part + other) * 100
    return rint(percent * 100) / 100


def format_percent(percent: ColumnOrName) -> Column:
    """Format a rounded percentage as an unpadded string, such as ``40.0%`` or ``33.33%``."""
    return concat(as_column(percent).cast("string"), lit("%"))


def to_int_or_default(column: ColumnOrName, default: int = 0) -> Column:
    """Cast to an integer, truncating toward zero; return ``default`` if null or invalid."""
    number = as_column(column).try_cast("decimal(38, 18)")
    return coalesce(number.try_cast("long"), lit(default))
