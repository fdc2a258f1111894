"""Small helpers for combining columns."""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, lit, when, xxhash64

ColumnOrName = Column | str


def built_once(builder: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize a large expression per SparkContext, since each node costs several JVM calls."""

    @lru_cache
    def build_cached(_context: SparkContext, *args: object, **kwargs: object) -> Column:
        return builder(*args, **kwargs)

    @wraps(builder)
    def wrapper(*args: object, **kwargs: object) -> Column:
        return build_cached(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def all_not_null(*names: str) -> Column:
    """Return true where none of the named columns is null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in names))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true where at least one of the conditions is true."""
    return reduce(operator.or_, conditions)


def row_hash(names: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. Unlike plain ``xxhash64``, null positions affect it."""
    return xxhash64(lit(seed), *names, *(col(name).isNull() for name in names))


def matching_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def first_matching_name(
    conditions: dict[str, Column], otherwise: str | Column
) -> Column:
    """Return the first name whose condition is true, or ``otherwise`` if there is none."""
    (first_name, first_condition), *remaining = conditions.items()
    case_expr = when(first_condition, first_name)
    for name, condition in remaining:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)
