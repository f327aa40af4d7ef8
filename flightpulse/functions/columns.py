"""General-purpose helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

NUM_SALT_BUCKETS = 1024


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def case_when(cases: Iterable[tuple[Column, object]], otherwise=None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    first, *rest = cases
    expression = reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))
    return expression.otherwise(otherwise)


def is_finite(number: ColumnOrName) -> Column:
    """Return whether ``number`` is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def finite_or_null(number: ColumnOrName) -> Column:
    return F.when(is_finite(number), as_column(number))


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp ``number`` to ``[low, high]``. NaN maps to ``high`` and null maps to ``low``."""
    return F.least(F.greatest(number, F.lit(low)), F.lit(high))


def ascending_sequence(first: Column, last: Column) -> Column:
    """Return the integers from ``first`` to ``last``, or null if ``sequence`` would descend."""
    return F.when(first <= last, F.sequence(first, last))


def salt(*columns: str) -> Column:
    """Return a deterministic salt for spreading a hot key's rows, which differ in ``columns``."""
    return F.pmod(F.xxhash64(*columns), NUM_SALT_BUCKETS)


def prevent_inlining(expression: Column) -> Column:
    """Prevent downstream filters from inlining and recomputing an expensive expression.

    Spark pushes a filter below a projection by inlining the projected expressions, but never below
    a generator whose output the filter reads. Use at most one such column per ``select``.
    """
    return F.explode(F.array(expression))
