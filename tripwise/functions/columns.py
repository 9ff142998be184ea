"""Column expressions used across the reports.

All helpers return JVM-side Column expressions, so they stay inside whole-stage
code generation and never call back into Python.

Rounding. Reports round a ratio of two exact quantities (counts, or sums of
2-place decimals) half away from zero. Rounding the double quotient is not
exact: 23/40 is 0.575 exactly, but the nearest double is 0.57499..., so a
double-based round can land on either side. ``ratio_rounded`` works on the
integers instead: for ``n, d`` integral, ``(2*s*|n| + |d|) div (2*|d|)`` is
``|n/d|`` scaled by ``s = 10**places`` and rounded half up, exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide integral decimal used for exact numerators and denominators.
EXACT_INT = "decimal(38,0)"


def month_key(date_col: str | Column = "date") -> Column:
    """First day of the calendar month of a date; months keep their year."""
    return F.trunc(_col(date_col), "month")


def month_name(month_col: str | Column = "month") -> Column:
    """Full English month name, such as ``January``."""
    return F.date_format(_col(month_col), "MMMM")


def day_type(date_col: str | Column = "date") -> Column:
    """``Weekend`` for Saturday and Sunday, ``Weekday`` otherwise, null for a null date."""
    d = _col(date_col)
    return F.when(F.dayofweek(d).isin(1, 7), F.lit("Weekend")).when(
        d.isNotNull(), F.lit("Weekday")
    )


def trip_type(col: str | Column = "passenger_type") -> Column:
    """Passenger type compared without blanks or letter case: ``new``, ``repeated``, ..."""
    return F.lower(F.trim(_col(col)))


def fare_cents(col: str | Column) -> Column:
    """A 2-place decimal as an exact whole number of hundredths."""
    return (_col(col) * 100).cast(EXACT_INT)


def ratio_rounded(n: str | Column, d: str | Column, places: int = 2) -> Column:
    """``n / d`` rounded half away from zero to ``places`` decimals, as a double.

    ``n`` and ``d`` must hold whole numbers (counts, or decimals scaled with
    :func:`fare_cents`). A zero or null divisor gives null.
    """
    n = _col(n).cast(EXACT_INT)
    d = _col(d).cast(EXACT_INT)
    scale = 10**places
    an, ad = F.abs(n), F.abs(d)
    q = F.call_function("div", an * (2 * scale) + ad, ad * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def pct_rounded(n: str | Column, d: str | Column, places: int = 2) -> Column:
    """``100 * n / d`` rounded half away from zero; null on a zero divisor."""
    return ratio_rounded(_col(n).cast(EXACT_INT) * 100, d, places)


def ratio_double(n: str | Column, d: str | Column, times: float = 1.0) -> Column:
    """Unrounded ``times * n / d`` in double precision; null on a zero or null divisor."""
    num = _col(n).cast("double")
    if times != 1.0:
        num = num * F.lit(float(times))
    return F.try_divide(num, _col(d).cast("double"))


def pct_double(n: str | Column, d: str | Column) -> Column:
    """Unrounded ``100 * n / d``; null on a zero or null divisor."""
    return ratio_double(n, d, 100.0)


def truncated_quotient(n: str | Column, d: str | Column) -> Column:
    """Whole part of ``n / d``, truncated toward zero, as an integer-typed source would give.

    Both sides are exact numbers; a zero or null divisor gives null.
    """
    n = _col(n).cast("decimal(38,2)")
    d = _col(d).cast("decimal(38,2)")
    return F.when(d != 0, F.call_function("div", n, d).cast("bigint"))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
