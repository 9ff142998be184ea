"""Numbers rendered as the text the source reports show.

Four renderings occur, each a JVM-side Column expression:

- ``six_digits``: a float printed with at most six significant digits and no
  trailing zeros, as an implicit float-to-text conversion gives: ``33.3333``,
  ``50``, ``0``. Values of a million or more, or below 0.0001, keep Java's
  scientific notation.
- ``grouped_2``: thousands separators and exactly two places, ``1,234.50``.
  The value must already be rounded (``format_number`` rounds halves to even).
- ``trim_zeros``: at most two places with trailing zeros dropped, ``12.5``,
  ``-3``; the value must already be rounded to two places.
- ``fixed_2``: a ``decimal(5,2)`` printed with both places, ``12.50``.

``with_percent`` appends the percent sign. A null number renders as the bare
sign, as a string concatenation that skips nulls gives; without a sign it
stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def six_digits(x: str | Column) -> Column:
    x = _col(x)
    s = F.format_string("%.6g", x.cast("double"))
    trimmed = F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(x.isNotNull(), F.when(s.contains("e"), s).otherwise(trimmed))


def grouped_2(x: str | Column) -> Column:
    return F.format_number(_col(x).cast("double"), 2)


def trim_zeros(x: str | Column) -> Column:
    return F.call_function("format_number", _col(x).cast("decimal(38,2)"), F.lit("0.##"))


def fixed_2(x: str | Column) -> Column:
    return _col(x).cast("decimal(5,2)").cast("string")


def with_percent(text: Column, space: bool = False) -> Column:
    return F.concat(F.coalesce(text, F.lit("")), F.lit(" %" if space else "%"))
