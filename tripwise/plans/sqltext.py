"""Fragments for the DuckDB SQL that states what each report returns.

Each report module keeps, beside its DataFrame code, an independently written SQL
statement over the same tables (``<REPORT>_SQL``). The tests run it on DuckDB and
compare. These fragments spell the shared rules once: exact half-away-from-zero
rounding on whole numbers, month keys and names, and the passenger type rule.
"""

from __future__ import annotations


def rounded(n: str, d: str, places: int = 2) -> str:
    """SQL for ``n / d`` rounded half away from zero; ``n`` and ``d`` whole numbers."""
    s = 10**places
    nn, dd = f"CAST(({n}) AS HUGEINT)", f"CAST(({d}) AS HUGEINT)"
    return (
        f"(CASE WHEN {dd} <> 0 THEN "
        f"(CASE WHEN ({nn} < 0) <> ({dd} < 0) THEN -1 ELSE 1 END) * "
        f"CAST(((2 * {s} * abs({nn}) + abs({dd})) // (2 * abs({dd}))) AS DOUBLE) / {s} END)"
    )


def pct(n: str, d: str) -> str:
    """SQL for ``100 * n / d`` rounded half away from zero."""
    return rounded(f"100 * CAST(({n}) AS HUGEINT)", d)


def cents(x: str) -> str:
    """SQL for a 2-place decimal as a whole number of hundredths."""
    return f"CAST(({x}) * 100 AS HUGEINT)"


def ratio(n: str, d: str, times: str = "") -> str:
    """SQL for the unrounded double ``times * n / d``; null on a zero divisor."""
    num = f"CAST(({n}) AS DOUBLE)"
    if times:
        num = f"{num} * {times}"
    return f"(CASE WHEN ({d}) <> 0 THEN {num} / CAST(({d}) AS DOUBLE) END)"


def upct(n: str, d: str) -> str:
    """SQL for the unrounded ``100 * n / d``."""
    return ratio(n, d, "100.0")


def month(d: str = "date") -> str:
    return f"CAST(date_trunc('month', {d}) AS DATE)"


def month_name(m: str = "month") -> str:
    return f"strftime({m}, '%B')"


def ptype(c: str = "passenger_type") -> str:
    return f"lower(trim({c}))"


def day_type(d: str = "date") -> str:
    return f"(CASE WHEN isodow({d}) IN (6, 7) THEN 'Weekend' WHEN {d} IS NOT NULL THEN 'Weekday' END)"
