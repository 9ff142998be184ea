"""Column expressions shared by the reports."""

from tripwise.functions.columns import (
    day_type,
    fare_cents,
    month_key,
    month_name,
    pct_rounded,
    ratio_double,
    ratio_rounded,
    trip_type,
)

__all__ = [
    "day_type",
    "fare_cents",
    "month_key",
    "month_name",
    "pct_rounded",
    "ratio_double",
    "ratio_rounded",
    "trip_type",
]
