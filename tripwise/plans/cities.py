"""Attach city names to per-city aggregates.

Trips are always aggregated on ``city_id`` first (map-side combined, one row per
city and whatever else is grouped), and only then joined to the city dimension.
The join therefore moves a handful of rows instead of every trip, and a busy
city cannot skew it. Cities that share a name are merged by a second, tiny
aggregation on ``city_name``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.operators.joins import broadcast_if_small


def with_city_name(per_city: DataFrame, city: DataFrame) -> DataFrame:
    """Inner-join rows keyed by ``city_id`` to the city dimension; unknown ids drop out."""
    names = broadcast_if_small(city.select("city_id", "city_name"))
    return per_city.join(names, "city_id", "inner").drop("city_id")


def merge_by_name(
    per_city: DataFrame, city: DataFrame, keys: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Join to city names, then add up ``sums`` per ``city_name`` and ``keys``.

    Sums skip nulls and stay null only when every merged value is null.
    """
    named = with_city_name(per_city, city)
    return named.groupBy("city_name", *keys).agg(*[F.sum(c).alias(c) for c in sums])
