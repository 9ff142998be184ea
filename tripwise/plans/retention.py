"""Repeat-passenger reports over the reported monthly summary and trip-count buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.columns import EXACT_INT, month_name, pct_double
from tripwise.operators.joins import broadcast_if_small
from tripwise.operators.ranking import top_and_bottom
from tripwise.plans import sqltext as q
from tripwise.plans.cities import merge_by_name

# Trip-count bucket labels, 2-Trips to 10-Trips, in order.
BUCKETS = [f"{k}-Trips" for k in range(2, 11)]


def repeat_frequency_pivot(distribution: DataFrame, city: DataFrame) -> DataFrame:
    """Per city, the share of its repeat passengers in each bucket from 2 to 10 trips.

    One pass of conditional sums (no pivot, which would plan two aggregations).
    The denominator covers every label, listed or not; a bucket the city never
    reports stays null, while an explicit 0 gives 0.
    """
    sums = [
        F.sum(F.when(F.col("trip_count") == b, F.col("repeat_passenger_count"))).alias(f"b{i}")
        for i, b in enumerate(BUCKETS, start=2)
    ]
    per_city = distribution.groupBy("city_id").agg(
        *sums, F.sum("repeat_passenger_count").alias("all_buckets")
    )
    cols = [f"b{i}" for i in range(2, 11)]
    named = merge_by_name(per_city, city, [], [*cols, "all_buckets"])
    return named.select(
        "city_name", *[pct_double(c, "all_buckets").alias(f"trips_{c[1:]}_pct") for c in cols]
    )


def repeat_frequency_share(distribution: DataFrame, city: DataFrame) -> DataFrame:
    """Per city and bucket, repeat passengers and their share of the city's, to 2 places."""
    per_city = distribution.groupBy("city_id", "trip_count").agg(
        F.sum("repeat_passenger_count").alias("repeat_passengers")
    )
    named = merge_by_name(per_city, city, ["trip_count"], ["repeat_passengers"])
    city_total = F.sum("repeat_passengers").over(Window.partitionBy("city_name"))
    return (
        named.withColumn("city_total", city_total)
        .select(
            "city_name",
            "trip_count",
            "repeat_passengers",
            _pct_decimal("repeat_passengers", "city_total").alias("city_share_pct"),
        )
        .orderBy(F.col("city_share_pct").desc_nulls_last(), "city_name", "trip_count")
    )


def _pct_decimal(n: str, d: str) -> F.Column:
    """``100 * n / d`` rounded half away from zero to 2 places, as decimal(5,2)."""
    num = F.col(n).cast(EXACT_INT) * 100
    den = F.col(d).cast(EXACT_INT)
    q2 = F.call_function("div", F.abs(num) * 200 + F.abs(den), F.abs(den) * 2)
    signed = F.when((num < 0) != (den < 0), -q2).otherwise(q2)
    return F.when(den != 0, (signed.cast(EXACT_INT) / 100).cast("decimal(5,2)"))


def _rates_by_city(summary: DataFrame, city: DataFrame, keys: list[str]) -> DataFrame:
    per_city = summary.groupBy("city_id", *keys).agg(
        F.sum("total_passengers").alias("total_passengers"),
        F.sum("repeat_passengers").alias("repeat_passengers"),
        F.sum("new_passengers").alias("new_passengers"),
    )
    return merge_by_name(
        per_city, city, keys, ["total_passengers", "repeat_passengers", "new_passengers"]
    )


def repeat_rate_by_city_month(summary: DataFrame, city: DataFrame) -> DataFrame:
    """Monthly repeat rate per city beside the city's whole-period rate."""
    named = _rates_by_city(summary, city, ["month"])
    whole = Window.partitionBy("city_name")
    return (
        named.withColumn(
            "city_rate_pct",
            pct_double(
                F.sum("repeat_passengers").over(whole), F.sum("total_passengers").over(whole)
            ),
        )
        .select(
            "city_name",
            "month",
            month_name().alias("month_name"),
            "total_passengers",
            "repeat_passengers",
            pct_double("repeat_passengers", "total_passengers").alias("month_rate_pct"),
            "city_rate_pct",
        )
        .orderBy(F.col("city_rate_pct").desc_nulls_last(), "city_name", "month")
    )


def top_bottom_cities_by_repeat_rate(
    summary: DataFrame,
    city: DataFrame,
    n: int = 2,
    trailing_months: int | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """The ``n`` cities with the highest and the ``n`` with the lowest repeat rate.

    With ``trailing_months`` and ``as_of``, only the months from
    ``trailing_months - 1`` months before ``as_of``'s month up to that month count.
    """
    if trailing_months is not None:
        if as_of is None:
            raise ValueError("as_of is required with trailing_months")
        last = F.trunc(F.lit(as_of), "month")
        summary = summary.filter(
            (F.col("month") >= F.add_months(last, -(trailing_months - 1)))
            & (F.col("month") <= last)
        )
    named = _rates_by_city(summary, city, []).withColumn(
        "repeat_rate_pct", pct_double("repeat_passengers", "total_passengers")
    )
    return (
        top_and_bottom(named, "repeat_rate_pct", n, ["city_name"])
        .select("city_name", "repeat_rate_pct", "position")
        .orderBy(F.col("repeat_rate_pct").desc_nulls_last(), F.col("position").desc(), "city_name")
    )


def repeat_rate_extreme_months(
    summary: DataFrame, city: DataFrame, pooled: bool = False
) -> DataFrame:
    """The month with the highest and the one with the lowest repeat rate.

    By default each city-month is a candidate and the city is left out of the
    output; with ``pooled`` the known cities are added up per calendar month first.
    """
    if pooled:
        known = broadcast_if_small(city.select("city_id").distinct())
        rated = (
            summary.join(known, "city_id", "left_semi")
            .groupBy("month")
            .agg(
                F.sum("repeat_passengers").alias("repeat_passengers"),
                F.sum("total_passengers").alias("total_passengers"),
            )
        )
        ties = ["month"]
    else:
        rated = _rates_by_city(summary, city, ["month"])
        ties = ["city_name", "month"]
    rated = rated.withColumn(
        "repeat_rate_pct", pct_double("repeat_passengers", "total_passengers")
    )
    return (
        top_and_bottom(rated, "repeat_rate_pct", 1, ties, labels=("Highest", "Lowest"))
        .select("month", month_name().alias("month_name"), "repeat_rate_pct", "position")
        .orderBy(F.col("repeat_rate_pct").asc_nulls_first(), "position")
    )


def top_bottom_cities_by_new_passengers(
    summary: DataFrame, city: DataFrame, n: int = 3, with_rank: bool = False
) -> DataFrame:
    """The ``n`` cities with most and the ``n`` with fewest reported new passengers.

    With ``with_rank``, each row also carries its competition rank within its half.
    """
    named = _rates_by_city(summary, city, [])
    both = top_and_bottom(named, "new_passengers", n, ["city_name"])
    out = both.select("city_name", "new_passengers", "position")
    if with_rank:
        half = Window.partitionBy("position").orderBy(
            F.when(F.col("position") == "Top", -F.col("new_passengers")).otherwise(
                F.col("new_passengers")
            )
        )
        out = out.withColumn("rank", F.rank().over(half).cast("int"))
    return out


def _summary_by_name(keys: str) -> str:
    return f"""
  SELECT d.city_name{keys}, sum(s.total_passengers) AS total_passengers,
         sum(s.repeat_passengers) AS repeat_passengers, sum(s.new_passengers) AS new_passengers
  FROM fact_passenger_summary s JOIN dim_city d ON s.city_id = d.city_id"""


REPEAT_FREQUENCY_PIVOT_SQL = f"""
WITH c AS (
  SELECT d.city_name, {", ".join(
      f"sum(r.repeat_passenger_count) FILTER (WHERE r.trip_count = '{b}') AS b{i}"
      for i, b in enumerate(BUCKETS, start=2))},
    sum(r.repeat_passenger_count) AS total
  FROM dim_repeat_trip_distribution r JOIN dim_city d ON r.city_id = d.city_id
  GROUP BY d.city_name)
SELECT city_name, {", ".join(f"{q.upct(f'b{i}', 'total')} AS trips_{i}_pct" for i in range(2, 11))}
FROM c
"""

REPEAT_FREQUENCY_SHARE_SQL = """
WITH c AS (
  SELECT d.city_name, r.trip_count, sum(r.repeat_passenger_count)::BIGINT AS repeat_passengers
  FROM dim_repeat_trip_distribution r JOIN dim_city d ON r.city_id = d.city_id
  GROUP BY 1, 2),
t AS (SELECT *, sum(repeat_passengers) OVER (PARTITION BY city_name) AS tot FROM c)
SELECT city_name, trip_count, repeat_passengers,
  CASE WHEN tot <> 0 THEN
    (CAST((200 * abs(100 * repeat_passengers::HUGEINT) + abs(tot::HUGEINT)) // (2 * abs(tot::HUGEINT))
      AS DECIMAL(38,0)) / 100)::DECIMAL(5,2) END AS city_share_pct
FROM t
ORDER BY city_share_pct DESC NULLS LAST, city_name, trip_count
"""

REPEAT_RATE_BY_CITY_MONTH_SQL = f"""
WITH m AS ({_summary_by_name(", s.month")} GROUP BY 1, 2),
w AS (
  SELECT *, sum(repeat_passengers) OVER (PARTITION BY city_name) AS cr,
            sum(total_passengers) OVER (PARTITION BY city_name) AS ct
  FROM m)
SELECT city_name, month, {q.month_name()} AS month_name, total_passengers::BIGINT AS total_passengers,
       repeat_passengers::BIGINT AS repeat_passengers,
       {q.upct("repeat_passengers", "total_passengers")} AS month_rate_pct,
       {q.upct("cr", "ct")} AS city_rate_pct
FROM w ORDER BY city_rate_pct DESC NULLS LAST, city_name, month
"""


def _top_bottom_rate_sql(where: str) -> str:
    return f"""
WITH c AS ({_summary_by_name("")} {where} GROUP BY 1),
r AS (SELECT city_name, {q.upct("repeat_passengers", "total_passengers")} AS repeat_rate_pct FROM c),
b AS (
  (SELECT city_name, repeat_rate_pct, 'Top' AS position FROM r
   ORDER BY repeat_rate_pct DESC NULLS LAST, city_name LIMIT 2)
  UNION ALL
  (SELECT city_name, repeat_rate_pct, 'Bottom' AS position FROM r
   ORDER BY repeat_rate_pct ASC NULLS FIRST, city_name LIMIT 2))
SELECT * FROM b ORDER BY repeat_rate_pct DESC NULLS LAST, position DESC, city_name
"""


TOP_BOTTOM_CITIES_BY_REPEAT_RATE_SQL = _top_bottom_rate_sql("")

# The trailing variant as run by the entry point: six months ending with December 2025.
TOP_BOTTOM_CITIES_BY_REPEAT_RATE_TRAILING_SQL = _top_bottom_rate_sql(
    "WHERE s.month BETWEEN DATE '2025-07-01' AND DATE '2025-12-01'"
)

REPEAT_RATE_EXTREME_MONTHS_SQL = f"""
WITH m AS ({_summary_by_name(", s.month")} GROUP BY 1, 2),
r AS (SELECT city_name, month, {q.upct("repeat_passengers", "total_passengers")} AS rate FROM m),
b AS (
  (SELECT month, rate, 'Highest' AS position FROM r ORDER BY rate DESC NULLS LAST, city_name, month LIMIT 1)
  UNION ALL
  (SELECT month, rate, 'Lowest' AS position FROM r ORDER BY rate ASC NULLS FIRST, city_name, month LIMIT 1))
SELECT month, {q.month_name()} AS month_name, rate AS repeat_rate_pct, position
FROM b ORDER BY repeat_rate_pct ASC NULLS FIRST, position
"""

REPEAT_RATE_EXTREME_MONTHS_POOLED_SQL = f"""
WITH m AS (
  SELECT month, sum(repeat_passengers) AS rp, sum(total_passengers) AS tp
  FROM fact_passenger_summary WHERE city_id IN (SELECT city_id FROM dim_city) GROUP BY month),
r AS (SELECT month, {q.upct("rp", "tp")} AS rate FROM m),
b AS (
  (SELECT month, rate, 'Highest' AS position FROM r ORDER BY rate DESC NULLS LAST, month LIMIT 1)
  UNION ALL
  (SELECT month, rate, 'Lowest' AS position FROM r ORDER BY rate ASC NULLS FIRST, month LIMIT 1))
SELECT month, {q.month_name()} AS month_name, rate AS repeat_rate_pct, position
FROM b ORDER BY repeat_rate_pct ASC NULLS FIRST, position
"""

TOP_BOTTOM_CITIES_BY_NEW_PASSENGERS_SQL = f"""
WITH c AS ({_summary_by_name("")} GROUP BY 1)
(SELECT city_name, new_passengers::BIGINT AS new_passengers, 'Top' AS position FROM c
 ORDER BY new_passengers DESC NULLS LAST, city_name LIMIT 3)
UNION ALL
(SELECT city_name, new_passengers::BIGINT, 'Bottom' FROM c
 ORDER BY new_passengers ASC NULLS FIRST, city_name LIMIT 3)
"""

TOP_BOTTOM_CITIES_BY_NEW_PASSENGERS_RANKED_SQL = f"""
WITH c AS ({_summary_by_name("")} GROUP BY 1),
t AS (SELECT city_name, new_passengers::BIGINT AS new_passengers, 'Top' AS position FROM c
      ORDER BY new_passengers DESC NULLS LAST, city_name LIMIT 3),
b AS (SELECT city_name, new_passengers::BIGINT AS new_passengers, 'Bottom' AS position FROM c
      ORDER BY new_passengers ASC NULLS FIRST, city_name LIMIT 3)
SELECT *, CAST(rank() OVER (ORDER BY new_passengers DESC) AS INTEGER) AS rank FROM t
UNION ALL
SELECT *, CAST(rank() OVER (ORDER BY new_passengers ASC) AS INTEGER) AS rank FROM b
"""
