"""Passenger history: derived trip labels, monthly passenger counts, cohorts and riders.

Trips carry a passenger key, and activity per passenger is very uneven: one
rider (or a shared guest account) can hold a large share of all rows. The jobs
here therefore never window or collect over raw trip rows per passenger.
They first reduce trips to one row per passenger-month (or passenger-city)
with map-side combined aggregates, whose size per passenger is bounded by the
calendar, and window over that. Where a per-passenger result has to go back
onto every trip (the derived label), ``join_back`` keeps hot passengers off
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.columns import month_key, pct_double, ratio_double, trip_type
from tripwise.operators.joins import join_back
from tripwise.operators.latest import latest_per_key
from tripwise.operators.partitions import partitions_for
from tripwise.operators.ranking import first_per_group
from tripwise.plans import sqltext as q

MONEY_TOTAL = "decimal(22,2)"
HISTORY_KEYS = ["city_id", "passenger_id"]
TRIP_TYPES = ["new", "repeated"]

# Parts in which the trips of one rider are counted.
TRIP_PARTS = 64


def _complete(*cols: str) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def with_derived_type(trips: DataFrame, out: str = "derived_type") -> DataFrame:
    """Add the label derived from history: the first (date, trip_id) of a passenger in a city is new.

    Every row sharing that first trip id, copies included, is new; all other
    rows of the passenger in the city are repeated. Rows missing the passenger,
    city, date or trip id get a null label. Row count is unchanged.
    """
    complete = _complete("passenger_id", "city_id", "date", "trip_id")
    labelled = trips.filter(complete)
    first = labelled.groupBy(*HISTORY_KEYS).agg(
        F.min(F.struct("date", "trip_id")).alias("__first"), F.count(F.lit(1)).alias("__rows")
    ).select(*HISTORY_KEYS, F.col("__first.trip_id").alias("__first_trip"), "__rows")
    joined = join_back(labelled, first, HISTORY_KEYS, "__rows")
    derived = joined.withColumn(
        out, F.when(F.col("trip_id") == F.col("__first_trip"), "new").otherwise("repeated")
    ).drop("__first_trip", "__rows")
    rest = trips.filter(~complete).withColumn(out, F.lit(None).cast("string"))
    return derived.unionByName(rest)


def classify_trips(trips: DataFrame) -> DataFrame:
    """Trips labelled new or repeated from each passenger's own history in the city."""
    return with_derived_type(trips, "passenger_type_derived").select(
        "trip_id",
        "date",
        "city_id",
        "passenger_id",
        F.col("passenger_type_derived").alias("passenger_type"),
    )


def passenger_type_label_audit(trips: DataFrame) -> DataFrame:
    """Per city, how often the source label agrees with the label derived from history."""
    src = trip_type()
    d = F.col("derived_type")
    compared = with_derived_type(trips).filter(d.isNotNull() & F.col("passenger_type").isNotNull())
    return compared.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(src == d).alias("agree"),
        F.count_if((d == "new") & (src == "repeated")).alias("new_as_repeated"),
        F.count_if((d == "repeated") & (src == "new")).alias("repeated_as_new"),
        F.count_if(~src.isin(*TRIP_TYPES)).alias("other"),
    )


def first_trip_value_by_city_month(trips: DataFrame) -> DataFrame:
    """Per city and month: passengers first seen that month, and their first trips' fare and distance.

    A passenger's first trip in a city is the earliest (date, trip_id) there;
    among copies of that trip the one with the lowest fare, then distance,
    nulls first, is taken. Means skip nulls and are unrounded. The first trip is
    a min-struct aggregate, combined map-side, so a heavy rider never gathers in
    one task.
    """
    first = (
        trips.filter(_complete("passenger_id", "city_id", "date", "trip_id"))
        .groupBy(*HISTORY_KEYS)
        .agg(
            F.min(
                F.struct("date", "trip_id", "fare_amount", "distance_travelled_km")
            ).alias("t")
        )
    )
    return first.groupBy("city_id", month_key("t.date").alias("month")).agg(
        F.count(F.lit(1)).alias("new_passengers"),
        ratio_double(F.sum("t.fare_amount"), F.count("t.fare_amount")).alias("avg_first_fare"),
        ratio_double(
            F.sum("t.distance_travelled_km"), F.count("t.distance_travelled_km")
        ).alias("avg_first_distance_km"),
    )


def _trips_taken(trips: DataFrame, *more: str | F.Column) -> DataFrame:
    """Distinct trip ids of each passenger and city, and of each of ``more`` columns.

    They are counted in parts by trip id, so that one rider's trips don't all meet in one
    task. Rows of a passenger and city are in one partition of the result.
    """
    tasks = partitions_for(trips)
    part = F.pmod(F.xxhash64("trip_id"), F.lit(TRIP_PARTS)).alias("__part")
    rows = trips.select(*HISTORY_KEYS, *more, "trip_id", part)
    keys = [c for c in rows.columns if c not in ("trip_id", "__part")]
    parts = rows.repartition(tasks, *keys, "__part").groupBy(*keys, "__part").agg(F.count_distinct("trip_id").alias("trips"))
    return parts.repartition(tasks, *HISTORY_KEYS).groupBy(*keys).agg(F.sum("trips").alias("trips"))


def passenger_months(trips: DataFrame, one_row_per_trip: bool = False) -> DataFrame:
    """One row per (city, passenger, month) with trips, its distinct trip ids and first month.

    Rows of a table with ``one_row_per_trip`` are counted without shuffling the ids.

    The first month is a window over these passenger-month rows, at most one
    per calendar month for each passenger, never over the raw trips.
    """
    known, month = trips.filter(_complete("passenger_id", "city_id", "date")), month_key().alias("month")
    if one_row_per_trip:
        pm = known.groupBy(*HISTORY_KEYS, month).agg(F.count("trip_id").alias("trips"))
    else:
        pm = _trips_taken(known, month)
    return pm.withColumn("first_month", F.min("month").over(Window.partitionBy(*HISTORY_KEYS)))


def passenger_summary(trips: DataFrame) -> DataFrame:
    """Distinct new, repeat and total passengers per city and month, derived from trips."""
    return summary_of_months(passenger_months(trips))


def summary_of_months(pm: DataFrame) -> DataFrame:
    """The passenger summary of the rows of :func:`passenger_months`."""
    return pm.groupBy("month", "city_id").agg(
        F.count_if(F.col("month") == F.col("first_month")).alias("new_passengers"),
        F.count_if(F.col("month") > F.col("first_month")).alias("repeat_passengers"),
        F.count(F.lit(1)).alias("total_passengers"),
    )


def write_passenger_summary(
    summary: DataFrame, out_dir: str, since_month=None
) -> None:
    """Write the summary as one Parquet folder per month.

    Without ``since_month``, months before the first one that ``out_dir`` lacks are left
    as they are: a run that stopped is continued, and a month that is new is added. A
    month's folder appears whole or not at all. A month's new and repeat counts depend on
    earlier months, so late trips for month m call for a rerun from m onward: pass
    ``since_month=m``.
    """
    # Makes an empty table of a new folder and leaves any other alone.
    summary.limit(0).write.mode("ignore").partitionBy("month").parquet(out_dir)
    if since_month is None:
        written = summary.sparkSession.read.schema(summary.schema).parquet(out_dir).select("month").distinct()
        missing = summary.select("month").distinct().join(F.broadcast(written), "month", "left_anti")
        since_month = missing.agg(F.min("month")).first()[0]
        if since_month is None:
            return
    summary = summary.filter(F.col("month") >= F.trunc(F.lit(since_month), "month"))
    # One row per city and month: one task per month writes one file per folder.
    (
        summary.repartition("month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(out_dir)
    )


def repeat_trip_distribution(trips: DataFrame) -> DataFrame:
    """Repeat passengers per city and month by their number of trips that month, 2 to 10."""
    return distribution_of_months(passenger_months(trips))


def distribution_of_months(pm: DataFrame) -> DataFrame:
    """The repeat-trip distribution of the rows of :func:`passenger_months`."""
    repeat = pm.filter(
        (F.col("month") > F.col("first_month")) & F.col("trips").between(2, 10)
    )
    return repeat.groupBy(
        "month", "city_id", F.concat(F.col("trips").cast("string"), F.lit("-Trips")).alias("trip_count")
    ).agg(F.count(F.lit(1)).alias("repeat_passenger_count"))


def passenger_cohort_retention(trips: DataFrame) -> DataFrame:
    """Active passengers by first-trip month (all cities) and months since that month."""
    pm = (
        trips.filter(_complete("passenger_id", "date"))
        .select("passenger_id", month_key().alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("passenger_id")))
    )
    since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    active = pm.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_passengers")
    )
    size = F.sum(
        F.when(F.col("months_since") == 0, F.col("active_passengers"))
    ).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size.cast("bigint")).withColumn(
        "retention_pct", pct_double("active_passengers", "cohort_size")
    )


def current_trips(trips: DataFrame) -> DataFrame:
    """One row per non-null trip id: the latest arrival; ties to the greater fare, then date."""
    return latest_per_key(trips, "trip_id", ["ingested_at", "fare_amount", "date"])


def passenger_lifetime_stats(trips: DataFrame) -> DataFrame:
    """Per passenger: trips, spend, distance, first and last trip day, cities used."""
    return (
        current_trips(trips)
        .filter(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum("fare_amount"), F.lit(0)).cast(MONEY_TOTAL).alias("spend"),
            F.coalesce(F.sum("distance_travelled_km"), F.lit(0)).cast(MONEY_TOTAL).alias(
                "distance_km"
            ),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("city_id").alias("cities"),
        )
    )


def heaviest_riders(trips: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` passengers with most trips (then spend, then id), with their rank."""
    per = (
        current_trips(trips)
        .filter(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum("fare_amount"), F.lit(0)).cast(MONEY_TOTAL).alias("spend"),
        )
    )
    order = [F.col("trips").desc(), F.col("spend").desc(), F.col("passenger_id").asc()]
    top = per.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def inactive_passengers(trips: DataFrame, days: int = 90) -> DataFrame:
    """Passengers whose last trip is more than ``days`` days before the latest trip date."""
    end = trips.agg(F.max("date")).first()[0]
    riders = trips.filter(F.col("passenger_id").isNotNull())
    per = riders.groupBy("passenger_id").agg(
        F.max("date").alias("last_date"), F.count_distinct("trip_id").alias("trips")
    )
    per_city = (
        riders.filter(F.col("city_id").isNotNull())
        .groupBy("passenger_id", "city_id")
        .agg(F.count_distinct("trip_id").alias("__n"))
    )
    home = first_per_group(
        per_city, ["passenger_id"], [F.col("__n").desc(), F.col("city_id").asc()]
    ).select("passenger_id", F.col("city_id").alias("home_city_id"))
    idle = F.datediff(F.lit(end), F.col("last_date"))
    return (
        per.filter(idle > days)
        .select("passenger_id", "last_date", idle.cast("int").alias("days_inactive"), "trips")
        .join(home, "passenger_id", "left")
    )


def trips_per_passenger_histogram(trips: DataFrame) -> DataFrame:
    """Passengers per city by their number of distinct trips there over the whole period."""
    per = _trips_taken(trips.filter(_complete("passenger_id", "city_id", "trip_id")))
    return per.groupBy("city_id", "trips").agg(F.count(F.lit(1)).alias("passengers"))


def passenger_summary_reconciliation(trips: DataFrame, summary: DataFrame) -> DataFrame:
    """City-months where the reported passenger summary and the derived one disagree."""
    reported = (
        summary.distinct()
        .groupBy("month", "city_id")
        .agg(
            F.sum("new_passengers").alias("reported_new"),
            F.sum("repeat_passengers").alias("reported_repeat"),
            F.sum("total_passengers").alias("reported_total"),
            F.lit(True).alias("__r"),
        )
    )
    derived = passenger_summary(trips).select(
        "month",
        "city_id",
        F.col("new_passengers").alias("derived_new"),
        F.col("repeat_passengers").alias("derived_repeat"),
        F.col("total_passengers").alias("derived_total"),
        F.lit(True).alias("__d"),
    )
    both = reported.join(derived, ["month", "city_id"], "full_outer")
    differs = (
        F.col("__r").isNull()
        | F.col("__d").isNull()
        | ~F.col("reported_new").eqNullSafe(F.col("derived_new"))
        | ~F.col("reported_repeat").eqNullSafe(F.col("derived_repeat"))
        | ~F.col("reported_total").eqNullSafe(F.col("derived_total"))
    )
    return both.filter(differs).select(
        "month",
        "city_id",
        "reported_new",
        "derived_new",
        "reported_repeat",
        "derived_repeat",
        "reported_total",
        "derived_total",
    )


_FIRST_TRIP_SQL = """
WITH v AS (SELECT * FROM fact_trips WHERE passenger_id IS NOT NULL AND city_id IS NOT NULL
             AND date IS NOT NULL AND trip_id IS NOT NULL),
fd AS (SELECT city_id, passenger_id, min(date) AS d FROM v GROUP BY 1, 2),
ft AS (SELECT v.city_id, v.passenger_id, min(v.trip_id) AS first_trip
       FROM v JOIN fd ON v.city_id = fd.city_id AND v.passenger_id = fd.passenger_id AND v.date = fd.d
       GROUP BY 1, 2),
l AS (
  SELECT t.*,
    CASE WHEN t.passenger_id IS NULL OR t.city_id IS NULL OR t.date IS NULL OR t.trip_id IS NULL
         THEN NULL WHEN t.trip_id = ft.first_trip THEN 'new' ELSE 'repeated' END AS derived
  FROM fact_trips t LEFT JOIN ft ON t.city_id = ft.city_id AND t.passenger_id = ft.passenger_id)
"""

CLASSIFY_TRIPS_SQL = _FIRST_TRIP_SQL + """
SELECT trip_id, date, city_id, passenger_id, derived AS passenger_type FROM l
"""

PASSENGER_TYPE_LABEL_AUDIT_SQL = _FIRST_TRIP_SQL + f"""
SELECT city_id, count(*)::BIGINT AS checked,
  count(*) FILTER (WHERE {q.ptype()} = derived)::BIGINT AS agree,
  count(*) FILTER (WHERE derived = 'new' AND {q.ptype()} = 'repeated')::BIGINT AS new_as_repeated,
  count(*) FILTER (WHERE derived = 'repeated' AND {q.ptype()} = 'new')::BIGINT AS repeated_as_new,
  count(*) FILTER (WHERE {q.ptype()} NOT IN ('new', 'repeated'))::BIGINT AS other
FROM l WHERE derived IS NOT NULL AND passenger_type IS NOT NULL GROUP BY city_id
"""

_PASSENGER_MONTHS_SQL = f"""
WITH pm AS (
  SELECT city_id, passenger_id, {q.month()} AS month, count(DISTINCT trip_id) AS trips
  FROM fact_trips WHERE passenger_id IS NOT NULL AND city_id IS NOT NULL AND date IS NOT NULL
  GROUP BY 1, 2, 3),
f AS (SELECT *, min(month) OVER (PARTITION BY city_id, passenger_id) AS first_month FROM pm)
"""

PASSENGER_SUMMARY_SQL = _PASSENGER_MONTHS_SQL + """
SELECT month, city_id, count(*) FILTER (WHERE month = first_month)::BIGINT AS new_passengers,
       count(*) FILTER (WHERE month > first_month)::BIGINT AS repeat_passengers,
       count(*)::BIGINT AS total_passengers
FROM f GROUP BY month, city_id
"""

REPEAT_TRIP_DISTRIBUTION_SQL = _PASSENGER_MONTHS_SQL + """
SELECT month, city_id, CAST(trips AS VARCHAR) || '-Trips' AS trip_count,
       count(*)::BIGINT AS repeat_passenger_count
FROM f WHERE month > first_month AND trips BETWEEN 2 AND 10 GROUP BY 1, 2, 3
"""

PASSENGER_COHORT_RETENTION_SQL = f"""
WITH pm AS (SELECT DISTINCT passenger_id, {q.month()} AS month FROM fact_trips
            WHERE passenger_id IS NOT NULL AND date IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY passenger_id) AS cohort_month FROM pm),
a AS (SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
             count(*)::BIGINT AS active_passengers FROM c GROUP BY 1, 2),
s AS (SELECT cohort_month, active_passengers AS cohort_size FROM a WHERE months_since = 0)
SELECT a.cohort_month, a.months_since, a.active_passengers, s.cohort_size,
       {q.upct("a.active_passengers", "s.cohort_size")} AS retention_pct
FROM a JOIN s ON a.cohort_month = s.cohort_month
"""

# Row order of "latest arrival wins": arrival, fare, date, then the other columns, nulls losing.
LATEST_ORDER = (
    "ingested_at DESC NULLS LAST, fare_amount DESC NULLS LAST, date DESC NULLS LAST, "
    "city_id DESC NULLS LAST, passenger_type DESC NULLS LAST, distance_travelled_km DESC NULLS LAST, "
    "passenger_rating DESC NULLS LAST, driver_rating DESC NULLS LAST, passenger_id DESC NULLS LAST"
)

_CURRENT_TRIPS_SQL = f"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id
      ORDER BY {LATEST_ORDER}) AS rn
    FROM fact_trips WHERE trip_id IS NOT NULL) WHERE rn = 1)
"""

PASSENGER_LIFETIME_STATS_SQL = _CURRENT_TRIPS_SQL + """
SELECT passenger_id, count(*)::BIGINT AS trips,
       coalesce(sum(fare_amount), 0)::DECIMAL(22,2) AS spend,
       coalesce(sum(distance_travelled_km), 0)::DECIMAL(22,2) AS distance_km,
       min(date) AS first_date, max(date) AS last_date, count(DISTINCT city_id)::BIGINT AS cities
FROM cur WHERE passenger_id IS NOT NULL GROUP BY passenger_id
"""

HEAVIEST_RIDERS_SQL = _CURRENT_TRIPS_SQL + """
, p AS (SELECT passenger_id, count(*)::BIGINT AS trips,
               coalesce(sum(fare_amount), 0)::DECIMAL(22,2) AS spend
        FROM cur WHERE passenger_id IS NOT NULL GROUP BY passenger_id)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY trips DESC, spend DESC, passenger_id) AS INTEGER) AS rank
  FROM p) WHERE rank <= 100
"""

INACTIVE_PASSENGERS_SQL = """
WITH e AS (SELECT max(date) AS end_date FROM fact_trips),
p AS (SELECT passenger_id, max(date) AS last_date, count(DISTINCT trip_id)::BIGINT AS trips
      FROM fact_trips WHERE passenger_id IS NOT NULL GROUP BY 1),
pc AS (SELECT passenger_id, city_id, count(DISTINCT trip_id) AS n FROM fact_trips
       WHERE passenger_id IS NOT NULL AND city_id IS NOT NULL GROUP BY 1, 2),
h AS (SELECT passenger_id, city_id AS home_city_id FROM (
        SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY n DESC, city_id) AS rn FROM pc)
      WHERE rn = 1)
SELECT p.passenger_id, p.last_date, CAST(e.end_date - p.last_date AS INTEGER) AS days_inactive,
       p.trips, h.home_city_id
FROM p CROSS JOIN e LEFT JOIN h ON p.passenger_id = h.passenger_id
WHERE e.end_date - p.last_date > 90
"""

TRIPS_PER_PASSENGER_HISTOGRAM_SQL = """
WITH p AS (SELECT city_id, passenger_id, count(DISTINCT trip_id)::BIGINT AS trips FROM fact_trips
           WHERE passenger_id IS NOT NULL AND city_id IS NOT NULL AND trip_id IS NOT NULL GROUP BY 1, 2)
SELECT city_id, trips, count(*)::BIGINT AS passengers FROM p GROUP BY 1, 2
"""

PASSENGER_SUMMARY_RECONCILIATION_SQL = _PASSENGER_MONTHS_SQL + """
, d AS (SELECT month, city_id, count(*) FILTER (WHERE month = first_month)::BIGINT AS dn,
               count(*) FILTER (WHERE month > first_month)::BIGINT AS dr, count(*)::BIGINT AS dt
        FROM f GROUP BY 1, 2),
r AS (SELECT month, city_id, sum(new_passengers)::BIGINT AS rn, sum(repeat_passengers)::BIGINT AS rr,
             sum(total_passengers)::BIGINT AS rt
      FROM (SELECT DISTINCT * FROM fact_passenger_summary) GROUP BY 1, 2)
SELECT coalesce(r.month, d.month) AS month, coalesce(r.city_id, d.city_id) AS city_id,
       r.rn AS reported_new, d.dn AS derived_new, r.rr AS reported_repeat, d.dr AS derived_repeat,
       r.rt AS reported_total, d.dt AS derived_total
FROM r FULL OUTER JOIN d ON r.month = d.month AND r.city_id = d.city_id
WHERE r.month IS NULL OR d.month IS NULL OR r.rn IS DISTINCT FROM d.dn
   OR r.rr IS DISTINCT FROM d.dr OR r.rt IS DISTINCT FROM d.dt
"""



FIRST_TRIP_VALUE_BY_CITY_MONTH_SQL = """
WITH f AS (
  SELECT *, row_number() OVER (
      PARTITION BY city_id, passenger_id
      ORDER BY date, trip_id, fare_amount NULLS FIRST, distance_travelled_km NULLS FIRST) AS rn
  FROM fact_trips
  WHERE passenger_id IS NOT NULL AND city_id IS NOT NULL AND date IS NOT NULL AND trip_id IS NOT NULL)
SELECT city_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*)::BIGINT AS new_passengers,
       CASE WHEN count(fare_amount) <> 0 THEN CAST(sum(fare_amount) AS DOUBLE) / count(fare_amount) END
         AS avg_first_fare,
       CASE WHEN count(distance_travelled_km) <> 0
            THEN CAST(sum(distance_travelled_km) AS DOUBLE) / count(distance_travelled_km) END
         AS avg_first_distance_km
FROM f WHERE rn = 1 GROUP BY 1, 2
"""
