"""Declared schemas of the warehouse tables.

The tables are read with these schemas rather than inferred ones, so a file whose
columns drift fails at the scan instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FACT_TRIPS = _schema(
    ("trip_id", StringType()),
    ("date", DateType()),
    ("city_id", StringType()),
    ("passenger_type", StringType()),
    ("distance_travelled_km", MONEY),
    ("fare_amount", MONEY),
    ("passenger_rating", IntegerType()),
    ("driver_rating", IntegerType()),
    ("passenger_id", LongType()),
    ("ingested_at", TimestampType()),
)

TRIP_LANDING = _schema(
    ("trip_id", StringType()),
    ("trip_date", StringType()),
    ("city_id", StringType()),
    ("passenger_type", StringType()),
    ("distance_km", StringType()),
    ("fare_amount", StringType()),
    ("passenger_rating", StringType()),
    ("driver_rating", StringType()),
    ("passenger_id", StringType()),
    ("source_file", StringType()),
    ("line_number", LongType()),
    ("received_at", TimestampType()),
)

DRIVER_LOG = _schema(
    ("trip_id", StringType()),
    ("driver_id", LongType()),
    ("city_id", StringType()),
    ("pickup_at", TimestampType()),
    ("dropoff_at", TimestampType()),
)

DIM_CITY = _schema(("city_id", StringType()), ("city_name", StringType()))

DIM_DATE = _schema(
    ("date", DateType()),
    ("start_of_month", DateType()),
    ("month_name", StringType()),
    ("day_type", StringType()),
)

MONTHLY_TARGET_TRIPS = _schema(
    ("month", DateType()),
    ("city_id", StringType()),
    ("total_target_trips", LongType()),
)

MONTHLY_TARGET_NEW_PASSENGERS = _schema(
    ("month", DateType()),
    ("city_id", StringType()),
    ("target_new_passengers", LongType()),
)

CITY_TARGET_PASSENGER_RATING = _schema(
    ("city_id", StringType()),
    ("target_avg_passenger_rating", DecimalType(4, 2)),
)

FACT_PASSENGER_SUMMARY = _schema(
    ("month", DateType()),
    ("city_id", StringType()),
    ("new_passengers", LongType()),
    ("repeat_passengers", LongType()),
    ("total_passengers", LongType()),
)

DIM_REPEAT_TRIP_DISTRIBUTION = _schema(
    ("month", DateType()),
    ("city_id", StringType()),
    ("trip_count", StringType()),
    ("repeat_passenger_count", LongType()),
)

# Every table the reports read, by its warehouse name.
TABLE_SCHEMAS: dict[str, StructType] = {
    "fact_trips": FACT_TRIPS,
    "trip_landing": TRIP_LANDING,
    "driver_log": DRIVER_LOG,
    "dim_city": DIM_CITY,
    "dim_date": DIM_DATE,
    "monthly_target_trips": MONTHLY_TARGET_TRIPS,
    "monthly_target_new_passengers": MONTHLY_TARGET_NEW_PASSENGERS,
    "city_target_passenger_rating": CITY_TARGET_PASSENGER_RATING,
    "fact_passenger_summary": FACT_PASSENGER_SUMMARY,
    "dim_repeat_trip_distribution": DIM_REPEAT_TRIP_DISTRIBUTION,
}

# The small reference tables that arrive as CSV files with a header.
REFERENCE_TABLES = (
    "dim_city",
    "dim_date",
    "monthly_target_trips",
    "monthly_target_new_passengers",
    "city_target_passenger_rating",
    "fact_passenger_summary",
    "dim_repeat_trip_distribution",
)
