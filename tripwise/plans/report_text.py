"""Every percentage and share of the trip and passenger reports, as display text.

The reports return numbers; people read them as the source printed them. This
report lists, per report row and measure, the number beside its text in the
source's format, in long form: ``report``, ``row_key`` (the row's identifying
fields joined with ``|``), ``measure``, ``value`` and ``text``.

Formats, by report: the trip type shares are grouped with two places; monthly
revenue growth drops trailing zeros and has no sign; every other share prints
six significant digits with a percent sign, which the per-city fare summary
separates with a space.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions.text import fixed_2, grouped_2, six_digits, trim_zeros, with_percent
from tripwise.plans import kpis, retention, revenue, targets


def _g_pct(x: Column) -> Column:
    return with_percent(six_digits(x))


def _g_pct_spaced(x: Column) -> Column:
    return with_percent(six_digits(x), space=True)


def _long(
    report: str,
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    fmt: Callable[[Column], Column],
) -> DataFrame:
    key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    entries = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col(m).cast("double").alias("value"),
                    fmt(F.col(m)).alias("text"),
                )
                for m in measures
            ]
        )
    )
    return df.select(F.lit(report).alias("report"), key.alias("row_key"), entries.alias("e")).select(
        "report", "row_key", "e.measure", "e.value", "e.text"
    )


def formatted_report_text(trips: DataFrame, city: DataFrame, summary: DataFrame) -> DataFrame:
    parts = [
        _long(
            "trip_type_share",
            kpis.trip_type_share(trips),
            [],
            ["new_trip_pct", "repeated_trip_pct"],
            grouped_2,
        ),
        _long(
            "monthly_revenue_growth",
            revenue.monthly_revenue_growth(trips),
            ["month"],
            ["growth_pct"],
            trim_zeros,
        ),
        _long(
            "city_fare_trip_summary",
            revenue.city_fare_trip_summary(trips, city),
            ["city_name"],
            ["trip_share_pct"],
            _g_pct_spaced,
        ),
        _long(
            "peak_revenue_month",
            revenue.peak_revenue_month(trips, city),
            ["city_name", "month"],
            ["revenue_share_pct"],
            _g_pct,
        ),
        _long(
            "repeat_rate_by_city_month",
            retention.repeat_rate_by_city_month(summary, city),
            ["city_name", "month"],
            ["month_rate_pct", "city_rate_pct"],
            _g_pct,
        ),
        _long(
            "top_bottom_cities_by_repeat_rate",
            retention.top_bottom_cities_by_repeat_rate(summary, city),
            ["city_name", "position"],
            ["repeat_rate_pct"],
            _g_pct,
        ),
        _long(
            "repeat_rate_extreme_months",
            retention.repeat_rate_extreme_months(summary, city),
            ["month", "position"],
            ["repeat_rate_pct"],
            _g_pct,
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def target_report_text(
    trips: DataFrame,
    city: DataFrame,
    trip_targets: DataFrame,
    new_passenger_targets: DataFrame,
    rating_targets: DataFrame,
    distribution: DataFrame,
) -> DataFrame:
    """Every percentage of the target and repeat-frequency reports as display text.

    ``report``, ``city`` and ``item`` (a month, a trip-count bucket or nothing) name the
    percentage. Attainments drop trailing zeros, the per-month ones and the rating status
    at six significant digits; the buckets of the wide report show six digits of the
    unrounded share, and those of the long one always two places.
    """

    def two_places(x: Column) -> Column:
        # By way of the shortest decimal text of the double, so that halves round up.
        return F.round(x.cast("decimal(38,16)"), 2)

    def texts(report: str, df: DataFrame, fmt: Callable[[Column], Column], item: Column | None = None, value: str = "attainment_pct") -> DataFrame:
        name = F.lit("") if item is None else item
        return df.select(F.lit(report).alias("report"), F.col(df.columns[0]).alias("city"), name.alias("item"), with_percent(fmt(F.col(value))).alias("text"))

    def rounded(x: Column) -> Column:
        return six_digits(two_places(x))

    month = F.date_format("month", "yyyy-MM")
    wide = retention.repeat_frequency_pivot(distribution, city)
    buckets = [F.struct(F.lit(b).alias("item"), F.col(f"trips_{i}_pct").alias("pct")) for i, b in enumerate(retention.BUCKETS, start=2)]
    parts = [
        texts("trip_target_attainment", targets.trip_target_attainment(trips, trip_targets), trim_zeros),
        texts("new_passenger_target_attainment", targets.new_passenger_target_attainment(trips, new_passenger_targets), trim_zeros),
        texts("rating_target_attainment", targets.rating_target_attainment(trips, rating_targets), trim_zeros),
        texts("city_month_target_performance", targets.city_month_target_performance(trips, city, trip_targets), rounded, month),
        texts("monthly_trip_target_status", targets.monthly_trip_target_status(trips, trip_targets), rounded, month),
        texts("monthly_new_passenger_status", targets.monthly_new_passenger_status(trips, distribution), rounded, month),
        texts("rating_target_status", targets.rating_target_status(trips, rating_targets), rounded),
        texts("repeat_frequency_pivot", wide.select("city_name", F.inline(F.array(*buckets))), six_digits, F.col("item"), "pct"),
        texts("repeat_frequency_share", retention.repeat_frequency_share(distribution, city), fixed_2, F.col("trip_count"), "city_share_pct"),
    ]
    return reduce(DataFrame.unionByName, parts)


# Formats of the statement below: at most two places, six digits of two places, six digits, two places.
_TRIMMED = "regexp_replace(regexp_replace(CAST(round(CAST({} AS DECIMAL(38,12)), 2) AS DECIMAL(38,2))::VARCHAR, '0+$', ''), '\\.$', '')"
_ROUNDED = "printf('%.6g', round(CAST({} AS DECIMAL(38,12)), 2)::DOUBLE)"
_SIX = "printf('%.6g', {}::DOUBLE)"
_FIXED = "CAST({} AS DECIMAL(38,2))::VARCHAR"


def _texts_sql(report: str, sql: str, city: str, item: str, form: str, value: str = "attainment_pct") -> str:
    return f"SELECT '{report}' AS report, {city} AS city, {item} AS item, coalesce({form.format(value)}, '') || '%' AS text FROM ({sql})"


_MONTH = "strftime(month, '%Y-%m')"
TARGET_REPORT_TEXT_SQL = "\nUNION ALL\n".join(
    [
        _texts_sql("trip_target_attainment", targets.TRIP_TARGET_ATTAINMENT_SQL, "city_id", "''", _TRIMMED),
        _texts_sql("new_passenger_target_attainment", targets.NEW_PASSENGER_TARGET_ATTAINMENT_SQL, "city_id", "''", _TRIMMED),
        _texts_sql("rating_target_attainment", targets.RATING_TARGET_ATTAINMENT_SQL, "city_id", "''", _TRIMMED),
        _texts_sql("city_month_target_performance", targets.CITY_MONTH_TARGET_PERFORMANCE_SQL, "city_name", _MONTH, _ROUNDED),
        _texts_sql("monthly_trip_target_status", targets.MONTHLY_TRIP_TARGET_STATUS_SQL, "city_id", _MONTH, _ROUNDED),
        _texts_sql("monthly_new_passenger_status", targets.MONTHLY_NEW_PASSENGER_STATUS_SQL, "city_id", _MONTH, _ROUNDED),
        _texts_sql("rating_target_status", targets.RATING_TARGET_STATUS_SQL, "city_id", "''", _ROUNDED),
        *[
            _texts_sql("repeat_frequency_pivot", retention.REPEAT_FREQUENCY_PIVOT_SQL, "city_name", f"'{b}'", _SIX, f"trips_{i}_pct")
            for i, b in enumerate(retention.BUCKETS, start=2)
        ],
        _texts_sql("repeat_frequency_share", retention.REPEAT_FREQUENCY_SHARE_SQL, "city_name", "trip_count", _FIXED, "city_share_pct"),
    ]
)
