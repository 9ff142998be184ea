"""Trip forecast, fare estimate and repeat propensity: exact recovery and held-out accuracy."""

import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tripwise import jobs
from tripwise.sources.tables import read_table


def _month(i):
    return dt.date(2023 + (i // 12), i % 12 + 1, 1)


def _trip(n, day, city, km=Decimal("1.00"), fare=Decimal("10.00"), pid=None, pr=5, dr=5):
    return (f"T{n}", day, city, "new", km, fare, pr, dr, pid, dt.datetime.combine(day, dt.time(12)))


def test_forecast_beats_naive_on_held_out_month(spark):
    out = jobs.monthly_trip_forecast(spark, tables_dir("sf0.01")).collect()
    err = [abs(r["holdout_forecast"] - r["holdout_trips"]) for r in out if r["holdout_trips"]]
    naive = [abs(r["holdout_naive"] - r["holdout_trips"]) for r in out if r["holdout_trips"]]
    assert len(err) >= 30
    assert sum(err) < sum(naive)


def test_fare_model_beats_city_median_on_held_out_trips(spark):
    out = jobs.fare_estimate_model(spark, tables_dir("sf0.01"))
    assert out.count() == read_table(spark, tables_dir("sf0.01"), "fact_trips").count()
    median = out.filter("sample = 'train'").groupBy("city_id").agg(
        F.percentile_approx("fare_amount", 0.5).cast("double").alias("median")
    )
    held = out.filter("sample = 'holdout' AND fare_amount IS NOT NULL").join(median, "city_id")
    errors = held.agg(
        F.percentile_approx(F.abs(F.col("estimated_fare") - F.col("fare_amount")), 0.5).alias("m"),
        F.percentile_approx(F.abs(F.col("median") - F.col("fare_amount")), 0.5).alias("b"),
    ).first()
    assert errors["m"] < 0.5 * float(errors["b"])


def _brute_force_outcomes(trips: pd.DataFrame, window: int) -> dict:
    t = trips.dropna(subset=["passenger_id", "city_id", "date"])
    end = t["date"].max()
    out = {}
    for (city, pid), g in t.groupby(["city_id", "passenger_id"]):
        first = g["date"].min()
        same_day = set(g.loc[g["date"] == first, "trip_id"].fillna(""))
        later = [d for d in g["date"] if d > first]
        again = len(same_day) > 1 or any((d - first).days <= window for d in later)
        known = (end - first).days >= window
        out[(city, int(pid))] = (first, float(again) if known else None)
    return out


def test_propensity_ranks_held_out_passengers(spark):
    out = jobs.repeat_passenger_propensity(spark, tables_dir("sf0.01"))
    held = out.filter("sample = 'holdout'")
    assert held.count() > 500
    auc = BinaryClassificationEvaluator(rawPredictionCol="propensity", labelCol="rode_again").evaluate(held)
    assert auc > 0.65
    assert out.filter("propensity IS NULL OR propensity < 0 OR propensity > 1").count() == 0
