"""Approximate aggregates against exact brute-force answers within their stated bounds."""

import pytest

from tests.conftest import tables_dir
from tests.oracle import duck
from tripwise import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_passengers_within_bounds(spark, folder):
    d = tables_dir(folder)
    got = {
        (r.city_id, str(r.month)): r.passengers
        for r in jobs.approx_distinct_passengers_city_month(spark, d).collect()
    }
    exact = duck(d).execute(
        "SELECT city_id, CAST(date_trunc('month', date) AS DATE)::VARCHAR, "
        "count(DISTINCT passenger_id) FROM fact_trips "
        "WHERE city_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    close = 0
    for city, month, n in exact:
        est = got[(city, month)]
        if n < 100:
            assert abs(est - n) <= 2, (city, month, est, n)
        if abs(est - n) <= 0.05 * n:
            close += 1
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fare_quantiles_within_rank_bounds(spark, folder):
    d = tables_dir(folder)
    con = duck(d)
    rows = jobs.approx_fare_quantiles_by_city(spark, d).collect()
    n_cities = con.execute(
        "SELECT count(DISTINCT city_id) FROM fact_trips "
        "WHERE city_id IS NOT NULL AND fare_amount IS NOT NULL"
    ).fetchone()[0]
    assert len(rows) == n_cities
    for r in rows:
        fares = [
            f for (f,) in con.execute(
                "SELECT fare_amount FROM fact_trips WHERE city_id = ? AND fare_amount IS NOT NULL "
                "ORDER BY fare_amount", [r.city_id]
            ).fetchall()
        ]
        n = len(fares)
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            v = getattr(r, name)
            assert v in set(fares), (r.city_id, name, v)
            lo = sum(1 for f in fares if f < v)
            hi = sum(1 for f in fares if f <= v)
            target = p * n
            # Some rank of v among the sorted fares lies within 1% of the count of the exact rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.city_id, name, v, lo, hi, target)
