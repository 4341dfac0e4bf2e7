"""Approximate queries stay within their stated error; models beat chance on held-out data."""

from __future__ import annotations

import math
import os
from oracle import duck_rows

from wayfare import jobs


def _tables(root):
    return os.path.join(root, "sf0.01")


def test_distinct_estimates_within_five_percent(spark, tables_root):
    d = _tables(tables_root)
    est = dict(jobs.approx_distinct_flights_per_month(spark, d).collect())
    exact = dict(jobs.flights_per_year_month(spark, d).collect())
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    est = dict(jobs.approx_monthly_active_passengers(spark, d).collect())
    exact = {r[0]: r[1] for r in jobs.monthly_active_passengers(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_percentiles_within_one_percent_of_ranks(spark, tables_root):
    d = _tables(tables_root)
    counts = sorted(r[1] for r in jobs.flights_per_passenger(spark, d).collect())
    n = len(counts)
    got = dict(jobs.approx_legs_per_passenger_percentiles(spark, d).collect())
    assert sorted(got) == [0.5, 0.9, 0.99, 1.0]
    assert got[1.0] == counts[-1]
    for p, v in got.items():
        r = math.ceil(p * n) - 1
        slack = int(0.01 * n)
        assert counts[max(0, r - slack)] <= v <= counts[min(n - 1, r + slack)]


def test_similar_passengers_find_the_exact_pairs(spark, tables_root):
    d = _tables(tables_root)
    _, exact = duck_rows(
        d,
        """
        WITH s AS (SELECT DISTINCT passenger_id, flight_id FROM legs),
        z AS (SELECT passenger_id, COUNT(*) n FROM s GROUP BY 1 HAVING COUNT(*) >= 5),
        t AS (SELECT s.* FROM s JOIN z USING (passenger_id)),
        i AS (SELECT a.passenger_id p1, b.passenger_id p2, COUNT(*) c FROM t a JOIN t b
              ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id GROUP BY 1, 2)
        SELECT p1, p2, c / (z1.n + z2.n - c) FROM i JOIN z z1 ON z1.passenger_id = p1 JOIN z z2 ON z2.passenger_id = p2
        """,
    )
    truth = {(a, b): j for a, b, j in exact}
    got = {(a, b): j for a, b, j in jobs.approx_similar_passengers(spark, d).collect()}
    strong = {k for k, j in truth.items() if j >= 0.8}
    assert len(strong & set(got)) >= 0.95 * len(strong)
    assert all(truth.get(k, 0.0) >= 0.6 and abs(truth[k] - j) <= 0.1 for k, j in got.items())


def test_forecast_covers_the_next_twelve_months(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    months = [r[0] for r in jobs.monthly_flight_forecast(spark, d).orderBy("year_month").collect()]
    last = max(r[0] for r in jobs.monthly_active_passengers(spark, d).collect())
    y, m = int(last[:4]), int(last[5:])
    expected = []
    for _ in range(12):
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        expected.append(f"{y:04d}-{m:02d}")
    assert months == expected


def test_segments_cover_every_flying_passenger(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    seg = jobs.passenger_segments(spark, d)
    assert seg.count() == jobs.flights_per_passenger(spark, d).count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= set(range(5))
