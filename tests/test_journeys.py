"""Connections, shared itineraries and orders that no single SQL statement states, against plain Python."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from helpers import legs_df, rows_of
from pyspark.sql import functions as F

from wayfare import jobs
from wayfare.operators import itineraries, routes


def first_arrivals(flights, start):
    """For every day of leaving, follow all flights in date order."""
    days = [d for *_, d in flights]
    out = []
    for n in range((max(days) - min(days)).days + 1):
        leave = min(days) + timedelta(n)
        arrived = {start: leave}
        for day in sorted({d for d in days if d >= leave}):
            changed = True
            while changed:
                changed = False
                for origin, destination, d in flights:
                    if d == day and origin in arrived and destination is not None and destination not in arrived:
                        arrived[destination] = day
                        changed = True
        out += [(leave, country, day) for country, day in arrived.items() if country != start]
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_earliest_arrival_follows_flights_in_date_order(spark, seed):
    draw = random.Random(seed)
    places = ["uk", "fr", "de", "us", "cn", "jp", None]
    flights = [(draw.choice(places), draw.choice(places), date(2019, 1, 1) + timedelta(draw.randrange(40))) for _ in range(45)]
    legs = legs_df(spark, [(1, n, o, d, day.isoformat()) for n, (o, d, day) in enumerate(flights)])
    assert sorted(rows_of(routes.earliest_arrival(legs, "uk"))) == first_arrivals(flights, "uk")


def test_nowhere_to_go(spark):
    assert rows_of(routes.earliest_arrival(legs_df(spark, []))) == []
    assert rows_of(routes.earliest_arrival(legs_df(spark, [(1, 1, "fr", "de", "2019-01-01")]))) == []


def shared_itineraries(visits, least):
    """Every part of three or more visits, counted by passenger."""
    travelled = defaultdict(set)
    for passenger, stops in visits.items():
        for a in range(len(stops)):
            for b in range(a + 3, len(stops) + 1):
                if None not in stops[a:b]:
                    travelled[tuple(stops[a:b])].add(passenger)
    return {part: len(who) for part, who in travelled.items() if len(who) >= least}


def test_frequent_itineraries(spark):
    draw = random.Random(5)
    rows, visits = [], defaultdict(list)
    for passenger in range(60):
        for day in range(1, draw.randrange(3, 9)):
            origin, destination = (draw.choice(["uk", "fr", "us", None, " UK "]) for _ in "od")
            rows += [(passenger, day, origin, destination, f"2019-03-{day:02d}")] * draw.choice([1, 1, 3])
            for stop in (origin, destination):
                stop = stop and stop.strip().lower()
                if not visits[passenger] or visits[passenger][-1] != stop:
                    visits[passenger].append(stop)
    for share, least in ((0.01, 2), (0.2, 12)):
        found = rows_of(itineraries.frequent_itineraries(legs_df(spark, rows), min_share=share))
        assert {tuple(part): n for part, n in found} == shared_itineraries(visits, least)
        assert len(found) == len({tuple(part) for part, _ in found}) > 0
    assert rows_of(itineraries.frequent_itineraries(legs_df(spark, []))) == []


def test_run_in_the_callers_own_order(spark):
    # Flown by date the stops are fr us uk de; by sequence number uk de fr us.
    legs = legs_df(spark, [(1, 7, "fr", "us", "2019-01-01"), (1, 5, "uk", "de", "2019-01-02")])
    legs = legs.withColumn("seq", -F.dayofmonth("flight_date"))
    assert rows_of(itineraries.longest_run_avoiding(legs, "uk")) == [(1, 2)]
    assert rows_of(itineraries.longest_run_avoiding(legs, "uk", order_by=["seq"])) == [(1, 3)]


def test_callers_order_holds_for_a_passenger_with_most_rows(spark):
    draw = random.Random(9)
    rows = []
    for seq in range(3000):
        passenger = 1 if draw.random() < 0.8 else draw.randrange(2, 20)
        day = f"2019-{draw.randrange(1, 13):02d}-01"
        rows.append((passenger, draw.randrange(50), draw.choice(["uk", "fr", "us"]), draw.choice(["de", "fr", "us"]), day, seq, draw.randrange(3)))
    expected = {}
    for passenger in {r[0] for r in rows}:
        best = run = 0
        last = object()
        for _, _, origin, destination, *_ in sorted((r for r in rows if r[0] == passenger), key=lambda r: (r[6], r[5])):
            for stop in (origin, destination):
                if stop != last:
                    run = 0 if stop == "uk" else run + 1
                    best = max(best, run)
                last = stop
        expected[passenger] = best
    legs = spark.createDataFrame(
        rows, "passenger_id long, flight_id long, origin string, destination string, flight_date string, seq int, part int"
    )
    assert dict(rows_of(itineraries.longest_run_avoiding(legs, "uk", order_by=["part", "seq"]))) == expected


def test_jobs_read_whole_tables(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    arrivals = rows_of(jobs.earliest_arrival(spark, tables))
    assert len({(leave, country) for leave, country, _ in arrivals}) == len(arrivals) > 0
    assert all(leave <= arrival and country != "uk" for leave, country, arrival in arrivals)
