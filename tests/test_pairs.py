"""Pairs of passengers are added up block by block, whatever the size of flights and blocks."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from wayfare.operators.companions import pair_totals

START = date(2023, 1, 1)


def _rows(seed: int) -> list[tuple]:
    """Flights of up to 60 passengers, one of whom is on all of them, over two years."""
    rnd = random.Random(seed)
    rows = []
    for flight in range(40):
        for passenger in {-7, *rnd.sample(range(1 << 33, (1 << 33) + 90), rnd.choice([1, 5, 60]))}:
            first = rnd.randint(0, 300)
            rows.append((2023 + flight % 2, flight // 2, passenger, rnd.choice([1, 1, 1, 3]), first, first + rnd.randint(0, 2)))
    return rows


def _expected(rows: list[tuple]) -> dict[tuple, tuple]:
    flights, found = defaultdict(list), defaultdict(list)
    for year, flight, *row in rows:
        flights[year, flight].append(row)
    for (year, _), there in flights.items():
        for a in there:
            for b in there:
                if a[0] < b[0]:
                    found[year, a[0], b[0]].append((a[1] * b[1], a[2], b[3]))
    return {k: (len(v), sum(w for w, _, _ in v), *(f(x[i] for x in v) for i in (1, 2) for f in (min, max))) for k, v in found.items()}


@pytest.mark.parametrize("bucket_size", [2, 128])
def test_pairs_are_added_up_per_year_with_their_days(spark, bucket_size):
    rows = _rows(1)
    dated = [(*r[:4], *(START + timedelta(d) for d in r[4:])) for r in rows]
    groups = spark.createDataFrame(dated, "year int, flight_id long, passenger_id long, n long, first_day date, last_day date")
    totals = pair_totals(groups, ["year", "flight_id"], per=["year"], with_days=True, bucket_size=bucket_size, include_self=False)
    got = [(tuple(r)[:3], (*tuple(r)[3:5], *((d - START).days for d in tuple(r)[5:]))) for r in totals.collect()]
    assert len(got) == len(dict(got)) and dict(got) == _expected(rows)


@pytest.mark.parametrize("bucket_size", [2, 128])
def test_traits_of_passengers_come_along_with_their_pairs(spark, bucket_size):
    rows = [(f, p, n, p * 3, -p) for _, f, p, n, *_ in _rows(3)]
    groups = spark.createDataFrame(rows, "flight_id long, passenger_id long, n long, a long, b long").dropDuplicates(["flight_id", "passenger_id"])
    totals = pair_totals(groups, traits=["a", "b"], bucket_size=bucket_size, include_self=False)
    got = totals.select("passenger_id_1", "passenger_id_2", "a_1", "a_2", "b_1", "b_2").collect()
    assert got and all(tuple(r) == (r[0], r[1], r[0] * 3, r[1] * 3, -r[0], -r[1]) for r in got)
