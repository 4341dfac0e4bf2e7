"""The skew-handling paths give the same answers as the direct computation."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from helpers import legs_df, rows_of
from pyspark.sql import Window
from pyspark.sql import functions as F

from wayfare.operators import companions, graph, itineraries, sequences
from wayfare.operators.sequences import carry_before, explode_count, top_k_per_group


def _random_legs(seed: int, n: int = 600):
    rnd = random.Random(seed)
    countries = ["uk", "fr", "de", None, "UK", " us"]
    rows = []
    for _ in range(n):
        p = rnd.choice([1, 2, 3, 4, 5, 6, 7, 8, 9999])
        f = rnd.randint(1, 25)
        rows.append((p, f, rnd.choice(countries), rnd.choice(countries), f"2023-{rnd.randint(1, 3):02d}-{rnd.randint(1, 28)}"))
    rows += rows[:40]
    return rows


def test_salted_pairs_equal_plain_pairs(spark):
    legs = legs_df(spark, _random_legs(1))
    plain = sorted(rows_of(companions.pair_counts(legs)))
    salted = sorted(rows_of(companions.pair_counts(legs, bucket_size=2)))
    assert plain == salted


def test_salted_edge_list_equals_plain_edge_list(spark):
    legs = legs_df(spark, _random_legs(2, 200))
    plain = sorted(rows_of(companions.co_passenger_pairs(legs)))
    salted = sorted(rows_of(companions.co_passenger_pairs(legs, bucket_size=3)))
    assert plain == salted


def _brute_pairs(rows):
    by_flight = {}
    for r in rows:
        by_flight.setdefault(r[1], []).append(r)
    counts = {}
    for rs in by_flight.values():
        for i in range(len(rs)):
            for j in range(i + 1, len(rs)):
                a, b = sorted((rs[i][0], rs[j][0]))
                counts[(a, b)] = counts.get((a, b), 0) + 1
    return counts


def test_pair_counts_equal_a_brute_force_loop(spark):
    rows = _random_legs(3)
    got = {(a, b): c for a, b, c in rows_of(companions.pair_counts(legs_df(spark, rows)))}
    assert got == _brute_pairs(rows)


def _brute_visits(rows):
    from datetime import date

    def day(t):
        y, m, d = (int(x) for x in t.split("-"))
        return date(y, m, d)

    def key(r):
        return (day(r[4]), r[1], (r[2] is not None, r[2] or ""), (r[3] is not None, r[3] or ""))

    out = {}
    for p in {r[0] for r in rows}:
        stops = []
        for r in sorted((r for r in rows if r[0] == p), key=key):
            for s in (r[2], r[3]):
                if not stops or stops[-1] != s:
                    stops.append(s)
        out[p] = stops
    return out


def test_visits_equal_a_brute_force_walk(spark):
    rows = _random_legs(4)
    got = {}
    for p, n, c in sorted(rows_of(itineraries.passenger_visits(legs_df(spark, rows))), key=lambda r: (r[0], r[1])):
        got.setdefault(p, []).append(c)
    assert got == _brute_visits(rows)


def test_longest_runs_equal_a_brute_force_walk(spark):
    rows = _random_legs(5)
    visits = _brute_visits(rows)
    legs = legs_df(spark, rows)
    for country in ["uk", "fr", "UK"]:
        expected = {}
        for p, stops in visits.items():
            best = run = 0
            for s in stops:
                run = 0 if s == country else run + 1
                best = max(best, run)
            expected[p] = best
        assert dict(rows_of(itineraries.longest_run_avoiding_country(legs, country))) == expected
    each = {(p, c): r for p, c, r in rows_of(itineraries.longest_run_avoiding_each_country(legs))}
    for (p, c), r in each.items():
        best = run = 0
        for s in visits[p]:
            run = 0 if s == c else run + 1
            best = max(best, run)
        assert r == best


def test_only_busy_passengers_are_split_by_day(spark, monkeypatch):
    rows = _random_legs(5)
    counts = Counter(r[0] for r in rows)
    limit = sorted(counts.values())[4]
    monkeypatch.setattr(graph, "HOT_ROWS", limit)
    legs = legs_df(spark, rows)
    buckets = Counter(p for p, _ in itineraries.shaped_items(legs).select("passenger_id", "bucket").distinct().collect())
    assert all((buckets[p] > 1) == (n > limit) for p, n in counts.items())
    visits = sorted(rows_of(itineraries.passenger_visits(legs)), key=lambda r: r[:2])
    assert {p: [c for q, _, c in visits if q == p] for p in counts} == _brute_visits(rows)


def test_carry_before_equals_a_single_window(spark):
    rnd = random.Random(6)
    rows = [(rnd.randint(1, 3), rnd.randint(1, 5), i, rnd.choice([None, "a", "b"]), rnd.randint(0, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, bucket long, o long, v string, x long")
    got = carry_before(
        df, ["k"], "bucket", ["o"], previous={"p": F.col("v")}, sums={"s": F.col("x")}, maxes={"m": F.col("x")}
    ).select("k", "o", F.col("p.v").alias("pv"), F.col("p").isNull().alias("first"), "s", "m")
    w = Window.partitionBy("k").orderBy("bucket", "o")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "k",
        "o",
        F.lag("v").over(w).alias("pv"),
        (F.row_number().over(w) == 1).alias("first"),
        F.coalesce(F.sum("x").over(before), F.lit(0)).alias("s"),
        F.max("x").over(before).alias("m"),
    )
    assert sorted(rows_of(got)) == sorted(rows_of(want))


def test_top_k_per_group_equals_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(1, 3), i, rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "g long, id long, v long")
    order = [F.desc("v"), F.asc("id")]
    got = top_k_per_group(df.repartition(5), ["g"], order, 4)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 4")
    assert sorted(rows_of(got.select("g", "id", "v", "rank"))) == sorted(rows_of(want))


def test_keep_best_leaves_the_first_rows_of_every_group(spark, monkeypatch):
    monkeypatch.setattr(sequences, "BEST_AT_ONCE", 40)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    rnd = random.Random(9)
    rows = [(rnd.randint(-1, 3), rnd.randint(0, 9) / 4, i) for i in range(700)]
    one = spark.createDataFrame(rows, "g long, score double, id long").coalesce(1)
    got = sequences.keep_best(one, "g", "score", "id", 4).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = [r for g in range(-1, 4) for r in sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:4]]
    assert sorted(map(tuple, got)) == sorted(want)


def test_explode_count_splits_large_counts(spark):
    df = spark.createDataFrame([(1, 3), (2, 10_000), (3, 0)], "k long, n long")
    got = explode_count(df, "n", "i", chunk=64)
    assert got.count() == 10_003
    assert got.where("k = 2").agg(F.countDistinct("i"), F.min("i"), F.max("i")).first() == (10_000, 0, 9_999)


def test_trios_on_one_large_flight_equal_a_brute_force_loop(spark, monkeypatch):
    monkeypatch.setattr(graph, "HOT_ROWS", 3)
    rnd = random.Random(8)
    flown = {(p, f) for p in range(14) for f in range(4) if f == 0 or rnd.random() < 0.6}
    expected = Counter(trio for f in range(4) for trio in combinations(sorted(p for p, g in flown if g == f), 3))
    rows = [(p, f, "pt", "ma", "2020-01-02") for p, f in flown]
    got = rows_of(companions.frequent_trios(legs_df(spark, rows + rows[:9]), more_than=2))
    assert sorted(got) == sorted((*trio, n) for trio, n in expected.items() if n > 2)
    assert got
