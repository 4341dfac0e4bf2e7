"""Merging the ids of one person."""

from __future__ import annotations

import random
import tempfile
from collections import Counter
from itertools import combinations

from helpers import legs_df, passengers_df, rows_of

from wayfare.plans.merging import merge_duplicate_passengers


def _brute_force(legs, people) -> dict[int, int]:
    """Merge any two persons with a common name and flight until there are none."""
    persons = {p[0]: ({p[0]}, set(), set()) for p in people}
    for pid, first, last in people:
        if first and last and first.strip() and last.strip():
            persons[pid][1].add((first.strip().lower(), last.strip().lower()))
    for pid, flight, *_ in legs:
        if pid in persons:
            persons[pid][2].add(flight)
    while True:
        found = next(((a, b) for a, b in combinations(sorted(persons), 2) if persons[a][1] & persons[b][1] and persons[a][2] & persons[b][2]), None)
        if found is None:
            return {pid: person for person, (ids, _, _) in persons.items() for pid in ids}
        for mine, theirs in zip(persons[found[0]], persons.pop(found[1])):
            mine |= theirs


def _merge(spark, legs, people):
    path = tempfile.mkdtemp(prefix="wayfare-test-")
    report = rows_of(merge_duplicate_passengers(spark, legs, people, path))
    return report, spark.read.parquet(f"{path}/legs.parquet"), spark.read.parquet(f"{path}/passengers.parquet")


def test_pooled_names_and_flights_reveal_more_ids_of_a_person(spark):
    # People made up for this test. 1 and 2 meet as Runa Vik on flight 10; only together do they
    # have both the name Runa Lund and flight 20, as 3 has. 4 shares a name but no flight, 5 a flight but no name.
    people = [(1, "Runa", "Vik"), (1, "Runa", "Lund"), (2, " RUNA", "vik "), (3, "runa", "Lund"), (3, "runa", "Lund"), (4, "Runa", "Vik"), (5, "Ebbe", None)]
    flights = [(1, 10), (2, 10), (2, 10), (2, 20), (3, 20), (4, 30), (5, 10), (9, 20)]
    legs = legs_df(spark, [(p, f, "pt", "ma", "2020-01-02") for p, f in flights])
    report, new_legs, new_people = _merge(spark, legs, passengers_df(spark, people))
    assert sorted(report) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    assert Counter(r[:2] for r in rows_of(new_legs)) == {(1, 10): 3, (1, 20): 2, (4, 30): 1, (5, 10): 1, (9, 20): 1}
    assert Counter(r[:3] for r in rows_of(new_people))[(1, "runa", "Lund")] == 2
    again, same_legs, _ = _merge(spark, new_legs, new_people)
    assert all(pid == person and n == 1 for pid, person, n in again)
    assert Counter(rows_of(same_legs)) == Counter(rows_of(new_legs))


def test_random_people_merge_as_by_brute_force(spark):
    rng = random.Random(4)
    people = [(rng.randrange(60), rng.choice("abcdefgh"), rng.choice(["x", "y", "X ", None, ""])) for _ in range(80)]
    legs = [(rng.randrange(65), rng.randrange(30), "pt", "ma", "2020-01-02") for _ in range(110)]
    expected = _brute_force(legs, people)
    sizes = Counter(expected.values())
    assert max(sizes.values()) > 2
    report, *_ = _merge(spark, legs_df(spark, legs), passengers_df(spark, people))
    assert sorted(report) == sorted((pid, person, sizes[person]) for pid, person in expected.items())


def test_no_people_or_flights_merge_nothing(spark):
    assert _merge(spark, legs_df(spark, []), passengers_df(spark, []))[0] == []
    assert _merge(spark, legs_df(spark, []), passengers_df(spark, [(1, "Sol", "Dahl"), (2, "Sol", "Dahl")]))[0] == [(1, 1, 1), (2, 2, 1)]
