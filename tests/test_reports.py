"""The five reports on small tables: counting, ties, sort order and odd rows."""

from __future__ import annotations

from helpers import legs_df, passengers_df, rows_of

from wayfare.operators import activity, companions, itineraries


def flown(passenger, *stops, start=10, day="2019-06-{:02d}"):
    """One passenger's legs between consecutive stops, a day apart."""
    return [
        (passenger, passenger * 100 + k, a, b, day.format(start + k))
        for k, (a, b) in enumerate(zip(stops, stops[1:], strict=False))
    ]


def shared(flight, day, *passengers):
    return [(p, flight, "se", "no", day) for p in passengers]


# Names invented for these tests.
PEOPLE = [(70, "Odalys", "Brandt"), (71, "Imre", "Quist"), (72, "Tova", "Lund")]


def test_frequent_flyers_count_rows_and_take_ties_by_id(spark):
    legs = flown(72, "se", "fi", "ee") + flown(71, "no", "dk", "is") + flown(70, "pl", "cz", "at", "hu", "ro")
    legs += [legs[0]] * 3
    out = activity.most_frequent_flyers(legs_df(spark, legs), passengers_df(spark, PEOPLE), 2)
    assert rows_of(out) == [(72, 5, "Tova", "Lund"), (70, 4, "Odalys", "Brandt")]
    tied = flown(72, "se", "fi") + flown(71, "no", "dk") + flown(70, "pl", "cz")
    out = activity.most_frequent_flyers(legs_df(spark, tied), passengers_df(spark, PEOPLE), 2)
    assert [r[0] for r in rows_of(out)] == [70, 71]


def test_frequent_flyers_cut_before_names_are_joined(spark):
    legs = flown(99, "se", "fi", "ee", "lv") + flown(70, "pl", "cz")
    out = activity.most_frequent_flyers(legs_df(spark, legs), passengers_df(spark, PEOPLE), 1)
    assert rows_of(out) == []
    twice = PEOPLE + [(70, "Odalys", "BRANDT")]
    out = activity.most_frequent_flyers(legs_df(spark, flown(70, "pl", "cz")), passengers_df(spark, twice), 1)
    assert sorted(rows_of(out)) == [(70, 1, "Odalys", "BRANDT"), (70, 1, "Odalys", "Brandt")]


def test_monthly_flights_are_distinct_and_keep_years_apart(spark):
    legs = (
        shared(1, "2018-11-02", 70, 71, 72)
        + shared(2, "2018-11-30", 70)
        + shared(3, "2019-11-05", 70)
        + shared(4, "2018-7-9", 70)
    )
    assert rows_of(activity.flights_per_month(legs_df(spark, legs))) == [("11", 2), ("7", 1), ("11", 1)]


def test_month_is_read_as_written(spark):
    legs = shared(1, "2018-04-31", 70) + shared(2, "2018-4-02 06:30", 70)
    assert rows_of(activity.flights_per_year_month(legs_df(spark, legs))) == [("2018-04", 2)]


def test_longest_run_between_visits_of_the_avoided_country(spark):
    legs = flown(5, "be", "uk", "nl", "de", "dk", "uk", "ie") + flown(6, "uk", "uk") + flown(7, "be", "nl", "be")
    out = dict(rows_of(itineraries.longest_run_avoiding_country(legs_df(spark, legs), "uk")))
    assert out == {5: 3, 6: 0, 7: 3}


def test_longest_run_follows_dates_and_counts_jumps_and_nulls(spark):
    late_first = flown(8, "be", "nl", "de")[::-1]
    jump = [(9, 1, "be", "nl", "2019-06-01"), (9, 2, "it", "es", "2019-06-02")]
    nulls = [(10, 1, None, "nl", "2019-06-01"), (10, 2, "nl", None, "2019-06-02"), (10, 3, None, "uk", "2019-06-03")]
    other_case = [(11, 1, "Uk", "nl", "2019-06-01")]
    legs = legs_df(spark, late_first + jump + nulls + other_case)
    assert dict(rows_of(itineraries.longest_run_avoiding_country(legs, "uk"))) == {8: 3, 9: 4, 10: 3, 11: 2}


def test_companions_need_more_than_the_threshold(spark):
    legs = []
    for flight in range(1, 6):
        legs += shared(flight, f"2019-03-{flight:02d}", 21, 20, *([22] if flight < 4 else []))
    legs = legs_df(spark, legs)
    assert rows_of(companions.flights_together(legs, 4)) == [(20, 21, 5)]
    assert rows_of(companions.flights_together(legs, 2)) == [(20, 21, 5), (20, 22, 3), (21, 22, 3)]
    assert rows_of(companions.flights_together(legs, 5)) == []


def test_repeated_rows_pair_with_each_other(spark):
    legs = legs_df(spark, shared(1, "2019-03-01", 20, 20, 20, 21))
    assert sorted(rows_of(companions.flights_together(legs, 0))) == [(20, 20, 3), (20, 21, 3)]


def test_date_range_includes_its_ends_and_reports_observed_days(spark):
    legs = shared(1, "2018-02-28", 30, 31) + shared(2, "2018-03-01", 30, 31) + shared(3, "2018-03-15", 30, 31)
    legs = legs_df(spark, legs + shared(4, "2018-03-31", 30, 31) + shared(5, "2018-04-01", 30, 31))
    out = companions.flights_together_between(legs, 2, "2018-03-01", "2018-03-31")
    assert rows_of(out) == [(30, 31, 3, "2018-03-01", "2018-03-31")]
    assert rows_of(companions.flights_together_between(legs, 0, "2018-03-31", "2018-03-01")) == []


def test_observed_days_are_each_passengers_own(spark):
    legs = legs_df(spark, [(30, 1, "se", "no", "2018-03-20"), (31, 1, "se", "no", "2018-03-18")])
    out = companions.flights_together_between(legs, 0, "2018-03-01", "2018-03-31")
    assert rows_of(out) == [(30, 31, 1, "2018-03-20", "2018-03-18")]
