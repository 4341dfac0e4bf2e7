"""Publishing legs by month."""

from __future__ import annotations

import tempfile

from helpers import legs_df, rows_of

from wayfare.plans.export import export_legs_by_month, read_exported_legs


def test_an_export_replaces_only_the_months_it_holds(spark):
    path = tempfile.mkdtemp(prefix="wayfare-test-")
    export_legs_by_month(legs_df(spark, [(1, 10, "pt", "ma", "2020-01-05"), (2, 10, "pt", "ma", "2020-01-05"), (1, 11, "ma", "pt", "2020-02-07")]), path)
    export_legs_by_month(legs_df(spark, [(3, 12, "pt", "ma", "2020-01-09"), (3, 13, "ma", "pt", "2020-03-01")]), path)
    left = read_exported_legs(spark, path).select("passenger_id", "flight_id", "year_month")
    assert sorted(rows_of(left)) == [(1, 11, "2020-02"), (3, 12, "2020-01"), (3, 13, "2020-03")]
