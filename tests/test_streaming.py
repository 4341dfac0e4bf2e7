"""Streams over landed feed lines, stopped and restarted between arrivals."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from helpers import passengers_df, rows_of

from wayfare.sources.tables import FEED_LINES_SCHEMA, PASSENGER_UPDATES_SCHEMA
from wayfare.streaming import upserts


def _land(spark, landing: str, month: int, lines: list[str]) -> None:
    """Write one flight file, received on the tenth of the month, as its own arrival."""
    at = dt.datetime(2020, month, 10, 8, 0)
    name = f"landing/flights/2020/{month:02d}/a.csv"
    rows = [(name, k, at, line) for k, line in enumerate(["passengerId,flightId,from,to,date", *lines], 1)]
    spark.createDataFrame(rows, FEED_LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/arrival={month}")


def test_an_older_change_after_a_restart_replaces_nothing(spark):
    work = tempfile.mkdtemp(prefix="wayfare-test-")
    at = dt.datetime(2020, 1, 1)
    # People and changes made up for this test.
    base = passengers_df(spark, [(1, "Runa", "Vik", 40, "F"), (2, "Ebbe", "Holm"), (2, "Ebbe", "Holm"), (3, "Sol", "Dahl")])
    arrivals = [
        [(5, 1, at, "upsert", "Runa", "Lund", 41, "F"), (6, 3, at, "delete", None, None, None, None)],
        [(4, 1, at, "upsert", "Runa", "Berg", 40, "F"), (2, 3, at, "upsert", "Sol", "Moe", 9, None), (6, 3, at, "delete", None, None, None, None)],
        [(7, 4, at, "upsert", "Liv", None, None, None)],
    ]
    for k, changes in enumerate(arrivals):
        spark.createDataFrame(changes, PASSENGER_UPDATES_SCHEMA).coalesce(1).write.parquet(f"{work}/changes/arrival={k}")
        upserts.start_passenger_upserts(spark, base, f"{work}/changes/*", f"{work}/result", f"{work}/checkpoint").awaitTermination()
    got = sorted(rows_of(upserts.read_passenger_table(spark, base, f"{work}/result")))
    assert got == [(1, "Runa", "Lund", 41, "F", 5), (2, "Ebbe", "Holm", None, None, None), (4, "Liv", None, None, None, 7)]
