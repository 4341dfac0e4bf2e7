"""Erasing deleted passengers from every table."""

from __future__ import annotations

import datetime as dt
import tempfile

from helpers import legs_df, passengers_df, rows_of

from wayfare.plans.erasure import erase_deleted_passengers
from wayfare.sources.tables import FEED_LINES_SCHEMA, PASSENGER_UPDATES_SCHEMA

AT = dt.datetime(2020, 1, 1)
# People, changes and landed lines made up for this test; passenger 7 is deleted, 8 came back after a deletion.
CHANGES = [
    (1, 7, AT, "upsert", "Runa", "Vik", 40, "F"),
    (4, 7, AT, "delete", None, None, None, None),
    (4, 7, AT, "delete", None, None, None, None),
    (2, 8, AT, "delete", None, None, None, None),
    (3, 8, AT, "upsert", "Ebbe", "Holm", None, None),
]
ERASED_LINES = ["7,10,pt,ma,2020-01-02", '"7",x', "007\r", "7"]
KEPT_LINES = ["8,10,pt,ma,2020-01-02", "77,7,pt", "+7,10", '"7,10"', "7\r\r", "", " 7,1"]


def test_deleted_passengers_leave_every_table_and_a_rerun_erases_nothing(spark):
    path = tempfile.mkdtemp(prefix="wayfare-test-")
    lines = ["7,header", *ERASED_LINES, *KEPT_LINES]
    feed = [("landing/flights/a.csv", k, AT, line) for k, line in enumerate(lines, 1)]
    feed += [("landing/passengers/p.csv", 2, AT, "7,Runa,Vik"), ("landing/other/notes.txt", 2, AT, "7,Runa,Vik")]
    tables = (
        legs_df(spark, [(7, 1, "pt", "ma", "2020-01-02")] * 3 + [(8, 1, "pt", "ma", "2020-01-02")] * 2 + [(None, 1, "pt", "ma", "2020-01-02")]),
        passengers_df(spark, [(7, "Runa", "Vik"), (8, "Ebbe", "Holm"), (8, "Ebbe", "Holm")]),
        spark.createDataFrame(CHANGES, PASSENGER_UPDATES_SCHEMA),
        spark.createDataFrame(feed, FEED_LINES_SCHEMA),
    )
    first = erase_deleted_passengers(spark, *tables, f"{path}/first")
    assert sorted(rows_of(first)) == [
        ("feed_lines", 14, 5),
        ("legs", 6, 3),
        ("passenger_updates", 5, 1),
        ("passengers", 3, 1),
    ]
    names = ("legs", "passengers", "passenger_updates", "feed_lines")
    written = [spark.read.parquet(f"{path}/first/{name}.parquet") for name in names]
    left = {r[0] for r in written[3].where("file_name = 'landing/flights/a.csv'").select("line").collect()}
    assert left == {"7,header", *KEPT_LINES}
    assert {r[2] for r in rows_of(erase_deleted_passengers(spark, *written, f"{path}/second"))} == {0}
