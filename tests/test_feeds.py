"""Landed feed lines: parsing, validation, ingestion once per file."""

from __future__ import annotations

import datetime as dt
import tempfile

from helpers import rows_of

from wayfare.plans import ingest
from wayfare.sources import feeds
from wayfare.sources.tables import FEED_LINES_SCHEMA

FIRST_AT = dt.datetime(2020, 1, 5, 10, 0)
LATER_AT = dt.datetime(2020, 3, 1, 9, 0)

# Made-up landed lines, including deliberately broken ones, for the tests.
LINES = [
    ("landing/flights/2020/01/a.csv", 1, FIRST_AT, "﻿passengerId,flightId,from,to,date"),
    ("landing/flights/2020/01/a.csv", 2, FIRST_AT, "1,10,us,ca,2020-01-02\r"),
    ("landing/flights/2020/01/a.csv", 3, FIRST_AT, "N/A,10,us,ca,2020-01-02"),
    ("landing/flights/2020/01/a.csv", 4, FIRST_AT, "2,10,us,ca"),
    ("landing/flights/2020/01/a.csv", 5, FIRST_AT, ""),
    ("landing/flights/2020/01/a.csv", 6, FIRST_AT, "3,11,,UK ,2020-1-5 10:00"),
    ("landing/flights/2020/01/a.csv", 7, FIRST_AT, "4,12,us,ca,junk"),
    ("landing/flights/2020/01/a.csv", 8, FIRST_AT, "+5,12,us,ca,2020-01-03,extra"),
    ("landing/flights/2020/01/a.csv", 1, LATER_AT, "passengerId,flightId,from,to,date"),
    ("landing/flights/2020/01/a.csv", 2, LATER_AT, "9,99,us,ca,2020-01-02"),
    ("landing/passengers/p.csv", 1, FIRST_AT, "passengerId,firstName,lastName,age,gender"),
    ("landing/passengers/p.csv", 2, FIRST_AT, '7,"Lo, Jr.",Smith,41,F'),
    ("landing/passengers/p.csv", 3, FIRST_AT, '8,"Ylzo ""Kit""",Doe,,'),
    ("landing/passengers/p.csv", 4, FIRST_AT, "9,Ann,Lee,abc,M"),
    ("landing/passengers/p.csv", 5, FIRST_AT, "x9,Ann,Lee,3,M"),
    ("landing/passengers/p.csv", 6, FIRST_AT, "10,Ann"),
    ("landing/passengers/q.csv", 1, FIRST_AT, "passengerId,firstName,lastName"),
    ("landing/passengers/q.csv", 2, FIRST_AT, "11,Bo,Chan"),
    ("landing/other/readme.txt", 1, FIRST_AT, "notes"),
    ("landing/other/readme.txt", 2, FIRST_AT, "anything"),
]


def _feed(spark):
    return spark.createDataFrame(LINES, FEED_LINES_SCHEMA)


def test_reader_view_binds_by_position_and_keeps_text(spark):
    got = sorted(rows_of(feeds.load_flight_files(_feed(spark)).drop("received_at")), key=lambda r: (r[0], r[1]))
    assert ("landing/flights/2020/01/a.csv", 3, None, 10, "us", "ca", "2020-01-02") in got
    assert ("landing/flights/2020/01/a.csv", 4, 2, 10, "us", "ca", None) in got
    assert ("landing/flights/2020/01/a.csv", 6, 3, 11, None, "UK ", "2020-1-5 10:00") in got
    assert ("landing/flights/2020/01/a.csv", 8, 5, 12, "us", "ca", "2020-01-03") in got
    assert len([r for r in got if r[1] == 2]) == 2


def test_quarantine_names_the_first_rule_broken(spark):
    got = {(r[0], r[1]): r[3] for r in rows_of(feeds.quarantine_feed_lines(_feed(spark)))}
    assert got == {
        ("landing/flights/2020/01/a.csv", 3): "bad_id",
        ("landing/flights/2020/01/a.csv", 4): "field_count",
        ("landing/flights/2020/01/a.csv", 7): "bad_value",
        ("landing/flights/2020/01/a.csv", 8): "field_count",
        ("landing/passengers/p.csv", 4): "bad_value",
        ("landing/passengers/p.csv", 5): "bad_id",
        ("landing/passengers/p.csv", 6): "field_count",
        ("landing/other/readme.txt", 2): "unknown_file",
    }


def test_passenger_lines_follow_csv_quoting_and_header_width(spark):
    got = sorted(rows_of(feeds.ingest_passenger_rows(_feed(spark)).drop("received_at")), key=lambda r: (r[0], r[1]))
    assert got == [
        ("landing/passengers/p.csv", 2, 7, "Lo, Jr.", "Smith", 41, "F"),
        ("landing/passengers/p.csv", 3, 8, 'Ylzo "Kit"', "Doe", None, None),
        ("landing/passengers/q.csv", 2, 11, "Bo", "Chan", None, None),
    ]


def test_audit_counts_lines_and_redeliveries(spark):
    got = {(r[0], r[1]): r[2:] for r in rows_of(feeds.feed_delivery_audit(_feed(spark)))}
    assert got[("landing/flights/2020/01/a.csv", FIRST_AT)] == (8, 6, 4, False)
    assert got[("landing/flights/2020/01/a.csv", LATER_AT)] == (2, 1, 0, True)
    assert got[("landing/other/readme.txt", FIRST_AT)] == (2, 1, 1, False)


def test_ingest_loads_each_file_once_and_reruns_change_nothing(spark):
    out = tempfile.mkdtemp(prefix="wayfare-test-")
    ingest.ingest_flight_feed(spark, _feed(spark), out)
    first = sorted(rows_of(ingest.ingested_rows(spark, out, ingest.LEGS_COLUMNS)))
    assert [r[1] for r in first] == [2, 6]
    assert first[0][2:] == (1, 10, "us", "ca", "2020-01-02")
    ingest.ingest_flight_feed(spark, _feed(spark), out)
    assert sorted(rows_of(ingest.ingested_rows(spark, out, ingest.LEGS_COLUMNS))) == first
    quarantined = rows_of(ingest.read_committed(spark, out, "quarantine").select("line_no"))
    assert sorted(r[0] for r in quarantined) == [3, 4, 7, 8]
