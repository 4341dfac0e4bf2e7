"""Lenient dates, the CSV source and the CSV report sink."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from wayfare.functions.dates import lenient_day


def test_lenient_day_rolls_overflow_forward_and_ignores_trailing_text(spark):
    texts = ["2023-02-30", "2023-13-01", "2023-1-5", "2023-01-05 10:00", "2023-03-00", "2016-10-31T00:00:00Z", "2016-12-32"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0].isoformat() for r in df.select(lenient_day("t")).collect()]
    assert got == ["2023-03-02", "2024-01-01", "2023-01-05", "2023-01-05", "2023-02-28", "2016-10-31", "2017-01-01"]


@pytest.mark.parametrize("text", ["junk", None])
def test_lenient_day_fails_on_text_without_numbers(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    with pytest.raises(Exception):
        df.select(lenient_day("t")).collect()


def _write(path: str, text: str) -> None:
    with open(path, "w") as f:
        f.write(text)
