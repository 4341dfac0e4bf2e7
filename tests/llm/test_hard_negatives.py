"""Hard negatives against a direct search over all rows."""

from __future__ import annotations

import math
import random

from helpers import rows_of
from pyspark.sql import functions as F

from wayfare.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, score double"


def direct(rows, every):
    """The rules of `hard_negatives`, one anchor at a time."""
    whole = [r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[2])]
    codes = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, _ in whole}
    out = []
    for anchor, (label, own) in codes.items():
        if anchor % every:
            continue
        score = {i: sum(a * b for a, b in zip(own, v, strict=False)) for i, (_, v) in codes.items()}
        ordered = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ordered if codes[i][0] == label and i != anchor][:5]:
            window = [i for i in ordered if codes[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(anchor, p, k + 1, i, score[p], score[i]) for k, i in enumerate(window[:5])]
    return sorted(out)


def test_equal_to_direct_search_with_ties_and_odd_rows(spark):
    draw = random.Random(7)
    # Few different components, so that many scores are equal and some rows repeat each other.
    rows = [(i, draw.randrange(3), [draw.choice([-0.5, 0.25, 0.5]) for _ in range(4)], 1.0) for i in range(300)]
    rows += [(300, 1, [0.5, 0.5], 1.0), (301, 1, [], 1.0), (302, 0, [0.5] * 6, 1.0)]
    rows += [(310, None, [0.5] * 4, 1.0), (320, 1, None, 1.0), (330, 1, [math.nan] * 4, 1.0), (340, 1, [math.inf] * 4, 1.0)]
    rows += [(350, 1, [None, 0.5, 0.5, 0.5], 1.0), (None, 1, [0.5] * 4, 1.0)]
    expected = direct(rows, 10)
    assert len(expected) > 300
    # Repeated rows change nothing, nor does a column named like an output.
    assert sorted(rows_of(hn.mine_hard_negatives(spark.createDataFrame(rows + rows[:50], SCHEMA), 10))) == expected


def test_parts_smaller_than_the_table_give_the_same_rows(spark, monkeypatch):
    draw = random.Random(8)
    rows = [(i, i % 2, [draw.random() for _ in range(3)], 0.0) for i in range(400)]
    monkeypatch.setattr(hn, "VALUES_PER_PART", 40)
    monkeypatch.setattr(hn, "SCORES_AT_ONCE", 16)
    assert sorted(rows_of(hn.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), 100))) == direct(rows, 100)


def test_large_components_are_exact(spark):
    rows = [(0, 0, [2**29, 1]), (1, 0, [2**29, 2]), (2, 1, [2**29, 0]), (3, 1, [2**29, 3])]
    table = spark.createDataFrame(rows, "vec_id long, label int, codes array<long>")
    assert rows_of(hn.hard_negatives(table, F.col("vec_id") == 0)) == [(0, 1, 1, 2, 2**58 + 2, 2**58)]


def test_no_rows(spark):
    assert rows_of(hn.mine_hard_negatives(spark.createDataFrame([], SCHEMA))) == []
    alone = spark.createDataFrame([(0, 1, [0.5], 0.0)], SCHEMA)
    assert rows_of(hn.mine_hard_negatives(alone)) == []
