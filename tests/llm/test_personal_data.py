"""One label for a number throughout a text, however often it repeats."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from wayfare.llm import pii

# Made-up contact data and order numbers.
FULL, BARE = "+14155550134", "4155550134"
LONG = f"Call {FULL} now. " + f"Then ask {BARE} about it. " * 50
ORDERS = [f"Order {7_000_000_019 + 7919 * k} was sent." for k in range(2000)]


@pytest.mark.parametrize("sample", [[LONG] * 20, [LONG, *ORDERS], [f"Call {FULL} now.", *ORDERS]])
def test_every_repeat_of_a_known_number_has_its_label(spark, sample):
    find = pii.personal_data(spark.createDataFrame([(text,) for text in sample], "text string"))
    found = spark.createDataFrame([(LONG,)], "text string").select(find("text").alias("x")).select("x.*").first()
    assert [(s.kind, LONG[s.start : s.end]) for s in found.known] == [(3, FULL)]
    assert [(s.kind, LONG[s.start : s.end]) for s in found.added] == [(3, BARE)] * 50
    orders = spark.createDataFrame([(f"{ORDERS[0]} " * 50,)], "text string").select(find("text").alias("x")).select("x.*").first()
    assert orders.known == [] and (orders.added == [] or ORDERS[0] not in sample)


def test_repeats_get_their_label_by_messages_alone(spark):
    field = pii.Field(pii.train(spark.createDataFrame([(text,) for text in [LONG, *ORDERS]], "text string")))
    ((graph, _, _),) = pii.graphs(pa.array([LONG]))
    repeats = [n for n, seen in enumerate(graph.seen) if seen < 0]
    assert len(repeats) == 50
    phone = pii.KINDS.index("phone")
    assert (field.beliefs(graph)[repeats, phone] > pii.MIN_BELIEF).all()
    graph.links, graph.groups = [], []
    assert (field.beliefs(graph)[repeats, phone] < pii.MIN_BELIEF).all()
    # A number seen nowhere in a known format stays unlabelled, however often it repeats.
    ((graph, _, _),) = pii.graphs(pa.array([f"{ORDERS[0]} " * 50]))
    assert np.all(field.beliefs(graph)[:, : pii.OTHER] < pii.MIN_BELIEF)
