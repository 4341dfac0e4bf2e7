"""Overlaps with test items, for every way in which words can be substituted."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wayfare.llm import decontamination


@pytest.mark.parametrize("size", range(1, 21))
def test_items_are_found_wherever_their_words_are_substituted(size):
    words = [f"w{k}" for k in range(size)]
    texts = []
    for places in combinations(range(size), size // 5):
        changed = ["other" if k in places else word for k, word in enumerate(words)]
        texts.append(" ".join(["before", "it", *changed, "after"]))
    index = decontamination.ItemIndex.of(pa.array([" ".join(words)]))
    found = decontamination.overlaps(pa.array(texts), index, decontamination.MIN_WORDS, decontamination.MIN_EQUAL)
    assert found == [[(0, 2, size, size - size // 5)]] * len(texts)


def test_longest_overlap_matches_trying_every_stretch():
    rng = np.random.default_rng(4)
    for size in [*range(1, 30)] * 8:
        equal = rng.random(size) < 0.7
        stretches = [(b - a, int(equal[a:b].sum())) for a in range(size) for b in range(a + 1, size + 1)]
        best = max([(0, 0), *(x for x in stretches if x[1] * 5 >= x[0] * 4)])
        a, b = decontamination.longest_overlap(equal, 0.8 - 1e-9)
        assert (b - a, int(equal[a:b].sum())) == best


def test_items_in_several_blocks_are_all_found(spark, monkeypatch):
    items = [(k, " ".join(f"item{k}word{i}" for i in range(3 + k % 12))) for k in range(40)] + [(90, None), (91, ""), (92, "!?")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(k, f"Before, {text}: after") for k, text in items[:40]] + [(99, None), (98, "item")], "doc_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 1000)
    found = docs.select("doc_id", F.inline(decontamination.benchmark_overlaps(benchmark, F.col("text")))).collect()
    assert sorted(map(tuple, found)) == [(k, k, 1, 3 + k % 12, 3 + k % 12) for k in range(40)]
