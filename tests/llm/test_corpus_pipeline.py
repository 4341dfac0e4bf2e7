"""The corpus pipeline on a small table: every stage's decisions take effect and odd rows pass."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from wayfare.session import shared_dir


def test_stages_drop_copies_items_and_secrets_but_keep_clean_text(spark, tmp_path):
    rng = random.Random(1)
    prose = lambda: " ".join(rng.choice("abcdefgh") * 2 + rng.choice("klmnop") + rng.choice("rstuv") for _ in range(60))
    texts = [prose() for _ in range(40)]
    item = prose()
    texts += [texts[0], texts[1] + " " + item, None, "", "key password=hunter2hunter2 " + texts[2][::-1]]  # made-up password
    rows = [(k, t, "en", "s" if k % 2 else None, len(t or "")) for k, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1) for k in range(30)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, columns = spark.read.parquet(f"{tmp_path}/documents.parquet"), None
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(40)) <= set(kept) and 40 not in kept and 41 not in kept
    assert "hunter2" not in kept[44] and kept[3] == texts[3]
    stages = lambda: {name for name in os.listdir(shared_dir(spark).removeprefix("file:")) if name.startswith("wayfare-corpus-stage")}
    before = stages()
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert len(stages() - before) == 1
    assert out.columns == ["doc_id", "size", "source_size", "target", "taken"] and out.count() == len(kept)


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(80)) for name in ("red", "blue", "green")]
    rows = [(None, texts[0]), (None, texts[0]), (5, texts[0]), (5, texts[1]), (5, texts[1]), (None, texts[2]), (None, texts[2]), (7, texts[1])]
    docs = spark.createDataFrame([(*row, "en") for row in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text[0], r.doc_id) for r in kept.collect()) == [("b", 5), ("g", None), ("r", 5)]


def test_no_documents_at_all(spark, tmp_path):
    tables = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "labels": "doc_id long, quality int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
