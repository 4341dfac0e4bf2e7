"""Secret spans against a plain search, and in texts of any length.  All keys here are made up for the test."""

from __future__ import annotations

import random
import re
import string

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from wayfare.llm import secrets

ALPHABET = string.ascii_letters + string.digits


@pytest.fixture(scope="module")
def ratios(spark):
    prose = "the quick brown foxes jump over lazy dogs while other people read long articles about travel and weather in many places "
    docs = spark.createDataFrame([(i, prose * 5) for i in range(200)], "doc_id long, text string")
    return secrets.train_log_ratios(secrets.token_samples(docs))


def key(draw, size=32):
    return "".join(draw.choice(ALPHABET) for _ in range(size))


def known(text):
    """The formats, searched one after another."""
    spans = []
    for m in re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        spans += [(m.start(), "assign", m.end())] if len(m[2]) >= 8 else []
    spans += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    order = ["assign", "access", "hex"]
    return ",".join(f"{kind}:{a}:{b}" for a, kind, b in sorted(spans, key=lambda s: (s[0], order.index(s[1]))))


def test_known_formats_equal_a_plain_search(spark):
    draw = random.Random(4)
    parts = ["é😀 ", "Password = ", "api_key:'", "token=short ", "AKIA", "ABCD1234EFGH5678", "deadbeef" * 4, "0", " ", "secret", ": ", "x\n", "AKIA12"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = rows_of(rows.select("doc_id", secrets.describe(secrets.known_secrets(F.col("text")))))
    assert got == [(i, known(text)) for i, text in enumerate(texts)]


def test_key_after_a_long_path_is_found(spark, ratios):
    draw = random.Random(6)
    path = "over/long/articles/about/travel/and/weather/in/many/other/places/" * 3
    rows = [(i, f"{path}{key(draw)} end") for i in range(20)] + [(100, path * 50), (101, path.replace("/", "_"))]
    marked = secrets.mark_secrets(spark.createDataFrame(rows, "doc_id long, text string"), ratios)
    for doc_id, text, _, spans in rows_of(marked):
        covered = "".join(text[s.start : s.end] for s in spans)
        if doc_id < 100:
            assert len(spans) == 1 and len(set(covered)) > 15 and covered[5:-5] in text[len(path) - 40 :]
        else:
            assert spans == []


def test_very_long_tokens_and_very_many_matches(spark, ratios):
    draw = random.Random(8)
    rows = [(1, key(draw, 1_000_000)), (2, "password=abcdefgh1 " * 50_000), (3, "a" * 1_000_000)]
    marked = secrets.mark_secrets(spark.createDataFrame(rows, "doc_id long, text string"), ratios)
    clean = secrets.redact(F.col("text"), F.col("secret_spans"))
    got = {r[0]: r[1:] for r in rows_of(marked.select("doc_id", F.size("secret_spans"), F.length(clean), F.left(clean, F.lit(18))))}
    assert got[1] == (1, 8, "[secret]")
    assert got[2] == (50_000, 9 * 50_000, "[secret] [secret] ")
    assert got[3][0] == 1  # lower-case hexadecimal


def test_overlapping_spans_are_replaced_once(spark):
    spans = "array(named_struct('start', 1L, 'kind', 0, 'end', 4L), named_struct('start', 2L, 'kind', 1, 'end', 3L), named_struct('start', 3L, 'kind', 2, 'end', 6L))"
    row = spark.createDataFrame([("abcdéfgh",)], "text string")
    masked = secrets.replace_spans(F.col("text"), F.expr(spans), lambda size: F.repeat(F.lit("*"), size))
    assert rows_of(row.select(masked, secrets.redact(F.col("text"), F.expr(spans)))) == [("a*****gh", "a[secret][secret]gh")]


def test_empty_and_null_texts_and_columns_of_the_caller(spark, ratios):
    schema = "doc_id long, text string, known_spans string, random_spans int"
    rows = spark.createDataFrame([(1, None, "own", 5), (2, "", "own", 5), (2, "", "own", 5)], schema)
    marked = secrets.mark_secrets(rows, ratios)
    assert rows_of(marked) == [(1, None, [], 5, []), (2, "", [], 5, []), (2, "", [], 5, [])]
    assert rows_of(secrets.mark_secrets(rows.limit(0), secrets.train_log_ratios(secrets.token_samples(rows.limit(0))))) == []
