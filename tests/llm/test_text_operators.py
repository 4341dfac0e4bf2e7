"""Every text operator against a plain restatement, a planted case or held-out labels, on small odd tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wayfare.llm import (
    decontamination,
    fingerprints,
    licenses,
    mixing,
    pii,
    quality,
    repeats,
    secrets,
    simhash,
    toxicity,
)

WORDS = "river stone lamp quiet market seven paper cloud window garden silver road tell hand north salt".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ly"]) for _ in range(n))


# Texts made up for these tests: null, empty, blank, repeated, copied, very long and without spaces.
ODD_TEXTS = [None, "", " \t\n", "One", prose(1, 80), prose(1, 80), prose(1, 80) + " end", prose(2, 30_000), "x" * 5000, "é" * 300]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(k, text, "mine", -1.0) for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, fp string, score double")


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.where("false")


def by_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def test_simhash_groups_match_all_pairs(odd_docs, no_docs):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    got = by_id(simhash.near_duplicate_groups(odd_docs))
    expected = [fingerprint(text) for text in ODD_TEXTS]
    assert [got[k]["fp"] % (1 << 64) for k in range(len(ODD_TEXTS))] == expected
    groups = list(range(len(expected)))
    for _ in groups:
        for a, x in enumerate(expected):
            for b, y in enumerate(expected):
                if (x ^ y).bit_count() <= 4:
                    groups[a] = groups[b] = min(groups[a], groups[b])
    assert [got[k]["component_id"] for k in range(len(groups))] == groups
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_simhash_links_reach_every_close_pair_of_a_dense_group(spark):
    rng = random.Random(5)
    centre, fps = rng.getrandbits(64), set()
    while len(fps) < 1500:
        fps.add(centre ^ sum(1 << b for b in rng.sample(range(64), 3)))
    fps |= {rng.getrandbits(64) for _ in range(500)}
    signed = np.array(sorted(fps), np.uint64).view(np.int64)
    links = simhash.close_fingerprints(spark.createDataFrame([(int(x),) for x in signed], "fp long")).collect()
    parent = {int(x): int(x) for x in signed}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        assert root(a) in parent
        parent[root(a)] = root(b)
    values = signed.view(np.uint64)
    for k, x in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values ^ x) <= 4):
            assert root(int(signed[k])) == root(int(signed[j]))


@pytest.mark.parametrize("crowded_above", [repeats.CROWDED, 1])
def test_repeats_match_counting_every_string(spark, no_docs, crowded_above):
    shared = prose(3, 60)
    texts = [*ODD_TEXTS, "a" + shared, shared[40:330] + "q" * 230, "ab" * 200, shared[:199], "-".join(shared[:300])]
    texts += [prose(k, 30) + shared[20:280] + prose(k + 50, 30) for k in range(100, 120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    raw = [(text or "").encode() for text in texts]
    seen = Counter(t[i : i + 200] for t in raw for i in range(len(t) - 199))
    got = by_id(repeats.remove_repeats(docs, crowded_above))
    for k, t in enumerate(raw):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        row = got[k]
        assert (row["n_bytes"], row["n_removed"], row["kept_sha256"]) == (len(t), gone.sum(), hashlib.sha256(kept).hexdigest()), k
        assert row["n_spans"] == np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_benchmark_items_are_found_with_substituted_words(spark, odd_docs):
    item = prose(11, 24)
    changed = item.split()
    changed[5] = changed[17] = "other"
    texts = [prose(12, 50) + " " + item + " " + prose(13, 9), prose(14, 200), "Start " + " ".join(changed).upper(), *ODD_TEXTS]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "river stone")], "item_id long, text string")
    found = docs.select("doc_id", F.inline(decontamination.benchmark_overlaps(items, F.col("text"))))
    spoken = [text.lower().split() if text else [] for text in texts]
    short = [(k, 10, min(i for i in range(len(w)) if w[i : i + 2] == ["river", "stone"]), 2, 2) for k, w in enumerate(spoken) if "river stone" in " ".join(w)]
    assert short
    assert sorted(map(tuple, found.collect())) == sorted([(0, 7, 50, 24, 24), (2, 7, 1, 24, 22), *short])
    none = docs.select(F.size(decontamination.benchmark_overlaps(items.where("false"), F.col("text"))).alias("n"))
    assert none.agg(F.max("n")).first()[0] == 0


def test_classifiers_score_held_out_texts(spark, odd_docs):
    junk = lambda k: " ".join(w + "%%" for w in prose(k, 40).split())
    insult = lambda k: prose(k, 20) + " you utter nincompoop " + prose(k + 1, 20)
    rows = [(k, junk(k) if k % 2 else insult(k) if k % 4 else prose(k, 60), 1 - k % 2, int(k % 4 == 2)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels = docs.drop("text").where("doc_id < 300")
    good = quality.quality_scorer(docs.select("doc_id", "text"), labels)
    bad = toxicity.toxicity_scorer(docs.select("doc_id", "text"), labels)
    out = docs.where("doc_id >= 300").select("quality", "toxic", good("text").alias("q"), bad("text").alias("t")).collect()
    assert all((r.q >= quality.KEEP_FROM) == r.quality for r in out)
    assert np.mean([(r.t >= toxicity.TOXIC_FROM) == r.toxic for r in out]) > 0.97
    scores = [r[0] for r in odd_docs.select(good("text")).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    unlabelled = quality.quality_scorer(docs.select("doc_id", "text"), labels.where("false"))
    assert {r[0] for r in odd_docs.select(unlabelled("text")).collect()} == {0.5}


def test_fingerprints_keep_the_rightmost_least_hash_of_each_window(spark, odd_docs, no_docs):
    got = {r.doc_id: r.entries for r in odd_docs.select("doc_id", fingerprints.winnow(F.col("text")).alias("entries")).collect()}
    words = spark.createDataFrame([(w,) for w in [ODD_TEXTS[4]]], "t string").select(F.explode(F.split("t", " ")).alias("w"))
    hashes = [r[0] for r in words.select(F.xxhash64("w")).collect()]
    for step in (1, 2):
        pairs = spark.createDataFrame(list(zip(range(9999), hashes, hashes[step:], strict=False)), "k long, a long, b long")
        hashes = [r[0] for r in pairs.orderBy("k").select(F.xxhash64("a", "b")).collect()]
    tops = [(h % (1 << 64)) >> 32 for h in hashes]
    chosen = {min(range(k, k + 8), key=lambda i: (tops[i], -i)) for k in range(len(tops) - 7)}
    assert got[4] == got[5] == [(tops[i] << 31) + (1 << 31) - 1 - i for i in sorted(chosen)]
    assert got[0] == got[1] == got[2] == [] and len(got[3]) == 1
    rows = by_id(fingerprints.compare_with_edits(odd_docs))
    texts = [t or "" for t in ODD_TEXTS]
    for k, text in enumerate(texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[k - 1][:half]
        assert rows[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[5]["near_next"] == 1.0 and rows[7]["near_next"] < 0.1
    assert fingerprints.compare_with_edits(no_docs).count() == 0


def test_licenses_match_in_any_spelling(spark, odd_docs):
    known = licenses.known_licenses(spark)
    mit = licenses.KNOWN_TEXTS["MIT"][0]
    texts = [
        "Copyright (c) 2011 Someone Else\n\n" + mit.upper().replace("\n", "  "),
        "Body text.\nreleased under the M.I.T. licence",
        "We discuss the MIT License at length.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, licenses.find_licenses(docs, known).collect())) == [(0, "MIT", True, 1), (1, "MIT", False, 1)]
    assert licenses.find_licenses(odd_docs, known).count() == 0


def test_secrets_of_known_formats_and_random_strings(spark, odd_docs):
    # Made-up credentials.
    lines = ['é Api_Key: "abcd1234efgh"', "password: x token=short secret = longenough1", "id AKIA" + "Q7" * 8 + " end", "f" * 32]
    lines += ["see kJ8vQz2LmX0pRt5wYb7NcD4fGh1sUa in notes", "internationalization_of_identifiers"]
    rng = random.Random(2)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    tokens = [("".join(rng.choices(alphabet, k=40)), True) for _ in range(3000)]
    tokens += [(word + "_" + other, False) for word in WORDS for other in ("internationalization", "identifiers_of", "notes")]
    ratios = secrets.train_log_ratios(spark.createDataFrame([*tokens, (None, True), ("é", False)], "token string, random boolean"))
    docs = spark.createDataFrame(list(enumerate(lines)), "k int, text string")
    out = secrets.mark_secrets(docs, ratios).orderBy("k")
    spans = [r[0] for r in out.select(secrets.describe(F.col("secret_spans"))).collect()]
    assert spans[:4] == ["assign:2:24", "assign:24:44", "access:3:23", "hex:0:32"]
    assert spans[4:] == ["random:4:34", ""]
    clean = [r[0] for r in out.select(secrets.redact(F.col("text"), F.col("secret_spans"))).collect()]
    assert clean[2] == "id [secret] end" and clean[5] == lines[5]
    assert secrets.mark_secrets(odd_docs, ratios).where("size(known_spans) > 0").count() == 0


def test_personal_data_spreads_to_repeated_numbers(spark, odd_docs):
    # Made-up contact data.
    text = "é call +1 (415) 555-0134 or mail a.b@c.example.org now, 10.0.0.7 and 999.1.1.1; 4539 5787 6362 1486."
    docs = spark.createDataFrame([(k, text) for k in range(50)], "doc_id long, text string")
    find = pii.personal_data(docs)
    found = docs.limit(1).select(find("text").alias("x")).select("x.*").first()
    assert [(s.kind, text[s.start : s.end]) for s in found.known] == [
        (0, "a.b@c.example.org"), (1, "10.0.0.7"), (2, "4539 5787 6362 1486"), (3, "+1 (415) 555-0134")
    ]
    long_digits = spark.createDataFrame([("9" * 200_000,), ("a" * 200_000,), (None,)], "text string")
    assert long_digits.where(F.size(find("text").getField("known")) > 0).count() == 0
    assert odd_docs.where(F.size(find("text").getField("known")) > 0).count() == 0


def test_mix_meets_targets_and_repeats_none_too_often(spark, no_docs):
    rows = [(k, k % 37, ["big"] if k % 3 else ["small", None] if k % 2 else [None]) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    mixed, info = mixing.mix(docs)
    taken = mixed.toArrow().to_pylist()
    targets = {r.source: r.target for r in info.collect()}
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in taken)
    assert abs(sum(r["taken"] for r in taken) - sum(targets.values())) <= 3
    assert sorted(map(str, taken)) == sorted(map(str, mixing.mix(docs)[0].toArrow().to_pylist()))
    assert mixing.mix_by_source(no_docs.withColumn("source", F.lit("a"))).count() == 0


def test_very_many_sources_are_mixed(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "id % 7 + 1 as size", "array(cast(id div 2 as string)) as sources")
    mixed, info = mixing.mix(docs)
    off = mixed.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("taken").alias("taken")).join(info, "source")
    assert off.where(F.abs(F.col("taken") - F.col("target")) <= 1).count() == 10_000


def test_capped_targets_and_cheapest_flow():
    assert mixing.capped_targets([100, 100, 100], [5, 2, 1], 450, 2) == [200.0, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    edges = [["s", "a", 4, 1], ["s", "b", 4, 3], ["a", "x", 9, 0], ["b", "x", 9, 0], ["b", "y", 9, 0], ["x", "t", 5, 0], ["y", "t", 2, 0]]
    assert mixing.min_cost_flow(edges, "s", "t") == [4, 3, 4, 1, 2, 5, 2]
