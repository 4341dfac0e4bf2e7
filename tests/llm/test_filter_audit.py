"""The filter audit against a run of every order over every document."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from helpers import rows_of

from wayfare.llm.filter_audit import FILTERS, failure_counts, filter_interactions

DOCS = "doc_id long, text string, source string, good int, docs int"
LABELS = "doc_id long, quality int, toxic int"


def failures(text, copied):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": copied,
    }


def direct(docs, labels):
    """Removes document after document, order by order."""
    ids = {}
    for i, text, *_ in docs:
        ids.setdefault(text or "", set()).add(i)
    known = {i: (quality == 1, toxic == 1) for i, quality, toxic in labels}
    rows, removed_by = {}, Counter()
    for i, text, source, *_ in docs:
        part, failed = source or "", failures(text or "", min(ids[text or ""]) < i)
        for order in permutations(FILTERS):
            gone = False
            for step, name in enumerate(order):
                row = rows.setdefault((part, "".join(order), step + 1), [0] * 6)
                new = failed[name] and not gone
                good, toxic = known.get(i, (False, False))
                for at, counted in enumerate(
                    (not gone and not new, new, failed[name] and gone, failed[name] and sum(failed.values()) == 1, new and good, new and toxic)
                ):
                    row[at] += counted
                removed_by[part, name] += new
                gone = gone or new
    return sorted((*key, *row, removed_by[key[0], key[1][key[2] - 1]]) for key, row in rows.items())


def test_equal_to_running_every_order(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    texts = [plain, "a b\tc", "", None, plain + " #", "x " * 80, "LOUD " * 60, plain.upper(), "é ü\x0bz", plain + " | A"]
    docs = [(i, texts[i * 7 % len(texts)], ["s", None, "", "t"][i % 4], 9, 9) for i in range(60)]
    labels = [(i, i % 2, None if i % 5 else 1) for i in range(0, 60, 3)]
    # Repeated labels and labels of unknown or null documents change nothing.
    given = spark.createDataFrame(labels + labels[:4] + [(None, 1, 1), (999, 1, 1)], LABELS)
    got = rows_of(filter_interactions(failure_counts(spark.createDataFrame(docs, DOCS), given)))
    assert sorted(got) == direct(docs, labels)


def test_null_ids_come_last_and_rows_with_one_id_count_once_as_first(spark):
    docs = [(None, "same", "s", 0, 0), (5, "same", "s", 0, 0), (5, "same", "s", 0, 0), (None, "own", "s", 0, 0)]
    counts = failure_counts(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(5, 1, 0)], LABELS))
    # Both texts are short (bit 0); two of the three rows with the same text are copies (bit 4).
    assert sorted(rows_of(counts)) == [("s", 1, 2, 1, 0), ("s", 17, 2, 1, 0)]


def test_no_documents(spark):
    counts = failure_counts(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert rows_of(filter_interactions(counts)) == []


def test_other_filters(spark):
    cells = spark.createDataFrame([("p", 3, 4, 1, 0), ("p", 0, 2, 0, 0)], "part string, mask int, docs long, good long, toxic long")
    assert sorted(rows_of(filter_interactions(cells, "xy"))) == [
        ("p", "xy", 1, 2, 4, 0, 0, 1, 0, 4),
        ("p", "xy", 2, 2, 0, 4, 0, 0, 0, 4),
        ("p", "yx", 1, 2, 4, 0, 0, 1, 0, 4),
        ("p", "yx", 2, 2, 0, 4, 0, 0, 0, 4),
    ]
