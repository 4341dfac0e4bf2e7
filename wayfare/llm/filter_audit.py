"""Audit how text filters overlap, for every order in which they could run.

A document matters only by the set of filters it fails, so documents are counted
by part and set first.  Each of these few cells is then folded over all orders
with Spark's higher-order functions, and the results are added up entry by entry.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayfare.sources.tables import table_path

# Filters of `document_filter_audit`: too few words, too repetitive, too many capitals, markup characters, copies.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
MARKUP = r"[#$%&*|]"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> list[Column]:
    """Whether a text, not null, fails each of the filters that read it alone: A, B, C and D."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return [
        F.size(words) < MIN_WORDS,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * MIN_DISTINCT_PERCENT,
        (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))) * 100 > F.length(text) * MAX_CAPITAL_PERCENT,
        F.rlike(text, F.lit(MARKUP)),
    ]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (their source) and ``mask``, with bit ``i`` set if they fail filter ``i``.

    ``docs``, ``good`` and ``toxic`` count all of them, those of quality 1 and
    those marked toxic.  Null texts and sources count as empty.  The last filter
    fails a document whose text a smaller id has too; a null id is larger than
    all others, and of rows that share an id and a text one counts as the first.
    Copies are counted by text and source before they meet, so a text that fills
    much of the table is a few rows.
    """
    marked = labels.where("quality = 1 or toxic = 1").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("long")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("long")).alias("toxic"),
    )
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(text_failures(text))]
    rows = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"), sum(bits[1:], bits[0]).alias("mask")
    )
    rows = rows.join(marked, "doc_id", "left").na.fill(0, ["good", "toxic"])

    total = lambda c: F.sum(c).alias(c)
    of_first = lambda c: F.coalesce(F.min_by(c, "doc_id"), F.lit(0)).alias(f"first_{c}")
    copies = rows.groupBy("digest", "mask", "part").agg(
        F.count(F.lit(1)).alias("docs"), total("good"), total("toxic"), F.min("doc_id").alias("least"), of_first("good"), of_first("toxic")
    )
    order = Window.partitionBy("digest").orderBy(F.col("least").asc_nulls_last(), "part")
    copies = copies.withColumn("first_docs", (F.row_number().over(order) == 1).cast("long"))
    alone = {c: F.col(f"first_{c}") * F.col("first_docs") for c in ("docs", "good", "toxic")}
    copied = (F.col("mask") + (1 << len(bits))).alias("mask")
    both = F.array(
        F.struct("mask", *(n.alias(c) for c, n in alone.items())), F.struct(copied, *((F.col(c) - n).alias(c) for c, n in alone.items()))
    )
    cells = copies.select("part", F.inline(both)).where("docs > 0")
    return cells.groupBy("part", "mask").agg(*map(total, alone))


def _fold(order: Column) -> Column:
    """What each step of one order does to the documents of a cell: an array of structs of ``COUNTS``."""
    docs, good, toxic, mask = (F.col(c) for c in ("docs", "good", "toxic", "mask"))
    entry = "struct<filter:int,kept:bigint,removed:bigint,redundant:bigint,unique_fails:bigint,good_lost:bigint,toxic_lost:bigint>"
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<{entry}>").alias("steps"))

    def step(state: Column, number: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1), number)
        fails = mask.bitwiseAND(bit) != 0
        counted = [
            (docs, ~state.gone & ~fails),
            (docs, ~state.gone & fails),
            (docs, state.gone & fails),
            (docs, mask == bit),
            (good, ~state.gone & fails),
            (toxic, ~state.gone & fails),
        ]
        done = F.struct(number.alias("filter"), *(F.when(c, n).otherwise(0).alias(k) for k, (n, c) in zip(COUNTS, counted, strict=True)))
        return F.struct((state.gone | fails).alias("gone"), F.concat(state.steps, F.array(done)).alias("steps"))

    return F.aggregate(order, start, step, lambda state: state.steps)


def filter_interactions(cells: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    ``cells`` has ``part, mask, docs, good, toxic`` as from `failure_counts`.
    ``kept`` documents are left after the step and ``removed`` ones go in it;
    ``redundant`` ones fail its filter but went before, and ``unique_fails``
    fail no other.  ``good_lost`` and ``toxic_lost`` count among the removed.
    ``shapley`` adds up what the filter removes over all orders.
    """
    numbers = range(len(filters))
    orders = [list(order) for order in permutations(numbers)]
    folded = cells.select("part", F.flatten(F.transform(F.lit(orders), _fold)).alias("steps"))

    def add(total: Column, other: Column) -> Column:
        return F.zip_with(total, other, lambda a, b: F.struct(a["filter"].alias("filter"), *((a[c] + b[c]).alias(c) for c in COUNTS)))

    # A part has one array for each set of filters, so 2**len(filters) at most.
    arrays = folded.groupBy("part").agg(F.collect_list("steps").alias("cells"))
    merged = arrays.select("part", F.reduce(F.slice("cells", 2, 1 << len(filters)), F.get("cells", F.lit(0)), add).alias("steps"))

    def removed_by(i: int) -> Column:
        own = lambda total, s: total + F.when(s["filter"] == i, s.removed).otherwise(0)
        return F.aggregate("steps", F.lit(0).cast("long"), own)

    names = F.lit(["".join(filters[i] for i in order) for order in orders])
    rows = merged.withColumn("totals", F.array(*map(removed_by, numbers))).select("part", "totals", F.posexplode_outer("steps").alias("at", "s"))
    return rows.select(
        "part",
        F.get(names, F.floor(F.col("at") / len(filters)).cast("int")).alias("filter_order"),
        (F.col("at") % len(filters) + 1).alias("step"),
        *(F.col(f"s.{c}") for c in COUNTS),
        F.get("totals", F.col("s.filter")).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five filters overlap on the documents of every source, in each of their 120 orders."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    return filter_interactions(failure_counts(docs, labels))
