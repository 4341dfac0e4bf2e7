"""Document fingerprints by winnowing, from Spark's own column functions.

Every four words in a row are hashed, and of every eight hashes in a row the
smallest is kept, with its place; of equal ones the rightmost.  Two texts that
share eleven words in a row therefore share a fingerprint entry.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayfare.sources.tables import table_path

# Words in a hashed gram and hashes in a window are two to these powers.
GRAM_DOUBLINGS = 2
WINDOW_DOUBLINGS = 3
# An entry packs the upper 32 bits of a hash over the place, counted down from here.
PLACE_BITS = 31
LAST_PLACE = (1 << PLACE_BITS) - 1


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def doubled(values: Column, times: int, merge: Callable[[Column, Column], Column]) -> Column:
    """Merge every 2**times neighbours of an array, each pass merging results half as wide.

    An array with fewer elements is merged in as many passes as it allows, down
    to one element for what is left over.
    """
    for k in range(times):
        values = bind(values, _merging(1 << k, merge))
    return values


def _merging(step: int, merge: Callable[[Column, Column], Column]) -> Callable[[Column], Column]:
    def body(values: Column) -> Column:
        pairs = F.size(values) - step
        merged = F.zip_with(F.slice(values, F.lit(1), pairs), F.slice(values, F.lit(1 + step), pairs), merge)
        return F.when(pairs > 0, merged).otherwise(values)

    return body


def winnow(text: Column) -> Column:
    """Fingerprint entries of a text in order of place: hash and place packed in one long.

    Texts of fewer words than a gram have entries for shorter grams; texts
    without words, empty and null ones have none.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    grams = doubled(F.transform(words, lambda w: F.xxhash64(w)), GRAM_DOUBLINGS, lambda a, b: F.xxhash64(a, b))
    packed = F.transform(
        grams,
        lambda h, place: F.shiftleft(F.shiftrightunsigned(h, 32), PLACE_BITS).bitwiseOR(F.lit(LAST_PLACE).cast("long") - place),
    )
    return F.array_distinct(doubled(packed, WINDOW_DOUBLINGS, lambda a, b: F.least(a, b)))


def describe(entries: Column) -> Column:
    """Entries as hash@place, separated by spaces."""
    place = lambda x: F.lit(LAST_PLACE).cast("long") - x.bitwiseAND(F.lit(LAST_PLACE).cast("long"))
    return F.array_join(F.transform(entries, lambda x: F.concat(F.lpad(F.lower(F.hex(F.shiftright(x, PLACE_BITS))), 8, "0"), F.lit("@"), place(x))), " ")


def likeness(one: Column, other: Column) -> Column:
    """Shared hashes over all hashes of two fingerprints, 0 to 1; two without any entry are alike."""
    hashes = lambda entries: F.array_distinct(F.transform(entries, lambda x: F.shiftright(x, PLACE_BITS)))

    def share(pair: Column) -> Column:
        both = F.size(F.array_intersect(pair.a, pair.b))
        total = F.size(pair.a) + F.size(pair.b) - both
        return F.when(total == 0, F.lit(1.0)).otherwise(both / F.greatest(total, F.lit(1)))

    return bind(F.struct(hashes(one).alias("a"), hashes(other).alias("b")), share)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the next document by descending ``doc_id``; after the last comes the first.

    Documents are dealt into ranges of ids, as many as the session has shuffle
    partitions, and each range also gets the first document of the range below
    it, so no task sees more than its range.  Null ids come last.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)] or [0.5], 100 * ranges)).first()[0]
    cuts = sorted(set(cuts or []))
    bounds = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<long>") if cuts else F.array().cast("array<long>")
    part = F.coalesce(F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))), F.lit(0))
    dealt = docs.withColumn("part", F.when(F.col("doc_id").isNull(), -1).otherwise(part))
    order = [F.desc_nulls_last("doc_id"), F.xxhash64(*columns)]

    tops = dealt.groupBy("part").agg(F.max("doc_id").alias("top"))
    firsts = dealt.join(F.broadcast(tops), "part").where("doc_id <=> top")  # one per range, and rows that repeat its id
    firsts = firsts.withColumn("row", F.row_number().over(Window.partitionBy("part").orderBy(*order))).where("row = 1")
    above = Window.partitionBy(F.lit(0)).orderBy("part")  # one row per range
    around = Window.partitionBy(F.lit(0))
    lower = tops.select(
        "part", F.coalesce(F.lag("part").over(above), F.max("part").over(around)).alias("below")
    )
    guests = firsts.drop("row", "top").withColumnRenamed("part", "below").join(F.broadcast(lower), "below").drop("below")

    rows = dealt.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    window = Window.partitionBy("part").orderBy("guest", *order)
    return rows.withColumns({f"next_{c}": F.lead(c).over(window) for c in columns}).where("not guest").drop("part", "guest")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and say how alike they are.

    The edited text has its second half replaced by the start of the next
    document, by descending id.  Rows that repeat an id follow each other.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = own.withColumn("entries", winnow(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = with_next(own, ["text", "entries"]).withColumn("edited", edited)
    rows = rows.withColumn("edited_entries", winnow(F.col("edited")))
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        describe(F.col("entries")).alias("fingerprint"),
        describe(F.col("edited_entries")).alias("edited_fingerprint"),
        likeness(F.col("entries"), F.col("edited_entries")).alias("near_edited"),
        likeness(F.col("entries"), F.col("next_entries")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return compare_with_edits(spark.read.parquet(table_path(tables_dir, "documents")))
