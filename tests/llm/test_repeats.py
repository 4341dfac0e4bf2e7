"""What the search for repeated passages compares when its bitmaps are full."""

from __future__ import annotations

from pyspark.sql import functions as F

from wayfare.llm import repeats


def test_copies_that_pass_a_full_bitmap_are_compared_once(spark):
    passage = " ".join(f"word{k * k}" for k in range(60))
    texts = spark.range(500).select(F.col("id").alias("key"), F.concat(F.lit(passage + " "), F.col("id") % 3).alias("text"))
    full = repeats.Filter(spark.range(1 << repeats.FILTER_BITS))
    none = repeats.Filter(spark.range(0))
    bodies = repeats.one_of_each(texts, full, full, none).select("anchor", "body").collect()
    assert len(bodies) == len(set(map(tuple, bodies))) > 3
