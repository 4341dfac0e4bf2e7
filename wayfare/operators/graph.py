"""Joins on keys that may hold much of a table, and connected components built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.session import materialize, release

HOT_ROWS = 1 << 12  # rows of one key that may meet in a task
HOT_KEYS = 10_000


def rows_by_key(table: DataFrame, keys: list[str]) -> DataFrame:
    """How many rows (``rows``) each key has."""
    return table.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def hot_keys(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The keys with most ``rows``, ``HOT_KEYS`` at most, and the number of parts to cut each into (``__parts``).

    A key that is not among them holds less than one row in ``HOT_KEYS``.
    """
    hot = counts.where(F.col("rows") > HOT_ROWS).orderBy(F.desc("rows"), *keys).limit(HOT_KEYS)
    return hot.select(*keys, F.ceil(F.col("rows") / HOT_ROWS).alias("__parts"))


def copy_hot_rows(table: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    """One copy of a row for each part (``__part``) of its key; rows of all other keys stay single."""
    known = table.join(F.broadcast(hot), keys, "left")
    last = F.coalesce("__parts", F.lit(1)).cast("long") - 1
    return known.withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), last))).drop("__parts")


def spread_join(
    left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner", counts: DataFrame | None = None
) -> DataFrame:
    """Join a table whose ``key`` may be one value in a large share of its rows with one or a few rows per key.

    The left rows of a hot key are dealt over several parts by a hash of the
    whole row, and only the right rows of these keys are copied to every part.
    ``left`` is read twice, first to count its keys, so it should be a written
    table or a cheap scan; ``counts`` (``rows`` by key) saves that.  ``how`` is
    ``inner``, ``left`` or ``left_anti``.
    """
    keys = [key] if isinstance(key, str) else key
    hot = hot_keys(rows_by_key(left, keys) if counts is None else counts, keys)
    known = left.join(F.broadcast(hot), keys, "left")
    # Null keys match nothing, so they may go anywhere.
    parts = F.when(F.concat(*(F.col(k).cast("string") for k in keys)).isNull(), 64).otherwise(F.coalesce("__parts", F.lit(1)))
    dealt = known.withColumn("__part", F.pmod(F.xxhash64(*left.columns), parts.cast("long"))).drop("__parts")
    return dealt.join(copy_hot_rows(right, hot, keys), [*keys, "__part"], how).drop("__part")


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of every node to the smallest node among itself and them.

    ``edges`` (src, dst) has src > dst.  With ``larger``, every node hands its
    larger neighbours over; otherwise its smaller ones and itself.
    """
    both = edges.select(F.col("src").alias("node"), F.col("dst").alias("other"))
    if larger:
        both = both.unionByName(edges.select(F.col("dst").alias("node"), F.col("src").alias("other")))
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    moved = spread_join(both, least, "node")
    if larger:
        moved = moved.where("other > node").select(F.col("other").alias("src"), F.col("least").alias("dst"))
    else:
        moved = moved.select(F.col("other").alias("src"), F.col("least").alias("dst")).unionByName(
            least.select(F.col("node").alias("src"), F.col("least").alias("dst"))
        )
    return moved.where("src > dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest member of every node's connected component, from undirected edges (``src``, ``dst``).

    Alternates two star contractions until the edges stop changing, which then
    link every node straight to its component's smallest member.  The number of
    edges never grows, and rounds grow with the logarithm of a component's
    size, also on long paths.  Each round is written to the cluster's shared
    folder, and the round before it is deleted.  Returns ``node``, ``label``;
    null ends and loops link nothing, but a loop's node is returned.
    """
    given = materialize(
        edges.where("src is not null and dst is not null")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(),
        "component-edges",
    )
    loops = given.where("src = dst").select(F.col("src").alias("node"), F.col("dst").alias("label"))
    current = given.where("src > dst")
    state = None
    while True:
        totals = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")), F.sum(F.col("dst").cast("decimal(38,0)"))
        ).first()
        if totals == state:
            break
        state = totals
        following = materialize(_stars(_stars(current, larger=True), larger=False), "component-edges")
        release(current)
        current = following
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("label"))
    linked = current.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    return linked.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("label").alias("label"))
