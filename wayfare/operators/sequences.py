"""Ordered-sequence building blocks that hold up under heavily skewed keys.

A window partitioned by passenger alone sends all of one passenger's rows to
one task; a block-booking account can hold a large share of a table.  The
helpers here split each key's sequence into buckets that follow the sort
order (a calendar day, a block of change ids), so a window partition never
holds more than one bucket of one key:

1. a window over ``(key, bucket)`` gives each row the facts about earlier rows
   of its own bucket;
2. an aggregate gives one summary row per ``(key, bucket)``;
3. a window over those summaries, partitioned by key, carries the facts of
   earlier buckets; it holds one row per bucket, so its size is bounded by the
   number of buckets (days of the calendar), not by the number of rows;
4. a join on ``(key, bucket)`` combines both.

Steps 1 and 4 share the ``(key, bucket)`` hash partitioning, so the large side
is shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEST_AT_ONCE = 1 << 20  # rows gathered before the best of them are picked


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def carry_before(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str],
    *,
    previous: Mapping[str, Column | str] | None = None,
    sums: Mapping[str, Column | str] | None = None,
    maxes: Mapping[str, Column | str] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add facts about the rows that come before each row within its key.

    Rows of one key are ordered by ``bucket`` and then ``order`` (ascending,
    nulls first; all reversed when ``descending``), and that order must be
    total.  For every output name:

    * ``previous[name]``: the expression's value on the row just before, as a
      one-field struct ``name.v`` so that a null value differs from "no
      previous row" (the struct itself is then null);
    * ``sums[name]``: the sum of the expression over all earlier rows (0 when
      there is none);
    * ``maxes[name]``: the maximum over all earlier rows (null when there is
      none or all are null).
    """
    previous = dict(previous or {})
    sums = dict(sums or {})
    maxes = dict(maxes or {})
    part = [*keys, bucket]

    if descending:
        sort = [F.col(c).desc_nulls_last() for c in order]
        bucket_sort = F.col(bucket).desc_nulls_last()
    else:
        sort = [F.col(c).asc_nulls_first() for c in order]
        bucket_sort = F.col(bucket).asc_nulls_first()
    w = Window.partitionBy(*part).orderBy(*sort)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    base = df
    for n, e in previous.items():
        base = base.withColumn(f"__pv_{n}", F.struct(_c(e).alias("v")))
    for n, e in sums.items():
        base = base.withColumn(f"__sv_{n}", _c(e))
    for n, e in maxes.items():
        base = base.withColumn(f"__mv_{n}", _c(e))

    local_cols = []
    for n in previous:
        local_cols.append(F.lag(f"__pv_{n}").over(w).alias(f"__pl_{n}"))
    for n in sums:
        local_cols.append(F.sum(f"__sv_{n}").over(before).alias(f"__sl_{n}"))
    for n in maxes:
        local_cols.append(F.max(f"__mv_{n}").over(before).alias(f"__ml_{n}"))
    local = base.select("*", *local_cols)

    # One row per (key, bucket): the bucket's last row and its totals.
    order_struct = F.struct(*[F.col(c) for c in order])
    bucket_aggs = []
    for n in previous:
        pick = F.min_by if descending else F.max_by
        bucket_aggs.append(pick(F.col(f"__pv_{n}"), order_struct).alias(f"__pb_{n}"))
    for n in sums:
        bucket_aggs.append(F.sum(f"__sv_{n}").alias(f"__sb_{n}"))
    for n in maxes:
        bucket_aggs.append(F.max(f"__mv_{n}").alias(f"__mb_{n}"))
    per_bucket = base.groupBy(*part).agg(*bucket_aggs)

    wk = Window.partitionBy(*keys).orderBy(bucket_sort)
    wk_before = wk.rowsBetween(Window.unboundedPreceding, -1)
    carried_cols = []
    for n in previous:
        carried_cols.append(F.lag(f"__pb_{n}").over(wk).alias(f"__pc_{n}"))
    for n in sums:
        carried_cols.append(F.sum(f"__sb_{n}").over(wk_before).alias(f"__sc_{n}"))
    for n in maxes:
        carried_cols.append(F.max(f"__mb_{n}").over(wk_before).alias(f"__mc_{n}"))
    carried = per_bucket.select(*part, *carried_cols)

    joined = local.join(carried, on=part, how="inner")
    out_cols = []
    for n in previous:
        out_cols.append(F.coalesce(F.col(f"__pl_{n}"), F.col(f"__pc_{n}")).alias(n))
    for n in sums:
        out_cols.append((F.coalesce(F.col(f"__sl_{n}"), F.lit(0)) + F.coalesce(F.col(f"__sc_{n}"), F.lit(0))).alias(n))
    for n in maxes:
        out_cols.append(F.greatest(F.col(f"__ml_{n}"), F.col(f"__mc_{n}")).alias(n))
    keep = [c for c in df.columns]
    return joined.select(*keep, *out_cols)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    *,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the ``k`` first rows of every group in ``order``, numbered 1 to k.

    The order must be total.  Spark plans ``row_number() <= k`` with a
    partial ``WindowGroupLimit`` before the shuffle: every map task keeps
    only its top ``k`` rows per group, so a group with a huge number of rows
    sends at most ``k`` rows per task across the network and the final window
    ranks a bounded set.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def best_places(groups: np.ndarray, measure: np.ndarray, ties: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` rows of every group with the greatest ``measure`` are (ties to the smaller of ``ties``)."""
    order = np.lexsort([ties, -measure, groups])
    groups, place = groups[order], np.arange(len(order))
    first = np.where(np.diff(groups, prepend=groups[0] - 1) != 0, place, 0)
    return order[place - np.maximum.accumulate(first) < k]


def keep_best(df: DataFrame, group: str, best: str, tie: str, k: int) -> DataFrame:
    """Drop rows that cannot be among the ``k`` of their group with the greatest ``best`` (ties to the smaller ``tie``).

    For very many rows in few groups, ahead of :func:`top_k_per_group`, whose
    first step sorts all rows of a task.  Here a task holds twice its best rows
    at most, or ``BEST_AT_ONCE``, and never sorts on disk.  All three columns are
    numbers without nulls.
    """

    def cut(held: list[pa.RecordBatch]) -> pa.Table:
        rows = pa.Table.from_batches(held)
        return rows.take(best_places(*(rows.column(c).to_numpy() for c in (group, best, tie)), k))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, limit = [], 0, BEST_AT_ONCE
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= limit:
                kept = cut(held)
                held, rows = kept.combine_chunks().to_batches(), kept.num_rows
                limit = max(BEST_AT_ONCE, 2 * rows)
        if rows:
            yield from cut(held).combine_chunks().to_batches(max_chunksize=1 << 16)

    return df.mapInArrow(keep, df.schema)


def explode_count(df: DataFrame, count_col: str, index_col: str, chunk: int = 4096) -> DataFrame:
    """One row per index ``0 .. count-1`` of every input row (none when count <= 0).

    A row with a large count is first split into chunks that are shuffled
    apart, so one input row never makes one task produce all its outputs.
    """
    n = F.col(count_col)
    small = df.where((n > 0) & (n <= chunk)).withColumn(index_col, F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1)))
    big = (
        df.where(n > chunk)
        .withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / chunk).cast("long") - 1)))
        .repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("__chunk")))
        .withColumn(
            index_col,
            F.explode(
                F.sequence(
                    F.col("__chunk") * chunk,
                    F.least(F.col("__chunk") * chunk + chunk, n.cast("long")) - 1,
                )
            ),
        )
        .drop("__chunk")
    )
    return small.unionByName(big)
