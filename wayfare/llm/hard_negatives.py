"""Hard negatives: rows of another label that an anchor scores just below one of its positives.

Each positive opens a window of scores from its own score down to a share of it.
The windows of one anchor overlap, so they are not searched one by one: the
positives' scores cut the range into disjoint slots, every task keeps the best
few rows of each slot, and a window is read off as the end of the merged list
that starts at its slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.operators.sequences import top_k_per_group
from wayfare.session import materialize

POSITIVES = 5
NEGATIVES = 5
MIN_PERCENT = 80
SCALE = 256
VALUES_PER_PART = 1 << 22  # components that a task holds at once
SCORES_AT_ONCE = 1 << 21


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, codes`` with every component ``x`` of ``embedding`` as floor(scale * x).

    Rows without an id, a label or a vector, and those with a component that is
    null or not finite, are left out.  Of rows that share an id one stays.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = vectors.where("vec_id is not null and label is not null and embedding is not null")
    whole = whole.where(~F.exists("embedding", bad))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    one = F.min(F.struct(F.col("label"), codes.alias("codes"))).alias("one")
    return whole.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one).select("vec_id", "one.*")


def _matrix(column: pa.Array) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(sizes, default=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact inner products, as long as they fit 64 bits."""
    width = min(one.shape[1], two.shape[1])
    one, two = one[:, :width], two[:, :width]
    largest = float(np.abs(one).max(initial=0)) * float(np.abs(two).max(initial=0)) * width
    if largest < 2**53:  # floating point is exact there, and much faster
        return (one.astype(float) @ two.T.astype(float)).astype(np.int64)
    return one @ two.T


def _highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest allowed scores of every row; of equal ones the first columns."""
    if scores.shape[1] > k:
        least = np.iinfo(np.int64).min
        allowed = allowed & (scores >= np.partition(np.where(allowed, scores, least), -k, axis=1)[:, [-k]])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def _search(k: int, same_label: bool):
    """Rows come before the anchors that are held against them; yields each anchor's best rows by slot."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        table = None
        for batch in batches:
            anchors = batch.column("limits").is_valid()
            held.append(batch.filter(pc.invert(anchors)))
            batch = batch.filter(anchors)
            if not len(batch):
                continue
            if table is None:
                rows = pa.Table.from_batches(held).combine_chunks()
                table = _matrix(rows["codes"].combine_chunks())
                ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            step = max(1, SCORES_AT_ONCE // max(1, len(table)))
            for part in (batch.slice(at, step) for at in range(0, len(batch), step)):
                own, scores = part.column("vec_id").to_numpy(), _products(_matrix(part.column("codes")), table)
                alike = part.column("label").to_numpy()[:, None] == labels
                others = alike & (own[:, None] != ids) if same_label else ~alike
                # Slot j holds the scores up to limit j and above limit j + 1.
                limits = part.column("limits").to_pylist()
                for slot in range(max(map(len, limits)) - 1):
                    upper, above = (np.array([x[j] if j < len(x) else x[-1] for x in limits])[:, None] for j in (slot, slot + 1))
                    inside = others & (scores <= upper) & (scores > above)
                    if inside.any():
                        a, b = _highest(scores, inside, k)
                        yield pa.RecordBatch.from_pydict(
                            {"anchor_id": own[a], "slot": np.full(len(a), slot, np.int32), "vec_id": ids[b], "score": scores[a, b]}
                        )

    return emit


def _best_by_slot(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of every anchor and slot: ``anchor_id, slot, vec_id, score, rank``.

    Rows are dealt over parts of a size that a task can hold, and every part
    gets all anchors, one after another.
    """
    values = rows.agg(F.coalesce(F.sum(F.size("codes") + 1), F.lit(0))).first()[0]
    parts = max(2 * rows.sparkSession.sparkContext.defaultParallelism, -(-values // VALUES_PER_PART))
    dealt = rows.withColumn("limits", F.lit(None).cast("array<long>")).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
    copies = anchors.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    together = dealt.unionByName(copies).repartitionById(parts, F.col("part").cast("int"))
    ordered = together.sortWithinPartitions(F.col("limits").isNotNull(), "vec_id").drop("part")
    found = ordered.mapInArrow(_search(k, same_label), "anchor_id long, slot int, vec_id long, score long")
    return top_k_per_group(found, ["anchor_id", "slot"], [F.desc("score"), F.asc("vec_id")], k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Negatives of every anchor and positive, hardest first.

    ``vectors`` has ``vec_id``, ``label`` and ``codes`` (integers), one row per
    id; ``is_anchor`` picks the anchors.  A score is the inner product with the
    anchor; equal scores go by id.  An anchor's positives are the first rows of
    its label, itself left out.  For each, the first rows of other labels with
    ``min_percent`` % to 100 % of the positive's score are returned:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    A positive below zero has no such row.  Vectors of unequal length are
    compared as if the shorter one ended in zeros.
    """
    anchors = vectors.where(is_anchor)
    everything = F.array(F.lit(2**63 - 1), F.lit(-(2**63))).alias("limits")
    best = _best_by_slot(vectors, anchors.select("*", everything), positives, same_label=True)
    best = materialize(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    hundredths = lambda x: x.cast("decimal(20,0)") * F.lit(100)
    least = F.ceil(F.element_at("upper", -1).cast("decimal(20,0)") * F.lit(min_percent) / 100).cast("long")
    upper = F.sort_array(F.collect_set("positive_score"), asc=False)
    windows = best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(upper.alias("upper"))
    windows = windows.select("vec_id", F.concat("upper", F.array(least - 1)).alias("limits"))
    found = _best_by_slot(vectors, anchors.join(windows, "vec_id"), negatives, same_label=False)

    # At most `negatives` rows for each of at most `positives` slots.
    falling = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), F.col("vec_id").alias("negative_id"))))
    merged = found.groupBy("anchor_id").agg(falling.alias("merged"))
    score = F.col("positive_score")
    window = F.filter("merged", lambda x: (-x.below <= score) & (hundredths(-x.below) >= score.cast("decimal(20,0)") * F.lit(min_percent)))
    pairs = best.join(merged, "anchor_id").select("*", F.posexplode(F.slice(window, 1, negatives)).alias("at", "negative"))
    return pairs.select(
        "anchor_id",
        "positive_id",
        (F.col("at") + 1).alias("rank"),
        "negative.negative_id",
        "positive_score",
        (-F.col("negative.below")).alias("negative_score"),
    )


def mine_hard_negatives(vectors: DataFrame, anchors_every: int = 100) -> DataFrame:
    """Hard negatives for the rows of ``vec_id, label, embedding`` whose id is divisible by ``anchors_every``."""
    return hard_negatives(materialize(integer_vectors(vectors), "integer-vectors"), F.col("vec_id") % anchors_every == 0)
