"""Mix overlapping sources to target weights by routing words through a min-cost flow.

Documents are summed by membership pattern (the set of sources they belong to).
Each pattern offers its words once at a low cost and again at higher ones, each
source takes up to its target, and the cheapest flow says how many words every
pattern gives.  Documents then fill that amount in a seeded random order.
"""

from __future__ import annotations

import json
from collections.abc import Hashable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayfare.sources.tables import table_path

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
PARTS = 4096


def n_words(text: Column) -> Column:
    """Words between spaces and the controls from tab to carriage return; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; none gets over ``most`` times its size, and what that leaves is shared again."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def min_cost_flow(edges: list[list], source: Hashable, sink: Hashable) -> list[int]:
    """Flow on each (from, to, capacity, cost) edge of the largest flow that costs least.

    Successive cheapest paths; every path fills an edge, so the time follows the
    size of the graph and not the amounts.
    """
    ends, room, costs, out = [], [], [], {}
    for a, b, capacity, cost in edges:
        for x, y, r, c in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(ends))
            ends.append(y)
            room.append(r)
            costs.append(c)
    while True:
        cost, via, queue = {source: 0}, {}, [source]
        for node in queue:
            for e in out.get(node, ()):
                if room[e] > 0 and cost[node] + costs[e] < cost.get(ends[e], float("inf")):
                    cost[ends[e]], via[ends[e]] = cost[node] + costs[e], e
                    queue.append(ends[e])
        if sink not in cost:
            return [room[e] for e in range(1, len(room), 2)]
        path, node = [], sink
        while node != source:
            path.append(via[node])
            node = ends[via[node] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount


def separate(patterns: dict[str, list]) -> list[list[str]]:
    """Patterns in groups that have no source in common."""
    above: dict[Hashable, Hashable] = {}

    def top(name: Hashable) -> Hashable:
        while above.setdefault(name, name) != name:
            above[name] = above[above[name]]
            name = above[name]
        return name

    for members in patterns.values():
        for name in members[1:]:
            above[top(name)] = top(members[0])
    groups: dict[Hashable, list[str]] = {}
    for pattern, members in patterns.items():
        if members:
            groups.setdefault(top(members[0]), []).append(pattern)
    return list(groups.values())


def mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: int = MAX_REPEATS,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Words that the mix takes of every document, and what was asked of each source.

    ``docs`` has ``doc_id``, ``size`` (words) and ``sources`` (array of names; a
    document may be in several, and null is a source like any other).  Sources
    in code-point order, null last, take ``weights`` in turn and share ``share``
    times all words, at most ``max_repeats`` times what each has.  Adds ``taken``
    to ``doc_id``, ``size``, ``sources``; up to ``max_repeats`` times the size.
    One document of a pattern may be taken in part, which meets the target
    exactly.  Empty documents and those in no source give nothing.

    The second table has ``source``, ``source_size`` and ``target``.

    The flow is solved on the driver over sums by pattern, whose number depends
    on the sources and not on the documents.  Patterns that share no source are
    solved apart, so very many sources that do not overlap take little time.
    """
    marked = docs.select("doc_id", "size", "sources", F.to_json(F.sort_array(F.array_distinct("sources"))).alias("pattern"))
    sums = {r.pattern: r.words for r in marked.groupBy("pattern").agg(F.sum("size").alias("words")).collect() if r.pattern}
    patterns = {p: json.loads(p) for p in sums}
    names = sorted({s for members in patterns.values() for s in members}, key=lambda s: (s is None, s or ""))
    held: dict[Hashable, int] = {}
    for p, members in patterns.items():
        for s in members:
            held[s] = held.get(s, 0) + sums[p]
    sizes = [held[s] for s in names]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share * sum(sums.values()), max_repeats)
    wanted = dict(zip(names, map(round, targets), strict=True))
    given = dict.fromkeys(sums, 0)
    for group in separate(patterns):
        edges = [["all", ("pattern", p), sums[p], 2 * copy] for p in group for copy in range(max_repeats)]
        offers = len(edges)
        edges += [[("pattern", p), ("source", s), max_repeats * sums[p], 0] for p in group for s in patterns[p]]
        edges += [[("source", s), "mix", wanted[s], 0] for s in {s: None for p in group for s in patterns[p]}]
        for (_, node, _, _), amount in zip(edges[:offers], min_cost_flow(edges, "all", "mix"), strict=False):
            given[node[1]] += amount

    spark = docs.sparkSession
    plan = spark.createDataFrame([(p, n, given[p]) for p, n in sums.items()], "pattern string, words long, given long")
    info = spark.createDataFrame(list(zip(names, sizes, targets, strict=True)), "source string, source_size long, target double")
    return _fill(marked, plan, seed), info


def _fill(marked: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Take documents of each pattern in seeded order until the amount given is reached, then again from the start.

    A pattern's running total is split: totals of ``PARTS`` parts of the order
    first, then the order within each part, so no task sorts a whole pattern.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    marked = marked.withColumn("order", order).withColumn("part", F.shiftright("order", 64 - PARTS.bit_length() + 1))
    parts = marked.groupBy("pattern", "part").agg(F.sum("size").alias("part_size"))
    upto = Window.partitionBy("pattern").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = parts.select("pattern", "part", (F.sum("part_size").over(upto) - F.col("part_size")).alias("before_part"))
    within = Window.partitionBy("pattern", "part").orderBy("order", "doc_id", "size")
    within = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = marked.join(parts, ["pattern", "part"], "left").withColumn(
        "before", F.col("before_part") + F.sum("size").over(within) - F.col("size")
    )
    placed = placed.join(plan, "pattern", "left")
    rounds = F.when(F.col("words") > 0, F.floor(F.col("given") / F.col("words"))).otherwise(0)
    rest = F.col("given") - rounds * F.col("words")
    taken = rounds * F.col("size") + F.least(F.greatest(rest - F.col("before"), F.lit(0)), F.col("size"))
    return placed.select("doc_id", "size", "sources", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))


def mix_by_source(docs: DataFrame) -> DataFrame:
    """Mix documents of one source each: ``doc_id, size, source_size, target, taken``."""
    mixed, info = mix(docs.select("doc_id", n_words(F.col("text")).alias("size"), F.array("source").alias("sources")))
    return mixed.join(info, mixed.sources[0].eqNullSafe(info.source)).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take of every document so that the sources meet their target weights."""
    return mix_by_source(spark.read.parquet(table_path(tables_dir, "documents")))
