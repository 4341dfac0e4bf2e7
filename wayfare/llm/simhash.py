"""Near-duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

The pairs are found through a covering code.  A fingerprint is cut into three
blocks; two fingerprints that differ in at most four bits differ in at most two
within some two of the blocks.  Each block is covered by the code words of the
binary Golay code: every 23-bit value lies within three bits of exactly one.
So a fingerprint is at home at one anchor (a pair of code words) for each two
blocks, and any fingerprint close to it is found among those that visit that
anchor from within the covering radius plus the distance allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.text_arrays import is_space, text_blocks, words
from wayfare.operators.graph import connected_components, spread_join
from wayfare.session import materialize
from wayfare.sources.tables import table_path

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

BLOCKS = ((0, 22), (22, 21), (43, 21))  # first bit and width of each block
CODE_BITS, CODE_RADIUS = 23, 3
CODE_POLYNOMIAL = 0b101011100011  # generator of the binary Golay code
SLICE = 1024
PAIRS_AT_ONCE = 1 << 20


def fingerprints(column: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each whole text: a bit is set if it is set in over half of the shingles' hashes."""
    out = np.zeros(len(column), np.uint64)
    for first, data, offsets in text_blocks(column):
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        starts, ends, texts = words(data, offsets)
        # One space between words, so that every shingle is one slice.
        sizes = ends - starts
        joined_ends = np.cumsum(sizes + 1) - 1
        joined_starts = joined_ends - sizes
        joined = np.full(int(joined_ends[-1]) + 1 if len(sizes) else 0, 32, np.uint8)
        inside = np.repeat(starts - joined_starts, sizes)
        at = np.arange(len(inside)) + np.repeat(np.arange(len(sizes)), sizes)
        joined[at] = data[at + inside]
        raw = joined.tobytes()
        counts = np.bincount(texts, minlength=len(offsets) - 1)
        heads = np.cumsum(counts) - counts
        for i in np.flatnonzero(counts):
            n = max(int(counts[i]) - shingle_words + 1, 1)
            last = min(shingle_words, int(counts[i])) - 1
            a = joined_starts[heads[i] : heads[i] + n].tolist()
            b = joined_ends[heads[i] + last : heads[i] + last + n].tolist()
            hashes = [xxhash.xxh64_intdigest(raw[x:y], HASH_SEED) for x, y in zip(a, b, strict=True)]
            out[first + i] = _majority(np.array(hashes, np.uint64))
    return out


def _majority(hashes: np.ndarray) -> np.uint64:
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer; no words: zero."""

    def of(column: pa.Array) -> pa.Array:
        return pa.array(fingerprints(column, shingle_words).view(np.int64))

    of.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, "long")(text)


class Anchors:
    """Code words near any 23-bit value, in order of distance."""

    def __init__(self, reach: int):
        patterns, weights = [0], [0]
        for weight in range(1, CODE_RADIUS + reach + 1):
            found = [sum(1 << i for i in bits) for bits in combinations(range(CODE_BITS), weight)]
            patterns += found
            weights += [weight] * len(found)
        patterns, weights = np.array(patterns), np.array(weights)
        syndromes = self.syndrome(patterns)
        order = np.lexsort((patterns, weights, syndromes))
        self.patterns, size = patterns[order], 1 << (CODE_BITS - 12)
        self.first = np.searchsorted(syndromes[order], np.arange(size))
        # Code words within the covering radius plus 0, 1, ... bits, by syndrome.
        self.counts = [np.bincount(syndromes[weights <= CODE_RADIUS + extra], minlength=size) for extra in range(reach + 1)]

    @staticmethod
    def syndrome(values: np.ndarray) -> np.ndarray:
        """Remainder of each value, as a polynomial over two elements, by the code's generator."""
        left = values.copy()
        for bit in range(CODE_BITS - 1, 10, -1):
            left ^= ((left >> bit) & 1) * (CODE_POLYNOMIAL << (bit - 11))
        return left

    def visits(self, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor pairs near pairs of block values: (row, anchor, whether it is the row's home)."""
        s1, s2 = self.syndrome(one), self.syndrome(two)
        reach = len(self.counts) - 1
        rows, anchors, homes = [], [], []
        for extra in range(reach + 1):  # extra bits in block one; the rest may be in block two
            low = self.counts[extra - 1][s1] if extra else np.zeros_like(s1)
            n1, n2 = self.counts[extra][s1] - low, self.counts[reach - extra][s2]
            row = np.repeat(np.arange(len(one)), n1 * n2)
            k = np.arange(len(row)) - np.repeat(np.cumsum(n1 * n2) - n1 * n2, n1 * n2)
            i, j = low[row] + k // n2[row], k % n2[row]
            c1 = one[row] ^ self.patterns[self.first[s1[row]] + i]
            c2 = two[row] ^ self.patterns[self.first[s2[row]] + j]
            rows.append(row)
            anchors.append((c1 << CODE_BITS) | c2)
            homes.append((i == 0) & (j == 0))
        return np.concatenate(rows), np.concatenate(anchors), np.concatenate(homes)


def _anchor_rows(reach: int, homes_only: bool):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = Anchors(0 if homes_only else reach)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                fp = batch.column("fp").to_numpy()[at : at + 4096]
                blocks = [(fp >> low) & ((1 << width) - 1) for low, width in BLOCKS]
                for k, (one, two) in enumerate(combinations(range(len(BLOCKS)), 2)):
                    row, anchor, home = near.visits(blocks[one], blocks[two])
                    columns = [pa.array(anchor | (k << 2 * CODE_BITS)), pa.array(fp[row])]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(home)], ["anchor", "fp", "home"])

    return emit


def star_forest(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few edges as connect what the given edges connect: every node to its group's smallest."""
    nodes = np.sort(np.concatenate([one, two]))
    nodes = nodes[np.append(True, nodes[1:] != nodes[:-1])] if len(nodes) else nodes
    a, b, label = np.searchsorted(nodes, one), np.searchsorted(nodes, two), np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        following = label.copy()
        np.minimum.at(following, label[a], least)
        np.minimum.at(following, label[b], least)
        following = following[following]
        if np.array_equal(following, label):
            moved = label != np.arange(len(nodes))
            return nodes[moved], nodes[label[moved]]
        label = following


def _compare(max_bits: int):
    def close_pairs(anchor: np.ndarray, fp: np.ndarray, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        sizes = np.diff(np.append(starts, len(anchor)))
        hosts = np.flatnonzero(home & (np.repeat(sizes, sizes) > 1))
        first, size = np.repeat(starts, sizes)[hosts], np.repeat(sizes, sizes)[hosts]
        done = 0
        while done < len(hosts):
            last = max(done + 1, int(np.searchsorted(np.cumsum(size[done:]), PAIRS_AT_ONCE, "right")) + done)
            n = size[done:last]
            host = np.repeat(hosts[done:last], n)
            guest = np.arange(len(host)) + np.repeat(first[done:last] - (np.cumsum(n) - n), n)
            near = (np.bitwise_count((fp[host] ^ fp[guest]).view(np.uint64)) <= max_bits) & (fp[host] != fp[guest])
            yield fp[host[near]], fp[guest[near]]
            done = last

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor; an anchor that a batch leaves open waits for the next batch."""
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]
        src, dst = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is None:
                ready, held = held, None
            else:
                new = [batch.column(k).to_numpy(zero_copy_only=False) for k in ("anchor", "fp", "home")]
                joined = [np.concatenate(x) for x in zip(held, new, strict=True)]
                cut = int(np.searchsorted(joined[0], joined[0][-1])) if len(joined[0]) else 0
                ready, held = [x[:cut] for x in joined], [x[cut:] for x in joined]
            if len(ready[0]):
                for one, two in close_pairs(*ready):
                    if len(one):
                        src, dst = star_forest(np.concatenate([src, one]), np.concatenate([dst, two]))
        yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    return link


def close_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) that connect all fingerprints at ``max_bits`` or fewer differing bits.

    ``distinct`` has one row per fingerprint (``fp``).  Not every close pair is
    returned: each task reports only as many links as connect what it found, so
    a dense group of near copies costs links in proportion to its members.  An
    anchor that is home to many fingerprints is cut into slices of its homes,
    and its visitors go to every slice.
    """
    reach = 2 * max_bits // len(BLOCKS)
    schema = "anchor long, fp long, home boolean"
    # Few bytes become many rows here, so the table's few files must not set the number of tasks.
    fps = distinct.select("fp").repartition(4 * distinct.sparkSession.sparkContext.defaultParallelism, "fp")
    homes = fps.mapInArrow(_anchor_rows(reach, homes_only=True), schema)
    crowded = materialize(
        homes.groupBy("anchor").count().where(F.col("count") > SLICE).select("anchor", F.ceil(F.col("count") / SLICE).alias("slices")),
        "crowded-anchors",
    )
    rows = fps.mapInArrow(_anchor_rows(reach, homes_only=False), schema).join(crowded, "anchor", "left")
    own = F.pmod(F.xxhash64("fp"), F.coalesce("slices", F.lit(1)))
    rows = rows.withColumn("own", own).withColumn(
        "slice", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("slices", F.lit(1)) - 1))
    )
    rows = rows.select("anchor", "slice", "fp", (F.col("home") & (F.col("own") == F.col("slice"))).alias("home"))
    # Slices of one anchor are told apart by the high bits, which anchors leave free.
    rows = rows.select((F.col("anchor") + F.shiftleft(F.col("slice"), 48)).alias("anchor"), "fp", "home")
    dealt = rows.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(_compare(max_bits), "src long, dst long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id``, ``fp``, ``component_id`` (smallest id of the group).

    Documents are in one group if a chain of links at ``max_bits`` or fewer
    differing bits joins them.  Null and empty texts have fingerprint zero and
    link like any other.  Repeated ids stay as they are; a null id never names
    a group unless the group has no other.
    """
    marked = materialize(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    distinct = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(close_fingerprints(distinct, max_bits))
    labelled = distinct.join(components.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "label", F.coalesce("label", "fp")
    )
    labelled = materialize(labelled, "labelled-fingerprints")
    first = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = spread_join(labelled.select("fp", "label"), first, "label").select("fp", "component_id")
    return spread_join(marked, groups, "fp").select("doc_id", "fp", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    groups = near_duplicate_groups(docs)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
