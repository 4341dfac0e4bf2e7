"""Remove long passages that occur more than once, found with run-length compressed suffix indexes.

Every 200-byte string has an anchor: its 73-byte part with the smallest hash.
Equal strings have equal anchors, so only stretches of text around anchors that
occur again are looked at, and stretches are compared where their anchors are
equal.  Each task indexes blocks of such stretches by their suffixes, keeps the
places where runs of the Burrows-Wheeler transform end, and reads off for every
position how long it matches elsewhere.

A passage in very many texts has as many different stretches around its ends.
Where one anchor has more of them than an index should hold, their strings are
counted by hash instead, which spreads over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.text_arrays import SubstringHashes, mixed, text_blocks
from wayfare.operators.graph import spread_join
from wayfare.session import materialize
from wayfare.sources.tables import table_path

LENGTH = 200
DOUBLINGS = 7  # anchors compete in windows of 2**7 starts
GRAM = LENGTH - (1 << DOUBLINGS) + 1
FILTER_BITS = 24
INDEX_BYTES = 1 << 18
CROWDED = 4096  # different stretches around one anchor that go into one index, at most; under 2**21 bytes with INDEX_BYTES
SEPARATOR = 0xFF  # in no UTF-8 text
_PLACE = np.uint64((1 << 30) - 1)


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of each text whose strings share one anchor: (text, start, end, anchor hash, content hash)."""
    empty = tuple(np.zeros(0, np.int64) for _ in range(3)) + (np.zeros(0, np.uint64),) * 2
    if len(data) < LENGTH:
        return empty
    hashes = SubstringHashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    # Upper hash bits over the place counted down: the least is the rightmost of equal hashes.
    least = (grams & ~_PLACE) | (_PLACE - at.astype(np.uint64))
    for k in range(DOUBLINGS):
        least = np.minimum(least[: -(1 << k)], least[1 << k :])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    starts = np.flatnonzero(text == np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[LENGTH - 1 :])
    place, text = (_PLACE - (least[starts] & _PLACE)).astype(np.int64), text[starts]
    if not len(starts):
        return empty
    first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])))
    last = np.append(first[1:], len(starts)) - 1
    a, b, anchor = starts[first], starts[last] + LENGTH, place[first]
    content = mixed(hashes.of(a, b) + (anchor - a).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + (b - a).astype(np.uint64))
    return text[first], a, b, grams[anchor], content


def _all_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("key").to_numpy()
        for first, data, offsets in text_blocks(batch.column("text")):
            text, a, b, anchor, content = stretches(data, offsets)
            places = {"key": keys[first + text], "start": (a - offsets[text]).astype(np.int32), "size": (b - a).astype(np.int32)}
            yield pa.RecordBatch.from_pydict(places | {"anchor": anchor.view(np.int64), "content": content.view(np.int64)})


class Filter:
    """A bitmap of fixed size over the low bits of hashes: it may pass others, but never loses one."""

    def __init__(self, hashes: DataFrame):
        """``hashes`` has one column of longs; only the bitmap's used bytes reach the driver."""
        bit = F.col(hashes.columns[0]).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
        value = F.expr("shiftleft(1, cast(bit & 7 as int))")
        used = hashes.select(bit.alias("bit")).groupBy(F.shiftright("bit", 3).alias("octet")).agg(F.bit_or(value).alias("bits")).toArrow()
        octets = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
        octets[used["octet"].to_numpy()] = used["bits"].to_numpy()
        self.empty = not octets.any()
        self.shared = hashes.sparkSession.sparkContext.broadcast(octets.tobytes())

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        bit = hashes & np.uint64((1 << FILTER_BITS) - 1)
        octets = np.frombuffer(self.shared.value, np.uint8)[(bit >> np.uint64(3)).astype(np.int64)]
        return ((octets >> (bit & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def spot_hash(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of a place in a text."""
    return mixed(keys.view(np.uint64) * np.uint64(3) + starts.astype(np.uint64))


def _repeated_places(again: Filter):
    """The stretches whose anchor passes ``again``, with the hash of their place."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(again.passes(batch.column("anchor").to_numpy().view(np.uint64))))
            spot = spot_hash(batch.column("key").to_numpy(), batch.column("start").to_numpy())
            yield batch.append_column("spot", pa.array(spot.view(np.int64)))

    return emit


def _bodies(again: Filter, chosen: Filter, crowded: Filter):
    """The stretches at chosen places outside crowds, with their bytes."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for first, data, offsets in text_blocks(batch.column("text")):
                text, a, b, anchor, content = stretches(data, offsets)
                some = again.passes(anchor) & chosen.passes(spot_hash(keys[first + text], a - offsets[text])) & ~crowded.passes(anchor)
                text, a, b, anchor, content = (x[some] for x in (text, a, b, anchor, content))
                row = {"key": keys[first + text], "start": a - offsets[text], "anchor": anchor.view(np.int64), "content": content.view(np.int64)}
                raw = data.tobytes()
                row["body"] = pa.array([raw[x:y] for x, y in zip(a.tolist(), b.tolist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_pydict(row)

    return emit


def _strings(chosen: Filter, crowded: Filter, again: Filter | None = None):
    """Every 200-byte string of the chosen stretches in crowds, with its hash; with ``again``, those that pass it."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for first, data, offsets in text_blocks(batch.column("text")):
                text, a, b, anchor, _ = stretches(data, offsets)
                some = crowded.passes(anchor) & chosen.passes(spot_hash(keys[first + text], a - offsets[text]))
                if not some.any():
                    continue
                text, a, n = text[some], a[some], (b - a)[some] - LENGTH + 1
                at = np.repeat(a - (np.cumsum(n) - n), n) + np.arange(n.sum())
                text, string = np.repeat(text, n), SubstringHashes(data).of(at, at + LENGTH)
                if again is not None:
                    kept = again.passes(string)
                    text, at, string = text[kept], at[kept], string[kept]
                yield pa.RecordBatch.from_pydict({"key": keys[first + text], "start": at - offsets[text], "string": string.view(np.int64)})

    return emit


def one_of_each(texts: DataFrame, again: Filter, chosen: Filter, crowded: Filter) -> DataFrame:
    """One stretch per anchor and content outside the crowds, with its bytes: ``anchor, key, start, body``.

    The fuller ``chosen`` is, the more other copies pass it.  They are dropped
    here, before an anchor's stretches meet in one task, so there are never more
    of them than the anchor has different contents.
    """
    bodies = texts.mapInArrow(_bodies(again, chosen, crowded), "key long, start long, anchor long, content long, body binary")
    one = F.min(F.struct("key", "start", "body")).alias("one")
    return bodies.groupBy("anchor", "content").agg(one).select("anchor", "one.*")


class RunLengthIndex:
    """Suffix order of a block of stretches, kept where its Burrows-Wheeler transform starts a new run."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        """``data`` has fewer than 2**21 bytes."""
        self.data, self.starts, size = data, starts, len(data)
        padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.int64)
        key = np.zeros(size, np.int64)
        for k in range(7):
            key = (key << 8) | padded[k : k + size]
        order = np.argsort(key)
        rank, slots, key = np.zeros(size + 1, np.int64), np.arange(size), key[order]
        self.ranks, width = [], 7
        while True:  # ranks by 7, 21, 63, 189 and 567 bytes; no stretch is longer
            # A rank is the first slot of those that are equal so far, counted from 1; 0 is beyond the end.
            first = np.append(True, key[1:] != key[:-1])
            rank[order[slots]] = np.maximum.accumulate(np.where(first, slots, 0)) + 1
            self.ranks.append((width, rank.astype(np.int32)))
            if width > LENGTH + (1 << DOUBLINGS):
                break
            # Only suffixes that are not alone yet are sorted further, within their slots.
            slots = slots[~(first & np.append(first[1:], True))]
            members = order[slots]
            key = rank[members] << 42
            for k in (1, 2):
                key |= rank[np.minimum(members + k * width, size)] << (21 * (2 - k))
            by = np.argsort(key)
            order[slots], key, width = members[by], key[by], width * 3
        self.order = order
        self.transform = data[order - 1]

    def common(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Length of the common start of different suffixes, exact below 567."""
        length, size = np.zeros(len(one), np.int64), len(self.data)
        for width, rank in reversed(self.ranks):
            for _ in range(2):
                a, b = np.minimum(one + length, size), np.minimum(two + length, size)
                length += np.where(rank[a] == rank[b], width, 0)
        for _ in range(6):
            a, b = np.minimum(one + length, size - 1), np.minimum(two + length, size - 1)
            length += (self.data[a] == self.data[b]) & (np.maximum(one, two) + length < size)
        return length

    def matching_statistics(self) -> np.ndarray:
        """For every position the longest match that starts elsewhere in the block.

        Inside a run a suffix and its neighbour are both continued from the
        position before, so the match is one shorter than there.  Only run ends
        and starts of stretches are compared.
        """
        best = np.zeros(len(self.data), np.int64)
        fresh = np.zeros(len(self.data), bool)
        fresh[self.starts] = True
        change = self.transform[1:] != self.transform[:-1]
        for own, other, edge in ((self.order[1:], self.order[:-1], change), (self.order[:-1], self.order[1:], change)):
            sampled = edge | fresh[own]
            value = np.zeros(len(self.data), np.int64)
            known = fresh.copy()
            value[own[sampled]] = self.common(own[sampled], other[sampled])
            known[own[sampled]] = True
            at = np.arange(len(self.data))
            last = np.maximum.accumulate(np.where(known, at, 0))
            best = np.maximum(best, value[last] - (at - last))
        return best


def _long_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, start, anchor, body) come sorted by anchor; yields the ranges that occur elsewhere."""

    def of_block(keys: list[int], starts: list[int], bodies: list[bytes]) -> pa.RecordBatch:
        sizes = np.array([len(body) + 1 for body in bodies])
        heads = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(body + bytes([SEPARATOR]) for body in bodies), np.uint8)
        owner = np.repeat(np.arange(len(bodies)), sizes)
        at = np.arange(len(data))
        # A match may run on into the next stretch; only what lies inside its own counts.
        long = (RunLengthIndex(data, heads).matching_statistics() >= LENGTH) & (at + LENGTH < (heads + sizes)[owner])
        hit = np.flatnonzero(long)
        first = np.append(True, (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0))[: len(hit)]
        low, high = hit[first], hit[np.append(first[1:], True)[: len(hit)]]
        whose = owner[low]
        shift = np.array(starts)[whose] - heads[whose]
        return pa.RecordBatch.from_pydict({"key": np.array(keys)[whose], "first": low + shift, "last": high + LENGTH + shift})

    held: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(batch.column(k).to_pylist() for k in ("anchor", "key", "start", "body")), strict=True):
            if size >= INDEX_BYTES and row[0] != held[-1][0]:
                yield of_block(*map(list, list(zip(*held, strict=True))[1:]))
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield of_block(*map(list, list(zip(*held, strict=True))[1:]))


def _without(text: pa.Array, parts: pa.Array) -> pa.Array:
    rows = []
    for body, spans in zip(text, parts, strict=True):
        raw = (body.as_py() or "").encode()
        kept, at, removed, runs, end = hashlib.sha256(), 0, 0, 0, -1
        for span in sorted((s["first"], s["last"]) for s in spans.as_py() or ()):
            runs += span[0] > end
            kept.update(raw[at : max(at, span[0])])
            removed += max(0, span[1] - max(at, span[0]))
            at, end = max(at, span[1]), max(end, span[1])
        kept.update(raw[at:])
        rows.append({"n_bytes": len(raw), "n_removed": removed, "n_spans": runs, "kept_sha256": kept.hexdigest()})
    kind = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
    return pa.array(rows, pa.struct(kind))


def _crowded_matches(texts: DataFrame, chosen: Filter, crowded: Filter) -> DataFrame:
    """Ranges (key, first, last) of the strings that occur again among the chosen stretches in crowds."""
    schema = "key long, start long, string long"
    counts = texts.mapInArrow(_strings(chosen, crowded), schema).groupBy("string").count()
    counts = materialize(counts.where("count > 1"), "repeated-strings")
    repeated = counts.select("string")
    hits = texts.mapInArrow(_strings(chosen, crowded, Filter(repeated)), schema)
    found = spread_join(materialize(hits, "crowded-strings"), repeated, "string", counts=counts.withColumnRenamed("count", "rows"))
    return found.select("key", F.col("start").alias("first"), (F.col("start") + LENGTH).alias("last"))


def repeated_parts(docs: DataFrame, crowded_above: int = CROWDED) -> DataFrame:
    """Byte ranges of texts that repeat, by text ``key``: ``key``, ``parts`` (array of first, last; they may overlap).

    ``docs`` has ``key`` and ``text``.  A range covers 200-byte strings that
    also start anywhere else, in the same text or another.  Null and short texts
    have none.
    """
    texts = docs.where(F.octet_length("text") >= LENGTH).select("key", "text")
    schema = "key long, start int, size int, anchor long, content long"
    everywhere = materialize(texts.mapInArrow(_all_stretches, schema), "stretches")
    again = Filter(everywhere.groupBy("anchor").count().where("count > 1").select("anchor"))
    places = everywhere.mapInArrow(_repeated_places(again), f"{schema}, spot long")

    # Equal stretches repeat as a whole; where an anchor has different ones, one of each is compared.
    contents = materialize(
        places.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min("spot").alias("spot")), "stretch-contents"
    )
    mixed_anchors = materialize(contents.groupBy("anchor").count().where("count > 1"), "mixed-anchors")
    chosen = Filter(spread_join(contents.select("anchor", "spot"), mixed_anchors.select("anchor"), "anchor").select("spot"))
    # An anchor belongs to the crowds if it passes this filter, so each is looked at in one way only.
    crowded = Filter(mixed_anchors.where(F.col("count") > crowded_above).select("anchor"))
    bodies = one_of_each(texts, again, chosen, crowded).repartition("anchor").sortWithinPartitions("anchor")
    partly = bodies.mapInArrow(_long_matches, "key long, first long, last long")
    if not crowded.empty:
        partly = partly.unionByName(_crowded_matches(texts, chosen, crowded))

    copied = contents.where("copies > 1").select("content").distinct()
    counts = contents.groupBy("content").agg(F.sum("copies").alias("rows"))
    wholly = spread_join(places.select("key", "start", "size", "content"), copied, "content", counts=counts)
    ranges = wholly.select("key", F.col("start").alias("first"), (F.col("start") + F.col("size")).alias("last")).unionByName(partly)
    return ranges.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("parts"))


def remove_repeats(docs: DataFrame, crowded_above: int = CROWDED) -> DataFrame:
    """Sizes and digest of every text without its repeated parts: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.

    Rows that repeat a document count as copies of it.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    _without.__annotations__ = {"text": pa.Array, "parts": pa.Array, "return": pa.Array}
    without = F.arrow_udf(_without, "struct<n_bytes:long,n_removed:long,n_spans:long,kept_sha256:string>")
    joined = keyed.join(repeated_parts(keyed, crowded_above), "key", "left")
    return joined.select("doc_id", without("text", "parts").alias("out")).select("doc_id", "out.*")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that occur more than once."""
    return remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
