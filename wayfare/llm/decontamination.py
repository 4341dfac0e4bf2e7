"""Benchmark decontamination: find test items in training text, also where words were substituted.

Words are compared through spaced seeds: masks that hash some of a window's
words and ignore the others, so a substituted word spoils only the masks that
look at it.  Hashes that a text shares with a test item place the item over the
text, and the words along that placement are then compared one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.quality import token_kinds
from wayfare.llm.text_arrays import SubstringHashes, mixed, runs, text_blocks
from wayfare.sources.tables import table_path

# 1: the word counts, 0: it is ignored.  However the substituted words lie, one of these fits into any 10 to 19 words of
# which four fifths are equal, and so into any longer stretch, as one of its parts of that size has that share too.
MASKS = ("111111", "1101111", "11110011", "110011011", "110101011")
MIN_WORDS = 10
MIN_EQUAL = 0.8


def short_masks(size: int) -> tuple[str, ...]:
    """Masks over all of an item under ``MIN_WORDS`` words: one fits unless more words are substituted than may be."""
    if size - 1 < MIN_EQUAL * size:
        return ("1" * size,)
    third = -(-size // 3)
    return tuple("".join("0" if k // third == part else "1" for k in range(size)) for part in range(3))


BLOCK_CHARS = 32_000_000
FILTER_BITS = 22


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of letters and digits, A-Z lowered, and the text of each."""
    lowered = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends, texts = runs((token_kinds()[lowered] == 1).astype(np.uint8), offsets)
    return SubstringHashes(lowered).of(starts, ends), texts


def seed_hashes(words: np.ndarray, texts: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which the mask's window stays in one text, and the hash of its counted words."""
    at = np.flatnonzero(texts[len(mask) - 1 :] == texts[: max(len(texts) - len(mask) + 1, 0)])
    total = np.full(len(at), int("1" + mask, 2), np.uint64)
    for k, counts in enumerate(mask):
        if counts == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[at + k]
    return at, mixed(total)


@dataclass
class ItemIndex:
    """Words of a block of test items and their seed hashes, in order of hash."""

    words: np.ndarray
    first: np.ndarray  # first word of each item, and the end
    hashes: np.ndarray
    at: np.ndarray  # word each hash starts at
    maybe: np.ndarray  # by the hash's top bits: whether any item has such a hash
    masks: tuple[str, ...]  # those that any item was hashed with

    @classmethod
    def of(cls, items: pa.Array) -> ItemIndex:
        parts = [(*word_hashes(data, offsets), first) for first, data, offsets in text_blocks(items)]
        words = np.concatenate([np.zeros(0, np.uint64), *(w for w, _, _ in parts)])
        owner = np.concatenate([np.zeros(0, np.int64), *(t + first for _, t, first in parts)])
        sizes = np.bincount(owner, minlength=len(items))
        used = {mask: sizes >= MIN_WORDS for mask in MASKS}
        used |= {mask: sizes == size for size in set(sizes[(sizes > 0) & (sizes < MIN_WORDS)].tolist()) for mask in short_masks(size)}
        seeds = []
        for mask, having in used.items():
            at, hashes = seed_hashes(words, owner, mask)
            seeds.append((at[having[owner[at]]], hashes[having[owner[at]]]))
        hashes, at = np.concatenate([h for _, h in seeds]), np.concatenate([a for a, _ in seeds])
        order = np.argsort(hashes, kind="stable")
        maybe = np.zeros(1 << FILTER_BITS, bool)
        maybe[hashes >> np.uint64(64 - FILTER_BITS)] = True
        return cls(words, np.searchsorted(owner, np.arange(len(items) + 1)), hashes[order], at[order], maybe, tuple(used))

    def placements(self, words: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Distinct (text, item, word of the block under the item's first word) rows that share a hash."""
        found = [np.zeros((0, 3), np.int64)]
        for mask in self.masks:
            at, hashes = seed_hashes(words, texts, mask)
            may = self.maybe[hashes >> np.uint64(64 - FILTER_BITS)]
            at, hashes = at[may], hashes[may]
            low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
            n = high - low
            k = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
            here, there = np.repeat(at, n), self.at[k]
            item = np.searchsorted(self.first, there, "right") - 1
            found.append(np.stack([texts[here], item, here - (there - self.first[item])], axis=1))
        return np.unique(np.concatenate(found), axis=0)


def longest_overlap(equal: np.ndarray, min_equal: float) -> tuple[int, int]:
    """Start and end of the longest stretch with at least the share ``min_equal`` of equal words; of such, the most equal."""
    gain = np.append(0.0, np.cumsum(equal - min_equal))
    # The highest gain from each place on never rises, so the last place not below a start's gain is found by order.
    highest = np.maximum.accumulate(gain[::-1])[::-1]
    ends = np.searchsorted(-highest, -gain, "right") - 1
    sizes = ends - np.arange(len(gain))
    starts = np.flatnonzero(sizes == sizes.max())
    start = int(starts[np.argmax(gain[ends[starts]] - gain[starts])])
    return start, int(ends[start])


def overlaps(column: pa.Array, index: ItemIndex, min_words: int, min_equal: float) -> list[list[tuple[int, int, int, int]]]:
    """Per text its overlaps: (item, first word in the text, words, equal words)."""
    out: list[list[tuple[int, int, int, int]]] = [[] for _ in range(len(column))]
    for first, data, offsets in text_blocks(column):
        words, texts = word_hashes(data, offsets)
        heads = np.searchsorted(texts, np.arange(len(offsets)))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, start in index.placements(words, texts).tolist():
            low, high = int(index.first[item]), int(index.first[item + 1])
            skip = max(0, int(heads[text]) - start)
            size = min(high - low, int(heads[text + 1]) - start) - skip
            equal = words[start + skip : start + skip + size] == index.words[low + skip : low + skip + size]
            a, b = longest_overlap(equal, min_equal - 1e-9)
            if b - a >= min(min_words, high - low):
                found = (b - a, int(equal[a:b].sum()), -(start + skip + a - int(heads[text])))
                best[text, item] = max(best.get((text, item), found), found)
        for (text, item), (size, same, at) in sorted(best.items()):
            out[first + text].append((item, -at, size, same))
    return out


def benchmark_overlaps(
    benchmark: DataFrame, text: Column, min_words: int = MIN_WORDS, min_equal: float = MIN_EQUAL
) -> Column:
    """Test items found in a text column: array of (item_id, first_word, n_words, n_equal), longest per item.

    An overlap has ``min_words`` words or the whole item, and at least the share
    ``min_equal`` of them equal; so an item of one to four words must occur as it
    is.  Null and empty texts and items overlap nothing.  The items are indexed
    in blocks of bounded size, so that any number of them fits; every text meets
    each block, and the driver holds one at a time.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"array<struct<item_id:{kind},first_word:int,n_words:int,n_equal:int>>"
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    found = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").toArrow()
        index = ItemIndex.of(block["text"].combine_chunks())
        ids = block["item_id"].to_pylist()
        shared = benchmark.sparkSession.sparkContext.broadcast(
            (ids, index.words, index.first, index.hashes, index.at, index.maybe, index.masks)
        )
        found.append(_overlap_udf(shared, schema, min_words, min_equal)(text))
    return found[0] if blocks == 1 else F.concat(*found)


def _overlap_udf(shared, schema: str, min_words: int, min_equal: float):
    def find(column: pa.Array) -> pa.Array:
        ids, *parts = shared.value
        names = ("first_word", "n_words", "n_equal")
        rows = overlaps(column, ItemIndex(*parts), min_words, min_equal)
        as_dicts = [[{"item_id": ids[x[0]], **dict(zip(names, x[1:], strict=True))} for x in row] for row in rows]
        return pa.array(as_dicts, kinds)

    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    kinds = to_arrow_type(_parse_datatype_string(schema))
    find.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, schema)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place and size of the overlap."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = docs.select("doc_id", benchmark_overlaps(benchmark, F.col("text")).alias("found")).where("size(found) > 0")
    return found.select("doc_id", F.inline("found"))
