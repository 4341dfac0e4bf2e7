"""Personal data: known formats, and more of it by a skip-chain conditional random field.

Tokens with a digit or an at sign are the nodes.  Neighbours in the text are
linked, and tokens that repeat or end in the same digits are linked to one
shared node, so that none is further than two links from another, however many
there are.  Only tokens inside a known format are observed.  Loopy belief
propagation carries their labels on: a number that is written once as a phone
number and later without its country code gets one label throughout the text.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.text_arrays import text_blocks, words
from wayfare.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
LABELS = OTHER + 1
TRAINING_ROWS = 5_000
MIN_BELIEF = 0.9
ALIKE = (0.0, 5.0, 1e6)  # by kind of link, pairs with one label that are believed in before any is counted
SETTLED = 1e-3  # largest change of a message, in log units, that still counts
HALVED_EVERY = 50  # rounds after which messages move half as far, so that those that swing settle too

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Each starts where a run of digits starts, as no match can start later in a run that fails.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) - 9 * (d > "4") for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, searched from each at sign outwards, in time linear in the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = len(local.rstrip(LOCAL_PART)) + free
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every known format, by kind, then start; a match that fails its check is dropped."""
    out = [(0, a, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            out.append((1, m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = _digits(m[0]) if len(m[0]) <= 37 else ""
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((2, m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            out.append((3, m.start(), m.end()))
    return out


def shape(token: str) -> str:
    """How a token looks: runs of letters as a, runs of digits with their length up to nine, the rest as it is."""
    looks = re.sub(r"[0-9]+", lambda m: f"<{min(len(m[0]), 9)}>", re.sub(r"[^\W\d_]+", "a", token[:200]))
    return re.sub(r"(.)\1+", r"\1", looks)


def link_key(token: str) -> tuple[str, bool]:
    """Tokens with one key are linked: the last seven digits if there are as many, else the bare token.

    Also whether the key is such a number, which is the same one wherever it stands.
    """
    digits = _digits(token)
    return (digits[-7:], True) if len(digits) >= 7 else (token.strip(".,;:!?()[]\"'").lower(), False)


class Graph:
    """Nodes and links of a block of texts."""

    def __init__(self) -> None:
        self.text, self.start, self.end, self.shape, self.seen, self.label = [], [], [], [], [], []
        self.links: list[tuple[int, int]] = []  # neighbours
        self.groups: list[tuple[int, list[int]]] = []  # tokens alike, and their kind of link: 1, or 2 for one long number

    def add(self, text: int, body: str, tokens: list[tuple[int, int]], spans: list[tuple[int, int, int]]) -> None:
        """Add one text's tokens; spans that overlap a token give what is seen of it (the first kind wins).

        A token's ``label``, which only training reads, is what is seen of it, or else of the same number anywhere in the
        text; -1 is unknown.
        """
        by_start, alike, place = sorted((a, b, k) for k, a, b in spans), {}, 0
        for a, b in tokens:
            node, token = len(self.text), body[a:b]
            while place < len(by_start) and by_start[place][1] <= a:
                place += 1
            inside = [k for x, y, k in by_start[place : place + len(KINDS)] if x < b and y > a]
            if self.text and self.text[-1] == text and self.end[-1] + 1 == a:
                self.links.append((node - 1, node))
            alike.setdefault(link_key(token), []).append(node)
            for column, value in zip((self.text, self.start, self.end, self.shape, self.seen), (text, a, b, shape(token), min(inside, default=-1)), strict=True):
                column.append(value)
        self.label += self.seen[len(self.label) :]
        for (key, number), nodes in alike.items():
            if key and len(nodes) > 1:
                self.groups.append((1 + number, nodes))
                label = min((self.seen[n] for n in nodes if self.seen[n] >= 0), default=-1) if number else -1
                for node in nodes:
                    self.label[node] = label if self.seen[node] < 0 else self.seen[node]


def graphs(column: pa.Array) -> Iterator[tuple[Graph, int, list[list[tuple[int, int, int]]]]]:
    """Per block of texts: its graph, the index of its first text, and the known spans of each text."""
    for first, data, offsets in text_blocks(column):
        starts, ends, texts = words(data, offsets)
        telling = np.concatenate([[0], np.cumsum(((data >= 48) & (data <= 57)) | (data == 64))])
        some = telling[ends] > telling[starts]
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        base = points[offsets[texts[some]]]
        nodes = np.stack([texts[some], points[starts[some]] - base, points[ends[some]] - base], axis=1)
        cuts = np.searchsorted(nodes[:, 0], np.arange(len(offsets)))
        graph, spans = Graph(), []
        for i in range(len(offsets) - 1):
            if cuts[i] == cuts[i + 1]:
                spans.append([])
                continue
            body = column[first + i].as_py()
            spans.append(known_spans(body))
            graph.add(i, body, [(a, b) for _, a, b in nodes[cuts[i] : cuts[i + 1]].tolist()], spans[-1])
        yield graph, first, spans


def train(sample: DataFrame) -> dict:
    """Potentials from the known formats in ``text``, each factor fitted by itself: counts that stay small.

    How often each look has each label, and how often neighbours, tokens alike
    and equal numbers have each pair of labels.  Runs in one task on a bounded sample.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        looks, pairs = Counter(), np.zeros((3, LABELS, LABELS))
        for batch in batches:
            for graph, _, _ in graphs(batch.column("text")):
                labels = [OTHER if x < 0 else x for x in graph.label]
                looks.update(zip(graph.shape, labels, strict=True))
                for a, b in graph.links:
                    pairs[0, labels[a], labels[b]] += 1
                for kind, nodes in graph.groups:
                    for a, b in zip(nodes, nodes[1:], strict=False):
                        pairs[kind, labels[a], labels[b]] += 1
        common = [(look, label, n) for (look, label), n in looks.most_common(20_000)]
        yield pa.RecordBatch.from_pydict({"model": [json.dumps({"looks": common, "pairs": pairs.tolist()})]})

    row = sample.select("text").repartition(1).mapInArrow(count, "model string").first()
    return json.loads(row.model) if row else {"looks": [], "pairs": np.zeros((3, LABELS, LABELS)).tolist()}


class Field:
    """The random field's potentials and its message passing."""

    def __init__(self, model: dict):
        self.looks: dict[str, np.ndarray] = {}
        for look, label, n in model["looks"]:
            self.looks.setdefault(look, np.zeros(LABELS))[label] += n
        prior = np.full(LABELS, 0.05)
        prior[OTHER] = 1.0
        self.unknown = np.log(prior / prior.sum())
        self.looks = {k: np.log((v + prior) / (v + prior).sum()) for k, v in self.looks.items()}
        pairs = np.array(model["pairs"]) + np.array([0.5, 0.1, 0.1])[:, None, None] + np.eye(LABELS) * np.array(ALIKE)[:, None, None]
        pairs = pairs + pairs.transpose(0, 2, 1)
        ends = pairs.sum(2, keepdims=True)
        self.links = np.log(pairs * pairs.sum((1, 2), keepdims=True) / (ends * ends.transpose(0, 2, 1)))
        self.shared = np.log(ends[:, :, 0] / ends.sum((1, 2))[:, None])

    def beliefs(self, graph: Graph) -> np.ndarray:
        """Probability of each label for each token, once the messages have settled.

        The looks of tokens alike are the same evidence again and again, so they count once, at the node they share.
        """
        count = len(graph.shape)
        local = np.array([self.looks.get(s, self.unknown) for s in graph.shape] + [self.unknown] * len(graph.groups)).reshape(-1, LABELS)
        for k, (kind, nodes) in enumerate(graph.groups):
            local[count + k] = local[nodes].mean(0)
            local[nodes] = self.shared[kind]
        seen = np.array(graph.seen, np.int64)
        known = np.flatnonzero(seen >= 0)
        local[known] = -30.0
        local[known, seen[known]] = 0.0
        links = [(a, b, 0) for a, b in graph.links]
        links += [(count + k, node, kind) for k, (kind, nodes) in enumerate(graph.groups) for node in nodes]
        if links:
            a, b, kind = np.array(links).T
            source, target, kind = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([kind, kind])
            back = np.roll(np.arange(len(source)), len(a))
            sent, rounds, change = np.zeros((len(source), LABELS)), 0, np.inf
            while change > SETTLED:
                total = local.copy()
                np.add.at(total, target, sent)
                message = np.logaddexp.reduce((total[source] - sent[back])[:, :, None] + self.links[kind], axis=1)
                step = 0.5 ** (1 + rounds // HALVED_EVERY) * (message - np.logaddexp.reduce(message, axis=1, keepdims=True) - sent)
                sent, rounds, change = sent + step, rounds + 1, np.abs(step).max()
            np.add.at(local, target, sent)
        local = local[:count]
        return np.exp(local - np.logaddexp.reduce(local, axis=1, keepdims=True))


def find(column: pa.Array, field: Field, min_belief: float) -> list[tuple[list, list]]:
    """Per text: spans of known formats, and those that the field adds outside them."""
    out: list[tuple[list, list]] = [([], []) for _ in range(len(column))]
    for graph, first, spans in graphs(column):
        for i, known in enumerate(spans):
            out[first + i] = (known, [])
        if not graph.text:
            continue
        beliefs = field.beliefs(graph)
        label = beliefs[:, :OTHER].argmax(1)
        for node in np.flatnonzero((np.array(graph.seen) < 0) & (beliefs[:, :OTHER].max(1) >= min_belief)):
            added, kind, start = out[first + graph.text[node]][1], int(label[node]), graph.start[node]
            if added and added[-1][0] == kind and added[-1][2] + 1 == start:
                added[-1] = (kind, added[-1][1], graph.end[node])
            else:
                added.append((kind, start, graph.end[node]))
    return out


SPANS = "array<struct<kind:int,start:long,end:long>>"


def personal_data(sample: DataFrame, min_belief: float = MIN_BELIEF) -> Column:
    """Column function from text to ``known`` and ``added`` spans; trains on ``sample``.

    Spans have kind (index into ``KINDS``), start and end in code points.  Null
    and empty texts have none.
    """
    shared = sample.sparkSession.sparkContext.broadcast(train(sample))
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(text: pa.Array) -> pa.Array:
        names = ("kind", "start", "end")
        named = lambda spans: [dict(zip(names, s, strict=True)) for s in spans]
        rows = [{"known": named(a), "added": named(b)} for a, b in find(text, Field(shared.value), min_belief)]
        return pa.array(rows, pa.struct([("known", span), ("added", span)]))

    scan.__annotations__ = {"text": pa.Array, "return": pa.Array}
    return F.arrow_udf(scan, f"struct<known:{SPANS},added:{SPANS}>")


def training_sample(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """At most ``rows`` documents, chosen by a hash of their id."""
    chosen = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.join(F.broadcast(chosen.distinct()), "doc_id")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of known formats, a digest of their spans, and all spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = docs.select("doc_id", personal_data(training_sample(docs))("text").alias("found")).select("doc_id", "found.*")
    kinds = F.array(*map(F.lit, KINDS))
    describe = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)),
        F.sha2(describe(F.col("known")), 256).alias("base_sha256"),
        describe(F.sort_array(F.concat("known", "added"))).alias("spans"),
    )
