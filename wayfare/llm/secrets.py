"""Secret scans: known credential formats, and strings that look random to character Markov models.

Everything is built from Spark's own column functions.  One Markov model
describes random strings and one ordinary words and identifiers; a long run of
key characters counts as a secret if the first explains it much better.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.sources.tables import table_path

# Kinds in the order in which spans at one start are listed, with their patterns.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
MIN_RANDOM = 20
RANDOM = rf"[A-Za-z0-9+/_-]{{{MIN_RANDOM},}}"
KINDS = ("assign", "access", "hex", "random")
MIN_VALUE = 8
SPAN = "struct<start:bigint,kind:int,end:bigint>"
STRETCH = 256

# Characters 32 to 126 are the states of the models.
FIRST_CODE, STATES = 32, 95
MIN_LOG_RATIO = 10.0
TRAINING_ROWS = 5_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is worked out once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _walk(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """One pass over ``items`` that carries a place in the text: the last place (``at``) and all results (``out``).

    ``step`` gives the next place and an array of what to add to ``out``, of type
    ``kind``.  Results are gathered a stretch at a time, as adding to one long
    array would copy all of it for every item.
    """
    state = lambda at, out: F.struct(at.cast("long").alias("at"), out.alias("out"))
    none = F.array().cast(f"array<{kind}>")

    def add(now: Column, item: Column) -> Column:
        at, out = step(now["at"], item)
        return state(at, F.concat(now["out"], out))

    def add_stretch(now: Column, part: Column) -> Column:
        return _let(F.aggregate(part, state(now["at"], none), add), lambda new: state(new["at"], F.concat(now["out"], new["out"])))

    def walk(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(STRETCH))
        parts = F.transform(starts, lambda first: F.slice(whole, first, F.lit(STRETCH)))
        return F.aggregate(parts, state(F.lit(0), none), add_stretch)

    return _let(items, walk)


def pattern_spans(text: Column, pattern: str, kind: int, part: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches as array of (start, kind, end), in code points from 0.

    ``part`` says which part of a match's text counts, as a struct of ``skip``
    and ``size``, or null for none.  A match's characters are not searched again.
    """
    none = F.array().cast(f"array<{SPAN}>")
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        begin = at + pair.gap
        start = begin + pair.part.skip
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + pair.part.size).alias("end"))
        return begin + pair.hit, F.when(pair.part.isNull(), none).otherwise(F.array(span))

    part = part or whole_match
    sizes = lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("hit"), part(hit).alias("part"))
    return F.when(F.rlike(text, F.lit(pattern)), _walk(F.zip_with(gaps, hits, sizes), SPAN, step)["out"]).otherwise(none)


def whole_match(hit: Column) -> Column:
    return F.struct(F.lit(0).alias("skip"), F.length(hit).alias("size"))


def replace_spans(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """The text with every span, sorted by start, replaced by what ``by`` gives for its length.

    Of a span that starts inside another only the part beyond it is replaced.
    """

    def replaced(letters: Column) -> Column:
        def step(at: Column, span: Column) -> tuple[Column, Column]:
            before = F.slice(letters, (at + 1).cast("int"), F.greatest(span.start - at, F.lit(0)).cast("int"))
            beyond = span.end - F.greatest(at, span.start)
            parts = F.array(F.array_join(before, ""), by(beyond.cast("int")))
            return F.greatest(at, span.end), F.when(beyond > 0, parts).otherwise(F.array().cast("array<string>"))

        rest = lambda end: F.array_join(F.slice(letters, (end["at"] + 1).cast("int"), F.size(letters)), "")
        return _let(_walk(spans, "string", step), lambda end: F.concat(F.array_join(end["out"], ""), rest(end)))

    return F.when(F.size(spans) > 0, _let(F.split(text, ""), replaced)).otherwise(text)


def _neighbours(token: Column, pair: Callable[[Column, Column], Column]) -> Column:
    """``pair`` of the codes of every two characters side by side."""
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c) - FIRST_CODE)
    return _let(codes, lambda c: F.zip_with(F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c)), pair))


def train_log_ratios(samples: DataFrame) -> list[float]:
    """log P(next | character, random) - log P(next | character, ordinary), by character pair.

    ``samples`` has ``token`` and ``random`` (boolean).  Counts of all character
    pairs are smoothed by one, so pairs that neither kind shows are worth
    nothing.  Null tokens and characters outside printable ASCII are passed over.
    """
    both = _neighbours(F.col("token"), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    pairs = samples.where("length(token) > 1").select("random", F.inline(both))
    inside = F.col("a").between(0, STATES - 1) & F.col("b").between(0, STATES - 1)
    counts = {(r.random, r.a, r.b): r["count"] for r in pairs.where(inside).groupBy("random", "a", "b").count().collect()}
    totals: dict[tuple[bool, int], int] = {}
    for (random, a, _), n in counts.items():
        totals[random, a] = totals.get((random, a), 0) + n

    def log_share(random: bool, a: int, b: int) -> float:
        return math.log((counts.get((random, a, b), 0) + 1) / (totals.get((random, a), 0) + STATES))

    return [log_share(True, a, b) - log_share(False, a, b) for a in range(STATES) for b in range(STATES)]


def random_part(token: Column, ratios: list[float], min_log_ratio: float = MIN_LOG_RATIO) -> Column:
    """The part of a token of printable ASCII that looks random: a struct of ``skip`` and ``size``, or null.

    The log-likelihood ratio tells how much better the random model explains a
    text.  That is all of the token if its ratio is high enough, or else the
    stretch with the highest ratio, so that a key after a long path is found.
    """
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    scores = _neighbours(token, lambda a, b: F.coalesce(F.get(table, a * STATES + b), F.lit(0.0)))
    zero, none = F.lit(0), F.lit(0.0)
    names = ("at", "total", "since", "here", "first", "last", "best")
    state = lambda *values: F.struct(*(v.alias(n) for n, v in zip(names, values, strict=True)))

    def step(s: Column, score: Column) -> Column:
        goes_on = s["here"] > 0
        since, here = F.when(goes_on, s["since"]).otherwise(s["at"]), F.when(goes_on, s["here"]).otherwise(none) + score
        better = here > s["best"]
        first, last = F.when(better, since).otherwise(s["first"]), F.when(better, s["at"] + 1).otherwise(s["last"])
        return state(s["at"] + 1, s["total"] + score, since, here, first, last, F.greatest(here, s["best"]))

    def part(s: Column) -> Column:
        size = s["last"] - s["first"] + 1
        stretch = F.struct(s["first"].alias("skip"), size.alias("size"))
        return F.when(s["total"] >= min_log_ratio, whole_match(token)).when((s["best"] >= min_log_ratio) & (size >= MIN_RANDOM), stretch)

    return F.aggregate(scores, state(zero, none, zero, none, zero, zero, none), step, part)


def known_secrets(text: Column) -> Column:
    """Spans of known formats in a text, not null, sorted by start, then kind (an index into ``KINDS``)."""
    assigned = lambda hit: F.when(F.length(F.regexp_extract(hit, ASSIGN, 2)) >= MIN_VALUE, whole_match(hit))
    return F.sort_array(F.concat(pattern_spans(text, ASSIGN, 0, assigned), pattern_spans(text, ACCESS, 1), pattern_spans(text, HEX, 2)))


def random_secrets(text: Column, known: Column, ratios: list[float], min_log_ratio: float = MIN_LOG_RATIO) -> Column:
    """Spans of random-looking strings in what the ``known`` spans leave of a text."""
    left = replace_spans(text, known, lambda size: F.repeat(F.lit(" "), size))
    return pattern_spans(left, RANDOM, 3, lambda hit: random_part(hit, ratios, min_log_ratio))


def describe(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.end)), ",")


def token_samples(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Labelled tokens from at most ``rows`` documents: their words, and digests of them as random strings.

    In most documents the words are joined the way identifiers and paths are, by
    a slash, underscore or hyphen.  The digests are written in the alphabets that keys use: base 64, lower-case
    hexadecimal and upper-case letters with digits.
    """
    chosen = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    joint = F.get(F.array(*map(F.lit, "/_- ")), F.pmod(F.xxhash64("doc_id"), F.lit(4)).cast("int"))
    joined = F.replace(F.col("text"), F.lit(" "), joint)
    ordinary = texts.select(F.explode(F.regexp_extract_all(joined, F.lit("[A-Za-z0-9+/_-]{4,}"), F.lit(0))).alias("token"))
    ordinary = ordinary.where(~F.rlike("token", F.lit("[0-9].*[0-9].*[0-9]")))
    digest = F.sha2(F.col("doc_id").cast("string"), 512)
    forms = F.array(F.rtrim(F.translate(F.base64(F.unhex(digest)), "\r\n=", "")), digest, F.upper(F.conv(F.substring(digest, 1, 15), 16, 36)))
    random = chosen.select(F.explode(forms).alias("token"))
    return ordinary.withColumn("random", F.lit(False)).unionByName(random.withColumn("random", F.lit(True)))


def mark_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Add ``known_spans`` and ``secret_spans`` (those and random strings), replacing columns of these names.

    Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    marked = docs.withColumn("known_spans", known_secrets(text))
    found = random_secrets(text, F.col("known_spans"), ratios)
    return marked.withColumn("secret_spans", F.sort_array(F.concat("known_spans", found)))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; null stays null."""
    return replace_spans(text, spans, lambda _: F.lit(mark))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of known formats, a digest of their spans, and all spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    marked = mark_secrets(docs, train_log_ratios(token_samples(docs)))
    count = lambda kind: F.size(F.filter("known_spans", lambda s: s.kind == kind)).cast("long")
    return marked.select(
        "doc_id",
        *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])),
        F.sha2(describe(F.col("known_spans")), 256).alias("base_sha256"),
        describe(F.col("secret_spans")).alias("spans"),
    )
