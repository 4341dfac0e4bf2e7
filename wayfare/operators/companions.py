"""Passengers who travel together.

Two legs rows are together when they share a flight id.  Every unordered pair
of distinct rows counts, so passengers with ``a`` and ``b`` rows on a flight
share ``a*b`` row pairs, and a passenger with ``a`` rows there is paired with
themself ``a*(a-1)/2`` times.

Rows are first reduced to one row per (flight, passenger) with its row count
(and first and last day when dates are needed).  That reduction is a
map-side-combined aggregate, so copies of one row never travel.  The pairs are
then a self-join on flight id with ``a.id < b.id`` and weight ``a.n * b.n``;
self-pairs come straight from the reduced rows.

A flight with very many passengers would make its join key one huge task, so
flights above ``bucket_size`` passengers are split: each side is hashed into
``s = ceil(k / bucket_size)`` buckets by passenger and joined over every
``(bucket_a, bucket_b)`` combination, spreading the ``k^2/2`` pairs of that
flight over ``s^2`` tasks of about ``bucket_size^2`` pairs each.  Ordinary
flights keep ``s = 1`` and are not replicated.

Totals per pair (:func:`pair_totals`) need no such rows in a shuffle: a flight's
passengers travel, and pairs only arise where they are added up
(:mod:`wayfare.operators.pairs`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.dates import LENIENT_DAY_SQL, lenient_day
from wayfare.operators.calendar import trip_days
from wayfare.operators.graph import connected_components, spread_join
from wayfare.operators.pairs import other_pairs
from wayfare.operators.sequences import explode_count, top_k_per_group
from wayfare.operators.trios import trios_on_flights
from wayfare.session import materialize

DEFAULT_BUCKET_SIZE = 128


def flight_passenger_rows(legs: DataFrame, keys: Sequence[str] = ("flight_id",), with_days: bool = False) -> DataFrame:
    """One row per (keys, passenger) with ``n`` rows and, optionally, first and last day."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if with_days:
        aggs += [F.min("day").alias("first_day"), F.max("day").alias("last_day")]
    return legs.groupBy(*keys, "passenger_id").agg(*aggs)


def _salted_pair_join(groups: DataFrame, keys: Sequence[str], carry: Sequence[str], bucket_size: int, order: Column | None = None) -> DataFrame:
    """Self-join ``groups`` on ``keys``, keeping pairs with side 1 before side 2.

    ``carry`` columns come out suffixed ``_1`` and ``_2``.  Side 1 precedes
    side 2 when ``order`` (a condition over the suffixed columns, default
    ``passenger_id_1 < passenger_id_2``) holds.  Keys with more than
    ``bucket_size`` rows take the salted path; the others a plain sort-merge
    self-join.  The set of hot keys is small (at most rows / bucket_size) and
    is joined back with a runtime-sized join that AQE broadcasts when small.
    """
    keys = list(keys)
    cond = order if order is not None else F.col("passenger_id_1") < F.col("passenger_id_2")
    loads = groups.groupBy(*keys).agg(F.count(F.lit(1)).alias("__k"))
    hot = loads.where(F.col("__k") > bucket_size).select(
        *keys, F.ceil(F.col("__k") / bucket_size).cast("int").alias("__s")
    )

    def side(df: DataFrame, n: int) -> DataFrame:
        return df.select(*keys, *[F.col(c).alias(f"{c}_{n}") for c in carry])

    normal = groups.join(hot.select(*keys), keys, "left_anti")
    plain = side(normal, 1).hint("shuffle_merge").join(side(normal, 2), keys, "inner").where(cond)

    g = groups.join(hot, keys, "inner")
    own = F.pmod(F.xxhash64("passenger_id"), F.col("__s")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("__s") - 1))
    side1 = g.select(*keys, *[F.col(c).alias(f"{c}_1") for c in carry], own.alias("__b1"), every.alias("__b2"))
    side2 = g.select(*keys, *[F.col(c).alias(f"{c}_2") for c in carry], every.alias("__b1"), own.alias("__b2"))
    salted = side1.join(side2, [*keys, "__b1", "__b2"], "inner").where(cond).drop("__b1", "__b2")
    return plain.unionByName(salted)


def _self_pairs(groups: DataFrame, keys: Sequence[str], with_days: bool) -> DataFrame:
    """Pairs of two rows of one passenger, in the columns of :func:`weighted_pairs`."""
    cols = [
        *keys,
        F.col("passenger_id").alias("passenger_id_1"),
        F.col("passenger_id").alias("passenger_id_2"),
        (F.col("n") * (F.col("n") - 1) / 2).cast("long").alias("w"),
    ]
    if with_days:
        cols += [F.col("first_day").alias("day_1"), F.col("last_day").alias("day_2")]
    return groups.where(F.col("n") > 1).select(*cols)


def weighted_pairs(
    groups: DataFrame,
    keys: Sequence[str] = ("flight_id",),
    *,
    with_days: bool = False,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
    include_self: bool = True,
) -> DataFrame:
    """Row-pair weights per (keys, passenger_id_1 <= passenger_id_2).

    Output columns: keys, ``passenger_id_1``, ``passenger_id_2``, ``w`` and,
    with days, ``day_1`` (first day of the passenger 1 rows) and ``day_2``
    (last day of the passenger 2 rows).
    """
    carry = ["passenger_id", "n"] + (["first_day", "last_day"] if with_days else [])
    # Read by every branch of the join and for self-pairs: computed once and kept in the shared folder.
    groups = materialize(groups, "flight-passengers")
    cross = _salted_pair_join(groups, keys, carry, bucket_size)
    cols = [*keys, "passenger_id_1", "passenger_id_2", (F.col("n_1") * F.col("n_2")).alias("w")]
    if with_days:
        cols += [F.col("first_day_1").alias("day_1"), F.col("last_day_2").alias("day_2")]
    pairs = cross.select(*cols)
    if not include_self:
        return pairs
    return pairs.unionByName(_self_pairs(groups, keys, with_days))


def pair_totals(
    groups: DataFrame,
    keys: Sequence[str] = ("flight_id",),
    *,
    per: Sequence[str] = (),
    with_days: bool = False,
    traits: Sequence[str] = (),
    foremost: int | None = None,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
    include_self: bool = True,
) -> DataFrame:
    """The rows of :func:`weighted_pairs` added up for every pair of passengers.

    Output columns: ``per``, ``passenger_id_1``, ``passenger_id_2``, ``flights``
    (how many rows were added up), ``w`` (their sum) and, with days, the range of
    each day: ``min_day_1``, ``max_day_1``, ``min_day_2`` and ``max_day_2``.
    Pairs are added up apart for every value of ``per``, a whole number among ``keys``.
    ``traits`` (whole numbers of a passenger) come along for both, suffixed ``_1`` and ``_2``.
    With ``foremost``, pairs that are not among so many with the greatest ``w`` of either passenger may be left out.
    """
    groups = materialize(groups, "flight-passengers")
    known = groups.dropna(subset=[*keys, "passenger_id"])
    added = other_pairs(known, keys, per=per, with_days=with_days, traits=traits, foremost=foremost, bucket_size=bucket_size)
    if not include_self:
        return added
    totals = [F.count(F.lit(1)).alias("flights"), F.sum("w").alias("w")]
    if with_days:
        totals += [at(day).alias(f"{name}_{day}") for day in ("day_1", "day_2") for name, at in (("min", F.min), ("max", F.max))]
    totals += [F.first(c).alias(f"{c}_{k}") for c in traits for k in (1, 2)]
    selfs = _self_pairs(groups, keys, with_days).groupBy(*per, "passenger_id_1", "passenger_id_2").agg(*totals)
    return added.unionByName(selfs)


def _with_day(legs: DataFrame) -> DataFrame:
    return legs.withColumn("day", lenient_day("flight_date"))


def pair_counts(legs: DataFrame, *, include_self: bool = True, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Row pairs shared per passenger pair over all flights, no threshold."""
    groups = flight_passenger_rows(legs.select("flight_id", "passenger_id"))
    totals = pair_totals(groups, bucket_size=bucket_size, include_self=include_self)
    return totals.select("passenger_id_1", "passenger_id_2", F.col("w").alias("flights_together"))


def _most_together(totals: DataFrame, more_than: int) -> DataFrame:
    """Pairs above ``more_than``, most flights first; shuffled before the sort, which reads its input several times."""
    above = totals.where(F.col("flights_together") > more_than).repartition("passenger_id_1", "passenger_id_2")
    return above.orderBy(F.desc("flights_together"), F.asc("passenger_id_1"), F.asc("passenger_id_2"))


def flights_together(legs: DataFrame, more_than: int = 3, *, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Report 4: pairs sharing more than ``more_than`` row pairs, self-pairs included."""
    counts = pair_counts(legs, bucket_size=bucket_size)
    return _most_together(counts, more_than)


def _date_spans(dated_legs: DataFrame, keys: Sequence[str], bucket_size: int) -> DataFrame:
    groups = flight_passenger_rows(dated_legs, keys=keys, with_days=True)
    per = [k for k in keys if k != "flight_id"]
    return pair_totals(groups, keys, per=per, with_days=True, bucket_size=bucket_size).select(
        *per,
        "passenger_id_1",
        "passenger_id_2",
        F.col("w").alias("flights_together"),
        F.date_format("min_day_1", "yyyy-MM-dd").alias("first_date"),
        F.date_format("max_day_2", "yyyy-MM-dd").alias("last_date"),
    )


def filter_date_range(legs: DataFrame, start: str, end: str, date_col: str = "flight_date") -> DataFrame:
    """Legs rows whose lenient day lies in the closed range ``[start, end]``."""
    day = lenient_day(date_col)
    return legs.where(day.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def pair_date_spans(legs: DataFrame, *, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Every co-travelling pair: row pairs, first day of passenger 1, last day of passenger 2."""
    dated = _with_day(legs.select("flight_id", "passenger_id", "flight_date"))
    return _date_spans(dated, ["flight_id"], bucket_size)


def flights_together_between(
    legs: DataFrame,
    more_than: int = 5,
    start: str = "2017-01-01",
    end: str = "2017-12-31",
    *,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Extra report: report 4 over the rows dated in ``[start, end]``, with observed date spans.

    The date filter runs before pairing, so only rows in range are paired.
    """
    dated = _with_day(legs.select("flight_id", "passenger_id", "flight_date"))
    dated = dated.where(F.col("day").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    spans = _date_spans(dated, ["flight_id"], bucket_size)
    return _most_together(spans, more_than)


def flights_together_by_year(legs: DataFrame, more_than: int = 5, *, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """The date-range report for every calendar year at once; rows pair only within a year."""
    dated = _with_day(legs.select("flight_id", "passenger_id", "flight_date")).withColumn("year", F.year("day"))
    spans = _date_spans(dated, ["year", "flight_id"], bucket_size)
    return spans.where(F.col("flights_together") > more_than).select(
        F.col("year").cast("int"), "passenger_id_1", "passenger_id_2", "flights_together", "first_date", "last_date"
    )


def co_passenger_pairs(legs: DataFrame, *, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """The raw edge list: one row per unordered pair of distinct rows on one flight.

    Rows are grouped by (flight, passenger, date text); pairs of groups are
    joined once and then expanded by their multiplicity in chunks, so copies
    never meet in a quadratic loop.  Within one passenger the row with the
    earlier lenient day (then the smaller text) is side 1.
    """
    groups = (
        legs.select("flight_id", "passenger_id", "flight_date")
        .groupBy("flight_id", "passenger_id", "flight_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("day", lenient_day("flight_date"))
    )
    carry = ["passenger_id", "flight_date", "day", "n"]
    before = F.struct("passenger_id_1", "day_1", "flight_date_1") < F.struct("passenger_id_2", "day_2", "flight_date_2")
    groups = materialize(groups, "flight-passengers")
    cross = _salted_pair_join(groups, ["flight_id"], carry, bucket_size, order=before).select(
        "flight_id",
        "passenger_id_1",
        "passenger_id_2",
        F.col("flight_date_1").alias("date_1"),
        F.col("flight_date_2").alias("date_2"),
        (F.col("n_1") * F.col("n_2")).alias("m"),
    )
    same = groups.where(F.col("n") > 1).select(
        "flight_id",
        F.col("passenger_id").alias("passenger_id_1"),
        F.col("passenger_id").alias("passenger_id_2"),
        F.col("flight_date").alias("date_1"),
        F.col("flight_date").alias("date_2"),
        (F.col("n") * (F.col("n") - 1) / 2).cast("long").alias("m"),
    )
    return explode_count(cross.unionByName(same), "m", "__i").select(
        "flight_id", "passenger_id_1", "passenger_id_2", "date_1", "date_2"
    )


def _flown_often(legs: DataFrame, more_than: int) -> DataFrame:
    """Distinct flights of every passenger with more than ``more_than`` of them, and how many these are (``taken``)."""
    flown = materialize(legs.select("flight_id", "passenger_id").distinct(), "flown")
    often = flown.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("taken")).where(F.col("taken") > more_than)
    return spread_join(flown, often, "passenger_id")


def flights_together_distinct(legs: DataFrame, more_than: int = 3, *, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Pairs of different passengers on more than ``more_than`` of the same distinct flights.

    A pair can share at most as many flights as either passenger took, so
    passengers with ``more_than`` distinct flights or fewer are dropped
    before pairing.
    """
    groups = _flown_often(legs, more_than).select("flight_id", "passenger_id", F.lit(1).alias("n"))
    counts = pair_totals(groups, bucket_size=bucket_size, include_self=False).select(
        "passenger_id_1", "passenger_id_2", F.col("flights").alias("flights_together")
    )
    return _most_together(counts, more_than)


def _both_directions(counts: DataFrame) -> DataFrame:
    """Every pair seen from each of its ends; one pass, as pairs are costly to add up."""
    ends = (("passenger_id_1", "passenger_id_2"), ("passenger_id_2", "passenger_id_1"))
    seen = [F.struct(F.col(a).alias("passenger_id"), F.col(b).alias("companion_id"), "flights_together") for a, b in ends]
    return counts.select(F.inline(F.array(*seen)))


def top_companions(legs: DataFrame, k: int = 3, *, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Each passenger's ``k`` companions with the most shared row pairs (ties to the smaller id)."""
    groups = flight_passenger_rows(legs.select("flight_id", "passenger_id"))
    totals = pair_totals(groups, foremost=k, bucket_size=bucket_size, include_self=False)
    directed = _both_directions(totals.withColumnRenamed("w", "flights_together"))
    ranked = top_k_per_group(
        directed,
        ["passenger_id"],
        [F.desc("flights_together"), F.asc("companion_id")],
        k,
    )
    return ranked.select("passenger_id", F.col("rank").cast("int"), "companion_id", "flights_together")


def companion_counts(legs: DataFrame, more_than: int = 3, *, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Per passenger, how many other passengers shared more than ``more_than`` row pairs with them."""
    counts = pair_counts(legs, include_self=False, bucket_size=bucket_size).where(F.col("flights_together") > more_than)
    per = _both_directions(counts).groupBy("passenger_id").agg(F.count(F.lit(1)).alias("companions"))
    everyone = legs.select("passenger_id").distinct()
    return everyone.join(per, "passenger_id", "left").select(
        "passenger_id", F.coalesce(F.col("companions"), F.lit(0)).cast("long").alias("companions")
    )


def companion_edges(legs: DataFrame, more_than: int = 3, *, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Undirected edges (``src < dst``) between passengers sharing more than ``more_than`` row pairs."""
    counts = pair_counts(legs, include_self=False, bucket_size=bucket_size).where(F.col("flights_together") > more_than)
    return counts.select(F.col("passenger_id_1").alias("src"), F.col("passenger_id_2").alias("dst"))


def companion_groups(legs: DataFrame, more_than: int = 3, *, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Travel groups: connected components of the companion graph, labelled by their smallest id."""
    labels = connected_components(companion_edges(legs, more_than, bucket_size=bucket_size))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return spread_join(labels, sizes, "label").select(
        F.col("node").alias("passenger_id"), F.col("label").alias("group_id"), "group_size"
    )


def companion_group_trips(legs: DataFrame, more_than: int = 3, max_gap_days: int = 3) -> DataFrame:
    """Trips that a travel group took together, with the group's size.

    Passengers are linked over a set of flights if each has a trip of exactly
    these flights and they are companions (``companion_edges``); a group is all
    that such links join.  Its days are those of its smallest passenger id.
    Sets are compared by their size and two hashes that do not depend on order,
    so a trip of very many flights stays one small row.
    """
    flights = legs.select("passenger_id", "flight_id", lenient_day("flight_date").alias("day")).distinct()
    days = trip_days(legs, max_gap_days).select("passenger_id", "day", "trip_no")
    taken = flights.join(days, ["passenger_id", "day"]).groupBy("passenger_id", "trip_no", "flight_id").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day")
    )
    trips = taken.groupBy("passenger_id", "trip_no").agg(
        F.struct(
            F.count("flight_id").alias("flights"),
            F.bit_xor(F.xxhash64("flight_id")).alias("one"),
            F.bit_xor(F.xxhash64(F.lit(1), "flight_id")).alias("two"),
        ).alias("route"),
        F.struct(F.min("start_day").alias("start_day"), F.max("end_day").alias("end_day")).alias("days"),
    )
    trips = trips.groupBy("passenger_id", "route").agg(F.min("days").alias("days"))
    shared = trips.groupBy("route").count().where("count > 1").select("route")
    # Written once, so that the numbers given here stay the same in every use.
    members = materialize(
        spread_join(trips, shared, "route").withColumn("member", F.monotonically_increasing_id()), "shared-trips"
    )
    ends = [members.select(F.col("passenger_id").alias(end), "route", F.col("member").alias(f"{end}_member")) for end in ("src", "dst")]
    links = spread_join(materialize(companion_edges(legs, more_than), "companions"), ends[0], "src").join(ends[1], ["dst", "route"])
    groups = connected_components(links.select(F.col("src_member").alias("src"), F.col("dst_member").alias("dst")))
    first = F.min(F.struct("passenger_id", "days", "route.flights")).alias("first")
    found = members.join(groups, members.member == groups.node).groupBy("label").agg(first, F.count(F.lit(1)).alias("group_size"))
    return found.select(
        F.col("first.passenger_id").alias("group_id"), "first.days.start_day", "first.days.end_day", "first.flights", "group_size"
    )


def frequent_trios(legs: DataFrame, more_than: int = 3) -> DataFrame:
    """Trios of passengers who were all on more than ``more_than`` of the same flights.

    Passengers with ``more_than`` distinct flights or fewer are in no such trio
    and are dropped first; :mod:`wayfare.operators.trios` counts the others.
    """
    known = _flown_often(legs.dropna(subset=["flight_id", "passenger_id"]), more_than)
    return trios_on_flights(materialize(known, "flown-often"), more_than)


_PAIR_ROWS_SQL = """
pr AS (SELECT a.passenger_id AS p1, b.passenger_id AS p2, a.d AS d1, b.d AS d2, a.flight_id
       FROM r a JOIN r b ON a.flight_id = b.flight_id AND a.rid < b.rid AND a.passenger_id < b.passenger_id
       UNION ALL
       SELECT b.passenger_id, a.passenger_id, b.d, a.d, a.flight_id
       FROM r a JOIN r b ON a.flight_id = b.flight_id AND a.rid < b.rid AND a.passenger_id > b.passenger_id
       UNION ALL
       SELECT a.passenger_id, a.passenger_id, least(a.d, b.d), greatest(a.d, b.d), a.flight_id
       FROM r a JOIN r b ON a.flight_id = b.flight_id AND a.rid < b.rid AND a.passenger_id = b.passenger_id)
"""

_ROWS_SQL = "r AS (SELECT *, {day} AS d, row_number() OVER () AS rid FROM legs {where})"

FLIGHTS_TOGETHER_SQL = (
    "WITH "
    + _ROWS_SQL.replace("{where}", "")
    + ","
    + _PAIR_ROWS_SQL
    + """
SELECT p1 AS passenger_id_1, p2 AS passenger_id_2, COUNT(*) AS flights_together FROM pr GROUP BY 1, 2
HAVING COUNT(*) > 3
"""
).replace("{day}", LENIENT_DAY_SQL)

FLIGHTS_TOGETHER_BETWEEN_SQL = (
    "WITH "
    + _ROWS_SQL.replace("{where}", "WHERE {day} BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'")
    + ","
    + _PAIR_ROWS_SQL
    + """
SELECT p1 AS passenger_id_1, p2 AS passenger_id_2, COUNT(*) AS flights_together,
       strftime(min(d1), '%Y-%m-%d') AS first_date, strftime(max(d2), '%Y-%m-%d') AS last_date
FROM pr GROUP BY 1, 2 HAVING COUNT(*) > 5
"""
).replace("{day}", LENIENT_DAY_SQL)

PAIR_DATE_SPANS_SQL = (
    "WITH "
    + _ROWS_SQL.replace("{where}", "")
    + ","
    + _PAIR_ROWS_SQL
    + """
SELECT p1 AS passenger_id_1, p2 AS passenger_id_2, COUNT(*) AS flights_together,
       strftime(min(d1), '%Y-%m-%d') AS first_date, strftime(max(d2), '%Y-%m-%d') AS last_date
FROM pr GROUP BY 1, 2
"""
).replace("{day}", LENIENT_DAY_SQL)

FLIGHTS_TOGETHER_BY_YEAR_SQL = (
    "WITH "
    + _ROWS_SQL.replace("{where}", "")
    + """,
ry AS (SELECT *, year(d) AS y FROM r),
pr AS (SELECT a.y, least(a.passenger_id, b.passenger_id) AS p1, greatest(a.passenger_id, b.passenger_id) AS p2,
              CASE WHEN a.passenger_id < b.passenger_id THEN a.d WHEN a.passenger_id > b.passenger_id THEN b.d
                   ELSE least(a.d, b.d) END AS d1,
              CASE WHEN a.passenger_id < b.passenger_id THEN b.d WHEN a.passenger_id > b.passenger_id THEN a.d
                   ELSE greatest(a.d, b.d) END AS d2
       FROM ry a JOIN ry b ON a.flight_id = b.flight_id AND a.y = b.y AND a.rid < b.rid)
SELECT CAST(y AS INT) AS year, p1 AS passenger_id_1, p2 AS passenger_id_2, COUNT(*) AS flights_together,
       strftime(min(d1), '%Y-%m-%d') AS first_date, strftime(max(d2), '%Y-%m-%d') AS last_date
FROM pr GROUP BY 1, 2, 3 HAVING COUNT(*) > 5
"""
).replace("{day}", LENIENT_DAY_SQL)

CO_PASSENGER_PAIRS_SQL = (
    "WITH "
    + _ROWS_SQL.replace("{where}", "")
    + """
SELECT a.flight_id, least(a.passenger_id, b.passenger_id) AS passenger_id_1,
       greatest(a.passenger_id, b.passenger_id) AS passenger_id_2,
       CASE WHEN a.passenger_id < b.passenger_id THEN a.flight_date WHEN a.passenger_id > b.passenger_id THEN b.flight_date
            WHEN (a.d, a.flight_date) <= (b.d, b.flight_date) THEN a.flight_date ELSE b.flight_date END AS date_1,
       CASE WHEN a.passenger_id < b.passenger_id THEN b.flight_date WHEN a.passenger_id > b.passenger_id THEN a.flight_date
            WHEN (a.d, a.flight_date) <= (b.d, b.flight_date) THEN b.flight_date ELSE a.flight_date END AS date_2
FROM r a JOIN r b ON a.flight_id = b.flight_id AND a.rid < b.rid
"""
).replace("{day}", LENIENT_DAY_SQL)

FLIGHTS_TOGETHER_DISTINCT_SQL = """
WITH f AS (SELECT DISTINCT flight_id, passenger_id FROM legs)
SELECT a.passenger_id AS passenger_id_1, b.passenger_id AS passenger_id_2, COUNT(*) AS flights_together
FROM f a JOIN f b ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
GROUP BY 1, 2 HAVING COUNT(*) > 3
"""

_PAIR_COUNTS_NO_SELF_SQL = """
f AS (SELECT flight_id, passenger_id, COUNT(*) AS n FROM legs GROUP BY 1, 2),
pc AS (SELECT a.passenger_id AS p1, b.passenger_id AS p2, SUM(a.n * b.n) AS c
       FROM f a JOIN f b ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id GROUP BY 1, 2),
d AS (SELECT p1 AS p, p2 AS q, c FROM pc UNION ALL SELECT p2, p1, c FROM pc)
"""

TOP_COMPANIONS_SQL = (
    "WITH "
    + _PAIR_COUNTS_NO_SELF_SQL
    + """,
r AS (SELECT p, q, c, row_number() OVER (PARTITION BY p ORDER BY c DESC, q) AS rk FROM d)
SELECT p AS passenger_id, CAST(rk AS INT) AS rank, q AS companion_id, CAST(c AS BIGINT) AS flights_together
FROM r WHERE rk <= 3
"""
)

COMPANION_COUNTS_SQL = (
    "WITH "
    + _PAIR_COUNTS_NO_SELF_SQL
    + """,
cc AS (SELECT p, COUNT(*) AS k FROM d WHERE c > 3 GROUP BY p)
SELECT x.passenger_id, CAST(coalesce(cc.k, 0) AS BIGINT) AS companions
FROM (SELECT DISTINCT passenger_id FROM legs) x LEFT JOIN cc ON cc.p = x.passenger_id
"""
)

COMPANION_GROUPS_SQL = (
    "WITH RECURSIVE "
    + _PAIR_COUNTS_NO_SELF_SQL
    + """,
e AS (SELECT p, q FROM d WHERE c > 3),
reach(node, other) AS (SELECT p, p FROM e UNION SELECT reach.node, e.q FROM reach JOIN e ON e.p = reach.other),
g AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node)
SELECT node AS passenger_id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""
)

COMPANION_GROUP_TRIPS_SQL = (
    "WITH RECURSIVE "
    + _PAIR_COUNTS_NO_SELF_SQL
    + """,
r AS (SELECT DISTINCT passenger_id, flight_id, {day} AS day FROM legs),
s AS (SELECT *, CASE WHEN day - lag(day) OVER w <= 3 THEN 0 ELSE 1 END AS fresh
      FROM (SELECT DISTINCT passenger_id, day FROM r) WINDOW w AS (PARTITION BY passenger_id ORDER BY day)),
n AS (SELECT *, SUM(fresh) OVER (PARTITION BY passenger_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS trip_no FROM s),
t AS (SELECT passenger_id, trip_no, min(day) AS start_day, max(day) AS end_day, list_sort(list(DISTINCT flight_id)) AS route
      FROM r JOIN n USING (passenger_id, day) GROUP BY 1, 2),
u AS (SELECT passenger_id, route, min(start_day) AS start_day, min(end_day) AS end_day FROM t GROUP BY 1, 2),
e AS (SELECT a.route, d.p, d.q FROM d JOIN u a ON a.passenger_id = d.p JOIN u b ON b.passenger_id = d.q AND b.route = a.route
      WHERE d.c > 3),
reach(route, node, other) AS (SELECT route, p, p FROM e
      UNION SELECT reach.route, reach.node, e.q FROM reach JOIN e ON e.route = reach.route AND e.p = reach.other),
g AS (SELECT route, node, min(other) AS group_id FROM reach GROUP BY 1, 2)
SELECT group_id, any_value(u.start_day) AS start_day, any_value(u.end_day) AS end_day, any_value(len(g.route)) AS flights,
       COUNT(*) AS group_size
FROM g JOIN u ON u.passenger_id = g.group_id AND u.route = g.route GROUP BY group_id, g.route
""".replace("{day}", LENIENT_DAY_SQL)
)

FREQUENT_TRIOS_SQL = """
WITH f AS (SELECT DISTINCT flight_id, passenger_id FROM legs),
fp AS (SELECT a.passenger_id AS p1, b.passenger_id AS p2 FROM f a JOIN f b
       ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id GROUP BY 1, 2 HAVING COUNT(*) > 3),
ok AS (SELECT DISTINCT p FROM (SELECT p1 AS p FROM fp UNION ALL SELECT p2 FROM fp)),
g AS (SELECT f.* FROM f JOIN ok ON f.passenger_id = ok.p)
SELECT a.passenger_id AS passenger_id_1, b.passenger_id AS passenger_id_2, c.passenger_id AS passenger_id_3,
       COUNT(*) AS flights
FROM g a JOIN g b ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
JOIN g c ON c.flight_id = a.flight_id AND b.passenger_id < c.passenger_id
GROUP BY 1, 2, 3 HAVING COUNT(*) > 3
"""
