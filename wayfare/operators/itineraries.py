"""Itineraries: each passenger's ordered sequence of country visits.

A passenger's legs rows are ordered by lenient day, flight id, origin and
destination (ascending, nulls first).  Each row gives two stops, origin then
destination, and a stop equal to the one just before it is dropped; what
remains are the passenger's *visits*.

Copies of one row are reduced first: identical rows sit next to each other
in the order, and ``c`` copies of a leg ``o -> d`` produce the visits
``o d o d ...`` (``2c`` of them), or a single ``o`` when ``o = d``.  So every
distinct (passenger, day, flight, origin, destination) tuple becomes one
*item*: an alternating run ``x y x y ...`` of length ``L``.  The only
interaction between neighbouring items is the collapse of the first stop when
it equals the previous item's last stop.

A passenger's sequence is one bucket, except that of a block-booking account,
which has one bucket per day (:func:`deal_itineraries`).  So no window partition
holds more than a bounded number of rows or one passenger-day of distinct
tuples, and all other passengers need no second pass over their days.  Where
several branches of a plan read the finished items, these are written once to the
cluster's shared folder and read back (:func:`wayfare.session.materialize`).
Everything downstream (visit lists, visit counts, transitions, longest runs) is
computed from the items with aggregates and closed-form arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.dates import LENIENT_DAY_SQL, lenient_day
from wayfare.operators.graph import hot_keys, rows_by_key
from wayfare.operators.quality import standardize_legs
from wayfare.operators.sequences import carry_before, explode_count
from wayfare.session import materialize, release

ORDER_WITHIN_DAY = ["flight_id", "origin", "destination"]
ITEM_KEYS = ["passenger_id", "day", *ORDER_WITHIN_DAY]
ORDER = ["day", *ORDER_WITHIN_DAY]
PLACED = ["passenger_id", "bucket", "x", "y", "L", "offset"]  # what it takes to find where a country occurs
UNKNOWN_DAY = -(1 << 31)  # sorts before every day


def deal_itineraries(rows: DataFrame) -> DataFrame:
    """Deal rows by passenger and ``bucket``, a number that follows the passenger's days (``day``).

    It is 0 for all rows of a passenger, and the day itself for those with so
    many rows that they could fill a task.
    """
    busy = hot_keys(rows_by_key(rows, ["passenger_id"]), ["passenger_id"])
    known = rows.join(F.broadcast(busy), "passenger_id", "left")
    day = F.when(F.col("__parts").isNotNull(), F.coalesce(F.unix_date("day"), F.lit(UNKNOWN_DAY))).otherwise(F.lit(0))
    return known.withColumn("bucket", day).drop("__parts").repartition("passenger_id", "bucket")


def leg_tuples(legs: DataFrame, order_by: Sequence[str] | None = None) -> DataFrame:
    """Distinct (passenger, lenient day, flight, origin, destination) with their ``copies``.

    With ``order_by``, a passenger's rows follow these columns and then the
    flight id instead.  ``flight_id`` then holds all of them, and ``day`` numbers
    consecutive stretches of that order, cut so that they are of similar size;
    the numbers hold once the result is written.
    """
    if order_by:
        place = F.struct(*(F.col(c).alias(f"by_{i}") for i, c in enumerate([*order_by, "flight_id"])))
        placed = legs.select("passenger_id", place.alias("flight_id"), "origin", "destination")
        counted = placed.groupBy("passenger_id", *ORDER_WITHIN_DAY).agg(F.count(F.lit(1)).alias("copies"))
        return counted.repartitionByRange("passenger_id", "flight_id").withColumn("day", F.spark_partition_id())
    return (
        legs.select("passenger_id", "flight_id", "origin", "destination", lenient_day("flight_date").alias("day"))
        .groupBy(*ITEM_KEYS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def _with_previous_stop(tuples: DataFrame) -> DataFrame:
    return carry_before(tuples, ["passenger_id"], "day", ORDER_WITHIN_DAY, previous={"prev_stop": F.col("destination")})


def _item_shape(dropped: Column, avoid: str | None) -> dict[str, Column]:
    """Closed-form visits of one tuple, given whether its first stop collapses into the previous one."""
    o, d, c = F.col("origin"), F.col("destination"), F.col("copies")
    single = o.eqNullSafe(d)
    length = (
        F.when(single, F.when(dropped, F.lit(0)).otherwise(F.lit(1)))
        .otherwise(2 * c - F.when(dropped, F.lit(1)).otherwise(F.lit(0)))
        .cast("long")
    )
    x = F.when(dropped & ~single, d).otherwise(o)
    y = F.when(single, F.lit(None).cast("string")).when(dropped, o).otherwise(d)
    shape = {"L": length, "x": x, "y": y}
    if avoid is not None:
        hx = (length > 0) & x.eqNullSafe(F.lit(avoid))
        hy = (length >= 2) & y.eqNullSafe(F.lit(avoid))
        shape["hits"] = F.when(hx, F.ceil(length / 2)).when(hy, F.floor(length / 2)).otherwise(F.lit(0)).cast("long")
    return shape


def visit_items(
    legs: DataFrame, avoid: str | None = None, order_by: Sequence[str] | None = None, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """The ``columns`` of :func:`shaped_items`, written once for several readers."""
    return materialize(shaped_items(legs, avoid, order_by).select(*columns), "visit-items")


def shaped_items(legs: DataFrame, avoid: str | None = None, order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct tuple with its visits in closed form.

    Columns: the item keys, ``bucket`` (follows the passenger's order),
    ``copies``, ``x``, ``y``, ``L`` (visits ``x y x y ...``), ``has_prev`` and
    ``prev_visit`` (the value of the visit just before the item), ``offset``
    (0-based position of the item's first visit among the passenger's visits).
    With ``avoid``, also ``hits`` (visits of the item equal to ``avoid``) and
    ``hits_before``.

    One two-level pass: inside a (passenger, bucket) group every tuple's
    collapse depends on the tuple before it; the first tuple of a bucket is
    shaped both ways (collapsed or not), and the window over bucket summaries
    decides which holds and corrects the running positions of the rest of the
    bucket.
    """
    if order_by:
        tuples = materialize(leg_tuples(legs, order_by), "leg-tuples").withColumn("bucket", F.col("day"))
    else:
        # Rows are dealt once: counting copies, the windows and the join below share this shuffle.
        days = legs.select("passenger_id", "flight_id", "origin", "destination", lenient_day("flight_date").alias("day"))
        tuples = deal_itineraries(days).groupBy(*ITEM_KEYS, "bucket").agg(F.count(F.lit(1)).alias("copies"))
    sums = ["L"] + (["hits"] if avoid is not None else [])
    w = Window.partitionBy("passenger_id", "bucket").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER])
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    local = tuples.withColumn("__prev", F.lag(F.struct(F.col("destination").alias("v"))).over(w))
    first = F.col("__prev").isNull()
    kept = _item_shape(F.lit(False), avoid)
    collapsed = _item_shape(F.lit(True), avoid)
    inner = _item_shape(F.col("__prev.v").eqNullSafe(F.col("origin")), avoid)
    for n in sums:
        # Running sums assume the bucket's first tuple keeps its first stop.
        local = local.withColumn(f"__a_{n}", F.when(first, kept[n]).otherwise(inner[n]))
        local = local.withColumn(f"__cut_{n}", F.when(first, kept[n] - collapsed[n]).otherwise(F.lit(0)))
    local = local.select(
        "*", *[F.coalesce(F.sum(f"__a_{n}").over(before), F.lit(0)).alias(f"__s_{n}") for n in sums]
    )

    order_struct = F.struct(*[F.col(c) for c in ORDER])
    buckets = tuples.withColumn("__prev", F.lag(F.struct(F.col("destination").alias("v"))).over(w))
    buckets = buckets.groupBy("passenger_id", "bucket").agg(
        F.max_by(F.struct(F.col("destination").alias("v")), order_struct).alias("__last"),
        F.min_by(F.col("origin"), order_struct).alias("__first_origin"),
        *[
            F.sum(F.when(F.col("__prev").isNull(), kept[n]).otherwise(inner[n])).alias(f"__t_{n}")
            for n in sums
        ],
        *[F.sum(F.when(F.col("__prev").isNull(), kept[n] - collapsed[n]).otherwise(F.lit(0))).alias(f"__c_{n}") for n in sums],
    )
    wd = Window.partitionBy("passenger_id").orderBy("bucket")
    buckets = buckets.withColumn("__bprev", F.lag("__last").over(wd))
    bucket_dropped = F.col("__bprev").isNotNull() & F.col("__bprev.v").eqNullSafe(F.col("__first_origin"))
    buckets = buckets.withColumn("__bdrop", bucket_dropped)
    for n in sums:
        buckets = buckets.withColumn(
            f"__adj_{n}", F.col(f"__t_{n}") - F.when(F.col("__bdrop"), F.col(f"__c_{n}")).otherwise(F.lit(0))
        )
    wd_before = wd.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        "passenger_id",
        "bucket",
        "__bprev",
        "__bdrop",
        *[F.col(f"__c_{n}") for n in sums],
        *[F.coalesce(F.sum(f"__adj_{n}").over(wd_before), F.lit(0)).alias(f"__o_{n}") for n in sums],
    )

    joined = local.join(buckets, ["passenger_id", "bucket"], "inner").where("day is not null")
    dropped = F.when(first, F.col("__bdrop")).otherwise(F.col("__prev.v").eqNullSafe(F.col("origin")))
    shape = _item_shape(dropped, avoid)
    prev = F.when(first, F.col("__bprev")).otherwise(F.col("__prev"))

    def position(n: str) -> Column:
        correction = F.when(~first & F.col("__bdrop"), F.col(f"__c_{n}")).otherwise(F.lit(0))
        return F.col(f"__o_{n}") + F.col(f"__s_{n}") - correction

    cols = [
        *ITEM_KEYS,
        "bucket",
        "copies",
        shape["x"].alias("x"),
        shape["y"].alias("y"),
        shape["L"].alias("L"),
        prev.isNotNull().alias("has_prev"),
        prev.getField("v").alias("prev_visit"),
        position("L").cast("long").alias("offset"),
    ]
    if avoid is not None:
        cols += [shape["hits"].alias("hits"), position("hits").cast("long").alias("hits_before")]
    return joined.select(*cols)


def itinerary_stops(legs: DataFrame) -> DataFrame:
    """Every row's two stops in itinerary order, before any collapse.

    One row per stop: ``passenger_id``, ``leg_no`` (1-based position of the
    row in the passenger's order; copies of a row take consecutive numbers),
    ``pos`` (0 origin, 1 destination) and ``country``.  Positions come from
    prefix sums of copies over the bucketed order, and copies are
    expanded in chunks.
    """
    days = legs.select("passenger_id", "flight_id", "origin", "destination", lenient_day("flight_date").alias("day"))
    tuples = deal_itineraries(days).groupBy(*ITEM_KEYS, "bucket").agg(F.count(F.lit(1)).alias("copies"))
    tuples = carry_before(tuples, ["passenger_id"], "bucket", ORDER, sums={"before": F.col("copies")}).where("day is not null")
    placed = tuples.select("passenger_id", "origin", "destination", "before", (F.col("copies") * 2).alias("n"))
    stops = explode_count(materialize(placed, "placed-legs"), "n", "i")
    return stops.select(
        "passenger_id",
        (F.col("before") + F.floor(F.col("i") / 2) + 1).cast("long").alias("leg_no"),
        (F.col("i") % 2).cast("int").alias("pos"),
        F.when(F.col("i") % 2 == 0, F.col("origin")).otherwise(F.col("destination")).alias("country"),
    )


def collapse_repeated_stops(legs: DataFrame) -> DataFrame:
    """Visits: the stops with every stop equal to the one before it dropped (see :func:`passenger_visits`)."""
    return passenger_visits(legs)


def longest_run_avoiding(legs: DataFrame, country: str = "uk", order_by: Sequence[str] | None = None) -> DataFrame:
    """The longest run of visits that avoids ``country``, per passenger (see :func:`longest_run_avoiding_country`)."""
    return longest_run_avoiding_country(legs, country, order_by)


def passenger_visits(legs: DataFrame) -> DataFrame:
    """One row per visit: ``passenger_id``, 1-based ``visit_no`` and ``country``."""
    items = visit_items(legs, columns=["passenger_id", "x", "y", "L", "offset"])
    exploded = explode_count(items, "L", "i")
    return exploded.select(
        "passenger_id",
        (F.col("offset") + F.col("i") + 1).cast("int").alias("visit_no"),
        F.when(F.col("i") % 2 == 0, F.col("x")).otherwise(F.col("y")).alias("country"),
    )


def country_visit_counts(legs: DataFrame) -> DataFrame:
    """Number of visits of each passenger to each country value (null included)."""
    items = shaped_items(legs)
    L = F.col("L")
    visited = F.array(
        F.struct(F.col("x").alias("country"), F.ceil(L / 2).alias("k")), F.struct(F.col("y").alias("country"), F.floor(L / 2).alias("k"))
    )
    return (
        items.select("passenger_id", F.inline(visited))
        .where("k > 0")
        .groupBy("passenger_id", "country")
        .agg(F.sum("k").cast("long").alias("visits"))
    )


def next_destination_model(legs: DataFrame) -> DataFrame:
    """First-order transition counts and maximum-likelihood probabilities between visits.

    Consecutive visits of one passenger, both non-null, make a transition.
    Inside an item ``x y x y ...`` of length L there are ``floor(L/2)``
    transitions x->y and ``ceil(L/2)-1`` transitions y->x; one more links the
    previous visit to the item's first.
    """
    items = shaped_items(legs)
    L, x, y = F.col("L"), F.col("x"), F.col("y")
    entered = F.when(F.col("has_prev") & (L > 0), 1).otherwise(0)
    moves = [(x, y, F.floor(L / 2)), (y, x, F.ceil(L / 2) - 1), (F.col("prev_visit"), x, entered)]
    made = F.array(*[F.struct(a.alias("from_country"), b.alias("to_country"), t.cast("long").alias("t")) for a, b, t in moves])
    counts = (
        items.select(F.inline(made))
        .where("t > 0 and from_country is not null and to_country is not null")
        .groupBy("from_country", "to_country")
        .agg(F.sum("t").cast("long").alias("transitions"))
    )
    # One row per observed country pair: a bounded table, so this window is small.
    total = F.sum("transitions").over(Window.partitionBy("from_country"))
    return counts.select("from_country", "to_country", "transitions", (F.col("transitions") / total).alias("probability"))


def itinerary_breaks(legs: DataFrame) -> DataFrame:
    """Per passenger, rows whose origin differs from the previous row's destination."""
    t = _with_previous_stop(leg_tuples(legs))
    o, d, c = F.col("origin"), F.col("destination"), F.col("copies")
    cross = F.when(F.col("prev_stop").isNotNull() & ~F.col("prev_stop.v").eqNullSafe(o), F.lit(1)).otherwise(F.lit(0))
    inner = (c - 1) * F.when(~o.eqNullSafe(d), F.lit(1)).otherwise(F.lit(0))
    return t.groupBy("passenger_id").agg(
        F.sum(c).cast("long").alias("legs"), F.sum(cross + inner).cast("long").alias("breaks")
    )


def journeys(legs: DataFrame) -> DataFrame:
    """Every passenger's journeys: connecting legs joined from the first origin to the last destination.

    Takes each passenger's distinct (day, flight, origin, destination) in that
    order.  A leg continues the journey of the leg before it if it leaves from
    where that one arrived, at most one day later, and does not fly straight
    back.  Returns ``passenger_id``, ``journey_no``, ``origin``,
    ``destination`` and ``legs``.
    """
    flown = standardize_legs(legs).select("passenger_id", F.col("flight_day").alias("day"), *ORDER_WITHIN_DAY)
    # Dealt once: dropping copies and both parts of the first pass share the shuffle.
    flown = deal_itineraries(flown).distinct()
    after = carry_before(flown, ["passenger_id"], "bucket", ORDER, previous={"before": F.struct("day", "origin", "destination")})
    last = F.col("before.v")
    continues = (
        (F.col("origin") == last["destination"])
        & (F.datediff("day", last["day"]) <= 1)
        & ~F.col("destination").eqNullSafe(last["origin"])
    )
    starts = F.when(continues, F.lit(0)).otherwise(F.lit(1))
    marked = materialize(after.select(*flown.columns, starts.alias("starts")), "journey-starts").repartition("passenger_id", "bucket")
    numbered = carry_before(marked, ["passenger_id"], "bucket", ORDER, sums={"journeys_before": F.col("starts")})
    place = F.struct(*ORDER)
    return numbered.groupBy("passenger_id", (F.col("journeys_before") + F.col("starts")).alias("journey_no")).agg(
        F.min_by("origin", place).alias("origin"),
        F.max_by("destination", place).alias("destination"),
        F.count(F.lit(1)).alias("legs"),
    )


def journey_demand(legs: DataFrame) -> DataFrame:
    """Journeys between each two countries, those with connections, and their distinct passengers."""
    known = journeys(legs).where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    per_passenger = known.groupBy("origin", "destination", "passenger_id").agg(
        F.count(F.lit(1)).alias("journeys"), F.count_if(F.col("legs") > 1).alias("connecting")
    )
    return per_passenger.groupBy("origin", "destination").agg(
        F.sum("journeys").alias("journeys"), F.sum("connecting").alias("connecting"), F.count(F.lit(1)).alias("passengers")
    )


def frequent_itineraries(legs: DataFrame, min_share: float = 0.01, min_passengers: int = 2, shortest: int = 3) -> DataFrame:
    """Sequences of ``shortest`` or more consecutive visits that many passengers share.

    Visits are those of :func:`passenger_visits` over cleaned countries, with
    each distinct leg taken once; a sequence with an unknown country does not
    count.  Returns ``itinerary`` and ``passengers``, how many distinct ones
    travelled it, for those shared by ``min_passengers`` and ``min_share`` of all.

    Longer itineraries grow from shorter ones: one can only be frequent if both
    its parts without an end are, so every round joins frequent neighbours and
    keeps what is still frequent.  Rounds end with the longest one.
    """
    flown = standardize_legs(legs).withColumn("flight_date", F.date_format("flight_day", "yyyy-MM-dd"))
    flown = flown.select("passenger_id", "flight_id", "origin", "destination", "flight_date").distinct()
    everyone = legs.select("passenger_id").distinct().count()
    visits = passenger_visits(flown).where("country is not null")
    longer = materialize(visits.select("passenger_id", "visit_no", F.array("country").alias("itinerary")), "itineraries")
    enough = (F.col("passengers") >= min_passengers) & (F.col("passengers") >= F.lit(Decimal(str(min_share)) * everyone))
    frequent, length = [], 1
    while True:
        travelled = longer.select("itinerary", "passenger_id").distinct()
        shared = travelled.groupBy("itinerary").agg(F.count(F.lit(1)).alias("passengers"))
        shared = materialize(shared.where(enough), "frequent-itineraries")
        ended = shared.isEmpty()
        if length >= shortest or ended:
            frequent.append(shared)
        if ended:
            return reduce(DataFrame.unionByName, frequent)
        found = materialize(longer.join(shared.select("itinerary"), "itinerary", "left_semi"), "itineraries")
        release(longer)
        following = found.select("passenger_id", (F.col("visit_no") - 1).alias("visit_no"), F.element_at("itinerary", -1).alias("next"))
        grown = found.join(following, ["passenger_id", "visit_no"])
        longer = materialize(grown.select("passenger_id", "visit_no", F.concat("itinerary", F.array("next")).alias("itinerary")), "itineraries")
        release(found)
        length += 1


def _occurrences(items: DataFrame) -> DataFrame:
    """Where each country value occurs inside each item: first, last position and inner gaps."""
    L = F.col("L")

    def spots(value: str, first: Column, n: Column) -> Column:
        return F.struct(
            F.col(value).alias("country"),
            first.alias("first"),
            (first + 2 * (n - 1)).alias("last"),
            F.when(n >= 2, 1).otherwise(0).alias("inner"),
            n.alias("n"),
        )

    both = F.array(spots("x", F.col("offset"), F.ceil(L / 2)), spots("y", F.col("offset") + 1, F.floor(L / 2)))
    return items.select("passenger_id", "bucket", F.inline(both)).where("n > 0").drop("n")


def _avoid_stats(occ: DataFrame) -> DataFrame:
    """Per (passenger, country): longest gap between occurrences, inner gaps, last occurrence."""
    occ = carry_before(occ, ["passenger_id", "country"], "bucket", ["first"], maxes={"prev_last": F.col("last")})
    gap = F.col("first") - F.coalesce(F.col("prev_last"), F.lit(-1)) - 1
    return occ.groupBy("passenger_id", "country").agg(
        F.max(gap).alias("gap"), F.max("inner").alias("inner"), F.max("last").alias("last")
    )


def _totals(items: DataFrame) -> DataFrame:
    return items.groupBy("passenger_id").agg(F.sum("L").alias("total"))


def _run_from(total: str, stats_prefix: str = "") -> F.Column:
    return F.coalesce(
        F.greatest(F.col("gap"), F.col("inner"), F.col(total) - 1 - F.col("last")),
        F.col(total),
    ).cast("int")


def longest_run_avoiding_country(
    legs: DataFrame, country: str = "uk", order_by: Sequence[str] | None = None
) -> DataFrame:
    """Report 3: per passenger, the most consecutive visits none of which is ``country``.

    Matching is exact (case and spaces matter); a passenger who only visits
    the country gets 0 and one who never does gets all their visits.

    A passenger's rows are taken in the order of flight day, flight id, origin
    and destination.  ``order_by`` names columns of ``legs`` that give the order
    instead, such as a booking's sequence number (ascending, nulls first; equal
    rows go by flight id, origin and destination).  Dates are not read then.
    """
    items = visit_items(legs, order_by=order_by, columns=PLACED)
    occ = _occurrences(items).where(F.col("country") == F.lit(country))
    stats = _avoid_stats(occ).drop("country")
    return (
        _totals(items)
        .join(stats, "passenger_id", "left")
        .select("passenger_id", _run_from("total").alias("longest_run"))
        .orderBy(F.desc("longest_run"), F.asc("passenger_id"))
    )


def distinct_countries_visited(legs: DataFrame) -> DataFrame:
    """Per passenger: distinct non-null origin or destination values (exact text) and rows."""
    rows = legs.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("legs"))
    countries = (
        legs.select("passenger_id", F.explode(F.array("origin", "destination")).alias("c"))
        .where(F.col("c").isNotNull())
        .groupBy("passenger_id")
        .agg(F.count_distinct("c").alias("countries"))
    )
    return rows.join(countries, "passenger_id", "left").select(
        "passenger_id", F.coalesce(F.col("countries"), F.lit(0)).cast("long").alias("countries"), "legs"
    )


def itinerary_countries(legs: DataFrame) -> DataFrame:
    """Every distinct non-null origin or destination value, exact text."""
    return (
        legs.select(F.explode(F.array("origin", "destination")).alias("country"))
        .where(F.col("country").isNotNull())
        .distinct()
    )


def longest_run_avoiding_each_country(legs: DataFrame) -> DataFrame:
    """The longest-run report for every country value at once.

    The output has one row per passenger and country by definition.  Only the
    countries that a passenger visited are shuffled, as one list per passenger;
    all others have the whole itinerary as their run and are added when the
    lists are written out.
    """
    items = visit_items(legs, columns=PLACED)
    occ = _occurrences(items).where(F.col("country").isNotNull())
    run = F.struct("country", F.greatest("gap", "inner").alias("between"), "last")
    visited = _avoid_stats(occ).groupBy("passenger_id").agg(F.collect_list(run).alias("visited"))
    countries = itinerary_countries(legs).agg(F.collect_list("country").alias("countries"))
    each = _totals(items).join(visited, "passenger_id", "left").crossJoin(F.broadcast(countries))
    total = F.col("total")
    seen = F.transform(
        "visited", lambda v: F.struct(v["country"].alias("country"), F.greatest(v["between"], total - 1 - v["last"]).alias("run"))
    )
    others = F.array_except("countries", F.coalesce(F.col("visited.country"), F.array().cast("array<string>")))
    unseen = F.transform(others, lambda c: F.struct(c.alias("country"), total.alias("run")))
    runs = F.when(F.col("visited").isNull(), unseen).otherwise(F.concat(seen, unseen))
    return each.select("passenger_id", F.inline(runs)).select("passenger_id", "country", F.col("run").cast("int").alias("longest_run"))


def longest_run_distinct_countries(legs: DataFrame, country: str = "uk") -> DataFrame:
    """Per passenger, the most distinct visit values inside one run that avoids ``country``.

    Runs are numbered by the hits before them; every item contributes its
    values to at most two runs (before its first hit, after its last), and
    runs strictly inside an item hold one value each.
    """
    items = visit_items(legs, avoid=country, columns=["passenger_id", "x", "y", "L", "hits_before"])
    L, hb, x, y = F.col("L"), F.col("hits_before"), F.col("x"), F.col("y")
    hx = (L > 0) & x.eqNullSafe(F.lit(country))
    hy = (L >= 2) & y.eqNullSafe(F.lit(country))
    clean = (L > 0) & ~hx & ~hy
    contrib = [
        items.where(clean).select("passenger_id", hb.alias("seg"), x.alias("value")),
        items.where(clean & (L >= 2)).select("passenger_id", hb.alias("seg"), y.alias("value")),
        items.where(hx & (L % 2 == 0)).select("passenger_id", (hb + F.ceil(L / 2)).alias("seg"), y.alias("value")),
        items.where(hy).select("passenger_id", hb.alias("seg"), x.alias("value")),
        items.where(hy & (L % 2 == 1)).select("passenger_id", (hb + F.floor(L / 2)).alias("seg"), x.alias("value")),
    ]
    values = contrib[0]
    for extra in contrib[1:]:
        values = values.unionByName(extra)
    per_run = values.groupBy("passenger_id", "seg").agg(F.count_distinct(F.struct("value")).alias("k"))
    best = per_run.groupBy("passenger_id").agg(F.max("k").alias("k"))
    inner = (
        items.where((hx & (L >= 3)) | (hy & (L >= 4)))
        .select("passenger_id")
        .distinct()
        .withColumn("one", F.lit(1))
    )
    everyone = legs.select("passenger_id").distinct()
    return (
        everyone.join(best, "passenger_id", "left")
        .join(inner, "passenger_id", "left")
        .select("passenger_id", F.coalesce(F.greatest("k", "one"), F.lit(0)).cast("int").alias("longest_run"))
    )


_VISITS_SQL = """
o AS (SELECT passenger_id, origin, destination,
             row_number() OVER (PARTITION BY passenger_id
                                ORDER BY {day}, flight_id, origin NULLS FIRST, destination NULLS FIRST) AS leg
      FROM legs),
s AS (SELECT passenger_id, leg, 0 AS pos, origin AS c FROM o UNION ALL SELECT passenger_id, leg, 1, destination FROM o),
q AS (SELECT *, lag(c) OVER w AS pc, row_number() OVER w AS sn FROM s
      WINDOW w AS (PARTITION BY passenger_id ORDER BY leg, pos)),
v AS (SELECT passenger_id, leg, pos, c FROM q WHERE sn = 1 OR c IS DISTINCT FROM pc)
""".replace("{day}", LENIENT_DAY_SQL)

PASSENGER_VISITS_SQL = (
    "WITH "
    + _VISITS_SQL
    + """
SELECT passenger_id, CAST(row_number() OVER (PARTITION BY passenger_id ORDER BY leg, pos) AS INT) AS visit_no,
       c AS country FROM v
"""
)

LONGEST_RUN_AVOIDING_COUNTRY_SQL = (
    "WITH "
    + _VISITS_SQL
    + """,
g AS (SELECT passenger_id, c, SUM(CASE WHEN c IS NOT DISTINCT FROM 'uk' THEN 1 ELSE 0 END)
             OVER (PARTITION BY passenger_id ORDER BY leg, pos ROWS UNBOUNDED PRECEDING) AS seg FROM v),
runs AS (SELECT passenger_id, seg, SUM(CASE WHEN c IS NOT DISTINCT FROM 'uk' THEN 0 ELSE 1 END) AS n
         FROM g GROUP BY 1, 2)
SELECT passenger_id, CAST(MAX(n) AS INT) AS longest_run FROM runs GROUP BY 1
"""
)

LONGEST_RUN_DISTINCT_COUNTRIES_SQL = (
    "WITH "
    + _VISITS_SQL
    + """,
g AS (SELECT passenger_id, c, c IS NOT DISTINCT FROM 'uk' AS hit,
             SUM(CASE WHEN c IS NOT DISTINCT FROM 'uk' THEN 1 ELSE 0 END)
             OVER (PARTITION BY passenger_id ORDER BY leg, pos ROWS UNBOUNDED PRECEDING) AS seg FROM v),
runs AS (SELECT passenger_id, seg,
                COUNT(DISTINCT c) FILTER (WHERE NOT hit) + MAX(CASE WHEN NOT hit AND c IS NULL THEN 1 ELSE 0 END) AS n
         FROM g GROUP BY 1, 2)
SELECT passenger_id, CAST(MAX(n) AS INT) AS longest_run FROM runs GROUP BY 1
"""
)

LONGEST_RUN_AVOIDING_EACH_COUNTRY_SQL = (
    "WITH "
    + _VISITS_SQL
    + """,
cs AS (SELECT DISTINCT c AS country FROM (SELECT origin AS c FROM legs UNION ALL SELECT destination FROM legs)
       WHERE c IS NOT NULL),
g AS (SELECT v.passenger_id, cs.country, v.c,
             SUM(CASE WHEN v.c IS NOT DISTINCT FROM cs.country THEN 1 ELSE 0 END)
             OVER (PARTITION BY v.passenger_id, cs.country ORDER BY v.leg, v.pos ROWS UNBOUNDED PRECEDING) AS seg
      FROM v CROSS JOIN cs),
runs AS (SELECT passenger_id, country, seg, SUM(CASE WHEN c IS NOT DISTINCT FROM country THEN 0 ELSE 1 END) AS n
         FROM g GROUP BY 1, 2, 3)
SELECT passenger_id, country, CAST(MAX(n) AS INT) AS longest_run FROM runs GROUP BY 1, 2
"""
)

COUNTRY_VISIT_COUNTS_SQL = (
    "WITH " + _VISITS_SQL + "\nSELECT passenger_id, c AS country, COUNT(*) AS visits FROM v GROUP BY 1, 2\n"
)

NEXT_DESTINATION_MODEL_SQL = (
    "WITH "
    + _VISITS_SQL
    + """,
t AS (SELECT c AS f, lead(c) OVER (PARTITION BY passenger_id ORDER BY leg, pos) AS t FROM v),
k AS (SELECT f, t, COUNT(*) AS n FROM t WHERE f IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2)
SELECT f AS from_country, t AS to_country, n AS transitions,
       CAST(n AS DOUBLE) / SUM(n) OVER (PARTITION BY f) AS probability FROM k
"""
)

ITINERARY_BREAKS_SQL = """
WITH o AS (SELECT passenger_id, origin, destination, lag(destination) OVER w AS pd, row_number() OVER w AS rn
           FROM legs WINDOW w AS (PARTITION BY passenger_id
                                  ORDER BY {day}, flight_id, origin NULLS FIRST, destination NULLS FIRST))
SELECT passenger_id, COUNT(*) AS legs,
       SUM(CASE WHEN rn > 1 AND origin IS DISTINCT FROM pd THEN 1 ELSE 0 END) AS breaks
FROM o GROUP BY 1
""".replace("{day}", LENIENT_DAY_SQL)

DISTINCT_COUNTRIES_VISITED_SQL = """
WITH c AS (SELECT passenger_id, COUNT(DISTINCT x) AS k
           FROM (SELECT passenger_id, origin AS x FROM legs UNION ALL SELECT passenger_id, destination FROM legs)
           WHERE x IS NOT NULL GROUP BY 1)
SELECT l.passenger_id, CAST(coalesce(any_value(c.k), 0) AS BIGINT) AS countries, COUNT(*) AS legs
FROM legs l LEFT JOIN c USING (passenger_id) GROUP BY l.passenger_id
"""

ITINERARY_STOPS_SQL = """
WITH o AS (SELECT passenger_id, origin, destination,
                  row_number() OVER (PARTITION BY passenger_id
                                     ORDER BY {day}, flight_id, origin NULLS FIRST, destination NULLS FIRST) AS leg
           FROM legs)
SELECT passenger_id, leg AS leg_no, 0 AS pos, origin AS country FROM o
UNION ALL SELECT passenger_id, leg, 1, destination FROM o
""".replace("{day}", LENIENT_DAY_SQL)

JOURNEY_DEMAND_SQL = """
WITH s AS (SELECT DISTINCT passenger_id, flight_id, {day} AS d,
                  nullif(lower(regexp_replace(origin, '^\\s+|\\s+$', '', 'g')), '') AS f,
                  nullif(lower(regexp_replace(destination, '^\\s+|\\s+$', '', 'g')), '') AS t FROM legs),
p AS (SELECT *, row_number() OVER w AS n, lag(d) OVER w AS pd, lag(f) OVER w AS pf, lag(t) OVER w AS pt FROM s
      WINDOW w AS (PARTITION BY passenger_id ORDER BY d NULLS FIRST, flight_id NULLS FIRST, f NULLS FIRST, t NULLS FIRST)),
j AS (SELECT *, SUM(CASE WHEN f = pt AND d - pd <= 1 AND t IS DISTINCT FROM pf THEN 0 ELSE 1 END)
             OVER (PARTITION BY passenger_id ORDER BY n) AS j FROM p),
e AS (SELECT passenger_id, j, arg_min_null(f, n) AS origin, arg_max_null(t, n) AS destination, COUNT(*) AS k FROM j GROUP BY 1, 2)
SELECT origin, destination, COUNT(*) AS journeys, COUNT(*) FILTER (k > 1) AS connecting, COUNT(DISTINCT passenger_id) AS passengers
FROM e WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2
""".replace("{day}", LENIENT_DAY_SQL)
