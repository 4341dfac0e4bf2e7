"""Flights, routes and the country network."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.countries import clean_country
from wayfare.functions.dates import LENIENT_DAY_SQL, day_year_month, lenient_day
from wayfare.operators.quality import standardize_legs
from wayfare.operators.sequences import top_k_per_group
from wayfare.session import materialize, release


def flight_loads(legs: DataFrame) -> DataFrame:
    """Rows and distinct passengers on every flight."""
    return legs.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("passenger_id").alias("passengers")
    )


def largest_flights(legs: DataFrame, n: int = 100) -> DataFrame:
    """The n flights with the most rows (ties to the smaller id), via a top-n, not a full sort."""
    return flight_loads(legs).orderBy(F.desc("rows"), F.asc("flight_id")).limit(n)


def flight_master(legs: DataFrame) -> DataFrame:
    """One agreed origin, destination and day per flight, settled by the votes of its legs rows.

    Each of the three is the non-null value with most rows on its own (ties to
    the smaller text or the earlier day; null if all are null).  ``rows`` counts
    the flight's rows and ``agreeing_rows`` those that show all three agreed
    values.  Rows are counted per distinct reading first, so that a flight with
    very many rows is settled from its few readings.
    """
    values = ["origin", "destination", "flight_day"]
    readings = materialize(
        standardize_legs(legs).groupBy("flight_id", *values).agg(F.count(F.lit(1)).alias("votes")), "flight-readings"
    )
    agreed = None
    for value in values:
        counted = readings.where(F.col(value).isNotNull()).groupBy("flight_id", value).agg(F.sum("votes").alias("votes"))
        best = counted.groupBy("flight_id").agg(F.min(F.struct(-F.col("votes"), F.col(value).alias("value"))).alias("best"))
        best = best.select("flight_id", F.col("best.value").alias(f"agreed_{value}"))
        agreed = best if agreed is None else agreed.join(best, "flight_id", "full")
    agrees = F.lit(True)
    for value in values:
        agrees = agrees & F.col(value).eqNullSafe(F.col(f"agreed_{value}"))
    return (
        readings.join(agreed, "flight_id", "left")
        .groupBy("flight_id", *[F.col(f"agreed_{value}").alias(value) for value in values])
        .agg(F.sum("votes").alias("rows"), F.sum(F.when(agrees, F.col("votes")).otherwise(0)).alias("agreeing_rows"))
    )


def flight_variants(legs: DataFrame) -> DataFrame:
    """Flights whose rows show more than one (origin, destination, flight_date), null equal to null."""
    return (
        legs.groupBy("flight_id")
        .agg(
            F.count_distinct(F.struct("origin", "destination", "flight_date")).alias("variants"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("variants") > 1)
    )


def route_traffic(legs: DataFrame) -> DataFrame:
    """Rows, distinct flights and distinct passengers per (origin, destination) as written."""
    return legs.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("flight_id").alias("flights"),
        F.count_distinct("passenger_id").alias("passengers"),
    )


def country_arrivals_per_month(legs: DataFrame) -> DataFrame:
    """Rows and distinct passengers per (month of lenient day, destination as written)."""
    return (
        legs.select("passenger_id", "destination", day_year_month(lenient_day("flight_date")).alias("year_month"))
        .groupBy("year_month", "destination")
        .agg(F.count(F.lit(1)).alias("arrivals"), F.count_distinct("passenger_id").alias("passengers"))
    )


def top_routes_per_month(legs: DataFrame, k: int = 5) -> DataFrame:
    """Per month, the k routes with the most distinct flights (then rows, origin, destination)."""
    per_route = (
        legs.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
        .select("flight_id", "origin", "destination", day_year_month(lenient_day("flight_date")).alias("year_month"))
        .groupBy("year_month", "origin", "destination")
        .agg(F.count_distinct("flight_id").alias("flights"), F.count(F.lit(1)).alias("rows"))
    )
    ranked = top_k_per_group(
        per_route,
        ["year_month"],
        [F.desc("flights"), F.desc("rows"), F.asc("origin"), F.asc("destination")],
        k,
    )
    return ranked.select("year_month", F.col("rank").cast("int"), "origin", "destination", "flights", "rows")


def route_seasonality(legs: DataFrame) -> DataFrame:
    """Distinct flights of every route per calendar month, all years together, against its average month.

    A route joins two cleaned, known countries.  It gets a row for each month
    from 1 to 12: ``flights``, their ``share`` of the route's flights and
    ``seasonal_index``, which is 1 in an average month.
    """
    rows = legs.select(
        "flight_id",
        clean_country("origin").alias("origin"),
        clean_country("destination").alias("destination"),
        lenient_day("flight_date").alias("day"),
    ).where("origin is not null and destination is not null and day is not null")
    monthly = rows.groupBy("origin", "destination", F.month("day").alias("month")).agg(
        F.count_distinct(F.struct("flight_id", F.year("day"))).alias("flights")
    )
    # At most twelve entries per route.
    per_route = monthly.groupBy("origin", "destination").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "flights"))).alias("by_month"), F.sum("flights").alias("total")
    )
    months = per_route.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    flights = F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0))
    return months.select(
        "origin",
        "destination",
        "month",
        flights.cast("long").alias("flights"),
        (flights / F.col("total")).alias("share"),
        (flights / (F.col("total") / 12)).alias("seasonal_index"),
    )


def passenger_home_country(legs: DataFrame) -> DataFrame:
    """Each passenger's most frequent origin (exact text, non-null), ties to the smaller text.

    Two aggregates, both combined map-side: rows per (passenger, origin), then
    the best origin per passenger with ``min_by``.
    """
    per_origin = (
        legs.where(F.col("origin").isNotNull())
        .groupBy("passenger_id", "origin")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    best = per_origin.groupBy("passenger_id").agg(
        F.min_by(F.struct("origin", "departures"), F.struct((-F.col("departures")).alias("k"), F.col("origin"))).alias("b")
    )
    return best.select("passenger_id", F.col("b.origin").alias("home_country"), F.col("b.departures").alias("departures"))


def route_edges(legs: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) country pairs, both non-null and different."""
    return (
        legs.where(F.col("origin").isNotNull() & F.col("destination").isNotNull() & (F.col("origin") != F.col("destination")))
        .select(F.col("origin").alias("src"), F.col("destination").alias("dst"))
        .distinct()
    )


def country_reachability(legs: DataFrame, start: str = "uk", max_hops: int | None = None) -> DataFrame:
    """Countries reachable from ``start`` over flown routes, with the fewest legs needed.

    Breadth-first search as repeated joins of the frontier with the distinct
    route edges; each round is written to the shared folder to cut lineage.  The start
    country has hops 0 when it occurs in legs.
    """
    edges = materialize(route_edges(legs), "route-edges")
    present = (
        legs.select(F.explode(F.array("origin", "destination")).alias("country"))
        .where(F.col("country") == F.lit(start))
        .limit(1)
    )
    reached = materialize(present.select("country", F.lit(0).alias("hops")), "reached")
    frontier = reached
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        nxt = materialize(
            frontier.join(edges, frontier["country"] == edges["src"])
            .select(F.col("dst").alias("country"))
            .distinct()
            .join(reached, "country", "left_anti")
            .withColumn("hops", F.lit(hops)),
            "frontier",
        )
        if nxt.limit(1).count() == 0:
            break
        reached = materialize(reached.unionByName(nxt), "reached")
        frontier = nxt
    return reached.select("country", F.col("hops").cast("int"))


def earliest_arrival(legs: DataFrame, start: str = "uk") -> DataFrame:
    """For every day of leaving ``start``, the first day on which each other country can be reached.

    Takes the agreed flights of :func:`flight_master` in date order: a further
    flight leaves from where the one before it arrived, on the same day or later.
    Returns ``leave_day``, ``country`` and ``arrival_day``; days without flights
    are days of leaving too, and countries out of reach give no row.

    Works backwards from the arrivals: for each country and day, the latest day
    on which one could have left and still arrive then.  Every round adds one
    flight to the connections, and the rounds end when no day gets later.  All
    tables hold at most one row per pair of countries and day.
    """
    flights = materialize(flight_master(legs).select("origin", "destination", "flight_day"), "flights")
    first_day = flights.agg(F.min("flight_day")).first()[0]
    hops = flights.where(F.col("destination").isNotNull() & (F.col("destination") != start) & F.col("origin").isNotNull())
    hops = materialize(hops.select("origin", "destination", F.col("flight_day").alias("day")).distinct(), "hops")

    direct = hops.where(F.col("origin") == start).select(F.col("destination").alias("country"), "day", F.col("day").alias("left"))
    reached = materialize(direct.distinct(), "reached")
    onward = hops.where(F.col("origin") != start).select(F.col("origin").alias("country"), "day", "destination")
    so_far = Window.partitionBy("country").orderBy("day")  # all arrivals of the same day count
    before = None
    while True:
        state = reached.agg(F.count(F.lit(1)), F.sum(F.unix_date("left").cast("long"))).first()
        if state == before:
            break
        before = state
        meeting = reached.unionByName(onward, allowMissingColumns=True).withColumn("left", F.max("left").over(so_far))
        further = meeting.where("destination is not null and left is not null").select(F.col("destination").alias("country"), "day", "left")
        following = materialize(
            reached.unionByName(further).groupBy("country", "day").agg(F.max("left").alias("left")), "reached"
        )
        release(reached)
        reached = following

    # An arrival serves the days of leaving that no earlier arrival does.
    served = F.max("left").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    since = F.coalesce(F.date_add(served, 1), F.lit(first_day))
    first = reached.select("country", F.col("day").alias("arrival_day"), "left", since.alias("since")).where("since <= left")
    return first.select(F.explode(F.sequence("since", "left")).alias("leave_day"), "country", "arrival_day")


def country_presence(legs: DataFrame) -> DataFrame:
    """Passengers in each country at the end of every day, from the first to the last day flown.

    A passenger is where their last leg so far arrived (by day, flight id,
    origin and destination), however long ago; an unknown destination is a
    country of its own, null.  Returns ``day``, ``country``, ``passengers``.

    Only moves count: a passenger adds one where they arrive and takes one away
    where they were, and running sums over days give the numbers present.
    """
    place = F.struct("flight_id", "origin", "destination")
    flown = standardize_legs(legs).groupBy("passenger_id", F.col("flight_day").alias("day"))
    evenings = flown.agg(F.max_by(F.struct("destination"), place).alias("now"))
    evenings = evenings.withColumn("was", F.lag("now").over(Window.partitionBy("passenger_id").orderBy("day")))
    arrives = F.struct(F.col("now.destination").alias("country"), F.lit(1).alias("change"))
    leaves = F.struct(F.col("was.destination").alias("country"), F.lit(-1).alias("change"))
    moves = evenings.select("day", F.inline(F.when(F.col("was").isNull(), F.array(arrives)).otherwise(F.array(arrives, leaves))))
    changes = materialize(moves.groupBy("day", "country").agg(F.sum("change").alias("change")), "country-moves")
    last_day = F.lit(changes.agg(F.max("day")).first()[0]).cast("date")
    days = Window.partitionBy("country").orderBy("day")  # one row a day
    until = F.coalesce(F.date_sub(F.lead("day").over(days), 1), last_day)
    present = changes.select("country", "day", F.sum("change").over(days).alias("passengers"), until.alias("until"))
    return present.where("passengers > 0").select(F.explode(F.sequence("day", "until")).alias("day"), "country", "passengers")


FLIGHT_LOADS_SQL = """
SELECT flight_id, COUNT(*) AS rows, COUNT(DISTINCT passenger_id) AS passengers FROM legs GROUP BY 1
"""

LARGEST_FLIGHTS_SQL = """
SELECT flight_id, COUNT(*) AS rows, COUNT(DISTINCT passenger_id) AS passengers FROM legs GROUP BY 1
ORDER BY rows DESC, flight_id LIMIT 100
"""

FLIGHT_VARIANTS_SQL = """
SELECT flight_id, COUNT(DISTINCT (origin, destination, flight_date)) AS variants, COUNT(*) AS rows
FROM legs GROUP BY 1 HAVING COUNT(DISTINCT (origin, destination, flight_date)) > 1
"""

ROUTE_TRAFFIC_SQL = """
SELECT origin, destination, COUNT(*) AS rows, COUNT(DISTINCT flight_id) AS flights,
       COUNT(DISTINCT passenger_id) AS passengers
FROM legs GROUP BY 1, 2
"""

COUNTRY_ARRIVALS_PER_MONTH_SQL = """
SELECT strftime(d, '%Y-%m') AS year_month, destination, COUNT(*) AS arrivals, COUNT(DISTINCT passenger_id) AS passengers
FROM (SELECT passenger_id, destination, {day} AS d FROM legs) GROUP BY 1, 2
""".replace("{day}", LENIENT_DAY_SQL)

TOP_ROUTES_PER_MONTH_SQL = """
WITH r AS (SELECT strftime(d, '%Y-%m') AS year_month, origin, destination, COUNT(DISTINCT flight_id) AS flights,
                  COUNT(*) AS rows
           FROM (SELECT flight_id, origin, destination, {day} AS d FROM legs
                 WHERE origin IS NOT NULL AND destination IS NOT NULL) GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY flights DESC, rows DESC, origin, destination) AS rk
      FROM r)
SELECT year_month, CAST(rk AS INT) AS rank, origin, destination, flights, rows FROM k WHERE rk <= 5
""".replace("{day}", LENIENT_DAY_SQL)

COUNTRY_REACHABILITY_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT origin AS s, destination AS t FROM legs
                     WHERE origin IS NOT NULL AND destination IS NOT NULL AND origin <> destination),
walk(country, hops) AS (
  SELECT 'uk', 0 WHERE EXISTS (SELECT 1 FROM legs WHERE origin = 'uk' OR destination = 'uk')
  UNION
  SELECT e.t, walk.hops + 1 FROM walk JOIN e ON e.s = walk.country WHERE walk.hops < 64)
SELECT country, CAST(min(hops) AS INT) AS hops FROM walk GROUP BY 1
"""

PASSENGER_HOME_COUNTRY_SQL = """
WITH c AS (SELECT passenger_id, origin, COUNT(*) AS n FROM legs WHERE origin IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY n DESC, origin) AS rk FROM c)
SELECT passenger_id, origin AS home_country, n AS departures FROM r WHERE rk = 1
"""

ROUTE_SEASONALITY_SQL = """
WITH r AS (SELECT flight_id, nullif(lower(regexp_replace(origin, '^\\s+|\\s+$', '', 'g')), '') AS origin,
                  nullif(lower(regexp_replace(destination, '^\\s+|\\s+$', '', 'g')), '') AS destination, {day} AS d FROM legs),
m AS (SELECT origin, destination, month(d) AS month, COUNT(DISTINCT (flight_id, year(d))) AS flights FROM r
      WHERE origin IS NOT NULL AND destination IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT origin, destination, CAST(SUM(flights) AS DOUBLE) AS total FROM m GROUP BY 1, 2),
c AS (SELECT t.*, CAST(k.month AS INT) AS month FROM t, range(1, 13) k(month))
SELECT c.origin, c.destination, c.month, coalesce(m.flights, 0) AS flights, coalesce(m.flights, 0) / total AS share,
       coalesce(m.flights, 0) / (total / 12) AS seasonal_index
FROM c LEFT JOIN m ON m.origin = c.origin AND m.destination = c.destination AND m.month = c.month
""".replace("{day}", LENIENT_DAY_SQL)

FLIGHT_MASTER_SQL = """
WITH s AS (SELECT flight_id, {day} AS flight_day,
                  nullif(lower(regexp_replace(origin, '^\\s+|\\s+$', '', 'g')), '') AS origin,
                  nullif(lower(regexp_replace(destination, '^\\s+|\\s+$', '', 'g')), '') AS destination FROM legs),
o AS (SELECT flight_id, origin AS v FROM s WHERE origin IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY COUNT(*) DESC, origin) = 1),
d AS (SELECT flight_id, destination AS v FROM s WHERE destination IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY COUNT(*) DESC, destination) = 1),
t AS (SELECT flight_id, flight_day AS v FROM s WHERE flight_day IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY COUNT(*) DESC, flight_day) = 1)
SELECT s.flight_id, o.v AS origin, d.v AS destination, t.v AS flight_day, COUNT(*) AS rows,
       COUNT(*) FILTER (s.origin IS NOT DISTINCT FROM o.v AND s.destination IS NOT DISTINCT FROM d.v
                        AND s.flight_day IS NOT DISTINCT FROM t.v) AS agreeing_rows
FROM s LEFT JOIN o USING (flight_id) LEFT JOIN d USING (flight_id) LEFT JOIN t USING (flight_id) GROUP BY 1, 2, 3, 4
""".replace("{day}", LENIENT_DAY_SQL)

COUNTRY_PRESENCE_SQL = f"""
WITH s AS (SELECT DISTINCT passenger_id, flight_id, {LENIENT_DAY_SQL} AS day,
                  nullif(lower(regexp_replace(origin, '^\\s+|\\s+$', '', 'g')), '') AS o,
                  nullif(lower(regexp_replace(destination, '^\\s+|\\s+$', '', 'g')), '') AS d FROM legs),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY passenger_id, day ORDER BY flight_id DESC, o DESC NULLS LAST,
                                                  d DESC NULLS LAST) AS k FROM s) WHERE k = 1),
v AS (SELECT *, lead(day) OVER (PARTITION BY passenger_id ORDER BY day) AS until FROM e),
t AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM s), (SELECT max(day) FROM s), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT t.day, v.d AS country, COUNT(*) AS passengers
FROM t JOIN v ON t.day >= v.day AND (v.until IS NULL OR t.day < v.until) GROUP BY 1, 2
"""
