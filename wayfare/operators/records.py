"""Passenger records: the change feed, record history, duplicates and profiles.

The change feed holds one row per change (``upsert`` with the full new record,
or ``delete``), identified by an increasing ``change_id``; a change may be
delivered more than once.  The latest change of a passenger is found with
``max_by`` over ``change_id``, a map-side-combined aggregate, so a passenger
with very many changes is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.dates import LENIENT_DAY_SQL, lenient_day
from wayfare.operators.activity import flights_per_passenger
from wayfare.operators.companions import weighted_pairs
from wayfare.operators.graph import spread_join
from wayfare.operators.sequences import carry_before
from wayfare.session import materialize

RECORD_FIELDS = ["first_name", "last_name", "age", "gender"]
PASSENGER_COLUMNS = ["passenger_id", *RECORD_FIELDS]
CHANGE_BUCKET = 1 << 16


def latest_changes(updates: DataFrame) -> DataFrame:
    """Per passenger, the change with the largest change id (``op``, fields, ``change_id``)."""
    latest = updates.groupBy("passenger_id").agg(
        F.max_by(F.struct("op", *RECORD_FIELDS, "change_id"), F.col("change_id")).alias("c")
    )
    return latest.select("passenger_id", "c.op", *[F.col(f"c.{f}").alias(f) for f in RECORD_FIELDS], "c.change_id")


def merge_latest_records(base: DataFrame, latest: DataFrame, source_col: str, source_type: str = "bigint") -> DataFrame:
    """Replace or add the records of ids with a latest change; keep the others' distinct base rows.

    ``latest`` has ``passenger_id``, the record fields, ``op`` ('upsert' or
    'delete') and ``source_col`` naming where each winning record came from.
    Untouched ids keep each distinct base row once with a null source.
    """
    upserts = latest.where(F.col("op") == "upsert").select(*PASSENGER_COLUMNS, F.col(source_col))
    untouched = (
        base.select(*PASSENGER_COLUMNS)
        .distinct()
        .join(latest.select("passenger_id"), "passenger_id", "left_anti")
        .withColumn(source_col, F.lit(None).cast(source_type))
    )
    return upserts.unionByName(untouched)


def apply_passenger_updates(passengers: DataFrame, updates: DataFrame) -> DataFrame:
    """The passenger table after every change: upserts replace records, deletes remove them."""
    latest = latest_changes(updates).withColumnRenamed("change_id", "last_change_id")
    return merge_latest_records(passengers, latest, "last_change_id")


def passengers_as_of(passengers: DataFrame, updates: DataFrame, as_of: str = "2018-01-01 00:00:00") -> DataFrame:
    """Passenger records as they stood at ``as_of``: only changes committed by then apply."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    return apply_passenger_updates(passengers, updates.where(F.col("changed_at") <= cutoff))


def passenger_record_at_flight(legs: DataFrame, passengers: DataFrame, updates: DataFrame) -> DataFrame:
    """Every legs row with the passenger record that stood when its flight day began.

    Of the passenger's changes committed by then the one with the largest
    ``change_id`` decides; a deletion leaves no record.  Without one the
    passenger table does, and of several different rows there the first by name,
    age and gender (nulls last).  ``on_record`` tells whether there is a record.

    A passenger has one record a day at most, so it is found per passenger and
    day and then joined to the legs.
    """
    change = F.struct("change_id", "op", *RECORD_FIELDS)
    # The first day that begins at or after the commit.
    first_day = F.date_add((F.col("changed_at") - F.expr("interval 1 microsecond")).cast("date"), 1)
    changes = updates.groupBy("passenger_id", first_day.alias("day")).agg(F.max_by(change, "change_id").alias("change"))
    flown = legs.select("passenger_id", lenient_day("flight_date").alias("day")).distinct()
    known = flown.withColumn("flown", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    known = known.groupBy("passenger_id", "day").agg(F.max("change").alias("change"), F.max("flown").alias("flown"))
    so_far = Window.partitionBy("passenger_id").orderBy("day")
    latest = known.withColumn("change", F.max("change").over(so_far)).where("flown")

    order = [x for c in RECORD_FIELDS for x in (F.col(c).isNull(), F.col(c))]
    base = passengers.groupBy("passenger_id").agg(F.min_by(F.struct(*RECORD_FIELDS), F.struct(*order)).alias("base"))
    either = latest.join(base, "passenger_id", "left")
    changed, stands = F.col("change").isNotNull(), F.col("change.op") == "upsert"
    fields = [F.when(changed, F.when(stands, F.col(f"change.{c}"))).otherwise(F.col(f"base.{c}")).alias(c) for c in RECORD_FIELDS]
    on_record = F.when(changed, stands).otherwise(F.col("base").isNotNull()).alias("on_record")
    record = either.select("passenger_id", "day", *fields, on_record, F.col("change.change_id").alias("change_id"))
    rows = legs.select("passenger_id", "flight_id", "origin", "destination", "flight_date", lenient_day("flight_date").alias("day"))
    return rows.join(record, ["passenger_id", "day"]).select(
        "passenger_id", "flight_id", "origin", "destination", "flight_date", *RECORD_FIELDS, "on_record", "change_id"
    )


def passenger_history(updates: DataFrame) -> DataFrame:
    """Validity intervals of every upserted version, ended by the passenger's next change.

    The next change comes from a two-level window over blocks of change ids,
    so one passenger's long history is still spread over many tasks.
    """
    changes = updates.dropDuplicates(["change_id"]).withColumn(
        "bucket", F.floor(F.col("change_id") / F.lit(CHANGE_BUCKET))
    )
    nexts = carry_before(
        changes,
        ["passenger_id"],
        "bucket",
        ["change_id"],
        previous={"next_change": F.col("changed_at")},
        descending=True,
    )
    return nexts.where(F.col("op") == "upsert").select(
        "passenger_id",
        *RECORD_FIELDS,
        "change_id",
        F.col("changed_at").alias("valid_from"),
        F.col("next_change.v").alias("valid_to"),
        F.col("next_change").isNull().alias("is_current"),
    )


def duplicate_passenger_ids(passengers: DataFrame) -> DataFrame:
    """Ids with at least two passengers rows: rows, and distinct rows over all five columns."""
    return (
        passengers.groupBy("passenger_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*PASSENGER_COLUMNS)).alias("variants"),
        )
        .where(F.col("rows") > 1)
    )


def _name_key(c: str) -> F.Column:
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def name_keys(passengers: DataFrame) -> DataFrame:
    """Passenger ids with their name keys, for rows that have both names."""
    return passengers.select(
        "passenger_id", _name_key("first_name").alias("first_key"), _name_key("last_name").alias("last_key")
    ).where(
        F.col("first_key").isNotNull() & (F.col("first_key") != "") & F.col("last_key").isNotNull() & (F.col("last_key") != "")
    )


def passenger_duplicate_candidates(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Pairs of ids that may be one person: a common name key and at least one common flight.

    Ids meet per flight and name, so a frequent name does not pair all who bear it.
    """
    shared_names = same_name_passengers(passengers).select("first_key", "last_key")
    named = name_keys(passengers).distinct().join(shared_names, ["first_key", "last_key"])
    flown = spread_join(materialize(legs.select("passenger_id", "flight_id").distinct(), "flown"), named, "passenger_id").withColumn("n", F.lit(1))
    pairs = weighted_pairs(flown, ("flight_id", "first_key", "last_key"), include_self=False)
    return pairs.groupBy("passenger_id_1", "passenger_id_2").agg(F.count_distinct("flight_id").alias("shared_flights"))


def same_name_passengers(passengers: DataFrame) -> DataFrame:
    """Name keys (trimmed, lower-cased first and last name) held by two or more ids."""
    return (
        name_keys(passengers).groupBy("first_key", "last_key")
        .agg(
            F.count_distinct("passenger_id").alias("ids"),
            F.min("passenger_id").alias("min_id"),
            F.max("passenger_id").alias("max_id"),
        )
        .where(F.col("ids") > 1)
    )


def age_gender_profile(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Joined passengers rows and their flight rows per (ten-year age band, gender code)."""
    counts = flights_per_passenger(legs)
    joined = counts.join(passengers.select("passenger_id", "age", "gender"), "passenger_id", "inner")
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return joined.groupBy(band.alias("age_band"), "gender").agg(
        F.count(F.lit(1)).alias("passengers"), F.sum("flight_count").cast("long").alias("flights")
    )


_LATEST_SQL = """
l AS (SELECT passenger_id, op, first_name, last_name, age, gender, change_id AS last_change_id
      FROM (SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY change_id DESC) AS rk
            FROM passenger_updates {where}) WHERE rk = 1)
SELECT passenger_id, first_name, last_name, age, gender, last_change_id FROM l WHERE op = 'upsert'
UNION ALL
SELECT DISTINCT passenger_id, first_name, last_name, age, gender, CAST(NULL AS BIGINT)
FROM passengers WHERE passenger_id NOT IN (SELECT passenger_id FROM l)
"""

APPLY_PASSENGER_UPDATES_SQL = "WITH " + _LATEST_SQL.replace("{where}", "")

PASSENGERS_AS_OF_SQL = "WITH " + _LATEST_SQL.replace("{where}", "WHERE changed_at <= TIMESTAMP '2018-01-01 00:00:00'")

PASSENGER_RECORD_AT_FLIGHT_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS n, *, {LENIENT_DAY_SQL} AS day FROM legs),
c AS (SELECT l.n, u.*, row_number() OVER (PARTITION BY l.n ORDER BY u.change_id DESC) AS k
      FROM l JOIN (SELECT DISTINCT * FROM passenger_updates) u ON u.passenger_id = l.passenger_id AND u.changed_at <= l.day),
b AS (SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY first_name NULLS LAST, last_name NULLS LAST,
                                   age NULLS LAST, gender NULLS LAST) AS k FROM passengers),
r AS (SELECT l.*, c.change_id, coalesce(c.op, CASE WHEN b.k = 1 THEN 'base' END, 'none') AS origin_of_record,
             c.first_name AS cf, c.last_name AS cl, c.age AS ca, c.gender AS cg,
             b.first_name AS bf, b.last_name AS bl, b.age AS ba, b.gender AS bg
      FROM l LEFT JOIN (SELECT * FROM c WHERE k = 1) c USING (n)
      LEFT JOIN (SELECT * FROM b WHERE k = 1) b ON b.passenger_id = l.passenger_id)
SELECT passenger_id, flight_id, origin, destination, flight_date,
       CASE origin_of_record WHEN 'upsert' THEN cf WHEN 'base' THEN bf END AS first_name,
       CASE origin_of_record WHEN 'upsert' THEN cl WHEN 'base' THEN bl END AS last_name,
       CASE origin_of_record WHEN 'upsert' THEN ca WHEN 'base' THEN ba END AS age,
       CASE origin_of_record WHEN 'upsert' THEN cg WHEN 'base' THEN bg END AS gender,
       origin_of_record IN ('upsert', 'base') AS on_record, change_id
FROM r
"""

PASSENGER_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM passenger_updates),
n AS (SELECT *, lead(changed_at) OVER (PARTITION BY passenger_id ORDER BY change_id) AS nx FROM c)
SELECT passenger_id, first_name, last_name, age, gender, change_id, changed_at AS valid_from, nx AS valid_to,
       nx IS NULL AS is_current
FROM n WHERE op = 'upsert'
"""

DUPLICATE_PASSENGER_IDS_SQL = """
SELECT passenger_id, COUNT(*) AS rows, COUNT(DISTINCT (passenger_id, first_name, last_name, age, gender)) AS variants
FROM passengers GROUP BY 1 HAVING COUNT(*) > 1
"""

SAME_NAME_PASSENGERS_SQL = """
WITH k AS (SELECT passenger_id, lower(regexp_replace(first_name, '^\\s+|\\s+$', '', 'g')) AS f,
                  lower(regexp_replace(last_name, '^\\s+|\\s+$', '', 'g')) AS l FROM passengers)
SELECT f AS first_key, l AS last_key, COUNT(DISTINCT passenger_id) AS ids, min(passenger_id) AS min_id,
       max(passenger_id) AS max_id
FROM k WHERE f IS NOT NULL AND f <> '' AND l IS NOT NULL AND l <> '' GROUP BY 1, 2 HAVING COUNT(DISTINCT passenger_id) > 1
"""

PASSENGER_DUPLICATE_CANDIDATES_SQL = """
WITH k AS (SELECT DISTINCT passenger_id, lower(regexp_replace(first_name, '^\\s+|\\s+$', '', 'g')) AS f,
                  lower(regexp_replace(last_name, '^\\s+|\\s+$', '', 'g')) AS l FROM passengers),
s AS (SELECT DISTINCT a.passenger_id AS p, b.passenger_id AS q FROM k a JOIN k b
      ON a.f = b.f AND a.l = b.l AND a.passenger_id < b.passenger_id WHERE a.f <> '' AND a.l <> ''),
g AS (SELECT DISTINCT passenger_id, flight_id FROM legs)
SELECT p AS passenger_id_1, q AS passenger_id_2, COUNT(*) AS shared_flights
FROM s JOIN g a ON a.passenger_id = p JOIN g b ON b.passenger_id = q AND b.flight_id = a.flight_id GROUP BY 1, 2
"""

AGE_GENDER_PROFILE_SQL = """
WITH c AS (SELECT passenger_id, COUNT(*) AS n FROM legs GROUP BY 1)
SELECT CAST(floor(p.age / 10.0) * 10 AS INT) AS age_band, p.gender, COUNT(*) AS passengers, CAST(SUM(c.n) AS BIGINT) AS flights
FROM c JOIN passengers p USING (passenger_id) GROUP BY 1, 2
"""
