"""Merging passenger ids that belong to one person, in every table that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.graph import connected_components, spread_join
from wayfare.operators.records import name_keys, same_name_passengers
from wayfare.session import materialize, release

NAME = ["first_key", "last_key"]
MEETING = ["flight_id", *NAME]


def with_merged_ids(table: DataFrame, merged: DataFrame, column: str = "passenger_id") -> DataFrame:
    """The table with ids in ``column`` replaced by those that ``merged`` (``old_id``, ``new_id``) gives them.

    All else stays, repeated rows and ids without an entry included.
    """
    known = merged.select(F.col("old_id").alias(column), F.col("new_id").alias("__new_id"))
    moved = spread_join(table, known, column, "left")
    return moved.withColumn(column, F.coalesce("__new_id", column)).select(*table.columns)


def _links(flown: DataFrame, named: DataFrame) -> DataFrame:
    """Every person linked to the smallest id that has the same name on the same flight.

    A star per flight and name, so many people of one name are not paired with each other.
    """
    met = materialize(spread_join(flown, named, "person_id").select("person_id", *MEETING), "same-name-flights")
    least = met.groupBy(*MEETING).agg(F.min("person_id").alias("least"), F.max("person_id").alias("most"))
    least = least.where("least < most").select(*MEETING, "least")
    links = spread_join(met, least, MEETING).where("person_id > least")
    links = materialize(links.select(F.col("person_id").alias("src"), F.col("least").alias("dst")).distinct(), "same-person")
    release(met)
    return links


def person_ids(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """The person (``person_id``, their smallest id) behind every id in ``passengers``.

    Two ids are one person if they have a name key and a flight in common.
    Merged ids pool their names and flights, which can reveal that two persons
    are one; merging goes on until it finds no more.  Names are compared
    without letter case and outer white space.  Null ids are left out.

    Pooling can only help an id that is recorded under several names: ids of a
    single name that would meet through it have met already.  So every pass
    but the first looks only at the names of such ids.
    """
    persons = passengers.where("passenger_id is not null").select("passenger_id").distinct()
    persons = materialize(persons.withColumn("person_id", F.col("passenger_id")), "persons")
    shared = same_name_passengers(passengers).select(*NAME)
    named = name_keys(passengers).distinct().join(shared, NAME).withColumnRenamed("passenger_id", "person_id")
    named = materialize(named, "person-names")
    flown = materialize(legs.select(F.col("passenger_id").alias("person_id"), "flight_id").distinct(), "flown")
    renamed = named.groupBy("person_id").agg(F.count(F.lit(1)).alias("names")).where("names > 1").select("person_id")
    open_names = materialize(named.join(renamed, "person_id").select(*NAME).distinct(), "open-names")
    while True:
        links = _links(flown, named)
        if links.isEmpty():
            release(links, named, flown, open_names)
            return persons
        merged = materialize(connected_components(links).select(F.col("node").alias("old_id"), F.col("label").alias("new_id")), "merged-ids")
        before = (persons, named, flown, links)
        persons = materialize(with_merged_ids(persons, merged, "person_id"), "persons")
        named = materialize(with_merged_ids(named.join(open_names, NAME), merged, "person_id").distinct(), "person-names")
        followed = spread_join(with_merged_ids(flown, merged, "person_id"), named.select("person_id").distinct(), "person_id")
        flown = materialize(followed.select("person_id", "flight_id").distinct(), "flown")
        release(*before, merged)


def merge_duplicate_passengers(spark: SparkSession, legs: DataFrame, passengers: DataFrame, path: str) -> DataFrame:
    """Write ``legs`` and ``passengers`` under ``path`` with one id per person.

    Returns every id of ``passengers`` with its ``person_id`` (see
    :func:`person_ids`) and how many ids that person had (``merged_ids``).  A
    run over the written tables merges nothing.
    """
    persons = person_ids(legs, passengers)
    merged = persons.where("passenger_id <> person_id").select(F.col("passenger_id").alias("old_id"), F.col("person_id").alias("new_id"))
    for name, table in {"legs": legs, "passengers": passengers}.items():
        with_merged_ids(table, merged).write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("merged_ids"))
    return spread_join(persons, sizes, "person_id").select("passenger_id", "person_id", "merged_ids")
