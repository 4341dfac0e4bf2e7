"""Privacy erasure: deleted passengers leave every table that still holds their data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.graph import spread_join
from wayfare.operators.records import latest_changes
from wayfare.sources.feeds import FLIGHTS_PREFIX, PASSENGERS_PREFIX, digits_long, line_text, unquote


def landed_passenger_id(file_name: Column, line_no: Column, line: Column) -> Column:
    """The passenger id that a landed data line starts with, also on an otherwise invalid line; else null."""
    first_field = unquote(line_text(F.substring_index(line, ",", 1)))
    landed = file_name.startswith(FLIGHTS_PREFIX) | file_name.startswith(PASSENGERS_PREFIX)
    return F.when(landed & (line_no > 1), digits_long(first_field))


def without_passengers(table: DataFrame, erased: DataFrame, passenger_id: Column) -> DataFrame:
    """The table's rows, repeats included, whose ``passenger_id`` expression is none of the ``erased`` ids."""
    keyed = table.withColumn("__erased_id", passenger_id)
    gone = erased.select(F.col("passenger_id").alias("__erased_id"))
    return spread_join(keyed, gone, "__erased_id", "left_anti").select(*table.columns)


def erase_deleted_passengers(
    spark: SparkSession, legs: DataFrame, passengers: DataFrame, updates: DataFrame, feed: DataFrame, path: str
) -> DataFrame:
    """Write the four tables under ``path`` without the passengers whose latest change deletes them.

    The 'delete' changes themselves stay in the change feed, so the passengers
    stay deleted and a run over the written tables erases nothing.  Returns
    ``table_name``, ``rows_before`` and ``rows_erased`` of each table.
    """
    erased = latest_changes(updates).where(F.col("op") == "delete").select("passenger_id")
    own_id = F.col("passenger_id")
    tables = {
        "legs": (legs, own_id),
        "passengers": (passengers, own_id),
        "passenger_updates": (updates, F.when(~F.col("op").eqNullSafe("delete"), own_id)),
        "feed_lines": (feed, landed_passenger_id(F.col("file_name"), F.col("line_no"), F.col("line"))),
    }
    counts = []
    for name, (table, passenger_id) in tables.items():
        target = f"{path}/{name}.parquet"
        without_passengers(table, erased, passenger_id).write.mode("overwrite").parquet(target)
        left = spark.read.schema(table.schema).parquet(target)
        counts.append(table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("before"), F.lit(0).alias("left")))
        counts.append(left.agg(F.lit(name).alias("table_name"), F.lit(0).alias("before"), F.count(F.lit(1)).alias("left")))
    return (
        reduce(DataFrame.unionByName, counts)
        .groupBy("table_name")
        .agg(F.sum("before").alias("rows_before"), (F.sum("before") - F.sum("left")).alias("rows_erased"))
    )


ERASE_DELETED_PASSENGERS_SQL = """
WITH e AS (SELECT passenger_id FROM passenger_updates GROUP BY 1 HAVING arg_max(op, change_id) = 'delete'),
f AS (SELECT file_name, line_no, regexp_replace(split_part(line, ',', 1), '\\r$', '') AS x FROM feed_lines),
g AS (SELECT file_name, line_no, CASE WHEN len(x) > 1 AND starts_with(x, '"') AND ends_with(x, '"') THEN x[2:-2] ELSE x END AS x FROM f),
h AS (SELECT CASE WHEN regexp_full_match(x, '[0-9]+') AND line_no > 1
                       AND (starts_with(file_name, 'landing/flights/') OR starts_with(file_name, 'landing/passengers/'))
                  THEN TRY_CAST(x AS BIGINT) END AS id FROM g)
SELECT 'legs' AS table_name, COUNT(*) AS rows_before, COUNT(*) FILTER (passenger_id IN (FROM e)) AS rows_erased FROM legs
UNION ALL SELECT 'passengers', COUNT(*), COUNT(*) FILTER (passenger_id IN (FROM e)) FROM passengers
UNION ALL SELECT 'passenger_updates', COUNT(*), COUNT(*) FILTER (op <> 'delete' AND passenger_id IN (FROM e)) FROM passenger_updates
UNION ALL SELECT 'feed_lines', COUNT(*), COUNT(*) FILTER (id IN (FROM e)) FROM h
"""
