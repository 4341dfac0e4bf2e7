"""Parquet tables of the travel domain.

A folder holds one Parquet table per name (``legs.parquet``,
``passengers.parquet``, ``feed_lines.parquet``, ``passenger_updates.parquet``).
Readers only declare scans; Catalyst prunes columns and pushes filters into
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEGS_SCHEMA = T.StructType(
    [
        T.StructField("passenger_id", T.LongType()),
        T.StructField("flight_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("flight_date", T.StringType()),
    ]
)

PASSENGERS_SCHEMA = T.StructType(
    [
        T.StructField("passenger_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

PASSENGER_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("passenger_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legs").select(*LEGS_SCHEMA.fieldNames())


def read_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passengers").select(*PASSENGERS_SCHEMA.fieldNames())


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines").select(*FEED_LINES_SCHEMA.fieldNames())


def read_passenger_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "passenger_updates").select(*PASSENGER_UPDATES_SCHEMA.fieldNames())
