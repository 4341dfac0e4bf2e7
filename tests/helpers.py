"""Small tables built inside tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.sources.tables import LEGS_SCHEMA, PASSENGERS_SCHEMA


def legs_df(spark: SparkSession, rows) -> DataFrame:
    """Legs from ``(passenger, flight, origin, destination, date)``."""
    return spark.createDataFrame(rows, LEGS_SCHEMA)


def passengers_df(spark: SparkSession, rows) -> DataFrame:
    """Passengers from ``(id, first, last)`` or ``(id, first, last, age, gender)``."""
    full = [tuple(r) + (None,) * (5 - len(r)) for r in rows]
    return spark.createDataFrame(full, PASSENGERS_SCHEMA)


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
