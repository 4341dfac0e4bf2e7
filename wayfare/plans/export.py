"""Publishing standardized legs as a table partitioned by flight month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wayfare.functions.dates import day_year_month
from wayfare.operators.quality import standardize_legs


def export_legs_by_month(legs: DataFrame, path: str) -> None:
    """Write standardized legs partitioned by ``year_month`` of the flight day.

    Dynamic partition overwrite replaces only the months present in the
    input; other months of an existing table stay.  Rows are range-partitioned
    by (month, flight, passenger) before the write, so each task writes few
    months and a month with a huge share of the rows is still split over many
    tasks.
    """
    std = standardize_legs(legs).withColumn("year_month", day_year_month("flight_day"))
    (
        std.repartitionByRange("year_month", "flight_id", "passenger_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year_month")
        .parquet(path)
    )


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("passenger_id", T.LongType()),
        T.StructField("flight_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("flight_date", T.StringType()),
        T.StructField("flight_day", T.DateType()),
        T.StructField("year_month", T.StringType()),
    ]
)


def read_exported_legs(spark: SparkSession, path: str) -> DataFrame:
    """The exported table; the schema is given so ``year_month`` stays text."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(path)


PARTITIONED_LEGS_EXPORT_SQL = """
SELECT passenger_id, flight_id,
       nullif(lower(regexp_replace(origin, '^\\s+|\\s+$', '', 'g')), '') AS origin,
       nullif(lower(regexp_replace(destination, '^\\s+|\\s+$', '', 'g')), '') AS destination,
       flight_date, {day} AS flight_day, strftime({day}, '%Y-%m') AS year_month
FROM legs
"""


def _fill(sql: str) -> str:
    from wayfare.functions.dates import LENIENT_DAY_SQL

    return sql.replace("{day}", LENIENT_DAY_SQL)


PARTITIONED_LEGS_EXPORT_SQL = _fill(PARTITIONED_LEGS_EXPORT_SQL)
