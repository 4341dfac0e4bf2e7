"""Flight counts per month and per passenger, and the most frequent flyers.

All counts are built-in aggregates, so Spark combines them map-side before
the shuffle; a passenger or month holding a large share of the rows costs one
partial row per task, not one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.dates import (
    LENIENT_DAY_SQL,
    lenient_day,
    written_month,
    written_year,
    year_month_label,
)
from wayfare.operators.sequences import top_k_per_group


def add_month_keys(legs: DataFrame, date_col: str = "flight_date") -> DataFrame:
    """Add the written year and month numbers of the flight date."""
    return legs.withColumn("year", written_year(date_col)).withColumn("month", written_month(date_col))


def month_keys(legs: DataFrame, date_col: str = "flight_date") -> DataFrame:
    """Legs with ``year_month`` (``yyyy-MM`` as written) and ``month_label`` (month number, no leading zero)."""
    keyed = add_month_keys(legs, date_col)
    return keyed.select(
        *legs.columns,
        year_month_label("year", "month").alias("year_month"),
        F.col("month").cast("string").alias("month_label"),
    )


def flights_per_year_month(legs: DataFrame) -> DataFrame:
    """Distinct flight ids per written year-month, ``yyyy-MM``, busiest first."""
    counted = (
        add_month_keys(legs.select("flight_id", "flight_date"))
        .groupBy("year", "month")
        .agg(F.count_distinct("flight_id").alias("flight_count"))
        .select(year_month_label("year", "month").alias("year_month"), "flight_count")
    )
    return counted.orderBy(F.desc("flight_count"), F.asc("year_month"))


def flights_per_month(legs: DataFrame, with_year: bool = False) -> DataFrame:
    """Report 1: distinct flights per year-month, labelled by the month number only.

    Months of different years stay separate rows that share a label; rows are
    sorted by count descending, then year-month.
    """
    counted = (
        add_month_keys(legs.select("flight_id", "flight_date"))
        .groupBy("year", "month")
        .agg(F.count_distinct("flight_id").alias("flight_count"))
    )
    cols = [F.col("month").cast("string").alias("month"), "flight_count"]
    if with_year:
        cols.insert(0, F.col("year"))
    return counted.orderBy(F.desc("flight_count"), F.asc("year"), F.asc("month")).select(*cols)


def above_threshold(df: DataFrame, metric: str, more_than: int) -> DataFrame:
    """Rows whose ``metric`` is strictly above ``more_than`` (like SQL ``HAVING``)."""
    return df.where(F.col(metric) > more_than)


def sort_by_metric(df: DataFrame, metric: str, keys: list[str]) -> DataFrame:
    """The whole result sorted by ``metric`` descending, ties by ``keys`` ascending."""
    return df.orderBy(F.desc(metric), *[F.asc(k) for k in keys])


def top_n(df: DataFrame, metric: str, keys: list[str], n: int) -> DataFrame:
    """The ``n`` rows with the highest ``metric`` (ties by ``keys``), as a per-partition top-n."""
    return sort_by_metric(df, metric, keys).limit(n)


def flights_per_passenger(legs: DataFrame) -> DataFrame:
    """Number of legs rows per passenger id, repeated rows included."""
    return legs.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("flight_count"))


def top_n_flyers(legs: DataFrame, n: int) -> DataFrame:
    """The ``n`` passenger ids with the most rows, ties to the smaller id.

    Planned as a per-partition top-n and one merge of at most n rows per
    partition (``TakeOrderedAndProject``), never a global sort.
    """
    return top_n(flights_per_passenger(legs), "flight_count", ["passenger_id"], n)


def attach_passenger_names(counts: DataFrame, passengers: DataFrame) -> DataFrame:
    """Inner join to every passengers row with the same id, keeping the names."""
    return counts.join(passengers.select("passenger_id", "first_name", "last_name"), "passenger_id", "inner").select(
        "passenger_id", "flight_count", "first_name", "last_name"
    )


def most_frequent_flyers(legs: DataFrame, passengers: DataFrame, n: int = 100) -> DataFrame:
    """Report 2: the n passengers with the most rows, then their names.

    The cut happens before the join, so an id missing from passengers uses up
    its place and a repeated passenger row repeats the output row.  The top-n
    side has at most n rows, a proven bound, so it is broadcast and the
    passengers table is scanned once without a shuffle.
    """
    top = F.broadcast(top_n_flyers(legs, n))
    named = top.join(passengers.select("passenger_id", "first_name", "last_name"), "passenger_id", "inner")
    return named.select("passenger_id", "flight_count", "first_name", "last_name").orderBy(
        F.desc("flight_count"), F.asc("passenger_id")
    )


def flight_counts_with_names(legs: DataFrame, passengers: DataFrame) -> DataFrame:
    """Every passenger's row count joined to each of their passengers rows."""
    return attach_passenger_names(flights_per_passenger(legs), passengers)


def top_flyers_per_year(legs: DataFrame, n: int = 10) -> DataFrame:
    """Per calendar year of the lenient day, the n passengers with the most rows.

    Ranked with a salted two-pass top-n so a year is never one window
    partition.
    """
    counts = (
        legs.select("passenger_id", F.year(lenient_day("flight_date")).alias("year"))
        .groupBy("year", "passenger_id")
        .agg(F.count(F.lit(1)).alias("flight_count"))
    )
    ranked = top_k_per_group(
        counts,
        ["year"],
        [F.desc("flight_count"), F.asc("passenger_id")],
        n,
    )
    return ranked.select(F.col("year").cast("int"), F.col("rank").cast("int"), "passenger_id", "flight_count")


FLIGHTS_PER_MONTH_SQL = """
SELECT CAST(m AS VARCHAR) AS month, COUNT(DISTINCT flight_id) AS flight_count
FROM (SELECT CAST(regexp_extract(flight_date, '^(\\d+)-(\\d+)', 1) AS INT) AS y,
             CAST(regexp_extract(flight_date, '^(\\d+)-(\\d+)', 2) AS INT) AS m, flight_id FROM legs)
GROUP BY y, m
"""

FLIGHTS_PER_YEAR_MONTH_SQL = """
SELECT lpad(CAST(y AS VARCHAR), 4, '0') || '-' || lpad(CAST(m AS VARCHAR), 2, '0') AS year_month,
       COUNT(DISTINCT flight_id) AS flight_count
FROM (SELECT CAST(regexp_extract(flight_date, '^(\\d+)-(\\d+)', 1) AS INT) AS y,
             CAST(regexp_extract(flight_date, '^(\\d+)-(\\d+)', 2) AS INT) AS m, flight_id FROM legs)
GROUP BY y, m
"""

FLIGHTS_PER_PASSENGER_SQL = """
SELECT passenger_id, COUNT(*) AS flight_count FROM legs GROUP BY passenger_id
"""

MOST_FREQUENT_FLYERS_SQL = """
WITH c AS (SELECT passenger_id, COUNT(*) AS flight_count FROM legs GROUP BY passenger_id
           ORDER BY flight_count DESC, passenger_id LIMIT 100)
SELECT c.passenger_id, c.flight_count, p.first_name, p.last_name
FROM c JOIN passengers p ON p.passenger_id = c.passenger_id
"""

FLIGHT_COUNTS_WITH_NAMES_SQL = """
WITH c AS (SELECT passenger_id, COUNT(*) AS flight_count FROM legs GROUP BY passenger_id)
SELECT c.passenger_id, c.flight_count, p.first_name, p.last_name
FROM c JOIN passengers p ON p.passenger_id = c.passenger_id
"""

TOP_FLYERS_PER_YEAR_SQL = """
WITH c AS (SELECT year(day) AS year, passenger_id, COUNT(*) AS flight_count
           FROM (SELECT passenger_id, {day} AS day FROM legs) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY flight_count DESC, passenger_id) AS rank FROM c)
SELECT CAST(year AS INT) AS year, CAST(rank AS INT) AS rank, passenger_id, flight_count FROM r WHERE rank <= 10
""".replace("{day}", LENIENT_DAY_SQL)

SORT_BY_METRIC_SQL = """
SELECT passenger_id, COUNT(*) AS flight_count FROM legs GROUP BY passenger_id
"""

TOP_N_SQL = """
SELECT passenger_id, COUNT(*) AS flight_count FROM legs GROUP BY passenger_id
ORDER BY flight_count DESC, passenger_id LIMIT 100
"""

ADD_MONTH_KEYS_SQL = """
SELECT *, printf('%04d-%02d', CAST(regexp_extract(flight_date, '^(\\d+)-(\\d+)', 1) AS INT),
                 CAST(regexp_extract(flight_date, '^(\\d+)-(\\d+)', 2) AS INT)) AS year_month,
       CAST(CAST(regexp_extract(flight_date, '^(\\d+)-(\\d+)', 2) AS INT) AS VARCHAR) AS month_label
FROM legs
"""
