"""Loading landed files into typed tables, once per file.

An ingest run writes its typed rows and its quarantined lines into folders
named by a fresh run id, and only then appends the run id and the files it
loaded to a registry folder.  Readers see only runs present in the registry,
so a run that stops halfway leaves nothing visible and the next run redoes
its files; files in the registry are never loaded again, so rerunning over the
same landing table changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators import records
from wayfare.operators.graph import spread_join
from wayfare.session import path_exists
from wayfare.sources import feeds

LEGS_COLUMNS = ["file_name", "line_no", "passenger_id", "flight_id", "origin", "destination", "flight_date"]
# Where a loaded legs row comes from: its landed line, as stored, and the delivery of its file.
LINEAGE_COLUMNS = ["file_name", "line_no", "received_at", "line"]
PASSENGER_FEED_COLUMNS = ["file_name", "line_no", "passenger_id", "first_name", "last_name", "age", "gender"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _registry(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = f"{table_dir}/_files"
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def read_committed(spark: SparkSession, table_dir: str, part: str) -> DataFrame:
    """Rows of ``part`` ('rows' or 'quarantine') written by committed runs only."""
    reg = _registry(spark, table_dir)
    path = f"{table_dir}/{part}"
    if reg is None or not path_exists(spark, path):
        return None
    data = spark.read.option("basePath", path).parquet(path)
    return data.join(reg.select("run_id").distinct(), "run_id", "left_semi")


def _ingest(
    spark: SparkSession,
    feed: DataFrame,
    table_dir: str,
    prefix: str,
    annotate,
    columns: list[str],
) -> str:
    out = table_dir.rstrip("/")
    run_id = uuid.uuid4().hex
    files = feed.where(F.col("file_name").startswith(prefix))
    reg = _registry(spark, out)
    if reg is not None:
        files = files.join(reg.select("file_name"), "file_name", "left_anti")
    first = feeds.earliest_deliveries(files)
    annotated = annotate(first)
    annotated.where(F.col("reason").isNull()).select(*columns).write.mode("overwrite").parquet(
        f"{out}/rows/run_id={run_id}"
    )
    annotated.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
        f"{out}/quarantine/run_id={run_id}"
    )
    delivered = first.select("file_name", "received_at").distinct().withColumn("run_id", F.lit(run_id))
    delivered.write.mode("append").parquet(f"{out}/_files")
    return run_id


def ingest_flight_feed(spark: SparkSession, feed: DataFrame, table_dir: str) -> str:
    """Load flight files not loaded before into ``table_dir``; returns the run id.

    Only each file's earliest delivery counts; valid lines go to ``rows``,
    invalid ones to ``quarantine``.  Every row is stored with its landed line
    and delivery (see :func:`loaded_line_lineage`).
    """
    columns = list(dict.fromkeys([*LEGS_COLUMNS, *LINEAGE_COLUMNS]))
    return _ingest(spark, feed, table_dir, feeds.FLIGHTS_PREFIX, feeds.flight_feed_lines, columns)


def ingest_passenger_feed(spark: SparkSession, feed: DataFrame, table_dir: str) -> str:
    """Load passenger files not loaded before into ``table_dir``; returns the run id."""
    return _ingest(spark, feed, table_dir, feeds.PASSENGERS_PREFIX, feeds.passenger_feed_lines, PASSENGER_FEED_COLUMNS)


def ingested_rows(spark: SparkSession, table_dir: str, columns: list[str]) -> DataFrame:
    return read_committed(spark, table_dir, "rows").select(*columns)


def loaded_line_lineage(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every legs row that flight loads wrote, the one landed line and delivery it came from."""
    return ingested_rows(spark, table_dir, [*LINEAGE_COLUMNS, *(c for c in LEGS_COLUMNS if c not in LINEAGE_COLUMNS)])


def merge_passenger_files(
    spark: SparkSession, passengers: DataFrame, feed: DataFrame, work_dir: str
) -> DataFrame:
    """Upsert passenger records from landed files into the passenger table.

    Landed lines are ingested first (invalid ones quarantined); per passenger
    the line with the latest ``received_at``, then file name, then line number
    wins and replaces all base rows of that id.  The merged table is written
    to ``work_dir/passengers`` and returned as read back.
    """
    out = work_dir.rstrip("/")
    ingest_passenger_feed(spark, feed, f"{out}/passenger_feed")
    rows = read_committed(spark, f"{out}/passenger_feed", "rows")
    delivered = _registry(spark, f"{out}/passenger_feed").select("file_name", "received_at")
    with_time = spread_join(rows, delivered, "file_name")
    latest = with_time.groupBy("passenger_id").agg(
        F.max_by(
            F.struct(*records.RECORD_FIELDS, "file_name"),
            F.struct("received_at", "file_name", "line_no"),
        ).alias("w")
    )
    latest = latest.select(
        "passenger_id", F.lit("upsert").alias("op"), *[F.col(f"w.{c}").alias(c) for c in records.RECORD_FIELDS],
        F.col("w.file_name").alias("source_file"),
    )
    merged = records.merge_latest_records(passengers, latest, "source_file", "string")
    merged.write.mode("overwrite").parquet(f"{out}/passengers")
    return spark.read.parquet(f"{out}/passengers")


def write_table(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as Parquet."""
    df.write.mode("overwrite").parquet(path)


def _merge_sql() -> str:
    return (
        "WITH "
        + feeds._FIRST_DELIVERY_SQL
        + ","
        + feeds._PASSENGER_LINES_SQL.replace("{src}", "fd")
        + """,
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY passenger_id
                                                  ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rk
                     FROM plv WHERE reason IS NULL) WHERE rk = 1)
SELECT passenger_id, first_name, last_name, age, gender, file_name AS source_file FROM w
UNION ALL
SELECT DISTINCT passenger_id, first_name, last_name, age, gender, CAST(NULL AS VARCHAR)
FROM passengers WHERE passenger_id NOT IN (SELECT passenger_id FROM w)
"""
    )


MERGE_PASSENGER_FILES_SQL = _merge_sql()
