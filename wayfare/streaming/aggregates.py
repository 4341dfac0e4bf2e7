"""Streaming aggregates over the continuously loaded legs rows.

Each job reads the typed rows that :mod:`wayfare.streaming.feed_load` writes
(one folder per committed micro-batch) as a file stream, keeps its running
state in Spark's state store under its own checkpoint folder, and publishes
its result as a versioned snapshot table, so restarts neither lose nor
double-count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfare.functions.dates import lenient_day, written_month, written_year, year_month_label
from wayfare.streaming.feed_load import loaded_rows_stream
from wayfare.streaming.tables import batch_tag, latest_snapshot, merge_snapshot, replace_snapshot, write_once


def _start(df: DataFrame, mode: str, sink, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_flights_per_month(
    spark: SparkSession, loaded_dir: str, result_dir: str, checkpoint_dir: str, *, available_now: bool = True
) -> StreamingQuery:
    """Running distinct flights per written year-month.

    The stream keeps one state row per (month, flight) seen (deduplication)
    and one count per month; a late row updates its own month.  Each batch
    merges the changed months into the result snapshot.
    """
    rows = loaded_rows_stream(spark, loaded_dir)
    keyed = rows.select(
        year_month_label(written_year("flight_date"), written_month("flight_date")).alias("year_month"), "flight_id"
    )
    counts = keyed.dropDuplicates(["year_month", "flight_id"]).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("flight_count")
    )
    return _start(
        counts,
        "update",
        lambda df, i: merge_snapshot(df, result_dir, ["year_month"], i),
        checkpoint_dir,
        available_now,
    )


def start_frequent_flyers(
    spark: SparkSession,
    loaded_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    *,
    n: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Running row count per passenger; each batch publishes the current top ``n``.

    Counts live in the state store (one row per passenger).  In update mode
    a batch sees only the passengers whose counts changed, so each batch
    merges them into a full counts snapshot and ranks that with a top-n
    (per-partition top n, one merge), never a global sort.
    """
    rows = loaded_rows_stream(spark, loaded_dir)
    counts = rows.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("flight_count"))

    def sink(df: DataFrame, batch_id: int) -> None:
        merge_snapshot(df, f"{result_dir}/counts", ["passenger_id"], batch_id)
        snap = latest_snapshot(df.sparkSession, f"{result_dir}/counts")
        top = snap.orderBy(F.desc("flight_count"), F.asc("passenger_id")).limit(n)
        ranked = top.select(
            # At most n rows: ranking them in one partition is bounded.
            F.row_number().over(Window.orderBy(F.desc("flight_count"), F.asc("passenger_id"))).cast("int").alias("rank"),
            "passenger_id",
            "flight_count",
        )
        replace_snapshot(ranked, f"{result_dir}/top", batch_id)

    return _start(counts, "update", sink, checkpoint_dir, available_now)


def start_daily_legs(
    spark: SparkSession,
    loaded_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    *,
    max_days_late: int = 62,
    margin_days: int = 31,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Daily on-time legs and passengers, with late rows diverted to a side table.

    A row is on time when its delivery's calendar day is at most
    ``max_days_late`` days after its flight day; later rows go to
    ``result_dir/late`` and do not count.  The event time is the flight day,
    or the delivery's day for a flight still ahead of it, so the watermark
    (``max_days_late + margin_days`` behind the newest event time) follows the
    deliveries and a flight dated far ahead closes no day.  Rows arrive in
    delivery order, so no on-time row falls behind it.

    Three queries share the source: rows per day, the passengers of each day
    (once per event time), and the late rows.
    """
    rows = loaded_rows_stream(spark, loaded_dir).withColumn("flight_day", lenient_day("flight_date"))
    days_late = F.datediff(F.to_date("received_at"), F.col("flight_day"))
    on_time = (
        rows.where(days_late <= max_days_late)
        .withColumn("event_time", F.least("flight_day", F.to_date("received_at")).cast("timestamp"))
        .withWatermark("event_time", f"{max_days_late + margin_days} days")
    )
    legs = on_time.groupBy("event_time", "flight_day").agg(F.count(F.lit(1)).alias("legs"))
    passengers = on_time.select("event_time", "flight_day", "passenger_id").dropDuplicates()
    late = rows.where(days_late > max_days_late).select(
        "file_name", "line_no", "flight_day", "received_at", days_late.cast("int").alias("days_late")
    )
    q_legs = _start(
        legs,
        "update",
        lambda df, i: merge_snapshot(df, f"{result_dir}/legs", ["event_time", "flight_day"], i),
        f"{checkpoint_dir}/legs",
        available_now,
    )
    q_pass = _start(
        passengers,
        "append",
        lambda df, i: write_once(df, f"{result_dir}/passengers/batch={batch_tag(i)}"),
        f"{checkpoint_dir}/passengers",
        available_now,
    )
    q_late = _start(
        late, "append", lambda df, i: write_once(df, f"{result_dir}/late/batch={batch_tag(i)}"), f"{checkpoint_dir}/late", available_now
    )
    return [q_legs, q_pass, q_late]


def read_flights_per_month(spark: SparkSession, result_dir: str) -> DataFrame:
    return latest_snapshot(spark, result_dir).select("year_month", "flight_count")


def read_frequent_flyers(spark: SparkSession, result_dir: str) -> DataFrame:
    return latest_snapshot(spark, f"{result_dir}/top").select("rank", "passenger_id", "flight_count")


def read_daily_legs(spark: SparkSession, result_dir: str) -> DataFrame:
    """Legs and distinct passengers per flight day, over all batches so far."""
    legs = latest_snapshot(spark, f"{result_dir}/legs").groupBy("flight_day").agg(F.sum("legs").alias("legs"))
    seen = spark.read.parquet(f"{result_dir}/passengers")
    passengers = seen.groupBy("flight_day").agg(F.count_distinct("passenger_id").alias("passengers"))
    return legs.join(passengers, "flight_day")
