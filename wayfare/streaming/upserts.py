"""Applying the passenger change feed as it arrives.

Changes may arrive in any order and batching, and a change may arrive more
than once.  The stream keeps, per passenger, the change with the largest
change id seen so far (``max_by`` in the state store), so an older change
that arrives late never replaces a newer one, and a repeated change is
harmless.  Each micro-batch merges the passengers whose winning change moved
into the passenger table, which is kept as versioned snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfare.operators import records
from wayfare.sources.tables import PASSENGER_UPDATES_SCHEMA
from wayfare.streaming.tables import batch_tag, latest_snapshot, replace_snapshot


def _base_table(passengers: DataFrame) -> DataFrame:
    return passengers.select(*records.PASSENGER_COLUMNS).distinct().withColumn("last_change_id", F.lit(None).cast("bigint"))


def start_passenger_upserts(
    spark: SparkSession,
    passengers: DataFrame,
    changes_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging change files under ``changes_dir`` into the passenger table in ``result_dir``.

    ``passengers`` is the table before any change; only the first batch reads it.
    """
    changes = spark.readStream.schema(PASSENGER_UPDATES_SCHEMA).parquet(changes_dir)
    winners = changes.groupBy("passenger_id").agg(
        F.max_by(F.struct("op", *records.RECORD_FIELDS, "change_id"), F.col("change_id")).alias("c")
    )
    flat = winners.select(
        "passenger_id", "c.op", *[F.col(f"c.{f}").alias(f) for f in records.RECORD_FIELDS], "c.change_id"
    )

    def merge(latest: DataFrame, batch_id: int) -> None:
        table = latest_snapshot(latest.sparkSession, result_dir, before=batch_tag(batch_id))
        table = _base_table(passengers) if table is None else table
        upserts = latest.where(F.col("op") == "upsert").withColumnRenamed("change_id", "last_change_id").drop("op")
        kept = table.join(latest.select("passenger_id"), "passenger_id", "left_anti")
        replace_snapshot(kept.unionByName(upserts), result_dir, batch_id)

    writer = flat.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_passenger_table(spark: SparkSession, passengers: DataFrame, result_dir: str) -> DataFrame:
    """The passenger table as the last batch wrote it, or ``passengers`` if none has run yet."""
    table = latest_snapshot(spark, result_dir)
    table = _base_table(passengers) if table is None else table
    return table.select(*records.PASSENGER_COLUMNS, "last_change_id")
