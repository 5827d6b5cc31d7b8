"""Watching the load log as it grows for sources that miss their usual delivery interval.

Each micro-batch stores the deliveries it brings and then reports the gaps that became
overdue and were not reported before. Everything is written under the batch's id: a batch
that is repeated after a failure replaces its own output, so no alert is lost or doubled.

Log rows may arrive in any order. A late row can show that a source had delivered in time
after all; :func:`standing_alerts` gives the gaps that hold by all rows seen so far, while
the folder ``alerts`` keeps what was reported, and when (by batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statwerk.operators.intervals import SOURCE, missed_deadlines
from statwerk.tables import has_files

DELIVERED = "source_system string, indicator_code string, delivered_at timestamp_ntz"


def start_watch(spark: SparkSession, log: str, store: str, checkpoint: str, available_now: bool = True):
    """Start watching the load log at ``log``; deliveries and alerts are kept below ``store``.

    One checkpoint belongs to one store. Returns the running :class:`StreamingQuery`.
    """
    stream = spark.readStream.schema(spark.read.parquet(log).schema).parquet(log)

    def take_batch(batch: DataFrame, batch_id: int) -> None:
        at = F.col("extraction_timestamp").cast("timestamp_ntz")
        rows = batch.select(*SOURCE, at.alias("delivered_at"), F.lower("status").alias("status"))
        (rows.where("status = 'success' and delivered_at is not null").select(*SOURCE, "delivered_at").distinct()
         .write.mode("overwrite").parquet(f"{store}/deliveries/batch_id={batch_id}"))
        (rows.agg(F.max("delivered_at").alias("now"))
         .write.mode("overwrite").parquet(f"{store}/clock/batch_id={batch_id}"))
        overdue = standing_alerts(spark, store)
        if has_files(spark, f"{store}/alerts"):
            earlier = spark.read.parquet(f"{store}/alerts").where(F.col("batch_id") < batch_id).alias("e")
            same = [F.col(f"o.{c}").eqNullSafe(F.col(f"e.{c}")) for c in (*SOURCE, "last_delivery")]
            overdue = overdue.alias("o").join(earlier, same, "left_anti")
        overdue.write.mode("overwrite").parquet(f"{store}/alerts/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(take_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def standing_alerts(spark: SparkSession, store: str) -> DataFrame:
    """Every missed deadline by all log rows seen so far."""
    deliveries = spark.read.schema(DELIVERED).parquet(f"{store}/deliveries").select(*SOURCE, "delivered_at").distinct()
    return missed_deadlines(deliveries, spark.read.schema("now timestamp_ntz").parquet(f"{store}/clock"))
