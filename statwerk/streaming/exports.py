"""Incremental ingest of newly arriving establishments-by-size export files.

New exports land in a folder as Parquet files of ``(file_path, line_no, line)``
rows, each file holding whole exports (an export never spans two files). A
Structured Streaming file source picks up only files it has not seen; its
checkpoint records which files are done, so a restart resumes where it
stopped. Each micro-batch is parsed by the batch rules and written under its
stream and batch id; rewriting the same batch after a failure replaces the partial
output, so no fact is lost or doubled. A stream is known by its checkpoint folder, so
one that starts anew never writes over the batches of another. Rejected rows are kept
next to the facts, with their reason.

The fact table is the union of all batch outputs reduced per key to the fact
from the greatest file path (:func:`current_table`). That reduction is the
upsert: it is order-independent, so the result equals the batch ingest over all
files whatever the arrival order or batch boundaries. :func:`compact` folds
the batch outputs into a new version of the table when they grow numerous; streams go
on from it by writing there.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from statwerk.plans import ingest as ig
from statwerk.tables import has_files

LINE_SCHEMA = StructType([
    StructField("file_path", StringType(), False),
    StructField("line_no", IntegerType(), False),
    StructField("line", StringType(), False),
])

KEY = ["region_code", "year", "category"]


STORED = "region_code string, year int, category string, value decimal(20,4), file_path string"


def _batch_facts(lines: DataFrame, geography: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Establishment facts of one batch, each tagged with the file it came from, and the rejected rows."""
    cells, rejected = ig.establishment_cells(lines, geography)
    facts = (cells.groupBy(*KEY)
            .agg(F.max_by(F.struct("value", "file_path"), F.struct("file_path", "line_no")).alias("_k"))
            .select(*KEY, F.col("_k.value").cast("decimal(20,4)").alias("value"),
                    F.col("_k.file_path").alias("file_path")))
    return facts, rejected.select("file_path", "line_no", "region_code", "reason")


def start_ingest(spark: SparkSession, landing: str, geography: DataFrame, table: str, checkpoint: str,
                 files_per_batch: int = 1, available_now: bool = True):
    """Start the stream from ``landing`` into the batch folders of ``table``.

    ``geography`` is a static DataFrame joined to every micro-batch.
    Returns the running :class:`StreamingQuery`.
    """
    stream = (spark.readStream.schema(LINE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))

    name = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        facts, rejected = _batch_facts(batch, geography)
        facts.write.mode("overwrite").parquet(f"{table}/updates/stream={name}/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{table}/rejected/stream={name}/batch_id={batch_id}")

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _newest(spark: SparkSession, table: str) -> DataFrame:
    """For each key the stored fact from the greatest file path; none if nothing was written yet."""
    if has_files(spark, f"{table}/updates"):
        updates = spark.read.schema(STORED).parquet(f"{table}/updates")
    else:
        updates = spark.createDataFrame([], STORED)
    return updates.groupBy(*KEY).agg(F.max_by("value", "file_path").alias("value"), F.max("file_path").alias("file_path"))


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The fact table: every key's fact from the greatest file path across all batches."""
    return _newest(spark, table).select(
        "region_code", "year", F.lit(ig.ESTABLISHMENTS).cast(LongType()).alias("indicator_id"),
        "category", "value", (F.col("category") == "total").alias("is_total"))


def upsert_current(spark: SparkSession, table: str, facts: DataFrame) -> DataFrame:
    """``facts`` with the streamed table upserted, as :func:`statwerk.plans.loads.refresh_facts` does."""
    from statwerk.plans.loads import refresh_facts
    return refresh_facts(facts, ig.canonical(current_table(spark, table)), [ig.ESTABLISHMENTS])


def compact(spark: SparkSession, table: str, target: str) -> None:
    """Fold all batches of ``table`` into one version at the new folder ``target``.

    The facts are compared afterwards; a difference raises an error and leaves the
    old version as it was. Let streams write to ``target`` from then on.
    """
    _newest(spark, table).write.mode("errorifexists").parquet(f"{target}/updates/stream=folded/batch_id=0")
    before, after = _newest(spark, table), _newest(spark, target)
    if before.exceptAll(after).take(1) or after.exceptAll(before).take(1):
        raise RuntimeError(f"{target} differs from {table}")
