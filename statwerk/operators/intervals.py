"""Deliveries that come later than a source's usual interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SOURCE = ["source_system", "indicator_code"]
#: A source is late once this many of its usual intervals have passed, judged from its third delivery on.
PATIENCE, FIRST_JUDGED = 2, 3


def missed_deadlines(deliveries: DataFrame, latest: DataFrame) -> DataFrame:
    """The gaps after which a source had missed its deadline.

    ``deliveries`` holds each source's distinct ``delivered_at``; ``latest`` is one row with the
    newest time known to the log, ``now``. The usual interval is the mean up to a delivery, in
    whole seconds. Deliveries are numbered day by day, so that no task holds a whole busy source:
    only the days of a source are put in order as a whole.
    """
    rows = deliveries.withColumn("day", F.to_date("delivered_at"))
    by_day = Window.partitionBy(*SOURCE).orderBy("day")
    days = (rows.groupBy(*SOURCE, "day").agg(F.count("*").alias("n"), F.min("delivered_at").alias("first_of_day"))
            .select(*SOURCE, "day",
                    F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
                    F.first("first_of_day").over(by_day).alias("start"), F.lead("first_of_day").over(by_day).alias("next_day")))
    in_day = Window.partitionBy(*SOURCE, "day").orderBy("delivered_at")
    same_day = [F.col(f"r.{c}").eqNullSafe(F.col(f"d.{c}")) for c in (*SOURCE, "day")]
    placed = (rows.withColumns({"k": F.row_number().over(in_day), "next": F.lead("delivered_at").over(in_day)}).alias("r")
              .join(days.alias("d"), same_day)
              .select(*[f"r.{c}" for c in SOURCE], "delivered_at", "start", (F.col("before") + F.col("k")).alias("number"),
                      F.coalesce("next", "next_day").alias("next")))
    usual = F.expr("cast(cast(delivered_at - start as interval second) as decimal(20, 6)) div greatest(number - 1, 1)")
    judged = placed.where(F.col("number") >= FIRST_JUDGED).withColumn("usual_seconds", usual)
    judged = judged.withColumn("deadline", F.expr(f"timestampadd(SECOND, {PATIENCE} * usual_seconds, delivered_at)"))
    return (judged.join(F.broadcast(latest.agg(F.max("now").alias("now"))), F.col("deadline") < F.col("now"))
            .where(F.col("next").isNull() | (F.col("next") > F.col("deadline")))
            .select(*SOURCE, F.col("delivered_at").alias("last_delivery"), "usual_seconds", "deadline"))
