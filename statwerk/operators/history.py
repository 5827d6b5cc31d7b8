"""Facts as they were known at any time, from the loads of the warehouse.

A fact key may be loaded often, and a load may arrive late. What was known at a time is
what the loads up to it tell, so the history of a key is the running winner of its loads
in the order in which they arrived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statwerk.model import FACT_KEY, VALUE_TYPE


def fact_history(loads: DataFrame) -> DataFrame:
    """Every value of each fact key with the time span in which it held.

    ``loads`` are accepted loads (:func:`statwerk.operators.facts.accepted_loads`). Spans
    include ``valid_from`` and exclude ``valid_to``, which is null while the value holds.
    Loads that change nothing start no span. Both windows share one shuffle on the whole
    fact key, so a hot indicator is spread over many tasks.
    """
    arrival = Window.partitionBy(*FACT_KEY).orderBy("loaded_at")  # its frame takes in all loads of one instant
    winner = F.max(F.struct("extracted_at", "loaded_at", "fact_id", "value")).over(arrival)
    known = loads.select(*FACT_KEY, F.col("loaded_at"), winner["value"].cast(VALUE_TYPE).alias("value"))
    before = F.lag("value").over(arrival)
    changes = known.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col("value")))
    return changes.select(*FACT_KEY, "value", F.col("loaded_at").cast("timestamp_ntz").alias("valid_from"),
                          F.lead("loaded_at").over(arrival).cast("timestamp_ntz").alias("valid_to"))


def was_valid(at: Column) -> Column:
    """Whether the span of a history row covers a time."""
    return (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))


def facts_known_at(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The facts known at ``at``: one row per fact key that had a value by then."""
    return history.where(was_valid(F.lit(at).cast("timestamp_ntz"))).select(*FACT_KEY, "value")
