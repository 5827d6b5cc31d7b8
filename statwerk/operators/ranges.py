"""Usual ranges of loaded figures, from quantile sketches that take in new loads alone.

A sketch keeps a bounded sample of its figures, denser where it matters, and two sketches
merge into that of both. So each load is read once: its sketches are stored, and ranges come
from the merged sketches of all loads so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size parameter of the sketches: ranks are off by about 0.2 %, and up to so many figures they are exact.
SKETCH_SIZE = 1500
SHARES = [0.05, 0.25, 0.5, 0.75, 0.95]
GROUP = ["indicator_id", "code_length", "year"]


def sketch_load(figures: DataFrame) -> DataFrame:
    """Sketches of one load for each indicator, region level and year: what is stored of it."""
    return figures.groupBy("indicator_id", F.length("region_code").alias("code_length"), "year").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double(F.col("value").cast("double"), F.lit(SKETCH_SIZE)).alias("sketch"))


def merge_loads(sketches: DataFrame) -> DataFrame:
    """The sketches of all loads together, in the shape of those of one load."""
    return sketches.groupBy(*GROUP).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))


def usual_ranges(sketches: DataFrame) -> DataFrame:
    """The figure below which each of ``SHARES`` lies, by year and (with a null year) over all years."""
    every_year = sketches.withColumn("year", F.lit(None).cast("int"))
    groups = merge_loads(sketches.unionByName(every_year))
    found = F.array(*[F.struct(F.lit(p).alias("p"), "n", F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias("value"))
                      for p in SHARES])
    return groups.select(*GROUP, F.inline(found))
