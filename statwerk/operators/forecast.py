"""Projections of series a few periods ahead, with a test of them on known years.

A projection lies between the last known value and the least-squares line through all known
ones: the line evens out chance, the last value keeps what changed of late. For the test the
newest values are held back and projected from the earlier ones alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Periods projected and held back, and the values that a series must have.
AHEAD, LEAST_SERIES = 3, 8
#: How far a projection moves from the last value to the line through all known ones.
FOLLOWED = 0.7
#: Care statistics, which are taken every second year.
EVERY_SECOND_YEAR = (72, 73, 74, 75)


def _project(known: Column, year: Column) -> Column:
    """The value that the known ones, in order of their years, suggest for a later year."""
    last = F.element_at(known, -1)

    def mean(of: Callable[[Column], Column]) -> Column:
        return F.aggregate(known, F.lit(0.0), lambda total, v: total + of(v)) / F.size(known)

    def past(v: Column) -> Column:  # years from the last one, and the value's distance from the last one
        return (v["year"] - last["year"]).cast("double")

    def gap(v: Column) -> Column:
        return v["value"].cast("double") - last["value"].cast("double")

    years, level = mean(past), mean(gap)
    slope = (mean(lambda v: past(v) * gap(v)) - years * level) / (mean(lambda v: past(v) * past(v)) - years * years)
    line = level + slope * (year - last["year"] - years)
    return last["value"].cast("double") + FOLLOWED * line


def forecast_series(totals: DataFrame) -> DataFrame:
    """Six rows for each series of ``region_code`` and ``indicator_id`` with enough values.

    A series has one value a year at most; null values don't count. Rows of ``kind`` test hold a
    known ``value`` beside its ``forecast``, those of kind future have none. ``last_known`` is the
    newest value that the forecast rests on.
    """
    series = (totals.where("value is not null").groupBy("region_code", "indicator_id")
              .agg(F.array_sort(F.collect_list(F.struct("year", "value"))).alias("all")).where(F.size("all") >= LEAST_SERIES))
    step = F.when(F.col("indicator_id").isin(*EVERY_SECOND_YEAR), 2).otherwise(1)
    values, newest = F.col("all"), F.element_at("all", -1)["year"]
    earlier = F.slice(values, F.lit(1), F.size(values) - AHEAD)
    value = totals.schema["value"].dataType
    tests = F.transform(F.slice(values, -AHEAD, AHEAD), lambda v: F.struct(
        F.lit("test").alias("kind"), v["year"].alias("year"), v["value"].alias("value")))
    future = F.array(*(F.struct(F.lit("future").alias("kind"), (newest + k * step).cast("int").alias("year"),
                                F.lit(None).cast(value).alias("value")) for k in range(1, AHEAD + 1)))
    rows = series.select("region_code", "indicator_id", "all", earlier.alias("earlier"),
                         F.explode(F.concat(tests, future)).alias("row"))
    known = F.when(F.col("row.kind") == "test", F.col("earlier")).otherwise(F.col("all"))
    return rows.select("region_code", "indicator_id", "row.year", "row.kind", "row.value",
                       F.element_at(known, -1)["value"].alias("last_known"), _project(known, F.col("row.year")).alias("forecast"))
