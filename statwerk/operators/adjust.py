"""Figures adjusted as little as possible so that regions add up to the regions that hold them.

Adjusting by weighted least squares over a tree of regions needs no equation system. On the
way up, each region's own figure is averaged with the sum of its parts, the surer one
counting for more. On the way down, what a region gained or lost is shared among its parts
by how unsure they are. Levels are handled one after the other, and each is a grouping and
a join, so no task holds a whole country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statwerk.operators.dims import bounded_broadcast
from statwerk.session import save_shared

#: Lengths of region codes from municipalities to the state.
LEVELS = [8, 5, 3, 2]
CELL = ["indicator_id", "year"]


def _parent(length: int) -> Column:
    return F.substring("region_code", 1, length)


def reconcile_regions(figures: DataFrame, geography: DataFrame) -> DataFrame:
    """Add ``adjusted`` to ``figures`` (indicator, year, region and value).

    A region must equal the sum of its parts if it has a figure and no active part lacks
    one. The adjusted figures keep all these rules with the smallest sum of squared changes
    relative to the size of each figure, so a zero stays zero.
    """
    value = F.col("value").cast("double")
    figures = save_shared(figures.select(*CELL, "region_code", "value", value.alias("best"), F.abs(value).alias("unsure")), "figures")
    regions = geography.groupBy("region_code").agg(F.max(F.col("is_active").cast("int")).alias("active"))
    solved = [figures.where(F.length("region_code") == LEVELS[0])]
    for part, whole in zip(LEVELS, LEVELS[1:]):
        active = regions.where((F.length("region_code") == part) & (F.col("active") == 1))
        wanted = active.groupBy(_parent(whole).alias("region_code")).agg(F.count("*").alias("wanted"))
        sums = (solved[-1].join(bounded_broadcast(active), "region_code", "left")
                .groupBy(*CELL, _parent(whole).alias("region_code"))
                .agg(F.sum("best").alias("parts"), F.sum("unsure").alias("parts_unsure"), F.count("active").alias("held")))
        sums = (sums.join(bounded_broadcast(wanted), "region_code", "left").where(F.col("held") == F.coalesce("wanted", F.lit(0)))
                .select(*CELL, "region_code", "parts", "parts_unsure"))
        rows = figures.where(F.length("region_code") == whole).join(sums, [*CELL, "region_code"], "left")
        both = F.col("unsure") + F.col("parts_unsure")
        best = F.coalesce(F.try_divide(F.col("best") * F.col("parts_unsure") + F.col("parts") * F.col("unsure"), both), "best")
        unsure = F.when(F.col("parts").isNull(), F.col("unsure")).otherwise(
            F.coalesce(F.try_divide(F.col("unsure") * F.col("parts_unsure"), both), F.lit(0.0)))
        solved.append(save_shared(rows.select(*CELL, "region_code", "value", best.alias("best"), unsure.alias("unsure"),
                                              "parts", "parts_unsure"), "figures"))

    done = solved[-1].withColumn("adjusted", F.col("best"))
    out = done
    for rows, whole in zip(solved[-2::-1], LEVELS[:0:-1]):
        above = done.where("parts is not null").select(*CELL, F.col("region_code").alias("above"), F.col("parts").alias("_parts"),
                                                       F.col("parts_unsure").alias("_unsure"), F.col("adjusted").alias("_adjusted"))
        share = F.try_divide("unsure", "_unsure") * (F.col("_adjusted") - F.col("_parts"))
        done = (rows.withColumn("above", _parent(whole)).join(above, [*CELL, "above"], "left")
                .withColumn("adjusted", F.col("best") + F.coalesce(share, F.lit(0.0))).select(*rows.columns, "adjusted"))
        out = out.unionByName(done, allowMissingColumns=True)
    return out.select(*CELL, "region_code", "value", "adjusted")
