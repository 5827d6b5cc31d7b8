"""Peer groups: regions with similar profiles, so that each is compared with its own kind.

Profiles are standardised figures, and a missing figure counts neither for nor against a
group. Groups are found by k-means: each round assigns every region to the nearest centre
and moves the centres, in one Spark job. Only the centres pass through the driver, one row
for each group and indicator; they also make every round independent of the one before, so
lineage doesn't grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statwerk.operators.common import pct
from statwerk.session import save_shared

GROUPS = 6
#: Digits of centres and distances that count, so that the order of sums changes nothing.
DIGITS = 9

Centres = dict[tuple[int, int, int], float]


def standard_profiles(figures: DataFrame) -> DataFrame:
    """Figures with their ``level`` and their distance ``z`` from the level's mean in standard deviations.

    ``z`` is null where all regions of the level have the same figure.
    """
    rows = figures.select(F.length("region_code").alias("level"), "region_code", "indicator_id", "value",
                          F.col("value").cast("double").alias("v"))
    usual = rows.groupBy("level", "indicator_id").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("spread"),
                                                      (F.min("v") != F.max("v")).alias("differs"))
    return rows.join(usual, ["level", "indicator_id"]).select(
        "level", "region_code", "indicator_id", "value", F.when(F.col("differs"), (F.col("v") - F.col("mean")) / F.col("spread")).alias("z"))


def _assign(profiles: DataFrame, centres: Centres, seeds: dict[str, int]) -> DataFrame:
    """The nearest group of each region; of equally near ones, that which the region was chosen to start."""
    spark = profiles.sparkSession
    middle = spark.createDataFrame([(*k, c) for k, c in centres.items()], "level int, group int, indicator_id long, centre double")
    chosen = spark.createDataFrame(list(seeds.items()), "region_code string, seed int")
    gap = F.coalesce(F.pow(F.col("z") - F.col("centre"), 2), F.lit(0.0))
    near = (profiles.join(F.broadcast(middle), ["level", "indicator_id"]).groupBy("level", "region_code", "group")
            .agg(F.round(F.sum(gap), DIGITS).alias("distance")).join(F.broadcast(chosen), "region_code", "left"))
    best = F.min(F.struct("distance", (~F.col("group").eqNullSafe(F.col("seed"))).alias("other"), "group"))
    return near.groupBy("level", "region_code").agg(best.alias("b")).select("level", "region_code", "b.group", "b.distance")


def find_groups(profiles: DataFrame) -> DataFrame:
    """Assign every region to a group such that no other group's centre is nearer, and no group is empty."""
    order = F.struct(F.xxhash64("region_code"), "region_code")
    first = profiles.groupBy("level", "region_code").agg(F.min(order).alias("o")).groupBy("level").agg(
        F.slice(F.array_sort(F.collect_set("o")), 1, GROUPS)["region_code"].alias("first")).collect()
    sizes = {r.level: len(r["first"]) for r in first}
    seeds = {code: k for r in first for k, code in enumerate(r["first"])}
    indicators = [tuple(r) for r in profiles.select("level", "indicator_id").distinct().collect()]

    def all_centres(known: Centres) -> Centres:
        return {(n, g, i): known.get((n, g, i), 0.0) for n, i in indicators for g in range(sizes[n])}

    def profile(codes: list[str]) -> Centres:
        """The profiles of a few regions as the centres of the groups that they start."""
        rows = profiles.where(F.col("region_code").isin(codes) & F.col("z").isNotNull()).collect()
        return {(r.level, seeds[r.region_code], r.indicator_id): round(r.z, DIGITS) for r in rows}

    before, centres = None, all_centres(profile(list(seeds)))
    assigned = _assign(profiles, centres, seeds)
    while centres != before:
        before = centres
        assigned = _assign(profiles, centres, seeds)
        held = profiles.join(assigned, ["level", "region_code"]).groupBy("level", "group", "indicator_id").agg(
            F.round(F.avg("z"), DIGITS).alias("centre"),
            F.max(F.when(~F.col("region_code").isin(list(seeds)), F.struct("distance", "region_code"))).alias("farthest"))
        rows = held.collect()  # one for each group and indicator
        centres = all_centres({(r.level, r.group, r.indicator_id): r.centre or 0.0 for r in rows})
        for level, size in sizes.items():
            empty = set(range(size)) - {r.group for r in rows if r.level == level}
            if empty:  # starts anew with the region that fits its group worst
                code = max(r.farthest for r in rows if r.level == level and r.farthest).region_code
                group = min(empty)
                seeds = {c: g for c, g in seeds.items() if g != group or len(c) != level} | {code: group}
                centres = {k: c for k, c in centres.items() if k[:2] != (level, group)}
                centres = all_centres(centres | profile([code]))
                before = None
    return assigned.select("level", "region_code", "group")


def region_peer_groups(figures: DataFrame) -> DataFrame:
    """Each figure with the mean of its region's peer group and the gap to it in percent.

    A group is named by its smallest region code. Levels (lengths of the region code) are
    grouped apart.
    """
    profiles = save_shared(standard_profiles(figures), "profiles")
    groups = save_shared(find_groups(profiles), "peer-groups")
    names = groups.groupBy("level", "group").agg(F.min("region_code").alias("peer_group"))
    rows = profiles.join(groups, ["level", "region_code"])
    means = rows.groupBy("level", "group", "indicator_id").agg(F.avg(F.col("value").cast("double")).alias("peer_mean"))
    return rows.join(means, ["level", "group", "indicator_id"]).join(names, ["level", "group"]).select(
        "region_code", "indicator_id", "peer_group", "value", "peer_mean",
        pct(F.col("value").cast("double") - F.col("peer_mean"), "peer_mean").alias("gap_pct"))
