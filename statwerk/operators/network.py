"""Weight of places in a network of flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statwerk.operators.common import attach_group_stats
from statwerk.operators.dims import MAX_BROADCAST_ROWS, bounded_broadcast
from statwerk.session import save_shared

#: Part of a place's weight that follows the flows; the rest is the same for all places.
DAMPING = 0.85
#: Share of all weight that may be missing in the result, and the rounds computed in one job.
PRECISION, ROUNDS_PER_JOB = 1e-10, 12


def place_weights(flows: DataFrame) -> DataFrame:
    """The weight of every place, per year, where flows from places with much weight count for more.

    ``flows`` holds ``year``, ``home``, ``workplace`` and a ``size`` above 0, one row per pair of
    different places. A place passes its weight on along its flows, in proportion to their size.
    What places without outgoing flows hold is spread over all places, which only scales the
    weights of a year; so it is left out of the rounds, and the weights are divided by their sum
    at the end. Each round shortens the missing part by :data:`DAMPING` at least, so the growth of the
    last rounds bounds what is still missing. Weights are written to the shared folder every few
    rounds; a lost executor costs these at most.
    """
    shares = attach_group_stats(flows.withColumnRenamed("home", "region_code"), ["year", "region_code"], F.sum("size").alias("out"))
    links = save_shared(shares.select("year", "region_code", "workplace", "size", (DAMPING * F.col("size") / F.col("out")).alias("share")),
                        "network-links")
    arriving = links.select("year", F.col("workplace").alias("region_code"), "size")
    places = save_shared(arriving.unionByName(links.select("year", "region_code", F.lit(0).cast("bigint").alias("size")))
                         .groupBy("year", "region_code").agg(F.sum("size").cast("bigint").alias("commuters_in")), "network-places")
    start = places.select("year", "region_code", F.lit(1.0).alias("weight"))
    # A weight for each place is little next to the flows; above the bound the flows are shuffled instead.
    send = F.broadcast if places.count() <= MAX_BROADCAST_ROWS else (lambda df: df)
    weights = before = start
    missing, left = 1.0, DAMPING ** ROUNDS_PER_JOB
    while missing > PRECISION:
        for _ in range(ROUNDS_PER_JOB):
            moved = links.join(send(weights), ["year", "region_code"]).select(
                "year", F.col("workplace").alias("region_code"), (F.col("share") * F.col("weight")).alias("weight"))
            weights = start.unionByName(moved).groupBy("year", "region_code").agg(F.sum("weight").alias("weight"))
        weights = save_shared(weights, "network-weights")
        grown = weights.alias("w").join(before.alias("b"), ["year", "region_code"]).groupBy("year").agg(
            (F.sum(F.abs(F.col("w.weight") - F.col("b.weight"))) / F.sum("w.weight")).alias("grown"))
        missing, before = (grown.agg(F.max("grown")).first()[0] or 0.0) * left / (1 - left), weights
    sums = weights.groupBy("year").agg(F.sum("weight").alias("all"))
    return (places.join(weights, ["year", "region_code"]).join(bounded_broadcast(sums), "year")
            .select("year", "region_code", "commuters_in", (F.col("weight") / F.col("all")).alias("weight")))
