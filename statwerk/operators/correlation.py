"""Which indicators rise and fall together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statwerk.operators.common import attach_group_stats

#: A pair of indicators needs this many regions and years in which both have a change.
MIN_OBSERVATIONS = 3
PARTS = ("code_length int, indicator_a bigint, indicator_b bigint, n bigint, a double, b double, aa double, bb double, ab double, "
         "a_low double, a_high double, b_low double, b_high double")


def _pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums over the rows of a batch for every pair of indicators that occur together in it."""
    for batch in batches:
        for length, rows in batch.groupby("code_length"):
            ids = np.unique(np.concatenate(rows["ids"].to_list()))
            x = np.full((len(rows), len(ids)), np.nan)
            for k, (own, changes) in enumerate(zip(rows["ids"], rows["changes"])):
                x[k, np.searchsorted(ids, own)] = changes
            known = ~np.isnan(x)
            for k in range(len(ids) - 1):
                both = known[:, k + 1:] & known[:, k, None]
                met = both.any(axis=0)
                both, b = both[:, met], x[:, k + 1:][:, met]
                a = np.broadcast_to(x[:, k, None], b.shape)

                def total(v: np.ndarray) -> np.ndarray:
                    return v.sum(axis=0, where=both)

                yield pd.DataFrame({
                    "code_length": length, "indicator_a": ids[k], "indicator_b": ids[k + 1:][met], "n": both.sum(axis=0),
                    "a": total(a), "b": total(b), "aa": total(a * a), "bb": total(b * b), "ab": total(a * b),
                    "a_low": a.min(axis=0, where=both, initial=np.inf), "a_high": a.max(axis=0, where=both, initial=-np.inf),
                    "b_low": b.min(axis=0, where=both, initial=np.inf), "b_high": b.max(axis=0, where=both, initial=-np.inf)})


def indicator_correlations(changes: DataFrame) -> DataFrame:
    """Pearson's coefficient for every two indicators over the regions and years in which both changed.

    ``changes`` holds one ``change_pct`` for each ``region_code``, ``year`` and ``indicator_id``.
    Region levels stay apart. A region and year becomes one row with its indicators, which are as
    many as the catalogue has; tasks sum up many such rows at once, so what is shuffled grows with
    the pairs of indicators and not with the pairs of facts. Changes are measured from the mean of
    their indicator and in its standard deviations, which keeps the sums exact enough.
    """
    rows = changes.withColumn("code_length", F.length("region_code"))
    rows = attach_group_stats(rows, ["code_length", "indicator_id"], F.avg("change_pct").alias("mean"),
                              F.stddev_pop("change_pct").alias("spread"))
    scaled = (F.col("change_pct") - F.col("mean")) / F.when(F.col("spread") > 0, F.col("spread")).otherwise(1.0)
    cells = (rows.groupBy("code_length", "region_code", "year")
             .agg(F.collect_list(F.struct("indicator_id", scaled.alias("change"))).alias("c"))
             .select("code_length", F.col("c.indicator_id").alias("ids"), F.col("c.change").alias("changes")))
    sums = (cells.mapInPandas(_pair_sums, PARTS).groupBy("code_length", "indicator_a", "indicator_b")
            .agg(*[F.sum(c).alias(c) for c in ("n", "a", "b", "aa", "bb", "ab")],
                 *[F.min(c).alias(c) for c in ("a_low", "b_low")], *[F.max(c).alias(c) for c in ("a_high", "b_high")]))
    n = F.col("n")
    together = F.col("ab") - F.col("a") * F.col("b") / n
    alone = F.sqrt(F.greatest(F.col("aa") - F.col("a") ** 2 / n, F.lit(0.0))) * F.sqrt(F.greatest(F.col("bb") - F.col("b") ** 2 / n, F.lit(0.0)))
    varied = (F.col("a_low") < F.col("a_high")) & (F.col("b_low") < F.col("b_high"))
    return sums.where(n >= MIN_OBSERVATIONS).select(
        "code_length", "indicator_a", "indicator_b", n.alias("observations"),
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(together, alone)))).alias("correlation"))
