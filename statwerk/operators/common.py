"""Small column and frame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statwerk.model import TOTAL


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dbl(c) -> Column:
    return col(c).cast("double")


def pct(num, den) -> Column:
    """``100 * num / den`` as a double; null when ``den`` is 0 or null."""
    return F.try_divide(F.lit(100.0) * dbl(num), dbl(den))


def ratio(num, den) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or null."""
    return F.try_divide(dbl(num), dbl(den))


def value_in(cond: Column, value: str = "value") -> Column:
    """The value of the single row meeting ``cond`` within a group (a one-pass pivot cell)."""
    return F.max(F.when(cond, F.col(value)))


def totals(facts: DataFrame) -> DataFrame:
    """Reported totals only: rows with no breakdown."""
    return facts.filter(F.col("is_total"))


def plain_breakdowns() -> Column:
    """The four classic breakdown columns are all ``total``."""
    return ((F.col("gender") == TOTAL) & (F.col("nationality") == TOTAL)
            & (F.col("age_group") == TOTAL) & (F.col("migration_background") == TOTAL))


def category_has_key(key: str) -> Column:
    """The category is a single ``key:code`` pair with the given key."""
    return F.col("category").startswith(key + ":") & ~F.col("category").contains("|")


def attach_group_stats(df: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """Add per-group aggregates to every row of ``df``.

    The aggregate is computed with partial aggregation and joined back. No
    broadcast is forced: adaptive execution measures the aggregate once its
    shuffle stage has run and broadcasts it when it is below the broadcast
    threshold; otherwise it stays a sort-merge join whose hot keys the skew-join
    rule splits. A window over the group would instead send every row of a hot
    group to one task.
    """
    stats = df.groupBy(*keys).agg(*aggs)
    return df.join(stats, keys, "inner")
