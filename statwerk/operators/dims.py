"""Dimension joins with a checked broadcast and helpers on the geography."""

from __future__ import annotations

import contextvars
import functools
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statwerk.functions.codes import region_level
from statwerk.functions.text import strip_ws

# Largest dimension that is shipped to every executor. A region catalogue of a
# whole country stays far below this; beyond it the join falls back to a
# shuffle join that adaptive execution may still convert at runtime.
MAX_BROADCAST_ROWS = 2_000_000


# Size verdicts of the current job, by the side's semantic plan hash; None
# outside a job, where every call checks again.
_verdicts: contextvars.ContextVar[dict | None] = contextvars.ContextVar("size_verdicts", default=None)


@contextmanager
def shared_size_checks():
    """Within the block, a broadcast side with the same plan is counted only once.

    A job often joins the same dimension frame in several branches (every
    ingest of a load run checks the region catalogue); one count serves them
    all. Verdicts live only as long as the block, so a table rewritten between
    two jobs is counted afresh.
    """
    if _verdicts.get() is not None:
        yield
        return
    token = _verdicts.set({})
    try:
        yield
    finally:
        _verdicts.reset(token)


def checks_sizes_once(job):
    """Decorator: run ``job`` inside :func:`shared_size_checks`."""
    @functools.wraps(job)
    def run(*args, **kwargs):
        with shared_size_checks():
            return job(*args, **kwargs)
    return run


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the side is unexpectedly large, and such a side is simply joined by shuffle.
    """
    verdicts = _verdicts.get()
    key = (df.semanticHash(), max_rows) if verdicts is not None else None
    if key is not None and key in verdicts:
        small = verdicts[key]
    else:
        small = df.limit(max_rows + 1).count() <= max_rows
        if key is not None:
            verdicts[key] = small
    return F.broadcast(df) if small else df


def geography_dimension(geography: DataFrame) -> DataFrame:
    """Cleaned region catalogue: trimmed code and name, false for missing area flags, level."""
    code = strip_ws(F.col("region_code"))
    return geography.select(
        "geo_id",
        code.alias("region_code"),
        strip_ws(F.col("region_name")).alias("region_name"),
        region_level(code).alias("level"),
        "region_type",
        "parent_region_code",
        F.coalesce("ruhr_area", F.lit(False)).alias("ruhr_area"),
        F.coalesce("lower_rhine_region", F.lit(False)).alias("lower_rhine_region"),
        "is_active",
    )


def region_names(geography: DataFrame) -> DataFrame:
    """One trimmed name per region code (the smallest geo_id wins for repeated codes)."""
    return (geography.groupBy("region_code")
            .agg(F.min_by(strip_ws(F.col("region_name")), F.col("geo_id")).alias("region_name")))
