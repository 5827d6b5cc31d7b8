"""Inputs shared by the named jobs: the canonical facts of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statwerk.operators.facts import current_facts
from statwerk.tables import Tables


def facts_of(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical current facts migrated from the legacy table of ``folder``."""
    t = Tables(spark, folder)
    return current_facts(t.facts_legacy, t.geography, t.time_periods)
