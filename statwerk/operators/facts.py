"""Migrating the legacy fact table to canonical facts.

The legacy table keys facts by surrogate ids, spells breakdowns inconsistently,
packs extra breakdowns into ``notes`` and holds repeated loads of the same fact.
``current_facts`` resolves the ids against the dimensions, decodes breakdowns
and keeps the newest load of every fact key. Facts of every region level, totals
and parts share the result, so consumers select with ``is_total`` and the level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statwerk.functions.breakdowns import decode_breakdowns, is_total_expr
from statwerk.model import BREAKDOWNS, FACT_COLUMNS, FACT_KEY, VALUE_TYPE
from statwerk.operators.dims import bounded_broadcast

LEGACY_KEY = ["geo_id", "time_id", "indicator_id"] + BREAKDOWNS
LEGACY_COLUMNS = ["fact_id", "geo_id", "time_id", "indicator_id", "value", "gender", "nationality",
                  "age_group", "migration_background", "notes", "data_quality_flag",
                  "extracted_at", "loaded_at"]


def decode_legacy(legacy: DataFrame) -> DataFrame:
    """Legacy rows with canonical breakdown columns and ``is_total``."""
    raw = legacy.select(
        "fact_id", "geo_id", "time_id", "indicator_id", "value",
        F.col("gender").alias("raw_gender"), F.col("nationality").alias("raw_nationality"),
        F.col("age_group").alias("raw_age_group"),
        F.col("migration_background").alias("raw_migration_background"),
        "notes", "data_quality_flag", "extracted_at", "loaded_at")
    return decode_breakdowns(raw, "raw_gender", "raw_nationality", "raw_age_group",
                             "raw_migration_background", "notes")


def resolve_legacy(legacy: DataFrame, geography: DataFrame, time_periods: DataFrame) -> DataFrame:
    """Decoded legacy rows with ``region_code``, ``year`` and a ``reject_reason``.

    Both dimensions are joined by checked broadcast; the reason is null for rows
    that become facts.
    """
    geo = bounded_broadcast(geography.select("geo_id", "region_code"))
    periods = bounded_broadcast(time_periods.select("time_id", F.col("year").cast("int").alias("year")))
    rows = (decode_legacy(legacy)
            .join(geo, "geo_id", "left")
            .join(periods, "time_id", "left"))
    reason = (F.when(F.col("region_code").isNull(), F.lit("orphan_geo"))
              .when(F.col("year").isNull(), F.lit("orphan_time"))
              .when(F.col("value").isNull(), F.lit("null_value")))
    return rows.withColumn("reject_reason", reason)


def accepted_loads(legacy: DataFrame, geography: DataFrame, time_periods: DataFrame) -> DataFrame:
    """Decoded legacy rows that become facts, repeated loads included."""
    return resolve_legacy(legacy, geography, time_periods).filter(
        F.col("region_code").isNotNull() & F.col("year").isNotNull() & F.col("value").isNotNull())


def newest_per_key(rows: DataFrame, key: list[str], order: list[str], value: str, details: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple, which must be unique.

    A grouped ``max_by`` aggregates partially before the shuffle, so repeated
    loads that land in one task collapse early; the shuffle is on the full key,
    which spreads even a hot indicator over many tasks. The details travel
    apart from the value, so Spark drops them where a query doesn't use them.
    """
    ranking = F.struct(*order)
    return (rows.groupBy(*key)
            .agg(F.max_by(value, ranking).alias(value), F.max_by(F.struct(*details), ranking).alias("_kept"))
            .select(*key, value, *[F.col("_kept." + c).alias(c) for c in details]))


def current_facts(legacy: DataFrame, geography: DataFrame, time_periods: DataFrame) -> DataFrame:
    """Canonical facts: one row per fact key, the newest load winning.

    Newest means latest ``extracted_at``, then latest ``loaded_at``, then the
    largest ``fact_id``. Rows with an unknown region or period, or a null value,
    are left out (see :func:`legacy_rejects`).
    """
    kept = newest_per_key(
        accepted_loads(legacy, geography, time_periods), FACT_KEY, ["extracted_at", "loaded_at", "fact_id"],
        "value", ["notes", "data_quality_flag", "extracted_at", "loaded_at"])
    return kept.select(
        *FACT_KEY,
        F.col("value").cast(VALUE_TYPE).alias("value"),
        is_total_expr().alias("is_total"),  # from the key, so a filter on it moves below the shuffle
        "notes",
        F.coalesce(F.col("data_quality_flag"), F.lit("V")).alias("data_quality_flag"),
        F.col("extracted_at").cast("timestamp_ntz").alias("extracted_at"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    ).select(*FACT_COLUMNS)


def legacy_rejects(legacy: DataFrame, geography: DataFrame, time_periods: DataFrame) -> DataFrame:
    """Legacy rows that cannot become facts, with the reason (quarantine table)."""
    return (resolve_legacy(legacy, geography, time_periods)
            .filter(F.col("reject_reason").isNotNull())
            .select("fact_id", "geo_id", "time_id", "indicator_id", "value", "notes", "reject_reason"))


def deduplicate_legacy(legacy: DataFrame) -> DataFrame:
    """The legacy table without repeated loads: per decoded key the earliest load.

    Earliest means smallest ``loaded_at``, then smallest ``fact_id``; the kept
    row's columns are returned unchanged.
    """
    raw_names = {"gender": "raw_gender", "nationality": "raw_nationality",
                 "age_group": "raw_age_group", "migration_background": "raw_migration_background"}
    cols = LEGACY_COLUMNS
    payload = F.struct(*[F.col(raw_names.get(c, c)).alias(c) for c in cols])
    kept = (decode_legacy(legacy).groupBy(*LEGACY_KEY)
            .agg(F.min_by(payload, F.struct("loaded_at", "fact_id")).alias("_kept")))
    return kept.select(*[
        F.col("_kept." + c).cast("timestamp_ntz").alias(c) if c in ("extracted_at", "loaded_at")
        else F.col("_kept." + c).alias(c) for c in cols])


def duplicate_fact_keys(legacy: DataFrame) -> DataFrame:
    """Decoded legacy keys that occur more than once, and whether their values disagree."""
    return (decode_legacy(legacy)
            .groupBy(*LEGACY_KEY)
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct("value").alias("distinct_values"))
            .filter(F.col("occurrences") > 1)
            .withColumn("conflicting", F.col("distinct_values") > 1))
