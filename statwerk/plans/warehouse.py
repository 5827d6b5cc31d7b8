"""Jobs that build and maintain the warehouse tables.

``current_facts`` migrates the legacy table; the other jobs clean the
dimensions, remove repeated loads and rewrite indicator ids. Every job returns
a DataFrame; the ``write_*`` functions persist results to a folder given by the
caller (partitioned by indicator for the fact table, so readers of one
indicator prune every other partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statwerk.model import FACT_KEY
from statwerk.operators.dims import checks_sizes_once, geography_dimension
from statwerk.operators.facts import current_facts, deduplicate_legacy, legacy_rejects
from statwerk.plans.inputs import facts_of
from statwerk.tables import Tables, write_fact_table


@checks_sizes_once
def current_facts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical fact table migrated from the legacy table."""
    t = Tables(spark, folder)
    return current_facts(t.facts_legacy, t.geography, t.time_periods)


def write_current_facts(spark: SparkSession, folder: str, target: str) -> dict[str, int]:
    """Write the canonical facts (partitioned by indicator) and the rejected rows.

    ``target`` is a new folder; ``facts`` and ``rejects`` are written below it.
    The fact table is rebalanced on indicator and year before the write (see
    :func:`statwerk.tables.write_fact_table`), so every indicator lands in few
    files and a hot indicator is spread over several tasks.
    """
    t = Tables(spark, folder)
    facts = current_facts(t.facts_legacy, t.geography, t.time_periods)
    write_fact_table(facts, f"{target}/facts")
    rejects = legacy_rejects(t.facts_legacy, t.geography, t.time_periods)
    rejects.write.mode("errorifexists").parquet(f"{target}/rejects")
    written = spark.read.parquet(f"{target}/facts")
    return {"facts": written.count(), "rejects": spark.read.parquet(f"{target}/rejects").count()}


@checks_sizes_once
def deduplicate_legacy_facts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy table with repeated loads removed (earliest load kept)."""
    return deduplicate_legacy(Tables(spark, folder).facts_legacy)


@checks_sizes_once
def load_geography_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned region catalogue with its derived level."""
    return geography_dimension(Tables(spark, folder).geography).select(
        "geo_id", "region_code", "region_name", "level", "parent_region_code",
        "ruhr_area", "lower_rhine_region", "is_active")


def write_geography_dimension(spark: SparkSession, folder: str, target: str) -> None:
    """Overwrite the geography dimension table at ``target``."""
    load_geography_dimension_job(spark, folder).write.mode("overwrite").parquet(target)


def extend_time_dimension(time_periods: DataFrame, facts: DataFrame) -> DataFrame:
    """The time dimension plus a year-end row for every fact year it lacks.

    New rows carry a null ``time_id`` (storage assigns it); running the job on
    its own output adds nothing because those years then have a year-end row.
    """
    have = time_periods.filter(F.col("reference_type") == "year_end").select(
        F.col("year").cast("int").alias("year")).distinct()
    missing = (facts.select("year").distinct()
               .join(have, "year", "left_anti"))
    new_rows = missing.select(
        F.lit(None).cast("bigint").alias("time_id"),
        F.col("year").cast("int").alias("year"),
        F.lit(None).cast("int").alias("quarter"),
        F.lit(None).cast("int").alias("month"),
        F.make_date(F.col("year"), F.lit(12), F.lit(31)).alias("reference_date"),
        F.lit("year_end").alias("reference_type"))
    old_rows = time_periods.select(
        F.col("time_id").cast("bigint"), F.col("year").cast("int"), F.col("quarter").cast("int"),
        F.col("month").cast("int"), F.col("reference_date").cast("date"), "reference_type")
    return old_rows.unionByName(new_rows)


@checks_sizes_once
def extend_time_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return extend_time_dimension(t.time_periods, facts_of(spark, folder))


def remap_indicator_ids(facts: DataFrame, mapping: dict[int, int]) -> DataFrame:
    """Replace indicator ids that are mapping keys; every row is kept.

    The mapping is a literal map expression, so the rewrite is a projection
    without a join.
    """
    pairs = []
    for old, new in mapping.items():
        pairs += [F.lit(old).cast("bigint"), F.lit(new).cast("bigint")]
    lookup = F.create_map(*pairs)
    return facts.withColumn("indicator_id", F.coalesce(lookup[F.col("indicator_id")], F.col("indicator_id")))


# Indicator ids merged into new catalogue entries.
INDICATOR_REMAP = {18: 104, 20: 105}


@checks_sizes_once
def remap_indicator_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return remap_indicator_ids(facts_of(spark, folder), INDICATOR_REMAP).select(*FACT_KEY, "value")
