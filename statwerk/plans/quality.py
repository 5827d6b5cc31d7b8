"""Data-quality jobs: gates, profiles, reconciliations, scorecards and audits."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statwerk.functions.text import strip_ws
from statwerk.operators import facts as fact_ops
from statwerk.operators import quality
from statwerk.operators.dims import bounded_broadcast, checks_sizes_once
from statwerk.plans.analytics import EMPLOYEES_BY_SECTOR
from statwerk.plans.inputs import facts_of
from statwerk.tables import Tables

PROFILED_COLUMNS = ["value", "gender", "nationality", "age_group", "migration_background", "notes",
                    "data_quality_flag"]
RECONCILED_INDICATORS = [12, 13, 15, 16, 17, 22, 23, 24, 25, 72, 73, 74, 75, 84, 85]
BRACKET_INDICATORS = [59, 60, 61]
BRACKETS_PER_GROUP = 13


@checks_sizes_once
def validate_fact_batch_job(spark: SparkSession, folder: str, as_of_year: int = 2026) -> DataFrame:
    """Gate the canonical facts before loading."""
    t = Tables(spark, folder)
    return quality.validate_facts(facts_of(spark, folder), t.indicators, as_of_year)


@checks_sizes_once
def null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Null, blank and negative counts of legacy fact columns per indicator."""
    return quality.null_profile(Tables(spark, folder).facts_legacy, PROFILED_COLUMNS)


@checks_sizes_once
def duplicate_fact_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded legacy keys loaded more than once."""
    return fact_ops.duplicate_fact_keys(Tables(spark, folder).facts_legacy)


@checks_sizes_once
def reconcile_parts_to_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups whose total differs from the sum of its parts by more than one unit."""
    return quality.reconcile_parts(facts_of(spark, folder), RECONCILED_INDICATORS, 1)


@checks_sizes_once
def incomplete_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tax bracket groups with fewer than all 13 brackets."""
    member = F.when(F.col("category").startswith("bracket:"), F.col("category"))
    return quality.incomplete_groups(facts_of(spark, folder), BRACKET_INDICATORS, member, BRACKETS_PER_GROUP)


def grade(share) -> F.Column:
    return (F.when(share >= 95, "EXCELLENT").when(share >= 85, "GOOD").when(share >= 70, "FAIR")
            .otherwise("POOR"))


def quality_scorecard(legacy: DataFrame, geography: DataFrame, time_periods: DataFrame) -> DataFrame:
    """Completeness, required-region coverage and history length per indicator."""
    required = geography.filter((F.col("region_type") == "district") & F.col("is_active")).select("geo_id")
    n_required = required.distinct().count()
    rows = (legacy.select("indicator_id", "geo_id", "time_id", "value")
            .join(bounded_broadcast(required.distinct().withColumn("_req", F.lit(True))), "geo_id", "left")
            .join(bounded_broadcast(time_periods.select("time_id", "year")), "time_id", "left"))
    agg = (rows.groupBy("indicator_id")
           .agg(F.count(F.lit(1)).alias("rows"), F.count("value").alias("_non_null"),
                F.count_distinct(F.when(F.col("_req"), F.col("geo_id"))).alias("_covered"),
                F.count_distinct("year").alias("_years")))
    share = F.lit(100.0) * F.col("_non_null") / F.col("rows")
    checks = {
        "has_rows": F.col("rows") > 0,
        "complete": F.col("non_null_share") >= 95,
        "all_regions": F.col("_covered") >= F.lit(n_required),
        "long_history": F.col("_years") >= 10,
    }
    out = agg.withColumn("non_null_share", share).withColumns(checks)
    failed = sum(F.when(c, 0).otherwise(1) for c in [F.col(k) for k in checks])
    out = out.withColumn("failed_checks", failed.cast("int"))
    status = F.when(F.col("failed_checks") == 0, "PASS").when(F.col("failed_checks") == 1, "WARN").otherwise("FAIL")
    return out.select("indicator_id", "rows", "non_null_share", grade(F.col("non_null_share")).alias("grade"),
                      *checks, "failed_checks", status.alias("status"))


@checks_sizes_once
def quality_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return quality_scorecard(t.facts_legacy, t.geography, t.time_periods)


def indicator_freshness(legacy: DataFrame, indicators: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Last load time, recent rows and a re-extract status per catalogue indicator."""
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    loaded = F.col("loaded_at").cast("timestamp_ntz")
    no_notes = F.col("notes").isNull() | (strip_ws(F.col("notes")) == "")
    agg = (legacy.groupBy("indicator_id")
           .agg(F.max(loaded).alias("last_loaded"), F.count(F.lit(1)).alias("_rows"),
                F.count_if(loaded.between(as_of_ts - F.expr(f"INTERVAL {days} DAYS"), as_of_ts)).alias("recent_rows"),
                F.count_if(no_notes).alias("rows_without_notes")))
    out = indicators.select("indicator_id").join(agg, "indicator_id", "left")
    status = (F.when(F.col("_rows").isNull(), "NOT_EXTRACTED")
              .when(F.to_date("last_loaded") == F.to_date(as_of_ts), "LOADED_TODAY")
              .when(F.col("rows_without_notes") == F.col("_rows"), "NEEDS_REEXTRACT")
              .otherwise("OK"))
    return out.select("indicator_id", "last_loaded", F.coalesce("recent_rows", F.lit(0)).alias("recent_rows"),
                      F.coalesce("rows_without_notes", F.lit(0)).alias("rows_without_notes"),
                      status.alias("status"))


@checks_sizes_once
def indicator_freshness_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return indicator_freshness(t.facts_legacy, t.indicators, datetime(2025, 3, 1))


# Breakdown each indicator subcategory calls for: subcategory -> (allowed keys, total allowed, rule name).
SUBCATEGORY_RULES = {
    "sector": (["sector"], True, "sector"),
    "establishments": (["size", "section"], True, "size or section"),
    "care": (["care_level"], True, "care_level"),
    "hospitals": (["operator"], True, "operator"),
    "income_tax_bracket": (["bracket"], False, "bracket"),
    "employment_rate": (["employment_status"], False, "employment_status"),
}


def misfiled_facts(facts: DataFrame, indicators: DataFrame) -> DataFrame:
    """Facts lacking the breakdown their indicator's subcategory calls for."""
    rules = indicators.filter(F.col("indicator_subcategory").isin(list(SUBCATEGORY_RULES))) \
        .select("indicator_id", "indicator_subcategory")
    rows = facts.join(bounded_broadcast(rules), "indicator_id")
    keys = F.transform(F.split(F.col("category"), r"\|"), lambda p: F.split_part(p, F.lit(":"), F.lit(1)))
    ok = None
    expected = None
    sub = F.col("indicator_subcategory")
    for name, (allowed, total_ok, label) in SUBCATEGORY_RULES.items():
        has = F.exists(keys, lambda k: k.isin(allowed))
        cond = (F.col("is_total") | has) if total_ok else has
        ok = F.when(sub == name, cond) if ok is None else ok.when(sub == name, cond)
        expected = F.when(sub == name, F.lit(label)) if expected is None else expected.when(sub == name, F.lit(label))
    return (rows.filter(~ok)
            .select("region_code", "year", "indicator_id", "gender", "nationality", "age_group",
                    "migration_background", "category", expected.alias("expected_key")))


@checks_sizes_once
def misfiled_facts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return misfiled_facts(facts_of(spark, folder), t.indicators)


def constraint_violations(legacy: DataFrame, geography: DataFrame, time_periods: DataFrame,
                          indicators: DataFrame) -> DataFrame:
    """Rows breaking the declared keys and ranges of the warehouse tables."""
    def orphans(key: str, dim: DataFrame, rule: str) -> DataFrame:
        return (legacy.select("fact_id", key)
                .join(bounded_broadcast(dim.select(key).distinct()), key, "left_anti")
                .select(F.lit("facts_legacy").alias("table_name"), F.col("fact_id").alias("row_id"),
                        F.lit(rule).alias("rule")))

    codes = geography.select(F.col("region_code").alias("parent_region_code")).distinct()
    missing_parent = (geography.filter(F.col("parent_region_code").isNotNull())
                      .join(bounded_broadcast(codes), "parent_region_code", "left_anti")
                      .select(F.lit("geography").alias("table_name"), F.col("geo_id").alias("row_id"),
                              F.lit("missing_parent").alias("rule")))
    q, m = F.col("quarter"), F.col("month")
    period_rules = F.filter(F.array(
        F.when(q.isNotNull() & ~q.between(1, 4), F.lit("bad_quarter")),
        F.when(m.isNotNull() & ~m.between(1, 12), F.lit("bad_month")),
        F.when(F.col("reference_date").isNull(), F.lit("missing_date"))), lambda r: r.isNotNull())
    periods = time_periods.select(F.lit("time_periods").alias("table_name"), F.col("time_id").alias("row_id"),
                                  F.explode(period_rules).alias("rule"))
    return (orphans("geo_id", geography, "orphan_geo")
            .unionByName(orphans("time_id", time_periods, "orphan_time"))
            .unionByName(orphans("indicator_id", indicators, "orphan_indicator"))
            .unionByName(missing_parent).unionByName(periods))


@checks_sizes_once
def constraint_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return constraint_violations(t.facts_legacy, t.geography, t.time_periods, t.indicators)


def required_region_coverage(facts: DataFrame, geography: DataFrame, indicator: int,
                             extra_codes: list[str]) -> DataFrame:
    """Coverage status, fact count and year range of each required region for one indicator."""
    required = (geography.filter(F.col("region_type") == "district").select("region_code")
                .unionByName(geography.filter(F.col("region_code").isin(extra_codes)).select("region_code"))
                .distinct())
    counts = (facts.filter(F.col("indicator_id") == indicator).groupBy("region_code")
              .agg(F.count(F.lit(1)).alias("facts"), F.min("year").alias("first_year"),
                   F.max("year").alias("last_year")))
    out = required.join(counts, "region_code", "left")
    return out.select("region_code", F.coalesce("facts", F.lit(0)).alias("facts"), "first_year", "last_year",
                      F.when(F.col("facts") > 0, "OK").otherwise("MISSING").alias("status"))


@checks_sizes_once
def required_region_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return required_region_coverage(facts_of(spark, folder), t.geography, EMPLOYEES_BY_SECTOR, ["DG", "05"])


@checks_sizes_once
def repair_text_encoding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy notes that were UTF-8 read as Latin-1, repaired."""
    return quality.repair_text(Tables(spark, folder).facts_legacy, "fact_id", "notes")


def verification_report(legacy: DataFrame, facts: DataFrame) -> DataFrame:
    """Stacked per-indicator checks: legacy rows, current rows, repeated keys, null values."""
    legacy_counts = legacy.groupBy("indicator_id").agg(F.count(F.lit(1)).alias("legacy_rows"),
                                                       F.count_if(F.col("value").isNull()).alias("null_values"))
    current = facts.groupBy("indicator_id").agg(F.count(F.lit(1)).alias("current_rows"))
    repeated = fact_ops.duplicate_fact_keys(legacy).groupBy("indicator_id").agg(
        F.count(F.lit(1)).alias("repeated_keys"))
    wide = legacy_counts.join(current, "indicator_id", "left").join(repeated, "indicator_id", "left")
    metrics = ["legacy_rows", "current_rows", "repeated_keys", "null_values"]
    wide = wide.select("indicator_id", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics])
    return wide.unpivot(["indicator_id"], metrics, "metric", "value")


@checks_sizes_once
def verification_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return verification_report(t.facts_legacy, facts_of(spark, folder))


def coverage_summary(facts: DataFrame) -> DataFrame:
    """Rows, distinct regions, years and categories, year range and density per indicator."""
    agg = (facts.groupBy("indicator_id")
           .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("region_code").alias("regions"),
                F.count_distinct("year").alias("years"), F.count_distinct("category").alias("categories"),
                F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    expected = F.col("last_year") - F.col("first_year") + 1
    return agg.select("indicator_id", "rows", "regions", "years", "categories", "first_year", "last_year",
                      expected.alias("expected_years"), (expected - F.col("years")).cast("int").alias("missing_years"),
                      (F.col("rows") / F.col("regions")).alias("rows_per_region"))


@checks_sizes_once
def coverage_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return coverage_summary(facts_of(spark, folder))


def fact_condition_counts(facts: DataFrame) -> DataFrame:
    """Counts of facts under several conditions per indicator in one pass."""
    neg = F.col("value") < 0
    muni = F.length("region_code") == 8
    return (facts.groupBy("indicator_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_total")).alias("total_rows"),
                 F.count_if(~F.col("is_total")).alias("part_rows"), F.count_if(neg).alias("negative_rows"),
                 F.count_distinct(F.when(neg, F.col("region_code"))).alias("negative_regions"),
                 F.count_if(F.col("data_quality_flag").isin("P", "E")).alias("provisional_rows"),
                 F.count_if(muni).alias("municipal_rows"),
                 F.count_distinct(F.when(muni, F.col("region_code"))).alias("municipal_regions")))


@checks_sizes_once
def fact_condition_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return fact_condition_counts(facts_of(spark, folder))


def indicator_category_labels(facts: DataFrame) -> DataFrame:
    """Distinct non-total categories per indicator as a sorted array and a joined string."""
    cats = F.array_sort(F.collect_set(F.when(F.col("category") != "total", F.col("category"))))
    return (facts.groupBy("indicator_id").agg(cats.alias("categories"))
            .select("indicator_id", "categories", F.array_join("categories", ", ").alias("label_list"),
                    F.size("categories").alias("category_count")))


@checks_sizes_once
def indicator_category_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return indicator_category_labels(facts_of(spark, folder))


def register_unknown_indicators(load_log: DataFrame, indicators: DataFrame) -> DataFrame:
    """Indicator codes of the load log that the catalogue lacks (exact, case-sensitive)."""
    known = bounded_broadcast(indicators.select("indicator_code").distinct())
    ts = F.col("extraction_timestamp").cast("timestamp_ntz")
    return (load_log.join(known, "indicator_code", "left_anti")
            .groupBy("indicator_code")
            .agg(F.min(ts).alias("first_seen"), F.max(ts).alias("last_seen"), F.count(F.lit(1)).alias("loads"),
                 F.array_sort(F.collect_set("source_system")).alias("sources")))


@checks_sizes_once
def register_unknown_indicators_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return register_unknown_indicators(t.load_log, t.indicators)


def catalogue_with_registered(indicators: DataFrame, unknown: DataFrame, updated_at) -> DataFrame:
    """The indicator catalogue plus one row per unknown code, stamped with ``updated_at``.

    New codes get the ids after the largest id in use, in code order. They are
    the distinct codes a source system reports, a short list, so numbering
    them in one window is cheap; the catalogue itself is only appended to.
    Names default to the code and new entries start inactive until described.
    """
    top = indicators.agg(F.max("indicator_id")).first()[0] or 0
    fresh = (unknown.select("indicator_code")
             .withColumn("indicator_id", F.lit(top) + F.row_number().over(Window.orderBy("indicator_code")))
             .select(F.col("indicator_id").cast("bigint"), "indicator_code",
                     F.col("indicator_code").alias("indicator_name"), F.lit("other").alias("indicator_category"),
                     F.lit(None).cast("string").alias("indicator_subcategory"),
                     F.lit(None).cast("string").alias("source_table_id"),
                     F.lit(None).cast("string").alias("unit_of_measure"), F.lit("sum").alias("aggregation_method"),
                     F.lit(False).alias("is_active")))
    stamp = F.lit(updated_at).cast("timestamp_ntz")
    return (indicators.withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
            .unionByName(fresh.withColumn("updated_at", stamp)))


def write_registered_indicators(spark: SparkSession, folder: str, target: str, updated_at=None) -> int:
    """Write the catalogue with the unknown codes of the load log registered to the new folder ``target``.

    Returns the number of codes registered.
    """
    t = Tables(spark, folder)
    unknown = register_unknown_indicators(t.load_log, t.indicators)
    when = updated_at or datetime.now(timezone.utc).replace(tzinfo=None)
    catalogue_with_registered(t.indicators, unknown, when).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).filter(F.col("updated_at").isNotNull()).count()


def load_history(load_log: DataFrame) -> DataFrame:
    """Last successful load and record totals per source system and indicator code."""
    ok = F.lower(F.col("status")) == "success"
    ts = F.col("extraction_timestamp").cast("timestamp_ntz")
    return (load_log.groupBy("source_system", "indicator_code")
            .agg(F.max(F.when(ok, ts)).alias("last_success"), F.count(F.lit(1)).alias("loads"),
                 F.count_if(ok).alias("successes"),
                 F.coalesce(F.sum(F.when(ok, F.col("records_extracted"))), F.lit(0)).cast("bigint")
                 .alias("records_total"),
                 F.coalesce(F.sum("records_failed"), F.lit(0)).cast("bigint").alias("records_failed_total")))


@checks_sizes_once
def load_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_history(Tables(spark, folder).load_log)

