"""Dashboard, listing and ranking reports over the canonical facts.

These are the queries behind a regional dashboard: snapshots of a subject,
time series for chosen regions, category breakdowns, available years, rankings
and the newest periods, each as a job of ``(spark, folder)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statwerk.functions.codes import is_district, is_urban_district, region_level
from statwerk.functions.text import strip_ws
from statwerk.operators import topk
from statwerk.operators.common import pct, plain_breakdowns, category_has_key
from statwerk.operators.dims import bounded_broadcast, checks_sizes_once, region_names
from statwerk.plans.analytics import (BENCHMARK_CITY, EMPLOYEES_AT_WORKPLACE, EMPLOYEES_BY_SECTOR, GDP,
                                      REGISTRATIONS, DEREGISTRATIONS)
from statwerk.plans.inputs import facts_of
from statwerk.tables import Tables

CARE_INDICATORS = [72, 73, 74, 75]
# Statistical office order of care categories; others follow in code-point order.
CARE_ORDER = ["total", "care_level:1", "care_level:2", "care_level:3", "care_level:4", "care_level:5"]


def subject_snapshot(facts: DataFrame, indicators: DataFrame, subject: str, year: int) -> DataFrame:
    """Total value and joined notes per urban district and active indicator of a subject."""
    chosen = indicators.filter((F.col("indicator_category") == subject) & F.col("is_active")) \
        .select("indicator_id", "indicator_name")
    rows = facts.filter((F.col("year") == year) & is_urban_district(F.col("region_code")))
    notes = F.array_sort(F.collect_set("notes"))
    agg = (rows.join(bounded_broadcast(chosen.select("indicator_id")), "indicator_id", "left_semi")
           .groupBy("region_code", "indicator_id")
           .agg(F.max(F.when(F.col("is_total"), F.col("value"))).alias("value"), notes.alias("_notes")))
    return (agg.join(bounded_broadcast(chosen), "indicator_id")
            .select("region_code", "indicator_id", "indicator_name", "value",
                    F.when(F.size("_notes") > 0, F.array_join("_notes", "; ")).alias("notes")))


@checks_sizes_once
def subject_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labour indicators of every urban district in 2023."""
    t = Tables(spark, folder)
    return subject_snapshot(facts_of(spark, folder), t.indicators, "labour", 2023)


def time_series(facts: DataFrame, geography: DataFrame, indicator: int, regions: DataFrame,
                start: int, end: int) -> DataFrame:
    """Totals of one indicator for a set of regions and years, with region names."""
    rows = (facts.filter(F.col("is_total") & (F.col("indicator_id") == indicator)
                         & F.col("year").between(start, end))
            .join(bounded_broadcast(regions), "region_code", "left_semi"))
    return (rows.join(bounded_broadcast(region_names(geography)), "region_code", "left")
            .select("region_code", "region_name", "year", "value"))


@checks_sizes_once
def dashboard_time_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Employees by sector (totals) for all urban districts and the state, 2010-2024."""
    t = Tables(spark, folder)
    code = strip_ws(F.col("region_code"))
    regions = t.geography.select(code.alias("region_code")) \
        .filter(is_urban_district(F.col("region_code")) | (F.col("region_code") == "05")).distinct()
    return time_series(facts_of(spark, folder), t.geography, EMPLOYEES_BY_SECTOR, regions, 2010, 2024)


@checks_sizes_once
def category_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Non-total categories of employees by sector for the benchmark city, 2010-2024."""
    f = facts_of(spark, folder)
    return (f.filter((F.col("region_code") == BENCHMARK_CITY) & (F.col("indicator_id") == EMPLOYEES_BY_SECTOR)
                     & F.col("year").between(2010, 2024) & ~F.col("is_total"))
            .select("category", "year", "value"))


def indicator_availability(facts: DataFrame, indicators: DataFrame, regions: F.Column) -> DataFrame:
    """First year, last year and number of years with data per active indicator."""
    years = (facts.filter(regions).groupBy("indicator_id")
             .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                  F.count_distinct("year").alias("year_count")))
    active = indicators.filter(F.col("is_active")).select("indicator_id", "indicator_code")
    return (active.join(years, "indicator_id", "left")
            .select("indicator_id", "indicator_code", "first_year", "last_year",
                    F.coalesce("year_count", F.lit(0)).alias("year_count")))


@checks_sizes_once
def indicator_availability_job(spark: SparkSession, folder: str) -> DataFrame:
    """Year coverage of every active indicator across the urban districts."""
    t = Tables(spark, folder)
    return indicator_availability(facts_of(spark, folder), t.indicators, is_urban_district(F.col("region_code")))


def list_dimension(geography: DataFrame, region_type: str, search: str) -> DataFrame:
    """Active regions of a type whose trimmed name contains ``search``, ignoring case."""
    name = strip_ws(F.col("region_name"))
    return (geography.filter((F.col("region_type") == region_type) & F.col("is_active")
                             & F.lower(name).contains(search.lower()))
            .select("geo_id", "region_code", name.alias("region_name")))


@checks_sizes_once
def list_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    """Active municipalities whose name contains "bach"."""
    return list_dimension(Tables(spark, folder).geography, "municipality", "BACH")


def available_years(facts: DataFrame) -> DataFrame:
    """Distinct years with data per indicator, numbered newest first."""
    per_year = facts.groupBy("indicator_id", "year").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("indicator_id").orderBy(F.col("year").desc())
    return per_year.withColumn("recency", F.row_number().over(w))


@checks_sizes_once
def available_years_job(spark: SparkSession, folder: str) -> DataFrame:
    return available_years(facts_of(spark, folder))


# Biennial indicators expect every second year.
BIENNIAL = [72, 73, 74, 75]


def missing_periods(facts: DataFrame, biennial: list[int]) -> DataFrame:
    """Expected years absent from each total series between its first and last year."""
    series = (facts.filter(F.col("is_total")).groupBy("region_code", "indicator_id")
              .agg(F.min("year").alias("_first"), F.max("year").alias("_last"),
                   F.collect_set("year").alias("_seen")))
    step = F.when(F.col("indicator_id").isin(biennial), F.lit(2)).otherwise(F.lit(1))
    expected = F.sequence(F.col("_first"), F.col("_last"), step)
    return (series.select("region_code", "indicator_id",
                          F.array_except(expected, F.col("_seen")).alias("_missing"))
            .select("region_code", "indicator_id", F.explode("_missing").alias("year")))


@checks_sizes_once
def missing_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_periods(facts_of(spark, folder), BIENNIAL)


def latest_indicators(facts: DataFrame, indicators: DataFrame) -> DataFrame:
    """Every indicator's total facts at the newest fact year overall, tagged with their source."""
    newest = facts.agg(F.max("year").alias("year"))
    rows = facts.filter(F.col("is_total")).join(F.broadcast(newest), "year")
    meta = indicators.select("indicator_id", "indicator_code", "source_table_id")
    return (rows.join(bounded_broadcast(meta), "indicator_id", "left")
            .select("region_code", "indicator_id", "indicator_code", "source_table_id", "year", "value"))


@checks_sizes_once
def latest_indicators_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return latest_indicators(facts_of(spark, folder), t.indicators)


@checks_sizes_once
def ordered_category_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Care recipients of the benchmark city by care level in the office's order."""
    rows = facts_of(spark, folder).filter(
        F.col("indicator_id").isin(CARE_INDICATORS) & (F.col("region_code") == BENCHMARK_CITY))
    w = Window.partitionBy("indicator_id", "year").orderBy(
        topk.order_by_list(F.col("category"), CARE_ORDER), F.col("category"))
    return rows.select("indicator_id", "year", "category", F.row_number().over(w).alias("position"), "value")


@checks_sizes_once
def region_level_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Facts and distinct regions per indicator and region level."""
    f = facts_of(spark, folder).withColumn("level", region_level(F.col("region_code")))
    return f.groupBy("indicator_id", "level").agg(F.count(F.lit(1)).alias("facts"),
                                                  F.count_distinct("region_code").alias("regions"))


def dense_panel(facts: DataFrame, regions: DataFrame, years: list[int], measures: dict[str, int]) -> DataFrame:
    """Every region x year pair with the total of each measure, null where missing.

    Each region row is expanded to the listed years and the pivoted facts are
    joined to that grid, never the facts to themselves.
    """
    ind = F.col("indicator_id")
    wide = (facts.filter(F.col("is_total") & ind.isin(list(measures.values())) & F.col("year").isin(years))
            .groupBy("region_code", "year")
            .agg(*[F.max(F.when(ind == i, F.col("value"))).alias(n) for n, i in measures.items()]))
    grid = regions.select("region_code", F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
    return grid.join(wide, ["region_code", "year"], "left")


@checks_sizes_once
def region_year_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Active districts x 2015-2023 with registrations, deregistrations and net."""
    t = Tables(spark, folder)
    regions = (t.geography.filter((F.col("region_type") == "district") & F.col("is_active"))
               .select(strip_ws(F.col("region_code")).alias("region_code")).distinct())
    panel = dense_panel(facts_of(spark, folder), regions, list(range(2015, 2024)),
                        {"registrations": REGISTRATIONS, "deregistrations": DEREGISTRATIONS})
    return panel.select("region_code", "year", "registrations", "deregistrations",
                        (F.col("registrations") - F.col("deregistrations")).alias("net"))


def region_group_comparison(facts: DataFrame, geography: DataFrame, indicator: int) -> DataFrame:
    """Member count, sum and mean per named, possibly overlapping, region group and year."""
    districts = geography.filter(F.col("region_type") == "district").select(
        strip_ws(F.col("region_code")).alias("region_code"),
        F.coalesce("ruhr_area", F.lit(False)).alias("ruhr"),
        F.coalesce("lower_rhine_region", F.lit(False)).alias("lower_rhine"))
    groups = F.filter(F.array(F.when(F.col("ruhr"), F.lit("ruhr")),
                              F.when(F.col("lower_rhine"), F.lit("lower_rhine")),
                              F.lit("all_districts")), lambda g: g.isNotNull())
    membership = districts.select("region_code", F.explode(groups).alias("group_name")).distinct()
    rows = facts.filter(F.col("is_total") & (F.col("indicator_id") == indicator))
    return (rows.join(bounded_broadcast(membership), "region_code")
            .groupBy("group_name", "year")
            .agg(F.count(F.lit(1)).alias("members"), F.sum("value").alias("total"))
            .withColumn("mean", F.col("total").cast("double") / F.col("members")))


@checks_sizes_once
def region_group_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    """District GDP for the ruhr, lower-rhine and all-district groups."""
    t = Tables(spark, folder)
    return region_group_comparison(facts_of(spark, folder), t.geography, GDP)


@checks_sizes_once
def top_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten districts with the highest GDP in each year."""
    rows = facts_of(spark, folder).filter(
        F.col("is_total") & (F.col("indicator_id") == GDP) & is_district(F.col("region_code")))
    top = topk.top_k_per_group(rows, ["year"], [F.col("value").desc(), F.col("region_code")], 10)
    return top.select("year", "position", "region_code", "value")


@checks_sizes_once
def top_movers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty regions with the largest absolute change in employees 2015-2023 (from 1,000)."""
    year = F.col("year")
    rows = facts_of(spark, folder).filter(
        F.col("is_total") & (F.col("indicator_id") == EMPLOYEES_AT_WORKPLACE) & year.isin(2015, 2023))
    wide = (rows.groupBy("region_code")
            .agg(F.max(F.when(year == 2015, F.col("value"))).alias("value_2015"),
                 F.max(F.when(year == 2023, F.col("value"))).alias("value_2023"))
            .filter(F.col("value_2015").isNotNull() & F.col("value_2023").isNotNull()
                    & (F.col("value_2015") >= 1000)))
    change = F.col("value_2023") - F.col("value_2015")
    wide = wide.select("region_code", "value_2015", "value_2023", change.alias("change"),
                       pct(change, "value_2015").alias("change_pct"))
    top = topk.top_k(wide, [F.abs("change").desc(), F.col("region_code")], 20)
    return top.select("position", "region_code", "value_2015", "value_2023", "change", "change_pct")


@checks_sizes_once
def top_series_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Full history of the five sectors with the highest mean employment in each region."""
    parts = facts_of(spark, folder).filter(
        (F.col("indicator_id") == EMPLOYEES_BY_SECTOR) & plain_breakdowns() & category_has_key("sector"))
    means = parts.groupBy("region_code", "category").agg(F.avg("value").alias("_mean"))
    kept = topk.top_k_per_group(means, ["region_code"], [F.col("_mean").desc(), F.col("category")], k,
                                position="sector_rank").drop("_mean")
    return (parts.join(kept, ["region_code", "category"])
            .select("region_code", "category", "sector_rank", "year", "value"))


@checks_sizes_once
def latest_period_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total rows of each indicator's newest year."""
    rows = facts_of(spark, folder).filter(F.col("is_total"))
    return topk.latest_period(rows, ["indicator_id"]).select("indicator_id", "region_code", "year", "value")


@checks_sizes_once
def recent_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total rows of the last three distinct years of each indicator."""
    rows = facts_of(spark, folder).filter(F.col("is_total"))
    return topk.recent_periods(rows, ["indicator_id"], 3).select("indicator_id", "region_code", "year", "value")


def catalog_counts(facts: DataFrame, indicators: DataFrame) -> DataFrame:
    """Fact count, regions and year range for every catalogue indicator, zero when none."""
    counts = (facts.groupBy("indicator_id")
              .agg(F.count(F.lit(1)).alias("facts"), F.count_distinct("region_code").alias("regions"),
                   F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    return (indicators.select("indicator_id", "indicator_code", "indicator_name", "is_active")
            .join(counts, "indicator_id", "left")
            .select("indicator_id", "indicator_code", "indicator_name", "is_active",
                    F.coalesce("facts", F.lit(0)).alias("facts"),
                    F.coalesce("regions", F.lit(0)).alias("regions"), "first_year", "last_year"))


@checks_sizes_once
def catalog_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalog_counts(facts_of(spark, folder), t.indicators)


def export_series(facts: DataFrame, geography: DataFrame, indicator: int) -> DataFrame:
    """One indicator's total series for every region, with names and notes."""
    rows = facts.filter(F.col("is_total") & (F.col("indicator_id") == indicator))
    return (rows.join(bounded_broadcast(region_names(geography)), "region_code", "left")
            .select("region_code", "region_name", "year", "value", "notes"))


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a UTF-8 CSV with a header row to the folder ``path``."""
    df.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)


@checks_sizes_once
def export_indicator_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Establishments by size (totals) of every region, as written to a CSV export."""
    t = Tables(spark, folder)
    return export_series(facts_of(spark, folder), t.geography, 22)


# Eight block characters of rising height for text sparklines.
SPARK_BLOCKS = "▁▂▃▄▅▆▇█"


def sparkline(points: F.Column) -> F.Column:
    """A text chart of an array of ``(year, value)`` structs, scaled between its minimum and maximum."""
    ordered = F.array_sort(points)
    values = F.transform(ordered, lambda p: p["value"].cast("double"))
    lo, hi = F.array_min(values), F.array_max(values)
    span = F.when(hi > lo, hi - lo)

    def level(v):
        return F.coalesce(F.floor((v - lo) / span * 7.999).cast("int"), F.lit(3))

    chars = F.transform(values, lambda v: F.substring(F.lit(SPARK_BLOCKS), level(v) + 1, 1))
    return F.array_join(chars, "")


def sector_employment_report(facts: DataFrame, region: str, indicator: int = EMPLOYEES_BY_SECTOR) -> DataFrame:
    """Per sector of one region: summary statistics, changes, peak year, latest share and a chart.

    Each sector's history (at most one point per year) is gathered into an
    array, so every figure comes from one grouped pass over the region's rows.
    """
    rows = facts.filter((F.col("region_code") == region) & (F.col("indicator_id") == indicator)
                        & plain_breakdowns())
    totals = (rows.filter(F.col("is_total"))
              .select("year", F.col("value").alias("_total")))
    parts = rows.filter(category_has_key("sector")).join(totals, "year", "left")
    agg = parts.groupBy("region_code", "category").agg(
        F.count(F.lit(1)).alias("points"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("value", "year").alias("first_value"), F.max_by("value", "year").alias("last_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg(F.col("value").cast("double")).alias("mean"),
        F.max_by("year", F.struct("value", "year")).alias("peak_year"),
        F.max_by(pct("value", "_total"), "year").alias("latest_share_pct"),
        F.collect_list(F.struct("year", "value")).alias("_points"))
    change = F.col("last_value") - F.col("first_value")
    years = F.col("last_year") - F.col("first_year")
    cagr = F.when((years > 0) & (F.col("first_value") > 0) & (F.col("last_value") >= 0),
                  (F.pow(F.col("last_value").cast("double") / F.col("first_value").cast("double"),
                         F.lit(1.0) / years) - 1) * 100)
    return agg.select(
        "region_code", "category", "points", "first_year", "last_year", "first_value", "last_value",
        change.alias("change"), pct(change, "first_value").alias("change_pct"), cagr.alias("cagr_pct"),
        "min_value", "max_value", "mean", "peak_year", "latest_share_pct",
        sparkline(F.col("_points")).alias("chart"))


# The report's city: the municipality of the benchmark urban district.
REPORT_REGION = "05112000"


@checks_sizes_once
def sector_employment_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The city report on employment by sector for the benchmark city."""
    return sector_employment_report(facts_of(spark, folder), REPORT_REGION)
