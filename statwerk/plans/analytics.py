"""Named panel-analysis jobs over the canonical facts.

Each ``*_job(spark, folder)`` reads the warehouse tables of ``folder``, builds
the canonical facts and returns the analysis as a DataFrame. The parameters
(years, indicators, regions) are the defaults of the standard reports; the
operators in :mod:`statwerk.operators.panel` accept any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statwerk.model import SERIES_KEY
from statwerk.operators import panel
from statwerk.plans.inputs import facts_of
from statwerk.tables import Tables
from statwerk.operators.dims import checks_sizes_once

# Indicator ids of the catalogue used by the standard reports.
POPULATION_BY_AGE = 1
EMPLOYEES_AT_WORKPLACE = 9
EMPLOYEES_BY_SECTOR = 17
UNEMPLOYED = 18
CONSTRUCTION_EMPLOYEES = 20
REGISTRATIONS, DEREGISTRATIONS = 24, 25
COMPENSATION_REGIONAL = 26
GDP = 29
COMPENSATION_STATE = 41
TAXPAYERS_BY_BRACKET, INCOME_BY_BRACKET, TAX_BY_BRACKET = 59, 60, 61
PHYSICIANS = 83
HOSPITALS, BEDS = 84, 85
EMPLOYMENT_STATUS = 87
COMMUTERS_IN, COMMUTERS_OUT = 101, 102

BENCHMARK_CITY = "05112"


@checks_sizes_once
def endpoint_change_job(spark: SparkSession, folder: str, start: int = 2015, end: int = 2023) -> DataFrame:
    """Change of every series between a start and an end year."""
    return panel.endpoint_change(facts_of(spark, folder), start, end)


@checks_sizes_once
def shock_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fall into and recovery from the 2009 downturn for every total series."""
    return panel.shock_impact(facts_of(spark, folder), 2008, 2009, 2011)


@checks_sizes_once
def baseline_deviation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Business registrations and deregistrations against their 2015-2019 mean."""
    phases = [("baseline", 2015, 2019), ("shock", 2020, 2021), ("recovery", 2022, None)]
    return panel.baseline_deviation(facts_of(spark, folder), [REGISTRATIONS, DEREGISTRATIONS],
                                    2015, 2019, phases)


@checks_sizes_once
def period_average_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each total series over three decades of unequal coverage."""
    periods = [("p1995_2004", 1995, 2004), ("p2005_2014", 2005, 2014), ("p2015_2024", 2015, 2024)]
    return panel.period_average(facts_of(spark, folder), periods)


@checks_sizes_once
def benchmark_gap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each district against the district mean and the benchmark city."""
    return panel.benchmark_gap(facts_of(spark, folder), BENCHMARK_CITY)


@checks_sizes_once
def gender_gap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Male against female values of physicians and employment status."""
    out = panel.group_gap(facts_of(spark, folder), [PHYSICIANS, EMPLOYMENT_STATUS], "gender",
                          "male", "female", "male", "female")
    return out.select("region_code", "year", "indicator_id", "nationality", "category", "male", "female",
                      "gap", "gap_pct", "ratio")


@checks_sizes_once
def share_shift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sector shares of employment in 2010 and 2023."""
    return panel.share_shift(facts_of(spark, folder), EMPLOYEES_BY_SECTOR, "sector", 2010, 2023)


@checks_sizes_once
def growth_differential_job(spark: SparkSession, folder: str) -> DataFrame:
    """Construction employment growth against all employees, 2011 to 2024."""
    return panel.growth_differential(facts_of(spark, folder), CONSTRUCTION_EMPLOYEES,
                                     EMPLOYEES_AT_WORKPLACE, 2011, 2024)


@checks_sizes_once
def bracket_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Taxpayers in low (brackets 1-3) and high (9-13) income brackets."""
    low = [f"bracket:{i:02d}" for i in range(1, 4)]
    high = [f"bracket:{i:02d}" for i in range(9, 14)]
    return panel.bracket_share(facts_of(spark, folder), TAXPAYERS_BY_BRACKET, low, high)


@checks_sizes_once
def tax_bracket_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Taxpayers, income and tax per income bracket."""
    return panel.bracket_summary(facts_of(spark, folder), TAXPAYERS_BY_BRACKET, INCOME_BY_BRACKET,
                                 TAX_BY_BRACKET)


@checks_sizes_once
def business_entry_exit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Net business formation and churn per region and year."""
    return panel.entry_exit(facts_of(spark, folder), REGISTRATIONS, DEREGISTRATIONS)


@checks_sizes_once
def business_formation_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """New-business share, net relocation and succession share per region and year."""
    return panel.formation_mix(facts_of(spark, folder), REGISTRATIONS, DEREGISTRATIONS)


@checks_sizes_once
def commuter_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Commuter in/out balance with job-center band and rank by net."""
    return panel.flow_balance(facts_of(spark, folder), COMMUTERS_IN, COMMUTERS_OUT)


# Age bands of the population table grouped into three life stages.
AGE_GROUPS = {
    "under_18": ["0-6", "6-15", "15-18"],
    "working_age": ["18-25", "25-30", "30-40", "40-50", "50-65"],
    "over_65": ["65-75", "75+"],
}


@checks_sizes_once
def composition_percentages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Age structure: percent of population under 18, 18 to 64 and 65 plus."""
    return panel.composition(facts_of(spark, folder), POPULATION_BY_AGE, "age_group", AGE_GROUPS)


# Operator types of hospitals.
HOSPITAL_OPERATORS = ["operator:public", "operator:private", "operator:nonprofit"]


@checks_sizes_once
def category_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hospitals and beds per operator type."""
    return panel.category_profile(facts_of(spark, folder), HOSPITALS, BEDS, HOSPITAL_OPERATORS,
                                  "hospitals", "beds", "beds_per_hospital")


@checks_sizes_once
def series_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every series."""
    return panel.series_summary(facts_of(spark, folder))


@checks_sizes_once
def linear_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of every total series."""
    return panel.linear_trend(facts_of(spark, folder))


@checks_sizes_once
def roll_up_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    """District totals of additive indicators summed to administrative districts and the state."""
    t = Tables(spark, folder)
    return panel.roll_up_regions(facts_of(spark, folder), t.indicators)


@checks_sizes_once
def period_change_job(spark: SparkSession, folder: str) -> DataFrame:
    """Change of every fact against the previous row of its series."""
    out = panel.period_change(facts_of(spark, folder))
    return out.select("region_code", "year", "indicator_id", "gender", "nationality", "age_group",
                      "migration_background", "category", "value", "prev_year", "prev_value",
                      "change", "change_pct")


@checks_sizes_once
def derived_change_job(spark: SparkSession, folder: str) -> DataFrame:
    """Year-on-year change of the labour share (compensation over GDP)."""
    return panel.derived_change(facts_of(spark, folder), COMPENSATION_STATE, GDP, "labour_share")


@checks_sizes_once
def direction_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of growth, decline and no change per total series."""
    return panel.direction_counts(facts_of(spark, folder))


@checks_sizes_once
def peak_period_job(spark: SparkSession, folder: str) -> DataFrame:
    """Years of each total series' maximum and minimum."""
    return panel.peak_period(facts_of(spark, folder))


@checks_sizes_once
def rank_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    """District ranks by GDP, employees and unemployed per year."""
    return panel.rank_regions(facts_of(spark, folder),
                              {"gdp": GDP, "employees": EMPLOYEES_AT_WORKPLACE, "unemployed": UNEMPLOYED})


@checks_sizes_once
def latest_per_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' own newest fact."""
    out = panel.latest_per_series(facts_of(spark, folder))
    return out.select(*SERIES_KEY, "year", "value")


@checks_sizes_once
def share_of_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each sector's share of the sum of the sector parts present."""
    return panel.share_of_sum(facts_of(spark, folder), EMPLOYEES_BY_SECTOR, "sector")


@checks_sizes_once
def share_of_reported_total_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each sector's employees as a percent of the published total."""
    return panel.share_of_reported_total(facts_of(spark, folder), EMPLOYEES_BY_SECTOR, "sector")


@checks_sizes_once
def share_of_parent_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each district's share of all districts' employees at place of work."""
    return panel.share_of_parent(facts_of(spark, folder), EMPLOYEES_AT_WORKPLACE)


@checks_sizes_once
def describe_indicator_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of district totals per indicator and year."""
    from statwerk.functions.codes import is_district
    rows = facts_of(spark, folder).filter(F.col("is_total") & is_district(F.col("region_code")))
    out = panel.describe_values(rows, ["indicator_id", "year"])
    return out.select("indicator_id", "year", "n", "total", "min_value", "max_value", "mean", "stddev")


@checks_sizes_once
def pivot_region_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Registered unemployed per district with one column per year 2015-2024."""
    from statwerk.functions.codes import is_district
    rows = facts_of(spark, folder).filter(
        F.col("is_total") & (F.col("indicator_id") == UNEMPLOYED) & is_district(F.col("region_code")))
    return panel.pivot_years(rows, ["region_code"], list(range(2015, 2025)))


# Derived ratio indicators: name -> (formula over indicator ids, display digits).
NAMED_RATIOS = {
    "labour_share": ("100*[41]/[29]", 1),
    "motorway_share": ("100*[63]/[62]", 2),
    "effective_tax_rate": ("100*[58]/[57]", 2),
    "income_per_taxpayer": ("[57]/[56]", 2),
    "tax_per_taxpayer": ("[58]/[56]", 2),
    "home_care_share": ("100*[75]/[72]", 2),
    "institutional_care_share": ("100*([73]+[74])/[72]", 2),
    "beds_per_hospital": ("[85]/[84]", 1),
}


@checks_sizes_once
def named_ratios_job(spark: SparkSession, folder: str) -> DataFrame:
    """Derived ratio indicators per region and year."""
    return panel.named_ratios(facts_of(spark, folder), NAMED_RATIOS)


@checks_sizes_once
def reconcile_compensation_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Regional against state accounts of employee compensation; agreement below 100."""
    ind = F.col("indicator_id")
    wide = (facts_of(spark, folder).filter(F.col("is_total") & ind.isin(COMPENSATION_REGIONAL, COMPENSATION_STATE))
            .groupBy("region_code", "year")
            .agg(F.max(F.when(ind == COMPENSATION_REGIONAL, F.col("value"))).alias("regional"),
                 F.max(F.when(ind == COMPENSATION_STATE, F.col("value"))).alias("state"))
            .dropna(subset=["regional", "state"]))
    gap = F.col("state") - F.col("regional")
    from statwerk.operators.common import pct
    return wide.select("region_code", "year", "regional", "state", gap.alias("gap"),
                       pct(gap, "regional").alias("gap_pct"), (F.abs(gap) < 100).alias("agree"))
