"""Regional studies: labour market areas, shift-share, outliers and ratios between breakdowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statwerk.functions.codes import clean_region_code
from statwerk.functions.text import clean_line, field, split_fields, strip_ws
from statwerk.model import FACT_KEY, TOTAL
from statwerk.operators import panel
from statwerk.operators.common import attach_group_stats, category_has_key, pct, plain_breakdowns, ratio, value_in
from statwerk.operators.components import connected_components
from statwerk.operators.dims import bounded_broadcast, checks_sizes_once
from statwerk.operators.network import place_weights
from statwerk.plans.datasets import ingest_all_exports
from statwerk.plans.inputs import facts_of
from statwerk.sources import commuters as cm
from statwerk.tables import Tables

EMPLOYEES = 17
NOTIFICATIONS = {
    "registrations": (24, "registration", ["new", "founding", "move_in", "takeover"]),
    "deregistrations": (25, "deregistration", ["closure", "est_closure", "move_out", "handover"]),
}


def commuter_flows(lines: DataFrame, geography: DataFrame) -> DataFrame:
    """Commuters between each home and workplace, as reported by the files of either place."""
    files = cm.commuter_files(lines).where("year is not null and direction != 'unknown'").select(
        "file_path", "year", "direction")
    rows = (lines.where(F.col("line_no") > cm.HEADER_LINE)
            .select("file_path", "line_no", split_fields(clean_line(F.col("line"))).alias("f"))
            .where(F.size("f") >= cm.ROW_FIELDS))
    rows = rows.select("file_path", "line_no", clean_region_code(field(F.col("f"), 1)).alias("place"),
                       strip_ws(field(F.col("f"), 3)).alias("other"), cm.count_value(field(F.col("f"), 4)).alias("total"))
    places = geography.select(strip_ws(F.col("region_code")).alias("place")).distinct()
    rows = (rows.where("other not in ('0', '') and total is not null")
            .join(bounded_broadcast(places), "place", "left_semi").join(files, "file_path"))
    incoming = F.col("direction") == "incoming"
    latest = F.struct("file_path", "line_no")
    out = (rows.groupBy(F.when(incoming, F.col("other")).otherwise(F.col("place")).alias("home"),
                        F.when(incoming, F.col("place")).otherwise(F.col("other")).alias("workplace"), "year")
           .agg(F.max_by("total", F.when(incoming, latest)).cast("bigint").alias("reported_by_workplace"),
                F.max_by("total", F.when(~incoming, latest)).cast("bigint").alias("reported_by_home")))
    return out.withColumn("difference", F.col("reported_by_workplace") - F.col("reported_by_home"))


def labour_market_areas(flows: DataFrame) -> DataFrame:
    """Regions joined by the main flow of each home, per year; an area is named by its smallest region."""
    size = F.greatest("reported_by_workplace", "reported_by_home")
    main = (flows.where("home != workplace").groupBy("year", "home")
            .agg(F.min(F.struct((-size).alias("size"), "workplace")).alias("m"))
            .select("year", "home", F.col("m.workplace").alias("main_workplace")))
    links = main.select(*[F.format_string("%04d|%s", "year", c).alias(c) for c in ("home", "main_workplace")])
    joined = connected_components(links, "home", "main_workplace")
    regions = joined.select(F.substring("node", 1, 4).cast("int").alias("year"), F.substring("node", 6, 99).alias("region_code"),
                            F.substring("component", 6, 99).alias("area"))
    regions = attach_group_stats(regions, ["year", "area"], F.count("*").alias("regions"))
    return (regions.join(main.withColumnRenamed("home", "region_code"), ["year", "region_code"], "left")
            .select("year", "region_code", "area", "regions", "main_workplace"))


def notification_crosstab(facts: DataFrame) -> DataFrame:
    """Business registrations and deregistrations by type, gaps as zero, with row totals."""
    rows = facts.where(plain_breakdowns())
    listed, cells, sums = F.lit(False), [], {}
    for total, (indicator, key, types) in NOTIFICATIONS.items():
        own = F.col("indicator_id") == indicator
        listed = listed | own & F.col("category").isin([f"{key}:{t}" for t in types])
        cells += [F.coalesce(value_in(own & (F.col("category") == f"{key}:{t}")), F.lit(0)).cast("decimal(20,4)").alias(t)
                  for t in types]
        sums[total] = sum((F.col(t).cast("decimal(30,4)") for t in types), F.lit(0)).cast("decimal(30,4)")
    out = rows.where(listed).groupBy("region_code", "year").agg(*cells).withColumns(sums)
    return out.select("region_code", "year", *[c for n, (_, _, types) in NOTIFICATIONS.items() for c in (*types, n)])


def shift_share(facts: DataFrame, start: int = 2010, end: int = 2023) -> DataFrame:
    """Employment change of each municipality and sector, split into overall growth, sector mix and local performance."""
    a, b = f"value_{start}", f"value_{end}"
    pairs = (facts.where((F.col("indicator_id") == EMPLOYEES) & (F.length("region_code") == 8) & plain_breakdowns()
                         & category_has_key("sector") & F.col("year").isin(start, end))
             .groupBy("region_code", "category")
             .agg(value_in(F.col("year") == start).alias(a), value_in(F.col("year") == end).alias(b))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull()))
    sectors = pairs.groupBy("category").agg(F.sum(a).alias("_a"), F.sum(b).alias("_b"))

    def growth(before: Column, after: Column) -> Column:
        return ratio(after - before, before)

    every = Window.partitionBy()  # one row for each sector
    rates = sectors.select("category", growth(F.col("_a"), F.col("_b")).alias("_s"),
                           growth(F.sum("_a").over(every), F.sum("_b").over(every)).alias("_g"))
    effects = {"growth_effect": F.col(a) * F.col("_g"), "mix_effect": F.col(a) * (F.col("_s") - F.col("_g")),
               "local_effect": F.col(b) - F.col(a) * (1 + F.col("_s"))}
    return pairs.join(rates, "category").select(
        "region_code", "category", a, b, *[F.round(e, 2).cast("decimal(20,2)").alias(n) for n, e in effects.items()])


def series_outliers(changes: DataFrame, least: int = 5, spreads: float = 5.0, points: float = 10.0) -> DataFrame:
    """Changes far outside the usual change of their series, by medians that outliers don't move."""
    # A series is one region's figures over the years, few enough for a window, and already together for its changes.
    series = Window.partitionBy(*[c for c in FACT_KEY if c != "year"])
    rows = changes.where("change_pct is not null").withColumns({
        "_n": F.count("*").over(series), "usual_change_pct": F.median("change_pct").over(series)})
    rows = rows.where(F.col("_n") >= least).withColumn("distance", F.abs(F.col("change_pct") - F.col("usual_change_pct")))
    rows = rows.withColumn("usual_spread", F.median("distance").over(series))
    return rows.where((F.col("distance") > spreads * F.col("usual_spread")) & (F.col("distance") > points)).select(
        *FACT_KEY, "value", "prev_year", "prev_value", "change_pct", "usual_change_pct", "usual_spread", "distance")


def breakdown_ratios(facts: DataFrame) -> DataFrame:
    """Ratios that need a breakdown or a second total, in percent."""
    def one(indicator: int, **breakdown: str) -> Column:
        cond = F.col("indicator_id") == indicator
        for c in ("gender", "nationality", "age_group", "category"):
            cond &= F.col(c) == breakdown.get(c, TOTAL)
        return value_in(cond)

    pairs = {"micro_firm_share": (one(22, category="size:0_10"), one(22)),
             "female_physician_share": (one(83, gender="female"), one(83)),
             "nursing_home_occupancy": (one(82), one(80)),
             "employment_rate": (one(86, category="employment_status:employed"), one(86, category="employment_status:population"))}
    found = (facts.where(F.col("indicator_id").isin(22, 80, 82, 83, 86))
             .groupBy("region_code", "year", F.col("migration_background").alias("population_group"))
             .agg(F.array(*[F.struct(F.lit(n).alias("ratio_name"), a.alias("a"), b.alias("b"))
                            for n, (a, b) in pairs.items()]).alias("pairs"))
             .select("region_code", "year", "population_group", F.inline("pairs")).where("a is not null and b is not null"))
    return found.where((F.col("population_group") == TOTAL) | (F.col("ratio_name") == "employment_rate")).select(
        "ratio_name", "population_group", "region_code", "year", pct("a", "b").alias("value"))


def upsert_catalogue(indicators: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The catalogue after the delivered definitions with an ``action`` per row, and the rejected changes."""
    columns = [c for c in indicators.columns if c != "indicator_id"]
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in (
        "indicator_code", "indicator_name", "indicator_category")]))
    checked = changes.withColumn("reason", F.when(F.size(missing) > 0, F.concat(F.lit("missing "), F.array_join(missing, ", "))))
    new = (checked.where("reason is null").groupBy("indicator_id")
           .agg(F.max_by(F.struct(*columns), F.struct("delivered_at", "change_id")).alias("new")))
    old = indicators.select("indicator_id", F.struct(*columns).alias("old"))
    same = F.lit(True)
    for c in columns:
        same &= F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    action = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull() | same, "unchanged").otherwise("updated"))
    merged = old.join(new, "indicator_id", "full").select(
        "indicator_id", *[F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
                          for c in columns], action.alias("action"))
    return merged, checked.where("reason is not null")


def write_catalogue(indicators: DataFrame, changes: DataFrame, path: str) -> None:
    """Write the new catalogue version and the rejected changes to the new folder ``path``."""
    catalogue, rejected = upsert_catalogue(indicators, changes)
    updated = F.when(F.col("action") != "unchanged", F.current_timestamp())
    catalogue.withColumn("updated_at", updated).write.parquet(f"{path}/catalogue")
    rejected.write.parquet(f"{path}/rejected")


@checks_sizes_once
def commuter_flow_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Commuters between every pair of home and workplace, both reports side by side."""
    t = Tables(spark, folder)
    return commuter_flows(t.commuter_lines, t.geography)


@checks_sizes_once
def labour_market_areas_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labour market areas of every year."""
    t = Tables(spark, folder)
    return labour_market_areas(commuter_flows(t.commuter_lines, t.geography))


@checks_sizes_once
def notification_crosstab_job(spark: SparkSession, folder: str) -> DataFrame:
    """Business registrations and deregistrations by type for every region and year."""
    return notification_crosstab(facts_of(spark, folder))


@checks_sizes_once
def shift_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shift-share analysis of municipal employment between 2010 and 2023."""
    return shift_share(facts_of(spark, folder))


@checks_sizes_once
def series_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly values whose change is unusual for their series."""
    return series_outliers(panel.period_change(facts_of(spark, folder)))


def _with_exports(spark: SparkSession, folder: str, indicators: list[int]) -> DataFrame:
    """The stored facts of some indicators, updated by the facts of all exports."""
    t = Tables(spark, folder)
    exports = ingest_all_exports(t.export_lines.unionByName(t.office_exports), t.geography)[0]
    both = facts_of(spark, folder).select(*FACT_KEY, "value", F.lit(0).alias("_new")).unionByName(
        exports.select(*FACT_KEY, "value", F.lit(1).alias("_new")))
    return both.where(F.col("indicator_id").isin(indicators)).groupBy(*FACT_KEY).agg(F.max_by("value", "_new").alias("value"))


@checks_sizes_once
def breakdown_ratios_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ratios over the stored facts, updated by the facts of all exports."""
    return breakdown_ratios(_with_exports(spark, folder, [22, 80, 82, 83, 86]))


#: Ratios of two totals: factor, dividend and divisor.
TOTAL_RATIOS = {
    "manufacturing_compensation_share": (100, 43, 41), "services_compensation_share": (100, 47, 41),
    "manufacturing_value_share": (100, 33, 31), "services_value_share": (100, 37, 31), "construction_share": (100, 20, 21),
    "foreign_share": (100, 71, 67), "outpatient_share": (100, 76, 72), "staff_per_service": (1, 78, 77),
    "services_per_10000_recipients": (10_000, 77, 76), "places_per_home": (1, 80, 79), "staff_per_place": (1, 81, 80),
}
RESIDENTS = 82


def care_and_sector_ratios(facts: DataFrame) -> DataFrame:
    """Ratios on care supply, foreign residents and branches, for regions and years that have both figures."""
    def one(indicator: int, category: str = TOTAL) -> Column:
        return value_in((F.col("indicator_id") == indicator) & (F.col("category") == category)).cast("double")

    full, partial = one(RESIDENTS, "care_type:full"), one(RESIDENTS, "care_type:partial")
    parts = {n: (factor, one(a), one(b)) for n, (factor, a, b) in TOTAL_RATIOS.items()}
    parts["partial_inpatient_share"] = (100, partial, full + partial)
    found = facts.where(plain_breakdowns()).groupBy("region_code", "year").agg(F.array(*[
        F.struct(F.lit(n).alias("ratio_name"), (a * factor).alias("a"), b.alias("b")) for n, (factor, a, b) in parts.items()]).alias("r"))
    return (found.select("region_code", "year", F.inline("r")).where("a is not null and b is not null")
            .select("ratio_name", "region_code", "year", ratio("a", "b").alias("value")))


@checks_sizes_once
def care_and_sector_ratios_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ratios on care supply, foreign population and economic sectors that regional reports use."""
    wanted = sorted({RESIDENTS, *[i for _, *both in TOTAL_RATIOS.values() for i in both]})
    return care_and_sector_ratios(_with_exports(spark, folder, wanted))


def upsert_indicator_catalogue_job(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator catalogue after all delivered definitions."""
    t = Tables(spark, folder)
    return upsert_catalogue(t.indicators, t.indicator_changes)[0]


@checks_sizes_once
def commuter_network_weight_job(spark: SparkSession, folder: str) -> DataFrame:
    """The pull of every place in the commuter network of each year."""
    t = Tables(spark, folder)
    flows = commuter_flows(t.commuter_lines, t.geography).select(
        "year", "home", "workplace", F.greatest("reported_by_workplace", "reported_by_home").alias("size"))
    return place_weights(flows.where("home != workplace and size > 0"))
