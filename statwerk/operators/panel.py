"""Panel analytics over canonical facts: changes, shares, gaps, ratios and profiles.

Every operator takes canonical facts (see :mod:`statwerk.operators.facts`) and
returns a DataFrame. Two-year comparisons are written as one conditional
aggregate (a one-pass pivot) instead of a self-join, so each needs a single
shuffle on its output key with partial aggregation before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statwerk.functions.codes import is_district
from statwerk.model import SERIES_KEY, TOTAL
from statwerk.operators.common import (attach_group_stats, category_has_key, dbl, pct,
                                       plain_breakdowns, ratio, totals, value_in)

TOTAL_SERIES = ["region_code", "indicator_id"]


def endpoint_change(facts: DataFrame, start: int, end: int, keys: list[str] = SERIES_KEY) -> DataFrame:
    """Both endpoint values of every series present in both years, the change and the percent change."""
    year = F.col("year")
    wide = (facts.filter(year.isin(start, end))
            .groupBy(*keys)
            .agg(value_in(year == start).alias("start_value"), value_in(year == end).alias("end_value"))
            .filter(F.col("start_value").isNotNull() & F.col("end_value").isNotNull()))
    change = F.col("end_value") - F.col("start_value")
    return wide.select(*keys, "start_value", "end_value", change.alias("change"),
                       pct(change, "start_value").alias("change_pct"))


def shock_impact(facts: DataFrame, before: int, trough: int, after: int) -> DataFrame:
    """Values before, at and after an event; percent fall to the trough and recovery from it."""
    year = F.col("year")
    wide = (totals(facts).filter(year.isin(before, trough, after))
            .groupBy(*TOTAL_SERIES)
            .agg(value_in(year == before).alias("before_value"),
                 value_in(year == trough).alias("trough_value"),
                 value_in(year == after).alias("after_value"))
            .dropna(subset=["before_value", "trough_value", "after_value"]))
    b, t, a = F.col("before_value"), F.col("trough_value"), F.col("after_value")
    return wide.select(*TOTAL_SERIES, "before_value", "trough_value", "after_value",
                       pct(t - b, b).alias("fall_pct"), pct(a - t, t).alias("recovery_pct"),
                       (a >= b).alias("recovered"))


def phase_label(year, phases: list[tuple[str, int, int | None]]):
    """Label a year by the first inclusive ``(name, first, last)`` range containing it."""
    expr = None
    for name, first, last in phases:
        cond = year >= first if last is None else year.between(first, last)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def baseline_deviation(facts: DataFrame, indicators: list[int], base_first: int, base_last: int,
                       phases: list[tuple[str, int, int | None]]) -> DataFrame:
    """Distance of each yearly total from its series' mean over the base years."""
    year = F.col("year")
    rows = totals(facts).filter(F.col("indicator_id").isin(indicators))
    with_base = attach_group_stats(
        rows, TOTAL_SERIES,
        F.avg(F.when(year.between(base_first, base_last), dbl("value"))).alias("base_mean"))
    deviation = dbl("value") - F.col("base_mean")
    return (with_base.filter(F.col("base_mean").isNotNull() & (year >= base_first))
            .select(*TOTAL_SERIES, "year", "value", "base_mean", deviation.alias("deviation"),
                    pct(deviation, "base_mean").alias("deviation_pct"),
                    phase_label(year, phases).alias("phase")))


def period_average(facts: DataFrame, periods: list[tuple[str, int, int]]) -> DataFrame:
    """Points and mean of every total series over named inclusive year ranges."""
    year = F.col("year")
    # A year may fall in several ranges, so each row is repeated per matching range.
    tags = F.filter(F.array(*[F.when(year.between(a, b), F.lit(n)) for n, a, b in periods]),
                    lambda x: x.isNotNull())
    return (totals(facts).withColumn("period", F.explode(tags))
            .groupBy(*TOTAL_SERIES, "period")
            .agg(F.count(F.lit(1)).alias("points"), F.avg(dbl("value")).alias("mean")))


def benchmark_gap(facts: DataFrame, benchmark: str) -> DataFrame:
    """Each district's percent distance from the district mean and from a benchmark region."""
    rows = totals(facts).filter(is_district(F.col("region_code")))
    with_stats = attach_group_stats(
        rows, ["indicator_id", "year"],
        F.avg(dbl("value")).alias("peer_mean"),
        value_in(F.col("region_code") == benchmark).alias("benchmark"))
    v, m, b = F.col("value"), F.col("peer_mean"), F.col("benchmark")
    return with_stats.select(
        "region_code", "indicator_id", "year", "value", "peer_mean",
        pct(dbl(v) - m, m).alias("gap_to_mean_pct"),
        pct(v - b, b).alias("gap_to_benchmark_pct"),
        pct(v, b).alias("share_of_benchmark_pct"))


def group_gap(facts: DataFrame, indicators: list[int], dim: str, a: str, b: str,
              a_name: str, b_name: str) -> DataFrame:
    """``a - b``, the gap in percent of ``b`` and ``a / b`` for two values of one breakdown.

    Rows are paired on every other key column; both must exist.
    """
    from statwerk.model import FACT_KEY
    pair_key = [k for k in FACT_KEY if k != dim]
    d = F.col(dim)
    wide = (facts.filter(F.col("indicator_id").isin(indicators) & d.isin(a, b))
            .groupBy(*pair_key)
            .agg(value_in(d == a).alias(a_name), value_in(d == b).alias(b_name))
            .dropna(subset=[a_name, b_name]))
    gap = F.col(a_name) - F.col(b_name)
    return wide.select(*pair_key, a_name, b_name, gap.alias("gap"),
                       pct(gap, b_name).alias("gap_pct"), ratio(a_name, b_name).alias("ratio"))


def share_shift(facts: DataFrame, indicator: int, key: str, start: int, end: int) -> DataFrame:
    """Each category's level and share of the reported total in two years, and the change."""
    year = F.col("year")
    rows = facts.filter((F.col("indicator_id") == indicator) & year.isin(start, end))
    parts = (rows.filter(plain_breakdowns() & category_has_key(key))
             .groupBy("region_code", "category")
             .agg(value_in(year == start).alias(f"value_{start}"), value_in(year == end).alias(f"value_{end}")))
    tots = (totals(rows).groupBy("region_code")
            .agg(value_in(year == start).alias("total_start"), value_in(year == end).alias("total_end")))
    joined = parts.join(tots, "region_code").dropna(
        subset=[f"value_{start}", f"value_{end}", "total_start", "total_end"])
    s0, s1 = pct(f"value_{start}", "total_start"), pct(f"value_{end}", "total_end")
    return joined.select("region_code", "category", f"value_{start}", f"value_{end}",
                         s0.alias(f"share_{start}"), s1.alias(f"share_{end}"),
                         (s1 - s0).alias("share_change_pp"),
                         (F.col(f"value_{end}") - F.col(f"value_{start}")).alias("value_change"))


def growth_differential(facts: DataFrame, a: int, b: int, start: int, end: int) -> DataFrame:
    """Growth of indicator ``a`` against indicator ``b`` between two years, in percentage points."""
    year, ind = F.col("year"), F.col("indicator_id")
    cols = {f"a_{start}": (a, start), f"a_{end}": (a, end), f"b_{start}": (b, start), f"b_{end}": (b, end)}
    wide = (totals(facts).filter(ind.isin(a, b) & year.isin(start, end))
            .groupBy("region_code")
            .agg(*[value_in((ind == i) & (year == y)).alias(n) for n, (i, y) in cols.items()])
            .dropna(subset=list(cols)))
    ga = pct(F.col(f"a_{end}") - F.col(f"a_{start}"), f"a_{start}")
    gb = pct(F.col(f"b_{end}") - F.col(f"b_{start}"), f"b_{start}")
    return wide.select("region_code", *cols, ga.alias("growth_a"), gb.alias("growth_b"),
                       (ga - gb).alias("differential_pp"))


def bracket_share(facts: DataFrame, indicator: int, low: list[str], high: list[str]) -> DataFrame:
    """Counts in low and high brackets and their share of all brackets per region and year."""
    rows = facts.filter((F.col("indicator_id") == indicator) & F.col("category").rlike(r"^bracket:\d+$"))
    zero = F.lit(0).cast("decimal(30,4)")
    cat = F.col("category")
    agg = (rows.groupBy("region_code", "year")
           .agg(F.sum("value").alias("all_brackets"),
                F.coalesce(F.sum(F.when(cat.isin(low), F.col("value"))), zero).alias("low_count"),
                F.coalesce(F.sum(F.when(cat.isin(high), F.col("value"))), zero).alias("high_count")))
    return agg.select("region_code", "year", "all_brackets", "low_count", "high_count",
                      pct("low_count", "all_brackets").alias("low_share_pct"),
                      pct("high_count", "all_brackets").alias("high_share_pct"))


def bracket_summary(facts: DataFrame, taxpayers: int, income: int, tax: int) -> DataFrame:
    """Taxpayers, income and tax per bracket, mean income and effective tax rate."""
    ind = F.col("indicator_id")
    wide = (facts.filter(ind.isin(taxpayers, income, tax) & F.col("category").startswith("bracket:"))
            .groupBy("region_code", "year", "category")
            .agg(value_in(ind == taxpayers).alias("taxpayers"), value_in(ind == income).alias("income"),
                 value_in(ind == tax).alias("tax"))
            .dropna(subset=["taxpayers", "income", "tax"]))
    return wide.select("region_code", "year", "category", "taxpayers", "income", "tax",
                       (dbl("income") / 1000.0).alias("income_mill_eur"),
                       F.try_divide(F.lit(1000.0) * dbl("income"), dbl("taxpayers")).alias("mean_income_eur"),
                       pct("tax", "income").alias("effective_rate_pct"))


def entry_exit(facts: DataFrame, registrations: int, deregistrations: int) -> DataFrame:
    """Net formation, net percent, churn and registration-to-deregistration ratio."""
    ind = F.col("indicator_id")
    wide = (totals(facts).filter(ind.isin(registrations, deregistrations))
            .groupBy("region_code", "year")
            .agg(value_in(ind == registrations).alias("registrations"),
                 value_in(ind == deregistrations).alias("deregistrations"))
            .dropna(subset=["registrations", "deregistrations"]))
    r, d = F.col("registrations"), F.col("deregistrations")
    return wide.select("region_code", "year", "registrations", "deregistrations", (r - d).alias("net"),
                       pct(r - d, r).alias("net_pct"), pct(d, r + d).alias("churn_pct"),
                       ratio(r, d).alias("ratio"))


def formation_mix(facts: DataFrame, registrations: int, deregistrations: int) -> DataFrame:
    """Share of genuine new businesses, net relocation with its label, succession share."""
    ind, cat = F.col("indicator_id"), F.col("category")

    def part(i, code):
        return value_in((ind == i) & plain_breakdowns() & (cat == code))

    wide = (facts.filter(ind.isin(registrations, deregistrations))
            .groupBy("region_code", "year")
            .agg(value_in((ind == registrations) & F.col("is_total")).alias("registrations"),
                 part(registrations, "registration:new").alias("new"),
                 part(registrations, "registration:founding").alias("founding"),
                 part(registrations, "registration:move_in").alias("move_in"),
                 part(registrations, "registration:takeover").alias("takeover"),
                 part(deregistrations, "deregistration:move_out").alias("move_out"),
                 part(deregistrations, "deregistration:handover").alias("handover"))
            .filter(F.col("registrations").isNotNull()))
    r = F.col("registrations")
    net = F.col("move_in") - F.col("move_out")
    label = F.when(net > 0, F.lit("Net Attractor")).when(net <= 0, F.lit("Net Loser"))
    return wide.select("region_code", "year", "registrations",
                       pct(F.col("new") + F.col("founding"), r).alias("new_share_pct"),
                       pct(F.col("takeover") + F.col("handover"), r).alias("succession_pct"),
                       net.alias("net_relocation"), label.alias("relocation_label"))


# Commuter balance bands: (label, lower bound exclusive) checked in order.
FLOW_BANDS = [("Major Job Center", 50000), ("Job Center", 10000), ("Balanced", -10000),
              ("Bedroom Community", -50000)]
FLOW_BAND_REST = "Major Bedroom Community"


def flow_balance(facts: DataFrame, incoming: int, outgoing: int) -> DataFrame:
    """In, out, net and volume of flows with a band by net and a rank by net within the year."""
    ind = F.col("indicator_id")
    wide = (totals(facts).filter(ind.isin(incoming, outgoing))
            .groupBy("region_code", "year")
            .agg(value_in(ind == incoming).alias("incoming"), value_in(ind == outgoing).alias("outgoing"))
            .dropna(subset=["incoming", "outgoing"]))
    i, o = F.col("incoming"), F.col("outgoing")
    net = i - o
    band = None
    for label, bound in FLOW_BANDS:
        band = F.when(net > bound, F.lit(label)) if band is None else band.when(net > bound, F.lit(label))
    band = band.otherwise(F.lit(FLOW_BAND_REST))
    ranked = (i > 0) & (o > 0)
    out = wide.select("region_code", "year", "incoming", "outgoing", net.alias("net"),
                      (i + o).alias("volume"), pct(net, i).alias("net_pct_of_in"), band.alias("band"),
                      ranked.alias("_ranked"))
    # Ranks are taken among eligible rows only: the window is split by eligibility.
    w = Window.partitionBy("year", "_ranked").orderBy(F.col("net").desc())
    return out.withColumn("net_rank", F.when(F.col("_ranked"), F.rank().over(w))).drop("_ranked")


def composition(facts: DataFrame, indicator: int, dim: str, groups: dict[str, list[str]]) -> DataFrame:
    """Percent of the reported total in each named group of breakdown values."""
    d = F.col(dim)
    rows = facts.filter(F.col("indicator_id") == indicator)
    others = [c for c in ("gender", "nationality", "age_group", "migration_background", "category") if c != dim]
    band_rows = F.lit(True)
    for c in others:
        band_rows = band_rows & (F.col(c) == TOTAL)
    zero = F.lit(0).cast("decimal(30,4)")
    aggs = [value_in(F.col("is_total")).alias("total")]
    for name, members in groups.items():
        aggs.append(F.coalesce(F.sum(F.when(band_rows & d.isin(members), F.col("value"))), zero).alias(name))
    wide = rows.groupBy("region_code", "year").agg(*aggs).filter(F.col("total").isNotNull())
    return wide.select("region_code", "year", "total",
                       *[pct(name, "total").alias(f"pct_{name}") for name in groups])


def category_profile(facts: DataFrame, first: int, second: int, categories: list[str],
                     first_name: str, second_name: str, ratio_name: str) -> DataFrame:
    """Per listed category (total included): both measures, percent of their total rows and their ratio."""
    ind, cat = F.col("indicator_id"), F.col("category")
    rows = facts.filter(ind.isin(first, second) & plain_breakdowns() & cat.isin([TOTAL] + categories))
    wide = (rows.groupBy("region_code", "year", "category")
            .agg(value_in(ind == first).alias(first_name), value_in(ind == second).alias(second_name))
            .dropna(subset=[first_name, second_name]))
    tots = (totals(rows).groupBy("region_code", "year")
            .agg(value_in(ind == first).alias("_t1"), value_in(ind == second).alias("_t2"))
            .dropna(subset=["_t1", "_t2"]))
    return (wide.join(tots, ["region_code", "year"])
            .select("region_code", "year", "category", first_name, second_name,
                    pct(first_name, "_t1").alias(f"pct_{first_name}"),
                    pct(second_name, "_t2").alias(f"pct_{second_name}"),
                    ratio(second_name, first_name).alias(ratio_name)))


def series_summary(facts: DataFrame, keys: list[str] = SERIES_KEY) -> DataFrame:
    """Points, extremes, mean, first and last values and overall change of every series."""
    agg = (facts.groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("points"), F.min("value").alias("min_value"),
                F.max("value").alias("max_value"), F.avg(dbl("value")).alias("mean"),
                F.min("year").alias("first_year"), F.min_by("value", "year").alias("first_value"),
                F.max("year").alias("last_year"), F.max_by("value", "year").alias("last_value")))
    change = F.col("last_value") - F.col("first_value")
    change_pct = F.when((F.col("points") == 1) | (F.col("first_value") == 0), F.lit(0.0)) \
        .otherwise(pct(change, "first_value"))
    return agg.select(*keys, "points", "min_value", "max_value", "mean", "first_year", "first_value",
                      "last_year", "last_value", change.alias("change"), change_pct.alias("change_pct"))


def linear_trend(facts: DataFrame) -> DataFrame:
    """Least-squares line of value on year for every total series with two or more years."""
    y, x = dbl("value"), dbl("year")
    agg = (totals(facts).groupBy(*TOTAL_SERIES)
           .agg(F.count(F.lit(1)).alias("points"), F.count_distinct("year").alias("_years"),
                F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
                F.max("year").alias("_last")))
    return (agg.filter(F.col("_years") >= 2)
            .select(*TOTAL_SERIES, "points", "slope", "intercept",
                    (F.col("intercept") + F.col("slope") * dbl("_last")).alias("fitted_last")))


def roll_up_regions(facts: DataFrame, indicators: DataFrame,
                    levels: list[tuple[str, int]] = (("administrative_district", 3), ("state", 2))) -> DataFrame:
    """Sum district totals of additive indicators up to higher levels by code prefix.

    Published rows of the higher levels are never used; only indicators whose
    aggregation method is ``sum`` are rolled up.
    """
    from statwerk.operators.dims import bounded_broadcast
    additive = indicators.filter(F.lower(F.trim("aggregation_method")) == "sum").select("indicator_id")
    rows = (totals(facts).filter(is_district(F.col("region_code")))
            .join(bounded_broadcast(additive), "indicator_id", "left_semi"))
    parents = F.array(*[F.struct(F.lit(name).alias("level"),
                                 F.substring("region_code", 1, n).alias("parent_code"))
                        for name, n in levels])
    return (rows.select("indicator_id", "year", "value", F.inline(parents))
            .groupBy("indicator_id", "year", "parent_code", "level")
            .agg(F.sum("value").alias("rolled_value"), F.count(F.lit(1)).alias("districts"))
            .select("indicator_id", "year", "parent_code", "level", "rolled_value", "districts"))


def period_change(facts: DataFrame, keys: list[str] = SERIES_KEY) -> DataFrame:
    """Change against the previous row of the series (which may lie several years back)."""
    w = Window.partitionBy(*keys).orderBy("year")
    out = facts.withColumns({"prev_year": F.lag("year").over(w), "prev_value": F.lag("value").over(w)})
    change = F.col("value") - F.col("prev_value")
    return out.withColumns({"change": change, "change_pct": pct(change, "prev_value")})


def derived_change(facts: DataFrame, numerator: int, denominator: int, name: str) -> DataFrame:
    """Year-on-year change of a ratio of two total indicators (in percentage points)."""
    ind = F.col("indicator_id")
    wide = (totals(facts).filter(ind.isin(numerator, denominator))
            .groupBy("region_code", "year")
            .agg(value_in(ind == numerator).alias("_n"), value_in(ind == denominator).alias("_d"))
            .filter(F.col("_n").isNotNull() & F.col("_d").isNotNull() & (F.col("_d") != 0))
            .select("region_code", "year", pct("_n", "_d").alias(name)))
    w = Window.partitionBy("region_code").orderBy("year")
    return wide.select("region_code", "year", name,
                       F.lag("year").over(w).alias("prev_year"),
                       F.lag(name).over(w).alias("prev_share"),
                       (F.col(name) - F.lag(name).over(w)).alias("change_pp"))


def direction_counts(facts: DataFrame) -> DataFrame:
    """Periods of growth, decline and no change in every total series."""
    w = Window.partitionBy(*TOTAL_SERIES).orderBy("year")
    prev = F.lag("value").over(w)
    steps = totals(facts).select(*TOTAL_SERIES, (F.col("value") - prev).alias("_d"))
    d = F.col("_d")
    return (steps.groupBy(*TOTAL_SERIES)
            .agg(F.count(F.lit(1)).alias("points"), F.count(d).alias("comparisons"),
                 F.count_if(d > 0).alias("growth"), F.count_if(d < 0).alias("decline"),
                 F.count_if(d == 0).alias("unchanged")))


def peak_period(facts: DataFrame) -> DataFrame:
    """Year or years of each total series' maximum and minimum, ties included."""
    rows = totals(facts)
    with_ext = attach_group_stats(rows, TOTAL_SERIES, F.max("value").alias("_max"), F.min("value").alias("_min"))
    kinds = F.filter(F.array(F.when(F.col("value") == F.col("_max"), F.lit("max")),
                             F.when(F.col("value") == F.col("_min"), F.lit("min"))),
                     lambda k: k.isNotNull())
    return with_ext.select(*TOTAL_SERIES, F.explode(kinds).alias("kind"), "year", "value")


def rank_regions(facts: DataFrame, metrics: dict[str, int]) -> DataFrame:
    """Independent descending ranks of districts per year, one per metric; ties share a rank."""
    ind = F.col("indicator_id")
    rows = totals(facts).filter(is_district(F.col("region_code")) & ind.isin(list(metrics.values())))
    ranked = rows.withColumn(
        "_rank", F.rank().over(Window.partitionBy("indicator_id", "year").orderBy(F.col("value").desc())))
    aggs = []
    for name, i in metrics.items():
        aggs.append(value_in(ind == i).alias(name))
        aggs.append(F.max(F.when(ind == i, F.col("_rank"))).alias(f"{name}_rank"))
    return ranked.groupBy("region_code", "year").agg(*aggs)


def latest_per_series(facts: DataFrame, keys: list[str] = SERIES_KEY) -> DataFrame:
    """Each series' own newest row."""
    return (facts.groupBy(*keys)
            .agg(F.max("year").alias("year"), F.max_by("value", "year").alias("value")))


def share_of_sum(facts: DataFrame, indicator: int, key: str) -> DataFrame:
    """Each part's share of the sum of the parts present in its region and year."""
    parts = facts.filter((F.col("indicator_id") == indicator) & plain_breakdowns() & category_has_key(key))
    with_sum = attach_group_stats(parts, ["region_code", "year"], F.sum("value").alias("parts_sum"))
    return with_sum.select("region_code", "year", "category", "value", "parts_sum",
                           pct("value", "parts_sum").alias("share_pct"))


def share_of_reported_total(facts: DataFrame, indicator: int, key: str) -> DataFrame:
    """Each part over the published total of its region and year; parts without a total drop out."""
    rows = facts.filter(F.col("indicator_id") == indicator)
    parts = rows.filter(plain_breakdowns() & category_has_key(key))
    tots = totals(rows).select("region_code", "year", F.col("value").alias("total"))
    return (parts.join(tots, ["region_code", "year"])
            .select("region_code", "year", "category", "value", "total",
                    pct("value", "total").alias("share_pct")))


def share_of_parent(facts: DataFrame, indicator: int) -> DataFrame:
    """Each district's share of the sum over all districts, per year."""
    rows = totals(facts).filter((F.col("indicator_id") == indicator) & is_district(F.col("region_code")))
    with_sum = attach_group_stats(rows, ["year"], F.sum("value").alias("district_sum"))
    return with_sum.select("region_code", "year", "value", "district_sum",
                           pct("value", "district_sum").alias("share_pct"))


def describe_values(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Count, sum, extremes, mean and sample standard deviation per group."""
    return (facts.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.stddev_samp(dbl("value")).alias("stddev"))
            .withColumn("mean", F.col("total").cast("double") / F.col("n"))
            .withColumn("stddev", F.when(F.col("n") > 1, F.col("stddev"))))


def pivot_years(facts: DataFrame, keys: list[str], years: list[int], prefix: str = "y") -> DataFrame:
    """Crosstab with one column per listed year; gaps stay null.

    Written as one conditional aggregate, so every group with any row appears,
    even when none of its years is listed, and no value-discovery job runs.
    """
    year = F.col("year")
    return (facts.groupBy(*keys)
            .agg(*[value_in(year == y).alias(f"{prefix}{y}") for y in years]))


def named_ratios(facts: DataFrame, ratios: dict[str, tuple[str, int]]) -> DataFrame:
    """Derived ratio indicators from total facts.

    ``ratios`` maps a name to ``(formula, digits)``, where the formula uses
    indicator ids in brackets, such as ``100*([73]+[74])/[72]``. One pass pivots
    every needed indicator; a ratio exists where all its inputs exist.
    """
    import re
    needed = sorted({int(i) for f, _ in ratios.values() for i in re.findall(r"\[(\d+)\]", f)})
    ind = F.col("indicator_id")
    wide = (totals(facts).filter(ind.isin(needed))
            .groupBy("region_code", "year")
            .agg(*[value_in(ind == i).alias(f"i{i}") for i in needed]))
    rows = []
    for name, (formula, digits) in ratios.items():
        ids = [int(i) for i in re.findall(r"\[(\d+)\]", formula)]
        num_txt, den_txt = formula.rsplit("/", 1)
        num = F.expr(re.sub(r"\[(\d+)\]", r"CAST(i\1 AS DOUBLE)", num_txt))
        den = F.expr(re.sub(r"\[(\d+)\]", r"CAST(i\1 AS DOUBLE)", den_txt))
        present = F.lit(True)
        for i in ids:
            present = present & F.col(f"i{i}").isNotNull()
        rows.append(F.when(present, F.struct(F.lit(name).alias("ratio_name"),
                                             F.try_divide(num, den).alias("value"),
                                             F.lit(digits).alias("digits"))))
    return (wide.select("region_code", "year", F.explode(F.filter(F.array(*rows), lambda r: r.isNotNull())).alias("r"))
            .select("r.ratio_name", "region_code", "year", "r.value", "r.digits"))
