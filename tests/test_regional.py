"""Regional studies and wage groups on hand-made rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from statwerk.model import FACT_KEY
from statwerk.plans import regional


def _facts(spark, rows):
    """Facts from (region, year, indicator, value, breakdowns)."""
    order = ["gender", "nationality", "age_group", "migration_background", "category"]
    return spark.createDataFrame(
        [(r, y, i, *[b.get(c, "total") for c in order], Decimal(v)) for r, y, i, v, b in rows],
        "region_code string, year int, indicator_id long, gender string, nationality string, age_group string, "
        "migration_background string, category string, value decimal(20,4)")


def test_crosstab_fills_gaps_and_sums_the_listed_types(spark):
    rows = [("05", 2020, 24, 5, {"category": "registration:new"}), ("05", 2020, 25, 2, {"category": "deregistration:closure"}),
            ("05", 2020, 24, 99, {}), ("05", 2021, 24, 7, {"category": "registration:odd"}),
            ("05", 2022, 24, 7, {"category": "registration:new", "gender": "male"})]
    got = regional.notification_crosstab(_facts(spark, rows)).collect()
    assert [tuple(map(int, r[1:])) for r in got] == [(2020, 5, 0, 0, 0, 5, 2, 0, 0, 0, 2)]


def test_shift_share_effects_add_up(spark):
    data = {("05111001", "sector:A"): (100, 150), ("05111002", "sector:A"): (100, 50), ("05111001", "sector:B"): (200, 300)}
    rows = [(r, y, 17, v, {"category": c}) for (r, c), vs in data.items() for y, v in zip((2010, 2023), vs)]
    rows += [("05111003", 2010, 17, 9, {"category": "sector:A"}), ("05111", 2010, 17, 9, {"category": "sector:A"})]
    got = {(r.region_code, r.category): tuple(map(float, r[4:])) for r in regional.shift_share(_facts(spark, rows)).collect()}
    assert got == {("05111001", "sector:A"): (25.0, -25.0, 50.0), ("05111002", "sector:A"): (25.0, -25.0, -50.0),
                   ("05111001", "sector:B"): (50.0, 50.0, 0.0)}


def test_outliers_need_enough_changes(spark):
    changes = [1.0, 2.0, 3.0, 2.0, 60.0, -40.0]
    schema = ", ".join([*(f"{c} {'int' if c == 'year' else 'long' if c == 'indicator_id' else 'string'}" for c in FACT_KEY),
                        "value decimal(20,4), prev_year int, prev_value decimal(20,4), change_pct double"])
    rows = [("a", 2000 + k, 1, *["total"] * 5, Decimal(1), 1999 + k, Decimal(1), c) for k, c in enumerate([*changes, None])]
    rows += [("b", 2000 + k, 1, *["total"] * 5, Decimal(1), 1999 + k, Decimal(1), c) for k, c in enumerate(changes[1:5])]
    got = regional.series_outliers(spark.createDataFrame(rows, schema)).orderBy("year").collect()
    assert [(r.region_code, r.year, r.usual_change_pct, r.usual_spread, r.distance) for r in got] == [
        ("a", 2004, 2.0, 1.0, 58.0), ("a", 2005, 2.0, 1.0, 42.0)]


def test_ratios_between_breakdowns(spark):
    employed, people = {"category": "employment_status:employed"}, {"category": "employment_status:population"}
    with_ = {"migration_background": "with_migration_background"}
    rows = [("05", 2020, 22, 40, {"category": "size:0_10"}), ("05", 2020, 22, 50, {}), ("05", 2020, 83, 3, {"gender": "female"}),
            ("05", 2020, 83, 0, {}), ("05", 2020, 82, 11, {}), ("05", 2020, 80, 10, {}), ("05", 2021, 82, 11, {}),
            ("05", 2020, 86, 1, employed), ("05", 2020, 86, 4, people), ("05", 2020, 86, 1, employed | with_),
            ("05", 2020, 86, 2, people | with_)]
    got = {(r.ratio_name, r.population_group): r.value for r in regional.breakdown_ratios(_facts(spark, rows)).collect()}
    assert got == {("micro_firm_share", "total"): 80.0, ("female_physician_share", "total"): None,
                   ("nursing_home_occupancy", "total"): pytest.approx(110), ("employment_rate", "total"): 25.0,
                   ("employment_rate", "with_migration_background"): 50.0}


def test_areas_follow_the_main_flow_of_each_home(spark):
    flows = [("A", "B", 2020, 5, None), ("A", "C", 2020, None, 5), ("C", "D", 2020, 1, 9), ("B", "B", 2020, 99, 99),
             ("A", "C", 2021, 1, None)]
    frame = spark.createDataFrame(flows, "home string, workplace string, year int, reported_by_workplace long, reported_by_home long")
    got = sorted(map(tuple, regional.labour_market_areas(frame).collect()), key=str)
    assert got == [(2020, "A", "A", 2, "B"), (2020, "B", "A", 2, None), (2020, "C", "C", 2, "D"), (2020, "D", "C", 2, None),
                   (2021, "A", "A", 2, "C"), (2021, "C", "A", 2, None)]


def test_catalogue_takes_the_latest_whole_definition(spark):
    schema = "indicator_id long, indicator_code string, indicator_name string, indicator_category string, unit_of_measure string"
    old = spark.createDataFrame([(1, "A", "a", "x", "u"), (2, "B", "b", "x", None), (3, "C", "c", "x", None)], schema)
    changes = spark.createDataFrame(
        [(1, "A", "new", "x", None, 1, 5), (1, "A", "newer", "x", None, 2, 5), (2, "B", "b", "x", None, 3, 1),
         (3, None, "c", "x", None, 4, 1), (9, "N", "n", "x", "u", 5, 1)], schema + ", change_id long, delivered_at int")
    merged, rejected = regional.upsert_catalogue(old, changes)
    assert sorted((r.indicator_id, r.indicator_name, r.unit_of_measure, r.action) for r in merged.collect()) == [
        (1, "newer", None, "updated"), (2, "b", None, "unchanged"), (3, "c", None, "unchanged"), (9, "n", "u", "inserted")]
    assert [(r.change_id, r.reason) for r in rejected.collect()] == [(4, "missing indicator_code")]
    again, _ = regional.upsert_catalogue(merged.drop("action"), changes)
    assert {r.action for r in again.collect()} == {"unchanged"}


def test_ratios_of_totals_and_care_types(spark):
    rows = [("05", 2020, 80, 30, {}), ("05", 2020, 79, 4, {}), ("05", 2020, 81, 15, {}), ("05", 2020, 71, 1, {}), ("05", 2020, 67, 0, {}),
            ("05", 2020, 82, 6, {"category": "care_type:full"}), ("05", 2020, 82, 2, {"category": "care_type:partial"}),
            ("05", 2020, 82, 99, {}), ("05", 2021, 80, 30, {}), ("05", 2021, 79, 4, {"gender": "male"})]
    got = {(r.ratio_name, r.year): r.value for r in regional.care_and_sector_ratios(_facts(spark, rows)).collect()}
    assert got == {("places_per_home", 2020): 7.5, ("staff_per_place", 2020): 0.5, ("foreign_share", 2020): None,
                   ("partial_inpatient_share", 2020): 25.0}


def test_flows_skip_short_rows_and_suppressed_totals(spark):
    def row(place, other, total):
        return f'"x";"{place}";"y";"{other}";{total};1;1;1;1;1'

    def file(path, first, rows):
        head = ["Gebietsstand: 2022", *[""] * 10, f"{first};;;;;;;;;"]
        return [(path, k, line) for k, line in enumerate([*head, *rows])]

    lines = (file("commuters/2022/ein/a.csv", "Arbeitsort", [row("05111", "05112", "1.200"), row("05111", "0", "9"), row("05111", "05113", "*"),
                                                            '"x";"05111";"y";"05114";7', row("99", "05112", "5")])
             + file("commuters/2022/aus/b.csv", "Wohnort", [row("05112", "05111", "1.100"), row("05112", "05111", "1.150")]))
    geography = spark.createDataFrame([("05111",), ("05112",)], "region_code string")
    got = regional.commuter_flows(spark.createDataFrame(lines, "file_path string, line_no int, line string"), geography).collect()
    assert [tuple(r) for r in got] == [("05112", "05111", 2022, 1200, 1150, 50)]
