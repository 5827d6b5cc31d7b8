"""The jobs that persist tables: fact migration, load runs, upserts, dimensions,
exports and catalogue registration. Each writes to a new folder of its own."""

from __future__ import annotations

import csv
import glob
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from statwerk.model import FACT_KEY
from statwerk.operators.quality import validate_facts
from statwerk.plans import quality, reports, warehouse
from statwerk.plans.inputs import facts_of
from statwerk.tables import Tables


def _fresh(prefix: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=f"statwerk-{prefix}-"), "out")


def _rows(df):
    return sorted(tuple(r) for r in df.select(*FACT_KEY, "value").collect())


def test_current_facts_written_by_indicator_with_rejects(spark, small_dir):
    target = _fresh("facts")
    counts = warehouse.write_current_facts(spark, small_dir, target)
    assert counts["facts"] == warehouse.current_facts_job(spark, small_dir).count()
    assert glob.glob(f"{target}/facts/indicator_id=*")
    rejects = spark.read.parquet(f"{target}/rejects")
    assert counts["rejects"] == rejects.count()
    assert {r[0] for r in rejects.select("reject_reason").distinct().collect()} <= {
        "orphan_geo", "orphan_time", "null_value"}


def test_validation_rules_count_offending_rows(spark):
    batch = spark.createDataFrame(
        [("05111", 2020, 1, 5.0), ("05111", 2031, 1, 1.0), ("05111", 1980, 1, -2.0), ("05111", 2020, 99, None)],
        "region_code string, year int, indicator_id long, value double")
    indicators = spark.createDataFrame([(1, True), (99, False)], "indicator_id long, is_active boolean")
    out = {r["rule"]: (r["violations"], r["passed"]) for r in validate_facts(batch, indicators, 2026).collect()}
    assert out["future_year"] == (1, False)
    assert out["null_value"] == (1, False)
    assert out["negative_value"] == (1, False)
    assert out["early_year"] == (1, False)
    assert out["unexpected_indicator"] == (1, False)
    assert out["empty"] == (0, True)
    assert out["overall"] == (2, False)


def test_geography_dimension_is_overwritten(spark, small_dir):
    target = _fresh("geo")
    warehouse.write_geography_dimension(spark, small_dir, target)
    warehouse.write_geography_dimension(spark, small_dir, target)
    assert spark.read.parquet(target).count() == Tables(spark, small_dir).geography.count()


def test_csv_export_has_header_and_utf8(spark, small_dir):
    target = _fresh("csv")
    df = reports.export_indicator_series_job(spark, small_dir)
    reports.write_csv_export(df, target)
    parts = sorted(glob.glob(f"{target}/part-*.csv"))
    rows = []
    for part in parts:
        with open(part, encoding="utf-8") as fh:
            got = list(csv.reader(fh))
        if got:
            assert got[0] == df.columns
            rows += got[1:]
    assert len(rows) == df.count()


def test_unknown_codes_are_registered_with_an_update_time(spark, small_dir):
    target = _fresh("catalogue")
    stamp = datetime(2025, 3, 1, 12, 0, 0)
    n = quality.write_registered_indicators(spark, small_dir, target, stamp)
    t = Tables(spark, small_dir)
    expected = quality.register_unknown_indicators(t.load_log, t.indicators).count()
    assert n == expected
    catalogue = spark.read.parquet(target)
    assert catalogue.count() == t.indicators.count() + expected
    assert catalogue.select("indicator_id").distinct().count() == catalogue.count()
    new = catalogue.filter(F.col("updated_at").isNotNull())
    assert all(r["updated_at"] == stamp for r in new.collect())


def test_facts_of_matches_the_written_table(spark, small_dir):
    target = _fresh("facts-again")
    warehouse.write_current_facts(spark, small_dir, target)
    assert _rows(spark.read.parquet(f"{target}/facts")) == _rows(facts_of(spark, small_dir))
