"""SQL with named parameters over a folder of tables."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException, ParseException

from statwerk.plans.sql_access import run_sql


def test_values_are_compared_and_never_read_as_sql(spark, small_dir):
    text = "SELECT region_code FROM geography WHERE region_code = :code -- one region"
    assert [r.region_code for r in run_sql(spark, small_dir, text, {"code": "05112"}).collect()] == ["05112"]
    assert not run_sql(spark, small_dir, text, {"code": "x' OR '1'='1"}).collect()
    assert run_sql(spark, small_dir, "SELECT count(*) n FROM current_facts WHERE year > :year", {"year": 2000}).first().n > 0
    assert not spark.catalog.tableExists("current_facts")


def test_missing_values_and_commands_are_refused(spark, small_dir):
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        run_sql(spark, small_dir, "SELECT * FROM geography WHERE region_code = :code", {"other": 1})
    with pytest.raises(ParseException):
        run_sql(spark, small_dir, "DROP VIEW geography", {})
