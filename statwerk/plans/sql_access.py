"""SQL with named parameters over the stored tables and the current facts."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statwerk.operators.dims import checks_sizes_once
from statwerk.plans.inputs import facts_of
from statwerk.tables import has_table, read_table

TABLES = ["geography", "indicators", "time_periods", "facts_legacy", "export_lines", "office_exports", "commuter_lines",
          "wage_sheets", "wage_groups", "api_responses", "load_log", "user_questions", "indicator_changes"]
FACTS = "current_facts"


def run_sql(spark: SparkSession, folder: str, text: str, parameters: dict[str, Any]) -> DataFrame:
    """The rows of a SELECT over the folder's tables and ``current_facts``.

    The text names its parameters as ``:name``. Values are bound after the text has been
    parsed, so a value is only ever compared and never read as SQL; a parameter without a
    value is an error. Only a query is accepted, not a command. The names exist while the
    text is analysed; a view of the session with the same name is an error.
    """
    offered = {name: read_table(spark, folder, name) for name in TABLES if has_table(spark, folder, name)}
    made = []
    try:
        for name, table in [*offered.items(), (FACTS, facts_of(spark, folder))]:
            table.createTempView(name)
            made.append(name)
        return spark.sql(f"SELECT * FROM (\n{text}\n)", args=parameters)
    finally:
        for name in made:
            spark.catalog.dropTempView(name)


#: Regions of a kind by part of their name, with what is known of one indicator there.
REGION_COVERAGE = """
SELECT g.region_code, count(f.year) AS facts, min(f.year) AS first_year, max(f.year) AS last_year
FROM geography g
LEFT JOIN (SELECT region_code, year FROM current_facts JOIN indicators USING (indicator_id)
           WHERE is_total AND indicator_code = :code) f ON f.region_code = g.region_code
WHERE g.is_active AND g.region_type = :kind AND contains(lower(g.region_name), lower(:part))
GROUP BY g.region_code
"""
#: The last set shows that a value with quotes is compared like any other.
COVERAGE_RUNS = [("municipality", "berg", "POP_AGE"), ("district", "ö", "GDP"), ("municipality", "x' OR '1'='1", "POP_AGE")]


@checks_sizes_once
def named_parameter_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    """One analyst's query run with three sets of values."""
    out = None
    for k, (kind, part, code) in enumerate(COVERAGE_RUNS, 1):
        rows = run_sql(spark, folder, REGION_COVERAGE, {"kind": kind, "part": part, "code": code}).select(F.lit(k).alias("run"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out
