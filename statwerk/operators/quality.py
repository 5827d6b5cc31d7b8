"""Data-quality checks as single-pass aggregates.

Checks that a hand-run script would do one query at a time are merged into one
aggregation per table (``count_if`` per rule) and then unpivoted, so each table
is scanned once whatever the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statwerk.functions.text import has_mojibake, repair_latin1, strip_ws
from statwerk.operators.dims import bounded_broadcast

REQUIRED_FACT_COLUMNS = ["region_code", "year", "indicator_id", "value"]


def unpivot_counts(df: DataFrame, ids: list[str], columns: list[str], name: str, value: str) -> DataFrame:
    """Turn one column per metric into rows of ``(name, value)``."""
    return df.unpivot(ids, columns, name, value)


def validate_facts(batch: DataFrame, indicators: DataFrame, as_of_year: int,
                   required: list[str] = REQUIRED_FACT_COLUMNS) -> DataFrame:
    """Gate a fact batch: one row per rule with severity, violations and outcome, plus ``overall``.

    Table rules (empty batch, missing column) count 1 or 0; row rules count the
    offending rows. ``overall`` counts failing rules that did not pass.
    """
    missing = [c for c in required if c not in batch.columns]
    present = [c for c in ("year", "value", "indicator_id") if c in batch.columns]
    active = bounded_broadcast(indicators.filter(F.col("is_active"))
                               .select("indicator_id", F.lit(True).alias("_known")).distinct())
    rows = batch.select(*present)
    if "indicator_id" in present:
        rows = rows.join(active, "indicator_id", "left")
    y = F.col("year") if "year" in present else F.lit(None).cast("int")
    v = F.col("value") if "value" in present else F.lit(None).cast("decimal(20,4)")
    known = F.col("_known") if "indicator_id" in present else F.lit(None).cast("boolean")
    counts = rows.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(y > as_of_year).alias("future_year"),
        F.count_if(v.isNull()).alias("null_value"),
        F.count_if(v < 0).alias("negative_value"),
        F.count_if(y < 1990).alias("early_year"),
        F.count_if(known.isNull()).alias("unexpected_indicator"),
    ).select(
        F.when(F.col("_n") == 0, 1).otherwise(0).cast("bigint").alias("empty"),
        F.lit(1 if missing else 0).cast("bigint").alias("missing_column"),
        "future_year", "null_value", "negative_value", "early_year", "unexpected_indicator")
    severities = {"empty": "fail", "missing_column": "fail", "future_year": "fail", "null_value": "fail",
                  "negative_value": "warn", "early_year": "warn", "unexpected_indicator": "warn"}
    failed = sum(F.when(F.col(r) > 0, 1).otherwise(0) for r, s in severities.items() if s == "fail")
    cells = [F.struct(F.lit(r).alias("rule"), F.lit(s).alias("severity"), F.col(r).cast("bigint").alias("violations"))
             for r, s in severities.items()]
    cells.append(F.struct(F.lit("overall").alias("rule"), F.lit("fail").alias("severity"),
                          failed.cast("bigint").alias("violations")))
    return (counts.select(F.inline(F.array(*cells)))
            .withColumn("passed", F.col("violations") == 0))


def null_profile(legacy: DataFrame, columns: list[str]) -> DataFrame:
    """Null, blank and negative counts and fill rate of each column per indicator."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        if c == "value":
            aggs.append(F.lit(0).cast("bigint").alias(f"{c}__blanks"))
            aggs.append(F.count_if(F.col(c) < 0).alias(f"{c}__negatives"))
        else:
            aggs.append(F.count_if(strip_ws(F.col(c)) == "").alias(f"{c}__blanks"))
            aggs.append(F.lit(0).cast("bigint").alias(f"{c}__negatives"))
    wide = legacy.groupBy("indicator_id").agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                               F.col(f"{c}__blanks").cast("bigint").alias("blanks"),
                               F.col(f"{c}__negatives").cast("bigint").alias("negatives"))
                      for c in columns])
    long = wide.select("indicator_id", "rows", F.inline(cells))
    fill = (F.col("rows") - F.col("nulls") - F.col("blanks")).cast("double") / F.col("rows")
    return long.select("indicator_id", "column_name", "rows", "nulls", "blanks", "negatives",
                       fill.alias("fill_rate"))


def reconcile_parts(facts: DataFrame, indicators: list[int], tolerance: float = 1) -> DataFrame:
    """Region-year-indicator groups whose reported total differs from its parts by more than ``tolerance``."""
    single = (F.col("category") != "total") & ~F.col("category").contains("|")
    plain = ((F.col("gender") == "total") & (F.col("nationality") == "total")
             & (F.col("age_group") == "total") & (F.col("migration_background") == "total"))
    part = plain & single
    agg = (facts.filter(F.col("indicator_id").isin(indicators) & (F.col("is_total") | part))
           .groupBy("region_code", "year", "indicator_id")
           .agg(F.max(F.when(F.col("is_total"), F.col("value"))).alias("total"),
                F.sum(F.when(part, F.col("value"))).alias("parts_sum"),
                F.count_if(part).alias("parts_count"))
           .filter(F.col("total").isNotNull() & (F.col("parts_count") > 0)))
    diff = (F.col("total") - F.col("parts_sum")).cast("decimal(30,4)")
    return (agg.select("region_code", "year", "indicator_id", "total", "parts_sum", "parts_count",
                       diff.alias("difference"))
            .filter(F.abs("difference") > tolerance))


def incomplete_groups(facts: DataFrame, indicators: list[int], member: Column, expected: int) -> DataFrame:
    """Groups with fewer than ``expected`` distinct members present."""
    return (facts.filter(F.col("indicator_id").isin(indicators))
            .groupBy("region_code", "year", "indicator_id")
            .agg(F.count_distinct(member).alias("brackets"))
            .filter(F.col("brackets") < expected)
            .withColumn("missing", F.lit(expected) - F.col("brackets")))


def repair_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows whose text shows mis-decoding, with the Latin-1 repair and a still-broken flag."""
    t = F.col(text_col)
    suspect = has_mojibake(t) | t.contains("�")
    repaired = repair_latin1(t)
    return (df.filter(suspect)
            .select(id_col, text_col, repaired.alias("repaired"))
            .withColumn("still_broken", has_mojibake(F.col("repaired")) | F.col("repaired").contains("�")))
