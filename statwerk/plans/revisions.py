"""Jobs on the earlier values of facts: their history, and answers that were revised since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statwerk.functions.breakdowns import is_total_expr
from statwerk.operators.dims import checks_sizes_once
from statwerk.operators.facts import accepted_loads
from statwerk.operators.history import fact_history, was_valid
from statwerk.plans import questions as qs
from statwerk.tables import Tables, write_fact_table


@checks_sizes_once
def fact_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that a fact has had, with the time span in which it was the known one."""
    t = Tables(spark, folder)
    return fact_history(accepted_loads(t.facts_legacy, t.geography, t.time_periods))


def write_fact_history(spark: SparkSession, folder: str, target: str) -> None:
    """Store the history at the new folder ``target``; ``facts_known_at`` answers from the stored table."""
    write_fact_table(fact_history_job(spark, folder), target)


def revised_answers(history: DataFrame, asked: DataFrame) -> DataFrame:
    """Figures that differ between the time of a question and now, or were not known then.

    ``asked`` holds the series that each question asks for and its time as ``asked_at``.
    """
    spans = history.where(is_total_expr()).select("indicator_id", "region_code", "year", "value", "valid_from", "valid_to")
    found = asked.join(spans, ["indicator_id", "region_code"]).where(F.col("year").between(F.col("_from"), F.col("_to")))
    both = found.groupBy("question_id", "indicator_code", "region_code", "year").agg(
        F.max(F.when(was_valid(F.col("asked_at")), F.col("value"))).alias("value_then"),
        F.max(F.when(F.col("valid_to").isNull(), F.col("value"))).alias("value_now"))
    return both.where(~F.col("value_then").eqNullSafe(F.col("value_now")))


@checks_sizes_once
def revised_answers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Figures given in answer to questions that have been revised since the question was asked."""
    t = Tables(spark, folder)
    tags = qs.tag_questions(t.user_questions, t.geography)
    matches = qs.match_indicators(tags, t.user_questions, t.indicators)
    times = t.user_questions.select("question_id", F.col("asked_at").cast("timestamp_ntz").alias("asked_at"))
    return revised_answers(fact_history_job(spark, folder), qs.asked_series(tags, matches, t.indicators).join(times, "question_id"))
