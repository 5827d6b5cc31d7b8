"""Batch question answering: tag questions, match an indicator, fetch the series.

A table of free-text questions is answered in three distributed steps:

1. ``tag_questions`` finds years, region names and search terms. Region names
   are matched by an equi-join on the first word of the name followed by an
   exact whole-phrase check on the few candidate pairs, so no question is
   compared with every region.
2. ``match_indicators`` picks an indicator by alias, or else by a keyword
   score. Term-to-name containment is an equi-join against all substrings of
   the (fixed-size) indicator catalogue, so no question is compared with every
   indicator either.
3. ``answer_questions`` joins the matched series and keeps the newest rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statwerk.functions.text import strip_ws
from statwerk.operators.dims import bounded_broadcast, checks_sizes_once
from statwerk.operators.facts import current_facts
from statwerk.plans.analytics import BENCHMARK_CITY
from statwerk.session import save_shared
from statwerk.tables import Tables

# Words left out of search terms.
STOP_WORDS = ["wie", "hat", "sich", "die", "der", "das", "seit", "und", "für", "bitte", "bis", "zeig", "mir",
              "jahr", "viele", "the", "how", "did", "what", "and", "between", "change"]
# Letters of a word, after lower-casing.
WORD = r"[a-zäöüß]+"
# A whole phrase: not preceded or followed by a letter or digit.
_EDGE_BEFORE = r"(?<![\p{L}\p{N}])"
_EDGE_AFTER = r"(?![\p{L}\p{N}])"
YEAR_RANGE = (1975, 2030)

# Alias term prefixes and the indicator code each selects, in priority order.
ALIASES = [
    ("bevölkerung", "POP_AGE"), ("population", "POP_AGE"),
    ("beschäftigung", "EMP_WORKPLACE"), ("employment", "EMP_WORKPLACE"),
    ("arbeitslos", "UNEMP_COUNT"), ("unemployment", "UNEMP_COUNT"),
    ("bruttoinlandsprodukt", "GDP"), ("gdp", "GDP"),
    ("gewerbeanmeldung", "BUS_REG"), ("registrations", "BUS_REG"),
    ("pflegebedürftig", "CARE_ALL"), ("care", "CARE_ALL"),
    ("krankenhausbett", "HOSP_BEDS"), ("beds", "HOSP_BEDS"),
    ("einkommensteuer", "TAX_AMOUNT"),
    ("pendler", "COMMUTER_IN"),
    ("ausländer", "EMP_NATIONALITY"),
]
# Indicators preferred by the keyword score.
PREFERRED = ["POP_AGE", "EMP_WORKPLACE", "UNEMP_COUNT", "GDP"]
# Text that marks a question about a rate.
RATE_WORDS = ["quote", "rate", "%"]

# Regions answered when a question names none, and years when it names none.
DEFAULT_REGIONS = [BENCHMARK_CITY]
DEFAULT_YEARS = (2000, 2024)
MAX_ANSWER_ROWS = 60


def clean_name(name: Column) -> Column:
    return F.regexp_replace(strip_ws(name), r",\s*Stadt$", "")


def region_phrases(geography: DataFrame) -> DataFrame:
    """Active districts and municipalities with their lower-case match phrase and first word."""
    phrase = F.lower(clean_name(F.col("region_name")))
    return (geography.filter(F.col("is_active") & F.col("region_type").isin("district", "municipality"))
            .select(F.col("region_code"), phrase.alias("phrase"))
            .filter(F.length("phrase") > 0)
            .withColumn("first_word", F.regexp_extract("phrase", r"[\p{L}\p{N}]+", 0))
            .withColumn("phrase_words", F.regexp_extract_all("phrase", F.lit(WORD), 0)))


def tag_questions(questions: DataFrame, geography: DataFrame) -> DataFrame:
    """Years, region codes and search terms of every question."""
    q = questions.select("question_id", "text", F.lower("text").alias("_lower"))
    years = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.regexp_extract_all("text", F.lit(r"\b(\d{4})\b"), 1), lambda y: y.cast("int")),
        lambda y: y.between(*YEAR_RANGE))))

    # Candidate regions: questions containing the first word of a region name.
    words = q.select("question_id", "_lower",
                     F.explode(F.array_distinct(F.regexp_extract_all("_lower", F.lit(r"[\p{L}\p{N}]+"), 0)))
                     .alias("first_word"))
    phrases = region_phrases(geography)
    hits = (words.join(bounded_broadcast(phrases), "first_word")
            .filter(F.regexp(F.col("_lower"), F.concat(F.lit(_EDGE_BEFORE + r"\Q"), F.col("phrase"),
                                                       F.lit(r"\E" + _EDGE_AFTER))))
            .groupBy("question_id")
            .agg(F.array_sort(F.collect_set("region_code")).alias("regions"),
                 F.flatten(F.collect_set("phrase_words")).alias("_name_words")))

    tokens = F.array_distinct(F.regexp_extract_all("_lower", F.lit(WORD), 0))
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    out = (q.join(hits, "question_id", "left")
           .select("question_id", years.alias("years"),
                   F.coalesce("regions", F.array().cast("array<string>")).alias("regions"),
                   tokens.alias("_tokens"),
                   F.coalesce("_name_words", F.array().cast("array<string>")).alias("_name_words")))
    terms = F.array_sort(F.filter(
        "_tokens", lambda w: (F.length(w) >= 3) & ~F.array_contains(stop, w)
        & ~F.array_contains(F.col("_name_words"), w)))
    return out.select("question_id", "years", "regions", terms.alias("terms"))


@checks_sizes_once
def tag_questions_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tag_questions(t.user_questions, t.geography)


def _substrings(text: Column) -> Column:
    """All non-empty substrings of a short catalogue text."""
    n = F.length(text)
    return F.when(n > 0, F.flatten(F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.transform(F.sequence(i, n), lambda j: F.substring(text, i, j - i + 1)))))


def match_indicators(tags: DataFrame, questions: DataFrame, indicators: DataFrame) -> DataFrame:
    """Best matching active indicator per question: alias first, else keyword score.

    Score per term: +5 equal to the lower-case code, +3 contained in the name,
    +2 contained in the subcategory; once per indicator: +3 for a preferred
    code, and for a rate indicator +2 on a rate question, else -1. The best
    score above 0 wins, ties to the smaller code.
    """
    alias_table = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(p).alias("prefix"), F.lit(c).alias("code"))
                            for i, (p, c) in enumerate(ALIASES)])
    alias_hit = F.filter(alias_table, lambda a: F.exists("terms", lambda t: t.startswith(a["prefix"])))
    base = (tags.join(questions.select("question_id", "text"), "question_id")
            .select("question_id", "terms",
                    F.try_element_at(alias_hit, F.lit(1))["code"].alias("alias_code"),
                    F.exists(F.array(*[F.lit(w) for w in RATE_WORDS]),
                             lambda w: F.lower("text").contains(w)).alias("rate_question")))

    active = indicators.filter(F.col("is_active")).select(
        "indicator_code", F.lower("indicator_code").alias("code_lc"),
        F.lower("indicator_name").alias("name_lc"),
        F.lower(F.coalesce("indicator_subcategory", F.lit(""))).alias("sub_lc"),
        (F.lower(F.trim("aggregation_method")) == "rate").alias("is_rate"),
        F.col("indicator_code").isin(PREFERRED).alias("preferred"))

    def bonus(rate_question: Column) -> Column:
        return (F.when(F.col("preferred"), 3).otherwise(0)
                + F.when(F.col("is_rate"), F.when(rate_question, 2).otherwise(-1)).otherwise(0))

    # Term scores through equi-joins on code, name substrings and subcategory substrings.
    keys = (active.select("indicator_code", F.col("code_lc").alias("term"), F.lit(5).alias("points"))
            .unionByName(active.select("indicator_code", F.explode(F.array_distinct(_substrings(F.col("name_lc"))))
                                       .alias("term"), F.lit(3).alias("points")))
            .unionByName(active.select("indicator_code", F.explode(F.array_distinct(_substrings(F.col("sub_lc"))))
                                       .alias("term"), F.lit(2).alias("points"))))
    terms = base.filter(F.col("alias_code").isNull()).select("question_id", "rate_question",
                                                             F.explode("terms").alias("term"))
    scored = (terms.join(bounded_broadcast(keys), "term")
              .groupBy("question_id", "rate_question", "indicator_code")
              .agg(F.sum("points").alias("term_points"))
              .join(bounded_broadcast(active), "indicator_code")
              .select("question_id", "indicator_code",
                      (F.col("term_points") + bonus(F.col("rate_question"))).alias("score")))
    # Indicators without any term hit score their bonus alone; the best of them
    # depends only on whether the question is about a rate.
    bonus_only = (active.withColumn("rate_question", F.explode(F.array(F.lit(True), F.lit(False))))
                  .select("rate_question", "indicator_code", bonus(F.col("rate_question")).alias("score")))
    bonus_best = (bonus_only.groupBy("rate_question")
                  .agg(F.min_by("indicator_code", F.struct(-F.col("score"), F.col("indicator_code")))
                       .alias("indicator_code"), F.max("score").alias("score")))
    fallback = (base.filter(F.col("alias_code").isNull())
                .join(F.broadcast(bonus_best), "rate_question")
                .select("question_id", "indicator_code", "score"))
    candidates = scored.unionByName(fallback)
    best = (candidates.groupBy("question_id")
            .agg(F.min_by(F.struct("indicator_code", "score"),
                          F.struct(-F.col("score"), F.col("indicator_code"))).alias("b"))
            .select("question_id", F.col("b.indicator_code").alias("score_code"), F.col("b.score").alias("score")))
    out = base.join(best, "question_id", "left")
    matched = F.col("alias_code").isNotNull()
    win = F.when(matched, F.col("alias_code")).when(F.col("score") > 0, F.col("score_code"))
    return out.select("question_id", win.alias("indicator_code"),
                      F.when(matched, F.lit(True)).when(F.col("score") > 0, F.lit(False)).alias("by_alias"),
                      F.when(~matched & (F.col("score") > 0), F.col("score")).cast("int").alias("score"))


@checks_sizes_once
def match_indicators_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    tags = tag_questions(t.user_questions, t.geography)
    return match_indicators(tags, t.user_questions, t.indicators)


def asked_series(tags: DataFrame, matches: DataFrame, indicators: DataFrame) -> DataFrame:
    """The indicator, regions and range of years that each question asks for, one row per region."""
    ids = bounded_broadcast(indicators.select("indicator_code", "indicator_id"))
    years = F.col("years")
    return (tags.join(matches.filter(F.col("indicator_code").isNotNull()), "question_id")
            .join(ids, "indicator_code")
            .select("question_id", "indicator_code", "indicator_id",
                    F.explode(F.when(F.size("regions") > 0, F.col("regions"))
                              .otherwise(F.array(*[F.lit(r) for r in DEFAULT_REGIONS]))).alias("region_code"),
                    F.when(F.size(years) > 0, F.array_min(years)).otherwise(DEFAULT_YEARS[0]).alias("_from"),
                    F.when(F.size(years) > 0, F.array_max(years)).otherwise(DEFAULT_YEARS[1]).alias("_to")))


def answer_questions(facts: DataFrame, asked: DataFrame) -> DataFrame:
    """The matched indicator's total series for the named regions and years, newest first, capped."""
    rows = facts.filter(F.col("is_total")).select("indicator_id", "region_code", "year", "value")
    joined = asked.join(rows, ["indicator_id", "region_code"]).filter(F.col("year").between(F.col("_from"), F.col("_to")))
    w = Window.partitionBy("question_id").orderBy(F.col("year").desc(), F.col("region_code"))
    return (joined.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= MAX_ANSWER_ROWS)
            .select("question_id", "position", "indicator_code", "region_code", "year", "value"))


@checks_sizes_once
def answer_questions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Answers from the loads of the asked indicators and regions alone; both are part of a fact's key."""
    t = Tables(spark, folder)
    tags = tag_questions(t.user_questions, t.geography)
    asked = save_shared(asked_series(tags, match_indicators(tags, t.user_questions, t.indicators), t.indicators), "asked-series")
    wanted = (asked.select("indicator_id", "region_code").distinct()
              .join(bounded_broadcast(t.geography.select("geo_id", "region_code")), "region_code").select("indicator_id", "geo_id"))
    loads = t.facts_legacy.join(bounded_broadcast(wanted), ["indicator_id", "geo_id"], "left_semi")
    return answer_questions(current_facts(loads, t.geography, t.time_periods), asked)
