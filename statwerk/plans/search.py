"""Finding regions and indicators in questions even when they are misspelt.

Words are compared by edit distance, but only where they can be near enough. A name word
that may have ``k`` errors is cut into ``k + 1`` pieces. Every error spoils one piece at most, so
a word within ``k`` errors holds one piece unchanged, at most ``k`` letters from its place. The
pieces of all name words form an index; each different word of the questions looks up the
pieces that it could share, and only the words found there are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statwerk.operators.dims import bounded_broadcast, checks_sizes_once
from statwerk.plans.questions import clean_name
from statwerk.tables import Tables

LETTERS = r"\p{L}+"
#: Errors allowed in a name word of so many letters or more.
ALLOWED = [(8, 2), (5, 1), (0, 0)]
#: Indicator words with fewer letters say too little.
INDICATOR_LETTERS = 5


def words_of(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(LETTERS), 0))


def _allowed(letters: str) -> str:
    """SQL for the errors allowed in a name word of so many ``letters``."""
    return "case " + " ".join(f"when {letters} >= {n} then {k}" for n, k in ALLOWED) + " end"


def _piece(word: str, letters: str, shift: str) -> str:
    """SQL for piece ``j`` of a name word of so many ``letters``, read from ``word`` with a shift."""
    start = f"({letters} * j div ({_allowed(letters)} + 1))"
    end = f"({letters} * (j + 1) div ({_allowed(letters)} + 1))"
    return (f"named_struct('letters', {letters}, 'j', j, 'at', {start} + {shift}, "
            f"'piece', substring({word}, {start} + {shift} + 1, {end} - {start}))")


def name_pieces(words: DataFrame) -> DataFrame:
    """The index: the pieces of each ``name_word`` with its length and the piece's number."""
    pieces = F.expr(f"transform(sequence(0, {_allowed('length(name_word)')}), j -> {_piece('name_word', 'length(name_word)', '0')})")
    return words.select("name_word", F.explode(pieces).alias("p")).select("name_word", "p.letters", "p.j", "p.piece")


def word_pieces(words: DataFrame) -> DataFrame:
    """The pieces that each ``word`` would share with a name word near enough."""
    most = ALLOWED[0][1]
    lengths = (f"filter(sequence(greatest(1, length(word) - {most}), length(word) + {most}), "
               f"n -> abs(n - length(word)) <= {_allowed('n')})")
    pieces = F.expr(
        f"flatten(transform({lengths}, n -> flatten(transform(sequence(0, {_allowed('n')}), j -> "
        f"transform(sequence(-({_allowed('n')}), {_allowed('n')}), s -> {_piece('word', 'n', 's')})))))")
    return (words.select("word", F.explode(pieces).alias("p")).where("p.at >= 0")
            .select("word", "p.letters", "p.j", "p.piece").distinct())


def near_words(words: DataFrame, name_words: DataFrame) -> DataFrame:
    """Pairs of a ``word`` and a ``name_word`` within the allowed errors, with their ``distance``."""
    pairs = (word_pieces(words).join(bounded_broadcast(name_pieces(name_words)), ["letters", "j", "piece"])
             .select("word", "name_word", "letters").distinct())
    return (pairs.withColumn("distance", F.levenshtein("word", "name_word"))
            .where(F.col("distance") <= F.expr(_allowed("letters"))).select("word", "name_word", "distance"))


def searchable_names(geography: DataFrame, indicators: DataFrame) -> DataFrame:
    """The words of all active regions and indicators, and how many of them a question must hold."""
    regions = geography.where("is_active").select(
        F.lit("region").alias("kind"), F.col("geo_id").alias("id"), words_of(clean_name(F.col("region_name"))).alias("words"))
    regions = regions.withColumn("needed", F.size("words"))
    topics = indicators.where("is_active").select(
        F.lit("indicator").alias("kind"), F.col("indicator_id").alias("id"),
        F.filter(words_of(F.col("indicator_name")), lambda w: F.length(w) >= INDICATOR_LETTERS).alias("words"), F.lit(1).alias("needed"))
    return regions.unionByName(topics).select("kind", "id", "needed", F.explode("words").alias("name_word"))


def search_names(questions: DataFrame, names: DataFrame) -> DataFrame:
    """The names that each question holds, with the number of words found and their summed distance."""
    said = questions.select("question_id", F.explode(words_of(F.col("text"))).alias("word"))
    near = near_words(said.select("word").distinct(), names.select("name_word").distinct())
    found = (said.join(bounded_broadcast(near), "word").groupBy("question_id", "name_word")
             .agg(F.min("distance").alias("distance")))
    return (found.join(bounded_broadcast(names), "name_word").groupBy("question_id", "kind", "id")
            .agg(F.count("*").cast("int").alias("words"), F.sum("distance").cast("int").alias("distance"),
                 F.max("needed").alias("needed"))
            .where("words >= needed").drop("needed"))


@checks_sizes_once
def typo_tolerant_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The regions and indicators that user questions name, even when they are misspelt."""
    t = Tables(spark, folder)
    return search_names(t.user_questions, searchable_names(t.geography, t.indicators))
