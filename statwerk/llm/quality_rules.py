"""Quality rules whose limits follow the documents of each language and source.

Fixed limits suit one kind of text: a limit on symbols that keeps prose clean drops every
page of tables. Here the usual range of each measure comes from quantile sketches of the
documents themselves. Sketches merge, so one pass gives those of each language and source,
of each language and of the whole corpus, and later deliveries can be added without
reading earlier texts again. A document is dropped when a measure is far outside the usual
range of its own language and source. Where too few documents are known to tell what is
usual, the next larger group decides.

A few base rules hold everywhere: a document needs ``LEAST_WORDS`` words, and at most half of
them may stand in repeated windows of three words.

Defined results: words are runs of characters other than ASCII white space. A null text has
no words and fails the base rules. A null language or source counts as empty. Repeated rows
and rows without an id are judged each on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statwerk.llm.terms import Codes, utf8
from statwerk.operators.dims import bounded_broadcast
from statwerk.session import save_shared

LEAST_WORDS, MOST_REPEATED = 50, 0.5
SYMBOLS = b"#*$%&|<>"
#: ASCII white space, and with it the bytes that continue a character.
SPACE = b" \t\n\r\x0b\x0c"
NOT_COUNTED = SPACE + bytes(range(0x80, 0xC0))
#: Documents from which on a group's own sketch decides.
ENOUGH = 200
#: Size parameter of the sketches: ranks are off by about 0.5 %.
SKETCH_SIZE = 400


@dataclass(frozen=True)
class Measure:
    """A measure, how far from the median it may be in widths of the usual range, and the least such width.

    Upwards the width reaches from the median to the upper quartile, downwards to the lower one.
    """

    name: str
    value: str
    least: float
    times: float = 6.0
    both_sides: bool = False


#: The added lines and words keep a single repeat in a short text from weighing too much.
MEASURES = [
    Measure("word_length", "word_chars / n_words", 0.3, both_sides=True),
    Measure("symbols", "n_symbols / n_words", 0.02),
    Measure("repeated_lines", "n_dup_lines / (n_lines + 10)", 0.04),
    Measure("repeated_words", "n_repeat_words / (n_words + 50)", 0.04),
]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def count_repeated_words(words: list[bytes], codes: Codes) -> int:
    """Words that stand in a window of three words found at least twice. ``codes`` may be shared by texts."""
    if len(words) < 4:
        return 0
    w = codes.of(words).astype(np.int64)
    pairs = np.unique(w[:-1] << 32 | w[1:], return_inverse=True)[1]
    windows, times = np.unique(pairs[:-1] << 32 | w[2:], return_inverse=True, return_counts=True)[1:]
    again = times[windows] > 1
    covered = np.zeros(len(w), bool)
    for k in range(3):
        covered[k:len(w) - 2 + k] |= again
    return int(covered.sum())


def count_text(text: bytes, codes: Codes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), count_repeated_words(words, codes))


def count_features(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``lang``, ``source``, the counts of each text and whether it fails the base rules."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes()
        for batch in batches:
            found = []
            for body in utf8(batch.column(3)):
                found.append(count_text(body, codes))
                if len(codes) > 1 << 20:
                    codes = Codes()
            columns = np.array(found, np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, columns)], ["id", "lang", "source", *COUNTS])

    rows = docs.select(F.col(id).alias("id"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                       F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(run, f"id {kind}, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))
    return counted.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                              | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def sketch_measures(features: DataFrame) -> DataFrame:
    """Quantile sketches of all measures for each language and source, over documents that pass the base rules."""
    return features.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.expr(m.value), F.lit(SKETCH_SIZE)).alias(m.name) for m in MEASURES])


def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Sketches of larger groups, or of several deliveries, out of those of their parts."""
    return sketches.groupBy(*keys).agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(m.name, F.lit(SKETCH_SIZE)).alias(m.name) for m in MEASURES])


def _limits(measure: Measure) -> Column:
    """The lowest and the highest value of a measure that counts as usual, from its sketch."""
    low, middle, high = (F.kll_sketch_get_quantile_double(measure.name, F.lit(q)) for q in (0.25, 0.5, 0.75))
    least = F.lit(measure.least)
    lowest = middle - F.greatest(middle - low, least) * measure.times if measure.both_sides else F.lit(0.0)
    return F.struct(lowest.alias("low"), (middle + F.greatest(high - middle, least) * measure.times).alias("high"))


def find_limits(sketches: DataFrame) -> DataFrame:
    """The limits of every language and source: its own, or those of the next larger group with enough documents."""
    def limits(found: DataFrame, name: str, *keys: str) -> DataFrame:
        return found.select(*keys, F.struct("n", *[_limits(m).alias(m.name) for m in MEASURES]).alias(name))

    own = limits(sketches, "own", "lang", "source")
    langs = merge_sketches(sketches, "lang")
    everything = limits(merge_sketches(langs), "everything")
    groups = own.join(limits(langs, "of_lang", "lang"), "lang").join(F.broadcast(everything))  # a single row
    chosen = F.when(F.col("own.n") >= ENOUGH, F.col("own")).when(F.col("of_lang.n") >= ENOUGH, F.col("of_lang"))
    return groups.select("lang", "source", chosen.otherwise(F.col("everything")).alias("limits"))


def judge_documents(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each of ``docs``: its id, language, source, counts, ``base_failed`` and ``kept``.

    ``unusual`` names the measures outside their limits.
    """
    features = save_shared(count_features(docs, id, text), "text-features")
    limits = save_shared(find_limits(sketch_measures(features)), "quality-limits")
    unusual = F.array_compact(F.array(*[
        F.when(~F.expr(m.value).between(F.col(f"limits.{m.name}.low"), F.col(f"limits.{m.name}.high")), F.lit(m.name))
        for m in MEASURES]))
    judged = features.join(bounded_broadcast(limits), ["lang", "source"], "left").withColumn(
        "unusual", F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(unusual))
    return judged.select(F.col("id").alias(id), "lang", "source", *COUNTS, "base_failed", "unusual",
                         (~F.col("base_failed") & (F.size("unusual") == 0)).alias("kept"))
