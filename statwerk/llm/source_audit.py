"""How far the vocabulary of each source departs from other sources of its language.

Only terms in enough documents of a language count. They are found by iceberg prefix
refinement: the first bytes of all terms are counted by documents, prefixes in too few
documents are discarded with every term they begin, and the rest are extended level by
level until only whole terms remain. A prefix is in at least as many documents as any of
its terms, so no kept term is lost, and the long tail of rare terms never meets a shuffle.

The texts are read once. Each task counts prefixes and terms of a bounded number of
documents and writes them to the shared folder; documents are disjoint, so these counts
add up. Sources are then compared in blocks of terms and tiles of sources, so no task
holds the whole vocabulary or all sources of a language.

Shares are whole numbers: ``p = 1 + floor(10**9 (count + 1) / (N + V))`` for a term's count
in a group with ``N`` kept terms, repeats included, and ``V`` different kept terms in the
language. The distance of ``p`` from ``q`` is ``(p - q)**2 div q``.

Defined results: a null text, language or source counts as empty, and the empty language
and source are groups like any other. Terms are runs of ASCII letters and characters
outside ASCII; only A-Z are lower-cased. Repeated rows count as documents of their own. A
group without kept terms is compared too. A language with one source has no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statwerk.llm.terms import LETTER_BYTES, Codes, split_terms, utf8
from statwerk.operators.dims import bounded_broadcast
from statwerk.session import save_shared

#: Lengths in bytes at which prefixes are counted.
LEVELS = (4, 8)
#: Stands for whole terms among the levels.
WHOLE = 0
#: A task writes its counts after so many terms.
PART_TERMS = 1 << 23
#: Terms of a block and sources of a tile in the comparison.
BLOCK_TERMS, TILE_SOURCES = 4096, 128

COUNTS = "level int, lang string, term binary, docs long, sources array<long>, times array<long>"


class Counts:
    """Counts the prefixes and terms of some documents of one language."""

    def __init__(self) -> None:
        self.codes = Codes()
        self.terms: list[np.ndarray] = []
        self.sources: list[int] = []

    def add(self, source: int, text: bytes) -> int:
        found = split_terms(text, LETTER_BYTES)
        self.terms.append(self.codes.of(found))
        self.sources.append(source)
        return len(found)

    def rows(self, lang: str, least_docs: int) -> Iterator[pa.RecordBatch]:
        """The documents of each prefix, then those of each term with its repeats by source.

        A prefix of a term in ``least_docs`` documents is in as many, which is all that must
        be known of it. Only for other prefixes the documents of their terms are united.
        """
        doc = np.repeat(np.arange(len(self.terms), dtype=np.int32), [len(t) for t in self.terms])
        key, repeats = np.unique(np.concatenate(self.terms).astype(np.int64) << 32 | doc, return_counts=True)
        if not len(key):
            return
        term, doc, names = key >> 32, key & 0xFFFFFFFF, list(self.codes)
        docs = np.bincount(term)
        for level in LEVELS:
            prefixes = Codes()
            longer = np.flatnonzero([len(t) > level for t in names])
            prefix = np.full(len(names), -1)
            prefix[longer] = prefixes.of([names[k][:level] for k in longer])
            held = np.zeros(len(prefixes), np.int64)
            np.maximum.at(held, prefix[longer], docs[longer])
            unsure = np.zeros(len(names), bool)
            unsure[longer] = held[prefix[longer]] < least_docs
            rare = unsure[term]
            pairs = np.unique(prefix[term[rare]] << 32 | doc[rare]) >> 32
            held = np.maximum(held, np.bincount(pairs, minlength=len(prefixes)))
            nothing = pa.nulls(len(prefixes), pa.list_(pa.int64()))
            yield _batch(level, lang, list(prefixes), held, nothing, nothing)

        sources, number = np.unique(self.sources, return_inverse=True)
        pairs, at = np.unique(term * len(sources) + number[doc], return_inverse=True)
        lists = pa.array(np.searchsorted(pairs, np.arange(len(names) + 1) * len(sources)), pa.int32())
        times = np.bincount(at, weights=repeats).astype(np.int64)
        yield _batch(WHOLE, lang, names, docs, pa.ListArray.from_arrays(lists, pa.array(sources[pairs % len(sources)])),
                     pa.ListArray.from_arrays(lists, pa.array(times)))


def _batch(level: int, lang: str, names: list[bytes], docs: np.ndarray, sources: pa.Array, times: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([level] * len(names), pa.int32()), pa.array([lang] * len(names), pa.string()), pa.array(names, pa.binary()),
        pa.array(docs, pa.int64()), sources, times], ["level", "lang", "term", "docs", "sources", "times"])


def count_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """Counts of prefixes (by ``level``) and whole terms of all ``docs``, in parts that add up.

    ``docs`` holds ``lang``, the number of the source as ``number``, and ``text``. Counts of
    prefixes are exact up to ``least_docs`` and may be too small beyond it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counts] = {}
        size = 0
        for batch in batches:
            for lang, number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2))):
                size += counts.setdefault(lang, Counts()).add(number, text)
                if size >= PART_TERMS:
                    for name, held in counts.items():
                        yield from held.rows(name, least_docs)
                    counts, size = {}, 0
        for name, held in counts.items():
            yield from held.rows(name, least_docs)

    return save_shared(docs.select("lang", "number", "text").mapInArrow(run, COUNTS), "term-counts")


def frequent_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """Whole terms in at least ``least_docs`` documents of their language: ``lang``, ``number``, ``term`` and ``times``."""
    kept = None
    for level in LEVELS:
        found = _with_enough(_extend(counts.where(F.col("level") == level), kept, level), least_docs, "prefix")
        kept = save_shared(found if kept is None else found.unionByName(kept), "prefixes")
    terms = _extend(counts.where(F.col("level") == WHOLE), kept, None)
    terms = terms.join(_with_enough(terms, least_docs, "term"), ["lang", "term"], "left_semi")
    held = terms.select("lang", "term", F.explode(F.arrays_zip("sources", "times")).alias("held"))
    return held.groupBy("lang", F.col("held.sources").alias("number"), "term").agg(F.sum("held.times").alias("times"))


def _with_enough(counts: DataFrame, least_docs: int, name: str) -> DataFrame:
    return (counts.groupBy("lang", F.col("term").alias(name)).agg(F.sum("docs").alias("docs"))
            .where(F.col("docs") >= least_docs).select("lang", name))


def _extend(counts: DataFrame, kept: DataFrame | None, level: int | None) -> DataFrame:
    """Rows of ``counts`` whose longest shorter prefix was kept."""
    if kept is None:
        return counts.withColumn("prefix", F.lit(None).cast("binary"))
    shorter = [n for n in LEVELS if level is None or n < level]
    parent: Column = F.lit(None).cast("binary")
    for n in shorter:
        parent = F.when(F.length("term") > n, F.substring("term", 1, n)).otherwise(parent)
    rows = counts.withColumn("prefix", parent)
    return rows.where("prefix is null").unionByName(
        rows.where("prefix is not null").join(kept, ["lang", "prefix"], "left_semi").select(*rows.columns))


def share(count: Column, total: Column) -> Column:
    """``1 + floor(10**9 (count + 1) / total)``, exact for counts of any size."""
    return F.lit(1) + F.call_function("div", (count + 1).cast("decimal(19,0)") * F.lit(10 ** 9).cast("decimal(10,0)"),
                                      total.cast("decimal(19,0)"))


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def audit_sources(docs: DataFrame, least_docs: int = 3, top_terms: int = 200, lang: str = "lang", source: str = "source",
                  text: str = "text") -> DataFrame:
    """What sets each source apart: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` holds the distance from every other source of the language, summed over
    all kept terms. Part ``term`` holds the ``top_terms`` terms that the source uses more
    than its language and that add most to the distance from it.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"),
                       F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), F.col(text).cast("string").alias("text"))
    sources = save_shared(docs.select("lang", "source").distinct().withColumn("number", F.monotonically_increasing_id()), "sources")
    counts = count_terms(docs.join(bounded_broadcast(sources), ["lang", "source"]), least_docs)
    terms = save_shared(frequent_terms(counts, least_docs), "frequent-terms")
    by_lang = save_shared(terms.groupBy("lang", "term").agg(F.sum("times").alias("lang_times")), "terms-of-languages")
    langs = by_lang.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_times").alias("lang_n"))
    held = terms.groupBy("number").agg(F.sum("times").alias("n"))
    groups = save_shared(sources.join(held, "number", "left").join(langs, "lang", "left").select(
        "lang", "source", "number", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("v", F.lit(0)).alias("v"), "lang_n"),
        "source-groups")

    known = terms.join(bounded_broadcast(groups.drop("lang")), "number").withColumn("p", share(F.col("times"), F.col("n") + F.col("v")))
    apart = (known.join(by_lang, ["lang", "term"]).withColumn("q", share(F.col("lang_times"), F.col("lang_n") + F.col("v")))
             .where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                                    distance(F.col("p"), F.col("q")).alias("value")))
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    apart = apart.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top_terms)
    pairs = _compare_sources(known, groups).withColumn("rank", F.row_number().over(ranks))
    return pairs.unionByName(apart)


def _compare_sources(known: DataFrame, groups: DataFrame) -> DataFrame:
    """The distance of each source from every other one of its language, over all kept terms."""
    none = F.when(F.col("v") > 0, share(F.lit(0), F.col("n") + F.col("v"))).otherwise(F.lit(1))
    members = groups.select("lang", "source", "number", "v", none.alias("p"))
    tiles = members.groupBy("lang").agg(F.expr(f"count(*) div {TILE_SOURCES} + 1").alias("tiles"))

    def dealt(rows: DataFrame, block: Column) -> DataFrame:
        """Each row once for every tile of sources that its own is compared with."""
        rows = (rows.withColumn("block", block).join(tiles, "lang")
                .withColumn("tile", F.pmod(F.xxhash64("number"), F.col("tiles")))
                .withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)"))))
        return rows.select("lang", F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"),
                           "block", "number", "tile", "term", "p")

    blocks = F.expr(f"v div {BLOCK_TERMS}")
    counted = dealt(known, F.pmod(F.xxhash64("term"), blocks + 1))
    present = dealt(members.withColumn("term", F.lit(None).cast("binary")), F.explode(F.sequence(F.lit(0).cast("long"), blocks)))
    sums = (counted.unionByName(present).groupBy("lang", "tile_a", "tile_b", "block")
            .applyInPandas(_compare_block, "a long, b long, value long, seen long")
            .groupBy("a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")))
    one = members.select("lang", "source", F.col("number").alias("a"), "v", "p")
    two = members.select(F.col("source").alias("item"), F.col("number").alias("b"), F.col("p").alias("q"))
    # Terms that neither source has add the same for each of them.
    rest = (F.col("v") - F.col("seen")) * distance(F.col("p"), F.col("q"))
    return sums.join(one, "a").join(two, "b").select(
        "lang", "source", F.lit("pair").alias("part"), "item", (F.col("value") + rest).alias("value"))


def _compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed distances between the sources of two tiles over one block of terms."""
    counted, members = rows[rows["term"].notna()], rows[rows["term"].isna()]
    numbers, tile, none = members["number"].to_numpy(), members["tile"].to_numpy(), members["p"].to_numpy()
    codes, seen = pd.factorize(counted["term"])
    shares = np.repeat(none[:, None], len(seen), axis=1)
    shares[pd.Index(numbers).get_indexer(counted["number"]), codes] = counted["p"].to_numpy()
    tile_a, tile_b = rows["tile_a"].iloc[0], rows["tile_b"].iloc[0]
    out = []
    for k in range(len(numbers)):
        others = np.flatnonzero((tile == (tile_b if tile[k] == tile_a else tile_a)) & (np.arange(len(numbers)) != k))
        q = shares[others]
        out.append(pd.DataFrame({"a": numbers[k], "b": numbers[others],
                                 "value": ((shares[k] - q) ** 2 // q).sum(axis=1)}))
    return pd.concat(out).assign(seen=len(seen))
