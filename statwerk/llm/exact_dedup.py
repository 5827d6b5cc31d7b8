"""Exact duplicates by progressive refinement.

Rows are first grouped by the length of their text and a hash of its beginning,
both cheap and small enough to shuffle for every row. Only rows that share both
with another row can have a copy, so only their whole texts are hashed and
compared. On a corpus with few copies most texts never enter a shuffle.

The groups that survive are passed to the second scan as a bit table of fixed
size. Two groups may share a bit, which makes Spark hash a text in vain but never
changes a result.

Defined results: texts are compared after replacing each run of ASCII white space
by one space; a null text counts as empty. Of equal texts the row with the smallest
id stays, a null id coming last. Of rows repeated with the same id exactly one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statwerk.operators.components import group_for_join

#: Characters of the beginning that the first grouping hashes.
PREFIX_CHARS = 256
#: Bits of the table of surviving groups, which bounds what is broadcast (4 MB of bits).
FILTER_BITS = 1 << 25


def normalized(text: str) -> Column:
    """The text as it is compared: white space runs become one space."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _slot(length: Column, beginning: Column) -> Column:
    return F.pmod(F.xxhash64(length, beginning), F.lit(FILTER_BITS))


def _mark_candidates(docs: DataFrame, text: str) -> DataFrame:
    """Rows of ``docs`` as ``row``, with the normalised text and whether another row may equal it."""
    def shape(df: DataFrame) -> DataFrame:
        return df.select("*", F.length("norm").alias("length"),
                         F.xxhash64(F.substring("norm", 1, PREFIX_CHARS)).alias("beginning"))

    groups = (shape(docs.select(normalized(text).alias("norm"))).groupBy("length", "beginning").count()
              .where("count > 1").select(_slot(F.col("length"), F.col("beginning")).alias("slot")))
    table = groups.groupBy(F.expr("slot div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
    rows = shape(docs.select(F.struct("*").alias("row"), normalized(text).alias("norm")))
    slot = _slot(F.col("length"), F.col("beginning"))
    rows = rows.select("row", "norm", "length", slot.alias("slot"))
    return (rows.join(F.broadcast(table), F.expr("slot div 64") == F.col("word"), "left")
            .select("row", "norm", "length",
                    F.expr("coalesce(getbit(bits, int(slot % 64)), 0) = 1").alias("candidate")))


def find_exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the id that stays and the size of its group.

    Columns: ``id`` under its own name, ``keep_id``, ``group_size`` (long), ``kept``
    and ``text_sha256`` of the normalised text. Spark computes the digest of a text
    without a copy only if the caller uses that column.
    """
    rows = _mark_candidates(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), "text").select(
        F.col("row.id").alias("id"), F.sha2("norm", 256).alias("digest"), "length", "candidate")
    alone = rows.where("not candidate").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))

    members = rows.where("candidate").groupBy("digest", "id").agg(F.count("*").alias("copies"))
    groups = group_for_join(members, "digest").agg(
        F.min("id").alias("keep_id"), F.sum("copies").alias("group_size")).drop("_spread")
    grouped = members.join(groups, "digest").select(
        "id", "keep_id", "group_size", "digest", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    grouped = grouped.select("id", "keep_id", "group_size",
                             (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                             F.col("digest").alias("text_sha256"))
    return alone.unionByName(grouped).withColumnRenamed("id", id)


def drop_exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, whole and with all their columns.

    Rows that can have no copy pass straight through; the others are grouped by
    their digest, and copies are reduced on the executors before the shuffle.
    """
    rows = _mark_candidates(docs, text)
    key = F.struct(F.col(f"row.{id}").isNull(), F.col(f"row.{id}"))
    first = (rows.where("candidate").groupBy(F.sha2("norm", 256).alias("digest"))
             .agg(F.min_by("row", key).alias("row")))
    return rows.where("not candidate").select("row.*").unionByName(first.select("row.*"))
