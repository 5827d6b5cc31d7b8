"""Ranked search for terms by Block-Max MaxScore.

Documents are indexed in segments of bounded size. A segment sorts its documents by
their number of terms and cuts them into blocks, and each term has one list per segment:
its blocks, the largest frequency in each, and the packed postings. Statistics of the
whole corpus come from the stored lists, so the texts are read once for any number of
searches.

A search walks the blocks of a segment with the score of its last place as the bar. Terms
whose bounds for the whole list together stay below the bar can't lift a document over it
on their own, so only the lists of the other, essential terms name candidates. The bounds
of the block then reject most candidates before the postings of the remaining terms are
unpacked. The best places of all segments are merged into the result.

The score of a document sums, over the terms of a query and their repeats, the weight of
the term, ``floor(1000 ln((2N+2) / (2df+1)))``, times its saturated frequency,
``10**9 tf div (1000 tf + 8m)`` with ``m = 25 + 75nN div L``. ``N`` counts the documents with
a term, ``L`` all terms, ``n`` those of the document and ``df`` the documents with the term.

Defined results: terms are runs of ASCII letters and digits and any other characters
outside ASCII; only A-Z are lower-cased. Null and empty texts have no terms and are never
found. Equal scores go by the smaller id; a document without an id comes after its equals.
Repeated rows are ranked each on their own. Texts of queries with the same id count as one
query, and queries without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from statwerk.llm.terms import WORD_BYTES, split_terms, terms_of, utf8
from statwerk.operators.dims import bounded_broadcast
from statwerk.session import save_shared

#: Documents of a block: a place in a block fits one byte.
BLOCK = 256
#: A segment is closed when it holds so many documents or terms.
SEGMENT_DOCS, SEGMENT_TERMS = 1 << 16, 1 << 23
#: Queries that search a segment together.
GROUP_QUERIES = 1000
#: Stands for a missing document id, so that it comes last.
NO_ID = (1 << 63) - 1

INDEX = ("segment long, term binary, held long, blocks array<int>, sizes array<int>, most array<int>, postings binary, "
         "doc_ids array<long>, lengths array<int>")


class Segment:
    """Collects documents and turns them into the rows of one index segment."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.lengths: list[int] = []
        self.codes: dict[bytes, int] = {}
        self.terms: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int, text: bytes) -> None:
        found = split_terms(text, WORD_BYTES)
        if found:
            codes = self.codes
            self.terms.append(np.fromiter((codes.setdefault(t, len(codes)) for t in found), np.int32, len(found)))
            self.ids.append(doc_id)
            self.lengths.append(len(found))
            self.size += len(found)

    def full(self) -> bool:
        return len(self.ids) >= SEGMENT_DOCS or self.size >= SEGMENT_TERMS

    def rows(self, segment: int) -> Iterator[pa.RecordBatch]:
        """One row with the documents, then one for each term."""
        lengths = np.array(self.lengths, np.int64)
        order = np.argsort(lengths, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        names = pa.array(list(self.codes), pa.binary())
        key = np.concatenate(self.terms).astype(np.int64) << 32 | np.repeat(place, lengths)
        key, tf = np.unique(key, return_counts=True)
        term, doc = key >> 32, key & 0xFFFFFFFF

        starts = np.flatnonzero(np.diff(term * BLOCK * len(order) + doc // BLOCK, prepend=-1))
        sizes = np.diff(starts, append=len(key))
        most = np.maximum.reduceat(tf, starts)
        width = _width(most)
        ends = np.cumsum(sizes * (1 + width))
        data = np.zeros(ends[-1], np.uint8)
        at = np.repeat(ends - sizes * (1 + width) - starts, sizes) + np.arange(len(key))
        data[at] = doc % BLOCK
        tf_width, tf_at = np.repeat(width, sizes), np.repeat(ends - sizes * width, sizes)
        tf_at += (np.arange(len(key)) - np.repeat(starts, sizes)) * tf_width
        for byte in range(int(width.max())):
            own = tf_width > byte
            data[tf_at[own] + byte] = tf[own] >> (8 * byte) & 255

        first = np.flatnonzero(np.diff(term[starts], prepend=-1))  # of each term, among the blocks
        lists = pa.array(np.append(first, len(starts)), pa.int32())
        held = np.add.reduceat(sizes, first)

        def listed(values: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(lists, pa.array(values, pa.int32()))

        byte_ends = np.append(0, ends[np.append(first[1:], len(starts)) - 1]).astype(np.int32)
        postings = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(byte_ends), pa.py_buffer(data)])
        schema = ["segment", "term", "held", "blocks", "sizes", "most", "postings", "doc_ids", "lengths"]
        yield pa.RecordBatch.from_arrays([
            pa.array([segment]), pa.array([None], pa.binary()), pa.array([len(order)], pa.int64()),
            *[pa.array([None], pa.list_(pa.int32()))] * 3, pa.array([None], pa.binary()),
            pa.array([np.array(self.ids, np.int64)[order]], pa.list_(pa.int64())),
            pa.array([lengths[order]], pa.list_(pa.int32()))], schema)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(first), segment)), names, pa.array(held), listed(doc[starts] // BLOCK), listed(sizes),
            listed(most), postings, pa.nulls(len(first), pa.list_(pa.int64())),
            pa.nulls(len(first), pa.list_(pa.int32()))], schema)


def _width(most: np.ndarray) -> np.ndarray:
    """Bytes of each frequency in a block, by the largest one."""
    return np.where(most < 1 << 8, 1, np.where(most < 1 << 16, 2, 4))


def build_index(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Index all ``docs`` in the shared folder; the result is what ``search`` takes.

    ``id`` must be a whole number.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, segment = TaskContext.get().partitionId() << 32, Segment()
        for batch in batches:
            for doc_id, body in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                segment.add(doc_id, body)
                if segment.full():
                    yield from segment.rows(number)
                    number, segment = number + 1, Segment()
        if segment.ids:
            yield from segment.rows(number)

    rows = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).cast("string").alias("text"))
    return save_shared(rows.mapInArrow(run, INDEX), "term-index")


def search(index: DataFrame, queries: DataFrame, top: int = 10, query_id: str = "item_id",
           text: str = "text") -> DataFrame:
    """The ``top`` documents of each query: ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (above 0)."""
    size = index.where("term is null").agg(
        F.coalesce(F.sum("held"), F.lit(0)), F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)"))).first()
    asked = (queries.where(F.col(query_id).isNotNull())
             .select(F.col(query_id).cast("long").alias("query"), F.explode(terms_of(text)).alias("term"))
             .groupBy("query", "term").agg(F.count("*").alias("times")))
    lists = index.where("term is not null").join(
        bounded_broadcast(asked.select("term").distinct()), "term", "left_semi")
    weight = F.floor(F.lit(1000.0) * F.log((F.lit(2.0) * size[0] + 2) / (F.lit(2.0) * F.col("df") + 1)))
    weights = lists.groupBy("term").agg(F.sum("held").alias("df")).select("term", weight.cast("long").alias("weight"))

    groups = asked.select("query").distinct().count() // GROUP_QUERIES + 1
    part = F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int")
    wanted = (asked.join(weights, "term").groupBy("term", part.alias("part"))
              .agg(F.collect_list(F.struct("query", (F.col("weight") * F.col("times")).alias("weight"))).alias("asked")))
    rows = lists.join(bounded_broadcast(wanted), "term").select(
        "segment", "part", "blocks", "sizes", "most", "postings", "doc_ids", "lengths",
        F.col("asked.query").alias("queries"), F.col("asked.weight").alias("weights"))
    none = F.lit(None).cast("array<long>")
    documents = index.where("term is null").select(
        "segment", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"), "blocks", "sizes", "most",
        "postings", "doc_ids", "lengths", none.alias("queries"), none.alias("weights"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return _search_segment(rows, size[0], size[1], top)

    found = rows.unionByName(documents).groupBy("segment", "part").applyInPandas(run, "query long, doc_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        F.col("query").alias(query_id), "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


class PostingList:
    """The postings of one term in a segment, unpacked block by block."""

    def __init__(self, row, share: np.ndarray) -> None:
        self.most, self.sizes = np.asarray(row.most, np.int64), np.asarray(row.sizes, np.int64)
        self.width = _width(self.most)
        self.at = np.cumsum(self.sizes * (1 + self.width)) - self.sizes * (1 + self.width)
        self.data, self.share = row.postings, share
        blocks = np.asarray(row.blocks, np.int64)
        self.slot = np.full(len(share) // BLOCK + 1, -1)
        self.slot[blocks] = np.arange(len(blocks))
        # A block's shortest document comes first, so its length and the largest frequency bound all others.
        self.bound = np.zeros(len(self.slot), np.int64)
        self.bound[blocks] = saturated(self.most, share[blocks * BLOCK])
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in the block and the saturated frequencies there."""
        if number not in self.unpacked:
            k = self.slot[number]
            at, size, width = int(self.at[k]), int(self.sizes[k]), int(self.width[k])
            place = np.frombuffer(self.data, np.uint8, size, at)
            tf = np.frombuffer(self.data, f"<u{width}", size, at + size).astype(np.int64)
            self.unpacked[number] = place, saturated(tf, self.share[number * BLOCK + place.astype(np.int64)])
        return self.unpacked[number]


def saturated(tf: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The part of a term's weight that a document earns by its frequency."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * share)


def _search_segment(rows: pd.DataFrame, n_docs: int, n_terms: int, top: int) -> pd.DataFrame:
    documents = rows[rows["doc_ids"].notna()].iloc[0]
    ids = np.asarray(documents["doc_ids"], np.int64)
    share = 25 + 75 * np.asarray(documents["lengths"], np.int64) * n_docs // n_terms
    asked: dict[int, list[tuple[int, PostingList]]] = {}
    for row in rows[rows["doc_ids"].isna()].itertuples():
        postings = PostingList(row, share)
        for query, weight in zip(row.queries, row.weights):
            if weight > 0:
                asked.setdefault(query, []).append((int(weight), postings))
    found = [(query, *hit) for query, lists in asked.items() for hit in best_documents(lists, ids, top)]
    return pd.DataFrame(found, columns=["query", "doc_id", "score"], dtype="int64")


def best_documents(lists: list[tuple[int, PostingList]], ids: np.ndarray, top: int) -> list[tuple[int, int]]:
    """Ids and scores of the best documents of a segment for one query, given its weighted lists."""
    lists = sorted(lists, key=lambda x: x[0] * int(x[1].bound.max()))
    weights = np.array([w for w, _ in lists])
    bounds = np.array([p.bound for _, p in lists]) * weights[:, None]
    together = np.cumsum(bounds.max(axis=1))
    blocks = np.cumsum(bounds, axis=0)  # of each term and all weaker ones, by block
    best_ids, best_scores, bar, essential = np.empty(0, np.int64), np.empty(0, np.int64), 1, 0
    for block in np.flatnonzero(blocks[-1]).tolist():
        if blocks[-1, block] < bar or not bounds[essential:, block].any():
            continue
        score = np.zeros(BLOCK, np.int64)
        for k in range(essential, len(lists)):
            if bounds[k, block]:
                place, part = lists[k][1].block(block)
                score[place] += part * weights[k]
        open_ = np.flatnonzero(score)
        for k in range(essential - 1, -1, -1):
            open_ = open_[score[open_] + blocks[k, block] >= bar]
            if not len(open_):
                break
            if bounds[k, block]:
                place, part = lists[k][1].block(block)
                score[place] += part * weights[k]
        open_ = open_[score[open_] >= bar]
        if len(open_):
            best_ids = np.append(best_ids, ids[block * BLOCK + open_])
            best_scores = np.append(best_scores, score[open_])
            order = np.lexsort((best_ids, -best_scores))[:top]
            best_ids, best_scores = best_ids[order], best_scores[order]
            if len(order) == top:
                bar = int(best_scores[-1])  # an equal score may still win by its id
                essential = int(np.searchsorted(together, bar))
    return list(zip(best_ids.tolist(), best_scores.tolist()))
