"""Approximate nearest neighbours by an inverted multi-index.

Each half of a vector is quantised on its own with a small codebook, so two codebooks
of ``CENTROIDS`` divide the space into ``CENTROIDS`` squared cells. A query takes the
cells in the order of their summed inner products with its two halves, which a heap
yields one by one, until they hold a given share of all entries and enough of them for
all wanted neighbours. The entries of these cells are ranked by their exact inner products.

The codebooks are fitted on a bounded sample. The same sample, searched in full, sets
the share of entries to visit: the smallest that finds the wanted recall. Vectors with
clear clusters need a few cells, vectors without structure about half of them.

Entries are stored in blocks of bounded size, a large cell spread over several of them,
and each block is searched once by all queries that visit one of its cells. Queries are
dealt into groups of bounded size too, so no task holds all entries or all queries.

Defined results: vectors that are null, zero, hold a null or non-finite component, or
have another length than most of the sample take no part. Ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statwerk.session import save_shared

#: Vectors that codebooks and share are fitted on, and those of them that serve as trial queries.
FIT_VECTORS, TRIAL_QUERIES = 12_000, 400
CENTROIDS = 32
#: Recall that the trial queries must reach.
RECALL = 0.95
#: Entries of a block and queries of a group, at most.
BLOCK_ENTRIES, GROUP_QUERIES = 8192, 20_000


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves, and the share and number of entries a query visits at least."""

    first: np.ndarray
    second: np.ndarray
    share: float
    least: int = 0

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        half = self.first.shape[1]
        return _nearest(vectors[:, :half], self.first) * len(self.second) + _nearest(vectors[:, half:], self.second)

    def visit(self, vector: np.ndarray, sizes: np.ndarray) -> list[int]:
        """Cells in the order of their summed inner products, until they hold the share and the least number of entries."""
        half = self.first.shape[1]
        a, b = self.first @ vector[:half], self.second @ vector[half:]
        by_a, by_b = np.argsort(-a, kind="stable").tolist(), np.argsort(-b, kind="stable").tolist()
        a, b, width = (-a[by_a]).tolist(), (-b[by_b]).tolist(), len(by_b)
        wanted, held, visited = max(self.share * sizes.sum(), self.least), 0, []
        size = sizes.tolist()
        heap = [(a[0] + b[0], 0, 0)]
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            cell = by_a[i] * width + by_b[j]
            if size[cell]:
                visited.append(cell)
                held += size[cell]
            if j + 1 < width:
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(by_a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return visited


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids ** 2).sum(axis=1) / 2).argmax(axis=1)


def _codebook(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    distinct = np.unique(vectors, axis=0)
    centroids = distinct[rng.choice(len(distinct), min(CENTROIDS, len(distinct)), replace=False)]
    for _ in range(20):
        near = _nearest(vectors, centroids)
        held = np.bincount(near, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, vectors)
        centroids = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centroids)
    return centroids


def fit_index(vectors: np.ndarray, top: int, recall: float = RECALL) -> MultiIndex:
    """Fit both codebooks, then the smallest share of entries that finds ``recall`` of the true neighbours."""
    rng = np.random.default_rng(11)
    half = vectors.shape[1] // 2
    index = MultiIndex(_codebook(vectors[:, :half], rng), _codebook(vectors[:, half:], rng), 1.0)
    cells = index.cells(vectors)
    sizes = np.bincount(cells, minlength=len(index.first) * len(index.second))
    needed = []
    for k in range(min(TRIAL_QUERIES, len(vectors))):
        score = vectors @ vectors[k]
        score[k] = -np.inf
        order = index.visit(vectors[k], sizes)
        before = np.zeros(len(sizes))
        before[order] = np.cumsum(sizes[order]) - sizes[order]
        needed += (before[cells[np.argsort(-score)[:min(top, len(vectors) - 1)]]] / len(vectors)).tolist()
    share = float(np.quantile(needed, recall)) + 1 / len(vectors) if needed else 1.0
    return MultiIndex(index.first, index.second, min(1.0, share), top + 1)  # a query's own row is no neighbour


def usable(vector: str) -> Column:
    """Whether a vector column can take part in a search."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, top: int = 20, id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``top`` rows of ``vectors`` with the largest inner product for each query.

    ``is_query`` says which rows are queries; a query's own row is no candidate. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    rows = vectors.where(usable(vector) & F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("q"))
    sample = [r.v for r in rows.orderBy(F.xxhash64("id"), "id").limit(FIT_VECTORS).select("v").collect()]
    result = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], result)
    width = max({len(v) for v in sample}, key=[len(v) for v in sample].count)
    index = fit_index(np.array([v for v in sample if len(v) == width]), top)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = index.cells(_matrix(batch.column(1), width)) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int32())], ["id", "v", "q", "cell"])

    placed = save_shared(rows.where(F.size("v") == width).mapInArrow(
        place, "id long, v array<double>, q boolean, cell int"), "neighbour-cells")
    counts = placed.groupBy("cell").agg(F.count("*").alias("n"), F.count_if("q").alias("q")).collect()
    sizes = np.zeros(len(index.first) * len(index.second), np.int64)
    for r in counts:  # at most one row for each pair of centroids
        sizes[r.cell] = r.n
    groups = sum(r.q for r in counts) // GROUP_QUERIES + 1
    # Cells fill the blocks one after another; a large cell goes on in the next ones.
    start = np.cumsum(sizes) - sizes
    first, last = start // BLOCK_ENTRIES, np.maximum(start + sizes - 1, start) // BLOCK_ENTRIES

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, blocks, lists, kept = batch.column(0).to_pylist(), [], [], []
            for k, v in enumerate(_matrix(batch.column(1), width)):
                visited: dict[int, list[int]] = {}
                for cell in index.visit(v, sizes):
                    for block in range(first[cell], last[cell] + 1):
                        visited.setdefault(block, []).append(cell)
                blocks += visited
                lists += visited.values()
                kept += [k] * len(visited)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[k] for k in kept], pa.int64()), batch.column(1).take(pa.array(kept, pa.int64())),
                 pa.array(blocks, pa.int32()), pa.array(lists, pa.list_(pa.int32()))], ["id", "v", "block", "cells"])

    queries = placed.where("q").select("id", "v").mapInArrow(probe, "id long, v array<double>, block int, cells array<int>")
    queries = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    blocks = placed.sparkSession.createDataFrame(
        [(int(c), int(first[c]), int(last[c] - first[c] + 1)) for c in np.flatnonzero(sizes)], "cell int, first int, n int")
    entries = placed.join(F.broadcast(blocks), "cell").select(
        "id", "v", "cell", (F.col("first") + F.pmod(F.xxhash64("id"), F.col("n"))).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))

    def search(here: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return _search_block(here, asked, top)

    found = entries.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _search_block(here: pd.DataFrame, asked: pd.DataFrame, top: int) -> pd.DataFrame:
    """The best entries of one block for each query, among the cells that it visits."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(here) and len(asked):
        entries, ids = np.stack(here["v"].to_numpy()), here["id"].to_numpy()
        cells, cell_of = np.unique(here["cell"].to_numpy(), return_inverse=True)
        for query, vector, visited in zip(asked["id"], asked["v"], asked["cells"]):
            open_ = np.isin(cells, visited)[cell_of] & (ids != query)
            at = np.flatnonzero(open_)
            score = entries[at] @ vector
            if len(at) > top:  # a little below the last place, since rounding differs by the way of summing
                at = at[score >= np.partition(score, -top)[-top] - 1e-9 * np.abs(score).max()]
            score = (entries[at] * vector).sum(axis=1)
            order = np.lexsort((ids[at], -score))[:top]
            out.append((np.full(len(order), query), ids[at][order], score[order]))
    columns = [np.concatenate(c) if out else [] for c in (zip(*out) if out else ([], [], []))]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))
