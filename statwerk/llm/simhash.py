"""Near duplicates by SimHash, linked through the generalised pigeonhole principle.

A fingerprint holds 64 bits, each decided by a majority among the hashes of a
text's word shingles. Two fingerprints that differ in at most ``distance`` bits are
linked. To find all such pairs without comparing every pair, the bits are split
into partitions with a threshold each. If the thresholds add up to ``distance`` minus
the number of partitions plus one, any linked pair agrees in some partition up to
that partition's threshold. So every fingerprint looks up its own partition values
and those within the threshold, and each pair met is verified on all bits.

Correlated bits share a partition, which leaves the others more selective, and
dynamic programming picks the thresholds with the least estimated work. The plan
rests on bit counts over all fingerprints; it changes the time taken, never the links.

Defined results: a null text counts as empty; a text without words has fingerprint 0
and is linked like any other. Copies share a fingerprint and so a component. A
component is named by its smallest id; null ids are ignored for that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statwerk.operators.components import connected_components, group_for_join
from statwerk.session import save_shared

BITS = 64
SEED = 42
#: Cost of shuffling one looked-up value, in compared pairs.
LOOKUP_COST = 20.0


def fingerprint(text: str | None, words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text (ASCII case is ignored)."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    starts = [0, *accumulate(len(p) + 1 for p in parts)]
    last = max(1, len(parts) - words + 1)
    ends = starts[words:] if len(parts) >= words else [len(joined) + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip(starts[:last], ends)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for block in range(0, last, 1 << 16):  # bounds the memory for very long texts
        ones += np.unpackbits(hashes[block:block + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, id: str, text: str, words: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), "<u8", batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view("<i8"))], ["id", "fingerprint"])

    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint long")


def count_bits(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of rows of ``prints``, and for each pair of bits how many rows have both set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS, dtype=np.int32)), pa.array(both.ravel())], ["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(run, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS)
    for row in cells.collect():  # 4,096 rows at any size of the corpus
        both[row.cell] = row.n
    return prints.count(), both.reshape(BITS, BITS)


def group_correlated_bits(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` equal partitions, each grown around correlated bits."""
    share = both / max(rows, 1)
    set_ = np.diag(share)
    spread = np.sqrt(np.maximum(set_ * (1 - set_), 1e-9))
    tie = np.abs((share - np.outer(set_, set_)) / np.outer(spread, spread))
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        free = sorted(left)
        seed = max(free, key=lambda b: (sum(sorted((tie[b, o] for o in free if o != b), reverse=True)[:size]), -b))
        group = [seed]
        while len(group) < size:
            group.append(max((b for b in free if b not in group), key=lambda b: (tie[b, group].sum(), -b)))
        groups.append(sorted(group))
        left -= set(group)
    return groups


def allocate_thresholds(rows: int, both: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Estimated work and thresholds (-1: partition unused) that add up as the principle asks."""
    rows = max(rows, 1)  # looking up values has its price for an empty table too
    set_ = np.diag(both) / rows
    options = []
    for group in groups:
        near = np.zeros(distance + 1)  # chance that two fingerprints differ in so many bits of the group
        near[0] = 1.0
        for b in group:
            differs = 2 * set_[b] * (1 - set_[b])
            near = near * (1 - differs) + np.concatenate([[0.0], near[:-1]]) * differs
        costs, values = [(0.0, -1)], 0
        for t in range(distance + 1):
            values += len(list(combinations(range(len(group)), t))) if t < 3 else len(group) ** 3 // 6
            costs.append((LOOKUP_COST * rows * (1 + values) + rows * rows * near[:t + 1].sum(), t))
        options.append(costs)
    best = {0: (0.0, [])}
    for costs in options:
        reached: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for extra, t in costs:
                now = (cost + extra, [*chosen, t])
                reached[total + t] = min(reached.get(total + t, now), now)
        best = reached
    return best[distance - len(groups) + 1]


def plan_partitions(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """Partitions of the bits with their thresholds, for the least estimated work."""
    rows, both = count_bits(prints)
    plans = []
    for parts in range(1, distance + 2):
        groups = group_correlated_bits(rows, both, parts)
        work, thresholds = allocate_thresholds(rows, both, groups, distance)
        plans.append((work, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _signed(bits: Iterable[int]) -> int:
    """The long with these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def link_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that differ in 1 to ``distance`` bits.

    ``prints`` holds each fingerprint once. Its partition values are joined with
    those of its neighbours; a pair leaves the join only when all bits agree with
    the distance. A frequent value is split over tasks by adaptive execution.
    """
    own, around = [], []  # part, bits of the partition, bits to flip
    for part, (group, threshold) in enumerate(plan_partitions(prints, distance)):
        own.append((part, _signed(group), 0))
        around += [(part, _signed(group), _signed(flip)) for t in range(threshold + 1) for flip in combinations(group, t)]

    def values(name: str, rows: list[tuple[int, int, int]]) -> DataFrame:
        looked_up = F.explode(F.array(*[F.struct(*map(F.lit, r)) for r in rows])).alias("e")
        value = F.col(name).bitwiseAND(F.col("e.col2")).bitwiseXOR(F.col("e.col3"))
        return (prints.select(F.col("fingerprint").alias(name), looked_up)
                .select(name, F.col("e.col1").alias("part"), value.alias("value")))

    left, right = values("a", own), values("b", around)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return left.join(right, (left["part"] == right["part"]) & (left["value"] == right["value"])
                     & (F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicate_components(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 3,
                              distance: int = 3) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (long) and ``component_id``, the
    smallest id among the documents it is linked to, directly or through others."""
    prints = save_shared(add_fingerprints(docs, id, text, words), "fingerprints")
    distinct = save_shared(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    components = connected_components(link_fingerprints(distinct.select("fingerprint"), distance), "a", "b")
    rooted = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    names = group_for_join(rooted, "root").agg(F.min("first").alias("component_id")).drop("_spread")
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 3,
                         distance: int = 3) -> DataFrame:
    """The rows of ``docs`` that stay: exactly one of each component, the one with the smallest id.

    All columns stay as they are. Rows are told apart by id and text, so rows that share an id
    are judged one by one. Rows without an id come after all others.
    """
    key = F.struct(F.col(id).isNull().alias("no_id"), F.col(id).alias("id"), F.xxhash64(text).alias("digest"))
    keyed = docs.select(F.struct("*").alias("_row"), key.alias("_key"))
    parts = near_duplicate_components(keyed.select("_key", F.col("_row")[text].alias("_text")), "_key", "_text", words, distance)
    judged = save_shared(parts.groupBy("_key").agg(
        F.count("*").alias("_copies"), F.min(F.col("_key") == F.col("component_id")).alias("_stays")), "near-duplicate-rows")
    kept = keyed.join(judged.where("not _stays").select("_key"), "_key", "left_anti")
    repeated = judged.where("_stays and _copies > 1").select("_key")
    if not repeated.isEmpty():  # equal rows, of which any one may stay
        kept = kept.join(repeated, "_key", "left_anti").unionByName(
            kept.join(repeated, "_key", "left_semi").groupBy("_key").agg(F.first("_row").alias("_row")))
    return kept.select("_row.*")
