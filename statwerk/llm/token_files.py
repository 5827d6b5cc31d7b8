"""Token files: the ids of a corpus, packed by Simple-8b into Parquet files.

Simple-8b packs as many ids into each 64-bit word as fit: four bits select how the
other 60 are divided. An id too large for 60 bits takes an escape and a word of its
own. Ids are packed in blocks, and the word at which each block starts is stored, so
all blocks of a chunk are packed and unpacked at the same time with array operations.

Documents are written in ascending order of their ids. Each row of the files is a
chunk of whole documents with ``part`` and ``ids_before``, which place it in the
corpus: parts follow each other, and a chunk knows the number of ids before it in its
part. Spark's writer commits the files, so a lost executor leaves no partial ones.

Defined results: a null text counts as empty and consists of the end id alone. Null
document ids come first; documents with equal ids stand next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statwerk.llm.bpe import codec

#: Ids in a word and bits for each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 14
#: First value that is too wide for each selector, and the densest possible selector of small ids.
LIMITS = np.array([1 << int(w) for w in WIDTHS], dtype=np.uint64)
SMALL = np.searchsorted(LIMITS, np.arange(1 << 16, dtype=np.uint64), side="right").astype(np.int8)
BLOCK = 1024
#: A chunk is closed when it holds so many ids.
CHUNK_IDS = 1 << 19


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and the first word of each block of ``BLOCK`` ids."""
    n = len(ids)
    if not n:
        return np.empty(0, "<u8"), np.empty(0, np.int32)
    ids = ids.astype(np.uint64)
    need = np.searchsorted(LIMITS, ids, side="right").astype(np.int8) if ids.max() >> np.uint64(16) else SMALL[ids]
    need = np.append(need, np.zeros(COUNTS[0], np.int8))
    ends = np.minimum((np.arange(n) // BLOCK + 1) * BLOCK, n)
    selector = np.full(n, ESCAPE, np.int8)
    open_, most, seen = np.flatnonzero(need[:n] < ESCAPE), need[:n][need[:n] < ESCAPE], 1
    for s in range(ESCAPE - 1, -1, -1):  # what fits a dense selector also fits the wider ones
        for k in range(seen, COUNTS[s]):
            ahead = open_ + k
            most = np.maximum(most, np.where(ahead < ends[open_], need[ahead], 0))
        seen = COUNTS[s]
        open_, most = open_[most <= s], most[most <= s]
        if not len(open_):
            break
        selector[open_] = s
    step = np.append(COUNTS, 1)[selector]

    first = np.zeros(n, bool)  # ids that begin a word, found for all blocks at once
    now = np.arange(0, n, BLOCK)
    while len(now):
        first[now] = True
        later = now + step[now]
        now = later[later < ends[now]]
    starts = np.flatnonzero(first)
    chosen = selector[starts]
    place = np.cumsum(np.where(chosen == ESCAPE, 2, 1)) - np.where(chosen == ESCAPE, 2, 1)
    words = np.zeros(place[-1] + 1 + (chosen[-1] == ESCAPE), "<u8")
    words[place] = chosen
    words[place[chosen == ESCAPE] + 1] = ids[starts[chosen == ESCAPE]]
    for s in np.unique(chosen[chosen != ESCAPE]):
        own = chosen == s
        start, limit, word = starts[own], ends[starts[own]], place[own]
        for k in range(COUNTS[s]):
            inside = start + k < limit
            words[word[inside]] |= ids[start[inside] + k] << np.uint64(4 + k * WIDTHS[s])
    return words, place[np.searchsorted(starts, np.arange(0, n, BLOCK))].astype(np.int32)


def unpack(words: np.ndarray, blocks: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` stored."""
    selector = (words & np.uint64(15)).astype(np.int8)
    is_head = np.ones(len(words), bool)
    for w in np.flatnonzero(selector == ESCAPE):  # rare: ids of more than 60 bits
        if is_head[w]:
            is_head[w + 1] = False
    heads = np.flatnonzero(is_head)
    chosen = selector[heads]
    held = np.append(COUNTS, 1)[chosen]
    before = np.cumsum(held) - held
    block = np.searchsorted(blocks, heads, side="right") - 1
    start = block * BLOCK + before - before[np.searchsorted(heads, blocks)][block]
    limit = np.minimum((block + 1) * BLOCK, n)
    ids = np.zeros(n, "<u8")
    raw = chosen == ESCAPE
    ids[start[raw]] = words[heads[raw] + 1]
    for s in np.unique(chosen[~raw]):
        own = chosen == s
        word, to, end = words[heads[own]], start[own], limit[own]
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            inside = to + k < end
            ids[to[inside] + k] = (word[inside] >> np.uint64(4 + k * WIDTHS[s])) & mask
    return ids


def _chunk(part: int, before: int, names: list, texts: list[bytes], kind: pa.DataType) -> pa.RecordBatch:
    words, blocks = pack(np.frombuffer(b"".join(texts), "<u4"))
    return pa.RecordBatch.from_arrays([
        pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([names], pa.list_(kind)),
        pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64())), pa.array([words.tobytes()], pa.binary()),
        pa.array([blocks], pa.list_(pa.int32()))],
        ["part", "ids_before", "doc_ids", "lengths", "words", "blocks"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id: str = "doc_id",
                      text: str = "text") -> None:
    """Write the token ids of ``docs``, each document closed by ``end_id``, to the new folder ``path``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, size = TaskContext.get().partitionId(), 0, 0
        end = np.array([end_id], "<u4").tobytes()
        names, texts = [], []
        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), codec(tokenizer).encode(batch.column(1))):
                names.append(name)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= CHUNK_IDS:
                    yield _chunk(part, before, names, texts, batch.column(0).type)
                    before, size, names, texts = before + size, 0, [], []
        if names:
            yield _chunk(part, before, names, texts, batch.column(0).type)

    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(run, f"part int, ids_before long, doc_ids array<{kind}>, lengths array<long>, words binary, "
                      "blocks array<int>")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``token_ids`` (four bytes for each id)."""
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    # One row for each task that wrote: few enough to order in one place and to broadcast.
    parts = files.groupBy("part").agg(F.max(F.expr("ids_before + aggregate(lengths, 0L, (a, b) -> a + b)")).alias("ids"))
    parts = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):  # a chunk at a time bounds the memory
                start, names, lengths, words, blocks = (batch.column(c)[k] for c in range(5))
                lengths = np.asarray(lengths.values, dtype=np.int64)
                ids = unpack(np.frombuffer(words.as_py(), "<u8"), np.asarray(blocks.values), int(lengths.sum()))
                data, ends = ids.astype("<u4").tobytes(), np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    names.values, pa.array(start.as_py() + ends - lengths), pa.array(lengths),
                    pa.array([data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())], pa.binary())],
                    ["doc_id", "start", "n_tokens", "token_ids"])

    placed = files.join(F.broadcast(parts), "part").select(
        (F.col("part_start") + F.col("ids_before")).alias("start"), "doc_ids", "lengths", "words", "blocks")
    return placed.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, token_ids binary")
