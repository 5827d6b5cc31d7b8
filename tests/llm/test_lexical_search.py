"""Ranked search against scoring every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from statwerk.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c.group().lower(), text or ""))


def _ranked(docs, items, top):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for t, d in df.items()}
    found = {}
    for item, text in items:
        hits = []
        for (i, c), size in zip(counts, sizes):
            m = 25 + 75 * size * n // total if total else 0
            score = sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if t in c)
            hits += [(-score, math.inf if i is None else i)] if score else []
        found[item] = [(i, -s) for s, i in sorted(hits)[:top]]
    return {k: v for k, v in found.items() if v}


def _searched(spark, docs, items, top):
    index = lexical_search.build_index(docs)
    found = {}
    for r in lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string"), top).collect():
        found.setdefault(r.item_id, []).append((r["rank"], math.inf if r.doc_id is None else r.doc_id, r.score))
    assert all([r[0] for r in sorted(v)] == list(range(1, len(v) + 1)) for v in found.values())
    return {k: [r[1:] for r in sorted(v)] for k, v in found.items()}


@pytest.mark.parametrize("segment_docs", [1 << 16, 300])
def test_places_equal_those_of_full_scoring(spark, documents, monkeypatch, segment_docs):
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCS", segment_docs)
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(4000)] + ["Ünder", "ÄÖ", "x1", "Über-all", "日本"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 30, 200])))) for i in range(1200)]
    docs += [(2000 + i, "same words here w1") for i in range(40)]  # ties
    docs += [(3000, "w1 " * 70_000 + "w2"), (3001, None), (3002, ""), (3003, "... !"), (None, "same words here w1"),
             (5, "same words here w1"), (5, "same words here w1")]
    items = [(k, " ".join(rng.choices(words, k=12))) for k in range(25)]
    items += [(90, "SAME, same words"), (91, None), (92, "unknown"), (93, "w1"), (94, "日本 日本 ünder")]
    assert _searched(spark, documents(docs), items, 10) == _ranked(docs, items, 10)


def test_all_documents_are_returned_if_few_match(spark, documents):
    docs = [(1, "a b"), (2, "b"), (None, "a"), (3, None)]
    items = [(1, "a"), (2, "b c")]
    assert _searched(spark, documents(docs), items, 10) == _ranked(docs, items, 10)


def test_no_documents_and_no_queries(spark, documents):
    assert not _searched(spark, documents([]), [(1, "a")], 10)
    assert not _searched(spark, documents([(1, None), (2, "a")]), [(None, "a"), (1, None)], 10)


def test_blocks_below_the_bar_stay_packed():
    """Once rare terms have set the bar, blocks that hold only a frequent term are not unpacked."""
    segment = lexical_search.Segment()
    for i in range(256 * 20):
        segment.add(i, b"common rare rare" if i < 12 else b"common filler filler")
    documents, terms = segment.rows(0)
    share = np.full(256 * 20, 100)
    names = terms.column(1).to_pylist()
    lists = {names[k]: lexical_search.PostingList(row, share) for k, row in enumerate(terms.to_pandas().itertuples())}
    found = lexical_search.best_documents([(5, lists[b"common"]), (9000, lists[b"rare"])],
                                          np.asarray(documents.column(7)[0].values), 10)
    assert [i for i, _ in found] == list(range(10))
    assert len(lists[b"common"].unpacked) == len(lists[b"rare"].unpacked) == 1
