"""Exact duplicates against grouping by the normalised text in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from statwerk.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

LONG = "word " * 40_000
PAIRS = [(5, "a  b"), (3, "a\tb"), (9, "a b"), (7, None), (8, ""), (1, "x" * 300 + "1"), (2, "x" * 300 + "2"),
         (4, LONG), (6, LONG + " "), (None, "a b"), (None, "alone"), (12, "same"), (12, "same"), (13, "a b")]


def _normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups_equal_those_of_the_whole_texts(documents):
    groups = defaultdict(list)
    for i, t in PAIRS:
        groups[_normal(t)].append(i)
    want = sorted((str(i), str(min((k for k in g if k is not None), default=None)), len(g),
                   hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    got = find_exact_duplicates(documents(PAIRS)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_kept_rows_are_whole(documents):
    docs = documents(PAIRS)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert len(rows) == len({_normal(t) for _, t in PAIRS})
    assert {(r.doc_id, r.text, r.keep_id, r.row) for r in rows} <= {(i, t, f"k{i}", "r") for i, t in PAIRS}


def test_empty_table(documents):
    assert find_exact_duplicates(documents([])).count() == drop_exact_duplicates(documents([])).count() == 0
