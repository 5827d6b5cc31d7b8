"""Fingerprints, the search plan and near-duplicate components against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from statwerk.llm.simhash import (
    allocate_thresholds, drop_near_duplicates, fingerprint, group_correlated_bits, link_fingerprints,
    near_duplicate_components)


def _plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().replace(b"\x0b", b" ").split()]
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two", "a b c", "a b c d A B C D", "É é x y É é", "w " * 70_000])
def test_fingerprint_is_the_majority_of_the_shingle_hashes(text):
    assert fingerprint(text) == _plain_fingerprint(text)


def _clusters(count, seed=5):
    """Fingerprints in which many pairs differ in few bits."""
    rng = random.Random(seed)
    found = {0, 1, -1, -(1 << 63)}
    for _ in range(count):
        value = rng.getrandbits(64)
        for _ in range(8):
            found.add(value - (1 << 64) if value >> 63 else value)
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.randrange(64)
    return sorted(found)


def test_all_links_are_found_once(spark):
    prints = _clusters(40)
    values = np.array(prints, dtype=np.int64).view(np.uint64)
    want = {(prints[a], prints[b]) for a in range(len(prints)) for b in range(a + 1, len(prints))
            if np.bitwise_count(values[a] ^ values[b]) <= 3}
    links = link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert len(links) == len(want) and {(r.a, r.b) for r in links} == want


@pytest.mark.parametrize("rows", [10, 10 ** 5, 10 ** 9])
@pytest.mark.parametrize("parts", [1, 2, 3, 4])
def test_thresholds_add_up_as_the_pigeonhole_principle_asks(rows, parts):
    both = np.full((64, 64), rows / 4) + np.eye(64) * rows / 4
    groups = group_correlated_bits(rows, both, parts)
    assert sorted(b for g in groups for b in g) == list(range(64))
    assert sum(allocate_thresholds(rows, both, groups, 3)[1]) == 3 - parts + 1


def test_components_and_kept_documents(documents):
    base = " ".join(f"w{k}" for k in range(400))
    pairs = [(4, base), (2, base.upper()), (9, base + " end"), (7, "something else entirely here"), (5, None), (6, " "),
             (None, "without an id"), (11, base)]
    found = {r.doc_id: r for r in near_duplicate_components(documents(pairs)).collect()}
    assert len(found) == len(pairs)
    assert [found[i].component_id for i in (4, 2, 11, 7, 5, 6)] == [2, 2, 2, 7, 5, 5]
    near = bin(fingerprint(base) ^ fingerprint(base + " end")).count("1") <= 3
    assert found[9].component_id == (2 if near else 9)
    docs = documents(pairs)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 7, 5, None} | ({9} if not near else set())


def test_empty_table(documents):
    assert near_duplicate_components(documents([])).count() == 0


def test_rows_with_one_id_are_judged_one_by_one(documents):
    base = " ".join(f"w{k}" for k in range(400))
    pairs = [(3, base), (5, base), (5, "another text, near to none"), (7, "twice the same row"), (7, "twice the same row"),
             (None, "no id here, but seen twice"), (None, "no id here, but seen twice"), (None, base)]
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(documents(pairs)).collect()]
    assert sorted(kept, key=str) == sorted([(3, base), (5, pairs[2][1]), (7, pairs[3][1]), (None, pairs[5][1])], key=str)
    assert drop_near_duplicates(documents([])).count() == 0
