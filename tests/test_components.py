"""Connected components against a plain union-find over made-up links."""

from __future__ import annotations

import random

import pytest

from statwerk.operators.components import connected_components


def _by_union_find(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in root}


CHAIN = [(i, i + 1) for i in range(60)]
STAR = [(500, i) for i in range(501, 540)]
RANDOM = [(random.Random(7).randrange(900) * i % 997, (i * 31) % 997) for i in range(400)]


@pytest.mark.parametrize("links", [CHAIN, STAR + [(None, 3), (4, 4), (1, 2), (2, 1), (1, 2)], RANDOM, []])
def test_every_node_points_at_the_smallest_it_reaches(spark, links):
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len({r.node for r in got}) == len(got)
    assert {r.node: r.component for r in got} == _by_union_find(links)
