"""Peer groups keep their promises on made-up regions."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from statistics import fmean, pstdev

from statwerk.operators.peers import region_peer_groups

SCHEMA = "region_code string, indicator_id long, value decimal(20,4)"


def _figures(seed):
    rng = random.Random(seed)
    rows = [(f"05{k:03d}", i, Decimal(7 if i == 9 else 100 * (k % 4) * (i % 3) + rng.randrange(40)))
            for k in range(40) for i in range(10) if rng.random() < 0.8]
    rows += [(f"05111{k:03d}", i, Decimal(k * i)) for k in range(4) for i in range(3)]
    return rows + [("05999", 9, Decimal(7))]  # no figure that tells it apart


def test_each_region_is_nearest_to_its_own_group(spark):
    rows = _figures(5)
    got = region_peer_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.region_code, r.indicator_id, r.value) for r in got) == sorted(rows)
    again = region_peer_groups(spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA).repartition(5)).collect()
    assert {(r.region_code, r.peer_group) for r in got} == {(r.region_code, r.peer_group) for r in again}

    for level, count in ((5, 6), (8, 4)):
        own = {r.region_code: r.peer_group for r in got if len(r.region_code) == level}
        groups = defaultdict(list)
        for code, group in own.items():
            groups[group].append(code)
        assert len(groups) == count and all(min(m) == g for g, m in groups.items())
        values = defaultdict(dict)
        for code, i, v in rows:
            if len(code) == level:
                values[i][code] = float(v)
        z = {i: {c: (v - fmean(held.values())) / pstdev(held.values()) for c, v in held.items()}
             for i, held in values.items() if len(set(held.values())) > 1}
        centre = {(g, i): fmean([z[i][c] for c in m if c in z[i]] or [0]) for g, m in groups.items() for i in z}
        for code, group in own.items():
            far = {g: sum((z[i][code] - centre[g, i]) ** 2 for i in z if code in z[i]) for g in groups}
            assert far[group] <= min(far.values()) + 1e-6
        for r in got:
            if len(r.region_code) == level:
                mean = fmean(values[r.indicator_id][c] for c in groups[r.peer_group] if c in values[r.indicator_id])
                assert abs(r.peer_mean - mean) < 1e-6
                assert r.gap_pct is None if mean == 0 else abs(r.gap_pct - 100 * (float(r.value) - mean) / mean) < 1e-6


def test_equal_regions_and_no_regions(spark):
    same = [(f"05{k:03d}", i, Decimal(3)) for k in range(9) for i in (1, 2)]
    got = region_peer_groups(spark.createDataFrame(same, SCHEMA)).collect()
    assert len(got) == 18 and len({r.peer_group for r in got}) == 6
    assert not region_peer_groups(spark.createDataFrame([], SCHEMA)).collect()
