"""Correlations equal those of pairs taken one by one, on made-up changes."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from statwerk.operators.correlation import indicator_correlations

SCHEMA = "region_code string, year int, indicator_id bigint, change_pct double"


def test_every_pair(spark):
    rng, known = random.Random(6), {}
    for region in [f"05{k:03d}" for k in range(12)] + [f"05111{k:03d}" for k in range(3)]:
        for year in range(2010, 2016):
            base = rng.gauss(0, 3)
            for i in range(1, 8):
                if rng.random() < 0.7:
                    # Indicator 7 always changes alike; indicator 6 jumps far now and then.
                    known[region, year, i] = 0.1 if i == 7 else base * (i - 3) + rng.gauss(0, 2) + 1e6 * (i == 6 and rng.random() < 0.1)
    rows = [(*key, change) for key, change in known.items()] + [("05", 2010, 1, 2.0), ("05", 2010, 2, 3.0)]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in indicator_correlations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    expected = {}
    for length in (5, 8):
        for a, b in combinations(range(1, 8), 2):
            pairs = [(v, known[r, y, b]) for (r, y, i), v in known.items() if i == a and len(r) == length and (r, y, b) in known]
            if len(pairs) >= 3:
                expected[length, a, b] = (len(pairs), None if b == 7 else np.corrcoef(np.array(pairs).T)[0, 1])
    assert got.keys() == expected.keys()
    for key, (count, correlation) in expected.items():
        assert got[key][0] == count
        assert got[key][1] is None if correlation is None else got[key][1] == pytest.approx(correlation, abs=1e-9)


def test_no_changes(spark):
    assert not indicator_correlations(spark.createDataFrame([], SCHEMA)).collect()
