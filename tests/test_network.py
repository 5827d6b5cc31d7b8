"""Weights of places equal the solution of their equations on small made-up networks."""

from __future__ import annotations

import random

import numpy as np
import pytest

from statwerk.operators.network import place_weights

SCHEMA = "year int, home string, workplace string, size bigint"


def _solved(flows):
    """The weights of one year's flows, from the equations of all places at once."""
    places = sorted({p for h, w, _ in flows for p in (h, w)})
    at, n = {p: k for k, p in enumerate(places)}, len(places)
    passed = np.zeros((n, n))
    for home, workplace, size in flows:
        passed[at[workplace], at[home]] += size
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(places, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def test_weights_solve_the_equations(spark):
    rng, years = random.Random(2), {}
    for year, n in ((2020, 2), (2021, 12), (2022, 30)):
        pairs = {(f"p{rng.randrange(n)}", f"p{rng.randrange(n)}") for _ in range(3 * n)} | {("p0", "p1")}
        # The last third of the places sends nobody anywhere.
        years[year] = [(h, w, rng.randrange(1, 5000)) for h, w in pairs if h != w and int(h[1:]) <= 2 * n // 3]
    rows = [(year, *f) for year, flows in years.items() for f in flows]
    got = place_weights(spark.createDataFrame(rows, SCHEMA)).collect()
    for year, flows in years.items():
        own = {r.region_code: r for r in got if r.year == year}
        assert {p: r.weight for p, r in own.items()} == pytest.approx(_solved(flows), rel=1e-8)
        assert all(r.commuters_in == sum(s for _, w, s in flows if w == p) for p, r in own.items())


def test_no_flows(spark):
    assert not place_weights(spark.createDataFrame([], SCHEMA)).collect()
