"""Breaks, adjusted figures and usual ranges against plain computations."""

from __future__ import annotations

import itertools
import math
import random
from decimal import Decimal

import numpy as np

from statwerk.operators import adjust, ranges


def _cost(years, values, cuts):
    """What a split costs, with lines fitted by numpy."""
    ends = [0, *cuts, len(values)]
    error = 0.0
    for a, b in zip(ends, ends[1:]):
        line = np.polyfit(years[a:b] - years[a], values[a:b], 1)
        error += ((values[a:b] - np.polyval(line, years[a:b] - years[a])) ** 2).sum()
    n = len(values)
    return n * math.log(max(error, 1e-12 * (values ** 2).sum()) / n) + 5 * (len(cuts) + 1) * math.log(n)


def _adjusted(figures, active):
    """The least-squares solution with all rules as equations."""
    codes = sorted(figures)
    rules = []
    for code in codes:
        size = {2: 3, 3: 5, 5: 8}.get(len(code))
        parts = [c for c in codes if len(c) == size and c.startswith(code)]
        wanted = [c for c in active if len(c) == size and c.startswith(code)]
        if parts and all(c in figures for c in wanted):
            rules.append([(c == code) - (c in parts) for c in codes])
    v, a = np.array([figures[c] for c in codes], float), np.array(rules, float)
    unsure = np.diag(np.abs(v))
    change = unsure @ a.T @ np.linalg.pinv(a @ unsure @ a.T) @ (a @ v) if rules else 0
    return dict(zip(codes, v - change))


def test_regions_add_up_with_the_least_change(spark):
    rng = random.Random(6)
    tree = [f"05{a}{b}{c}"[:n] for a in "12" for b in ("11", "12", "13") for c in ("001", "002", "003") for n in (2, 3, 5, 8)]
    codes = sorted(set(tree))
    active = set(codes) - {"05111002", "05213"}
    figures, rows = {}, []
    for year in range(2000, 2012):
        drop = rng.sample(codes, year % 4)
        figures[year] = {c: rng.choice([0, 5, 40, 41.5, -3, 1000]) for c in codes if c not in drop}
        rows += [(1, year, c, Decimal(str(v))) for c, v in figures[year].items()]
    got = adjust.reconcile_regions(
        spark.createDataFrame(rows, "indicator_id long, year int, region_code string, value decimal(20,4)"),
        spark.createDataFrame([(c, c in active) for c in codes], "region_code string, is_active boolean")).collect()
    assert len(got) == len(rows)
    want = {y: _adjusted(f, active) for y, f in figures.items()}
    assert all(math.isclose(r.adjusted, want[r.year][r.region_code], abs_tol=1e-6) for r in got)
