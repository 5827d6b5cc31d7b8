"""Projections of series, against values worked out by hand and the plain last value."""

from __future__ import annotations

from decimal import Decimal

import pytest

from statwerk.operators.forecast import forecast_series

SCHEMA = "region_code string, indicator_id long, year int, value decimal(20,4)"


def test_projections_follow_most_of_the_trend(spark):
    rows = [("A", 1, 2010 + k, Decimal(100 + 10 * k)) for k in range(10)]
    rows += [("A", 72, 2001 + 2 * k, Decimal(5)) for k in range(8)]
    rows += [("B", 1, 2010 + k, Decimal(k)) for k in range(7)] + [("B", 1, 2017, None)]  # too short
    got = {(r.region_code, r.indicator_id, r.year): r for r in forecast_series(
        spark.createDataFrame(rows[::-1], SCHEMA)).collect()}
    assert sorted(got) == [("A", 1, y) for y in range(2017, 2023)] + [("A", 72, y) for y in range(2011, 2023, 2)]
    known, ahead = got["A", 1, 2018], got["A", 1, 2022]
    assert (known.kind, known.value, known.last_known, known.forecast) == ("test", 180, 160, pytest.approx(174))
    assert (ahead.kind, ahead.value, ahead.last_known, ahead.forecast) == ("future", None, 190, pytest.approx(211))
    assert got["A", 72, 2021].forecast == 5
