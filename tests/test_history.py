"""The history of facts against replaying the loads up to a time."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from statwerk.model import FACT_KEY
from statwerk.operators.facts import accepted_loads, current_facts
from statwerk.operators.history import fact_history, facts_known_at
from statwerk.plans.revisions import revised_answers

START = dt.datetime(2024, 1, 1)
LEGACY = ("fact_id long, geo_id long, time_id long, indicator_id long, value decimal(20,4), gender string, nationality string, "
          "age_group string, migration_background string, notes string, data_quality_flag string, extracted_at timestamp, "
          "loaded_at timestamp")


def _dimensions(spark):
    return (spark.createDataFrame([(1, "05111"), (2, "05112")], "geo_id long, region_code string"),
            spark.createDataFrame([(1, 2020), (2, 2021)], "time_id long, year int"))


def _loads(seed, n):
    """Made-up loads: few keys and values, equal times, late arrivals, nulls and orphans."""
    rng = random.Random(seed)
    return [(k, rng.choice([1, 1, 2, 9]), rng.choice([1, 1, 1, 2]), 1, rng.choice([None, *map(Decimal, (1, 1, 2, 3))]),
             rng.choice([None, "total", "male"]), None, None, None, rng.choice([None, "sector:A", "note"]), None,
             START + dt.timedelta(days=rng.randrange(12)), START + dt.timedelta(days=rng.randrange(20))) for k in range(n)]


def test_any_time_equals_a_replay_of_the_loads_up_to_it(spark):
    legacy, dims = spark.createDataFrame(_loads(1, 260), LEGACY), _dimensions(spark)
    history = fact_history(accepted_loads(legacy, *dims)).cache()
    for day in (0, 4, 11, 30):
        at = START + dt.timedelta(days=day)
        replay = current_facts(legacy.where(legacy.loaded_at <= at), *dims).select(*FACT_KEY, "value")
        known = facts_known_at(history, at).collect()
        assert sorted(known) == sorted(replay.collect()) and len(known) > 2 * (day > 3)

    spans = {}
    for r in history.collect():
        spans.setdefault(tuple(r[:8]), []).append((r.valid_from, r.valid_to, r.value))
    for held in spans.values():
        held.sort()
        assert held[-1][1] is None
        assert all(a[1] == b[0] and a[2] != b[2] for a, b in zip(held, held[1:]))


def test_only_revised_figures_are_reported(spark):
    day = [START + dt.timedelta(days=k) for k in range(6)]
    total = ["total"] * 5
    rows = [("05112", 2020, 1, *total, Decimal(1), day[1], day[3]), ("05112", 2020, 1, *total, Decimal(2), day[3], None),
            ("05112", 2021, 1, *total, Decimal(7), day[4], None), ("05112", 2020, 1, "male", *total[1:], Decimal(3), day[5], None),
            ("05112", 2022, 1, *total, Decimal(5), day[0], day[2]), ("05112", 2022, 1, *total, Decimal(6), day[2], day[4]),
            ("05112", 2022, 1, *total, Decimal(5), day[4], None), ("05112", 1990, 1, *total, Decimal(5), day[5], None)]
    schema = ("region_code string, year int, indicator_id long, gender string, nationality string, age_group string, "
              "migration_background string, category string, value decimal(20,4), valid_from timestamp_ntz, valid_to timestamp_ntz")
    asked = spark.createDataFrame([(1, "X", 1, "05112", 2000, 2024, day[1]), (2, "X", 1, "05112", 2000, 2020, day[3])],
                                  "question_id long, indicator_code string, indicator_id long, region_code string, _from int, "
                                  "_to int, asked_at timestamp_ntz")
    got = revised_answers(spark.createDataFrame(rows, schema), asked).collect()
    assert sorted((r.question_id, r.year, r.value_then, r.value_now) for r in got) == [
        (1, 2020, Decimal(1), Decimal(2)), (1, 2021, None, Decimal(7))]
