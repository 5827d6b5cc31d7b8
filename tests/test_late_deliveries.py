"""Late sources are found as a plain count finds them, each once, in any order and after restarts."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statwerk.streaming.deliveries import standing_alerts, start_watch

SCHEMA = "source_system string, indicator_code string, extraction_timestamp timestamp_ntz, status string"


def _late(rows):
    """Missed deadlines of log rows, source by source."""
    times, now = defaultdict(set), max(r[2] for r in rows)
    for system, code, at, status in rows:
        if status.lower() == "success":
            times[system, code].add(at)
    found = set()
    for source, known in times.items():
        known = sorted(known)
        for k in range(2, len(known)):
            usual = (known[k] - known[0]) // dt.timedelta(microseconds=1) // (k * 1_000_000)
            deadline = known[k] + dt.timedelta(seconds=2 * usual)
            if deadline < now and (k + 1 == len(known) or known[k + 1] > deadline):
                found.add((*source, known[k], usual, deadline))
    return found


def _log(rng):
    """Made-up log rows of sources with steady, busy and stopped deliveries."""
    start, rows = dt.datetime(2024, 1, 1), []
    for k in range(12):
        at = start
        for _ in range(rng.choice([2, 3, 20, 60])):
            at += dt.timedelta(seconds=rng.choice([900, 3600, 86_400]) * rng.choice([1, 1, 1, 7]), microseconds=rng.randrange(3))
            rows.append((f"s{k % 3}", None if k == 5 else f"i{k}", at, rng.choice(["success", "SUCCESS", "Success", "failed"])))
    return rows + rows[:9] + [("s0", "i0", start + dt.timedelta(days=400), "failed")]


def test_restarts_in_any_order_lose_and_repeat_nothing(spark, tmp_path):
    rows = _log(random.Random(3))
    random.Random(4).shuffle(rows)
    log, store = f"{tmp_path}/log", f"{tmp_path}/store"
    for k in range(3):
        spark.createDataFrame(rows[k::3], SCHEMA).coalesce(1).write.mode("append").parquet(log)
        start_watch(spark, log, store, f"{tmp_path}/checkpoint").awaitTermination()
        seen = [r for part in range(k + 1) for r in rows[part::3]]
        assert {tuple(r) for r in standing_alerts(spark, store).collect()} == _late(seen)
    reported = [(r.source_system, r.indicator_code, r.last_delivery) for r in spark.read.parquet(f"{store}/alerts").collect()]
    assert len(reported) == len(set(reported))
    assert {r[:3] for r in _late(rows)} <= set(reported)
