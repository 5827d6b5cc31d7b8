"""Checked broadcasts: a side is broadcast only under its row bound, and within
one job the same side is counted once."""

from __future__ import annotations

from statwerk.operators.dims import bounded_broadcast, shared_size_checks


def _jobs(spark, group, action):
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def _joined_plan(spark, side):
    big = spark.range(1000).withColumnRenamed("id", "k")
    return big.join(side, "k")._jdf.queryExecution().optimizedPlan().toString()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    side = spark.range(10).withColumnRenamed("id", "k")
    assert "broadcast" in _joined_plan(spark, bounded_broadcast(side, 100)).lower()
    assert "broadcast" not in _joined_plan(spark, bounded_broadcast(side, 5)).lower()


def test_a_side_is_counted_once_per_job(spark):
    def side():
        return spark.range(10).withColumnRenamed("id", "k").filter("k > 2")

    def twice():
        bounded_broadcast(side(), 100)
        bounded_broadcast(side(), 100)

    def twice_shared():
        with shared_size_checks():
            twice()

    assert _jobs(spark, "unshared", twice) > _jobs(spark, "shared", twice_shared) > 0
