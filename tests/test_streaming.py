"""The streamed ingest: restarts, streams that start anew, and folding its batches."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from statwerk.operators.dims import shared_size_checks
from statwerk.streaming import exports as stream


def _land(spark, folder, name, value):
    """Add one made-up export file to the landing folder."""
    path = f"exports/52111-01-02-4/2020/download_{name}.csv"
    lines = ["p"] * 6 + [f"2020;05111;Stadt;{value};1;2;3;4", "2020;05999;Unbekannt;1;1;1;1;1"]
    rows = [(path, k, line) for k, line in enumerate(lines)]
    spark.createDataFrame(rows, stream.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, root, table, checkpoint):
    geography = spark.createDataFrame([("05111", True)], "region_code string, is_active boolean")
    with shared_size_checks():
        stream.start_ingest(spark, f"{root}/landing", geography, table, f"{root}/{checkpoint}").awaitTermination()
    return {r.category: int(r.value) for r in stream.current_table(spark, table).collect()}


def test_restart_new_stream_and_folding_lose_nothing(spark, tmp_path):
    root = str(tmp_path)
    _land(spark, f"{root}/landing", "2", 20)
    assert _run(spark, root, f"{root}/t1", "c1")["total"] == 20
    _land(spark, f"{root}/landing", "3", 30)
    assert _run(spark, root, f"{root}/t1", "c1") == {
        "total": 30, "size:0_10": 1, "size:10_50": 2, "size:50_250": 3, "size:250_plus": 4}
    assert spark.read.parquet(f"{root}/t1/rejected").count() == 2
    stream.compact(spark, f"{root}/t1", f"{root}/t2")
    stream.compact(spark, f"{root}/t2", f"{root}/t3")
    # An older download arrives late, and a stream with a new checkpoint reads all files again.
    _land(spark, f"{root}/landing", "1", 10)
    assert _run(spark, root, f"{root}/t3", "c1")["total"] == 30
    assert _run(spark, root, f"{root}/t3", "c2")["total"] == 30


def test_only_a_missing_table_is_empty(spark, tmp_path):
    assert stream.current_table(spark, f"{tmp_path}/none").count() == 0
    (tmp_path / "bad" / "updates").mkdir(parents=True)
    (tmp_path / "bad" / "updates" / "part.parquet").write_text("not a table")
    with pytest.raises(Exception) as error:
        stream.current_table(spark, f"{tmp_path}/bad").count()
    assert not (isinstance(error.value, AnalysisException) and error.value.getCondition() == "PATH_NOT_FOUND")
