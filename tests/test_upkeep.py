"""Scheduled escalation, stores filled by the cleaning stream, and retention."""

import datetime as dt
import time

from shaftwatch.sources.sinks import append_history, retained_history
from shaftwatch.streaming.cleaning import clean_stream_job
from shaftwatch.streaming.escalation import escalation_job


def test_each_turn_escalates_by_one_level(spark, tmp_path):
    old = dt.datetime(2025, 9, 1)
    rows = [("A", 0, "DUTY", old), ("B", 0, "MINE_MANAGER", old), ("C", 2, "DUTY", old)]
    spark.createDataFrame(rows, "alert_no string, status int, escalation_level string, created_at timestamp") \
        .write.parquet(f"{tmp_path}/alerts")
    query = escalation_job(spark, f"{tmp_path}/alerts", f"{tmp_path}/out", every="1 second")
    try:
        for _ in range(120):
            time.sleep(0.5)
            assert query.exception() is None
            if query.lastProgress and query.lastProgress["batchId"] >= 3:
                break
    finally:
        query.stop()
    log = spark.read.parquet(f"{tmp_path}/out/escalations").orderBy("batch_id").collect()
    assert [(r.alert_no, r.from_level, r.to_level) for r in log] == [
        ("A", "DUTY", "SHIFT_LEADER"), ("A", "SHIFT_LEADER", "MINE_MANAGER")]


def test_cleaning_stream_fills_its_stores_once(spark, small_dir, tmp_path):
    for _ in range(2):  # the second start finds nothing new
        clean_stream_job(spark, f"{small_dir}/readings.parquet", f"{small_dir}/sensors.parquet", str(tmp_path))
    cleaned = spark.read.parquet(f"{tmp_path}/cleaned")
    assert cleaned.count() == spark.read.parquet(f"{small_dir}/readings.parquet").count()
    assert spark.read.parquet(f"{tmp_path}/history").count() == cleaned.where("known").count()
    assert spark.read.parquet(f"{tmp_path}/processed").count() == cleaned.where("quality = 1").count()


def test_only_wholly_expired_days_are_left_out(spark, tmp_path):
    rows = [(i, dt.datetime(2025, 10, d, h)) for i, (d, h) in enumerate([(3, 23), (4, 1), (4, 13), (20, 0)])]
    append_history(spark.createDataFrame(rows, "reading_id long, ts timestamp"), f"{tmp_path}/history")
    kept = retained_history(spark, f"{tmp_path}/history", f"{tmp_path}/new", "2025-11-03 12:00:00")
    assert {r.reading_id for r in spark.read.parquet(kept).collect()} == {1, 2, 3}
    assert spark.read.parquet(f"{tmp_path}/history").count() == 4
