import os
import tempfile

from pyspark.sql import functions as F

from shaftwatch.plans import cleaning, messages, monitor, registry, trends
from shaftwatch.sources.tables import load, table_path
from shaftwatch.streaming import snapshots
from tests.support import assert_same_rows, spark_rows

SENSORS = ("sensor_id string, status tinyint, last_online_time timestamp, "
           "battery_level tinyint, signal_strength tinyint, data_upload_delay int")


def _sensors(spark):
    return spark.createDataFrame([
        ("a", 0, None, 50, 10, 100), ("b", 1, None, 80, 90, 200), ("c", 2, None, None, None, None)],
        "sensor_id string, status int, last_online_time timestamp, battery_level int, "
        "signal_strength int, data_upload_delay int"
    ).selectExpr("sensor_id", "CAST(status AS tinyint) status", "last_online_time",
                 "CAST(battery_level AS tinyint) battery_level",
                 "CAST(signal_strength AS tinyint) signal_strength", "data_upload_delay")


def test_threshold_audit_rows(spark, sf_dir):
    req = load(spark, sf_dir, "threshold_requests")
    audit = registry.threshold_audit_rows(req)
    assert audit.count() == req.where("status IN (1, 2)").count()
    assert {r.operation_type for r in audit.collect()} <= {"APPROVE", "REJECT"}


def test_store_cleaned_fans_out(spark, small_dir):
    out = tempfile.mkdtemp(prefix="store-")
    cleaned = cleaning.clean_and_store_readings(spark, small_dir)
    paths = registry.store_cleaned(cleaned, load(spark, small_dir, "sensors"), out)
    n_all, n_known = cleaned.count(), cleaned.where("known").count()
    assert spark.read.parquet(os.path.join(out, "timeseries")).count() == n_all
    assert spark.read.parquet(os.path.join(out, "history")).count() == n_known
    assert spark.read.parquet(os.path.join(out, "processed")).count() == \
        cleaned.where("quality = 1").count()
    latest = spark.read.parquet(paths["latest"])
    assert latest.count() == cleaned.select("sensor_id").distinct().count()
    reg = spark.read.parquet(paths["sensors"])
    seen = {r.sensor_id for r in cleaned.where("known").select("sensor_id").distinct().collect()}
    assert all(r.status == 1 for r in reg.collect() if r.sensor_id in seen)


def test_message_texts(spark, sf_dir):
    f = messages.fault_order_text(load(spark, sf_dir, "fault_orders")).collect()
    assert f and all(r.body.startswith("Fault order ") for r in f)
    t = messages.trend_alert_text(trends.trend_candidates(spark, os.path.join(
        os.path.dirname(sf_dir), "sf0.1"))).collect()
    assert t and all("Values " in r.body for r in t)


def test_zone_snapshot_stream_equals_batch_rollup(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="zones-")
    snapshots.zone_snapshot_job(spark, table_path(sf_dir, "readings"),
                                table_path(sf_dir, "sensors"), out)
    zones = spark.read.parquet(os.path.join(out, "zones"))
    last = zones.agg(F.max("batch_id")).first()[0]
    got = spark_rows(zones.where(F.col("batch_id") == last).drop("batch_id"))
    assert_same_rows(got, spark_rows(monitor.zone_rollup(spark, sf_dir)))


def test_zone_snapshot_with_processing_time_trigger(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="zones-timed-")
    query = snapshots.zone_snapshot_job(spark, table_path(sf_dir, "readings"),
                                        table_path(sf_dir, "sensors"), out, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    zones = spark.read.parquet(os.path.join(out, "zones"))
    last = zones.agg(F.max("batch_id")).first()[0]
    got = spark_rows(zones.where(F.col("batch_id") == last).drop("batch_id"))
    assert_same_rows(got, spark_rows(monitor.zone_rollup(spark, sf_dir)))


def test_merge_snapshot_newer_row_wins(spark):
    from shaftwatch.plans.history import merge_snapshot
    cols = "sensor_id string, reading_id long, ts string, value double"
    prev = spark.createDataFrame([("a", 1, "2025-09-01 00:00:10", 1.0), ("b", 2, "2025-09-01 00:00:10", 2.0)],
                                 cols).withColumn("ts", F.to_timestamp("ts"))
    batch = spark.createDataFrame([("a", 3, "2025-09-01 00:00:05", 9.0),   # late: older ts loses
                                   ("b", 4, "2025-09-01 00:00:20", 8.0),   # newer wins
                                   ("c", 5, "2025-09-01 00:00:01", 7.0)], cols
                                  ).withColumn("ts", F.to_timestamp("ts"))
    got = {r.sensor_id: r.reading_id for r in merge_snapshot(prev, batch).collect()}
    assert got == {"a": 1, "b": 4, "c": 5}
