import os
import tempfile

from pyspark.sql import functions as F

from shaftwatch.plans import alerts, history, lifecycle, trends, updates
from shaftwatch.sources.tables import load, table_path
from shaftwatch.streaming import dedup, jobs


def test_escalation_applied(spark, sf_dir):
    changes = alerts.alert_escalation(spark, sf_dir)
    a = updates.apply_escalation(load(spark, sf_dir, "alerts"), changes, "2025-11-03 00:00:00")
    moved = {r.alert_no: r.to_level for r in changes.collect()}
    for r in a.collect():
        if r.alert_no in moved:
            assert r.escalation_level == moved[r.alert_no]
    assert updates.escalation_log(changes, "2025-11-03 00:00:00").count() == len(moved)


def test_lifecycle_applied(spark, sf_dir):
    base = load(spark, sf_dir, "alerts")
    folded = lifecycle.alert_lifecycle_fold(spark, sf_dir)
    view = updates.apply_lifecycle(base, folded)
    assert view.count() == base.count() and view.columns == base.columns


def test_new_trend_alerts_skip_covered(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    cands = trends.trend_candidates(spark, base).cache()
    first = cands.limit(3).select("trend_rule_id", "location", "start_date", "end_date",
                                  F.lit(1).alias("status"))
    fresh = updates.new_trend_alerts(cands, first)
    assert fresh.count() == cands.count() - 3
    assert fresh.where("trend_data NOT LIKE '[%'").count() == 0
    cands.unpersist()


def test_dedup_stream_drops_replays(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="dedup-")
    dedup.dedup_stream_job(spark, table_path(sf_dir, "readings"), out)
    got = spark.read.parquet(os.path.join(out, "readings"))
    want = history.reading_dedup(spark, sf_dir)
    assert got.count() == want.count()
    assert got.select("sensor_id", "ts", "value").distinct().count() == got.count()


def test_notification_stream(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="notify-")
    jobs.notification_job(spark, table_path(sf_dir, "alerts"),
                          table_path(sf_dir, "alert_rules"), out)
    got = spark.read.parquet(os.path.join(out, "notifications")).drop("batch_id")
    want = alerts.notification_dispatch(spark, sf_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
