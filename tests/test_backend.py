import os

import pytest
from pyspark.sql import functions as F

from shaftwatch.plans import backend as B
from shaftwatch.sources.tables import load
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backend_events_and_folding(spark, folder):
    base = os.path.join(data_root(), folder)
    events = B.detect_events(
        load(spark, base, "readings", ["reading_id", "sensor_id", "ts", "value", "quality"]),
        load(spark, base, "sensors"), load(spark, base, "alert_rules")).cache()
    n_events = events.count()
    assert n_events > 0
    # every emitted event is at least 30 s after the previous one of its key
    key = F.when(F.col("rule_id") == 0, F.col("level")).otherwise(F.lit(""))
    rows = sorted((r.sensor_id, r.rule_id, r.k, r.ts, r.reading_id) for r in
                  events.withColumn("k", key).collect())
    for a, b in zip(rows, rows[1:]):
        if a[:3] == b[:3]:
            assert (b[3] - a[3]).total_seconds() >= 30
    # one reading gives at most one tier event and no rule event next to it
    per_reading = events.groupBy("reading_id").agg(
        F.count_if(F.col("rule_id") == 0).alias("t"),
        F.count_if(F.col("rule_id") != 0).alias("r"))
    assert per_reading.where("t > 1 OR (t = 1 AND r > 0)").count() == 0
    folded = B.alert_detection_and_folding(spark, base)
    got = folded.agg(F.sum("new_events")).first()[0]
    assert got == n_events
    again = B.alert_detection_and_folding(spark, base)
    assert sorted(r.alert_no for r in folded.collect()) == \
        sorted(r.alert_no for r in again.collect())
    new = folded.where("is_new")
    assert new.select("alert_no").distinct().count() == new.count()
    assert new.where("alert_count != new_events").count() == 0
    events.unpersist()
