"""The live alarm chain against a plain loop over all parsed messages."""

import os

import pytest
from pyspark.sql import functions as F

from shaftwatch.sources.feed import accepted_readings, parse_readings
from shaftwatch.streaming import chain as C
from shaftwatch.streaming.handling import END
from shaftwatch.streaming.ordered import advance_clock
from shaftwatch.streaming.runner import read_batches, read_parts
from tests.conftest import data_root
from tests.support import assert_same_rows, spark_rows


def alerts_by_hand(messages, sensors):
    known, last, out = {s.sensor_id: s for s in sensors.collect()}, {}, []
    readings = accepted_readings(parse_readings(messages)).collect()
    for r in sorted(readings, key=lambda r: (r.ts, r.msg_offset)):
        s = known.get(r.sensor_id)
        if s is None or r.quality != 1:
            continue
        for level, tier in (("EMERGENCY", s.power_off_threshold), ("ALERT", s.alarm_threshold),
                            ("WARNING", s.warning_threshold)):
            if tier is not None and (r.value <= tier if s.type == "WIND" else r.value >= tier):
                if r.sensor_id not in last or (r.ts - last[r.sensor_id]).total_seconds() >= 30:
                    last[r.sensor_id] = r.ts
                    out.append((r.msg_offset, r.sensor_id, r.ts, level, float(r.value), float(tier), s.zone_code))
                break
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_equal_a_loop_over_all_messages(spark, folder):
    base = os.path.join(data_root(), folder)
    want = alerts_by_hand(spark.read.parquet(f"{base}/sensor_messages.parquet"), spark.read.parquet(f"{base}/sensors.parquet"))
    assert want
    assert_same_rows(spark_rows(C.live_alarm_chain(spark, base)), want)


def test_runs_over_parts_of_the_feed_lose_and_repeat_nothing(spark, sf_dir, tmp_path):
    feed, out, sensors_path = str(tmp_path / "feed"), str(tmp_path / "out"), os.path.join(sf_dir, "sensors.parquet")
    messages, sensors = spark.read.parquet(os.path.join(sf_dir, "sensor_messages.parquet")), spark.read.parquet(sensors_path)
    for part in (1, 0):  # the later half of the offsets comes first
        messages.where((F.col("msg_offset") > 2500) == bool(part)).coalesce(1).write.mode("append").parquet(feed)
        C.alarm_chain_job(spark, feed, sensors_path, out)
    advance_clock(spark, out, END)
    C.alarm_chain_job(spark, feed, sensors_path, out)

    parsed = parse_readings(messages)
    accepted = accepted_readings(parsed)
    assert read_batches(spark, out, "readings").count() == accepted.count()
    assert read_batches(spark, out, "quarantine").count() == parsed.count() - accepted.count()
    newest = C.newest_readings(accepted.select("sensor_id", "msg_offset", "ts", "value", "quality"))
    latest = read_parts(spark, out, "latest", C.LATEST)
    assert_same_rows(spark_rows(latest.select(*newest.columns)), spark_rows(newest))
    online = {r.sensor_id for r in C.sensor_status(spark, sensors, out).where("status = 1").collect()}
    assert online >= {r.sensor_id for r in newest.join(sensors, "sensor_id").collect()}
    counted = read_batches(spark, out, "metrics").agg(F.sum("received"), F.sum("accepted"), F.sum("rejected"),
                                                      F.max("greatest_delay_ms")).first()
    assert tuple(counted) == (parsed.count(), accepted.count(), parsed.count() - accepted.count(),
                              accepted.agg(F.max("delay_ms")).first()[0])
    alerts = read_batches(spark, out, "alerts")
    assert alerts.count() == alerts.select("msg_offset").distinct().count() > 0
    assert read_batches(spark, out, "notifications").count() == 4 * alerts.count()
