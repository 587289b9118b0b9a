"""Hand-built rows with the expected values written out."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shaftwatch.plans import alerts, backend, definitions, monitor, trends

T0 = dt.datetime(2025, 10, 1, 10, 0, 0)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_steps_not_taken_have_no_delay(spark, tmp_path):
    base = write(spark, tmp_path, alerts=(
        [("ALERT", T0, at(100), None, None, None), ("ALERT", T0, None, None, None, None),
         ("ALERT", T0, at(-5), at(10), None, None)],
        "level string, first_alert_time timestamp, confirmed_at timestamp, processing_at timestamp, "
        "recovered_at timestamp, closed_at timestamp"))
    row = alerts.alert_response_times(spark, base).first()
    assert (row.alerts, row.confirmed, row.avg_confirm_s, row.avg_process_s) == (3, 2, 50.0, 10.0)
    assert row.avg_recover_s is None and row.within_target == 1.0


def test_values_on_the_lower_edge_are_near_their_warning(spark, tmp_path):
    base = write(
        spark, tmp_path,
        sensors=([("g", "Z", "GAS"), ("d", "Z", "DUST"), ("c", "Z", "CO")],
                 "sensor_id string, zone_code string, type string"),
        readings=([("g", 1, T0, Decimal("0.64")), ("d", 2, T0, Decimal(160)), ("c", 3, T0, Decimal("19.2"))],
                  "sensor_id string, reading_id long, ts timestamp, value decimal(12,4)"))
    assert [r.zone_code for r in monitor.near_threshold_zones(spark, base).collect()] == ["Z"]


def test_channels_lose_any_white_space(spark):
    a = spark.createDataFrame([("A", 7, "INFO")], "alert_no string, rule_id long, level string")
    rules = spark.createDataFrame([(7, "SMS,\tEMAIL\n, 　,sms")], "rule_id long, notification_channels string")
    got = {(r.channel, r.known) for r in alerts.dispatch_rows(a, rules).collect()}
    assert got == {("SMS", True), ("EMAIL", True), ("sms", False)}


def test_deep_zone_trees_add_up_and_cycles_are_refused(spark):
    zones = spark.createDataFrame([(f"z{i}", f"z{i - 1}" if i else None) for i in range(70)],
                                  "zone_code string, parent_zone_code string")
    pairs = monitor.zone_ancestors(zones)
    assert pairs.count() == 70 * 71 // 2 and pairs.distinct().count() == pairs.count()
    assert pairs.where("zone_code = 'z69' AND ancestor = 'z0'").first().distance == 69
    with pytest.raises(ValueError):
        monitor.zone_ancestors(spark.createDataFrame([("a", "b"), ("b", "a")], zones.schema))


def test_halves_of_period_values_round_up(spark):
    readings = spark.createDataFrame(
        [("s", dt.datetime(2025, 11, 1, 5), Decimal("0.0001")), ("s", dt.datetime(2025, 11, 1, 6), Decimal("1.0002")),
         ("s", dt.datetime(2025, 11, 2, 5), Decimal("0.5002"))], "sensor_id string, ts timestamp, value decimal(12,4)")
    sensors = spark.createDataFrame([("s", "GAS", None, "here")],
                                    "sensor_id string, type string, zone_code string, location string")
    rules = spark.createDataFrame(
        [(1, "R", "GAS", None, "DAILY_AVG", "RISING", 2, "DAY", None, "INFO", 1)],
        "trend_rule_id long, rule_code string, sensor_type string, zone_code string, metric string, "
        "trend_direction string, consecutive_periods int, period_unit string, threshold_value decimal(10,4), "
        "severity string, enabled int")
    # The first day's mean is 0.50015, which rounds to 0.5002: no rise.
    assert trends.trend_alerts(readings, sensors, rules, "2025-11-03 00:00:00").count() == 0


def test_a_tier_alert_does_not_restart_a_sustained_run(spark):
    values = [(i, "s", at(i), Decimal(5 if i != 10 else 50), 1) for i in range(19)]
    readings = spark.createDataFrame(values, "reading_id long, sensor_id string, ts timestamp, value decimal(12,4), "
                                             "quality int")
    sensors = spark.createDataFrame([("s", "GAS", Decimal(50), None, None)],
                                    "sensor_id string, type string, warning_threshold decimal(10,4), "
                                    "alarm_threshold decimal(10,4), power_off_threshold decimal(10,4)")
    rules = spark.createDataFrame(
        [(9, "hold", "GAS", None, "GT", Decimal(1), None, 10, "ALERT", 1)],
        "rule_id long, rule_name string, sensor_type string, sensor_id string, condition_type string, "
        "threshold_value decimal(12,4), threshold_value_max decimal(12,4), duration int, level string, enabled int")
    got = {(r.rule_id, r.reading_id) for r in backend.detect_events(readings, sensors, rules).collect()}
    assert got == {(0, 10), (9, 11)}


def test_only_the_newest_version_of_a_rule_fires(spark):
    rules = spark.createDataFrame(
        [(1, "R", "SINGLE_THRESHOLD", "GAS", None, '{"threshold": 1, "operator": "GT"}', "INFO", 1, 1),
         (2, "R", "TREND", "GAS", None, '{"windowSeconds": 10, "riseRate": 100}', "INFO", 1, 2)],
        "rule_def_id long, rule_code string, rule_type string, sensor_type string, zone_code string, "
        "rule_params string, level string, enabled int, version int")
    readings = spark.createDataFrame([(1, "s", T0, Decimal(5))],
                                     "reading_id long, sensor_id string, ts timestamp, value decimal(12,4)")
    sensors = spark.createDataFrame([("s", "GAS", None)], "sensor_id string, type string, zone_code string")
    assert definitions.definition_alerts(readings, sensors, rules).count() == 0
    old = rules.where(F.col("version") == 1)
    assert definitions.definition_alerts(readings, sensors, old).count() == 1
