"""Reviews and audits on hand-built rows, with the expected values written out."""

import datetime as dt
from decimal import Decimal

from shaftwatch.plans import access, maintenance, operations, review, shadow
from tests.test_exact_cases import write

D = dt.datetime


def test_only_hours_without_an_alert_are_missed(spark, tmp_path):
    base = write(
        spark, tmp_path,
        sensors=([("g", "GAS", "Z", Decimal(1)), ("w", "WIND", None, Decimal(2)), ("n", "GAS", "Z", None)],
                 "sensor_id string, type string, zone_code string, alarm_threshold decimal(10,4)"),
        readings=([("g", D(2025, 9, 1, 5, 10), Decimal(1), 1), ("g", D(2025, 9, 1, 5, 20), Decimal(3), 1),
                   ("g", D(2025, 9, 1, 6, 0), Decimal(3), 1), ("g", D(2025, 9, 1, 9, 0), Decimal(3), 0),
                   ("w", D(2025, 9, 1, 7, 0), Decimal(2), 1), ("w", D(2025, 9, 1, 7, 1), Decimal(1), 1),
                   ("n", D(2025, 9, 1, 7, 0), Decimal(9), 1)],
                  "sensor_id string, ts timestamp, value decimal(12,4), quality int"),
        alerts=([("g", "ALERT", D(2025, 9, 1, 6, 59), D(2025, 9, 1, 8)),
                 ("w", "WARNING", D(2025, 9, 1, 7), D(2025, 9, 1, 7))],
                "sensor_id string, level string, first_alert_time timestamp, last_alert_time timestamp"))
    got = {(r.sensor_id, r.hour_start.hour, r.critical_readings, r.first_ts.minute, float(r.worst_value))
           for r in review.missed_alerts(spark, base).collect()}
    assert got == {("g", 5, 2, 10, 3.0), ("w", 7, 2, 0, 1.0)}


def test_minutes_at_the_present_and_the_new_tier(spark, tmp_path):
    base = write(
        spark, tmp_path,
        sensors=([("g", "GAS", Decimal(5), None, None)], "sensor_id string, type string, warning_threshold "
                 "decimal(10,4), alarm_threshold decimal(10,4), power_off_threshold decimal(10,4)"),
        threshold_requests=([(1, "g", "WARNING", Decimal(3), 0), (2, "g", "ALARM", Decimal(9), 0),
                             (3, "g", "warning", Decimal(3), 0), (4, "x", "ALARM", Decimal(3), 0)],
                            "request_id long, sensor_id string, threshold_type string, new_value decimal(10,4), "
                            "status int"),
        readings=([("g", D(2025, 11, 1, 5, 0, s), Decimal(v), 1) for s, v in ((0, 3), (1, 5), (1, 5))]
                  + [("g", D(2025, 11, 1, 5, 1), Decimal(4), 1), ("g", D(2025, 11, 3), Decimal(9), 1)],
                  "sensor_id string, ts timestamp, value decimal(12,4), quality int"))
    got = {(r.request_id, r.minutes, r.minutes_now, r.minutes_new)
           for r in review.threshold_change_impact(spark, base).collect()}
    assert got == {(1, 2, 1, 2), (2, 2, None, 0)}


def test_incidents_chain_over_days_and_through_long_alerts(spark):
    def alert(i, day, hour, minute, length, level="INFO", status=5, sensor="a"):
        first = D(2025, 9, day, hour, minute)
        return i, sensor, level, status, first, first + dt.timedelta(minutes=length)

    alerts = spark.createDataFrame(
        [alert(1, 1, 23, 0, 200, "ALERT"), alert(2, 1, 23, 10, 5, "odd", 0), alert(3, 2, 2, 50, 0, sensor="b"),
         alert(4, 2, 3, 21, -60, "WARNING"), alert(5, 2, 3, 21, 0, sensor="unknown")],
        "alert_id long, sensor_id string, level string, status int, first_alert_time timestamp, "
        "last_alert_time timestamp")
    sensors = spark.createDataFrame([("a", "Z"), ("b", "Z")], "sensor_id string, zone_code string")
    got = sorted((r.start_ts, r.end_ts, r.alerts, r.sensors, r.worst_level, r.active_alerts)
                 for r in review.incidents(alerts, sensors).collect())
    assert got == [(D(2025, 9, 1, 23), D(2025, 9, 2, 2, 50), 3, 2, "ALERT", 1),
                   (D(2025, 9, 2, 3, 21), D(2025, 9, 2, 3, 21), 1, 1, "WARNING", 0)]


def test_figures_restated_by_late_readings(spark, tmp_path):
    noon, next_day = D(2025, 9, 1, 12), D(2025, 9, 2)
    base = write(spark, tmp_path, readings=(
        [("a", noon, Decimal(1), noon), ("a", noon, Decimal(1), next_day), ("a", D(2025, 9, 1, 13), Decimal(4), next_day),
         ("b", noon, Decimal(2), next_day), ("c", noon, Decimal(2), None), ("c", noon, Decimal(2), next_day)],
        "sensor_id string, ts timestamp, value decimal(12,4), created_at timestamp"))
    got = {(r.sensor_id, r.late_readings, r.first_avg, r.final_avg, r.first_max, r.final_max)
           for r in review.restated_daily_figures(spark, base).collect()}
    assert got == {("a", 1, 1.0, 2.5, Decimal(1), Decimal(4)), ("b", 1, None, 2.0, None, Decimal(2))}


def test_gateway_outages_by_event_time(spark, tmp_path):
    def message(offset, gateway, status, time, ingest=D(2025, 9, 3)):
        stamp = f', "timestamp": "{time}"' if time else ""
        return offset, f"mine/system/status/{gateway}", f'{{"status": "{status}"{stamp}}}', ingest

    base = write(spark, tmp_path, sensor_messages=(
        [message(1, "g1", "ONLINE", "2025-09-01T12:05:59"), message(2, "g1", "OFFLINE", "2025-09-01T10:00:00"),
         message(3, "g1", "OFFLINE", "2025-09-01T11:00:00"), message(4, "g1", "OFFLINE", None),
         message(5, "g2", "offline", "2025-09-01T10:00:00"), message(6, "", "OFFLINE", None),
         message(7, "g2", "OFFLINE", "2025-09-01T23:59:50"), message(8, "g2", "ONLINE", "2025-09-02T00:00:00")],
        "msg_offset long, topic string, payload string, ingest_ts timestamp"))
    got = {(r.first_offset, r.gateway, r.minutes, r.duration) for r in operations.gateway_outages(spark, base).collect()}
    assert got == {(2, "g1", 125, "2 h 5 min"), (4, "g1", None, None), (7, "g2", 0, "0 min")}


def test_permissions_and_decisions(spark, tmp_path):
    base = write(
        spark, tmp_path,
        users=([(1, "ann", 1, 0, ["R2", "R1", "R1", "no"]), (2, "bob", 0, 0, None), (3, "eve", 1, 1, ["R1"])],
               "user_id long, username string, status int, deleted int, role_codes array<string>"),
        roles=([("R1", 2, 1, 0, ["threshold:approve", "a"]), ("R2", 1, 0, 0, ["b"]), ("R3", 1, 1, 0, None)],
               "role_code string, sort_order int, status int, deleted int, permission_codes array<string>"),
        permissions=([("threshold:approve", None, 1, 0), ("a", 3, 1, 0), ("b", 1, 1, 0)],
                     "permission_code string, sort_order int, status int, deleted int"),
        threshold_requests=([(1, "x", "ann", 1), (2, "ann", "ann", 2), (3, "x", None, 1), (4, "x", "eve", 1),
                             (5, "bob", "bob", 1), (6, "x", None, 0)],
                            "request_id long, applicant string, approver string, status int"))
    got = {r.username: (r.role_codes, r.permission_codes) for r in access.user_permissions(spark, base).collect()}
    assert got == {"ann": (["R1"], ["a", "threshold:approve"]), "bob": ([], [])}
    found = {r.request_id: r.findings for r in access.threshold_decision_audit(spark, base).collect()}
    assert found == {2: ["SELF_DECIDED"], 3: ["NO_APPROVER"], 4: ["NOT_PERMITTED"],
                     5: ["SELF_DECIDED", "NOT_PERMITTED"]}


def test_reliability_does_not_multiply_orders_and_records(spark, tmp_path):
    base = write(
        spark, tmp_path,
        sensors=([("a", "GAS", "p"), ("b", "GAS", "p"), ("c", "CO", "p")],
                 "sensor_id string, type string, protocol string"),
        fault_orders=([("a", D(2025, 9, 1), D(2025, 9, 1, 3)), ("a", D(2025, 9, 1), None), ("x", D(2025, 9, 1), None)],
                      "sensor_id string, fault_time timestamp, resolution_time timestamp"),
        maintenance_records=([("a", 1, D(2025, 9, 1), Decimal("1.50")), ("a", 2, D(2025, 9, 2), Decimal("2.00")),
                              ("a", 3, D(2025, 9, 3), None)],
                             "sensor_id string, maintenance_id long, maintenance_time timestamp, cost decimal(10,2)"))
    got = {(r.type, r.sensors, r.faults, r.mean_repair_hours, r.maintenance_cost, r.cost_per_sensor)
           for r in maintenance.sensor_reliability(spark, base).collect()}
    assert got == {("GAS", 2, 2, 3.0, Decimal("3.50"), 1.75), ("CO", 1, 0, None, Decimal("0.00"), 0.0)}


def test_shadow_documents(spark):
    def report(offset, payload, sensor="s"):
        return f"mine/shadow/reported/{sensor}", payload, D(2025, 9, 1), offset

    messages = spark.createDataFrame(
        [report(2, '{"b": 1.50, "ü\\"]": [1.0, {"z": null, "a": "x"}], "warningThreshold": 0.80}'),
         report(1, '{"b": 7, "alarmThreshold": "high", "samplingInterval": null}'), report(3, "[1]"), report(4, "{")],
        "topic string, payload string, ingest_ts timestamp, msg_offset long")
    sensors = spark.createDataFrame(
        [("s", Decimal("0.8"), Decimal(100), None, 5), ("t", None, None, None, None)],
        "sensor_id string, warning_threshold decimal(10,4), alarm_threshold decimal(10,4), "
        "power_off_threshold decimal(10,4), sampling_interval int")
    got = {r.sensor_id: (r.desired, r.reported, r.delta) for r in shadow.shadow_rows(messages, sensors).collect()}
    assert got == {
        "s": ('{"alarmThreshold":100,"samplingInterval":5,"warningThreshold":0.8}',
              '{"alarmThreshold":"high","b":1.5,"samplingInterval":null,"warningThreshold":0.8,'
              '"ü\\"]":[1,{"a":"x","z":null}]}',
              '{"alarmThreshold":100,"samplingInterval":5}'),
        "t": ("{}", "{}", "{}")}
