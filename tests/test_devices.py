import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.support import  duck


def _shadow_brute_force(base_dir):
    con = duck(base_dir)
    msgs = con.execute("""SELECT topic, payload, ingest_ts, msg_offset FROM sensor_messages
                          WHERE starts_with(topic, 'mine/shadow/reported/')
                          ORDER BY ingest_ts, msg_offset""").fetchall()
    reported, versions = {}, {}
    for topic, payload, _, _ in msgs:
        sid = topic.split("/")[-1]
        try:
            doc = json.loads(payload)
        except (ValueError, TypeError):
            continue
        if not isinstance(doc, dict):
            continue
        versions[sid] = versions.get(sid, 0) + 1
        reported.setdefault(sid, {}).update(doc)
    out = []
    cols = ("sensor_id, warning_threshold, alarm_threshold, power_off_threshold, "
            "sampling_interval, battery_level, signal_strength, data_upload_delay")
    for row in con.execute(f"SELECT {cols} FROM sensors").fetchall():
        sid, w, a, p, si, bat, sig, dly = row
        desired = {k: float(v) for k, v in (("warningThreshold", w), ("alarmThreshold", a),
                                            ("powerOffThreshold", p), ("samplingInterval", si))
                   if v is not None}
        rep = reported.get(sid, {})

        def differs(k, v):
            try:
                return rep.get(k) is None or float(rep[k]) != v
            except (TypeError, ValueError):
                return True

        delta = tuple(sorted(k for k, v in desired.items() if differs(k, v)))

        def pick(key, fallback):
            v = rep.get(key)
            return int(float(v)) if v is not None else fallback

        out.append((sid, versions.get(sid, 0), delta, "SYNCED" if not delta else "PENDING",
                    pick("batteryLevel", bat), pick("signalStrength", sig),
                    pick("dataUploadDelay", dly)))
    return out


def test_plan_actions_orders_and_targets(spark):
    from shaftwatch.plans.linkage import plan_actions
    # Made-up rules, actions, sensors and devices for the test.
    fired = spark.createDataFrame([("A1", 7, "s1"), ("A2", 7, "s2")],
                                  "alert_no string, rule_def_id long, sensor_id string")
    cat = spark.createDataFrame([
        (7, "FAN", "VENT", "SERIAL", 2, 1, None), (7, "ALARM", "SOUND", "SERIAL", 1, 2, None),
        (7, "CUT", "POWER", "PARALLEL", 1, 3, "Z9")],
        "rule_def_id long, action_code string, action_type string, execution_mode string, "
        "execution_order int, priority int, target_zone string")
    sensors = spark.createDataFrame([("s1", "Z1"), ("s2", None)], "sensor_id string, zone_code string")
    devices = spark.createDataFrame([("VENT", "Z1", 1), ("SOUND", "Z1", 1), ("POWER", "Z9", 0)],
                                    "device_type string, zone_code string, enabled int")
    got = {(r.alert_no, r.action_code): (r.step, r.target_zone, r.plan_status)
           for r in plan_actions(fired, cat, sensors, devices).collect()}
    assert got[("A1", "ALARM")] == (1, "Z1", "READY")
    assert got[("A1", "FAN")] == (2, "Z1", "READY")
    assert got[("A1", "CUT")] == (1, "Z9", "NO_DEVICE")
    assert got[("A2", "FAN")] == (2, None, "NO_DEVICE")
