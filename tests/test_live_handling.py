"""Live jobs against plain loops over the whole tables, in time order."""

import json
import os
from collections import defaultdict
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shaftwatch.streaming import handling as H
from shaftwatch.streaming.ordered import advance_clock
from shaftwatch.streaming.runner import read_batches
from tests.conftest import data_root

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def rows(spark, folder, table):
    return spark.read.parquet(os.path.join(data_root(), folder, f"{table}.parquet")).collect()


def key(values):
    return tuple((v is not None, str(v)) for v in values)


def same(table, want):
    got = [tuple(r) for r in table.collect()]
    assert sorted(got, key=key) == sorted(want, key=key) and want


def judged_by_hand(alerts, actions):
    start = defaultdict(list)
    for a in alerts:
        start[a.alert_no].append(a.created_at)
    status, since, out = {}, {}, []
    for a in sorted(actions, key=lambda a: (a.created_at, a.action_id)):
        if a.action_type == "ESCALATE":
            continue
        if a.alert_no not in start:
            out.append((a.action_id, a.alert_no, None, None, "UNKNOWN_ALERT", None))
            continue
        now = status.get(a.alert_no, "PENDING")
        needed, reached = H.TRANSITIONS.get(a.action_type, (None, None))
        if now != needed:
            out.append((a.action_id, a.alert_no, now, now, "WRONG_STATE", None))
            continue
        before = since.get(a.alert_no, min((t for t in start[a.alert_no] if t), default=None))
        out.append((a.action_id, a.alert_no, now, reached, None,
                    before and (a.created_at - before) // timedelta(seconds=1)))
        status[a.alert_no], since[a.alert_no] = reached, a.created_at
    return out


@FOLDERS
def test_lifecycle_equals_a_fold_over_all_actions(spark, folder):
    want = judged_by_hand(rows(spark, folder, "alerts"), rows(spark, folder, "alert_actions"))
    same(H.live_alert_lifecycle(spark, os.path.join(data_root(), folder)), want)


@FOLDERS
def test_escalations_equal_a_look_at_every_alert(spark, folder):
    confirmed = defaultdict(list)
    for a in rows(spark, folder, "alert_actions"):
        if a.action_type in ("CONFIRM", "ACKNOWLEDGE"):
            confirmed[a.alert_no].append(a.created_at)
    want, as_of = [], __import__("datetime").datetime(2025, 11, 3)
    for a in set(rows(spark, folder, "alerts")):
        for i in (1, 2):
            due = a.created_at and a.created_at + timedelta(minutes=2 * i)
            if due and due <= as_of and all(due < t for t in confirmed[a.alert_no]):
                want.append((a.alert_id, a.alert_no, H.LEVELS[i - 1], H.LEVELS[i], due))
    same(H.live_alert_escalation(spark, os.path.join(data_root(), folder)).distinct(), want)


@FOLDERS
def test_shadow_equals_a_replay_of_all_events(spark, folder):
    events = []
    for m in rows(spark, folder, "sensor_messages"):
        if m.topic.startswith("mine/shadow/reported/"):
            try:
                document = json.loads(m.payload or "")
            except ValueError:
                continue
            if isinstance(document, dict):
                carried = {s: v if isinstance(v, (int, float)) and not isinstance(v, bool) else None
                           for s, v in document.items() if s in H.SETTINGS.values()}
                events.append((m.topic.split("/")[-1], m.ingest_ts, 1, m.msg_offset, carried))
    for r in rows(spark, folder, "threshold_requests"):
        if r.status == 1 and r.approved_at and r.threshold_type in H.SETTINGS:
            events.append((r.sensor_id, r.approved_at, 0, r.request_id, {H.SETTINGS[r.threshold_type]: r.new_value}))
    desired, reported, want = {}, {}, []
    for sensor, _, kind, event, carried in sorted(events, key=lambda e: e[:4]):
        (reported if kind else desired).update({(sensor, s): v for s, v in carried.items()})
        for s in carried:
            wish, now = desired.get((sensor, s)), reported.get((sensor, s))
            if wish is not None and (now is None or float(wish) != float(now)):
                want.append((("CHANGE", "REPORT")[kind], event, s, sensor, wish, now and float(now)))
    same(H.live_device_shadow(spark, os.path.join(data_root(), folder)), want)


def test_confirmation_cancels_the_timer_and_a_restart_keeps_it(spark, tmp_path):
    alerts, actions, out = (str(tmp_path / n) for n in ("alerts", "actions", "out"))

    def add(path, schema, row, times):
        table = spark.createDataFrame([row], schema)
        for column in times:
            table = table.withColumn(column, F.to_timestamp(column))
        table.coalesce(1).write.mode("append").parquet(path)

    def run(now):
        advance_clock(spark, out, now)
        H.live_escalation_job(spark, alerts, actions, out, lateness="10 minutes")
        return {(r.alert_no, r.to_level, str(r.escalated_at)) for r in read_batches(
            spark, out, "escalations", "alert_no string, to_level string, escalated_at timestamp").collect()}

    alert, action = "alert_id long, alert_no string, created_at string", "action_id long, alert_no string, action_type string, created_at string"
    add(alerts, alert, (1, "A", "2025-09-01 08:00:00"), ["created_at"])
    add(alerts, alert, (2, "B", "2025-09-01 08:00:30"), ["created_at"])
    add(actions, action, (1, "C", "CONFIRM", "2025-09-01 08:00:00"), ["created_at"])
    assert run("2025-09-01 08:05:00") == set()
    add(actions, action, (2, "B", "CONFIRM", "2025-09-01 08:03:00"), ["created_at"])  # late, after the clock
    first = {("A", "SHIFT_LEADER", "2025-09-01 08:02:00"), ("B", "SHIFT_LEADER", "2025-09-01 08:02:30"),
             ("A", "MINE_MANAGER", "2025-09-01 08:04:00")}
    assert run("2025-09-01 08:15:00") == first
    assert run("2025-09-01 09:00:00") == first


def test_many_alerts_share_a_few_timers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(H, "ALERT_GROUPS", 3, raising=False)
    alerts, actions, out = (str(tmp_path / n) for n in ("alerts", "actions", "out"))
    spark.range(60).selectExpr("id AS alert_id", "concat('A', id) AS alert_no", "timestamp_seconds(1756713600 + id) AS created_at"
                               ).coalesce(1).write.parquet(alerts)
    spark.range(0, 60, 2).selectExpr("id AS action_id", "concat('A', id) AS alert_no", "'CONFIRM' AS action_type",
                                     "timestamp_seconds(1756713600 + id + 180) AS created_at").coalesce(1).write.parquet(actions)
    H.live_escalation_job(spark, alerts, actions, out, lateness="10 minutes")
    timers = spark.read.format("statestore").option("readRegisteredTimers", True).load(os.path.join(out, "_checkpoint"))
    assert 0 < timers.count() <= 3
    for now in ("2025-09-01 08:12:30", "2025-09-01 09:00:00"):  # the first falls between the alerts' due times
        advance_clock(spark, out, now)
        H.live_escalation_job(spark, alerts, actions, out, lateness="10 minutes")
    found = read_batches(spark, out, "escalations").select("alert_id", "to_level").collect()
    assert sorted(map(tuple, found)) == sorted([(i, "SHIFT_LEADER") for i in range(60)]
                                               + [(i, "MINE_MANAGER") for i in range(1, 60, 2)])


def test_shadow_keeps_a_desired_value_with_more_digits_than_its_type(spark, tmp_path):
    unscaled = pa.array([47_364_465_000, 12_345], pa.decimal128(18, 0))  # made up for this test
    at = pa.array([1_000_000, 2_000_000], pa.timestamp("us", tz="UTC"))
    pq.write_table(pa.table({
        "request_id": pa.array([1, 2]), "sensor_id": ["A", "B"], "threshold_type": ["ALARM", "WARNING"],
        "new_value": pa.Array.from_buffers(pa.decimal128(10, 4), 2, unscaled.buffers()),
        "status": pa.array([1, 1], pa.int8()), "approved_at": at}),
        tmp_path / "threshold_requests.parquet", store_decimal_as_integer=True)
    pq.write_table(pa.table({
        "msg_offset": pa.array([7]), "topic": ["mine/shadow/reported/A"], "payload": ['{"alarmThreshold": 2}'],
        "ingest_ts": pa.array([3_000_000], pa.timestamp("us", tz="UTC"))}), tmp_path / "sensor_messages.parquet")
    found = H.live_device_shadow(spark, str(tmp_path))
    assert dict(found.dtypes)["desired"] == "decimal(10,4)"
    assert {(r.source, r.event_id, float(r.desired), r.reported) for r in found.collect()} == {
        ("CHANGE", 1, 4736446.5, None), ("CHANGE", 2, 1.2345, None), ("REPORT", 7, 4736446.5, 2.0)}
