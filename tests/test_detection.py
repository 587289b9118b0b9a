import datetime as dt
import os

import pytest

from shaftwatch.plans import detection as D
from tests.conftest import data_root
from tests.support import assert_same_rows, check_against_sql, duck, spark_rows

CASES = [
    (D.condition_rule_matches, D.CONDITION_RULE_MATCHES_SQL),
    (D.json_rule_evaluation, D.JSON_RULE_EVALUATION_SQL),
    (D.compound_zone_alerts, D.COMPOUND_ZONE_ALERTS_SQL),
    (D.thresholds_as_of, D.THRESHOLDS_AS_OF_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_detection_queries_match_sql(spark, sf_dir, fn, sql):
    check_against_sql(fn(spark, sf_dir), sf_dir, sql)


def test_compound_rising_edges_hand_built(spark):
    readings = spark.createDataFrame([
        (1, "g1", "2025-09-01 00:00:00", 1.2),   # gas high, no temperature yet
        (2, "t1", "2025-09-01 00:00:05", 31.0),  # gas+temp -> GAS_TEMP rises
        (3, "g1", "2025-09-01 00:00:06", 1.3),   # still holds: no new edge
        (4, "t1", "2025-09-01 00:00:07", 20.0),  # falls
        (5, "t2", "2025-09-02 00:00:01", 35.0),  # next day, other sensor: rises again
        (6, "x9", "2025-09-02 00:00:02", 99.0),  # unknown sensor: ignored
        (7, "w1", "2025-09-02 00:00:03", 0.4),   # wind low with gas >= 0.8
        (8, "c1", "2025-09-02 00:00:04", None),  # a null value never counts
    ], "reading_id long, sensor_id string, ts string, value double"
    ).selectExpr("reading_id", "sensor_id", "to_timestamp(ts) AS ts",
                 "CAST(value AS decimal(12,4)) AS value")
    sensors = spark.createDataFrame([
        ("g1", "Z1", "GAS"), ("t1", "Z1", "TEMPERATURE"), ("t2", "Z1", "TEMPERATURE"),
        ("w1", "Z1", "WIND"), ("c1", "Z1", "CO"), ("g2", None, "GAS")],
        "sensor_id string, zone_code string, type string")
    got = sorted((r.reading_id, r.rule_code) for r in D.compound_edges(readings, sensors).collect())
    assert got == [(2, "GAS_TEMP"), (5, "GAS_TEMP"), (7, "GAS_WIND")]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_detection_queries_on_odd_tables(spark, fn, sql):
    base = os.path.join(data_root(), "odd")
    check_against_sql(fn(spark, base), base, sql)


def _matches(base):
    sql = f"SELECT reading_id, rule_id, sensor_id, ts, level, duration, value FROM ({D._SQL_MATCHES})"
    return duck(base).execute(sql).fetchall()


def _cooldown_brute(base, seconds=30):
    rows = [r for r in _matches(base) if (r[5] or 0) <= 0]
    rows.sort(key=lambda r: (r[2], r[1], r[3], r[0]))
    out, last = [], {}
    for rid, rule, sid, ts, level, _, _ in rows:
        k = (sid, rule)
        if k not in last or (ts - last[k]).total_seconds() >= seconds:
            last[k] = ts
            out.append((rid, rule, sid, ts.replace(tzinfo=None), level))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rule_cooldown_matches_brute_force(spark, folder):
    base = os.path.join(data_root(), folder)
    got = spark_rows(D.rule_cooldown_alerts(spark, base))
    want = _cooldown_brute(base)
    assert_same_rows(got, want)
    assert len(want) > 0


def _sustained_brute(base):
    con = duck(base)
    rules = con.execute("""SELECT rule_id, sensor_type, sensor_id, condition_type,
        threshold_value, threshold_value_max, duration, level FROM alert_rules
        WHERE enabled = 1 AND duration > 0""").fetchall()
    readings = con.execute("""SELECT r.reading_id, r.sensor_id, s.type, r.ts, r.value
        FROM readings r JOIN sensors s ON r.sensor_id = s.sensor_id
        ORDER BY r.sensor_id, r.ts, r.reading_id""").fetchall()

    def holds(v, op, t, tmax):
        if t is None:
            return False
        return {"GT": v > t, "GTE": v >= t, "LT": v < t, "LTE": v <= t,
                "BETWEEN": tmax is not None and t <= v <= tmax}.get(op, False)

    out = []
    for rule_id, rtype, rsid, op, t, tmax, dur, level in rules:
        state = {}
        for rid, sid, stype, ts, v in readings:
            if (rtype is not None and rtype != stype) or (rsid is not None and rsid != sid):
                continue
            start, n = state.get(sid, (None, 0))
            if not holds(v, op, t, tmax):
                state[sid] = (None, 0)
                continue
            if start is None:
                start, n = ts, 1
            else:
                n += 1
            if n >= 2 and start <= ts - dt.timedelta(seconds=dur):
                out.append((rid, rule_id, sid, ts.replace(tzinfo=None),
                            start.replace(tzinfo=None), level))
                start, n = None, 0
            state[sid] = (start, n)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sustained_runs_match_brute_force(spark, folder):
    base = os.path.join(data_root(), folder)
    got = spark_rows(D.sustained_condition_runs(spark, base))
    want = _sustained_brute(base)
    assert_same_rows(got, want)
    assert len(want) > 0


def test_sustained_exact_mode_hand_built(spark):
    from shaftwatch.operators.folds import sustained_firings
    rows = spark.createDataFrame([
        ("s", 1, "2025-09-01 00:00:00", True), ("s", 2, "2025-09-01 00:00:07", True),
        ("s", 3, "2025-09-01 00:00:12", True),   # at_least fires (start 0 <= 2)
        ("s", 4, "2025-09-01 00:00:20", True), ("s", 5, "2025-09-01 00:00:30", True),
        ("t", 6, "2025-09-01 00:00:00", True), ("t", 7, "2025-09-01 00:00:10", True)],
        "sensor_id string, reading_id long, ts string, holds boolean"
    ).selectExpr("sensor_id", "reading_id", "to_timestamp(ts) AS ts", "holds",
                 "10 AS duration")
    at_least = sorted(r.reading_id for r in sustained_firings(
        rows, ["sensor_id"], "ts", "reading_id", "holds", "duration").collect())
    exact = sorted(r.reading_id for r in sustained_firings(
        rows, ["sensor_id"], "ts", "reading_id", "holds", "duration", mode="exact").collect())
    assert at_least == [3, 5, 7]
    assert exact == [5, 7]


def test_threshold_changes_meet_only_readings_of_their_day(spark):
    """One sensor with 20 changes a day over 10 days: rows hold a day's changes and one carried over."""
    start = dt.datetime(2025, 9, 1)
    requests = spark.createDataFrame(
        [(i, "s", "WARNING", float(i), 1, start + dt.timedelta(hours=1.2 * i)) for i in range(200)],
        "request_id long, sensor_id string, threshold_type string, new_value double, status int, approved_at timestamp")
    times = [start + dt.timedelta(hours=h) for h in (-5, 0, 13, 100.5, 239, 900)]
    readings = spark.createDataFrame([(i, "s", t) for i, t in enumerate([*times, None])],
                                     "reading_id long, sensor_id string, ts timestamp")
    sensors = spark.createDataFrame([("s", -1.0, 7.0, None)], "sensor_id string, warning_threshold double, "
                                    "alarm_threshold double, power_off_threshold double")
    got = {r.reading_id: (r.warning_threshold, r.alarm_threshold, r.power_off_threshold)
           for r in D.thresholds_in_force(readings, requests, sensors).collect()}
    assert got == {i: (w, 7, None) for i, w in enumerate([-1, 0, 10, 83, 199, 199, -1])}
    sizes = D.threshold_changes_by_day(readings, requests).selectExpr("max(size(_warning_threshold))")
    assert sizes.first()[0] == 21
