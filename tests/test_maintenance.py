import os

import pytest

from shaftwatch.plans import maintenance as M
from tests.conftest import data_root
from tests.support import check_against_sql

RULES = "rule_id long, zone_code string, sensor_type string, fault_type string, " \
        "assignee string, priority int, enabled int"


def test_best_assignee_scores_and_shapes(spark):
    # Made-up orders, sensors and rules for the test.
    orders = spark.createDataFrame([
        ("O1", "s1", "Z1", "OFFLINE"), ("O2", "s2", "Z1", "LOW_BATTERY"),
        ("O3", "s3", "Z9", "OFFLINE"), ("O4", "missing", None, "OFFLINE")],
        "order_no string, sensor_id string, zone_code string, fault_type string")
    sensors = spark.createDataFrame([("s1", "GAS"), ("s2", "DUST"), ("s3", "CO")],
                                    "sensor_id string, type string")
    rules = spark.createDataFrame([
        (1, "Z1", "GAS", "OFFLINE", "a", 0, 1), (2, "Z1", "GAS", None, "b", 9, 1),
        (3, "Z1", None, None, "c", 0, 1), (4, None, "CO", "OFFLINE", "d", 9, 1),
        (5, None, None, None, "e", 0, 1), (6, None, None, None, "f", 5, 1),
        (7, "Z1", None, None, "g", 3, 0)], RULES)
    got = {r.order_no: (r.assignee, r.score) for r in M.best_assignees(orders, sensors, rules).collect()}
    assert got == {"O1": ("a", 7), "O2": ("c", 4), "O3": ("f", 0), "O4": ("f", 0)}
    wide = {r.order_no: r.assignee for r in
            M.best_assignees(orders, sensors, rules, allow_all_shapes=True).collect()}
    assert wide["O3"] == "d"


def test_last_event_of_a_fault_order_decides(spark):
    orders = spark.createDataFrame([("F1", "s1", "OFFLINE"), ("F2", "s2", "LOW_BATTERY"),
                                    ("F3", "s3", "OFFLINE"), ("F4", "s4", "LOW_BATTERY")],
                                   "order_no string, sensor_id string, fault_type string")
    events = spark.createDataFrame([
        ("F1", "ASSIGN", "x", "2025-09-01 00:00:00"), ("F1", "ASSIGN", "y", "2025-09-01 01:00:00"),
        ("F1", "RESOLVE", None, "2025-09-01 02:00:00"), ("F2", "ASSIGN", "z", "2025-09-02 00:00:00"),
        ("F2", "CLOSE", None, "2025-09-03 00:00:00"), ("F4", "ASSIGN", "x", "2025-09-01 00:00:00"),
        ("F4", "RESOLVE", None, "2025-09-02 00:00:00"), ("F4", "ASSIGN", "w", "2025-09-03 00:00:00")],
        "order_no string, event_type string, assignee string, event_time string"
    ).selectExpr("order_no", "event_type", "assignee", "to_timestamp(event_time) AS event_time")
    got = {r.order_no: (r.status, r.assignee, r.resolved_offline)
           for r in M.fold_fault_orders(orders, events).collect()}
    assert got == {"F1": (2, "y", True), "F2": (3, "z", False), "F3": (0, None, False),
                   "F4": (1, "w", False)}
    sensors = spark.createDataFrame([("s1", 0), ("s3", 0)], "sensor_id string, status tinyint")
    back = {r.sensor_id: r.status for r in
            M.sensors_back_online(M.fold_fault_orders(orders, events), sensors).collect()}
    assert back == {"s1": 1, "s3": 0}


def test_import_sensors_reasons(spark):
    sheet = spark.createDataFrame([
        (1, "N1", "n", "GAS", "l", None, None), (2, " N1 ", "n", "GAS", "l", None, None),
        (3, "", "n", "GAS", "l", None, None), (4, None, "n", "GAS", "l", None, None),
        (5, "E1", "n", "GAS", "l", 5, 0), (6, "N2", "n", "CO", "l", 2, None)],
        "row_no long, sensor_id string, name string, type string, location string, "
        "sampling_interval int, status int")
    existing = spark.createDataFrame([("E1",)], "sensor_id string")
    got = {r.row_no: (r.skip_reason, r.sampling_interval, r.status)
           for r in M.import_sensors(sheet, existing).collect()}
    assert got == {1: (None, 1, 1), 2: ("duplicate", 1, 1), 3: ("empty_id", 1, 1),
                   4: ("empty_id", 1, 1), 5: ("exists", 5, 0), 6: (None, 2, 1)}


def test_scale_registers_flags_range(spark):
    raw = spark.createDataFrame([("g", "GAS", 1500), ("g", "GAS", 4001), ("t", "TEMPERATURE", -600),
                                 ("x", "OTHER", 7)],
                                "sensor_id string, sensor_type string, raw_value long")
    got = [(r.sensor_type, float(r.value) if r.value is not None else None, r.out_of_range, r.unit)
           for r in M.scale_registers(raw, M.register_profiles(spark)).orderBy("sensor_type", "raw_value").collect()]
    assert got == [("GAS", 1.5, False, "% CH4"), ("GAS", 4.001, True, "% CH4"),
                   ("OTHER", None, False, None), ("TEMPERATURE", -6.0, True, "℃")]


def test_operation_audit_cut_and_order(spark):
    base = os.path.join(data_root(), "sf0.01")
    sql = """SELECT * FROM (SELECT row_number() OVER (ORDER BY created_at DESC, action_id DESC) AS position,
        action_id, operator, action_type, 'ALERT', alert_no,
        CASE WHEN length(measures) > 2000 THEN substr(measures, 1, 2000) || '...' ELSE measures END,
        created_at FROM alert_actions
        WHERE created_at BETWEEN TIMESTAMPTZ '2025-09-01 00:00:00+00' AND TIMESTAMPTZ '2025-11-03 00:00:00+00')
        WHERE position <= 20"""
    check_against_sql(M.operation_audit(spark, base), base, sql)


def test_repair_history_totals(spark):
    base = os.path.join(data_root(), "sf0.01")
    sql = """SELECT sensor_id, order_no, fault_type, fault_level, fault_time, resolution_time, assignee,
        epoch_us(resolution_time - fault_time) / 3.6e9,
        row_number() OVER (PARTITION BY sensor_id ORDER BY resolution_time DESC, order_id DESC),
        sum(epoch_us(resolution_time - fault_time) / 3.6e9) OVER (PARTITION BY sensor_id)
        FROM fault_orders WHERE status IN (2, 3) AND resolution_time IS NOT NULL"""
    check_against_sql(M.repair_history(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_maintenance_history_is_numbered_without_a_window_over_a_sensor(spark, folder):
    base = os.path.join(data_root(), folder)
    got = M.maintenance_history(spark, base)
    check_against_sql(got, base, """
        SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY maintenance_time DESC NULLS LAST,
                                             maintenance_id DESC NULLS LAST) AS seq,
               maintenance_id, maintenance_type, maintenance_time, person, content, replaced_parts, cost, result,
               coalesce(sum(cost) OVER (PARTITION BY sensor_id), 0) AS total_cost
        FROM maintenance_records""")
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    numbering = [line for line in plan.splitlines() if "row_number()" in line and "Window" in line]
    assert numbering and all("_b#" in line for line in numbering)
