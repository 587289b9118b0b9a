import os

import pytest

from shaftwatch.plans import cleaning, definitions as DF, detection
from tests.conftest import data_root
from tests.support import assert_same_rows, duck, spark_rows


def _trend_sql():
    con_rates = ", ".join(f"{cleaning._sql_rate(w)} AS r{w}" for w in (10, 30, 3600))
    return f"""
    WITH d AS (
      SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rule_code ORDER BY version DESC) rn
                     FROM rule_definitions WHERE enabled = 1) WHERE rn = 1 AND rule_type = 'TREND'
    ), t AS (
      SELECT rule_code, version, level, sensor_type, zone_code,
             TRY_CAST(json_extract_string(TRY_CAST(rule_params AS JSON), '$.windowSeconds') AS INT) AS w,
             TRY_CAST(json_extract_string(TRY_CAST(rule_params AS JSON), '$.riseRate') AS DOUBLE) AS rise
      FROM d
    ), b AS (
      SELECT r.reading_id, r.value, s.type, s.zone_code, epoch_us(r.ts) AS now_us,
             list({{'t': epoch_us(r.ts), 'v': r.value}}) OVER (PARTITION BY r.sensor_id ORDER BY r.ts, r.reading_id
                  ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS h
      FROM readings r JOIN sensors s ON r.sensor_id = s.sensor_id
    ), rt AS (SELECT *, {con_rates} FROM b)
    SELECT rt.reading_id, t.rule_code, 'TREND', t.version, t.level
    FROM rt JOIN t ON (t.sensor_type IS NULL OR t.sensor_type = rt.type)
                  AND (t.zone_code IS NULL OR t.zone_code = rt.zone_code)
    WHERE t.w IS NOT NULL AND t.rise IS NOT NULL
      AND CASE t.w WHEN 10 THEN rt.r10 WHEN 30 THEN rt.r30 ELSE rt.r3600 END >= t.rise
    """


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_definition_alerts_parts(spark, folder):
    base = os.path.join(data_root(), folder)
    out = DF.rule_definition_alerts(spark, base).cache()
    single = spark_rows(out.where("rule_type = 'SINGLE_THRESHOLD'")
                        .select("reading_id", "rule_code", "version", "level"))
    assert_same_rows(single, spark_rows(detection.json_rule_evaluation(spark, base)))
    windows = {r[0] for r in duck(base).execute(
        "SELECT DISTINCT TRY_CAST(json_extract_string(TRY_CAST(rule_params AS JSON), '$.windowSeconds') AS INT)"
        " FROM rule_definitions WHERE rule_type = 'TREND' AND enabled = 1").fetchall()}
    assert windows <= {10, 30, 3600, None}
    trend = spark_rows(out.where("rule_type = 'TREND'"))
    assert_same_rows(trend, [tuple(r) for r in duck(base).execute(_trend_sql()).fetchall()])
    out.unpersist()


def test_compound_definitions_hand_built(spark):
    readings = spark.createDataFrame([
        (1, "g1", "2025-09-01 00:00:00", 0.9), (2, "d1", "2025-09-01 00:00:01", 250.0),
        (3, "g2", "2025-09-01 00:00:02", 0.9), (4, "d2", "2025-09-01 00:00:03", 250.0)],
        "reading_id long, sensor_id string, ts string, value double"
    ).selectExpr("reading_id", "sensor_id", "to_timestamp(ts) AS ts",
                 "CAST(value AS decimal(12,4)) AS value")
    sensors = spark.createDataFrame([("g1", "GAS", "Z1"), ("d1", "DUST", "Z1"),
                                     ("g2", "GAS", "Z2"), ("d2", "DUST", "Z2")],
                                    "sensor_id string, type string, zone_code string")
    defs = spark.createDataFrame([
        (1, "GD", "d", "COMPOUND", None, "Z2",
         '{"conditions":[{"sensorType":"GAS","operator":"GTE","threshold":0.8},'
         '{"sensorType":"DUST","operator":"GTE","threshold":200}]}', "ALERT", 1, 3)],
        "rule_def_id long, rule_code string, rule_name string, rule_type string, "
        "sensor_type string, zone_code string, rule_params string, level string, "
        "enabled int, version int")
    got = [(r.reading_id, r.rule_code, r.version) for r in
           DF.definition_alerts(readings, sensors, defs).collect()]
    assert got == [(4, "GD", 3)]


def test_pipeline_metrics_totals(spark, sf_dir):
    from shaftwatch.plans import pipeline
    from shaftwatch.streaming import jobs
    m = pipeline.pipeline_metrics(spark, sf_dir)
    tot = m.agg({"received": "sum", "accepted": "sum", "alerts_triggered": "sum",
                 "alerts_confirmed": "sum"}).first().asDict()
    con = duck(sf_dir)
    assert tot["sum(received)"] == con.execute("SELECT count(*) FROM sensor_messages").fetchone()[0]
    assert tot["sum(accepted)"] == jobs.ingest_sensor_feed_batch(spark, sf_dir).count()
    assert tot["sum(alerts_triggered)"] == con.execute("SELECT count(*) FROM alerts").fetchone()[0]
    assert tot["sum(alerts_confirmed)"] == con.execute(
        "SELECT count(*) FROM alerts WHERE confirmed_at IS NOT NULL").fetchone()[0]
    assert m.select("hour_start").distinct().count() == m.count()
