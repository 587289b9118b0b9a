"""What should have happened after an alert or a fault, and did not yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shaftwatch.functions.expr import reaches
from shaftwatch.sources.tables import load

AS_OF = "2025-11-03 00:00:00"
#: Field actions that every alert from WARNING on triggers, and those that only ALERT and EMERGENCY add.
ALWAYS = ["SOUND_LIGHT_ALARM", "VOICE_BROADCAST", "MESSAGE_PUSH"]
SERIOUS = ["REMOTE_POWER_OFF", "VIDEO_POPUP"]


def missed_field_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field actions that an alert of its level calls for and that never succeeded.

    outcome: PENDING while a run waits or works, FAILED if all runs ended
    without success, NOT_RUN without any.
    """
    expected = (F.when(F.col("level") == "WARNING", F.array(*[F.lit(a) for a in ALWAYS]))
                .when(F.col("level").isin("ALERT", "EMERGENCY"), F.array(*[F.lit(a) for a in ALWAYS + SERIOUS])))
    runs = (load(spark, base_dir, "action_runs", ["alert_id", "action_type", "status"])
            .where(F.col("alert_id").isNotNull() & F.col("action_type").isin(ALWAYS + SERIOUS))
            .groupBy("alert_id", "action_type")
            .agg(F.count("*").alias("runs"), F.count_if(F.col("status") == 2).alias("succeeded"),
                 F.count_if(F.col("status").isin(0, 1)).alias("open")))
    return (load(spark, base_dir, "alerts", ["alert_id", "alert_no", "level"])
            .withColumn("action_type", F.explode(expected)).join(runs, ["alert_id", "action_type"], "left")
            .where(F.coalesce("succeeded", F.lit(0)) == 0)
            .select("alert_id", "action_type", "alert_no", "level",
                    F.when(F.col("open") > 0, "PENDING").when(F.col("runs") > 0, "FAILED").otherwise("NOT_RUN").alias("outcome"),
                    F.coalesce("runs", F.lit(0)).cast("long").alias("runs")))


def recovery_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recoveries held against the readings of the hour after them.

    PREMATURE: the sensor still measured values at its warning tier.  The hour
    after a recovery is the rest of its clock hour and the start of the next, so
    running figures over each sensor's clock hours answer every alert; no alert
    meets single readings, and a busy sensor spreads over many tasks.
    """
    sensors = (load(spark, base_dir, "sensors", ["sensor_id", "type", "warning_threshold"])
               .where("warning_threshold IS NOT NULL"))
    alerts = (load(spark, base_dir, "alerts", ["alert_id", "alert_no", "sensor_id", "recovered_at"])
              .where("recovered_at IS NOT NULL").join(sensors.select("sensor_id", "type"), "sensor_id"))
    low = F.col("type") == "WIND"
    readings = (load(spark, base_dir, "readings", ["sensor_id", "ts", "value", "quality"]).where("quality = 1")
                .join(sensors, "sensor_id")
                .select("sensor_id", "ts", "value", reaches(F.col("value"), F.col("warning_threshold"), F.col("type"))
                        .alias("dangerous"), F.when(low, -F.col("value")).otherwise(F.col("value")).alias("danger")))
    ends = F.explode(F.array(F.struct(F.col("recovered_at").alias("ts"), F.lit(True).alias("rest")),
                             F.struct((F.col("recovered_at") + F.expr("INTERVAL 60 MINUTES")).alias("ts"),
                                      F.lit(False).alias("rest")))).alias("end")
    rows = (readings.unionByName(alerts.select("alert_id", "sensor_id", "recovered_at").distinct()
                                 .select("alert_id", "sensor_id", ends).select("alert_id", "sensor_id", "end.*"),
                                 allowMissingColumns=True)
            .withColumn("hour", F.date_trunc("hour", "ts")))
    # A fixed number of parts, since Spark would join small ones into tasks that sort millions of rows.
    rows = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "sensor_id", "hour")
    # At equal times readings come before alerts: they are no longer after a recovery, but still within its hour.
    clock_hour = Window.partitionBy("sensor_id", "hour")
    forth = clock_hour.orderBy("ts", F.col("alert_id").isNotNull(), "value")
    back = clock_hour.orderBy(F.desc("ts"), F.col("alert_id").isNull(), F.desc("value"))
    repeated = (F.col("ts") == F.lag("ts").over(forth)) & (F.col("value") == F.lag("value").over(forth))
    rows = rows.withColumn("counts", F.col("alert_id").isNull() & ~F.coalesce(repeated, F.lit(False)))
    bad = F.col("counts") & F.col("dangerous")
    figures = {"readings_after": F.count_if("counts"), "dangerous_after": F.count_if(bad),
               "first_danger_ts": F.min(F.when(bad, F.col("ts"))), "worst": F.max(F.when(bad, F.col("danger")))}

    def so_far(order: WindowSpec) -> Column:
        frame = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.struct(*[figure.over(frame).alias(name) for name, figure in figures.items()])

    after = (rows.withColumn("start", so_far(forth)).withColumn("end", so_far(back)).where("alert_id IS NOT NULL")
             .select("alert_id", F.when(F.col("rest"), F.col("end")).otherwise(F.col("start")).alias("f"))
             .groupBy("alert_id").agg(
                 F.sum("f.readings_after").alias("readings_after"), F.sum("f.dangerous_after").alias("dangerous_after"),
                 F.min("f.first_danger_ts").alias("first_danger_ts"), F.max("f.worst").alias("worst")))
    return (alerts.join(after, "alert_id", "left")
            .select("alert_id", "alert_no", "sensor_id", "recovered_at",
                    F.coalesce("readings_after", F.lit(0)).cast("long").alias("readings_after"),
                    F.coalesce("dangerous_after", F.lit(0)).cast("long").alias("dangerous_after"), "first_danger_ts",
                    F.when(low, -F.col("worst")).otherwise(F.col("worst")).cast("decimal(12,4)").alias("worst_value"),
                    F.when(F.col("dangerous_after") > 0, "PREMATURE").when(F.col("readings_after") > 0, "CLEAR")
                    .otherwise("UNKNOWN").alias("verdict")))


def maintenance_plan(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Sensors that need work at ``as_of``, why, and who should do it.

    A sensor needs work for an open fault order, for being silent beyond its
    timeout, for a low battery or for a calibration due within 30 days.  The
    newest open order that names someone gives the assignee, else the person who
    last worked on the sensor.
    """
    now = F.to_timestamp(F.lit(as_of))
    sensors = load(spark, base_dir, "sensors", ["sensor_id", "zone_code", "status", "last_online_time", "battery_level",
                                                "offline_timeout_minutes", "next_calibration_date"])
    timeout = F.make_dt_interval(mins=F.coalesce("offline_timeout_minutes", F.lit(10)))
    reasons = F.array_compact(F.array(
        F.when((F.col("status") == 1) & (F.col("last_online_time") + timeout < now), F.lit("OFFLINE")),
        F.when(F.col("battery_level") <= 20, F.lit("LOW_BATTERY")),
        F.when(F.col("next_calibration_date") <= F.date_add(F.to_date(now), 30), F.lit("CALIBRATION_EXPIRED"))))
    needed = sensors.select("sensor_id", F.explode(reasons).alias("fault_type"))
    named = F.when(F.col("assignee").isNotNull(), F.struct("fault_time", "order_id"))
    orders = (load(spark, base_dir, "fault_orders", ["order_id", "sensor_id", "fault_type", "fault_time", "assignee", "status"])
              .where(F.col("status").isin(0, 1)).groupBy("sensor_id", "fault_type")
              .agg(F.max_by("assignee", named).alias("assignee"), F.lit(True).alias("has_order")))
    last = (load(spark, base_dir, "maintenance_records", ["maintenance_id", "sensor_id", "maintenance_time", "person"])
            .groupBy("sensor_id").agg(F.max_by("person", F.struct("maintenance_time", "maintenance_id")).alias("person")))
    return (needed.join(orders, ["sensor_id", "fault_type"], "full").join(sensors.select("sensor_id", "zone_code"), "sensor_id")
            .join(last, "sensor_id", "left")
            .select("sensor_id", "fault_type", "zone_code", F.coalesce("has_order", F.lit(False)).alias("has_order"),
                    F.coalesce("assignee", "person").alias("assignee")))


MISSED_FIELD_ACTIONS_SQL = """
WITH expected AS (
  SELECT a.alert_id, a.alert_no, a.level, t.action_type
  FROM alerts a, (VALUES ('SOUND_LIGHT_ALARM', 1), ('VOICE_BROADCAST', 1), ('MESSAGE_PUSH', 1),
                         ('REMOTE_POWER_OFF', 2), ('VIDEO_POPUP', 2)) t(action_type, least)
  WHERE CASE a.level WHEN 'WARNING' THEN 1 WHEN 'ALERT' THEN 2 WHEN 'EMERGENCY' THEN 2 ELSE 0 END >= t.least)
SELECT e.alert_id, e.action_type, e.alert_no, e.level,
       CASE WHEN count(*) FILTER (r.status IN (0, 1)) > 0 THEN 'PENDING' WHEN count(r.run_id) > 0 THEN 'FAILED'
            ELSE 'NOT_RUN' END AS outcome, count(r.run_id) AS runs
FROM expected e LEFT JOIN action_runs r ON r.alert_id = e.alert_id AND r.action_type = e.action_type
GROUP BY ALL HAVING count(*) FILTER (r.status = 2) = 0"""

RECOVERY_CHECK_SQL = """
WITH a AS (
  SELECT a.alert_id, a.alert_no, a.sensor_id, a.recovered_at, s.type, s.warning_threshold AS tier
  FROM alerts a JOIN sensors s USING (sensor_id) WHERE a.recovered_at IS NOT NULL AND s.warning_threshold IS NOT NULL),
r AS (SELECT DISTINCT sensor_id, ts, value FROM readings WHERE quality = 1),
j AS (SELECT a.*, r.ts, r.value, CASE WHEN a.type = 'WIND' THEN r.value <= a.tier ELSE r.value >= a.tier END AS bad
      FROM a LEFT JOIN r ON r.sensor_id = a.sensor_id AND r.ts > a.recovered_at
                        AND r.ts <= a.recovered_at + INTERVAL 60 MINUTE)
SELECT alert_id, alert_no, sensor_id, recovered_at, count(ts) AS readings_after,
       count(*) FILTER (bad) AS dangerous_after, min(ts) FILTER (bad) AS first_danger_ts,
       CASE WHEN type = 'WIND' THEN min(value) FILTER (bad) ELSE max(value) FILTER (bad) END AS worst_value,
       CASE WHEN count(*) FILTER (bad) > 0 THEN 'PREMATURE' WHEN count(ts) > 0 THEN 'CLEAR' ELSE 'UNKNOWN' END AS verdict
FROM j GROUP BY alert_id, alert_no, sensor_id, recovered_at, type"""

MAINTENANCE_PLAN_SQL = """
WITH open AS (SELECT * FROM fault_orders WHERE status IN (0, 1)),
need AS (
  SELECT sensor_id, fault_type FROM open
  UNION SELECT sensor_id, 'OFFLINE' FROM sensors WHERE status = 1
        AND last_online_time + to_minutes(coalesce(offline_timeout_minutes, 10)) < TIMESTAMPTZ '2025-11-03 00:00:00+00'
  UNION SELECT sensor_id, 'LOW_BATTERY' FROM sensors WHERE battery_level <= 20
  UNION SELECT sensor_id, 'CALIBRATION_EXPIRED' FROM sensors WHERE next_calibration_date <= DATE '2025-12-03')
SELECT n.sensor_id, n.fault_type, s.zone_code,
       EXISTS (SELECT 1 FROM open o WHERE o.sensor_id = n.sensor_id AND o.fault_type = n.fault_type) AS has_order,
       coalesce((SELECT o.assignee FROM open o WHERE o.sensor_id = n.sensor_id AND o.fault_type = n.fault_type
                 AND o.assignee IS NOT NULL ORDER BY o.fault_time DESC, o.order_id DESC LIMIT 1),
                (SELECT m.person FROM maintenance_records m WHERE m.sensor_id = n.sensor_id
                 ORDER BY m.maintenance_time DESC, m.maintenance_id DESC LIMIT 1)) AS assignee
FROM need n JOIN sensors s USING (sensor_id)"""
