"""Period report dataset and the report-chart data derived from it.

The report covers every sensor of the template's types: reading statistics
for the period, cumulative alert counts and the number of distinct minutes
above the warning tier.  All sensors are handled by one scan of the readings
and one of the alerts; readings are aggregated per sensor (and per sensor and
minute for the over-threshold count) *before* the join with the registry, so
the join sides are sized by the number of sensors, never by the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.functions.expr import mean4, sql_mean4, ts
from shaftwatch.sources.tables import load


def report_period(as_of: str, dimension: str | None) -> tuple[Column, Column]:
    """[as_of minus one day, week or calendar month, as_of)."""
    end = ts(as_of)
    dim = (dimension or "DAY").upper()
    if dim == "WEEK":
        start = end - F.expr("INTERVAL 7 DAYS")
    elif dim == "MONTH":
        start = F.to_timestamp(F.add_months(end, -1)) + (
            end - F.date_trunc("day", end))
    else:
        start = end - F.expr("INTERVAL 1 DAY")
    return start, end


def sensor_period_stats(readings: DataFrame, start: Column,
                        end: Column) -> DataFrame:
    """avg/max/min (4 places, half up) and count per sensor in [start, end)."""
    return (readings.where((F.col("ts") >= start) & (F.col("ts") < end))
            .groupBy("sensor_id")
            .agg(mean4(F.col("value")).alias("avg_value"),
                 F.max("value").cast("double").alias("max_value"),
                 F.min("value").cast("double").alias("min_value"),
                 F.count(F.lit(1)).alias("point_count")))


def cumulative_level_counts(alerts: DataFrame, start: Column,
                            end: Column) -> DataFrame:
    """Per sensor: warning = W+A+E, alarm = A+E, power_off = E."""
    lvl = F.col("level")
    return (alerts.where((F.col("first_alert_time") >= start)
                         & (F.col("first_alert_time") < end))
            .groupBy("sensor_id")
            .agg(F.count_if(lvl.isin("WARNING", "ALERT", "EMERGENCY"))
                 .alias("warning_count"),
                 F.count_if(lvl.isin("ALERT", "EMERGENCY")).alias("alarm_count"),
                 F.count_if(lvl == "EMERGENCY").alias("power_off_count")))


def over_threshold_minutes(readings: DataFrame, sensors: DataFrame,
                           start: Column, end: Column) -> DataFrame:
    """Distinct minutes per sensor with a value strictly above its warning tier.

    Readings are first reduced to one row per (sensor, minute) holding the
    minute's maximum, which is all the test needs; only then are they joined
    with the sensors' tiers.
    """
    per_minute = (readings.where((F.col("ts") >= start) & (F.col("ts") < end))
                  .groupBy("sensor_id",
                           F.date_trunc("minute", "ts").alias("minute"))
                  .agg(F.max("value").alias("minute_max")))
    tiers = sensors.select("sensor_id", "warning_threshold")
    return (per_minute.join(tiers, "sensor_id")
            .where(F.col("minute_max") > F.col("warning_threshold"))
            .groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("over_minutes")))


def history_report_rows(readings: DataFrame, sensors: DataFrame,
                        alerts: DataFrame, types: str, start: Column,
                        end: Column, zone_code: str | None = None) -> DataFrame:
    """One report row per sensor of the listed types (with or without data)."""
    wanted = [t.strip() for t in types.split(",") if t.strip()]
    chosen = sensors.where(F.col("type").isin(wanted))
    if zone_code is not None:
        chosen = chosen.where(F.col("zone_code") == zone_code)
    chosen = chosen.select("sensor_id", "name", "type", "location",
                           "warning_threshold")
    ids = chosen.select("sensor_id")
    rs = readings.select("sensor_id", "ts", "value").join(ids, "sensor_id",
                                                          "left_semi")
    # One pass over the readings: sum, count, min and max per sensor-minute
    # carry both the period statistics and the over-threshold minutes.
    per_minute = (rs.where((F.col("ts") >= start) & (F.col("ts") < end))
                  .groupBy("sensor_id",
                           F.date_trunc("minute", "ts").alias("minute"))
                  .agg(F.sum("value").alias("s"), F.count("value").alias("n"),
                       F.max("value").alias("mx"), F.min("value").alias("mn")))
    stats = (per_minute.join(chosen.select("sensor_id", "warning_threshold"),
                             "sensor_id")
             .groupBy("sensor_id")
             .agg(F.round(F.sum("s") / F.sum("n").cast("decimal(20,0)"), 4)
                  .cast("double").alias("avg_value"),
                  F.max("mx").cast("double").alias("max_value"),
                  F.min("mn").cast("double").alias("min_value"),
                  F.sum("n").alias("point_count"),
                  F.count_if(F.col("mx") > F.col("warning_threshold"))
                  .alias("over_minutes")))
    counts = cumulative_level_counts(
        alerts.select("sensor_id", "level", "first_alert_time"), start, end)
    return (chosen.join(stats, "sensor_id", "left")
            .join(counts, "sensor_id", "left")
            .select("sensor_id", "name", "type", "location",
                    "avg_value", "max_value", "min_value",
                    F.coalesce("point_count", F.lit(0)).alias("point_count"),
                    F.coalesce("warning_count", F.lit(0)).alias("warning_count"),
                    F.coalesce("alarm_count", F.lit(0)).alias("alarm_count"),
                    F.coalesce("power_off_count", F.lit(0))
                    .alias("power_off_count"),
                    F.coalesce("over_minutes", F.lit(0)).alias("over_minutes")))


def report_totals(rows: DataFrame) -> DataFrame:
    """Summary line: sensors, alerts, avg_all over *all* rows, max, minutes.

    avg_all divides the sum of the non-null sensor averages by the number of
    report rows, including rows without data (0 when there are no rows).
    """
    n = F.count(F.lit(1))
    return rows.agg(
        n.alias("sensors"),
        F.coalesce(F.sum("warning_count"), F.lit(0)).alias("alerts"),
        F.when(n == 0, F.lit(0.0)).otherwise(
            F.round(F.coalesce(F.sum(F.col("avg_value").cast("decimal(20,4)")),
                               F.lit(0)) / n, 4).cast("double")).alias("avg_all"),
        F.max("max_value").alias("max_all"),
        F.coalesce(F.sum("over_minutes"), F.lit(0)).alias("over_minutes"))


def history_report(spark: SparkSession, base_dir: str, types: str = "GAS,DUST,CO",
                   dimension: str = "MONTH", as_of: str = "2025-11-03 00:00:00",
                   zone_code: str | None = None) -> DataFrame:
    """Period report rows for a template's sensor types and period."""
    start, end = report_period(as_of, dimension)
    return history_report_rows(
        load(spark, base_dir, "readings"), load(spark, base_dir, "sensors"),
        load(spark, base_dir, "alerts"), types, start, end, zone_code)


HISTORY_REPORT_SQL = f"""
WITH s AS (
  SELECT sensor_id, name, type, location, warning_threshold FROM sensors
  WHERE type IN ('GAS', 'DUST', 'CO')
), r AS (
  SELECT sensor_id, ts, value FROM readings
  WHERE ts >= TIMESTAMPTZ '2025-10-03 00:00:00+00'
    AND ts < TIMESTAMPTZ '2025-11-03 00:00:00+00'
), st AS (
  SELECT sensor_id, {sql_mean4("value")} AS avg_value,
         max(value)::DOUBLE AS max_value, min(value)::DOUBLE AS min_value,
         count(*) AS point_count
  FROM r GROUP BY sensor_id
), al AS (
  SELECT sensor_id,
         count(*) FILTER (WHERE level IN ('WARNING', 'ALERT', 'EMERGENCY')) AS warning_count,
         count(*) FILTER (WHERE level IN ('ALERT', 'EMERGENCY')) AS alarm_count,
         count(*) FILTER (WHERE level = 'EMERGENCY') AS power_off_count
  FROM alerts
  WHERE first_alert_time >= TIMESTAMPTZ '2025-10-03 00:00:00+00'
    AND first_alert_time < TIMESTAMPTZ '2025-11-03 00:00:00+00'
  GROUP BY sensor_id
), om AS (
  SELECT r.sensor_id, count(DISTINCT date_trunc('minute', r.ts)) AS over_minutes
  FROM r JOIN s ON r.sensor_id = s.sensor_id
  WHERE r.value > s.warning_threshold
  GROUP BY r.sensor_id
)
SELECT s.sensor_id, s.name, s.type, s.location, st.avg_value, st.max_value,
       st.min_value, coalesce(st.point_count, 0) AS point_count,
       coalesce(al.warning_count, 0) AS warning_count,
       coalesce(al.alarm_count, 0) AS alarm_count,
       coalesce(al.power_off_count, 0) AS power_off_count,
       coalesce(om.over_minutes, 0) AS over_minutes
FROM s LEFT JOIN st USING (sensor_id) LEFT JOIN al USING (sensor_id)
       LEFT JOIN om USING (sensor_id)
"""
