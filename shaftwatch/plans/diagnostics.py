"""Sensor diagnostics: slow drift and excursions over the warning tier.

* Drift - per sensor, the least-squares slope of its daily means over the
  last weeks (units per day), with the slope relative to the sensor's
  measuring range; a large relative slope suggests recalibration.
* Excursions - episodes of consecutive readings of a sensor that reach its
  warning tier (direction-aware: WIND from above), with start, end, length,
  peak and number of readings.  Episode boundaries come from the chunked
  previous-row and running-last scans, so a long excursion of a hot sensor
  is never one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.functions.expr import reaches, ts
from shaftwatch.operators.scan import running_last
from shaftwatch.sources.tables import load


def sensor_drift(spark: SparkSession, base_dir: str,
                 as_of: str = "2025-11-03 00:00:00", days: int = 42) -> DataFrame:
    """Slope of daily means per sensor over ``days`` days before ``as_of``.

    Every registered sensor and every other one with readings has a row; the
    slope is null where fewer than two days have readings.
    """
    end = ts(as_of)
    start = end - F.make_dt_interval(days=F.lit(days))
    readings = load(spark, base_dir, "readings", ["sensor_id", "ts", "value"])
    daily = (readings.where((F.col("ts") >= start) & (F.col("ts") < end))
             .groupBy("sensor_id", F.to_date("ts").alias("day"))
             .agg(F.avg(F.col("value").cast("double")).alias("mean")))
    x = F.datediff("day", F.to_date(start)).cast("double")
    fit = daily.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope("mean", x).alias("slope_per_day"),
        F.regr_r2("mean", x).alias("r2"))
    sensors = load(spark, base_dir, "sensors",
                   ["sensor_id", "type", "min_value", "max_value"])
    span = (F.col("max_value") - F.col("min_value")).cast("double")
    return (fit.join(sensors, "sensor_id", "full")
            .select("sensor_id", "type", F.coalesce("days", F.lit(0)).alias("days"),
                    "slope_per_day", "r2",
                    F.when(span > 0, F.col("slope_per_day") * F.lit(days) / span)
                    .alias("drift_share_of_range")))


SENSOR_DRIFT_SQL = """
WITH d AS (
  SELECT sensor_id, CAST(ts AS DATE) AS day, avg(value::DOUBLE) AS mean FROM readings
  WHERE ts >= TIMESTAMPTZ '2025-09-22 00:00:00+00' AND ts < TIMESTAMPTZ '2025-11-03 00:00:00+00'
  GROUP BY ALL
), f AS (
  SELECT sensor_id, count(*) AS days,
         regr_slope(mean, (day - DATE '2025-09-22')::DOUBLE) AS slope_per_day,
         regr_r2(mean, (day - DATE '2025-09-22')::DOUBLE) AS r2
  FROM d GROUP BY sensor_id
)
SELECT coalesce(f.sensor_id, s.sensor_id) AS sensor_id, s.type, coalesce(f.days, 0) AS days, f.slope_per_day, f.r2,
       CASE WHEN (s.max_value - s.min_value)::DOUBLE > 0
            THEN f.slope_per_day * 42 / (s.max_value - s.min_value)::DOUBLE END AS drift_share_of_range
FROM f FULL JOIN sensors s ON f.sensor_id = s.sensor_id
"""


def excursions(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Episodes of consecutive readings reaching the warning tier."""
    reg = sensors.select("sensor_id", "type", "warning_threshold")
    r = readings.select("reading_id", "sensor_id", "ts", "value").join(
        reg, "sensor_id")
    over = reaches(F.col("value"), F.col("warning_threshold"), F.col("type"))
    marked = (r.withColumn("_over", over)
              .withColumn("_brk", F.when(~F.col("_over"), F.col("reading_id"))))
    hour = F.date_trunc("hour", "ts")
    runs = running_last(marked, ["sensor_id"], hour, ["ts", "reading_id"],
                        ["_brk"], suffix="_run")
    ep = (runs.where("_over")
          .withColumn("_run", F.coalesce("_brk_run", F.lit(-1).cast("long"))))
    peak = F.when(F.first("type") == "WIND", F.min("value")).otherwise(
        F.max("value"))
    return (ep.groupBy("sensor_id", "_run")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("readings"), peak.alias("peak"),
                 F.first("warning_threshold").alias("warning_threshold"))
            .select("sensor_id", "start_ts", "end_ts",
                    ((F.unix_micros("end_ts") - F.unix_micros("start_ts"))
                     .cast("double") / 1e6).alias("duration_s"),
                    "readings", "peak", "warning_threshold"))


def tier_excursions(spark: SparkSession, base_dir: str) -> DataFrame:
    return excursions(
        load(spark, base_dir, "readings",
             ["reading_id", "sensor_id", "ts", "value"]),
        load(spark, base_dir, "sensors",
             ["sensor_id", "type", "warning_threshold"]))


TIER_EXCURSIONS_SQL = """
WITH r AS (
  SELECT r.reading_id, r.sensor_id, r.ts, r.value, s.warning_threshold,
         coalesce(CASE WHEN s.type = 'WIND' THEN r.value <= s.warning_threshold
                       ELSE r.value >= s.warning_threshold END, false) AS over_w, s.type
  FROM readings r JOIN sensors s ON r.sensor_id = s.sensor_id
), g AS (
  SELECT *, sum(CASE WHEN over_w THEN 0 ELSE 1 END)
              OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) AS grp
  FROM r
)
SELECT sensor_id, min(ts) AS start_ts, max(ts) AS end_ts,
       epoch_us(max(ts) - min(ts)) / 1e6 AS duration_s, count(*) AS readings,
       CASE WHEN any_value(type) = 'WIND' THEN min(value) ELSE max(value) END AS peak,
       any_value(warning_threshold) AS warning_threshold
FROM g WHERE over_w GROUP BY sensor_id, grp
"""
