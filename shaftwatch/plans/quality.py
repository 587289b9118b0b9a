"""Data completeness per sensor and day.

Every registered sensor reports at its sampling interval.  Per sensor and
UTC day: readings received (replays removed), readings expected
(86400 / sampling interval), completeness, the number of gaps longer than
``gap_factor`` sampling intervals and the longest gap in seconds.  A gap is
the time from a reading to the sensor's previous reading; the previous
reading is found with the chunked scan of ``operators.scan``, so a sensor's
history is never scanned by one task.  The gap is counted on the day of the
reading that ends it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.operators.combine import with_row
from shaftwatch.operators.scan import previous_row
from shaftwatch.plans.history import dedup_readings
from shaftwatch.sources.tables import load


def completeness(readings: DataFrame, sensors: DataFrame,
                 gap_factor: float = 5.0) -> DataFrame:
    reg = sensors.where(F.col("sampling_interval") > 0).select(
        "sensor_id", "sampling_interval")
    unique = dedup_readings(readings).select("sensor_id", "reading_id", "ts")
    rows = unique.join(reg, "sensor_id")
    prev = previous_row(rows, ["sensor_id"], F.date_trunc("hour", "ts"),
                        ["ts", "reading_id"], ["ts"])
    gap = ((F.unix_micros("ts") - F.unix_micros("prev_ts")).cast("double")
           / 1e6)
    per_day = prev.groupBy("sensor_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(gap > F.col("sampling_interval") * F.lit(gap_factor))
        .alias("gaps"),
        F.max(gap).alias("longest_gap_s"))
    # A day on which a sensor stayed silent is the worst case, so every sensor
    # has a row for every day between the first and the last reading of all.
    days = unique.agg(F.to_date(F.min("ts")).alias("_from"), F.to_date(F.max("ts")).alias("_to"))
    calendar = (with_row(reg, days).where("_from IS NOT NULL")
                .select("sensor_id", F.col("sampling_interval").alias("interval"),
                        F.explode(F.sequence("_from", "_to")).alias("day")))
    per_day = (calendar.join(per_day, ["sensor_id", "day"], "left")
               .fillna(0, ["readings", "gaps"]))
    expected = F.floor(F.lit(86400) / F.col("interval")).cast("bigint")
    return per_day.select(
        "sensor_id", "day", "readings", expected.alias("expected"),
        F.round(F.col("readings") / expected, 4).alias("completeness"),
        "gaps", "longest_gap_s")


def data_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return completeness(load(spark, base_dir, "readings"),
                        load(spark, base_dir, "sensors",
                             ["sensor_id", "sampling_interval"]))


DATA_COMPLETENESS_SQL = """
WITH u AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, ts, value
                                 ORDER BY created_at NULLS LAST, reading_id) AS rn
    FROM readings) WHERE rn = 1
), g AS (
  SELECT u.sensor_id, u.ts, s.sampling_interval,
         epoch_us(u.ts - lag(u.ts) OVER (PARTITION BY u.sensor_id ORDER BY u.ts, u.reading_id)) / 1e6 AS gap
  FROM u JOIN sensors s ON u.sensor_id = s.sensor_id
  WHERE s.sampling_interval > 0
), d AS (
  SELECT sensor_id, CAST(ts AS DATE) AS day, count(*) AS n,
         count(*) FILTER (WHERE gap > sampling_interval * 5.0) AS gaps, max(gap) AS longest
  FROM g GROUP BY sensor_id, CAST(ts AS DATE)
), c AS (
  SELECT s.sensor_id, s.sampling_interval, CAST(t.day AS DATE) AS day
  FROM sensors s, (SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY)) AS day FROM u) t
  WHERE s.sampling_interval > 0
)
SELECT c.sensor_id, c.day, coalesce(n, 0) AS readings,
       CAST(floor(86400 / sampling_interval) AS BIGINT) AS expected,
       round(coalesce(n, 0) / floor(86400 / sampling_interval), 4) AS completeness,
       coalesce(gaps, 0) AS gaps, longest AS longest_gap_s
FROM c LEFT JOIN d ON c.sensor_id = d.sensor_id AND c.day = d.day
"""
