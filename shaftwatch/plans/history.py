"""Reading-history queries: downsampled series, overviews, raw history,
daily location series, sparklines, retention, de-duplication and snapshots.

Time filters are plain comparisons on ``ts`` so they reach the parquet scan
as pushed filters; aggregates are keyed by sensor (and window) and use
algebraic functions with map-side partial aggregation, so a hot sensor is
pre-reduced on every partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.functions.expr import day, mean4, round4, sql_mean4, ts
from shaftwatch.operators.combine import with_row
from shaftwatch.operators.ordering import first_n_per_key
from shaftwatch.operators.sequence import exact_group_median
from shaftwatch.sources.tables import load

# Aggregates available to the downsampler, by name.
_ALGEBRAIC = {
    "mean": lambda c: F.avg(c.cast("double")),
    "max": lambda c: F.max(c),
    "min": lambda c: F.min(c),
    "count": lambda c: F.count(c),
    "sum": lambda c: F.sum(c),
    "stddev": lambda c: F.stddev_samp(c.cast("double")),
}
DOWNSAMPLE_FUNCTIONS = tuple(_ALGEBRAIC) + ("median",)


def in_range(start: str, end: str, col: str = "ts") -> Column:
    """Half-open [start, end) on a timestamp column (pushes down)."""
    return (F.col(col) >= ts(start)) & (F.col(col) < ts(end))


def downsample(readings: DataFrame, start: str, end: str,
               every: str = "1 hour", fn: str = "mean") -> DataFrame:
    """Epoch-aligned tumbling windows per sensor, labelled by window end.

    The label is clipped to ``end``; empty windows do not appear.  ``median``
    is exact and computed from distributed ranks (it is the one function that
    cannot be merged from partial results).
    """
    if fn not in DOWNSAMPLE_FUNCTIONS:
        raise ValueError(f"unknown aggregate {fn!r}; use one of "
                         f"{', '.join(DOWNSAMPLE_FUNCTIONS)}")
    rows = (readings.where(in_range(start, end))
            .select("sensor_id", "reading_id", "value",
                    F.least(F.window("ts", every).end, ts(end))
                    .alias("window_end")))
    if fn == "median":
        return exact_group_median(rows, ["sensor_id", "window_end"], "value",
                                  "reading_id", name="agg_value")
    return (rows.groupBy("sensor_id", "window_end")
            .agg(_ALGEBRAIC[fn](F.col("value")).cast("double")
                 .alias("agg_value")))


def downsample_series(spark: SparkSession, base_dir: str,
                      start: str = "2025-09-01 00:00:00",
                      end: str = "2025-11-03 00:00:00",
                      every: str = "1 hour", fn: str = "mean") -> DataFrame:
    """Downsampled history of every sensor."""
    return downsample(load(spark, base_dir, "readings",
                           ["sensor_id", "reading_id", "value", "ts"]),
                      start, end, every, fn)


DOWNSAMPLE_SERIES_SQL = """
SELECT sensor_id,
       least(time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 HOUR,
             TIMESTAMPTZ '2025-11-03 00:00:00+00') AS window_end,
       avg(value)::DOUBLE AS agg_value
FROM readings
WHERE ts >= TIMESTAMPTZ '2025-09-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-11-03 00:00:00+00'
GROUP BY ALL
"""

DOWNSAMPLE_MEDIAN_DAY_SQL = """
SELECT sensor_id,
       least(time_bucket(INTERVAL 1 DAY, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 DAY,
             TIMESTAMPTZ '2025-11-03 00:00:00+00') AS window_end,
       median(value::DOUBLE) AS agg_value
FROM readings
WHERE ts >= TIMESTAMPTZ '2025-09-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-11-03 00:00:00+00'
GROUP BY ALL
"""


def dimension_width(dimension: str | None) -> str:
    """HOUR 1 hour, DAY 1 day, MONTH 30 days; null is DAY, other text 1 hour."""
    if dimension is None:
        return "1 day"
    return {"HOUR": "1 hour", "DAY": "1 day", "MONTH": "30 days"}.get(
        dimension, "1 hour")


def period_series(spark: SparkSession, base_dir: str,
                  start: str = "2025-09-01 00:00:00",
                  end: str = "2025-11-03 00:00:00",
                  dimension: str | None = "DAY") -> DataFrame:
    """Chart series per sensor: windowed means (4 places) and point counts."""
    readings = load(spark, base_dir, "readings", ["sensor_id", "value", "ts"])
    width = dimension_width(dimension)
    return (readings.where(in_range(start, end))
            .groupBy("sensor_id",
                     F.least(F.window("ts", width).end, ts(end))
                     .alias("window_end"))
            .agg(mean4(F.col("value")).alias("avg_value"),
                 F.count(F.lit(1)).alias("point_count")))


PERIOD_SERIES_SQL = f"""
SELECT sensor_id,
       least(time_bucket(INTERVAL 1 DAY, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 DAY,
             TIMESTAMPTZ '2025-11-03 00:00:00+00') AS window_end,
       {sql_mean4("value")} AS avg_value, count(*) AS point_count
FROM readings
WHERE ts >= TIMESTAMPTZ '2025-09-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-11-03 00:00:00+00'
GROUP BY ALL
"""


def history_overview(spark: SparkSession, base_dir: str,
                     start_date: str = "2025-09-01",
                     end_date: str = "2025-11-02",
                     sensor_type: str | None = None,
                     zone_code: str | None = None) -> DataFrame:
    """Mean, maximum and count of readings in a date range plus alert count.

    Without filters every reading counts (unknown sensors too); with a type
    or zone the readings are restricted to matching registered sensors by a
    semi join.
    """
    start = F.to_timestamp(day(start_date))
    end = F.to_timestamp(F.date_add(day(end_date), 1))
    readings = load(spark, base_dir, "readings", ["sensor_id", "value", "ts"])
    r = readings.where((F.col("ts") >= start) & (F.col("ts") < end))
    if sensor_type is not None or zone_code is not None:
        sensors = load(spark, base_dir, "sensors",
                       ["sensor_id", "type", "zone_code"])
        if sensor_type is not None:
            sensors = sensors.where(F.col("type") == sensor_type)
        if zone_code is not None:
            sensors = sensors.where(F.col("zone_code") == zone_code)
        r = r.join(sensors.select("sensor_id"), "sensor_id", "left_semi")
    stats = r.agg(mean4(F.col("value")).alias("avg_value"),
                  F.max("value").cast("double").alias("max_value"),
                  F.count(F.lit(1)).alias("point_count"))
    alerts = load(spark, base_dir, "alerts", ["sensor_type", "first_alert_time"])
    a = alerts.where((F.col("first_alert_time") >= start)
                     & (F.col("first_alert_time") < end))
    if sensor_type is not None:
        a = a.where(F.col("sensor_type") == sensor_type)
    counts = a.agg(F.count(F.lit(1)).alias("alert_count"))
    return with_row(stats, counts)


HISTORY_OVERVIEW_SQL = f"""
SELECT {sql_mean4("value")} AS avg_value, max(value)::DOUBLE AS max_value,
       count(*) AS point_count,
       (SELECT count(*) FROM alerts
        WHERE first_alert_time >= TIMESTAMPTZ '2025-09-01 00:00:00+00'
          AND first_alert_time < TIMESTAMPTZ '2025-11-03 00:00:00+00') AS alert_count
FROM readings
WHERE ts >= TIMESTAMPTZ '2025-09-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-11-03 00:00:00+00'
"""


def daily_location_series(spark: SparkSession, base_dir: str,
                          sensor_type: str = "GAS",
                          location: str | None = None, threshold: float = 0.8,
                          start_date: str = "2025-09-01",
                          days: int = 63) -> DataFrame:
    """Daily mean and over-threshold count per location, pooled over sensors.

    Readings take the location of their sensor in the registry.
    """
    sensors = load(spark, base_dir, "sensors", ["sensor_id", "type", "location"])
    chosen = sensors.where((F.col("type") == sensor_type)
                           & F.col("location").isNotNull())
    if location is not None:
        chosen = chosen.where(F.col("location") == location)
    start = F.to_timestamp(day(start_date))
    end = F.to_timestamp(F.date_add(day(start_date), days))
    readings = load(spark, base_dir, "readings", ["sensor_id", "value", "ts"])
    r = readings.where((F.col("ts") >= start) & (F.col("ts") < end))
    # Pre-aggregate per sensor and day, then pool per location: the join only
    # sees one row per sensor-day.
    per_sensor_day = r.groupBy("sensor_id", F.to_date("ts").alias("day")).agg(
        F.sum("value").alias("s"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value") > F.lit(threshold)).alias("over"))
    pooled = (per_sensor_day.join(chosen.select("sensor_id", "location"),
                                  "sensor_id")
              .groupBy("location", "day")
              .agg(F.sum("s").alias("s"), F.sum("n").alias("n"),
                   F.sum("over").alias("over_count")))
    return pooled.select(
        "location", "day",
        round4(F.col("s") / F.col("n").cast("decimal(20,0)")).alias("daily_avg"),
        F.col("over_count").cast("bigint").alias("over_count"))


DAILY_LOCATION_SERIES_SQL = f"""
SELECT s.location, CAST(r.ts AS DATE) AS day, {sql_mean4("r.value")} AS daily_avg,
       count(*) FILTER (WHERE r.value > 0.8) AS over_count
FROM readings r JOIN sensors s ON r.sensor_id = s.sensor_id
WHERE s.type = 'GAS' AND s.location IS NOT NULL
  AND r.ts >= TIMESTAMPTZ '2025-09-01 00:00:00+00' AND r.ts < TIMESTAMPTZ '2025-11-03 00:00:00+00'
GROUP BY ALL
"""


def raw_history_capped(spark: SparkSession, base_dir: str,
                       start: str = "2025-09-01 00:00:00",
                       end: str = "2025-11-03 00:00:00",
                       limit: int = 1000) -> DataFrame:
    """Newest ``limit`` readings of every sensor in the range, newest first.

    ``row_number() <= limit`` lets Spark insert a per-partition group limit
    before the shuffle, so at most ``limit`` rows per sensor and map partition
    are exchanged, however hot the sensor.
    """
    readings = load(spark, base_dir, "readings",
                    ["sensor_id", "reading_id", "ts", "value", "quality"])
    top = first_n_per_key(readings.where(in_range(start, end)), ["sensor_id"],
                          [F.col("ts").desc(), F.col("reading_id").desc()],
                          limit)
    return top.select("sensor_id", F.col("rank").cast("int").alias("rank"),
                      "reading_id", "ts", "value",
                      F.col("quality").cast("int").alias("quality"))


RAW_HISTORY_CAPPED_SQL = """
SELECT * FROM (
  SELECT sensor_id,
         CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, reading_id DESC) AS INT) AS rank,
         reading_id, ts, value, CAST(quality AS INT) AS quality
  FROM readings
  WHERE ts >= TIMESTAMPTZ '2025-09-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-11-03 00:00:00+00'
) WHERE rank <= 1000
"""


def chart_top_sensors(spark: SparkSession, base_dir: str,
                      types: str = "GAS,DUST,CO",
                      start: str = "2025-10-03 00:00:00",
                      end: str = "2025-11-03 00:00:00", n: int = 10
                      ) -> DataFrame:
    """Average and maximum of the first ``n`` report sensors in long form."""
    wanted = [t.strip() for t in types.split(",") if t.strip()]
    sensors = load(spark, base_dir, "sensors", ["sensor_id", "type"])
    first = (sensors.where(F.col("type").isin(wanted))
             .orderBy("sensor_id").limit(n).select("sensor_id"))
    readings = load(spark, base_dir, "readings", ["sensor_id", "value", "ts"])
    stats = (readings.where(in_range(start, end))
             .join(F.broadcast(first), "sensor_id", "left_semi")
             .groupBy("sensor_id")
             .agg(mean4(F.col("value")).alias("avg"),
                  F.max("value").cast("double").alias("max")))
    wide = F.broadcast(first).join(stats, "sensor_id", "left")
    return wide.select("sensor_id", F.expr(
        "stack(2, 'avg', avg, 'max', max) AS (metric, value)"))


CHART_TOP_SENSORS_SQL = f"""
WITH f AS (
  SELECT sensor_id FROM sensors WHERE type IN ('GAS', 'DUST', 'CO') ORDER BY sensor_id LIMIT 10
), st AS (
  SELECT sensor_id, {sql_mean4("value")} AS a, max(value)::DOUBLE AS m FROM readings
  WHERE ts >= TIMESTAMPTZ '2025-10-03 00:00:00+00' AND ts < TIMESTAMPTZ '2025-11-03 00:00:00+00'
  GROUP BY sensor_id
)
SELECT f.sensor_id, 'avg' AS metric, st.a AS value FROM f LEFT JOIN st USING (sensor_id)
UNION ALL
SELECT f.sensor_id, 'max', st.m FROM f LEFT JOIN st USING (sensor_id)
"""


def recent_series(spark: SparkSession, base_dir: str, n: int = 60,
                  location_part: str = "") -> DataFrame:
    """Sparklines: the last ``n`` readings per sensor, ascending arrays."""
    sensors = load(spark, base_dir, "sensors", ["sensor_id", "location"])
    chosen = sensors.where(F.col("location").contains(location_part)).select(
        "sensor_id")
    readings = load(spark, base_dir, "readings",
                    ["sensor_id", "reading_id", "ts", "value"])
    last = first_n_per_key(readings.join(chosen, "sensor_id", "left_semi"),
                           ["sensor_id"],
                           [F.col("ts").desc(), F.col("reading_id").desc()], n)
    points = F.array_sort(F.collect_list(
        F.struct("ts", "reading_id", "value")))
    return (last.groupBy("sensor_id").agg(points.alias("p"))
            .select("sensor_id", F.col("p.ts").alias("times"),
                    F.col("p.value").alias("values")))


RECENT_SERIES_SQL = """
SELECT sensor_id, list(ts ORDER BY ts, reading_id) AS times,
       list(value ORDER BY ts, reading_id) AS "values"
FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r.sensor_id ORDER BY ts DESC, reading_id DESC) AS rn
  FROM readings r WHERE r.sensor_id IN (SELECT sensor_id FROM sensors WHERE location IS NOT NULL)
) WHERE rn <= 60
GROUP BY sensor_id
"""


def data_retention(spark: SparkSession, base_dir: str,
                   as_of: str = "2025-11-03 00:00:00", days: int = 30
                   ) -> DataFrame:
    """Readings of the last ``days`` days (later rows kept), columns as stored."""
    readings = load(spark, base_dir, "readings")
    cutoff = ts(as_of) - F.make_dt_interval(days=F.lit(days))
    return readings.where(F.col("ts") >= cutoff).select(
        "reading_id", "sensor_id", "value", "ts", "location",
        F.col("quality").cast("int").alias("quality"), "created_at")


DATA_RETENTION_SQL = """
SELECT reading_id, sensor_id, value, ts, location, CAST(quality AS INT) AS quality, created_at
FROM readings WHERE ts >= TIMESTAMPTZ '2025-10-04 00:00:00+00'
"""


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per (sensor, ts, value): the earliest stored copy.

    ``min_by`` over a (created_at, reading_id) ordering struct is an
    algebraic aggregate, so copies are reduced map-side before the shuffle
    rather than sorted per group.  A null created_at sorts last.
    """
    key = F.struct(F.col("created_at").isNull().alias("late"),
                   F.col("created_at").alias("c"),
                   F.col("reading_id").alias("r"))
    cols = ["reading_id", "sensor_id", "value", "ts", "location", "quality",
            "created_at"]
    kept = readings.groupBy("sensor_id", "ts", "value").agg(
        F.min_by(F.struct(*cols), key).alias("k"))
    return kept.select("k.*").select(
        "reading_id", "sensor_id", "value", "ts", "location",
        F.col("quality").cast("int").alias("quality"), "created_at")


def reading_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored readings without replays."""
    return dedup_readings(load(spark, base_dir, "readings"))


READING_DEDUP_SQL = """
SELECT reading_id, sensor_id, value, ts, location, CAST(quality AS INT) AS quality, created_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, ts, value
                               ORDER BY created_at NULLS LAST, reading_id) AS rn
  FROM readings
) WHERE rn = 1
"""


def active_sensor_count(spark: SparkSession, base_dir: str,
                        since: str = "2025-11-02 00:00:00") -> DataFrame:
    """Exact number of distinct sensors with a reading since ``since``."""
    readings = load(spark, base_dir, "readings", ["sensor_id", "ts"])
    return (readings.where(F.col("ts") >= ts(since))
            .agg(F.count_distinct("sensor_id").alias("active_sensors")))


ACTIVE_SENSOR_COUNT_SQL = """
SELECT count(DISTINCT sensor_id) AS active_sensors FROM readings
WHERE ts >= TIMESTAMPTZ '2025-11-02 00:00:00+00'
"""


def approx_active_sensors(spark: SparkSession, base_dir: str,
                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting sensors per UTC day."""
    readings = load(spark, base_dir, "readings", ["sensor_id", "ts"])
    return (readings.groupBy(F.to_date("ts").alias("day"))
            .agg(F.approx_count_distinct("sensor_id", rsd).cast("double")
                 .alias("approx_sensors")))


def approx_daily_quantiles(spark: SparkSession, base_dir: str,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate daily median and 95th percentile per sensor type.

    Readings are reduced to sketches per (type, day) on each partition, so a
    hot sensor never gathers in one task; counts are exact.
    """
    readings = load(spark, base_dir, "readings", ["sensor_id", "value", "ts"])
    sensors = load(spark, base_dir, "sensors", ["sensor_id", "type"])
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.95],
                            accuracy)
    return (readings.join(sensors, "sensor_id")
            .groupBy("type", F.to_date("ts").alias("day"))
            .agg(q.alias("q"), F.count(F.lit(1)).alias("point_count"))
            .select("type", "day", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95"), "point_count"))


def latest_rows(readings: DataFrame) -> DataFrame:
    """Newest reading per sensor by (ts, reading_id).

    ``max_by`` is a partial aggregate: each partition keeps only its newest
    row per sensor before the shuffle, with no sort.
    """
    cols = readings.columns
    order = F.struct("ts", "reading_id")
    return (readings.groupBy("sensor_id")
            .agg(F.max_by(F.struct(*cols), order).alias("r"))
            .select("r.*"))


def latest_reading_snapshot(spark: SparkSession, base_dir: str,
                            as_of: str = "2025-11-03 00:00:00") -> DataFrame:
    """Newest reading per sensor with a freshness flag (5 minutes)."""
    readings = load(spark, base_dir, "readings",
                    ["sensor_id", "reading_id", "ts", "value", "location",
                     "quality"])
    latest = latest_rows(readings)
    fresh = F.col("ts") >= ts(as_of) - F.expr("INTERVAL 5 MINUTES")
    return latest.select("sensor_id", "reading_id", "ts", "value", "location",
                         F.col("quality").cast("int").alias("quality"),
                         fresh.alias("is_fresh"))


LATEST_READING_SNAPSHOT_SQL = """
SELECT sensor_id, reading_id, ts, value, location, CAST(quality AS INT) AS quality,
       ts >= TIMESTAMPTZ '2025-11-02 23:55:00+00' AS is_fresh
FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, reading_id DESC) AS rn
  FROM readings
) WHERE rn = 1
"""


def merge_snapshot(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into a latest-per-sensor snapshot: newer row wins."""
    return latest_rows(previous.unionByName(batch.select(*previous.columns)))
