"""Per-sensor cleaning of stored readings and the reading-level rule engine.

Cleaning: readings of unknown sensors keep their raw value with quality 0;
known sensors get a rolling z-score quality over their last 100 readings
(the current one included) on the *raw* value, exponential smoothing over all
rows, and enrichment from the registry.

Rule engine: banded single-threshold rules on the sensor's tiers and
rate-of-change rules over the last 100 readings; the matching rule with the
highest salience wins (ties by rule code).

Both use row-count windows over each sensor's history, computed by
``operators.rolling`` with chunks and a halo so no sensor is a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shaftwatch.operators.rolling import (chunk_with_halo, last_rows,
                                          with_smoothing)
from shaftwatch.sources.tables import load

ORDER = ["ts", "reading_id"]


def clean_readings(readings: DataFrame, sensors: DataFrame, window: int = 100,
                   min_rows: int = 10, k: float = 3.0, alpha: float = 0.3,
                   chunk_rows: int = 100_000) -> DataFrame:
    """Cleaned rows, one per input reading (replays included)."""
    reg = sensors.select("sensor_id", F.col("location").alias("s_location"),
                         F.col("type").alias("sensor_type"), "unit",
                         "zone_code", F.lit(True).alias("known"))
    j = readings.select("reading_id", "sensor_id", "ts", "value",
                        "location").join(reg, "sensor_id", "left")
    known = j.where(F.col("known"))
    unknown = j.where(F.col("known").isNull())
    chunks = chunk_with_halo(known, ["sensor_id"],
                             [F.col(c) for c in ORDER], window - 1, chunk_rows)
    x = F.col("value").cast("double")
    w = last_rows(["sensor_id"], window)
    n, mean, sd = F.count(x).over(w), F.avg(x).over(w), F.stddev_samp(x).over(w)
    sd1 = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    quality = F.when(n < min_rows, F.lit(1)).when(
        F.abs(x - mean) / sd1 <= F.lit(k), F.lit(1)).otherwise(F.lit(0))
    judged = (chunks.select("*", quality.alias("quality"))
              .where(~F.col("_halo")))
    cleaned = with_smoothing(judged, ["sensor_id"], F.col("value"), alpha)
    out_cols = [
        "reading_id", "sensor_id", "ts", x.alias("value"),
        F.coalesce("known", F.lit(False)).alias("known"),
        F.col("quality").cast("int").alias("quality"),
        F.col("smoothed").cast("double").alias("smoothed"),
        F.coalesce("location", "s_location").alias("location"),
        "sensor_type", "unit", "zone_code"]
    unknown_rows = unknown.select(
        "reading_id", "sensor_id", "ts", x.alias("value"),
        F.lit(False).alias("known"), F.lit(0).alias("quality"),
        F.lit(None).cast("double").alias("smoothed"), "location",
        F.lit(None).cast("string").alias("sensor_type"),
        F.lit(None).cast("string").alias("unit"),
        F.lit(None).cast("string").alias("zone_code"))
    return cleaned.select(*out_cols).unionByName(unknown_rows)


def clean_and_store_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = load(spark, base_dir, "readings",
                    ["reading_id", "sensor_id", "ts", "value", "location"])
    sensors = load(spark, base_dir, "sensors",
                   ["sensor_id", "location", "type", "unit", "zone_code"])
    return clean_readings(readings, sensors)


CLEAN_AND_STORE_READINGS_SQL = """
WITH RECURSIVE n AS (
  SELECT r.reading_id, r.sensor_id, r.ts, r.value::DOUBLE AS value, r.location,
         row_number() OVER (PARTITION BY r.sensor_id ORDER BY r.ts, r.reading_id) AS rn
  FROM readings r WHERE r.sensor_id IN (SELECT sensor_id FROM sensors)
), e(sensor_id, rn, s) AS (
  SELECT sensor_id, rn, value FROM n WHERE rn = 1
  UNION ALL
  SELECT n.sensor_id, n.rn, e.s + 0.3 * (n.value - e.s)
  FROM e JOIN n ON n.sensor_id = e.sensor_id AND n.rn = e.rn + 1
), z AS (
  SELECT *, count(value) OVER w AS c, avg(value) OVER w AS m, stddev_samp(value) OVER w AS sd
  FROM n WINDOW w AS (PARTITION BY sensor_id ORDER BY rn ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
)
SELECT z.reading_id, z.sensor_id, z.ts, z.value, true AS known,
       CASE WHEN z.c < 10 THEN 1
            WHEN abs(z.value - z.m) / CASE WHEN z.sd = 0 THEN 1.0 ELSE z.sd END <= 3 THEN 1
            ELSE 0 END AS quality,
       e.s AS smoothed, coalesce(z.location, s.location) AS location, s.type AS sensor_type,
       s.unit,
       s.zone_code
FROM z JOIN e ON z.sensor_id = e.sensor_id AND z.rn = e.rn
JOIN sensors s ON s.sensor_id = z.sensor_id
UNION ALL
SELECT r.reading_id, r.sensor_id, r.ts, r.value::DOUBLE, false, 0, NULL, r.location, NULL, NULL, NULL
FROM readings r WHERE r.sensor_id NOT IN (SELECT sensor_id FROM sensors)
"""


# ------------------------------------------------------------ rule engine

# Banded single-threshold rules: (sensor type, rule code, lower tier, upper
# tier or None, level, salience).  A band holds when lower <= v < upper; a
# null bound makes it false.
BAND_RULES = (
    ("GAS", "GAS_WARN", "w", "a", "WARNING", 100),
    ("GAS", "GAS_ALARM", "a", "p", "ALERT", 110),
    ("GAS", "GAS_POWER_OFF", "p", None, "EMERGENCY", 120),
    ("DUST", "DUST_WARN", "w", "a", "WARNING", 100),
    ("DUST", "DUST_ALARM", "a", None, "ALERT", 110),
    ("CO", "CO_WARN", "w", "a", "WARNING", 100),
    ("CO", "CO_ALARM", "a", None, "ALERT", 110),
    ("TEMPERATURE", "TEMP_WARN", "w", "a", "WARNING", 100),
    ("TEMPERATURE", "TEMP_ALARM", "a", None, "ALERT", 110),
)

# Rate-of-change rules: (sensor type, rule code, window seconds, lower rate or
# None, upper rate or None, minimum history rows, level, salience).  With
# both bounds the band is lower <= rate < upper; an upper bound alone means
# rate <= upper (a drop), a lower bound alone rate >= lower.
RATE_RULES = (
    ("GAS", "GAS_RISE_FAST", 10, 0.2, None, 10, "ALERT", 115),
    ("GAS", "GAS_DROP_FAST", 10, None, -0.3, 10, "WARNING", 105),
    ("DUST", "DUST_RISE", 10, 20.0, None, 10, "ALERT", 115),
    ("CO", "CO_RISE", 10, 5.0, None, 10, "ALERT", 115),
    ("TEMPERATURE", "TEMP_RISE", 10, 0.5, None, 10, "ALERT", 115),
    ("GAS", "GAS_RISE_SLOW", 30, 0.05, 0.2, 20, "WARNING", 105),
)


def rate_of_change(first: Column, now_us: Column, now_value: Column) -> Column:
    """(now - first) / whole seconds between them.

    ``first`` is the oldest point (t, seq, v) taken into account, the current
    one if there is no other.  Zero whole seconds give 0; the result is
    rounded to 4 places half up.
    """
    secs = F.floor((now_us - first["t"]) / F.lit(1_000_000))
    rate = F.round((now_value - first["v"]) / secs.cast("decimal(20,0)"), 4)
    return F.when(secs == 0, F.lit(0)).otherwise(rate).cast("decimal(20,4)")


def with_rates(readings: DataFrame, windows: list[int],
               history_rows: int = 100, chunk_rows: int = 100_000
               ) -> DataFrame:
    """Add ``rate_<w>`` for each window ``w`` (seconds) and ``seq``.

    The rate uses the sensor's rows with ts in (ts - w, ts] among its last
    ``history_rows`` rows up to the current one (see ``rate_of_change``).
    """
    chunks = chunk_with_halo(readings, ["sensor_id"],
                             [F.col(c) for c in ORDER], history_rows - 1,
                             chunk_rows)
    part = Window.partitionBy("sensor_id", "_chunk")
    d = (chunks.withColumn("_t", F.unix_micros("ts"))
         .withColumn("_point", F.struct(F.col("_t").alias("t"), "seq",
                                        F.col("value").alias("v"))))
    back = history_rows - 1
    d = d.withColumn("_oldest", F.lag("_point", back).over(part.orderBy("seq")))
    for window_s in sorted(set(windows)):
        recent = part.orderBy("_t").rangeBetween(1 - window_s * 1_000_000, 0)
        d = d.withColumn(f"_first_{window_s}", F.min("_point").over(recent))
    for window_s in sorted(set(windows)):
        first = F.col(f"_first_{window_s}")
        first = F.when(first["seq"] < F.col("seq") - back, F.col("_oldest")).otherwise(first)
        d = (d.withColumn(f"rate_{window_s}",
                          rate_of_change(first, F.col("_t"), F.col("value")))
             .drop(f"_first_{window_s}"))
    return d.where(~F.col("_halo")).drop("_t", "_point", "_oldest", "_chunk", "_halo")


def rule_engine(readings: DataFrame, sensors: DataFrame,
                chunk_rows: int = 100_000, history_rows: int = 100
                ) -> DataFrame:
    """One row per reading with a matching rule: the winning rule."""
    reg = sensors.select("sensor_id", "type",
                         F.col("warning_threshold").alias("w"),
                         F.col("alarm_threshold").alias("a"),
                         F.col("power_off_threshold").alias("p"))
    j = readings.select("reading_id", "sensor_id", "ts", "value").join(
        reg, "sensor_id")
    d = with_rates(j, [r[2] for r in RATE_RULES], history_rows, chunk_rows)
    v = F.col("value")
    rows_so_far = F.col("seq") + 1
    cands = []
    for stype, code, lo, hi, level, sal in BAND_RULES:
        cond = (F.col("type") == stype) & (v >= F.col(lo))
        if hi is not None:
            cond = cond & (v < F.col(hi))
        cands.append(F.when(F.coalesce(cond, F.lit(False)),
                            F.struct(F.lit(-sal).alias("neg"),
                                     F.lit(code).alias("rule_code"),
                                     F.lit(level).alias("level"))))
    for stype, code, window_s, lo, hi, min_rows, level, sal in RATE_RULES:
        rate = F.col(f"rate_{window_s}")
        cond = (F.col("type") == stype) & (rows_so_far >= min_rows)
        if lo is not None:
            cond = cond & (rate >= F.lit(lo))
        if hi is not None:
            cond = cond & (rate < F.lit(hi)) if lo is not None else \
                cond & (rate <= F.lit(hi))
        cands.append(F.when(F.coalesce(cond, F.lit(False)),
                            F.struct(F.lit(-sal).alias("neg"),
                                     F.lit(code).alias("rule_code"),
                                     F.lit(level).alias("level"))))
    best = F.array_min(F.filter(F.array(*cands), lambda c: c.isNotNull()))
    return (d.select("reading_id", "sensor_id", "ts", best.alias("b"))
            .where(F.col("b").isNotNull())
            .select("reading_id", "sensor_id", "ts", "b.rule_code", "b.level",
                    (-F.col("b.neg")).cast("int").alias("salience")))


def rule_engine_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = load(spark, base_dir, "readings",
                    ["reading_id", "sensor_id", "ts", "value"])
    sensors = load(spark, base_dir, "sensors",
                   ["sensor_id", "type", "warning_threshold", "alarm_threshold",
                    "power_off_threshold"])
    return rule_engine(readings, sensors)


def _sql_rate(window_s: int) -> str:
    pts = f"list_filter(h, lambda x: x.t > now_us - {window_s * 1_000_000})"
    secs = f"((now_us - {pts}[1].t) // 1000000)"
    units = f"((value - {pts}[1].v) * 10000)::HUGEINT"
    return (f"CASE WHEN len({pts}) < 2 OR {secs} = 0 THEN 0.0 ELSE "
            f"(sign({units}) * ((abs({units}) * 2 + {secs}) // (2 * {secs})))::DOUBLE / 10000 END")


RULE_ENGINE_ALERTS_SQL = f"""
WITH b AS (
  SELECT r.reading_id, r.sensor_id, r.ts, r.value, s.type,
         s.warning_threshold AS w, s.alarm_threshold AS a, s.power_off_threshold AS p,
         epoch_us(r.ts) AS now_us,
         row_number() OVER win AS rows_so_far,
         list({{'t': epoch_us(r.ts), 'v': r.value}}) OVER (win ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS h
  FROM readings r JOIN sensors s ON r.sensor_id = s.sensor_id
  WINDOW win AS (PARTITION BY r.sensor_id ORDER BY r.ts, r.reading_id)
), rt AS (
  SELECT *, {_sql_rate(10)} AS r10, {_sql_rate(30)} AS r30 FROM b
), c AS (
  SELECT reading_id, sensor_id, ts, 'GAS_WARN' AS rule_code, 'WARNING' AS level, 100 AS salience FROM rt WHERE type = 'GAS' AND value >= w AND value < a
  UNION ALL SELECT reading_id, sensor_id, ts, 'GAS_ALARM', 'ALERT', 110 FROM rt WHERE type = 'GAS' AND value >= a AND value < p
  UNION ALL SELECT reading_id, sensor_id, ts, 'GAS_POWER_OFF', 'EMERGENCY', 120 FROM rt WHERE type = 'GAS' AND value >= p
  UNION ALL SELECT reading_id, sensor_id, ts, 'DUST_WARN', 'WARNING', 100 FROM rt WHERE type = 'DUST' AND value >= w AND value < a
  UNION ALL SELECT reading_id, sensor_id, ts, 'DUST_ALARM', 'ALERT', 110 FROM rt WHERE type = 'DUST' AND value >= a
  UNION ALL SELECT reading_id, sensor_id, ts, 'CO_WARN', 'WARNING', 100 FROM rt WHERE type = 'CO' AND value >= w AND value < a
  UNION ALL SELECT reading_id, sensor_id, ts, 'CO_ALARM', 'ALERT', 110 FROM rt WHERE type = 'CO' AND value >= a
  UNION ALL SELECT reading_id, sensor_id, ts, 'TEMP_WARN', 'WARNING', 100 FROM rt WHERE type = 'TEMPERATURE' AND value >= w AND value < a
  UNION ALL SELECT reading_id, sensor_id, ts, 'TEMP_ALARM', 'ALERT', 110 FROM rt WHERE type = 'TEMPERATURE' AND value >= a
  UNION ALL SELECT reading_id, sensor_id, ts, 'GAS_RISE_FAST', 'ALERT', 115 FROM rt WHERE type = 'GAS' AND rows_so_far >= 10 AND r10 >= 0.2
  UNION ALL SELECT reading_id, sensor_id, ts, 'GAS_DROP_FAST', 'WARNING', 105 FROM rt WHERE type = 'GAS' AND rows_so_far >= 10 AND r10 <= -0.3
  UNION ALL SELECT reading_id, sensor_id, ts, 'DUST_RISE', 'ALERT', 115 FROM rt WHERE type = 'DUST' AND rows_so_far >= 10 AND r10 >= 20
  UNION ALL SELECT reading_id, sensor_id, ts, 'CO_RISE', 'ALERT', 115 FROM rt WHERE type = 'CO' AND rows_so_far >= 10 AND r10 >= 5
  UNION ALL SELECT reading_id, sensor_id, ts, 'TEMP_RISE', 'ALERT', 115 FROM rt WHERE type = 'TEMPERATURE' AND rows_so_far >= 10 AND r10 >= 0.5
  UNION ALL SELECT reading_id, sensor_id, ts, 'GAS_RISE_SLOW', 'WARNING', 105 FROM rt WHERE type = 'GAS' AND rows_so_far >= 20 AND r30 >= 0.05 AND r30 < 0.2
)
SELECT reading_id, sensor_id, ts, rule_code, level, salience FROM (
  SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY salience DESC, rule_code) AS k FROM c
) WHERE k = 1
"""
