"""Multi-period trend alerts.

For each enabled trend rule and each installation location of its sensor
type, the last n whole periods (days, weeks or 30-day months) before the
check date are summarised from daily values, and an alert is raised when the
n period values strictly rise (or fall).

One scan of the readings serves every rule: readings are reduced to daily
figures per (type, location) first, and only those small daily rows meet the
rule table (broadcast; it is configuration).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.functions.expr import ts
from shaftwatch.sources.tables import load

PERIOD_DAYS = {"DAY": 1, "WEEK": 7, "MONTH": 30}

# Daily values stay decimal until the period's value is rounded half up.
EXACT = "decimal(30,15)"


def trend_alerts(readings: DataFrame, sensors: DataFrame, rules: DataFrame,
                 as_of: str) -> DataFrame:
    """Rule x location rows whose last n period values are strictly monotone."""
    end = F.to_date(ts(as_of))
    active = (rules.where(F.col("enabled") == 1)
              .withColumn("L", F.coalesce(
                  F.create_map(*[x for k, v in PERIOD_DAYS.items()
                                 for x in (F.lit(k), F.lit(v))])[
                      F.col("period_unit")], F.lit(1)))
              .withColumn("span", F.col("L") * F.col("consecutive_periods"))
              .withColumn("thr", F.coalesce(F.col("threshold_value"),
                                            F.lit(1).cast("decimal(10,4)"))))
    placed = sensors.where(F.col("location").isNotNull()
                           & (F.trim("location") != ""))
    # (rule, location) pairs: locations of the rule's type (and zone).
    rule_locs = (F.broadcast(active).join(
        placed.select(F.col("type").alias("sensor_type"),
                      F.col("zone_code").alias("s_zone"), "location"),
        "sensor_type")
        .where(F.col("zone_code").isNull() | (F.col("zone_code") == F.col("s_zone")))
        .select("trend_rule_id", "rule_code", "sensor_type", "location",
                "metric", "trend_direction", "consecutive_periods", "L",
                "span", "thr", "severity")
        .distinct())
    max_span = active.agg(F.max("span")).first()[0] or 0
    start_all = F.to_timestamp(F.date_sub(end, int(max_span)))
    # The few distinct count thresholds of the rules (configuration) become
    # one counter column each, so one pass reduces the readings to one row
    # per sensor-day before anything meets the registry.
    thresholds = [r.thr for r in active.where(
        F.col("metric") == "OVER_THRESHOLD_COUNT").select("thr").distinct()
        .collect()]
    value = F.col("value")
    per_sensor_day = (readings.where((F.col("ts") >= start_all)
                                     & (F.col("ts") < F.to_timestamp(end)))
                      .groupBy("sensor_id", F.to_date("ts").alias("day"))
                      .agg(F.sum(value).alias("s"),
                           F.count(value).alias("n"),
                           F.max(value).alias("mx"),
                           *[F.count_if(value > F.lit(t)).alias(f"_o{i}")
                             for i, t in enumerate(thresholds)]))
    daily = (per_sensor_day.join(
        placed.select("sensor_id", F.col("type").alias("sensor_type"),
                      "location"), "sensor_id")
        .groupBy("sensor_type", "location", "day")
        .agg((F.sum("s").cast("decimal(26,4)") / F.sum("n").cast("decimal(11,0)"))
             .cast(EXACT).alias("day_avg"),
             F.max("mx").alias("day_max"),
             *[F.sum(f"_o{i}").alias(f"_o{i}")
               for i in range(len(thresholds))]))
    avg_max = (rule_locs.where(F.col("metric") != "OVER_THRESHOLD_COUNT")
               .join(daily, ["sensor_type", "location"])
               .withColumn("dv", F.when(F.col("metric") == "DAILY_MAX",
                                        F.col("day_max").cast(EXACT))
                           .otherwise(F.col("day_avg"))))
    over = F.lit(None).cast(EXACT)
    for i, t in enumerate(thresholds):
        over = F.when(F.col("thr") == F.lit(t),
                      F.col(f"_o{i}").cast(EXACT)).otherwise(over)
    # A day without any value above the threshold has no value.
    counts = (rule_locs.where(F.col("metric") == "OVER_THRESHOLD_COUNT")
              .join(daily, ["sensor_type", "location"])
              .withColumn("dv", over).where(F.col("dv") > 0))
    cols = ["trend_rule_id", "rule_code", "sensor_type", "location",
            "trend_direction", "consecutive_periods", "L", "span", "severity",
            "day", "dv"]
    days = avg_max.select(*cols).unionByName(counts.select(*cols))
    start = F.date_sub(end, F.col("span"))
    idx = F.floor(F.datediff("day", start) / F.col("L"))
    periods = (days.where((F.col("day") >= start) & (F.col("day") < end))
               .groupBy("trend_rule_id", "rule_code", "sensor_type", "location",
                        "trend_direction", "consecutive_periods", "span",
                        "severity", idx.alias("p"))
               # Means of thirds and the like end in ...9 or ...1: settle them
               # before halves are rounded up.
               .agg(F.round(F.round(F.avg("dv"), 12), 4).cast("double").alias("pv")))
    series = periods.groupBy(
        "trend_rule_id", "rule_code", "sensor_type", "location",
        "trend_direction", "consecutive_periods", "span", "severity").agg(
        F.array_sort(F.collect_list(F.struct("p", "pv"))).alias("ps"))
    vals = F.col("ps.pv")
    steps = F.sequence(F.lit(1), F.col("consecutive_periods") - 1)
    rising = F.forall(steps, lambda i: vals[i] > vals[i - 1])
    falling = F.forall(steps, lambda i: vals[i] < vals[i - 1])
    monotone = F.when(F.col("consecutive_periods") < 2, F.lit(True)).otherwise(
        F.when(F.col("trend_direction") == "RISING", rising)
        .when(F.col("trend_direction") == "FALLING", falling)
        .otherwise(F.lit(False)))
    return (series.where((F.size("ps") == F.col("consecutive_periods"))
                         & monotone)
            .select("trend_rule_id", "rule_code", "location", "sensor_type",
                    F.date_sub(end, F.col("span")).alias("start_date"),
                    F.date_sub(end, 1).alias("end_date"),
                    vals.alias("period_values"), "severity"))


def trend_candidates(spark: SparkSession, base_dir: str,
                     as_of: str = "2025-11-03 00:00:00") -> DataFrame:
    """Trend alerts of all enabled rules at ``as_of``, a midnight, with rule codes."""
    return trend_alerts(
        load(spark, base_dir, "readings", ["sensor_id", "ts", "value"]),
        load(spark, base_dir, "sensors",
             ["sensor_id", "type", "zone_code", "location"]),
        load(spark, base_dir, "trend_rules"), as_of)


def trend_check(spark: SparkSession, base_dir: str,
                as_of: str = "2025-11-03 00:00:00") -> DataFrame:
    """Rules and locations whose period values rise or fall throughout."""
    return trend_candidates(spark, base_dir, as_of).drop("rule_code")


TREND_CHECK_SQL = """
WITH r AS (
  SELECT *, CASE period_unit WHEN 'DAY' THEN 1 WHEN 'WEEK' THEN 7 WHEN 'MONTH' THEN 30 ELSE 1 END AS L,
         coalesce(threshold_value, 1) AS thr
  FROM trend_rules WHERE enabled = 1
), s AS (
  SELECT sensor_id, type, zone_code, location FROM sensors
  WHERE location IS NOT NULL AND trim(location) <> ''
), rl AS (
  SELECT DISTINCT r.trend_rule_id, r.rule_code, r.sensor_type, s.location, r.metric, r.trend_direction,
         r.consecutive_periods AS n, r.L, r.thr, r.severity
  FROM r JOIN s ON s.type = r.sensor_type AND (r.zone_code IS NULL OR r.zone_code = s.zone_code)
), rd AS (
  SELECT s.type, s.location, CAST(x.ts AS DATE) AS day, x.value::DOUBLE AS v
  FROM readings x JOIN s ON x.sensor_id = s.sensor_id
  WHERE x.ts < TIMESTAMPTZ '2025-11-03 00:00:00+00'
), a AS (
  SELECT rl.trend_rule_id, rl.location, rd.day, max(rd.v) AS mx, avg(rd.v) AS av,
         (count(*) FILTER (WHERE rd.v > rl.thr))::DOUBLE AS oc
  FROM rl JOIN rd ON rd.type = rl.sensor_type AND rd.location = rl.location
  WHERE rd.day >= DATE '2025-11-03' - rl.n * rl.L
  GROUP BY rl.trend_rule_id, rl.location, rd.day
), d AS (
  SELECT rl.*, a.day,
         CASE rl.metric WHEN 'DAILY_MAX' THEN a.mx WHEN 'OVER_THRESHOLD_COUNT' THEN a.oc
                        ELSE a.av END AS dv
  FROM rl JOIN a ON a.trend_rule_id = rl.trend_rule_id AND a.location = rl.location
), p AS (
  SELECT trend_rule_id, rule_code, sensor_type, location, trend_direction, n, L, severity,
         CAST(floor((day - (DATE '2025-11-03' - n * L)) / L) AS INT) AS p, round(avg(dv)::DECIMAL(28, 10), 4)::DOUBLE AS pv
  FROM d WHERE dv IS NOT NULL AND NOT (metric = 'OVER_THRESHOLD_COUNT' AND dv = 0)
  GROUP BY ALL
), sr AS (
  SELECT trend_rule_id, rule_code, sensor_type, location, trend_direction, n, L, severity,
         list(pv ORDER BY p) AS vals, count(*) AS k
  FROM p GROUP BY ALL
)
SELECT trend_rule_id, location, sensor_type,
       CAST(DATE '2025-11-03' - n * L AS DATE) AS start_date, DATE '2025-11-02' AS end_date,
       vals AS period_values, severity
FROM sr
WHERE k = n AND (n < 2 OR CASE trend_direction
        WHEN 'RISING' THEN list_bool_and(list_transform(range(2, n + 1), lambda i: vals[i] > vals[i - 1]))
        WHEN 'FALLING' THEN list_bool_and(list_transform(range(2, n + 1), lambda i: vals[i] < vals[i - 1]))
        ELSE false END)
"""
