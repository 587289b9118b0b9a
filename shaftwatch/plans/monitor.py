"""Live monitor, map and zone views, health cards and configuration counters.

Current values come from the newest reading per sensor, computed with
``max_by`` (a partial aggregate: every partition keeps one row per sensor, no
sort).  Registry-sized results are then joined with the sensor registry; the
join sides are sized by the number of sensors, not by the readings.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.functions.expr import reaches, tier_level, ts
from shaftwatch.plans.history import latest_rows
from shaftwatch.sources.tables import load


def _latest_values(spark: SparkSession, base_dir: str,
                   extra: list[str] | None = None) -> DataFrame:
    cols = ["sensor_id", "reading_id", "ts", "value"] + (extra or [])
    return latest_rows(load(spark, base_dir, "readings", cols))


def live_overview(spark: SparkSession, base_dir: str,
                  as_of: str = "2025-11-02 12:00:00",
                  fresh_minutes: int = 5) -> DataFrame:
    """Sensors with a reading in the last 5 minutes are online; one row.

    A sensor's newest reading up to ``as_of`` is fresh exactly when it has
    some reading in (as_of - 5 min, as_of], so only that slice of the history
    is scanned (the time filter reaches the parquet reader).
    """
    now = ts(as_of)
    start = now - F.make_dt_interval(mins=F.lit(fresh_minutes))
    readings = load(spark, base_dir, "readings",
                    ["sensor_id", "reading_id", "ts", "quality"])
    recent = readings.where((F.col("ts") > start) & (F.col("ts") <= now))
    live = latest_rows(recent)
    sensors = load(spark, base_dir, "sensors", ["sensor_id"])
    joined = sensors.join(live.withColumn("live", F.lit(True)), "sensor_id",
                          "left")
    online = F.count_if(F.col("live").isNotNull())
    return joined.agg(
        F.count(F.lit(1)).alias("total"), online.alias("online"),
        (F.count(F.lit(1)) - online).alias("offline"),
        F.count_if(F.col("live").isNotNull() & (F.col("quality") == 0))
        .alias("bad_quality"))


LIVE_OVERVIEW_SQL = """
WITH l AS (
  SELECT sensor_id, quality FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, reading_id DESC) rn
    FROM readings WHERE ts <= TIMESTAMPTZ '2025-11-02 12:00:00+00'
  ) WHERE rn = 1 AND ts > TIMESTAMPTZ '2025-11-02 11:55:00+00'
)
SELECT count(*) AS total, count(l.sensor_id) AS online,
       count(*) - count(l.sensor_id) AS offline,
       count(*) FILTER (WHERE l.quality = 0) AS bad_quality
FROM sensors s LEFT JOIN l ON s.sensor_id = l.sensor_id
"""


def current_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sensor with its newest value and three-tier level (or null)."""
    sensors = load(spark, base_dir, "sensors",
                   ["sensor_id", "type", "zone_code", "status",
                    "warning_threshold", "alarm_threshold",
                    "power_off_threshold"])
    latest = _latest_values(spark, base_dir)
    joined = sensors.join(latest.select("sensor_id", "value"), "sensor_id",
                          "left")
    level = tier_level(F.col("value"), F.col("warning_threshold"),
                       F.col("alarm_threshold"), F.col("power_off_threshold"),
                       F.col("type"))
    return joined.withColumn("level", level)


def zone_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-zone counts of sensors by current level plus a mine-wide row.

    ``rollup`` produces the zone rows and the grand total in one aggregation;
    the total row is told apart from a zone-less group by ``grouping``.
    """
    lv = current_levels(spark, base_dir)
    rolled = lv.rollup("zone_code").agg(
        F.grouping("zone_code").alias("g"),
        F.count(F.lit(1)).alias("sensors"),
        F.count_if(F.col("status") == 1).alias("online"),
        F.count_if(F.col("level") == "EMERGENCY").alias("emergency"),
        F.count_if(F.col("level") == "ALERT").alias("alert"),
        F.count_if(F.col("level") == "WARNING").alias("warning"))
    return (rolled.where((F.col("g") == 1) | F.col("zone_code").isNotNull())
            .drop("g"))


def _sql_reaches(v: str, t: str) -> str:
    return (f"coalesce(CASE WHEN s.type = 'WIND' THEN {v} <= {t} "
            f"ELSE {v} >= {t} END, false)")


_SQL_LATEST = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, reading_id DESC) rn
    FROM readings) WHERE rn = 1
"""

ZONE_ROLLUP_SQL = f"""
WITH l AS ({_SQL_LATEST}),
lv AS (
  SELECT s.zone_code, s.status,
         CASE WHEN {_sql_reaches('l.value', 's.power_off_threshold')} THEN 'EMERGENCY'
              WHEN {_sql_reaches('l.value', 's.alarm_threshold')} THEN 'ALERT'
              WHEN {_sql_reaches('l.value', 's.warning_threshold')} THEN 'WARNING' END AS level
  FROM sensors s LEFT JOIN l ON s.sensor_id = l.sensor_id
)
SELECT zone_code, count(*) AS sensors, count(*) FILTER (WHERE status = 1) AS online,
       count(*) FILTER (WHERE level = 'EMERGENCY') AS emergency,
       count(*) FILTER (WHERE level = 'ALERT') AS alert,
       count(*) FILTER (WHERE level = 'WARNING') AS warning
FROM lv WHERE zone_code IS NOT NULL GROUP BY zone_code
UNION ALL
SELECT NULL, count(*), count(*) FILTER (WHERE status = 1),
       count(*) FILTER (WHERE level = 'EMERGENCY'), count(*) FILTER (WHERE level = 'ALERT'),
       count(*) FILTER (WHERE level = 'WARNING')
FROM lv
"""


def gas_heatmap(spark: SparkSession, base_dir: str, cap: float = 0.35,
                scale: float = 1.5) -> DataFrame:
    """GAS sensors with coordinates, current value (0 if none), intensity."""
    sensors = load(spark, base_dir, "sensors",
                   ["sensor_id", "type", "coordinates_x", "coordinates_y"])
    gas = sensors.where((F.col("type") == "GAS")
                        & F.col("coordinates_x").isNotNull()
                        & F.col("coordinates_y").isNotNull())
    readings = load(spark, base_dir, "readings",
                    ["sensor_id", "reading_id", "ts", "value"])
    latest = latest_rows(readings.join(gas.select("sensor_id"), "sensor_id",
                                       "left_semi"))
    value = F.coalesce(F.col("value").cast("double"), F.lit(0.0))
    return (gas.join(latest.select("sensor_id", "value"), "sensor_id", "left")
            .select("sensor_id", F.col("coordinates_x").alias("x"),
                    F.col("coordinates_y").alias("y"), value.alias("value"),
                    F.least(value / F.lit(scale), F.lit(cap)).alias("intensity")))


GAS_HEATMAP_SQL = f"""
WITH l AS ({_SQL_LATEST})
SELECT s.sensor_id, s.coordinates_x AS x, s.coordinates_y AS y,
       coalesce(l.value::DOUBLE, 0.0) AS value,
       least(coalesce(l.value::DOUBLE, 0.0) / 1.5, 0.35) AS intensity
FROM sensors s LEFT JOIN l ON s.sensor_id = l.sensor_id
WHERE s.type = 'GAS' AND s.coordinates_x IS NOT NULL AND s.coordinates_y IS NOT NULL
"""


def realtime_status_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map view: every sensor, its newest value and a two-tier status."""
    sensors = load(spark, base_dir, "sensors",
                   ["sensor_id", "name", "type", "zone_code",
                    "warning_threshold", "alarm_threshold"])
    latest = _latest_values(spark, base_dir)
    j = sensors.join(latest.select("sensor_id", F.col("value").alias("v"),
                                   F.col("ts").alias("latest_ts")),
                     "sensor_id", "left")
    v = F.coalesce(F.col("v"), F.lit(0))
    status = (F.when(reaches(v, F.col("alarm_threshold"), F.col("type")),
                     F.lit("alarm"))
              .when(reaches(v, F.col("warning_threshold"), F.col("type")),
                    F.lit("warning"))
              .otherwise(F.lit("normal")))
    return j.select("sensor_id", "name", "type", "zone_code",
                    F.col("v").alias("latest_value"), "latest_ts",
                    status.alias("status"))


REALTIME_STATUS_VIEW_SQL = f"""
WITH l AS ({_SQL_LATEST})
SELECT s.sensor_id, s.name, s.type, s.zone_code, l.value AS latest_value, l.ts AS latest_ts,
       CASE WHEN {_sql_reaches('coalesce(l.value, 0)', 's.alarm_threshold')} THEN 'alarm'
            WHEN {_sql_reaches('coalesce(l.value, 0)', 's.warning_threshold')} THEN 'warning'
            ELSE 'normal' END AS status
FROM sensors s LEFT JOIN l ON s.sensor_id = l.sensor_id
"""


def zone_type_current(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Current value per (zone, type): newest reading of any such sensor.

    The newest reading of a zone and type is the newest of its sensors'
    newest readings, so readings are first reduced to one row per sensor
    (``max_by``, partial on every partition); only those rows meet the
    registry, and a second ``max_by`` picks per zone and type.
    """
    order = F.struct("ts", "reading_id")
    per_sensor = (readings.groupBy("sensor_id")
                  .agg(F.max_by(F.struct("ts", "reading_id", "value"), order)
                       .alias("r"))
                  .select("sensor_id", "r.*"))
    placed = per_sensor.join(
        sensors.where(F.col("zone_code").isNotNull())
        .select("sensor_id", "zone_code", "type"), "sensor_id")
    return (placed.groupBy("zone_code", "type")
            .agg(F.max_by("value", order).alias("value")))


# Default warning levels used by the combined-risk early warning.
NEAR_WARNING_LEVELS = {"GAS": Decimal("0.8"), "DUST": Decimal(200), "CO": Decimal(24)}


def near_threshold_zones(spark: SparkSession, base_dir: str,
                         factor: str = "0.8") -> DataFrame:
    """Zones whose current GAS, DUST and CO values are all just below warning.

    Limits are decimals, so a value on the lower edge counts.
    """
    readings = load(spark, base_dir, "readings",
                    ["sensor_id", "reading_id", "ts", "value"])
    sensors = load(spark, base_dir, "sensors", ["sensor_id", "zone_code", "type"])
    cur = zone_type_current(readings, sensors).where(
        F.col("type").isin(*NEAR_WARNING_LEVELS))
    wide = cur.groupBy("zone_code").agg(*[
        F.max(F.when(F.col("type") == t, F.col("value"))).alias(t)
        for t in NEAR_WARNING_LEVELS])

    near = [(F.col(c) >= F.lit(Decimal(factor) * w)) & (F.col(c) < F.lit(w))
            for c, w in NEAR_WARNING_LEVELS.items()]
    return (wide.where(near[0] & near[1] & near[2])
            .select("zone_code", F.col("GAS").alias("gas_value"),
                    F.col("DUST").alias("dust_value"),
                    F.col("CO").alias("co_value")))


NEAR_THRESHOLD_ZONES_SQL = """
WITH cur AS (
  SELECT zone_code, type, value FROM (
    SELECT s.zone_code, s.type, r.value,
           row_number() OVER (PARTITION BY s.zone_code, s.type ORDER BY r.ts DESC, r.reading_id DESC) rn
    FROM readings r JOIN sensors s ON r.sensor_id = s.sensor_id
    WHERE s.zone_code IS NOT NULL) WHERE rn = 1
)
SELECT g.zone_code, g.value AS gas_value, d.value AS dust_value, c.value AS co_value
FROM cur g JOIN cur d ON g.zone_code = d.zone_code AND d.type = 'DUST'
     JOIN cur c ON g.zone_code = c.zone_code AND c.type = 'CO'
WHERE g.type = 'GAS'
  AND g.value >= 0.64 AND g.value < 0.8
  AND d.value >= 160 AND d.value < 200
  AND c.value >= 19.2 AND c.value < 24
"""


def zone_ancestors(zones: DataFrame) -> DataFrame:
    """(zone_code, ancestor, distance) for every zone and each of its
    ancestors, itself included at distance 0, at any depth.

    A zone whose parent is null or not in the table is a root.  Each turn
    doubles the distance covered, so a chain of n zones takes log2(n) turns.
    Zones that are their own ancestors raise an error.
    """
    nodes = zones.select("zone_code").where("zone_code IS NOT NULL")
    step = (zones.select("zone_code", F.col("parent_zone_code").alias("ancestor"))
            .join(nodes.withColumnRenamed("zone_code", "ancestor"), "ancestor")
            .select("zone_code", "ancestor", F.lit(1).alias("distance")))
    closure = nodes.select("zone_code", F.col("zone_code").alias("ancestor"),
                           F.lit(0).alias("distance"))
    limit = nodes.count()
    reach = 1  # step holds the ancestors at exactly this distance
    while not (step := step.checkpoint()).isEmpty():
        if reach >= limit:
            raise ValueError("the zone tree has a cycle")
        above = step.select(F.col("zone_code").alias("ancestor"),
                            F.col("ancestor").alias("_above"))
        further = closure.join(above, "ancestor").select(
            "zone_code", F.col("_above").alias("ancestor"),
            (F.col("distance") + reach).alias("distance"))
        closure = closure.unionByName(further).checkpoint()
        step = step.join(above, "ancestor").select(
            "zone_code", F.col("_above").alias("ancestor"),
            F.lit(2 * reach).alias("distance"))
        reach *= 2
    return closure


def zone_tree_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert counts per zone, own and including every zone below it."""
    zones = load(spark, base_dir, "zones", ["zone_code", "parent_zone_code"])
    sensors = load(spark, base_dir, "sensors", ["sensor_id", "zone_code"])
    alerts = load(spark, base_dir, "alerts", ["sensor_id"])
    per_sensor = alerts.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"))
    own = (per_sensor.join(sensors.where(F.col("zone_code").isNotNull()),
                           "sensor_id")
           .groupBy("zone_code").agg(F.sum("n").alias("own_alerts")))
    anc = zone_ancestors(zones)
    depth = anc.groupBy("zone_code").agg(F.max("distance").alias("depth"))
    totals = (anc.join(own, "zone_code")
              .groupBy(F.col("ancestor").alias("zone_code"))
              .agg(F.sum("own_alerts").alias("total_alerts")))
    return (zones.select("zone_code").join(depth, "zone_code", "left")
            .join(own, "zone_code", "left").join(totals, "zone_code", "left")
            .select("zone_code", F.col("depth").cast("int").alias("depth"),
                    F.coalesce("own_alerts", F.lit(0)).cast("bigint")
                    .alias("own_alerts"),
                    F.coalesce("total_alerts", F.lit(0)).cast("bigint")
                    .alias("total_alerts")))


ZONE_TREE_ROLLUP_SQL = """
WITH RECURSIVE anc(zone_code, ancestor, distance) AS (
  SELECT zone_code, zone_code, 0 FROM zones
  UNION ALL
  SELECT a.zone_code, z.parent_zone_code, a.distance + 1
  FROM anc a JOIN zones z ON z.zone_code = a.ancestor
  WHERE z.parent_zone_code IN (SELECT zone_code FROM zones)
), own AS (
  SELECT s.zone_code, count(*) AS n FROM alerts a JOIN sensors s ON a.sensor_id = s.sensor_id
  WHERE s.zone_code IS NOT NULL GROUP BY s.zone_code
)
SELECT z.zone_code,
       (SELECT CAST(max(distance) AS INT) FROM anc WHERE anc.zone_code = z.zone_code) AS depth,
       coalesce((SELECT n FROM own WHERE own.zone_code = z.zone_code), 0) AS own_alerts,
       coalesce((SELECT sum(own.n) FROM anc JOIN own ON own.zone_code = anc.zone_code
                 WHERE anc.ancestor = z.zone_code), 0)::BIGINT AS total_alerts
FROM zones z
"""


def zone_daily_safety_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone and UTC day: readings, bad quality, reporting sensors, alerts,
    emergencies and fault orders (zero when absent)."""
    sensors = load(spark, base_dir, "sensors", ["sensor_id", "zone_code"]).where(
        F.col("zone_code").isNotNull())
    readings = load(spark, base_dir, "readings", ["sensor_id", "ts", "quality"])
    per_sensor_day = readings.groupBy("sensor_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("quality") == 0).alias("bad"))
    r = (per_sensor_day.join(sensors, "sensor_id")
         .groupBy("zone_code", "day")
         .agg(F.sum("n").alias("readings"), F.sum("bad").alias("bad_quality"),
              F.count(F.lit(1)).alias("reporting_sensors")))
    alerts = load(spark, base_dir, "alerts",
                  ["sensor_id", "level", "first_alert_time"])
    a = (alerts.join(sensors, "sensor_id")
         .groupBy("zone_code", F.to_date("first_alert_time").alias("day"))
         .agg(F.count(F.lit(1)).alias("alerts"),
              F.count_if(F.col("level") == "EMERGENCY").alias("emergencies")))
    faults = load(spark, base_dir, "fault_orders", ["zone_code", "fault_time"])
    f = (faults.where(F.col("zone_code").isNotNull())
         .groupBy("zone_code", F.to_date("fault_time").alias("day"))
         .agg(F.count(F.lit(1)).alias("faults")))
    out = r.join(a, ["zone_code", "day"], "full").join(f, ["zone_code", "day"],
                                                       "full")
    counts = ["readings", "bad_quality", "reporting_sensors", "alerts",
              "emergencies", "faults"]
    return out.select("zone_code", "day",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in counts])


ZONE_DAILY_SAFETY_SUMMARY_SQL = """
WITH s AS (SELECT sensor_id, zone_code FROM sensors WHERE zone_code IS NOT NULL),
r AS (
  SELECT s.zone_code, CAST(r.ts AS DATE) AS day, count(*) AS readings,
         count(*) FILTER (WHERE r.quality = 0) AS bad_quality,
         count(DISTINCT r.sensor_id) AS reporting_sensors
  FROM readings r JOIN s ON r.sensor_id = s.sensor_id GROUP BY ALL
), a AS (
  SELECT s.zone_code, CAST(a.first_alert_time AS DATE) AS day, count(*) AS alerts,
         count(*) FILTER (WHERE a.level = 'EMERGENCY') AS emergencies
  FROM alerts a JOIN s ON a.sensor_id = s.sensor_id GROUP BY ALL
), f AS (
  SELECT zone_code, CAST(fault_time AS DATE) AS day, count(*) AS faults
  FROM fault_orders WHERE zone_code IS NOT NULL GROUP BY ALL
), k AS (SELECT zone_code, day FROM r UNION SELECT zone_code, day FROM a
         UNION SELECT zone_code, day FROM f)
SELECT k.zone_code, k.day, coalesce(r.readings, 0) AS readings,
       coalesce(r.bad_quality, 0) AS bad_quality,
       coalesce(r.reporting_sensors, 0) AS reporting_sensors,
       coalesce(a.alerts, 0) AS alerts, coalesce(a.emergencies, 0) AS emergencies,
       coalesce(f.faults, 0) AS faults
FROM k LEFT JOIN r USING (zone_code, day) LEFT JOIN a USING (zone_code, day)
     LEFT JOIN f USING (zone_code, day)
"""


def sensor_health_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sensor health card from readings, faults, requests and alerts."""
    sensors = load(spark, base_dir, "sensors", ["sensor_id"])
    readings = load(spark, base_dir, "readings", ["sensor_id", "ts", "quality"])
    per_day = readings.groupBy("sensor_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count("quality").alias("nq"),
        F.count_if(F.col("quality") == 0).alias("bad"),
        F.max("ts").alias("last_ts"))
    r = per_day.groupBy("sensor_id").agg(
        F.sum("n").alias("readings"), F.sum("nq").alias("nq"),
        F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("active_days"),
        F.max("last_ts").alias("last_ts"))
    faults = (load(spark, base_dir, "fault_orders", ["sensor_id", "status"])
              .where(F.col("status").isin(0, 1)).groupBy("sensor_id")
              .agg(F.count(F.lit(1)).alias("open_faults")))
    requests = (load(spark, base_dir, "threshold_requests",
                     ["sensor_id", "status"])
                .where(F.col("status") == 0).groupBy("sensor_id")
                .agg(F.count(F.lit(1)).alias("pending_requests")))
    alerts = (load(spark, base_dir, "alerts", ["sensor_id"]).groupBy("sensor_id")
              .agg(F.count(F.lit(1)).alias("alerts")))
    j = (sensors.join(r, "sensor_id", "left").join(faults, "sensor_id", "left")
         .join(requests, "sensor_id", "left").join(alerts, "sensor_id", "left"))
    return j.select(
        "sensor_id", F.coalesce("readings", F.lit(0)).cast("bigint")
        .alias("readings"),
        F.when(F.col("nq") > 0, F.col("bad") / F.col("nq")).cast("double")
        .alias("bad_share"),
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        "last_ts",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("open_faults", "pending_requests", "alerts")])


SENSOR_HEALTH_OVERVIEW_SQL = """
WITH r AS (
  SELECT sensor_id, count(*) AS readings, count(quality) AS nq,
         count(*) FILTER (WHERE quality = 0) AS bad,
         count(DISTINCT CAST(ts AS DATE)) AS active_days, max(ts) AS last_ts
  FROM readings GROUP BY sensor_id
)
SELECT s.sensor_id, coalesce(r.readings, 0) AS readings,
       CASE WHEN r.nq > 0 THEN r.bad::DOUBLE / r.nq END AS bad_share,
       coalesce(r.active_days, 0) AS active_days, r.last_ts,
       (SELECT count(*) FROM fault_orders f WHERE f.sensor_id = s.sensor_id AND f.status IN (0, 1)) AS open_faults,
       (SELECT count(*) FROM threshold_requests t WHERE t.sensor_id = s.sensor_id AND t.status = 0) AS pending_requests,
       (SELECT count(*) FROM alerts a WHERE a.sensor_id = s.sensor_id) AS alerts
FROM sensors s LEFT JOIN r ON s.sensor_id = r.sensor_id
"""


def config_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-form counters for the admin pages, one row per (source, category,
    value); each source is one grouped scan of a configuration table."""
    rules = load(spark, base_dir, "alert_rules", ["enabled", "sensor_type"])
    requests = load(spark, base_dir, "threshold_requests", ["status"])
    sensors = load(spark, base_dir, "sensors",
                   ["status", "type", "warning_threshold", "alarm_threshold",
                    "power_off_threshold"])
    runs = load(spark, base_dir, "action_runs", ["action_type"])

    def counted(df: DataFrame, source: str, category: str,
                value: Column) -> DataFrame:
        return (df.groupBy(value.cast("string").alias("value"))
                .agg(F.count(F.lit(1)).alias("item_count"))
                .select(F.lit(source).alias("source"),
                        F.lit(category).alias("category"), "value",
                        "item_count"))

    with_tiers = sensors.where(F.col("warning_threshold").isNotNull()
                               | F.col("alarm_threshold").isNotNull()
                               | F.col("power_off_threshold").isNotNull())
    parts = [
        counted(rules, "alert_rules", "enabled", F.col("enabled")),
        counted(rules, "alert_rules", "sensor_type",
                F.coalesce(F.col("sensor_type"), F.lit("ALL"))),
        counted(requests, "threshold_requests", "status", F.col("status")),
        counted(sensors, "sensors", "status", F.col("status")),
        counted(with_tiers, "sensors", "with_thresholds", F.col("type")),
        counted(runs, "action_runs", "action_type", F.col("action_type")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CONFIG_COUNTS_SQL = """
SELECT 'alert_rules' AS source, 'enabled' AS category, CAST(enabled AS VARCHAR) AS value, count(*) AS item_count FROM alert_rules GROUP BY 3
UNION ALL SELECT 'alert_rules', 'sensor_type', coalesce(sensor_type, 'ALL'), count(*) FROM alert_rules GROUP BY 3
UNION ALL SELECT 'threshold_requests', 'status', CAST(status AS VARCHAR), count(*) FROM threshold_requests GROUP BY 3
UNION ALL SELECT 'sensors', 'status', CAST(status AS VARCHAR), count(*) FROM sensors GROUP BY 3
UNION ALL SELECT 'sensors', 'with_thresholds', type, count(*) FROM sensors
  WHERE warning_threshold IS NOT NULL OR alarm_threshold IS NOT NULL OR power_off_threshold IS NOT NULL GROUP BY 3
UNION ALL SELECT 'action_runs', 'action_type', action_type, count(*) FROM action_runs GROUP BY 3
"""
