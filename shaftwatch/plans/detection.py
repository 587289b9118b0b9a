"""Alert detection over stored readings: condition rules (immediate, with
cooldown, sustained), JSON rule definitions, the banded and rate-of-change
rule engine, zone compound rules and thresholds in force at a reading.

Rule tables are small configuration and are broadcast.  Wildcard scopes
(``NULL`` = any type / any sensor / any zone) are turned into equality keys:
each reading is expanded into the few scope keys it can match and joined on
them, so the match is a broadcast *hash* join instead of a nested loop over
every (reading, rule) pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shaftwatch.functions.expr import all_of, condition_holds
from shaftwatch.operators.folds import cooldown_flags, sustained_firings
from shaftwatch.operators.scan import running_last
from shaftwatch.sources.tables import load


def typed_readings(spark: SparkSession, base_dir: str,
                   extra_sensor_cols: list[str] | None = None) -> DataFrame:
    """Readings of registered sensors with the sensor's type (and extras)."""
    readings = load(spark, base_dir, "readings",
                    ["reading_id", "sensor_id", "ts", "value"])
    sensors = load(spark, base_dir, "sensors",
                   ["sensor_id", "type"] + (extra_sensor_cols or []))
    return readings.join(sensors, "sensor_id")


def _scope_key(kind: str, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), value.alias("value"))


def rules_in_scope(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (reading, rule) pair whose scope matches, with a ``holds`` flag.

    ``readings`` needs reading_id, sensor_id, type, ts, value; ``rules`` the
    alert_rules columns (already filtered as wanted).  A rule bound to a
    sensor is keyed by that sensor, one bound only to a type by the type, the
    rest by a single wildcard key; each reading carries its three keys.
    """
    rule_key = (F.when(F.col("sensor_id").isNotNull(),
                       _scope_key("S", F.col("sensor_id")))
                .when(F.col("sensor_type").isNotNull(),
                      _scope_key("T", F.col("sensor_type")))
                .otherwise(_scope_key("*", F.lit("*"))))
    keyed_rules = rules.select(
        rule_key.alias("scope"), "rule_id",
        F.col("sensor_type").alias("rule_type"), "condition_type",
        "threshold_value", "threshold_value_max", "duration", "level")
    expanded = readings.select(
        "*", F.explode(F.array(_scope_key("S", F.col("sensor_id")),
                               _scope_key("T", F.col("type")),
                               _scope_key("*", F.lit("*")))).alias("scope"))
    joined = expanded.join(F.broadcast(keyed_rules), "scope")
    type_ok = F.col("rule_type").isNull() | (F.col("rule_type") == F.col("type"))
    holds = condition_holds(F.col("value"), F.col("condition_type"),
                            F.col("threshold_value"),
                            F.col("threshold_value_max"))
    return joined.where(type_ok).drop("scope").withColumn("holds", holds)


def match_condition_rules(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """(reading, enabled rule) pairs whose scope matches and condition holds."""
    enabled = rules.where(F.col("enabled") == 1)
    return rules_in_scope(readings, enabled).where("holds").drop("holds")


def condition_rule_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (reading, enabled rule) whose condition holds; duration ignored."""
    m = match_condition_rules(typed_readings(spark, base_dir),
                              load(spark, base_dir, "alert_rules"))
    return m.select("reading_id", "rule_id", "sensor_id", "ts", "level")


_SQL_MATCHES = """
  SELECT r.reading_id, ru.rule_id, r.sensor_id, r.ts, ru.level, ru.duration, r.value
  FROM readings r JOIN sensors s ON r.sensor_id = s.sensor_id
  JOIN alert_rules ru ON ru.enabled = 1
   AND (ru.sensor_type IS NULL OR ru.sensor_type = s.type)
   AND (ru.sensor_id IS NULL OR ru.sensor_id = r.sensor_id)
  WHERE CASE ru.condition_type
          WHEN 'GT' THEN r.value > ru.threshold_value
          WHEN 'GTE' THEN r.value >= ru.threshold_value
          WHEN 'LT' THEN r.value < ru.threshold_value
          WHEN 'LTE' THEN r.value <= ru.threshold_value
          WHEN 'BETWEEN' THEN r.value >= ru.threshold_value AND r.value <= ru.threshold_value_max
          ELSE false END
"""

CONDITION_RULE_MATCHES_SQL = f"""
SELECT reading_id, rule_id, sensor_id, ts, level FROM ({_SQL_MATCHES})
"""


def rule_cooldown_alerts(spark: SparkSession, base_dir: str,
                         cooldown_seconds: float = 30.0) -> DataFrame:
    """Immediate rules (duration <= 0 or null) with a per (sensor, rule)
    cooldown: a match is emitted only when the last emitted alert of that
    key is at least ``cooldown_seconds`` older."""
    m = match_condition_rules(typed_readings(spark, base_dir),
                              load(spark, base_dir, "alert_rules"))
    immediate = m.where(F.coalesce(F.col("duration"), F.lit(0)) <= 0).select(
        "reading_id", "rule_id", "sensor_id", "ts", "level")
    flagged = cooldown_flags(immediate, ["sensor_id", "rule_id"], "ts",
                             "reading_id", cooldown_seconds)
    return flagged.where("emitted").select("reading_id", "rule_id", "sensor_id",
                                           "ts", "level")


def sustained_condition_runs(spark: SparkSession, base_dir: str,
                             mode: str = "at_least") -> DataFrame:
    """Rules with a duration fire when the condition held for that long.

    Every reading of a sensor in a rule's scope takes part (a failing one
    breaks the run), so the rule scope is matched first and the condition is
    evaluated as a flag rather than a filter.
    """
    readings = typed_readings(spark, base_dir)
    rules = (load(spark, base_dir, "alert_rules")
             .where((F.col("enabled") == 1) & (F.col("duration") > 0)))
    scoped = rules_in_scope(readings, rules).select(
        "reading_id", "rule_id", "sensor_id", "ts", "level", "duration",
        "holds")
    fired = sustained_firings(scoped, ["sensor_id", "rule_id"], "ts",
                              "reading_id", "holds", "duration", mode)
    return fired.select("reading_id", "rule_id", "sensor_id", "ts",
                        "run_start", "level")


def json_rules(definitions: DataFrame) -> DataFrame:
    """Enabled single-threshold definitions, newest version per rule code,
    with their JSON parameters parsed; unparsable ones are dropped."""
    single = definitions.where((F.col("rule_type") == "SINGLE_THRESHOLD")
                               & (F.col("enabled") == 1))
    newest = (single.groupBy("rule_code")
              .agg(F.max_by(F.struct("*"), F.col("version")).alias("d"))
              .select("d.*"))
    params = F.from_json("rule_params",
                         "threshold decimal(38,10), operator string, "
                         "duration int")
    return (newest.withColumn("p", params)
            .where(F.col("p.threshold").isNotNull()
                   & F.col("p.operator").isNotNull())
            .select("rule_code", "version", "level", "sensor_type", "zone_code",
                    F.col("p.threshold").alias("threshold"),
                    F.col("p.operator").alias("operator")))


def json_rule_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings matched against JSON single-threshold rule definitions."""
    rules = json_rules(load(spark, base_dir, "rule_definitions"))
    key = F.struct(F.coalesce("sensor_type", F.lit("*")).alias("t"),
                   F.coalesce("zone_code", F.lit("*")).alias("z"))
    keyed = rules.select(key.alias("scope"), "rule_code", "version", "level",
                         "threshold", "operator")
    readings = typed_readings(spark, base_dir, ["zone_code"])
    t, z, star = F.col("type"), F.col("zone_code"), F.lit("*")

    def k(a: Column, b: Column) -> Column:
        return F.struct(a.alias("t"), b.alias("z"))

    expanded = readings.select(
        "reading_id", "value",
        F.explode(F.array_distinct(F.filter(
            F.array(k(t, z), k(t, star), k(star, z), k(star, star)),
            lambda s: s["z"].isNotNull()))).alias("scope"))
    holds = condition_holds(F.col("value"), F.col("operator"),
                            F.col("threshold"), F.lit(None))
    return (expanded.join(F.broadcast(keyed), "scope").where(holds)
            .select("reading_id", "rule_code", "version", "level"))


JSON_RULE_EVALUATION_SQL = """
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY rule_code ORDER BY version DESC) rn
    FROM rule_definitions WHERE rule_type = 'SINGLE_THRESHOLD' AND enabled = 1) WHERE rn = 1
), p AS (
  SELECT rule_code, version, level, sensor_type, zone_code,
         TRY_CAST(json_extract_string(TRY_CAST(rule_params AS JSON), '$.threshold') AS DOUBLE) AS threshold,
         json_extract_string(TRY_CAST(rule_params AS JSON), '$.operator') AS operator
  FROM d
)
SELECT r.reading_id, p.rule_code, p.version, p.level
FROM readings r JOIN sensors s ON r.sensor_id = s.sensor_id
JOIN p ON (p.sensor_type IS NULL OR p.sensor_type = s.type)
      AND (p.zone_code IS NULL OR p.zone_code = s.zone_code)
WHERE p.threshold IS NOT NULL AND p.operator IS NOT NULL
  AND CASE p.operator WHEN 'GT' THEN r.value::DOUBLE > p.threshold
                      WHEN 'GTE' THEN r.value::DOUBLE >= p.threshold
                      WHEN 'LT' THEN r.value::DOUBLE < p.threshold
                      WHEN 'LTE' THEN r.value::DOUBLE <= p.threshold ELSE false END
"""


# ---------------------------------------------------------- compound rules

# Zone compound rules on current values: (code, level, [(type, op, value)]).
COMPOUND_RULES = (
    ("GAS_TEMP", "EMERGENCY", (("GAS", ">=", 1.0), ("TEMPERATURE", ">=", 30.0))),
    ("GAS_WIND", "ALERT", (("GAS", ">=", 0.8), ("WIND", "<=", 0.5))),
    ("GAS_DUST", "ALERT", (("GAS", ">=", 0.8), ("DUST", ">=", 200.0))),
    ("CO_TEMP", "EMERGENCY", (("CO", ">=", 50.0), ("TEMPERATURE", ">=", 30.0))),
)


_COMPARE = {">=": "GTE", "<=": "LTE", ">": "GT", "<": "LT"}


def _part_holds(col: Column, op: str, value: float) -> Column:
    """A compound-rule part; ``op`` is >=, <=, >, < or GT, GTE, LT, LTE."""
    return condition_holds(col, F.lit(_COMPARE.get(op, op)), F.lit(value),
                           F.lit(None))


def compound_edges(readings: DataFrame, sensors: DataFrame,
                   rules=COMPOUND_RULES) -> DataFrame:
    """Rising edges of zone compound rules, per reading.

    ``rules`` are (code, level, parts) or (code, level, parts, zone) tuples,
    parts being (sensor type, operator, value); a rule with a zone only holds
    in that zone.  The current value of each type in a zone is carried
    forward in (ts, reading_id) order with a chunked running ``last``
    (zone-hour chunks), and the rule state before a reading is the state
    after the zone's previous reading, also carried across chunks.
    """
    rules = [tuple(r) + (None,) * (4 - len(r)) for r in rules]
    types = sorted({p[0] for _, _, parts, _ in rules for p in parts})
    tcol = {t: f"_t{i}" for i, t in enumerate(types)}
    placed = readings.join(
        sensors.where(F.col("zone_code").isNotNull())
        .select("sensor_id", "zone_code", "type"), "sensor_id")
    per_type = placed.select(
        "reading_id", "zone_code", "ts",
        *[F.when(F.col("type") == t, F.col("value")).alias(tcol[t])
          for t in types])
    hour = F.date_trunc("hour", "ts")
    order = ["ts", "reading_id"]
    # One chunked scan gives each type's current value after the reading
    # and just before it; the rule state before the reading is the state of
    # the values before it.
    cur = running_last(per_type, ["zone_code"], hour, order,
                       [tcol[t] for t in types], before_suffix="_prev")

    def state(parts, zone, suffix) -> Column:
        cond = all_of([_part_holds(F.col(f"{tcol[t]}{suffix}"), op, v)
                       for t, op, v in parts])
        if zone is not None:
            cond = cond & (F.col("zone_code") == zone)
        return cond.cast("int")

    names = [f"_r{i}" for i in range(len(rules))]
    joined = cur.select(
        "reading_id", "zone_code", "ts",
        *[state(parts, zone, "_last").alias(n)
          for n, (_, _, parts, zone) in zip(names, rules)],
        *[state(parts, zone, "_prev").alias(f"{n}_s_before")
          for n, (_, _, parts, zone) in zip(names, rules)])
    edges = F.array(*[
        F.when((F.col(n) == 1)
               & (F.coalesce(F.col(f"{n}_s_before"), F.lit(0)) == 0),
               F.struct(F.lit(code).alias("rule_code"),
                        F.lit(level).alias("level")))
        for n, (code, level, _, _) in zip(names, rules)])
    return (joined.select("reading_id", "zone_code", "ts",
                          F.explode(F.filter(edges, lambda e: e.isNotNull()))
                          .alias("e"))
            .select("reading_id", "e.rule_code", "zone_code", "ts", "e.level"))


def compound_zone_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    readings = load(spark, base_dir, "readings",
                    ["reading_id", "sensor_id", "ts", "value"])
    sensors = load(spark, base_dir, "sensors", ["sensor_id", "zone_code", "type"])
    return compound_edges(readings, sensors)


COMPOUND_ZONE_ALERTS_SQL = """
WITH p AS (
  SELECT r.reading_id, s.zone_code, r.ts,
         CASE WHEN s.type = 'GAS' THEN r.value END AS gas,
         CASE WHEN s.type = 'TEMPERATURE' THEN r.value END AS temp,
         CASE WHEN s.type = 'WIND' THEN r.value END AS wind,
         CASE WHEN s.type = 'DUST' THEN r.value END AS dust,
         CASE WHEN s.type = 'CO' THEN r.value END AS co
  FROM readings r JOIN sensors s ON r.sensor_id = s.sensor_id WHERE s.zone_code IS NOT NULL
), c AS (
  SELECT reading_id, zone_code, ts,
    last_value(gas IGNORE NULLS) OVER w AS gas, last_value(temp IGNORE NULLS) OVER w AS temp,
    last_value(wind IGNORE NULLS) OVER w AS wind, last_value(dust IGNORE NULLS) OVER w AS dust,
    last_value(co IGNORE NULLS) OVER w AS co
  FROM p WINDOW w AS (PARTITION BY zone_code ORDER BY ts, reading_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), s AS (
  SELECT reading_id, zone_code, ts,
    coalesce(gas >= 1.0 AND temp >= 30, false) AS gas_temp,
    coalesce(gas >= 0.8 AND wind <= 0.5, false) AS gas_wind,
    coalesce(gas >= 0.8 AND dust >= 200, false) AS gas_dust,
    coalesce(co >= 50 AND temp >= 30, false) AS co_temp
  FROM c
), e AS (
  SELECT *, lag(gas_temp, 1, false) OVER w AS p1, lag(gas_wind, 1, false) OVER w AS p2,
         lag(gas_dust, 1, false) OVER w AS p3, lag(co_temp, 1, false) OVER w AS p4
  FROM s WINDOW w AS (PARTITION BY zone_code ORDER BY ts, reading_id)
)
SELECT reading_id, 'GAS_TEMP' AS rule_code, zone_code, ts, 'EMERGENCY' AS level FROM e WHERE gas_temp AND NOT p1
UNION ALL SELECT reading_id, 'GAS_WIND', zone_code, ts, 'ALERT' FROM e WHERE gas_wind AND NOT p2
UNION ALL SELECT reading_id, 'GAS_DUST', zone_code, ts, 'ALERT' FROM e WHERE gas_dust AND NOT p3
UNION ALL SELECT reading_id, 'CO_TEMP', zone_code, ts, 'EMERGENCY' FROM e WHERE co_temp AND NOT p4
"""


# ------------------------------------------------------- thresholds as of

_TIERS = {"WARNING": "warning_threshold", "ALARM": "alarm_threshold",
          "POWER_OFF": "power_off_threshold"}


def threshold_changes_by_day(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Approved changes of each sensor and day, as a list per tier.

    Each day with readings or changes has a row.  Its lists begin with the
    latest change of an earlier day, so no row needs a sensor's whole history.
    """
    change = F.struct(F.col("approved_at").alias("at"), "request_id",
                      F.col("new_value").alias("value"))
    changes = (requests.where((F.col("status") == 1)
                              & F.col("approved_at").isNotNull())
               .groupBy("sensor_id", F.to_date("approved_at").alias("day"))
               .agg(*[F.collect_list(F.when(F.col("threshold_type") == name, change))
                      .alias(col) for name, col in _TIERS.items()]))
    days = readings.select("sensor_id", F.to_date("ts").alias("day")).distinct()
    earlier = (Window.partitionBy("sensor_id").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, -1))

    def with_carried(col: str) -> Column:
        carried = F.max(F.array_max(col)).over(earlier)
        return F.concat(F.array_compact(F.array(carried)),
                        F.coalesce(col, F.array())).alias(f"_{col}")

    return days.join(changes, ["sensor_id", "day"], "full").select(
        "sensor_id", "day", *[with_carried(col) for col in _TIERS.values()])


def thresholds_in_force(readings: DataFrame, requests: DataFrame,
                        sensors: DataFrame) -> DataFrame:
    """Tiers in force at each reading, from approved changes (as-of join).

    Each reading meets the changes of its sensor and day and picks the latest
    one up to its own time (of equal times the greater request id).
    """
    def in_force(col: str) -> Column:
        latest = F.array_max(F.filter(f"_{col}", lambda c: c["at"] <= F.col("ts")))
        return F.coalesce(latest["value"], F.col(col)).cast("decimal(10,4)").alias(col)

    return (readings.withColumn("day", F.to_date("ts"))
            .join(sensors.select("sensor_id", *_TIERS.values()), "sensor_id")
            .join(threshold_changes_by_day(readings, requests), ["sensor_id", "day"], "left")
            .select("reading_id", "sensor_id", *[in_force(col) for col in _TIERS.values()]))


def thresholds_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return thresholds_in_force(
        load(spark, base_dir, "readings", ["reading_id", "sensor_id", "ts"]),
        load(spark, base_dir, "threshold_requests"),
        load(spark, base_dir, "sensors"))


THRESHOLDS_AS_OF_SQL = """
WITH ch AS (
  SELECT sensor_id, threshold_type, approved_at, request_id, new_value FROM threshold_requests
  WHERE status = 1 AND approved_at IS NOT NULL AND threshold_type IN ('WARNING', 'ALARM', 'POWER_OFF')
), r AS (
  SELECT r.reading_id, r.sensor_id, r.ts, s.warning_threshold, s.alarm_threshold, s.power_off_threshold
  FROM readings r JOIN sensors s ON r.sensor_id = s.sensor_id
)
SELECT r.reading_id, r.sensor_id,
  coalesce((SELECT new_value FROM ch WHERE ch.sensor_id = r.sensor_id AND ch.threshold_type = 'WARNING'
            AND ch.approved_at <= r.ts ORDER BY approved_at DESC, request_id DESC LIMIT 1), r.warning_threshold) AS warning_threshold,
  coalesce((SELECT new_value FROM ch WHERE ch.sensor_id = r.sensor_id AND ch.threshold_type = 'ALARM'
            AND ch.approved_at <= r.ts ORDER BY approved_at DESC, request_id DESC LIMIT 1), r.alarm_threshold) AS alarm_threshold,
  coalesce((SELECT new_value FROM ch WHERE ch.sensor_id = r.sensor_id AND ch.threshold_type = 'POWER_OFF'
            AND ch.approved_at <= r.ts ORDER BY approved_at DESC, request_id DESC LIMIT 1), r.power_off_threshold) AS power_off_threshold
FROM r
"""
