"""Rule definitions with JSON parameters, all three kinds.

A rule definition names a type and zone scope (NULL = any), a level and a
JSON document of parameters:

* SINGLE_THRESHOLD ``{threshold, operator, duration}`` - the reading's value
  against the threshold (GT, GTE, LT, LTE);
* TREND ``{windowSeconds, riseRate}`` - the sensor's rate of change over the
  window (as in the rule engine: last 100 readings, points in (ts - w, ts],
  at least two) reaches the rise rate (a negative rate: falls to it);
* COMPOUND ``{conditions: [{sensorType, operator, threshold}, ...]}`` - all
  conditions hold on the zone's current values; an alert is raised on the
  reading that makes the combination true (rising edge).

Only enabled definitions take part, the newest version per rule code;
definitions whose parameters do not parse are skipped.  The definitions are
configuration: they are parsed on the cluster, and only their few distinct
windows and compound conditions are read back to build the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.functions.expr import condition_holds
from shaftwatch.plans.cleaning import with_rates
from shaftwatch.plans.detection import compound_edges, json_rules
from shaftwatch.sources.tables import load

PARAMS_SCHEMA = ("threshold decimal(38,10), operator string, duration int, "
                 "windowSeconds int, riseRate decimal(38,10), "
                 "conditions array<struct<sensorType: string, operator: string,"
                 " threshold: decimal(38,10)>>")


def newest_definitions(definitions: DataFrame) -> DataFrame:
    """Enabled definitions, newest version per code, parameters parsed."""
    enabled = definitions.where(F.col("enabled") == 1)
    newest = (enabled.groupBy("rule_code")
              .agg(F.max_by(F.struct("*"), F.col("version")).alias("d"))
              .select("d.*"))
    return newest.withColumn("p", F.from_json("rule_params", PARAMS_SCHEMA))


def _scoped(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings x rules whose type and zone scope match (hash join on keys)."""
    key = F.struct(F.coalesce("sensor_type", F.lit("*")).alias("t"),
                   F.coalesce("zone_code", F.lit("*")).alias("z"))
    keyed = rules.withColumn("scope", key).drop("sensor_type", "zone_code")
    t, z, star = F.col("type"), F.col("zone_code"), F.lit("*")
    expanded = readings.select("*", F.explode(F.array_distinct(F.filter(
        F.array(*[F.struct(a.alias("t"), b.alias("z"))
                  for a, b in ((t, z), (t, star), (star, z), (star, star))]),
        lambda s: s["z"].isNotNull()))).alias("scope"))
    return expanded.join(F.broadcast(keyed), "scope").drop("scope")


def definition_alerts(readings: DataFrame, sensors: DataFrame,
                      definitions: DataFrame) -> DataFrame:
    """Alerts of every rule-definition kind: reading, rule, kind, level."""
    defs = newest_definitions(definitions)
    reg = sensors.select("sensor_id", "type", "zone_code")
    typed = readings.select("reading_id", "sensor_id", "ts", "value").join(
        reg, "sensor_id")
    out_cols = ["reading_id", "rule_code", "rule_type", "version", "level"]

    # A code whose newest version is of another kind has no single threshold.
    current = definitions.join(defs.select("rule_def_id"), "rule_def_id", "left_semi")
    single = json_rules(current).withColumn(
        "rule_type", F.lit("SINGLE_THRESHOLD"))
    s_hits = (_scoped(typed, single)
              .where(condition_holds(F.col("value"), F.col("operator"),
                                     F.col("threshold"), F.lit(None)))
              .select(*out_cols))

    trend = (defs.where((F.col("rule_type") == "TREND")
                        & F.col("p.windowSeconds").isNotNull()
                        & F.col("p.riseRate").isNotNull())
             .select("rule_code", "rule_type", "version", "level",
                     "sensor_type", "zone_code",
                     F.col("p.windowSeconds").alias("w"),
                     F.col("p.riseRate").alias("rise")))
    windows = [r.w for r in trend.select("w").distinct().collect()]
    parts = [s_hits]
    if windows:
        rated = with_rates(typed, windows)
        rate = F.coalesce(*[F.when(F.col("w") == w, F.col(f"rate_{w}"))
                            for w in windows])
        hit = F.when(F.col("rise") >= 0, rate >= F.col("rise")).otherwise(
            rate <= F.col("rise"))
        parts.append(_scoped(rated, trend).where(hit).select(*out_cols))

    compound = (defs.where((F.col("rule_type") == "COMPOUND")
                           & (F.size("p.conditions") > 0))
                .select("rule_code", "version", "level", "zone_code",
                        "p.conditions").collect())
    if compound:
        rules = [(r.rule_code, r.level,
                  tuple((c.sensorType, c.operator, float(c.threshold))
                        for c in r.conditions), r.zone_code)
                 for r in compound
                 if all(c.sensorType and c.operator and c.threshold is not None
                        for c in r.conditions)]
        versions = {r.rule_code: r.version for r in compound}
        edges = compound_edges(readings, sensors, rules)
        vmap = F.create_map(*[x for k, v in versions.items()
                              for x in (F.lit(k), F.lit(v))])
        parts.append(edges.select(
            "reading_id", "rule_code", F.lit("COMPOUND").alias("rule_type"),
            vmap[F.col("rule_code")].cast("int").alias("version"), "level"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_definition_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts of all enabled rule definitions against the stored readings."""
    return definition_alerts(
        load(spark, base_dir, "readings",
             ["reading_id", "sensor_id", "ts", "value"]),
        load(spark, base_dir, "sensors", ["sensor_id", "type", "zone_code"]),
        load(spark, base_dir, "rule_definitions"))
