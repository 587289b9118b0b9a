"""The backend alert job: tier check, then condition rules, folded into alerts.

For good readings (quality 1) of registered sensors:

1. three-tier check; a tier alert is suppressed while the same sensor and
   level emitted one less than the cooldown earlier (event time);
2. readings without an emitted tier alert are checked against the
   condition rules - immediate rules at once, rules with a duration when the
   condition has held that long - with a per (sensor, rule) cooldown;
3. every emitted event is folded into the newest *active* alert (status
   pending, processing or confirmed) of its key - (sensor, level) for tier
   alerts, (sensor, rule) for rule alerts - raising its count and last time,
   or else opens one new alert per key with a deterministic alert number, so
   a replayed run produces the same numbers.

Events are reduced per key with algebraic aggregates before they meet the
stored alerts, so a hot sensor is pre-aggregated on every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.functions.expr import (ACTIVE_ALERT_STATUSES, tier_level,
                                       tier_threshold)
from shaftwatch.operators.folds import cooldown_flags, sustained_firings
from shaftwatch.plans.detection import match_condition_rules, rules_in_scope
from shaftwatch.sources.tables import load


def detect_events(readings: DataFrame, sensors: DataFrame, rules: DataFrame,
                  cooldown_seconds: float = 30.0) -> DataFrame:
    """Emitted alert events: tier events (rule_id 0) and rule events."""
    reg = sensors.select("sensor_id", "type", "warning_threshold",
                         "alarm_threshold", "power_off_threshold")
    good = (readings.where(F.col("quality") == 1)
            .select("reading_id", "sensor_id", "ts", "value")
            .join(reg, "sensor_id"))
    level = tier_level(F.col("value"), F.col("warning_threshold"),
                       F.col("alarm_threshold"), F.col("power_off_threshold"),
                       F.col("type"))
    good = good.withColumn("level", level)
    tiers = (good.where(F.col("level").isNotNull())
             .select("reading_id", "sensor_id", "ts", "value", "level",
                     tier_threshold(F.col("level"), F.col("warning_threshold"),
                                    F.col("alarm_threshold"),
                                    F.col("power_off_threshold"))
                     .cast("decimal(12,4)").alias("threshold_value")))
    # Checkpointed, as the rules below need these few rows several times.
    tier_events = (cooldown_flags(tiers, ["sensor_id", "level"], "ts",
                                  "reading_id", cooldown_seconds)
                   .where("emitted").drop("emitted")
                   .withColumn("rule_id", F.lit(0).cast("bigint")).checkpoint())
    # Only readings that reach a tier can have a tier alert; the others needn't move.
    kept = ["reading_id", "sensor_id", "ts", "value", "type"]
    rest = good.where(F.col("level").isNull()).select(*kept).unionByName(
        good.where(F.col("level").isNotNull()).select(*kept)
        .join(tier_events.select("reading_id"), "reading_id", "left_anti"))
    matches = match_condition_rules(rest, rules)
    immediate = matches.where(F.coalesce(F.col("duration"), F.lit(0)) <= 0)
    timed_rules = rules.where((F.col("enabled") == 1) & (F.col("duration") > 0))
    # Readings with a tier alert neither fire nor end a run of the others.
    scoped = rules_in_scope(rest, timed_rules)
    sustained = sustained_firings(scoped.drop("type", "rule_type", "condition_type", "threshold_value_max"),
                                  ["sensor_id", "rule_id"], "ts",
                                  "reading_id", "holds", "duration")
    cols = ["reading_id", "sensor_id", "ts", "value", "rule_id", "level",
            F.col("threshold_value").cast("decimal(12,4)")
            .alias("threshold_value")]
    rule_cands = immediate.select(*cols).unionByName(sustained.select(*cols))
    rule_events = (cooldown_flags(rule_cands, ["sensor_id", "rule_id"], "ts",
                                  "reading_id", cooldown_seconds)
                   .where("emitted").drop("emitted"))
    return tier_events.unionByName(rule_events.select(*tier_events.columns))


def fold_into_alerts(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Fold events into the newest active alert of their key or open one."""
    key = F.when(F.col("rule_id") == 0, F.col("level")).otherwise(F.lit(""))
    per_key = (events.withColumn("tier_key", key)
               .groupBy("sensor_id", "rule_id", "tier_key")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                    F.min_by(F.struct("reading_id", "level", "value",
                                      "threshold_value"),
                             F.struct("ts", "reading_id")).alias("first"),
                    F.max_by(F.col("level"), F.struct("ts", "reading_id"))
                    .alias("last_level")))
    active = (alerts.where(F.col("status").isin(*ACTIVE_ALERT_STATUSES))
              .withColumn("tier_key", F.when(F.col("rule_id") == 0,
                                             F.col("level"))
                          .otherwise(F.lit("")))
              .groupBy("sensor_id", "rule_id", "tier_key")
              .agg(F.max_by(F.struct("alert_no", "first_alert_time",
                                     "last_alert_time", "alert_count",
                                     "level"),
                            F.struct("first_alert_time", "alert_id"))
                   .alias("a")))
    j = per_key.join(active, ["sensor_id", "rule_id", "tier_key"], "left")
    new_no = F.concat(
        F.lit("ALT"), F.date_format("first_ts", "yyyyMMddHHmmss"),
        F.substring(F.sha2(F.concat_ws("|", "sensor_id",
                                       F.col("rule_id").cast("string"),
                                       "tier_key",
                                       F.col("first.reading_id")
                                       .cast("string")), 256), 1, 8))
    exists = F.col("a").isNotNull()
    return j.select(
        F.when(exists, F.col("a.alert_no")).otherwise(new_no).alias("alert_no"),
        "sensor_id", "rule_id",
        F.when(exists, F.col("a.level")).otherwise(F.col("first.level"))
        .alias("level"),
        F.col("first.value").alias("alert_value"),
        F.col("first.threshold_value").alias("threshold_value"),
        F.when(exists, F.col("a.first_alert_time")).otherwise(F.col("first_ts"))
        .alias("first_alert_time"),
        F.when(exists, F.greatest("a.last_alert_time", "last_ts"))
        .otherwise(F.col("last_ts")).alias("last_alert_time"),
        (F.coalesce(F.col("a.alert_count"), F.lit(0)) + F.col("n"))
        .cast("int").alias("alert_count"),
        F.col("n").alias("new_events"), (~exists).alias("is_new"))


def alert_detection_and_folding(spark: SparkSession, base_dir: str,
                                cooldown_seconds: float = 30.0) -> DataFrame:
    """Alerts touched by this run: updated active alerts and new ones."""
    events = detect_events(
        load(spark, base_dir, "readings",
             ["reading_id", "sensor_id", "ts", "value", "quality"]),
        load(spark, base_dir, "sensors"), load(spark, base_dir, "alert_rules"),
        cooldown_seconds)
    alerts = load(spark, base_dir, "alerts",
                  ["alert_id", "alert_no", "sensor_id", "rule_id", "level",
                   "status", "first_alert_time", "last_alert_time",
                   "alert_count"])
    return fold_into_alerts(events, alerts)
