"""Compound dangers on live readings: two kinds of sensor in one zone at nearly the same time.

Readings at their tiers are joined as two streams, by zone and time, so that
neither order of arrival nor the end of a micro-batch separates a pair.  The
matches then pass the cooldown in the order of their readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shaftwatch.functions.expr import reaches
from shaftwatch.session import run_folder
from shaftwatch.sources.tables import table_path
from shaftwatch.streaming.handling import END
from shaftwatch.streaming.jobs import alert_events
from shaftwatch.streaming.ordered import advance_clock, clock, cool_down, in_order, run_in_order
from shaftwatch.streaming.runner import read_batches, stream_table, write_batch

#: (code, type that raises the alert, type that must coincide, tier both reach, level)
RULES = (
    ("GAS_TEMP", "GAS", "TEMPERATURE", "alarm_threshold", "EMERGENCY"),
    ("GAS_WIND", "GAS", "WIND", "warning_threshold", "ALERT"),
    ("GAS_DUST", "GAS", "DUST", "warning_threshold", "ALERT"),
    ("CO_TEMP", "CO", "TEMPERATURE", "alarm_threshold", "EMERGENCY"),
)
COMPOUND_ALERTS = ("reading_id long, rule_code string, sensor_id string, zone_code string, ts timestamp, level string, "
                   "partner_sensors long")
_PAIR = "reading_id long, rule_code string, sensor_id string, zone_code string, us long, level string, partner string"
_pair = Row("reading_id", "rule_code", "sensor_id", "zone_code", "us", "level", "partner")


def readings_at_tier(readings: DataFrame, sensors: DataFrame, side: int) -> DataFrame:
    """Good readings that can take part in a rule, once per rule: as its first type (``side`` 1) or its second (2)."""
    rules = F.array(*[F.struct(F.lit(rule[0]).alias("rule_code"), F.lit(rule[side]).alias("type"),
                               F.lit(rule[3]).alias("tier"), F.lit(rule[4]).alias("level")) for rule in RULES])
    registered = (sensors.where("zone_code IS NOT NULL").withColumn("rule", F.explode(rules))
                  .where("type = rule.type")
                  .select("sensor_id", "zone_code", "type", "rule.rule_code", "rule.level",
                          F.when(F.col("rule.tier") == "alarm_threshold", F.col("alarm_threshold"))
                          .otherwise(F.col("warning_threshold")).alias("tier")))
    return (readings.join(registered, "sensor_id")
            .where(reaches(F.col("value"), F.col("tier"), F.col("type"))))


def compound_alert_job(spark: SparkSession, readings_path: str, sensors_path: str, out_dir: str, minutes: int = 5,
                       cooldown_seconds: int = 30, lateness: str = "3 days",
                       max_files_per_trigger: int | None = None) -> None:
    """Raise an alert when a reading at its tier meets one of the rule's other type within ``minutes``.

    Only readings at their tiers are kept as state, until the watermark shows
    that no partner can come any more.  Both sides are keyed by zone, rule and
    a slot of time, so a busy zone is spread over many tasks.  ``alerts`` gets
    the alerts and ``alert_events`` the same as JSON events by sensor.
    """
    sensors = spark.read.parquet(sensors_path)
    span = F.make_dt_interval(mins=F.lit(minutes))
    slot = F.floor(F.unix_seconds("at") / (60 * minutes))

    def side(number: int) -> DataFrame:
        # Filtered before the clock joins in: a later filter would be pushed down and stop the clock.
        readings = stream_table(spark, readings_path, max_files_per_trigger).where("quality = 1").select(
            "reading_id", "sensor_id", "value", F.col("ts").alias("at"))
        ticks = clock(spark, out_dir, "sensor_id")
        timed = readings.unionByName(ticks, allowMissingColumns=True).withWatermark("at", lateness)
        return readings_at_tier(timed, sensors, number)

    first = side(1).withColumn("slot", slot)
    second = side(2).select(
        F.col("zone_code").alias("zone"), F.col("rule_code").alias("rule"), F.col("sensor_id").alias("partner"),
        F.col("at").alias("partner_at"), F.explode(F.array(slot - 1, slot, slot + 1)).alias("partner_slot"))
    pairs = first.join(second, (F.col("zone_code") == F.col("zone")) & (F.col("rule_code") == F.col("rule"))
                       & (F.col("slot") == F.col("partner_slot"))
                       & (F.col("partner_at") >= F.col("at") - span) & (F.col("partner_at") <= F.col("at") + span))
    pairs = pairs.select(F.concat_ws("|", "rule_code", "sensor_id").alias("series"), "at", F.unix_micros("at").alias("us"),
                         "reading_id", "rule_code", "sensor_id", "zone_code", "level", "partner")
    found = in_order(pairs, "series", ["us", "reading_id"], cool_down(cooldown_seconds, "reading_id", _pair), "us long, reading_id long",
                     _PAIR, None)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # All pairs of a reading leave the buffer together, as they count at the same time.
        alerts = (batch.groupBy("reading_id", "rule_code", "sensor_id", "zone_code",
                                F.timestamp_micros("us").alias("ts"), "level")
                  .agg(F.count_distinct("partner").alias("partner_sensors"))).persist()
        write_batch(alerts, out_dir, "alerts", batch_id)
        write_batch(alert_events(alerts), out_dir, "alert_events", batch_id)
        alerts.unpersist()

    run_in_order(found, out_dir, on_batch)


def live_compound_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for coinciding dangers in a zone, each with the number of sensors that confirm it."""
    out = run_folder(spark, "live_compound_alerts")
    for time in (None, END):
        if time:
            advance_clock(spark, out, time)
        compound_alert_job(spark, table_path(base_dir, "readings"), table_path(base_dir, "sensors"), out)
    return read_batches(spark, out, "alerts", COMPOUND_ALERTS + ", batch_id long").drop("batch_id")


LIVE_COMPOUND_ALERT_CANDIDATES_SQL = """
WITH rule(rule_code, first_type, second_type, alarm, level) AS (VALUES
  ('GAS_TEMP', 'GAS', 'TEMPERATURE', true, 'EMERGENCY'), ('GAS_WIND', 'GAS', 'WIND', false, 'ALERT'),
  ('GAS_DUST', 'GAS', 'DUST', false, 'ALERT'), ('CO_TEMP', 'CO', 'TEMPERATURE', true, 'EMERGENCY')
), r AS (
  SELECT reading_id, sensor_id, zone_code, type, ts,
    CASE WHEN type = 'WIND' THEN value <= warning_threshold ELSE value >= warning_threshold END AS warning,
    CASE WHEN type = 'WIND' THEN value <= alarm_threshold ELSE value >= alarm_threshold END AS alarm
  FROM readings JOIN sensors USING (sensor_id) WHERE quality = 1 AND zone_code IS NOT NULL
)
SELECT a.reading_id, rule_code, a.sensor_id, a.zone_code, a.ts, level, count(DISTINCT b.sensor_id) AS partner_sensors
FROM rule JOIN r a ON a.type = first_type AND CASE WHEN rule.alarm THEN a.alarm ELSE a.warning END
JOIN r b ON b.type = second_type AND CASE WHEN rule.alarm THEN b.alarm ELSE b.warning END
  AND a.zone_code = b.zone_code AND b.ts BETWEEN a.ts - INTERVAL 5 MINUTE AND a.ts + INTERVAL 5 MINUTE
GROUP BY ALL
"""
