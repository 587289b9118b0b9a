"""The live path from device messages to notifications.

Intake takes each micro-batch as it comes: it checks messages, stores readings
and keeps the current state of the sensors.  Alerting takes the same messages in
the order of their readings, so its cooldown doesn't depend on arrival.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from shaftwatch.functions.expr import tier_level, tier_threshold
from shaftwatch.plans.alerts import CHANNELS
from shaftwatch.plans.registry import mark_online
from shaftwatch.session import run_folder
from shaftwatch.sources.feed import accepted_readings, parse_readings, quarantined
from shaftwatch.sources.tables import table_path
from shaftwatch.streaming.handling import END
from shaftwatch.streaming.jobs import alert_events
from shaftwatch.streaming.ordered import advance_clock, clock, cool_down, in_order, run_in_order
from shaftwatch.streaming.runner import (merge_parts, read_batches, read_parts, run_available_now, stream_table,
                                         write_batch)

ALERTS = ("msg_offset long, sensor_id string, ts timestamp, level string, alert_value decimal(12,4), "
          "threshold_value decimal(10,4), zone_code string")
LATEST = "sensor_id string, msg_offset bigint, ts timestamp, value decimal(12,4), quality int"
METRICS = "received long, accepted long, rejected long, greatest_delay_ms long"
_EMITTED = ("msg_offset long, sensor_id string, us long, level string, alert_value string, threshold_value string, "
            "zone_code string")
_emitted = Row("msg_offset", "sensor_id", "us", "level", "alert_value", "threshold_value", "zone_code")
_TIERS = ("warning_threshold", "alarm_threshold", "power_off_threshold")


def newest_readings(readings: DataFrame) -> DataFrame:
    """The latest reading per sensor; of equal times the later message."""
    row = F.struct(*readings.columns)
    return readings.groupBy("sensor_id").agg(F.max_by(row, F.struct("ts", "msg_offset")).alias("r")).select("r.*")


def intake_job(spark: SparkSession, messages_path: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Check messages and store what they report.

    ``readings`` is the history by date and ``quarantine`` holds rejected
    messages with the reason.  ``latest`` is the newest reading per sensor, of
    which a batch rewrites only the parts it touches.  ``metrics`` counts each
    batch's messages while they are written, without another pass.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed, counts = parse_readings(batch).persist(), Observation()
        accepted = F.col("reject_reason").isNull()
        counted = parsed.observe(
            counts, F.count(F.lit(1)).alias("received"), F.count_if(accepted).alias("accepted"),
            F.count_if(~accepted).alias("rejected"), F.max(F.when(accepted, F.col("delay_ms"))).alias("greatest_delay_ms"))
        write_batch(accepted_readings(counted).withColumn("date", F.to_date("ts")), out_dir, "readings", batch_id, ["date"])
        write_batch(quarantined(parsed), out_dir, "quarantine", batch_id)
        merge_parts(newest_readings(accepted_readings(parsed).select("sensor_id", "msg_offset", "ts", "value", "quality")),
                    out_dir, "latest", batch_id, "sensor_id", newest_readings)
        found = counts.get
        write_batch(spark.createDataFrame([tuple(found.get(c.split()[0]) for c in METRICS.split(", "))], METRICS),
                    out_dir, "metrics", batch_id)
        parsed.unpersist()

    run_available_now(stream_table(spark, messages_path, max_files_per_trigger),
                      os.path.join(out_dir, "_intake"), on_batch)


def sensor_status(spark: SparkSession, sensors: DataFrame, out_dir: str) -> DataFrame:
    """The registry with every sensor online that has reported, and since when it last did."""
    return mark_online(sensors, read_parts(spark, out_dir, "latest", LATEST))


def alerting_job(spark: SparkSession, messages_path: str, sensors_path: str, out_dir: str, cooldown_seconds: int = 30,
                 lateness: str = "3 days", max_files_per_trigger: int | None = None) -> None:
    """Raise tier alerts from the messages, by sensor in the order of time and message.

    The time of arrival moves the watermark, so a device with a wrong clock
    makes no other message late.  Outputs: ``alerts``, ``alert_events`` (JSON by
    sensor) and ``notifications`` (one row per alert and channel).
    """
    readings = accepted_readings(parse_readings(stream_table(spark, messages_path, max_files_per_trigger)))
    registry = spark.read.parquet(sensors_path).select("sensor_id", "type", "zone_code", *_TIERS)
    tiers = [F.col(t) for t in _TIERS]
    reached = (readings.where("quality = 1").select("msg_offset", "sensor_id", "ts", "value", "ingest_ts")
               .join(registry, "sensor_id").withColumn("level", tier_level(F.col("value"), *tiers, F.col("type")))
               .where("level IS NOT NULL"))
    events = reached.select(
        "msg_offset", "sensor_id", F.col("ingest_ts").alias("at"), F.unix_micros("ts").alias("us"), "level",
        F.col("value").cast("string").alias("alert_value"),
        tier_threshold(F.col("level"), *tiers).cast("string").alias("threshold_value"), "zone_code")
    events = events.unionByName(clock(spark, out_dir, "sensor_id"), allowMissingColumns=True)
    found = in_order(events, "sensor_id", ["us", "msg_offset"], cool_down(cooldown_seconds, "msg_offset", _emitted),
                     "us long, msg_offset long", _EMITTED, lateness)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.dropDuplicates(["msg_offset"]).select(
            "msg_offset", "sensor_id", F.timestamp_micros("us").alias("ts"), "level",
            F.col("alert_value").cast("decimal(12,4)").alias("alert_value"),
            F.col("threshold_value").cast("decimal(10,4)").alias("threshold_value"), "zone_code").persist()
        write_batch(alerts, out_dir, "alerts", batch_id)
        write_batch(alert_events(alerts), out_dir, "alert_events", batch_id)
        write_batch(alerts.select("msg_offset", "sensor_id", "level", F.explode(F.array(*[F.lit(c) for c in CHANNELS]))
                                  .alias("channel")), out_dir, "notifications", batch_id)
        alerts.unpersist()

    run_in_order(found, out_dir, on_batch)


def alarm_chain_job(spark: SparkSession, messages_path: str, sensors_path: str, out_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Take in the messages that have arrived and raise the alerts that are due."""
    intake_job(spark, messages_path, out_dir, max_files_per_trigger)
    alerting_job(spark, messages_path, sensors_path, out_dir, max_files_per_trigger=max_files_per_trigger)


def live_alarm_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts that the stored device messages raise on their way through the whole chain."""
    out = run_folder(spark, "live_alarm_chain")
    for time in (None, END):
        if time:
            advance_clock(spark, out, time)
        alarm_chain_job(spark, table_path(base_dir, "sensor_messages"), table_path(base_dir, "sensors"), out)
    return read_batches(spark, out, "alerts", ALERTS + ", batch_id long").drop("batch_id")
