"""Processing-pipeline counters per hour, for operations dashboards.

Per UTC hour: raw messages received, sensor-data messages accepted and
rejected by the parser, distinct reporting sensors, mean and maximum data
delay of accepted readings, alerts triggered (first alert time), alerts
confirmed (confirmation time) and alerts still pending among those triggered
in the hour.  Each source is reduced to one row per hour before the hours
are joined, so the join is tiny whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.sources.feed import parse_readings
from shaftwatch.sources.tables import load

COUNTS = ("received", "accepted", "rejected", "reporting_sensors",
          "alerts_triggered", "alerts_confirmed", "alerts_pending")


def hourly_pipeline_metrics(messages: DataFrame, alerts: DataFrame
                            ) -> DataFrame:
    hour = "hour_start"
    received = messages.groupBy(F.date_trunc("hour", "ingest_ts").alias(hour)) \
        .agg(F.count(F.lit(1)).alias("received"))
    parsed = parse_readings(messages)
    intake = parsed.groupBy(F.date_trunc("hour", "ingest_ts").alias(hour)).agg(
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_distinct(F.when(F.col("reject_reason").isNull(),
                                F.col("sensor_id"))).alias("reporting_sensors"),
        F.avg(F.when(F.col("reject_reason").isNull(), F.col("delay_ms")))
        .alias("avg_delay_ms"),
        F.max(F.when(F.col("reject_reason").isNull(), F.col("delay_ms")))
        .alias("max_delay_ms"))
    triggered = alerts.groupBy(
        F.date_trunc("hour", "first_alert_time").alias(hour)).agg(
        F.count(F.lit(1)).alias("alerts_triggered"),
        F.count_if(F.col("status") == 0).alias("alerts_pending"))
    confirmed = (alerts.where(F.col("confirmed_at").isNotNull())
                 .groupBy(F.date_trunc("hour", "confirmed_at").alias(hour))
                 .agg(F.count(F.lit(1)).alias("alerts_confirmed")))
    out = (received.join(intake, hour, "full").join(triggered, hour, "full")
           .join(confirmed, hour, "full"))
    return out.select(hour, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint")
                              .alias(c) for c in COUNTS],
                      "avg_delay_ms", "max_delay_ms")


def pipeline_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_pipeline_metrics(
        load(spark, base_dir, "sensor_messages",
             ["msg_offset", "topic", "payload", "ingest_ts"]),
        load(spark, base_dir, "alerts",
             ["first_alert_time", "confirmed_at", "status"]))
