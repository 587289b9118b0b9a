"""Continuous jobs: feed ingest, threshold alert stream, one-minute
downsampling, hourly feed metrics and alert-notification rows.

Each ``*_job`` function starts a checkpointed streaming query over the
stored tables (file sources; a broker source plugs in the same way) and runs
it with ``availableNow``; each query function of (spark, base_dir) runs its
job into a fresh folder below the cluster checkpoint root and returns the
written result, so the stream and the batch form can be compared.
"""

from __future__ import annotations

import os
from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from shaftwatch.functions.expr import tier_level, tier_threshold
from shaftwatch.plans.alerts import dispatch_rows
from shaftwatch.session import run_folder
from shaftwatch.sources.feed import (READING_COLUMNS, ROUTES, accepted_readings,
                                     parse_readings, quarantined, with_route)
from shaftwatch.sources.sinks import read_newest
from shaftwatch.sources.tables import load, table_path
from shaftwatch.streaming.runner import (latest_version, read_batches,
                                         run_available_now, stream_table,
                                         write_batch)

# ------------------------------------------------------------ feed ingest


def ingest_feed_job(spark: SparkSession, messages_path: str,
                    out_dir: str) -> None:
    """Parse the raw feed continuously.

    Accepted readings go to ``readings`` partitioned by date, rejected
    reading messages to ``quarantine`` with their reason, the other routes to
    their own tables; messages on unmatched topics are dropped.
    """
    stream = with_route(stream_table(spark, messages_path))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parsed = parse_readings(batch)
        write_batch(accepted_readings(parsed).withColumn("date",
                                                          F.to_date("ts")),
                    out_dir, "readings", batch_id, ["date"])
        write_batch(quarantined(parsed), out_dir, "quarantine", batch_id)
        for _, route in ROUTES[1:]:
            write_batch(batch.where(F.col("route") == route)
                        .drop("route"), out_dir, route, batch_id)
        batch.unpersist()

    run_available_now(stream, os.path.join(out_dir, "_checkpoint"), on_batch)


def ingest_sensor_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the stored feed through the parser; accepted readings."""
    out = run_folder(spark, "ingest_sensor_feed")
    ingest_feed_job(spark, table_path(base_dir, "sensor_messages"), out)
    return read_batches(spark, out, "readings").select(*READING_COLUMNS)


def ingest_sensor_feed_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same parse on a batch read (for comparison and backfills)."""
    return accepted_readings(parse_readings(
        load(spark, base_dir, "sensor_messages")))


# -------------------------------------------------------- threshold alerts

ALERT_EVENT_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("level", T.StringType()),
    T.StructField("alert_value", T.DecimalType(12, 4)),
    T.StructField("threshold_value", T.DecimalType(10, 4)),
    T.StructField("sensor_name", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("location", T.StringType()),
])

_COOLDOWN_STATE = T.StructType([T.StructField("emitted_us", T.ArrayType(T.LongType()))])

# Readings arrive up to two days late.
LATENESS_DAYS = 3


def tier_candidates(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Good readings of registered sensors that reach a tier."""
    reg = sensors.select("sensor_id", F.col("name").alias("sensor_name"),
                         F.col("type").alias("sensor_type"),
                         "warning_threshold", "alarm_threshold",
                         "power_off_threshold")
    good = readings.where(F.col("quality") == 1)
    # The registry grows with the deployment: no broadcast hint, Spark
    # broadcasts it only when its measured size is under the threshold.
    j = good.join(reg, "sensor_id")
    level = tier_level(F.col("value"), F.col("warning_threshold"),
                       F.col("alarm_threshold"), F.col("power_off_threshold"),
                       F.col("sensor_type"))
    c = j.withColumn("level", level).where(F.col("level").isNotNull())
    return c.select(
        "reading_id", "sensor_id", "ts", "level",
        F.col("value").alias("alert_value"),
        tier_threshold(F.col("level"), F.col("warning_threshold"),
                       F.col("alarm_threshold"), F.col("power_off_threshold"))
        .cast("decimal(10,4)").alias("threshold_value"),
        "sensor_name", "sensor_type", "location")


def _cooldown_with_state(seconds: float, lateness_days: int = LATENESS_DAYS):
    gap = int(round(seconds * 1_000_000))
    horizon = lateness_days * 86_400_000_000

    def fn(key, pdfs, state):
        """Emit a row unless an alert was emitted less than the gap before it.

        The state holds the emitted times of the last days in order, so a row
        that arrives late is held against the alerts around its own time.
        """
        pdf = pd.concat(list(pdfs), ignore_index=True)
        emitted = list(state.get[0]) if state.exists else []
        if len(pdf):
            pdf = pdf.sort_values(["ts", "reading_id"], kind="stable")
            naive = pd.to_datetime(pdf["ts"], utc=True).dt.tz_convert(None)
            t = naive.to_numpy().astype("datetime64[us]").astype("int64")
            keep = np.zeros(len(pdf), dtype=bool)
            for i, now in enumerate(t.tolist()):
                before = bisect_right(emitted, now)
                if not before or now - emitted[before - 1] >= gap:
                    keep[i] = True
                    emitted.insert(before, now)
            pdf = pdf[keep]
        if emitted:
            state.update((emitted[bisect_right(emitted, emitted[-1] - horizon - gap):],))
        yield pdf

    return fn


def threshold_alert_job(spark: SparkSession, readings_path: str,
                        sensors_path: str, out_dir: str,
                        cooldown_seconds: float = 30.0) -> None:
    """Tier alerts with a per-sensor cooldown kept in the state store.

    The sensor tiers are a static side joined to every micro-batch; its file
    listing is fixed when the query starts (``threshold_alert_job_refreshing``
    re-reads the registry for every micro-batch).  Alerts are written as
    rows and as JSON events keyed by sensor id.
    """
    readings = stream_table(spark, readings_path).withWatermark("ts",
                                                                "5 seconds")
    sensors = spark.read.parquet(sensors_path)
    cands = tier_candidates(readings, sensors)
    emitted = cands.groupBy("sensor_id").applyInPandasWithState(
        _cooldown_with_state(cooldown_seconds), ALERT_EVENT_SCHEMA,
        _COOLDOWN_STATE, "append", GroupStateTimeout.NoTimeout)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch, out_dir, "alerts", batch_id)
        write_batch(alert_events(batch), out_dir, "alert_events", batch_id)
        batch.unpersist()

    run_available_now(emitted, os.path.join(out_dir, "_checkpoint"), on_batch)


def alert_events(alerts: DataFrame) -> DataFrame:
    """Alert rows as (key, value) JSON events; the key keeps per-sensor order."""
    return alerts.select(F.col("sensor_id").alias("key"),
                         F.to_json(F.struct(*alerts.columns)).alias("value"))


def _not_cooling(cands: DataFrame, emitted: DataFrame, gap_us: int) -> DataFrame:
    """Candidates without an alert in ``emitted`` less than the gap before them."""
    us, slot = F.unix_micros("ts"), F.floor(F.col("emitted_us") / gap_us)
    recent = emitted.select(F.col("sensor_id").alias("_sensor"), "emitted_us",
                            F.explode(F.array(slot, slot + 1)).alias("_slot"))
    near = ((F.col("sensor_id") == F.col("_sensor"))
            & (F.floor(us / gap_us) == F.col("_slot"))
            & (us >= F.col("emitted_us")) & (us - F.col("emitted_us") < gap_us))
    return cands.join(recent, near, "left_anti")


_EMITTED = "sensor_id string, emitted_us long, batch_id long, day int"


def _day_of(us: Column) -> Column:
    return F.floor(us / 86_400_000_000).cast("int")


def threshold_alert_job_refreshing(spark: SparkSession, readings_path: str,
                                   sensors_path: str, out_dir: str,
                                   cooldown_seconds: float = 30.0,
                                   max_files_per_trigger: int | None = None) -> None:
    """Tier alerts whose registry is re-read for every micro-batch.

    ``sensors_path`` is a table or a folder of versions, of which every batch
    takes the newest.  The cooldown state is the times of all emitted alerts,
    stored by day: a batch reads the days of its own candidates only, however
    old they are, and suppresses a candidate if an alert lies less than the
    cooldown before it in event time.  So neither a late reading nor one with a
    wrong date costs another its alert.  Every output of a batch is written
    under its batch id, so a replayed batch overwrites its own results and
    state.  A state that can't be read stops the job.
    """
    from shaftwatch.operators.folds import cooldown_flags
    gap_us = int(round(cooldown_seconds * 1_000_000))
    readings = stream_table(spark, readings_path, max_files_per_trigger) \
        .withWatermark("ts", "5 seconds")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        cands = tier_candidates(batch, read_newest(spark, sensors_path))
        us = F.unix_micros("ts")
        if batch_id > 0:
            cands = cands.persist()
            days = [r.day for r in cands.select(F.explode(F.array(_day_of(us), _day_of(us - gap_us))).alias("day"))
                    .distinct().collect()]
            before = (spark.read.schema(_EMITTED).parquet(os.path.join(out_dir, "cooldown_state"))
                      .where(F.col("day").isin(days) & (F.col("batch_id") < batch_id)))
            free = _not_cooling(cands, before, gap_us)
        else:
            free = cands
        emitted = (cooldown_flags(free, ["sensor_id"], "ts", "reading_id",
                                  cooldown_seconds)
                   .where("emitted").drop("emitted")
                   .select(*ALERT_EVENT_SCHEMA.fieldNames())).persist()
        write_batch(emitted, out_dir, "alerts", batch_id)
        write_batch(alert_events(emitted), out_dir, "alert_events", batch_id)
        state = emitted.select("sensor_id", us.alias("emitted_us")).withColumn("day", _day_of(F.col("emitted_us")))
        write_batch(state.repartition("day"), out_dir, "cooldown_state", batch_id, ["day"])
        emitted.unpersist()
        cands.unpersist()

    run_available_now(readings.where(F.col("quality") == 1),
                      os.path.join(out_dir, "_checkpoint"), on_batch)


def threshold_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier alert events from the reading stream (registry re-read per
    micro-batch, cooldown state versioned with the outputs)."""
    out = run_folder(spark, "threshold_alert_stream")
    threshold_alert_job_refreshing(spark, table_path(base_dir, "readings"),
                                   table_path(base_dir, "sensors"), out)
    return read_batches(spark, out, "alerts", ALERT_EVENT_SCHEMA.simpleString()
                        ).select(*ALERT_EVENT_SCHEMA.fieldNames())


# ------------------------------------------------------- minute windows

def minute_aggregates(readings: DataFrame) -> DataFrame:
    return (readings.groupBy("sensor_id",
                             F.window("ts", "1 minute").start.alias(
                                 "window_start"))
            .agg(F.count(F.lit(1)).alias("point_count"),
                 F.avg(F.col("value").cast("double")).alias("avg_value"),
                 F.min(F.col("value").cast("double")).alias("min_value"),
                 F.max(F.col("value").cast("double")).alias("max_value")))


def streaming_downsample_job(spark: SparkSession, readings_path: str,
                             out_dir: str, lateness: str = "3 days") -> None:
    """Per-sensor minute aggregates, updated as rows arrive.

    The watermark bounds the window state; it is wider than the latest
    arrivals (up to two days late), so late rows still update their window.
    """
    readings = stream_table(spark, readings_path).withWatermark("ts", lateness)
    agg = minute_aggregates(readings)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id)), out_dir,
                    "minutes", batch_id)

    run_available_now(agg, os.path.join(out_dir, "_checkpoint"), on_batch,
                      output_mode="update")


def streaming_downsample(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "streaming_downsample")
    streaming_downsample_job(spark, table_path(base_dir, "readings"), out)
    rows = spark.read.parquet(os.path.join(out, "minutes"))
    return latest_version(rows, ["sensor_id", "window_start"]).select(
        "sensor_id", "window_start", "point_count", "avg_value", "min_value",
        "max_value")


STREAMING_DOWNSAMPLE_SQL = """
SELECT sensor_id, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, count(*) AS point_count,
       avg(value::DOUBLE) AS avg_value, min(value::DOUBLE) AS min_value, max(value::DOUBLE) AS max_value
FROM readings GROUP BY ALL
"""


# ---------------------------------------------------------- feed metrics

FEED_ROUTES = tuple(name for _, name in ROUTES) + ("unmatched",)


def hourly_feed_metrics(messages: DataFrame) -> DataFrame:
    """Messages per UTC hour of ingest, in total and per route."""
    routed = with_route(messages)
    return (routed.groupBy(F.date_trunc("hour", "ingest_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("received"),
                 *[F.count_if(F.col("route") == r).alias(r)
                   for r in FEED_ROUTES]))


def feed_metrics_job(spark: SparkSession, messages_path: str, out_dir: str,
                     lateness: str = "2 days") -> None:
    """Hourly counters maintained continuously (update mode)."""
    stream = stream_table(spark, messages_path).withWatermark("ingest_ts",
                                                              lateness)
    agg = hourly_feed_metrics(stream)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id)), out_dir,
                    "hourly", batch_id)

    run_available_now(agg, os.path.join(out_dir, "_checkpoint"), on_batch,
                      output_mode="update")


def feed_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "feed_metrics")
    feed_metrics_job(spark, table_path(base_dir, "sensor_messages"), out)
    rows = spark.read.parquet(os.path.join(out, "hourly"))
    return latest_version(rows, ["hour_start"]).select(
        "hour_start", "received", *FEED_ROUTES)


FEED_METRICS_SQL = """
SELECT date_trunc('hour', ingest_ts) AS hour_start, count(*) AS received,
  count(*) FILTER (WHERE starts_with(topic, 'mine/sensor/data/')) AS sensor_data,
  count(*) FILTER (WHERE starts_with(topic, 'mine/alarm/')) AS alarm,
  count(*) FILTER (WHERE starts_with(topic, 'mine/command/response/')) AS command_response,
  count(*) FILTER (WHERE starts_with(topic, 'mine/system/status/')) AS system_status,
  count(*) FILTER (WHERE starts_with(topic, 'mine/shadow/reported/')) AS shadow_reported,
  count(*) FILTER (WHERE NOT (starts_with(topic, 'mine/sensor/data/') OR starts_with(topic, 'mine/alarm/')
     OR starts_with(topic, 'mine/command/response/') OR starts_with(topic, 'mine/system/status/')
     OR starts_with(topic, 'mine/shadow/reported/'))) AS unmatched
FROM sensor_messages GROUP BY 1
"""


# --------------------------------------------------- notification stream

def notification_job(spark: SparkSession, alerts_path: str, rules_path: str,
                     out_dir: str) -> None:
    """Alert events in, one notification row per alert and channel out."""
    alerts = stream_table(spark, alerts_path)
    rules = spark.read.parquet(rules_path)
    rows = dispatch_rows(alerts.select("alert_no", "rule_id", "level"), rules)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, "notifications", batch_id)

    run_available_now(rows, os.path.join(out_dir, "_checkpoint"), on_batch)
