"""Escalation of unconfirmed alerts, repeated on a schedule."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shaftwatch.plans.alerts import escalations
from shaftwatch.plans.updates import escalation_log
from shaftwatch.streaming.runner import read_batches, start_stream, write_batch

LOG_SCHEMA = "alert_no string, from_level string, to_level string, operator string, created_at timestamp"


def escalation_job(spark: SparkSession, alerts_path: str, out_dir: str, timeout_minutes: int = 2,
                   every: str = "30 seconds") -> StreamingQuery:
    """Escalate what is overdue ``every`` so often; returns the running query.

    Spark's clock source only sets the pace.  Each turn reads the alerts anew,
    puts them at the level that the log of earlier turns gives them, and logs
    one row per change.  A turn repeated after a failure replaces its own rows.
    """
    def on_turn(_: DataFrame, batch_id: int) -> None:
        log = read_batches(spark, out_dir, "escalations", LOG_SCHEMA + ", batch_id long")
        reached = (log.where(F.col("batch_id") < batch_id).groupBy("alert_no")
                   .agg(F.max_by("to_level", "batch_id").alias("reached")))
        alerts = (spark.read.parquet(alerts_path).join(reached, "alert_no", "left")
                  .withColumn("escalation_level", F.coalesce("reached", "escalation_level")))
        now = datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        due = escalations(alerts, now, timeout_minutes)
        write_batch(escalation_log(due, now), out_dir, "escalations", batch_id)

    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return start_stream(clock, os.path.join(out_dir, "_checkpoint"), on_turn, every)
