"""Latest-reading snapshot and zone roll-up maintained from the reading stream.

Each micro-batch (every few seconds with a processing-time trigger) reduces
its rows to the newest one per sensor, merges them into the previous
snapshot version (the newer row wins, late arrivals count by ts) and writes
the next version together with the zone roll-up computed from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.functions.expr import tier_level
from shaftwatch.plans.history import latest_rows
from shaftwatch.streaming.runner import (run_available_now, start_stream,
                                         stream_table, write_batch)

SNAPSHOT_COLUMNS = ("sensor_id", "reading_id", "ts", "value", "location",
                    "quality")


def zone_rollup_from(latest: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per-zone counts by current level plus the mine-wide row (zone null)."""
    j = sensors.join(latest.select("sensor_id", "value"), "sensor_id", "left")
    level = tier_level(F.col("value"), F.col("warning_threshold"),
                       F.col("alarm_threshold"), F.col("power_off_threshold"),
                       F.col("type"))
    rolled = j.withColumn("level", level).rollup("zone_code").agg(
        F.grouping("zone_code").alias("g"), F.count(F.lit(1)).alias("sensors"),
        F.count_if(F.col("status") == 1).alias("online"),
        F.count_if(F.col("level") == "EMERGENCY").alias("emergency"),
        F.count_if(F.col("level") == "ALERT").alias("alert"),
        F.count_if(F.col("level") == "WARNING").alias("warning"))
    return (rolled.where((F.col("g") == 1) | F.col("zone_code").isNotNull())
            .drop("g"))


def zone_snapshot_job(spark: SparkSession, readings_path: str,
                      sensors_path: str, out_dir: str,
                      every: str | None = None):
    """Maintain ``latest`` and ``zones`` versions, one per micro-batch.

    With ``every`` (e.g. "5 seconds") the query keeps refreshing on that
    schedule and its handle is returned; without it everything available is
    processed and the call returns when done.
    """
    stream = stream_table(spark, readings_path).select(*SNAPSHOT_COLUMNS)

    def version(batch_id: int) -> str:
        return os.path.join(out_dir, "latest", f"batch_id={batch_id}")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # The previous snapshot is the previous batch's version on storage,
        # so a restarted query continues from it.
        newest = latest_rows(batch)
        merged = newest
        if batch_id > 0:  # without it sensors would vanish, so a failed read stops the job
            merged = latest_rows(spark.read.parquet(version(batch_id - 1))
                                 .unionByName(newest))
        write_batch(merged, out_dir, "latest", batch_id)
        sensors = spark.read.parquet(sensors_path)
        write_batch(zone_rollup_from(spark.read.parquet(version(batch_id)),
                                     sensors), out_dir, "zones", batch_id)

    checkpoint = os.path.join(out_dir, "_checkpoint")
    if every:
        return start_stream(stream, checkpoint, on_batch, every)
    run_available_now(stream, checkpoint, on_batch)
    return None
