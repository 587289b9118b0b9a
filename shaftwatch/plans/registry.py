"""Updates of the sensor registry derived from data, and the fan-out that
stores cleaned readings.

Registry updates are written as new versions of the registry (see
``sources.sinks.write_version``); each update is a join of the registry with
one row per sensor computed from the data, never a per-row lookup.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from shaftwatch.plans.history import latest_rows
from shaftwatch.sources import sinks
from shaftwatch.sources.tables import load


def mark_online(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Every sensor with a reading becomes online (status 1) and its
    last_online_time moves to its newest reading time (never backwards)."""
    seen = readings.groupBy("sensor_id").agg(F.max("ts").alias("_seen"))
    j = sensors.join(seen, "sensor_id", "left")
    status_type = sensors.schema["status"].dataType
    return (j.withColumn("status", F.when(F.col("_seen").isNotNull(),
                                          F.lit(1).cast(status_type))
                         .otherwise(F.col("status")))
            .withColumn("last_online_time",
                        F.greatest("last_online_time", "_seen"))
            .drop("_seen"))


def threshold_audit_rows(requests: DataFrame) -> DataFrame:
    """One audit row per decided change request: APPROVE or REJECT."""
    decided = requests.where(F.col("status").isin(1, 2))
    return decided.select(
        "approval_no", "request_id", "sensor_id", "threshold_type",
        "old_value", "new_value",
        F.when(F.col("status") == 1, F.lit("APPROVE")).otherwise(
            F.lit("REJECT")).alias("operation_type"),
        F.col("approver").alias("operator"),
        F.col("approved_at").alias("created_at"))


def store_cleaned(cleaned: DataFrame, sensors: DataFrame, out_dir: str,
                  previous_latest: DataFrame | None = None) -> dict[str, str]:
    """Fan the cleaned rows out to the stores of the platform.

    * ``history``: rows of registered sensors, appended by date;
    * ``timeseries``: every row, unknown sensors included, appended by date;
    * ``processed``: rows of quality 1 (what alerting consumes), appended;
    * ``latest``: a new version of the newest-row-per-sensor snapshot,
      merged with ``previous_latest`` when given;
    * ``sensors``: a new registry version with the seen sensors online.
    """
    cleaned = cleaned.persist()
    sinks.append_history(cleaned.where("known"), os.path.join(out_dir,
                                                              "history"))
    sinks.append_history(cleaned, os.path.join(out_dir, "timeseries"))
    sinks.append_history(cleaned.where(F.col("quality") == 1),
                         os.path.join(out_dir, "processed"))
    newest = latest_rows(cleaned.select("sensor_id", "reading_id", "ts",
                                        "value", "location", "quality"))
    if previous_latest is not None:
        newest = latest_rows(previous_latest.select(*newest.columns)
                             .unionByName(newest))
    paths = {
        "latest": sinks.write_version(newest, os.path.join(out_dir, "latest")),
        "sensors": sinks.write_version(
            mark_online(sensors, cleaned.where("known")),
            os.path.join(out_dir, "sensors")),
    }
    cleaned.unpersist()
    return paths
