"""Applying job results to the stored tables.

The detection and scan jobs return what changed; these functions turn that
into the rows to append (logs, new orders, new trend alerts) and the next
version of the tables they update (alerts, sensors).  Updated tables are
joins of the table with one row per changed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shaftwatch.functions.expr import ts


def new_fault_orders(candidates: DataFrame, as_of: str) -> DataFrame:
    """Fault orders to append for scan candidates, status 0 (open), with a
    deterministic order number so that a re-run yields the same numbers."""
    key = F.concat_ws("|", "sensor_id", "fault_type", F.lit(as_of))
    return candidates.select(
        F.concat(F.lit("FO-"), F.date_format(ts(as_of), "yyyyMMdd"), F.lit("-"),
                 F.substring(F.sha2(key, 256), 1, 8)).alias("order_no"),
        "sensor_id", "fault_type", "fault_level", "zone_code",
        ts(as_of).alias("fault_time"), F.lit(0).cast("tinyint").alias("status"),
        ts(as_of).alias("created_at"))


def apply_fault_scan(sensors: DataFrame, candidates: DataFrame) -> DataFrame:
    """Sensors found OFFLINE by the scan get status 0."""
    offline = (candidates.where(F.col("fault_type") == "OFFLINE")
               .select("sensor_id").distinct()
               .withColumn("_offline", F.lit(True)))
    st = sensors.schema["status"].dataType
    return (sensors.join(offline, "sensor_id", "left")
            .withColumn("status", F.when(F.col("_offline"), F.lit(0).cast(st))
                        .otherwise(F.col("status")))
            .select(*sensors.columns))


def escalation_log(changes: DataFrame, as_of: str) -> DataFrame:
    """One escalation log row per escalated alert."""
    return changes.select("alert_no", "from_level", "to_level",
                          F.lit("SYSTEM").alias("operator"),
                          ts(as_of).alias("created_at"))


def apply_escalation(alerts: DataFrame, changes: DataFrame,
                     as_of: str) -> DataFrame:
    """Alerts with the new escalation level and escalation time."""
    c = changes.select("alert_no", F.col("to_level").alias("_to"))
    return (alerts.join(c, "alert_no", "left")
            .withColumn("escalation_level",
                        F.coalesce(F.col("_to"), F.col("escalation_level")))
            .withColumn("escalation_time",
                        F.when(F.col("_to").isNotNull(), ts(as_of))
                        .otherwise(F.col("escalation_time")))
            .select(*alerts.columns))


def apply_lifecycle(alerts: DataFrame, folded: DataFrame) -> DataFrame:
    """The alert view with the folded lifecycle state replacing the stored
    status and step columns."""
    cols = ["status", "confirmed_by", "confirmed_at", "processing_by",
            "processing_at", "recovered_at", "closed_by", "closed_at"]
    f = folded.select("alert_no", *[F.col(c).alias(f"_f_{c}") for c in cols])
    j = alerts.join(f, "alert_no", "left")
    for c in cols:
        j = j.withColumn(c, F.col(f"_f_{c}").cast(alerts.schema[c].dataType))
    return j.select(*alerts.columns)


def new_trend_alerts(candidates: DataFrame, open_alerts: DataFrame) -> DataFrame:
    """Trend alerts to append: candidates without an open (status 0 or 1)
    alert of the same rule and location whose dates cover the period; the
    period values are stored as a JSON array."""
    covering = open_alerts.where(F.col("status").isin(0, 1)).select(
        "trend_rule_id", "location", F.col("start_date").alias("_s"),
        F.col("end_date").alias("_e"))
    cond = ((candidates["trend_rule_id"] == covering["trend_rule_id"])
            & (candidates["location"] == covering["location"])
            & (covering["_s"] <= candidates["start_date"])
            & (covering["_e"] >= candidates["end_date"]))
    fresh = candidates.join(covering, cond, "left_anti")
    return fresh.select(
        F.concat(F.lit("TA-"), F.date_format("end_date", "yyyyMMdd"), F.lit("-"),
                 F.substring(F.sha2(F.concat_ws(
                     "|", F.col("trend_rule_id").cast("string"), "location",
                     F.col("start_date").cast("string")), 256), 1, 8))
        .alias("trend_alert_no"),
        "trend_rule_id", "rule_code", "location", "sensor_type", "start_date",
        "end_date", F.to_json("period_values").alias("trend_data"), "severity",
        F.lit(0).cast("tinyint").alias("status"))


def shadow_documents(sync: DataFrame, reported: DataFrame,
                     desired: DataFrame) -> DataFrame:
    """Shadow table rows: reported, desired and delta JSON documents.

    ``sync`` is the output of ``devices.shadow_sync``; ``reported`` has
    (sensor_id, reported map) and ``desired`` (sensor_id, desired map).
    """
    j = (sync.join(reported, "sensor_id", "left")
         .join(desired, "sensor_id", "left"))
    delta = F.map_filter("desired",
                         lambda k, v: F.array_contains(F.col("delta_keys"), k))
    return j.select(
        "sensor_id", "reported_version", "sync_status",
        F.to_json(F.coalesce("reported", F.create_map().cast(
            "map<string,string>"))).alias("reported_state"),
        F.to_json("desired").alias("desired_state"),
        F.to_json(delta).alias("delta"))
