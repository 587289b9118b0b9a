"""Field-action (linkage) executions: statistics and serial-chain checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shaftwatch.functions.expr import ts
from shaftwatch.sources.tables import load


def linkage_stats(spark: SparkSession, base_dir: str,
                  start: str = "2025-09-01 00:00:00",
                  end: str = "2025-11-03 00:00:00") -> DataFrame:
    """Per action type: totals by outcome and the success rate."""
    runs = load(spark, base_dir, "action_runs",
                ["action_type", "status", "created_at"])
    st = F.col("status")
    return (runs.where((F.col("created_at") >= ts(start))
                       & (F.col("created_at") <= ts(end)))
            .groupBy("action_type")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(st.isin(0, 1)).alias("waiting"),
                 F.count_if(st == 2).alias("success"),
                 F.count_if(st == 3).alias("failed"),
                 F.count_if(st == 4).alias("timeout"),
                 F.count_if(st == 5).alias("cancelled"))
            .withColumn("success_rate",
                        (F.col("success") / F.col("total")).cast("double")))


LINKAGE_STATS_SQL = """
SELECT action_type, count(*) AS total,
       count(*) FILTER (WHERE status IN (0, 1)) AS waiting,
       count(*) FILTER (WHERE status = 2) AS success,
       count(*) FILTER (WHERE status = 3) AS failed,
       count(*) FILTER (WHERE status = 4) AS timeout,
       count(*) FILTER (WHERE status = 5) AS cancelled,
       (count(*) FILTER (WHERE status = 2))::DOUBLE / count(*) AS success_rate
FROM action_runs
WHERE created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00'
  AND created_at <= TIMESTAMPTZ '2025-11-03 00:00:00+00'
GROUP BY action_type
"""


def serial_chain_check(runs: DataFrame) -> DataFrame:
    """Flag runs of a SERIAL chain that ran after an earlier failed (or timed
    out) action of priority >= 2 in the same chain.

    A chain is the runs of one alert, in (execution_order, run_id) order
    (runs without an order last); the
    check is a running ``max`` over the preceding rows of the chain.
    """
    chain = runs.where((F.col("execution_mode") == "SERIAL")
                       & F.col("alert_id").isNotNull())
    w = (Window.partitionBy("alert_id")
         .orderBy(F.col("execution_order").asc_nulls_last(), "run_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    hard_fail = (F.col("status").isin(3, 4) & (F.col("priority") >= 2))
    blocked = F.coalesce(F.max(hard_fail.cast("int")).over(w) == 1,
                         F.lit(False))
    ran = F.coalesce(F.col("status").isin(1, 2, 3, 4), F.lit(False))
    return (chain.select("run_id", "alert_id", blocked.alias("blocked"),
                         ran.alias("ran"), "retry_count")
            .select("run_id", "alert_id", "blocked", "ran",
                    (F.col("blocked") & F.col("ran")).alias("violation"),
                    (F.coalesce("retry_count", F.lit(0)) + 1).cast("int")
                    .alias("attempts")))


def serial_chain_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    return serial_chain_check(load(
        spark, base_dir, "action_runs",
        ["run_id", "alert_id", "execution_mode", "execution_order", "priority",
         "status", "retry_count"]))


SERIAL_CHAIN_OUTCOME_SQL = """
WITH c AS (
  SELECT *, coalesce(max(CASE WHEN status IN (3, 4) AND priority >= 2 THEN 1 ELSE 0 END)
           OVER (PARTITION BY alert_id ORDER BY execution_order NULLS LAST, run_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 1, false) AS blocked
  FROM action_runs WHERE execution_mode = 'SERIAL' AND alert_id IS NOT NULL
)
SELECT run_id, alert_id, blocked, coalesce(status IN (1, 2, 3, 4), false) AS ran,
       blocked AND coalesce(status IN (1, 2, 3, 4), false) AS violation,
       CAST(coalesce(retry_count, 0) + 1 AS INT) AS attempts
FROM c
"""


def plan_actions(fired: DataFrame, catalogue: DataFrame, sensors: DataFrame,
                 devices: DataFrame | None = None) -> DataFrame:
    """Field actions to run for fired rules.

    ``fired``: (alert_no, rule_def_id, sensor_id); ``catalogue``: the enabled
    actions of each rule (rule_def_id, action_code, action_type,
    execution_mode, execution_order, priority, target_zone or null).  The
    target is the action's own zone, else the zone of the alert's sensor.
    Actions are numbered in execution order per alert, with SERIAL and
    PARALLEL actions in separate groups.  With a device table (device_type,
    zone_code, enabled) each step carries the number of enabled devices of
    its type in the target zone, and a step without any is marked NO_DEVICE.
    """
    zone = sensors.select("sensor_id", F.col("zone_code").alias("sensor_zone"))
    plan = (fired.join(catalogue, "rule_def_id")
            .join(zone, "sensor_id", "left")
            .withColumn("target_zone",
                        F.coalesce("target_zone", "sensor_zone")))
    w = Window.partitionBy("alert_no", "execution_mode").orderBy(
        F.col("execution_order").asc_nulls_last(), "action_code")
    plan = plan.withColumn("step", F.row_number().over(w))
    if devices is not None:
        counts = (devices.where(F.col("enabled") == 1)
                  .groupBy(F.col("device_type").alias("action_type"),
                           F.col("zone_code").alias("target_zone"))
                  .agg(F.count(F.lit(1)).alias("devices")))
        plan = plan.join(counts, ["action_type", "target_zone"], "left")
    else:
        plan = plan.withColumn("devices", F.lit(None).cast("bigint"))
    status = F.when(F.col("devices").isNull() & F.lit(devices is not None),
                    F.lit("NO_DEVICE")).otherwise(F.lit("READY"))
    return plan.select("alert_no", "rule_def_id", "execution_mode", "step",
                       "action_code", "action_type", "priority", "target_zone",
                       "devices", status.alias("plan_status"))
