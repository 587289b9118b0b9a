"""Alert lifecycle: folding the action log into each alert's current state.

The lifecycle is a fixed chain PENDING(0) -> CONFIRMED(4) -> PROCESSING(1)
-> RECOVERED(5) -> CLOSED(6); each state accepts exactly one kind of action
(CONFIRM or ACKNOWLEDGE, then PROCESS, RECOVER, CLOSE).  Folding a log in
(created_at, action_id) order is therefore the same as finding, step by
step, the first accepted action after the previous applied one.  Each step
is a ``min`` aggregate per alert over one action type, so the fold needs no
per-alert collection and no sort of a whole alert's log; every action that
is not applied (and is not an escalation) is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.sources.tables import load

# The lifecycle chain: (accepted action types, status after the step, name).
LIFECYCLE_STEPS = (
    (("CONFIRM", "ACKNOWLEDGE"), 4, "confirm"),
    (("PROCESS",), 1, "process"),
    (("RECOVER",), 5, "recover"),
    (("CLOSE",), 6, "close"),
)


def applied_steps(actions: DataFrame) -> DataFrame:
    """Per alert_no, the applied action of each step (struct or null)."""
    # Log order is (created_at, action_id); repeated rows that share both
    # are ordered by operator and recovery time so the order is total.
    acts = actions.select(
        "alert_no", "action_type",
        F.struct("created_at", "action_id",
                 F.coalesce("operator", F.lit("")).alias("o"),
                 F.coalesce("recovery_time", "created_at").alias("r"))
        .alias("k"),
        F.struct("created_at", "action_id", "operator", "recovery_time")
        .alias("a"))
    result, after = None, None
    for types, _, name in LIFECYCLE_STEPS:
        cand = acts.where(F.col("action_type").isin(*types))
        if after is not None:
            cand = (cand.join(after, "alert_no")
                    .where(F.col("k") > F.col("_after")))
        step = cand.groupBy("alert_no").agg(
            F.min(F.struct("k", "a")).alias(name))
        result = step if result is None else result.join(step, "alert_no",
                                                          "left")
        after = step.select("alert_no", F.col(f"{name}.k").alias("_after"))
    return result


def fold_lifecycle(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Current lifecycle state of every alert from its action log."""
    steps = applied_steps(actions)
    counts = actions.groupBy("alert_no").agg(
        F.count_if(F.col("action_type") != "ESCALATE").alias("_acts"))
    j = (alerts.select("alert_no").join(steps, "alert_no", "left")
         .join(counts, "alert_no", "left"))
    status = (F.when(F.col("close").isNotNull(), 6)
              .when(F.col("recover").isNotNull(), 5)
              .when(F.col("process").isNotNull(), 1)
              .when(F.col("confirm").isNotNull(), 4).otherwise(0))
    applied = sum((F.col(n).isNotNull().cast("long")
                   for _, _, n in LIFECYCLE_STEPS), F.lit(0).cast("long"))
    return j.select(
        "alert_no", status.cast("int").alias("status"),
        F.col("confirm.a.operator").alias("confirmed_by"),
        F.col("confirm.a.created_at").alias("confirmed_at"),
        F.col("process.a.operator").alias("processing_by"),
        F.col("process.a.created_at").alias("processing_at"),
        F.coalesce(F.col("recover.a.recovery_time"),
                   F.col("recover.a.created_at")).alias("recovered_at"),
        F.col("close.a.operator").alias("closed_by"),
        F.col("close.a.created_at").alias("closed_at"),
        applied.alias("applied_count"),
        (F.coalesce(F.col("_acts"), F.lit(0)) - applied).cast("bigint")
        .alias("rejected_count"))


def rejected_actions(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Actions that were not applied, with a reason (unknown alerts too)."""
    steps = applied_steps(actions)
    applied_ids = steps.select(F.explode(F.array(*[
        F.col(f"{n}.k.action_id") for _, _, n in LIFECYCLE_STEPS]))
        .alias("action_id")).where(F.col("action_id").isNotNull())
    known = alerts.select("alert_no", F.lit(True).alias("_known"))
    return (actions.where(F.col("action_type") != "ESCALATE")
            .join(applied_ids, "action_id", "left_anti")
            .join(known, "alert_no", "left")
            .select("action_id", "alert_no", "action_type", "created_at",
                    F.when(F.col("_known").isNull(), F.lit("unknown_alert"))
                    .otherwise(F.lit("out_of_order")).alias("reason")))


def alert_lifecycle_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    return fold_lifecycle(
        load(spark, base_dir, "alerts", ["alert_no"]),
        load(spark, base_dir, "alert_actions",
             ["action_id", "alert_no", "action_type", "operator",
              "recovery_time", "created_at"]))


ALERT_LIFECYCLE_FOLD_SQL = """
WITH a AS (
  SELECT alert_no, action_type, operator, recovery_time, created_at,
         {'t': created_at, 'i': action_id, 'o': coalesce(operator, ''),
          'r': coalesce(recovery_time, created_at)} AS k
  FROM alert_actions
), c1 AS (
  SELECT alert_no, min(k) AS k, arg_min({'v': operator}, k).v AS op, arg_min(created_at, k) AS at
  FROM a WHERE action_type IN ('CONFIRM', 'ACKNOWLEDGE') GROUP BY alert_no
), c2 AS (
  SELECT a.alert_no, min(a.k) AS k, arg_min({'v': a.operator}, a.k).v AS op, arg_min(a.created_at, a.k) AS at
  FROM a JOIN c1 ON a.alert_no = c1.alert_no AND a.k > c1.k
  WHERE a.action_type = 'PROCESS' GROUP BY a.alert_no
), c3 AS (
  SELECT a.alert_no, min(a.k) AS k,
         arg_min(coalesce(a.recovery_time, a.created_at), a.k) AS at
  FROM a JOIN c2 ON a.alert_no = c2.alert_no AND a.k > c2.k
  WHERE a.action_type = 'RECOVER' GROUP BY a.alert_no
), c4 AS (
  SELECT a.alert_no, min(a.k) AS k, arg_min({'v': a.operator}, a.k).v AS op, arg_min(a.created_at, a.k) AS at
  FROM a JOIN c3 ON a.alert_no = c3.alert_no AND a.k > c3.k
  WHERE a.action_type = 'CLOSE' GROUP BY a.alert_no
), n AS (
  SELECT alert_no, count(*) FILTER (WHERE action_type <> 'ESCALATE') AS acts
  FROM alert_actions GROUP BY alert_no
)
SELECT al.alert_no,
       CASE WHEN c4.k IS NOT NULL THEN 6 WHEN c3.k IS NOT NULL THEN 5
            WHEN c2.k IS NOT NULL THEN 1 WHEN c1.k IS NOT NULL THEN 4 ELSE 0 END AS status,
       c1.op AS confirmed_by, c1.at AS confirmed_at, c2.op AS processing_by, c2.at AS processing_at,
       c3.at AS recovered_at, c4.op AS closed_by, c4.at AS closed_at,
       CAST((c1.k IS NOT NULL)::INT + (c2.k IS NOT NULL)::INT + (c3.k IS NOT NULL)::INT
            + (c4.k IS NOT NULL)::INT AS BIGINT) AS applied_count,
       CAST(coalesce(n.acts, 0) - ((c1.k IS NOT NULL)::INT + (c2.k IS NOT NULL)::INT
            + (c3.k IS NOT NULL)::INT + (c4.k IS NOT NULL)::INT) AS BIGINT) AS rejected_count
FROM alerts al LEFT JOIN c1 ON al.alert_no = c1.alert_no LEFT JOIN c2 ON al.alert_no = c2.alert_no
     LEFT JOIN c3 ON al.alert_no = c3.alert_no LEFT JOIN c4 ON al.alert_no = c4.alert_no
     LEFT JOIN n ON al.alert_no = n.alert_no
"""
