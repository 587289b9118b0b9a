"""Maintenance and administration jobs: assignee selection for fault orders,
fault-order folding, maintenance history, the operation-log audit search,
register scaling of raw device values and the sensor import check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shaftwatch.functions.expr import all_of, ts
from shaftwatch.operators.ordering import top_rows
from shaftwatch.operators.sequence import sequence_index
from shaftwatch.sources.tables import load

# ------------------------------------------------------------- assignees

# Rule shapes matched for an order, as (zone, type, fault) with True = the
# rule names that field and False = the rule leaves it NULL (any).  These are
# the shapes the platform looks up; the two extra shapes below can be
# enabled with ``allow_all_shapes``.
ASSIGNEE_SHAPES = (
    (True, True, True),
    (True, True, False),
    (True, False, False),
    (False, True, False),
    (False, False, False),
)
EXTRA_ASSIGNEE_SHAPES = ((False, False, True), (False, True, True))


def _shape_key(zone: Column, stype: Column, fault: Column,
               shape: tuple[bool, bool, bool]) -> Column:
    z, t, f = shape
    return F.struct(
        (zone if z else F.lit("*")).alias("z"),
        (stype if t else F.lit("*")).alias("t"),
        (fault if f else F.lit("*")).alias("f"))


def best_assignees(orders: DataFrame, sensors: DataFrame, rules: DataFrame,
                   allow_all_shapes: bool = False) -> DataFrame:
    """The assignee rule with the highest score for every fault order.

    Score = 4 for a zone match + 2 for a sensor-type match + 1 for a
    fault-type match; ties go to the higher priority, then the lower rule id.
    Each order is expanded into the keys of the allowed shapes and joined to
    the (broadcast) rules on those keys, so no nested-loop join is needed.
    """
    shapes = ASSIGNEE_SHAPES + (EXTRA_ASSIGNEE_SHAPES if allow_all_shapes
                                else ())
    r = rules.where(F.col("enabled") == 1)
    rule_key = F.struct(F.coalesce("zone_code", F.lit("*")).alias("z"),
                        F.coalesce("sensor_type", F.lit("*")).alias("t"),
                        F.coalesce("fault_type", F.lit("*")).alias("f"))
    score = (F.when(F.col("zone_code").isNotNull(), 4).otherwise(0)
             + F.when(F.col("sensor_type").isNotNull(), 2).otherwise(0)
             + F.when(F.col("fault_type").isNotNull(), 1).otherwise(0))
    keyed = r.select(rule_key.alias("key"), F.col("rule_id"), "assignee",
                     F.coalesce("priority", F.lit(0)).alias("priority"),
                     score.alias("score"))
    o = orders.select("order_no", "sensor_id", "zone_code", "fault_type").join(
        sensors.select("sensor_id", F.col("type").alias("sensor_type")),
        "sensor_id", "left")
    expanded = o.select("*", F.explode(F.array(*[
        _shape_key(F.col("zone_code"), F.col("sensor_type"),
                   F.col("fault_type"), s) for s in shapes])).alias("key"))
    cands = expanded.join(F.broadcast(keyed), "key")
    best = cands.groupBy("order_no").agg(F.max_by(
        F.struct("rule_id", "assignee", "score"),
        F.struct("score", "priority", -F.col("rule_id"))).alias("b"))
    return (o.join(best, "order_no", "left")
            .select("order_no", "sensor_id", "zone_code", "sensor_type",
                    "fault_type", F.col("b.assignee").alias("assignee"),
                    F.col("b.rule_id").alias("rule_id"),
                    F.col("b.score").alias("score")))


# ----------------------------------------------------------- fault orders

def fold_fault_orders(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Current status of each order from its ASSIGN / RESOLVE / CLOSE events.

    The last event decides: assigned is 1 (in progress), resolved 2 (done),
    closed 3, and no event 0 (open).  So an order that is assigned again after
    its resolution is in progress again.  Of events at the same time the one
    further on in that order counts.  ``assignee`` is the last one named,
    ``resolved_at`` and ``closed_at`` are the last such times.
    ``resolved_offline`` marks OFFLINE orders that were resolved: their sensors
    return online.
    """
    stage = (F.when(F.col("event_type") == "ASSIGN", 1).when(F.col("event_type") == "RESOLVE", 2)
             .when(F.col("event_type") == "CLOSE", 3))
    e = events.withColumn("stage", stage).where("stage IS NOT NULL").groupBy("order_no").agg(
        F.max(F.struct("event_time", "stage")).alias("last"),
        F.max_by("assignee", F.when(F.col("stage") == 1, F.col("event_time"))).alias("assignee"),
        F.max(F.when(F.col("stage") == 2, F.col("event_time"))).alias("resolved_at"),
        F.max(F.when(F.col("stage") == 3, F.col("event_time"))).alias("closed_at"))
    return (orders.select("order_no", "sensor_id", "fault_type").join(e, "order_no", "left")
            .select("order_no", "sensor_id", "fault_type", F.coalesce("last.stage", F.lit(0)).alias("status"), "assignee",
                    "resolved_at", "closed_at",
                    ((F.col("fault_type") == "OFFLINE") & F.col("resolved_at").isNotNull()).alias("resolved_offline")))


def sensors_back_online(folded: DataFrame, sensors: DataFrame) -> DataFrame:
    """Registry with sensors of resolved OFFLINE orders set online (1)."""
    back = (folded.where("resolved_offline").groupBy("sensor_id")
            .agg(F.max("resolved_at").alias("_back_at")))
    j = sensors.join(back, "sensor_id", "left")
    return j.withColumn("status", F.when(F.col("_back_at").isNotNull(),
                                         F.lit(1).cast(sensors.schema["status"]
                                                       .dataType))
                        .otherwise(F.col("status"))).drop("_back_at")


def repair_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed maintenance per sensor, newest first, with repair hours.

    Completed fault orders (done or closed, with a resolution time) are the
    maintenance records; the repair time of a record is the time from the
    fault to its resolution and the sensor total sums those hours.
    """
    orders = load(spark, base_dir, "fault_orders")
    done = orders.where(F.col("status").isin(2, 3)
                        & F.col("resolution_time").isNotNull())
    hours = ((F.unix_micros("resolution_time") - F.unix_micros("fault_time"))
             .cast("double") / 3.6e9)
    w = Window.partitionBy("sensor_id")
    return done.select(
        "sensor_id", "order_no", "fault_type", "fault_level", "fault_time",
        "resolution_time", "assignee", hours.alias("repair_hours"),
        F.row_number().over(w.orderBy(F.col("resolution_time").desc(),
                                      F.col("order_id").desc()))
        .alias("seq"),
        F.sum(hours).over(w).alias("total_repair_hours"))


# ----------------------------------------------------------- audit search

def operation_audit(spark: SparkSession, base_dir: str,
                    user: str | None = None, op_type: str | None = None,
                    module: str | None = None,
                    start: str | None = "2025-09-01 00:00:00",
                    end: str | None = "2025-11-03 00:00:00",
                    page: int = 1, size: int = 20,
                    cut: int = 2000) -> DataFrame:
    """Operation-log search, newest first, paged, long values cut.

    The alert handling log is the operation log of the monitoring desk:
    user = operator, type = action, module = ALERT, value = the measures
    text.  Filters are substring (user) and exact (type, module) matches and
    an inclusive time range; values longer than ``cut`` characters are cut
    and end in '...'.
    """
    log = load(spark, base_dir, "alert_actions",
               ["action_id", "alert_no", "action_type", "operator",
                "operator_role", "measures", "created_at"]).select(
        "action_id", F.col("operator").alias("username"),
        F.col("action_type").alias("operation_type"),
        F.lit("ALERT").alias("operation_module"), "alert_no",
        F.col("measures").alias("new_value"), "created_at")
    conds = []
    if user is not None:
        conds.append(F.col("username").contains(user))
    if op_type is not None:
        conds.append(F.col("operation_type") == op_type)
    if module is not None:
        conds.append(F.col("operation_module") == module)
    if start is not None:
        conds.append(F.col("created_at") >= ts(start))
    if end is not None:
        conds.append(F.col("created_at") <= ts(end))
    cut_value = F.when(F.length("new_value") > cut,
                       F.concat(F.substring("new_value", 1, cut), F.lit("...")))\
        .otherwise(F.col("new_value"))
    rows = top_rows(log.where(all_of(conds)),
                    [F.col("created_at").desc(), F.col("action_id").desc()],
                    size, skip=(page - 1) * size)
    return rows.select("position", "action_id", "username", "operation_type",
                       "operation_module", "alert_no",
                       cut_value.alias("new_value"), "created_at")


def first_forwarded_address(header: Column) -> Column:
    """First address of a comma-separated forwarded-for list, trimmed."""
    return F.trim(F.split(header, ",")[0])


# -------------------------------------------------------- register scaling

# Device register profiles per sensor type: model, scale of the raw register
# value, valid range [minimum, maximum] and unit.
REGISTER_PROFILES = (
    ("GAS", "GJC4", 0.001, 0.0, 4.0, "% CH4"),
    ("DUST", "GCG1000", 0.01, 0.0, 1000.0, "mg/m³"),
    ("CO", "GTH500", 0.1, 0.0, 500.0, "ppm"),
    ("TEMPERATURE", "GWD100", 0.01, -5.0, 100.0, "℃"),
    ("WIND", "GFY15", 0.001, 0.0, 15.0, "m/s"),
)


def register_profiles(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        list(REGISTER_PROFILES),
        "sensor_type string, model string, scale double, minimum double, "
        "maximum double, unit string")


def scale_registers(raw: DataFrame, profiles: DataFrame) -> DataFrame:
    """Engineering value = raw register value x scale of the sensor model,
    flagged when outside the model's [minimum, maximum]; unit attached.
    ``raw`` needs sensor_id, sensor_type and raw_value."""
    j = raw.join(F.broadcast(profiles), "sensor_type", "left")
    value = (F.col("raw_value").cast("decimal(20,0)")
             * F.col("scale").cast("decimal(10,4)")).cast("decimal(12,4)")
    return j.select(
        "*", value.alias("value"),
        (F.col("scale").isNotNull()
         & ((value < F.col("minimum")) | (value > F.col("maximum"))))
        .alias("out_of_range"))


# ----------------------------------------------------------- sensor import

def import_sensors(sheet: DataFrame, existing: DataFrame) -> DataFrame:
    """Check an uploaded sensor sheet against the registry.

    Rows without an id are skipped ('empty_id'), ids already registered are
    skipped ('exists'), an id repeated in the sheet keeps its first row
    ('duplicate' for the rest).  Accepted rows get defaults: sampling
    interval 1 and status 1 (online).  ``sheet`` needs row_no (file order).
    """
    sid = F.trim(F.col("sensor_id"))
    firsts = (sheet.where(sid != "").groupBy(sid.alias("_sid"))
              .agg(F.min("row_no").alias("_first")))
    known = existing.select(F.col("sensor_id").alias("_known_id")).distinct()
    j = (sheet.join(firsts, sid == F.col("_sid"), "left")
         .join(known, sid == F.col("_known_id"), "left"))
    reason = (F.when(F.col("sensor_id").isNull() | (sid == ""),
                     F.lit("empty_id"))
              .when(F.col("_known_id").isNotNull(), F.lit("exists"))
              .when(F.col("row_no") != F.col("_first"), F.lit("duplicate")))
    return j.select(
        "row_no", sid.alias("sensor_id"), "name", "type", "location",
        F.coalesce(F.col("sampling_interval"), F.lit(1)).alias(
            "sampling_interval"),
        F.coalesce(F.col("status"), F.lit(1)).alias("status"),
        reason.alias("skip_reason"), reason.isNull().alias("accepted"))


REPAIR_HISTORY_SQL = """
SELECT sensor_id, order_no, fault_type, fault_level, fault_time, resolution_time, assignee,
       epoch_us(resolution_time - fault_time) / 3.6e9 AS repair_hours,
       row_number() OVER (PARTITION BY sensor_id ORDER BY resolution_time DESC, order_id DESC) AS seq,
       sum(epoch_us(resolution_time - fault_time) / 3.6e9) OVER (PARTITION BY sensor_id) AS total_repair_hours
FROM fault_orders WHERE status IN (2, 3) AND resolution_time IS NOT NULL
"""

OPERATION_AUDIT_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC, action_id DESC) AS position,
         action_id, operator AS username, action_type AS operation_type,
         'ALERT' AS operation_module, alert_no,
         CASE WHEN length(measures) > 2000 THEN substr(measures, 1, 2000) || '...'
              ELSE measures END AS new_value,
         created_at
  FROM alert_actions
  WHERE created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00'
    AND created_at <= TIMESTAMPTZ '2025-11-03 00:00:00+00')
WHERE position <= 20
"""


# ------------------------------------------------------------ reliability

def sensor_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Faults, repair time and maintenance cost per sensor type and protocol.

    Orders and records are summed per sensor before they meet the registry,
    so they don't multiply each other.
    """
    sensors = load(spark, base_dir, "sensors", ["sensor_id", "type", "protocol"])
    hours = (F.unix_micros("resolution_time") - F.unix_micros("fault_time")) / 3.6e9
    faults = (load(spark, base_dir, "fault_orders", ["sensor_id", "fault_time", "resolution_time"])
              .groupBy("sensor_id").agg(F.count("*").alias("faults"), F.sum(hours).alias("hours"),
                                        F.count(hours).alias("repaired")))
    costs = (load(spark, base_dir, "maintenance_records", ["sensor_id", "cost"])
             .groupBy("sensor_id").agg(F.sum("cost").alias("cost")))
    cost = F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(20,2)")
    repaired = F.sum("repaired")
    return (sensors.join(faults, "sensor_id", "left").join(costs, "sensor_id", "left")
            .groupBy("type", "protocol")
            .agg(F.count("*").alias("sensors"), F.coalesce(F.sum("faults"), F.lit(0)).alias("faults"),
                 (F.sum("hours") / F.when(repaired > 0, repaired)).alias("mean_repair_hours"),
                 cost.alias("maintenance_cost"))
            .withColumn("cost_per_sensor", F.col("maintenance_cost").cast("double") / F.col("sensors")))


def maintenance_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintenance done on each sensor, newest first, with the sensor's total cost.

    Records are numbered day by day, so no task holds all records of a sensor.
    """
    # A struct also joins records without a sensor.
    records = load(spark, base_dir, "maintenance_records").withColumn("_sensor", F.struct("sensor_id"))
    total = F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(20,2)")
    day = F.coalesce(F.to_date("maintenance_time"), F.lit("0001-01-01").cast("date"))
    numbered = sequence_index(records, ["_sensor"], [F.desc("maintenance_time"), F.desc("maintenance_id")],
                              day, descending=True)
    return numbered.join(records.groupBy("_sensor").agg(total.alias("total_cost")), "_sensor").select(
        "sensor_id", (F.col("seq") + 1).cast("int").alias("seq"), "maintenance_id", "maintenance_type",
        "maintenance_time", "person", "content", "replaced_parts", "cost", "result", "total_cost")
