"""Live forms of alert handling, escalation and device settings.

Each job is a state machine per alert or sensor over events in time order (see
``ordered``): the step functions hold the rules, Spark deals out the keys and
keeps state, buffers and timers in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shaftwatch.session import run_folder
from shaftwatch.sources.tables import load, table_path
from shaftwatch.streaming.ordered import advance_clock, clock, in_order, run_in_order
from shaftwatch.streaming.runner import read_batches, stream_table, write_batch

AS_OF = "2025-11-03 00:00:00"
#: A time after all events, for a stream that has ended.
END = "2100-01-01 00:00:00"
#: Alerts are many and have few events each, so they share buffers and timers.
ALERT_GROUPS = 1024


def _us(column: str) -> Column:
    return F.unix_micros(column).alias("us")


# ------------------------------------------------------------ alert handling

#: What an action needs and what it leads to.
TRANSITIONS = {
    "CONFIRM": ("PENDING", "CONFIRMED"), "ACKNOWLEDGE": ("PENDING", "CONFIRMED"),
    "PROCESS": ("CONFIRMED", "PROCESSING"), "RECOVER": ("PROCESSING", "RECOVERED"), "CLOSE": ("RECOVERED", "CLOSED"),
}
JUDGED = ("action_id long, alert_no string, from_status string, to_status string, refusal string, "
          "seconds_in_state long, us long")
_judged = Row("action_id", "alert_no", "from_status", "to_status", "refusal", "seconds_in_state", "us")


def judge_action(state: tuple | None, event: Row) -> tuple[tuple, Iterable[Row]]:
    """Apply one action to an alert; state: status (null while the alert is unknown) and since when."""
    status, since = state or (None, None)
    if event.action is None:  # the alert itself; of several with the number the earliest counts
        times = [t for t in (since, event.created) if t is not None]
        return ("PENDING", min(times, default=None)), ()
    if status is None:
        return (status, since), [_judged(event.id, event.alert_no, None, None, "UNKNOWN_ALERT", None, event.us)]
    needed, reached = TRANSITIONS.get(event.action, (None, None))
    if status != needed:
        return (status, since), [_judged(event.id, event.alert_no, status, status, "WRONG_STATE", None, event.us)]
    lasted = None if since is None else (event.us - since) // 1_000_000
    return (reached, event.us), [_judged(event.id, event.alert_no, status, reached, None, lasted, event.us)]


def lifecycle_job(spark: SparkSession, alerts_path: str, actions_path: str, out_dir: str,
                  max_files_per_trigger: int | None = None, lateness: str = "3 days") -> None:
    """Judge each handling action in time order as the feed of actions arrives.

    ``judged`` gets every action with the change it makes, ``refused`` those
    that make none, and ``status`` the state that each touched alert is in
    after the batch; ``alert_states`` reads it.
    """
    alerts = stream_table(spark, alerts_path, max_files_per_trigger).select(
        "alert_no", F.coalesce("created_at", "first_alert_time").alias("at"), F.lit(0).cast("long").alias("us"),
        F.lit(None).cast("string").alias("action"), F.col("alert_id").alias("id"), F.unix_micros("created_at")
        .alias("created"))
    actions = stream_table(spark, actions_path, max_files_per_trigger).where("action_type <> 'ESCALATE'").select(
        "alert_no", F.col("created_at").alias("at"), _us("created_at"), F.col("action_type").alias("action"),
        F.col("action_id").alias("id"))
    events = (alerts.unionByName(actions, allowMissingColumns=True)
              .unionByName(clock(spark, out_dir, "alert_no"), allowMissingColumns=True))
    judged = in_order(events, "alert_no", ["us", "id"], judge_action, "status string, since long", JUDGED, lateness,
                      ALERT_GROUPS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, out_dir, "judged", batch_id)
        write_batch(batch.where("refusal IS NOT NULL"), out_dir, "refused", batch_id)
        last = F.max_by(F.struct("to_status", "us"), F.struct("us", "action_id")).alias("last")
        write_batch(batch.where("to_status IS NOT NULL").groupBy("alert_no").agg(last)
                    .select("alert_no", F.col("last.to_status").alias("status"), F.timestamp_micros("last.us")
                            .alias("changed_at")), out_dir, "status", batch_id)
        batch.unpersist()

    run_in_order(judged, out_dir, on_batch)


def alert_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current status of each alert that the lifecycle job has seen an action for."""
    rows = read_batches(spark, out_dir, "status", "alert_no string, status string, changed_at timestamp, batch_id long")
    return (rows.groupBy("alert_no").agg(F.max_by(F.struct("status", "changed_at"), "batch_id").alias("s"))
            .select("alert_no", "s.*"))


def live_alert_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every handling action with the state change it makes or the reason why it makes none."""
    out = run_folder(spark, "live_alert_lifecycle")
    for time in (None, END):
        if time:
            advance_clock(spark, out, time)
        lifecycle_job(spark, table_path(base_dir, "alerts"), table_path(base_dir, "alert_actions"), out)
    return read_batches(spark, out, "judged", JUDGED).drop("us", "batch_id")


# ---------------------------------------------------------------- escalation

LEVELS = ["DUTY", "SHIFT_LEADER", "MINE_MANAGER"]
ESCALATED = "alert_id long, alert_no string, from_level string, to_level string, us long"
_escalated = Row("alert_id", "alert_no", "from_level", "to_level", "us")


def escalate_if_open(state: tuple | None, event: Row) -> tuple[tuple, Iterable[Row]]:
    """A level (1 or 2) falls due, or the alert is confirmed (level 0); state: whether it is confirmed."""
    confirmed = bool(state and state[0])
    if event.level == 0 or confirmed:
        return (True,), ()
    return (False,), [_escalated(event.id, event.alert_no, LEVELS[event.level - 1], LEVELS[event.level], event.us)]


def live_escalation_job(spark: SparkSession, alerts_path: str, actions_path: str, out_dir: str,
                        timeout_minutes: int = 2, as_of: str | None = None,
                        max_files_per_trigger: int | None = None, lateness: str = "3 days") -> None:
    """Escalate each unconfirmed alert at its own due time instead of reading all alerts every turn.

    An alert waits in the state store with a timer for each level.  A
    confirmation from before the due time cancels it, also one that arrives
    within ``lateness`` after it.  Outputs: ``escalations`` (the log),
    ``levels`` (the alerts' new level and escalation time) and
    ``notifications`` (whom to tell).
    """
    due = F.explode(F.array(*[F.struct(
        F.lit(i).alias("level"), (F.col("created_at") + F.make_dt_interval(mins=F.lit(i * timeout_minutes))).alias("at"))
        for i in (1, 2)])).alias("due")
    alerts = (stream_table(spark, alerts_path, max_files_per_trigger).where("created_at IS NOT NULL")
              .select("alert_no", F.col("alert_id").alias("id"), due).select("alert_no", "id", "due.*"))
    confirmed = (stream_table(spark, actions_path, max_files_per_trigger)
                 .where("action_type IN ('CONFIRM', 'ACKNOWLEDGE')")
                 .select("alert_no", F.col("action_id").alias("id"), F.lit(0).alias("level"), F.col("created_at").alias("at")))
    events = alerts.unionByName(confirmed)
    if as_of:
        events = events.where(F.col("at") <= F.to_timestamp(F.lit(as_of)))
    events = (events.withColumn("us", F.unix_micros("at"))
              .unionByName(clock(spark, out_dir, "alert_no"), allowMissingColumns=True))
    found = in_order(events, "alert_no", ["us", "level", "id"], escalate_if_open, "confirmed boolean", ESCALATED, lateness,
                     ALERT_GROUPS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("escalated_at", F.timestamp_micros("us")).drop("us").persist()
        if not batch.isEmpty():
            write_batch(batch, out_dir, "escalations", batch_id)
            write_batch(batch.groupBy("alert_id").agg(F.max_by(F.struct("to_level", "escalated_at"), "escalated_at")
                                                      .alias("last"))
                        .select("alert_id", F.col("last.to_level").alias("escalation_level"),
                                F.col("last.escalated_at").alias("escalation_time")), out_dir, "levels", batch_id)
            write_batch(batch.select("alert_no", F.col("to_level").alias("recipient"), "escalated_at"),
                        out_dir, "notifications", batch_id)
        batch.unpersist()

    run_in_order(found, out_dir, on_batch)


def live_alert_escalation(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Escalations of all unconfirmed alerts up to ``as_of``, each at its due time."""
    out = run_folder(spark, "live_alert_escalation")
    for time in (None, END):
        if time:
            advance_clock(spark, out, time)
        live_escalation_job(spark, table_path(base_dir, "alerts"), table_path(base_dir, "alert_actions"), out, as_of=as_of)
    return read_batches(spark, out, "escalations", "alert_id long, alert_no string, from_level string, to_level string, "
                        "escalated_at timestamp, batch_id long").drop("batch_id")


# ------------------------------------------------------------- device shadow

#: Settings that a threshold change can ask for, by its type.
SETTINGS = {"WARNING": "warningThreshold", "ALARM": "alarmThreshold", "POWER_OFF": "powerOffThreshold"}
#: request_id is the change that asked for the desired value. Stored values can have more digits than their type.
DIFFERING = ("source string, event_id long, setting string, sensor_id string, desired decimal(18,4), reported double, "
             "request_id long, us long")
_differing = Row("source", "event_id", "setting", "sensor_id", "desired", "reported", "request_id", "us")
_NUMBERS = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def compare_settings(state: tuple | None, event: Row) -> tuple[tuple, Iterable[Row]]:
    """Apply a report or a change; state: desired and reported value of each setting, then who asked for the desired one."""
    count = len(SETTINGS)
    state, out = list(state or [None] * 3 * count), []
    for i, name in enumerate(SETTINGS.values()):
        if not event.carries >> i & 1:
            continue
        state[i + (count if event.source == "REPORT" else 0)] = event[f"value{i}"]
        if event.source == "CHANGE":
            state[i + 2 * count] = event.event_id
        desired, reported = state[i], state[i + count]
        if desired is not None and desired != reported:
            out.append((name, desired, reported, state[i + 2 * count]))
    return tuple(state), [_differing(event.source, event.event_id, name, event.sensor_id, _decimal(desired), reported,
                                     request, event.us) for name, desired, reported, request in out]


def _decimal(value: float):
    from decimal import Decimal
    return Decimal(repr(value)).quantize(Decimal("0.0001"))


def shadow_job(spark: SparkSession, messages_path: str, requests_path: str, out_dir: str,
               max_files_per_trigger: int | None = None, lateness: str = "3 days") -> None:
    """Hold each device's reported settings against the desired ones, at every report and approved change.

    ``differences`` gets what differs after each event.  ``commands`` gets each
    newly desired setting, for the device to take over.
    """
    document = F.try_parse_json("payload")
    fields = [F.variant_get("document", f"$.{name}", "variant") for name in SETTINGS.values()]
    reports = (stream_table(spark, messages_path, max_files_per_trigger)
               .where(F.startswith("topic", F.lit("mine/shadow/reported/"))).withColumn("document", document)
               .where(F.startswith(F.schema_of_variant("document"), F.lit("OBJECT")))
               .select(F.substring_index("topic", "/", -1).alias("sensor_id"), F.col("ingest_ts").alias("at"),
                       F.lit("REPORT").alias("source"), F.lit(1).alias("turn"), F.col("msg_offset").alias("event_id"),
                       sum(F.when(f.isNotNull(), F.lit(1 << i)).otherwise(0) for i, f in enumerate(fields)).alias("carries"),
                       *[F.when(F.schema_of_variant(f).rlike(_NUMBERS),
                                F.try_variant_get("document", f"$.{name}", "double")).alias(f"value{i}")
                         for i, (f, name) in enumerate(zip(fields, SETTINGS.values()))])
               .where("carries > 0"))
    kind = F.array_position(F.array(*[F.lit(t) for t in SETTINGS]), F.col("threshold_type")).cast("int") - 1
    changes = (stream_table(spark, requests_path, max_files_per_trigger)
               .where("status = 1 AND approved_at IS NOT NULL").where(F.col("threshold_type").isin(*SETTINGS))
               .select("sensor_id", F.col("approved_at").alias("at"), F.lit("CHANGE").alias("source"), F.lit(0).alias("turn"),
                       F.col("request_id").alias("event_id"), F.expr("1").alias("one"), kind.alias("kind"), "new_value")
               .select("sensor_id", "at", "source", "turn", "event_id",
                       F.element_at(F.array(*[F.lit(1 << i) for i in range(len(SETTINGS))]), F.col("kind") + 1).alias("carries"),
                       *[F.when(F.col("kind") == i, F.col("new_value").cast("double")).alias(f"value{i}")
                         for i in range(len(SETTINGS))]))
    events = (reports.unionByName(changes).withColumn("us", F.unix_micros("at"))
              .unionByName(clock(spark, out_dir, "sensor_id"), allowMissingColumns=True))
    state = ", ".join(f"{part}{i} {kind}" for part, kind in (("desired", "double"), ("reported", "double"),
                                                             ("request", "long")) for i in range(len(SETTINGS)))
    found = in_order(events, "sensor_id", ["us", "turn", "event_id"], compare_settings, state, DIFFERING, lateness)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, out_dir, "differences", batch_id)
        write_batch(batch.where("source = 'CHANGE'").select("sensor_id", "setting", "desired"), out_dir, "commands", batch_id)
        batch.unpersist()

    run_in_order(found, out_dir, on_batch)


def live_device_shadow(spark: SparkSession, base_dir: str) -> DataFrame:
    """What differs between desired and reported settings after each report or approved change."""
    out = run_folder(spark, "live_device_shadow")
    for time in (None, END):
        if time:
            advance_clock(spark, out, time)
        shadow_job(spark, table_path(base_dir, "sensor_messages"), table_path(base_dir, "threshold_requests"), out)
    # The requests give the desired values as they are stored, in their own type.
    asked = (load(spark, base_dir, "threshold_requests", ["request_id", "new_value"]).distinct()
             .withColumn("desired", F.col("new_value").cast("decimal(18,4)")))
    return (read_batches(spark, out, "differences", DIFFERING).join(asked, ["request_id", "desired"])
            .select("source", "event_id", "setting", "sensor_id", F.col("new_value").alias("desired"), "reported"))
