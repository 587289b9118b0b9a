"""Operations monitoring of the feed: data-delay alarm with hysteresis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.operators.folds import cooldown_flags
from shaftwatch.operators.scan import previous_row, running_last
from shaftwatch.sources.feed import READING_PREFIX, parse_payload
from shaftwatch.sources.tables import load


def message_delays(messages: DataFrame) -> DataFrame:
    """Sensor-data messages with a parsable timestamp and their delay (ms)."""
    p = parse_payload(F.col("payload"))
    parsed = (messages.where(F.col("topic").startswith(READING_PREFIX))
              .select("msg_offset", "ingest_ts", "payload", p.alias("p")))
    ts = F.try_to_timestamp(F.col("p.timestamp"))
    ok = (F.trim("payload").startswith("{") & F.col("p").isNotNull()
          & F.col("p._corrupt").isNull() & ts.isNotNull())
    return parsed.where(ok).select(
        "msg_offset", "ingest_ts",
        F.floor((F.unix_micros("ingest_ts") - F.unix_micros(ts)) / F.lit(1000))
        .cast("bigint").alias("delay_ms"))


def delay_alarm_changes(delays: DataFrame, raise_ms: int = 5000,
                        clear_ms: int | None = None,
                        spacing_seconds: float = 300.0) -> DataFrame:
    """RAISE/CLEAR changes of a latched delay alarm, with notification flags.

    The latch is the last non-null signal so far (1 above ``raise_ms``, 0 at
    or below ``clear_ms``), carried over the whole feed in (ingest_ts,
    msg_offset) order by a chunked running ``last``; a change is a row whose
    latch differs from the one before it (the alarm starts cleared).
    Notifications are spaced by a greedy cooldown over the changes; a change
    that is not notified still flips the state.
    """
    clear_ms = raise_ms // 2 if clear_ms is None else clear_ms
    sig = (F.when(F.col("delay_ms") > raise_ms, F.lit(1))
           .when(F.col("delay_ms") <= clear_ms, F.lit(0)))
    marked = delays.withColumn("_sig", sig)
    # One sequence for the whole feed: minute chunks keep each window task
    # to a minute of messages; the carried summary has one row per minute.
    minute = F.date_trunc("minute", "ingest_ts")
    order = ["ingest_ts", "msg_offset"]
    both = running_last(marked, [], minute, order, ["_sig"], suffix="_after",
                        before_suffix="_before")
    now = F.coalesce(F.col("_sig_after"), F.lit(0))
    before = F.coalesce(F.col("_sig_before"), F.lit(0))
    changes = both.where(now != before).select(
        "msg_offset", "ingest_ts",
        F.when(now == 1, F.lit("RAISE")).otherwise(F.lit("CLEAR")).alias("event"),
        "delay_ms")
    flagged = cooldown_flags(changes, [], "ingest_ts", "msg_offset",
                             spacing_seconds, flag="notified")
    return flagged.select("msg_offset", "ingest_ts", "event", "delay_ms",
                          "notified")


def feed_delay_alarm(spark: SparkSession, base_dir: str) -> DataFrame:
    messages = load(spark, base_dir, "sensor_messages",
                    ["msg_offset", "topic", "payload", "ingest_ts"])
    return delay_alarm_changes(message_delays(messages))


GATEWAY_STATUS_PREFIX = "mine/system/status/"


def duration_text(minutes: Column) -> Column:
    """Minutes as text: "2 h 5 min", below one hour "5 min"."""
    rest = F.concat((minutes % 60).cast("string"), F.lit(" min"))
    return F.when(minutes < 60, rest).otherwise(
        F.concat(F.floor(minutes / 60).cast("string"), F.lit(" h "), rest))


def gateway_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which a gateway reported itself offline, by event time.

    Messages that repeat the gateway's last status drop out first; in what is
    left an outage is an OFFLINE message, and its end the ONLINE one after it.
    """
    messages = load(spark, base_dir, "sensor_messages", ["msg_offset", "topic", "payload", "ingest_ts"])
    doc = F.from_json("payload", "status string, timestamp string")
    status = (messages.where(F.col("topic").startswith(GATEWAY_STATUS_PREFIX))
              .select("msg_offset", F.substring("topic", len(GATEWAY_STATUS_PREFIX) + 1, 1 << 20).alias("gateway"),
                      F.col("ingest_ts"), F.trim("payload").startswith("{").alias("is_object"), doc.alias("doc"))
              .where((F.col("gateway") != "") & F.col("is_object") & F.col("doc.status").isin("ONLINE", "OFFLINE"))
              .select("msg_offset", "gateway", F.col("doc.status").alias("status"), F.coalesce(
                  F.try_to_timestamp(F.col("doc.timestamp")), "ingest_ts").alias("at")))
    keys, order, day = ["gateway"], ["at", "msg_offset"], F.date_trunc("day", "at")
    changes = (previous_row(status, keys, day, order, ["status"])
               .where(F.coalesce(F.col("prev_status") != F.col("status"), F.lit(True))).drop("prev_status"))
    ends = (previous_row(changes, keys, day, order, ["msg_offset"]).where("status = 'ONLINE'")
            .select(F.col("prev_msg_offset").alias("first_offset"), F.col("at").alias("end_ts")))
    minutes = F.floor((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(60_000_000)).cast("long")
    return (changes.where("status = 'OFFLINE'")
            .select(F.col("msg_offset").alias("first_offset"), "gateway", F.col("at").alias("start_ts"))
            .join(ends, "first_offset", "left").withColumn("minutes", minutes)
            .withColumn("duration", duration_text(F.col("minutes"))))
