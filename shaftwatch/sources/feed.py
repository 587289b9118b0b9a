"""The raw device feed: topic routing and parsing of sensor-data messages.

Everything here is a pure DataFrame function, so the same code runs on a
batch read of the stored feed and inside a Structured Streaming query.
Parsing is JVM-side (``from_json`` with a corrupt-record column, ``try_*``
casts), so one bad message never fails a batch; it is quarantined with a
reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Topic prefixes of the feed and the route each one feeds (case-sensitive).
ROUTES = (
    ("mine/sensor/data/", "sensor_data"),
    ("mine/alarm/", "alarm"),
    ("mine/command/response/", "command_response"),
    ("mine/system/status/", "system_status"),
    ("mine/shadow/reported/", "shadow_reported"),
)

READING_PREFIX = "mine/sensor/data/"

# Reading payload fields; values are read as text and converted explicitly.
READING_SCHEMA = ("sensorId string, value string, timestamp string, "
                  "location string, unit string, sensorType string, "
                  "quality string, protocol string, gatewayId string, "
                  "edgeNodeId string, coordinatesX string, coordinatesY string, "
                  "coordinatesZ string, _corrupt string")


def route_of(topic: Column) -> Column:
    """Route name for a topic, or 'unmatched'."""
    expr = None
    for prefix, name in ROUTES:
        cond = topic.startswith(prefix)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(
            cond, F.lit(name))
    return expr.otherwise(F.lit("unmatched"))


def with_route(messages: DataFrame) -> DataFrame:
    return messages.withColumn("route", route_of(F.col("topic")))


def parse_payload(payload: Column) -> Column:
    """Reading payload as a struct; ``_corrupt`` is set for malformed text."""
    return F.from_json(payload, READING_SCHEMA,
                       {"mode": "PERMISSIVE",
                        "columnNameOfCorruptRecord": "_corrupt"})


def parse_readings(messages: DataFrame) -> DataFrame:
    """Parse sensor-data messages; adds ``reject_reason`` (null = accepted).

    Reasons: not_json (not a JSON object), no_value (value missing, null or
    not numeric), bad_timestamp (present but unparsable), no_sensor_id.
    """
    data = messages.where(F.col("topic").startswith(READING_PREFIX))
    p = parse_payload(F.col("payload"))
    is_object = F.trim(F.col("payload")).startswith("{")
    parsed = data.select("*", p.alias("p"))
    topic_id = F.element_at(F.split("topic", "/"), -1)
    sensor_id = F.coalesce(F.when(F.col("p.sensorId") != "", F.col("p.sensorId")),
                           F.when(topic_id != "", topic_id))
    value = F.col("p.value").try_cast("decimal(12,4)")
    parsed_ts = F.try_to_timestamp(F.col("p.timestamp"))
    ts = F.when(F.col("p.timestamp").isNull(), F.col("ingest_ts")).otherwise(
        parsed_ts)
    reason = (F.when(~F.coalesce(is_object, F.lit(False))
                     | F.col("p").isNull() | F.col("p._corrupt").isNotNull(),
                     F.lit("not_json"))
              .when(value.isNull(), F.lit("no_value"))
              .when(F.col("p.timestamp").isNotNull() & parsed_ts.isNull(),
                    F.lit("bad_timestamp"))
              .when(sensor_id.isNull(), F.lit("no_sensor_id")))
    delay = F.floor((F.unix_micros("ingest_ts") - F.unix_micros(ts))
                    / F.lit(1000)).cast("bigint")
    return parsed.select(
        "msg_offset", sensor_id.alias("sensor_id"), value.alias("value"),
        ts.alias("ts"),
        F.coalesce(F.col("p.quality").try_cast("int"), F.lit(1)).alias("quality"),
        F.col("p.location").alias("location"),
        F.col("p.sensorType").alias("sensor_type"),
        F.col("p.unit").alias("unit"), F.col("p.gatewayId").alias("gateway_id"),
        "ingest_ts", delay.alias("delay_ms"), reason.alias("reject_reason"),
        "topic", "payload")


READING_COLUMNS = ("msg_offset", "sensor_id", "value", "ts", "quality",
                   "location", "sensor_type", "unit", "gateway_id", "ingest_ts",
                   "delay_ms")


def accepted_readings(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull()).select(*READING_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "msg_offset", "topic", "payload", "ingest_ts", "reject_reason")
