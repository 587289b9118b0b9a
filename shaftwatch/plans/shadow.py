"""Device shadow documents: what each sensor should run with, what it reported,
and where the two differ, as JSON text."""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from shaftwatch.plans.devices import DESIRED_KEYS, SHADOW_PREFIX
from shaftwatch.sources.sinks import write_version
from shaftwatch.sources.tables import load


def plain_json(value: object) -> str:
    """Compact JSON with sorted keys and numbers in plain notation (0.8, 5)."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{plain_json(k)}:{plain_json(value[k])}" for k in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(plain_json, value)) + "]"
    if isinstance(value, Decimal):
        text = format(value, "f")
        text = text.rstrip("0").rstrip(".") if "." in text else text
        return "0" if text == "-0" else text
    return json.dumps(value, ensure_ascii=False)


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


@F.pandas_udf(MapType(StringType(), StringType()))
def _entries(payloads: pd.Series) -> pd.Series:
    """Each key of a JSON object with its value as JSON text; null for anything else."""
    def one(payload: str | None) -> dict | None:
        try:
            doc = json.loads(payload or "", parse_float=Decimal, parse_int=Decimal, parse_constant=_refuse)
        except (ValueError, RecursionError):
            return None
        return {k: plain_json(v) for k, v in doc.items()} if isinstance(doc, dict) else None
    return payloads.map(one)


def _document(entries: Column) -> Column:
    """JSON text of an array of (key, value), sorted by key."""
    text = F.transform(F.array_sort(entries), lambda e: F.concat(F.to_json(F.array(e["key"])), F.lit(":"), e["value"]))
    # to_json() quotes a key as part of an array, whose brackets go.
    text = F.transform(text, lambda t: F.regexp_replace(t, r'(?s)^\[(".*")\]:', "$1:"))
    return F.concat(F.lit("{"), F.array_join(text, ","), F.lit("}"))


def shadow_rows(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """sensor_id, desired, reported and delta of every registered sensor.

    reported holds every key that the sensor ever sent, at its latest value.
    delta holds the desired entries that it hasn't reported, or not as the same
    number.
    """
    latest = (messages.where(F.col("topic").startswith(SHADOW_PREFIX))
              .select(F.element_at(F.split("topic", "/"), -1).alias("sensor_id"), "ingest_ts", "msg_offset",
                      F.explode(_entries("payload")).alias("key", "value"))
              .groupBy("sensor_id", "key")
              .agg(F.max_by("value", F.struct("ingest_ts", "msg_offset")).alias("value")))
    reported = latest.groupBy("sensor_id").agg(F.collect_list(F.struct("key", "value")).alias("reported"))
    number = [F.col(c).cast("decimal(20,4)").cast("string") for c in DESIRED_KEYS.values()]  # always 4 places
    desired = F.filter(F.array(*[
        F.struct(F.lit(k).alias("key"), F.regexp_replace(n, r"\.?0+$", "").alias("value"))
        for k, n in zip(DESIRED_KEYS, number)]), lambda e: e["value"].isNotNull())
    none = F.array().cast("array<struct<key:string,value:string>>")
    rows = (sensors.join(reported, "sensor_id", "left")
            .select("sensor_id", desired.alias("desired"), F.coalesce("reported", none).alias("reported")))
    delta = F.filter("desired", lambda d: ~F.exists("reported", lambda r: (r["key"] == d["key"]) & F.coalesce(
        F.trim(r["value"], F.lit('"')).try_cast("double") == d["value"].cast("double"), F.lit(False))))
    return rows.withColumn("delta", delta).select(
        "sensor_id", *[_document(F.col(c)).alias(c) for c in ("desired", "reported", "delta")])


def shadow_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current shadow documents of all sensors."""
    return shadow_rows(load(spark, base_dir, "sensor_messages", ["topic", "payload", "ingest_ts", "msg_offset"]),
                       load(spark, base_dir, "sensors"))


def store_shadow_documents(spark: SparkSession, base_dir: str, folder: str) -> str:
    """Write the shadow table, one current row per sensor, as a new version below ``folder``."""
    return write_version(shadow_documents(spark, base_dir), folder)
