"""Streaming form of per-sensor cleaning.

Each sensor keeps, in checkpointed state, its last 99 raw values and its
last smoothed value.  A micro-batch's readings of a
sensor are taken in (ts, reading_id) order; every reading gets the rolling
z-score quality over the state's values plus itself and the next smoothed
value, exactly as the batch job computes them when the rows arrive in order.
Readings of unknown sensors pass through with quality 0 and no smoothing.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from shaftwatch.streaming.runner import run_available_now, stream_table, write_batch

CLEAN_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("known", T.BooleanType()),
    T.StructField("quality", T.IntegerType()),
    T.StructField("smoothed", T.DoubleType()),
    T.StructField("location", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("zone_code", T.StringType()),
])

STATE_SCHEMA = T.StructType([
    T.StructField("recent", T.ArrayType(T.DoubleType())),
    T.StructField("smoothed", T.DoubleType()),
])


def _cleaner(window: int, min_rows: int, k: float, alpha: float):
    keep_prev = window - 1

    def fn(key, pdfs, state):
        pdf = pd.concat(list(pdfs), ignore_index=True)
        if pdf.empty:
            yield pdf.reindex(columns=CLEAN_SCHEMA.fieldNames())
            return
        pdf = pdf.sort_values(["ts", "reading_id"], kind="stable")
        x = pdf["value"].astype("float64").to_numpy()
        known = bool(pdf["known"].iloc[0])
        quality = np.zeros(len(pdf), dtype="int32")
        smoothed = np.full(len(pdf), np.nan)
        if known:
            if state.exists:
                recent, s = list(state.get[0] or []), state.get[1]
            else:
                recent, s = [], None
            for i, v in enumerate(x.tolist()):
                win = np.asarray(recent + [v])
                if len(win) < min_rows:
                    quality[i] = 1
                else:
                    sd = win.std(ddof=1)
                    sd = 1.0 if sd == 0 else sd
                    quality[i] = 1 if abs(v - win.mean()) / sd <= k else 0
                s = v if s is None else s + alpha * (v - s)
                smoothed[i] = s
                recent = (recent + [v])[-keep_prev:]
            state.update(([float(r) for r in recent], float(s)))
        pdf["value"] = x
        pdf["quality"] = quality
        pdf["smoothed"] = smoothed
        yield pdf.reindex(columns=CLEAN_SCHEMA.fieldNames())

    return fn


def cleaned_stream(readings: DataFrame, sensors: DataFrame, window: int = 100,
                   min_rows: int = 10, k: float = 3.0, alpha: float = 0.3
                   ) -> DataFrame:
    reg = sensors.select("sensor_id", F.col("location").alias("s_location"),
                         F.col("type").alias("sensor_type"), "unit",
                         "zone_code", F.lit(True).alias("known"))
    j = readings.join(reg, "sensor_id", "left").select(
        "reading_id", "sensor_id", "ts", F.col("value").cast("double"),
        F.coalesce("known", F.lit(False)).alias("known"),
        F.lit(0).alias("quality"), F.lit(None).cast("double").alias("smoothed"),
        F.when(F.col("known").isNotNull(),
               F.coalesce("location", "s_location"))
        .otherwise(F.col("location")).alias("location"),
        "sensor_type", "unit", "zone_code")
    return j.groupBy("sensor_id").applyInPandasWithState(
        _cleaner(window, min_rows, k, alpha), CLEAN_SCHEMA, STATE_SCHEMA,
        "append", GroupStateTimeout.NoTimeout)


def clean_stream_job(spark: SparkSession, readings_path: str,
                     sensors_path: str, out_dir: str) -> None:
    """Clean the reading stream continuously into the platform's stores.

    ``cleaned`` is the time series with every row, ``history`` leaves out
    unknown sensors, and ``processed`` holds the rows of good quality that
    alerting consumes.  A repeated batch replaces what it wrote before.
    """
    readings = stream_table(spark, readings_path).select(
        "reading_id", "sensor_id", "ts", "value", "location")
    sensors = spark.read.parquet(sensors_path)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch, out_dir, "cleaned", batch_id)
        dated = batch.withColumn("date", F.to_date("ts"))
        write_batch(dated.where("known"), out_dir, "history", batch_id, ["date"])
        write_batch(dated.where("quality = 1"), out_dir, "processed", batch_id, ["date"])
        batch.unpersist()

    run_available_now(cleaned_stream(readings, sensors),
                      os.path.join(out_dir, "_checkpoint"), on_batch)
