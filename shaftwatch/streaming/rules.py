"""Streaming forms of the reading-level rule engine and of sustained runs.

Rule engine: each sensor keeps, in checkpointed state, its last 99 readings
(time and exact decimal value) and its reading count.  A micro-batch's
readings of a sensor are taken in (ts, reading_id) order and evaluated like
the batch ``cleaning.rule_engine``: banded rules on the sensor's tiers, rate
rules over the state's readings plus the current one, and the
highest-salience match.

Sustained runs: each (sensor, rule) keeps the start of its open run; a
failing reading or a firing clears it, as in ``detection``'s batch job.
"""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from shaftwatch.plans.cleaning import BAND_RULES, RATE_RULES
from shaftwatch.streaming.runner import run_available_now, stream_table, write_batch

HIT_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("rule_code", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("salience", T.IntegerType()),
])

STATE_SCHEMA = T.StructType([
    T.StructField("times", T.ArrayType(T.LongType())),
    T.StructField("values", T.ArrayType(T.StringType())),
    T.StructField("count", T.LongType()),
])


def _engine(history_rows: int, bands, rates):
    keep = history_rows - 1
    step = Decimal("0.0001")

    def rate(times, values, now, v, window_s):
        pts = [(t, x) for t, x in zip(times, values)
               if t > now - window_s * 1_000_000]
        pts.append((now, v))
        if len(pts) < 2:
            return Decimal(0)
        secs = (now - pts[0][0]) // 1_000_000
        if secs == 0:
            return Decimal(0)
        return ((v - pts[0][1]) / Decimal(secs)).quantize(step, ROUND_HALF_UP)

    def fn(key, pdfs, state):
        pdf = pd.concat(list(pdfs), ignore_index=True)
        if pdf.empty:
            yield pd.DataFrame(columns=HIT_SCHEMA.fieldNames())
            return
        pdf = pdf.sort_values(["ts", "reading_id"], kind="stable")
        if state.exists:
            times, values, count = (list(state.get[0]), list(state.get[1]),
                                    int(state.get[2]))
            values = [Decimal(x) for x in values]
        else:
            times, values, count = [], [], 0
        naive = pd.to_datetime(pdf["ts"], utc=True).dt.tz_convert(None)
        t_us = naive.to_numpy().astype("datetime64[us]").astype("int64")
        out = []
        for i, row in enumerate(pdf.itertuples(index=False)):
            now, v = int(t_us[i]), Decimal(str(row.value))
            count += 1
            tiers = {"w": row.w, "a": row.a, "p": row.p}
            cands = []
            for stype, code, lo, hi, level, sal in bands:
                lo_v, hi_v = tiers[lo], (tiers[hi] if hi else None)
                if row.type != stype or lo_v is None or pd.isna(lo_v):
                    continue
                if hi is not None and (hi_v is None or pd.isna(hi_v)):
                    continue
                if v >= Decimal(str(lo_v)) and (hi is None
                                                 or v < Decimal(str(hi_v))):
                    cands.append((-sal, code, level))
            cache = {}
            for stype, code, window_s, lo, hi, min_rows, level, sal in rates:
                if row.type != stype or count < min_rows:
                    continue
                if window_s not in cache:
                    cache[window_s] = rate(times, values, now, v, window_s)
                r = cache[window_s]
                ok = True
                if lo is not None:
                    ok = ok and r >= Decimal(str(lo))
                if hi is not None:
                    ok = ok and (r < Decimal(str(hi)) if lo is not None
                                 else r <= Decimal(str(hi)))
                if ok:
                    cands.append((-sal, code, level))
            if cands:
                neg, code, level = min(cands)
                out.append((row.reading_id, row.sensor_id, row.ts, code, level,
                            -neg))
            times = (times + [now])[-keep:]
            values = (values + [v])[-keep:]
        state.update((times, [str(x) for x in values], count))
        yield pd.DataFrame(out, columns=HIT_SCHEMA.fieldNames())

    return fn


def rule_engine_stream(readings: DataFrame, sensors: DataFrame,
                       history_rows: int = 100) -> DataFrame:
    reg = sensors.select("sensor_id", "type",
                         F.col("warning_threshold").alias("w"),
                         F.col("alarm_threshold").alias("a"),
                         F.col("power_off_threshold").alias("p"))
    j = readings.select("reading_id", "sensor_id", "ts", "value").join(
        reg, "sensor_id")
    return j.groupBy("sensor_id").applyInPandasWithState(
        _engine(history_rows, BAND_RULES, RATE_RULES), HIT_SCHEMA,
        STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def rule_engine_stream_job(spark: SparkSession, readings_path: str,
                           sensors_path: str, out_dir: str) -> None:
    readings = stream_table(spark, readings_path)
    sensors = spark.read.parquet(sensors_path)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, "rule_hits", batch_id)

    run_available_now(rule_engine_stream(readings, sensors),
                      os.path.join(out_dir, "_checkpoint"), on_batch)


SUSTAINED_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("rule_id", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("run_start", T.TimestampType()),
    T.StructField("level", T.StringType()),
])

RUN_STATE_SCHEMA = T.StructType([T.StructField("start_us", T.LongType())])


def _sustained_state():
    def fn(key, pdfs, state):
        pdf = pd.concat(list(pdfs), ignore_index=True)
        if pdf.empty:
            yield pd.DataFrame(columns=SUSTAINED_SCHEMA.fieldNames())
            return
        pdf = pdf.sort_values(["ts", "reading_id"], kind="stable")
        start = state.get[0] if state.exists else None
        naive = pd.to_datetime(pdf["ts"], utc=True).dt.tz_convert(None)
        t_us = naive.to_numpy().astype("datetime64[us]").astype("int64")
        fired, starts = [], []
        for i, (holds, dur) in enumerate(zip(pdf["holds"], pdf["duration"])):
            now = int(t_us[i])
            if not holds:
                start = None
                continue
            if start is None:
                start = now
                continue
            if start <= now - float(dur) * 1_000_000:
                fired.append(i)
                starts.append(start)
                start = None
        if start is None:
            if state.exists:
                state.remove()
        else:
            state.update((int(start),))
        out = pdf.iloc[fired][["reading_id", "rule_id", "sensor_id", "ts",
                               "level"]].reset_index(drop=True)
        out["run_start"] = pd.to_datetime(starts, unit="us", utc=True)
        yield out.reindex(columns=SUSTAINED_SCHEMA.fieldNames())

    return fn


def sustained_stream(readings: DataFrame, sensors: DataFrame,
                     rules: DataFrame) -> DataFrame:
    """Rules with a duration on the reading stream; per (sensor, rule) the
    state is the start of the open run (none after a firing or a break)."""
    from shaftwatch.plans.detection import rules_in_scope
    typed = readings.select("reading_id", "sensor_id", "ts", "value").join(
        sensors.select("sensor_id", "type"), "sensor_id")
    timed = rules.where((F.col("enabled") == 1) & (F.col("duration") > 0))
    scoped = rules_in_scope(typed, timed).select(
        "reading_id", "rule_id", "sensor_id", "ts", "level", "duration",
        "holds")
    return scoped.groupBy("sensor_id", "rule_id").applyInPandasWithState(
        _sustained_state(), SUSTAINED_SCHEMA, RUN_STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)


def sustained_stream_job(spark: SparkSession, readings_path: str,
                         sensors_path: str, rules_path: str,
                         out_dir: str) -> None:
    readings = stream_table(spark, readings_path)
    sensors = spark.read.parquet(sensors_path)
    rules = spark.read.parquet(rules_path)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, "firings", batch_id)

    run_available_now(sustained_stream(readings, sensors, rules),
                      os.path.join(out_dir, "_checkpoint"), on_batch)
