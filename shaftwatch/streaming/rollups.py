"""Medians of any period from per-minute summaries of the reading stream.

A summary is a mergeable quantile sketch of a sensor's values in one minute.
Longer periods merge the summaries, so raw readings are read only once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.session import run_folder
from shaftwatch.sources.tables import table_path
from shaftwatch.streaming.runner import latest_version, read_batches, run_available_now, stream_table, write_batch

#: Sketch size: the rank error stays near 0.5 %, and up to this many values are kept exactly.
SKETCH_SIZE = 1024
SUMMARIES = "sensor_id string, minute timestamp, readings long, sketch binary, batch_id long, day date"
PERIODS = ("HOUR", "DAY", "WEEK")


def minute_summaries(readings: DataFrame) -> DataFrame:
    """Number of readings and sketch of their values, per sensor and minute."""
    return (readings.groupBy("sensor_id", F.date_trunc("minute", "ts").alias("minute"))
            .agg(F.count("*").alias("readings"),
                 F.kll_sketch_agg_double(F.col("value").cast("double"), SKETCH_SIZE).alias("sketch")))


def merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.sum("readings").alias("readings"),
                                        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def summary_job(spark: SparkSession, readings_path: str, out_dir: str,
                max_files_per_trigger: int | None = None) -> None:
    """Keep one summary per sensor and minute as readings arrive, however late.

    A batch merges its readings into the summaries of the minutes that it
    touches and writes these anew under its own id, so a repeated batch counts
    nothing twice.  It reads only the days concerned.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = minute_summaries(batch).withColumn("day", F.to_date("minute")).persist()
        if batch_id > 0:
            days = [r.day for r in new.select("day").distinct().collect()]
            stored = (read_batches(spark, out_dir, "minutes", SUMMARIES)
                      .where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
                      .join(new.select("day", "sensor_id", "minute"), ["day", "sensor_id", "minute"], "left_semi"))
            before = latest_version(stored, ["sensor_id", "minute"])
            write_batch(merged(new.unionByName(before), "sensor_id", "minute", "day"), out_dir, "minutes", batch_id, ["day"])
        else:
            write_batch(new, out_dir, "minutes", batch_id, ["day"])
        new.unpersist()

    run_available_now(stream_table(spark, readings_path, max_files_per_trigger).select("sensor_id", "ts", "value"),
                      os.path.join(out_dir, "_checkpoint"), on_batch)


def period_medians(summaries: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Readings and median per sensor and period (any unit of ``date_trunc``), from summaries alone."""
    period = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "minute").alias("period_start"))
                                 for p in periods])).alias("p")
    rows = merged(summaries.select("sensor_id", "readings", "sketch", period)
                  .select("sensor_id", "readings", "sketch", "p.*"), "sensor_id", "period", "period_start")
    median = F.when(F.kll_sketch_get_n_double("sketch") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)))
    return rows.select("sensor_id", "period", "period_start", "readings", median.alias("median"))


def median_rollups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and number of readings of each sensor's hours, days and weeks."""
    out = run_folder(spark, "median_rollups")
    summary_job(spark, table_path(base_dir, "readings"), out)
    return period_medians(latest_version(read_batches(spark, out, "minutes", SUMMARIES), ["sensor_id", "minute"]))


#: The values between which each median may lie, 1 % of the ranks to either side.
MEDIAN_BOUNDS_SQL = """
WITH s AS (
  SELECT sensor_id, period, date_trunc(period, ts AT TIME ZONE 'UTC') AS period_start, list_sort(list(value::DOUBLE)) AS v
  FROM readings, (VALUES ('HOUR'), ('DAY'), ('WEEK')) p(period) GROUP BY ALL
)
SELECT sensor_id, period, period_start::TIMESTAMP AS period_start, len(v) AS readings,
       v[floor(0.49 * len(v))::INT + 1] AS least, v[ceil(0.51 * len(v))::INT] AS greatest
FROM s
"""
