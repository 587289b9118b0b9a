"""Stream form of replay removal.

A replayed reading repeats (sensor, ts, value) with a new id and a later
store time.  On the stream, repeats that arrive while the event-time
watermark still covers the first copy are dropped by
``dropDuplicatesWithinWatermark``; the watermark width bounds the state.
The batch form (``history.dedup_readings``) keeps the earliest stored copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shaftwatch.streaming.runner import run_available_now, stream_table, write_batch


def dedup_stream(readings: DataFrame, lateness: str = "3 days") -> DataFrame:
    return (readings.withWatermark("ts", lateness)
            .dropDuplicatesWithinWatermark(["sensor_id", "ts", "value"]))


def dedup_stream_job(spark: SparkSession, readings_path: str, out_dir: str,
                     lateness: str = "3 days") -> None:
    stream = stream_table(spark, readings_path)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, "readings", batch_id)

    run_available_now(dedup_stream(stream, lateness),
                      os.path.join(out_dir, "_checkpoint"), on_batch)
