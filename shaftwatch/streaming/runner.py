"""Running Structured Streaming jobs with idempotent, restartable sinks.

Each micro-batch is written below ``<out>/<table>/batch_id=<n>`` with
overwrite mode for that one folder: if a batch is replayed after a failure
it replaces its own earlier output, so together with the query checkpoint a
restart neither loses nor duplicates rows.  Readers take the union of the
batch folders (or the newest version per key for update-mode tables).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_table(spark: SparkSession, path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a stored table as a stream, with the schema of its files.

    A table stored as a folder is streamed as is; a table stored as a single
    file is streamed from its folder, filtered to that file name.
    ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single = len(files) == 1 and files[0].rstrip("/").endswith(
        "/" + os.path.basename(path.rstrip("/")))
    if single:
        return (reader.option("pathGlobFilter", os.path.basename(path))
                .parquet(os.path.dirname(path.rstrip("/"))))
    return reader.parquet(path)


def write_batch(df: DataFrame, out_dir: str, table: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch of ``table`` idempotently."""
    path = os.path.join(out_dir, table, f"batch_id={batch_id}")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_batches(spark: SparkSession, out_dir: str, table: str,
                 schema: str | None = None) -> DataFrame:
    """All rows written for ``table`` (empty frame with ``schema`` if none)."""
    path = os.path.join(out_dir, table)
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)


def latest_version(df: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode tables: the row of the newest batch per key."""
    cols = [c for c in df.columns if c != "batch_id"]
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
            .select("r.*"))


def read_parts(spark: SparkSession, out_dir: str, table: str, schema: str,
               before: int | None = None) -> DataFrame:
    """Current rows of a table that ``merge_parts`` keeps (``before`` a batch, if given)."""
    rows = read_batches(spark, out_dir, table, f"{schema}, batch_id long, part int")
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    newest = rows.groupBy("part").agg(F.max("batch_id").alias("batch_id"))  # at most one row per part
    return rows.join(F.broadcast(newest), ["part", "batch_id"]).drop("batch_id")


def merge_parts(new: DataFrame, out_dir: str, table: str, batch_id: int, key: str,
                merge: Callable[[DataFrame], DataFrame], parts: int = 64) -> None:
    """Merge a batch's rows into a table that is split by a hash of ``key``.

    Only the parts that hold one of the batch's keys are read and written
    again; the files of the others stay as they are.  ``merge`` reduces old and
    new rows together.
    """
    columns = new.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in new.schema)
    new = new.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")).persist()
    touched = [r.part for r in new.select("part").distinct().collect()]
    old = read_parts(new.sparkSession, out_dir, table, schema, batch_id).where(F.col("part").isin(touched))
    merged = merge(old.unionByName(new).select(*columns))
    write_batch(merged.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")).repartition("part"),
                out_dir, table, batch_id, ["part"])
    new.unpersist()


def start_stream(stream: DataFrame, checkpoint: str,
                 on_batch: Callable[[DataFrame, int], None],
                 every: str | None = None, output_mode: str = "append"):
    """Start a checkpointed ``foreachBatch`` query and return its handle.

    ``every`` (e.g. "5 seconds") runs a micro-batch on that processing-time
    schedule and keeps running; without it the query processes everything
    available now and stops.
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch))
    writer = (writer.trigger(processingTime=every) if every
              else writer.trigger(availableNow=True))
    return writer.start()


def run_available_now(stream: DataFrame, checkpoint: str,
                      on_batch: Callable[[DataFrame, int], None],
                      output_mode: str = "append") -> None:
    """Process everything available now, then stop (restartable)."""
    query = start_stream(stream, checkpoint, on_batch, None, output_mode)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
