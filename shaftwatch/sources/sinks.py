"""Writers for job outputs.

Writers never delete what is already at a target: exports go to a new
folder (the write fails if it exists), histories and logs are appended, and
tables that change (snapshots, registries) are written as new versions under
a folder of versions, the newest of which readers take.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.operators.combine import with_row


def write_csv(df: DataFrame, path: str) -> None:
    """One CSV file with a header in the new folder ``path``.

    Exports are capped or registry-sized, so a single file is produced; the
    rows keep the order of ``df`` (sort before calling).
    """
    (df.coalesce(1).write.mode("errorifexists").option("header", True)
     .csv(path))


def append_history(readings: DataFrame, path: str,
                   ts_col: str = "ts") -> None:
    """Append readings to a history table partitioned by UTC date."""
    (readings.withColumn("date", F.to_date(F.col(ts_col)))
     .write.mode("append").partitionBy("date").parquet(path))


def retained_history(spark: SparkSession, path: str, folder: str, as_of: str,
                     days: int = 30) -> str:
    """Copy a history without its expired date partitions to a new version.

    A partition is expired if its whole day lies before ``as_of`` minus
    ``days``.  The old version stays for the storage's own clean-up.
    """
    limit = F.to_date(F.to_timestamp(F.lit(as_of)) - F.make_dt_interval(days=F.lit(days)))
    target = os.path.join(folder, f"version={uuid.uuid4().hex}")
    (spark.read.parquet(path).where(F.col("date") >= limit)
     .write.mode("errorifexists").partitionBy("date").parquet(target))
    return target


def write_version(df: DataFrame, folder: str) -> str:
    """Write ``df`` as a new version below ``folder``; returns its path."""
    path = os.path.join(folder, f"version={uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return path


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version in a folder of versions; any other table as it is.

    One listing of the folder finds it, so the files of older versions are never touched.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    entries = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    versions = [(e.getModificationTime(), e.getPath().toString()) for e in entries
                if e.getPath().getName().startswith("version=")]
    return spark.read.parquet(max(versions)[1] if versions else path)


def append_report_record(spark: SparkSession, path: str, report_no: str,
                         period_start: str, period_end: str, source: str,
                         status: int, totals: DataFrame | None = None) -> None:
    """Append one status row of a report record.

    Status 0 = running, 1 = done, 2 = failed; the latest row per report
    number is the record's state.  ``source`` is MANUAL or SCHEDULED.
    """
    row = spark.createDataFrame(
        [(report_no, period_start, period_end, source, status)],
        "report_no string, period_start string, period_end string, "
        "source string, status int").withColumn("recorded_at",
                                                 F.current_timestamp())
    if totals is not None:
        row = with_row(row, totals.select(
            F.to_json(F.struct("*")).alias("totals")))
    else:
        row = row.withColumn("totals", F.lit(None).cast("string"))
    row.write.mode("append").parquet(path)


def run_report(spark: SparkSession, rows: DataFrame, totals: DataFrame,
               out_dir: str, report_no: str, period_start: str,
               period_end: str, source: str = "SCHEDULED") -> str:
    """Write a report: record as running, rows, totals, then done or failed."""
    records = os.path.join(out_dir, "report_records")
    append_report_record(spark, records, report_no, period_start, period_end,
                         source, 0)
    try:
        data = os.path.join(out_dir, "reports", report_no)
        rows.write.mode("errorifexists").parquet(os.path.join(data, "rows"))
        append_report_record(spark, records, report_no, period_start,
                             period_end, source, 1, totals)
        return data
    except Exception:
        append_report_record(spark, records, report_no, period_start,
                             period_end, source, 2)
        raise
