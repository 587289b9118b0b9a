"""Readers for the stored monitoring tables.

Every table is one parquet dataset below a base folder.  Readers take the
columns a job needs so that the scan reads only those (column pruning is then
visible as ``ReadSchema`` in the plan); filters written on the returned
DataFrame are pushed into the parquet scan by Catalyst.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "readings", "sensor_messages", "sensors", "zones", "alert_rules",
    "rule_definitions", "trend_rules", "alerts", "alert_actions",
    "threshold_requests", "fault_orders", "action_runs", "users", "roles",
    "permissions", "maintenance_records",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def load(spark: SparkSession, base_dir: str, name: str,
         columns: Iterable[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir``, optionally only ``columns``.

    Stored times are UTC instants and every job reasons in UTC days, hours and
    minutes, so the session time zone is pinned to UTC here.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.read.parquet(table_path(base_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def register_views(spark: SparkSession, base_dir: str,
                   names: Iterable[str] = TABLES) -> None:
    """Register each table as a temporary view under its own name."""
    for name in names:
        load(spark, base_dir, name).createOrReplaceTempView(name)
