"""Medians from stored summaries against the sorted values."""

import os

import pytest

from shaftwatch.streaming import rollups as R
from shaftwatch.streaming.runner import latest_version, read_batches
from tests.conftest import data_root
from tests.support import duck, duck_rows, spark_rows


def check(medians, base):
    want = {row[:3]: row[3:] for row in duck_rows(duck(base), R.MEDIAN_BOUNDS_SQL)}
    got = {row[:3]: row[3:] for row in spark_rows(medians)}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    outside = [k for k, (_, median) in got.items() if not want[k][1] <= median <= want[k][2]]
    assert want and len(outside) <= len(want) / 100, outside


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_medians_lie_within_the_allowed_ranks(spark, folder):
    base = os.path.join(data_root(), folder)
    check(R.median_rollups(spark, base), base)


def test_batches_in_any_order_keep_one_summary_per_minute(spark, tmp_path):
    base, readings, out = os.path.join(data_root(), "sf0.001"), str(tmp_path / "readings"), str(tmp_path / "out")
    parts = spark.read.parquet(os.path.join(base, "readings.parquet")).randomSplit([1.0, 1.0, 1.0], seed=3)
    for part in parts:  # each minute's readings are spread over three runs
        part.coalesce(1).write.mode("append").parquet(readings)
        R.summary_job(spark, readings, out)
    R.summary_job(spark, readings, out)
    minutes = latest_version(read_batches(spark, out, "minutes"), ["sensor_id", "minute"])
    check(R.period_medians(minutes), base)
