import os
import tempfile

import pytest

from shaftwatch.plans import alerts, reports
from shaftwatch.sources import sinks


def test_csv_export_and_refuses_existing(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "alerts_csv")
    df = alerts.alert_export(spark, sf_dir).orderBy("rank")
    sinks.write_csv(df, out)
    back = spark.read.option("header", True).csv(out)
    assert back.count() == df.count()
    assert back.columns == df.columns
    with pytest.raises(Exception):
        sinks.write_csv(df, out)


def test_report_run_records_status(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="report-")
    rows = reports.history_report(spark, sf_dir, dimension="WEEK")
    path = sinks.run_report(spark, rows, reports.report_totals(rows), out, "RPT-1",
                            "2025-10-27", "2025-11-03")
    assert spark.read.parquet(os.path.join(path, "rows")).count() == rows.count()
    recs = spark.read.parquet(os.path.join(out, "report_records")).collect()
    assert sorted(r.status for r in recs) == [0, 1]
    done = [r for r in recs if r.status == 1][0]
    assert '"sensors"' in done.totals


def test_history_append_partitions_by_date(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="hist-"), "readings")
    df = spark.read.parquet(os.path.join(sf_dir, "readings.parquet")).limit(50)
    sinks.append_history(df, out)
    sinks.append_history(df, out)
    assert spark.read.parquet(out).count() == 100
    assert any(p.startswith("date=") for p in os.listdir(out))
