import os
import tempfile

from shaftwatch.plans import cleaning
from shaftwatch.sources.tables import table_path
from shaftwatch.streaming import cleaning as SC
from tests.support import assert_same_rows, spark_rows


def test_stream_cleaning_equals_batch(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="clean-stream-")
    SC.clean_stream_job(spark, table_path(sf_dir, "readings"), table_path(sf_dir, "sensors"), out)
    got = spark_rows(spark.read.parquet(os.path.join(out, "cleaned")).drop("batch_id"))
    want = spark_rows(cleaning.clean_and_store_readings(spark, sf_dir))
    assert_same_rows(got, want, tol=1e-9)


def test_stream_rule_engine_equals_batch(spark, sf_dir):
    from shaftwatch.streaming import rules as SR
    out = tempfile.mkdtemp(prefix="rules-stream-")
    SR.rule_engine_stream_job(spark, table_path(sf_dir, "readings"),
                              table_path(sf_dir, "sensors"), out)
    got = spark_rows(spark.read.parquet(os.path.join(out, "rule_hits")).drop("batch_id"))
    want = spark_rows(cleaning.rule_engine_alerts(spark, sf_dir))
    assert_same_rows(got, want)


def test_stream_sustained_equals_batch(spark, sf_dir):
    from shaftwatch.plans import detection
    from shaftwatch.streaming import rules as SR
    out = tempfile.mkdtemp(prefix="sustained-stream-")
    SR.sustained_stream_job(spark, table_path(sf_dir, "readings"), table_path(sf_dir, "sensors"),
                            table_path(sf_dir, "alert_rules"), out)
    got = spark_rows(spark.read.parquet(os.path.join(out, "firings")).drop("batch_id"))
    want = spark_rows(detection.sustained_condition_runs(spark, sf_dir))
    assert_same_rows(got, want)
