import os

import pytest

from shaftwatch.plans import cleaning as C
from tests.conftest import data_root
from tests.support import check_against_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_readings_match_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    check_against_sql(C.clean_and_store_readings(spark, base), base,
                      C.CLEAN_AND_STORE_READINGS_SQL, tol=1e-9)


def test_clean_small_chunks_give_same_rows(spark, sf_dir):
    from shaftwatch.sources.tables import load
    readings = load(spark, sf_dir, "readings", ["reading_id", "sensor_id", "ts", "value", "location"])
    sensors = load(spark, sf_dir, "sensors", ["sensor_id", "location", "type", "unit", "zone_code"])
    small = C.clean_readings(readings, sensors, chunk_rows=150)
    check_against_sql(small, sf_dir, C.CLEAN_AND_STORE_READINGS_SQL, tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rule_engine_matches_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    n = check_against_sql(C.rule_engine_alerts(spark, base), base, C.RULE_ENGINE_ALERTS_SQL)
    assert folder == "odd" or n > 0


def test_rule_engine_small_chunks(spark, sf_dir):
    from shaftwatch.sources.tables import load
    readings = load(spark, sf_dir, "readings", ["reading_id", "sensor_id", "ts", "value"])
    sensors = load(spark, sf_dir, "sensors", ["sensor_id", "type", "warning_threshold",
                                             "alarm_threshold", "power_off_threshold"])
    check_against_sql(C.rule_engine(readings, sensors, chunk_rows=130), sf_dir,
                      C.RULE_ENGINE_ALERTS_SQL)


def test_smoothing_reaches_back_over_all_rows(spark):
    from pyspark.sql import functions as F

    from shaftwatch.operators.rolling import with_smoothing
    values = [99999999.0] + [0.0001] * 150 + [0.0] * 900 + [5.0, 0.0]
    rows = spark.createDataFrame([("s", i, v) for i, v in enumerate(values)], "k string, seq long, value double")
    got = [r.smoothed for r in with_smoothing(rows, ["k"], F.col("value"), 0.3).orderBy("seq").collect()]
    state = values[0]
    for value, smoothed in zip(values, got):
        state += 0.3 * (value - state)
        assert abs(smoothed - state) <= 1e-9 * abs(state)
