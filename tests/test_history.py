import pytest

from shaftwatch.plans import history as H
from tests.support import check_against_sql, duck, spark_rows

CASES = [
    (H.downsample_series, H.DOWNSAMPLE_SERIES_SQL),
    (H.period_series, H.PERIOD_SERIES_SQL),
    (H.history_overview, H.HISTORY_OVERVIEW_SQL),
    (H.daily_location_series, H.DAILY_LOCATION_SERIES_SQL),
    (H.raw_history_capped, H.RAW_HISTORY_CAPPED_SQL),
    (H.chart_top_sensors, H.CHART_TOP_SENSORS_SQL),
    (H.recent_series, H.RECENT_SERIES_SQL),
    (H.data_retention, H.DATA_RETENTION_SQL),
    (H.reading_dedup, H.READING_DEDUP_SQL),
    (H.active_sensor_count, H.ACTIVE_SENSOR_COUNT_SQL),
    (H.latest_reading_snapshot, H.LATEST_READING_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_queries_match_sql(spark, sf_dir, fn, sql):
    check_against_sql(fn(spark, sf_dir), sf_dir, sql)


def test_exact_median_per_day(spark, sf_dir):
    df = H.downsample_series(spark, sf_dir, every="1 day", fn="median")
    check_against_sql(df, sf_dir, H.DOWNSAMPLE_MEDIAN_DAY_SQL)


def test_stddev_single_value_is_null(spark):
    rows = spark.createDataFrame(
        [(1, "s", 1.0, "2025-09-01 00:00:10"), (2, "s", 3.0, "2025-09-01 00:01:10"),
         (3, "s", 5.0, "2025-09-01 00:01:20")],
        "reading_id long, sensor_id string, value double, ts string"
    ).selectExpr("reading_id", "sensor_id", "value", "to_timestamp(ts) AS ts")
    got = {r.window_end.second: r.agg_value for r in H.downsample(
        rows, "2025-09-01 00:00:00", "2025-09-01 00:01:30", "1 minute", "stddev").collect()}
    assert got[0] is None and abs(got[30] - 1.4142135623730951) < 1e-12
    med = {r.window_end.second: r.agg_value for r in H.downsample(
        rows, "2025-09-01 00:00:00", "2025-09-01 00:01:30", "1 minute", "median").collect()}
    assert med == {0: 1.0, 30: 4.0}


def test_unknown_aggregate_rejected(spark, sf_dir):
    with pytest.raises(ValueError):
        H.downsample_series(spark, sf_dir, fn="mode")


def test_approx_active_sensors_within_5_percent(spark, sf_dir):
    got = dict(spark_rows(H.approx_active_sensors(spark, sf_dir)))
    exact = dict(duck(sf_dir).execute(
        "SELECT CAST(ts AS DATE), count(DISTINCT sensor_id) FROM readings GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_approx_daily_quantiles_rank_error(spark, sf_dir):
    got = {(r[0], r[1]): r for r in spark_rows(H.approx_daily_quantiles(spark, sf_dir))}
    rows = duck(sf_dir).execute("""
        SELECT s.type, CAST(r.ts AS DATE), r.value::DOUBLE FROM readings r
        JOIN sensors s ON r.sensor_id = s.sensor_id""").fetchall()
    groups = {}
    for t, d, v in rows:
        groups.setdefault((t, d), []).append(v)
    assert set(got) == set(groups)
    for k, vs in groups.items():
        vs.sort()
        n = len(vs)
        assert got[k][4] == n
        for q, idx in ((0.5, 2), (0.95, 3)):
            exact_rank = -(-q * n // 1)
            est = got[k][idx]
            lo = min(i for i, v in enumerate(vs) if v >= est * 0.99 - 1e-12) + 1
            hi = max(i for i, v in enumerate(vs) if v <= est * 1.01 + 1e-12) + 1
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1, (k, q)
