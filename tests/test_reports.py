from shaftwatch.plans import reports
from tests.support import check_against_sql


def test_history_report_matches_sql(spark, sf_dir):
    df = reports.history_report(spark, sf_dir)
    n = check_against_sql(df, sf_dir, reports.HISTORY_REPORT_SQL, tol=1e-9)
    assert n > 0


def test_report_totals_divides_by_all_rows(spark):
    rows = spark.createDataFrame(
        [("a", 1.0, 3.0, 2, 5), ("b", 2.0, 4.0, 1, 0), ("c", None, None, 0, 0)],
        "sensor_id string, avg_value double, max_value double, "
        "warning_count long, over_minutes long")
    t = reports.report_totals(rows).collect()[0]
    assert t.sensors == 3 and t.alerts == 3 and t.avg_all == 1.0
    assert t.max_all == 4.0 and t.over_minutes == 5


def test_report_totals_empty(spark):
    rows = spark.createDataFrame(
        [], "sensor_id string, avg_value double, max_value double, "
            "warning_count long, over_minutes long")
    t = reports.report_totals(rows).collect()[0]
    assert t.sensors == 0 and t.avg_all == 0.0 and t.alerts == 0


def test_standalone_helpers_agree_with_report(spark, sf_dir):
    from shaftwatch.sources.tables import load
    start, end = reports.report_period("2025-11-03 00:00:00", "MONTH")
    readings = load(spark, sf_dir, "readings")
    sensors = load(spark, sf_dir, "sensors")
    stats = {r.sensor_id: r for r in reports.sensor_period_stats(readings, start, end).collect()}
    minutes = {r.sensor_id: r.over_minutes for r in
               reports.over_threshold_minutes(readings, sensors, start, end).collect()}
    rows = reports.history_report(spark, sf_dir).collect()
    assert rows
    for r in rows:
        if r.point_count:
            s = stats[r.sensor_id]
            assert (s.avg_value, s.max_value, s.min_value, s.point_count) == \
                (r.avg_value, r.max_value, r.min_value, r.point_count)
        assert minutes.get(r.sensor_id, 0) == r.over_minutes
