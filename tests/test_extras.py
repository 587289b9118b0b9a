import pytest
from pyspark.sql import functions as F

from shaftwatch.functions.expr import tier_level
from shaftwatch.plans import cleaning, extras, reports
from shaftwatch.sources.tables import load


def test_direction_option(spark):
    df = spark.createDataFrame([("WIND", 0.1), ("WIND", 3.0), ("GAS", 2.0)],
                               "type string, v double")
    lv = lambda d: [r.l for r in df.select(tier_level(
        F.col("v"), F.lit(0.5), F.lit(0.3), F.lit(0.2), F.col("type"), d).alias("l")).collect()]
    assert lv("type") == ["EMERGENCY", None, "EMERGENCY"]
    assert lv("ascending") == [None, "EMERGENCY", "EMERGENCY"]
    with pytest.raises(ValueError):
        lv("sideways")


def test_rule_alert_rows(spark, sf_dir):
    hits = cleaning.rule_engine_alerts(spark, sf_dir)
    rows = extras.rule_alert_rows(hits, load(spark, sf_dir, "sensors"),
                                  load(spark, sf_dir, "rule_definitions"))
    assert rows.count() == hits.count()
    assert rows.where("rule_name IS NULL").count() == 0


def test_history_statistics_nested_series(spark, sf_dir):
    stats = extras.history_statistics(spark, sf_dir, sensor_type="GAS")
    rows = reports.history_report(spark, sf_dir, types="GAS")
    assert stats.count() == rows.count()
    for r in stats.where("series IS NOT NULL").collect():
        assert sum(p.point_count for p in r.series) == r.point_count
        ends = [p.window_end for p in r.series]
        assert ends == sorted(ends)


def test_location_zone_map(spark, sf_dir):
    m = extras.location_zone_map(load(spark, sf_dir, "sensors"))
    assert m.select("location").distinct().count() == m.count()


def test_sinks_and_expression_rules(spark, sf_dir):
    seen = []
    extras.register_sink("count", lambda df, i: seen.append((i, df.count())))
    readings = load(spark, sf_dir, "readings").limit(100)
    extras.run_sinks(["count"])(readings, 7)
    assert seen == [(7, 100)]
    with pytest.raises(KeyError):
        extras.run_sinks(["missing"])
    hits = extras.expression_rules(readings, [("HIGH", "ALERT", "value > 100"),
                                              ("NEG", "WARNING", "value < 0")])
    assert hits.count() == readings.where("value > 100 OR value < 0").count()
    with pytest.raises(ValueError):
        extras.expression_rules(readings, [("BAD", "INFO", "no_such_column > 1")])


def test_ordered_rule_definitions(spark, sf_dir):
    d = load(spark, sf_dir, "rule_definitions")
    sev = [(r.rule_type, r.level) for r in extras.ordered_rule_definitions(
        d, "GAS", None).orderBy("position").collect()]
    kinds = [k for k, _ in sev]
    assert kinds == sorted(kinds, key=extras.RULE_KIND_ORDER.index)
    txt = [r.level for r in extras.ordered_rule_definitions(
        d, "GAS", None, level_order="text").orderBy("position").collect()
           if r.rule_type == "SINGLE_THRESHOLD"]
    assert txt == sorted(txt, reverse=True)


def test_zone_monitor_tree(spark, sf_dir):
    from shaftwatch.plans import history, monitor
    latest = history.latest_rows(load(spark, sf_dir, "readings",
                                      ["sensor_id", "reading_id", "ts", "value"]))
    tree = extras.zone_monitor_tree(latest, load(spark, sf_dir, "sensors"))
    flat = {r.zone_code: r for r in monitor.zone_rollup(spark, sf_dir).collect()}
    for r in tree.collect():
        assert len(r.sensors) == flat[r.zone_code].sensors
        assert r.emergency == flat[r.zone_code].emergency


def test_first_forwarded_address(spark):
    from shaftwatch.plans.maintenance import first_forwarded_address
    # Made-up addresses for the test.
    df = spark.createDataFrame([(" 10.0.0.1 , 10.0.0.2",), ("10.1.1.1",), (None,)], "h string")
    got = [r.a for r in df.select(first_forwarded_address(F.col("h")).alias("a")).collect()]
    assert got == ["10.0.0.1", "10.1.1.1", None]


def test_read_feed_from_files(spark, sf_dir):
    import tempfile
    from shaftwatch.sources.tables import table_path
    stream = extras.read_feed(spark, "files", table_path(sf_dir, "sensor_messages"))
    assert stream.isStreaming and "payload" in stream.columns
    out = tempfile.mkdtemp(prefix="feed-")
    q = (stream.writeStream.format("parquet").option("path", out + "/data")
         .option("checkpointLocation", out + "/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.read.parquet(out + "/data").count() == load(spark, sf_dir, "sensor_messages").count()
    with pytest.raises(ValueError):
        extras.read_feed(spark, "mqtt")
