"""Live compound alerts against a plain cooldown over all matches that SQL finds."""

import random

import pandas as pd
from pyspark.sql import functions as F

from shaftwatch.streaming import compound as C
from shaftwatch.streaming.handling import END
from shaftwatch.streaming.ordered import advance_clock
from shaftwatch.streaming.runner import read_batches
from tests.support import assert_same_rows, duck, duck_rows, spark_rows


def cooled(candidates):
    """Each sensor's and rule's candidates that lie 30 seconds or more after the last one kept."""
    last, kept = {}, []
    for row in sorted(candidates, key=lambda r: (r[4], r[0])):
        series = row[1], row[2]
        if series not in last or (row[4] - last[series]).total_seconds() >= 30:
            last[series] = row[4]
            kept.append(row)
    return kept


def test_stored_tables_give_the_alerts_that_sql_finds(spark, small_dir):
    want = cooled(duck_rows(duck(small_dir), C.LIVE_COMPOUND_ALERT_CANDIDATES_SQL))
    assert_same_rows(spark_rows(C.live_compound_alerts(spark, small_dir)), want)


def test_shuffled_batches_give_all_matches_after_cooldown(spark, tmp_path):
    """Made-up readings near their tiers, of 16 sensors in 3 zones, in batches that ignore the time."""
    rng, types = random.Random(7), ("GAS", "TEMPERATURE", "WIND", "DUST", "CO")
    tiers = {"GAS": (0.8, 1.0), "TEMPERATURE": (28.0, 30.0), "WIND": (0.5, None), "DUST": (200.0, 400.0), "CO": (40.0, 50.0)}
    sensors = [(f"s{i}", (None, "A", "B", "B")[i % 4], types[i % 5], *tiers[types[i % 5]]) for i in range(16)]
    readings = [(i, f"s{rng.randrange(17)}", rng.randrange(7200)) for i in range(1200)]
    start = pd.Timestamp("2025-01-01", tz="UTC")
    values = {s[0]: s[3] for s in sensors}
    table = pd.DataFrame({
        "reading_id": [r[0] for r in readings], "sensor_id": [r[1] for r in readings],
        "value": [values.get(r[1], 1.0) * rng.uniform(0.6, 1.4) for r in readings],
        "quality": [int(rng.random() < 0.9) for _ in readings],
        "ts": pd.Series([start + pd.Timedelta(seconds=r[2]) for r in readings]).astype("datetime64[us, UTC]")})
    table.to_parquet(tmp_path / "readings.parquet")
    pd.DataFrame(sensors, columns=["sensor_id", "zone_code", "type", "warning_threshold", "alarm_threshold"]
                 ).to_parquet(tmp_path / "sensors.parquet")
    want = cooled(duck_rows(duck(str(tmp_path)), C.LIVE_COMPOUND_ALERT_CANDIDATES_SQL))
    assert {row[1] for row in want} == {rule[0] for rule in C.RULES}

    (tmp_path / "feed").mkdir()
    for i in range(3):
        table[table.reading_id % 3 == i].to_parquet(tmp_path / "feed" / f"{i}.parquet")
    out = str(tmp_path / "out")
    for _ in range(2):
        C.compound_alert_job(spark, str(tmp_path / "feed"), str(tmp_path / "sensors.parquet"), out, max_files_per_trigger=1)
        advance_clock(spark, out, END)
    got = read_batches(spark, out, "alerts").drop("batch_id")
    assert_same_rows(spark_rows(got), want)


def test_pairs_meet_across_batches_and_restarts(spark, tmp_path):
    sensors = spark.createDataFrame(
        [("g", "Z", "GAS", 0.8, 1.0), ("t", "Z", "TEMPERATURE", 28.0, 30.0), ("u", "Z", "TEMPERATURE", 28.0, 30.0),
         ("far", "Y", "TEMPERATURE", 28.0, 30.0), ("w", "Z", "WIND", 0.5, None)],
        "sensor_id string, zone_code string, type string, warning_threshold double, alarm_threshold double")
    sensors.write.parquet(str(tmp_path / "sensors"))
    readings, out = str(tmp_path / "readings"), str(tmp_path / "out")

    def arrive(*rows):
        (spark.createDataFrame(rows, "reading_id long, sensor_id string, value double, quality int, ts string")
         .withColumn("ts", F.col("ts").cast("timestamp")).coalesce(1).write.mode("append").parquet(readings))
        C.compound_alert_job(spark, readings, str(tmp_path / "sensors"), out)

    # Made-up readings.  Heat comes first, gas in a later run; the last heat is exactly 5 minutes off.
    arrive((1, "t", 31.0, 1, "2025-01-01 10:00:00"), (2, "far", 40.0, 1, "2025-01-01 10:05:00"))
    arrive((3, "g", 1.2, 1, "2025-01-01 10:04:50"), (4, "g", 1.3, 1, "2025-01-01 10:05:10"),
           (5, "g", 1.4, 0, "2025-01-01 10:06:00"), (6, "g", 1.1, 1, "2025-01-01 10:20:00"))
    arrive((7, "u", 30.0, 1, "2025-01-01 10:09:50"), (8, "w", 0.6, 1, "2025-01-01 10:05:00"))
    advance_clock(spark, out, END)
    C.compound_alert_job(spark, readings, str(tmp_path / "sensors"), out)
    C.compound_alert_job(spark, readings, str(tmp_path / "sensors"), out)
    alerts = read_batches(spark, out, "alerts")
    assert [(r.reading_id, r.rule_code, r.partner_sensors) for r in alerts.collect()] == [(3, "GAS_TEMP", 2)]
    assert read_batches(spark, out, "alert_events").count() == 1
