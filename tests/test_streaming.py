import datetime as dt
import decimal
import json
import os

import pytest

from shaftwatch.streaming import jobs as S
from tests.conftest import data_root
from tests.support import assert_same_rows, check_against_sql, duck, spark_rows


def _parse_brute(base):
    rows = duck(base).execute("""SELECT msg_offset, topic, payload, ingest_ts FROM sensor_messages
                                 WHERE starts_with(topic, 'mine/sensor/data/')""").fetchall()
    out = []
    for off, topic, payload, ingest in rows:
        try:
            doc = json.loads(payload)
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict):
            continue
        v = doc.get("value")
        if isinstance(v, bool) or v is None:
            continue
        try:
            value = decimal.Decimal(str(v)).quantize(decimal.Decimal("0.0001"),
                                                     rounding=decimal.ROUND_HALF_UP)
        except decimal.InvalidOperation:
            continue
        ingest = ingest.astimezone(dt.timezone.utc).replace(tzinfo=None)
        t = doc.get("timestamp")
        if t is None:
            ts = ingest
        else:
            try:
                ts = dt.datetime.fromisoformat(str(t))
            except ValueError:
                continue
        sid = doc.get("sensorId") or topic.split("/")[-1] or None
        if not sid:
            continue
        q = doc.get("quality")
        delay = (ingest - ts) // dt.timedelta(milliseconds=1)
        out.append((off, sid, float(value), ts, 1 if q is None else int(q),
                    doc.get("location"), doc.get("sensorType"), doc.get("unit"),
                    doc.get("gatewayId"), ingest, delay))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_stream_matches_brute_force(spark, folder):
    base = os.path.join(data_root(), folder)
    got = spark_rows(S.ingest_sensor_feed(spark, base))
    assert_same_rows(got, _parse_brute(base))
    batch = spark_rows(S.ingest_sensor_feed_batch(spark, base))
    assert_same_rows(got, batch)


def _alerts_brute(base, gap=30):
    con = duck(base)
    rows = con.execute("""
        SELECT r.reading_id, r.sensor_id, r.ts, r.value, s.type, s.name, r.location,
               s.warning_threshold, s.alarm_threshold, s.power_off_threshold
        FROM readings r JOIN sensors s ON r.sensor_id = s.sensor_id
        WHERE r.quality = 1 ORDER BY r.sensor_id, r.ts, r.reading_id""").fetchall()

    def reach(v, t, typ):
        return t is not None and (v <= t if typ == "WIND" else v >= t)

    out, last = [], {}
    for rid, sid, ts, v, typ, name, loc, w, a, p in rows:
        lvl, thr = None, None
        for cand, t in (("EMERGENCY", p), ("ALERT", a), ("WARNING", w)):
            if reach(v, t, typ):
                lvl, thr = cand, t
                break
        if lvl is None:
            continue
        if sid in last and (ts - last[sid]).total_seconds() < gap:
            continue
        last[sid] = ts
        out.append((rid, sid, ts.astimezone(dt.timezone.utc).replace(tzinfo=None),
                    lvl, float(v), float(thr), name, typ, loc))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_threshold_alert_stream_matches_brute_force(spark, folder):
    base = os.path.join(data_root(), folder)
    got = spark_rows(S.threshold_alert_stream(spark, base))
    want = _alerts_brute(base)
    assert_same_rows(got, want)
    assert want


def test_streaming_downsample_equals_batch(spark, sf_dir):
    check_against_sql(S.streaming_downsample(spark, sf_dir), sf_dir,
                      S.STREAMING_DOWNSAMPLE_SQL)


def test_feed_metrics_stream(spark, sf_dir):
    check_against_sql(S.feed_metrics(spark, sf_dir), sf_dir, S.FEED_METRICS_SQL)


def test_both_threshold_stream_forms_agree(spark, sf_dir):
    import tempfile
    from shaftwatch.sources.tables import table_path
    out = tempfile.mkdtemp(prefix="tier-static-")
    S.threshold_alert_job(spark, table_path(sf_dir, "readings"), table_path(sf_dir, "sensors"), out)
    static = spark_rows(spark.read.parquet(os.path.join(out, "alerts")).drop("batch_id"))
    refreshing = spark_rows(S.threshold_alert_stream(spark, sf_dir))
    assert_same_rows(static, refreshing)


def test_refreshing_stream_carries_state_across_batches(spark, sf_dir):
    """Feeding the readings as several files (micro-batches in time order)
    gives the same alerts as one batch."""
    import tempfile
    from pyspark.sql import functions as F
    from shaftwatch.sources.tables import table_path
    src = tempfile.mkdtemp(prefix="tier-src-")
    readings = spark.read.parquet(table_path(sf_dir, "readings"))
    for i, (lo, hi) in enumerate([("2025-09-01", "2025-09-20"), ("2025-09-20", "2025-10-10"),
                                  ("2025-10-10", "2030-01-01")]):
        (readings.where((F.col("ts") >= F.lit(lo).cast("timestamp"))
                        & (F.col("ts") < F.lit(hi).cast("timestamp")))
         .coalesce(1).write.parquet(os.path.join(src, f"part{i}")))
    out = tempfile.mkdtemp(prefix="tier-out-")
    stream_dir = os.path.join(src, "all")
    os.makedirs(stream_dir)
    for i in range(3):
        part = os.path.join(src, f"part{i}")
        for f in sorted(os.listdir(part)):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(stream_dir, f"{i}-{f}"))
    S.threshold_alert_job_refreshing(spark, stream_dir, table_path(sf_dir, "sensors"), out,
                                     max_files_per_trigger=1)
    got = spark.read.parquet(os.path.join(out, "alerts"))
    assert got.select("batch_id").distinct().count() == 3
    want = spark_rows(S.threshold_alert_stream(spark, sf_dir))
    assert_same_rows(spark_rows(got.drop("batch_id")), want)


def test_late_alerts_are_emitted_and_a_missing_state_stops_the_job(spark, tmp_path):
    """Alerts of 10:00 arrive first; those of 08:00 come in the next micro-batch."""
    day, value = dt.datetime(2025, 10, 1), decimal.Decimal(9)
    source, sensors, out = (str(tmp_path / x) for x in ("readings", "sensors", "out"))
    spark.createDataFrame(
        [("s", "name", "GAS", decimal.Decimal(1), None, None)],
        "sensor_id string, name string, type string, warning_threshold decimal(10,4), "
        "alarm_threshold decimal(10,4), power_off_threshold decimal(10,4)").write.parquet(sensors)

    def feed(*rows):
        (spark.createDataFrame([(i, "s", day + dt.timedelta(seconds=t), value, 1, "here") for i, t in rows],
                               "reading_id long, sensor_id string, ts timestamp, value decimal(12,4), quality int, "
                               "location string").coalesce(1).write.mode("append").parquet(source))

    feed((1, 36000), (2, 36040))
    S.threshold_alert_job_refreshing(spark, source, sensors, out)
    feed((3, 28800), (4, 28829), (5, 36029), (6, 35990), (7, 36070), (8, -4 * 86400))
    S.threshold_alert_job_refreshing(spark, source, sensors, out)
    emitted = {r.reading_id for r in spark.read.parquet(f"{out}/alerts").collect()}
    assert emitted == {1, 2, 3, 6, 7, 8}

    static = str(tmp_path / "static")
    S.threshold_alert_job(spark, source, sensors, static)
    assert {r.reading_id for r in spark.read.parquet(f"{static}/alerts").collect()} >= {3, 7, 8}

    os.rename(f"{out}/cooldown_state", f"{out}/moved")
    feed((9, 40000))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        S.threshold_alert_job_refreshing(spark, source, sensors, out)


def test_no_date_silences_other_alerts(spark, tmp_path):
    """A reading dated ten years ahead and a backlog out of time order leave all alerts in place."""
    day, value = dt.datetime(2025, 10, 1), decimal.Decimal(9)
    source, sensors, out = (str(tmp_path / x) for x in ("readings", "sensors", "out"))
    spark.createDataFrame(
        [(s, "name", "GAS", decimal.Decimal(1), None, None) for s in ("s", "t")],
        "sensor_id string, name string, type string, warning_threshold decimal(10,4), "
        "alarm_threshold decimal(10,4), power_off_threshold decimal(10,4)").write.parquet(sensors)
    for rows in [(1, "s", 100), (2, "s", 3650 * 86400)], [(3, "s", 110), (4, "s", 200), (5, "s", 210), (6, "t", 230)], \
            [(7, "t", 250), (8, "t", 260), (9, "s", 86400)]:
        (spark.createDataFrame([(i, s, day + dt.timedelta(seconds=t), value, 1, "here") for i, s, t in rows],
                               "reading_id long, sensor_id string, ts timestamp, value decimal(12,4), quality int, "
                               "location string").coalesce(1).write.mode("append").parquet(source))
        S.threshold_alert_job_refreshing(spark, source, sensors, out)
    assert {r.reading_id for r in spark.read.parquet(f"{out}/alerts").collect()} == {1, 2, 4, 6, 8, 9}
