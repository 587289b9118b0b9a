"""Alert list, search, export, dashboard counters and alert texts.

All of these read the stored ``alerts`` table (plus the action log and field
action runs for the handling figures).  Counters are single-pass conditional
aggregates; lists ordered "newest first" use a distributed top-k or the
range-partitioned numbering of ``operators.ordering``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shaftwatch.functions.expr import (CHANNELS, HANDLED_ALERT_STATUSES,
                                       all_of, fmt4, ts, unit_of)
from shaftwatch.operators.combine import with_row
from shaftwatch.operators.ordering import global_position, top_rows
from shaftwatch.sources.tables import load


def newest_first() -> list[Column]:
    return [F.col("first_alert_time").desc(), F.col("alert_id").desc()]


def _between(col: str, start: str | None, end: str | None) -> Column:
    conds = []
    if start is not None:
        conds.append(F.col(col) >= ts(start))
    if end is not None:
        conds.append(F.col(col) <= ts(end))
    return all_of(conds)


def _utc_day_of(as_of: str) -> Column:
    return F.to_date(ts(as_of))


# --------------------------------------------------------------- breakdowns

def alert_breakdown(spark: SparkSession, base_dir: str,
                    start: str = "2025-09-01 00:00:00",
                    end: str = "2025-11-03 00:00:00") -> DataFrame:
    """Alert counts by tunnel, level, sensor type and day in one result.

    Each alert is expanded into its four (dimension, value) pairs and counted
    in one aggregation (one shuffle, map-side partial counts), which is what
    GROUPING SETS over the four columns computes.
    """
    alerts = load(spark, base_dir, "alerts",
                  ["tunnel", "level", "sensor_type", "first_alert_time"])
    pairs = F.array(
        F.struct(F.lit("tunnel").alias("dimension"),
                 F.col("tunnel").alias("dim_value")),
        F.struct(F.lit("level").alias("dimension"),
                 F.col("level").alias("dim_value")),
        F.struct(F.lit("sensor_type").alias("dimension"),
                 F.col("sensor_type").alias("dim_value")),
        F.struct(F.lit("day").alias("dimension"),
                 F.date_format(F.col("first_alert_time"), "yyyy-MM-dd")
                 .alias("dim_value")))
    return (alerts.where(_between("first_alert_time", start, end))
            .select(F.inline(pairs))
            .groupBy("dimension", "dim_value")
            .agg(F.count(F.lit(1)).alias("alert_count")))


ALERT_BREAKDOWN_SQL = """
WITH a AS (
  SELECT * FROM alerts
  WHERE first_alert_time >= TIMESTAMPTZ '2025-09-01 00:00:00+00'
    AND first_alert_time <= TIMESTAMPTZ '2025-11-03 00:00:00+00'
)
SELECT 'tunnel' AS dimension, tunnel AS dim_value, count(*) AS alert_count FROM a GROUP BY tunnel
UNION ALL
SELECT 'level', level, count(*) FROM a GROUP BY level
UNION ALL
SELECT 'sensor_type', sensor_type, count(*) FROM a GROUP BY sensor_type
UNION ALL
SELECT 'day', strftime(first_alert_time, '%Y-%m-%d'), count(*) FROM a
GROUP BY strftime(first_alert_time, '%Y-%m-%d')
"""


def alert_status_counts(spark: SparkSession, base_dir: str,
                        as_of: str = "2025-11-02 12:00:00") -> DataFrame:
    """Totals per lifecycle status and today's alerts per level (one row)."""
    alerts = load(spark, base_dir, "alerts", ["status", "level", "created_at"])
    today = F.to_date("created_at") == _utc_day_of(as_of)
    names = ["pending", "processing", "resolved", "ignored", "confirmed",
             "recovered", "closed"]
    aggs = [F.count_if(F.col("status") == code).alias(name)
            for code, name in enumerate(names)]
    aggs += [F.count_if(today & (F.col("level") == lvl))
             .alias(f"today_{lvl.lower()}")
             for lvl in ("INFO", "WARNING", "ALERT", "EMERGENCY")]
    return alerts.agg(*aggs)


ALERT_STATUS_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE status = 0) AS pending,
       count(*) FILTER (WHERE status = 1) AS processing,
       count(*) FILTER (WHERE status = 2) AS resolved,
       count(*) FILTER (WHERE status = 3) AS ignored,
       count(*) FILTER (WHERE status = 4) AS confirmed,
       count(*) FILTER (WHERE status = 5) AS recovered,
       count(*) FILTER (WHERE status = 6) AS closed,
       count(*) FILTER (WHERE CAST(created_at AS DATE) = DATE '2025-11-02' AND level = 'INFO') AS today_info,
       count(*) FILTER (WHERE CAST(created_at AS DATE) = DATE '2025-11-02' AND level = 'WARNING') AS today_warning,
       count(*) FILTER (WHERE CAST(created_at AS DATE) = DATE '2025-11-02' AND level = 'ALERT') AS today_alert,
       count(*) FILTER (WHERE CAST(created_at AS DATE) = DATE '2025-11-02' AND level = 'EMERGENCY') AS today_emergency
FROM alerts
"""


def alert_trend_24h(spark: SparkSession, base_dir: str,
                    as_of: str = "2025-11-02 12:00:00",
                    edges: str = "half_open") -> DataFrame:
    """24 hourly buckets before ``as_of``: total and per type, zero filled.

    One scan counts every bucket and type at once; a fixed 24-row spine
    (broadcast, its size is a constant) supplies the empty hours.  Buckets
    are half-open; ``edges="closed"`` counts an alert lying exactly on an
    hour boundary in both neighbouring buckets, as closed ranges do.
    """
    if edges not in ("half_open", "closed"):
        raise ValueError("edges must be 'half_open' or 'closed'")
    end = ts(as_of)
    start = end - F.expr("INTERVAL 24 HOURS")
    alerts = load(spark, base_dir, "alerts", ["sensor_type", "first_alert_time"])
    hour_us = 3600 * 1_000_000
    offset = F.unix_micros("first_alert_time") - F.unix_micros(start)
    bucket = F.floor(offset / F.lit(hour_us)).cast("int")
    in_range = ((F.col("first_alert_time") >= start)
                & (F.col("first_alert_time") < end))
    if edges == "closed":
        in_range = ((F.col("first_alert_time") >= start)
                    & (F.col("first_alert_time") <= end))
        on_edge = (offset % F.lit(hour_us) == 0) & (bucket >= 1)
        bucket = F.explode(F.when(on_edge, F.array(bucket, bucket - 1))
                           .otherwise(F.array(bucket)))
    counts = (alerts.where(in_range)
              .select("sensor_type", bucket.alias("bucket"))
              .where(F.col("bucket") < 24)
              .groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("total"),
                   *[F.count_if(F.col("sensor_type") == t).alias(t.lower())
                     for t in ("GAS", "CO", "DUST", "TEMPERATURE", "WIND")]))
    spine = spark.range(24).select(F.col("id").cast("int").alias("bucket"))
    cols = ["total", "gas", "co", "dust", "temperature", "wind"]
    return (F.broadcast(spine).join(counts, "bucket", "left")
            .select("bucket",
                    F.date_format(start + F.make_dt_interval(
                        hours=F.col("bucket")), "HH:mm").alias("label"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in cols]))


ALERT_TREND_24H_SQL = """
WITH spine AS (SELECT range::INT AS bucket FROM range(24)),
a AS (
  SELECT CAST(floor(epoch(first_alert_time - TIMESTAMPTZ '2025-11-01 12:00:00+00') / 3600) AS INT) AS bucket,
         sensor_type
  FROM alerts
  WHERE first_alert_time >= TIMESTAMPTZ '2025-11-01 12:00:00+00'
    AND first_alert_time < TIMESTAMPTZ '2025-11-02 12:00:00+00'
)
SELECT s.bucket,
       strftime(TIMESTAMP '2025-11-01 12:00:00' + s.bucket * INTERVAL 1 HOUR, '%H:%M') AS label,
       count(a.bucket) AS total,
       count(a.bucket) FILTER (WHERE a.sensor_type = 'GAS') AS gas,
       count(a.bucket) FILTER (WHERE a.sensor_type = 'CO') AS co,
       count(a.bucket) FILTER (WHERE a.sensor_type = 'DUST') AS dust,
       count(a.bucket) FILTER (WHERE a.sensor_type = 'TEMPERATURE') AS temperature,
       count(a.bucket) FILTER (WHERE a.sensor_type = 'WIND') AS wind
FROM spine s LEFT JOIN a ON a.bucket = s.bucket
GROUP BY s.bucket
"""


def alert_type_distribution(spark: SparkSession, base_dir: str,
                            as_of: str = "2025-11-02 12:00:00") -> DataFrame:
    """Today's alerts per sensor type with each type's share of the total."""
    alerts = load(spark, base_dir, "alerts", ["sensor_type", "created_at"])
    per_type = (alerts.where(F.to_date("created_at") == _utc_day_of(as_of))
                .groupBy("sensor_type")
                .agg(F.count(F.lit(1)).alias("alert_count")))
    # The grouped result has one row per sensor type, so the total over it is
    # computed on a handful of rows.
    total = F.sum("alert_count").over(Window.partitionBy())
    return per_type.select("sensor_type", "alert_count",
                           (F.col("alert_count") / total).cast("double")
                           .alias("share"))


ALERT_TYPE_DISTRIBUTION_SQL = """
SELECT sensor_type, count(*) AS alert_count,
       count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM alerts WHERE CAST(created_at AS DATE) = DATE '2025-11-02'
GROUP BY sensor_type
"""


def dashboard_overview_rates(spark: SparkSession, base_dir: str,
                             as_of: str = "2025-11-02 12:00:00") -> DataFrame:
    """Sensor status counts with online rate, today's alerts and handled rate."""
    sensors = load(spark, base_dir, "sensors", ["status"])
    alerts = load(spark, base_dir, "alerts", ["status", "first_alert_time"])
    s = sensors.agg(F.count(F.lit(1)).alias("total"),
                    F.count_if(F.col("status") == 1).alias("online"),
                    F.count_if(F.col("status") == 0).alias("offline"),
                    F.count_if(F.col("status") == 2).alias("fault"))
    a = (alerts.where(F.col("first_alert_time")
                      >= F.date_trunc("day", ts(as_of)))
         .agg(F.count(F.lit(1)).alias("today_total"),
              F.count_if(F.col("status").isin(*HANDLED_ALERT_STATUSES))
              .alias("today_handled")))

    def pct(num: str, den: str) -> Column:
        ratio = F.round(F.col(num).cast("decimal(20,0)")
                        / F.col(den).cast("decimal(20,0)"), 4)
        return F.when(F.col(den) == 0, F.lit(0.0)).otherwise(
            (ratio * 100).cast("double"))

    return (with_row(s, a)
            .select("total", "online", "offline", "fault",
                    pct("online", "total").alias("online_rate"),
                    "today_total", "today_handled",
                    pct("today_handled", "today_total").alias("confirm_rate")))


DASHBOARD_OVERVIEW_RATES_SQL = """
WITH s AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE status = 1) AS online,
         count(*) FILTER (WHERE status = 0) AS offline,
         count(*) FILTER (WHERE status = 2) AS fault
  FROM sensors
), a AS (
  SELECT count(*) AS today_total,
         count(*) FILTER (WHERE status IN (4, 1, 5, 6)) AS today_handled
  FROM alerts WHERE first_alert_time >= TIMESTAMPTZ '2025-11-02 00:00:00+00'
)
SELECT total, online, offline, fault,
       CASE WHEN total = 0 THEN 0.0 ELSE round(online::DOUBLE / total, 4) * 100 END AS online_rate,
       today_total, today_handled,
       CASE WHEN today_total = 0 THEN 0.0 ELSE round(today_handled::DOUBLE / today_total, 4) * 100 END AS confirm_rate
FROM s, a
"""


# -------------------------------------------------------------------- lists

def recent_alert_ticker(spark: SparkSession, base_dir: str,
                        n: int = 10) -> DataFrame:
    """The newest alerts as banner lines ``[HH:mm:ss] sensor - LEVEL: value``."""
    alerts = load(spark, base_dir, "alerts",
                  ["alert_id", "alert_no", "sensor_id", "sensor_name", "level",
                   "alert_value", "first_alert_time"])
    top = top_rows(alerts, newest_first(), n, name="rank")
    line = F.concat(F.lit("["), F.date_format("first_alert_time", "HH:mm:ss"),
                    F.lit("] "), F.coalesce("sensor_name", "sensor_id"),
                    F.lit(" - "), F.col("level"), F.lit(": "),
                    fmt4(F.col("alert_value")))
    return top.select(F.col("rank").cast("int").alias("rank"), "alert_no",
                      line.alias("line"))


RECENT_ALERT_TICKER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY first_alert_time DESC, alert_id DESC) AS INT) AS rank,
       alert_no,
       '[' || strftime(first_alert_time, '%H:%M:%S') || '] ' || coalesce(sensor_name, sensor_id)
         || ' - ' || level || ': ' || printf('%.4f', alert_value) AS line
FROM alerts ORDER BY first_alert_time DESC, alert_id DESC LIMIT 10
"""


def alert_page(spark: SparkSession, base_dir: str, page: int = 1,
               size: int = 20) -> DataFrame:
    """One page of the alert list, newest first, with the total count."""
    alerts = load(spark, base_dir, "alerts",
                  ["alert_id", "alert_no", "sensor_id", "level", "status",
                   "first_alert_time"])
    rows = top_rows(alerts, newest_first(), size, skip=(page - 1) * size)
    total = alerts.agg(F.count(F.lit(1)).alias("total"))
    return (with_row(rows, total)
            .select("position", "alert_no", "sensor_id", "level",
                    F.col("status").cast("int").alias("status"),
                    "first_alert_time", "total"))


ALERT_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY first_alert_time DESC, alert_id DESC) AS position,
         alert_no, sensor_id, level, CAST(status AS INT) AS status, first_alert_time,
         count(*) OVER () AS total
  FROM alerts
) WHERE position > 0 AND position <= 20
"""


def export_alerts(alerts: DataFrame, start: str | None, end: str | None,
                  tunnel: str | None = None, sensor_type: str | None = None,
                  cap: int = 10000) -> DataFrame:
    """Filtered alerts, newest first, at most ``cap`` rows, ranked from 1."""
    cond = all_of([_between("first_alert_time", start, end)]
                  + ([F.col("tunnel") == tunnel] if tunnel is not None else [])
                  + ([F.col("sensor_type") == sensor_type]
                     if sensor_type is not None else []))
    top = top_rows(alerts.where(cond), newest_first(), cap, name="rank")
    return top.select(F.col("rank").cast("int").alias("rank"), "alert_no",
                      "sensor_id", "sensor_type", "tunnel", "level",
                      "alert_value", F.col("status").cast("int").alias("status"),
                      "first_alert_time")


def alert_export(spark: SparkSession, base_dir: str,
                 start: str = "2025-09-01 00:00:00",
                 end: str = "2025-11-03 00:00:00", tunnel: str | None = None,
                 sensor_type: str | None = None) -> DataFrame:
    """Export rows for the alert spreadsheet (see ``sinks.write_csv``)."""
    return export_alerts(load(spark, base_dir, "alerts"), start, end, tunnel,
                         sensor_type)


ALERT_EXPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY first_alert_time DESC, alert_id DESC) AS INT) AS rank,
       alert_no, sensor_id, sensor_type, tunnel, level, alert_value,
       CAST(status AS INT) AS status, first_alert_time
FROM alerts
WHERE first_alert_time >= TIMESTAMPTZ '2025-09-01 00:00:00+00'
  AND first_alert_time <= TIMESTAMPTZ '2025-11-03 00:00:00+00'
ORDER BY first_alert_time DESC, alert_id DESC LIMIT 10000
"""


def lifecycle_filter(tunnel=None, sensor_type=None, start=None, end=None,
                     status=None, level=None, sensor_id=None) -> Column:
    """Only the first available filter group applies, in fixed precedence.

    tunnel+range, type+range, range, status, level, sensor; else no filter.
    The choice is made on the parameters, so the plan holds one predicate.
    """
    has_range = start is not None and end is not None
    rng = _between("first_alert_time", start, end) if has_range else None
    if tunnel is not None and has_range:
        return (F.col("tunnel") == tunnel) & rng
    if sensor_type is not None and has_range:
        return (F.col("sensor_type") == sensor_type) & rng
    if has_range:
        return rng
    if status is not None:
        return F.col("status") == status
    if level is not None:
        return F.col("level") == level
    if sensor_id is not None:
        return F.col("sensor_id") == sensor_id
    return F.lit(True)


def alert_lifecycle_search(spark: SparkSession, base_dir: str,
                           tunnel: str | None = None,
                           sensor_type: str | None = None,
                           start: str | None = None, end: str | None = None,
                           status: int | None = None, level: str | None = None,
                           sensor_id: str | None = None) -> DataFrame:
    """Alerts of the first applicable filter group, numbered newest first."""
    alerts = load(spark, base_dir, "alerts",
                  ["alert_id", "alert_no", "tunnel", "sensor_type", "level",
                   "status", "first_alert_time", "sensor_id"])
    chosen = alerts.where(lifecycle_filter(tunnel, sensor_type, start, end,
                                           status, level, sensor_id))
    numbered = global_position(chosen, newest_first(),
                               F.date_trunc("day", "first_alert_time"),
                               descending=True)
    return numbered.select("position", "alert_no", "tunnel", "sensor_type",
                           "level", F.col("status").cast("int").alias("status"),
                           "first_alert_time")


ALERT_LIFECYCLE_SEARCH_SQL = """
SELECT row_number() OVER (ORDER BY first_alert_time DESC, alert_id DESC) AS position,
       alert_no, tunnel, sensor_type, level, CAST(status AS INT) AS status, first_alert_time
FROM alerts
"""


def alert_search(spark: SparkSession, base_dir: str, keyword: str | None = "gas",
                 level: str | None = None, tunnel: str | None = None,
                 sensor_type: str | None = None, status: int | None = None,
                 start: str | None = None, end: str | None = None,
                 page: int = 1, size: int = 20) -> DataFrame:
    """Keyword-scored alert search with exact filters, ranked and paged.

    score = number of the five text fields containing the keyword, ignoring
    case.  With any filter present the keyword only ranks; alone it must hit.
    """
    alerts = load(spark, base_dir, "alerts",
                  ["alert_no", "sensor_name", "location", "description",
                   "rule_name", "level", "tunnel", "sensor_type", "status",
                   "first_alert_time"])
    fields = ["alert_no", "sensor_name", "location", "description", "rule_name"]
    if keyword:
        kw = F.lit(keyword.lower())
        score = sum((F.coalesce(F.lower(F.col(c)).contains(kw), F.lit(False))
                     .cast("int") for c in fields), F.lit(0))
    else:
        score = F.lit(0)
    filters = [F.col(c) == v for c, v in (("level", level), ("tunnel", tunnel),
                                          ("sensor_type", sensor_type),
                                          ("status", status)) if v is not None]
    if start is not None or end is not None:
        filters.append(_between("first_alert_time", start, end))
    scored = alerts.withColumn("score", score.cast("int"))
    if filters:
        scored = scored.where(all_of(filters))
    elif keyword:
        scored = scored.where(F.col("score") >= 1)
    rows = top_rows(scored, [F.col("score").desc(), F.col("alert_no").asc()],
                    size, skip=(page - 1) * size)
    return rows.select("position", "alert_no", "score", "level",
                       "first_alert_time")


ALERT_SEARCH_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY score DESC, alert_no ASC) AS position,
         alert_no, score, level, first_alert_time
  FROM (
    SELECT alert_no, level, first_alert_time,
           CAST(coalesce(contains(lower(alert_no), 'gas'), false)::INT
              + coalesce(contains(lower(sensor_name), 'gas'), false)::INT
              + coalesce(contains(lower(location), 'gas'), false)::INT
              + coalesce(contains(lower(description), 'gas'), false)::INT
              + coalesce(contains(lower(rule_name), 'gas'), false)::INT AS INT) AS score
    FROM alerts
  ) WHERE score >= 1
) WHERE position <= 20
"""


def unconfirmed_queue(spark: SparkSession, base_dir: str,
                      as_of: str = "2025-11-02 12:00:00") -> DataFrame:
    """Pending alerts of the last 24 hours, oldest first, with waiting time."""
    end = ts(as_of)
    alerts = load(spark, base_dir, "alerts",
                  ["alert_id", "alert_no", "level", "status", "first_alert_time"])
    waiting = alerts.where((F.col("status") == 0)
                           & (F.col("first_alert_time")
                              > end - F.expr("INTERVAL 24 HOURS"))
                           & (F.col("first_alert_time") <= end))
    numbered = global_position(
        waiting, [F.col("first_alert_time").asc(), F.col("alert_id").asc()],
        F.date_trunc("hour", "first_alert_time"))
    waited = F.floor((F.unix_micros(end) - F.unix_micros("first_alert_time"))
                     / F.lit(1_000_000)).cast("bigint")
    return numbered.select("position", "alert_no", "level", "first_alert_time",
                           waited.alias("waited_s"))


UNCONFIRMED_QUEUE_SQL = """
SELECT row_number() OVER (ORDER BY first_alert_time, alert_id) AS position,
       alert_no, level, first_alert_time,
       CAST(floor(epoch_us(TIMESTAMPTZ '2025-11-02 12:00:00+00' - first_alert_time) / 1000000) AS BIGINT) AS waited_s
FROM alerts
WHERE status = 0
  AND first_alert_time > TIMESTAMPTZ '2025-11-01 12:00:00+00'
  AND first_alert_time <= TIMESTAMPTZ '2025-11-02 12:00:00+00'
"""


# -------------------------------------------------------------------- texts

def alert_description_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable description: type, level, value and threshold with units."""
    alerts = load(spark, base_dir, "alerts",
                  ["alert_no", "sensor_type", "level", "alert_value",
                   "threshold_value"])
    unit = unit_of(F.col("sensor_type"))
    head = F.concat(F.coalesce("sensor_type", F.lit("UNKNOWN")), F.lit(" "),
                    F.col("level"), F.lit(": value "), fmt4(F.col("alert_value")),
                    F.lit(" "), unit)
    tail = F.concat(F.lit(", threshold "), fmt4(F.col("threshold_value")),
                    F.lit(" "), unit)
    return alerts.select("alert_no",
                         F.concat(head, F.coalesce(tail, F.lit(""))).alias("text"))


ALERT_DESCRIPTION_TEXT_SQL = """
SELECT alert_no,
       coalesce(sensor_type, 'UNKNOWN') || ' ' || level || ': value ' || printf('%.4f', alert_value)
       || ' ' || u.unit
       || CASE WHEN threshold_value IS NULL THEN ''
               ELSE ', threshold ' || printf('%.4f', threshold_value) || ' ' || u.unit END AS text
FROM alerts, LATERAL (SELECT CASE sensor_type WHEN 'GAS' THEN '% CH4' WHEN 'DUST' THEN 'mg/m³'
      WHEN 'CO' THEN 'ppm' WHEN 'TEMPERATURE' THEN '℃' WHEN 'WIND' THEN 'm/s' ELSE '' END AS unit) u
"""


def notification_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notification body, one line per present field, and an urgency flag."""
    alerts = load(spark, base_dir, "alerts",
                  ["alert_no", "sensor_name", "location", "level", "alert_value",
                   "first_alert_time"])
    body = F.concat_ws(
        "\n",
        F.concat(F.lit("Alert "), F.col("alert_no")),
        F.concat(F.lit("Sensor "), F.col("sensor_name")),
        F.concat(F.lit("Location "), F.col("location")),
        F.concat(F.lit("Level "), F.col("level")),
        F.concat(F.lit("Value "), fmt4(F.col("alert_value"))),
        F.concat(F.lit("Time "),
                 F.date_format("first_alert_time", "yyyy-MM-dd HH:mm:ss")))
    urgent = F.coalesce(F.col("level").isin("ALERT", "EMERGENCY"), F.lit(False))
    return alerts.select("alert_no", body.alias("body"), urgent.alias("urgent"))


NOTIFICATION_TEXT_SQL = """
SELECT alert_no,
       concat_ws(chr(10), 'Alert ' || alert_no, 'Sensor ' || sensor_name,
                 'Location ' || location, 'Level ' || level,
                 'Value ' || printf('%.4f', alert_value),
                 'Time ' || strftime(first_alert_time, '%Y-%m-%d %H:%M:%S')) AS body,
       coalesce(level IN ('ALERT', 'EMERGENCY'), false) AS urgent
FROM alerts
"""


def dispatch_rows(alerts: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per alert and distinct channel.

    Tier alerts (rule_id 0) go to every known channel; rule alerts use their
    rule's comma-separated list (items trimmed, empty items dropped).
    """
    channels = (F.broadcast(rules.select("rule_id", "notification_channels")))
    joined = alerts.select("alert_no", "rule_id", "level").join(
        channels, "rule_id", "left")
    listed = F.filter(
        F.transform(F.split(F.col("notification_channels"), ","),
                    lambda c: F.regexp_replace(c, r"(?U)^\s+|\s+$", "")),
        lambda c: c != "")
    chosen = (F.when(F.col("rule_id") == 0,
                     F.array(*[F.lit(c) for c in CHANNELS]))
              .otherwise(listed))
    exploded = joined.select("alert_no", "level",
                             F.explode(F.array_distinct(chosen)).alias("channel"))
    return exploded.select(
        "alert_no", "channel",
        F.col("channel").isin(*CHANNELS).alias("known"),
        F.coalesce(F.col("level").isin("ALERT", "EMERGENCY"),
                   F.lit(False)).alias("urgent"))


def notification_dispatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notification rows per alert and channel (batch form)."""
    return dispatch_rows(
        load(spark, base_dir, "alerts", ["alert_no", "rule_id", "level"]),
        load(spark, base_dir, "alert_rules",
             ["rule_id", "notification_channels"]))


NOTIFICATION_DISPATCH_SQL = r"""
WITH tier AS (
  SELECT a.alert_no, c.channel, a.level
  FROM alerts a, (VALUES ('SMS'), ('EMAIL'), ('VOICE'), ('WEBHOOK')) c(channel)
  WHERE a.rule_id = 0
), listed AS (
  SELECT DISTINCT a.alert_no, u.item AS channel, a.level
  FROM alerts a JOIN alert_rules r ON a.rule_id = r.rule_id,
       LATERAL (SELECT regexp_replace(unnest(string_split(r.notification_channels, ',')), '^\s+|\s+$', '', 'g')
                AS item) u
  WHERE a.rule_id <> 0 AND u.item <> ''
)
SELECT alert_no, channel, channel IN ('SMS', 'EMAIL', 'VOICE', 'WEBHOOK') AS known,
       coalesce(level IN ('ALERT', 'EMERGENCY'), false) AS urgent
FROM (SELECT * FROM tier UNION ALL SELECT * FROM listed)
"""


# ------------------------------------------------------------ escalation etc.

def escalations(alerts: DataFrame, as_of: str, timeout_minutes: int = 2) -> DataFrame:
    """Pending alerts whose confirmation is overdue at ``as_of`` move one level up."""
    now = ts(as_of)
    t = F.make_dt_interval(mins=F.lit(timeout_minutes))
    t2 = F.make_dt_interval(mins=F.lit(2 * timeout_minutes))
    lvl = F.col("escalation_level")
    to_level = (F.when((lvl == "DUTY") & (F.col("created_at") <= now - t),
                       F.lit("SHIFT_LEADER"))
                .when((lvl == "SHIFT_LEADER") & (F.col("created_at") <= now - t2),
                      F.lit("MINE_MANAGER")))
    return (alerts.where(F.col("status") == 0)
            .select("alert_no", lvl.alias("from_level"), to_level.alias("to_level"))
            .where(F.col("to_level").isNotNull()))


def alert_escalation(spark: SparkSession, base_dir: str,
                     as_of: str = "2025-11-03 00:00:00",
                     timeout_minutes: int = 2) -> DataFrame:
    """Escalations due among the stored alerts."""
    return escalations(load(spark, base_dir, "alerts",
                            ["alert_no", "status", "escalation_level", "created_at"]),
                       as_of, timeout_minutes)


ALERT_ESCALATION_SQL = """
SELECT alert_no, escalation_level AS from_level,
       CASE WHEN escalation_level = 'DUTY' THEN 'SHIFT_LEADER' ELSE 'MINE_MANAGER' END AS to_level
FROM alerts
WHERE status = 0 AND (
  (escalation_level = 'DUTY' AND created_at <= TIMESTAMPTZ '2025-11-03 00:00:00+00' - INTERVAL 2 MINUTE)
  OR (escalation_level = 'SHIFT_LEADER' AND created_at <= TIMESTAMPTZ '2025-11-03 00:00:00+00' - INTERVAL 4 MINUTE))
"""


def alert_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each alert's handling and escalation records, newest first."""
    actions = load(spark, base_dir, "alert_actions",
                   ["action_id", "alert_no", "action_type", "operator",
                    "created_at"])
    known = load(spark, base_dir, "alerts", ["alert_no"])
    w = Window.partitionBy("alert_no").orderBy(F.col("created_at").desc(),
                                               F.col("action_id").desc())
    return (actions.join(known, "alert_no", "left_semi")
            .select("alert_no", F.row_number().over(w).cast("int").alias("seq"),
                    "action_id",
                    F.when(F.col("action_type") == "ESCALATE",
                           F.lit("ESCALATION")).otherwise(F.lit("DISPOSAL"))
                    .alias("kind"),
                    "action_type", "operator", "created_at"))


ALERT_TIMELINE_SQL = """
SELECT alert_no,
       CAST(row_number() OVER (PARTITION BY alert_no ORDER BY created_at DESC, action_id DESC) AS INT) AS seq,
       action_id,
       CASE WHEN action_type = 'ESCALATE' THEN 'ESCALATION' ELSE 'DISPOSAL' END AS kind,
       action_type, operator, created_at
FROM alert_actions WHERE alert_no IN (SELECT alert_no FROM alerts)
"""


# ---------------------------------------------------------- handling figures

def _delay_s(step: str) -> Column:
    d = (F.unix_micros(step) - F.unix_micros("first_alert_time")).cast(
        "double") / 1e6
    # greatest() skips nulls, and a step not taken has no delay.
    return F.when(d.isNotNull(), F.greatest(d, F.lit(0.0)))


def alert_response_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean confirm/process/recover/close delays per level and target share.

    Response targets: EMERGENCY at once (0 s), ALERT 5 minutes, WARNING 30
    minutes; other levels have none.
    """
    alerts = load(spark, base_dir, "alerts",
                  ["level", "first_alert_time", "confirmed_at", "processing_at",
                   "recovered_at", "closed_at"])
    target = (F.when(F.col("level") == "EMERGENCY", F.lit(0.0))
              .when(F.col("level") == "ALERT", F.lit(300.0))
              .when(F.col("level") == "WARNING", F.lit(1800.0)))
    d = alerts.select("level", target.alias("target"),
                      _delay_s("confirmed_at").alias("c"),
                      _delay_s("processing_at").alias("p"),
                      _delay_s("recovered_at").alias("r"),
                      _delay_s("closed_at").alias("x"))
    confirmed = F.count("c")
    within = F.count_if(F.col("c") <= F.col("target"))
    return d.groupBy("level").agg(
        F.count(F.lit(1)).alias("alerts"), confirmed.alias("confirmed"),
        F.avg("c").alias("avg_confirm_s"), F.avg("p").alias("avg_process_s"),
        F.avg("r").alias("avg_recover_s"), F.avg("x").alias("avg_close_s"),
        F.when(F.max("target").isNull() | (confirmed == 0), F.lit(None))
        .otherwise(within / confirmed).cast("double").alias("within_target"))


ALERT_RESPONSE_TIMES_SQL = """
WITH d AS (
  SELECT level,
         CASE level WHEN 'EMERGENCY' THEN 0.0 WHEN 'ALERT' THEN 300.0 WHEN 'WARNING' THEN 1800.0 END AS target,
         CASE WHEN confirmed_at < first_alert_time THEN 0 ELSE epoch_us(confirmed_at - first_alert_time) / 1e6 END AS c,
         CASE WHEN processing_at < first_alert_time THEN 0 ELSE epoch_us(processing_at - first_alert_time) / 1e6 END AS p,
         CASE WHEN recovered_at < first_alert_time THEN 0 ELSE epoch_us(recovered_at - first_alert_time) / 1e6 END AS r,
         CASE WHEN closed_at < first_alert_time THEN 0 ELSE epoch_us(closed_at - first_alert_time) / 1e6 END AS x
  FROM alerts
)
SELECT level, count(*) AS alerts, count(c) AS confirmed,
       avg(c) AS avg_confirm_s, avg(p) AS avg_process_s, avg(r) AS avg_recover_s,
       avg(x) AS avg_close_s,
       CASE WHEN max(target) IS NULL OR count(c) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE c <= target))::DOUBLE / count(c) END AS within_target
FROM d GROUP BY level
"""


def approx_response_quantiles(spark: SparkSession, base_dir: str,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of confirmation delay per level.

    ``percentile_approx`` keeps a mergeable sketch per level, so the work is a
    partial aggregate on every partition; its rank error is 1/accuracy.
    """
    alerts = load(spark, base_dir, "alerts",
                  ["level", "first_alert_time", "confirmed_at"])
    d = alerts.where(F.col("confirmed_at").isNotNull()).select(
        "level", _delay_s("confirmed_at").alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return (d.groupBy("level")
            .agg(F.count(F.lit(1)).alias("confirmed"), q.alias("q"))
            .select("level", "confirmed", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90")))


def alert_handling_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per level: alerts, disposals, escalations, field-action runs, successes.

    The action log and the runs are reduced to one row per alert before they
    meet the alerts, so no join fans out.
    """
    alerts = load(spark, base_dir, "alerts", ["alert_id", "alert_no", "level"])
    actions = load(spark, base_dir, "alert_actions", ["alert_no", "action_type"])
    runs = load(spark, base_dir, "action_runs", ["alert_id", "status"])
    per_alert_actions = actions.groupBy("alert_no").agg(
        F.count_if(F.col("action_type") != "ESCALATE").alias("disposals"),
        F.count_if(F.col("action_type") == "ESCALATE").alias("escalations"))
    per_alert_runs = (runs.where(F.col("alert_id").isNotNull())
                      .groupBy("alert_id")
                      .agg(F.count(F.lit(1)).alias("runs"),
                           F.count_if(F.col("status") == 2).alias("run_success")))
    joined = (alerts.join(per_alert_actions, "alert_no", "left")
              .join(per_alert_runs, "alert_id", "left"))
    return joined.groupBy("level").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.coalesce(F.sum("disposals"), F.lit(0)).alias("disposals"),
        F.coalesce(F.sum("escalations"), F.lit(0)).alias("escalations"),
        F.coalesce(F.sum("runs"), F.lit(0)).alias("runs"),
        F.coalesce(F.sum("run_success"), F.lit(0)).alias("run_success"),
        F.count_if(F.col("runs") > 0).alias("alerts_with_runs"))


ALERT_HANDLING_KPIS_SQL = """
WITH ac AS (
  SELECT alert_no, count(*) FILTER (WHERE action_type <> 'ESCALATE') AS disposals,
         count(*) FILTER (WHERE action_type = 'ESCALATE') AS escalations
  FROM alert_actions GROUP BY alert_no
), ru AS (
  SELECT alert_id, count(*) AS runs, count(*) FILTER (WHERE status = 2) AS run_success
  FROM action_runs WHERE alert_id IS NOT NULL GROUP BY alert_id
)
SELECT a.level, count(*) AS alerts,
       coalesce(sum(ac.disposals), 0)::BIGINT AS disposals,
       coalesce(sum(ac.escalations), 0)::BIGINT AS escalations,
       coalesce(sum(ru.runs), 0)::BIGINT AS runs,
       coalesce(sum(ru.run_success), 0)::BIGINT AS run_success,
       count(*) FILTER (WHERE ru.runs > 0) AS alerts_with_runs
FROM alerts a LEFT JOIN ac ON a.alert_no = ac.alert_no
     LEFT JOIN ru ON a.alert_id = ru.alert_id
GROUP BY a.level
"""
