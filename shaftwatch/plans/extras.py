"""Smaller building blocks around the main jobs.

* ``rule_alert_rows`` - rule-engine hits as alert rows: threshold by level
  from the sensor's tiers, rule name looked up by code (the code when the
  definition is missing);
* ``history_statistics`` - the per-sensor report rows with the sensor's
  chart series nested as an array, for one sensor, a type or a zone;
* ``location_zone_map`` - each location to one zone (the smallest code);
* ``register_sink`` / ``run_sinks`` - named output handlers for
  ``foreachBatch``;
* ``expression_rules`` - rules whose condition is a Spark SQL expression,
  checked against the input schema before use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.plans.history import dimension_width
from shaftwatch.plans.reports import history_report_rows, report_period
from shaftwatch.sources.tables import load


def rule_alert_rows(hits: DataFrame, sensors: DataFrame,
                    definitions: DataFrame) -> DataFrame:
    """Alert rows for rule-engine hits (reading_id, sensor_id, ts,
    rule_code, level)."""
    names = (definitions.groupBy("rule_code")
             .agg(F.max_by("rule_name", "version").alias("rule_name")))
    tiers = sensors.select("sensor_id", "warning_threshold", "alarm_threshold",
                           "power_off_threshold")
    j = (hits.join(tiers, "sensor_id", "left")
         .join(F.broadcast(names), "rule_code", "left"))
    threshold = (F.when(F.col("level") == "EMERGENCY",
                        F.col("power_off_threshold"))
                 .when(F.col("level") == "ALERT", F.col("alarm_threshold"))
                 .when(F.col("level") == "WARNING", F.col("warning_threshold")))
    return j.select("reading_id", "sensor_id", "ts", "rule_code",
                    F.coalesce("rule_name", "rule_code").alias("rule_name"),
                    "level", threshold.alias("threshold_value"))


def history_statistics(spark: SparkSession, base_dir: str,
                       sensor_type: str | None = None,
                       zone_code: str | None = None,
                       sensor_id: str | None = None,
                       dimension: str = "DAY",
                       as_of: str = "2025-11-03 00:00:00",
                       period: str = "MONTH") -> DataFrame:
    """Report statistics per matching sensor with its series nested.

    The series is the sensor's windowed means over the period (width by
    ``dimension``), ascending, as an array of (window_end, avg, count).
    """
    sensors = load(spark, base_dir, "sensors")
    if sensor_id is not None:
        sensors = sensors.where(F.col("sensor_id") == sensor_id)
    types = sensor_type or ",".join(
        r.type for r in sensors.select("type").distinct().collect()
        if r.type is not None)
    start, end = report_period(as_of, period)
    readings = load(spark, base_dir, "readings", ["sensor_id", "ts", "value"])
    rows = history_report_rows(readings, sensors,
                               load(spark, base_dir, "alerts"), types, start,
                               end, zone_code)
    width = dimension_width(dimension)
    series = (readings.where((F.col("ts") >= start) & (F.col("ts") < end))
              .join(rows.select("sensor_id"), "sensor_id", "left_semi")
              .groupBy("sensor_id",
                       F.least(F.window("ts", width).end, end)
                       .alias("window_end"))
              .agg(F.round(F.sum("value") / F.count("value").cast(
                  "decimal(20,0)"), 4).cast("double").alias("avg_value"),
                   F.count(F.lit(1)).alias("point_count"))
              .groupBy("sensor_id")
              .agg(F.array_sort(F.collect_list(F.struct(
                  "window_end", "avg_value", "point_count"))).alias("series")))
    return rows.join(series, "sensor_id", "left")


def location_zone_map(sensors: DataFrame) -> DataFrame:
    """Each non-blank location to one zone: the smallest zone code."""
    return (sensors.where(F.col("zone_code").isNotNull()
                          & F.col("location").isNotNull()
                          & (F.trim("location") != ""))
            .groupBy("location").agg(F.min("zone_code").alias("zone_code")))


_SINKS: dict[str, Callable[[DataFrame, int], None]] = {}


def register_sink(name: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Register an output handler (batch DataFrame, batch id) by name."""
    _SINKS[name] = handler


def run_sinks(names: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function calling the named handlers in order."""
    missing = [n for n in names if n not in _SINKS]
    if missing:
        raise KeyError(f"unknown sinks: {missing}")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for n in names:
            _SINKS[n](batch, batch_id)
        batch.unpersist()

    return on_batch


def expression_rules(readings: DataFrame,
                     rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rows of ``readings`` matching rules given as (code, level, condition
    SQL expression); each expression is analysed against the schema first
    and a rule that does not resolve is rejected with an error."""
    parts = []
    for code, level, condition in rules:
        try:
            readings.select(F.expr(condition).cast("boolean")).schema
        except AnalysisException as exc:
            raise ValueError(f"rule {code}: condition does not resolve") from exc
        parts.append(readings.where(F.expr(condition)).select(
            "*", F.lit(code).alias("rule_code"), F.lit(level).alias("level")))
    if not parts:
        raise ValueError("no rules")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_feed(spark: SparkSession, source: str = "files", path: str | None = None,
              options: dict | None = None) -> DataFrame:
    """The raw feed as a stream: stored files, or a Kafka topic when the
    connector is on the classpath (key, value, offset and timestamp mapped
    to msg_key, payload, msg_offset and ingest_ts; topic kept)."""
    if source == "files":
        from shaftwatch.streaming.runner import stream_table
        return stream_table(spark, path)
    if source == "kafka":
        raw = spark.readStream.format("kafka").options(**(options or {})).load()
        return raw.select(F.col("offset").alias("msg_offset"), "topic",
                          F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("payload"),
                          F.col("timestamp").alias("ingest_ts"))
    raise ValueError("source must be 'files' or 'kafka'")


# Order of rule kinds when rules are listed for evaluation.
RULE_KIND_ORDER = ("COMPOUND", "TREND", "SINGLE_THRESHOLD")
LEVEL_RANK = {"INFO": 0, "WARNING": 1, "ALERT": 2, "EMERGENCY": 3}


def ordered_rule_definitions(definitions: DataFrame, sensor_type: str | None,
                             zone_code: str | None,
                             level_order: str = "severity") -> DataFrame:
    """Enabled definitions that apply to a type and zone (NULL scopes match
    anything), numbered COMPOUND, TREND, SINGLE_THRESHOLD and then by level
    descending.  ``level_order="severity"`` ranks levels by severity;
    ``"text"`` sorts the level names as text, as a plain ORDER BY on the
    level column does (WARNING before INFO, EMERGENCY and ALERT)."""
    from pyspark.sql import Window
    d = definitions.where(F.col("enabled") == 1)
    if sensor_type is not None:
        d = d.where(F.col("sensor_type").isNull()
                    | (F.col("sensor_type") == sensor_type))
    if zone_code is not None:
        d = d.where(F.col("zone_code").isNull()
                    | (F.col("zone_code") == zone_code))
    kind = F.coalesce(F.create_map(*[x for i, k in enumerate(RULE_KIND_ORDER)
                                     for x in (F.lit(k), F.lit(i))])[
        F.col("rule_type")], F.lit(len(RULE_KIND_ORDER)))
    if level_order == "severity":
        level = F.coalesce(F.create_map(*[x for k, v in LEVEL_RANK.items()
                                          for x in (F.lit(k), F.lit(v))])[
            F.col("level")], F.lit(-1)).desc()
    elif level_order == "text":
        level = F.col("level").desc()
    else:
        raise ValueError("level_order must be 'severity' or 'text'")
    # Rule definitions are configuration: a single ordered window is fine.
    w = Window.orderBy(kind, level, F.col("rule_code"), F.col("version").desc())
    return d.withColumn("position", F.row_number().over(w))


def zone_monitor_tree(latest: DataFrame, sensors: DataFrame) -> DataFrame:
    """Nested monitor view: one row per zone with its sensors (id, type,
    value, level) as an array and per-level counts; sensors without a zone
    are left out here and counted only in mine-wide totals."""
    from shaftwatch.functions.expr import tier_level
    j = sensors.join(latest.select("sensor_id", "value", "ts"), "sensor_id",
                     "left")
    level = tier_level(F.col("value"), F.col("warning_threshold"),
                       F.col("alarm_threshold"), F.col("power_off_threshold"),
                       F.col("type"))
    placed = j.withColumn("level", level).where(F.col("zone_code").isNotNull())
    return placed.groupBy("zone_code").agg(
        F.array_sort(F.collect_list(F.struct(
            "sensor_id", "type", "value", "ts", "level"))).alias("sensors"),
        F.count_if(F.col("level") == "EMERGENCY").alias("emergency"),
        F.count_if(F.col("level") == "ALERT").alias("alert"),
        F.count_if(F.col("level") == "WARNING").alias("warning"))
