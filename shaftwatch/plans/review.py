"""Reviews after the fact: missed alarms, alarm floods, restated figures, and
what a requested threshold would have changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shaftwatch.functions.expr import ACTIVE_ALERT_STATUSES, LEVELS, reaches, ts
from shaftwatch.sources.tables import load


def missed_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor hours at the alarm tier for which no ALERT or EMERGENCY exists.

    Readings are counted per sensor and hour before they meet the alerts, and
    an alert covers every hour that it spans.
    """
    sensors = load(spark, base_dir, "sensors", ["sensor_id", "type", "zone_code", "alarm_threshold"])
    readings = load(spark, base_dir, "readings", ["sensor_id", "ts", "value", "quality"])
    wind = F.first("type") == "WIND"
    critical = (readings.where("quality = 1").join(sensors, "sensor_id")
                .where(reaches(F.col("value"), F.col("alarm_threshold"), F.col("type")))
                .groupBy("sensor_id", F.date_trunc("hour", "ts").alias("hour_start"))
                .agg(F.first("zone_code").alias("zone_code"), F.count("*").alias("critical_readings"),
                     F.min("ts").alias("first_ts"),
                     F.when(wind, F.min("value")).otherwise(F.max("value")).alias("worst_value")))
    first, last = (F.date_trunc("hour", f"{x}_alert_time") for x in ("first", "last"))
    covered = (load(spark, base_dir, "alerts", ["sensor_id", "level", "first_alert_time", "last_alert_time"])
               .where(F.col("level").isin("ALERT", "EMERGENCY") & (first <= last))
               .select("sensor_id", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR")))
                       .alias("hour_start")).distinct())
    return critical.join(covered, ["sensor_id", "hour_start"], "left_anti").select(
        "sensor_id", "hour_start", "zone_code", "critical_readings", "first_ts", "worst_value")


def threshold_change_impact(spark: SparkSession, base_dir: str, as_of: str = "2025-11-03 00:00:00",
                            days: int = 30) -> DataFrame:
    """Minutes at the present and at the requested tier, per pending request.

    Readings shrink to the lowest and highest value of each sensor minute
    first, which is all that a tier needs.
    """
    sensors = load(spark, base_dir, "sensors")
    present = F.create_map(*[x for kind, column in (
        ("WARNING", "warning_threshold"), ("ALARM", "alarm_threshold"), ("POWER_OFF", "power_off_threshold"))
        for x in (F.lit(kind), F.col(column))])
    pending = (load(spark, base_dir, "threshold_requests",
                    ["request_id", "sensor_id", "threshold_type", "new_value", "status"])
               .where((F.col("status") == 0) & F.col("threshold_type").isin("WARNING", "ALARM", "POWER_OFF"))
               .join(sensors.select("sensor_id", "type", present.alias("tiers")), "sensor_id")
               .withColumn("tier", F.col("tiers")[F.col("threshold_type")]))
    end = ts(as_of)
    minutes = (load(spark, base_dir, "readings", ["sensor_id", "ts", "value", "quality"])
               .where((F.col("quality") == 1) & (F.col("ts") < end)
                      & (F.col("ts") >= end - F.make_dt_interval(days=F.lit(days))))
               .groupBy("sensor_id", F.date_trunc("minute", "ts").alias("minute"))
               .agg(F.min("value").alias("low"), F.max("value").alias("high")))

    def at(tier: str) -> Column:
        return F.when(F.col("type") == "WIND", F.col("low") <= F.col(tier)).otherwise(F.col("high") >= F.col(tier))

    tier_known = F.first("tier").isNotNull()
    return (pending.join(minutes, "sensor_id", "left").groupBy("request_id", "sensor_id", "threshold_type")
            .agg(F.count("minute").alias("minutes"), F.when(tier_known, F.count_if(at("tier"))).alias("minutes_now"),
                 F.count_if(at("new_value")).alias("minutes_new")))


def incidents(alerts: DataFrame, sensors: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """Alerts of a zone chained while at most ``quiet_minutes`` lie between their spans.

    An alert opens an incident if no earlier span reaches to it.  How far
    earlier spans reach is found per day, and carried over days by one row per
    zone and day, so no task sorts all alerts of a zone.
    """
    spans = (alerts.join(sensors.where("zone_code IS NOT NULL").select("sensor_id", "zone_code"), "sensor_id")
             .withColumn("start", F.col("first_alert_time"))
             .withColumn("end", F.greatest("first_alert_time", "last_alert_time"))
             .withColumn("day", F.to_date("start")))

    def highest_before(rows: DataFrame, value: str, name: str, inclusive: bool) -> DataFrame:
        """The greatest ``value`` so far in the zone, by start."""
        inside = (Window.partitionBy("zone_code", "day").orderBy("start", "alert_id")
                  .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
        days = Window.partitionBy("zone_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        carried = (rows.groupBy("zone_code", "day").agg(F.max(value).alias("_m"))
                   .select("zone_code", "day", F.max("_m").over(days).alias("_carried")))
        return (rows.withColumn("_inside", F.max(value).over(inside)).join(carried, ["zone_code", "day"])
                .withColumn(name, F.greatest("_inside", "_carried")).drop("_inside", "_carried"))

    reached = highest_before(spans, "end", "reach", inclusive=False)
    quiet = F.make_dt_interval(mins=F.lit(quiet_minutes))
    opens = F.col("reach").isNull() | (F.col("start") > F.col("reach") + quiet)
    grouped = highest_before(reached.withColumn("opened", F.when(opens, F.col("start"))), "opened", "incident", True)
    rank = F.array_position(F.array(*[F.lit(x) for x in LEVELS]), F.col("level"))
    worst = F.max(F.when(rank > 0, rank))
    return (grouped.groupBy("zone_code", "incident")
            .agg(F.min("start").alias("start_ts"), F.max("end").alias("end_ts"), F.count("*").alias("alerts"),
                 F.countDistinct("sensor_id").alias("sensors"), worst.alias("worst"),
                 F.count_if(F.col("status").isin(*ACTIVE_ALERT_STATUSES)).alias("active_alerts"))
            .select("zone_code", "start_ts", "end_ts", "alerts", "sensors",
                    F.get(F.array(*[F.lit(x) for x in LEVELS]), (F.col("worst") - 1).cast("int")).alias("worst_level"),
                    "active_alerts"))


def alert_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per zone with their extent, worst level and alerts still active."""
    return incidents(
        load(spark, base_dir, "alerts",
             ["alert_id", "sensor_id", "level", "status", "first_alert_time", "last_alert_time"]),
        load(spark, base_dir, "sensors", ["sensor_id", "zone_code"]))


def restated_daily_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor days whose mean or maximum changed after the day was over.

    A replayed reading counts once, from its first arrival; one without an
    arrival time was there in time.
    """
    unique = (load(spark, base_dir, "readings", ["sensor_id", "ts", "value", "created_at"])
              .groupBy("sensor_id", "ts", "value")
              .agg(F.min("created_at").alias("arrived"), F.count_if(F.col("created_at").isNull()).alias("unknown")))
    day_end = F.date_trunc("day", "ts") + F.expr("INTERVAL 1 DAY")
    late = (F.col("unknown") == 0) & (F.col("arrived") >= day_end)
    value, in_time = F.col("value"), F.when(~late, F.col("value"))

    def mean(of: Column) -> Column:
        return F.sum(of).cast("double") / F.when(F.count(of) > 0, F.count(of))

    return (unique.groupBy("sensor_id", F.to_date("ts").alias("day"))
            .agg(F.count_if(late).alias("late_readings"), mean(in_time).alias("first_avg"),
                 mean(value).alias("final_avg"), F.max(in_time).alias("first_max"), F.max(value).alias("final_max"))
            .where("late_readings > 0"))
