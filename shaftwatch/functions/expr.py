"""Column expressions shared by the jobs.

All of these build JVM-side Catalyst expressions (no Python UDFs), so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sensor types of the platform.
SENSOR_TYPES = ("GAS", "CO", "DUST", "TEMPERATURE", "WIND")

# Alert levels, from least to most severe.
LEVELS = ("INFO", "WARNING", "ALERT", "EMERGENCY")

# Alert lifecycle status codes.
ALERT_STATUS = {0: "PENDING", 1: "PROCESSING", 2: "RESOLVED", 3: "IGNORED",
                4: "CONFIRMED", 5: "RECOVERED", 6: "CLOSED"}

# Statuses of an alert that is still active (pending, processing, confirmed).
ACTIVE_ALERT_STATUSES = (0, 1, 4)

# Statuses counted as "handled" on the dashboard (confirmed, processing,
# recovered, closed).
HANDLED_ALERT_STATUSES = (4, 1, 5, 6)

# Measurement unit per sensor type.
UNITS = {"GAS": "% CH4", "DUST": "mg/m³", "CO": "ppm",
         "TEMPERATURE": "℃", "WIND": "m/s"}

# Notification channels known to the dispatcher; tier alerts use all of them.
CHANNELS = ("SMS", "EMAIL", "VOICE", "WEBHOOK")


def ts(value: str) -> Column:
    """A timestamp literal; text is read in the session time zone (UTC)."""
    return F.to_timestamp(F.lit(value))


def day(value: str) -> Column:
    return F.to_date(F.lit(value))


def round4(col: Column) -> Column:
    """Round to 4 places half up and return a double.

    Decimal input is rounded exactly; callers keep values decimal up to here.
    """
    return F.round(col, 4).cast("double")


def mean4(col: Column) -> Column:
    """Mean of a decimal column rounded to 4 places half up, as a double.

    The division is done in decimal arithmetic on the exact sum, so halves
    are rounded up exactly (a decimal ``avg`` would first round to 8 places,
    a double mean can land just below a half).
    """
    total = F.sum(col)
    n = F.count(col).cast("decimal(20,0)")
    return F.round(total / n, 4).cast("double")


def sql_mean4(col: str) -> str:
    """The same exact half-up mean as DuckDB SQL text (integer arithmetic)."""
    units = f"(sum({col}) * 10000)::HUGEINT"
    n = f"count({col})"
    return (f"(sign(sum({col})) * ((abs({units}) * 2 + {n}) // (2 * {n})))"
            f"::DOUBLE / 10000")


def fmt4(col: Column) -> Column:
    """Text with exactly four decimals (half up), null stays null."""
    return col.cast("decimal(38,4)").cast("string")


def literal_map(mapping: dict) -> Column:
    """A constant map column built from a Python dict."""
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def unit_of(sensor_type: Column) -> Column:
    return F.coalesce(literal_map(UNITS)[sensor_type], F.lit(""))


def reaches(value: Column, threshold: Column, sensor_type: Column,
            direction: str = "type") -> Column:
    """True when ``value`` reaches the tier ``threshold``.

    With ``direction="type"`` WIND tiers are reached from above (low wind is
    dangerous: value <= tier) and every other type from below (value >=
    tier).  ``direction="ascending"`` compares every type with >=, as the
    platform's own tier check does.  A null tier never matches (false).
    """
    if direction == "ascending":
        return F.coalesce(value >= threshold, F.lit(False))
    if direction != "type":
        raise ValueError("direction must be 'type' or 'ascending'")
    return F.coalesce(
        F.when(sensor_type == "WIND", value <= threshold)
        .otherwise(value >= threshold),
        F.lit(False))


def tier_level(value: Column, warning: Column, alarm: Column,
               power_off: Column, sensor_type: Column,
               direction: str = "type") -> Column:
    """Three-tier classification: EMERGENCY, ALERT, WARNING or null."""
    return (F.when(reaches(value, power_off, sensor_type, direction),
                   F.lit("EMERGENCY"))
            .when(reaches(value, alarm, sensor_type, direction),
                  F.lit("ALERT"))
            .when(reaches(value, warning, sensor_type, direction),
                  F.lit("WARNING")))


def tier_threshold(level: Column, warning: Column, alarm: Column,
                   power_off: Column) -> Column:
    """The tier value that produced ``level``."""
    return (F.when(level == "EMERGENCY", power_off)
            .when(level == "ALERT", alarm)
            .when(level == "WARNING", warning))


def condition_holds(value: Column, condition: Column, threshold: Column,
                    threshold_max: Column) -> Column:
    """Evaluate a condition rule: GT, GTE, LT, LTE or inclusive BETWEEN.

    Null thresholds or an unknown condition type never hold (false, not null).
    """
    return F.coalesce(
        F.when(condition == "GT", value > threshold)
        .when(condition == "GTE", value >= threshold)
        .when(condition == "LT", value < threshold)
        .when(condition == "LTE", value <= threshold)
        .when(condition == "BETWEEN",
              (value >= threshold) & (value <= threshold_max)),
        F.lit(False))


def all_of(conditions: list[Column]) -> Column:
    """Conjunction of a list of predicates (true for an empty list)."""
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def any_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def optional_equals(df_cols: dict[str, Column], **params) -> Column:
    """AND of ``col == value`` for every parameter that is not None."""
    return all_of([df_cols[name] == F.lit(value)
                   for name, value in params.items() if value is not None])


def epoch_seconds(col: Column) -> Column:
    """Seconds since the epoch as a double (keeps sub-second precision)."""
    return F.unix_micros(col).cast("double") / 1e6


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / 1e6
