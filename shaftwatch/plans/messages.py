"""Message bodies for fault-order and trend-alert notifications.

As for alert notifications, a body is one line per field, a line left out
when its value is missing; the urgency flag marks fault orders of level HIGH
or CRITICAL and trend alerts of severity ALERT or CRITICAL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _line(label: str, value: Column) -> Column:
    return F.concat(F.lit(label + " "), value)


def fault_order_text(orders: DataFrame) -> DataFrame:
    body = F.concat_ws(
        "\n",
        _line("Fault order", F.col("order_no")),
        _line("Sensor", F.col("sensor_id")),
        _line("Fault", F.col("fault_type")),
        _line("Level", F.col("fault_level")),
        _line("Zone", F.col("zone_code")),
        _line("Assignee", F.col("assignee")),
        _line("Time", F.date_format("fault_time", "yyyy-MM-dd HH:mm:ss")))
    urgent = F.coalesce(F.col("fault_level").isin("HIGH", "CRITICAL"),
                        F.lit(False))
    return orders.select("order_no", body.alias("body"), urgent.alias("urgent"))


def trend_alert_text(trends: DataFrame) -> DataFrame:
    """Bodies for trend alerts as produced by ``trends.trend_alerts``."""
    values = F.array_join(F.transform(
        "period_values", lambda v: F.format_string("%.4f", v)), " -> ")
    body = F.concat_ws(
        "\n",
        _line("Trend rule", F.col("rule_code")),
        _line("Location", F.col("location")),
        _line("Type", F.col("sensor_type")),
        _line("Period", F.concat(F.col("start_date").cast("string"),
                                 F.lit(" to "),
                                 F.col("end_date").cast("string"))),
        _line("Values", values),
        _line("Severity", F.col("severity")))
    urgent = F.coalesce(F.col("severity").isin("ALERT", "CRITICAL"),
                        F.lit(False))
    return trends.select("trend_rule_id", "location", body.alias("body"),
                         urgent.alias("urgent"))
