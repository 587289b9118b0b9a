import os

import pytest

from shaftwatch.plans import followup as U
from tests.conftest import data_root
from tests.support import check_against_sql


@pytest.mark.parametrize("query, sql", [(U.missed_field_actions, U.MISSED_FIELD_ACTIONS_SQL),
                                        (U.recovery_check, U.RECOVERY_CHECK_SQL),
                                        (U.maintenance_plan, U.MAINTENANCE_PLAN_SQL)])
def test_query_equals_sql(spark, query, sql):
    base = os.path.join(data_root(), "sf0.01")
    assert check_against_sql(query(spark, base), base, sql) > 20


def test_recoveries_meet_running_figures_instead_of_single_readings(spark, tmp_path):
    def put(name, schema, rows, **kinds):
        table = spark.createDataFrame(rows, schema)
        for column, kind in kinds.items():
            table = table.withColumn(column, table[column].cast(kind))
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    put("sensors", "sensor_id string, type string, warning_threshold string", [("G", "GAS", "1"), ("W", "WIND", "1")],
        warning_threshold="decimal(10,4)")
    put("alerts", "alert_id long, alert_no string, sensor_id string, recovered_at string",
        [(1, "A1", "G", "2025-09-01 08:30:00"), (2, "A2", "G", "2025-09-01 08:30:01"), (3, "A3", "W", "2025-09-01 08:00:00"),
         (4, "A4", "G", "2025-09-01 11:00:00")], recovered_at="timestamp")
    put("readings", "reading_id long, sensor_id string, ts string, value string, quality int",
        [(1, "G", "2025-09-01 08:30:00", "9", 1), (2, "G", "2025-09-01 08:30:01", "3", 1),
         (3, "G", "2025-09-01 09:30:00", "2", 1), (4, "G", "2025-09-01 09:30:00", "2", 1),
         (5, "G", "2025-09-01 09:30:01", "0.5", 1), (6, "G", "2025-09-01 09:00:00", "8", 0),
         (7, "W", "2025-09-01 08:10:00", "0.5", 1), (8, "W", "2025-09-01 09:00:00", "0.2", 1)],
        ts="timestamp", value="decimal(12,4)")
    found = U.recovery_check(spark, str(tmp_path))
    assert [(r.alert_id, r.readings_after, r.dangerous_after, str(r.first_danger_ts), r.worst_value and float(r.worst_value),
             r.verdict) for r in found.sort("alert_id").collect()] == [
        (1, 2, 2, "2025-09-01 08:30:01", 3.0, "PREMATURE"), (2, 2, 1, "2025-09-01 09:30:00", 2.0, "PREMATURE"),
        (3, 2, 2, "2025-09-01 08:10:00", 0.2, "PREMATURE"), (4, 0, 0, "None", None, "UNKNOWN")]
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert joins and not any(" < " in line or " > " in line or " <= " in line or " >= " in line for line in joins)
