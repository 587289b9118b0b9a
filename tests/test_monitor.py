import pytest

from shaftwatch.plans import monitor as M
from tests.support import check_against_sql

CASES = [
    (M.live_overview, M.LIVE_OVERVIEW_SQL),
    (M.zone_rollup, M.ZONE_ROLLUP_SQL),
    (M.gas_heatmap, M.GAS_HEATMAP_SQL),
    (M.realtime_status_view, M.REALTIME_STATUS_VIEW_SQL),
    (M.near_threshold_zones, M.NEAR_THRESHOLD_ZONES_SQL),
    (M.zone_tree_rollup, M.ZONE_TREE_ROLLUP_SQL),
    (M.zone_daily_safety_summary, M.ZONE_DAILY_SAFETY_SUMMARY_SQL),
    (M.sensor_health_overview, M.SENSOR_HEALTH_OVERVIEW_SQL),
    (M.config_counts, M.CONFIG_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_monitor_queries_match_sql(spark, sf_dir, fn, sql):
    check_against_sql(fn(spark, sf_dir), sf_dir, sql)


def test_zone_tree_parent_total_law(spark, sf_dir):
    rows = {r.zone_code: r for r in M.zone_tree_rollup(spark, sf_dir).collect()}
    from tests.support import duck
    parents = dict(duck(sf_dir).execute(
        "SELECT zone_code, parent_zone_code FROM zones").fetchall())
    for z, r in rows.items():
        children = [c for c, p in parents.items() if p == z]
        assert r.total_alerts == r.own_alerts + sum(rows[c].total_alerts for c in children)
