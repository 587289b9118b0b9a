import pytest

from shaftwatch.plans import alerts as A
from tests.support import check_against_sql, duck, spark_rows

CASES = [
    (A.alert_breakdown, A.ALERT_BREAKDOWN_SQL),
    (A.alert_status_counts, A.ALERT_STATUS_COUNTS_SQL),
    (A.alert_trend_24h, A.ALERT_TREND_24H_SQL),
    (A.alert_type_distribution, A.ALERT_TYPE_DISTRIBUTION_SQL),
    (A.dashboard_overview_rates, A.DASHBOARD_OVERVIEW_RATES_SQL),
    (A.recent_alert_ticker, A.RECENT_ALERT_TICKER_SQL),
    (A.alert_page, A.ALERT_PAGE_SQL),
    (A.alert_export, A.ALERT_EXPORT_SQL),
    (A.alert_lifecycle_search, A.ALERT_LIFECYCLE_SEARCH_SQL),
    (A.alert_search, A.ALERT_SEARCH_SQL),
    (A.unconfirmed_queue, A.UNCONFIRMED_QUEUE_SQL),
    (A.alert_description_text, A.ALERT_DESCRIPTION_TEXT_SQL),
    (A.notification_text, A.NOTIFICATION_TEXT_SQL),
    (A.notification_dispatch, A.NOTIFICATION_DISPATCH_SQL),
    (A.alert_escalation, A.ALERT_ESCALATION_SQL),
    (A.alert_timeline, A.ALERT_TIMELINE_SQL),
    (A.alert_response_times, A.ALERT_RESPONSE_TIMES_SQL),
    (A.alert_handling_kpis, A.ALERT_HANDLING_KPIS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_alert_queries_match_sql(spark, sf_dir, fn, sql):
    check_against_sql(fn(spark, sf_dir), sf_dir, sql)


def test_lifecycle_search_first_group_only(spark, sf_dir):
    # status is ignored when a complete range is given
    df = A.alert_lifecycle_search(spark, sf_dir, start="2025-10-01 00:00:00",
                                  end="2025-10-02 00:00:00", status=0)
    sql = """SELECT row_number() OVER (ORDER BY first_alert_time DESC, alert_id DESC),
             alert_no, tunnel, sensor_type, level, CAST(status AS INT), first_alert_time
             FROM alerts WHERE first_alert_time BETWEEN TIMESTAMPTZ '2025-10-01 00:00:00+00'
             AND TIMESTAMPTZ '2025-10-02 00:00:00+00'"""
    assert check_against_sql(df, sf_dir, sql) > 0


def test_response_quantiles_within_rank_error(spark, sf_dir):
    got = {r[0]: r for r in spark_rows(A.approx_response_quantiles(spark, sf_dir))}
    con = duck(sf_dir)
    rows = con.execute("""
        SELECT level, greatest(epoch_us(confirmed_at - first_alert_time) / 1e6, 0.0) d
        FROM alerts WHERE confirmed_at IS NOT NULL""").fetchall()
    by_level = {}
    for level, d in rows:
        by_level.setdefault(level, []).append(d)
    assert set(got) == set(by_level)
    for level, ds in by_level.items():
        ds.sort()
        n = len(ds)
        assert got[level][1] == n
        for q, idx in ((0.5, 2), (0.9, 3)):
            exact_rank = max(1, -(-int(q * n * 1000000) // 1000000))
            est = got[level][idx]
            ranks = [i + 1 for i, v in enumerate(ds) if abs(v - est) <= 0.01 * max(abs(v), 1e-9)]
            assert any(abs(r - exact_rank) <= max(1, 0.01 * n) for r in ranks), (level, q)


def test_alert_trend_closed_edges(spark, sf_dir):
    half = {r.bucket: r.total for r in A.alert_trend_24h(spark, sf_dir).collect()}
    closed = {r.bucket: r.total for r in A.alert_trend_24h(spark, sf_dir, edges="closed").collect()}
    con = duck(sf_dir)
    on_edges = con.execute("""SELECT count(*) FROM alerts
        WHERE first_alert_time > TIMESTAMPTZ '2025-11-01 12:00:00+00'
          AND first_alert_time <= TIMESTAMPTZ '2025-11-02 12:00:00+00'
          AND epoch_us(first_alert_time) % 3600000000 = 0""").fetchone()[0]
    at_end = con.execute("""SELECT count(*) FROM alerts
        WHERE first_alert_time = TIMESTAMPTZ '2025-11-02 12:00:00+00'""").fetchone()[0]
    assert sum(closed.values()) == sum(half.values()) + on_edges
    assert len(closed) == 24 and sum(closed.values()) >= sum(half.values()) + at_end
