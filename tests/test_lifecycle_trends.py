import os

import pytest

from shaftwatch.plans import lifecycle as LC
from shaftwatch.plans import trends as TR
from tests.conftest import data_root
from tests.support import assert_same_rows, check_against_sql, duck, spark_rows

NEXT = {0: ({"CONFIRM", "ACKNOWLEDGE"}, 4), 4: ({"PROCESS"}, 1),
        1: ({"RECOVER"}, 5), 5: ({"CLOSE"}, 6)}


def _fold_brute(base):
    con = duck(base)
    alerts = [r[0] for r in con.execute("SELECT alert_no FROM alerts").fetchall()]
    acts = con.execute("""SELECT alert_no, action_type, operator, recovery_time, created_at
                          FROM alert_actions ORDER BY created_at, action_id""").fetchall()
    by = {}
    for a in acts:
        by.setdefault(a[0], []).append(a)
    out = []
    for no in alerts:
        st, f, applied, rejected = 0, {}, 0, 0
        for _, typ, op, rt, at in by.get(no, []):
            if typ == "ESCALATE":
                continue
            if st in NEXT and typ in NEXT[st][0]:
                st = NEXT[st][1]
                applied += 1
                if st == 4:
                    f["cb"], f["ca"] = op, at
                elif st == 1:
                    f["pb"], f["pa"] = op, at
                elif st == 5:
                    f["ra"] = rt if rt is not None else at
                else:
                    f["xb"], f["xa"] = op, at
            else:
                rejected += 1
        out.append((no, st, f.get("cb"), f.get("ca"), f.get("pb"), f.get("pa"),
                    f.get("ra"), f.get("xb"), f.get("xa"), applied, rejected))
    from tests.support import _norm
    return [tuple(_norm(v) for v in r) for r in out]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lifecycle_fold_matches_brute_force(spark, folder):
    base = os.path.join(data_root(), folder)
    got = spark_rows(LC.alert_lifecycle_fold(spark, base))
    assert_same_rows(got, _fold_brute(base))


def test_rejected_actions_cover_unknown_alerts(spark):
    base = os.path.join(data_root(), "odd")
    from shaftwatch.sources.tables import load
    rej = LC.rejected_actions(load(spark, base, "alerts"), load(spark, base, "alert_actions"))
    folded = LC.alert_lifecycle_fold(spark, base).agg({"rejected_count": "sum"}).first()[0]
    known = rej.where("reason = 'out_of_order'").count()
    assert known == folded


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_trend_check_matches_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    check_against_sql(TR.trend_check(spark, base), base, TR.TREND_CHECK_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lifecycle_fold_matches_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    check_against_sql(LC.alert_lifecycle_fold(spark, base), base, LC.ALERT_LIFECYCLE_FOLD_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_maintenance_queries_match_sql(spark, folder):
    from shaftwatch.plans import maintenance as M
    base = os.path.join(data_root(), folder)
    check_against_sql(M.repair_history(spark, base), base, M.REPAIR_HISTORY_SQL)
    check_against_sql(M.operation_audit(spark, base), base, M.OPERATION_AUDIT_SQL)
