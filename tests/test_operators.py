"""The chunked operators against plain per-key windows on random rows."""
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shaftwatch.operators.ordering import global_position
from shaftwatch.operators.scan import previous_row, running_last
from shaftwatch.operators.sequence import sequence_index


def _rows(spark, seed, n=600):
    rnd = random.Random(seed)
    keys = ["hot"] * (n // 3) + [f"k{rnd.randint(0, 9)}" for _ in range(n - n // 3)]
    rows = []
    for i, k in enumerate(keys):
        minute = rnd.randint(0, 3 * 24 * 60)
        v = None if rnd.random() < 0.3 else rnd.randint(-5, 5)
        rows.append((i, k, minute, v))
    return (spark.createDataFrame(rows, "id long, k string, minute int, v int")
            .withColumn("t", F.timestamp_seconds(F.col("minute") * 60)))


@pytest.mark.parametrize("seed", [1, 2])
def test_sequence_index_equals_row_number(spark, seed):
    df = _rows(spark, seed)
    got = sequence_index(df, ["k"], [F.col("t"), F.col("id")], F.date_trunc("hour", "t"))
    want = F.row_number().over(Window.partitionBy("k").orderBy("t", "id")) - 1
    assert got.withColumn("w", want).where("seq != w").count() == 0
    desc = sequence_index(df, [], [F.col("t").desc(), F.col("id").desc()],
                          F.date_trunc("day", "t"), descending=True)
    w2 = F.row_number().over(Window.orderBy(F.col("t").desc(), F.col("id").desc())) - 1
    assert desc.withColumn("w", w2).where("seq != w").count() == 0
    pos = global_position(df, [F.col("t"), F.col("id")], F.date_trunc("hour", "t"))
    assert pos.agg(F.min("position"), F.max("position")).first() == (1, df.count())


@pytest.mark.parametrize("seed", [3, 4])
def test_running_last_and_previous_row(spark, seed):
    df = _rows(spark, seed)
    chunk = F.date_trunc("hour", "t")
    got = running_last(df, ["k"], chunk, ["t", "id"], ["v"])
    got = running_last(got, ["k"], chunk, ["t", "id"], ["v"], inclusive=False,
                       suffix="_before")
    got = previous_row(got, ["k"], chunk, ["t", "id"], ["v"])
    w = Window.partitionBy("k").orderBy("t", "id")
    ref = (df.withColumn("a", F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("b", F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
           .withColumn("c", F.lag("v").over(w)))
    j = got.join(ref.select("id", "a", "b", "c"), "id")
    bad = j.where(~F.col("v_last").eqNullSafe(F.col("a"))
                  | ~F.col("v_before").eqNullSafe(F.col("b"))
                  | ~F.col("prev_v").eqNullSafe(F.col("c")))
    assert bad.count() == 0 and j.count() == df.count()


@pytest.mark.parametrize("seed,gap", [(5, 30.0), (6, 45.0), (7, 90.0)])
def test_chunked_cooldown_equals_greedy(spark, seed, gap):
    from shaftwatch.operators.folds import cooldown_flags
    rnd = random.Random(seed)
    rows, rid = [], 0
    for key in ("hot", "a", "b"):
        t = rnd.randint(0, 100)
        for _ in range(400 if key == "hot" else 60):
            t += rnd.choice([1, 3, 7, 7, 15, 29, 30, 31, 44, 61, 200])
            rid += 1
            rows.append((rid, key, t))
    df = (spark.createDataFrame(rows, "id long, k string, sec long")
          .withColumn("t", F.timestamp_seconds("sec")))
    got = {r.id: r.emitted for r in cooldown_flags(df, ["k"], "t", "id", gap).collect()}
    want, last = {}, {}
    for rid, key, sec in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        ok = key not in last or sec - last[key] >= gap
        if ok:
            last[key] = sec
        want[rid] = ok
    assert got == want
    glob = {r.id: r.emitted for r in cooldown_flags(df, [], "t", "id", gap).collect()}
    want_g, last_g = {}, None
    for rid, key, sec in sorted(rows, key=lambda r: (r[2], r[0])):
        ok = last_g is None or sec - last_g >= gap
        if ok:
            last_g = sec
        want_g[rid] = ok
    assert glob == want_g


@pytest.mark.parametrize("seed,dur", [(8, 20), (9, 600), (10, 4000)])
def test_chunked_sustained_equals_brute_force(spark, seed, dur):
    from shaftwatch.operators.folds import sustained_firings
    rnd = random.Random(seed)
    rows, rid = [], 0
    for key in ("hot", "a"):
        t = rnd.randint(0, 100)
        for _ in range(500 if key == "hot" else 80):
            t += rnd.choice([1, 5, 9, 30, 120, 600, 1800])
            rid += 1
            rows.append((rid, key, t, rnd.random() > 0.08, dur))
    df = (spark.createDataFrame(rows, "id long, k string, sec long, holds boolean, d int")
          .withColumn("t", F.timestamp_seconds("sec")))
    got = sorted((r.id, int(r.run_start.timestamp())) for r in sustained_firings(
        df, ["k"], "t", "id", "holds", "d").collect())
    want, state = [], {}
    for rid, key, sec, holds, d in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        start, count = state.get(key, (None, 0))
        if not holds:
            state[key] = (None, 0)
            continue
        if start is None:
            start, count = sec, 1
        else:
            count += 1
        if count >= 2 and start <= sec - d:
            want.append((rid, start))
            start, count = None, 0
        state[key] = (start, count)
    assert got == sorted(want)


def test_running_last_with_previous_in_one_pass(spark):
    df = _rows(spark, 11)
    chunk = F.date_trunc("hour", "t")
    got = running_last(df, ["k"], chunk, ["t", "id"], ["v"], before_suffix="_prev")
    w = Window.partitionBy("k").orderBy("t", "id")
    ref = (df.withColumn("a", F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("b", F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, -1))))
    j = got.join(ref.select("id", "a", "b"), "id")
    bad = j.where(~F.col("v_last").eqNullSafe(F.col("a")) | ~F.col("v_prev").eqNullSafe(F.col("b")))
    assert bad.count() == 0 and j.count() == df.count()


@pytest.mark.parametrize("accuracy", [50, 10000])
def test_banded_median_equals_numpy(spark, accuracy):
    import statistics
    from shaftwatch.operators.sequence import exact_group_median
    rnd = random.Random(12)
    rows, rid = [], 0
    for key, n in (("hot", 3000), ("a", 7), ("b", 2), ("c", 1), ("ties", 400)):
        for _ in range(n):
            rid += 1
            v = 5.0 if key == "ties" and rnd.random() < 0.8 else round(rnd.gauss(10, 3), 2)
            rows.append((rid, key, v))
    df = spark.createDataFrame(rows, "id long, k string, v double")
    got = {r.k: r.median for r in exact_group_median(df, ["k"], "v", accuracy=accuracy).collect()}
    want = {}
    for key in {r[1] for r in rows}:
        want[key] = statistics.median([r[2] for r in rows if r[1] == key])
    assert set(got) == set(want)
    for key in want:
        assert abs(got[key] - want[key]) < 1e-9, key


def test_cooldown_of_one_long_key_equals_the_greedy_fold(spark):
    """One key without a pause over several days: its chunks meet day by day only."""
    import datetime as dt
    import random

    from shaftwatch.operators.folds import cooldown_flags
    rng = random.Random(9)
    t, rows = 0.0, []
    for i in range(12_000):
        t += rng.choice([1, 7, 13, 29, 31])
        rows.append((i, "hot", dt.datetime(2025, 9, 1, 23, 50) + dt.timedelta(seconds=t)))
    want, last = set(), None
    for i, _, at in rows:
        if last is None or (at - last).total_seconds() >= 30:
            want.add(i)
            last = at
    flagged = cooldown_flags(spark.createDataFrame(rows, "id long, k string, ts timestamp"), ["k"], "ts", "id", 30.0)
    assert {r.id for r in flagged.where("emitted").collect()} == want


@pytest.mark.parametrize("rows_per_batch", [7, 100])
def test_folds_over_groups_that_span_batches(spark, rows_per_batch):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows_per_batch)
    try:
        test_chunked_sustained_equals_brute_force(spark, 9, 600)
        test_chunked_cooldown_equals_greedy(spark, 5, 30.0)
    finally:
        spark.conf.set(name, before)
