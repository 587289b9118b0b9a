import numpy as np
from pyspark.sql import functions as F

from shaftwatch.llm import neighbours


def brute_force(ids, vectors, k):
    want = {}
    for i, q in zip(ids, vectors):
        if i % 20 == 0:
            products = [(-float((q * v).sum()), int(j)) for j, v in zip(ids, vectors) if j != i]
            want[int(i)] = [(j, -s) for s, j in sorted(products)[:k]]
    return want


def answers(frame):
    got = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    return got


def test_finds_nearly_all_of_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS_PER_BLOCK", 900)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 60)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32)).astype(np.float32) * rng.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    ids = rng.permutation(6000)[:3000]
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)],
                                  "vec_id long, embedding array<float>")
    got = answers(neighbours.nearest(table, F.col("vec_id") % 20 == 0))
    want = brute_force(ids, vectors.astype(float), 20)
    assert got.keys() == want.keys() and all(len(x) == 20 for x in got.values())
    hits = sum(len({j for j, _ in got[i]} & {j for j, _ in want[i]}) for i in want)
    assert hits >= 0.97 * 20 * len(want)
    exact = {i: dict(brute_force([i, j], vectors[[list(ids).index(i), list(ids).index(j)]].astype(float), 1)[i])
             for i, j in [(q, x[0][0]) for q, x in list(got.items())[:5]]}
    assert all(abs(exact[q][got[q][0][0]] - got[q][0][1]) < 1e-12 for q in exact)


def test_ties_copies_and_odd_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(60)] + [(100, None), (101, []), (102, [0.0, 0.0]), (103, [None, 1.0]),
            (104, [float("nan"), 1.0]), (105, [float("inf"), 1.0]), (106, [1.0]), (60, [-1.0, 0.5]), (7, [9.0, 9.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    got = answers(neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5))
    assert got[0] == [(i, 5.0) for i in (1, 2, 3, 4, 5)] and got[20] == [(i, 5.0) for i in (0, 1, 2, 3, 4)]
    assert got[60] == [(i, 0.0) for i in (0, 1, 2, 3, 4)] and set(got) == {0, 20, 40, 60}


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (3, [0.5, 1.0])], "vec_id long, embedding array<float>")
    assert answers(neighbours.nearest(table, F.col("vec_id") == 0)) == {0: [(3, 0.5)]}
    assert neighbours.nearest(table.where("vec_id > 5"), F.col("vec_id") == 0).count() == 0
