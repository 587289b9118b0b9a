import pytest
from pyspark.sql import functions as F

from shaftwatch.llm import sharding


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 4097])
def test_every_number_is_hit_once(spark, n):
    got = [r.to for r in spark.range(n).select(sharding.permuted(F.col("id"), n, 7).alias("to")).collect()]
    assert sorted(got) == list(range(n))
    if n >= 1000:
        assert sum(abs(a - b) == 1 for a, b in zip(got, got[1:])) < 0.02 * n
        assert sum(a < b for a, b in zip(got, got[1:])) == pytest.approx(n / 2, rel=0.1)


def test_shards_are_even_gapless_and_independent_of_layout(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_BUCKET_ROWS", 50)
    table = spark.range(1003).select(F.when(F.col("id") > 2, F.col("id")).alias("doc_id"),
                                     F.col("id").alias("shard"), F.lit("x").alias("size"))
    one = sharding.assign_shards(table, ["doc_id", "size"], 16, seed=1)
    again = sharding.assign_shards(table.repartition(7), ["doc_id", "size"], 16, seed=1)
    other = sharding.assign_shards(table, ["doc_id", "size"], 16, seed=2)
    rows = sorted(tuple(map(str, r)) for r in one.select("doc_id", "shard", "slot").collect())
    assert rows == sorted(tuple(map(str, r)) for r in again.select("doc_id", "shard", "slot").collect())
    assert rows != sorted(tuple(map(str, r)) for r in other.select("doc_id", "shard", "slot").collect())
    slots = {}
    for r in one.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 16 and {len(s) for s in slots.values()} == {62, 63}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(spark):
    assert sharding.assign_shards(spark.range(0), ["id"], 4).count() == 0
