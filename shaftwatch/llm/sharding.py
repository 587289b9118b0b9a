"""Reproducible shuffle of a table into shards, computed from row numbers.

A keyed Feistel network permutes the numbers 0 ... n-1, so where a row goes
follows from its number alone: no random sort, no state, and any reader can
compute which row comes next.  All work is done by SQL functions.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shaftwatch.llm.tables import shielded

ROUNDS = 6
#: Steps of cycle walking.  The network's domain exceeds n by 2 * sqrt(n) + 1
#: numbers at most, so for n under 1000 no walk is longer; beyond, one is as
#: likely as (2 / sqrt(n)) ** WALK.  A row that came to it would stop the job.
WALK = 64
_BUCKET_ROWS = 100_000


def with_row_numbers(table: DataFrame, order: list[str], rows: int) -> DataFrame:
    """``table`` with ``row``, gapless from 0, the same for the same rows in any layout.

    Rows are dealt into buckets by a hash of the ``order`` columns, numbered
    within each, and moved up by the sizes of the buckets before; so no task
    sorts more than a bucket.  Rows alike in those columns take any order.
    """
    buckets = -(-rows // _BUCKET_ROWS) or 1
    table, named_back = shielded(table, "_bucket", "_place", "_start")
    table = table.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (table.groupBy("_bucket").count()
              .select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return named_back(table.withColumn("_place", place).join(starts, "_bucket")
                      .withColumn("row", F.col("_start") + F.col("_place") - 1).drop("_bucket", "_place", "_start"))


def permuted(number: Column, n: int, seed: int) -> Column:
    """Where a keyed permutation of 0 ... n-1 sends ``number``."""
    side = isqrt(max(n - 1, 0)) + 1  # side * side >= n
    keys = F.array(*[F.lit(seed * ROUNDS + i) for i in range(ROUNDS)])

    def network(x: Column) -> Column:
        return F.aggregate(
            keys, F.struct(((x - x % side) / side).cast("long").alias("a"), (x % side).alias("b")),
            lambda s, key: F.struct(s.b.alias("a"), F.pmod(
                s.a + F.pmod(F.xxhash64(s.b, key), F.lit(side)), F.lit(side)).alias("b")),
            lambda s: s.a * side + s.b)

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), network(number),
                         lambda x, _: F.when(x < n, x).otherwise(network(x)))
    return F.when(walked < n, walked).otherwise(F.raise_error(F.lit("cycle walking did not end")).cast("long"))


def assign_shards(table: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``table`` with row, shard (int) and slot (long), shuffled by ``seed``.

    ``order`` names the columns that tell rows apart; nulls are allowed, and
    rows alike in all of them are interchangeable.  Shards differ by one row at
    most, and slots are gapless from 0 in each.  Columns named row, shard or
    slot are replaced.
    """
    rows = table.count()
    place = permuted(F.col("row"), rows, seed)
    return (with_row_numbers(table.drop("row", "shard", "slot"), order, rows)
            .withColumn("slot", place).withColumn("shard", (F.col("slot") % shards).cast("int"))
            .withColumn("slot", F.expr(f"slot div {shards}")))
