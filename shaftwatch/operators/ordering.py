"""Ordering operators: numbered result lists, pages and per-key top-n.

A plain ``row_number()`` over an unpartitioned window moves every row into a
single task.  ``global_position`` numbers a sorted result through
``sequence_index`` with no key: rows are counted per bucket (e.g. per day of
the sort time), the running offsets of those few counts are computed, and a
row's position is its bucket offset plus its rank inside the bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shaftwatch.operators.sequence import sequence_index


def global_position(df: DataFrame, order: list[Column], bucket: Column,
                    descending: bool = False, name: str = "position"
                    ) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``bucket`` must follow the order (ascending buckets for an ascending
    order, or pass ``descending=True``); ``order`` must be total.
    """
    idx = sequence_index(df, [], order, bucket, name="_seq",
                         descending=descending)
    return idx.withColumn(name, F.col("_seq") + 1).drop("_seq")


def top_rows(df: DataFrame, order: list[Column], count: int,
             skip: int = 0, name: str = "position") -> DataFrame:
    """Rows ``skip+1 .. skip+count`` of ``order`` with their positions.

    Uses a distributed top-k (``TakeOrderedAndProject``) for the first
    ``skip + count`` rows, so only that many rows ever reach one task; deep
    pages therefore cost more, as with any offset paging.
    """
    head = df.orderBy(*order).limit(skip + count)
    numbered = head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    return numbered.where(F.col(name) > skip).withColumn(
        name, F.col(name).cast("bigint"))


def first_n_per_key(df: DataFrame, keys: list[str], order: list[Column],
                    n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key group in ``order``, numbered from 1.

    ``row_number() <= n`` lets Spark insert a per-partition group limit
    before the shuffle, so at most ``n`` rows per key and map partition are
    exchanged, however large the group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w))
            .where(F.col(name) <= n))
