"""Row-count windows ("the last 100 readings of the sensor") without putting a
whole sensor in one task.

Each key's rows are numbered with ``sequence_index`` (range-partitioned, so a
hot key is split), cut into chunks of ``chunk_rows`` consecutive rows, and
the last ``halo`` rows of every chunk are copied into the next chunk.  A
window ``rowsBetween(-halo, 0)`` partitioned by (key, chunk) is then exact
for every original row; the copies are dropped afterwards.  The extra data is
``halo / chunk_rows`` of the input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shaftwatch.operators.sequence import sequence_index


def chunk_with_halo(df: DataFrame, keys: list[str], order: list[Column],
                    halo: int, chunk_rows: int = 100_000,
                    bucket: Column | None = None) -> DataFrame:
    """Rows with ``seq`` (0-based index in key), ``_chunk`` and ``_halo``.

    ``bucket`` splits a key for the indexing step and must follow ``order``;
    by default it is the hour of the first order column.
    """
    if halo >= chunk_rows:
        raise ValueError("halo must be smaller than chunk_rows")
    if bucket is None:
        bucket = F.date_trunc("hour", order[0])
    idx = sequence_index(df, keys, order, bucket, name="seq")
    chunk = F.floor(F.col("seq") / F.lit(chunk_rows))
    # Each row is emitted once for its own chunk and, when it is among the
    # last ``halo`` rows of that chunk, once more as a copy for the next one.
    copies = F.when(F.col("seq") % chunk_rows >= chunk_rows - halo,
                    F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (idx.withColumn("_copy", F.explode(copies))
            .withColumn("_chunk", chunk + F.col("_copy"))
            .withColumn("_halo", F.col("_copy") == 1)
            .drop("_copy"))


def last_rows(keys: list[str], rows: int) -> WindowSpec:
    """The current row and up to ``rows - 1`` preceding rows of the key."""
    return (Window.partitionBy(*keys, "_chunk").orderBy("seq")
            .rowsBetween(-(rows - 1), 0))


def with_smoothing(df: DataFrame, keys: list[str], value: Column, alpha: float,
                   name: str = "smoothed") -> DataFrame:
    """Add s_0 = x_0, s_i = s_(i-1) + alpha (x_i - s_(i-1)) over all rows of a key.

    ``df`` needs ``seq``, the row's index in its key.  Unrolled, every input
    weighs (1 - alpha) ** age, so within a block of rows the smoothing is a
    running sum of inputs scaled up by their place, and what came before the
    block enters as one number.  Blocks are as long as the scale stays within
    double precision; an input two blocks back has faded below its smallest
    number.  A key is one row per block where blocks are chained.
    """
    beta = 1.0 - alpha
    rows = max(1, int(150 * math.log(10) / -math.log(beta)))
    at = F.col("seq") % rows
    scaled = (value.cast("double") * F.pow(F.lit(beta), -at)
              * F.when(F.col("seq") == 0, 1.0).otherwise(alpha))
    blocks = df.withColumn("_block", F.floor(F.col("seq") / rows)).withColumn("_scaled", scaled)
    inside = (Window.partitionBy(*keys, "_block").orderBy("seq")
              .rowsBetween(Window.unboundedPreceding, 0))
    chain = Window.partitionBy(*keys).orderBy("_block")
    last = F.col("_sum") * beta ** (rows - 1)
    before = (blocks.groupBy(*keys, "_block").agg(F.sum("_scaled").alias("_sum"))
              .select(*keys, "_block", F.coalesce(
                  F.lag(last).over(chain)
                  + F.coalesce(F.lag(last, 2).over(chain), F.lit(0.0)) * beta ** rows,
                  F.lit(0.0)).alias("_before")))
    return (blocks.withColumn("_sum", F.sum("_scaled").over(inside))
            .join(before, [*keys, "_block"])
            .withColumn(name, F.pow(F.lit(beta), at) * (F.col("_sum") + beta * F.col("_before")))
            .drop("_block", "_scaled", "_sum", "_before"))
