"""Position of each row inside its key group, without one task per group.

Many jobs need "the n-th reading of a sensor" (rolling windows over the last
100 rows, chunked smoothing, numbered result lists).  A window partitioned by
the sensor alone would put all readings of a sensor into one task, and one
sensor may carry a third of the data.  ``sequence_index`` splits each key by
a *bucket* that follows the order (e.g. the hour of ``ts``):

1. count the rows of every (key, bucket) - a partial aggregate;
2. a running sum of those counts over the buckets of each key gives the
   number of rows before the bucket (one row per bucket, a small table);
3. index = rows before the bucket + ``row_number`` inside (key, bucket).

Everything is deterministic (no partition ids), so a recomputed task after an
executor loss yields the same indexes.  The bucket must be non-decreasing
along ``order`` and ``order`` must be total (end with a unique column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_index(df: DataFrame, keys: list[str], order: list[Column],
                   bucket: Column, name: str = "seq",
                   descending: bool = False) -> DataFrame:
    """Add ``name`` = 0-based index of the row within its ``keys`` group.

    ``descending`` states that ``order`` runs from the largest bucket to the
    smallest (e.g. newest first).
    """
    d = df.withColumn("_b", bucket)
    counts = d.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    b_order = F.col("_b").desc() if descending else F.col("_b").asc()
    before = F.sum("_n").over(
        Window.partitionBy(*keys).orderBy(b_order)
        .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*keys, "_b",
                            F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.row_number().over(
        Window.partitionBy(*keys, "_b").orderBy(*order)) - 1
    return (d.join(offsets, [*keys, "_b"])
            .withColumn(name, (F.col("_before") + inside).cast("bigint"))
            .drop("_b", "_before"))


def exact_group_median(df: DataFrame, keys: list[str], value: str,
                       tiebreak: str | None = None, name: str = "median",
                       accuracy: int = 10000) -> DataFrame:
    """Exact median of ``value`` per key group (mean of the two middle values
    for an even count) without gathering a group in one task.

    1. A mergeable quantile sketch (``percentile_approx``, rank error at most
       n / ``accuracy``) gives per group a value band [lo, hi] around the
       median, widened so that the two middle ranks surely fall inside it;
    2. values below the band are only counted; values inside the band are
       reduced to (distinct value, count) - the band holds the ranks of a
       few n / ``accuracy`` rows plus ties, which collapse to one row each;
    3. running counts over the band's distinct values locate the two middle
       ranks.  All steps are partial aggregates or windows over the band.
    ``tiebreak`` is not needed (equal values are interchangeable).
    """
    x = F.col(value).cast("double")
    rows = df.where(F.col(value).isNotNull()).select(*keys, x.alias("_x"))
    margin = 2.0 / accuracy
    bounds = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_x", [max(0.0, 0.5 - margin),
                                   min(1.0, 0.5 + margin)], accuracy)
        .alias("_b"))
    j = rows.join(bounds, keys)
    below = (j.where(F.col("_x") < F.col("_b")[0]).groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_below")))
    band = (j.where((F.col("_x") >= F.col("_b")[0])
                    & (F.col("_x") <= F.col("_b")[1]))
            .groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c"),
                                      F.first("_n").alias("_n")))
    w = (Window.partitionBy(*keys).orderBy("_x")
         .rowsBetween(Window.unboundedPreceding, 0))
    ranked = (band.join(below, keys, "left")
              .withColumn("_hi", F.coalesce("_below", F.lit(0))
                          + F.sum("_c").over(w) - 1)
              .withColumn("_lo", F.col("_hi") - F.col("_c") + 1))
    k1 = F.floor((F.col("_n") - 1) / 2)
    k2 = F.floor(F.col("_n") / 2)
    hits = ranked.select(
        *keys, "_x",
        ((k1 >= F.col("_lo")) & (k1 <= F.col("_hi"))).cast("int").alias("_a"),
        ((k2 >= F.col("_lo")) & (k2 <= F.col("_hi"))).cast("int").alias("_b2"))
    return (hits.where((F.col("_a") + F.col("_b2")) > 0)
            .groupBy(*keys)
            .agg((F.sum(F.col("_x") * (F.col("_a") + F.col("_b2")))
                  / F.sum(F.col("_a") + F.col("_b2"))).alias(name)))
