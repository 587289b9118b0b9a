"""Running "last value so far" per key, split into time chunks.

``last(x, ignorenulls) over (partition by key order by t)`` puts a whole key
in one task.  The same result is obtained in two levels:

* inside each (key, chunk) - e.g. a sensor-hour - a running window gives the
  last non-null value so far;
* a small summary with one row per (key, chunk) holds each chunk's final
  non-null value; a running window over the chunks of a key (a few hundred
  rows per key) gives the value carried into each chunk;
* the row's value is the in-chunk value, else the carried one.

Only the summary table is keyed by the plain key, and it has one row per
chunk, so a hot key is spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_last(df: DataFrame, keys: list[str], chunk: Column,
                 order: list[str], values: list[str],
                 inclusive: bool = True, suffix: str = "_last",
                 before_suffix: str | None = None) -> DataFrame:
    """Add ``<value><suffix>`` = last non-null value of each column up to the
    row (``inclusive``) or strictly before it, in ``order`` within ``keys``.

    With ``before_suffix`` the strictly-before value is added as well, as
    ``<value><before_suffix>``, from the same pass.  ``order`` must be a
    total order (end with a unique column).
    """
    d = df.withColumn("_chunk", chunk)
    part = keys + ["_chunk"]
    frame_end = 0 if inclusive else -1
    w_in = (Window.partitionBy(*part).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, frame_end))
    w_before = (Window.partitionBy(*part).orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, -1))
    ordkey = F.struct(*order)
    summary = d.groupBy(*part).agg(*[
        F.max_by(F.col(v), F.when(F.col(v).isNotNull(), ordkey))
        .alias(f"_end_{v}") for v in values])
    w_chunks = (Window.partitionBy(*keys).orderBy("_chunk")
                .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(*part, *[
        F.last(f"_end_{v}", ignorenulls=True).over(w_chunks).alias(f"_in_{v}")
        for v in values])
    extra = ([F.last(v, ignorenulls=True).over(w_before).alias(f"_prior_{v}")
              for v in values] if before_suffix else [])
    out = d.select("*", *[F.last(v, ignorenulls=True).over(w_in)
                          .alias(f"_here_{v}") for v in values], *extra)
    out = out.join(carried, part, "left")
    for v in values:
        out = out.withColumn(f"{v}{suffix}",
                             F.coalesce(f"_here_{v}", f"_in_{v}"))
        if before_suffix:
            out = out.withColumn(f"{v}{before_suffix}",
                                 F.coalesce(f"_prior_{v}", f"_in_{v}"))
    return out.drop("_chunk", *[f"_here_{v}" for v in values],
                    *[f"_in_{v}" for v in values],
                    *([f"_prior_{v}" for v in values] if before_suffix
                      else []))


def previous_row(df: DataFrame, keys: list[str], chunk: Column,
                 order: list[str], values: list[str],
                 prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<value>`` = the value on the previous row of the key (null
    values included), chunked like ``running_last``."""
    d = df.withColumn("_chunk", chunk)
    part = keys + ["_chunk"]
    w = Window.partitionBy(*part).orderBy(*order)
    ordkey = F.struct(*order)
    summary = d.groupBy(*part).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), ordkey).alias("_end"))
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk")
    carried = summary.select(*part, F.lag("_end").over(w_chunks).alias("_in"))
    out = d.select("*", F.row_number().over(w).alias("_rn"),
                   *[F.lag(v).over(w).alias(f"_lag_{v}") for v in values])
    out = out.join(carried, part, "left")
    for v in values:
        out = out.withColumn(f"{prefix}{v}",
                             F.when(F.col("_rn") == 1, F.col(f"_in.{v}"))
                             .otherwise(F.col(f"_lag_{v}")))
    return out.drop("_chunk", "_rn", "_in", *[f"_lag_{v}" for v in values])
