"""Helpers for tables of documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a null key while an operator joins on it; ``given_id`` turns it back.
NO_ID = -(1 << 63)
#: Most bits of the filter that ``split_by_ids`` broadcasts, 64 MB.
FILTER_BITS = 1 << 29
_BITMAP = 1 << 15


def given_id(key: str = "doc_id") -> Column:
    """A key as the table had it, null where it was null."""
    return F.nullif(F.col(key), F.lit(NO_ID))


def one_row_per_id(docs: DataFrame, key: str = "doc_id", by: str = "text") -> DataFrame:
    """Enforce that ``key`` identifies a row; operators that join on it need that.

    Of rows that share a key, the one with the smallest ``by`` stays.  Null keys
    share one, too: it becomes ``NO_ID``, the smallest number, until the operator
    returns it as null.  Tables without such rows, the normal case, pass
    unchanged after a look at the key column.
    """
    repeated = docs.groupBy(key).count().where((F.col("count") > 1) | F.col(key).isNull())
    if repeated.isEmpty():
        return docs
    columns = [F.col(f"`{c}`") for c in docs.columns]
    first = F.coalesce(F.col(key), F.lit(NO_ID)).alias("_key")
    return (docs.groupBy(first)
            .agg(F.min_by(F.struct(*columns), F.struct(F.col(by).isNull(), F.col(by))).alias("_row"))
            .select(*[F.col("_key").alias(c) if c == key else F.col(f"_row.`{c}`")
                      for c in docs.columns]))


def shielded(table: DataFrame, *own: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``table`` without columns that bear an operator's ``own`` names, and a function that names them back."""
    taken = {c: f"{c} of the table" for c in table.columns if c.lower() in own}
    return (table.withColumnsRenamed(taken),
            lambda result: result.withColumnsRenamed({new: old for old, new in taken.items()}))


def split_by_ids(table: DataFrame, ids: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """(others, meant): ``table``'s rows with a ``key`` that is surely not in ``ids``, and the rest.

    A join with ``ids`` then moves only the second part.  The filter behind it
    has a bit per hash, so a few other rows get into that part, and more if
    ``ids`` outgrow ``FILTER_BITS``.  ``ids`` is read twice and should be stored.
    """
    size = min(FILTER_BITS, max(_BITMAP, 1 << (16 * ids.count()).bit_length()))

    def place(part: str) -> Column:
        return F.expr(f"cast(pmod(xxhash64(`{key}`), {size}) {part} {_BITMAP} as int)")

    bitmaps = (ids.groupBy(place("div").alias("_part")).agg(F.bitmap_construct_agg(place("%")).alias("_bits"))
               .checkpoint())
    byte = F.substring("_bits", F.expr("_place div 8 + 1").cast("int"), F.lit(1))
    marked = (table.withColumn("_part", place("div")).withColumn("_place", place("%"))
              .join(F.broadcast(bitmaps), "_part", "left")
              .withColumn("_byte", F.coalesce(F.conv(F.hex(byte), 16, 10).cast("int"), F.lit(0)))
              .withColumn("_set", F.expr("shiftright(_byte, _place % 8) & 1 = 1")))
    columns = [f"`{c}`" for c in table.columns]
    return marked.where("NOT _set").select(*columns), marked.where("_set").select(*columns)
