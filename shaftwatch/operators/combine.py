"""Attaching a one-row result (a global aggregate) to another DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Every row of ``df`` with the columns of ``one_row`` appended.

    ``one_row`` must be a global aggregate (exactly one row), so broadcasting
    it is bounded by construction.  Spark plans the attachment as a broadcast
    nested-loop join against that single row: each row of ``df`` is extended
    once, nothing multiplies and ``df`` is not shuffled.
    """
    return df.join(F.broadcast(one_row), how="cross")
