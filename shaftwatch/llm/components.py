"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a long, b long); root: its component's least node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest one, then every node hands its smaller
    neighbours to the smallest one.  Each step is a minimum per node and a
    join, so a node with very many neighbours is never gathered in one place,
    and the number of links never grows.  Links of a node with itself keep it
    as a component of its own.  The links of each turn are checkpointed.
    """
    alone = links.where("a = b").select(F.col("a").alias("node"))
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while (state := links.select(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")),
                                 F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint())
    members = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return (members.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")))
            .unionByName(alone.select("node", F.col("node").alias("root")))
            .groupBy("node").agg(F.min("root").alias("root")))
