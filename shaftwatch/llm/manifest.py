"""A Merkle tree over a dataset, placed by bitmap ranks instead of a sort.

Every source keeps its ids as a compressed bitmap: 64 ids a word, and only words
with a bit.  A directory of bit counts turns an id into its rank, which is its
leaf's coordinate.  From there on each level of the tree is a grouping by
(source, node), where a node's children lie in an array of slots.  So no task
sees more than one node's children, however many rows a source holds.  All work
is done by SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shaftwatch.llm.tables import given_id, one_row_per_id

#: Words of 64 ids whose bit counts one directory entry sums up.
WORDS_PER_ENTRY = 1024


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: ``-`` for a null, else byte count, colon and value, one after the other."""
    def part(column: Column) -> Column:
        value = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[part(c) for c in columns]), 256)


def _with_places(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, id, ...) with place, the id's rank in its tree, and size, the tree's ids."""
    bit = F.expr("cast(id & 63 as int)")
    words = (rows.groupBy("tree", F.shiftright("id", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(id & 63 as int))")).alias("bits"))
             .withColumn("entry", F.floor(F.col("word") / WORDS_PER_ENTRY)).withColumn("n", F.bit_count("bits")))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    entries = words.groupBy("tree", "entry").agg(F.sum("n").alias("ids")).select(
        "tree", "entry", F.sum("ids").over(Window.partitionBy("tree")).alias("size"),
        F.coalesce(F.sum("ids").over(earlier.partitionBy("tree").orderBy("entry")), F.lit(0)).alias("start"))
    within = F.coalesce(F.sum("n").over(earlier.partitionBy("tree", "entry").orderBy("word")), F.lit(0))
    directory = (words.withColumn("within", within).join(entries, ["tree", "entry"])
                 .select("tree", "word", "bits", "size", (F.col("start") + F.col("within")).alias("before")))
    lower = F.col("bits").bitwiseAND(F.expr("~shiftleft(-1L, bit)"))
    return (rows.withColumn("word", F.shiftright("id", 6)).withColumn("bit", bit).join(directory, ["tree", "word"])
            .withColumn("place", F.col("before") + F.bit_count(lower)).drop("word", "bit", "bits", "before"))


def _levels(nodes: DataFrame, largest: int, fanout: int) -> list[DataFrame]:
    """The groups of each level, from the leaves up: tree, node, size, slots and their digest.

    ``nodes`` has tree, place, size (nodes of the tree at this level) and digest.
    """
    levels = []
    while largest > 1:
        slots = F.sort_array(F.collect_list(F.struct(F.col("place") % fanout, "digest")))
        levels.append(
            nodes.where("size > 1").groupBy("tree", "size", F.floor(F.col("place") / fanout).alias("node"))
            .agg(F.transform(slots, lambda s: s.digest).alias("slots"))
            .withColumn("digest", F.sha2(F.array_join("slots", ""), 256)).checkpoint())
        nodes = levels[-1].select("tree", F.col("node").alias("place"), "digest",
                                  F.ceil(F.col("size") / fanout).alias("size"))
        largest = -(-largest // fanout)
    return levels


def _tops(levels: list[DataFrame], fanout: int) -> list[DataFrame]:
    """(tree, digest) of the trees that end at each level."""
    return [level.where(F.col("size") <= fanout).select("tree", "digest") for level in levels]


def _step(slots: str, place: Column, fanout: int) -> Column:
    """The siblings to the left and to the right of a slot, each joined to one text."""
    slot = (place % fanout).cast("int")
    return F.array(F.struct(F.array_join(F.slice(slots, F.lit(1), slot), "").alias("left"),
                            F.array_join(F.slice(slots, slot + 2, F.lit(fanout)), "").alias("right")))


def _paths(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """tree, node, slots, top and ``above`` (the steps from the node to the root) of the lowest groups.

    ``tops`` has tree, top (its root) and above for each tree as a whole.
    """
    below = None
    for level in reversed(levels):
        paths = level.where(F.col("size") <= fanout).join(tops, "tree").select("tree", "node", "slots", "top", "above")
        if below is not None:
            parents = below.select("tree", F.col("node").alias("parent"), F.col("slots").alias("around"),
                                   "top", F.col("above").alias("rest"))
            paths = paths.unionByName(
                level.where(F.col("size") > fanout).withColumn("parent", F.floor(F.col("node") / fanout))
                .join(parents, ["tree", "parent"])
                .select("tree", "node", "slots", "top",
                        F.concat(_step("around", F.col("node"), fanout), "rest").alias("above")))
        below = paths
    return below


def _in_order(table: DataFrame, column: str) -> DataFrame:
    """``table`` with place: its rows' gapless numbers in the order of a unique column."""
    dealt = (table.repartitionByRange(column).sortWithinPartitions(column)
             .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("number", 33).alias("part")
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = dealt.groupBy(part).count().select("part", F.coalesce(before, F.lit(0)).alias("start"))
    return (dealt.withColumn("part", part).join(starts, "part")
            .withColumn("place", F.col("start") + F.col("number").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("part", "number", "start"))


def merkle_manifest(leaves: DataFrame, fanout: int = 16) -> DataFrame:
    """``leaves`` (doc_id, source, leaf) with subroot, root and the path from leaf to root.

    A source's leaves ascend by doc_id.  Each ``fanout`` consecutive nodes, or
    what is left of them, become one: the SHA-256 of their digests.  What
    remains of a source is its subroot, a lone leaf as it is; the subroots, null
    first and then bytewise by source, give the root in the same way.  path: for
    each level the siblings' digests to the left and right, for ``folded``.

    Rows that share a doc_id become one, the one with the smallest leaf; a null
    doc_id comes before all others and stays null.  Other columns pass through,
    but subroot, root and path are replaced.  An empty table gives an empty one.
    """
    rows = one_row_per_id(leaves.drop("subroot", "root", "path"), by="leaf")
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    placed = _with_places(rows.select(tree.alias("tree"), F.col("doc_id").alias("id"), F.col("leaf").alias("digest"),
                                      F.struct("*").alias("row"))).checkpoint()
    levels = _levels(placed.select("tree", "place", "size", "digest"),
                     placed.agg(F.max("size")).first()[0] or 0, fanout)
    alone = placed.where("size = 1")
    subroots = _in_order(reduce(DataFrame.unionByName, _tops(levels, fanout), alone.select("tree", "digest")), "tree")
    sources = subroots.count()
    above = F.array().cast("array<struct<left:string,right:string>>")
    nodes = subroots.select(F.lit("").alias("tree"), "place", "digest", F.lit(sources).cast("long").alias("size"))
    upper = _levels(nodes, sources, fanout)
    root = (_tops(upper, fanout)[-1] if upper else subroots).first()
    root = F.lit(root and root.digest).cast("string")
    tops = subroots.select("tree", F.col("digest").alias("top"), above.alias("above"))
    if upper:
        paths = _paths(upper, nodes.limit(1).select("tree", root.alias("top"), above.alias("above")), fanout)
        tops = (subroots.withColumn("node", F.floor(F.col("place") / fanout))
                .join(paths.select("node", "slots", "above"), "node")
                .select("tree", F.col("digest").alias("top"),
                        F.concat(_step("slots", F.col("place"), fanout), "above").alias("above")))
    tops = tops.checkpoint()
    found = alone.join(tops, "tree").select("row", "top", F.col("above").alias("path"))
    if levels:
        found = found.unionByName(
            placed.where("size > 1").withColumn("node", F.floor(F.col("place") / fanout))
            .join(_paths(levels, tops, fanout), ["tree", "node"])
            .select("row", "top", F.concat(_step("slots", F.col("place"), fanout), "above").alias("path")))
    return found.select(*[given_id("row.doc_id").alias(c) if c == "doc_id" else F.col(f"row.`{c}`").alias(c)
                          for c in rows.columns], F.col("top").alias("subroot"), root.alias("root"), "path")


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf and its path lead to; it is the dataset's only if the row is unchanged."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, step: F.sha2(F.concat(step.left, digest, step.right), 256))


def proof_digest(path: Column | str) -> Column:
    """SHA-256 of all siblings on a path, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.left, step.right)), ""), 256)
