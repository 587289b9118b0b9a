"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in few bits agree on at least two of a few bit bands,
so those that agree on two bands form a shard.  Each shard is searched through
a BK-tree: a node's children hang on edges named by their Hamming distance to
it, and a search follows only the edges within the radius.  The set of
fingerprints grows with the corpus, so shards reach their tasks by a shuffle
and not by a broadcast from the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shaftwatch.llm.components import connected_components
from shaftwatch.llm.tables import given_id, one_row_per_id, split_by_ids

TREE_SIZE = 4096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the lower-cased word shingles of a text, as a signed number.

    A bit is set if over half of the shingles' hashes have it.  Fewer words
    than a shingle make one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    ones, step = np.zeros(64, np.int64), 1 << 16
    total = len(words) - size + 1
    for at in range(0, total, step):
        part = words[at:at + step + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


class BKTree:
    """Numbers by Hamming distance: children are keyed by their distance to the parent."""

    def __init__(self, values: list[int]):
        self.root = (values[0], {})
        for value in values[1:]:
            node = self.root
            while (distance := (value ^ node[0]).bit_count()) and distance in node[1]:
                node = node[1][distance]
            if distance:
                node[1][distance] = (value, {})

    def within(self, value: int, radius: int) -> list[int]:
        found, open_ = [], [self.root]
        while open_:
            other, children = open_.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                found.append(other)
            open_ += [child for edge, child in children.items() if abs(edge - distance) <= radius]
        return found


def _shard_links(members: list[int], asking: list[int], radius: int) -> list[tuple[int, int]]:
    """A link from each fingerprint to its root among those that the shard connects."""
    tree, root = BKTree(members), {v: v for v in members + asking}

    def top(v: int) -> int:
        while root[v] != v:
            root[v] = v = root[root[v]]
        return v

    for value in asking:
        for other in tree.within(value, radius):
            a, b = sorted((top(value), top(other)))
            root[b] = a
    return [(v, top(v)) for v in root if top(v) != v]


def fingerprint_links(fingerprints: DataFrame, radius: int = 2, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that connect all of ``fingerprints`` (distinct, column fp) within ``radius`` bits.

    A shard of more than ``tree_size`` members is cut into several trees, and
    each of its members searches them all.
    """
    bands = radius + 2
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [((1 << z) - (1 << a)) for a, z in zip(edges, edges[1:])]
    pairs = [x | y for x, y in combinations(masks, 2)]
    pairs = [m - (1 << 64) if m >> 63 else m for m in pairs]
    sharded = fingerprints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("band"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(pairs)])).alias("shard"))
    sizes = sharded.groupBy("shard").count().where("count > 1")
    trees = F.ceil(F.col("count") / tree_size).cast("int")
    part = F.pmod(F.xxhash64("fp"), F.col("trees")).cast("int")
    met = (sharded.join(sizes, "shard").withColumn("trees", trees).withColumn("part", part)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
           .groupBy("shard", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
           .agg(F.collect_list(F.when(F.col("part") <= F.col("other"), F.col("fp"))).alias("members"),
                F.collect_list(F.when(F.col("part") >= F.col("other"), F.col("fp"))).alias("asking"))
           .where(F.size("members") * F.size("asking") > 0).select("members", "asking"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, asking in zip(*(c.to_pylist() for c in batch.columns)):
                unsigned = [[v & 0xFFFFFFFFFFFFFFFF for v in x] for x in (members, asking)]
                links = np.array(_shard_links(*unsigned, radius), np.uint64).reshape(-1, 2)
                yield pa.record_batch({"a": links[:, 0].astype(np.int64), "b": links[:, 1].astype(np.int64)})

    return met.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2,
                    tree_size: int = TREE_SIZE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs``.

    component_id is the smallest doc_id that can be reached over documents
    whose fingerprints differ in at most ``radius`` bits.  Texts that are null
    or hold no word have fingerprint zero and link like any other.  Repeated
    rows stay; a null doc_id is never a component's id unless all are null.
    """
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    marked = docs.select("doc_id", fingerprints("text").alias("fp")).checkpoint()
    first = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(fingerprint_links(first.select("fp"), radius, tree_size))
    rooted = (first.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("root", F.coalesce("root", "fp")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = rooted.join(least, "root").select("fp", "component_id")
    return marked.join(components, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` without those that have a near duplicate with a smaller doc_id in their group."""
    docs = one_row_per_id(docs)
    copies = (near_duplicates(docs, shingle, radius)
              .where("doc_id <> component_id").select("doc_id").checkpoint())
    single, others = split_by_ids(docs, copies)
    return (single.unionByName(others.join(copies.hint("shuffle_hash"), "doc_id", "left_anti"))
            .withColumn("doc_id", given_id()))
