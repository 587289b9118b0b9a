"""Nearest neighbours by inner product over randomly rotated one-bit codes.

A vector is rotated at random and only the signs are kept, packed into bits,
with two numbers: one that turns the code's product with a query into an
unbiased estimate of the true product, and one that bounds the estimate's
error.  A query reads the codes, and computes true products only for vectors
whose bound still reaches its best ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shaftwatch.llm.tables import one_row_per_id

#: Errors beyond the bound are this many standard deviations out.
CONFIDENCE = 2.5
VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096
_PAIRS = 1 << 15


def rotation(size: int, bits: int, seed: int = 0) -> np.ndarray:
    """Random orthonormal map of ``size`` dimensions into ``bits``."""
    normal = np.random.default_rng(seed).normal(size=(max(bits, size), size))
    return np.linalg.qr(normal)[0].astype(np.float32)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(packed signs, scale, error for a query of length one) of each vector."""
    turned = vectors @ turn.T
    bits = turned.shape[1]
    length = np.linalg.norm(turned, axis=1)
    agreement = np.abs(turned).sum(axis=1) / (length * np.sqrt(bits))  # of the code with its vector
    scale = length / (agreement * np.sqrt(bits))
    error = length * np.sqrt(np.clip(1 / agreement ** 2 - 1, 0, None) / max(bits - 1, 1)) * CONFIDENCE
    return np.packbits(turned > 0, axis=1), scale.astype(np.float32), error.astype(np.float32)


def search_block(ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, scale: np.ndarray, error: np.ndarray,
                 query_ids: np.ndarray, queries: np.ndarray, turn: np.ndarray, k: int):
    """(query id, vector id, product) of each query's k nearest in a block, at least."""
    signs = np.unpackbits(codes, axis=1, count=len(turn)).astype(np.float32) * 2 - 1
    found = []
    for at in range(0, len(queries), 256):
        part, part_ids = queries[at:at + 256], query_ids[at:at + 256]
        other = part_ids[:, None] != ids
        estimate = (part @ turn.T) @ signs.T * scale
        estimate[~other] = -np.inf
        reach = estimate + error * np.linalg.norm(part, axis=1)[:, None]
        if len(ids) > k + 1:
            first = np.argpartition(-estimate, k, axis=1)[:, :k]
            # The worst true product of any k vectors is no better than that of the k nearest.
            enough = (part[:, None, :].astype(float) * vectors[first]).sum(axis=2).min(axis=1)
            near = other & (reach >= enough[:, None] - 1e-6)
            near[np.arange(len(part))[:, None], first] = True
        else:
            near = other
        query, vector = np.nonzero(near)
        product = np.concatenate([np.zeros(0), *(
            (part[query[i:i + _PAIRS]].astype(float) * vectors[vector[i:i + _PAIRS]]).sum(axis=1)
            for i in range(0, len(query), _PAIRS))])
        order = np.lexsort((ids[vector], -product, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[place < k]
        found.append((part_ids[query[order]], ids[vector[order]], product[order]))
    return [np.concatenate(x) for x in zip(*found)]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, bits: int = 256) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest of each query.

    ``vectors`` has vec_id and embedding; ``is_query`` selects the queries.  A
    query's own row is no candidate.  Score is the inner product in double
    precision; of equals the smaller vec_id comes first.  Vectors that are
    null, zero, hold a null or a non-finite number, or differ in size from most
    others take no part.  Rows that share a vec_id become one.
    """
    infinite = float("inf")
    usable = (F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)))
    rows = (one_row_per_id(vectors.select("vec_id", "embedding"), "vec_id", "embedding")
            .where(usable).withColumn("is_query", F.coalesce(is_query, F.lit(False))))
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("n"), F.count_if("is_query").alias("queries")).orderBy(F.desc("n"), F.desc("size")).first()
    size, n, queries = sizes or (1, 0, 0)
    rows = rows.where(F.size("embedding") == size)
    turn = rotation(size, max(bits, size))
    shared = vectors.sparkSession.sparkContext.broadcast(turn)
    blocks, groups = -(-n // VECTORS_PER_BLOCK) or 1, -(-queries // QUERIES_PER_BLOCK) or 1

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)

    @F.arrow_udf("struct<code:binary,scale:float,error:float>")
    def coded(embedding: pa.Array) -> pa.Array:
        codes, scale, error = encode(embedding.flatten().to_numpy(zero_copy_only=False).reshape(-1, size),
                                     shared.value)
        return pa.StructArray.from_arrays(
            [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(scale), pa.array(error)],
            names=["code", "scale", "error"])

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        found = empty
        if index.num_rows and asked.num_rows:
            codes = np.frombuffer(b"".join(index["code"].to_pylist()), np.uint8).reshape(index.num_rows, -1)
            found = search_block(
                index["vec_id"].to_numpy(), matrix(index["embedding"]), codes, index["scale"].to_numpy(),
                index["error"].to_numpy(), asked["query_id"].to_numpy(), matrix(asked["query"]), shared.value, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    index = (rows.select("vec_id", "embedding", coded("embedding").alias("code"))
             .select("vec_id", "embedding", "code.*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                     F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")))
    asked = (rows.where("is_query").select(
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"),
        F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")))
    near = (index.groupBy("block", "group").cogroup(asked.groupBy("block", "group"))
            .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
