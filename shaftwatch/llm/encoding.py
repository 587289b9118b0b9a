"""Byte-level BPE encoding and decoding of texts of any length.

A long text is cut into overlapping chunks that are pre-tokenised and encoded
in parallel.  Where a pre-token ends depends only on where it starts, so once
two chunks agree on one boundary in their overlap, they agree on all that
follow: the encoded chunks are stitched there.  Decoding joins the tokens'
bytes, so characters split over tokens come back whole.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shaftwatch.llm.tables import given_id, one_row_per_id
from shaftwatch.llm.tokens import PRE_TOKEN, encoding, token_bytes

#: Boundaries this close to a chunk's cut end may move once more text follows.
_UNSURE = 3


def encode_chunk(text: str, encode, overlap: int, first: bool, last: bool) -> dict:
    """Tokens of a chunk, with the boundaries of pre-tokens in its two overlaps.

    head and tail: characters before a boundary; head_ids and tail_ids: tokens before it.
    """
    ids: list[int] = []
    found = {"ids": ids, "head": [], "head_ids": [], "tail": [], "tail_ids": []}
    for match in PRE_TOKEN.finditer(text):
        ids += encode(match[0])
        if not first and match.end() <= overlap:
            found["head"].append(match.end())
            found["head_ids"].append(len(ids))
        if not last and len(text) - overlap <= match.end() <= len(text) - _UNSURE:
            found["tail"].append(match.end())
            found["tail_ids"].append(len(ids))
    return found


def stitch(chunks: list[dict], size: int) -> np.ndarray | None:
    """Tokens of the whole text, or None if two neighbours never agree on a boundary."""
    begin, parts = 0, []
    for chunk, after in pairwise(chunks):
        ends = dict(zip(chunk["tail"], chunk["tail_ids"]))
        # A common boundary has to lie behind the one at which this chunk begins.
        agreed = next(((ends[p + size], n) for p, n in zip(after["head"], after["head_ids"])
                       if ends.get(p + size, -1) >= begin), None)
        if agreed is None:
            return None
        parts.append(chunk["ids"][begin:agreed[0]])
        begin = agreed[1]
    return np.concatenate([*parts, chunks[-1]["ids"][begin:]])


def encode_documents(docs: DataFrame, ranks: bytes, chunk: int = 1 << 16, overlap: int = 1 << 10,
                     decode: bool = False) -> DataFrame:
    """doc_id and ``ids`` (array of int) of each document, as if encoded in one go.

    Texts of more than ``chunk`` characters are encoded in parts.  Should one
    have no boundary that its chunks agree on, as in a word longer than
    ``overlap``, it is encoded whole.  Null and empty texts have no tokens.
    With ``decode`` the tokens are decoded at once into ``decoded``, which saves
    handing them to a second Python worker.
    Rows that share a doc_id become one, a null doc_id stays null; other columns
    are not passed on.
    """
    if not _UNSURE < overlap <= chunk:
        raise ValueError("overlap must be shorter than a chunk")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def whole(texts: pa.Array) -> pa.Array:
        encode = encoding(shared.value).encode_ordinary
        ids = [np.array(encode(t.as_py() or ""), np.int32) for t in texts]  # a tenth of what lists take
        ends = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.zeros(0, np.int32), *ids]))

    part = "struct<ids:array<int>,head:array<int>,head_ids:array<int>,tail:array<int>,tail_ids:array<int>>"

    @F.arrow_udf(part)
    def chunked(texts: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
        encode = encoding(shared.value).encode_ordinary
        found = [encode_chunk(t, encode, overlap, a, z)
                 for t, a, z in zip(*(x.to_pylist() for x in (texts, first, last)))]
        kind = pa.struct([(name, pa.list_(pa.int32())) for name in ("ids", "head", "head_ids", "tail", "tail_ids")])
        return pa.array(found, kind)

    @F.arrow_udf("array<int>")
    def stitched(parts: pa.Array) -> pa.Array:
        return pa.array([stitch(chunks.as_py(), chunk) for chunks in parts], pa.list_(pa.int32()))

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def there_and_back(texts: pa.Array) -> pa.Array:
        encode, stands_for = encoding(shared.value).encode_ordinary, token_bytes(shared.value).__getitem__
        ids, decoded = [], []
        for text in texts:
            tokens = encode(text.as_py() or "")
            ids.append(np.array(tokens, np.int32))
            decoded.append(b"".join(map(stands_for, tokens)))
        ends = np.cumsum([0, *map(len, ids)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.zeros(0, np.int32), *ids]))
        return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.binary())], names=["ids", "decoded"])

    docs = one_row_per_id(docs.select("doc_id", "text"))
    long = F.length("text") > chunk
    chunks = (docs.where(long)
              .withColumn("last", F.floor((F.length("text") - 1) / chunk).cast("int"))
              .select("doc_id", "text", "last", F.explode(F.sequence(F.lit(0), "last")).alias("number"))
              .select("doc_id", "number", "last", F.expr(
                  f"substring(text, number * {chunk} + 1, {chunk} + IF(number < last, {overlap}, 0))").alias("text"))
              .repartition("doc_id", "number")
              .select("doc_id", "number", chunked("text", F.col("number") == 0, F.col("number") == F.col("last"))
                      .alias("part")))
    joined = (chunks.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("number", "part"))).alias("parts"))
              .select("doc_id", stitched(F.col("parts.part")).alias("stitched")))
    rest = F.when(F.col("stitched").isNull(), F.col("text"))
    short = docs.where(F.coalesce(~long, F.lit(True)))
    parted = docs.where(long).join(joined, "doc_id").select("doc_id", F.coalesce("stitched", whole(rest)).alias("ids"))
    if decode:
        both = short.select("doc_id", there_and_back("text").alias("both")).select("doc_id", "both.*")
        found = both.unionByName(decode_ids(parted, ranks))
    else:
        found = short.select("doc_id", whole("text").alias("ids")).unionByName(parted)
    return found.withColumn("doc_id", given_id())


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that column ``ids`` stands for; null ids give none."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        stands_for = token_bytes(shared.value).__getitem__
        flat, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        return pa.array([b"".join(map(stands_for, flat[a:z].tolist())) for a, z in pairwise(offsets)], pa.binary())

    return encoded.withColumn("decoded", decode(F.coalesce("ids", F.array().cast("array<int>"))))
