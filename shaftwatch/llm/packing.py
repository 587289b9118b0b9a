"""Packing of documents into training sequences without padding or mixing.

A document's tokens are cut into pieces whose lengths are powers of two, as the
binary digits of its length say.  Each piece is a sequence of its own.  Pieces
of one length form a bucket, from which batches are drawn: they need no padding
and no mask, as no sequence holds tokens of two documents.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shaftwatch.llm.tokens import encoding

END_OF_DOCUMENT = 0


def binary_lengths(total: int, longest: int) -> list[int]:
    """Powers of two that add up to ``total``, none above ``longest``, the largest first."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, ranks: bytes, added: dict[str, int] | None = None, longest: int = 1024) -> DataFrame:
    """One row per sequence: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    ids: the tokens as little-endian unsigned 32-bit numbers; where the text
    spells one of the ``added`` tokens, it is that token.  length is a
    power of two up to ``longest`` (itself one) and names the sequence's bucket.
    start: the document's tokens before the piece, of doc_tokens in all, the
    end-of-document token included.  A null text counts as empty and gives a
    sequence of that one token.  Each row of ``docs`` is packed by itself, so
    repeated rows and null ids are no special case.  sequence_id is unique, not
    gapless.  Other columns of ``docs`` are not passed on.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast((ranks, tuple((added or {}).items())))

    @F.arrow_udf("array<struct<start:long,length:long,ids:binary,doc_tokens:long>>")
    def pieces(texts: pa.Array) -> pa.Array:
        encode = partial(encoding(*shared.value).encode, allowed_special="all")
        offsets, starts, lengths, ids, totals = [0], [], [], [], []
        for text in texts:
            tokens = np.array([*encode(text.as_py() or ""), END_OF_DOCUMENT], "<u4")
            start = 0
            for length in binary_lengths(len(tokens), longest):
                starts.append(start)
                lengths.append(length)
                ids.append(tokens[start:start + length].tobytes())
                totals.append(len(tokens))
                start += length
            offsets.append(len(starts))
        fields = [pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()),
                  pa.array(totals, pa.int64())]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            fields, names=["start", "length", "ids", "doc_tokens"]))

    return (docs.select("doc_id", F.explode(pieces("text")).alias("piece")).select("doc_id", "piece.*")
            .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}))
