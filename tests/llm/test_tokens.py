import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shaftwatch.llm.encoding import decode_ids, encode_documents
from shaftwatch.llm.packing import binary_lengths, pack_documents
from shaftwatch.llm.tokens import encoding, read_added, read_ranks

ODD = ["a  b", "x\n\n y", "  　 z", "\x85a\x85\x85b", "\x1c\x1d a", "’s don't DON'T we're", "½²³ ①",
       "<|endoftext|>", "᠎​ x", "हिन्दी ab́c", "😀😀 a\r\n\r\nb", "\0\0", "٣٤ 12a", "", None]


def made_up_texts():
    rng = random.Random(8)
    bits = ["word", " ", "  ", "\n", "\n\n", "'re", "'", "é", "😀", "12", "!?", " the", "x" * 30, "\t"]
    return ODD + ["".join(rng.choices(bits, k=rng.randint(1, 400))) for _ in range(80)] + ["y" * 500, " " * 300]


def test_chunked_encoding_equals_encoding_at_once(spark):
    ranks = read_ranks("byte_bpe_multi_50k.tiktoken")
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([r + (1,) for r in rows], "doc_id long, text string, ids int")
    encoded = encode_documents(docs, ranks, chunk=60, overlap=40)
    got = {r.doc_id: (r.ids, bytes(r.decoded)) for r in decode_ids(encoded, ranks).collect()}
    at_once = encoding(ranks).encode_ordinary
    assert got == {i: (at_once(t or ""), (t or "").encode()) for i, t in rows}
    together = encode_documents(docs, ranks, chunk=60, overlap=40, decode=True)
    assert got == {r.doc_id: (r.ids, bytes(r.decoded)) for r in together.collect()}


def test_packed_pieces_hold_every_token_once(spark):
    ranks = read_ranks("byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = list(enumerate([*made_up_texts(), "a <|endoftext|> b", "<|endoftext|><|endoftext|>\n x <|endof"]))
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), ranks,
                            read_added("byte_bpe_50k.json"), longest=64).collect()
    assert len({r.sequence_id for r in packed}) == len(packed) and {r.offset for r in packed} == {0}
    assert {r.length for r in packed} <= {1, 2, 4, 8, 16, 32, 64}
    for doc_id, text in rows:
        pieces = sorted((r.start, r) for r in packed if r.doc_id == doc_id)
        ids = b"".join(bytes(r.ids) for _, r in pieces)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert [s for s, _ in pieces] == np.cumsum([0] + [r.length for _, r in pieces])[:-1].tolist()
        assert {r.doc_tokens for _, r in pieces} == {len(want)}
        assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) >= 0 for _, r in pieces)


def test_lengths_and_empty_tables(spark):
    assert binary_lengths(2048 + 13, 1024) == [1024, 1024, 8, 4, 1]
    with pytest.raises(ValueError):
        pack_documents(spark.range(1), b"", longest=100)
    ranks = read_ranks("byte_bpe_50k.tiktoken")
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, ranks).count() == 0
    assert decode_ids(encode_documents(empty, ranks), ranks).count() == 0
