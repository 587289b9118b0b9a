import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shaftwatch.llm.repeats import cut_repeats, remove_repeats
from shaftwatch.llm.suffix_sort import sort_suffixes
from shaftwatch.llm.textbytes import byte_values, prefix_hashes


def brute_force(rows, length):
    """Bytes of each document that lie in no string that starts earlier."""
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            s = data[i:i + length]
            if s in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(s)
        kept[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return kept


def made_up_texts():
    """Random words with shared passages, edits, copies, runs and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé ", k=rng.randint(1, 5))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=40))
    texts = []
    for i in range(60):
        own = rng.choices(words, k=rng.randint(0, 60))
        text = " ".join(own)
        if i % 3 == 0:
            cut = rng.randint(0, 30)
            text = text[:cut] + passage[rng.randint(0, 20):rng.randint(60, 150)] + text[cut:]
        if i % 7 == 0 and texts:
            text = texts[-1][:40] + "x" + texts[-1][41:]
        texts.append(text)
    texts += ["", None, "=" * 200, "=" * 90, texts[0], texts[0], passage * 3, "ab" * 80]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts))


@pytest.mark.parametrize("group_limit", [20_000, 1])
def test_removes_exactly_the_bytes_found_by_brute_force(spark, group_limit):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit(1))
    got = {r.doc_id: bytes(r.kept) for r in
           remove_repeats(docs, length=20, group_limit=group_limit).collect()}
    assert got == brute_force(rows, 20)


def test_cuts_never_split_characters(spark):
    shared = "0123456789abcdefghijklmnop"
    rows = [(1, f"xé{shared}"), (2, f"yĩ{shared}é"), (3, "no repeat"), (4, shared), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed", F.lit("mine"))
    got = cut_repeats(docs, length=20).collect()
    assert {r.removed for r in got} == {"mine"}
    # é and ĩ end in the same byte, so the repeat begins inside ĩ.
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "yé", 3: "no repeat", 4: "", 5: None}


def test_empty_table_and_repeated_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty).count() == 0
    odd = spark.createDataFrame([(1, "b"), (1, "a"), (None, None), (None, "x" * 300)],
                                "doc_id long, text string")
    got = {r.doc_id: (r.text, len(r.kept)) for r in remove_repeats(odd).collect()}
    assert got == {1: ("a", 1), None: ("x" * 300, 1)}  # every string of x but the first repeats it


def test_suffixes_sort_as_their_bytes_do():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    starts = rng.permutation(2900)
    bucket = rng.integers(0, 3, 2900)
    order = sort_suffixes(data, prefix_hashes(byte_values(data)), starts, bucket, 40)
    keys = [(bucket[i], data[starts[i]:starts[i] + 40].tobytes()) for i in order]
    assert keys == sorted(keys)
