import random
import re
from collections import Counter
from math import floor, log

from shaftwatch.llm import lexical, queries
from shaftwatch.llm.lexical import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(docs, items, k):
    found = {i: Counter(plain_terms(t)) for i, t in docs}
    holding = [c for c in found.values() if c]
    n_docs, total = len(holding), sum(c.total() for c in holding)
    df = Counter(t for c in holding for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, counts in found.items():
            m = 10 + 90 * counts.total() * n_docs // total
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in set(plain_terms(text)) if counts[t])
            scores.append((-score, doc is not None, doc or 0, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:k], 1) if score]
    return rows


def tables(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "straße", "x y", "\x85", "漢字"]
    docs = [(i * 7 % 211, rng.choice([" ", "-", "\n", "  . "]).join(rng.choices(words, k=rng.randrange(0, 80))).upper()
             if i % 2 else " ".join(rng.choices(words, k=rng.randrange(0, 80)))) for i in range(211)]
    docs += [(1000, None), (1001, ""), (1002, "!?"), (None, "w1 w2"), (1003, "w1 " * 30000), (1004, docs[3][1])]
    items = [(i, " ".join(rng.choices(words, k=8)) + ", W1 w1") for i in range(20)]
    items += [(90, None), (91, "--"), (92, "nowhere"), (None, "w3"), (93, "w1")]
    return docs, items


def rows_of(table):
    return sorted(map(tuple, table.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def test_query_equals_scores_worked_out_by_hand(spark, tmp_path):
    docs, items = tables(spark)
    spark.createDataFrame(docs + docs[:5], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items + items[:2], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = rows_of(queries.benchmark_matches(spark, str(tmp_path)))
    assert got == sorted(plain_search(docs, items, 10), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))


def test_several_passes_give_the_same(spark, monkeypatch):
    docs, items = tables(spark)
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    want = rows_of(search_documents(docs, items, 3))
    monkeypatch.setattr(lexical, "ITEM_BYTES", 300)
    assert rows_of(search_documents(docs, items, 3)) == want
    assert search_documents(docs.where("false"), items).count() == 0
    assert search_documents(docs, items.where("false")).count() == 0
