import random

import numpy as np
import pyarrow as pa
import pytest

from shaftwatch.llm import jaccard, queries, textbytes
from shaftwatch.llm.jaccard import set_links, shingle_sets, similar_documents
from tests.llm.test_simhash import components_of


def plain_set(text, size=5):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows, percent=80):
    sets = {i: plain_set(t) for i, t in rows}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), root) for i, root in components_of(pairs, sets).items()}


def documents():
    """Copies with ever more edits, so that many pairs lie close to the limit, and texts that share a passage."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["É", "é", "ß\xa0x"]
    texts = [None, "", " \n\t", "a b", "A  b", "a b c d e f g h", "a b c d e f g h i", "x" * 50, "a " * 400, "a " * 500]
    passage = rng.choices(words, k=60)
    for length in (8, 9, 12, 30, 80, 200, 700):
        for _ in range(6):
            base = rng.choices(words, k=length)
            texts.append(" ".join(base))
            for _ in range(5):
                for _ in range(max(1, length // 70)):
                    base[rng.randrange(length)] = rng.choice(words)
                texts.append("\n".join(base).upper())
    texts += [" ".join(rng.choices(words, k=rng.randrange(4, 60)) + passage) for _ in range(80)]
    return [(i * 37 % 1009 - 50, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("group_size", [4000, 7])
def test_query_equals_all_pairs(spark, tmp_path, monkeypatch, group_size):
    monkeypatch.setattr(jaccard, "GROUP_SIZE", group_size)
    rows = documents()
    table = spark.createDataFrame([(i, t, 1) for i, t in rows + rows[:20]], "doc_id long, text string, block int")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.similar_groups(spark, str(tmp_path)).collect()}
    want = plain_groups(rows)
    assert got == want
    assert 100 < len({root for _, root in want.values()}) < len(rows) - 80


def test_missing_ids_and_an_empty_table(spark):
    text = "one two three four five six"
    table = spark.createDataFrame([(None, text), (None, text), (3, text), (4, None)], "doc_id long, text string")
    assert {tuple(r) for r in similar_documents(table).collect()} == {(None, 2, None), (3, 2, None), (4, 0, 4)}
    assert similar_documents(table.where("false")).count() == 0


def test_search_links_all_similar_sets():
    rng = random.Random(2)
    for _ in range(60):
        base = rng.sample(range(300), 40)
        sets = [np.array(sorted(set(base[rng.randrange(9):]) | set(rng.sample(range(300), rng.randrange(9)))), np.int64)
                for _ in range(25)]
        known = np.array([i if i % 5 else 0 for i in range(25)])
        pairs = [(a, b) for a in range(25) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b]))
                 >= 80 * len(np.union1d(sets[a], sets[b]))]
        given = [(0, i) for i in range(0, 25, 5)]
        links = set_links(sets, known, 80)
        assert {tuple(sorted(p, reverse=True)) for p in links} <= set(pairs)
        assert components_of(links + given, range(25)) == components_of(pairs + given, range(25))


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(f"word{i % 977}\n{i % 13}" for i in range(3000)) + " " + "y" * 3000 + " end of it"
    (whole,) = shingle_sets(pa.array([text]), 5)
    assert len(whole) == len(plain_set(text))
    monkeypatch.setattr(textbytes, "SLICE_BYTES", 1000)
    (parts,) = shingle_sets(pa.array([text]), 5)
    assert (parts == whole).all()
