import random

from xxhash import xxh64_intdigest

from shaftwatch.llm.components import connected_components
from shaftwatch.llm.simhash import fingerprint_links, keep_one_of_each, near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(pairs, nodes):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}É" for i in range(300)]
    texts = [None, "", " \n", "A b", "a B", "one", "x y z"]
    for _ in range(12):
        base = rng.choices(words, k=400)
        for _ in range(8):
            copy = list(base)
            copy[rng.randrange(400)] = "Edit\tED"
            texts.append(" ".join(copy))
    rows = [(i * 3 % 101 + 1000 * i, t) for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    pairs = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = components_of(pairs, prints)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert 12 < len(set(want.values())) < len(texts) - 20
    assert {r.doc_id for r in keep_one_of_each(docs).collect()} == set(want.values())


def test_large_shards_are_searched_in_parts(spark):
    rng = random.Random(4)
    prints = {0, -1, 1 << 62}
    while len(prints) < 120:
        value = rng.choice(sorted(prints)) ^ (1 << rng.randrange(63))
        prints.add(value ^ (1 << rng.randrange(63)) if rng.random() < 0.7 else value ^ rng.getrandbits(60))
    pairs = [(a, b) for a in prints for b in prints
             if ((a ^ b) & 0xFFFFFFFFFFFFFFFF).bit_count() <= 2]
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    links = fingerprint_links(table, tree_size=5)
    got = {r.node: r.root for r in connected_components(links).collect()}
    want = components_of(pairs, prints)
    assert {p: got.get(p, p) for p in prints} == want


def test_components_of_a_long_chain_and_an_empty_table(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 100), (7, 3)]
    got = {r.node: r.root for r in connected_components(
        spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
