from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shaftwatch.llm import queries
from shaftwatch.llm.manifest import folded, merkle_manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes, fanout=16):
    """(root, siblings of each node up to it, as (left, right) per level)."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + fanout, len(nodes))) for a in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    paths[leaf].append(("".join(nodes[run[0]:i]), "".join(nodes[i + 1:run[-1] + 1])))
        nodes = [digest("".join(nodes[r[0]:r[-1] + 1])) for r in runs]
        members = [sum((members[i] for i in r), []) for r in runs]
    return nodes[0], paths


def leaf(doc_id, source, lang, n_chars, text):
    values = (None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text))
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def expected(rows):
    """leaf, subroot, root and path by doc_id."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    subroots, found = [], {}
    for source in sources:
        mine = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0))
        subroot, paths = climb([leaf(*r) for r in mine])
        subroots.append(subroot)
        found |= {r[0]: [leaf(*r), len(subroots) - 1, path] for r, path in zip(mine, paths)}
    root, above = climb(subroots)
    return {i: (own, subroots[s], root, path + above[s]) for i, (own, s, path) in found.items()}


def documents(many):
    rows = [(i * i - 5000, f"s{i % 7}" if i % 3 else "hot", "en", i, f"Text {i} Ä\n") for i in range(many)]
    rows += [(10**15 + i, f"z{i}", None, None, "") for i in range(40)]
    return rows + [(None, None, None, None, None), (-7 * 10**17, None, "de", 3, "A-Z"), (6 * 10**17, "Ω", "", 0, None)]


@pytest.mark.parametrize("many", [0, 900])
def test_query_equals_a_tree_built_by_hand(spark, tmp_path, many):
    rows = documents(many)
    table = spark.createDataFrame(rows + rows[-3:], "doc_id long, source string, lang string, n_chars long, text string")
    table.withColumn("root", F.lit(1)).write.parquet(f"{tmp_path}/documents.parquet")
    want = expected(rows)
    got = {r.doc_id: r for r in queries.dataset_manifest(spark, str(tmp_path)).collect()}
    assert got.keys() == want.keys()
    from zlib import crc32
    for row in rows:
        own, subroot, root, path = want[row[0]]
        r = got[row[0]]
        assert (r.leaf, r.subroot, r.root) == (own, subroot, root)
        assert r.proof_sha256 == digest("".join(a + b for a, b in path))
        altered = row[0] is not None and crc32(str(row[0]).encode()) % 5 == 0
        text = "".join(c.lower() if c.isascii() else c for c in row[4]) if altered and row[4] else row[4]
        node = leaf(*row[:4], text)
        for left, right in path:
            node = digest(left + node + right)
        assert (r.folded_root, r.verified) == (node, text == row[4])


def test_one_row_and_no_row(spark):
    one = spark.createDataFrame([(4, "a", "f00", 1, "x")], "doc_id long, source string, leaf string, tree int, node string")
    row = merkle_manifest(one).withColumn("again", folded("leaf", "path")).first()
    assert (row.subroot, row.root, row.path, row.again, row.tree, row.node) == ("f00", "f00", [], "f00", 1, "x")
    assert merkle_manifest(one.where("false")).count() == 0
