"""Groups of documents whose sets of word shingles overlap almost wholly.

The join searches inverted lists for documents that occur often enough among a
text's shingles.  Short lists are merged, which counts their members; the long
ones are only probed for those that the merge has found often enough.

To bring partners together without comparing all documents:

1. Texts with equal sets become one.
2. Partners must share several of the first hashes of their sets.  These keys
   are counted over the corpus; each text leaves out its most frequent ones, and
   a text that then shares none with another has no partner.
3. Texts of similar size that hang together over shared keys form a group, which
   is searched as a whole.
4. Groups too large for that are dealt at random and searched in parts, twice.
   This links most copies in them.  What still shares a key without a link
   between is searched part against part, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shaftwatch.llm import textbytes
from shaftwatch.llm.components import connected_components
from shaftwatch.llm.tables import given_id, one_row_per_id, split_by_ids

#: Texts and shingles that are searched together, about; larger groups are dealt into parts.
GROUP_SIZE = 4000
GROUP_SHINGLES = 1 << 21
#: One in so many shingles is a key beyond the fewest that partners need; more of them reject more texts early.
SPARE = 8
#: Values listed as frequent, which bounds what is broadcast.
FREQUENT = 10_000


def _byte_table() -> np.ndarray:
    """A to Z in lower case, white space as blanks, all else as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[9:14] = 32
    return table


_BYTES = _byte_table()


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of each word."""
    clean = _BYTES[data]
    inside = clean != 32
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    start = np.flatnonzero(inside & (border[:-1] | ~np.append(False, inside[:-1])))
    end = np.flatnonzero(inside & (border[1:] | ~np.append(inside[1:], False))) + 1
    prefix = textbytes.prefix_hashes(textbytes.byte_values(clean))
    return textbytes.mixed(textbytes.substring_hashes(prefix, start, end)), np.searchsorted(offsets, start, "right") - 1


def _shingle_hashes(words: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of each shingle; fewer words than ``size`` make one."""
    prefix = textbytes.prefix_hashes(words)
    whole = np.flatnonzero(text[size - 1:] == text[:max(len(text) - size + 1, 0)])
    number, first, count = np.unique(text, return_index=True, return_counts=True)
    few = count < size
    start = np.append(whole, first[few])
    end = np.append(whole + size, (first + count)[few])
    return textbytes.mixed(textbytes.substring_hashes(prefix, start, end)), np.append(text[whole], number[few])


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles."""
    data, offsets = textbytes.flat(texts)
    for a, z in textbytes.slices(offsets):
        part, ends = data[offsets[a]:offsets[z]], offsets[a:z + 1] - offsets[a]
        if len(part) <= 2 * textbytes.SLICE_BYTES:
            hashes, text = _shingle_hashes(*_word_hashes(part, ends), size)
        else:  # one very long text: its words are hashed in parts that end at white space
            blank = np.flatnonzero(_BYTES[part] == 32)
            cuts = blank[np.unique(np.searchsorted(blank, np.arange(0, len(part), textbytes.SLICE_BYTES))[1:]
                                   .clip(max=len(blank) - 1))] if len(blank) else blank
            cuts = np.unique(np.concatenate([[0], cuts, [len(part)]]))
            words = np.concatenate([_word_hashes(part[x:y], np.array([0, y - x]))[0] for x, y in zip(cuts, cuts[1:])])
            hashes, text = _shingle_hashes(words, np.zeros(len(words), np.int64), size)
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[:len(text)]
        yield from np.split(hashes[new], np.searchsorted(text[new], np.arange(1, z - a)))


def _least_overlap(size, percent: int):
    """Fewest common shingles of a set of ``size`` with any partner."""
    return -(-size * percent // 100)


def _spare(size: int) -> int:
    """How many common keys partners are made to have."""
    return size // SPARE + 1


def set_links(sets: list[np.ndarray], group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (i, j) of similar sets that, with the given groups, connect all similar ones.

    A list of which all members are connected already has no more to tell.
    """
    group = np.unique(group, return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    values, member = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((member, values))
    values, member = values[order], member[order]
    number, length = np.unique(values, return_inverse=True, return_counts=True)[1:]
    start = np.cumsum(length) - length
    entries = np.split(np.argsort(member, kind="stable"), np.cumsum(sizes)[:-1])

    def undecided() -> np.ndarray:
        return np.minimum.reduceat(group[member], start) != np.maximum.reduceat(group[member], start)

    links, seen, open_ = [], 0, undecided() if len(member) else np.zeros(0, bool)
    for one, need in enumerate(_least_overlap(sizes, percent).tolist()):
        mine = entries[one]
        end = (start + length)[number[mine]]
        later = open_[number[mine]] & (end > mine + 1)  # pairs are judged at their first member
        if np.count_nonzero(later) < need:
            continue
        mine, end = mine[later] + 1, end[later]
        order = np.argsort(end - mine, kind="stable")
        members = [member[a:z] for a, z in zip(mine[order], end[order])]
        long = min(need - 1, int(need / (1 + np.log2(len(members[-1])))))
        common = np.bincount(np.concatenate(members[:len(members) - long]), minlength=len(sets))
        found = np.flatnonzero((common >= need - long) & (group != group[one]))
        common = common[found]
        for probed in members[len(members) - long:] if len(found) else ():
            common += probed[np.searchsorted(probed, found).clip(max=len(probed) - 1)] == found
        for other in found[100 * common >= percent * (sizes[one] + sizes[found] - common)].tolist():
            if group[other] != group[one]:
                links.append((one, other))
                group[group == group[other]] = group[one]
        if len(links) - seen > len(sets) // 50:
            open_, seen = undecided(), len(links)
    return links


def _search(groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among the rows (block, id, root, shingles) of each block."""
    def judge(rows: pa.Table) -> pa.RecordBatch:
        ids, sets = rows["id"].to_numpy(), [s.values.to_numpy() for s in rows["shingles"]]
        links = np.array(set_links(sets, rows["root"].to_numpy(), percent), np.int64).reshape(-1, 2)
        return pa.record_batch({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            block = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(block)]
            for a, z in zip(cuts, cuts[1:]):
                if waiting and z > a and waiting[0].column(0)[0].as_py() != block[a]:
                    yield judge(pa.Table.from_batches(waiting))
                    waiting = []
                if z > a:
                    waiting.append(batch.slice(a, z - a))
        if waiting:
            yield judge(pa.Table.from_batches(waiting))

    return (groups.select("block", "id", "root", "shingles").repartition("block").sortWithinPartitions("block", "id")
            .mapInArrow(scan, "a long, b long"))


def _frequent(table: DataFrame, column: str, least: int) -> DataFrame:
    """(column, times) of the most frequent values, if they occur ``least`` times; fit for a broadcast."""
    top = table.select(F.expr(f"approx_top_k({column}, {FREQUENT}, {10 * FREQUENT})").alias("top"))
    return F.broadcast(top.select(F.inline("top")).toDF(column, "times").where(F.col("times") >= least).checkpoint())


def _rare_keys(sets: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """(id, keys) of the sets that may have a partner: keys that others have, too, without the most frequent."""
    rows = sets.select(F.xxhash64("content").alias("mark"), F.explode("keys").alias("key"))
    hot = _frequent(rows, "key", 1000)
    # A frequent key is known to be shared, so its rows need not meet.
    frequent = F.col("times").isNotNull()
    by_key = Window.partitionBy("key", "apart")
    shared = (rows.join(hot, "key", "left").withColumn("apart", F.when(frequent, F.xxhash64("mark")))
              .select("mark", "key", F.coalesce("times", F.count("*").over(by_key)).alias("times"),
                      (frequent | (F.min("mark").over(by_key) != F.max("mark").over(by_key))).alias("shared"))
              .where("shared"))
    # The smallest partner shares this many keys at least.
    need = F.floor(F.ceil(F.col("n") * percent / 100) / SPARE) + 1
    return (shared.groupBy("mark").agg(F.sort_array(F.collect_set(F.struct("times", "key"))).alias("found"))
            .join(firsts.withColumn("mark", F.xxhash64("content")), "mark").withColumn("need", need)
            .where(F.size("found") >= F.col("need"))
            .select("id", "n", F.slice(F.transform("found", lambda f: f.key), F.lit(1),
                                       (F.size("found") - F.col("need") + 1).cast("int")).alias("keys")))


def _by_size(rare: DataFrame, percent: int) -> DataFrame:
    """(id, n, keys, window): partners' sizes lie in the same or in neighbouring classes, which form a window."""
    size = F.floor(F.log("n") / np.log(100.8 / percent)).cast("int")
    return rare.select("id", "n", "keys", F.explode(F.array(size, size - 1)).alias("window"))


def _groups(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """(group, parts, id, window, root) of texts that share keys with others although no link joins them."""
    rows = (rows.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
            .withColumn("node", F.xxhash64("root", "window")))
    keys = rows.select("node", F.explode("keys").alias("key"), "window")
    undecided = (keys.groupBy("key", "window").agg(F.min("node").alias("first"), F.max("node").alias("last"))
                 .where("first <> last").drop("last"))
    joined = connected_components(keys.join(undecided, ["key", "window"]).select(
        F.col("node").alias("a"), F.col("first").alias("b"))).withColumnRenamed("root", "group")
    members = rows.select("id", "n", "window", "root", "node").join(joined, "node").drop("node").checkpoint()
    parts = F.ceil(F.greatest(F.count("*") / GROUP_SIZE, F.sum("n") / GROUP_SHINGLES)).cast("int")
    return members.join(members.groupBy("group").agg(parts.alias("parts")), "group")


def _all_links(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets; ``rows`` from ``_by_size``, ``sets`` has id and shingles."""
    links = sets.select(F.col("id").alias("a"), F.col("id").alias("b")).where("false")
    roots = links.toDF("node", "root")
    for turn in range(3):
        groups = _groups(rows, roots)
        dealt = groups.withColumn("part", F.pmod(F.xxhash64("id", F.lit(turn)), "parts"))
        if turn == 2:
            dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            block = F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other"))
        else:
            block = F.xxhash64("group", "part")
        links = links.unionByName(
            _search(dealt.select("id", "root", block.alias("block")).join(sets, "id"), percent)).checkpoint()
        roots = connected_components(links)
        crowded = groups.where("parts > 1").select("id", "window")
        if crowded.isEmpty():
            break
        rows = rows.join(crowded, ["id", "window"], "left_semi")
    return roots


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of each document.

    Two documents are linked if their sets of ``size``-word shingles have a
    Jaccard similarity of ``percent`` or more; component_id is the smallest
    doc_id reachable over links.  Words are parted by white space, A to Z in
    lower case.  Shingles are compared by 64-bit hashes.

    Fewer words than ``size`` make one shingle.  A null text, or one without
    words, has none and is linked with nothing.  Rows that share a doc_id become
    one (see ``one_row_per_id``); a null doc_id counts as the smallest and stays
    null.  Other columns are ignored.
    """
    docs = one_row_per_id(docs.select("doc_id", "text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, content, keys, ends = [], [], [np.zeros(0, np.uint64)], [0]
            for hashes in shingle_sets(batch.column(1), size):
                n.append(len(hashes))
                content.append(xxh3_128_digest(hashes.tobytes()))
                if 100 * len(hashes) >= percent * (len(hashes) + 1):  # else only an equal set is similar
                    keys.append(hashes[:len(hashes) - _least_overlap(len(hashes), percent) + _spare(len(hashes))])
                ends.append(ends[-1] + (len(keys[-1]) if 100 * len(hashes) >= percent * (len(hashes) + 1) else 0))
            yield pa.record_batch({
                "doc_id": batch.column(0), "n": pa.array(n, pa.int64()), "content": pa.array(content, pa.binary()),
                "keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                 pa.array(np.concatenate(keys).view(np.int64)))})

    sets = docs.mapInArrow(describe, "doc_id long, n long, content binary, keys array<long>").checkpoint()
    firsts = sets.where("n > 0").groupBy("content").agg(F.min("doc_id").alias("id"), F.first("n").alias("n"))
    rare = _rare_keys(sets, firsts, percent).checkpoint()

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), size))
            ends = np.cumsum([0, *map(len, sets)])
            hashes = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            yield pa.record_batch({"id": batch.column(0), "shingles": pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(hashes))})

    _, maybe = split_by_ids(docs, rare.select(F.col("id").alias("doc_id")))
    asked = (maybe.mapInArrow(expand, "id long, shingles array<long>").join(rare.select("id"), "id").checkpoint())
    roots = _all_links(_by_size(rare, percent), asked, percent).withColumnRenamed("node", "id")
    groups = firsts.join(roots, "id", "left").select("content", F.coalesce("root", "id").alias("component_id"))
    return (sets.select("doc_id", "n", "content").join(groups, "content", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select(given_id().alias("doc_id"), F.col("n").alias("n_shingles"),
                    given_id("component_id").alias("component_id")))
