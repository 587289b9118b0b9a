"""Ranked search of whole texts for many items at once, without an index of the documents.

All items' terms go into one Aho-Corasick automaton, each guarded by blanks, so
that it matches whole terms only.  One pass over a text then counts every term
of every item, and the automaton's outputs lead to the items.  A second pass
over these counts, which are small beside the texts, scores the documents once
the corpus' own figures are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from shaftwatch.llm import textbytes
from shaftwatch.llm.tables import given_id, one_row_per_id

#: Text of the items that share one automaton; more items take several passes.
ITEM_BYTES = 8 << 20
_SCORES = 1 << 22
#: Terms consist of ASCII letters, digits and all characters beyond ASCII; the rest parts them.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Every term of a text, A to Z in lower case."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def guarded_automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    """Finds each of ``terms`` between blanks; its output is the term's number."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


def _term_counts(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """doc_id, n (its terms with repeats) and the numbers and counts of those in ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(guarded_automaton(terms))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, output = shared.value, itemgetter(1)
        for batch in batches:
            data, offsets = textbytes.flat(batch.column(1))
            n, ends, found, counts = [], [0], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for a, z in zip(offsets, offsets[1:]):
                text = data[a:z].tobytes().translate(_TERM_BYTES)
                n.append(len(text.split()))
                hits = map(output, automaton.iter(f" {text.decode('latin-1')} ")) if terms else ()
                number, count = np.unique(np.fromiter(hits, np.int64), return_counts=True)
                found.append(number)
                counts.append(count)
                ends.append(ends[-1] + len(number))
            ends = pa.array(ends, pa.int32())
            yield pa.record_batch({
                "doc_id": batch.column(0), "n": pa.array(n, pa.int64()),
                "terms": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found), pa.int32())),
                "counts": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts), pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n long, terms array<int>, counts array<long>")


class _Best:
    """The k best (score, doc_id) of each item among the documents seen so far."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores``: a row per document, a column per item."""
        row, item = np.nonzero(scores >= self.least)
        item, doc = np.append(self.item, item), np.append(self.doc, doc_ids[row])
        score = np.append(self.score, scores[row, item[len(self.item):]])
        order = np.lexsort((doc, -score, item))
        place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        last = order[place == self.k - 1]
        order = order[place < self.k]
        self.item, self.doc, self.score = item[order], doc[order], score[order]
        self.least[item[last]] = score[last]


def _best_here(counts: DataFrame, weights: np.ndarray, items: list[np.ndarray], documents: int,
               length: int, k: int) -> DataFrame:
    """item (its number), doc_id and score of each task's best documents.

    ``weights``: by term number.  ``items``: the term numbers of each item.
    """
    order = np.argsort(np.concatenate(items), kind="stable")
    owner = np.repeat(np.arange(len(items)), [len(i) for i in items])[order]
    owners = np.bincount(np.concatenate(items), minlength=len(weights))
    shared = counts.sparkSession.sparkContext.broadcast((weights, owner, owners, np.cumsum(owners) - owners))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, owner, owners, first = shared.value
        best = _Best(len(items), k)
        for whole in batches:
            rows = max(1, _SCORES // len(items))
            for batch in (whole.slice(at, rows) for at in range(0, whole.num_rows, rows)):
                ids, n = (batch.column(i).to_numpy() for i in range(2))
                terms, tf = (batch.column(i).flatten().to_numpy() for i in (2, 3))
                row = np.repeat(np.arange(len(ids)), batch.column(2).value_lengths().to_numpy())
                m = 10 + 90 * n * documents // length
                gain = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * m[row]))
                uses = owners[terms]
                at = np.repeat(first[terms] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
                scores = np.zeros(len(ids) * len(items), np.int64)
                np.add.at(scores, np.repeat(row, uses) * len(items) + owner[at], np.repeat(gain, uses))
                best.add(ids, scores.reshape(len(ids), -1))
        yield pa.record_batch({"item": pa.array(best.item), "doc_id": pa.array(best.doc),
                               "score": pa.array(best.score)})

    return counts.mapInArrow(scan, "item long, doc_id long, score long")


def _ranked(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    """item_id, rank, doc_id and score for items that fit one automaton."""
    spark = docs.sparkSession
    asked = [sorted(set(terms_of(i.text))) for i in items]
    terms = sorted(set().union(*asked))
    number = {term: i for i, term in enumerate(terms)}
    counts = _term_counts(docs, terms).checkpoint()
    documents, length = counts.select(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(terms), np.int64)
    for row in holding:  # a row per term of the items
        weights[row.term] = floor(1000 * log((2 * documents + 2) / (2 * row["count"] + 1)))
    numbers = [np.array([number[t] for t in terms], np.int64) for terms in asked]
    best = _best_here(counts.where("size(terms) > 0"), weights, numbers, documents, length, k)
    names = spark.createDataFrame([(i, item.item_id) for i, item in enumerate(items)], "item long, item_id long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(names, "item")
            .select(given_id("item_id").alias("item_id"), "rank", given_id("doc_id").alias("doc_id"), "score"))


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` best documents of each item.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A document scores
    by the terms that it shares with the item: rare terms weigh more, repeats
    add less and less, and long documents need more of them.  Scores are whole
    numbers; of equal ones the smaller doc_id comes first.  Only documents that
    score above 0 are listed.

    Null and empty texts hold no term: such items have no rows.  Rows that share
    an id become one, in both tables; a null id sorts first and stays null.
    Other columns are ignored.  Items beyond ``ITEM_BYTES`` of text are searched
    in several passes, so the automaton's size doesn't follow the table's.
    """
    docs = one_row_per_id(docs.select("doc_id", "text"))
    items = one_row_per_id(items.select("item_id", "text"), "item_id").where("length(text) > 0")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = -(-size // ITEM_BYTES)
    part = F.pmod(F.xxhash64("item_id"), F.lit(max(passes, 1)))
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for i in range(passes):
        if asked := items.where(part == i).collect():
            found = found.unionByName(_ranked(docs, asked, k))
    return found
