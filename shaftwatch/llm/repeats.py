"""Removal of passages that a corpus already holds at an earlier place.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier
(in a document with a smaller id, or earlier in the same one).  Sorting every
suffix of a corpus would move each byte many times over, so the work is
narrowed first, without losing a repeat:

1. Every string of ``length`` bytes is known by the smallest hash among its
   grams of half that length.  Neighbouring strings mostly agree on the gram,
   so a text falls into few segments.  Equal strings lie in different segments
   with equal keys.
2. Segments are compared by key.  One equal to an earlier segment goes whole;
   one whose key occurs nowhere else stays.
3. What is left are segments that share a key but differ, as at the edges of a
   copied passage.  Their bytes meet by key, and a hash-compared suffix sort
   finds the equal strings among them.  If very many segments share a key,
   their strings are grouped one by one instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shaftwatch.llm import textbytes
from shaftwatch.llm.suffix_sort import equal_strings
from shaftwatch.llm.tables import given_id, one_row_per_id, shielded, split_by_ids

GROUP_LIMIT = 20_000
_GROUP_BYTES = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)


def _sliding_min(h: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        h = np.minimum(h[:-done], h[done:])
        done *= 2
    return np.minimum(h[:len(h) - (width - done)], h[width - done:]) if done < width else h


def segment_text(data: np.ndarray, offsets: np.ndarray, length: int):
    """(document, start, strings, key, content hash) of each segment of a flat text."""
    gram = length // 2
    empty = np.zeros(0, np.int64)
    n = len(data) - length + 1
    if n <= 0:
        return empty, empty, empty, empty, empty
    prefix = textbytes.prefix_hashes(textbytes.byte_values(data))
    grams = textbytes.mixed(textbytes.window_hashes(prefix, gram))
    # The smallest hash in the upper bits, of equals the leftmost, its place in the lower.
    place = np.arange(len(grams), dtype=np.uint64)
    least = _sliding_min((grams & ~_PLACE) | place, length - gram + 1)
    sizes = np.diff(offsets)
    document = np.repeat(np.arange(len(sizes)), sizes)[:n]
    whole = np.arange(length, n + length) <= np.repeat(offsets[1:], sizes)[:n]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (document[1:] != document[:-1]) | (whole[1:] != whole[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], n)
    begin, end = begin[whole[begin]], end[whole[begin]]
    # A digest of another kind confirms what the polynomial hashes of the keys suggest.
    view = memoryview(np.ascontiguousarray(data))
    content = np.fromiter((xxh3_64_intdigest(view[a:z]) for a, z in zip(
        begin.tolist(), (end - 1 + length).tolist())), np.uint64, len(begin))
    return (document[begin], begin - offsets[document[begin]], end - begin,
            grams[least[begin] & _PLACE].view(np.int64), content.view(np.int64))


def _repeats_here(doc_id: np.ndarray, start: np.ndarray, strings: np.ndarray, key: np.ndarray,
                  content: np.ndarray) -> np.ndarray:
    """Which segments equal an earlier one of the same slice.

    They need no comparison by key, so a passage that very many documents hold
    sends one row per slice and not one per copy.
    """
    whole = textbytes.mixed((key ^ content).view(np.uint64) + strings.astype(np.uint64))
    order = np.lexsort((start, doc_id, whole))
    settled = np.zeros(len(whole), bool)
    settled[order[1:]] = whole[order[1:]] == whole[order[:-1]]
    return settled


def _segments(docs: DataFrame, length: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = textbytes.flat(batch.column(1))
            for a, z in textbytes.slices(offsets):
                for at in range(offsets[a], offsets[z], textbytes.SLICE_BYTES) if z == a + 1 else (offsets[a],):
                    # One very long document comes in parts that overlap by a string.
                    end = min(offsets[z], at + textbytes.SLICE_BYTES + length - 1) if z == a + 1 else offsets[z]
                    document, start, strings, key, content = segment_text(
                        data[at:end], np.clip(offsets[a:z + 1], at, end) - at, length)
                    doc_id = ids[document + a]
                    settled = _repeats_here(doc_id, start, strings, key, content)
                    key[settled] = textbytes.mixed((doc_id + start)[settled].view(np.uint64)).view(np.int64)
                    yield pa.record_batch({
                        "doc_id": pa.array(doc_id), "start": pa.array(start + (at - offsets[a]), pa.int32()),
                        "strings": pa.array(strings, pa.int32()), "key": pa.array(key),
                        "content": pa.array(content), "settled": pa.array(settled)})

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, start int, strings int, key long, content long, settled boolean")


def _marks(segments: DataFrame, group_limit: int) -> DataFrame:
    """Per document: segments that repeat an earlier one, and those to look into."""
    by_key = Window.partitionBy("key")
    by_content = by_key.orderBy("content", "strings", "doc_id", "start")
    like_last = ((F.lag("content").over(by_content) == F.col("content"))
                 & (F.lag("strings").over(by_content) == F.col("strings")))
    judged = (segments
              .withColumn("repeat", F.col("settled") | F.coalesce(like_last, F.lit(False)))
              .withColumn("variants", F.sum(F.when(F.col("repeat"), 0).otherwise(1)).over(by_key))
              .where("repeat OR variants > 1"))
    return judged.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("repeat"), _code("start", "strings"))).alias("repeats"),
        F.collect_list(F.when(~F.col("repeat"), F.struct(
            _code("start", "strings").alias("at"), "key",
            (F.col("variants") > group_limit).alias("crowded")))).alias("unsure"))


def _code(start: str, strings: str):
    """A segment as one number: its start and how many strings begin in it."""
    return F.shiftleft(F.col(start).cast("long"), 32) + F.col(strings).cast("long")


def _equal_in_groups(segments: DataFrame, length: int) -> DataFrame:
    """Strings of (key, doc_id, start, bytes) that start earlier in a segment of the same key."""
    def judge(rows: pa.Table) -> pa.RecordBatch:
        data, offsets = textbytes.flat(rows.column("bytes"))
        sizes = np.diff(offsets) - length + 1
        segment = np.repeat(np.arange(len(sizes)), sizes)
        within = np.arange(len(segment)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        members, group = equal_strings(data, offsets[segment] + within, length, length // 2)
        segment, within = segment[members], within[members]
        doc = rows.column("doc_id").to_numpy()[segment]
        start = rows.column("start").to_numpy()[segment] + within
        order = np.lexsort((start, doc, group))
        later = order[np.append(False, group[order][1:] == group[order][:-1])[:len(order)]]
        later = later[np.lexsort((start[later], doc[later]))]
        doc, start = doc[later], start[later]
        new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1))[:len(doc)]
        begin = np.flatnonzero(new)
        count = np.diff(np.append(begin, len(doc)))
        return pa.record_batch({"doc_id": pa.array(doc[begin]), "at": pa.array(
            (start[begin].astype(np.int64) << 32) + count)})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; whole keys are judged about a megabyte at a time."""
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            while batch.num_rows:
                ends = np.cumsum(pa.compute.binary_length(batch.column(3)).to_numpy())
                cut = int(np.searchsorted(ends, _GROUP_BYTES)) + 1
                waiting.append(batch.slice(0, cut))
                batch = batch.slice(cut)
                if sum(b.nbytes for b in waiting) < _GROUP_BYTES:
                    continue
                rows = pa.Table.from_batches(waiting)
                keys = rows.column("key").to_numpy()
                last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
                if last:
                    yield judge(rows.slice(0, last))
                    waiting = rows.slice(last).to_batches()
        if waiting:
            yield judge(pa.Table.from_batches(waiting))

    return (segments.repartition("key").sortWithinPartitions("key")
            .mapInArrow(scan, "doc_id long, at long"))


def _equal_one_by_one(segments: DataFrame, length: int) -> DataFrame:
    """The same for keys with very many segments: strings are grouped by their bytes."""
    strings = (segments
               .select("doc_id", "start", "bytes", F.explode(F.sequence(
                   F.lit(0), F.length("bytes") - length)).alias("within"))
               .select("doc_id", (F.col("start") + F.col("within")).alias("start"),
                       F.substring("bytes", F.col("within") + 1, F.lit(length)).alias("string")))
    first = strings.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    return (strings.join(first, "string").where(F.struct("doc_id", "start") != F.col("first"))
            .select("doc_id", (F.shiftleft(F.col("start").cast("long"), 32) + 1).alias("at")))


def repeated_spans(docs: DataFrame, length: int = 100,
                   group_limit: int = GROUP_LIMIT) -> DataFrame:
    """doc_id and ``removed``: sorted, disjoint byte ranges that repeat earlier text.

    Only documents with such a range have a row.  ``group_limit``: with more
    different segments of one key than this, their strings are grouped one by
    one, with the same result and no large group in one task.
    """
    marks = _marks(_segments(docs, length), group_limit).checkpoint()
    _, looked_into = split_by_ids(docs.select("doc_id", "text"), marks.where(F.size("unsure") > 0).select("doc_id"))
    unsure = (looked_into.select("doc_id", F.col("text").cast("binary").alias("text"))
              .join(marks.where(F.size("unsure") > 0).select("doc_id", "unsure").hint("shuffle_hash"),
                    "doc_id")
              .select("doc_id", "text", F.explode("unsure").alias("s"))
              .select("s.key", "doc_id", F.shiftright("s.at", 32).cast("int").alias("start"),
                      F.expr(f"substring(text, CAST(shiftright(s.at, 32) AS INT) + 1, "
                             f"CAST(s.at & 4294967295 AS INT) + {length - 1})").alias("bytes"),
                      "s.crowded"))
    crowded = marks.where(F.exists("unsure", lambda s: s.crowded))
    found = _equal_in_groups(unsure.where("NOT crowded").drop("crowded"), length)
    if not crowded.isEmpty():
        found = found.unionByName(_equal_one_by_one(unsure.where("crowded"), length))

    @F.pandas_udf("array<struct<start:long,end:long>>")
    def merged(codes: pd.Series) -> pd.Series:
        def one(code: np.ndarray) -> list[dict]:
            code = np.sort(code)
            start = code >> 32
            end = np.maximum.accumulate(start + (code & 0xFFFFFFFF) + length - 1)
            new = np.append(True, start[1:] > end[:-1])
            last = np.append(np.flatnonzero(new)[1:] - 1, len(code) - 1)
            return [{"start": a, "end": b} for a, b in zip(start[new].tolist(), end[last].tolist())]
        return codes.map(one)

    ranges = (marks.where(F.size("repeats") > 0).select("doc_id", F.col("repeats").alias("at"))
              .unionByName(found.groupBy("doc_id").agg(F.collect_list("at").alias("at"))))
    return (ranges.groupBy("doc_id").agg(F.flatten(F.collect_list("at")).alias("at"))
            .select("doc_id", merged("at").alias("removed")))


def _kept(raw: Column, part: Callable[[Column], Column], nothing: Column) -> Column:
    """What ``part`` makes of each stretch of bytes between the removed ranges, joined."""
    stretches = F.transform(
        F.sequence(F.lit(0), F.size("_removed")),
        lambda i: F.struct(
            F.when(i == 0, F.lit(0).cast("long")).otherwise(F.get("_removed", i - 1)["end"]).alias("a"),
            F.when(i == F.size("_removed"), F.length(raw).cast("long"))
            .otherwise(F.get("_removed", i)["start"]).alias("z")))
    return F.aggregate(stretches, nothing, lambda kept, s: F.concat(
        kept, part(F.substring(raw, (s.a + 1).cast("int"), (s.z - s.a).cast("int")))))


def _with_spans(docs: DataFrame, length: int, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """``docs`` (one row per id) with _removed, null for texts that stay whole."""
    spans = repeated_spans(docs, length, group_limit).withColumnRenamed("removed", "_removed").checkpoint()
    whole, others = split_by_ids(docs, spans.select("doc_id"))
    return (whole.withColumn("_removed", F.lit(None).cast(spans.schema["_removed"].dataType))
            .unionByName(others.join(spans.hint("shuffle_hash"), "doc_id", "left")))


def remove_repeats(docs: DataFrame, length: int = 100,
                   group_limit: int = GROUP_LIMIT) -> DataFrame:
    """``docs`` with ``removed`` (byte ranges) and ``kept`` (the other bytes, joined).

    Needs columns doc_id (long) and text; all others pass through, unless they
    bear one of the two new names, which are replaced.  A null text counts as
    empty; texts shorter than ``length`` never lose a byte.  Rows that share a
    doc_id are reduced to one (see ``one_row_per_id``); a null doc_id sorts
    before all others and stays null.  An empty table gives an empty result.
    """
    raw = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    none = F.array().cast("array<struct<start:long,end:long>>")
    docs, named_back = shielded(one_row_per_id(docs.drop("removed", "kept")), "_removed")
    return named_back(_with_spans(docs, length, group_limit)
                      .withColumn("kept", F.when(F.col("_removed").isNull(), raw)
                                  .otherwise(_kept(raw, lambda part: part, F.lit(b""))))
                      .withColumn("removed", F.coalesce("_removed", none))
                      .drop("_removed")).withColumn("doc_id", given_id())


def cut_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text``, other columns unchanged.

    A character that a cut would split goes whole.  A text that repeats earlier
    ones throughout becomes empty.  Odd rows fare as in ``remove_repeats``.
    """
    def characters(part: Column) -> Column:
        """Split characters turn into replacement marks at the ends of a stretch."""
        return F.trim(F.make_valid_utf8(part.cast("string")), F.lit("\ufffd"))

    text = _kept(F.col("text").cast("binary"), characters, F.lit(""))
    docs, named_back = shielded(one_row_per_id(docs), "_removed")
    return named_back(_with_spans(docs, length)
                      .withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(text))
                      .select(*[f"`{c}`" for c in docs.columns])).withColumn("doc_id", given_id())
