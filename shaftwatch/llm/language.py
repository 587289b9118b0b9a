"""Language identification with bit-sliced Bloom filters of n-grams.

One filter serves all languages: a slot holds a bit per language, so looking up
an n-gram's slots and joining them by AND gives every language that uses it.
A text's language is the one that knows most of its n-grams, once the hits that
the filter makes up are subtracted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shaftwatch.llm import textbytes
from shaftwatch.llm.tables import shielded

GRAM_BYTES = 5
PROBES = 3
UNKNOWN = "und"


def _gram_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of the n-grams of each text, letters only."""
    clean, ends = textbytes.letters(data, offsets)
    hashes = textbytes.mixed(textbytes.window_hashes(
        textbytes.prefix_hashes(textbytes.byte_values(clean)), GRAM_BYTES))
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[:len(hashes)]
    inside = np.arange(len(hashes)) + GRAM_BYTES <= ends[text + 1]
    return hashes[inside], text[inside]


@dataclass
class LanguageFilter:
    """Slots of language bits (a row per slot, a word per 64 languages)."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def of(cls, languages: list[str], grams: np.ndarray, owner: np.ndarray) -> LanguageFilter:
        size = 1 << max(10, int(16 * len(np.unique(grams))).bit_length())
        made = cls(languages, np.zeros((size, (len(languages) + 63) // 64), np.uint64))
        bit = np.uint64(1) << (owner % 64).astype(np.uint64)
        for slot in made._places(grams):
            np.bitwise_or.at(made.slots, (slot, owner // 64), bit)
        return made

    def _places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        step = (grams >> np.uint64(32)) | np.uint64(1)
        for i in range(PROBES):
            yield ((grams + np.uint64(i) * step) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(known, n): expected n-grams that each language knows, by text; n-grams of each text."""
        grams, text = _gram_hashes(data, offsets)
        texts = len(offsets) - 1
        n = np.bincount(text, minlength=texts)
        masks = None
        for slot in self._places(grams):
            masks = self.slots[slot] if masks is None else masks & self.slots[slot]
        known = np.zeros((texts, len(self.languages)))
        for i in range(len(self.languages)):
            word, bit = i // 64, np.uint64(i % 64)
            hits = np.bincount(text, weights=(masks[:, word] >> bit) & np.uint64(1), minlength=texts)
            filled = ((self.slots[:, word] >> bit) & np.uint64(1)).mean()
            false = filled ** PROBES
            known[:, i] = np.clip((hits - false * n) / (1 - false), 0, None)
        return known, n


def learn_languages(labelled: DataFrame, sample: int = 2000, min_share: float = 0.03) -> LanguageFilter:
    """Fit the filter on ``labelled`` (doc_id, text, lang).

    ``sample`` bounds the texts used: about so many of each language, chosen by
    a hash of doc_id.  An n-gram belongs to a language if at least
    ``min_share`` of its sampled texts hold it, which also bounds the filter.
    Languages are kept from the most to the least frequent.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counts = sorted(labelled.groupBy("lang").count().collect(), key=lambda r: (-r["count"], r.lang))
    languages = [r.lang for r in counts]
    if not languages:
        return LanguageFilter([UNKNOWN], np.zeros((1024, 1), np.uint64))
    known = F.create_map(*[F.lit(x) for i, r in enumerate(counts) for x in (r.lang, i)])
    share = F.create_map(*[F.lit(x) for r in counts for x in (r.lang, min(1.0, sample / r["count"]))])
    draw = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(1_000_000)) / 1e6

    def distinct_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = textbytes.flat(batch.column(0))
            owner = batch.column(1).to_numpy()
            for a, z in textbytes.slices(offsets):
                grams, text = _gram_hashes(data[offsets[a]:offsets[z]], offsets[a:z + 1] - offsets[a])
                order = np.lexsort((grams, text))
                grams, text = grams[order], text[order]
                new = np.append(True, (grams[1:] != grams[:-1]) | (text[1:] != text[:-1]))[:len(grams)]
                yield pa.record_batch({"gram": grams[new].view(np.int64),
                                       "owner": owner[a + text[new]].astype(np.int32)})

    chosen = labelled.where(draw < share[F.col("lang")]).select("text", known[F.col("lang")].alias("owner"))
    texts = {r.owner: r["count"] for r in chosen.groupBy("owner").count().collect()}
    least = F.create_map(*[F.lit(x) for i in range(len(counts)) for x in (i, min_share * texts.get(i, 0))])
    grams = (chosen.mapInArrow(distinct_grams, "gram long, owner int").groupBy("gram", "owner").count()
             .where(F.col("count") >= least[F.col("owner")]).select("gram", "owner").toPandas())
    return LanguageFilter.of(languages, grams.gram.to_numpy(np.int64).view(np.uint64),
                             grams.owner.to_numpy(np.int64))


def with_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs`` with lang_pred, score and known_share; columns of these names are replaced.

    score: the winner's share of what the best two languages know.
    known_share: the share of the text's n-grams that the winner knows.  A null
    text or one without a letter is ``und`` with scores of 0.  Ties go to the
    language that is more frequent in the labelled texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,known:double>")
    def predict(texts: pa.Array) -> pa.Array:
        data, offsets = textbytes.flat(texts)
        parts = [shared.value.scores(data[offsets[a]:offsets[z]], offsets[a:z + 1] - offsets[a])
                 for a, z in textbytes.slices(offsets)]
        known = np.concatenate([p[0] for p in parts]) if parts else np.zeros((0, 1))
        n = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0)
        best = known.argmax(axis=1)
        ranked = np.sort(np.pad(known, ((0, 0), (1, 0))), axis=1)
        first, second = ranked[:, -1], ranked[:, -2]
        return pa.StructArray.from_arrays([
            pa.array(shared.value.languages).take(pa.array(best)),
            pa.array(np.divide(first, first + second, out=np.zeros(len(n)), where=first > 0)),
            pa.array(np.clip(np.divide(first, n, out=np.zeros(len(n)), where=n > 0), 0, 1))],
            names=["lang", "score", "known"])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def given(field: str, otherwise: object) -> Column:
        return F.when(readable, F.col(f"_language.{field}")).otherwise(F.lit(otherwise))

    docs, named_back = shielded(docs, "_language")
    return named_back(docs.withColumn("_language", predict("text"))
            .withColumn("lang_pred", given("lang", UNKNOWN)).withColumn("score", given("score", 0.0))
            .withColumn("known_share", given("known", 0.0)).drop("_language"))
