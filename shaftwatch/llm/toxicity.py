"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term, every term has a short vector, and the product of
two terms' vectors weighs their meeting in a text.  So the model can tell an
insult that comes with the mention of a group from either one alone.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shaftwatch.llm import textbytes

BUCKETS = 1 << 22


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text number) of every word."""
    hashes, text = textbytes.words(*textbytes.letters(data, offsets))
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64), text


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


@dataclass
class FactorizationMachine:
    """bias + weights of a text's terms + products of their vectors, as log odds."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logits(self, text: np.ndarray, column: np.ndarray, texts: int) -> np.ndarray:
        """Log odds of ``texts`` texts, given the pairs of text and term (its column) that occur."""
        total = self.bias + np.bincount(text, self.weights[column], texts)
        for vector in self.vectors.T:
            total += (np.bincount(text, vector[column], texts) ** 2 - np.bincount(text, vector[column] ** 2, texts)) / 2
        return total

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability for each text; only known terms count, each once."""
        texts, size = len(offsets) - 1, len(self.terms)
        bucket, text = _terms(data, offsets)
        column = np.searchsorted(self.terms, bucket)
        known = np.flatnonzero(self.terms[np.minimum(column, size - 1)] == bucket) if size else []
        pairs = np.unique(text[known] * size + column[known]) if size else np.zeros(0, np.int64)
        return _probability(self.logits(pairs // max(size, 1), pairs % max(size, 1), texts))


def fit(text: np.ndarray, column: np.ndarray, labels: np.ndarray, terms: np.ndarray, rank: int = 4,
        steps: int = 300, rate: float = 0.05, weight_penalty: float = 1e-5, vector_penalty: float = 1e-3,
        seed: int = 0) -> FactorizationMachine:
    """Fit by gradient descent with per-parameter steps on the penalised log loss.

    ``text`` and ``column`` are the pairs of text and term that occur, so memory grows with these alone.
    Vectors bear the larger penalty, so a term that is toxic by itself shows in its weight.
    """
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = FactorizationMachine(terms, float(np.log(share / (1 - share))), np.zeros(len(terms), np.float32),
                                 rng.normal(0, 0.05, (len(terms), rank)).astype(np.float32))
    if not len(labels) or not len(terms):
        return model
    mean, square = [0.0] * 3, [0.0] * 3
    texts, size = len(labels), len(terms)
    for step in range(1, steps + 1):
        error = (_probability(model.logits(text, column, texts)) - labels) / texts
        weighted = np.bincount(column, error[text], size)
        met = [np.bincount(column, (error * np.bincount(text, vector[column], texts))[text], size)
               for vector in model.vectors.T]
        slopes = [error.sum(), weighted + weight_penalty * model.weights,
                  np.stack(met, axis=1) - weighted[:, None] * model.vectors + vector_penalty * model.vectors]
        moves = []
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope ** 2
            moves.append(rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8))
        model.bias -= float(moves[0])
        model.weights = model.weights - moves[1]
        model.vectors = model.vectors - moves[2]
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000,
                   evidence: float = 20.0) -> FactorizationMachine:
    """Fit on ``docs`` (doc_id, text) that have a label in ``labels`` (doc_id, toxic 0 or 1).

    ``sample`` bounds the labelled texts used, chosen by a hash of doc_id.  All
    of their terms are kept whose link to the label has ``evidence`` or more in a
    chi-squared test.  Without labels every score is the same.
    """
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    share = min(1.0, sample / max(labels.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000

    @F.arrow_udf("array<int>")
    def distinct_terms(texts: pa.Array) -> pa.Array:
        data, offsets = textbytes.flat(texts)
        values, counts = [], []
        for a, z in textbytes.slices(offsets):
            bucket, text = _terms(data[offsets[a]:offsets[z]], offsets[a:z + 1] - offsets[a])
            pairs = np.unique(text * BUCKETS + bucket)
            values.append(pairs % BUCKETS)
            counts.append(np.bincount(pairs // BUCKETS, minlength=z - a))
        ends = np.cumsum(np.concatenate([[0], *counts]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(
            np.concatenate([np.zeros(0, np.int64), *values]), pa.int32()))

    rows = (docs.where(drawn).select("doc_id", "text").join(labels.where(drawn), "doc_id")
            .select(F.col("toxic").cast("int").alias("toxic"), distinct_terms("text").alias("terms"))
            .distinct().checkpoint())  # copies of a text count once
    total, toxic = rows.select(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        none = np.zeros(0, np.int64)
        return fit(none, none, np.full(total, toxic / max(total, 1)), none)
    n, t = F.col("n").cast("double"), F.col("t").cast("double")
    chi2 = (total * (t * total - n * toxic) ** 2) / (n * (total - n) * float(toxic) * (total - toxic))
    chosen = (rows.select("toxic", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).where(n < total)
              .where(chi2 >= evidence).select("term").toPandas().term)
    known = np.sort(chosen.to_numpy(np.int64))
    held = F.array_intersect("terms", F.from_json(F.lit(json.dumps(known.tolist())), "array<int>"))
    train = rows.select("toxic", held.alias("terms")).toPandas()
    text = np.repeat(np.arange(len(train)), train.terms.map(len).to_numpy(np.int64))
    column = np.searchsorted(known, np.concatenate([np.zeros(0, np.int64), *train.terms]))
    return fit(text, column, train.toxic.to_numpy(float), known)


def with_toxicity(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.3) -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from ``threshold`` on); such columns are replaced.

    A null or empty text gets the score of a text without known terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, offsets = textbytes.flat(texts)
        return pa.array(np.concatenate([np.zeros(0), *(
            shared.value.scores(data[offsets[a]:offsets[z]], offsets[a:z + 1] - offsets[a])
            for a, z in textbytes.slices(offsets))]))

    return (docs.withColumn("score", score("text"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
