"""A corpus made ready for training: raw documents in, packed token sequences out.

Each stage takes what the one before kept, and all but the last return the
columns of ``documents``.  ``run`` writes every stage's result to the folder
that all executors share and reads it again, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.llm.language import UNKNOWN, learn_languages, with_language
from shaftwatch.llm.packing import pack_documents
from shaftwatch.llm.repeats import cut_repeats
from shaftwatch.llm.secrets import hide_live_secrets
from shaftwatch.llm.simhash import keep_one_of_each
from shaftwatch.llm.tables import shielded
from shaftwatch.llm.tokens import read_added, read_ranks
from shaftwatch.session import checkpoint_root

#: Random letters reach about 0.01; texts in a learned language have far more than this.
LEAST_KNOWN = 0.05
#: Standard deviations by which a text's share must lie below that.
CERTAINTY = 2.0


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language.

    These are null texts, those without a letter, and those of which surely no
    language knows more than a few n-grams: the upper bound of the known share
    counts, so the shorter a text, the less it takes to stay.  Without any
    language label only the first two kinds go.
    """
    model = learn_languages(docs)
    if model.languages == [UNKNOWN]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged, named_back = shielded(docs, "lang_pred", "score", "known_share")
    judged = with_language(judged, model)
    letters, z = F.length(F.regexp_replace("text", r"\P{L}+", "")), CERTAINTY ** 2
    share = F.col("known_share")
    bound = (share + z / (2 * letters) + F.sqrt(z * share * (1 - share) / letters + (z / (2 * letters)) ** 2)) \
        / (1 + z / letters)
    known = judged.where(F.col("lang_pred") != UNKNOWN).where(bound >= LEAST_KNOWN)
    return named_back(known.drop("lang_pred", "score", "known_share")).select(*[f"`{c}`" for c in docs.columns])


def near_duplicates_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Rows that share a doc_id become one; a null doc_id counts as the smallest.
    """
    return keep_one_of_each(docs, shingle=3, radius=2)


def repeats_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document holds.

    Documents of which nothing is left are dropped; n_chars follows the text.
    """
    return (cut_repeats(docs, length=100).where("length(text) > 0")
            .withColumn("n_chars", F.length("text").cast("long")))


def secrets_hidden(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets that few owners hold; widely copied examples, null and empty texts stay."""
    return hide_live_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of up to 1024, none of which crosses documents; a null text gives its end mark alone."""
    return pack_documents(docs, read_ranks("byte_bpe_50k.tiktoken"), read_added("byte_bpe_50k.json"), longest=1024)


STAGES = [
    ("language", known_language),
    ("near duplicates", near_duplicates_once),
    ("repeated passages", repeats_removed),
    ("secrets", secrets_hidden),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
