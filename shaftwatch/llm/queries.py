"""The corpus operators applied to whole tables, as (spark, folder) -> DataFrame."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shaftwatch.llm.encoding import encode_documents
from shaftwatch.llm.jaccard import similar_documents
from shaftwatch.llm.language import learn_languages, with_language
from shaftwatch.llm.lexical import search_documents
from shaftwatch.llm.manifest import folded, merkle_manifest, proof_digest, row_digest
from shaftwatch.llm.neighbours import nearest
from shaftwatch.llm.packing import pack_documents
from shaftwatch.llm.quality import BASE, apply_policy, quality_ledger
from shaftwatch.llm.repeats import remove_repeats
from shaftwatch.llm.secrets import find_secrets
from shaftwatch.llm.sharding import assign_shards
from shaftwatch.llm.simhash import near_duplicates
from shaftwatch.llm.tokens import read_added, read_ranks
from shaftwatch.llm.toxicity import learn_toxicity, with_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 100 bytes or more that the corpus holds earlier, removed from each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, length=100).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.end - r.start).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document: fingerprints within 2 bits, chained."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=3, radius=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(True))
    model = learn_languages(docs.where(~held_out))
    return with_language(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score", "known_share")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document with the number that a single owner or few owners hold."""
    found = find_secrets(_table(spark, folder, "documents"))
    base = F.filter("secrets", lambda s: s.kind != "owned")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"), count("owned"),
        F.size(F.filter("secrets", lambda s: s.live)).cast("long").alias("n_live"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document in a reproducible shuffle into 16 even shards."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, ["doc_id", "text_crc32", "size"], shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's tokens and of the bytes that they decode to."""
    ranks = read_ranks("byte_bpe_multi_50k.tiktoken")
    return encode_documents(_table(spark, folder, "documents"), ranks, decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of each document in training sequences of at most 1024 tokens."""
    packed = pack_documents(_table(spark, folder, "documents"), read_ranks("byte_bpe_50k.tiktoken"),
                            read_added("byte_bpe_50k.json"), longest=1024)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict on each document."""
    ledger = apply_policy(quality_ledger(_table(spark, folder, "documents").select("doc_id", "text")))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select(
        "doc_id", *[F.col(f"measures.{m}") for m in measures],
        (F.col("failures").bitwiseAND(BASE.mask) != 0).alias("base_failed"),
        (F.col("kept") & (F.col("failures").bitwiseAND(BASE.mask) == 0)).alias("kept"), "failures", "policy")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(True))
    model = learn_toxicity(docs.where(~held_out), _table(spark, folder, "labels").where(~held_out))
    return with_toxicity(docs.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    return nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's leaf, roots and proof in the dataset's Merkle tree, and an audit of the tree.

    For the audit, the texts of about every fifth document are presented in
    lower case; verified tells whether the presented row still leads to the root.
    """
    docs = _table(spark, folder, "documents")

    def leaf(text: Column) -> Column:
        return row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)

    altered = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"),
                         leaf(F.when(altered, lowered).otherwise(F.col("text"))).alias("presented"))
    return (merkle_manifest(leaves).withColumn("folded_root", folded("presented", "path"))
            .select("doc_id", "leaf", "subroot", "root", proof_digest("path").alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document by overlap of its five-word shingles, 80 % or more, chained."""
    return similar_documents(_table(spark, folder, "documents"), size=5, percent=80)
