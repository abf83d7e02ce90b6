"""Jobs over the corpus tables of a base folder: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.llm import (decontamination, filter_audit, infilling, jaccard, language, licenses, packing, quality, secrets, sharding, toxicity,
                          vectors)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """One part of the documents, chosen by a checksum of their ids, is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces in sequences of at most 2048 tokens, with checksums of their ids."""
    packed = packing.pack_documents(_table(spark, base, "documents"), longest=2048)
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard once there are 25."""
    placed = sharding.shard_documents(_table(spark, base, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts, a checksum of the base kinds' spans, and all spans."""
    return secrets.with_digests(secrets.find_secrets(_table(spark, base, "documents")))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Every place in the documents that holds a known license notice."""
    return licenses.find_licenses(_table(spark, base, "documents"))


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the passages' places."""
    return decontamination.find_benchmark_passages(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def vector_links(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's number of near copies within its label, and its group's smallest id."""
    return vectors.link_vectors(_table(spark, base, "embeddings"), threshold=0.98)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of those that state one."""
    docs, held_out = _table(spark, base, "documents"), _held_out(5, 0)
    filters = language.fit_language_filters(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", "text"), filters).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Probability that a document is toxic, learnt from three quarters of the labels."""
    docs, held_out = _table(spark, base, "documents"), _held_out(4, 2)
    model = toxicity.fit_toxicity(docs, _table(spark, base, "labels").where(~held_out))
    return _scored(toxicity.score_toxicity(docs, model), held_out)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Probability that a document is good text, learnt from four fifths of the labels."""
    docs, held_out = _table(spark, base, "documents"), _held_out(5, 0)
    model = quality.fit_quality(docs, _table(spark, base, "labels").where(~held_out))
    return _scored(quality.score_quality(docs, model), held_out)


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 85 percent or more."""
    return jaccard.group_near_copies(_table(spark, base, "documents"), size=4, percent=85)


def infilling_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fill-in-the-middle form, with checksums of the output and of the text restored from it."""
    texts = infilling.restore_documents(infilling.rearrange_documents(_table(spark, base, "documents"), seed=42))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2("restored", 256).alias("restored_sha256"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five document filters remove in each source, at every step of every order."""
    return filter_audit.audit_filters(_table(spark, base, "documents"), _table(spark, base, "labels"), part="source")
