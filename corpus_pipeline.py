"""From raw documents to training sequences: each stage works on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.llm import decontamination, jaccard, language, packing, secrets
from actuaria.llm.key_filter import split_by_keys
from actuaria.llm.storage import saved

# Text of which less than this share of n-grams is known in any language is rejected.
LEAST_KNOWN = 0.3


def known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents written in one of the languages that the corpus states; null and wordless texts go."""
    found = language.identify_languages(docs, language.fit_language_filters(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("known") >= LEAST_KNOWN)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Repeated rows of it go too; documents without an id stay.
    """
    groups = jaccard.group_near_copies(docs, size=5, percent=80).where("doc_id is not null")
    ids = saved(groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max("component_id").alias("first")).where("rows > 1 or first <> doc_id"))
    single, others = split_by_keys(docs, "doc_id", ids)
    copies = ids.where("first <> doc_id")
    return single.union(others.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(*docs.columns)
                        ).union(others.where("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without a passage of the benchmark.

    Those without an id are told apart by a hash of their text; null and empty texts and repeated rows stay.
    """
    known = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    leaks = decontamination.find_benchmark_passages(docs.select(known.alias("doc_id"), "text"), spark.read.parquet(f"{base}/benchmark.parquet"))
    leaks = saved(leaks.select(F.col("doc_id").alias("found_as")).distinct())
    clean, others = split_by_keys(docs.withColumn("found_as", known), "found_as", leaks)
    return clean.union(others.join(leaks, "found_as", "left_anti").select(*clean.columns)).select(*docs.columns)


def masked_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with secrets masked and their length in characters put right."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Sequences of at most 2048 tokens, none of which crosses documents."""
    return packing.pack_documents(docs, longest=2048)


STAGES = [
    ("known languages", known_languages),
    ("one of each group", one_of_each_group),
    ("without benchmarks", without_benchmarks),
    ("masked secrets", masked_secrets),
    ("packed", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of a base folder, writing the result of each but the last."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base))
    return STAGES[-1][1](spark, docs, base)
