"""The corpus queries: each applies one operator to a folder's whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posmart.llm import align, decontamination, near_dedup, nearest, packing, phrases, quality, secret_scan, sharding, tokens, toxicity, url_filter
from posmart.sources.tables import read_table


def byte_bpe(folder: str | None = None) -> str:
    """The tokenizer file, in ``folder`` or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates and whether it is the one that stays.

    Similar means a Jaccard similarity of at least 0.8 between sets of four-word shingles."""
    found = near_dedup.near_duplicates(read_table(spark, folder, "documents"), words=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1024 tokens."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), byte_bpe(tokenizer_folder))
    return packed.withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than 1024 tokens."""
    counted = read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.token_count("text", byte_bpe(tokenizer_folder)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, with counts of the known forms."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *map(count, ("assign", "access", "hex")), F.sha2(secret_scan.digest(base), 256).alias("base_sha256"),
                        secret_scan.digest(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each toxicity category for every document, and the verdict."""
    scored = toxicity.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select("doc_id", "toxicity.*").withColumn("rejected", F.col("toxic") > 0.5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a copy of a benchmark item, edited copies included."""
    found = decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or through its aliases."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    return quality.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 16 shards of nearly equal bytes."""
    placed = sharding.shard(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up in each document."""
    models = byte_bpe(tokenizer_folder), os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = align.align_documents(read_table(spark, folder, "documents"), *models)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = align.score_links(found.withColumn("groups", digest), len(align.aligner(*models).b_bytes))
    return scored.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                         F.col("groups").alias("groups_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings, by inner product, of every one whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), nearest.quantized(F.col("embedding")).alias("vector"))
    found = nearest.top_k(vectors, vectors.where("id % 50 = 0"), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language among those found 30 times or more."""
    return phrases.collocations(phrases.count_phrases(read_table(spark, folder, "documents"), 30), 2000)
