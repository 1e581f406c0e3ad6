"""From raw documents to packed training sequences.

``run`` applies the stages of ``STAGES`` one after the other to the table ``documents``
of a folder.  Every stage but the last returns rows with the columns of ``documents``;
each result is written to the shared folder, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posmart.llm.decontamination import find_leaks
from posmart.llm.near_dedup import without_near_duplicates
from posmart.llm.packing import pack_documents
from posmart.llm.queries import byte_bpe
from posmart.llm.secret_scan import redact
from posmart.llm.tables import written
from posmart.llm.toxicity import score_documents
from posmart.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifiers don't reject."""
    scored = score_documents(docs, read_table(spark, sf_dir, "labels"))
    return scored.where(F.col("toxicity.toxic") <= 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles are at least 0.8 similar."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts blanked out and lengths brought up to date."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's pieces in sequences of 1024 tokens."""
    return pack_documents(docs, byte_bpe()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
