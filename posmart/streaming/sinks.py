"""Exactly-once sinks for streaming outputs.

* Append outputs use Spark's file sink, whose commit log under the output
  folder makes each micro-batch visible once, even after a restart.
* Update outputs (running aggregates) go to a *changelog*: each micro-batch's
  changed rows are written under ``_epoch=<batch id>`` with a dynamic partition
  overwrite, so a replayed batch replaces its own earlier attempt.  Reading the
  changelog keeps the newest version of each key, which is an upsert.
* Complete outputs replace a snapshot folder each micro-batch.
* Appends to a catalog table put each micro-batch into partitions of its own, which a
  replay of the batch overwrites.
* Marts kept current by a stream merge each micro-batch's changed rows into the
  partitions of a catalog table that those rows touch.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posmart.functions.times import sale_date
from posmart.sources.tables import BATCH, insert_overwrite_partitions, path_exists

EPOCH = "_epoch"


def trigger_options(trigger: str) -> dict:
    """``"available_now"``, ``"once"`` or a processing-time interval such as ``"1 minute"``."""
    if trigger == "available_now":
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    return {"processingTime": trigger}


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn(EPOCH, F.lit(epoch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(EPOCH).parquet(path))
    return write


def read_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stream's output folder read with the stream's schema (empty if it wrote nothing)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_changelog(spark: SparkSession, path: str, keys: list[str],
                   schema: T.StructType | None = None) -> DataFrame:
    """Newest version of every key written to a changelog."""
    if schema is not None:
        log_schema = T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType())])
        log = read_output(spark, path, log_schema)
    else:
        log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != EPOCH]
    latest = (log.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in values]), EPOCH).alias("_v")))
    return latest.select(*keys, *[F.col("_v." + c).alias(c) for c in values])


def snapshot_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def table_append_writer(table: str, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """Append each micro-batch to a raw table partitioned by event day and micro-batch.

    The partition is named after the stream and the batch.  A stream's name comes from its
    checkpoint, so it stays the same after a restart, and two streams never meet.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        insert_overwrite_partitions(spark, batch.withColumn("event_date", sale_date("event_time"))
                                    .withColumn(BATCH, F.lit(f"{stream}-{epoch_id}")), table)
    return write


def partition_merge_writer(table: str, keys: list[str],
                           partition_col: str) -> Callable[[DataFrame, int], None]:
    """Merge each micro-batch's changed rows into a partitioned catalog table.

    The batch holds the current value of every changed key (update output of a
    running aggregate).  Only the partitions those keys live in are rewritten:
    their other rows are kept, the changed ones replaced.  The merged rows are
    checkpointed to the shared checkpoint folder first, which cuts their lineage
    from the table about to be overwritten; a replayed batch rewrites the same
    partitions to the same contents.
    """
    from posmart.config import shared_dir

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.persist()
        try:
            if changed.isEmpty():
                return
            touched = changed.select(partition_col).distinct()
            current = spark.table(table)
            in_touched = current.join(
                touched, current[partition_col].eqNullSafe(touched[partition_col]), "left_semi")
            cond = [in_touched[k].eqNullSafe(changed[k]) for k in keys]
            kept = in_touched.join(changed, cond, "left_anti")
            shared_dir(spark)
            merged = kept.unionByName(changed.select(*current.columns)).checkpoint(eager=True)
            insert_overwrite_partitions(spark, merged, table)
        finally:
            changed.unpersist()
    return write
