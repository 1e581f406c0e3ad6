"""Batch jobs over catalog tables.

Every job is one declarative query ending in a table write.  Marts are
rebuilt with a static overwrite (days no longer in the input disappear);
partial refreshes replace only the day partitions they cover; appends match
columns by name.  Running a job twice leaves its table as one run does.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posmart import schemas
from posmart.config import use_utc
from posmart.functions.payloads import (
    conform_sale,
    conform_update,
    parse_sales,
    with_inventory_rejection,
    with_sale_rejection,
)
from posmart.functions.times import sale_date
from posmart.operators.feed import dedup_sale_messages, dedup_sale_objects, new_sales_rows, quarantine_sale_messages
from posmart.operators.inventory import daily_stock_summary, latest_stock_level
from posmart.operators.marts import (
    compact_sales_summary,
    conform_compact_rows,
    daily_sales_detail,
    daily_sales_summary,
)
from posmart.sources import tables

QUARANTINE_TABLE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value_text", T.StringType()),
])
INVENTORY_RAW_TABLE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("new_stock_level", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
])

# Table layouts: the partition column is kept last.
RAW_TABLE = T.StructType(list(schemas.RAW.fields) + [T.StructField("event_date", T.DateType())])
SALES_MART_TABLE = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("total_sales", T.DoubleType()),
    T.StructField("sale_date", T.DateType()),
])
COMPACT_MART_TABLE = T.StructType([
    T.StructField("store_id", T.IntegerType()),
    T.StructField("product", T.StringType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("total_sales", T.DoubleType()),
    T.StructField("sale_date", T.DateType()),
])
DETAIL_MART_TABLE = T.StructType(
    [f for f in schemas.DETAIL_MART.fields if f.name != "sale_date"]
    + [T.StructField("sale_date", T.DateType())])
STOCK_MART_TABLE = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("stock_level", T.IntegerType()),
    T.StructField("as_of", T.TimestampType()),
])
# Inventory mart kept current by a stream, partitioned by a hash of the store.
STREAM_STOCK_MART_TABLE = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("stock_level", T.IntegerType()),
    T.StructField("as_of", T.TimestampType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("store_part", T.IntegerType()),
])
DAILY_STOCK_TABLE = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("updates", T.LongType()),
    T.StructField("min_level", T.IntegerType()),
    T.StructField("max_level", T.IntegerType()),
    T.StructField("closing_level", T.IntegerType()),
    T.StructField("stock_date", T.DateType()),
])


def create_raw_table(spark: SparkSession, name: str, location: str | None = None,
                     streamed: bool = False) -> None:
    """The raw sales table, partitioned by UTC event day (NULL days kept).

    A ``streamed`` table can also take :func:`posmart.streaming.ingest.append_to_table`:
    within a day it is partitioned by micro-batch.
    """
    schema, parts = RAW_TABLE, "event_date"
    if streamed:
        schema = T.StructType([*RAW_TABLE.fields, T.StructField(tables.BATCH, T.StringType())])
        parts = f"event_date, {tables.BATCH}"
    tables.create_table(spark, name, schema, partitioned_by=parts, location=location)


def merge_batches(spark: SparkSession, raw_table: str, start: dt.date, end: dt.date, staging: str) -> None:
    """Merge the micro-batches of a streamed raw table's days in ``[start, end]`` into few files.

    The ingest must be stopped after a finished batch: a batch that it still has to repeat
    would be added to the merged rows.
    """
    use_utc(spark)
    rows = spark.table(raw_table).where(F.col("event_date").between(F.lit(start), F.lit(end))).drop(tables.BATCH)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    tables.overwrite_partitions(spark, rows, raw_table, "event_date", staging, days)


def create_mart_table(spark: SparkSession, name: str, schema: T.StructType,
                      location: str | None = None, partition: str = "sale_date") -> None:
    tables.create_table(spark, name, schema, partitioned_by=partition, location=location)


def with_event_day(raw: DataFrame) -> DataFrame:
    return raw.withColumn("event_date", sale_date("event_time"))


def raw_rows(spark: SparkSession, name: str) -> DataFrame:
    """The raw table in the public raw schema (without its partition column)."""
    return spark.table(name).select(*schemas.RAW_COLUMNS)


def refresh_sales_mart(spark: SparkSession, raw_table: str, mart_table: str) -> None:
    """Rebuild the five-column mart from the whole raw table."""
    use_utc(spark)
    tables.overwrite_table(spark, daily_sales_summary(raw_rows(spark, raw_table)), mart_table)


def refresh_sales_detail_mart(spark: SparkSession, raw_table: str, mart_table: str) -> None:
    """Rebuild the eight-column mart from the whole raw table."""
    use_utc(spark)
    tables.overwrite_table(spark, daily_sales_detail(raw_rows(spark, raw_table)), mart_table)


def refresh_compact_mart(spark: SparkSession, compact: DataFrame, mart_table: str) -> None:
    use_utc(spark)
    tables.overwrite_table(spark, compact_sales_summary(compact), mart_table)


def refresh_mart_days(spark: SparkSession, raw_table: str, mart_table: str,
                      start: dt.date, end: dt.date, staging: str) -> None:
    """Rebuild the detailed mart's days in ``[start, end]``; other days keep their files.

    The raw read is restricted to the same days on its day partitions, so only
    the partitions being refreshed are scanned.
    """
    use_utc(spark)
    raw = (spark.table(raw_table)
           .where(F.col("event_date").between(F.lit(start), F.lit(end)))
           .select(*schemas.RAW_COLUMNS))
    fresh = daily_sales_detail(raw).where(F.col("sale_date").between(F.lit(start), F.lit(end)))
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    tables.overwrite_partitions(spark, fresh, mart_table, "sale_date", staging, days)


def migrate_compact_history(spark: SparkSession, compact: DataFrame, raw_table: str) -> None:
    """Append the legacy compact rows, conformed to the raw schema, by column name."""
    use_utc(spark)
    tables.append_rows(spark, with_event_day(conform_compact_rows(compact)), raw_table)


def merge_new_sales(spark: SparkSession, messages: DataFrame, raw_table: str, staging: str) -> None:
    """Insert the exactly-once sales feed's new rows into the raw table.

    The new rows are written to ``staging`` before the append: the anti-join
    reads the raw table, so its result must be fixed before the table changes.
    """
    use_utc(spark)
    feed = dedup_sale_messages(messages)
    new = new_sales_rows(feed, raw_rows(spark, raw_table))
    with_event_day(new).write.mode("errorifexists").parquet(staging)
    tables.append_rows(spark, spark.read.parquet(staging), raw_table)


def backfill_sales_history(spark: SparkSession, raw: DataFrame, compact: DataFrame, messages: DataFrame,
                           history_table: str, quarantine_table: str, mart_table: str) -> None:
    """Rebuild the detailed mart over the whole sales history, which is written to one raw table.

    The history is the raw table, the conformed legacy table, and of the sales topic what the
    raw table lacks, after rejected messages went to the quarantine table.  All three tables
    are replaced, so a second run leaves them as they are.  Valid messages are those that the
    written quarantine doesn't hold: the checks run once.
    """
    use_utc(spark)
    tables.overwrite_table(spark, quarantine_sale_messages(messages), quarantine_table)
    valid = messages.join(spark.table(quarantine_table).select("partition", "offset"), ["partition", "offset"], "left_anti")
    new = new_sales_rows(dedup_sale_objects(valid), raw)
    history = raw.select(*schemas.RAW_COLUMNS).unionByName(conform_compact_rows(compact)).unionByName(new)
    tables.overwrite_table(spark, with_event_day(history), history_table)
    refresh_sales_detail_mart(spark, history_table, mart_table)


def reprocess_raw_days(spark: SparkSession, messages: DataFrame, raw_table: str,
                       start: dt.date, end: dt.date, staging: str) -> None:
    """Replace the raw table's event days in ``[start, end]`` from a full topic replay."""
    use_utc(spark)
    rows = with_event_day(parse_sales(messages)).where(
        F.col("event_date").between(F.lit(start), F.lit(end)))
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    tables.overwrite_partitions(spark, rows, raw_table, "event_date", staging, days)


def refresh_inventory_mart(spark: SparkSession, updates: DataFrame, mart_table: str) -> None:
    """Overwrite the inventory mart with the latest level per store and product."""
    tables.overwrite_table(spark, latest_stock_level(updates), mart_table)


def write_daily_stock(spark: SparkSession, updates: DataFrame, table: str) -> None:
    use_utc(spark)
    tables.overwrite_table(spark, daily_stock_summary(updates), table)


def _split(spark: SparkSession, checked: DataFrame, quarantine_table: str, target_table: str) -> None:
    """Write messages with a ``reason`` to ``quarantine_table`` and the decoded rows of the
    others to ``target_table``; every message lands in exactly one of the two.

    The checked messages are persisted so both writes reuse one evaluation of the
    checks; blocks lost with an executor are recomputed from the same input.
    """
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        failed = checked.where(F.col("reason").isNotNull())
        tables.append_rows(spark, failed.select("source.*", "reason", "value_text"), quarantine_table)
        valid = checked.where(F.col("reason").isNull()).select("row.*")
        tables.append_rows(spark, with_event_day(valid), target_table)
    finally:
        checked.unpersist()


def _checked(messages: DataFrame, row: list[Column]) -> DataFrame:
    """What a split needs of checked messages: the text of failing ones, the row of others."""
    failed = F.col("reason").isNotNull()
    return messages.select("reason", F.struct("partition", "offset").alias("source"),
                           F.when(failed, F.col("value_text")).alias("value_text"),
                           F.when(~failed, F.struct(*row)).alias("row"))


def quarantine_sales(spark: SparkSession, messages: DataFrame, quarantine_table: str,
                     raw_table: str) -> None:
    """Split the sales feed: rejects to the quarantine table, valid messages decoded
    into the raw table from the parse that checked them."""
    use_utc(spark)
    checked = with_sale_rejection(messages, keep=("partition", "offset"))
    row = conform_sale(F.col("_typed"), F.col("_shapes"), F.col("_compact"))
    _split(spark, _checked(checked, row), quarantine_table, raw_table)


def quarantine_stock_updates(spark: SparkSession, messages: DataFrame, quarantine_table: str,
                             inventory_table: str) -> None:
    """Split the stock-update feed: rejects to the quarantine table, valid updates
    typed into the inventory table from the parse that checked them."""
    use_utc(spark)
    checked = with_inventory_rejection(messages, keep=("partition", "offset", "timestamp"))
    row = [F.col("partition"), F.col("offset"), F.col("timestamp").alias("broker_time"),
           *conform_update(F.col("_typed"), F.col("_shapes"))]
    _split(spark, _checked(checked, row), quarantine_table, inventory_table)
