"""Streaming ingest of the sales and stock-update topics.

Each message becomes one typed row (none is dropped, repeats stay) and every
micro-batch is appended to a folder partitioned by UTC event day; rows without
a parseable event time land in the NULL-day partition.  Progress lives in the
checkpoint, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from posmart.functions.payloads import parse_inventory, parse_sales
from posmart.functions.times import sale_date
from posmart.sources.tables import BATCH, table_columns, table_format
from posmart.sources.topics import TopicSource, read_event_stream
from posmart.streaming.sinks import table_append_writer, trigger_options


def sales_rows(spark: SparkSession, source: TopicSource, keep: tuple[str, ...] = ()) -> DataFrame:
    """The sales topic as a stream of raw rows."""
    return parse_sales(read_event_stream(spark, source), keep=keep)


def inventory_rows(spark: SparkSession, source: TopicSource) -> DataFrame:
    return parse_inventory(read_event_stream(spark, source))


def append_raw_stream(rows: DataFrame, path: str, checkpoint: str, trigger: str = "1 minute",
                      name: str | None = None) -> StreamingQuery:
    """Append a stream of rows to a folder partitioned by the UTC day of ``event_time``."""
    writer = (rows.withColumn("event_date", sale_date("event_time"))
              .writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .partitionBy("event_date")
              .trigger(**trigger_options(trigger)))
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


def append_to_table(rows: DataFrame, table: str, checkpoint: str, trigger: str = "1 minute",
                    name: str | None = None) -> StreamingQuery:
    """Append a stream of raw rows to a catalog table that batch jobs read and write too.

    Each micro-batch is in the table once, also when it is repeated after a failure.  A
    Parquet table must have been made with ``create_raw_table(streamed=True)``; formats with
    a streaming sink of their own, such as Iceberg, use that.
    """
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger))
    if name:
        writer = writer.queryName(name)
    if BATCH in table_columns(rows.sparkSession, table):
        return writer.foreachBatch(table_append_writer(table, checkpoint)).start()
    if table_format(rows.sparkSession, table) == "parquet":
        raise ValueError(f"{table} has no column {BATCH}: create it with streamed=True")
    return writer.toTable(table)


def ingest_sales(spark: SparkSession, source: TopicSource, path: str, checkpoint: str,
                 trigger: str = "1 minute", name: str | None = None) -> StreamingQuery:
    """Start the sales ingest; both message generations land in the detailed schema."""
    return append_raw_stream(sales_rows(spark, source), path, checkpoint, trigger, name)


def ingest_inventory(spark: SparkSession, source: TopicSource, path: str, checkpoint: str,
                     trigger: str = "1 minute", name: str | None = None) -> StreamingQuery:
    """Start the stock-update ingest with broker coordinates on every row."""
    return append_raw_stream(inventory_rows(spark, source), path, checkpoint, trigger, name)
