"""Message topics: replaying, streaming and publishing.

A topic is either a broker topic (the ``kafka`` source, when its connector is
on the classpath) or a folder of Parquet files with the broker's seven message
columns, which is how logs are kept offline and how the tests feed streams.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posmart import schemas
from posmart.functions.times import iso_utc_text


@dataclass(frozen=True)
class TopicSource:
    """Where messages come from.

    ``kind="files"``: ``path`` is a folder; ``pattern`` selects file names in it.
    ``kind="kafka"``: ``servers`` and ``topic`` name the broker topic.
    """

    kind: str = "files"
    path: str | None = None
    pattern: str | None = None
    servers: str | None = None
    topic: str | None = None
    starting_offsets: str = "latest"
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    options: dict[str, str] = field(default_factory=dict)


def table_topic(folder: str, table: str) -> TopicSource:
    """A message log stored as ``<folder>/<table>.parquet``, a file or a folder of files.

    A stream only takes the path of a single file if it is written as a pattern.
    """
    return TopicSource(kind="files", path=f"{folder.rstrip('/')}/{table}.parque[t]")


def replay_events(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Every message of a topic, from the earliest offset, as a batch."""
    if source.kind == "kafka":
        reader = (spark.read.format("kafka")
                  .option("kafka.bootstrap.servers", source.servers)
                  .option("subscribe", source.topic)
                  .option("startingOffsets", "earliest")
                  .option("endingOffsets", "latest"))
        return reader.options(**source.options).load()
    reader = spark.read.schema(schemas.MESSAGE)
    if source.pattern:
        reader = reader.option("pathGlobFilter", source.pattern)
    return reader.options(**source.options).parquet(source.path)


def read_event_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Subscribe to a topic as a stream with the fixed message schema.

    A broker topic starts at ``starting_offsets`` (the latest offset unless set)
    when the query has no checkpoint yet; a file folder is read from its first
    file, as a file source has no offsets to skip to.
    """
    if source.kind == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source.servers)
                  .option("subscribe", source.topic)
                  .option("startingOffsets", source.starting_offsets))
        if source.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(source.max_offsets_per_trigger))
        return reader.options(**source.options).load()
    reader = spark.readStream.schema(schemas.MESSAGE)
    if source.pattern:
        reader = reader.option("pathGlobFilter", source.pattern)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_files_per_trigger))
    return reader.options(**source.options).parquet(source.path)


def replay_sales_topic(messages: DataFrame) -> DataFrame:
    """Messages with key and value decoded as UTF-8 text, for backfill or inspection."""
    return messages.select(
        "partition", "offset",
        F.col("timestamp").alias("broker_time"),
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
    )


def encode_sales(raw: DataFrame) -> DataFrame:
    """Raw sales rows as unkeyed JSON messages in the detailed generation.

    ``event_time`` is written as zone-less UTC text with microseconds; NULL
    columns are left out of the object, which reads back as NULL.
    """
    body = F.struct(*[iso_utc_text(c).alias(c) if c == "event_time" else F.col(c)
                      for c in schemas.RAW_COLUMNS])
    return raw.select(F.lit(None).cast("binary").alias("key"), F.to_json(body).alias("value"))


def encode_inventory(updates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed stock updates as unkeyed JSON messages, with the columns of ``keep`` before them.

    A whole-number ``store_id`` of any length is written as a JSON number; any other id,
    such as one with leading zeros, stays text. NULL columns are left out of the object.
    """
    store = F.col("store_id")
    number = store.rlike(r"\A(0|-?[1-9][0-9]*)\z")
    body = F.to_json(F.struct(F.when(~number, store).alias("store_id"), "product", "product_id", "new_stock_level",
                              iso_utc_text("event_time").alias("timestamp")))
    rest = F.substring(body, 2, 2**31 - 1)
    value = F.when(number, F.concat(F.lit('{"store_id":'), store, F.when(rest == "}", "").otherwise(","), rest)).otherwise(body)
    return updates.select(*keep, F.lit(None).cast("binary").alias("key"), value.alias("value"))


def publish_events(messages: DataFrame, sink: TopicSource) -> None:
    """Write key/value messages to a broker topic or as text files to a folder."""
    if sink.kind == "kafka":
        (messages.select(F.col("key"), F.col("value").cast("binary").alias("value"))
         .write.format("kafka")
         .option("kafka.bootstrap.servers", sink.servers)
         .option("topic", sink.topic)
         .options(**sink.options).save())
        return
    messages.select("value").write.mode("errorifexists").text(sink.path)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Text messages written by :func:`publish_events`, in the message schema."""
    return spark.read.text(folder).select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit("pos_transactions").alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
