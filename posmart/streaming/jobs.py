"""Starting streaming queries with their sinks and checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from posmart.streaming.sinks import (
    changelog_writer,
    partition_merge_writer,
    snapshot_writer,
    trigger_options,
)


def _named(writer, name: str | None):
    return writer.queryName(name) if name else writer


def start_append(rows: DataFrame, path: str, checkpoint: str, trigger: str = "1 minute",
                 name: str | None = None, partition_by: str | None = None) -> StreamingQuery:
    """Append rows to a Parquet folder through the file sink's commit log."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return _named(writer, name).start(path)


def start_changelog(rows: DataFrame, path: str, checkpoint: str, trigger: str = "1 minute",
                    name: str | None = None) -> StreamingQuery:
    """Upsert the groups each micro-batch changed (update mode) into a changelog."""
    writer = (rows.writeStream.outputMode("update").foreachBatch(changelog_writer(path))
              .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)))
    return _named(writer, name).start()


def start_partition_merge(rows: DataFrame, table: str, keys: list[str], partition_col: str,
                          checkpoint: str, trigger: str = "1 minute",
                          name: str | None = None) -> StreamingQuery:
    """Merge the groups each micro-batch changed (update mode) into a partitioned table."""
    writer = (rows.writeStream.outputMode("update")
              .foreachBatch(partition_merge_writer(table, keys, partition_col))
              .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)))
    return _named(writer, name).start()


def start_snapshot(rows: DataFrame, path: str, checkpoint: str, trigger: str = "1 minute",
                   name: str | None = None) -> StreamingQuery:
    """Replace a snapshot folder with the complete result each micro-batch."""
    writer = (rows.writeStream.outputMode("complete").foreachBatch(snapshot_writer(path))
              .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)))
    return _named(writer, name).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query to finish, surfacing its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
