"""From the sales topic through the raw catalog table to the mart, with failures on the way."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from posmart import entrypoints, schemas
from posmart.plans import jobs
from posmart.sources import tables
from posmart.sources.topics import TopicSource
from posmart.streaming import ingest
from posmart.streaming.jobs import run_to_end
from tests.helpers import assert_same_rows, duck, spark_rows


def message(offset: int, store: str, quantity: int, time: str | None):
    """A made-up sale."""
    value = {"transaction_id": f"t{offset}", "store_id": store, "product_name": "tea", "quantity": quantity, "total_amount": quantity * 1.5, "event_time": time}
    return (None, json.dumps(value).encode(), "sales", 0, offset, dt.datetime(2026, 3, 1, 12), 0)


@pytest.fixture()
def shop(spark, scratch):
    """A topic folder, an empty streamed raw table and a mart."""
    raw, mart = (f"t_{uuid.uuid4().hex[:10]}" for _ in range(2))
    jobs.create_raw_table(spark, raw, location=f"{scratch}/raw", streamed=True)
    jobs.create_mart_table(spark, mart, jobs.SALES_MART_TABLE, location=f"{scratch}/mart")

    def send(*messages):
        spark.createDataFrame(list(messages), schemas.MESSAGE).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")

    def run(checkpoint="checkpoint"):
        source = TopicSource(path=f"{scratch}/topic", max_files_per_trigger=1)
        run_to_end(ingest.append_to_table(ingest.sales_rows(spark, source), raw, f"{scratch}/{checkpoint}", trigger="available_now"))

    def refreshed():
        jobs.refresh_sales_mart(spark, raw, mart)
        return sorted((r.store_id, str(r.sale_date), r.total_quantity) for r in spark.table(mart).collect())

    return raw, send, run, refreshed


def test_late_message_changes_only_its_own_row(shop):
    _, send, run, refreshed = shop
    send(message(1, "1", 2, "2026-03-01T10:00:00"), message(2, "2", 5, "2026-03-02T10:00:00"))
    send(message(3, "1", 1, None), message(4, "2", 1, "2026-03-02T11:00:00"))
    run()
    before = refreshed()
    assert before == [("1", "2026-03-01", 2), ("1", "None", 1), ("2", "2026-03-02", 6)]
    run()
    assert refreshed() == before
    send(message(5, "1", 7, "2026-03-01T09:00:00"))
    run()
    assert refreshed() == [("1", "2026-03-01", 9), *before[1:]]


def test_batch_that_fails_after_its_write_is_not_doubled(shop, monkeypatch):
    _, send, run, refreshed = shop
    send(message(1, "1", 2, "2026-03-01T10:00:00"), message(2, "1", 3, "2026-03-02T10:00:00"))
    honest = ingest.table_append_writer

    def failing(table, checkpoint):
        def write(batch, epoch_id):
            honest(table, checkpoint)(batch, epoch_id)
            raise RuntimeError("lost before the commit")
        return write

    monkeypatch.setattr(ingest, "table_append_writer", failing)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(ingest, "table_append_writer", honest)
    run()
    assert refreshed() == [("1", "2026-03-01", 2), ("1", "2026-03-02", 3)]


def test_two_streams_and_merged_batches_keep_every_row(spark, shop, scratch):
    raw, send, run, refreshed = shop
    send(message(1, "1", 2, "2026-03-01T10:00:00"), message(2, "1", 3, None))
    run()
    run(checkpoint="another")  # a second stream over the same topic
    assert refreshed() == [("1", "2026-03-01", 4), ("1", "None", 6)]
    jobs.merge_batches(spark, raw, dt.date(2026, 2, 28), dt.date(2026, 3, 2), f"{scratch}/staging")
    assert refreshed() == [("1", "2026-03-01", 4), ("1", "None", 6)]
    day = spark.table(raw).where("event_date = '2026-03-01'")
    assert {r[0] for r in day.select(tables.BATCH).collect()} == {tables.LOADED}


def test_reprocessed_day_of_a_streamed_table(spark, shop, scratch):
    raw, send, run, refreshed = shop
    send(message(1, "1", 2, "2026-03-01T10:00:00"), message(2, "1", 3, "2026-03-02T10:00:00"))
    run()
    messages = spark.read.parquet(f"{scratch}/topic").where("offset = 2")
    jobs.reprocess_raw_days(spark, messages, raw, dt.date(2026, 3, 1), dt.date(2026, 3, 2), f"{scratch}/again")
    assert refreshed() == [("1", "2026-03-02", 3)]


def test_query_equals_raw_rows_plus_messages(spark, sf001):
    got = entrypoints.ingest_and_refresh_mart(spark, sf001)
    sales = entrypoints.ingest_sales_stream(spark, sf001).withColumn("total_amount", F.col("total_amount").cast("decimal(28,2)"))
    con = duck(sf001)
    con.register("sales", sales.toArrow())
    expected = con.execute("""
        SELECT store_id, product_name, CAST(event_time AS DATE), sum(quantity), CAST(sum(CAST(total_amount AS DECIMAL(28, 2))) AS DOUBLE)
        FROM (SELECT store_id, product_name, event_time::TIMESTAMP AS event_time, quantity, total_amount FROM pos_transactions
              UNION ALL SELECT store_id, product_name, (event_time AT TIME ZONE 'UTC')::TIMESTAMP, quantity, total_amount FROM sales)
        GROUP BY ALL""").fetchall()
    assert_same_rows(spark_rows(got), expected)


def test_plain_parquet_table_is_refused(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:10]}"
    jobs.create_raw_table(spark, name, location=f"{scratch}/plain")
    source = TopicSource(path=scratch)
    with pytest.raises(ValueError, match="streamed=True"):
        ingest.append_to_table(ingest.sales_rows(spark, source), name, f"{scratch}/c")
