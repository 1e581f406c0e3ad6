"""Streaming jobs: restarts resume without loss or repeats, and each stream's
final result equals the batch computation over the same messages."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pyarrow.parquet as pq
import pytest

from posmart import entrypoints as q
from posmart import schemas
from posmart.functions.payloads import parse_inventory, parse_sales
from posmart.operators import inventory
from posmart.sources.topics import TopicSource
from posmart.streaming import aggregates, state
from posmart.streaming.ingest import ingest_sales, inventory_rows, sales_rows
from posmart.streaming.jobs import run_to_end, start_append, start_changelog, start_snapshot
from posmart.streaming.sinks import read_changelog
from tests.helpers import assert_same_rows, spark_rows


def _split(src: str, folder: str, parts: int) -> None:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def topic(data_root):
    folder = f"/tmp/posmart-stream-{uuid.uuid4().hex}"
    os.makedirs(f"{folder}/sales")
    os.makedirs(f"{folder}/inventory")
    _split(f"{data_root}/sf0.01/sale_messages.parquet", f"{folder}/sales", 3)
    _split(f"{data_root}/sf0.01/inventory_messages.parquet", f"{folder}/inventory", 3)
    return folder


def _source(folder: str) -> TopicSource:
    return TopicSource(kind="files", path=folder, max_files_per_trigger=1)


def test_ingest_restart_adds_nothing_twice(spark, topic, scratch, data_root):
    out, ckpt = f"{scratch}/raw", f"{scratch}/ckpt"
    first = TopicSource(kind="files", path=f"{topic}/sales", pattern="part-00[01].parquet",
                        max_files_per_trigger=1)
    run_to_end(ingest_sales(spark, first, out, ckpt, trigger="available_now"))
    run_to_end(ingest_sales(spark, _source(f"{topic}/sales"), out, ckpt, trigger="available_now"))
    run_to_end(ingest_sales(spark, _source(f"{topic}/sales"), out, ckpt, trigger="available_now"))
    got = spark.read.parquet(out).drop("event_date")
    batch = parse_sales(spark.read.parquet(f"{data_root}/sf0.01/sale_messages.parquet"))
    assert_same_rows(spark_rows(got), spark_rows(batch), digits=9)


def test_latest_stock_stream_equals_batch(spark, topic, scratch):
    rows = aggregates.latest_stock(inventory_rows(spark, _source(f"{topic}/inventory")))
    run_to_end(start_changelog(rows, f"{scratch}/s", f"{scratch}/c", trigger="available_now"))
    got = read_changelog(spark, f"{scratch}/s", ["store_id", "product"])
    expected = inventory.latest_stock_level(parse_inventory(spark.read.parquet(f"{topic}/inventory")))
    assert_same_rows(spark_rows(got), spark_rows(expected))


def test_inventory_mart_keeps_empty_store_ids(spark, scratch, monkeypatch):
    # Made-up updates of a store whose id is an empty text, in two files, so in two batches.
    at = dt.datetime(2026, 3, 1, 9)
    for n, (product, level) in enumerate([("Tee", 4), ("Mug", 2)]):
        value = json.dumps({"store_id": "", "product": product, "new_stock_level": level, "timestamp": at.isoformat()})
        (spark.createDataFrame([(None, value.encode(), "inventory_updates", 0, n, at, 0)], schemas.MESSAGE)
         .coalesce(1).write.mode("append").parquet(f"{scratch}/in"))
    monkeypatch.setattr(q, "_inventory_source", lambda *_: _source(f"{scratch}/in"))
    got = q.stream_latest_stock(spark, scratch)
    assert sorted((r.store_id, r.product, r.stock_level) for r in got.collect()) == [("", "Mug", 2), ("", "Tee", 4)]


def test_first_arrivals_across_batches_and_restart(spark, topic, scratch):
    src = _source(f"{topic}/sales")
    rows = state.first_arrivals(sales_rows(spark, src, keep=("timestamp", "partition", "offset")))
    run_to_end(start_append(rows, f"{scratch}/d", f"{scratch}/c", trigger="available_now"))
    run_to_end(start_append(rows, f"{scratch}/d", f"{scratch}/c", trigger="available_now"))
    got = spark.read.parquet(f"{scratch}/d")
    # Brute force over files in arrival order of micro-batches (one file per batch).
    seen, expected = set(), []
    for name in sorted(os.listdir(f"{topic}/sales")):
        part = parse_sales(spark.read.parquet(f"{topic}/sales/{name}"),
                           keep=("timestamp", "partition", "offset")).collect()
        for r in sorted(part, key=lambda r: (r.timestamp, r.partition, r.offset)):
            if r.transaction_id is not None and r.transaction_id not in seen:
                seen.add(r.transaction_id)
                expected.append(tuple(r)[3:])
    assert got.count() == got.select("transaction_id").distinct().count()
    assert_same_rows(spark_rows(got), expected, digits=9)


def test_first_arrivals_keep_only_ids_as_state(spark, scratch):
    # Made-up sales in two files, so in two batches, each with copies out of order.
    at = dt.datetime(2026, 3, 1)
    for batch in range(2):
        rows = [(None, json.dumps({"transaction_id": f"t{k % 40 + 20 * batch}", "quantity": k}).encode(), "sales", 0, 1000 * batch + k, at, 0)
                for k in reversed(range(120))]
        spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    rows = state.first_arrivals(sales_rows(spark, _source(f"{scratch}/in"), keep=("timestamp", "partition", "offset")), slices=3)
    query = start_append(rows, f"{scratch}/out", f"{scratch}/c", trigger="available_now")
    run_to_end(query)
    assert [o["operatorName"] for o in query.lastProgress["stateOperators"]] == ["dedupe"]
    got = {r.transaction_id: r.quantity for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {**{f"t{k}": k for k in range(40)}, **{f"t{k + 20}": k for k in range(20, 40)}}


def test_low_stock_alerts_follow_arrival_order(spark, topic, scratch):
    rows = state.low_stock_alerts(inventory_rows(spark, _source(f"{topic}/inventory")), threshold=20)
    run_to_end(start_append(rows, f"{scratch}/a", f"{scratch}/c", trigger="available_now"))
    got = spark.read.parquet(f"{scratch}/a")
    pdf = inventory.valid_updates(parse_inventory(spark.read.parquet(f"{topic}/inventory"))).toPandas()
    pdf = pdf.sort_values(["broker_time", "partition", "offset"], kind="stable")
    last, expected = {}, []
    for r in pdf.itertuples(index=False):
        key = (r.store_id, r.product)
        prev = last.get(key)
        if r.new_stock_level < 20 and (prev is None or prev >= 20):
            expected.append((r.partition, r.offset, r.store_id, r.product, r.new_stock_level, r.event_time))
        last[key] = r.new_stock_level
    assert_same_rows(spark_rows(got), expected)


def test_customer_sessions_equal_gap_rule(spark, topic, scratch):
    rows = aggregates.customer_sessions(sales_rows(spark, _source(f"{topic}/sales")))
    run_to_end(start_snapshot(rows, f"{scratch}/s", f"{scratch}/c", trigger="available_now"))
    got = spark.read.parquet(f"{scratch}/s")
    from decimal import Decimal
    pdf = parse_sales(spark.read.parquet(f"{topic}/sales")).toPandas()
    pdf = pdf[pdf.customer_id.notna() & pdf.event_time.notna()].sort_values(["customer_id", "event_time"])
    expected, gap = [], dt.timedelta(minutes=30)
    for cid, grp in pdf.groupby("customer_id"):
        session = []
        for r in grp.itertuples(index=False):
            if session and r.event_time - session[-1].event_time > gap:
                expected.append(_session(cid, session, gap, Decimal))
                session = []
            session.append(r)
        expected.append(_session(cid, session, gap, Decimal))
    assert_same_rows(spark_rows(got), expected)


def _session(cid, rows, gap, Decimal):
    amounts = [Decimal(str(round(r.total_amount, 2))) for r in rows if r.total_amount == r.total_amount
               and r.total_amount is not None]
    stores = {r.store_id for r in rows if r.store_id is not None}
    return (cid, rows[0].event_time, rows[-1].event_time + gap, len(rows), len(stores),
            float(sum(amounts)) if amounts else None)


def test_watermarked_sessions_append_closed_sessions(spark, topic, scratch):
    rows = aggregates.customer_sessions(sales_rows(spark, _source(f"{topic}/sales")), lateness="2 hours")
    run_to_end(start_append(rows, f"{scratch}/w", f"{scratch}/c", trigger="available_now"))
    got = spark.read.parquet(f"{scratch}/w")
    full = aggregates.customer_sessions(parse_sales(spark.read.parquet(f"{topic}/sales")))
    # Every emitted session is closed; none is emitted twice.
    assert got.count() == got.select("customer_id", "session_start").distinct().count()
    assert got.count() <= full.count()


def test_window_sums_equal_plain_bucketing(spark, topic):
    from decimal import Decimal
    rows = parse_sales(spark.read.parquet(f"{topic}/sales")).where(
        "store_id is not null and event_time is not null").collect()
    hourly, sliding = {}, {}
    for r in rows:
        start = r.event_time.replace(minute=0, second=0, microsecond=0)
        h = hourly.setdefault((r.store_id, start), [0, None, None])
        h[0] += 1
        if r.quantity is not None:
            h[1] = (h[1] or 0) + r.quantity
        if r.total_amount is not None:
            h[2] = (h[2] or Decimal(0)) + Decimal(str(round(r.total_amount, 2)))
        tick = r.event_time.replace(minute=r.event_time.minute // 10 * 10, second=0, microsecond=0)
        for k in range(3):
            s = sliding.setdefault((r.store_id, tick - dt.timedelta(minutes=10 * k)), [0, None])
            s[0] += 1
            if r.total_amount is not None:
                s[1] = (s[1] or Decimal(0)) + Decimal(str(round(r.total_amount, 2)))
    batch = parse_sales(spark.read.parquet(f"{topic}/sales"))
    expected_h = [(k[0], k[1], k[1] + dt.timedelta(hours=1), v[0], v[1],
                   None if v[2] is None else float(v[2])) for k, v in hourly.items()]
    assert_same_rows(spark_rows(aggregates.hourly_store_windows(batch)), expected_h)
    expected_s = [(k[0], k[1], v[0], None if v[1] is None else float(v[1])) for k, v in sliding.items()]
    assert_same_rows(spark_rows(aggregates.sliding_store_windows(batch)), expected_s)


def test_streams_over_empty_topics_return_empty_results(spark, data_root):
    folder = f"/tmp/posmart-empty-{uuid.uuid4().hex}"
    os.makedirs(folder)
    for name in ["sale_messages", "inventory_messages"]:
        table = pq.read_table(f"{data_root}/sf0.01/{name}.parquet")
        pq.write_table(table.slice(0, 0), f"{folder}/{name}.parquet")
    for fn in [q.ingest_sales_stream, q.ingest_inventory_stream, q.hourly_sales_windows,
               q.sliding_sales_windows, q.customer_sessions, q.stream_dedup_sales,
               q.stream_store_totals, q.stream_latest_stock, q.low_stock_alerts,
               q.watermarked_hourly_sales, q.stream_sales_to_mart]:
        full = fn(spark, f"{data_root}/sf0.001")
        empty = fn(spark, folder)
        assert empty.count() == 0, fn.__name__
        assert empty.schema.simpleString() == full.schema.simpleString(), fn.__name__
