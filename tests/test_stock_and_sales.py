"""Reports that bring stock updates and sales together, against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from posmart import entrypoints as q
from posmart import schemas
from posmart.operators.runs import running
from posmart.sources.topics import TopicSource, read_event_stream
from posmart.streaming import position
from posmart.streaming.ingest import inventory_rows
from posmart.streaming.jobs import run_to_end
from posmart.streaming.sinks import read_changelog
from tests.helpers import assert_same_rows, spark_rows


def sold(spark, folder) -> list:
    return [r for r in q.dedup_sale_messages(spark, folder).collect()
            if None not in (r.store_id, r.product_name, r.quantity, r.event_time)]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_lost_sales_equal_a_sum_over_each_period(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    sales, expected = sold(spark, folder), []
    for p in q.stock_out_periods(spark, folder).collect():
        units = sum(s.quantity for s in sales if (s.store_id, s.product_name) == (p.store_id, p.product)
                    and p.start_time - dt.timedelta(days=7) <= s.event_time < p.start_time)
        hours = None if p.end_time is None else (p.end_time - p.start_time) / dt.timedelta(hours=1)
        expected.append((p.store_id, p.product, p.start_time, p.end_time, units, hours, None if hours is None else max(units, 0) * hours / 168))
    assert expected
    assert_same_rows(spark_rows(q.lost_sales_in_stock_outs(spark, folder)), expected)


def positions(spark, folder) -> list[tuple]:
    sales = sold(spark, folder)
    out = []
    for r in q.latest_stock_level(spark, folder).collect():
        units = sum(s.quantity for s in sales if (s.store_id, s.product_name) == (r.store_id, r.product) and s.event_time > r.as_of)
        out.append((*r, units, r.stock_level - units))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_live_position_equals_the_batch_reports(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(spark_rows(q.live_stock_position(spark, folder)), positions(spark, folder))


def made_up_topics(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    """Made-up sales with corrections, resent copies and late ones, and stock updates."""
    def at(minute: int) -> dt.datetime:
        return dt.datetime(2026, 3, 1) + dt.timedelta(minutes=minute)

    sales, stock = [], []
    for k in range(60):
        minute = rng.randrange(600)
        body = {"transaction_id": f"t{k % 40}", "store_id": str(rng.randint(1, 2)), "product_name": rng.choice("ab"),
                "quantity": rng.choice([1, 2, 3, -1, None]), "event_time": at(rng.randrange(600)).isoformat()}
        value = json.dumps(body).encode()
        sales += [(None, value, "sales", 0, 3 * k + copy, at(minute + 30 * copy), 0) for copy in range(rng.choice([1, 1, 2]))]
    for k in range(12):
        body = {"store_id": rng.randint(1, 2), "product": rng.choice("ab"), "new_stock_level": rng.randint(0, 50), "timestamp": at(rng.randrange(600)).isoformat()}
        stock.append((None, json.dumps(body).encode(), "stock", 0, k, at(rng.randrange(600)), 0))
    return sales, stock


def test_position_does_not_depend_on_batches_restarts_or_order(spark, scratch):
    sales, stock = made_up_topics(random.Random(5))

    def send(rows: list[tuple], folder: str) -> None:
        spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.mode("append").parquet(folder)

    send(sales, f"{scratch}/all/sale_messages.parquet")
    send(stock, f"{scratch}/all/inventory_messages.parquet")
    expected = positions(spark, f"{scratch}/all")
    assert any(r[4] for r in expected)

    random.Random(6).shuffle(sales)
    base = f"{scratch}/live"
    for sold_part, stock_part in itertools.zip_longest((sales[:30], sales[30:]), (stock[8:], stock[:8])):
        send(sold_part, f"{base}/sales")
        send(stock_part, f"{base}/stock")
        messages = read_event_stream(spark, TopicSource(path=f"{base}/sales"))
        run_to_end(position.start_sale_changes(messages, f"{base}/changes", f"{base}/c1", "available_now"))
        updates = inventory_rows(spark, TopicSource(path=f"{base}/stock"))
        run_to_end(position.start_positions(spark, f"{base}/changes", updates, f"{base}/out", f"{base}/c2", "available_now"))
    assert_same_rows(spark_rows(read_changelog(spark, f"{base}/out", ["store_id", "product"], position.POSITION)), expected)


def test_positions_share_state(spark, scratch, monkeypatch):
    monkeypatch.setattr(position, "SLICES", 3)
    at = dt.datetime(2026, 3, 1)
    # Made-up stock updates of 40 products, and one sale of each after them.
    stock = [(None, json.dumps({"store_id": 1, "product": f"p{k}", "new_stock_level": k, "timestamp": at.isoformat()}).encode(), "stock", 0, k, at, 0)
             for k in range(40)]
    spark.createDataFrame(stock, schemas.MESSAGE).write.parquet(f"{scratch}/stock")
    moment = int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) + 1
    spark.createDataFrame([("1", f"p{k}", f"s{k}", 1, moment, 2) for k in range(40)], position.CHANGE).write.parquet(f"{scratch}/changes")
    query = position.start_positions(spark, f"{scratch}/changes", inventory_rows(spark, TopicSource(path=f"{scratch}/stock")),
                                     f"{scratch}/out", f"{scratch}/c", "available_now")
    run_to_end(query)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 3
    got = read_changelog(spark, f"{scratch}/out", ["store_id", "product"], position.POSITION).collect()
    assert sorted((int(r["product"][1:]), r["estimated_stock"]) for r in got) == [(k, k - 2) for k in range(40)]


@pytest.mark.parametrize("how", ["sum", "max"])
def test_running_totals_go_on_over_slices(spark, how):
    rng = random.Random(8)
    rows = [("hot" if rng.random() < 0.7 else rng.choice("abc"), k, rng.choice([None, rng.randint(-5, 9)])) for k in range(300)]
    df = spark.createDataFrame(rows, "key string, at int, n long").repartition(5)
    expected = []
    for key, at, n in rows:
        so_far = [m for k, a, m in rows if k == key and a <= at and m is not None]
        expected.append((key, at, n, {"sum": sum, "max": max}[how](so_far) if so_far else None))
    got = running(df, ["key"], ["at"], "n", how, slices=9)
    assert_same_rows(spark_rows(got.select("key", "at", "n", "so_far")), expected)


def test_published_stock_updates_read_back_unchanged(spark, scratch, data_root):
    # Made-up store ids that are numbers in JSON, and some that only look like numbers.
    ids = ["880", "-7", "0", "12345678901234567890123", "0880", "880 ", "-0", "1.0", "", "x\"y", None]
    rows = [(None, json.dumps({"store_id": i, "product": "a", "new_stock_level": 3, "timestamp": "2026-03-01T10:00:00.5"}).encode(), "t", 1, k,
             dt.datetime(2026, 3, 1), 0) for k, i in enumerate(ids)]
    rows.append((None, b'{"store_id": 5}', "t", 1, 99, dt.datetime(2026, 3, 1), 0))
    spark.createDataFrame(rows, schemas.MESSAGE).write.parquet(f"{scratch}/a/inventory_messages.parquet")
    columns = ["partition", "offset", "store_id", "product", "product_id", "new_stock_level", "event_time"]
    for folder in (f"{scratch}/a", f"{data_root}/odd"):
        written = q.publish_inventory_updates(spark, folder)
        again = f"{scratch}/again_{folder[-1]}"
        written.select("key", F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"), F.col("source_partition").alias("partition"),
                       F.col("source_offset").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType")) \
            .write.parquet(f"{again}/inventory_messages.parquet")
        source, back = (spark_rows(q.ingest_inventory_stream(spark, f).select(*columns)) for f in (folder, again))
        assert_same_rows(back, source)
    numbers = {r.source_offset: type(json.loads(r.value).get("store_id")) for r in q.publish_inventory_updates(spark, f"{scratch}/a").collect()}
    assert [numbers[k] is int for k in range(len(ids))] == [True] * 4 + [False] * 7
