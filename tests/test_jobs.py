"""Table jobs: rebuilds are idempotent, partial refreshes touch only their days,
merges are insert-only and repeatable, and publishing round-trips exactly."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from posmart import schemas
from posmart.functions.payloads import parse_inventory, parse_sales
from posmart.operators.filters import recent_events
from posmart.plans import jobs
from posmart.sources import tables, topics
from tests.helpers import assert_same_rows, spark_rows


def _name(kind: str) -> str:
    return f"t_{kind}_{uuid.uuid4().hex[:10]}"


def _raw_table(spark, folder: str, scratch: str) -> str:
    name = _name("raw")
    jobs.create_raw_table(spark, name, location=f"{scratch}/{name}")
    raw = spark.read.parquet(f"{folder}/pos_transactions.parquet")
    tables.append_rows(spark, jobs.with_event_day(raw), name)
    return name


def test_merge_new_sales_is_insert_only_and_repeatable(spark, sf001, scratch):
    raw = _raw_table(spark, sf001, scratch)
    original = spark_rows(jobs.raw_rows(spark, raw))
    messages = spark.read.parquet(f"{sf001}/sale_messages.parquet")
    jobs.merge_new_sales(spark, messages, raw, staging=f"{scratch}/m1")
    once = spark_rows(jobs.raw_rows(spark, raw))
    jobs.merge_new_sales(spark, messages, raw, staging=f"{scratch}/m2")
    assert_same_rows(spark_rows(jobs.raw_rows(spark, raw)), once)
    ids_before = {r[0] for r in original if r[0] is not None}
    added = len(once) - len(original)
    assert added > 0
    merged_ids = [r[0] for r in once if r[0] is not None]
    assert len(merged_ids) - len([r for r in original if r[0] is not None]) == \
        len(set(merged_ids) - ids_before)


def test_reprocess_raw_days_keeps_other_days(spark, sf001, scratch):
    raw = _raw_table(spark, sf001, scratch)
    before = jobs.raw_rows(spark, raw)
    start, end = dt.date(2026, 2, 25), dt.date(2026, 3, 1)
    day = F.to_date("event_time")
    kept = spark_rows(before.where(F.col("event_time").isNull() | ~day.between(start, end)))
    messages = spark.read.parquet(f"{sf001}/sale_messages.parquet")
    replayed = spark_rows(parse_sales(messages).where(day.between(start, end)))
    jobs.reprocess_raw_days(spark, messages, raw, start, end, staging=f"{scratch}/r1")
    assert_same_rows(spark_rows(jobs.raw_rows(spark, raw)), kept + replayed, digits=9)


def test_migrate_compact_history_appends_by_name(spark, sf001, scratch):
    raw = _name("raw")
    jobs.create_raw_table(spark, raw, location=f"{scratch}/{raw}")
    compact = spark.read.parquet(f"{sf001}/compact_transactions.parquet")
    jobs.migrate_compact_history(spark, compact, raw)
    got = spark.table(raw)
    assert got.count() == compact.count()
    bad = got.where(~F.col("event_date").eqNullSafe(F.to_date("event_time"))).count()
    assert bad == 0


def test_publish_then_ingest_gives_back_the_rows(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/pos_transactions.parquet")
    out = f"{scratch}/published"
    topics.publish_events(topics.encode_sales(raw), topics.TopicSource(kind="files", path=out))
    back = parse_sales(topics.read_published(spark, out))
    assert_same_rows(spark_rows(back), spark_rows(raw.select(*schemas.RAW_COLUMNS)), digits=12)


def test_published_stock_updates_read_back(spark, sf001, scratch):
    columns = ["store_id", "product", "product_id", "new_stock_level", "event_time"]
    updates = parse_inventory(spark.read.parquet(f"{sf001}/inventory_messages.parquet")).select(*columns)
    # Made-up rows: ids that aren't plain numbers, and NULLs.
    at = dt.datetime(2026, 3, 1, 9, 30, 0, 5)
    odd = spark.createDataFrame([("007", "Tee", None, 4, at), ("north", "Tee", "P000001", 0, None),
                                 ("", None, None, None, at), (None, "Tee", None, 1, at)], updates.schema)
    updates = updates.unionByName(odd)
    messages = topics.encode_inventory(updates)
    assert messages.where("value LIKE '{\"store_id\":880,%'").count() > 0
    out = f"{scratch}/published_stock"
    topics.publish_events(messages, topics.TopicSource(kind="files", path=out))
    back = parse_inventory(topics.read_published(spark, out)).select(*columns)
    assert_same_rows(spark_rows(back), spark_rows(updates))


def test_recent_events_prunes_day_partitions(spark, sf001, scratch):
    raw = _raw_table(spark, sf001, scratch)
    df = recent_events(spark.table(raw), dt.date(2026, 2, 20), day_column="event_date")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan.split("PartitionFilters")[1][:200]
    times = [r.event_time for r in df.collect()]
    assert times and min(times) > dt.datetime(2026, 2, 19)
    expected = spark.table(raw).where(F.col("event_time") > F.lit(dt.datetime(2026, 2, 19))).count()
    assert len(times) == expected


def test_quarantine_jobs_lose_no_message(spark, sf001, scratch):
    from posmart.operators.feed import quarantine_inventory_messages, quarantine_sale_messages
    sales = spark.read.parquet(f"{sf001}/sale_messages.parquet")
    q_table, raw = _name("q"), _name("raw")
    tables.create_table(spark, q_table, jobs.QUARANTINE_TABLE, location=f"{scratch}/{q_table}")
    jobs.create_raw_table(spark, raw, location=f"{scratch}/{raw}")
    jobs.quarantine_sales(spark, sales, q_table, raw)
    quarantined = spark.table(q_table)
    assert_same_rows(spark_rows(quarantined), spark_rows(quarantine_sale_messages(sales)))
    assert quarantined.count() + spark.table(raw).count() == sales.count()
    assert spark.table(raw).where(F.col("store_id").isNull()).count() == 0

    stock = spark.read.parquet(f"{sf001}/inventory_messages.parquet")
    q2, inv = _name("q2"), _name("inv")
    tables.create_table(spark, q2, jobs.QUARANTINE_TABLE, location=f"{scratch}/{q2}")
    tables.create_table(spark, inv, jobs.INVENTORY_RAW_TABLE, partitioned_by="event_date",
                        location=f"{scratch}/{inv}")
    jobs.quarantine_stock_updates(spark, stock, q2, inv)
    assert_same_rows(spark_rows(spark.table(q2)), spark_rows(quarantine_inventory_messages(stock)))
    assert spark.table(q2).count() + spark.table(inv).count() == stock.count()
