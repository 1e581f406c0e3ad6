"""First set-up of the tables, the backfill over the whole history, and recommendations."""

from __future__ import annotations

import random
import uuid

import pytest
from pyspark.sql import functions as F

from posmart import entrypoints as q
from posmart import schemas
from posmart.operators import baskets
from posmart.operators.recommend import recommend_products
from posmart.plans import jobs, setup
from posmart.sources.tables import read_table
from tests.helpers import assert_same_rows, spark_rows


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_set_up_twice(spark, data_root, folder_name):
    folder, prefix = f"{data_root}/{folder_name}", f"s{uuid.uuid4().hex[:8]}_"
    first = spark_rows(q.create_lakehouse_tables(spark, folder, prefix=prefix))
    assert spark_rows(q.create_lakehouse_tables(spark, folder, prefix=prefix)) == first
    assert len(first) == 19
    for name, schema, day in setup.TABLES:
        stored = read_table(spark, folder, name.split(".")[1])
        filled = stored.agg(*[F.count(c) for c in schema.names]).first()
        assert [r for r in first if r[0] == name] == [
            (name, k + 1, f.name, f.dataType.simpleString(), f.name == day, filled[k]) for k, f in enumerate(schema.fields)]
    raw, mart = (f"{prefix}{name}" for name, _, _ in setup.TABLES)
    jobs.refresh_sales_detail_mart(spark, raw, mart)
    assert_same_rows(spark_rows(spark.table(mart).select(*schemas.DETAIL_MART_COLUMNS)), spark_rows(q.refresh_sales_detail_mart(spark, folder)))


def test_format_decides_how_days_partition_a_table():
    raw, mart = ((name, schema, day) for name, schema, day in setup.TABLES)
    assert setup.table_ddl(*raw, "iceberg").endswith("`customer_id` string) USING iceberg PARTITIONED BY (days(`event_time`))")
    assert setup.table_ddl(*raw, "parquet").endswith("`event_date` date, `ingest_batch` string) USING parquet PARTITIONED BY (event_date, ingest_batch)")
    assert all(setup.table_ddl(*mart, fmt).endswith(f"USING {fmt} PARTITIONED BY (`sale_date`)") for fmt in ("iceberg", "parquet"))
    assert setup.full_name("raw.pos_transactions", "lake") == "lake.raw.pos_transactions"


def test_large_baskets_are_split_without_losing_pairs(spark):
    rng = random.Random(2)
    held = {t: rng.sample(range(40), rng.choice([1, 2, 5, 30])) for t in range(60)}
    lines = spark.createDataFrame([(t, f"P{p}") for t, items in held.items() for p in items for _ in range(rng.choice([1, 2]))],
                                  "transaction_id long, product_id string")
    whole, split = (spark_rows(baskets.products_bought_together(lines, 20, block)) for block in (256, 4))
    assert whole
    assert_same_rows(split, whole)


def test_recommendations_follow_taste(spark):
    """Made-up customers who each buy most products of one of two kinds: a held-out product of
    their kind should be recommended, and nothing that they have bought."""
    rng = random.Random(3)
    bought, hidden = [], {}
    for c in range(120):
        items = [f"{'xy'[c % 2]}{k}" for k in range(12)]
        rng.shuffle(items)
        hidden[f"c{c}"] = set(items[9:])
        bought += [(f"c{c}", i, 1) for i in items[:9]]
    bought += [("c0", None, 1), (None, "x1", 1), ("returns only", "x1", -1), ("all", "x0", 2)] + [("all", f"{k}{i}", 1) for k in "xy" for i in range(1, 12)]
    hidden["all"] = {"y0"}
    sales = spark.createDataFrame(bought, "customer_id string, product_id string, quantity int")
    got = recommend_products(sales, 3).collect()
    assert not {(r.customer_id, r.product_id) for r in got} & {(c, p) for c, p, _ in bought}
    hits = [r.product_id in hidden[r.customer_id] for r in got]
    assert len(hits) == 361
    assert sum(hits) > 0.95 * len(hits)
    assert recommend_products(sales.limit(0), 3).collect() == []
