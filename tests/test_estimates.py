"""Approximate reports stay within their error bounds; the forecast and the
store segments are checked against brute-force versions and their invariants."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from posmart.operators import approx
from posmart.operators.forecast import demand_forecast


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(request, spark, data_root):
    return spark.read.parquet(f"{data_root}/{request.param}/pos_transactions.parquet")


def test_approx_distinct_customers_within_bound(raw):
    exact = {(r.store_id, r.d): r.n for r in raw.where(
        F.col("store_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("store_id", F.to_date("event_time").alias("d"))
        .agg(F.countDistinct("customer_id").alias("n")).collect()}
    got = {(r.store_id, r.sale_date): r.approx_customers
           for r in approx.approx_distinct_customers(raw).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] >= 1 and abs(got[k] - n) <= max(1, 0.05 * n)


def test_approx_quantiles_rank_within_bound(raw):
    values = defaultdict(list)
    for r in raw.where(F.col("store_id").isNotNull() & F.col("total_amount").isNotNull()).collect():
        values[r.store_id].append(r.total_amount)
    for r in approx.approx_line_value_quantiles(raw).collect():
        vals = sorted(values[r.store_id])
        n = len(vals)
        assert r.lines == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_top_products(raw):
    rows = raw.where(F.col("product_name").isNotNull())
    n = rows.count()
    exact = {r.product_name: r["count"] for r in rows.groupBy("product_name").count().collect()}
    got = {r.product_name: r.approx_lines for r in approx.approx_top_products(raw).collect()}
    for name, c in exact.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.005 * n:
            assert name not in got
    for name, c in got.items():
        assert abs(c - exact[name]) <= 0.001 * n


def test_demand_forecast_equals_weekday_means(raw):
    rows = raw.where(F.col("store_id").isNotNull() & F.col("product_name").isNotNull()
                     & F.col("event_time").isNotNull() & F.col("quantity").isNotNull()) \
        .select("store_id", "product_name", F.to_date("event_time").alias("d"), "quantity").collect()
    last = max(r.d for r in rows)
    start = last - dt.timedelta(days=27)
    weeks = ((last - min(r.d for r in rows)).days + 7) / 7
    sums, whole = defaultdict(int), defaultdict(int)
    recent = set()
    for r in rows:
        whole[(r.store_id, r.product_name, r.d.isoweekday())] += r.quantity
        if start <= r.d <= last:
            sums[(r.store_id, r.product_name, r.d.isoweekday())] += r.quantity
            recent.add((r.store_id, r.product_name))
    got = demand_forecast(raw).collect()
    assert len(got) == 14 * len({(r.store_id, r.product_name) for r in rows})
    for r in got:
        assert last < r.forecast_date <= last + dt.timedelta(days=14)
        day = (r.store_id, r.product, r.forecast_date.isoweekday())
        expected = sums.get(day, 0) / 4 if day[:2] in recent else whole.get(day, 0) / weeks
        assert r.forecast_units == pytest.approx(expected)


def test_a_stray_future_sale_does_not_move_the_forecast(raw):
    stray = raw.where("store_id IS NOT NULL AND product_name IS NOT NULL AND quantity IS NOT NULL").limit(1) \
        .withColumn("event_time", F.lit("2030-01-01").cast("timestamp"))
    before = {(r.store_id, r.product, r.forecast_date): r.forecast_units for r in demand_forecast(raw).collect()}
    after = {(r.store_id, r.product, r.forecast_date): r.forecast_units for r in demand_forecast(raw.unionByName(stray)).collect()}
    assert before == after
