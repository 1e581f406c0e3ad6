"""Inventory reports checked against brute-force pandas versions."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from posmart.functions.payloads import parse_inventory
from posmart.operators import inventory
from tests.helpers import assert_same_rows, spark_rows

ORDER = ["event_time", "broker_time", "partition", "offset"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def updates(request, spark, data_root):
    msgs = spark.read.parquet(f"{data_root}/{request.param}/inventory_messages.parquet")
    parsed = parse_inventory(msgs)
    pdf = parsed.toPandas()
    valid = pdf.dropna(subset=["store_id", "product", "new_stock_level", "event_time"]).copy()
    valid = valid.sort_values(["store_id", "product", *ORDER], kind="stable")
    return parsed, valid


def test_latest_stock_level(updates):
    parsed, valid = updates
    last = valid.groupby(["store_id", "product"], sort=False).tail(1)
    expected = list(zip(last.store_id, last["product"], last.new_stock_level.astype(int),
                        last.event_time))
    assert_same_rows(spark_rows(inventory.latest_stock_level(parsed)), expected)


def test_stock_levels_as_of(updates):
    parsed, valid = updates
    at = dt.datetime(2026, 3, 15, 12)
    last = valid[valid.event_time <= at].groupby(["store_id", "product"], sort=False).tail(1)
    expected = list(zip(last.store_id, last["product"], last.new_stock_level.astype(int),
                        last.event_time))
    assert_same_rows(spark_rows(inventory.stock_levels_as_of(parsed, at)), expected)


def test_daily_stock_summary(updates):
    parsed, valid = updates
    v = valid.assign(day=valid.event_time.dt.date)
    g = v.groupby(["store_id", "product", "day"], sort=False)
    exp = g.agg(updates=("new_stock_level", "size"), lo=("new_stock_level", "min"),
                hi=("new_stock_level", "max"), close=("new_stock_level", "last")).reset_index()
    expected = [tuple(r) for r in exp.itertuples(index=False)]
    assert_same_rows(spark_rows(inventory.daily_stock_summary(parsed)), expected)


def _brute_runs(valid: pd.DataFrame):
    out, restocks = [], []
    for (s, p), grp in valid.groupby(["store_id", "product"], sort=False):
        levels, times = list(grp.new_stock_level), list(grp.event_time)
        i = 0
        while i < len(levels):
            if levels[i] <= 0:
                j = i
                while j + 1 < len(levels) and levels[j + 1] <= 0:
                    j += 1
                end = times[j + 1] if j + 1 < len(levels) else None
                out.append((s, p, times[i], end, j - i + 1))
                i = j + 1
            else:
                i += 1
        for k in range(1, len(levels)):
            if levels[k] > levels[k - 1]:
                restocks.append((s, p, times[k], levels[k - 1], levels[k], levels[k] - levels[k - 1]))
    return out, restocks


def test_stock_out_periods_and_restocks(updates):
    parsed, valid = updates
    periods, restocks = _brute_runs(valid)
    assert_same_rows(spark_rows(inventory.stock_out_periods(parsed)), periods)
    assert_same_rows(spark_rows(inventory.restock_events(parsed)), restocks)


@pytest.mark.parametrize("hours", [6.0, 1.5])
def test_inventory_update_gaps(updates, hours):
    parsed, _ = updates
    pdf = parsed.toPandas().dropna(subset=["store_id", "event_time"])
    expected = []
    for s, grp in pdf.groupby("store_id"):
        times = sorted(set(grp.event_time))
        for a, b in zip(times, times[1:]):
            h = (b - a).total_seconds() / 3600
            if h > hours:
                expected.append((s, a, b, h))
    assert_same_rows(spark_rows(inventory.inventory_update_gaps(parsed, hours)), expected)


def test_stock_vs_sales_reconciliation(spark, data_root):
    from posmart.functions.payloads import parse_sales
    folder = f"{data_root}/sf0.01"
    parsed = parse_inventory(spark.read.parquet(f"{folder}/inventory_messages.parquet"))
    sales = parse_sales(spark.read.parquet(f"{folder}/sale_messages.parquet"))
    pdf = parsed.toPandas().dropna(subset=["store_id", "product", "new_stock_level", "event_time"])
    pdf = pdf.sort_values(["store_id", "product", *ORDER], kind="stable")
    falls = {}
    for (s, p), grp in pdf.groupby(["store_id", "product"], sort=False):
        prev = None
        for r in grp.itertuples(index=False):
            d = falls.setdefault((s, p, r.event_time.date()), [0, 0, 0])
            d[0] += 1
            if prev is not None:
                change = r.new_stock_level - prev
                d[1] += max(-change, 0)
                d[2] += max(change, 0)
            prev = r.new_stock_level
    got = {(r.store_id, r.product, r.day): r for r in
           inventory.stock_vs_sales_reconciliation(parsed, sales).collect()}
    for key, (updates, fall, rise) in falls.items():
        r = got[key]
        assert (r.updates, r.stock_fall, r.restocked) == (updates, fall, rise)
        assert r.shrinkage == max(fall - r.units_sold, 0)
    sold = {(r.store_id, r.product_name, r.d) for r in sales.where(
        "store_id is not null and product_name is not null and event_time is not null")
        .selectExpr("store_id", "product_name", "to_date(event_time) as d").distinct().collect()}
    assert set(got) == set(falls) | sold


def test_stock_snapshot_history(updates):
    parsed, valid = updates
    v = valid.assign(day=valid.event_time.dt.date)
    closing = v.groupby(["store_id", "product", "day"], sort=False).new_stock_level.last()
    end = max(v.day)
    expected = []
    for (s, p), grp in closing.groupby(level=[0, 1], sort=False):
        levels = {k[2]: int(val) for k, val in grp.items()}
        day, level = min(levels), None
        while day <= end:
            level = levels.get(day, level)
            expected.append((s, p, day, level, day in levels))
            day += dt.timedelta(days=1)
    assert_same_rows(spark_rows(inventory.stock_snapshot_history(parsed)), expected)


@pytest.mark.parametrize("days", [1, 14])
def test_slow_moving_stock(spark, data_root, days):
    from posmart.functions.payloads import parse_sales
    folder = f"{data_root}/sf0.01"
    parsed = parse_inventory(spark.read.parquet(f"{folder}/inventory_messages.parquet"))
    sales = parse_sales(spark.read.parquet(f"{folder}/sale_messages.parquet"))
    as_of = dt.date(2026, 3, 20)
    stock = inventory.latest_stock_level(parsed).collect()
    last = {}
    for r in sales.collect():
        if (r.store_id is None or r.product_name is None or r.event_time is None
                or r.quantity is None or r.quantity <= 0 or r.event_time >= dt.datetime(2026, 3, 20)):
            continue
        k = (r.store_id, r.product_name)
        last[k] = max(last.get(k, r.event_time), r.event_time)
    expected = []
    for r in stock:
        t = last.get((r.store_id, r.product))
        if r.stock_level > 0 and (t is None or t < dt.datetime(2026, 3, 20) - dt.timedelta(days=days)):
            expected.append((r.store_id, r.product, r.stock_level, r.as_of, t,
                             None if t is None else (as_of - t.date()).days))
    got = inventory.slow_moving_stock(inventory.latest_stock_level(parsed), sales, as_of, days)
    assert_same_rows(spark_rows(got), expected)
    assert expected
