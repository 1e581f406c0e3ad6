"""Plan properties: batch queries run without Python, scans read only what they
need, and date filters prune day partitions."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from posmart import entrypoints as q
from posmart.operators import dashboard, filters
from posmart.plans import jobs
from posmart.sources import tables

BATCH = [
    q.store_daily_kpis, q.category_share_by_store, q.payment_method_mix, q.hourly_sales_profile,
    q.top_products_by_store, q.top_products_daily, q.store_running_totals, q.week_over_week_growth,
    q.sales_rollup, q.returns_report, q.sales_anomaly_days, q.price_history_by_product,
    q.price_outliers, q.line_total_check, q.product_name_conflicts, q.customer_purchase_summary,
    q.new_vs_returning_customers, q.cohort_retention, q.approx_distinct_customers,
    q.approx_line_value_quantiles, q.approx_top_products, q.recent_raw_events, q.demand_forecast,
    q.mart_drift_check, q.daily_revenue_by_store, q.dashboard_daily_breakdown,
    q.replay_sales_topic, q.dedup_sale_messages, q.duplicate_message_report,
    q.payload_kind_report, q.quarantine_sale_messages, q.late_arrivals_by_day,
    q.stock_levels_as_of, q.stock_snapshot_history, q.stock_out_periods, q.restock_events,
    q.inventory_update_gaps, q.days_of_cover, q.inventory_turnover,
    q.stock_vs_sales_reconciliation, q.quarantine_inventory_messages, q.slow_moving_stock,
    q.basket_size_profile,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH, ids=[f.__name__ for f in BATCH])
def test_batch_plans_have_no_python(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                 "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(q.store_daily_kpis(spark, f"{data_root}/sf0.001"))
    read = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "product_name" not in read and "payment_method" not in read and "unit_price" not in read


def test_dashboard_date_filter_prunes_mart_partitions(spark, data_root, scratch):
    name = f"t_mart_{uuid.uuid4().hex[:10]}"
    jobs.create_mart_table(spark, name, jobs.DETAIL_MART_TABLE, location=f"{scratch}/{name}")
    tables.append_rows(spark, spark.read.parquet(f"{data_root}/sf0.01/daily_sales_summary.parquet"), name)
    rows = filters.dashboard_filter(spark.table(name), dt.date(2026, 2, 1), dt.date(2026, 2, 7))
    df = dashboard.total_sales(rows)
    plan = _plan(df)
    assert "PartitionFilters" in plan and "sale_date" in plan.split("PartitionFilters:")[1][:300]
    expected = (spark.read.parquet(f"{data_root}/sf0.01/daily_sales_summary.parquet")
                .where("sale_date between date'2026-02-01' and date'2026-02-07'"))
    assert df.first()[0] == pytest.approx(dashboard.total_sales(expected).first()[0])


def test_each_payload_parse_appears_once(spark, data_root):
    from posmart.functions.payloads import parse_sales
    from posmart.operators.feed import quarantine_sale_messages
    msgs = spark.read.parquet(f"{data_root}/sf0.001/sale_messages.parquet")
    # Typed, all-text and store-id parses, the strict object parse, and three
    # shape parses that run only for payloads holding a non-text value.
    q_plan = quarantine_sale_messages(msgs)._jdf.queryExecution().optimizedPlan().toString()
    assert q_plan.count("from_json(") == 7
    # One typed parse, three gated shape parses and the rarely needed key listing.
    p_plan = parse_sales(msgs).where("store_id is not null")._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert p_plan.count("from_json(") == 5
