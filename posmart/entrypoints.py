"""Named queries: each reads the tables of one folder and returns its result.

Every function takes ``(spark, folder)``, where ``folder`` holds the Parquet
tables (``sale_messages``, ``inventory_messages``, ``pos_transactions``,
``compact_transactions``, ``daily_sales_summary``).  Jobs that write tables or
run streams do so under a fresh folder inside the shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posmart import schemas
from posmart.config import run_dir, use_utc
from posmart.functions.payloads import parse_inventory, parse_sales
from posmart.operators import (
    approx,
    baskets,
    customers,
    dashboard,
    feed,
    filters,
    inventory,
    marts,
    products,
    store_reports,
)
from posmart.plans import jobs, setup
from posmart.sources import tables, topics
from posmart.streaming import aggregates, state
from posmart.streaming import jobs as stream_jobs
from posmart.streaming.ingest import inventory_rows, sales_rows
from posmart.streaming.sinks import read_changelog, read_output


def _load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, folder, name)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "pos_transactions")


def _mart(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "daily_sales_summary")


def _sales_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "sale_messages")


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return parse_inventory(_load(spark, folder, "inventory_messages"))


def _table_name(job: str) -> str:
    return f"posmart_{job}_{uuid.uuid4().hex[:12]}"


# --- store, product and customer reports over the raw table ---------------------

def store_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return store_reports.store_daily_kpis(_raw(spark, folder))


def category_share_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return store_reports.category_share_by_store(_raw(spark, folder))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return store_reports.payment_method_mix(_raw(spark, folder))


def hourly_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    return store_reports.hourly_sales_profile(_raw(spark, folder))


def top_products_by_store(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return store_reports.top_products_by_store(_raw(spark, folder), k)


def top_products_daily(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return store_reports.top_products_daily(_raw(spark, folder), k)


def store_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    return store_reports.store_running_totals(_raw(spark, folder))


def week_over_week_growth(spark: SparkSession, folder: str) -> DataFrame:
    return store_reports.week_over_week_growth(_raw(spark, folder))


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return store_reports.sales_rollup(_raw(spark, folder))


def basket_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    return store_reports.basket_size_profile(_raw(spark, folder))


def returns_report(spark: SparkSession, folder: str) -> DataFrame:
    return store_reports.returns_report(_raw(spark, folder))


def sales_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    return store_reports.sales_anomaly_days(_raw(spark, folder))


def price_history_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return products.price_history_by_product(_raw(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return products.price_outliers(_raw(spark, folder))


def line_total_check(spark: SparkSession, folder: str) -> DataFrame:
    return products.line_total_check(_raw(spark, folder))


def product_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return products.product_name_conflicts(_raw(spark, folder))


def customer_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_purchase_summary(_raw(spark, folder))


def customer_rfm_segments(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return customers.customer_rfm_segments(_raw(spark, folder), as_of)


def new_vs_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.new_vs_returning_customers(_raw(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_retention(_raw(spark, folder))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers(_raw(spark, folder))


def approx_line_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_line_value_quantiles(_raw(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products(_raw(spark, folder))


def match_returns_to_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return customers.match_returns_to_purchases(_raw(spark, folder))


def store_hour_staffing_load(spark: SparkSession, folder: str, weeks: int = 4) -> DataFrame:
    return store_reports.store_hour_staffing_load(_raw(spark, folder), weeks)


def products_bought_together(spark: SparkSession, folder: str, one_in: int = 10_000) -> DataFrame:
    return baskets.products_bought_together(_load(spark, folder, "checkout_lines"), one_in)


def category_attach_rate(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.category_attach_rate(_load(spark, folder, "checkout_lines"))


def recent_raw_events(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return filters.recent_events(_raw(spark, folder), as_of)


# --- marts and the dashboard ------------------------------------------------------

def refresh_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the five-column mart into a new day-partitioned table and read it back."""
    raw_table, mart_table = _raw_view(spark, folder), _table_name("sales_mart")
    jobs.create_mart_table(spark, mart_table, jobs.SALES_MART_TABLE,
                           location=run_dir(spark, "sales_mart"))
    jobs.refresh_sales_mart(spark, raw_table, mart_table)
    return spark.table(mart_table).select(*schemas.SALES_MART_COLUMNS)


def refresh_sales_detail_mart(spark: SparkSession, folder: str) -> DataFrame:
    raw_table, mart_table = _raw_view(spark, folder), _table_name("detail_mart")
    jobs.create_mart_table(spark, mart_table, jobs.DETAIL_MART_TABLE,
                           location=run_dir(spark, "detail_mart"))
    jobs.refresh_sales_detail_mart(spark, raw_table, mart_table)
    return spark.table(mart_table).select(*schemas.DETAIL_MART_COLUMNS)


def _raw_view(spark: SparkSession, folder: str) -> str:
    """Register the folder's raw sales (with their event day) as a temporary view,
    so the mart jobs read it by name like a raw catalog table."""
    name = _table_name("raw")
    jobs.with_event_day(_raw(spark, folder)).createOrReplaceTempView(name)
    return name


def compact_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    mart_table = _table_name("compact_mart")
    jobs.create_mart_table(spark, mart_table, jobs.COMPACT_MART_TABLE,
                           location=run_dir(spark, "compact_mart"))
    jobs.refresh_compact_mart(spark, _load(spark, folder, "compact_transactions"), mart_table)
    return spark.table(mart_table).select(*schemas.SALES_MART_COLUMNS)


def migrate_compact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append the conformed legacy rows to a new raw table and read them back."""
    raw_table = _table_name("raw")
    jobs.create_raw_table(spark, raw_table, location=run_dir(spark, "raw"))
    jobs.migrate_compact_history(spark, _load(spark, folder, "compact_transactions"), raw_table)
    return jobs.raw_rows(spark, raw_table)


def backfill_sales_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the detailed mart over legacy, raw and streamed sales and read it back."""
    base = run_dir(spark, "backfill")
    history, quarantine, mart = (_table_name(kind) for kind in ("history", "sales_quarantine", "detail_mart"))
    jobs.create_raw_table(spark, history, location=f"{base}/history")
    tables.create_table(spark, quarantine, jobs.QUARANTINE_TABLE, location=f"{base}/quarantine")
    jobs.create_mart_table(spark, mart, jobs.DETAIL_MART_TABLE, location=f"{base}/mart")
    jobs.backfill_sales_history(spark, _raw(spark, folder), _load(spark, folder, "compact_transactions"),
                                _sales_messages(spark, folder), history, quarantine, mart)
    return spark.table(mart).select(*schemas.DETAIL_MART_COLUMNS)


def create_lakehouse_tables(spark: SparkSession, folder: str, fmt: str = "parquet", catalog: str | None = None,
                            prefix: str | None = None) -> DataFrame:
    """Set up the raw table and the mart, load the stored rows and describe the columns.

    Without a ``prefix`` each call sets up namespaces of its own; production uses ``""``."""
    prefix = f"{_table_name('setup')}_" if prefix is None else prefix
    setup.create_tables(spark, fmt, catalog, prefix)
    setup.load_tables(spark, {"raw.pos_transactions": _raw(spark, folder), "marts.daily_sales_summary": _mart(spark, folder)}, catalog, prefix)
    return setup.describe_tables(spark, catalog, prefix)


def mart_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    fresh = marts.daily_sales_detail(_raw(spark, folder))
    return marts.mart_drift(_mart(spark, folder), fresh)


def daily_revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.daily_revenue_by_store(_mart(spark, folder))


def _dashboard_rows(spark: SparkSession, folder: str, start: dt.date | None,
                    end: dt.date | None, stores: list[str] | None) -> DataFrame:
    return filters.dashboard_filter(_mart(spark, folder), start, end, stores)


def dashboard_total_sales(spark: SparkSession, folder: str, start: dt.date | None = None,
                          end: dt.date | None = None, stores: list[str] | None = None) -> DataFrame:
    return dashboard.total_sales(_dashboard_rows(spark, folder, start, end, stores))


def dashboard_total_units(spark: SparkSession, folder: str, start: dt.date | None = None,
                          end: dt.date | None = None, stores: list[str] | None = None) -> DataFrame:
    return dashboard.total_units(_dashboard_rows(spark, folder, start, end, stores))


def dashboard_total_stores(spark: SparkSession, folder: str, start: dt.date | None = None,
                           end: dt.date | None = None, stores: list[str] | None = None) -> DataFrame:
    return dashboard.total_stores(_dashboard_rows(spark, folder, start, end, stores))


def dashboard_sales_over_time(spark: SparkSession, folder: str, start: dt.date | None = None,
                              end: dt.date | None = None, stores: list[str] | None = None) -> DataFrame:
    return dashboard.sales_over_time(_dashboard_rows(spark, folder, start, end, stores))


def dashboard_sales_by_product(spark: SparkSession, folder: str, start: dt.date | None = None,
                               end: dt.date | None = None, stores: list[str] | None = None) -> DataFrame:
    return dashboard.sales_by_product(_dashboard_rows(spark, folder, start, end, stores))


def dashboard_sales_by_store(spark: SparkSession, folder: str, start: dt.date | None = None,
                             end: dt.date | None = None, stores: list[str] | None = None) -> DataFrame:
    return dashboard.sales_by_store(_dashboard_rows(spark, folder, start, end, stores))


def dashboard_daily_breakdown(spark: SparkSession, folder: str, start: dt.date | None = None,
                              end: dt.date | None = None, stores: list[str] | None = None) -> DataFrame:
    return dashboard.daily_sales_breakdown(_dashboard_rows(spark, folder, start, end, stores))


# --- the sales feed -----------------------------------------------------------------

def replay_sales_topic(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    source = topics.table_topic(folder, "sale_messages")
    return topics.replay_sales_topic(topics.replay_events(spark, source))


def dedup_sale_messages(spark: SparkSession, folder: str) -> DataFrame:
    return feed.dedup_sale_messages(_sales_messages(spark, folder))


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    return feed.duplicate_message_report(_sales_messages(spark, folder))


def payload_kind_report(spark: SparkSession, folder: str) -> DataFrame:
    return feed.payload_kind_report(_sales_messages(spark, folder))


def quarantine_sale_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feed into new quarantine and raw tables; return the quarantine table."""
    quarantine, raw = _table_name("sales_quarantine"), _table_name("raw")
    tables.create_table(spark, quarantine, jobs.QUARANTINE_TABLE,
                        location=run_dir(spark, "sales_quarantine"))
    jobs.create_raw_table(spark, raw, location=run_dir(spark, "raw"))
    jobs.quarantine_sales(spark, _sales_messages(spark, folder), quarantine, raw)
    return spark.table(quarantine)


def late_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    sales = parse_sales(_sales_messages(spark, folder), keep=("timestamp",))
    return feed.late_arrivals_by_day(sales)


def publish_sales_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw rows as JSON text messages to a new folder and read them back."""
    out = run_dir(spark, "published_sales")
    topics.publish_events(topics.encode_sales(_raw(spark, folder)),
                          topics.TopicSource(kind="files", path=out))
    return spark.read.text(out).select(F.lit(None).cast("binary").alias("key"), F.col("value"))


# --- inventory ----------------------------------------------------------------------

def latest_stock_level(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a new inventory mart table with the latest levels and read it back."""
    mart_table = _table_name("stock_mart")
    tables.create_table(spark, mart_table, jobs.STOCK_MART_TABLE, location=run_dir(spark, "stock_mart"))
    jobs.refresh_inventory_mart(spark, _updates(spark, folder), mart_table)
    return spark.table(mart_table)


def stock_levels_as_of(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """Levels as they stood at ``at`` (default: now, which is the latest level)."""
    moment = at if at is not None else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return inventory.stock_levels_as_of(_updates(spark, folder), moment)


def daily_stock_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily stock mart to a new table partitioned by day and read it back."""
    table = _table_name("daily_stock")
    jobs.create_mart_table(spark, table, jobs.DAILY_STOCK_TABLE, location=run_dir(spark, "daily_stock"),
                           partition="stock_date")
    jobs.write_daily_stock(spark, _updates(spark, folder), table)
    return spark.table(table).select("store_id", "product", "stock_date", "updates",
                                     "min_level", "max_level", "closing_level")


def stock_snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Daily stock per store and product with levels carried over days without updates."""
    return inventory.stock_snapshot_history(_updates(spark, folder))


def slow_moving_stock(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2026, 4, 1),
                      days: int = 14) -> DataFrame:
    """Products a store holds in stock but did not sell in the last ``days`` days."""
    stock = inventory.latest_stock_level(_updates(spark, folder))
    sales = parse_sales(_sales_messages(spark, folder))
    return inventory.slow_moving_stock(stock, sales, as_of, days)


def stock_out_periods(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.stock_out_periods(_updates(spark, folder))


def restock_events(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.restock_events(_updates(spark, folder))


def inventory_update_gaps(spark: SparkSession, folder: str, hours: float = 6.0) -> DataFrame:
    return inventory.inventory_update_gaps(_updates(spark, folder), hours)


def days_of_cover(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2026, 4, 1)) -> DataFrame:
    stock = inventory.latest_stock_level(_updates(spark, folder))
    sales = parse_sales(_sales_messages(spark, folder))
    return inventory.days_of_cover(stock, sales, as_of)


def inventory_turnover(spark: SparkSession, folder: str) -> DataFrame:
    sales = parse_sales(_sales_messages(spark, folder))
    return inventory.inventory_turnover(_updates(spark, folder), sales)


def stock_vs_sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    sales = parse_sales(_sales_messages(spark, folder))
    return inventory.stock_vs_sales_reconciliation(_updates(spark, folder), sales)


def lost_sales_in_stock_outs(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    periods = inventory.stock_out_periods(_updates(spark, folder))
    return inventory.lost_sales_in_stock_outs(periods, feed.dedup_sale_messages(_sales_messages(spark, folder)), days)


def publish_inventory_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed stock updates as JSON text messages to a new folder and return them
    with the place of their source messages."""
    out = run_dir(spark, "published_stock")
    messages = topics.encode_inventory(_updates(spark, folder), keep=("partition", "offset"))
    topics.publish_events(messages, topics.TopicSource(kind="files", path=out))
    return messages.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", "value")


def quarantine_inventory_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Split stock updates into new quarantine and inventory tables; return the quarantine."""
    quarantine, inv = _table_name("stock_quarantine"), _table_name("inventory")
    tables.create_table(spark, quarantine, jobs.QUARANTINE_TABLE,
                        location=run_dir(spark, "stock_quarantine"))
    tables.create_table(spark, inv, jobs.INVENTORY_RAW_TABLE, partitioned_by="event_date",
                        location=run_dir(spark, "inventory"))
    messages = _load(spark, folder, "inventory_messages")
    jobs.quarantine_stock_updates(spark, messages, quarantine, inv)
    return spark.table(quarantine)


# --- streams --------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_dir(spark, job)
    return f"{base}/out", f"{base}/checkpoint"


def _sales_source(spark: SparkSession, folder: str) -> topics.TopicSource:
    use_utc(spark)
    return topics.table_topic(folder, "sale_messages")


def _inventory_source(spark: SparkSession, folder: str) -> topics.TopicSource:
    use_utc(spark)
    return topics.table_topic(folder, "inventory_messages")


def ingest_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    from posmart.streaming.ingest import ingest_sales
    out, ckpt = _stream_paths(spark, "ingest_sales")
    stream_jobs.run_to_end(ingest_sales(spark, _sales_source(spark, folder), out, ckpt,
                                        trigger="available_now"))
    return read_output(spark, out, schemas.RAW).select(*schemas.RAW_COLUMNS)


def ingest_inventory_stream(spark: SparkSession, folder: str) -> DataFrame:
    from posmart.streaming.ingest import ingest_inventory
    out, ckpt = _stream_paths(spark, "ingest_inventory")
    source = _inventory_source(spark, folder)
    stream_jobs.run_to_end(ingest_inventory(spark, source, out, ckpt, trigger="available_now"))
    return read_output(spark, out, inventory_rows(spark, source).schema) \
        .select(*schemas.INVENTORY_COLUMNS)


def ingest_and_refresh_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The whole path of a sale: append the sales topic to the raw table as a stream, then
    rebuild the five-column mart from that table."""
    from posmart.streaming.ingest import append_to_table
    raw_table, mart_table = _table_name("raw"), _table_name("sales_mart")
    base = run_dir(spark, "ingest_and_refresh")
    jobs.create_raw_table(spark, raw_table, location=f"{base}/raw", streamed=True)
    tables.append_rows(spark, jobs.with_event_day(_raw(spark, folder)), raw_table)
    stream_jobs.run_to_end(append_to_table(sales_rows(spark, _sales_source(spark, folder)), raw_table,
                                           f"{base}/checkpoint", trigger="available_now"))
    jobs.create_mart_table(spark, mart_table, jobs.SALES_MART_TABLE, location=f"{base}/mart")
    jobs.refresh_sales_mart(spark, raw_table, mart_table)
    return spark.table(mart_table).select(*schemas.SALES_MART_COLUMNS)


def _changelog_result(spark: SparkSession, rows: DataFrame, job: str, keys: list[str]) -> DataFrame:
    out, ckpt = _stream_paths(spark, job)
    stream_jobs.run_to_end(stream_jobs.start_changelog(rows, out, ckpt, trigger="available_now"))
    return read_changelog(spark, out, keys, rows.schema)


def hourly_sales_windows(spark: SparkSession, folder: str) -> DataFrame:
    rows = aggregates.hourly_store_windows(sales_rows(spark, _sales_source(spark, folder)))
    return _changelog_result(spark, rows, "hourly_windows", ["store_id", "window_start"]) \
        .select("store_id", "window_start", "window_end", "lines", "units", "revenue")


def sliding_sales_windows(spark: SparkSession, folder: str) -> DataFrame:
    rows = aggregates.sliding_store_windows(sales_rows(spark, _sales_source(spark, folder)))
    return _changelog_result(spark, rows, "sliding_windows", ["store_id", "window_start"])


def stream_store_totals(spark: SparkSession, folder: str) -> DataFrame:
    rows = aggregates.store_totals(sales_rows(spark, _sales_source(spark, folder)))
    return _changelog_result(spark, rows, "store_totals", ["store_id"])


def _merged_mart(spark: SparkSession, rows: DataFrame, job: str, schema, keys: list[str],
                 partition_col: str) -> DataFrame:
    base = run_dir(spark, job)
    table = _table_name(job)
    tables.create_table(spark, table, schema, partitioned_by=partition_col, location=f"{base}/table")
    stream_jobs.run_to_end(stream_jobs.start_partition_merge(
        rows, table, keys, partition_col, checkpoint=f"{base}/checkpoint",
        trigger="available_now"))
    return spark.table(table)


def stream_latest_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Keep an inventory mart current from the stock-update stream.

    The mart is partitioned by a hash of the store id: as a partition value, an empty
    id would read back as NULL."""
    rows = (aggregates.latest_stock(inventory_rows(spark, _inventory_source(spark, folder)))
            .withColumn("store_part", F.pmod(F.hash("store_id"), F.lit(64))))
    mart = _merged_mart(spark, rows, "stream_stock_mart", jobs.STREAM_STOCK_MART_TABLE,
                        ["store_id", "product"], "store_part")
    return mart.select("store_id", "product", "stock_level", "as_of")


def stream_sales_to_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the day-partitioned detailed mart current from the sales stream."""
    rows = aggregates.detail_mart_updates(sales_rows(spark, _sales_source(spark, folder)))
    keys = ["store_id", "sale_date", "product_id", "product_name", "category"]
    mart = _merged_mart(spark, rows, "stream_mart", jobs.DETAIL_MART_TABLE, keys, "sale_date")
    return mart.select(*schemas.DETAIL_MART_COLUMNS)


def live_stock_position(spark: SparkSession, folder: str) -> DataFrame:
    """Follow both topics to their end and return the stock on hand that they leave."""
    from posmart.streaming import position
    base = run_dir(spark, "stock_position")
    sales = topics.read_event_stream(spark, _sales_source(spark, folder))
    stream_jobs.run_to_end(position.start_sale_changes(sales, f"{base}/changes", f"{base}/sales_checkpoint", "available_now"))
    updates = inventory_rows(spark, _inventory_source(spark, folder))
    stream_jobs.run_to_end(position.start_positions(spark, f"{base}/changes", updates, f"{base}/positions", f"{base}/checkpoint", "available_now"))
    return read_changelog(spark, f"{base}/positions", ["store_id", "product"], position.POSITION)


def customer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    rows = aggregates.customer_sessions(sales_rows(spark, _sales_source(spark, folder)))
    out, ckpt = _stream_paths(spark, "customer_sessions")
    stream_jobs.run_to_end(stream_jobs.start_snapshot(rows, out, ckpt, trigger="available_now"))
    return read_output(spark, out, rows.schema)


def watermarked_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    rows = aggregates.watermarked_hourly_sales(sales_rows(spark, _sales_source(spark, folder)))
    out, ckpt = _stream_paths(spark, "watermarked_hourly")
    stream_jobs.run_to_end(stream_jobs.start_append(rows, out, ckpt, trigger="available_now"))
    return read_output(spark, out, rows.schema)


def stream_dedup_sales(spark: SparkSession, folder: str) -> DataFrame:
    rows = state.first_arrivals(sales_rows(spark, _sales_source(spark, folder),
                                           keep=("timestamp", "partition", "offset")))
    out, ckpt = _stream_paths(spark, "stream_dedup")
    stream_jobs.run_to_end(stream_jobs.start_append(rows, out, ckpt, trigger="available_now"))
    return read_output(spark, out, rows.schema).select(*schemas.RAW_COLUMNS)


def low_stock_alerts(spark: SparkSession, folder: str, threshold: int = 20) -> DataFrame:
    rows = state.low_stock_alerts(inventory_rows(spark, _inventory_source(spark, folder)), threshold)
    out, ckpt = _stream_paths(spark, "low_stock_alerts")
    stream_jobs.run_to_end(stream_jobs.start_append(rows, out, ckpt, trigger="available_now"))
    return read_output(spark, out, rows.schema)


# --- planning ----------------------------------------------------------------------------

def customer_product_recommendations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    from posmart.operators.recommend import recommend_products
    columns = ["customer_id", "product_id", "quantity"]
    return recommend_products(_raw(spark, folder).select(*columns).unionByName(_load(spark, folder, "checkout_lines").select(*columns)), k)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from posmart.operators.forecast import demand_forecast as forecast
    return forecast(_raw(spark, folder))


def store_segments(spark: SparkSession, folder: str) -> DataFrame:
    from posmart.operators.segments import store_segments as segments
    return segments(_raw(spark, folder))
