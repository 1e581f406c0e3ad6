"""Streaming aggregates over parsed sales and stock updates.

Without a watermark no event is ever too late: the state keeps every window
(or store) open and each micro-batch re-emits the groups it changed, which the
changelog sink upserts.  The watermarked variant bounds state instead and
emits each window once, after the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posmart.functions.money import cents
from posmart.operators.inventory import UPDATE_ORDER, valid_updates


def _revenue() -> F.Column:
    return F.sum(cents("total_amount")).cast("double").alias("revenue")


def hourly_store_windows(sales: DataFrame) -> DataFrame:
    """Lines, units and revenue per store in one-hour tumbling event-time windows."""
    rows = sales.where(F.col("store_id").isNotNull() & F.col("event_time").isNotNull())
    return (rows.groupBy("store_id", F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("units"), _revenue())
            .select("store_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "lines", "units", "revenue"))


def sliding_store_windows(sales: DataFrame, length: str = "30 minutes",
                          slide: str = "10 minutes") -> DataFrame:
    rows = sales.where(F.col("store_id").isNotNull() & F.col("event_time").isNotNull())
    return (rows.groupBy("store_id", F.window("event_time", length, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("lines"), _revenue())
            .select("store_id", F.col("w.start").alias("window_start"), "lines", "revenue"))


def watermarked_hourly_sales(sales: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly store windows emitted once, after the watermark passes the window end;
    events later than the watermark are dropped, which keeps state bounded."""
    rows = (sales.where(F.col("store_id").isNotNull() & F.col("event_time").isNotNull())
            .withWatermark("event_time", delay))
    return (rows.groupBy("store_id", F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("units"), _revenue())
            .select("store_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "lines", "units", "revenue"))


def store_totals(sales: DataFrame) -> DataFrame:
    """Running lines, units, revenue and latest event time per store (NULL is a store)."""
    return (sales.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("units"), _revenue(),
                 F.max("event_time").alias("last_event_time")))


def latest_stock(updates: DataFrame) -> DataFrame:
    """Current level per store and product; an older event time never wins."""
    order = F.struct(*[F.col(c) for c in UPDATE_ORDER])
    return (valid_updates(updates).groupBy("store_id", "product")
            .agg(F.max_by(F.struct("new_stock_level", "event_time"), order).alias("_last"))
            .select("store_id", "product", F.col("_last.new_stock_level").alias("stock_level"),
                    F.col("_last.event_time").alias("as_of")))


def detail_mart_updates(sales: DataFrame) -> DataFrame:
    """The detailed mart as a running aggregate (late events reach their own day)."""
    return (sales.groupBy("store_id", F.to_date("event_time").alias("sale_date"),
                          "product_id", "product_name", "category")
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.sum(cents("total_amount")).cast("double").alias("total_sales"),
                 F.count(F.lit(1)).alias("transaction_count")))


# Purchases exactly this far apart still share a session.
SESSION_GAP = "30 minutes"


def customer_sessions(sales: DataFrame, lateness: str | None = None) -> DataFrame:
    """Shopping sessions per customer: purchases at most 30 minutes apart.

    Without ``lateness`` no event is ever dropped, which needs complete output
    mode (every session stays in state).  With ``lateness`` (e.g. ``"2 hours"``)
    a watermark closes sessions, bounds the state and allows append output.
    """
    rows = sales.where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    if lateness:
        rows = rows.withWatermark("event_time", lateness)
    return (rows.groupBy("customer_id", F.session_window("event_time", SESSION_GAP).alias("s"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.size(F.collect_set("store_id")).cast("bigint").alias("stores"), _revenue())
            .select("customer_id", F.col("s.start").alias("session_start"),
                    F.col("s.end").alias("session_end"),
                    "lines", "stores", "revenue"))
