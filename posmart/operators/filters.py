"""Row filters: recent raw events and the dashboard's date and store controls."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def recent_events(raw: DataFrame, as_of: dt.date | None = None, days: int = 1,
                  day_column: str | None = None) -> DataFrame:
    """Events strictly after 00:00 UTC of ``as_of`` minus ``days`` (no upper bound).

    When the raw table is partitioned by event day, ``day_column`` names that
    column and the same bound is applied to it so whole day partitions are
    pruned before any file is opened.
    """
    start = (F.date_sub(F.current_date(), days) if as_of is None
             else F.lit(as_of - dt.timedelta(days=days)))
    out = raw.where(F.col("event_time") > start.cast("timestamp"))
    if day_column:
        out = out.where(F.col(day_column) >= start)
    return out


def filter_date_range(mart: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                      column: str = "sale_date") -> DataFrame:
    """Inclusive, optional date bounds; rows without a date drop out under a bound."""
    if start is not None:
        mart = mart.where(F.col(column) >= F.lit(start))
    if end is not None:
        mart = mart.where(F.col(column) <= F.lit(end))
    return mart


def filter_stores(mart: DataFrame, store_ids: Sequence[str] | None = None) -> DataFrame:
    """Keep the listed stores (exact text); ``None`` keeps all."""
    if store_ids is None:
        return mart
    return mart.where(F.col("store_id").isin(list(store_ids)))


def dashboard_filter(mart: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                     stores: Sequence[str] | None = None) -> DataFrame:
    return filter_stores(filter_date_range(mart, start, end), stores)


# Check SQL (DuckDB dialect) for recent raw events with the default ``as_of`` (today, UTC).
RECENT_RAW_EVENTS_SQL = """
SELECT * FROM pos_transactions
WHERE event_time > timezone('UTC', CAST(CAST(timezone('UTC', now()) AS DATE) - 1 AS TIMESTAMP))
"""
