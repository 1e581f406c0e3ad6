"""Inventory reports from the stock-update feed.

A valid update names a store, a product, a level and a parseable event time.
Per store and product, updates are ordered by event time, then broker time,
partition and offset, so late deliveries fall into place and identical
resends count as separate updates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posmart.config import shared_dir
from posmart.functions.money import money_sum
from posmart.functions.times import hours_between, month_start, sale_date
from posmart.operators.runs import run_segments, running, with_previous

UPDATE_ORDER = ["event_time", "broker_time", "partition", "offset"]
PAIR = ["store_id", "product"]


def valid_updates(updates: DataFrame) -> DataFrame:
    """Parsed stock updates with every field the inventory reports need."""
    return updates.where(F.col("store_id").isNotNull() & F.col("product").isNotNull()
                         & F.col("new_stock_level").isNotNull() & F.col("event_time").isNotNull())


def _order_key() -> F.Column:
    return F.struct(*[F.col(c) for c in UPDATE_ORDER])


def latest_stock_level(updates: DataFrame) -> DataFrame:
    """Current level per store and product: the level of its last update.

    ``max_by`` is an ordinary aggregate, so it combines map-side and a busy store
    never gathers its updates in one task.
    """
    return (valid_updates(updates).groupBy(*PAIR)
            .agg(F.max_by(F.struct("new_stock_level", "event_time"), _order_key()).alias("_last"))
            .select(*PAIR, F.col("_last.new_stock_level").alias("stock_level"),
                    F.col("_last.event_time").alias("as_of")))


def stock_levels_as_of(updates: DataFrame, at: dt.datetime) -> DataFrame:
    """Level per store and product as it stood at instant ``at`` (UTC if it has no zone)."""
    at = at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
    return latest_stock_level(updates.where(F.col("event_time") <= F.lit(at)))


def daily_stock_summary(updates: DataFrame) -> DataFrame:
    """Per store, product and UTC day: update count, low, high and closing level."""
    return (valid_updates(updates)
            .groupBy(*PAIR, sale_date("event_time").alias("stock_date"))
            .agg(F.count(F.lit(1)).alias("updates"),
                 F.min("new_stock_level").alias("min_level"),
                 F.max("new_stock_level").alias("max_level"),
                 F.max_by("new_stock_level", _order_key()).alias("closing_level")))


def stock_out_periods(updates: DataFrame) -> DataFrame:
    """Maximal runs of updates at level 0 or below, ended by the next positive update."""
    rows = valid_updates(updates).withColumn("_out", F.col("new_stock_level") <= 0)
    runs = run_segments(rows, keys=PAIR, order=UPDATE_ORDER, value="_out")
    return (runs.where(F.col("_out"))
            .select(*PAIR, F.col("first_time").alias("start_time"),
                    F.col("next_time").alias("end_time"),
                    F.col("rows").alias("zero_updates")))


def restock_events(updates: DataFrame) -> DataFrame:
    """Updates whose level rose above the previous update of the same pair."""
    rows = with_previous(valid_updates(updates).select(*PAIR, *UPDATE_ORDER, "new_stock_level"),
                         keys=PAIR, order=UPDATE_ORDER, carry=["new_stock_level"])
    return (rows.where(F.col("new_stock_level") > F.col("prev_new_stock_level"))
            .select(*PAIR, "event_time",
                    F.col("prev_new_stock_level").alias("previous_level"),
                    F.col("new_stock_level").alias("new_level"),
                    (F.col("new_stock_level") - F.col("prev_new_stock_level")).alias("added")))


def inventory_update_gaps(updates: DataFrame, hours: float = 6.0) -> DataFrame:
    """Stretches longer than ``hours`` in which a store sent no stock update.

    Consecutive distinct update times closer than ``hours`` always share a time
    bucket of that width or sit in neighbouring buckets, so only each bucket's
    first and last time matter: the ordered pass runs over two times per store
    and bucket instead of over every update of a busy store.
    """
    width = max(1, int(hours * 3_600_000_000))
    times = updates.where(F.col("store_id").isNotNull() & F.col("event_time").isNotNull())
    buckets = (times.groupBy("store_id",
                             F.floor(F.unix_micros("event_time") / F.lit(width)).alias("_b"))
               .agg(F.min("event_time").alias("_lo"), F.max("event_time").alias("_hi")))
    edges = (buckets.select("store_id", F.col("_lo").alias("event_time"))
             .unionByName(buckets.select("store_id", F.col("_hi").alias("event_time")))
             .distinct())
    pairs = with_previous(edges, keys=["store_id"], order=["event_time"], carry=["event_time"])
    gap = hours_between("event_time", "prev_event_time")
    return (pairs.where(F.col("prev_event_time").isNotNull() & (gap > F.lit(hours)))
            .select("store_id", F.col("prev_event_time").alias("gap_start"),
                    F.col("event_time").alias("gap_end"), gap.alias("gap_hours")))


def days_of_cover(stock: DataFrame, sales: DataFrame, as_of: dt.date, window_days: int = 28) -> DataFrame:
    """Latest level divided by the average daily net units of the last ``window_days``."""
    start = as_of - dt.timedelta(days=window_days)
    recent = (sales.where(F.col("store_id").isNotNull() & F.col("product_name").isNotNull()
                          & F.col("quantity").isNotNull() & F.col("event_time").isNotNull())
              .where((F.col("event_time") >= F.lit(start).cast("timestamp"))
                     & (F.col("event_time") < F.lit(as_of).cast("timestamp")))
              .groupBy("store_id", F.col("product_name").alias("product"))
              .agg(F.sum("quantity").alias("_units")))
    joined = stock.join(recent, PAIR, "left")
    avg = (F.coalesce(F.col("_units"), F.lit(0)) / F.lit(float(window_days)))
    return (joined.select(*PAIR, "stock_level", avg.alias("avg_daily_units"))
            .withColumn("days_of_cover",
                        F.when(F.col("avg_daily_units") > 0,
                               F.col("stock_level") / F.col("avg_daily_units"))))


def inventory_turnover(updates: DataFrame, sales: DataFrame) -> DataFrame:
    """Monthly units sold divided by the month's average reported level."""
    sold = (sales.where(F.col("store_id").isNotNull() & F.col("product_name").isNotNull()
                        & F.col("quantity").isNotNull() & F.col("event_time").isNotNull())
            .groupBy("store_id", F.col("product_name").alias("product"),
                     month_start("event_time").alias("month"))
            .agg(F.sum("quantity").cast("bigint").alias("units_sold")))
    levels = (valid_updates(updates)
              .groupBy(*PAIR, month_start("event_time").alias("month"))
              .agg(F.avg("new_stock_level").alias("avg_level")))
    return (sold.join(levels, [*PAIR, "month"])
            .select(*PAIR, "month", "units_sold", "avg_level",
                    F.when(F.col("avg_level") != 0, F.col("units_sold") / F.col("avg_level"))
                    .alias("turnover")))


def stock_vs_sales_reconciliation(updates: DataFrame, sales: DataFrame) -> DataFrame:
    """Falls in reported stock beside units sold, per store, product and day.

    ``stock_fall`` sums the drops between consecutive valid updates of the day
    (a drop is a previous level minus a lower new level), ``restocked`` sums the
    rises; ``units_sold`` is the net quantity sold that day.  ``shrinkage`` is the
    fall the sales do not explain: ``stock_fall - units_sold - restocked`` would
    double count, so it is ``stock_fall - units_sold`` when positive, else 0, and
    ``sales_without_fall`` flags days where units sold exceed the observed fall.
    """
    rows = with_previous(valid_updates(updates).select(*PAIR, *UPDATE_ORDER, "new_stock_level"),
                         keys=PAIR, order=UPDATE_ORDER, carry=["new_stock_level"])
    change = F.col("new_stock_level") - F.col("prev_new_stock_level")
    stock = (rows.groupBy(*PAIR, sale_date("event_time").alias("day"))
             .agg(F.count(F.lit(1)).alias("updates"),
                  F.sum(F.when(change < 0, -change).otherwise(0)).cast("bigint").alias("stock_fall"),
                  F.sum(F.when(change > 0, change).otherwise(0)).cast("bigint").alias("restocked")))
    sold = (sales.where(F.col("store_id").isNotNull() & F.col("product_name").isNotNull()
                        & F.col("event_time").isNotNull())
            .groupBy("store_id", F.col("product_name").alias("product"),
                     sale_date("event_time").alias("day"))
            .agg(F.sum("quantity").cast("bigint").alias("units_sold"),
                 money_sum("total_amount").alias("revenue")))
    joined = stock.join(sold, [*PAIR, "day"], "full_outer")
    fall = F.coalesce(F.col("stock_fall"), F.lit(0))
    units = F.coalesce(F.col("units_sold"), F.lit(0))
    return joined.select(
        *PAIR, "day",
        F.coalesce(F.col("updates"), F.lit(0)).alias("updates"),
        fall.alias("stock_fall"),
        F.coalesce(F.col("restocked"), F.lit(0)).alias("restocked"),
        units.alias("units_sold"),
        F.col("revenue"),
        F.greatest(fall - units, F.lit(0)).alias("shrinkage"),
        (units > fall).alias("sales_without_fall"),
    )


def stock_snapshot_history(updates: DataFrame, end: dt.date | None = None) -> DataFrame:
    """Dense daily stock per store and product, from its first update day to ``end``.

    Each day carries the closing level of its last update, or of the latest earlier
    day when the pair sent no update that day (``updated`` tells which).  ``end``
    defaults to the last update day of the whole feed.  The day grid is generated
    per pair and the carry-forward is a window per pair over days, so its size per
    task is bounded by the days in the span, not by a busy store's updates.
    """
    daily = daily_stock_summary(updates).select(*PAIR, "stock_date", "closing_level")
    last_day = F.lit(end) if end is not None else daily.agg(F.max("stock_date")).scalar()
    grid = (daily.groupBy(*PAIR).agg(F.min("stock_date").alias("_first"))
            .select(*PAIR, F.explode(F.sequence("_first", last_day)).alias("stock_date")))
    dense = grid.join(daily, [*PAIR, "stock_date"], "left")
    w = (Window.partitionBy(*PAIR).orderBy("stock_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return dense.select(*PAIR, "stock_date",
                        F.last("closing_level", ignorenulls=True).over(w).alias("stock_level"),
                        F.col("closing_level").isNotNull().alias("updated"))


def slow_moving_stock(stock: DataFrame, sales: DataFrame, as_of: dt.date, days: int = 14) -> DataFrame:
    """Store products holding stock that sold nothing in the ``days`` before ``as_of``.

    ``stock`` is :func:`latest_stock_level` output; ``sales`` are parsed sales.  The
    last sale per store and product name before ``as_of`` is one partially
    aggregated ``max``; it is joined to the (one row per pair) stock table.
    ``last_sale`` is NULL for a product never sold at that store.
    """
    cutoff = F.lit(as_of).cast("timestamp")
    last = (sales.where(F.col("store_id").isNotNull() & F.col("product_name").isNotNull()
                        & (F.col("event_time") < cutoff) & (F.col("quantity") > 0))
            .groupBy("store_id", F.col("product_name").alias("product"))
            .agg(F.max("event_time").alias("last_sale")))
    joined = stock.where(F.col("stock_level") > 0).join(last, PAIR, "left")
    idle = F.date_diff(F.lit(as_of), F.to_date("last_sale"))
    return (joined.where(F.col("last_sale").isNull()
                         | (F.col("last_sale") < F.lit(as_of - dt.timedelta(days=days)).cast("timestamp")))
            .select(*PAIR, "stock_level", F.col("as_of").alias("level_as_of"), "last_sale",
                    idle.alias("days_since_sale")))


def units_by_moment(sales: DataFrame) -> DataFrame:
    """Net units per store, product and event time, over sales that name all of them."""
    return (sales.where(F.col("store_id").isNotNull() & F.col("product_name").isNotNull()
                        & F.col("quantity").isNotNull() & F.col("event_time").isNotNull())
            .groupBy("store_id", F.col("product_name").alias("product"), "event_time")
            .agg(F.sum("quantity").cast("bigint").alias("units")))


def lost_sales_in_stock_outs(periods: DataFrame, sales: DataFrame, days: int = 7) -> DataFrame:
    """Units each store probably failed to sell while a product was out of stock.

    ``periods`` is :func:`stock_out_periods` output.  The units sold in the ``days`` before a
    period are the difference of two running totals, at its start and at the start of the
    window: both moments are sorted in among the sales, so no period is paired with its sales.
    """
    shared_dir(periods.sparkSession)
    starts = periods.groupBy(*PAIR, "start_time", "end_time").count().checkpoint()
    moments = starts.select(*PAIR, "start_time").distinct()
    window = F.make_dt_interval(F.lit(days))
    probes = moments.select(*PAIR, "start_time", F.explode(F.array(
        F.struct(F.col("start_time").alias("event_time"), F.lit(1).alias("sign")),
        F.struct((F.col("start_time") - window).alias("event_time"), F.lit(-1).alias("sign")))).alias("p")).select(*PAIR, "start_time", "p.*")
    sold = units_by_moment(sales.join(moments.select("store_id", F.col("product").alias("product_name")).distinct(),
                                      ["store_id", "product_name"], "left_semi"))
    # At one moment the probe comes first: the total then holds what was sold before it.
    both = (probes.withColumn("_sale", F.lit(0)).withColumn("units", F.lit(0).cast("long"))
            .unionByName(sold.withColumn("_sale", F.lit(1)), allowMissingColumns=True))
    prior = (running(both, PAIR, ["event_time", "_sale"], "units", "sum").where("_sale = 0")
             .groupBy(*PAIR, "start_time").agg(F.sum(F.col("so_far") * F.col("sign")).alias("prior_units")))
    hours = hours_between("end_time", "start_time")
    return (starts.join(prior, [*PAIR, "start_time"]).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "count")))
            .select(*PAIR, "start_time", "end_time", "prior_units", hours.alias("hours_out"),
                    (F.greatest("prior_units", F.lit(0)) * hours / (days * 24)).alias("lost_units")))
