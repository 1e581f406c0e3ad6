"""Daily demand forecast per store and product.

A seasonal-mean forecast: for every store and product name, the expected units
on a future day are the mean net units sold on the same weekday over the last
``weeks`` whole weeks (days without sales count as zero).  A series without a sale in
that time takes its mean over the whole history instead.  It needs one grouped pass over
the history and a 14-row expansion per series, so it scales with the number of series,
never with a single series' rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posmart.functions.times import iso_weekday, sale_date


def demand_forecast(raw: DataFrame, horizon: int = 14, weeks: int = 4,
                    last_day: dt.date | None = None) -> DataFrame:
    """Forecast units for the ``horizon`` days after ``last_day``.

    ``last_day`` defaults to the last UTC sale date with at least a hundredth of the mean
    day's lines, so that a stray date far off doesn't move the forecast.  Returns
    ``store_id``, ``product``, ``forecast_date``, ``weekday``, ``forecast_units`` and
    ``history_units`` (units in the last ``weeks`` weeks) for every store and product.
    """
    rows = (raw.withColumn("sale_date", sale_date("event_time"))
            .where(F.col("store_id").isNotNull() & F.col("product_name").isNotNull()
                   & F.col("sale_date").isNotNull() & F.col("quantity").isNotNull()))
    daily = rows.groupBy("sale_date").agg(F.count("*").alias("_n"))
    end = (F.lit(last_day) if last_day is not None
           else daily.join(daily.agg(F.avg("_n").alias("_mean")), F.col("_n") >= F.col("_mean") / 100).agg(F.max("sale_date")).scalar())
    first = daily.agg(F.min("sale_date")).scalar()
    dated = rows.select("store_id", F.col("product_name").alias("product"), "sale_date", "quantity",
                        end.alias("_end"), first.alias("_first"))
    recent = F.col("sale_date").between(F.date_sub("_end", 7 * weeks - 1), F.col("_end"))
    past = F.when(F.col("sale_date") <= F.col("_end"), F.col("quantity"))
    per_day = (dated.groupBy("store_id", "product", iso_weekday("sale_date").alias("weekday"))
               .agg(F.sum(F.when(recent, F.col("quantity"))).alias("_units"), F.sum(past).alias("_all"),
                    F.max((F.datediff("_end", "_first") + 7) / 7.0).alias("_weeks")))
    series = per_day.groupBy("store_id", "product").agg(
        F.map_from_entries(F.collect_list(F.struct("weekday", F.struct("_units", "_all")))).alias("_by_weekday"),
        F.sum("_units").cast("bigint").alias("_recent"), F.max("_weeks").alias("_weeks"))
    days = F.sequence(F.date_add(end, 1), F.date_add(end, horizon))
    future = series.select("store_id", "product", "_recent", "_weeks", "_by_weekday",
                           F.explode(days).alias("forecast_date"))
    weekday = iso_weekday("forecast_date")
    sold = F.element_at(F.col("_by_weekday"), weekday)
    units = F.when(F.col("_recent").isNotNull(), F.coalesce(sold["_units"], F.lit(0)) / F.lit(float(weeks))).otherwise(
        F.coalesce(sold["_all"], F.lit(0)) / F.greatest(F.col("_weeks"), F.lit(1.0)))
    return future.select("store_id", "product", "forecast_date", weekday.cast("int").alias("weekday"),
                         units.cast("double").alias("forecast_units"),
                         F.coalesce("_recent", F.lit(0)).cast("bigint").alias("history_units"))
