"""Reports over the daily sales mart: the sample query and the dashboard widgets.

All of them read the (small, pre-aggregated) mart rather than the raw table.
Apply :func:`posmart.operators.filters.dashboard_filter` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posmart.functions.money import money_sum


def daily_revenue_by_store(mart: DataFrame) -> DataFrame:
    """Revenue per store and day, newest day first (NULL days last)."""
    return (mart.groupBy("store_id", "sale_date")
            .agg(money_sum("total_sales").alias("revenue"))
            .orderBy(F.col("sale_date").desc_nulls_last()))


def total_sales(mart: DataFrame) -> DataFrame:
    return mart.agg(money_sum("total_sales").alias("total_sales"))


def total_units(mart: DataFrame) -> DataFrame:
    return mart.agg(F.sum("total_quantity").cast("bigint").alias("total_quantity"))


def total_stores(mart: DataFrame) -> DataFrame:
    """Exact number of distinct stores (not an estimate)."""
    return mart.agg(F.countDistinct("store_id").cast("bigint").alias("store_count"))


def sales_over_time(mart: DataFrame) -> DataFrame:
    return mart.groupBy("sale_date").agg(money_sum("total_sales").alias("total_sales"))


def sales_by_product(mart: DataFrame) -> DataFrame:
    return (mart.groupBy(F.col("product_name").alias("product"))
            .agg(money_sum("total_sales").alias("total_sales")))


def sales_by_store(mart: DataFrame) -> DataFrame:
    return mart.groupBy("store_id").agg(money_sum("total_sales").alias("total_sales"))


def daily_sales_breakdown(mart: DataFrame) -> DataFrame:
    """Units and revenue per day, store and product name."""
    return (mart.groupBy("sale_date", "store_id", F.col("product_name").alias("product"))
            .agg(F.sum("total_quantity").cast("bigint").alias("total_quantity"),
                 money_sum("total_sales").alias("total_sales")))


def sort_rows(df: DataFrame, *keys: str, descending: bool = False) -> DataFrame:
    """Global sort on the given columns."""
    cols = [F.col(k).desc_nulls_last() if descending else F.col(k).asc_nulls_first() for k in keys]
    return df.orderBy(*cols)


# Check SQL (DuckDB dialect) for the sample query and the unfiltered dashboard widgets.
_MONEY = "CAST(SUM(CAST(total_sales AS DECIMAL(18,2))) AS DOUBLE)"

DAILY_REVENUE_BY_STORE_SQL = f"""
SELECT store_id, sale_date, {_MONEY} AS revenue
FROM daily_sales_summary GROUP BY ALL ORDER BY sale_date DESC NULLS LAST
"""
TOTAL_SALES_SQL = f"SELECT {_MONEY} AS total_sales FROM daily_sales_summary"
TOTAL_UNITS_SQL = ("SELECT CAST(SUM(total_quantity) AS BIGINT) AS total_quantity "
                   "FROM daily_sales_summary")
TOTAL_STORES_SQL = "SELECT COUNT(DISTINCT store_id) AS store_count FROM daily_sales_summary"
SALES_OVER_TIME_SQL = f"SELECT sale_date, {_MONEY} AS total_sales FROM daily_sales_summary GROUP BY ALL"
SALES_BY_PRODUCT_SQL = (f"SELECT product_name AS product, {_MONEY} AS total_sales "
                        "FROM daily_sales_summary GROUP BY ALL")
SALES_BY_STORE_SQL = f"SELECT store_id, {_MONEY} AS total_sales FROM daily_sales_summary GROUP BY ALL"
DAILY_SALES_BREAKDOWN_SQL = f"""
SELECT sale_date, store_id, product_name AS product,
       CAST(SUM(total_quantity) AS BIGINT) AS total_quantity, {_MONEY} AS total_sales
FROM daily_sales_summary GROUP BY ALL
"""
