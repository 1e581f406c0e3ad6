"""Product and price reports: line-total checks, price outliers and history,
and product names shared by several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posmart.functions.money import cents, line_total
from posmart.operators.runs import run_segments


def line_total_check(raw: DataFrame) -> DataFrame:
    """Lines whose total differs from quantity times unit price in cents."""
    rows = raw.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
                     & F.col("total_amount").isNotNull())
    expected = line_total("quantity", "unit_price")
    total = cents("total_amount")
    return (rows.select("transaction_id", "store_id", "event_time", "quantity",
                        cents("unit_price").alias("_price"), total.alias("_total"),
                        expected.alias("_expected"))
            .where(F.col("_total") != F.col("_expected"))
            .select("transaction_id", "store_id", "event_time", "quantity",
                    F.col("_price").cast("double").alias("unit_price"),
                    F.col("_total").cast("double").alias("total_amount"),
                    F.col("_expected").cast("double").alias("expected_total"),
                    (F.col("_total") - F.col("_expected")).cast("double").alias("diff")))


def price_outliers(raw: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Lines priced more than ``tolerance`` times the product's median away from it.

    The exact median per product is an aggregate that keeps one count per
    distinct price, so its memory follows the number of prices, not of lines.
    The per-product medians are joined back to the lines; adaptive execution
    broadcasts them when their measured size allows and splits a hot product's
    partition otherwise.
    """
    rows = raw.where(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
    medians = rows.groupBy("product_id").agg(
        F.percentile("unit_price", 0.5).alias("median_price"))
    joined = rows.join(medians, "product_id")
    off = F.abs(F.col("unit_price") - F.col("median_price")) > F.lit(tolerance) * F.col("median_price")
    return (joined.where(off)
            .select("transaction_id", "store_id", "product_id", "event_time", "unit_price",
                    "median_price",
                    (F.try_divide("unit_price", "median_price") - 1).alias("deviation")))


def price_history_by_product(raw: DataFrame) -> DataFrame:
    """Periods of constant unit price per product, in event-time order.

    Within one product, lines at the same instant with different prices are
    ordered by price.
    """
    rows = raw.where(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull()
                     & F.col("event_time").isNotNull()) \
        .select("product_id", "event_time", "unit_price")
    runs = run_segments(rows, keys=["product_id"], order=["event_time", "unit_price"],
                        value="unit_price")
    return runs.select("product_id", F.col("first_time").alias("first_seen"), "unit_price",
                       F.col("last_time").alias("last_seen"), F.col("rows").alias("lines"))


def product_name_conflicts(raw: DataFrame) -> DataFrame:
    """Product names used by two or more product ids."""
    rows = raw.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
    return (rows.groupBy("product_name")
            .agg(F.sort_array(F.collect_set("product_id")).alias("product_ids"),
                 F.count(F.lit(1)).alias("lines"))
            .withColumn("n_ids", F.size("product_ids").cast("bigint"))
            .where(F.col("n_ids") >= 2)
            .select("product_name", "product_ids", "n_ids", "lines"))


# Check SQL (DuckDB dialect) stating what each product report returns.
LINE_TOTAL_CHECK_SQL = """
WITH r AS (
  SELECT transaction_id, store_id, event_time, quantity,
         CAST(unit_price AS DECIMAL(18,2)) AS p, CAST(total_amount AS DECIMAL(18,2)) AS t
  FROM pos_transactions
  WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL),
e AS (SELECT *, ROUND(CAST(quantity AS DECIMAL(12,0)) * p, 2) AS x FROM r)
SELECT transaction_id, store_id, event_time, quantity, CAST(p AS DOUBLE) AS unit_price,
       CAST(t AS DOUBLE) AS total_amount, CAST(x AS DOUBLE) AS expected_total,
       CAST(t - x AS DOUBLE) AS diff
FROM e WHERE t <> x
"""

PRICE_OUTLIERS_SQL = """
WITH r AS (SELECT * FROM pos_transactions WHERE product_id IS NOT NULL AND unit_price IS NOT NULL),
m AS (SELECT product_id, quantile_cont(unit_price, 0.5) AS median_price FROM r GROUP BY product_id)
SELECT transaction_id, store_id, r.product_id, event_time, unit_price, median_price,
       unit_price / median_price - 1 AS deviation
FROM r JOIN m ON r.product_id = m.product_id
WHERE abs(unit_price - median_price) > 0.5 * median_price
"""

PRICE_HISTORY_BY_PRODUCT_SQL = """
WITH r AS (
  SELECT product_id, event_time, unit_price FROM pos_transactions
  WHERE product_id IS NOT NULL AND unit_price IS NOT NULL AND event_time IS NOT NULL),
o AS (
  SELECT *, CASE WHEN lag(unit_price) OVER w IS NULL OR lag(unit_price) OVER w <> unit_price
            THEN 1 ELSE 0 END AS new_run
  FROM r WINDOW w AS (PARTITION BY product_id ORDER BY event_time, unit_price)),
g AS (
  SELECT *, SUM(new_run) OVER (PARTITION BY product_id ORDER BY event_time, unit_price
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM o)
SELECT product_id, MIN(event_time) AS first_seen, ANY_VALUE(unit_price) AS unit_price,
       MAX(event_time) AS last_seen, COUNT(*) AS lines
FROM g GROUP BY product_id, run
"""

PRODUCT_NAME_CONFLICTS_SQL = """
SELECT product_name, list_sort(list_distinct(list(product_id))) AS product_ids,
       COUNT(DISTINCT product_id) AS n_ids, COUNT(*) AS lines
FROM pos_transactions
WHERE product_id IS NOT NULL AND product_name IS NOT NULL
GROUP BY product_name
HAVING COUNT(DISTINCT product_id) >= 2
"""
