"""Customer reports: purchase history, RFM scores, new versus returning, cohorts.

Customer-level work is keyed by ``customer_id``; each report first reduces raw
rows to one row per customer (or per customer and day/month) with a partially
aggregated group-by, so no customer's raw rows are ever gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posmart.config import shared_dir
from posmart.functions.money import money_sum
from posmart.functions.times import hours_between, month_start, sale_date
from posmart.operators.runs import running
from posmart.operators.util import count_strictly_before


def _known(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())


def customer_purchase_summary(raw: DataFrame) -> DataFrame:
    return (_known(raw).groupBy("customer_id")
            .agg(F.min("event_time").alias("first_purchase"),
                 F.max("event_time").alias("last_purchase"),
                 F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("transaction_id").alias("transactions"),
                 money_sum("total_amount").alias("revenue"),
                 F.countDistinct("store_id").alias("stores")))


def customer_rfm_segments(raw: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency and spend quintile scores per customer.

    A score is ``1 + floor(5 * b / n)`` with ``b`` the number of customers strictly
    worse on the metric and ``n`` the number of customers; ties share a score.
    """
    rows = _known(raw).withColumn("_d", sale_date("event_time"))
    per = (rows.groupBy("customer_id")
           .agg(F.max("_d").alias("_last"),
                F.countDistinct("_d").alias("frequency"),
                money_sum("total_amount").alias("monetary")))
    as_of_col = (F.lit(as_of) if as_of is not None
                 else F.date_add(rows.agg(F.max("_d")).scalar(), 1))
    per = per.withColumn("recency_days", F.date_diff(as_of_col, F.col("_last")).cast("int"))
    # The per-customer table feeds three rankings and the output; it is written
    # once to the shared checkpoint folder so the raw table is aggregated once.
    shared_dir(raw.sparkSession)
    per = per.checkpoint(eager=True)
    n = per.agg(F.count(F.lit(1))).scalar()

    def score(col: str, worse_is_larger: bool) -> DataFrame:
        # Customers strictly worse come first in this order, so the count of rows
        # before a value is the number of customers strictly worse than it.
        return count_strictly_before(per.select(col), col, descending=worse_is_larger)

    r = score("recency_days", True).withColumnRenamed("_before", "_rb")
    f = score("frequency", False).withColumnRenamed("_before", "_fb")
    m = score("monetary", False).withColumnRenamed("_before", "_mb")
    out = (per.join(r, ["recency_days"], "left")
           .join(f, ["frequency"], "left")
           .join(m, per["monetary"].eqNullSafe(m["monetary"]), "left")
           .drop(m["monetary"]))

    def to_score(b: str) -> F.Column:
        return (F.floor(F.col(b) * 5 / n) + 1).cast("int")

    return out.select("customer_id", "recency_days", F.col("frequency").cast("bigint"),
                      "monetary", to_score("_rb").alias("r_score"),
                      to_score("_fb").alias("f_score"), to_score("_mb").alias("m_score"))


def new_vs_returning_customers(raw: DataFrame) -> DataFrame:
    """Per day: purchasing customers, first-time ones and returning ones."""
    days = _known(raw).select("customer_id", sale_date("event_time").alias("sale_date")).distinct()
    first = days.groupBy("customer_id").agg(F.min("sale_date").alias("_first"))
    marked = days.join(first, "customer_id")
    out = marked.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("sale_date") == F.col("_first"), 1)).alias("new_customers"))
    return out.select("sale_date", "customers", "new_customers",
                      (F.col("customers") - F.col("new_customers")).alias("returning"))


def cohort_retention(raw: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort buying in each later month."""
    months = _known(raw).select("customer_id", month_start("event_time").alias("_m")).distinct()
    cohort = months.groupBy("customer_id").agg(F.min("_m").alias("cohort_month"))
    active = (months.join(cohort, "customer_id")
              .groupBy("cohort_month", F.months_between("_m", "cohort_month").cast("int")
                       .alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active")))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "active", "cohort_size",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))




# Check SQL (DuckDB dialect) stating what each customer report returns.
_KNOWN = "FROM pos_transactions WHERE customer_id IS NOT NULL AND event_time IS NOT NULL"
_DAY = "CAST(timezone('UTC', event_time) AS DATE)"

CUSTOMER_PURCHASE_SUMMARY_SQL = f"""
SELECT customer_id, MIN(event_time) AS first_purchase, MAX(event_time) AS last_purchase,
       COUNT(*) AS lines, COUNT(DISTINCT transaction_id) AS transactions,
       CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       COUNT(DISTINCT store_id) AS stores
{_KNOWN}
GROUP BY customer_id
"""

CUSTOMER_RFM_SEGMENTS_SQL = f"""
WITH r AS (SELECT customer_id, {_DAY} AS d, total_amount {_KNOWN}),
c AS (
  SELECT customer_id, CAST((SELECT MAX(d) + 1 FROM r) - MAX(d) AS INTEGER) AS recency_days,
         COUNT(DISTINCT d) AS frequency,
         CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS monetary
  FROM r GROUP BY customer_id),
n AS (SELECT COUNT(*) AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / (SELECT n FROM n)) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / (SELECT n FROM n)) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC NULLS FIRST) - 1) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM c
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, {_DAY} AS sale_date {_KNOWN}),
f AS (SELECT customer_id, MIN(sale_date) AS first_day FROM d GROUP BY customer_id)
SELECT sale_date, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE sale_date = first_day) AS new_customers,
       COUNT(*) - COUNT(*) FILTER (WHERE sale_date = first_day) AS returning
FROM d JOIN f ON d.customer_id = f.customer_id
GROUP BY sale_date
"""

COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id,
                  CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) AS month {_KNOWN}),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM m GROUP BY customer_id),
a AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset,
             COUNT(*) AS active
      FROM m JOIN c ON m.customer_id = c.customer_id GROUP BY ALL),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT a.cohort_month, month_offset, active, cohort_size, active / cohort_size AS retention
FROM a JOIN s ON a.cohort_month = s.cohort_month
"""


def match_returns_to_purchases(raw: DataFrame) -> DataFrame:
    """Every returned line with the customer's latest earlier purchase of the product.

    Only purchases of products that the same customer returned are sorted, by customer,
    product and time together with the returns; the latest purchase time so far is carried
    along, also from one slice of the order to the next, so a hot customer is no hot task.
    """
    pair = ["customer_id", "product_id"]
    named = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("event_time").isNotNull()
    returns = raw.where(F.col("quantity") < 0).select("transaction_id", "store_id", *pair, "quantity", "event_time")
    purchases = (raw.where((F.col("quantity") > 0) & named).select(*pair, "event_time")
                 .join(returns.where(named).select(*pair).distinct(), pair, "left_semi").distinct()
                 .withColumn("_bought", F.col("event_time")).withColumn("_return", F.lit(0)))
    both = returns.where(named).withColumn("_return", F.lit(1)).unionByName(purchases, allowMissingColumns=True)
    matched = running(both, pair, ["event_time", "_return"], "_bought", "max").where("_return = 1")
    out = matched.select(*returns.columns, F.col("so_far").alias("purchase_time"),
                         F.when(F.col("so_far").isNull(), "no_purchase").otherwise("matched").alias("status"))
    out = out.unionByName(returns.where(~named).withColumn("status", F.lit("unidentified")), allowMissingColumns=True)
    return out.select("transaction_id", "store_id", *pair, "quantity", F.col("event_time").alias("return_time"), "status", "purchase_time",
                      (hours_between("event_time", "purchase_time") / 24).alias("days_between"))


MATCH_RETURNS_TO_PURCHASES_SQL = """
SELECT r.transaction_id, r.store_id, r.customer_id, r.product_id, r.quantity, r.event_time AS return_time,
       CASE WHEN r.customer_id IS NULL OR r.product_id IS NULL OR r.event_time IS NULL THEN 'unidentified'
            WHEN p.event_time IS NULL THEN 'no_purchase' ELSE 'matched' END AS status,
       p.event_time AS purchase_time, epoch_us(r.event_time - p.event_time) / 86400000000.0 AS days_between
FROM (SELECT * FROM pos_transactions WHERE quantity < 0) r
ASOF LEFT JOIN (SELECT DISTINCT customer_id, product_id, event_time FROM pos_transactions WHERE quantity > 0) p
ON r.customer_id = p.customer_id AND r.product_id = p.product_id AND r.event_time >= p.event_time
"""
