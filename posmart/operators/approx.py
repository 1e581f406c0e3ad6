"""Sketch-based reports for very large inputs.

Distinct counts use HyperLogLog++ and quantiles use Greenwald-Khanna
summaries; both are mergeable aggregation buffers, so they combine map-side
and shuffle a fixed-size sketch per group instead of the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posmart.functions.times import sale_date

# Relative standard deviation of the distinct-count sketch (about 16K registers).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    rows = raw.withColumn("sale_date", sale_date("event_time")) \
        .where(F.col("store_id").isNotNull() & F.col("customer_id").isNotNull()
               & F.col("sale_date").isNotNull())
    return (rows.groupBy("store_id", "sale_date")
            .agg(F.greatest(F.approx_count_distinct("customer_id", rsd), F.lit(1))
                 .cast("bigint").alias("approx_customers")))


def approx_line_value_quantiles(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = raw.where(F.col("store_id").isNotNull() & F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("store_id", "lines", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_products(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Product names holding at least ``share`` of all sale lines.

    Counting per name is one partially aggregated group-by whose output is one
    row per distinct name, so the counts are exact at no extra cost over a
    sketch; the threshold uses the grand total as a scalar subquery.
    """
    rows = raw.where(F.col("product_name").isNotNull())
    counts = rows.groupBy("product_name").agg(F.count(F.lit(1)).alias("approx_lines"))
    n = rows.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_lines") >= F.lit(share) * n)
