"""Product recommendations for known customers, learned from everyone's purchases."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posmart.config import shared_dir
from posmart.operators.util import count_strictly_before


def _numbered(purchases: DataFrame, column: str) -> DataFrame:
    """Each distinct id with its place in the sorted order, which the model takes as a number."""
    ids = count_strictly_before(purchases.select(column).distinct(), column)
    return ids.select(column, F.col("_before").cast("int").alias(f"_{column}"))


def recommend_products(sales: DataFrame, k: int = 5, factors: int = 16, seed: int = 7) -> DataFrame:
    """``customer_id, rank, product_id, score``: up to ``k`` products that each customer hasn't bought.

    Customers and products get vectors from a matrix factorisation of who bought what, where
    more purchases mean more certainty.  Scoring goes block by block and keeps only the best
    products of a customer.  Asked for is a fixed number more than ``k``; customers who have
    bought so many of those that fewer than ``k`` are left are scored again for more.

    Only sales with a customer, a product and a positive quantity count.
    """
    shared_dir(sales.sparkSession)
    bought = (sales.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("quantity") > 0))
              .groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).cast("float").alias("times")))
    customers, products = _numbered(bought, "customer_id").checkpoint(), _numbered(bought, "product_id").checkpoint()
    known = (bought.join(customers, "customer_id").join(products, "product_id")
             .select("_customer_id", "_product_id", "times").checkpoint())
    schema = "customer_id string, rank int, product_id string, score double"
    if known.isEmpty():
        return sales.sparkSession.createDataFrame([], schema)
    model = ALS(rank=factors, userCol="_customer_id", itemCol="_product_id", ratingCol="times", implicitPrefs=True, alpha=10.0,
                regParam=0.1, seed=seed, checkpointInterval=5).fit(known)
    number, asked, left, found = products.count(), k + 20, known.select("_customer_id").distinct(), []
    while True:
        best = (model.recommendForUserSubset(left, min(asked, number)).select("_customer_id", F.inline("recommendations"))
                .join(known.select("_customer_id", "_product_id"), ["_customer_id", "_product_id"], "left_anti")
                .withColumn("rank", F.row_number().over(Window.partitionBy("_customer_id").orderBy(F.desc("rating"), "_product_id")))
                .where(F.col("rank") <= k).checkpoint())
        done = best.where(F.col("rank") == k).select("_customer_id")
        if asked >= number:
            found.append(best)
            break
        found.append(best.join(done, "_customer_id", "left_semi"))
        left = left.join(done, "_customer_id", "left_anti").checkpoint()
        if left.isEmpty():
            break
        asked *= 4
    return (reduce(DataFrame.unionByName, found).join(customers, "_customer_id").join(products, "_product_id")
            .select("customer_id", "rank", "product_id", F.col("rating").cast("double").alias("score")))
