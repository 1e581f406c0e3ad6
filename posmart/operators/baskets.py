"""What customers buy together, from checkouts with several lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posmart.config import shared_dir
from posmart.functions.times import month_start

BLOCK = 256


def _pairs(items: DataFrame, keys: list[str], item: str, block: int) -> DataFrame:
    """``a`` and ``b`` for every pair of different items of each group, ``a`` first in byte order.

    A group's items are dealt into blocks, and each two blocks (and each one with itself)
    make a task's piece of work, so a basket of any size never lies in one row.
    """
    sizes = items.groupBy(*keys).agg(F.ceil(F.count(item) / block).alias("_blocks"))
    dealt = items.join(sizes, keys).withColumn("_own", F.pmod(F.xxhash64(item), F.col("_blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    met = (dealt.select(*keys, item, "_own", other.alias("_other"))
           .groupBy(*keys, F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high"))
           .agg(F.collect_list(F.struct(F.col(item).alias("item"), F.col("_own").alias("own"))).alias("_items")))
    one = met.select("_low", "_high", "_items", F.explode("_items").alias("a"))
    # Two items of one block meet only where the block is paired with itself.
    fits = (F.col("a.item") < F.col("b.item")) & ((F.col("a.own") != F.col("b.own")) | (F.col("_low") == F.col("_high")))
    return one.select("_low", "_high", "a", F.explode("_items").alias("b")).where(fits).select(F.col("a.item").alias("a"), F.col("b.item").alias("b"))


def products_bought_together(lines: DataFrame, one_in: int = 10_000, block: int = BLOCK) -> DataFrame:
    """Pairs of products found together in at least one of ``one_in`` transactions.

    ``lift`` says how much more often than by chance.  A product counts once in a
    transaction.  No pair is more frequent than its products, so rare products are dropped
    before pairs are made.
    """
    shared_dir(lines.sparkSession)
    items = (lines.where(F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull())
             .select("transaction_id", "product_id").distinct().checkpoint())
    transactions = items.select("transaction_id").distinct().count()

    def often(n: Column) -> Column:
        return n.cast("decimal(38,0)") * one_in >= transactions

    held = items.groupBy("product_id").agg(F.count("transaction_id").alias("n")).where(often(F.col("n")))
    pairs = (_pairs(items.join(held.select("product_id"), "product_id"), ["transaction_id"], "product_id", block)
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("with_both")).where(often(F.col("with_both"))))
    return (pairs.join(held.select(F.col("product_id").alias("a"), F.col("n").alias("with_a")), "a")
            .join(held.select(F.col("product_id").alias("b"), F.col("n").alias("with_b")), "b")
            .select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "with_a", "with_b", "with_both",
                    (F.col("with_both").cast("double") * transactions / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT transaction_id AS t, product_id AS p FROM checkout_lines
               WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL),
     held AS (SELECT p, count(*) AS n FROM items GROUP BY p),
     total AS (SELECT count(DISTINCT t) AS n FROM items),
     pairs AS (SELECT x.p AS a, y.p AS b, count(*) AS n FROM items x JOIN items y ON x.t = y.t AND x.p < y.p GROUP BY 1, 2)
SELECT a AS product_a, b AS product_b, x.n AS with_a, y.n AS with_b, pairs.n AS with_both,
       pairs.n::DOUBLE * total.n / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN held x ON x.p = a JOIN held y ON y.p = b, total WHERE pairs.n * 10000 >= total.n
"""


def category_attach_rate(lines: DataFrame) -> DataFrame:
    """Per store and month: the share of transactions with one category that hold another too.

    Transactions are reduced to their sets of categories, and equal sets are counted before
    pairs are made, so the work on pairs depends on the number of different sets.
    """
    rows = lines.where(F.col("transaction_id").isNotNull() & F.col("store_id").isNotNull()
                       & F.col("event_time").isNotNull() & F.col("category").isNotNull())
    sets = (rows.groupBy("transaction_id", "store_id", month_start("event_time").alias("month"))
            .agg(F.array_sort(F.collect_set("category")).alias("held"))
            .groupBy("store_id", "month", "held").agg(F.count(F.lit(1)).alias("n")))
    one = sets.select("store_id", "month", "held", "n", F.explode("held").alias("category"))
    # A category paired with itself counts the transactions that hold it.
    counts = (one.select("store_id", "month", "category", "n", F.explode("held").alias("other_category"))
              .groupBy("store_id", "month", "category", "other_category").agg(F.sum("n").alias("with_both")))
    alone = counts.where("category = other_category").select("store_id", "month", "category", F.col("with_both").alias("transactions"))
    return (counts.where("category != other_category").join(alone, ["store_id", "month", "category"])
            .select("store_id", "month", "category", "other_category", "transactions", "with_both",
                    (F.col("with_both") / F.col("transactions")).alias("attach_rate")))


CATEGORY_ATTACH_RATE_SQL = """
WITH held AS (SELECT DISTINCT transaction_id AS t, store_id, date_trunc('month', event_time)::DATE AS month, category FROM checkout_lines
              WHERE transaction_id IS NOT NULL AND store_id IS NOT NULL AND event_time IS NOT NULL AND category IS NOT NULL),
     alone AS (SELECT store_id, month, category, count(*) AS n FROM held GROUP BY ALL)
SELECT x.store_id, x.month, x.category, y.category AS other_category, any_value(alone.n) AS transactions, count(*) AS with_both,
       count(*) / any_value(alone.n) AS attach_rate
FROM held x JOIN held y ON x.t = y.t AND x.store_id = y.store_id AND x.month = y.month AND x.category != y.category
JOIN alone ON alone.store_id = x.store_id AND alone.month = x.month AND alone.category = x.category
GROUP BY 1, 2, 3, 4
"""
