"""Small plan helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posmart.config import shared_dir


def attach_totals(detail: DataFrame, totals: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-key totals onto detail rows with NULL-safe keys.

    Both sides are already aggregated (one row per group), so this is a join of
    two small results; adaptive execution broadcasts the totals when their
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    renamed = totals.select(*[F.col(k).alias("_t_" + k) for k in keys],
                            *[c for c in totals.columns if c not in keys])
    cond = [detail[k].eqNullSafe(renamed["_t_" + k]) for k in keys]
    joined = detail.join(renamed, cond, "left")
    return joined.drop(*["_t_" + k for k in keys])


def count_strictly_before(values: DataFrame, column: str, descending: bool = False,
                          partitions: int | None = None) -> DataFrame:
    """For each distinct value of ``column``: how many rows of ``values`` come strictly
    before it in the order (ascending, NULLs first; or descending, NULLs first).

    Distinct values with their counts are range-partitioned, so every partition holds
    one contiguous slice of the order; per-partition totals (one row per partition)
    give each slice's offset, and a window inside each slice adds the running count.
    No step gathers all values in one task.
    """
    from pyspark.sql import Window

    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(column).desc_nulls_first() if descending else F.col(column).asc_nulls_first()
    n = partitions or values.sparkSession.sparkContext.defaultParallelism
    # Slices are read twice, and must be the same both times: they are stored in between.
    shared_dir(values.sparkSession)
    ranged = counts.repartitionByRange(n, order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_slice").agg(F.sum("_n").alias("_slice_n"))
    offsets = totals.select(
        "_slice",
        F.coalesce(F.sum("_slice_n").over(Window.orderBy("_slice")
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    inside = Window.partitionBy("_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    return (local.join(F.broadcast(offsets), "_slice")
            .select(column, (F.col("_offset") + F.col("_local")).alias("_before")))
