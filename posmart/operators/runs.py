"""Ordered-sequence operators that stay balanced under any key or time skew.

Reports such as price periods, stock-out periods and restocks need each row's
neighbour in order within a key.  A window partitioned by the key would send a
hot key (a best-selling product, the busiest store) to one task, and any fixed
time bucket can itself hold a hot burst.  Here rows are range-partitioned on
(key, order) instead: Spark samples the sort keys and cuts the whole order into
slices of similar size, splitting a hot key across as many slices as it needs.
Each slice is processed by an ordinary window, and only the rows at slice
edges are stitched together, through a summary of at most two rows per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posmart.config import shared_dir

SLICE = "_slice"


def _slices(df: DataFrame, sort_cols: list[str], slices: int | None) -> DataFrame:
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = [F.col(c).asc_nulls_first() for c in sort_cols]
    # Slices are read twice, and must be the same both times: they are stored in between.
    shared_dir(df.sparkSession)
    return df.repartitionByRange(n, *ordered).withColumn(SLICE, F.spark_partition_id()).checkpoint()


def _same_keys(keys: list[str], other: dict[str, Column]) -> Column:
    out = F.lit(True)
    for k in keys:
        out = out & F.col(k).eqNullSafe(other[k])
    return out


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  slices: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the previous row of
    the same key in ``order`` (NULL on a key's first row)."""
    sort_cols = [*keys, *order]
    rows = _slices(df, sort_cols, slices)
    w = Window.partitionBy(SLICE).orderBy(*sort_cols)
    rows = rows.withColumn("_pos", F.row_number().over(w))
    same = _same_keys(keys, {k: F.lag(k).over(w) for k in keys})
    for c in carry:
        rows = rows.withColumn("prev_" + c, F.when(same, F.lag(c).over(w)))
    # The last row of every slice, then each slice's previous non-empty slice's last row.
    last = (rows.groupBy(SLICE)
            .agg(F.max_by(F.struct(*[F.col(c).alias("_k_" + c) for c in keys],
                                   *[F.col(c).alias("_c_" + c) for c in carry]), "_pos").alias("_last")))
    before = last.select(SLICE, F.lag("_last").over(Window.orderBy(SLICE)).alias("_before"))
    # One row per slice: a bounded broadcast.
    joined = rows.join(F.broadcast(before), SLICE, "left")
    first_of_slice = F.col("_pos") == 1
    continues = _same_keys(keys, {k: F.col("_before")["_k_" + k] for k in keys})
    for c in carry:
        joined = joined.withColumn(
            "prev_" + c,
            F.when(first_of_slice, F.when(continues, F.col("_before")["_c_" + c]))
            .otherwise(F.col("prev_" + c)))
    return joined.drop("_pos", "_before", SLICE)


def running(df: DataFrame, keys: list[str], order: list[str], value: str, how: str,
            slices: int | None = None) -> DataFrame:
    """Add ``so_far``: the ``sum`` or ``max`` of ``value`` over the rows of the same key up to
    this one in ``order``; no key or order column may be NULL.

    A key that goes on over several slices brings its earlier slices' total along.  Only a
    slice's first key can have one, so there is at most one such total for each slice.
    """
    aggregate = {"sum": F.sum, "max": F.max}[how]
    rows = _slices(df, [*keys, *order], slices)
    key = F.struct(*keys)
    ends = rows.groupBy(SLICE).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    tails = (rows.join(F.broadcast(ends), SLICE).where(key == F.col("_last")).groupBy(SLICE)
             .agg(F.first("_last").alias("_key"), aggregate(F.col(value)).alias("_total")))
    heads = ends.select(SLICE, F.col("_first").alias("_key"), F.lit(None).alias("_total"), F.lit(True).alias("_head"))
    earlier = Window.partitionBy("_key").orderBy(SLICE).rangeBetween(Window.unboundedPreceding, -1)
    before = (tails.withColumn("_head", F.lit(False)).unionByName(heads)
              .withColumn("_before", aggregate(F.col("_total")).over(earlier)).where("_head").select(SLICE, F.col("_key"), "_before"))
    inside = Window.partitionBy(SLICE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_own", aggregate(F.col(value)).over(inside)).join(F.broadcast(before), SLICE)
    carried = F.when(key == F.col("_key"), F.col("_before"))
    joined = F.greatest("_own", carried) if how == "max" else F.coalesce(F.col("_own") + carried, "_own", carried)
    return (rows.withColumn("so_far", joined)
            .drop("_own", "_key", "_before", SLICE))


def run_segments(df: DataFrame, keys: list[str], order: list[str], value: str,
                 slices: int | None = None) -> DataFrame:
    """Maximal runs of consecutive rows with an equal ``value`` per key.

    Returns ``keys``, ``value``, ``first_time``/``last_time`` (the first order
    column at the run's first and last row), ``rows`` and ``next_time`` (the first
    order column of the row after the run, NULL for a key's last run).
    """
    t = order[0]
    sort_cols = [*keys, *order]
    rows = df.select(*keys, *[c for c in order if c not in keys], *([value] if value not in order else []))
    rows = _slices(rows, sort_cols, slices)
    w = Window.partitionBy(SLICE).orderBy(*sort_cols)
    same_prev = _same_keys(keys, {k: F.lag(k).over(w) for k in keys})
    same_next = _same_keys(keys, {k: F.lead(k).over(w) for k in keys})
    prev_v = F.lag(value).over(w)
    new_run = ~same_prev | prev_v.isNull() | (prev_v != F.col(value))
    rows = (rows.withColumn("_new", F.when(new_run, 1).otherwise(0))
            .withColumn("_next_t", F.when(same_next, F.lead(t).over(w)))
            .withColumn("_pos", F.row_number().over(w)))
    rows = rows.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = (rows.groupBy(SLICE, "_run")
            .agg(*[F.first(k).alias(k) for k in keys],
                 F.first(value).alias(value),
                 F.min(t).alias("first_time"), F.max(t).alias("last_time"),
                 F.count(F.lit(1)).alias("rows"),
                 F.max_by("_next_t", "_pos").alias("next_time")))
    runs = runs.withColumn("_runs_in_slice", F.max("_run").over(Window.partitionBy(SLICE)))
    edge_flag = (F.col("_run") == 1) | (F.col("_run") == F.col("_runs_in_slice"))
    interior = runs.where(~edge_flag)
    edges = runs.where(edge_flag)
    # Stitch edge runs (at most two per slice): a slice's first run continues the
    # previous edge run of the same key when that one closed its slice and holds
    # the same value.
    we = Window.partitionBy(*keys).orderBy(SLICE, "_run")
    prev_val = F.lag(value).over(we)
    prev_closes = F.lag(F.col("_run") == F.col("_runs_in_slice")).over(we)
    joins = (F.col("_run") == 1) & prev_closes & (prev_val == F.col(value))
    edges = edges.withColumn("_start", F.when(joins, 0).otherwise(1))
    edges = (edges.withColumn("_grp", F.sum("_start").over(we.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_after", F.lead("first_time").over(we)))
    merged = (edges.groupBy(*keys, "_grp")
              .agg(F.first(value).alias(value),
                   F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
                   F.sum("rows").alias("rows"),
                   F.max_by(F.coalesce("next_time", "_after"),
                            F.struct(F.col(SLICE), "_run")).alias("next_time")))
    cols = [*keys, value, "first_time", "last_time", "rows", "next_time"]
    return interior.select(*cols).unionByName(merged.select(*cols))
