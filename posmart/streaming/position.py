"""Stock on hand, kept up to date from the sales and the stock-update topics together.

Two streams run side by side.  The first follows each sale: a message sent again changes
nothing, and a corrected one takes the place of the version before it.  It writes what each
changed sale now takes from the stock of every store and product it ever named.  The second
reads these changes and the stock updates, and keeps for each store and product the last
reported level and the sales after it.  Earlier sales can be forgotten, as the last report
only ever moves forward in time.

A sale that arrives before its stock report, or after a later one, is counted rightly:
only event times decide.  A change that is read twice replaces itself.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from posmart.functions.payloads import conform_sale, staged_sales
from posmart.operators.inventory import valid_updates
from posmart.streaming.jobs import start_changelog
from posmart.streaming.sinks import trigger_options

CHANGE = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("product", T.StringType()), T.StructField("sale", T.StringType()),
    T.StructField("copies", T.IntegerType()), T.StructField("moment", T.LongType()), T.StructField("units", T.LongType())])
POSITION = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("product", T.StringType()), T.StructField("stock_level", T.IntegerType()),
    T.StructField("as_of", T.TimestampType()), T.StructField("units_since", T.LongType()), T.StructField("estimated_stock", T.LongType())])


def sale_changes(messages: DataFrame) -> DataFrame:
    """For each sale that a micro-batch touches: its units and moment (microseconds), for every
    store and product that a version of it named; NULL where the valid version isn't theirs.

    A sale is a transaction id, or a distinct payload without one.  Of each payload the first
    copy counts, of each sale the payload whose first copy is the latest in broker order.
    ``copies``, the number of messages seen, tells later changes from earlier ones.
    """
    staged = staged_sales(messages, keep=("value", "timestamp", "partition", "offset")).where(F.col("_p").isNotNull())
    sales = staged.select("timestamp", "partition", "offset", F.sha2("value", 256).alias("payload"),
                          *conform_sale(F.col("_p"), F.col("_shapes"), F.col("_compact")))
    whole = F.col("store_id").isNotNull() & F.col("product_name").isNotNull() & F.col("event_time").isNotNull() & F.col("quantity").isNotNull()
    version = F.struct(F.struct("timestamp", "partition", "offset").alias("place"), "payload",
                       F.when(whole, F.struct("store_id", F.col("product_name").alias("product"))).alias("pair"),
                       F.unix_micros("event_time").alias("moment"), F.col("quantity").cast("long").alias("units"))
    sale = F.coalesce(F.concat(F.lit("t"), "transaction_id"), F.concat(F.lit("p"), "payload"))
    versions = sales.groupBy(sale.alias("sale")).agg(F.collect_set(version).alias("seen"))
    first_copies = F.filter("seen", lambda v: ~F.exists("seen", lambda w: (w["payload"] == v["payload"]) & (w["place"] < v["place"])))
    pairs = F.array_distinct(F.filter(F.transform("seen", lambda v: v["pair"]), lambda pair: pair.isNotNull()))
    changes = versions.select("sale", F.size("seen").alias("copies"), F.array_max(first_copies).alias("valid"), F.explode(pairs).alias("pair"))
    own = F.col("pair") == F.col("valid.pair")
    return changes.select("pair.store_id", "pair.product", "sale", "copies", F.when(own, F.col("valid.moment")).alias("moment"),
                          F.when(own, F.col("valid.units")).alias("units"))


SLICES = 2048  # store and product pairs share Python calls and state in this many groups


def _make_keep_positions():
    # Built as a closure so that it is shipped to Python workers by value.
    def keep_positions(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """State: for each store and product the order and level of the last stock update, and
        the sales after it."""
        held = {(store, product): rest for store, product, *rest in json.loads(state.get[0])} if state.exists else {}
        touched = set()
        for rows in batches:
            reports = rows[rows["level"].notna()]
            places = zip(*[reports[c].astype("int64").tolist() for c in ("moment", "broker_time", "partition", "offset")], strict=True)
            for *pair, place, new in zip(reports["store_id"], reports["product"], places, reports["level"], strict=True):
                position = held.setdefault(tuple(pair), [None, None, {}])
                touched.add(tuple(pair))
                if position[0] is None or list(place) > position[0]:
                    position[:2] = list(place), int(new)
            changes = rows[rows["sale"].notna()]
            columns = [changes[c].tolist() for c in ("store_id", "product", "sale", "copies", "moment", "units")]
            for store, product, sale, copies, moment, units in zip(*columns, strict=True):
                sold = held.setdefault((store, product), [None, None, {}])[2]
                touched.add((store, product))
                if sale not in sold or copies >= sold[sale][0]:
                    sold[sale] = [int(copies), None, 0] if pd.isna(units) else [int(copies), int(moment), int(units)]
        out = []
        for pair in touched:
            last, level, sold = held[pair]
            sold = {s: v for s, v in sold.items() if v[1] is not None and (last is None or v[1] > last[0])}
            held[pair][2] = sold
            if last is not None:
                units = sum(v[2] for v in sold.values())
                out.append((*pair, level, pd.Timestamp(last[0], unit="us"), units, level - units))
        state.update((json.dumps([[*pair, *position] for pair, position in held.items()]),))
        if out:
            yield pd.DataFrame(out, columns=POSITION.names)
    return keep_positions


def stock_positions(changes: DataFrame, updates: DataFrame) -> DataFrame:
    """The current position of each store and product that a micro-batch touches.

    ``changes`` comes from :func:`sale_changes`, ``updates`` are parsed stock updates.
    """
    reports = valid_updates(updates).select("store_id", "product", F.unix_micros("event_time").alias("moment"),
                                            F.unix_micros("broker_time").alias("broker_time"), "partition", "offset",
                                            F.col("new_stock_level").alias("level"))
    rows = reports.unionByName(changes, allowMissingColumns=True)
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("store_id", "product"), F.lit(SLICES)))
    return rows.groupBy("slice").applyInPandasWithState(
        _make_keep_positions(), POSITION, "positions string", "update", GroupStateTimeout.NoTimeout)


def start_sale_changes(messages: DataFrame, path: str, checkpoint: str, trigger: str = "1 minute") -> StreamingQuery:
    """Write the changes of a stream of sales messages to a folder.  A repeated micro-batch
    adds its rows again, which does no harm."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("append").parquet(path)

    return (sale_changes(messages).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())


def start_positions(spark: SparkSession, changes_path: str, updates: DataFrame, path: str, checkpoint: str,
                    trigger: str = "1 minute") -> StreamingQuery:
    """Keep positions current in a change log; read it with ``read_changelog``, keyed by
    ``store_id`` and ``product``.  The changes' folder must exist."""
    changes = spark.readStream.schema(CHANGE).parquet(changes_path)
    return start_changelog(stock_positions(changes, updates), path, checkpoint, trigger)
