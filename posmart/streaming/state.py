"""Custom stateful streaming operators.

Both operators keep a few bytes of state per key and look only at the current
micro-batch's rows of that key, in broker arrival order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from posmart import schemas
from posmart.operators.inventory import valid_updates

def _earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of each transaction in broker order."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*kept, batch]).sort_by([(c, "ascending") for c in ("timestamp", "partition", "offset")])
        place = pa.table({"id": rows["transaction_id"], "place": np.arange(len(rows))})
        kept = rows.take(place.group_by("id").aggregate([("place", "min")])["place_min"]).to_batches()
    for batch in kept:
        yield batch.select(schemas.RAW_COLUMNS)


def first_arrivals(sales: DataFrame, slices: int = 1024) -> DataFrame:
    """Pass each transaction on once, at its first arrival; later copies and
    corrections yield nothing, across micro-batches and restarts.

    Of each micro-batch the earliest row of a transaction stays, found in ``slices`` that
    hold whole transactions; the state then only has to know the ids of earlier batches.
    """
    rows = sales.where(F.col("transaction_id").isNotNull())
    earliest = (rows.groupBy(F.pmod(F.xxhash64("transaction_id"), F.lit(slices)).alias("slice"))
                .applyInArrow(_earliest, schemas.RAW))
    return earliest.dropDuplicates(["transaction_id"])


ALERT_OUT = ("partition int, offset bigint, store_id string, product string, "
             "stock_level int, event_time timestamp")


def _make_alerts(threshold: int):
    def alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frames = [pdf for pdf in batches]
        if not frames:
            return
        rows = pd.concat(frames).sort_values(["broker_time", "partition", "offset"], kind="stable")
        levels = rows["new_stock_level"].astype("int64")
        previous = levels.shift(1)
        if state.exists:
            previous.iloc[0] = state.get[0]
        fires = (levels < threshold) & (previous.isna() | (previous >= threshold))
        state.update((int(levels.iloc[-1]),))
        out = rows[fires.values]
        if len(out):
            yield pd.DataFrame({
                "partition": out["partition"], "offset": out["offset"],
                "store_id": out["store_id"], "product": out["product"],
                "stock_level": out["new_stock_level"], "event_time": out["event_time"]})
    return alerts


def low_stock_alerts(updates: DataFrame, threshold: int = 20) -> DataFrame:
    """An alert when a pair's level drops below ``threshold`` from at or above it
    (or on its first update), in arrival order."""
    return valid_updates(updates).groupBy("store_id", "product").applyInPandasWithState(
        _make_alerts(threshold), outputStructType=ALERT_OUT, stateStructType="level int",
        outputMode="append", timeoutConf=GroupStateTimeout.NoTimeout)
