"""Health and exactly-once views of the sales and stock-update feeds.

Broker order is (broker timestamp, partition, offset).  "First" and "last"
messages are picked with ``min``/``min_by``/``max_by`` aggregates over that
order, which combine map-side, so even a payload delivered millions of times or
a transaction corrected over and over never gathers in one task.  No report
here ranks messages with a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posmart import schemas
from posmart.functions.money import money_sum
from posmart.functions.payloads import (
    object_keys,
    parse_sales,
    payload_text,
    unknown_keys,
    with_inventory_rejection,
    with_sale_rejection,
)
from posmart.functions.times import hours_between, sale_date

BROKER_ORDER = ["timestamp", "partition", "offset"]


def payload_key() -> list[F.Column]:
    """Grouping key for identical payload bytes.

    The 64-bit hash leads so that sorting and hashing discriminate on it first
    (payloads share long common prefixes); the bytes themselves keep the
    grouping exact.
    """
    return [F.xxhash64("value").alias("_h"), F.col("value")]


def _broker_key() -> F.Column:
    return F.struct(*[F.col(c) for c in BROKER_ORDER])


def dedup_sale_messages(messages: DataFrame) -> DataFrame:
    """Exactly-once sales: first copy of each payload, last version of each transaction.

    Messages whose payload is not a JSON object are dropped.  Identical payload
    bytes keep their first delivery; among what remains, a transaction id keeps
    its last message (a later one is a correction).  Messages without an id are
    all kept.
    """
    return dedup_sale_objects(messages.where(object_keys(payload_text("value")).isNotNull()))


def dedup_sale_objects(objects: DataFrame) -> DataFrame:
    """:func:`dedup_sale_messages` for messages whose payloads are known to be JSON objects,
    such as those that passed the quarantine's checks."""
    firsts = (objects.groupBy(*payload_key())
              .agg(F.min_by(F.struct(*BROKER_ORDER), _broker_key()).alias("_m"))
              .select("value", F.col("_m.partition").alias("partition"),
                      F.col("_m.offset").alias("offset"), F.col("_m.timestamp").alias("timestamp")))
    parsed = parse_sales(firsts, keep=("partition", "offset", "timestamp"))
    cols = ["partition", "offset", *schemas.RAW_COLUMNS]
    # One aggregation: a transaction id is its own group; a message without an id
    # is a group of its own, keyed by its broker coordinates.
    alone = F.col("transaction_id").isNull()
    key = F.struct(F.col("transaction_id").alias("id"),
                   F.when(alone, F.col("partition")).alias("p"),
                   F.when(alone, F.col("offset")).alias("o"))
    return (parsed.groupBy(key.alias("_k"))
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), _broker_key()).alias("_r"))
            .select(*[F.col("_r." + c).alias(c) for c in cols]))


def duplicate_message_report(messages: DataFrame) -> DataFrame:
    """Per broker day: messages, byte-identical repeats, corrections, NULL payloads.

    Built from aggregates only, so a payload resent millions of times or a hot
    transaction id never lands whole in one task:

    * each distinct payload's first delivery comes from ``min_by`` per payload;
      repeats on a day are its non-NULL messages minus the first deliveries;
    * the earliest message of a transaction id is always a first delivery (an
      earlier copy would carry the same id), so corrections on a day are the
      first deliveries with an id minus the ids whose earliest message it holds.

    Payloads are decoded once per distinct payload, not once per delivery.
    """
    day = sale_date("timestamp")
    totals = messages.groupBy(day.alias("broker_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("value").alias("_present"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"))
    firsts = (messages.where(F.col("value").isNotNull()).groupBy(*payload_key())
              .agg(F.min(F.struct(*BROKER_ORDER)).alias("_m"))
              .select("value", *[F.col("_m." + c).alias(c) for c in BROKER_ORDER]))
    firsts = parse_sales(firsts, keep=tuple(BROKER_ORDER)).select(*BROKER_ORDER, "transaction_id")
    per_day_firsts = firsts.groupBy(day.alias("broker_date")).agg(
        F.count(F.lit(1)).alias("_firsts"),
        F.count("transaction_id").alias("_firsts_with_id"))
    earliest = (firsts.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
                .agg(F.min(F.struct(*BROKER_ORDER)).alias("_m"))
                .groupBy(sale_date("_m.timestamp").alias("broker_date"))
                .agg(F.count(F.lit(1)).alias("_new_ids")))
    out = totals.join(per_day_firsts, "broker_date", "left").join(earliest, "broker_date", "left")
    zero = F.lit(0)
    return out.select(
        "broker_date", "messages",
        (F.col("_present") - F.coalesce("_firsts", zero)).alias("repeats"),
        (F.coalesce("_firsts_with_id", zero) - F.coalesce("_new_ids", zero)).alias("corrections"),
        "null_values")


def quarantine_sale_messages(messages: DataFrame) -> DataFrame:
    """Sales messages that cannot be used, each with the first failing reason."""
    checked = with_sale_rejection(messages, keep=("partition", "offset"))
    return (checked.where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", "value_text"))


def valid_sale_messages(messages: DataFrame) -> DataFrame:
    """The complement of :func:`quarantine_sale_messages`, as messages."""
    checked = with_sale_rejection(messages, keep=tuple(messages.columns))
    return checked.where(F.col("reason").isNull()).select(*messages.columns)


def quarantine_inventory_messages(messages: DataFrame) -> DataFrame:
    checked = with_inventory_rejection(messages, keep=("partition", "offset"))
    return (checked.where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", "value_text"))


def payload_kind_report(messages: DataFrame) -> DataFrame:
    """Per broker day: message generations, non-object payloads, unknown keys and rejects."""
    checked = with_sale_rejection(messages, keep=("timestamp",))
    obj = F.col("_keys").isNotNull()
    rows = checked.select(
        sale_date("timestamp").alias("broker_date"),
        obj.alias("_obj"), F.col("_compact"),
        (obj & unknown_keys(F.col("_keys"), F.col("_compact"))).alias("_unknown"),
        F.col("reason").isNotNull().alias("_rejected"))
    return (rows.groupBy("broker_date")
            .agg(F.count(F.when(F.col("_obj") & ~F.col("_compact"), 1)).alias("detailed"),
                 F.count(F.when(F.col("_obj") & F.col("_compact"), 1)).alias("compact"),
                 F.count(F.when(~F.col("_obj"), 1)).alias("not_object"),
                 F.count(F.when(F.col("_unknown"), 1)).alias("unknown_fields"),
                 F.count(F.when(F.col("_rejected"), 1)).alias("quarantined")))


def late_arrivals_by_day(sales: DataFrame) -> DataFrame:
    """Per (event day, arrival day) pair that differ: messages, revenue, largest delay.

    ``sales`` are parsed messages carrying the broker ``timestamp``.
    """
    rows = sales.where(F.col("event_time").isNotNull()).select(
        sale_date("event_time").alias("event_date"),
        sale_date("timestamp").alias("arrival_date"),
        "total_amount",
        hours_between("timestamp", "event_time").alias("_delay"))
    return (rows.where(F.col("event_date") != F.col("arrival_date"))
            .groupBy("event_date", "arrival_date")
            .agg(F.count(F.lit(1)).alias("messages"),
                 money_sum("total_amount").alias("total_sales"),
                 F.max("_delay").alias("max_delay_hours")))


def new_sales_rows(feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows of an exactly-once feed that the raw table does not hold yet.

    A row with a transaction id is new when no raw row has that id (existing ones
    are never updated); a row without one is new when no raw row equals it in all
    eleven columns.  Both checks are anti-joins that read only the columns they
    compare.
    """
    cols = schemas.RAW_COLUMNS
    with_id = feed.where(F.col("transaction_id").isNotNull()).select(*cols)
    known_ids = raw.where(F.col("transaction_id").isNotNull()).select("transaction_id")
    new_with_id = with_id.join(known_ids, "transaction_id", "left_anti")
    no_id = feed.where(F.col("transaction_id").isNull()).select(*cols)
    raw_no_id = raw.where(F.col("transaction_id").isNull()).select(
        *[F.col(c).alias("_r_" + c) for c in cols])
    cond = [no_id[c].eqNullSafe(raw_no_id["_r_" + c]) for c in cols]
    new_no_id = no_id.join(raw_no_id, cond, "left_anti")
    return new_with_id.select(*cols).unionByName(new_no_id.select(*cols))
