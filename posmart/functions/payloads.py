"""Decoding sales and stock-update message payloads.

A payload is UTF-8 JSON.  Sales messages come in two generations: a detailed
one with eleven fields and a compact one with six; an object carrying a key
exactly ``timestamp`` is compact.  Both are parsed in one pass against the
union of their fields and conformed to the raw table's columns.

Parsing is strict where the raw table needs it to be: a field of the wrong
JSON type is NULL (strings never turn into numbers), a broken, empty,
byte-order-marked or non-object payload yields an all-NULL row, and no
message is ever dropped here.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posmart import schemas
from posmart.functions.times import parse_event_time

# Strict JSON: no single quotes, no bare NaN/Infinity, bad records become NULL.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

# Unicode byte-order mark, which makes a payload invalid when it leads.
BOM = "\ufeff"


def hold(df: DataFrame) -> DataFrame:
    """Keep computed columns from being re-evaluated by later filters.

    Catalyst pushes a filter below the projection that computes its columns by
    substituting their expressions, so a filter on a parsed field would parse
    the payload again.  A predicate on a generator's output is never pushed
    below the generator, so passing the row through a one-element ``inline``
    keeps every parse evaluated exactly once per message.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def payload_text(value: Column | str = "value") -> Column:
    """Payload bytes decoded as UTF-8 text (NULL stays NULL)."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def _usable(text: Column) -> Column:
    # A leading byte-order mark makes the payload invalid rather than being skipped.
    return text.isNotNull() & ~text.startswith(BOM)


END = "~end"


def _single(text: Column, data_type: T.DataType, use: Callable[[Column], Column]) -> Column:
    """``use`` of the parsed value of a text that is exactly one JSON value, else NULL.

    The parser stops after the first value and ignores what follows.  So the text is
    parsed as the first element of a list whose second holds the text's hash: trailing
    text, a second object or a stray bracket break the list or move that element.
    """
    marked = T.StructType([*data_type.fields, T.StructField(END, T.StringType())]) if isinstance(data_type, T.StructType) else data_type
    mark = F.xxhash64(text).cast("string")
    listed = F.concat(F.lit('{"v":['), text, F.lit(f',{{"{END}":"'), mark, F.lit('"}]}'))
    parsed = F.from_json(listed, T.StructType([T.StructField("v", T.ArrayType(marked))]), JSON_OPTIONS)
    value = F.transform(F.array(parsed), lambda p: F.when((F.size(p["v"]) == 2) & (F.get(p["v"], F.lit(1))[END] == mark), use(p["v"][0])))[0]
    return F.when(_usable(text), value)


# Numbers that the parser would write in another way as text: 1.10, 1e3 and -0.
_RESPELLED = r"-?[0-9]+[.eE][0-9.eE+-]*|-0"


def parse_plain(text: Column, schema: T.StructType) -> Column:
    """Strict ``from_json``; NULL for unusable text.  Numbers read as text may be respelled."""
    return _single(text, schema, lambda v: v)


def parse_struct(text: Column, schema: T.StructType) -> Column:
    """Strict ``from_json``; NULL for unusable text.

    A number read as text keeps its spelling in the payload.
    """
    texts = [f.name for f in schema.fields if f.dataType == T.StringType()]
    if not texts:
        return parse_plain(text, schema)

    def spelled(value: Column) -> Column:
        exact = value
        for name in texts:
            found = F.regexp_extract(text, rf'"{name}"\s*:\s*({_RESPELLED})\s*[,}}]', 1)
            same = found.try_cast("double") == value[name].try_cast("double")
            exact = exact.withField(name, F.when(same, found).otherwise(value[name]))
        return F.when(text.rlike(rf'"({"|".join(texts)})"\s*:\s*({_RESPELLED})'), exact).otherwise(value)

    return _single(text, schema, spelled)


def object_keys(text: Column) -> Column:
    """Keys of a JSON object payload; NULL for anything that is not a strict object.

    A strict parse into a string map rejects what Spark's lenient key listing
    would accept (single quotes, bare NaN) as well as arrays and ``null``.
    """
    return _single(text, T.MapType(T.StringType(), T.StringType()), F.map_keys)


# Text columns take JSON strings or numbers only.  Spark renders any other JSON
# value (true, false, an object, an array) as text, so payloads that contain such
# a value anywhere are parsed once more with those fields typed as boolean, map
# and array; a field any of them reads marks a non-text value.  Other payloads
# skip these parses entirely.
NON_SCALAR_VALUE = r":\s*(true|false|\{|\[)"
SALE_TEXT_FIELDS = ["transaction_id", "store_id", "product_id", "product_name", "category",
                    "payment_method", "customer_id", "product"]
INVENTORY_TEXT_FIELDS = ["store_id", "product", "product_id"]


def _typed_as(fields: list[str], data_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(f, data_type) for f in fields])


def shape_probe(text: Column, fields: list[str]) -> Column:
    """The payload parsed with ``fields`` typed as boolean (``b``), map (``m``) and
    array (``a``); NULL when the payload holds no such value at all.  Materialise
    it as a column (as the staging helpers do) and read it with :func:`non_text`."""
    return F.when(text.rlike(NON_SCALAR_VALUE), F.struct(
        parse_struct(text, _typed_as(fields, T.BooleanType())).alias("b"),
        parse_struct(text, _typed_as(fields, T.MapType(T.StringType(), T.StringType()))).alias("m"),
        parse_struct(text, _typed_as(fields, T.ArrayType(T.StringType()))).alias("a"),
    ))


def non_text(shapes: Column, field: str) -> Column:
    """Whether ``field`` holds a boolean, object or array (never NULL)."""
    hit = (shapes["b"][field].isNotNull() | shapes["m"][field].isNotNull()
           | shapes["a"][field].isNotNull())
    return F.coalesce(hit, F.lit(False))


def text_value(p: Column, shapes: Column, field: str) -> Column:
    """A text field: the string or number's text, NULL for any other JSON value."""
    return F.when(non_text(shapes, field), F.lit(None).cast("string")).otherwise(p[field])


def is_compact(text: Column, parsed: Column) -> Column:
    """Kind rule: an object with a key exactly ``timestamp`` is compact.

    The parsed field answers almost every message; only when it is NULL and
    the text mentions the key are the object's keys listed (a JSON null).
    """
    return (F.when(parsed["timestamp"].isNotNull(), F.lit(True))
            .when(text.contains('"timestamp"'),
                  F.coalesce(F.array_contains(object_keys(text), "timestamp"), F.lit(False)))
            .otherwise(F.lit(False)))


def conform_sale(p: Column, shapes: Column, compact: Column) -> list[Column]:
    """Raw-table columns of a sales payload, for either generation.

    ``p`` is the payload already parsed against :data:`schemas.SALE_PAYLOAD`,
    ``shapes`` its :func:`shape_probe` and ``compact`` its kind (all materialised
    by :func:`staged_sales`), so every field reads the one parse.
    """
    detailed = ~compact

    def txt(name: str) -> Column:
        return text_value(p, shapes, name)

    def only_detailed(name: str) -> Column:
        return F.when(detailed, txt(name)).alias(name)

    return [
        only_detailed("transaction_id"),
        txt("store_id").alias("store_id"),
        parse_event_time(F.when(compact, p["timestamp"]).otherwise(p["event_time"])).alias("event_time"),
        only_detailed("product_id"),
        F.when(compact, txt("product")).otherwise(txt("product_name")).alias("product_name"),
        only_detailed("category"),
        p["quantity"].alias("quantity"),
        F.when(compact, p["price"]).otherwise(p["unit_price"]).alias("unit_price"),
        p["total_amount"].alias("total_amount"),
        only_detailed("payment_method"),
        only_detailed("customer_id"),
    ]


def staged_sales(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages with ``_text`` (decoded payload), ``_p`` (its one parse), ``_shapes``
    (non-text probes) and ``_compact`` (its generation).

    The parse sits in its own projection so that Catalyst evaluates it once per
    message; fields are then read from the materialised struct.
    """
    decoded = messages.select(*[F.col(c) for c in keep], payload_text("value").alias("_text"))
    text = F.col("_text")
    parsed = hold(decoded.select(*[F.col(c) for c in keep], "_text",
                                 parse_struct(text, schemas.SALE_PAYLOAD).alias("_p"),
                                 shape_probe(text, SALE_TEXT_FIELDS).alias("_shapes")))
    return hold(parsed.withColumn("_compact", is_compact(text, F.col("_p"))))


def parse_sales(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sales messages to raw rows, one per message; ``keep`` carries message columns.

    Decoding runs as projections: no Python, no shuffle, and it works the same on
    a batch and on a streaming DataFrame.
    """
    staged = staged_sales(messages, keep)
    return staged.select(*[F.col(c) for c in keep],
                         *conform_sale(F.col("_p"), F.col("_shapes"), F.col("_compact")))


def parse_inventory(messages: DataFrame) -> DataFrame:
    """Stock-update messages to typed rows with their broker coordinates."""
    staged = messages.select("partition", "offset", F.col("timestamp").alias("broker_time"),
                             payload_text("value").alias("_text"))
    text = F.col("_text")
    staged = hold(staged.select("partition", "offset", "broker_time",
                                parse_struct(text, schemas.INVENTORY_PAYLOAD).alias("_p"),
                                shape_probe(text, INVENTORY_TEXT_FIELDS).alias("_shapes")))
    return staged.select("partition", "offset", "broker_time", *conform_update(F.col("_p"), F.col("_shapes")))


def conform_update(p: Column, shapes: Column) -> list[Column]:
    """Typed columns of a stock update from its parse and its :func:`shape_probe`."""
    return [
        text_value(p, shapes, "store_id").alias("store_id"),
        text_value(p, shapes, "product").alias("product"),
        text_value(p, shapes, "product_id").alias("product_id"),
        p["new_stock_level"].alias("new_stock_level"),
        parse_event_time(p["timestamp"]).alias("event_time"),
    ]


# --- validation --------------------------------------------------------------

# Required fields per generation.
DETAILED_REQUIRED = ["transaction_id", "store_id", "event_time", "product_name",
                     "quantity", "unit_price", "total_amount"]
COMPACT_REQUIRED = ["store_id", "product", "quantity", "price", "total_amount", "timestamp"]


def _all_text(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


_SALE_ALL = sorted(set(schemas.DETAILED_FIELDS) | set(schemas.COMPACT_FIELDS))
# Typed view telling a whole-number store id (required by the compact generation)
# apart from any other JSON value.
_SALE_TYPE_PROBE = T.StructType([T.StructField("store_id", T.LongType())])
# Text fields whose JSON type is checked or read.
_SALE_CHECKED_TEXTS = [*SALE_TEXT_FIELDS, "event_time", "timestamp"]


def with_sale_rejection(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages with ``value_text``, ``_compact`` and ``reason``: the first reason the
    payload cannot be used (not_json, missing_field, bad_type, bad_time), or NULL.

    The typed parse and the strict object check are materialised once as columns before
    the checks read them.  Payloads are parsed again only where these leave a question: as
    text if a required value is NULL, to tell a missing one from one of the wrong type, and
    for the type of the store id if the payload is compact.
    """
    decoded = messages.select(*[F.col(c) for c in keep], payload_text("value").alias("value_text"))
    text = F.col("value_text")
    staged = decoded.select(
        *[F.col(c) for c in keep], "value_text",
        parse_struct(text, schemas.SALE_PAYLOAD).alias("_typed"),
        shape_probe(text, _SALE_CHECKED_TEXTS).alias("_shapes"),
        object_keys(text).alias("_keys"))
    staged = hold(staged)
    typed = F.col("_typed")
    compact = (F.when(typed["timestamp"].isNotNull(), F.lit(True))
               .otherwise(F.coalesce(F.array_contains(F.col("_keys"), "timestamp"), F.lit(False))))
    staged = hold(staged.withColumn("_compact", compact))
    compact = F.col("_compact")

    def present(fields: list[str], parsed: Column) -> Column:
        return reduce(and_, [parsed[f].isNotNull() for f in fields])

    complete = F.when(compact, present(COMPACT_REQUIRED, typed)).otherwise(present(DETAILED_REQUIRED, typed))
    staged = hold(staged.select(
        "*", complete.alias("_complete"),
        F.when(~complete, parse_plain(text, _all_text(_SALE_ALL))).alias("_raw"),
        F.when(compact, parse_plain(text, _SALE_TYPE_PROBE)).alias("_probe")))
    complete, raw, probe = F.col("_complete"), F.col("_raw"), F.col("_probe")

    def text_ok(f: str) -> Column:
        return ~non_text(F.col("_shapes"), f)

    def number_ok(f: str) -> Column:
        return typed[f].isNotNull()

    detailed_types = (text_ok("transaction_id") & text_ok("store_id") & text_ok("event_time")
                      & text_ok("product_name")
                      & number_ok("quantity") & number_ok("unit_price") & number_ok("total_amount"))
    compact_types = (probe["store_id"].isNotNull() & text_ok("product") & text_ok("timestamp")
                     & number_ok("quantity") & number_ok("price") & number_ok("total_amount"))
    time_text = F.when(compact, typed["timestamp"]).otherwise(typed["event_time"])
    reason = (F.when(F.col("_keys").isNull(), F.lit("not_json"))
              .when(~complete & compact & ~present(COMPACT_REQUIRED, raw), F.lit("missing_field"))
              .when(~complete & ~compact & ~present(DETAILED_REQUIRED, raw), F.lit("missing_field"))
              .when(compact & ~compact_types, F.lit("bad_type"))
              .when(~compact & ~detailed_types, F.lit("bad_type"))
              .when(parse_event_time(time_text).isNull(), F.lit("bad_time")))
    return hold(staged.withColumn("reason", reason))


_INVENTORY_REQUIRED = ["store_id", "product", "new_stock_level", "timestamp"]
_INVENTORY_TYPE_PROBE = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("product", T.DoubleType()),
])


def with_inventory_rejection(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages with ``value_text`` and ``reason``: the first reason a stock update
    cannot be used (not_json, missing_field, bad_type, negative_level, bad_time)."""
    decoded = messages.select(*[F.col(c) for c in keep], payload_text("value").alias("value_text"))
    text = F.col("value_text")
    staged = decoded.select(
        *[F.col(c) for c in keep], "value_text",
        parse_struct(text, schemas.INVENTORY_PAYLOAD).alias("_typed"),
        parse_struct(text, _all_text(_INVENTORY_REQUIRED)).alias("_raw"),
        parse_struct(text, _INVENTORY_TYPE_PROBE).alias("_probe"),
        shape_probe(text, INVENTORY_TEXT_FIELDS).alias("_shapes"),
        object_keys(text).alias("_keys"))
    staged = hold(staged)
    typed, raw, probe = F.col("_typed"), F.col("_raw"), F.col("_probe")
    product_is_text = ~non_text(F.col("_shapes"), "product")
    present = F.lit(True)
    for f in _INVENTORY_REQUIRED:
        present = present & raw[f].isNotNull()
    types_ok = (probe["store_id"].isNotNull() & probe["product"].isNull() & product_is_text
                & typed["new_stock_level"].isNotNull())
    reason = (F.when(F.col("_keys").isNull(), F.lit("not_json"))
              .when(~present, F.lit("missing_field"))
              .when(~types_ok, F.lit("bad_type"))
              .when(typed["new_stock_level"] < 0, F.lit("negative_level"))
              .when(parse_event_time(raw["timestamp"]).isNull(), F.lit("bad_time")))
    return hold(staged.withColumn("reason", reason))


def unknown_keys(keys: Column, compact: Column) -> Column:
    """True when an object's keys include one outside its generation's fields."""
    detailed = F.array(*[F.lit(f) for f in schemas.DETAILED_FIELDS])
    compact_fields = F.array(*[F.lit(f) for f in schemas.COMPACT_FIELDS])
    allowed = F.when(compact, compact_fields).otherwise(detailed)
    return F.exists(keys, lambda k: ~F.array_contains(allowed, k))
