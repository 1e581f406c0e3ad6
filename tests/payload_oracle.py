"""Plain-Python statements of the payload rules, used to check the Spark decoding.

They run message by message with ``json.loads`` on the test's own small inputs
and on the sample tables; they are test oracles, not part of the library.
"""

from __future__ import annotations

import datetime as dt
import json
import re

ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
                 r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?")

DETAILED = ["transaction_id", "store_id", "event_time", "product_id", "product_name", "category",
            "quantity", "unit_price", "total_amount", "payment_method", "customer_id"]
COMPACT = ["store_id", "product", "quantity", "price", "total_amount", "timestamp"]


def parse_time(v):
    if isinstance(v, bool) or v is None:
        return None
    text = str(v)
    if not ISO.fullmatch(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return None


def _int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -2**31 <= v < 2**31 else None


def _num(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def load_object(value: bytes | None):
    if value is None:
        return None
    if value.startswith(b"\xef\xbb\xbf"):
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def sale_row(value: bytes | None) -> tuple:
    obj = load_object(value)
    if obj is None:
        return (None,) * 11
    if "timestamp" in obj:
        g = obj.get
        return (None, _text(g("store_id")), parse_time(g("timestamp")), None, _text(g("product")),
                None, _int(g("quantity")), _num(g("price")), _num(g("total_amount")), None, None)
    g = obj.get
    return (_text(g("transaction_id")), _text(g("store_id")), parse_time(g("event_time")),
            _text(g("product_id")), _text(g("product_name")), _text(g("category")),
            _int(g("quantity")), _num(g("unit_price")), _num(g("total_amount")),
            _text(g("payment_method")), _text(g("customer_id")))


def sale_rejection(value: bytes | None):
    obj = load_object(value)
    if obj is None:
        return "not_json"
    compact = "timestamp" in obj
    required = (["store_id", "product", "quantity", "price", "total_amount", "timestamp"] if compact
                else ["transaction_id", "store_id", "event_time", "product_name", "quantity",
                      "unit_price", "total_amount"])
    if any(obj.get(f) is None for f in required):
        return "missing_field"
    texts = ["product", "timestamp"] if compact else ["transaction_id", "store_id", "event_time",
                                                      "product_name"]
    numbers = ["price", "total_amount"] if compact else ["unit_price", "total_amount"]
    bad = (any(_text(obj[f]) is None for f in texts) or _int(obj["quantity"]) is None
           or any(_num(obj[f]) is None for f in numbers)
           or (compact and (isinstance(obj["store_id"], bool) or not isinstance(obj["store_id"], int))))
    if bad:
        return "bad_type"
    if parse_time(obj["timestamp" if compact else "event_time"]) is None:
        return "bad_time"
    return None


def inventory_row(value: bytes | None) -> tuple:
    obj = load_object(value)
    if obj is None:
        return (None,) * 5
    g = obj.get
    return (_text(g("store_id")), _text(g("product")), _text(g("product_id")),
            _int(g("new_stock_level")), parse_time(g("timestamp")))


def inventory_rejection(value: bytes | None):
    obj = load_object(value)
    if obj is None:
        return "not_json"
    if any(obj.get(f) is None for f in ["store_id", "product", "new_stock_level", "timestamp"]):
        return "missing_field"
    if (isinstance(obj["store_id"], bool) or not isinstance(obj["store_id"], int)
            or not isinstance(obj["product"], str) or _int(obj["new_stock_level"]) is None):
        return "bad_type"
    if obj["new_stock_level"] < 0:
        return "negative_level"
    if parse_time(obj["timestamp"]) is None:
        return "bad_time"
    return None
