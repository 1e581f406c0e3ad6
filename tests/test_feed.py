"""Feed health and exactly-once views checked against plain-Python passes."""

from __future__ import annotations

import datetime as dt

import pytest

from posmart import schemas
from posmart.functions.payloads import parse_sales
from posmart.operators import feed
from tests import payload_oracle as ref
from tests.helpers import assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def messages(request, spark, data_root):
    msgs = spark.read.parquet(f"{data_root}/{request.param}/sale_messages.parquet")
    local = sorted(((r.timestamp, r.partition, r.offset, None if r.value is None else bytes(r.value))
                    for r in msgs.collect()), key=lambda r: r[:3])
    return msgs, local


def test_dedup_sale_messages(messages):
    msgs, local = messages
    seen, kept = set(), []
    for ts, p, o, v in local:
        if ref.load_object(v) is None or v in seen:
            continue
        seen.add(v)
        kept.append((p, o, *ref.sale_row(v)))
    last = {}
    no_id = []
    for row in kept:
        if row[2] is None:
            no_id.append(row)
        else:
            last[row[2]] = row
    assert_same_rows(spark_rows(feed.dedup_sale_messages(msgs)), list(last.values()) + no_id, digits=9)


def test_checked_messages_are_not_checked_again(spark):
    """Made-up messages: one sent twice, one corrected, and two without a transaction id."""
    sale = '{"transaction_id": %s, "store_id": "7", "quantity": %d}'
    values = [sale % ('"a"', 1), sale % ('"a"', 2), sale % ('"a"', 1), sale % ('"b"', 3), sale % ("null", 4), sale % ("null", 5)]
    start = dt.datetime(2024, 3, 1, 12)
    sent = spark.createDataFrame([(None, v.encode(), "sales", 0, i, start + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)], schemas.MESSAGE)
    whole, lean = feed.dedup_sale_messages(sent), feed.dedup_sale_objects(sent)
    assert sorted((r.offset, r.quantity) for r in lean.collect()) == [(1, 2), (3, 3), (4, 4), (5, 5)]
    assert_same_rows(spark_rows(lean), spark_rows(whole))
    parses = [str(df._jdf.queryExecution().optimizedPlan()).count("from_json(") for df in (lean, whole)]
    assert parses[0] < parses[1]


def test_duplicate_message_report(messages):
    msgs, local = messages
    seen_values, seen_ids, days = set(), set(), {}
    for ts, p, o, v in local:
        d = days.setdefault(ts.date(), [0, 0, 0, 0])
        d[0] += 1
        tid = ref.sale_row(v)[0]
        repeat = v is not None and v in seen_values
        if repeat:
            d[1] += 1
        elif tid is not None and tid in seen_ids:
            d[2] += 1
        if v is None:
            d[3] += 1
        if v is not None:
            seen_values.add(v)
        if tid is not None:
            seen_ids.add(tid)
    expected = [(day, *c) for day, c in days.items()]
    assert_same_rows(spark_rows(feed.duplicate_message_report(msgs)), expected)


def test_payload_kind_report(messages):
    msgs, local = messages
    days = {}
    for ts, p, o, v in local:
        d = days.setdefault(ts.date(), [0, 0, 0, 0, 0])
        obj = ref.load_object(v)
        if obj is None:
            d[2] += 1
        else:
            compact = "timestamp" in obj
            d[1 if compact else 0] += 1
            allowed = ref.COMPACT if compact else ref.DETAILED
            if any(k not in allowed for k in obj):
                d[3] += 1
        if ref.sale_rejection(v) is not None:
            d[4] += 1
    expected = [(day, *c) for day, c in days.items()]
    assert_same_rows(spark_rows(feed.payload_kind_report(msgs)), expected)


def test_late_arrivals_by_day(messages):
    msgs, local = messages
    from decimal import Decimal
    groups = {}
    for ts, p, o, v in local:
        row = ref.sale_row(v)
        et = row[2]
        if et is None or et.date() == ts.date():
            continue
        g = groups.setdefault((et.date(), ts.date()), [0, None, None])
        g[0] += 1
        if row[8] is not None:
            g[1] = (g[1] or Decimal(0)) + Decimal(str(round(row[8], 2)))
        delay = (ts - et).total_seconds() / 3600
        g[2] = delay if g[2] is None else max(g[2], delay)
    expected = [(k[0], k[1], c[0], None if c[1] is None else float(c[1]), c[2]) for k, c in groups.items()]
    got = feed.late_arrivals_by_day(parse_sales(msgs, keep=("timestamp",)))
    assert_same_rows(spark_rows(got), expected)
