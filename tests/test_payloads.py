"""Decoding of sales and stock-update payloads, checked message by message."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posmart import schemas
from posmart.functions.payloads import parse_inventory, parse_sales
from posmart.operators.feed import quarantine_inventory_messages, quarantine_sale_messages
from tests import payload_oracle as ref
from tests.helpers import assert_same_rows, spark_rows

# Made-up payloads for the test, covering each rule of the decoding.
CASES = [
    b'{"transaction_id": "t1", "store_id": "101", "event_time": "2024-03-01T10:00:00", '
    b'"product_id": "p1", "product_name": "milk", "category": "dairy", "quantity": 2, '
    b'"unit_price": 1.1, "total_amount": 2.2, "payment_method": "card", "customer_id": "c1"}',
    b'{"store_id": 101, "product": "bread", "quantity": 1, "price": 2.5, "total_amount": 2.5, '
    b'"timestamp": "2024-03-01 23:59:59.999999"}',
    b'{"store_id": 101, "product": "caf\\u00e9", "quantity": 1, "price": 2, "total_amount": 2, '
    b'"timestamp": "2024-03-01T23:30:00-05:00"}',
    b'{"store_id": " 102 ", "product": "x", "quantity": 2.5, "price": "1.5", "total_amount": 3, '
    b'"timestamp": "2024-03-01"}',
    b'{"transaction_id": "t2", "Store_ID": "103", "event_time": "nope", "quantity": "2", '
    b'"unit_price": 3000000000, "total_amount": 1, "loyalty_points": 5}',
    b'{"transaction_id": "t3", "store_id": "104", "event_time": "2024-03-01T10:00:00Z", '
    b'"quantity": 3000000000, "product_name": "tea", "unit_price": 1, "total_amount": 1}',
    b'{"transaction_id": "t4", "store_id": "105", "event_time": "03/10/2026 10:00", '
    b'"quantity": 1, "product_name": "tea", "unit_price": 1, "total_amount": 1}',
    b'{"transaction_id": "t5", "store_id": "105", "event_time": 1709251200, '
    b'"quantity": 1, "product_name": "tea", "unit_price": 1, "total_amount": 1}',
    b'{"store_id": 101, "product": "x", "quantity": 1, "price": 1, "total_amount": 1, "timestamp": null}',
    b'\xef\xbb\xbf{"store_id": "880"}',
    b'[{"store_id": "880"}]', b'null', b'{}', b'', None, b'{bad', b'{"store_id": 880,',
    b'not json at all', b"{'store_id': 1}",
    b'{"store_id": 5000000000, "product": "x", "quantity": 1, "price": 1, "total_amount": 1, '
    b'"timestamp": "2024-03-01T10:00:00"}',
    b'{"store_id": true, "product": "x", "quantity": 1, "price": 1, "total_amount": 1, '
    b'"timestamp": "2024-03-01T10:00:00"}',
    b'{"transaction_id": {"id": 1}, "store_id": false, "event_time": "2024-03-01T10:00:00", '
    b'"product_name": ["tea"], "category": "a: true", "quantity": 1, "unit_price": 1, "total_amount": 1}',
    b'{"transaction_id": "t9", "store_id": "9", "event_time": "2024-03-01T10:00:00", '
    b'"product_name": "tea: [x]", "category": "true", "quantity": 1, "unit_price": 1, "total_amount": 1}',
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(None, v, "pos_transactions", 0, i, dt.datetime(2024, 3, 1, 12), 0)
            for i, v in enumerate(CASES)]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def test_sales_decoding_follows_the_rules(messages):
    got = [tuple(r) for r in parse_sales(messages, keep=("offset",)).orderBy("offset").collect()]
    assert len(got) == len(CASES)
    for row, value in zip(got, CASES):
        assert tuple(row[1:]) == ref.sale_row(value), value


def test_kind_rule_and_time_zones(messages):
    rows = {r.offset: r for r in parse_sales(messages, keep=("offset",)).collect()}
    assert rows[1].product_name == "bread" and rows[1].transaction_id is None
    assert rows[1].event_time == dt.datetime(2024, 3, 1, 23, 59, 59, 999999)
    assert rows[2].event_time == dt.datetime(2024, 3, 2, 4, 30)
    assert rows[2].product_name == "café"
    assert rows[3].store_id == " 102 " and rows[3].quantity is None and rows[3].unit_price is None
    assert rows[3].event_time == dt.datetime(2024, 3, 1)
    # A compact message whose time is JSON null is still compact.
    assert rows[8].product_name == "x" and rows[8].event_time is None


def test_sales_rejections_follow_the_rules(messages):
    got = {r.offset: r.reason for r in quarantine_sale_messages(messages).collect()}
    for i, value in enumerate(CASES):
        assert got.get(i) == ref.sale_rejection(value), value


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_sales_decoding_matches_oracle_on_sample_tables(spark, data_root, folder_name):
    msgs = spark.read.parquet(f"{data_root}/{folder_name}/sale_messages.parquet")
    values = [(r.partition, r.offset, r.value) for r in msgs.select("partition", "offset", "value").collect()]
    expected = [(p, o, *ref.sale_row(None if v is None else bytes(v))) for p, o, v in values]
    actual = [tuple(r) for r in parse_sales(msgs, keep=("partition", "offset")).collect()]
    assert_same_rows(actual, expected, digits=9)
    reasons = [(p, o, ref.sale_rejection(None if v is None else bytes(v))) for p, o, v in values]
    expected_q = [r for r in reasons if r[2] is not None]
    actual_q = [(r.partition, r.offset, r.reason) for r in quarantine_sale_messages(msgs).collect()]
    assert_same_rows(actual_q, expected_q)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_inventory_decoding_matches_oracle(spark, data_root, folder_name):
    msgs = spark.read.parquet(f"{data_root}/{folder_name}/inventory_messages.parquet")
    values = [(r.partition, r.offset, r.value) for r in msgs.select("partition", "offset", "value").collect()]
    expected = [(p, o, *ref.inventory_row(None if v is None else bytes(v))) for p, o, v in values]
    parsed = parse_inventory(msgs).select("partition", "offset", "store_id", "product", "product_id",
                                          "new_stock_level", "event_time")
    assert_same_rows([tuple(r) for r in parsed.collect()], expected)
    reasons = [(p, o, ref.inventory_rejection(None if v is None else bytes(v))) for p, o, v in values]
    actual_q = [(r.partition, r.offset, r.reason) for r in quarantine_inventory_messages(msgs).collect()]
    assert_same_rows(actual_q, [r for r in reasons if r[2] is not None])


def test_valid_plus_quarantined_is_everything(spark, sf001):
    from posmart.operators.feed import valid_sale_messages
    msgs = spark.read.parquet(f"{sf001}/sale_messages.parquet")
    assert valid_sale_messages(msgs).count() + quarantine_sale_messages(msgs).count() == msgs.count()


def test_decoding_runs_without_python(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/sale_messages.parquet")
    plan = parse_sales(msgs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_text_after_a_payload_makes_it_invalid(spark):
    from posmart.functions.payloads import parse_struct
    from posmart.functions.times import parse_event_time

    good = '{"a":"x"}'
    # Deliberately corrupted payloads.
    texts = [good, good + " ", good + " xyz", good + good, good + "]", good + "}", good + "]}", good + "," + good]
    schema = T.StructType([T.StructField("a", T.StringType())])
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_struct(F.col("t"), schema).alias("p")).collect()
    assert [r["p"] is not None for r in rows] == [True, True] + [False] * 6
    times = spark.createDataFrame([("2026-03-01T10:00:00",), ("2026-03-01T10:00:00\n",)], "t string")
    assert [r[0] is None for r in times.select(parse_event_time("t")).collect()] == [False, True]


def test_huge_amounts_are_summed(spark):
    from posmart.functions.money import money_sum

    assert spark.createDataFrame([(1e17,), (2.5,)], "a double").select(money_sum("a")).first()[0] == pytest.approx(1e17)


# Made-up faulty payloads: more than one JSON value, or a value that closes a list around it.
NOT_ONE_VALUE = ['{"store_id":1,"product":"a"}],"x":[1', '{"store_id":1}],"x":[{}', '{"store_id":1} xyz', '{"store_id":1},{"store_id":2}',
                 '{"store_id":1},"x":{"a":1}', '{"store_id":1}]']


def test_queries_reject_text_around_an_object(spark, scratch):
    from posmart import entrypoints as q

    good = '{"store_id":1.10,"product":1e3,"quantity":1,"price":1,"total_amount":1,"new_stock_level":4,"timestamp":"2026-03-01"}'
    rows = [(None, t.encode(), "t", 0, k, dt.datetime(2026, 3, 1), 0) for k, t in enumerate([good, *NOT_ONE_VALUE])]
    for name in ("sale_messages", "inventory_messages"):
        spark.createDataFrame(rows, schemas.MESSAGE).write.parquet(f"{scratch}/{name}.parquet")
    sales = q.ingest_sales_stream(spark, scratch).collect()
    assert sorted(((r.store_id, r.product_name) for r in sales), key=str) == [("1.10", "1e3")] + [(None, None)] * len(NOT_ONE_VALUE)
    stock = {r.offset: (r.store_id, r.product) for r in q.ingest_inventory_stream(spark, scratch).collect()}
    assert stock == {0: ("1.10", "1e3")} | {k + 1: (None, None) for k in range(len(NOT_ONE_VALUE))}
    for split in (q.quarantine_sale_messages, q.quarantine_inventory_messages):
        assert {r.offset for r in split(spark, scratch).where("reason = 'not_json'").collect()} == set(range(1, len(rows)))
    assert [r.offset for r in q.dedup_sale_messages(spark, scratch).collect()] == [0]
    report = q.payload_kind_report(spark, scratch).first()
    assert (report.compact, report.detailed, report.not_object) == (1, 0, len(NOT_ONE_VALUE))


def test_whole_sales_are_not_parsed_again(messages):
    from posmart.functions.payloads import with_sale_rejection

    again = with_sale_rejection(messages).groupBy("reason").agg(F.count("_raw").alias("as_text"), F.count("*").alias("all")).collect()
    found = {r["reason"]: (r["as_text"], r["all"]) for r in again}
    assert found[None][0] == 0 < found[None][1]
    assert found["missing_field"][0] == found["missing_field"][1] > 0


def test_valid_sales_are_decoded_from_the_parse_that_checked_them(spark, messages, scratch, monkeypatch):
    from posmart import entrypoints as q
    from posmart.operators.feed import valid_sale_messages
    from posmart.plans import jobs
    from posmart.sources import tables

    monkeypatch.setattr(jobs, "parse_sales", None)
    written = []
    append = tables.append_rows
    monkeypatch.setattr(tables, "append_rows", lambda s, df, name: (append(s, df, name), written.append(name)))
    messages.write.parquet(f"{scratch}/sale_messages.parquet")
    q.quarantine_sale_messages(spark, scratch)
    assert_same_rows(spark_rows(jobs.raw_rows(spark, written[1])), spark_rows(parse_sales(valid_sale_messages(messages))), digits=9)
