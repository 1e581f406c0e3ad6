"""Catalog operators: namespaces, tables, literal inserts, listings and locations."""

from __future__ import annotations

import uuid

from pyspark.sql import types as T

from posmart.operators.dashboard import sort_rows
from posmart.sources import tables


def test_namespace_table_insert_and_inspect(spark, scratch):
    ns = f"retail_{uuid.uuid4().hex[:8]}"
    tables.create_namespace(spark, ns)
    tables.create_namespace(spark, ns)
    name = f"{ns}.smoke"
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("ts", T.TimestampType())])
    location = f"{scratch}/smoke"
    tables.create_table(spark, name, schema, location=location)
    tables.create_table(spark, name, schema, location=location)
    # Made-up smoke rows.
    tables.insert_values(spark, name, [(2, "test2"), (1, "test1")], ["id", "name"], stamp_column="ts")
    rows = sort_rows(tables.scan_table(spark, name), "id").collect()
    assert [(r.id, r.name) for r in rows] == [(1, "test1"), (2, "test2")]
    assert all(r.ts is not None for r in rows)
    assert [r.tableName for r in tables.list_tables(spark, ns).collect()] == ["smoke"]
    where = tables.table_location(spark, name).first().location
    assert where.rstrip("/").endswith("/smoke")
    # A rerun inserts the rows again (append semantics).
    tables.insert_values(spark, name, [(3, "test3")], ["id", "name"], stamp_column="ts")
    assert tables.scan_table(spark, name).count() == 3


def test_sort_rows_descending_puts_nulls_last(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "d int")
    assert [r.d for r in sort_rows(df, "d", descending=True).collect()] == [3, 1, None]
