"""First set-up of the raw sales table and the daily mart in a catalog.

The catalog and the table format are settings.  A format with hidden partitioning, such as
Iceberg, derives the day from ``event_time`` itself.  A Parquet table has a day column for
it and one for the stream's micro-batches.  Ingest, mart and refresh jobs take the tables'
names and work with both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posmart import schemas
from posmart.config import use_utc
from posmart.plans.jobs import with_event_day
from posmart.sources import tables

# Table name, columns, and the column whose day partitions the table.
TABLES = [("raw.pos_transactions", schemas.RAW, "event_time"), ("marts.daily_sales_summary", schemas.DETAIL_MART, "sale_date")]
HIDDEN_PARTITIONS = {"iceberg"}


def table_ddl(name: str, schema: T.StructType, day: str, fmt: str) -> str:
    """The statement that creates a table partitioned by the day of column ``day``."""
    part = f"`{day}`"
    if schema[day].dataType == T.TimestampType():
        if fmt in HIDDEN_PARTITIONS:
            part = f"days(`{day}`)"
        else:
            schema = T.StructType([*schema.fields, T.StructField("event_date", T.DateType()), T.StructField(tables.BATCH, T.StringType())])
            part = f"event_date, {tables.BATCH}"
    return f"CREATE TABLE IF NOT EXISTS {name} ({schemas.ddl(schema)}) USING {fmt} PARTITIONED BY ({part})"


def full_name(name: str, catalog: str | None, prefix: str = "") -> str:
    return ".".join([*([catalog] if catalog else []), prefix + name])


def create_tables(spark: SparkSession, fmt: str = "parquet", catalog: str | None = None, prefix: str = "") -> None:
    """Create the namespaces and tables that are missing; ``prefix`` goes before the namespaces' names."""
    use_utc(spark)
    for name, schema, day in TABLES:
        table = full_name(name, catalog, prefix)
        tables.create_namespace(spark, table.rpartition(".")[0])
        spark.sql(table_ddl(table, schema, day, fmt))


def load_tables(spark: SparkSession, rows: dict[str, DataFrame], catalog: str | None = None, prefix: str = "") -> None:
    """Append the given rows to each table that is still empty."""
    for name, _, day in TABLES:
        table = full_name(name, catalog, prefix)
        if spark.table(table).isEmpty():
            tables.append_rows(spark, with_event_day(rows[name]) if day == "event_time" else rows[name], table)


def describe_tables(spark: SparkSession, catalog: str | None = None, prefix: str = "") -> DataFrame:
    """One row for each column, with its type, whether its day partitions the table, and how
    many rows hold a value.  Columns that only serve partitioning are left out."""
    found = []
    for name, schema, day in TABLES:
        table = spark.table(full_name(name, catalog, prefix))
        counts = table.agg(*[F.count(c).alias(c) for c in schema.names])
        found.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(k + 1).alias("position"), F.lit(c).alias("column_name"),
                     F.lit(table.schema[c].dataType.simpleString()).alias("data_type"), F.lit(c == day).alias("partitioned"),
                     F.col(c).alias("filled_rows")) for k, c in enumerate(schema.names)]))))
    return reduce(DataFrame.unionByName, found)
