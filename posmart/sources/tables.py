"""Tables: reading a folder of Parquet tables and managing catalog tables.

Raw and mart tables live in the session catalog as Parquet tables with an
explicit location, partitioned by day.  Writes go through SQL-style
``INSERT`` semantics so a job replaces exactly what it means to replace:
the whole table, or only the day partitions it rebuilt.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posmart.schemas import ddl

# Second partition column of a table that streams append to: one value for each
# micro-batch, and ``LOADED`` for rows written by batch jobs.
BATCH = "ingest_batch"
LOADED = "loaded"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A whole catalog table."""
    return spark.table(name)


def create_namespace(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name}")


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 partitioned_by: str | None = None, location: str | None = None,
                 fmt: str = "parquet") -> None:
    """Create a table if it is missing; re-attach existing day partitions.

    The partition column is the last column of ``schema`` when given, as Spark
    keeps partition columns at the end of a file-source table.
    """
    clauses = [f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING {fmt}"]
    if partitioned_by:
        clauses.append(f"PARTITIONED BY ({partitioned_by})")
    if location:
        clauses.append(f"LOCATION '{location}'")
    spark.sql(" ".join(clauses))
    if partitioned_by and (location is None or path_exists(spark, location)):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the cluster's file system client."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def table_format(spark: SparkSession, name: str) -> str:
    """The format a table was created with, in lower case."""
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.lower("col_name") == "provider").first()
    return row["data_type"].lower() if row else ""


def table_columns(spark: SparkSession, name: str) -> list[str]:
    return spark.table(name).columns


@contextlib.contextmanager
def _overwrite_mode(spark: SparkSession, mode: str) -> Iterator[None]:
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _by_name(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Columns in the table's order, rebalanced on the table's partition columns.

    The rebalance lets adaptive execution write each day partition from a few
    right-sized tasks instead of one small file per task and day.
    """
    columns = table_columns(spark, name)
    if BATCH in columns and BATCH not in df.columns:
        df = df.withColumn(BATCH, F.lit(LOADED))
    ordered = df.select(*[F.col(c) for c in columns])
    parts = partition_columns(spark, name)
    return ordered.hint("rebalance", *parts) if parts else ordered


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def append_rows(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Append rows, matching columns by name."""
    _by_name(spark, df, name).write.insertInto(name, overwrite=False)


def overwrite_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Replace every partition of a table (days absent from ``df`` disappear)."""
    with _overwrite_mode(spark, "static"):
        _by_name(spark, df, name).write.insertInto(name, overwrite=True)


def insert_overwrite_partitions(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Replace exactly the partitions ``df`` has rows for (dynamic overwrite)."""
    with _overwrite_mode(spark, "dynamic"):
        _by_name(spark, df, name).write.insertInto(name, overwrite=True)


def overwrite_partitions(spark: SparkSession, df: DataFrame, name: str, partition_col: str,
                         staging: str, replace_values: Iterable | None = None) -> None:
    """Replace only the partitions ``df`` covers, plus the listed ones.

    The new rows are first written once to ``staging`` (a fresh folder under the
    shared folder), which cuts their lineage and lets the set of partitions they
    fill be read from the folder layout instead of recomputing them.  Partitions
    named in ``replace_values`` that hold rows but get none are emptied by a static
    single-partition overwrite; every other partition keeps its files.  In a table that
    streams append to, a day's partition holds one more for each micro-batch, and all of
    them are replaced, one day at a time.
    """
    (df.hint("rebalance", partition_col).write.mode("errorifexists")
     .partitionBy(partition_col).parquet(staging))
    staged = df.sparkSession.read.schema(df.schema).parquet(staging)
    wanted = set(replace_values or [])

    def values(frame: DataFrame) -> set:
        # Distinct values of a partition column are answered from the layout.
        return {r[0] for r in frame.select(partition_col).distinct()
                .where(F.col(partition_col).between(min(wanted), max(wanted))).collect()}

    if BATCH in table_columns(spark, name):
        wanted = wanted or {r[0] for r in staged.select(partition_col).distinct().collect()}
        columns = [c for c in table_columns(spark, name) if c not in (partition_col, BATCH)]
        for value in sorted((values(spark.table(name)) | values(staged)) & wanted):
            rows = staged.where(F.col(partition_col) == F.lit(value)).select(*columns)
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({partition_col} = '{value}', {BATCH}) "
                      f"SELECT *, '{LOADED}' FROM {{rows}}", rows=rows)
        return
    with _overwrite_mode(spark, "dynamic"):
        _by_name(spark, staged, name).write.insertInto(name, overwrite=True)
    if not wanted:
        return

    stale = sorted((values(spark.table(name)) & wanted) - values(staged))
    if not stale:
        return
    schema = spark.table(name).schema
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != partition_col]))
    view = f"posmart_empty_{abs(hash(name))}"
    empty.createOrReplaceTempView(view)
    for value in stale:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({partition_col} = '{value}') "
                  f"SELECT * FROM {view}")
    spark.catalog.dropTempView(view)


def table_location(spark: SparkSession, name: str) -> DataFrame:
    """Where a table is stored: the ``Location`` row of its description."""
    return (spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
            .where(F.col("col_name") == "Location")
            .select(F.col("data_type").alias("location")))


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    return spark.sql(f"SHOW TABLES IN {namespace}")


def insert_values(spark: SparkSession, name: str, rows: list[tuple], columns: list[str],
                  stamp_column: str | None = None) -> None:
    """Append literal rows, stamping ``stamp_column`` with the current time."""
    schema = spark.table(name).schema
    given = T.StructType([schema[c] for c in columns])
    df = spark.createDataFrame(rows, given)
    if stamp_column:
        df = df.withColumn(stamp_column, F.current_timestamp())
    append_rows(spark, df, name)
