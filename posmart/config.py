"""Session settings and where jobs keep their state.

The business day is the UTC calendar day, so every job pins the session time
zone to UTC.  Jobs that write tables, streams that keep checkpoints and plans
that cut lineage all work under one shared folder: the one the cluster names
in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution coalesces small shuffle
# partitions and splits skewed join partitions at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "posmart",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (UTC business days)."""
    for key in ("spark.sql.session.timeZone", "spark.sql.parquet.outputTimestampType"):
        spark.conf.set(key, SESSION_SETTINGS[key])


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder set, a fresh temporary folder is made
    and registered as the checkpoint folder; on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="posmart-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job under the shared folder."""
    base = shared_dir(spark)
    return f"{base}/posmart-runs/{job}/{uuid.uuid4().hex}"


# --- connector settings -----------------------------------------------------------
# Settings maps to pass as ``build_session(extra=...)``.  The connectors themselves
# (the Iceberg runtime, the S3A file system, the Kafka source) must be on the
# cluster's classpath.

ICEBERG_CATALOG = "org.apache.iceberg.spark.SparkCatalog"
ICEBERG_EXTENSIONS = "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions"


def iceberg_catalog_settings(name: str, kind: str, warehouse: str | None = None,
                             uri: str | None = None, catalog_impl: str | None = None,
                             io_impl: str | None = None, default: bool = False) -> dict[str, str]:
    """Settings registering an Iceberg catalog called ``name``.

    ``kind`` is ``"hadoop"`` (tables under ``warehouse``), ``"hive"`` (a metastore
    at ``uri``) or ``"custom"`` (``catalog_impl``, e.g. a cloud catalog, with an
    optional ``io_impl``).  ``default`` makes it the session's default catalog.
    """
    prefix = f"spark.sql.catalog.{name}"
    out = {prefix: ICEBERG_CATALOG, "spark.sql.extensions": ICEBERG_EXTENSIONS}
    if kind in ("hadoop", "hive"):
        out[f"{prefix}.type"] = kind
    elif kind == "custom":
        if not catalog_impl:
            raise ValueError("a custom catalog needs catalog_impl")
        out[f"{prefix}.catalog-impl"] = catalog_impl
    else:
        raise ValueError(f"unknown catalog kind {kind!r}")
    if kind == "hive" and not uri:
        raise ValueError("a hive catalog needs the metastore uri")
    if uri:
        out[f"{prefix}.uri"] = uri
    if warehouse:
        out[f"{prefix}.warehouse"] = warehouse
    if io_impl:
        out[f"{prefix}.io-impl"] = io_impl
    if default:
        out["spark.sql.defaultCatalog"] = name
    return out


def s3a_settings(credentials_provider: str | None = None, path_style: bool = False,
                 multipart_size: str | None = None) -> dict[str, str]:
    """Object-store settings for ``s3a://`` warehouses; credentials come from the
    provider chain named here, never from literal keys."""
    out = {"spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem"}
    if credentials_provider:
        out["spark.hadoop.fs.s3a.aws.credentials.provider"] = credentials_provider
    if path_style:
        out["spark.hadoop.fs.s3a.path.style.access"] = "true"
    if multipart_size:
        out["spark.hadoop.fs.s3a.multipart.size"] = multipart_size
    return out
