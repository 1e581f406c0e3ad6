"""Session, shared-folder and connector settings."""

from __future__ import annotations

import pytest

from posmart import config
from posmart.sources.topics import TopicSource, read_event_stream, replay_events


def test_iceberg_catalog_settings():
    # Bucket, host and class names below are made up for the test.
    hadoop = config.iceberg_catalog_settings("lake", "hadoop", warehouse="s3a://b/wh", default=True)
    assert hadoop["spark.sql.catalog.lake"] == config.ICEBERG_CATALOG
    assert hadoop["spark.sql.catalog.lake.type"] == "hadoop"
    assert hadoop["spark.sql.catalog.lake.warehouse"] == "s3a://b/wh"
    assert hadoop["spark.sql.defaultCatalog"] == "lake"
    assert hadoop["spark.sql.extensions"] == config.ICEBERG_EXTENSIONS
    hive = config.iceberg_catalog_settings("h", "hive", uri="thrift://metastore:9083")
    assert hive["spark.sql.catalog.h.uri"] == "thrift://metastore:9083"
    custom = config.iceberg_catalog_settings("g", "custom", warehouse="s3a://b/wh",
                                             catalog_impl="org.example.Catalog", io_impl="org.example.IO")
    assert custom["spark.sql.catalog.g.catalog-impl"] == "org.example.Catalog"
    assert custom["spark.sql.catalog.g.io-impl"] == "org.example.IO"
    with pytest.raises(ValueError):
        config.iceberg_catalog_settings("x", "hive")
    with pytest.raises(ValueError):
        config.iceberg_catalog_settings("x", "custom")


def test_s3a_settings_carry_no_keys():
    # A made-up provider class name; no credential appears anywhere.
    s = config.s3a_settings("com.example.ProviderChain", path_style=True, multipart_size="64M")
    assert s["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert s["spark.hadoop.fs.s3a.multipart.size"] == "64M"
    assert not any("secret" in k or "access.key" in k for k in s)


def test_session_is_utc_and_shared_folder_is_set(spark):
    config.use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    base = config.shared_dir(spark)
    assert base and config.run_dir(spark, "x").startswith(base)
    assert config.run_dir(spark, "x") != config.run_dir(spark, "x")


def test_kafka_source_is_declared_lazily(spark):
    source = TopicSource(kind="kafka", servers="broker:9092", topic="pos_transactions")
    # Without the connector on the classpath, the source fails when it is resolved.
    with pytest.raises(Exception):
        replay_events(spark, source).schema
    with pytest.raises(Exception):
        read_event_stream(spark, source).schema
