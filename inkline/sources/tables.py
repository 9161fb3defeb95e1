"""Readers for the service's raw tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkline.session import table_path

PAGE_EVENTS = "page_events"
INGEST_BODIES = "ingest_bodies"
CATALOG_CHANGES = "catalog_changes"
SEARCH_REQUESTS = "search_requests"
REQUEST_LOG = "request_log"
GATEWAY_LINES = "gateway_lines"
METRIC_SAMPLES = "metric_samples"
RANK_METRIC_SAMPLES = "rank_metric_samples"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filter pushdown happen at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def page_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAGE_EVENTS)


def ingest_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw request bodies. Of a key that a JSON object repeats, the last value counts, as in the service."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, tables_dir, INGEST_BODIES)


def catalog_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CATALOG_CHANGES)


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SEARCH_REQUESTS)


def request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REQUEST_LOG)


def gateway_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, GATEWAY_LINES)


def metric_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, METRIC_SAMPLES)
