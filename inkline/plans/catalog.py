"""Catalog jobs: the keyed table, point-in-time snapshots, lookups and the change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.operators import catalog as C
from inkline.operators.ingest import topic_partition
from inkline.operators.validate import validate_catalog_changes
from inkline.session import append_run, work_path
from inkline.sources.tables import catalog_changes, page_events


# Partitions of the change feed; every record of a content id goes to one of them.
FEED_PARTITIONS = 6


def catalog_apply_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply the change feed as a stream: quarantine rejects, upsert the keyed table by content id.

    The stream's checkpoint and tables live under ``root``; running again with
    the same root applies only changes that arrived since.
    """
    from inkline.session import table_path
    from inkline.streaming import catalog_feed

    root = root or work_path(spark, "catalog")
    catalog_feed.run(spark, table_path(tables_dir, "catalog_changes"), root)
    return catalog_feed.read_catalog(spark, root)


def catalog_apply_changes_batch(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The same table rebuilt from the whole feed in one batch run."""
    out_path = out_path or work_path(spark, "catalog-batch")
    changes = catalog_changes(spark, tables_dir)
    checked = validate_catalog_changes(changes)
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out_path}/quarantine")
    C.latest_rows(C.accepted_changes(changes)).write.mode("overwrite").parquet(f"{out_path}/table")
    return C.present(spark.read.parquet(f"{out_path}/table"))


def current_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog as the change feed leaves it (computed in the calling plan)."""
    return C.apply_changes(catalog_changes(spark, tables_dir))


def catalog_snapshot_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The catalog as it stood at ``as_of``; by default halfway through the feed's time span."""
    changes = catalog_changes(spark, tables_dir)
    if as_of is None:
        bounds = changes.agg(F.min("record_ts").alias("lo"), F.max("record_ts").alias("hi")).first()
        if bounds["lo"] is None:
            as_of = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        else:
            as_of = bounds["lo"] + (bounds["hi"] - bounds["lo"]) // 2
    return C.apply_changes(changes, F.lit(as_of).cast("timestamp"))


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each title with the time it was in force, for audits."""
    return C.history(catalog_changes(spark, tables_dir))


def catalog_change_outcomes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply the change feed as a stream; return applied and rejected changes per micro-batch and topic partition."""
    from inkline.session import table_path
    from inkline.streaming import catalog_feed

    root = root or work_path(spark, "catalog")
    catalog_feed.run(spark, table_path(tables_dir, "catalog_changes"), root)
    return catalog_feed.read_outcomes(spark, root)


def catalog_lookup(spark: SparkSession, tables_dir: str, ids: DataFrame | list[str] | None = None) -> DataFrame:
    """Catalog rows for a set of ids; by default every content id the event topic mentions."""
    if ids is None:
        ids = page_events(spark, tables_dir).select("content_id")
    elif isinstance(ids, list):
        ids = spark.createDataFrame([(i,) for i in ids], "content_id string")
    return C.lookup(current_catalog(spark, tables_dir), ids)


def catalog_change_records(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Change-feed records of accepted changes, appended one partition per content id. Returns the records of this run."""
    out_path = out_path or work_path(spark, "catalog-feed")
    records = C.change_records(catalog_changes(spark, tables_dir)).withColumn(
        "feed_part", topic_partition(F.col("record_key"), FEED_PARTITIONS)
    )
    appended = append_run(records.sortWithinPartitions("feed_part"), out_path, "feed_part")
    return appended.select("topic_part", "topic_offset", "record_key", "value")


def catalog_change_decode(spark: SparkSession, tables_dir: str, outcomes_path: str | None = None) -> DataFrame:
    """The stored records of the change feed, read back into typed changes for the search indexer.

    Records that can't be read are skipped. Their number is appended to the table at ``outcomes_path``, one row per topic partition.
    """
    records = catalog_change_records(spark, tables_dir)
    append_run(C.decode_outcomes(records), outcomes_path or work_path(spark, "catalog-decode-outcomes"))
    return C.decode_change_records(records)


# Expected-result SQL (DuckDB, tables as views under their names) for the catalog jobs.

CATALOG_TABLE_SQL = r"""
SELECT content_id, title, coalesce(description, '') AS description, coalesce(tags, []::VARCHAR[]) AS tags,
       make_timestamp(updated_at_ms * 1000) AS updated_at
FROM catalog_changes
WHERE coalesce(regexp_matches(content_id, '[^\x00-\x20]'), false)
  AND coalesce(regexp_matches(title, '[^\x00-\x20]'), false)
QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY topic_offset DESC, record_ts DESC) = 1
"""

CATALOG_LOOKUP_SQL = f"""
SELECT * FROM ({CATALOG_TABLE_SQL}) c
WHERE c.content_id IN (SELECT content_id FROM page_events)
"""

CATALOG_SNAPSHOT_AS_OF_SQL = r"""
WITH bounds AS (SELECT min(record_ts) AS lo, max(record_ts) AS hi FROM catalog_changes),
as_of AS (SELECT lo + (hi - lo) / 2 AS t FROM bounds)
SELECT content_id, title, coalesce(description, '') AS description, coalesce(tags, []::VARCHAR[]) AS tags,
       make_timestamp(updated_at_ms * 1000) AS updated_at
FROM catalog_changes, as_of
WHERE record_ts <= as_of.t
  AND coalesce(regexp_matches(content_id, '[^\x00-\x20]'), false)
  AND coalesce(regexp_matches(title, '[^\x00-\x20]'), false)
QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY topic_offset DESC, record_ts DESC) = 1
"""
