"""Archive of the event topic: every valid event once, stored by day.

Each micro-batch adds the events that no earlier batch stored, comparing only
the days it touches, and puts invalid records with their errors in a
quarantine. A replayed batch replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inkline.operators.audience import ARCHIVE_COLUMNS, archive_rows
from inkline.operators.validate import validate_topic_events
from inkline.streaming.state import file_stream, read_batches, schema_of, write_batch

ARCHIVE_SCHEMA = schema_of(
    "day DATE, event_id STRING, user_id STRING, content_id STRING, ts BIGINT, action STRING, session_id STRING, "
    "device_type STRING, referrer STRING, record_ts TIMESTAMP"
)


def process_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store one micro-batch's new events and its invalid records."""
    checked = validate_topic_events(batch).persist()
    try:
        write_batch(checked.where(~F.col("valid")), f"{root}/quarantine", batch_id)
        arrived = archive_rows(checked.where("valid"))
        stored = read_batches(batch.sparkSession, f"{root}/events", ARCHIVE_SCHEMA, before=batch_id)
        stored = stored.join(arrived.select("day").distinct(), "day", "left_semi").select(*ARCHIVE_COLUMNS)
        both = arrived.withColumn("known", F.lit(False)).unionByName(stored.withColumn("known", F.lit(True)))
        new = both.groupBy(*ARCHIVE_COLUMNS).agg(F.max("known").alias("known")).where(~F.col("known")).drop("known")
        write_batch(new, f"{root}/events", batch_id, "day")
    finally:
        checked.unpersist()


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/events", ARCHIVE_SCHEMA).select(*ARCHIVE_COLUMNS)


def run(
    spark: SparkSession, source_path: str, root: str, max_files_per_trigger: int | None = None, schema: StructType | None = None
) -> None:
    """Archive what arrived since the last run with the same ``root``."""
    stream = file_stream(spark, source_path, max_files_per_trigger, schema)
    query = stream.writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, root))
    query.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
