"""The event topic as Spark's Kafka source delivers it, mapped to the topic table's columns.

A Kafka record arrives as ``key`` and ``value`` bytes with its ``partition``,
``offset`` and ``timestamp``. The value is the JSON event the ingest service
publishes (``eventId``, ``userId``, ``contentId``, ``ts``, ``props.action``).
The mapping is a pure DataFrame function, so the same code turns a stream
from a broker or a batch of stored records into ``page_events`` rows that
the ranking jobs read. No broker is reachable here, so the Kafka reader is
exercised only through the mapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIRE_SCHEMA = T.StructType(
    [
        T.StructField("eventId", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("contentId", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField(
            "props",
            T.StructType(
                [
                    T.StructField("action", T.StringType()),
                    T.StructField("sessionId", T.StringType()),
                    T.StructField("deviceType", T.StringType()),
                    T.StructField("referrer", T.StringType()),
                ]
            ),
        ),
    ]
)


def records_to_events(records: DataFrame) -> DataFrame:
    """Kafka-shaped rows (key, value, partition, offset, timestamp) as ``page_events`` rows.

    A value that is not an event object gives null event fields; the record
    still keeps its key and position, as the counting stream counts keys.
    """
    e = F.from_json(F.col("value").cast("string"), WIRE_SCHEMA, {"mode": "PERMISSIVE"})
    return records.select(
        e.alias("e"),
        F.col("key").cast("string").alias("record_key"),
        F.col("partition").cast("int").alias("topic_part"),
        F.col("offset").cast("bigint").alias("topic_offset"),
        F.col("timestamp").alias("record_ts"),
    ).select(
        F.col("e.eventId").alias("event_id"),
        F.col("e.userId").alias("user_id"),
        F.col("e.contentId").alias("content_id"),
        F.col("e.ts").alias("ts"),
        F.when(
            F.col("e.props").isNotNull(),
            F.struct(
                F.col("e.props.action").alias("action"),
                F.col("e.props.sessionId").alias("session_id"),
                F.col("e.props.deviceType").alias("device_type"),
                F.col("e.props.referrer").alias("referrer"),
            ),
        ).alias("props"),
        "record_key",
        "topic_part",
        "topic_offset",
        "record_ts",
    )


def event_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """The event topic read from a broker as a stream of ``page_events`` rows (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", options.pop("startingOffsets", "earliest"))
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return records_to_events(reader.load())


def events_to_records(events: DataFrame) -> DataFrame:
    """``page_events`` rows as Kafka-shaped rows (the inverse mapping, for writing a topic)."""
    value = F.to_json(
        F.struct(
            F.col("event_id").alias("eventId"),
            F.col("user_id").alias("userId"),
            F.col("content_id").alias("contentId"),
            F.col("ts").alias("ts"),
            F.when(
                F.col("props").isNotNull(),
                F.struct(
                    F.col("props.action").alias("action"),
                    F.col("props.session_id").alias("sessionId"),
                    F.col("props.device_type").alias("deviceType"),
                    F.col("props.referrer").alias("referrer"),
                ),
            ).alias("props"),
        )
    )
    return events.select(
        F.col("record_key").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.col("topic_part").alias("partition"),
        F.col("topic_offset").alias("offset"),
        F.col("record_ts").alias("timestamp"),
    )
