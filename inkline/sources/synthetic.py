"""Synthetic event topics of any size, for load tests of the ranking jobs.

Rows come from ``spark.range`` and every field is a hash of the row number
and a seed, so generation is fully parallel, needs no driver-side data and
gives the same table for the same arguments. Defaults follow the service's
load generator: users ``u-1``..``u-1000``, items ``w-1``..``w-500`` chosen
uniformly, 90% views and otherwise likes, and a steady rate of events per
second spread over the topic's partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.operators.ingest import TOPIC_PARTITIONS, topic_partition

DEFAULT_USERS = 1000
DEFAULT_ITEMS = 500
DEFAULT_VIEW_SHARE = 0.9
DEFAULT_EVENTS_PER_SECOND = 100


def _unit(seed: int, salt: str, n: Column) -> Column:
    """A uniform number in [0, 1) from the row number, the seed and a per-field salt."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), n)
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def _uuid_text(hex32: Column) -> Column:
    """32 hexadecimal digits written as 8-4-4-4-12."""
    return F.concat_ws(
        "-", *[F.substring(hex32, start, length) for start, length in [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]]
    )


def synthetic_events(
    spark: SparkSession,
    rows: int,
    seed: int = 42,
    users: int = DEFAULT_USERS,
    items: int = DEFAULT_ITEMS,
    view_share: float = DEFAULT_VIEW_SHARE,
    events_per_second: int = DEFAULT_EVENTS_PER_SECOND,
    start: dt.datetime = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc),
    partitions: int | None = None,
) -> DataFrame:
    """An event topic table with the columns of ``page_events``.

    Records are keyed by content id; offsets rise with the row number inside
    each topic partition, and record times rise with the row number.
    """
    n = F.col("id")
    start_ms = int(start.timestamp() * 1000)
    t_ms = F.lit(start_ms) + (n * 1000 / F.lit(events_per_second)).cast("bigint")
    user = (F.floor(_unit(seed, "user", n) * users) + 1).cast("bigint")
    item = (F.floor(_unit(seed, "item", n) * items) + 1).cast("bigint")
    action = F.when(_unit(seed, "action", n) < view_share, F.lit("view")).otherwise(F.lit("like"))
    content = F.concat(F.lit("w-"), item.cast("string"))
    base = spark.range(0, rows, numPartitions=partitions or spark.sparkContext.defaultParallelism).select(
        n,
        _uuid_text(F.md5(F.concat_ws(":", F.lit(str(seed)), n.cast("string")))).alias("event_id"),
        F.concat(F.lit("u-"), user.cast("string")).alias("user_id"),
        content.alias("content_id"),
        t_ms.alias("ts"),
        F.struct(
            action.alias("action"),
            F.lit(None).cast("string").alias("session_id"),
            F.lit(None).cast("string").alias("device_type"),
            F.lit(None).cast("string").alias("referrer"),
        ).alias("props"),
        content.alias("record_key"),
        topic_partition(content, TOPIC_PARTITIONS).alias("topic_part"),
        F.timestamp_millis(t_ms).alias("record_ts"),
    )
    # The row number itself is a valid offset: it rises with arrival in every partition, with gaps.
    return base.withColumnRenamed("id", "topic_offset").select(
        "event_id", "user_id", "content_id", "ts", "props", "record_key", "topic_part", "topic_offset", "record_ts"
    )
