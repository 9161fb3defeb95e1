"""The ranking stream: window counts per content key, kept current from the event topic.

Each micro-batch is processed with the batch operators: records without a key
are skipped, a record is dropped for a size when its window already closed
(its end is at or before the greatest record time seen earlier in its topic
partition, carried between batches as a tiny per-partition state table), and
the batch's counts are added to the stored counts of the rows it touches. The
revised counts are written as that batch's version of those rows, so a
revised count replaces the earlier one and is never added to it twice.

Spark's own watermark is global and lags behind the per-partition rule, so
lateness is decided here from the topic order instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from inkline.operators import ranking as R
from inkline.streaming.state import file_stream, read_state, schema_of, write_state

COUNTS_SCHEMA = schema_of(
    "window_sec INT, window_end_ms BIGINT, content_id STRING, cnt BIGINT, last_write_ms BIGINT"
)
MAX_SEEN_SCHEMA = schema_of("topic_part INT, max_seen_ms BIGINT")
# Files are sorted by time first, so that a batch opens only the parts that hold its windows.
COUNT_KEYS = ["window_end_ms", "window_sec", "content_id"]
# What counting needs of a topic record.
RECORD_COLUMNS = ["record_key", "record_ts", "topic_part", "topic_offset"]


def process_batch(
    batch: DataFrame,
    batch_id: int,
    state_root: str,
    sizes: Sequence[int] = R.DEFAULT_SIZES,
) -> None:
    """Fold one micro-batch into the counts table; the batch is read from its source once."""
    batch = batch.select(*RECORD_COLUMNS)
    batch.persist()
    try:
        _process_batch(batch, batch_id, state_root, sizes)
    finally:
        batch.unpersist()


def _process_batch(
    batch: DataFrame,
    batch_id: int,
    state_root: str,
    sizes: Sequence[int] = R.DEFAULT_SIZES,
) -> None:
    """Fold one micro-batch of topic records into the counts table under ``state_root``.

    Stored counts are read only for the span of time that the batch's records cover, so a batch costs the
    same however long the stream has run.
    """
    spark = batch.sparkSession
    prior_max = read_state(spark, f"{state_root}/max_seen", MAX_SEEN_SCHEMA, ["topic_part"], before=batch_id).select(
        "topic_part", "max_seen_ms"
    )
    records = R.keyed_records(batch)
    marked = R.mark_late(records, sizes, prior_max=prior_max)
    delta = R.aggregate_counts(marked.where(~F.col("late")))
    first, last = batch.agg(F.unix_millis(F.min("record_ts")), F.unix_millis(F.max("record_ts"))).first()
    covered = F.col("window_end_ms").between(first or 0, (last or 0) + 1000 * max(sizes))
    stored = read_state(spark, f"{state_root}/counts", COUNTS_SCHEMA, COUNT_KEYS, before=batch_id).where(covered)
    revised = (
        delta.unionByName(stored.join(delta.select(*COUNT_KEYS), COUNT_KEYS, "left_semi").select(*delta.columns))
        .groupBy(*COUNT_KEYS)
        .agg(F.sum("cnt").cast("bigint").alias("cnt"), F.max("last_write_ms").alias("last_write_ms"))
    )
    seen = (
        records.groupBy("topic_part")
        .agg(F.max("t").alias("max_seen_ms"))
        .unionByName(prior_max)
        .groupBy("topic_part")
        .agg(F.max("max_seen_ms").alias("max_seen_ms"))
    )
    write_state(revised, f"{state_root}/counts", batch_id, COUNT_KEYS)
    write_state(seen, f"{state_root}/max_seen", batch_id, ["topic_part"])


def start(
    spark: SparkSession,
    source_path: str,
    state_root: str,
    sizes: Sequence[int] = R.DEFAULT_SIZES,
    max_files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> StreamingQuery:
    """Start the counting stream over a folder of topic record files; runs until input is drained."""
    stream = file_stream(spark, source_path, max_files_per_trigger, schema)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, state_root, sizes))
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """The counts table as the stream leaves it."""
    return read_state(spark, f"{state_root}/counts", COUNTS_SCHEMA, COUNT_KEYS).select(*COUNTS_SCHEMA.fieldNames())


def run(spark: SparkSession, source_path: str, state_root: str, **kw) -> DataFrame:
    query = start(spark, source_path, state_root, **kw)
    query.awaitTermination()
    return read_counts(spark, state_root)
