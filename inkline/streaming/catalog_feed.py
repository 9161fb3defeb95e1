"""Catalog change feed consumers: the keyed catalog table and the search index.

Each micro-batch validates its changes (rejects go to a quarantine with their
field errors and are counted), folds accepted changes into the stored winning
row of each touched content id, and writes the new rows as that batch's
version. With the index enabled, each touched document's postings are
replaced, so old terms stop matching, and field statistics are revised by the
difference. No batch reads or writes more than its own documents and their
share of the merging of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from inkline.operators import catalog as C
from inkline.operators.validate import validate_catalog_changes
from inkline.session import materialize
from inkline.streaming import document_index
from inkline.streaming.state import BATCH_COLUMN, file_stream, read_batches, read_state, schema_of, write_batch, write_state

ROWS_SCHEMA = schema_of(
    "content_id STRING, title STRING, description STRING, tags ARRAY<STRING>, "
    "updated_at_ms BIGINT, topic_offset BIGINT, record_ts TIMESTAMP"
)
OUTCOMES_SCHEMA = schema_of("topic_part INT, first_offset BIGINT, last_offset BIGINT, applied BIGINT, rejected BIGINT")


def process_batch(batch: DataFrame, batch_id: int, root: str, with_index: bool = False) -> None:
    """Apply one micro-batch of changes; the batch is read from its source once."""
    batch.persist()
    try:
        _process_batch(batch, batch_id, root, with_index)
    finally:
        batch.unpersist()


def _process_batch(batch: DataFrame, batch_id: int, root: str, with_index: bool) -> None:
    spark = batch.sparkSession
    checked = validate_catalog_changes(batch)
    rejected = checked.where(~F.col("valid"))
    write_batch(rejected, f"{root}/quarantine", batch_id)
    write_batch(
        checked.groupBy("topic_part").agg(
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
            F.count_if("valid").alias("applied"),
            F.count_if(~F.col("valid")).alias("rejected"),
        ),
        f"{root}/outcomes",
        batch_id,
    )
    accepted = C.accepted_changes(batch)
    stored = read_state(spark, f"{root}/rows", ROWS_SCHEMA, ["content_id"], before=batch_id).select(
        *ROWS_SCHEMA.fieldNames()
    )
    touched_ids = accepted.select("content_id").distinct()
    carried = stored.join(touched_ids, "content_id", "left_semi")
    winners = materialize(C.latest_rows(carried.unionByName(accepted.select(*ROWS_SCHEMA.fieldNames()))).select(*ROWS_SCHEMA.fieldNames()))
    write_state(winners, f"{root}/rows", batch_id, ["content_id"])
    if with_index:
        document_index.update(C.present(winners), f"{root}/index", batch_id)


def read_rows(spark: SparkSession, root: str) -> DataFrame:
    """Winning stored row per content id, with the batch that wrote it."""
    return read_state(spark, f"{root}/rows", ROWS_SCHEMA, ["content_id"])


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return C.present(read_rows(spark, root))


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Applied and rejected changes per micro-batch and topic partition, with the offsets they cover."""
    return read_batches(spark, f"{root}/outcomes", OUTCOMES_SCHEMA).select(BATCH_COLUMN, *OUTCOMES_SCHEMA.fieldNames())


def read_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings of every document's latest version only."""
    return document_index.read_postings(spark, f"{root}/index")


def read_field_stats(spark: SparkSession, root: str) -> DataFrame:
    return document_index.read_field_stats(spark, f"{root}/index")


def start(
    spark: SparkSession,
    source_path: str,
    root: str,
    with_index: bool = False,
    max_files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> StreamingQuery:
    stream = file_stream(spark, source_path, max_files_per_trigger, schema)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, root, with_index))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def run(spark: SparkSession, source_path: str, root: str, with_index: bool = False, **kw) -> None:
    start(spark, source_path, root, with_index, **kw).awaitTermination()
