"""Tables written one micro-batch at a time, safe to replay.

Each micro-batch writes its rows to its own ``batch_id=N`` folder, replacing
that folder if the batch is replayed after a failure, and computes only from
folders of earlier batches. Readers take, per key, the row of the greatest
batch id. What a batch writes and reads follows its own size, not the table's:
earlier folders are merged as they add up. A replayed batch therefore rewrites exactly what it wrote before,
and a restart neither loses nor double-counts input.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from inkline.session import is_missing

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/{BATCH_COLUMN}={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All rows written by batches (optionally only those before ``before``), with ``batch_id``."""
    full = StructType(list(schema.fields)).add(BATCH_COLUMN, "long")
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], full)
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < before)
    return df


def live_batches(last: int) -> list[int]:
    """The batches whose folders hold the whole state after batch ``last``, newest first: one for each set bit of their number.

    A batch takes in the folders of the batches just before it as a carry takes in the lower digits of a binary number. So each row is rewritten
    a few times only, however long the stream runs, and readers open few folders.
    """
    count, found = last + 1, []
    while count > 0:
        found.append(count - 1)
        count &= count - 1
    return found


def last_batch(spark: SparkSession, path: str, schema: StructType) -> int:
    """The latest batch with rows at ``path``, or -1. An empty one changed nothing."""
    row = read_batches(spark, path, schema).agg(F.max(BATCH_COLUMN)).first()
    return -1 if row[0] is None else int(row[0])


def read_live(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Rows of the folders that hold the state (as it was before batch ``before``), with ``batch_id``."""
    last = last_batch(spark, path, schema) if before is None else before - 1
    return read_batches(spark, path, schema).where(F.col(BATCH_COLUMN).isin(live_batches(last)))


def read_state(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """Latest row per key. A filter on keys reaches the files."""
    return latest_per_key(read_live(spark, path, schema, before), keys)


def taken_in(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame | None:
    """Rows of the earlier folders that the one of ``batch_id`` replaces, with ``batch_id``; None if it replaces none."""
    taken = sorted(set(live_batches(batch_id - 1)) - set(live_batches(batch_id)))
    return read_batches(spark, path, schema).where(F.col(BATCH_COLUMN).isin(taken)) if taken else None


def write_state(df: DataFrame, path: str, batch_id: int, keys: Sequence[str]) -> None:
    """Write the rows that a batch changed, with the rows of the folders that it takes in, sorted by ``keys``.

    Batches count up from 0 without gaps.
    """
    earlier = taken_in(df.sparkSession, path, df.schema, batch_id)
    if earlier is not None:
        df = latest_per_key(earlier.unionByName(df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))), keys).drop(BATCH_COLUMN)
    write_batch(df.sortWithinPartitions(*keys), path, batch_id)


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the greatest batch id (a partial aggregate, so hot keys combine map-side)."""
    values = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"), F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
        .select(*keys, "_row.*", BATCH_COLUMN)
    )


def file_stream(
    spark: SparkSession,
    source_path: str,
    max_files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Stream the Parquet files of a folder (or one local file) with a declared schema.

    Files are taken in arrival order; ``max_files_per_trigger`` bounds a micro-batch.
    """
    schema = schema or spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if "://" not in source_path and os.path.isfile(source_path):
        reader = reader.option("pathGlobFilter", os.path.basename(source_path))
        source_path = os.path.dirname(source_path)
    return reader.parquet(source_path)


_SIMPLE_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
    "ARRAY<STRING>": T.ArrayType(T.StringType()),
}


def schema_of(spec: str) -> StructType:
    """StructType from "name TYPE, ..." with simple types, built without a session."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.strip().split(None, 1)
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name.strip().upper()], True))
    return StructType(fields)
