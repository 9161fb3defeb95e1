"""Spark session settings and the shared work folder used for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC session time (all epoch arithmetic is UTC),
# adaptive execution for runtime re-planning of joins, partition counts and skew.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str = "inkline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. Only when
    it is unset (a local run or a test) a fresh folder is created and set.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="inkline-work-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Later branches of a plan read the stored result instead of recomputing it,
    and a lost executor does not force recomputation from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique location under the shared folder for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def append_run(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Append ``df`` to the table at ``path`` as a run of its own (column ``run``), and return that run's rows.

    Earlier runs stay. The schema is passed on, so a run without rows reads back as no rows.
    """
    run = f"r{uuid.uuid4().hex[:12]}"
    df.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run", *partition_by).parquet(path)
    return read_back(df.withColumn("run", F.lit(run)), path).where(F.col("run") == run).drop("run")


def read_back(df: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` that ``df`` was written to, with its columns even if it had no rows."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")
