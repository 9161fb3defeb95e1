from pyspark.sql import functions as F

from inkline.operators import ranking as R
from inkline.streaming import rank_counts
from tests.conftest import rows


import pytest


@pytest.mark.parametrize("early", [1, 2, 4])
def test_stream_equals_batch_across_restart_and_replay(spark, small, tmp_path, early):
    """Offset ranges arrive as micro-batches, whose folders are merged on the way; the last one comes after a restart."""
    events = spark.read.parquet(f"{small}/page_events.parquet")
    src = str(tmp_path / "topic")
    root = str(tmp_path / "state")
    cuts = events.approxQuantile("topic_offset", [(i + 1) / (early + 1) for i in range(early)], 0.0)
    bounds = list(zip([-1, *cuts], [*cuts, 1 << 62]))
    # Each file holds a later offset range of every partition, as a topic delivers them.
    for i, (lo, hi) in enumerate(bounds[:-1]):
        events.where((F.col("topic_offset") > lo) & (F.col("topic_offset") <= hi)).coalesce(1).write.parquet(f"{src}/f={i}")
    rank_counts.run(spark, src, root, max_files_per_trigger=1, schema=events.schema)
    lo, hi = bounds[-1]
    last = events.where((F.col("topic_offset") > lo) & (F.col("topic_offset") <= hi))
    last.coalesce(1).write.parquet(f"{src}/f={early}")
    rank_counts.run(spark, src, root, max_files_per_trigger=1, schema=events.schema)
    expected = rows(R.rank_counts(events).select(*R.COUNT_COLUMNS))
    assert rows(rank_counts.read_counts(spark, root).select(*R.COUNT_COLUMNS)) == expected
    # Replaying the last micro-batch rewrites the same rows.
    batches = sorted(p.name for p in (tmp_path / "state" / "counts").iterdir() if p.name.startswith("batch_id="))
    last_id = int(batches[-1].split("=")[1])
    rank_counts.process_batch(last.withColumn("f", F.lit(early)), last_id, root)
    assert rows(rank_counts.read_counts(spark, root).select(*R.COUNT_COLUMNS)) == expected


def test_a_batch_reads_only_the_windows_of_its_time(spark, small, tmp_path):
    events = spark.read.parquet(f"{small}/page_events.parquet")
    rank_counts.process_batch(events, 0, str(tmp_path))
    path, keys = f"{tmp_path}/counts", rank_counts.COUNT_KEYS
    stored = rank_counts.read_state(spark, path, rank_counts.COUNTS_SCHEMA, keys, before=1).where("window_end_ms BETWEEN 5 AND 6")
    assert "GreaterThanOrEqual(window_end_ms,5)" in stored._jdf.queryExecution().executedPlan().toString()
