import datetime as dt

import pytest
from pyspark.sql import functions as F

from inkline.operators import ranking as R
from inkline.plans import ranking as jobs
from tests.conftest import rows

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
BASE_MS = int(EPOCH.timestamp() * 1000)


def topic(spark, records):
    """Topic rows (part, offset, key, ms after BASE_MS) as page_events columns."""
    data = [
        (p, o, k, EPOCH + dt.timedelta(milliseconds=ms)) for p, o, k, ms in records
    ]
    return spark.createDataFrame(data, "topic_part int, topic_offset bigint, record_key string, record_ts timestamp")


def test_window_boundary_is_start_inclusive(spark):
    ev = spark.createDataFrame([("w-1", 9_999), ("w-1", 10_000)], "content_id string, ts bigint")
    got = rows(R.window_counts_by_event_time(ev, 10))
    assert got == [(10_000, "w-1", 1), (20_000, "w-1", 1)]


def test_late_records_follow_partition_order(spark):
    # One key, 10 s windows; seconds in arrival order 1, 9, 10, 8, 7, 15, 12.
    seconds = [1, 9, 10, 8, 7, 15, 12]
    df = topic(spark, [(0, i, "w-1", s * 1000) for i, s in enumerate(seconds)])
    counts = R.rank_counts(df, [10])
    got = rows(counts, "window_end_ms", "cnt")
    assert got == [(BASE_MS + 10_000, 2), (BASE_MS + 20_000, 3)]
    late = rows(R.late_records(df, [10]), "topic_offset")
    assert late == [(3,), (4,)]


def test_running_max_is_independent_of_chunking(spark, tiny):
    events = spark.read.parquet(f"{tiny}/page_events.parquet")
    whole = rows(R.late_records(events, chunk_offsets=1 << 40))
    chunked = rows(R.late_records(events, chunk_offsets=7))
    assert whole == chunked


def test_late_records_match_a_sequential_scan(spark, tiny):
    events = spark.read.parquet(f"{tiny}/page_events.parquet").where("record_key is not null")
    local = events.select("topic_part", "topic_offset", "record_key", F.unix_millis("record_ts").alias("t")).collect()
    expected = []
    by_part = {}
    for r in sorted(local, key=lambda r: (r.topic_part, r.topic_offset)):
        by_part.setdefault(r.topic_part, []).append(r)
    for part, recs in by_part.items():
        seen = None
        for r in recs:
            for size in R.DEFAULT_SIZES:
                w = size * 1000
                end = r.t - r.t % w + w
                if seen is not None and end <= seen:
                    expected.append((part, r.topic_offset, size, r.record_key, end, seen))
            seen = r.t if seen is None else max(seen, r.t)
    assert rows(R.late_records(events)) == sorted(expected)


def test_recent_windows_keep_empty_slots(spark):
    counts = spark.createDataFrame(
        [(10, 10_000, "a", 1, 0), (10, 30_000, "b", 1, 0)],
        "window_sec int, window_end_ms bigint, content_id string, cnt bigint, last_write_ms bigint",
    )
    assert rows(R.recent_windows(counts, 10, 2)) == [(0, 30_000, True), (1, 20_000, False)]
    top = rows(R.top_content(counts, 10, 10, 2), "content_id", "cnt")
    assert top == [("b", 1)]


def test_per_window_cut_truncates_sums(spark):
    counts = spark.createDataFrame(
        [(10, 10_000, "a", 5, 0), (10, 10_000, "b", 4, 0), (10, 20_000, "c", 6, 0), (10, 20_000, "b", 4, 0)],
        "window_sec int, window_end_ms bigint, content_id string, cnt bigint, last_write_ms bigint",
    )
    assert rows(R.top_content(counts, 10, 1, 2, read_factor=1), "content_id", "cnt") == [("c", 6)]
    assert rows(R.top_content(counts, 10, 1, 2, read_factor=3), "content_id", "cnt") == [("b", 8)]
    assert rows(R.top_content(counts, 10, 1, 2, read_factor=None), "content_id", "cnt") == [("b", 8)]


def test_aggregation_range(spark):
    counts = spark.createDataFrame(
        [(60, 300_000, "a", 1, 0)],
        "window_sec int, window_end_ms bigint, content_id string, cnt bigint, last_write_ms bigint",
    )
    r = R.aggregation_range(counts, 60, 3).first()
    assert (r.start_ms, r.end_ms, r.covered_start_ms) == (180_000, 300_000, 120_000)


@pytest.mark.parametrize("window,n,aggregate", [("invalid", 10, 1), ("99s", 10, 1), ("1m", 10, 1), ("60s", 0, 1), ("60s", -1, 1), ("60s", 10, 6), ("60s", 10, 0)])
def test_read_arguments_are_checked(spark, tiny, window, n, aggregate):
    with pytest.raises(ValueError):
        jobs.top_content(spark, tiny, window, n, aggregate)


def test_truncated_sums_never_exceed_exact(spark, small):
    counts = jobs.counts_table(spark, small)
    for size in R.DEFAULT_SIZES:
        cut = {r.content_id: r.total for r in R.trailing_sum(counts, size, 3, 5).collect()}
        exact = {r.content_id: r.total for r in R.trailing_sum(counts, size, 3, 5, read_factor=None).collect()}
        assert all(cut[k] <= exact[k] for k in cut)


def test_counts_sum_to_keyed_records(spark, small):
    events = spark.read.parquet(f"{small}/page_events.parquet")
    keyed = events.where("record_key is not null").count()
    all_counts = jobs.multi_window_count(spark, small)
    per_size = {r.window_sec: r.total for r in all_counts.groupBy("window_sec").agg(F.sum("cnt").alias("total")).collect()}
    assert per_size == {s: keyed for s in R.DEFAULT_SIZES}


def test_history_latest_anchor_equals_top_content(spark, small):
    history = jobs.top_content_history(spark, small, 60, 10, 3)
    latest = history.agg(F.max("anchor_end_ms")).first()[0]
    got = rows(history.where(F.col("anchor_end_ms") == latest), "rank", "content_id", "cnt")
    assert got == rows(jobs.top_content(spark, small, "60s", 10, 3), "rank", "content_id", "cnt")


def test_top_ids_follow_top_content(spark, small):
    assert rows(jobs.top_ids(spark, small, "10s", 5, 2)) == rows(jobs.top_content(spark, small, "10s", 5, 2), "rank", "content_id")


def test_recent_counts_equal_full_counts_of_the_read_windows(spark, small):
    events = spark.read.parquet(f"{small}/page_events.parquet")
    full = R.rank_counts(events)
    for size, aggregate in [(10, 1), (60, 3), (300, 5)]:
        latest = full.where(F.col("window_sec") == size).agg(F.max("window_end_ms")).first()[0]
        expected = rows(
            full.where((F.col("window_sec") == size) & (F.col("window_end_ms") > latest - aggregate * size * 1000)),
            *R.COUNT_COLUMNS,
        )
        for chunk in (1 << 20, 11):
            got = rows(R.recent_counts(events, size, aggregate, chunk_offsets=chunk), *R.COUNT_COLUMNS)
            assert got == expected
