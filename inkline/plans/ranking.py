"""Ranking jobs: window counts, the counts table and leaderboard reads.

Each job takes a session and the folder holding the raw tables and returns a
DataFrame. Reads of the counts table (latest window, top N, ranges) derive the
table from the whole event history in the same plan, which gives exactly what
the counting stream leaves behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkline.operators import ranking as R
from inkline.operators.validate import valid_topic_events
from inkline.session import materialize, read_back, work_path
from inkline.sources.tables import page_events


def counts_table(spark: SparkSession, tables_dir: str, sizes: Sequence[int] = R.DEFAULT_SIZES, **kw) -> DataFrame:
    return R.rank_counts(page_events(spark, tables_dir), sizes, **kw)


def stored_counts(spark: SparkSession, tables_dir: str, sizes: Sequence[int] = R.DEFAULT_SIZES) -> DataFrame:
    """The counts table computed once for a read job.

    Reads of one size only need that size's counts (lateness does not depend
    on the size), and the table is materialized so the read's branches (the
    latest pointer and the windows it selects) do not recompute it.
    """
    return materialize(counts_table(spark, tables_dir, sizes))


def read_counts(spark: SparkSession, tables_dir: str, size_sec: int, aggregate: int) -> DataFrame:
    """Counts of the windows one ranking read uses, computed once for the read.

    Only the read's windows are counted (their records' lateness still sees the
    whole topic), and the small result is materialized so the read's branches
    do not recompute it.
    """
    return materialize(R.recent_counts(page_events(spark, tables_dir), size_sec, aggregate))


def window_count(spark: SparkSession, tables_dir: str, size_sec: int = 60) -> DataFrame:
    """Valid events per content id in tumbling windows of one size, by event time."""
    valid = valid_topic_events(page_events(spark, tables_dir))
    return R.window_counts_by_event_time(valid, size_sec)


def multi_window_count(spark: SparkSession, tables_dir: str, sizes: Sequence[int] = R.DEFAULT_SIZES) -> DataFrame:
    """Keyed records per content key for several sizes at once, by record time, late ones kept."""
    return counts_table(spark, tables_dir, sizes, drop_late=False).select(*R.COUNT_COLUMNS)


def late_event_drop(spark: SparkSession, tables_dir: str, sizes: Sequence[int] = R.DEFAULT_SIZES) -> DataFrame:
    """Records the counting stream drops as late, per window size."""
    return R.late_records(page_events(spark, tables_dir), sizes)


def rank_counts_batch(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Rebuild the whole window counts table from the event history and write it.

    The table is partitioned by window size, so reads of one size prune the
    others. Returns the written table.
    """
    out_path = out_path or work_path(spark, "rank-counts")
    counts = counts_table(spark, tables_dir)
    counts.write.mode("overwrite").partitionBy("window_sec").parquet(out_path)
    return read_back(counts, out_path).select(*R.COUNT_COLUMNS)


def latest_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_window_ends(page_events(spark, tables_dir))


def rank_expiry(spark: SparkSession, tables_dir: str, as_of_ms: int | None = None, ttl_factor: int = R.TTL_FACTOR) -> DataFrame:
    """Windows still live at ``as_of_ms``; by default the greatest record time seen."""
    events = page_events(spark, tables_dir)
    if as_of_ms is None:
        as_of_ms = events.agg(F.max(F.unix_millis("record_ts"))).first()[0] or 0
    return R.live_windows(stored_counts(spark, tables_dir), int(as_of_ms), ttl_factor)


def recent_windows(spark: SparkSession, tables_dir: str, size_sec: int = 60, aggregate: int = 1) -> DataFrame:
    R.check_size(size_sec)
    R.check_read_args(1, aggregate)
    return R.recent_windows(read_counts(spark, tables_dir, size_sec, aggregate), size_sec, aggregate)


def window_top_k(spark: SparkSession, tables_dir: str, n: int = 10, read_factor: int = R.READ_FACTOR) -> DataFrame:
    return R.window_top_k(counts_table(spark, tables_dir), n, read_factor)


def top_content(
    spark: SparkSession, tables_dir: str, window: str = "60s", n: int = 10, aggregate: int = 1
) -> DataFrame:
    """Top N content ids over the latest windows of one size, as the ranking read answers."""
    size = R.parse_window(window)
    R.check_read_args(n, aggregate)
    return R.top_content(read_counts(spark, tables_dir, size, aggregate), size, n, aggregate, R.READ_FACTOR)


def top_ids(spark: SparkSession, tables_dir: str, window: str = "60s", n: int = 10, aggregate: int = 1) -> DataFrame:
    return top_content(spark, tables_dir, window, n, aggregate).select("rank", "content_id")


def trailing_sum(
    spark: SparkSession, tables_dir: str, size_sec: int = 60, n: int = 10, aggregate: int = 1
) -> DataFrame:
    R.check_size(size_sec)
    return R.trailing_sum(read_counts(spark, tables_dir, size_sec, aggregate), size_sec, n, aggregate, R.READ_FACTOR)


def exact_top_content(
    spark: SparkSession, tables_dir: str, size_sec: int = 60, n: int = 10, aggregate: int = 1
) -> DataFrame:
    """Top N with exact sums over the windows read (no per-window cut)."""
    R.check_size(size_sec)
    return R.top_content(read_counts(spark, tables_dir, size_sec, aggregate), size_sec, n, aggregate, None)


def aggregation_range(spark: SparkSession, tables_dir: str, size_sec: int = 60, aggregate: int = 1) -> DataFrame:
    R.check_size(size_sec)
    return R.aggregation_range(read_counts(spark, tables_dir, size_sec, 1), size_sec, aggregate)


def top_content_history(
    spark: SparkSession, tables_dir: str, size_sec: int = 60, n: int = 10, aggregate: int = 3
) -> DataFrame:
    R.check_size(size_sec)
    return R.top_content_history(stored_counts(spark, tables_dir, [size_sec]), size_sec, n, aggregate)


def rank_counts_stream(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Run the counting stream over the event topic's records until drained; return the counts table.

    The checkpoint and state live under ``state_root``, so running again with
    the same root resumes where the stream stopped.
    """
    from inkline.session import table_path
    from inkline.streaming import rank_counts

    state_root = state_root or work_path(spark, "rank-stream")
    counts = rank_counts.run(spark, table_path(tables_dir, "page_events"), state_root)
    return counts.select(*R.COUNT_COLUMNS)


# Expected-result SQL (DuckDB, tables as views under their names) stating what the
# ranking jobs return with their default arguments; the tests compare the jobs with it.

_KEYED_RECORDS_SQL = """
keyed AS (
  SELECT topic_part, topic_offset, record_key AS content_id, (epoch_us(record_ts) // 1000) AS t,
         max((epoch_us(record_ts) // 1000)) OVER (PARTITION BY topic_part ORDER BY topic_offset
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ms
  FROM page_events WHERE record_key IS NOT NULL
),
sized AS (
  SELECT k.*, s.window_sec, (k.t // (s.window_sec * 1000) + 1) * s.window_sec * 1000 AS window_end_ms
  FROM keyed k CROSS JOIN (SELECT unnest([10, 60, 300]) AS window_sec) s
)"""

RANK_COUNTS_SQL = f"""
WITH {_KEYED_RECORDS_SQL},
counts AS (
  SELECT window_sec::INTEGER AS window_sec, window_end_ms, content_id, count(*) AS cnt, max(t) AS last_write_ms
  FROM sized WHERE max_seen_ms IS NULL OR window_end_ms > max_seen_ms
  GROUP BY ALL
)"""

WINDOW_COUNT_SQL = r"""
SELECT (ts // 60000 + 1) * 60000 AS window_end_ms, content_id, count(*) AS cnt
FROM page_events
WHERE coalesce(regexp_matches(event_id, '[^\x00-\x20]'), false)
  AND coalesce(regexp_matches(content_id, '[^\x00-\x20]'), false)
  AND ts > 0 AND props IS NOT NULL AND coalesce(props.action IN ('view', 'like'), false)
GROUP BY ALL
"""

MULTI_WINDOW_COUNT_SQL = f"""
WITH {_KEYED_RECORDS_SQL}
SELECT window_sec::INTEGER AS window_sec, window_end_ms, content_id, count(*) AS cnt FROM sized GROUP BY ALL
"""

LATE_EVENT_DROP_SQL = f"""
WITH {_KEYED_RECORDS_SQL}
SELECT topic_part, topic_offset, window_sec::INTEGER AS window_sec, content_id, window_end_ms, max_seen_ms
FROM sized WHERE window_end_ms <= max_seen_ms
"""

RANK_COUNTS_BATCH_SQL = f"""{RANK_COUNTS_SQL}
SELECT window_sec, window_end_ms, content_id, cnt FROM counts
"""

LATEST_WINDOW_SQL = f"""{RANK_COUNTS_SQL}
SELECT window_sec, max(window_end_ms) AS latest_end_ms FROM counts GROUP BY window_sec
"""

RECENT_WINDOWS_SQL = f"""{RANK_COUNTS_SQL},
latest AS (SELECT max(window_end_ms) AS l FROM counts WHERE window_sec = 60)
SELECT 0 AS slot, l AS window_end_ms, true AS has_counts FROM latest WHERE l IS NOT NULL
"""

WINDOW_TOP_K_SQL = f"""{RANK_COUNTS_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_sec, window_end_ms ORDER BY cnt DESC, content_id) AS rank
  FROM counts
)
SELECT window_sec, window_end_ms, rank::INTEGER AS rank, content_id, cnt FROM ranked WHERE rank <= 30
"""

_READ_SQL = f"""{RANK_COUNTS_SQL},
latest AS (SELECT max(window_end_ms) AS l FROM counts WHERE window_sec = 60),
read AS (
  SELECT c.*, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, content_id) AS k
  FROM counts c, latest WHERE c.window_sec = 60 AND c.window_end_ms = latest.l
)"""

TOP_CONTENT_SQL = f"""{_READ_SQL},
sums AS (SELECT content_id, sum(cnt)::BIGINT AS cnt FROM read WHERE k <= 30 GROUP BY content_id)
SELECT row_number() OVER (ORDER BY cnt DESC, content_id)::INTEGER AS rank, content_id, cnt
FROM sums QUALIFY rank <= 10
"""

TOP_IDS_SQL = f"""{_READ_SQL},
sums AS (SELECT content_id, sum(cnt)::BIGINT AS cnt FROM read WHERE k <= 30 GROUP BY content_id)
SELECT row_number() OVER (ORDER BY cnt DESC, content_id)::INTEGER AS rank, content_id
FROM sums QUALIFY rank <= 10
"""

TRAILING_SUM_SQL = f"""{_READ_SQL}
SELECT content_id, sum(cnt)::BIGINT AS total, count(*)::INTEGER AS windows FROM read WHERE k <= 30 GROUP BY content_id
"""

EXACT_TOP_CONTENT_SQL = f"""{_READ_SQL},
sums AS (SELECT content_id, sum(cnt)::BIGINT AS cnt FROM read GROUP BY content_id)
SELECT row_number() OVER (ORDER BY cnt DESC, content_id)::INTEGER AS rank, content_id, cnt
FROM sums QUALIFY rank <= 10
"""

AGGREGATION_RANGE_SQL = f"""{RANK_COUNTS_SQL}
SELECT 60 AS window_sec, 1 AS aggregate, 3 AS read_factor, max(window_end_ms) AS start_ms,
       max(window_end_ms) AS end_ms, max(window_end_ms) - 60000 AS covered_start_ms
FROM counts WHERE window_sec = 60 HAVING count(*) > 0
"""

TOP_CONTENT_HISTORY_SQL = f"""{RANK_COUNTS_SQL},
sized60 AS (SELECT * FROM counts WHERE window_sec = 60),
cut AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, content_id) AS k FROM sized60
),
anchors AS (SELECT DISTINCT window_end_ms AS anchor_end_ms FROM sized60),
fed AS (
  SELECT a.anchor_end_ms, c.content_id, c.cnt FROM anchors a JOIN cut c
    ON c.window_end_ms > a.anchor_end_ms - 3 * 60000 AND c.window_end_ms <= a.anchor_end_ms
  WHERE c.k <= 30
),
sums AS (SELECT anchor_end_ms, content_id, sum(cnt)::BIGINT AS cnt FROM fed GROUP BY ALL)
SELECT anchor_end_ms, row_number() OVER (PARTITION BY anchor_end_ms ORDER BY cnt DESC, content_id)::INTEGER AS rank,
       content_id, cnt
FROM sums QUALIFY rank <= 10
"""

RANK_EXPIRY_SQL = f"""{RANK_COUNTS_SQL},
as_of AS (SELECT max((epoch_us(record_ts) // 1000)) AS a FROM page_events),
windows AS (
  SELECT window_sec, window_end_ms, max(last_write_ms) AS last_write_ms,
         greatest(window_sec * 3, window_sec)::BIGINT * 1000 AS ttl
  FROM counts GROUP BY window_sec, window_end_ms
),
pointer AS (SELECT window_sec, max(last_write_ms) AS lw FROM windows GROUP BY window_sec)
SELECT w.window_sec, w.window_end_ms, w.last_write_ms, w.last_write_ms + w.ttl AS expires_ms,
       as_of.a < p.lw + 2 * w.ttl AS pointer_live
FROM windows w JOIN pointer p USING (window_sec), as_of
WHERE as_of.a < w.last_write_ms + w.ttl
"""
