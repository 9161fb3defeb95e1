"""Jobs on what readers look at: the event archive, daily charts, reading time and related titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkline.operators import audience as A
from inkline.operators.validate import valid_topic_events
from inkline.plans.catalog import CATALOG_TABLE_SQL, current_catalog
from inkline.session import materialize, table_path, work_path
from inkline.sources.tables import page_events
from inkline.streaming import event_archive as archive_stream


def event_archive(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Archive the event topic as a stream; running again with the same ``root`` adds only what arrived since."""
    root = root or work_path(spark, "event-archive")
    archive_stream.run(spark, table_path(tables_dir, "page_events"), root)
    return archive_stream.read_archive(spark, root)


def archived_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archive holds once it has read the whole topic (computed in the calling plan)."""
    return A.archive_rows(valid_topic_events(page_events(spark, tables_dir)))


def daily_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, likes and readers of every content id per day, ranked by views and by likes."""
    return A.daily_chart(archived_events(spark, tables_dir), current_catalog(spark, tables_dir))


def reading_time_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content ids per day by the time that readers spend on them, measured from one event of a session to the next."""
    return A.reading_time_chart(materialize(archived_events(spark, tables_dir)))


def related_content(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Readers of this also read: for every catalog title, the ``n`` titles that share most of its readers."""
    readers = archived_events(spark, tables_dir).where("user_id IS NOT NULL").select("content_id", "user_id").distinct()
    known = readers.join(current_catalog(spark, tables_dir), "content_id", "left_semi")
    return A.related_content(materialize(known), n)


# Expected-result SQL (DuckDB, tables as views under their names).

EVENT_ARCHIVE_SQL = r"""
SELECT DISTINCT record_ts::DATE AS day, event_id, user_id, content_id, ts, props.action AS action,
       props.session_id AS session_id, props.device_type AS device_type, props.referrer AS referrer, record_ts
FROM page_events
WHERE coalesce(regexp_matches(event_id, '[^\x00-\x20]'), false)
  AND coalesce(regexp_matches(content_id, '[^\x00-\x20]'), false)
  AND ts > 0 AND props IS NOT NULL AND coalesce(props.action IN ('view', 'like'), false)
"""

DAILY_CHART_SQL = f"""
WITH events AS ({EVENT_ARCHIVE_SQL}), catalog AS ({CATALOG_TABLE_SQL}),
counted AS (
  SELECT day, content_id, count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes, count(DISTINCT user_id) AS readers
  FROM events GROUP BY ALL
)
SELECT day, content_id, title, views, likes, readers,
       row_number() OVER (PARTITION BY day ORDER BY views DESC, content_id)::INTEGER AS view_rank,
       row_number() OVER (PARTITION BY day ORDER BY likes DESC, content_id)::INTEGER AS like_rank
FROM counted LEFT JOIN catalog USING (content_id)
"""

READING_TIME_CHART_SQL = f"""
WITH events AS ({EVENT_ARCHIVE_SQL}),
timed AS (
  SELECT day, content_id, session_id,
         coalesce(lead(ts) OVER (PARTITION BY session_id ORDER BY ts, record_ts, content_id) - ts, 0) AS reading_ms
  FROM events WHERE session_id IS NOT NULL
),
chart AS (
  SELECT day, content_id, sum(reading_ms)::BIGINT AS reading_ms, count(DISTINCT session_id) AS sessions FROM timed GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY day ORDER BY reading_ms DESC, content_id)::INTEGER AS reading_rank FROM chart
"""

RELATED_CONTENT_SQL = f"""
WITH events AS ({EVENT_ARCHIVE_SQL}), catalog AS ({CATALOG_TABLE_SQL}),
readers AS (
  SELECT DISTINCT content_id, user_id FROM events
  WHERE user_id IS NOT NULL AND content_id IN (SELECT content_id FROM catalog)
),
sizes AS (SELECT content_id, count(*) AS size FROM readers GROUP BY content_id),
pairs AS (
  SELECT a.content_id, b.content_id AS related_id, count(*) AS shared
  FROM readers a JOIN readers b ON a.user_id = b.user_id AND a.content_id <> b.content_id GROUP BY ALL
),
scored AS (
  SELECT p.*, shared / (s.size + r.size - shared) AS similarity
  FROM pairs p JOIN sizes s ON s.content_id = p.content_id JOIN sizes r ON r.content_id = p.related_id
)
SELECT content_id, row_number() OVER (PARTITION BY content_id ORDER BY similarity DESC, related_id)::INTEGER AS rank,
       related_id, shared, similarity
FROM scored QUALIFY rank <= 10
"""
