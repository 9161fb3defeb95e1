"""What readers look at: archived events, daily charts, reading time and titles that share readers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkline.functions.strings import floor_div, utc_day
from inkline.operators.hits import in_cells
from inkline.session import read_back, work_path

ARCHIVE_COLUMNS = ["day", "event_id", "user_id", "content_id", "ts", "action", "session_id", "device_type", "referrer", "record_ts"]
# Time span of one chunk of a session in the next-event scan.
SESSION_CHUNK_MS = 3_600_000
# At most about so many titles in a share, among which the related ones of a title are counted at once.
SHARE_TITLES = 200_000


def archive_rows(valid_events: DataFrame) -> DataFrame:
    """Valid topic events in the archive's columns, each once. Redelivered copies agree in all of them."""
    props = [F.col(f"props.{name}").alias(name) for name in ("action", "session_id", "device_type", "referrer")]
    return valid_events.select(utc_day("record_ts").alias("day"), "event_id", "user_id", "content_id", "ts", *props, "record_ts").distinct()


def daily_chart(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Views, likes and readers per day and content id, with the day's ranks by views and by likes."""
    counted = events.groupBy("day", "content_id").agg(
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
        F.countDistinct("user_id").alias("readers"),
    )
    day = Window.partitionBy("day")
    ranked = counted.withColumns(
        {f"{name}_rank": F.row_number().over(day.orderBy(F.desc(f"{name}s"), "content_id")) for name in ("view", "like")}
    )
    return ranked.join(catalog.select("content_id", "title"), "content_id", "left").select(
        "day", "content_id", "title", "views", "likes", "readers", "view_rank", "like_rank"
    )


def reading_times(events: DataFrame, chunk_ms: int = SESSION_CHUNK_MS) -> DataFrame:
    """Events of sessions with ``reading_ms``, the time until the session's next event; 0 for its last one.

    A session is cut into chunks of time, so that one shared by very many events is not sorted in one task.
    The next event of a chunk's last one is the first of the session's next chunk.
    """
    known = events.where(F.col("session_id").isNotNull()).select(
        "day", "session_id", "content_id", "ts", "record_ts", floor_div(F.col("ts"), chunk_ms).alias("chunk")
    )
    chunks = known.groupBy("session_id", "chunk").agg(F.min("ts").alias("first_ts"))
    following = F.lead("first_ts").over(Window.partitionBy("session_id").orderBy("chunk"))
    inside = Window.partitionBy("session_id", "chunk").orderBy("ts", "record_ts", "content_id")
    timed = known.withColumn("next_ts", F.lead("ts").over(inside)).join(
        chunks.select("session_id", "chunk", following.alias("next_chunk_ts")), ["session_id", "chunk"]
    )
    reading = F.coalesce("next_ts", "next_chunk_ts", "ts") - F.col("ts")
    return timed.select("day", "content_id", "session_id", reading.alias("reading_ms"))


def reading_time_chart(events: DataFrame) -> DataFrame:
    """Reading time and sessions per day and content id, ranked by reading time within each day."""
    by_session = reading_times(events).groupBy("day", "content_id", "session_id").agg(F.sum("reading_ms").alias("reading_ms"))
    chart = by_session.groupBy("day", "content_id").agg(F.sum("reading_ms").alias("reading_ms"), F.count(F.lit(1)).alias("sessions"))
    order = Window.partitionBy("day").orderBy(F.desc("reading_ms"), "content_id")
    return chart.withColumn("reading_rank", F.row_number().over(order))


def _related_in_cell(n: int):
    """For each title of a cell its ``n`` most similar ones among the documents of the cell."""

    def related(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.Table.from_batches(batches)
        docs = cell.filter(pc.is_valid(cell["content_id"]))
        docs = docs.take(pc.sort_indices(docs["content_id"]))
        ids, sizes = docs["content_id"].to_pylist(), pc.list_value_length(docs["users"]).to_numpy()
        place = {content: i for i, content in enumerate(ids)}
        # What each user read, side by side.
        users = pc.list_flatten(docs["users"]).to_numpy()
        order = np.argsort(users, kind="stable")
        read = np.repeat(np.arange(len(ids)), sizes)[order]
        users, starts, counts = np.unique(users[order], return_index=True, return_counts=True)
        for batch in cell.filter(pc.is_valid(cell["title"])).select(["title", "users"]).to_batches(max_chunksize=1000):
            made = []
            for title, readers in zip(batch.column(0).to_pylist(), batch.column(1)):
                readers = readers.values.to_numpy()
                at = np.searchsorted(users, readers)
                at = at[users[np.minimum(at, len(users) - 1)] == readers] if len(users) else at[:0]
                ends = np.cumsum(counts[at])
                if not len(at):
                    continue
                both = read[np.repeat(starts[at] - ends + counts[at], counts[at]) + np.arange(ends[-1])]
                if len(both) * 8 < len(ids):
                    others, shared = np.unique(both, return_counts=True)
                else:
                    shared = np.bincount(both, minlength=len(ids))
                    others = np.flatnonzero(shared)
                    shared = shared[others]
                different = others != place.get(title, -1)
                others, shared = others[different], shared[different]
                similarity = shared / (len(readers) + sizes[others] - shared)
                if len(others) > n:
                    best = similarity >= np.partition(similarity, -n)[-n]
                    others, shared, similarity = others[best], shared[best], similarity[best]
                first = np.lexsort((others, -similarity))[:n]
                made += [(title, ids[o], s, x) for o, s, x in zip(others[first].tolist(), shared[first].tolist(), similarity[first].tolist())]
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], ["content_id", "related_id", "shared", "similarity"])

    return related


def related_content(readers: DataFrame, n: int = 10) -> DataFrame:
    """For each content id the first ``n`` others by the share of readers they have in common.

    ``readers`` has one row per ``content_id`` and ``user_id``. Titles meet in cells, where the readers they share are counted in
    arrays, so pairs of titles make no rows. Users are known by a hash of 64 bits.
    """
    docs = readers.groupBy("content_id").agg(F.collect_list(F.xxhash64("user_id")).alias("users"))
    path = work_path(readers.sparkSession, "title-readers")
    docs.write.parquet(path)
    docs = read_back(docs, path)
    titles = docs.select(F.col("content_id").alias("title"), "users")
    found = in_cells(titles, docs, "title", docs.count(), SHARE_TITLES).applyInArrow(
        _related_in_cell(n), "content_id string, related_id string, shared bigint, similarity double"
    )
    order = Window.partitionBy("content_id").orderBy(F.desc("similarity"), "related_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("content_id", "rank", "related_id", "shared", "similarity")
