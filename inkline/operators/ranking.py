"""Windowed counts and leaderboards over the event topic.

The ranking stream counts every keyed record in epoch-aligned tumbling windows
of several sizes, by record time, and drops a record for a size when its window
already closed: its end is at or before the greatest record time seen earlier
in the same topic partition (no grace period). Reads pick the latest window of
a size and the windows just before it, keep each window's leading rows, sum the
kept counts per content id and return the top N.

Everything here is a plain DataFrame transformation, shared by batch jobs and
by the streaming job's micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkline.functions.strings import floor_div

DEFAULT_SIZES: tuple[int, ...] = (10, 60, 300)
# Window labels the read path accepts, and their sizes in seconds.
WINDOW_LABELS = {"10s": 10, "60s": 60, "300s": 300}
READ_FACTOR = 3
MAX_AGGREGATE = 5
TTL_FACTOR = 3
# Offsets per chunk of a topic partition in the parallel running-max scan.
DEFAULT_CHUNK_OFFSETS = 1 << 20

COUNT_COLUMNS = ["window_sec", "window_end_ms", "content_id", "cnt"]


def check_size(size_sec: int) -> int:
    if size_sec not in WINDOW_LABELS.values():
        raise ValueError(f"window size must be one of {sorted(WINDOW_LABELS.values())}, got {size_sec}")
    return int(size_sec)


def parse_window(window: str) -> int:
    if window not in WINDOW_LABELS:
        raise ValueError(f"window must be one of {sorted(WINDOW_LABELS)}, got {window!r}")
    return WINDOW_LABELS[window]


def check_read_args(n: int = 10, aggregate: int = 1, read_factor: int | None = READ_FACTOR) -> None:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be a positive integer, got {n!r}")
    if not isinstance(aggregate, int) or not 1 <= aggregate <= MAX_AGGREGATE:
        raise ValueError(f"aggregate must be between 1 and {MAX_AGGREGATE}, got {aggregate!r}")
    if read_factor is not None and (not isinstance(read_factor, int) or read_factor < 1):
        raise ValueError(f"read factor must be a positive integer, got {read_factor!r}")


def window_end(t_ms: Column, size_ms: Column | int) -> Column:
    """End of the epoch-aligned tumbling window holding ``t_ms`` (start inclusive)."""
    w = size_ms if isinstance(size_ms, Column) else F.lit(int(size_ms)).cast("bigint")
    return t_ms - F.pmod(t_ms, w) + w


def keyed_records(page_events: DataFrame) -> DataFrame:
    """Topic records that carry a key: position, key and record time in epoch ms."""
    return page_events.where(F.col("record_key").isNotNull()).select(
        "topic_part",
        "topic_offset",
        F.col("record_key").alias("content_id"),
        F.unix_millis("record_ts").alias("t"),
    )


def with_max_seen(
    records: DataFrame,
    chunk_offsets: int = DEFAULT_CHUNK_OFFSETS,
    prior_max: DataFrame | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Add ``max_seen_ms``: the greatest ``t`` of earlier records of the same topic partition.

    A running max over a whole topic partition would put the partition in one
    task, and one partition can hold a large share of all records. Instead each
    partition is cut into offset chunks: the max of every chunk is computed in
    parallel, a prefix max over the (small) chunk table gives each chunk the max
    of all chunks before it, and the running max inside a chunk covers the rest.
    ``prior_max`` (topic_part, max_seen_ms) carries state from earlier input,
    as the streaming job does between micro-batches. With ``keep``, only rows
    matching it are returned, and the running max inside chunks is computed
    only for chunks holding such rows (every chunk still feeds the prefix max).
    """
    chunked = records.withColumn("chunk", floor_div(F.col("topic_offset"), chunk_offsets))
    rows = chunked
    if keep is not None:
        needed = chunked.where(keep).select("topic_part", "chunk").distinct()
        rows = chunked.join(needed, ["topic_part", "chunk"], "left_semi")
    chunk_max = chunked.groupBy("topic_part", "chunk").agg(F.max("t").alias("chunk_max"))
    if prior_max is not None:
        chunk_max = chunk_max.unionByName(
            prior_max.select(
                "topic_part",
                F.lit(-(1 << 62)).cast("bigint").alias("chunk"),
                F.col("max_seen_ms").alias("chunk_max"),
            )
        )
    before = Window.partitionBy("topic_part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_prefix = chunk_max.select(
        "topic_part", "chunk", F.max("chunk_max").over(before).alias("prefix_max")
    )
    inside = (
        Window.partitionBy("topic_part", "chunk")
        .orderBy("topic_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_inner = rows.withColumn("inner_max", F.max("t").over(inside))
    if keep is not None:
        with_inner = with_inner.where(keep)
    return (
        with_inner.join(chunk_prefix, ["topic_part", "chunk"], "left")
        .withColumn("max_seen_ms", F.greatest("inner_max", "prefix_max"))
        .drop("chunk", "inner_max", "prefix_max")
    )


def by_size(records: DataFrame, sizes: Sequence[int], time_col: str = "t") -> DataFrame:
    """One row per record and window size, with the window end of that size."""
    return records.withColumn(
        "window_sec", F.explode(F.array(*[F.lit(int(s)) for s in sizes]))
    ).withColumn(
        "window_end_ms", window_end(F.col(time_col), F.col("window_sec").cast("bigint") * 1000)
    )


def mark_late(records: DataFrame, sizes: Sequence[int] = DEFAULT_SIZES, **kw) -> DataFrame:
    """Per record and size: window end, ``max_seen_ms`` and whether the record is late."""
    seen = with_max_seen(records, **kw)
    return by_size(seen, sizes).withColumn(
        "late", F.coalesce(F.col("window_end_ms") <= F.col("max_seen_ms"), F.lit(False))
    )


def late_records(page_events: DataFrame, sizes: Sequence[int] = DEFAULT_SIZES, **kw) -> DataFrame:
    return (
        mark_late(keyed_records(page_events), sizes, **kw)
        .where("late")
        .select(
            "topic_part",
            "topic_offset",
            F.col("window_sec").cast("int").alias("window_sec"),
            "content_id",
            "window_end_ms",
            "max_seen_ms",
        )
    )


def aggregate_counts(sized: DataFrame) -> DataFrame:
    """Count per (size, window end, key); partial aggregation absorbs hot keys before the shuffle."""
    return sized.groupBy("window_sec", "window_end_ms", "content_id").agg(
        F.count(F.lit(1)).alias("cnt"), F.max("t").alias("last_write_ms")
    ).withColumn("window_sec", F.col("window_sec").cast("int"))


def rank_counts(
    page_events: DataFrame,
    sizes: Sequence[int] = DEFAULT_SIZES,
    drop_late: bool = True,
    **kw,
) -> DataFrame:
    """The window counts table the ranking stream maintains.

    Columns: window_sec, window_end_ms, content_id, cnt, last_write_ms (the
    greatest record time counted in the row, which drives expiry).
    """
    records = keyed_records(page_events)
    if drop_late:
        sized = mark_late(records, sizes, **kw).where(~F.col("late"))
    else:
        sized = by_size(records, sizes)
    return aggregate_counts(sized)


def recent_counts(page_events: DataFrame, size_sec: int, aggregate: int, **kw) -> DataFrame:
    """Counts of the windows a read of ``aggregate`` windows of one size uses, without the rest of history.

    The latest window of a size is the window of the greatest record time: that
    record is never late, and no counted record ends later. Only records of
    the read's windows are counted; the lateness of each still reflects every
    earlier record of its topic partition.
    """
    records = keyed_records(page_events)
    size_ms = int(size_sec) * 1000
    top = records.agg(F.max("t")).first()[0]
    if top is None:
        return aggregate_counts(by_size(records.where(F.lit(False)), [size_sec]).withColumn("late", F.lit(False)))
    latest = top - top % size_ms + size_ms
    keep = window_end(F.col("t"), size_ms) > F.lit(latest - aggregate * size_ms)
    seen = with_max_seen(records, keep=keep, **kw)
    marked = by_size(seen, [size_sec]).withColumn(
        "late", F.coalesce(F.col("window_end_ms") <= F.col("max_seen_ms"), F.lit(False))
    )
    return aggregate_counts(marked.where(~F.col("late")))


def window_counts_by_event_time(valid_events: DataFrame, size_sec: int = 60) -> DataFrame:
    """Counts of valid events per content id by the event's own time; nothing is dropped."""
    size_ms = int(size_sec) * 1000
    return (
        valid_events.select(window_end(F.col("ts"), size_ms).alias("window_end_ms"), "content_id")
        .groupBy("window_end_ms", "content_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def latest_windows(counts: DataFrame) -> DataFrame:
    """The "latest" pointer: greatest window end per size that has counts."""
    return counts.groupBy("window_sec").agg(F.max("window_end_ms").alias("latest_end_ms"))


def latest_window_ends(page_events: DataFrame, sizes: Sequence[int] = DEFAULT_SIZES) -> DataFrame:
    """The "latest" pointer of each size from the topic itself, by one aggregate.

    It is the window of the greatest record time: that record is never late, and no counted record ends later.
    """
    top = keyed_records(page_events).agg(F.max("t").alias("t")).where(F.col("t").isNotNull())
    ends = [F.struct(F.lit(int(s)).alias("window_sec"), window_end(F.col("t"), int(s) * 1000).alias("latest_end_ms")) for s in sizes]
    return top.select(F.inline(F.array(*ends)))


def _with_latest(counts: DataFrame, size_sec: int) -> DataFrame:
    sized = counts.where(F.col("window_sec") == size_sec)
    # One row per configured size: a broadcast with a fixed size bound.
    latest = F.broadcast(latest_windows(sized))
    return sized.join(latest, "window_sec")


def read_windows(counts: DataFrame, size_sec: int, aggregate: int) -> DataFrame:
    """Count rows of the windows a read uses: ends L - i x size for i below ``aggregate``."""
    size_ms = size_sec * 1000
    return _with_latest(counts, size_sec).where(
        (F.col("window_end_ms") > F.col("latest_end_ms") - aggregate * size_ms)
        & (F.col("window_end_ms") <= F.col("latest_end_ms"))
    )


def recent_windows(counts: DataFrame, size_sec: int, aggregate: int = 1) -> DataFrame:
    """Window slots of a read; an empty window still takes its slot."""
    size_ms = size_sec * 1000
    latest = latest_windows(counts.where(F.col("window_sec") == size_sec))
    present = counts.where(F.col("window_sec") == size_sec).select("window_end_ms").distinct()
    slots = latest.select(
        F.explode(F.sequence(F.lit(0), F.lit(aggregate - 1))).alias("slot"),
        "latest_end_ms",
    ).select(
        F.col("slot").cast("int").alias("slot"),
        (F.col("latest_end_ms") - F.col("slot") * size_ms).alias("window_end_ms"),
    )
    return slots.join(
        present.withColumn("has_counts", F.lit(True)), "window_end_ms", "left"
    ).select("slot", "window_end_ms", F.coalesce("has_counts", F.lit(False)).alias("has_counts"))


def top_k_per_window(counts: DataFrame, k: int) -> DataFrame:
    """Each window's first ``k`` rows by count descending, then content id (binary order)."""
    order = Window.partitionBy("window_sec", "window_end_ms").orderBy(F.desc("cnt"), F.asc("content_id"))
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def cut_size(n: int, read_factor: int | None) -> int | None:
    return None if read_factor is None else max(n * read_factor, n)


def window_top_k(counts: DataFrame, n: int = 10, read_factor: int = READ_FACTOR) -> DataFrame:
    check_read_args(n, 1, read_factor)
    return top_k_per_window(counts, cut_size(n, read_factor)).select(
        "window_sec", "window_end_ms", F.col("rank").cast("int").alias("rank"), "content_id", "cnt"
    )


def trailing_sum(
    counts: DataFrame,
    size_sec: int,
    n: int = 10,
    aggregate: int = 1,
    read_factor: int | None = READ_FACTOR,
) -> DataFrame:
    """Per content id, the sum of its kept counts over the windows read (None factor: no cut)."""
    check_read_args(n, aggregate, read_factor)
    windows = read_windows(counts, size_sec, aggregate)
    k = cut_size(n, read_factor)
    kept = windows if k is None else top_k_per_window(windows, k)
    return kept.groupBy("content_id").agg(
        F.sum("cnt").cast("bigint").alias("total"), F.count(F.lit(1)).cast("int").alias("windows")
    )


def top_n(sums: DataFrame, n: int, value_col: str, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Rank 1..n by value descending, ties by content id ascending."""
    order = Window.partitionBy(*partition_cols).orderBy(F.desc(value_col), F.asc("content_id"))
    return sums.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)


def top_content(
    counts: DataFrame,
    size_sec: int,
    n: int = 10,
    aggregate: int = 1,
    read_factor: int | None = READ_FACTOR,
) -> DataFrame:
    """The ranking read: top N ids by summed (per-window truncated) counts."""
    sums = trailing_sum(counts, size_sec, n, aggregate, read_factor)
    # A global order over at most (k x aggregate) rows per read: the final
    # ranking is a TakeOrderedAndProject, not a shuffle of the data.
    return (
        sums.orderBy(F.desc("total"), F.asc("content_id"))
        .limit(n)
        .select(
            F.row_number().over(Window.orderBy(F.desc("total"), F.asc("content_id"))).cast("int").alias("rank"),
            "content_id",
            F.col("total").alias("cnt"),
        )
    )


def top_content_history(
    counts: DataFrame,
    size_sec: int,
    n: int = 10,
    aggregate: int = 3,
    read_factor: int = READ_FACTOR,
) -> DataFrame:
    """The leaderboard a read at every window end (anchor) of one size returns.

    The per-window cut does not depend on the anchor, so each window is cut
    once, then fanned out to the ``aggregate`` anchors it feeds.
    """
    check_read_args(n, aggregate, read_factor)
    size_ms = size_sec * 1000
    sized = counts.where(F.col("window_sec") == size_sec)
    kept = top_k_per_window(sized, cut_size(n, read_factor))
    anchors = sized.select(F.col("window_end_ms").alias("anchor_end_ms")).distinct()
    fed = kept.select(
        "content_id",
        "cnt",
        F.explode(
            F.transform(F.sequence(F.lit(0), F.lit(aggregate - 1)), lambda i: F.col("window_end_ms") + i * size_ms)
        ).alias("anchor_end_ms"),
    ).join(anchors, "anchor_end_ms", "left_semi")
    sums = fed.groupBy("anchor_end_ms", "content_id").agg(F.sum("cnt").cast("bigint").alias("cnt"))
    return top_n(sums, n, "cnt", ["anchor_end_ms"]).select("anchor_end_ms", "rank", "content_id", "cnt")


def aggregation_range(counts: DataFrame, size_sec: int, aggregate: int = 1) -> DataFrame:
    check_read_args(1, aggregate, READ_FACTOR)
    size_ms = size_sec * 1000
    latest = latest_windows(counts.where(F.col("window_sec") == size_sec))
    start = F.col("latest_end_ms") - (aggregate - 1) * size_ms
    return latest.select(
        F.col("window_sec").cast("int").alias("window_sec"),
        F.lit(aggregate).cast("int").alias("aggregate"),
        F.lit(READ_FACTOR).cast("int").alias("read_factor"),
        start.alias("start_ms"),
        F.col("latest_end_ms").alias("end_ms"),
        (start - size_ms).alias("covered_start_ms"),
    )


def live_windows(counts: DataFrame, as_of_ms: int, ttl_factor: int = TTL_FACTOR) -> DataFrame:
    """Windows still held at ``as_of_ms`` under the store's time-to-live rule.

    A window lives ``max(size x factor, size)`` seconds after its last write;
    the latest-window pointer of a size lives twice as long after the last
    write of that size.
    """
    ttl_ms = F.greatest(F.col("window_sec") * ttl_factor, F.col("window_sec")).cast("bigint") * 1000
    windows = counts.groupBy("window_sec", "window_end_ms").agg(F.max("last_write_ms").alias("last_write_ms"))
    windows = windows.withColumn("expires_ms", F.col("last_write_ms") + ttl_ms)
    pointer = windows.groupBy("window_sec").agg(F.max("last_write_ms").alias("size_last_write_ms"))
    return (
        windows.join(F.broadcast(pointer), "window_sec")
        .where(F.lit(as_of_ms) < F.col("expires_ms"))
        .select(
            F.col("window_sec").cast("int").alias("window_sec"),
            "window_end_ms",
            "last_write_ms",
            "expires_ms",
            (F.lit(as_of_ms) < F.col("size_last_write_ms") + 2 * ttl_ms).alias("pointer_live"),
        )
    )
