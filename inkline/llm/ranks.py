"""Places of rows in a sorted table, and sums along linked lists, for groups and lists of any length."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkline.session import read_back, work_path

# A list of at most so many links is followed by one task (a few MB).
ONE_TASK = 100_000
# About one link in so many is a station, at which the links before it stop.
STATION_EVERY = 32


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as written to the shared folder, so that a lost executor costs no more than the step that it worked on."""
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return read_back(rows, path)


def ranked(rows: DataFrame, group: str, order: list[str], more: DataFrame | None = None) -> DataFrame:
    """``rows`` with their ``rank`` in ``group`` by ``order``, from 0, the ``size`` of the group, and a ``place`` of their own.

    ``place`` rises over the whole table, by group first. ``more`` has one row for each group, whose columns all rows of the group
    get. Rows are dealt out by range, so a group of any size is shared among tasks, and only its parts are counted
    together. Groups are never null; in ``order`` nulls come first.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    dealt = stored(dealt.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "ranked")
    parts = dealt.groupBy(group, "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    if more is not None:
        parts = parts.join(more, group)
    return dealt.join(parts, [group, "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop("part", "shift")


def sums_to_end(links: DataFrame, sums: list[str], one_task: int = ONE_TASK, station_every: int = STATION_EVERY, level: int = 0) -> DataFrame:
    """For each ``id`` of one linked list, the sums of the columns ``sums`` from it to the end of the list.

    ``next`` names the link that follows, and is null at the end. Every link jumps over the one it points at until it
    points at a station or the end, which doubles its reach each time. The stations are a shorter
    list, summed up the same way. So the work grows with the list's length, not with that times its logarithm.
    """
    if links.count() <= one_task:
        return links.groupBy().applyInArrow(lambda table: _follow(table, sums), links.select("id", *sums).schema)

    def station(link):
        # Chosen anew at each level: all that are left were stations of the one before.
        return F.pmod(F.xxhash64(F.lit(level), link), F.lit(station_every)) == 0

    going = F.col("next").isNotNull() & ~station("next")
    done, open_links = [stored(links.where(~going), "links")], stored(links.where(going), "links")
    while not open_links.isEmpty():
        ahead = reduce(DataFrame.unionByName, done, open_links)
        ahead = ahead.select(F.col("id").alias("next"), F.col("next").alias("then"), *(F.col(s).alias(f"{s}_ahead") for s in sums))
        jumped = open_links.join(ahead, "next").select("id", F.col("then").alias("next"), *((F.col(s) + F.col(f"{s}_ahead")).alias(s) for s in sums))
        # What has arrived is kept once; only links on their way are written again.
        jumped = stored(jumped, "links")
        done.append(jumped.where(~going))
        open_links = jumped.where(going)
    arrived = reduce(DataFrame.unionByName, done)
    rest = sums_to_end(arrived.where(station("id")), sums, one_task, station_every, level + 1)
    rest = rest.select(F.col("id").alias("next"), *(F.col(s).alias(f"{s}_ahead") for s in sums))
    return arrived.join(rest, "next", "left").select("id", *((F.col(s) + F.coalesce(f"{s}_ahead", F.lit(0))).alias(s) for s in sums))


def _follow(table: pa.Table, sums: list[str]) -> pa.Table:
    """``sums_to_end`` of a list that fits in memory."""
    ids, after = table["id"].to_pylist(), table["next"].to_pylist()
    at = {link: i for i, link in enumerate(ids)}
    start = set(range(len(ids))) - {at[link] for link in after if link is not None}
    order = []
    for i in start:  # one, unless there are no links
        while i is not None:
            order.append(i)
            i = at.get(after[i])
    order = np.array(order[::-1], np.int64)
    made = {s: np.cumsum(table[s].to_numpy()[order]) for s in sums}
    return pa.table({"id": pa.array(np.array(ids, np.int64)[order]), **made})
