import datetime as dt
import json
import os

import pytest

from pyspark.sql import functions as F

from inkline.operators import catalog as C
from inkline.plans import catalog as jobs
from inkline.streaming import catalog_feed
from tests.conftest import rows

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = (
    "content_id string, title string, description string, tags array<string>, updated_at_ms bigint, "
    "topic_part int, topic_offset bigint, record_ts timestamp"
)


def changes(spark, items):
    data = [
        (cid, title, desc, tags, 1000 + i, 0, off, T0 + dt.timedelta(seconds=off))
        for i, (cid, title, desc, tags, off) in enumerate(items)
    ]
    return spark.createDataFrame(data, SCHEMA)


def test_last_change_replaces_whole_row(spark):
    df = changes(spark, [("w-1", "Original Title", "d", ["tag1"], 0), ("w-1", "Updated Title", None, ["tag2", "tag3"], 1)])
    got = C.apply_changes(df).first()
    assert (got.title, got.description, got.tags) == ("Updated Title", "", ["tag2", "tag3"])


def test_null_and_empty_defaults_and_unknown_ids(spark):
    df = changes(spark, [("w-1", "A", None, None, 0), ("w-2", "B", "x", [], 1), ("w-3", "C", "y", ["b", "a", "b"], 2)])
    cat = C.apply_changes(df)
    got = {r.content_id: (r.description, r.tags) for r in cat.collect()}
    assert got == {"w-1": ("", []), "w-2": ("x", []), "w-3": ("y", ["b", "a", "b"])}
    ids = spark.createDataFrame([("w-1",), ("w-1",), ("w-9",), ("W-1",)], "content_id string")
    assert rows(C.lookup(cat, ids), "content_id") == [("w-1",)]


def test_rejected_changes_write_nothing(spark):
    df = changes(spark, [("w-1", "A", None, None, 0), ("w-1", " ", None, None, 1), ("", "B", None, None, 2)])
    assert rows(C.apply_changes(df), "content_id", "title") == [("w-1", "A")]


def test_greatest_offset_wins_over_writer_clock(spark):
    df = changes(spark, [("w-1", "new", None, None, 5), ("w-1", "old", None, None, 3)])
    assert C.apply_changes(df).first().title == "new"


def test_snapshot_as_of(spark):
    df = changes(spark, [("w-1", "A", None, None, 0), ("w-1", "B", None, None, 10), ("w-2", "C", None, None, 20)])
    snap = C.apply_changes(df, F.lit(T0 + dt.timedelta(seconds=10)))
    assert rows(snap, "content_id", "title") == [("w-1", "B")]


def test_change_records_fill_defaults(spark):
    df = changes(spark, [("w-1", "T", None, None, 0), ("w-2", "K", "d", ["kafka", "test"], 1), ("w-3", "", None, None, 2)])
    recs = {r.record_key: json.loads(r.value) for r in C.change_records(df).collect()}
    assert recs["w-1"] == {"id": "w-1", "title": "T", "desc": "", "tags": [], "updatedAt": 1000}
    assert recs["w-2"] == {"id": "w-2", "title": "K", "desc": "d", "tags": ["kafka", "test"], "updatedAt": 1001}
    assert "w-3" not in recs


@pytest.mark.parametrize("early", [1, 3])
def test_streamed_catalog_equals_batch_across_restart(spark, small, tmp_path, early):
    src = str(tmp_path / "feed")
    all_changes = spark.read.parquet(f"{small}/catalog_changes.parquet")
    cut = all_changes.approxQuantile("topic_offset", [0.5], 0.0)[0]
    for part in range(early):
        first = all_changes.where((F.col("topic_offset") <= cut) & (F.col("topic_offset") % early == part))
        first.coalesce(1).write.parquet(f"{src}/part={part}")
    root = str(tmp_path / "state")
    schema = all_changes.schema
    catalog_feed.run(spark, src, root, with_index=True, schema=schema, max_files_per_trigger=1)
    all_changes.where(F.col("topic_offset") > cut).coalesce(1).write.parquet(f"{src}/part={early}")
    catalog_feed.run(spark, src, root, with_index=True, schema=schema, max_files_per_trigger=1)
    expected = jobs.current_catalog(spark, small)
    assert rows(catalog_feed.read_catalog(spark, root)) == rows(expected)
    from inkline.operators.text import field_stats, postings

    assert rows(catalog_feed.read_postings(spark, root)) == rows(postings(expected))
    assert rows(catalog_feed.read_field_stats(spark, root)) == rows(field_stats(expected))
    assert os.path.isdir(f"{root}/quarantine")


def test_replayed_batch_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "state")
    first = changes(spark, [("w-1", "red ring", None, None, 0)])
    second = changes(spark, [("w-1", "blue gear", None, None, 1)])
    catalog_feed.process_batch(first, 0, root, with_index=True)
    catalog_feed.process_batch(second, 1, root, with_index=True)
    catalog_feed.process_batch(second, 1, root, with_index=True)
    assert rows(catalog_feed.read_catalog(spark, root), "content_id", "title") == [("w-1", "blue gear")]
    terms = rows(catalog_feed.read_postings(spark, root), "term")
    assert terms == [("blue",), ("gear",)]


def test_unreadable_change_records_are_counted_and_skipped(spark):
    values = ['{"id": "w-1", "title": "T"}', '{"id": 5}', "[1]", "{", None, '{"id": "w-2"}']
    records = spark.createDataFrame([(0, i, "k", v) for i, v in enumerate(values)], "topic_part int, topic_offset bigint, record_key string, value string")
    assert rows(C.decode_change_records(records), "content_id") == [("w-1",), ("w-2",)]
    assert rows(C.decode_outcomes(records)) == [(0, 2, 4)]
