"""The index that is kept current document by document. All documents are made up for the test."""

import datetime as dt

from inkline.operators import text as X
from inkline.streaming import document_index
from inkline.streaming.state import live_batches

NOW = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = "content_id string, title string, description string, tags array<string>, updated_at timestamp"


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_updates_equal_an_index_built_at_once(spark, tmp_path):
    root, current = str(tmp_path), {}
    updates = [
        {"w-1": ("red ring", "a red ring", ["x", "y"]), "w-2": ("blue gear", "", [])},
        {"w-1": ("green ring", "", ["y"])},
        {"w-2": ("!!!", "", [])},
        {},
        {"w-2": ("blue blue gear", "gear", ["x", "x"]), "w-3": ("ring", "", [])},
        {"w-3": ("ring", "", ["z"])},
    ]
    for number, update in enumerate(updates):
        current |= update
        docs = spark.createDataFrame([(k, *v, NOW) for k, v in update.items()], SCHEMA)
        for _ in range(1 + number % 2):  # a repeated update changes nothing
            document_index.update(docs, root, number)
        whole = spark.createDataFrame([(k, *v, NOW) for k, v in current.items()], SCHEMA)
        assert as_set(document_index.read_postings(spark, root)) == as_set(X.postings(whole))
        assert as_set(document_index.read_field_stats(spark, root)) == as_set(X.field_stats(whole))
        assert document_index.outdated(whole, root).isEmpty()


def test_each_difference_makes_a_document_stale(spark, tmp_path):
    base = ("w-1", "t", "d", ["a", "b"], NOW)
    document_index.update(spark.createDataFrame([base], SCHEMA), str(tmp_path), 0)
    others = [("w-1", "T", "d", ["a", "b"], NOW), ("w-1", "t", "", ["a", "b"], NOW), ("w-1", "t", "d", ["b", "a"], NOW), ("w-1", "t", "d", ["a", "b"], NOW + dt.timedelta(milliseconds=1))]
    for other in others:
        assert as_set(document_index.outdated(spark.createDataFrame([other], SCHEMA), str(tmp_path))) == {("w-1", "stale")}
    assert as_set(document_index.outdated(spark.createDataFrame([("w-2", "t", "d", [], NOW)], SCHEMA), str(tmp_path))) == {("w-2", "missing")}


def test_few_folders_hold_every_batch_once():
    for last in range(300):
        live, covered = live_batches(last), []
        for newest, before in zip(live, [*live[1:], -1]):
            covered += range(before + 1, newest + 1)
        assert sorted(covered) == list(range(last + 1)) and len(live) <= (last + 1).bit_length()
