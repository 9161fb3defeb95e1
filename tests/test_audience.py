"""The archive across restarts, catalog versions against snapshots, and dashboard panels."""

import datetime as dt

from pyspark.sql import functions as F

from inkline.operators import audience as A
from inkline.operators import catalog as C
from inkline.plans import audience, catalog, service
from inkline.streaming import event_archive
from tests.conftest import rows


def test_archive_takes_redelivered_events_once(spark, tiny, tmp_path):
    events = spark.read.parquet(f"{tiny}/page_events.parquet")
    source, root = str(tmp_path / "topic"), str(tmp_path / "archive")
    cut = events.approxQuantile("topic_offset", [0.6], 0.0)[0]
    events.where(F.col("topic_offset") <= cut).coalesce(1).write.parquet(f"{source}/f=0")
    event_archive.run(spark, source, root, schema=events.schema)
    # Everything arrives again, with the rest.
    events.coalesce(1).write.parquet(f"{source}/f=1")
    event_archive.run(spark, source, root, schema=events.schema)
    expected = rows(audience.archived_events(spark, tiny))
    assert rows(event_archive.read_archive(spark, root)) == expected
    event_archive.process_batch(events, 1, root)
    assert rows(event_archive.read_archive(spark, root)) == expected


def test_versions_in_force_are_the_snapshot(spark, small):
    changes = spark.read.parquet(f"{small}/catalog_changes.parquet")
    versions = catalog.catalog_history(spark, small).cache()
    columns = ["content_id", "title", "description", "tags"]
    first, last = changes.agg(F.min("record_ts"), F.max("record_ts")).first()
    for share in (0, 0.3, 0.7, 1):
        at = F.lit(first + (last - first) * share + dt.timedelta(microseconds=1))
        valid = versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        assert rows(valid, *columns) == rows(C.apply_changes(changes, at), *columns)
    assert versions.groupBy("content_id").agg(F.max("version") == F.count("*")).distinct().collect()[0][1]


def test_change_outcomes_cover_all_changes(spark, small):
    changes = spark.read.parquet(f"{small}/catalog_changes.parquet")
    found = catalog.catalog_change_outcomes(spark, small).agg(F.sum("applied"), F.sum("rejected")).first()
    applied = C.accepted_changes(changes).count()
    assert tuple(found) == (applied, changes.count() - applied)


def test_panels_equal_the_single_jobs(spark, tiny):
    panels = service.dashboard_history(spark, tiny).cache()
    assert {r.panel for r in panels.select("panel").distinct().collect()} == {
        "http_rps", "search_rps", "rejections", "rank_updates", "error_share", "search_p95", "rank_p95"
    }
    quantile = {r.eval_ts: r.quantile for r in service.latency_quantile(spark, tiny).collect()}
    shown = {r.eval_ts: r.value for r in panels.where("panel = 'search_p95'").collect()}
    assert shown == quantile
    assert all(set(r.labels) == {"instance", "job"} for r in panels.where("panel = 'rank_updates'").collect())


def test_days_are_utc_in_any_session(spark, tiny):
    expected = rows(audience.archived_events(spark, tiny), "event_id", "day")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        assert rows(audience.archived_events(spark, tiny), "event_id", "day") == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_reading_times_add_up_across_chunks_of_a_session(spark, tiny):
    events = audience.archived_events(spark, tiny).cache()
    whole, cut = (A.reading_times(events, chunk_ms=ms) for ms in (10**12, 1000))
    assert rows(cut) == rows(whole)
    lengths = events.where("session_id IS NOT NULL").groupBy("session_id").agg((F.max("ts") - F.min("ts")).alias("ms"))
    assert cut.agg(F.sum("reading_ms")).first()[0] == lengths.agg(F.sum("ms")).first()[0]


def test_related_titles_do_not_depend_on_shares(spark, monkeypatch):
    """Titles are compared share by share; here every title also meets all others in one."""
    read = [(f"w-{title}", f"u-{user}") for user in range(40) for title in range(30) if (user * title + title) % 7 < 3]
    readers = spark.createDataFrame(read, "content_id string, user_id string")
    whole = rows(A.related_content(readers, 4))
    monkeypatch.setattr(A, "SHARE_TITLES", 5)
    by_title = {t: {u for other, u in read if other == t} for t, _ in read}
    expected = []
    for a, users in by_title.items():
        found = sorted((-len(users & more) / len(users | more), b, len(users & more)) for b, more in by_title.items() if b != a and users & more)
        expected += [(a, place, b, shared, -x) for place, (x, b, shared) in enumerate(found[:4], 1)]
    assert whole == rows(A.related_content(readers, 4)) == sorted(expected)
