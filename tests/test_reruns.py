"""Jobs run twice on one path, on tables without matching rows, and with arguments at their limits. All rows are made up."""

from inkline.operators import requests as Q
from inkline.plans import catalog, ranking, search, service
from inkline.sources.tables import catalog_changes, gateway_lines, page_events
from inkline.streaming import rank_counts


def test_no_matching_rows_give_no_rows(spark, tiny, tmp_path):
    for name, read in (("gateway_lines", gateway_lines), ("page_events", page_events), ("catalog_changes", catalog_changes)):
        read(spark, tiny).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (service.gateway_log_parse, ranking.rank_counts_batch, ranking.latest_window, catalog.catalog_change_records, search.index_build, search.reindex):
        assert job(spark, str(tmp_path)).isEmpty(), job.__name__


def test_change_records_round_trip(spark, tiny):
    made = {(r.topic_part, r.topic_offset): r for r in catalog.catalog_change_decode(spark, tiny).collect()}
    source = catalog_changes(spark, tiny).collect()
    assert made
    for row in source:
        if found := made.get((row.topic_part, row.topic_offset)):
            assert tuple(found)[2:] == (row.content_id, row.title, row.description or "", row.tags or [], row.updated_at_ms)


def test_an_unfinished_index_is_not_read(spark, tiny, tmp_path):
    (tmp_path / "build-broken" / "postings").mkdir(parents=True)
    first = search.index_build(spark, tiny, str(tmp_path))
    assert first.count() > 0
    assert search.index_build(spark, tiny, str(tmp_path)).inputFiles() == first.inputFiles()


def test_generated_ids_have_eight_characters(spark):
    ids = spark.range(2000).selectExpr("cast(id as string) AS id")
    made = [r[0] for r in ids.select(Q.short_id(ids.id)).collect()]
    assert {len(m) for m in made} == {8}
    assert len(set(made)) == 2000


def test_a_partition_that_appears_late_keeps_one_row_per_key(spark, tmp_path):
    import datetime as dt

    def batch(part, offset, second):
        return spark.createDataFrame([("w-1", dt.datetime(2026, 3, 2, 0, 0, second), part, offset)], "record_key string, record_ts timestamp, topic_part int, topic_offset bigint")

    for number, rows in enumerate((batch(0, 1, 5), batch(0, 2, 45), batch(1, 1, 6))):
        rank_counts.process_batch(rows, number, str(tmp_path), sizes=[10])
    counts = {(r.window_end_ms % 60000, r.content_id): r.cnt for r in rank_counts.read_counts(spark, str(tmp_path)).collect()}
    assert rank_counts.read_counts(spark, str(tmp_path)).count() == 2
    assert counts == {(10000, "w-1"): 2, (50000, "w-1"): 1}
