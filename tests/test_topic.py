import os

from inkline.operators import ranking as R
from inkline.sources.topic import events_to_records, records_to_events
from tests.conftest import rows


def test_topic_records_round_trip(spark, data_root):
    for folder in ("sf0.01", "odd"):
        events = spark.read.parquet(os.path.join(data_root, folder, "page_events.parquet"))
        back = records_to_events(events_to_records(events))
        assert rows(back) == rows(events.select(*back.columns))
        assert rows(R.rank_counts(back)) == rows(R.rank_counts(events))
