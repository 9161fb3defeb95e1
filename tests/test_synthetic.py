from pyspark.sql import functions as F

from inkline.operators import ranking as R
from inkline.operators.validate import validate_topic_events
from inkline.sources.synthetic import synthetic_events


def test_synthetic_topic_is_reproducible_and_valid(spark):
    a = synthetic_events(spark, 20_000, seed=7)
    b = synthetic_events(spark, 20_000, seed=7)
    assert a.exceptAll(b).count() == 0
    stats = a.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("props.action") == "view").cast("double")).alias("views"),
        F.countDistinct("content_id").alias("items"),
        F.countDistinct("event_id").alias("ids"),
    ).first()
    assert stats.n == 20_000 and stats.ids == 20_000 and stats.items <= 500
    assert abs(stats.views - 0.9) < 0.02
    assert validate_topic_events(a).where(~F.col("valid")).count() == 0
    # Record times rise with offsets, so nothing is late and every record counts.
    assert R.late_records(a).count() == 0
    totals = R.rank_counts(a).groupBy("window_sec").agg(F.sum("cnt").alias("n")).collect()
    assert {r.n for r in totals} == {20_000}
