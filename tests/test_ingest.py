import datetime as dt
import json
from inkline.operators import validate as V
from tests.conftest import rows

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def bodies(spark, items):
    """Request bodies (endpoint, body text); ids are made up for the test."""
    data = [(f"r{i}", T0, ep, body) for i, (ep, body) in enumerate(items)]
    return spark.createDataFrame(data, "request_id string, received_at timestamp, endpoint string, body string")


def event(**kw):
    base = {"eventId": "e1", "userId": "u1", "contentId": "w-it", "ts": 1730000000000, "props": {"action": "view"}}
    base.update(kw)
    return json.dumps(base)


def test_topic_validation_rules(spark):
    data = [
        (0, 0, "e", "w-1", 5, ("view",)),
        (0, 1, " \t", "w-1", 5, ("view",)),
        (0, 2, "e", None, 0, None),
        (0, 3, "e", "w-1", 5, ("View",)),
        (0, 4, "e", "w-1", 5, (None,)),
    ]
    df = spark.createDataFrame(data, "topic_part int, topic_offset bigint, event_id string, content_id string, ts bigint, props struct<action:string>")
    got = rows(V.validate_topic_events(df), "topic_offset", "valid", "errors")
    assert got == [
        (0, True, []),
        (1, False, ["eventId"]),
        (2, False, ["contentId", "ts", "props"]),
        (3, False, ["props.action"]),
        (4, False, ["props.action"]),
    ]


def test_catalog_blank_rules_and_error_map(spark):
    data = [(0, 0, "w-1", "T"), (0, 1, "", "T"), (0, 2, "w-2", "\n\t"), (0, 3, "w-3", "　")]
    df = spark.createDataFrame(data, "topic_part int, topic_offset bigint, content_id string, title string")
    got = rows(V.validate_catalog_changes(df), "topic_offset", "errors")
    assert got == [(0, []), (1, ["id"]), (2, ["title"]), (3, [])]
    errs = {r.topic_offset: r.errors for r in V.errors_by_field(df).collect()}
    assert errs == {1: {"id": ["must not be blank"]}, 2: {"title": ["must not be blank"]}}
