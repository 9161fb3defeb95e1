import datetime as dt

import pytest
from inkline.operators import text as X
from inkline.plans import search
from tests.conftest import rows

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
REQ = "query_id bigint, endpoint string, q string, tags string, sort_by string, sort_order string, size int, from_row int, highlight boolean"
DOCS = "content_id string, title string, description string, tags array<string>, updated_at timestamp"


def docs(spark, items):
    return spark.createDataFrame([(*i, T0 + dt.timedelta(minutes=n)) for n, i in enumerate(items)], DOCS)


def requests(spark, items):
    full = [tuple(list(i) + [None] * (9 - len(i))) for i in items]
    return spark.createDataFrame(full, REQ)


@pytest.fixture
def red_docs(spark):
    return docs(
        spark,
        [
            ("w-1", "red ring", "small red widget", ["metal"]),
            ("w-2", "red red bolt", "blue plate", ["metal", "sale"]),
            ("w-3", "blue gear", "", ["red"]),
        ],
    )


def test_index_and_stats(spark, red_docs):
    post = rows(X.postings(red_docs).where("term = 'red'"))
    assert post == [("description", "red", "w-1", 1, 3), ("tags", "red", "w-3", 1, 1), ("title", "red", "w-1", 1, 2), ("title", "red", "w-2", 2, 3)]
    stats = {r.field: (r.n_docs, r.avgdl, r.n_terms) for r in X.field_stats(red_docs).collect()}
    assert stats["title"][0] == 3 and stats["description"][0] == 2 and stats["tags"] == (3, 4 / 3, 3)


def test_tokens_ignore_case_and_punctuation(spark):
    d = docs(spark, [("w-1", "Ünïcode-TEXT, 웹툰은 42!", None, None), ("w-2", "ünïcode text 웹툰은   42", None, None)])
    toks = X.analyze(d).collect()
    by_doc = {}
    for r in sorted(toks, key=lambda r: (r.content_id, r.position)):
        if r.field == "title":
            by_doc.setdefault(r.content_id, []).append(r.token)
    assert by_doc["w-1"] == by_doc["w-2"] == ["ünïcode", "text", "웹툰은", "42"]
    grams = rows(X.edge_ngrams(d).where("content_id = 'w-1' and position = 1"), "gram")
    assert grams == [("te",), ("tex",), ("text",)]
