"""Search scoring compared with a plain-Python BM25 over the same catalog and requests."""

import math
import os
from collections import Counter

import pytest
import regex

from inkline.operators.text import SYNONYM_GROUPS
from inkline.plans import search as jobs
from inkline.plans.catalog import current_catalog

TOKEN = regex.compile(r"[\p{L}\p{Nd}]+")


def toks(text):
    return [t.lower() for t in TOKEN.findall(text or "")]


def blank(v):
    return v is None or all(ord(c) <= 0x20 for c in v)


def expected_hits(docs, requests):
    fields = {"title": {}, "description": {}}
    for d in docs:
        for f in fields:
            fields[f][d.content_id] = Counter(toks(d[f]))
    lengths = {f: {k: sum(c.values()) for k, c in m.items() if sum(c.values()) > 0} for f, m in fields.items()}
    tag_sets = {d.content_id: set(d.tags) for d in docs if d.tags}
    df = {f: Counter(t for c in fields[f].values() for t in c) for f in fields}
    tag_df = Counter(t for s in tag_sets.values() for t in s)
    group_of = {m: g for g in SYNONYM_GROUPS for m in g}

    def bm25(d, n, tf, dl, avgdl):
        return math.log(1 + (n - d + 0.5) / (d + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))

    out = {}
    for r in requests:
        if r.endpoint != "search" or blank(r.q):
            continue
        scores = {}
        for f in fields:
            n = len(lengths[f])
            if not n:
                continue
            avgdl = sum(lengths[f].values()) / n
            for tok in toks(r.q):
                members = group_of.get(tok, [tok])
                d = max(df[f].get(m, 0) for m in members)
                if d == 0:
                    continue
                for cid, counts in fields[f].items():
                    tf = sum(counts.get(m, 0) for m in members)
                    if tf:
                        key = (cid, f)
                        scores[key] = scores.get(key, 0.0) + bm25(d, n, tf, lengths[f][cid], avgdl)
        if r.q in tag_df:
            n = len(tag_sets)
            avgdl = sum(len(s) for s in tag_sets.values()) / n
            for cid, s in tag_sets.items():
                if r.q in s:
                    scores[(cid, "tags")] = bm25(tag_df[r.q], n, 1, 1, avgdl)
        best = {}
        for (cid, _), s in scores.items():
            best[cid] = max(best.get(cid, 0.0), s)
        ranked = sorted(best.items(), key=lambda kv: (-round(2 * kv[1], 6), kv[0]))
        for i, (cid, s) in enumerate(ranked, start=1):
            out[(r.query_id, i)] = (cid, round(2 * s, 6))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_match_equals_plain_bm25(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    docs = current_catalog(spark, tables).collect()
    requests = spark.read.parquet(os.path.join(tables, "search_requests.parquet")).collect()
    expected = expected_hits(docs, requests)
    got = {(r.query_id, r.rank): (r.content_id, r.score) for r in jobs.search_match(spark, tables).collect()}
    assert set(got) == set(expected)
    for key, (cid, score) in expected.items():
        assert got[key][0] == cid and abs(got[key][1] - score) <= 1e-6, key
